"""Mixing sources of documents to target weights.

The mix is a schedule of equally long slots. Slot i falls on the point
frac(i / golden ratio) of the line from 0 to 1, where every source owns a
stretch as long as its share; so any part of the schedule holds the sources in
nearly their shares, not only the whole. Each source's documents are shuffled,
laid end to end and cut into blocks of one slot's length, and its k-th slot
takes its k-th block. A source whose target exceeds its size is read twice.
"""

from __future__ import annotations

from bisect import bisect
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 1 << 18  # of the whole schedule, so a slot's length grows with the corpus
GOLDEN = 0.6180339887498949
CELLS = 1 << 12  # parts in which running totals are taken before they are joined
WORD = r"[^\x20\x09-\x0D]+"
LINES = "line string, target double, size long, share double"


def word_count(text: Column) -> Column:
    """Words of a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: tuple[float, ...], share: float, most: float) -> dict[str | None, float]:
    """Words that each source gives to a mix of ``share`` times all words.

    Sources in code point order, null last, take the weights in turn. A source
    gives at most ``most`` times its size; what it can't give is shared again
    by weight among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out: dict[str | None, float] = {}
    left, open_ = share * sum(sizes.values()), set(order)
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        if not full:
            return out | {s: left * weight[s] / total for s in open_}
        for s in full:
            out[s] = most * sizes[s]
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def running_total(df: DataFrame, key: str, cell: Column, order: list[str], value: str, name: str) -> DataFrame:
    """Sum of ``value`` over the rows before each one, within ``key``, in the order of ``cell`` and then ``order``.

    A key may hold most rows: it is cut into the cells (numbers that rise with
    the order), each is summed alone, and only the cells' totals meet.
    """
    df = df.withColumn("_cell", cell)
    cells = df.groupBy(key, "_cell").agg(F.sum(value).alias("_sum"))
    before = F.coalesce(F.sum("_sum").over(Window.partitionBy(key).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cells = cells.select(F.col(key).alias("_key"), F.col("_cell").alias("_of"), before.alias("_before"))
    within = F.coalesce(F.sum(value).over(Window.partitionBy(key, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    joined = df.withColumn("_within", within).join(cells, (F.col(key) == F.col("_key")) & (F.col("_cell") == F.col("_of")))
    return joined.withColumn(name, F.col("_before") + F.col("_within")).drop("_cell", "_key", "_of", "_before", "_within")


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per source of ``source, size``: its key ``line``, its size and its target.

    The table of sources (not of documents) passes through the driver.
    """
    sizes = {r["source"]: r["size"] or 0 for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    goal = targets(sizes, weights, share, most)
    total = sum(goal.values()) or 1.0
    rows = [(_line_name(s), float(goal[s]), int(sizes[s]), goal[s] / total) for s in sorted(sizes, key=lambda s: (s is None, s or ""))]
    return sized.sparkSession.createDataFrame(rows, LINES)


def _line_name(source: str | None) -> str:
    return "null" if source is None else f"={source}"


def line_of(source: Column) -> Column:
    """Key of a source that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("null"))


def mix_sources(sized: DataFrame, sources: DataFrame, seed: int = 0) -> DataFrame:
    """Pieces of documents in the order of the mix.

    ``sized`` has ``doc_id, source, size`` (words), ``sources`` comes from
    :func:`source_targets`. Returns ``slot, doc_id, round, first_word, words``:
    slot after slot, which words of which document it takes; ``round`` is 1
    where the document is read again. Documents without words don't appear.
    The same input always gives the same mix.
    """
    spark = sized.sparkSession
    rows = sources.collect()
    total = sum(r["target"] for r in rows)
    length = max(1, -(-int(total) // SLOTS))
    count = -(-int(total) // length)
    edges, names = list(accumulate(r["share"] for r in rows)), [r["line"] for r in rows]
    bounds = F.from_json(F.lit(str(edges[:-1])), "array<double>") if len(edges) > 1 else F.array().cast("array<double>")
    place = F.size(F.filter(bounds, lambda edge: edge <= F.col("point")))
    lines = F.lit(names) if names else F.array().cast("array<string>")
    slots = spark.range(count).select(F.col("id").alias("slot"), F.expr(f"(id + 0.5D) * {GOLDEN}D % 1").alias("point"), F.lit(1).alias("one"))
    slots = slots.select("slot", "one", F.get(lines, place).alias("line"))
    slots = running_total(slots, "line", F.floor(F.col("slot") / CELLS), ["slot"], "one", "block").select("slot", F.col("line").alias("of"), "block")

    docs = sized.filter("size > 0").select("doc_id", "size", line_of(F.col("source")).alias("line"), F.xxhash64("doc_id", F.lit(seed)).alias("shuffled"))
    docs = running_total(docs, "line", F.floor(F.col("shuffled") / (2**64 // CELLS)), ["shuffled", "doc_id"], "size", "start")
    ends = sources.select(F.col("line").alias("name"), F.col("size").alias("whole"))
    again = docs.join(ends, docs.line == ends.name).withColumn("round", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("start", F.col("start") + F.col("round") * F.col("whole"))
    blocks = again.withColumn("block_of", F.explode(F.sequence(F.floor(F.col("start") / length), F.floor((F.col("start") + F.col("size") - 1) / length))))
    first = F.greatest(F.col("block_of") * length, F.col("start"))
    last = F.least((F.col("block_of") + 1) * length, F.col("start") + F.col("size"))
    return blocks.join(slots, (blocks.line == slots.of) & (blocks.block_of == slots.block)).select(
        "slot", "doc_id", "round", (first - F.col("start")).alias("first_word"), (last - first).alias("words"))


def each_copy(lots: DataFrame, step: int = 10_000) -> DataFrame:
    """One row for each of a row's ``copies``, numbered from 0 in ``copy``; made in steps, so no array is longer than ``step``."""
    first = F.sequence(F.lit(0).cast("long"), F.col("copies") - 1, F.lit(step).cast("long"))
    last = F.least(F.col("_first") + step, F.col("copies")) - 1
    return lots.withColumn("_first", F.explode(first)).withColumn("copy", F.explode(F.sequence(F.col("_first"), last))).drop("_first")


def mixed_documents(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The documents as often and as far as the mix takes them, with the same columns.

    A document that the mix takes only in part keeps its first words. Columns
    may have any names.
    """
    columns, docs = docs.columns, docs.select("doc_id", "text", F.struct("*").alias("row"))
    taken = pieces.groupBy("doc_id", "round").agg(F.max(F.col("first_word") + F.col("words")).alias("_words")).select(F.col("doc_id").alias("_id"), "_words")
    parts = F.regexp_extract_all("text", F.lit(rf"([\x20\x09-\x0D]*{WORD})"))
    cut = F.when(F.col("_words") < word_count(F.col("text")), F.array_join(F.slice(parts, 1, F.col("_words").cast("int")), "")).otherwise(F.col("text"))
    mixed = docs.join(taken, F.col("doc_id") == F.col("_id")).withColumn("text", cut)
    return with_text(mixed, columns)


def with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Documents packed in a struct ``row``, with a new ``text`` and the length that belongs to it."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return docs.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in columns])
