"""Drawing the documents that resemble a target text collection most.

Word runs are counted in hashed buckets, in the corpus and in the target. A
document whose buckets are commoner in the target weighs more, and documents
are drawn without replacement by their weight plus noise of a Gumbel
distribution.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.llm.checksums import span_checksums
from gridpulse.llm.storage import stored
from gridpulse.llm.text_arrays import LOWER, Texts, chunks

BUCKETS = 10_000
IS_BETWEEN = np.ones(256, bool)  # bytes that stand between words: all but digits, letters and those of wide characters
IS_BETWEEN[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def word_runs(texts: Texts, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every run of 1 to ``most`` words, the text it is from, and how many words each text has.

    The words of a run are joined by one space, whatever stands between them.
    """
    data = LOWER[texts.data]
    begins, ends, first = Texts(data, texts.starts).words(IS_BETWEEN)
    owner, sizes = np.repeat(np.arange(len(texts)), np.diff(first)), ends - begins
    ends = np.cumsum(sizes + 1) - 1
    joined, letters = np.full(len(data) + len(sizes), 0x20, np.uint8), np.ones(int(ends[-1]) + 1 if len(ends) else 0, bool)
    letters[ends] = False
    joined[: len(letters)][letters] = data[~IS_BETWEEN[data]]
    buckets, owners = [], []
    for run in range(1, most + 1):
        inside = np.flatnonzero(owner[run - 1 :] == owner[: max(0, len(owner) - run + 1)])
        buckets.append(span_checksums(joined, (ends - sizes)[inside], ends[inside + run - 1]) % BUCKETS)
        owners.append(owner[inside])
    return np.concatenate(buckets), np.concatenate(owners), np.diff(first)


def bucket_counts(texts: DataFrame, most: int) -> DataFrame:
    """How many word runs of all rows' ``text`` fall into each ``bucket``; empty buckets are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, part in chunks(batch.column("text")):
                total += np.bincount(word_runs(part, most)[0], minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], ["bucket", "runs"])

    return texts.select("text").mapInArrow(count, "bucket int, runs long").groupBy("bucket").agg(F.sum("runs").alias("runs"))


def bucket_gains(corpus: DataFrame, target: DataFrame, most: int) -> np.ndarray:
    """For each bucket, how much commoner it is in the target than in the corpus: 1000 times the logarithm of the ratio, rounded down.

    Only the counts of the :data:`BUCKETS` buckets reach the driver.
    """
    spark = corpus.sparkSession
    both = spark.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    for name, texts in (("s", corpus), ("t", target)):
        both = both.join(bucket_counts(texts, most).withColumnRenamed("runs", name), "bucket", "left")
    both = both.na.fill(0).withColumns({f"all_{c}": F.sum(c).over(Window.partitionBy()) + BUCKETS for c in "st"})
    ratio = (F.col("t") + 1).cast("double") * F.col("all_s") / ((F.col("s") + 1).cast("double") * F.col("all_t"))
    rows = both.select("bucket", F.floor(1000 * F.ln(ratio)).alias("gain")).toArrow().sort_by("bucket")
    return rows.column("gain").to_numpy()


def resemblance(text: Column, gains: np.ndarray, most: int) -> Column:
    """A text's ``n_words``, ``n_features`` (its word runs) and ``weight``, their mean gain rounded down; all 0 for a null text."""

    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [np.zeros((3, 0), np.int64)]
            for _, texts in chunks(batch):
                buckets, owner, words = word_runs(texts, most)
                count = np.bincount(owner, minlength=len(texts))
                total = np.bincount(owner, gains[buckets], len(texts)).astype(np.int64)
                parts.append(np.stack([words, count, total // np.maximum(count, 1)]))
            yield pa.StructArray.from_arrays([pa.array(p) for p in np.concatenate(parts, axis=1)], ["n_words", "n_features", "weight"])

    return weigh(text)


def noise(key: Column, seed: int) -> Column:
    """1000 times a number from the Gumbel distribution, rounded down, that depends on key and seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((drawn + 0.5) / 2**32)))


def draw_like_target(docs: DataFrame, target: DataFrame, share: int = 10, least_words: int = 20, most: int = 1, seed: int = 2024) -> DataFrame:
    """Draws ``share`` per cent of the documents with ``least_words`` words or more, likelier the more they resemble the target.

    ``docs`` has ``doc_id, text`` and ``target`` has ``text``; other columns
    are ignored. Returns every document's ``doc_id, n_features, weight,
    score, rank``; documents that aren't drawn have no rank. Equal scores are
    ranked by ``doc_id``, null last. Repeated rows count and are ranked like
    any others. A null or empty text has no features and weight 0.
    """
    gains = bucket_gains(docs, target, most)
    found = docs.select("doc_id", resemblance(F.col("text"), gains, most).alias("found")).select("doc_id", "found.*")
    scored = stored(found.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "scores")
    enough = F.col("n_words") >= least_words
    drawn = F.floor(scored.filter(enough).count() * F.lit(share) / 100)
    order = [enough.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    # Ranges of the order are sorted in tasks of their own; a row's rank is its place in its range and the sizes of those before.
    sorted_ = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = stored(sorted_.withColumns({"part": F.shiftright("place", 33), "place": F.col("place").bitwiseAND(F.lit(2**33 - 1))}), "places")
    sizes = placed.groupBy("part").agg(F.count("*").alias("rows"))
    before = sizes.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"))
    rank = F.col("before") + F.col("place") + 1
    return placed.join(F.broadcast(before), "part").select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))
