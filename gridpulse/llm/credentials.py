"""Credentials in texts: known formats, and strings that look random.

Known formats are regular expressions. Other long strings are judged by two
character Markov models, one of random strings and one of ordinary
identifiers: a string counts as a credential if its characters follow one
another much more as in the first. Only built-in Spark functions are used.
"""

from __future__ import annotations

import json
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")  # in the order in which spans with one start are listed
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_VALUE = 6  # characters of an assigned value
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}", "random": "[A-Za-z0-9+/_-]{20,}"}
MAX_SAMPLES = 20_000  # labelled strings of each kind that one fit reads at most
LEAST_RATIO = 0.5  # mean log-likelihood ratio per character step from which a string counts as random
CODES = 128  # characters are ASCII
BLOCK = 256  # matches that are put together at a time
PHRASE = r"([A-Za-z]{2,}(?:\x20[A-Za-z]{2,}){2,4})"  # words that make up an ordinary path or slug


def _fold(items: Column, start: Column, join) -> Column:
    """Aggregate an array block by block: ``join`` takes the result so far and the next :data:`BLOCK` items.

    Every step that adds to an array or text copies it. Within a block that is
    short, and the whole is copied once for each block only, so texts with many thousand
    matches don't take the square of their number.
    """
    def over(items: Column) -> Column:
        last = F.greatest(F.ceil(F.size(items) / BLOCK).cast("int") - 1, F.lit(0))
        return F.aggregate(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * BLOCK + 1, BLOCK)), start, join)

    # As the variable of a function, the array is computed once and not for each block.
    return F.get(F.transform(F.array(items), over), F.lit(0))


def _steps(text: Column) -> Column:
    """Each pair of neighbouring characters of an ASCII string, as one number."""
    at = lambda i: F.ascii(F.substr(text, i, F.lit(1)))
    return F.transform(F.sequence(F.lit(1), F.length(text) - 1), lambda i: at(i) * CODES + at(i + 1))


def fit_randomness(samples: DataFrame) -> Column:
    """Log-likelihood ratio of every character pair, learned from ``value, random`` (a string and whether it is random).

    Values shorter than two characters, not wholly ASCII, or with a null
    label are left out. The result is one constant array: pairs are counted in
    Spark, and at most 2 x 128 x 128 counts reach the driver.
    """
    usable = samples.filter("random is not null").filter(F.col("value").rlike("^[\\x00-\\x7f]{2,}$"))
    counts = {(r["random"], r["step"]): r["n"] for r in usable.select("random", F.explode(_steps(F.col("value"))).alias("step")).groupBy("random", "step").agg(F.count("*").alias("n")).collect()}
    rows: dict = {}
    for (kind, step), n in counts.items():
        rows[kind, step // CODES] = rows.get((kind, step // CODES), 0) + n
    chance = lambda kind, step: (counts.get((kind, step), 0) + 0.5) / (rows.get((kind, step // CODES), 0) + 0.5 * CODES)
    ratios = [round(log(chance(True, s) / chance(False, s)), 4) for s in range(CODES * CODES)]
    return F.from_json(F.lit(json.dumps(ratios)), "array<double>")


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Training strings from the documents themselves: values of known formats and digests in Base64, long plain words and paths, slugs and numbered names made of plain words.

    Each string counts once, however often the documents have it.
    """
    chosen = lambda df, random: df.select("value", F.lit(random).alias("random")).distinct().orderBy(F.xxhash64("value"), "value").limit(MAX_SAMPLES)
    hits = docs.filter(F.col("text").rlike(f"{PATTERNS['access']}|{PATTERNS['hex']}"))
    known = hits.select(F.explode(F.regexp_extract_all("text", F.lit(f"({PATTERNS['access']}|{PATTERNS['hex']})"))).alias("value"))
    digests = docs.select(F.base64(F.unhex(F.sha2(F.col("doc_id").cast("string"), 256))).alias("value"))
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit("([A-Za-z_-]{12,})"))).alias("value"))
    phrases = docs.select(F.explode(F.regexp_extract_all("text", F.lit(PHRASE))).alias("phrase"), F.xxhash64("phrase").alias("drawn"))
    joined = F.translate("phrase", " ", "/"), F.translate("phrase", " ", "-"), F.translate(F.initcap("phrase"), " ", ""), F.concat(F.translate("phrase", " ", "_"), F.lit("_"), F.pmod("drawn", F.lit(1000)))
    names = phrases.select(F.get(F.array(*joined), F.pmod("drawn", F.lit(len(joined))).cast("int")).alias("value"))
    return chosen(known, True).union(chosen(digests, True)).union(chosen(words, False)).union(chosen(names, False))


def _spans(text: Column, kind: str) -> Column:
    """Where the pattern's leftmost non-overlapping matches lie: what stands between them gives the distances."""
    between = F.split(text, PATTERNS[kind], -1)
    found = F.regexp_extract_all(text, F.lit(f"({PATTERNS[kind]})"), F.lit(1))
    value = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(2)) if kind == "assign" else found
    rank = KINDS.index(kind)
    empty = F.from_json(F.lit("[]"), "array<struct<start:int,rank:int,stop:int,value:string>>")

    def add(done: Column, hit: Column) -> Column:
        start = done["at"] + F.length(hit["0"])
        stop = start + F.length(hit["1"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"), hit["2"].alias("value"))
        return F.struct(stop.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    hits = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("0"), found.alias("1"), value.alias("2"))
    def join(done: Column, block: Column) -> Column:
        more = F.aggregate(block, F.struct(done["at"].alias("at"), empty.alias("spans")), add)
        return F.struct(more["at"].alias("at"), F.concat(done["spans"], more["spans"]).alias("spans"))

    spans = _fold(hits, F.struct(F.lit(0).alias("at"), empty.alias("spans")), join)["spans"]
    return F.when(text.rlike(PATTERNS[kind]), spans).otherwise(empty)


def find_credentials(docs: DataFrame, ratios: Column) -> DataFrame:
    """The documents with a column ``credentials``: their spans by start, as structs ``start, rank, stop, value``.

    Positions count code points, the end is exclusive, and ``rank`` is the
    kind's place in :data:`KINDS`. A null text has none. A random-looking
    string that overlaps a known format isn't listed again. Other columns stay.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.concat(F.filter(_spans(text, "assign"), lambda s: F.length(s["value"]) >= LEAST_VALUE), _spans(text, "access"), _spans(text, "hex"))

    def random(span: Column) -> Column:
        total = F.aggregate(_steps(span["value"]), F.lit(0.0), lambda sum_, step: sum_ + F.get(ratios, step))
        return total >= LEAST_RATIO * (F.length(span["value"]) - 1)

    overlaps = lambda span, others: F.exists(others, lambda o: (o["start"] < span["stop"]) & (span["start"] < o["stop"]))
    docs = docs.withColumn("_known", known).withColumn("_other", _spans(text, "random"))
    more = F.filter("_other", lambda s: ~overlaps(s, F.col("_known")) & random(s))
    return docs.withColumn("credentials", F.array_sort(F.concat("_known", more))).drop("_known", "_other")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["stop"])), ",")


def redact(text: Column, spans: Column, mark: str = "[credential]") -> Column:
    """The text with every span (sorted by start, overlaps allowed) replaced by ``mark``."""
    def step(done: Column, s: Column) -> Column:
        at = F.greatest(done["at"], s["stop"])
        plain = F.substr(done["rest"], F.lit(1), F.greatest(s["start"] - done["at"], F.lit(0)))
        out = F.when(s["start"] >= done["at"], F.concat(done["out"], plain, F.lit(mark))).otherwise(done["out"])
        return F.struct(at.alias("at"), out.alias("out"), F.substr(done["rest"], at - done["at"] + 1, F.length(done["rest"])).alias("rest"))

    def join(done: Column, block: Column) -> Column:
        covered = F.greatest(F.array_max(F.transform(block, lambda s: s["stop"])) - done["at"], F.lit(0))
        begun = F.struct(done["at"].alias("at"), F.lit("").alias("out"), F.substr(text, done["at"] + 1, covered).alias("rest"))
        more = F.aggregate(block, begun, step)
        return F.struct(more["at"].alias("at"), F.concat(done["out"], more["out"]).alias("out"))

    done = _fold(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), join)
    return F.when(F.size(spans) > 0, F.concat(done["out"], F.substr(text, done["at"] + 1, F.length(text)))).otherwise(text)
