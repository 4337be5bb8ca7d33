"""SimHash fingerprints, and finding those that differ in a few bits only.

Every term of a text, weighted by its length, votes on each of 128 bits with
the bits of its own hash. Texts that share most terms get fingerprints that
differ in few bits. Only built-in Spark functions are used.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HALVES = ("high", "low")  # two 64-bit hashes make one fingerprint
BITS = 128
# A term is a word with the one after it; the second is only looked at, so that it begins the next term.
TERM = r"(?=([^\x20\x09-\x0D]+(?:[\x20\x09-\x0D]+[^\x20\x09-\x0D]+)?))[^\x20\x09-\x0D]+"
MOST_WEIGHT = 12


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the fingerprint of each row's ``text`` as two numbers, ``high`` and ``low``.

    The keys must identify a row. A null text, or one without words, gets 0
    for both. Each sum counts the votes for two bits, 32 places apart, so
    128 votes take 64 sums, made before anything is shuffled.
    """
    terms = texts.select(*keys, F.explode_outer(F.regexp_extract_all("text", F.lit(TERM))).alias("term"))
    weight = F.when(F.col("term").isNull(), 0).otherwise(F.least(F.length("term"), F.lit(MOST_WEIGHT)))
    hashed = terms.select(*keys, weight.cast("long").alias("weight"), F.xxhash64("term").alias("high"), F.xxhash64("term", F.lit(1)).alias("low"))
    pair = F.lit(1 | 1 << 32)
    votes = [F.sum(F.shiftrightunsigned(half, bit).bitwiseAND(pair) * F.col("weight")).alias(f"{half}{bit}") for half in HALVES for bit in range(32)]
    voted = hashed.groupBy(*keys).agg(F.sum("weight").alias("all"), *votes)

    def bits(half: str) -> Column:
        set_ = lambda votes, place: F.when(votes * 2 > F.col("all"), F.lit(1 << place if place < 63 else -(1 << 63))).otherwise(F.lit(0))
        parts = [set_(F.col(f"{half}{b}").bitwiseAND(F.lit(2**32 - 1)), b) for b in range(32)] + [set_(F.shiftrightunsigned(f"{half}{b}", 32), b + 32) for b in range(32)]
        return reduce(Column.bitwiseOR, parts).alias(half)

    return voted.select(*keys, *map(bits, HALVES))


def as_text(high: Column, low: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def differing_bits(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def likeness(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Estimated cosine similarity of two texts' terms, 0 to 1."""
    return F.greatest(F.cos(differing_bits(a, b) * F.pi() / BITS), F.lit(0.0))


def within_radius(queries: DataFrame, others: DataFrame, radius: int, spare: int = 2) -> DataFrame:
    """All pairs of a query's and another fingerprint that differ in at most ``radius`` bits.

    Both sides have ``high, low``; returns ``high, low, other_high, other_low,
    differing``, once for each pair of different values. The bits are cut into
    ``radius + spare`` blocks: at least ``spare`` of them are equal in such a
    pair, so there is one table for every choice of ``spare`` blocks, with
    those blocks in front as its key. Rows with nulls find nothing.
    """
    count = radius + spare
    edges = [round(i * BITS / count) for i in range(count + 1)]

    def block(i: int) -> Column:
        parts = []
        for start, half in ((0, "low"), (64, "high")):
            first, last = max(edges[i], start) - start, min(edges[i + 1], start + 64) - start
            if first < last:
                parts.append(F.shiftrightunsigned(half, first).bitwiseAND(F.lit(2 ** (last - first) - 1 if last - first < 64 else -1)))
        return F.struct(*[p.alias(f"b{n}") for n, p in enumerate(parts)])

    tables = [F.xxhash64(F.lit(n), *map(block, chosen)) for n, chosen in enumerate(combinations(range(count), spare))]
    keyed = lambda df: df.select(*HALVES).na.drop().distinct().withColumn("key", F.explode(F.array(*tables)))
    others = keyed(others).withColumnsRenamed({h: f"other_{h}" for h in HALVES})
    differing = differing_bits((F.col("high"), F.col("low")), (F.col("other_high"), F.col("other_low")))
    return keyed(queries).join(others, "key").withColumn("differing", differing).filter(F.col("differing") <= radius).drop("key").distinct()
