"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

The model is logistic regression fitted by FTRL-proximal: every feature has a
learning rate of its own, and an L1 penalty leaves most weights at zero. What
remains is a small table that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.text_arrays import BASE, IS_APART, U64, Texts, chunks, distinct, mix, span_hashes

FEATURE_BITS = 24
MAX_TRAINING_ROWS = 16_000  # labelled rows that one fit reads at most, chosen by a hash of their id
LEAST_ROWS = 3  # training rows that must hold a feature before it gets a weight
STEM_BYTES = 5  # the beginning of a longer word is a feature too, so that its inflected forms share a weight
PASSES = 5
SURE = 0.01  # rows whose score is this close to their label don't change the weights
ALPHA, BETA, L1, L2 = 1.0, 1.0, 2.0, 1.0


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of words, their stems, word pairs and pairs with one word left out, and the text each is from."""
    begins, ends, first = texts.words(IS_APART)
    sums = texts.sums(lower=True)
    words = span_hashes(sums, begins, ends)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    long = ends - begins > STEM_BYTES
    found, owners = [mix(words, 1), mix(span_hashes(sums, begins[long], begins[long] + STEM_BYTES), 4)], [owner, owner[long]]
    for apart in (1, 2):
        inside = owner[apart:] == owner[:-apart]
        found.append(mix(words[:-apart] * U64(BASE) + words[apart:], 1 + apart)[inside])
        owners.append(owner[apart:][inside])
    return (np.concatenate(found) >> U64(64 - FEATURE_BITS)).astype(np.int32), np.concatenate(owners)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """FTRL-proximal over all rows of one task, several times; returns the weights that aren't zero."""
    rows, labels = [], []
    for batch in batches:
        for row, texts in chunks(batch.column("text")):
            features, owner = _features(texts)
            keys = distinct(owner.astype(np.int64) << FEATURE_BITS | features)
            cuts = np.searchsorted(keys, np.arange(1, len(texts)) << FEATURE_BITS)
            rows += np.split((keys & (2**FEATURE_BITS - 1)).astype(np.int32), cuts)
            labels += batch.column("label").slice(row, len(texts)).to_pylist()
    common = np.zeros(2**FEATURE_BITS, np.uint16)
    for features in rows:
        common[features] += common[features] < LEAST_ROWS
    known = np.flatnonzero(common >= LEAST_ROWS)
    rows = [np.searchsorted(known, features[common[features] >= LEAST_ROWS]) for features in rows]
    # The bias is one more feature, present in every row and never pushed to zero.
    rows = [np.append(features, len(known)) for features in rows]
    l1 = np.append(np.full(len(known), L1), 0.0)
    z, n, w = np.zeros(len(l1)), np.zeros(len(l1)), np.zeros(len(l1))
    for _ in range(PASSES):
        for features, label in zip(rows, labels):
            slope = 1 / (1 + np.exp(-np.clip(w[features].sum(), -30, 30))) - label
            if abs(slope) < SURE:
                continue
            nf = n[features]
            more = nf + slope * slope
            zf = z[features] + slope - (np.sqrt(more) - np.sqrt(nf)) / ALPHA * w[features]
            z[features], n[features] = zf, more
            least = l1[features]
            w[features] = -(zf - np.sign(zf) * least) * (np.abs(zf) > least) / ((BETA + np.sqrt(more)) / ALPHA + L2)
    kept = np.flatnonzero(w[:-1])
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.r_[-1, known[kept]]), pa.array(np.r_[w[-1], w[kept]])], ["feature", "weight"])


def fit_toxicity(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Weights learned from ``doc_id, text, label`` (0 or 1; rows with a null label are left out).

    Reads at most :data:`MAX_TRAINING_ROWS` rows. Returns the sorted numbers of
    the features with a weight, and the weights; feature -1 is the bias.
    """
    rows = labelled.filter("label is not null").select("text", F.col("label").cast("double"), F.xxhash64("doc_id").alias("at"))
    model = rows.repartition(1).sortWithinPartitions("at").mapInArrow(_fit, "feature long, weight double").toArrow()
    return model.column("feature").to_numpy(), model.column("weight").to_numpy()


def toxicity_score(text: Column, model: tuple[np.ndarray, np.ndarray]) -> Column:
    """Score of a text: 0 to 1, higher for likelier toxic text. Null counts as empty."""
    features, weights = model
    features = features.astype(np.int32)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weighty = np.zeros(2**FEATURE_BITS, bool)
        weighty[features[1:]] = True
        for batch in batches:
            scores = [np.zeros(0)]
            for _, texts in chunks(batch):
                found, owner = _features(texts)
                hits = np.flatnonzero(weighty[found])
                keys = distinct(owner[hits].astype(np.int64) << FEATURE_BITS | found[hits])
                of = weights[np.searchsorted(features, (keys & (2**FEATURE_BITS - 1)).astype(np.int32))]
                total = weights[0] + np.bincount(keys >> FEATURE_BITS, of, len(texts))
                scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            yield pa.array(np.concatenate(scores))

    return score(text)


def training_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with their toxicity label, :data:`MAX_TRAINING_ROWS` at most, the same ones each time."""
    chosen = labels.select("doc_id", F.col("toxic").alias("label")).filter("doc_id is not null and label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_ROWS)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def held_out() -> Column:
    """Whether a document is kept out of training: one in three, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
