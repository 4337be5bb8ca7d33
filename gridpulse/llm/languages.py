"""The language of a text, from its character n-grams.

The model is multinomial logistic regression over TF-IDF weights of hashed
n-grams. It is fitted by follow-the-regularised-leader with an elastic-net
penalty, which leaves most weights at zero, and a temperature fitted on rows
that it hasn't seen brings its scores near the share of right answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.llm.text_arrays import IS_APART, LOWER, U64, Texts, chunks, distinct, run_hashes

FEATURE_BITS = 18
LONGEST = 4  # characters of an n-gram
ROWS_PER_LANGUAGE = 2_000  # labelled rows of each language that one fit reads at most, chosen by a hash of their id
LEAST_ROWS = 3  # training rows that must hold a feature before it gets a weight
PASSES = 3
SCALE = 30  # of term frequencies, which are small shares of a text
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.05, 0.1
UNKNOWN = "und"  # for texts without any letter
IS_APART = IS_APART.copy()
IS_APART[[*range(0x20), *range(0x30, 0x3A), 0x7F]] = True  # digits and control characters tell no language


class LanguageModel(NamedTuple):
    """Weights by feature and language, for term frequencies: the IDF is already in them."""

    languages: list[str]
    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def n_grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Feature number of every run of 1 to :data:`LONGEST` characters, and the text it is from.

    Letters count in lower case (A-Z), and whatever lies between words counts as one space.
    """
    data = np.where(IS_APART[texts.data], np.uint8(0x20), LOWER[texts.data])
    blank, begins = data == 0x20, np.zeros(len(data) + 1, bool)
    begins[texts.starts] = True
    kept = ~blank | np.r_[True, ~blank[:-1]][: len(data)] | begins[:-1]
    first = kept & ((data & 0xC0) != 0x80)  # of a character
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.starts))[first]
    codes = np.frombuffer(data[kept].tobytes().decode().encode("utf-32-le"), np.uint32).astype(U64)
    found, owners = [], []
    for length in range(1, LONGEST + 1):
        inside = owner[length - 1 :] == owner[: max(0, len(owner) - length + 1)]
        found.append((run_hashes(codes, length)[inside] >> U64(64 - FEATURE_BITS)).astype(np.int64))
        owners.append(owner[: len(inside)][inside])
    return np.concatenate(found), np.concatenate(owners)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a task each feature occurs; feature -1 counts the texts."""
    total, rows = np.zeros(2**FEATURE_BITS, np.int64), 0
    for batch in batches:
        for _, texts in chunks(batch.column("text")):
            features, owner = n_grams(texts)
            total += np.bincount(distinct(owner << FEATURE_BITS | features) & (2**FEATURE_BITS - 1), minlength=2**FEATURE_BITS)
            rows += len(texts)
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, found]), pa.array(np.r_[rows, total[found]])], ["feature", "texts"])


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """IDF of every feature, over all rows' ``text``. Only one number per feature reaches the driver."""
    counts = docs.select("text").mapInArrow(_document_counts, "feature long, texts long").groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    found = np.zeros(2**FEATURE_BITS + 1)
    found[counts.column("feature").to_numpy()] = counts.column("texts").to_numpy()
    return np.log((found[-1] + 1) / (found[:-1] + 1)) + 1


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """What to divide logits by so that the labels are likeliest."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.2, 20, 93)
    losses = [-np.log(np.maximum(_softmax(logits / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in tried]
    return float(tried[int(np.argmin(losses))])


def _fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of ``size`` features and the bias (last row), for ``count`` languages."""
    l1 = np.append(np.full(size, L1), 0.0)[:, None]
    z, n, w = (np.zeros((size + 1, count)) for _ in range(3))
    wanted = np.eye(count)
    for _ in range(PASSES):
        for (features, values), label in zip(rows, labels):
            slope = values[:, None] * (_softmax(values @ w[features]) - wanted[label])
            more = n[features] + slope * slope
            zf = z[features] + slope - (np.sqrt(more) - np.sqrt(n[features])) / ALPHA * w[features]
            z[features], n[features] = zf, more
            least = l1[features]
            w[features] = -(zf - np.sign(zf) * least) * (np.abs(zf) > least) / ((BETA + np.sqrt(more)) / ALPHA + L2)
    return w[:-1], w[-1]


def _chosen(labelled: DataFrame) -> DataFrame:
    """``doc_id, lang`` of the :data:`ROWS_PER_LANGUAGE` rows of each language that come first by a hash of their id.

    Hashes are spread evenly over 0 to 1, so a common language's rows are first
    cut down to about twice as many as are wanted, before they meet in one task.
    """
    rows = labelled.select("doc_id", "lang", (F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53).alias("place"))
    counts = rows.groupBy("lang").agg((2 * ROWS_PER_LANGUAGE / F.count("*")).alias("enough"))
    near = rows.join(F.broadcast(counts), "lang").filter(F.col("place") <= F.col("enough"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("place", "doc_id"))
    return near.withColumn("row", first).filter(F.col("row") <= ROWS_PER_LANGUAGE).select("doc_id", "lang").distinct()


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """A model learned from ``doc_id, text, lang``; rows with a null language are left out.

    The IDF counts all rows. The weights come from :data:`ROWS_PER_LANGUAGE`
    rows of each language at most, so languages count alike however common
    they are; one in five of those rows sets the temperature only. Without any
    labelled row, the model knows no language.
    """
    labelled = labelled.filter("lang is not null")
    idf = inverse_frequencies(labelled)
    sample = labelled.select("doc_id", "text").join(F.broadcast(_chosen(labelled)), "doc_id")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            for row, texts in chunks(batch.column("text")):
                features, owner = n_grams(texts)
                keys, counts = np.unique(owner << FEATURE_BITS | features, return_counts=True)
                cuts = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
                for a, b in zip(cuts, cuts[1:]):
                    found = keys[a:b] & (2**FEATURE_BITS - 1)
                    rows.append((found.astype(np.int32), (SCALE * idf[found] * counts[a:b] / max(1, counts[a:b].sum())).astype(np.float32)))
                labels += batch.column("lang").slice(row, len(texts)).to_pylist()
        languages = sorted(set(labels))
        labels = np.searchsorted(languages, labels) if labels else np.zeros(0, int)
        common = np.zeros(2**FEATURE_BITS, np.int64)
        for found, _ in rows:
            common[found] += 1
        known = np.flatnonzero(common >= LEAST_ROWS)
        # The bias is one more feature, present in every row and never pushed to zero.
        kept = [common[found] >= LEAST_ROWS for found, _ in rows]
        rows = [(np.append(np.searchsorted(known, found[k]), len(known)), np.append(values[k], 1)) for (found, values), k in zip(rows, kept)]
        unseen = np.arange(len(rows)) % 5 == 4
        weights, bias = _fit([r for r, u in zip(rows, unseen) if not u], labels[~unseen], len(known), len(languages))
        whole = np.vstack([weights, bias])
        logits = np.array([values @ whole[found] for (found, values), u in zip(rows, unseen) if u])
        temperature = _temperature(logits, labels[unseen])
        used = np.flatnonzero(weights.any(axis=1))
        table = np.vstack([weights[used] * SCALE * idf[known[used], None], bias])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(known[used], -1)), pa.array(list(table), pa.list_(pa.float64())),
             pa.array([None] * len(used) + [languages], pa.list_(pa.string())), pa.array([temperature] * (len(used) + 1))],
            ["feature", "weights", "languages", "temperature"])

    schema = "feature long, weights array<double>, languages array<string>, temperature double"
    rows = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id").mapInArrow(fit, schema).toArrow()
    if not rows.num_rows:
        return LanguageModel([], np.zeros(0, int), np.zeros((0, 0)), np.zeros(0), 1.0)
    last = rows.num_rows - 1
    languages = rows.column("languages")[last].as_py()
    table = np.array(rows.column("weights").to_pylist()).reshape(-1, len(languages))
    return LanguageModel(languages, rows.column("feature").to_numpy()[:-1], table[:-1], table[-1], rows.column("temperature")[last].as_py())


def predict_language(text: Column, model: LanguageModel) -> Column:
    """The likeliest ``lang`` of a text and its probability ``score``, as a struct.

    A null text, or one without a letter of any script, gets :data:`UNKNOWN`
    and score 0; so does every text if the model knows no language.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        place = np.zeros(2**FEATURE_BITS, np.int32)  # 0: no weight
        place[model.features] = np.arange(1, len(model.features) + 1)
        weights = np.vstack([np.zeros(len(model.languages)), model.weights])
        names = np.array(model.languages, object)
        for batch in batches:
            chosen, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
            for _, texts in chunks(batch):
                features, owner = n_grams(texts)
                total = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
                at = place[features]
                known = np.flatnonzero(at)
                at, owner = at[known], owner[known]
                logits = np.stack([np.bincount(owner, w[at], len(texts)) for w in weights.T], axis=1) / total[:, None] + model.bias
                shares = _softmax(logits / model.temperature)
                chosen.append(shares.argmax(axis=1))
                scores.append(shares.max(axis=1))
            yield pa.StructArray.from_arrays([pa.array(names[np.concatenate(chosen)], pa.string()), pa.array(np.concatenate(scores))], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown) if model.languages else unknown
