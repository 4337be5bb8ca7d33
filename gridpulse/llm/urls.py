"""Judging URLs: fixed rules by host and path, and a character language model for the rest.

Two variable-order Markov models learn which characters follow which in
accepted and in rejected URLs. A URL that no rule decides is rejected when the
second model explains it better, by mean log-likelihood difference per
character, than a calibrated limit allows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.text_arrays import BASE, BYTE_CODES, U64, Texts, chunks, mix

ORDER = 4  # most characters of context
CELL_BITS = 18  # contexts are counted by a hash, so a model never has more than 2**18 cells an order
SMOOTHING = 2.0  # weight of the next shorter context, in occurrences
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
Rule = tuple[str, str, str]  # verdict, host, path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def apply_rules(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct ``rule, verdict``; null if none does.

    A rule fits its host and every subdomain, where the path starts with the rule's.
    """
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = lambda r: ((host == r[1]) | host.endswith("." + r[1])) & path.startswith(r[2])
    found = lambda r: F.struct(F.lit(r[1] + r[2]).alias("rule"), F.lit(r[0]).alias("verdict"))
    return F.coalesce(*[F.when(fits(r), found(r)) for r in ordered])


def _cells(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per order, which characters have so long a context, the context's cell, and that of context and character."""
    codes, place = BYTE_CODES[texts.data], np.arange(len(texts.data)) - np.repeat(texts.starts[:-1], np.diff(texts.starts))
    context = np.zeros(len(codes), U64)
    for order in range(ORDER + 1):
        if order:  # one more character to the left
            context[order:] = context[order:] * U64(BASE) + codes[: len(codes) - order]
        cell = lambda h: (mix(h, order) >> U64(64 - CELL_BITS)).astype(np.int64)
        yield place >= order, cell(context), cell(context * U64(BASE) ^ codes * U64(3))


def fit_url_models(labelled: DataFrame) -> np.ndarray:
    """Counts from ``url, accepted``: for both verdicts and every order, of contexts and of contexts with their next character.

    All labelled URLs are counted, in Spark; the driver gets one row per used
    cell. URLs without a label are left out.
    """
    shape = (2, ORDER + 1, 2, 2**CELL_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int32)
        for batch in batches:
            for verdict in (0, 1):
                for _, texts in chunks(batch.filter(pa.array(batch.column("accepted").to_numpy() == verdict)).column("url")):
                    for order, (deep, context, follow) in enumerate(_cells(texts)):
                        total[verdict, order, 0] += np.bincount(context[deep], minlength=2**CELL_BITS).astype(np.int32)
                        total[verdict, order, 1] += np.bincount(follow[deep], minlength=2**CELL_BITS).astype(np.int32)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used].astype(np.int64))], ["cell", "n"])

    rows = labelled.filter("url is not null and accepted is not null").select("url", F.col("accepted").cast("long"))
    found = rows.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    model = np.zeros(shape, np.float32)
    model.ravel()[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return model


def url_ratio(url: Column, model: np.ndarray) -> Column:
    """Mean log-likelihood difference per character: above 0 if the URL looks accepted; null or empty gives 0."""
    used = np.flatnonzero(model)
    counts, shape = model.ravel()[used], model.shape

    @F.arrow_udf("double")
    def ratio(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cells = np.zeros(shape, np.float32)
        cells.ravel()[used] = counts
        for batch in batches:
            out = [np.zeros(0)]
            for _, texts in chunks(batch):
                chance = np.full((2, len(texts.data)), 1 / 256)
                for order, (deep, context, follow) in enumerate(_cells(texts)):
                    for verdict in (0, 1):
                        better = (cells[verdict, order, 1][follow] + SMOOTHING * chance[verdict]) / (cells[verdict, order, 0][context] + SMOOTHING)
                        chance[verdict] = np.where(deep, better, chance[verdict])
                sums = np.concatenate(([0.0], np.cumsum(np.log(chance[1] / chance[0]))))[texts.starts]
                out.append(np.diff(sums) / np.maximum(np.diff(texts.starts), 1))
            yield pa.array(np.concatenate(out))

    return ratio(url)


def calibrate(scored: DataFrame, most_lost: float = 0.02) -> float:
    """The limit that would reject ``most_lost`` of the accepted URLs, from ``ratio, accepted``; 0 without any."""
    return scored.filter("accepted").agg(F.percentile_approx("ratio", most_lost, 10_000)).first()[0] or 0.0


def contains_any(host: Column, words: tuple[str, ...]) -> Column:
    """Whether a host name contains one of the words."""
    return reduce(lambda a, b: a | b, [host.contains(w) for w in words])
