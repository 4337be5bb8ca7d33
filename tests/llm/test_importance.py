"""Draws by likeness to a target against a plain Python version, on made-up texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from gridpulse.llm.checksums import REACH, span_checksums
from gridpulse.llm.importance import BUCKETS, draw_like_target

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, most):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % BUCKETS for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, share, least, most, seed):
    found = [(i, *runs(t, most)) for i, t in docs]
    own, aim = Counter(b for *_, r in found for b in r), Counter(b for t in target for b in runs(t, most)[1])
    s, t = sum(own.values()) + BUCKETS, sum(aim.values()) + BUCKETS
    gain = lambda b: math.floor(1000 * math.log((aim[b] + 1) * s / ((own[b] + 1) * t)))
    rows = []
    for i, words, r in found:
        weight = sum(map(gain, r)) // len(r) if r else 0
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, words, len(r), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    enough = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    places = [(*r[:1], *r[2:], k + 1 if k < share * len(enough) // 100 else None) for k, r in enumerate(enough)]
    return places + [(*r[:1], *r[2:], None) for r in rows if r[1] < least]


@pytest.mark.parametrize("most, share, least, seed", [(1, 10, 20, 2024), (3, 55, 2, 7)])
def test_draws(spark, most, share, least, seed):
    random = np.random.default_rng(3)
    words = ["apple", "Berry", "chérie", "日本語", "x1", "É", "delta", "echo"]
    texts = [", ".join(random.choice(words[: 3 + i % 6], random.integers(1, 60))) for i in range(300)]
    # Null, empty, without words, white space of other scripts, words beyond the table's reach, touching words, repeated rows.
    texts += [None, "", "-- !", "a b", "é" * 700 + " " + "z" * (REACH * 3), "end", "start", "same text " * 20, "same text " * 20]
    rows = [(i * 7 % 1000, t, "kept") for i, t in enumerate(texts)] + [(0, texts[0], "kept"), (None, "no id " * 15, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank string").repartition(5)
    target = spark.createDataFrame([("apple apple Berry, benchmark",), (None,), ("x1 echo",)], "text string")
    got = [tuple(r) for r in draw_like_target(docs, target, share, least, most, seed).collect()]
    key = lambda r: tuple((v is None, v or 0) for v in r)
    assert sorted(got, key=key) == sorted(expected([r[:2] for r in rows], [r[0] for r in target.collect()], share, least, most, seed), key=key)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert draw_like_target(docs.limit(0), docs).count() == 0
    assert {r.weight for r in draw_like_target(docs, docs.select("text").limit(0)).collect()} == {0, math.floor(1000 * math.log(10_002 / 20_000))}


def test_checksums_of_spans_of_any_length():
    random = np.random.default_rng(0)
    data = random.integers(0, 256, 20_000, dtype=np.uint8)
    sizes = np.array([1, 2, REACH - 1, REACH, REACH + 1, 2 * REACH, 2 * REACH + 1, 9_999] * 20)
    begins = random.integers(0, 10_000, len(sizes))
    assert span_checksums(data, begins, begins + sizes).tolist() == [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(begins, sizes)]
