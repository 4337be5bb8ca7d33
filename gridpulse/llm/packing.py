"""Packing documents into training sequences, related documents next to each other.

Every document gets a point in a few dimensions, a random projection of its
hashed word counts, and the point's place on a Hilbert curve. Documents are
sorted along the curve over the whole cluster, and each task lays its stretch
of the curve end to end and cuts it into full sequences.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gridpulse.llm.text_arrays import U64, Texts, chunks, mix, span_hashes

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
DIMENSIONS, LEVELS = 4, 8  # of the curve: 8 bits in each of 4 dimensions
WORD_EDGE = re.compile(r"\s\S|\S\s")
# What byte-level encoding splits a text into before it merges bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _points(texts: Texts) -> np.ndarray:
    """Each text's projection, in whole steps from 0 to 2**LEVELS - 1 per dimension."""
    begins, ends, first = texts.words()
    hashes = mix(span_hashes(texts.sums(lower=True), begins, ends), 3)
    total = np.zeros((DIMENSIONS, len(hashes) + 1), np.int64)
    for d in range(DIMENSIONS):  # every word counts +1 or -1 in each dimension
        np.cumsum(((hashes >> U64(d)) & U64(1)).view(np.int64) * 2 - 1, out=total[d, 1:])
    scaled = (total[:, first[1:]] - total[:, first[:-1]]) / np.sqrt(np.maximum(np.diff(first), 1))
    return np.clip((scaled + 8) * 2**LEVELS / 16, 0, 2**LEVELS - 1).astype(np.int64)


def hilbert_keys(points: np.ndarray, levels: int) -> np.ndarray:
    """Place on the Hilbert curve of points given as rows of coordinates, one row per dimension."""
    x = points.copy()
    dims = len(x)
    bit = 1 << (levels - 1)
    while bit > 1:  # undo the turns of each level's cells
        low = bit - 1
        for d in range(dims):
            high = (x[d] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(high, low, swap)
            x[d] ^= swap
        bit >>= 1
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    turn = np.zeros_like(x[0])
    bit = 1 << (levels - 1)
    while bit > 1:
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for level in reversed(range(levels)):
        for d in range(dims):
            key = key << 1 | (x[d] >> level) & 1
    return key


@F.arrow_udf(LongType())
def curve_place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Place of each text on the curve; null counts as empty."""
    for batch in batches:
        yield pa.array(np.concatenate([np.zeros(0, np.int64), *(hilbert_keys(_points(texts), LEVELS) for _, texts in chunks(batch))]))


def _byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TextTokens:
    """Token ids of texts, by a tokenizer file.

    If a byte-level vocabulary is numbered in the order of its merges, as most
    are, a second encoder gives the same ids in a quarter of the time. It is
    slow only on pieces of many thousand characters; texts that may hold one,
    and other vocabularies, go through the tokenizer itself.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.quick = self._quick(json.loads(self.tokenizer.to_str()))

    @staticmethod
    def _quick(file: dict) -> tiktoken.Encoding | None:
        model, split, added = file["model"], file["pre_tokenizer"] or {}, file["added_tokens"]
        plain_split = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        if model["type"] != "BPE" or file["normalizer"] or not plain_split or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            return None
        special = {t["content"]: t["id"] for t in added}
        merged = [model["vocab"]["".join(pair)] for pair in model["merges"]]
        if merged != sorted(merged) or len(merged) + 256 != len(model["vocab"].keys() - special.keys()):
            return None
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        return tiktoken.Encoding("file", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers, low byte first."""
        if self.quick and all(WORD_EDGE.search(text, at, at + 1000) for at in range(0, len(text) - 1000, 1000)):
            return self.quick.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def text_tokens(path: str) -> TextTokens:
    """One per Python worker, so that later tasks needn't load the file again."""
    return TextTokens(path)


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Sequences of at most 2048 tokens from ``doc_id, text`` (null text: empty).

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids`` (32-bit integers, low byte first),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence. Every document
    ends with token 1 and is cut where a sequence is full. What is left at the
    end of a task is cut into sequences whose lengths are powers of two, so no
    sequence needs padding. ``tokenizer_file`` must be readable on every executor.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = text_tokens(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []  # pieces of the sequence that isn't full yet
        filled = 0

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*pieces), kinds)], names)

        for batch in batches:
            for at in range(0, len(batch), 256):
                part, done = batch.slice(at, 256), []
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = tokens.ids(text or "") + END_TOKEN.to_bytes(4, "little")
                    count, start = len(ids) // 4, 0
                    while start < count:
                        length = min(count - start, SEQUENCE_TOKENS - filled)
                        waiting.append((doc, start, length, ids[4 * start : 4 * (start + length)], count, sequence, filled))
                        start, filled = start + length, filled + length
                        if filled == SEQUENCE_TOKENS:
                            done += waiting
                            waiting, filled, sequence = [], 0, sequence + 1
                if done:
                    yield rows(done)
        done, size, room = [], 0, 0
        for doc, start, length, ids, count, _, _ in waiting:
            while length:
                if room == 0:
                    sequence, size = sequence + 1, 1 << (filled.bit_length() - 1)
                    room, filled = size, filled - size
                take = min(length, room)
                done.append((doc, start, take, ids[: 4 * take], count, sequence, size - room))
                start, length, ids, room = start + take, length - take, ids[4 * take :], room - take
        if done:
            yield rows(done)

    placed = docs.select(F.col("doc_id").cast("long"), "text", curve_place("text").alias("place"))
    along = placed.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    return along.mapInArrow(pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
