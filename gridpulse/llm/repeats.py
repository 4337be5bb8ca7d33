"""Removing passages that already stand in an earlier document.

A byte goes if a string of 50 bytes around it also begins in a document with a
smaller id. The corpus is cut by document id into batches of like size in
bytes, however the ids are spread. Every batch yields
the sorted hashes of its 50-byte suffix beginnings, a suffix array as deep as
a match has to be, and batch after batch is scanned against an index family:
sorted levels, of which two of like size are merged as soon as they meet, so
that every entry is merged only a logarithmic number of times. The family is
split by hash over the cluster.

Most suffixes occur once and never enter the index. Any 50-byte string holds at
least one anchor, a 25-byte string chosen by its own content, so strings that
repeat have only anchors that repeat; a first exchange finds those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.text_arrays import U64, Texts, chunks, distinct, span_hashes

MATCH_BYTES, ANCHOR_BYTES = 50, 25
REACH = MATCH_BYTES - ANCHOR_BYTES + 1  # anchor positions within one match
ANCHOR_WIDTH, SUFFIX_WIDTH = 4, 7  # bytes of a hash that are exchanged; anchors only select what to look at
BATCH_BYTES, SHARD_BYTES = 4 << 20, 16 << 20  # text per batch and per shard of the index
ROW_BYTES = 64  # what a document counts beside its text, so that a batch also has few empty ones
COPY_PARTS = 32  # tasks that share the copies of one text


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of every ``width`` neighbours, by their first one."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


class Passages:
    """Some documents' anchors and 50-byte strings, by where they begin."""

    def __init__(self, texts: Texts):
        n, starts = len(texts.data), texts.starts
        self.sums = texts.sums()
        owner = np.repeat(np.arange(len(texts)), np.diff(starts))
        self.owner = owner
        self.whole = owner[: n - MATCH_BYTES + 1] == owner[MATCH_BYTES - 1 :] if n >= MATCH_BYTES else np.zeros(0, bool)
        if not self.whole.any():
            self.anchors, self.keys = np.zeros(0, np.int64), np.zeros(0, U64)
            return
        at = np.arange(n - ANCHOR_BYTES + 1)
        hashes = span_hashes(self.sums, at, at + ANCHOR_BYTES)
        self.lowest = lowest = np.where(self.whole, _slide(hashes, REACH, np.minimum), U64(0))
        edge = np.zeros(REACH - 1, U64)
        self.anchors = np.flatnonzero(_slide(np.concatenate((edge, lowest, edge)), REACH, np.maximum) == hashes)
        self.keys = hashes[self.anchors]

    def repeated(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the strings begin whose own anchor is in ``keys`` (sorted upper parts of hashes), and their hashes."""
        if not len(self.anchors):
            return self.anchors, self.keys
        known = np.full(len(self.whole) + REACH - 1, 2**64 - 1, U64)
        shared = _member(keys, self.keys >> U64(64 - 8 * ANCHOR_WIDTH))
        known[self.anchors[shared]] = self.keys[shared]
        at = np.flatnonzero(self.whole & (_slide(known, REACH, np.minimum) == self.lowest))
        return at, span_hashes(self.sums, at, at + MATCH_BYTES)


def _member(known: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Which of ``asked`` are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(asked), bool)
    return known[np.minimum(np.searchsorted(known, asked), len(known) - 1)] == asked


def _packed(hashes: np.ndarray, width: int) -> bytes:
    """The upper ``width`` bytes of each hash."""
    return (hashes >> U64(64 - 8 * width)).view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpacked(data: pa.Buffer | bytes, width: int) -> np.ndarray:
    part = np.frombuffer(data, np.uint8).reshape(-1, width)
    return np.hstack((part, np.zeros((len(part), 8 - width), np.uint8))).view(U64).ravel()


def _by_shard(hashes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that puts hashes of one shard together, the shards that have any, and how many each has."""
    shard = (hashes % U64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    shard = shard[order]
    begins = np.flatnonzero(np.concatenate((np.ones(min(1, len(shard)), bool), shard[1:] != shard[:-1])))
    return order, shard[begins], np.diff(begins, append=len(shard))


def _cut_up(data: bytes, ends: np.ndarray) -> pa.Array:
    """Binary values that lie end to end in ``data``."""
    offsets = np.concatenate(([0], ends)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _bit_places(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where bits stand if each group of them begins with a new byte, and where the groups' bytes end."""
    ends = np.cumsum(-(-sizes // 8))
    skipped = 8 * np.concatenate(([0], ends[:-1])) - (np.cumsum(sizes) - sizes) if len(sizes) else sizes
    return np.arange(sizes.sum()) + np.repeat(skipped, sizes), ends


def _sharded(batch: int, hashes: np.ndarray, shards: int, width: int) -> pa.Table:
    """Sorted distinct hashes of a batch, as one row for each shard of the index that gets any.

    The shard follows from the whole hash, so the shard and the bytes kept
    tell more than those bytes alone.
    """
    order, used, sizes = _by_shard(hashes, shards)
    data = _cut_up(_packed(hashes[order], width), np.cumsum(sizes) * width)
    return pa.table({"batch": pa.array(np.full(len(used), batch)), "shard": pa.array(used), "data": data})


def _answers(hashes: np.ndarray, shards: int, notes: pa.Table, base: int) -> np.ndarray:
    """The shards' bits for the hashes that a batch sent them; their notes are numbered from ``base`` on."""
    order, _, sizes = _by_shard(hashes, shards)
    number = notes.column("shard").to_numpy() - base
    mine = np.flatnonzero((number >= 0) & (number < shards))
    data = b"".join(notes.column("data").take(pa.array(mine[np.argsort(number[mine])])).to_pylist())
    out = np.zeros(len(hashes), bool)
    out[order] = np.unpackbits(np.frombuffer(data, np.uint8))[_bit_places(sizes)[0]]
    return out


class Levels:
    """A family of sorted arrays whose sizes fall geometrically."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def scan(self, hashes: np.ndarray) -> np.ndarray:
        """Which of these sorted hashes the family holds."""
        found = np.zeros(len(hashes), bool)
        for level in self.levels:
            found |= _member(level, hashes)
        return found

    def add(self, hashes: np.ndarray) -> None:
        """A new batch of sorted hashes; levels merge while the last is at least half as large as the one before."""
        self.levels.append(hashes)
        while len(self.levels) > 1 and 2 * len(self.levels[-1]) >= len(self.levels[-2]):
            last = self.levels.pop()
            self.levels[-1] = np.sort(np.concatenate((self.levels[-1], last)), kind="stable")


def batch_begins(docs: DataFrame, most: int) -> tuple[np.ndarray, int]:
    """The smallest id of each batch of about ``most`` bytes or one long document, and the bytes of all texts."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """First id, bytes and weight of short stretches of rows sorted by id."""
        for batch in batches:
            if len(batch):
                ids, sizes = (column.to_numpy() for column in batch.columns)
                weights = sizes + ROW_BYTES
                number = (np.cumsum(weights) - weights) // max(1, most // 8)
                at = np.flatnonzero(np.r_[True, number[1:] != number[:-1]])
                yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(np.add.reduceat(sizes, at)), pa.array(np.add.reduceat(weights, at))], ["begin", "size", "weight"])

    sizes = docs.select("doc_id", F.octet_length("text").cast("long").alias("size"))
    found = sizes.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(pieces, "begin long, size long, weight long").collect()
    begins, filled = [], 0
    for begin, _, weight in sorted(found):
        if not begins or filled + weight > most:
            begins.append(begin)
            filled = 0
        filled += weight
    return np.array(begins, np.int64), sum(size for _, size, _ in found)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document of ``doc_id, text`` without the passages that documents with smaller ids have.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``: size in UTF-8 bytes,
    removed bytes and unbroken runs of them, and the remaining bytes. A null
    text is empty; rows without a doc_id are left out; rows with one doc_id
    don't count as earlier than each other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).filter("doc_id is not null")
    begins, size = batch_begins(docs, BATCH_BYTES)
    shards = 1 + size // SHARD_BYTES

    @F.arrow_udf("long")
    def batch_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(begins, ids.to_numpy(zero_copy_only=False), "right") - 1)

    batch = batch_of("doc_id")
    texts = docs.select(batch.alias("batch"), "doc_id", "text")
    parcel = "batch long, shard long, data binary"

    def anchors(table: pa.Table) -> pa.Table:
        keys = [Passages(t).keys for _, t in chunks(table.column("text"))]
        return _sharded(table.column("batch")[0].as_py(), distinct(np.concatenate(keys)), shards, ANCHOR_WIDTH) if len(table) else table

    def shared_anchors(table: pa.Table) -> pa.Table:
        """Back to each batch: one bit for each of its anchors, set if another batch has it too."""
        parts = table.column("data").to_pylist()
        sent = _unpacked(b"".join(parts), ANCHOR_WIDTH)
        keys = np.sort(sent)
        twice = distinct(keys[1:][keys[1:] == keys[:-1]])
        places, ends = _bit_places(np.array([len(p) // ANCHOR_WIDTH for p in parts]))
        bits = np.zeros(8 * ends[-1], bool)
        bits[places] = _member(twice, sent)
        return table.set_column(2, "data", _cut_up(np.packbits(bits).tobytes(), ends))

    def earlier(table: pa.Table) -> pa.Table:
        """Back to each batch: one bit for each of its suffixes, set if an earlier batch has it."""
        order = np.argsort(table.column("batch").to_numpy())
        family, bits = Levels(), [b""] * len(order)
        for i in order:
            hashes = _unpacked(table.column("data")[int(i)].as_buffer(), SUFFIX_WIDTH)
            found = family.scan(hashes)
            family.add(hashes[~found])
            bits[i] = np.packbits(found).tobytes()
        return table.set_column(2, "data", pa.array(bits, pa.binary()))

    def candidates(table: pa.Table, notes: pa.Table):
        """The batch's documents by id, and all their strings that may repeat: document, place and hash."""
        table = table.sort_by("doc_id")
        ids = table.column("doc_id").to_numpy()
        kind = notes.column("shard").to_numpy()
        copied = [_unpacked(notes.column("data")[int(i)].as_buffer(), 8).view(np.int64) for i in np.flatnonzero(kind == COPIES)]
        copies = np.isin(ids, np.concatenate([np.zeros(0, np.int64), *copied]))
        pieces = [(row, t, Passages(t)) for row, t in chunks(table.column("text"))]
        # Anchors also repeat if two documents of this batch have them.
        own = np.sort(np.concatenate([distinct_by_owner(p) for _, _, p in pieces]))
        sent = distinct(np.concatenate([p.keys for _, _, p in pieces]))
        shared = sent[_answers(sent, shards, notes, ANCHORS)] >> U64(64 - 8 * ANCHOR_WIDTH)
        keys = distinct(np.concatenate([own[1:][own[1:] == own[:-1]], shared]))
        found = []
        for row, _, p in pieces:
            at, hashes = p.repeated(keys)
            doc = row + p.owner[at]
            new = ~copies[doc]
            found.append((at[new], doc[new], hashes[new]))
        return table, ids, copies, pieces, found

    def suffixes(table: pa.Table, notes: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({"batch": pa.array([], pa.int64()), "shard": pa.array([], pa.int64()), "data": pa.array([], pa.binary())})
        *_, found = candidates(table, notes)
        return _sharded(table.column("batch")[0].as_py(), distinct(np.concatenate([f[2] for f in found])), shards, SUFFIX_WIDTH)

    def cut(table: pa.Table, notes: pa.Table) -> pa.Table:
        table, ids, copies, pieces, found = candidates(table, notes)
        hashes, first = distinct(np.concatenate([f[2] for f in found])), None
        # Strings that an earlier batch has, then for each the first document here that has it.
        before = _answers(hashes, shards, notes, 0)
        first = np.full(len(hashes), np.iinfo(np.int64).max)
        place = [np.searchsorted(hashes, f[2]) for f in found]
        for at, (_, doc, _) in zip(place, found):
            np.minimum.at(first, at, ids[doc])
        out = []
        for (row, texts, p), at, (begin, doc, _) in zip(pieces, place, found):
            begin = begin[before[at] | (first[at] < ids[doc])]
            cover = np.bincount(begin, minlength=len(texts.data) + MATCH_BYTES + 1)
            cover[MATCH_BYTES:] -= np.bincount(begin, minlength=len(texts.data) + MATCH_BYTES + 1)[:-MATCH_BYTES]
            gone = np.cumsum(cover)[: len(texts.data)] > 0
            sizes = np.diff(texts.starts)
            gone |= np.repeat(copies[row : row + len(texts)] & (sizes >= MATCH_BYTES), sizes)
            begins = gone & np.concatenate(([True], ~gone[:-1]))[: len(gone)]
            begins[texts.starts[:-1][sizes > 0]] = gone[texts.starts[:-1][sizes > 0]]
            for i, (a, b) in enumerate(zip(texts.starts[:-1].tolist(), texts.starts[1:].tolist())):
                out.append((int(ids[row + i]), b - a, int(gone[a:b].sum()), int(begins[a:b].sum()), texts.data[a:b][~gone[a:b]].tobytes()))
        kinds = [pa.int64()] * 4 + [pa.binary()]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        return pa.table([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], names)

    def distinct_by_owner(p: Passages) -> np.ndarray:
        """Each document's anchors once."""
        short = p.keys >> U64(64 - 8 * ANCHOR_WIDTH)
        order = np.lexsort((short, p.owner[p.anchors])) if len(p.anchors) else np.zeros(0, np.int64)
        keys, owner = short[order], p.owner[p.anchors[order]] if len(order) else order
        return keys[np.concatenate((np.ones(min(1, len(keys)), bool), (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])))]

    # Whole copies of an earlier document need no search.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS))
    digests = docs.select("doc_id", batch.alias("batch"), F.md5("text").alias("digest"), part.alias("part"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).filter("first_id < last_id")
    firsts = firsts.select("digest", "first_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(COPY_PARTS - 1).cast("long"))).alias("part"))
    copies = digests.join(firsts, ["digest", "part"]).filter("doc_id > first_id").groupBy("batch").agg(F.collect_list("doc_id").alias("ids"))
    copies = copies.select("batch", F.lit(COPIES).cast("long").alias("shard"), F.unhex(F.array_join(F.transform("ids", _little_endian), "")).alias("data"))

    by_batch = texts.groupBy("batch")
    again = by_batch.applyInArrow(anchors, parcel).groupBy("shard").applyInArrow(shared_anchors, parcel)
    notes = again.withColumn("shard", F.col("shard") + ANCHORS).union(copies)
    known = by_batch.cogroup(notes.groupBy("batch")).applyInArrow(suffixes, parcel).groupBy("shard").applyInArrow(earlier, parcel)
    return by_batch.cogroup(notes.union(known).groupBy("batch")).applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


# Numbers of the notes to a batch: answers on suffixes count from 0, those on anchors from ANCHORS.
ANCHORS, COPIES = -(1 << 40), -1


def _little_endian(number):
    """A 64-bit number as the hexadecimal digits of its bytes, lowest first."""
    digits = F.lpad(F.hex(number), 16, "0")
    return F.concat(*[F.substring(digits, 15 - 2 * i, 2) for i in range(8)])
