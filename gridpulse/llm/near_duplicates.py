"""Groups of near-duplicate documents, by similarity sketches and exact confirmation.

Documents are linked when the sets of their five-word shingles have a Jaccard
similarity of 0.75 or more; a group is everything reachable by links. A sketch
is cut into bands, and documents that agree in a whole band are candidates.
Within a band's bucket the documents are ordered by a further sketch value, so
that similar ones stand together, and each is first compared with a few
neighbours, which joins most of every group at a cost that follows the number
of documents. Whatever still shares a bucket without sharing a group is then
compared pair by pair: short parity sketches, spread over the cluster in
bounded cells, rule out pairs that can't be similar enough, and the others are
compared by their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.components import connected_components
from gridpulse.llm.sketches import band_keys, shingle_sets, similarity_sketch
from gridpulse.llm.storage import stored
from gridpulse.llm.text_arrays import U64, chunks

SIMILARITY_PERCENT = 75
BINS, BAND_ROWS = 256, 5  # 51 bands: a pair at the threshold shares none with a chance of about one in a million
NEIGHBOURS = 3
ORDER = 7  # how far from its band the sketch value lies that orders a bucket
PARITY_BITS = 2048
CELL_ROWS = 2048  # documents of a bucket that are compared with as many others in one go


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: set size, a digest of the set, its band keys, and what orders it within their buckets."""
    for batch in batches:
        ids = batch.column("doc_id")
        for row, texts in chunks(batch.column("text")):
            sizes, digests, keys, orders = [], [], [], []
            for items in shingle_sets(texts):
                sizes.append(len(items))
                digests.append(items.sum(dtype=U64).tobytes() + np.bitwise_xor.reduce(items * items).tobytes() if len(items) else None)
                sketch = similarity_sketch(items, BINS) if len(items) else np.zeros(0, U64)
                bands = band_keys(sketch, BAND_ROWS)
                keys.append(bands.view(np.int64))
                at = np.arange(len(bands)) * BAND_ROWS
                orders.append(sketch[(at + ORDER) % BINS].astype(np.uint16).view(np.int16) if len(items) else [])
            yield pa.RecordBatch.from_arrays(
                [ids.slice(row, len(texts)), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(orders, pa.list_(pa.int16()))],
                ["doc_id", "n_shingles", "digest", "keys", "orders"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by bucket, those that share it; the outer rows of a task stay, as others may share theirs."""
    last = None
    for batch in batches:
        if last is not None:
            batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        bucket = batch.column("bucket").to_numpy()
        same = bucket[1:] == bucket[:-1]
        keep = np.r_[last is None, same] | np.r_[same, False]
        yield batch.slice(0, len(batch) - 1).filter(pa.array(keep[:-1]))
        last = batch.slice(len(batch) - 1)
    if last is not None:
        yield last


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows sorted by bucket that stand close in one bucket."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        bucket, doc = (batch.column(c).to_numpy() for c in ("bucket", "doc"))
        a, b = [], []
        for back in range(1, NEIGHBOURS + 1):
            same = bucket[back:] == bucket[:-back]
            a.append(doc[back:][same])
            b.append(doc[:-back][same])
        a, b = np.concatenate(a), np.concatenate(b)
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])
        rest = batch.slice(max(0, len(batch) - NEIGHBOURS))


def _parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per set its size and, for each of some bins, whether an odd number of its hashes falls there."""
    for batch in batches:
        sets = [np.frombuffer(x.as_buffer(), U64) for x in batch.column("items")]
        bits = [np.packbits(np.bincount((x & U64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1).tobytes() for x in sets]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(bits, pa.binary())], ["id", "size", "bits"])


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of one cell but different groups that may be similar enough; rows are sorted by cell, those to compare with all others first.

    Bins in which two parities differ are at most as many as the hashes that
    only one of the sets has, so no similar pair is ruled out.
    """
    rest = None
    for batch in chain(batches, [None]):
        table = pa.Table.from_batches([b for b in (rest, batch) if b is not None])
        if not len(table):
            continue
        whole = table.combine_chunks().to_batches()[0]
        cell = np.stack([whole.column(c).to_numpy() for c in ("bucket", "i", "j")])
        new = np.r_[True, (cell[:, 1:] != cell[:, :-1]).any(axis=0)]
        end = len(whole) if batch is None else int(np.flatnonzero(new)[-1])
        rest = whole.slice(end)
        if not end:
            continue
        doc, group, size, asks = (whole.column(c).to_numpy(zero_copy_only=False)[:end] for c in ("doc", "grp", "size", "asks"))
        bits = np.frombuffer(b"".join(whole.column("bits").slice(0, end).to_pylist()), U64).reshape(end, -1)
        number = np.cumsum(new[:end]) - 1
        begin, asking = np.flatnonzero(new[:end])[number], np.bincount(number, asks)[number]
        rows, k, a, b = np.arange(end), 0, [], []
        while len(rows := rows[(rows > begin[rows] + k) & (k < asking[rows])]):
            first = begin[rows] + k
            low, high = np.minimum(size[first], size[rows]), np.maximum(size[first], size[rows])
            ok = (group[first] != group[rows]) & (100 * low >= SIMILARITY_PERCENT * high)
            x, y = first[ok], rows[ok]
            differ = np.bitwise_count(bits[x] ^ bits[y]).sum(axis=1, dtype=np.int64)
            near = (100 + SIMILARITY_PERCENT) * differ <= (100 - SIMILARITY_PERCENT) * (size[x] + size[y])
            a.append(doc[x[near]])
            b.append(doc[y[near]])
            k += 1
            if k % 100 == 0:
                yield _pairs(a, b)
                a, b = [], []
        if a:
            yield _pairs(a, b)


def _pairs(a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
    a, b = np.concatenate(a), np.concatenate(b)
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _cells(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of every bucket with several groups, dealt out so that any two of different groups meet in a cell.

    The bucket's largest group needs no comparison within itself. The other
    rows are cut into blocks, and block i meets block j of all rows in cell (i, j).
    """
    placed = buckets.join(groups, buckets.doc == groups.node, "left").select("bucket", "doc", F.coalesce("component", "doc").alias("grp"))
    mixed = placed.groupBy("bucket", "grp").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max(F.struct("n", "grp")).alias("most"), F.sum("n").alias("all")).filter("most.n < all")
    blocks = lambda rows: F.ceil(rows / CELL_ROWS)
    rows = placed.join(mixed, "bucket").select(
        "bucket", "doc", "grp", (F.col("grp") == F.col("most.grp")).alias("main"), blocks(F.col("all") - F.col("most.n")).alias("others"), blocks(F.col("most.n")).alias("mains"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc"), F.when(F.col("main"), F.col("mains")).otherwise(F.col("others"))))
    cell = lambda i, j, asks: F.struct(i.alias("i"), j.alias("j"), F.lit(asks).alias("asks"))
    upto = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    asked = F.transform(F.filter(upto(F.col("others")), lambda i: F.col("main") | (i < F.col("block"))), lambda i: cell(i, F.col("block"), False))
    asking = F.transform(upto(F.greatest("others", "mains")), lambda j: cell(F.col("block"), j, True))
    return rows.select("bucket", "doc", "grp", F.explode(F.when(F.col("main"), asked).otherwise(F.concat(asking, asked))).alias("cell")).select("bucket", "cell.*", "doc", "grp")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole shingle set of each document, as the bytes of its sorted hashes."""
    for batch in batches:
        for row, texts in chunks(batch.column("text")):
            sets = pa.array([items.tobytes() for items in shingle_sets(texts)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(texts)), sets], ["doc_id", "items"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose whole sets are similar enough."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("items_a"), batch.column("items_b")):
            x, y = np.frombuffer(x.as_buffer(), U64), np.frombuffer(y.as_buffer(), U64)
            both = len(np.intersect1d(x, y, assume_unique=True)) if 100 * min(len(x), len(y)) >= SIMILARITY_PERCENT * max(len(x), len(y)) else 0
            keep.append(100 * both >= SIMILARITY_PERCENT * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Near-duplicate group of every document of ``doc_id, text`` (other columns are not read).

    Returns ``doc_id, n_shingles, component_id, kept``: the size of its
    shingle set, the smallest doc_id of its group, and whether it is that
    document. Words are runs of anything but ASCII white space, A-Z in lower
    case; a text of one to four words is a single shingle. A null or blank
    text has no shingles and is a group of its own. Repeated rows with one
    doc_id get one result each; rows without a doc_id are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    signed = stored(docs.mapInArrow(_signatures, "doc_id long, n_shingles long, digest binary, keys array<long>, orders array<smallint>"), "signatures")

    # One document stands for all with the same set.
    equal = signed.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    firsts = signed.join(equal, (signed.doc_id == equal.first_id) & (signed.digest == equal.digest), "left_semi").dropDuplicates(["doc_id"])
    rows = firsts.select("doc_id", "orders", F.posexplode("keys").alias("band", "bucket")).select(
        "bucket", F.col("orders")[F.col("band")].alias("order"), F.col("doc_id").alias("doc"))
    order = ["bucket", "order", "doc"]
    buckets = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_shared, rows.schema), "buckets")
    sets = stored(docs.join(buckets.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, items binary"), "shingles")

    def near(pairs: DataFrame) -> DataFrame:
        a, b = (sets.select(F.col("doc_id").alias(side), F.col("items").alias(f"items_{side}")) for side in "ab")
        return stored(pairs.distinct().join(a, "a").join(b, "b").select("a", "b", "items_a", "items_b").mapInArrow(_confirmed, "a long, b long"), "near")

    groups = connected_components(near(buckets.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, "a long, b long")))
    cells = _cells(buckets, groups).join(sets.mapInArrow(_parities, "id long, size long, bits binary"), F.col("doc") == F.col("id"))
    cells = cells.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j", F.desc("asks"))
    missed = near(cells.mapInArrow(_possible, "a long, b long"))
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(missed))

    placed = equal.join(groups, equal.first_id == groups.node, "left").select("digest", F.coalesce("component", "first_id").alias("of_set"))
    return signed.join(placed, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("of_set", "doc_id").alias("component_id")).withColumn("kept", F.col("doc_id") == F.col("component_id"))
