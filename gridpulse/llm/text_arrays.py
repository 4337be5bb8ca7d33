"""Whole Arrow columns of texts as NumPy arrays of bytes, words and hashes.

The jobs that hash every word or every byte of a corpus work on the UTF-8
bytes of many texts laid end to end. Any span of those bytes gets its 64-bit
hash from two entries of one running sum, so hashing costs the same few array
operations whatever the spans are. Arrays are bounded by :data:`CHUNK_BYTES`
or by one text where a single text is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
WHITE = b" \t\n\v\f\r"  # what separates words; every other byte belongs to one
U64 = np.uint64


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit hashes, so that every input bit reaches every output bit."""
    h = h + U64((int(seed) * BASE + 0x632BE59BD9B4E019) % 2**64)
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse, modulo 2**64."""
    def powers(base: int) -> np.ndarray:
        steps = np.full(n, base, U64)
        steps[0] = 1
        return np.cumprod(steps, dtype=U64)

    return powers(BASE), powers(pow(BASE, -1, 2**64))


BYTE_CODES = mix(np.arange(256, dtype=U64), 1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z only
IS_WHITE = np.zeros(256, bool)
IS_WHITE[list(WHITE)] = True
IS_APART = IS_WHITE.copy()  # white space and ASCII punctuation: what separates bare words
IS_APART[[c for c in range(33, 127) if not chr(c).isalnum()]] = True


class Texts:
    """Some texts: their bytes end to end, and where each begins (one more for the end)."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        self.data, self.starts = data, starts

    def __len__(self) -> int:
        return len(self.starts) - 1

    def sums(self, lower: bool = False) -> np.ndarray:
        """Running sums from which :func:`span_hashes` takes the hash of any span."""
        data = LOWER[self.data] if lower else self.data
        size = 1 << max(20, int(len(data)).bit_length())
        out = np.zeros(len(data) + 1, U64)
        np.cumsum(BYTE_CODES[data] * _powers(size)[0][: len(data)], dtype=U64, out=out[1:])
        return out

    def words(self, apart: np.ndarray = IS_WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the position of each text's first word (one more for the end)."""
        ink = ~apart[self.data]
        edge = np.zeros(len(ink) + 1, bool)
        edge[self.starts] = True
        before = np.concatenate(([False], ink[:-1])) if len(ink) else ink
        after = np.concatenate((ink[1:], [False])) if len(ink) else ink
        begins = np.flatnonzero(ink & (~before | edge[:-1]))
        ends = np.flatnonzero(ink & (~after | edge[1:])) + 1
        return begins, ends, np.searchsorted(begins, self.starts)


def span_hashes(sums: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans: equal for equal bytes, wherever they stand."""
    size = 1 << max(20, int(len(sums) - 1).bit_length())
    return mix((sums[ends] - sums[begins]) * _powers(size)[1][begins])


def distinct(keys: np.ndarray) -> np.ndarray:
    """Sorted distinct values; on hashes a sort is much faster than ``numpy.unique``."""
    keys = np.sort(keys)
    return keys[np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]))]


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` neighbouring word hashes, by the run's first word."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, U64)
    for i in range(length):
        out = out * U64(BASE) + words[i : i + n]
    return mix(out, length)


def chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, Texts]]:
    """Successive rows of a string column (null: empty), as (first row, texts) of about ``most`` bytes each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + most, "right")) - 1)
        yield row, Texts(data[starts[row] : starts[end]], starts[row : end + 1] - starts[row])
        row = end
