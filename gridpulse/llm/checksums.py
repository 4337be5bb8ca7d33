"""CRC-32 checksums of many spans of bytes at once.

Within a span, what a byte adds to the checksum depends on its value and its
distance from the span's end only. Those contributions stand in a table, so the
checksum of a span is the exclusive or of one table entry per byte and of a
constant for its length.
"""

from __future__ import annotations

from functools import cache

import numpy as np

POLYNOMIAL = 0xEDB88320
REACH = 256  # bytes of a span that the table covers; longer spans are put together from blocks of this length


def _advance(registers: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Checksum registers after one more zero byte."""
    return registers >> 8 ^ table[registers & 255]


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contribution of each (distance from the end, byte), constant of each length, and what a register becomes a block later."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(POLYNOMIAL), table >> 1)
    places, lengths = [table], [np.full(1, 0xFFFFFFFF, np.uint32)]
    later = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(REACH):
        places.append(_advance(places[-1], table))
        lengths.append(_advance(lengths[-1], table))
        later = _advance(later, table)
    return np.concatenate(places[:REACH]), ~np.concatenate(lengths), later


def _short(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    places, lengths, _ = _tables()
    firsts = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum())
    from_end = np.repeat(firsts + sizes - 1, sizes) - at
    found = places[from_end << 8 | data[at + np.repeat(begins - firsts, sizes)]]
    return np.bitwise_xor.reduceat(found, firsts) ^ lengths[sizes]


def span_checksums(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of every span ``data[begin:end]``; spans may overlap, and none may be empty."""
    if not len(begins):
        return np.zeros(0, np.uint32)
    # Every block but a span's first has the full length.
    blocks = -(-(ends - begins) // REACH)
    first = np.cumsum(blocks) - blocks
    stops = np.repeat(ends, blocks) - REACH * (np.repeat(first + blocks - 1, blocks) - np.arange(blocks.sum()))
    starts = np.maximum(stops - REACH, np.repeat(begins, blocks))
    of_block = _short(data, starts, stops - starts)
    out, later = of_block[first], _tables()[2]
    long = np.flatnonzero(blocks > 1)
    step = 1
    while len(long):
        state = out[long]
        moved = later[0][state & 255] ^ later[1][state >> 8 & 255] ^ later[2][state >> 16 & 255] ^ later[3][state >> 24]
        out[long] = moved ^ of_block[first[long] + step]
        step += 1
        long = long[blocks[long] > step]
    return out
