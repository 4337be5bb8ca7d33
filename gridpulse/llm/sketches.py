"""Similarity sketches of word-shingle sets."""

from __future__ import annotations

import numpy as np

from gridpulse.llm.text_arrays import U64, Texts, distinct, mix, run_hashes, span_hashes

SHINGLE_WORDS = 5


def shingle_sets(texts: Texts, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words, A-Z lower-cased.

    A text with fewer words is one run; a text without words has an empty set.
    """
    begins, ends, first = texts.words()
    hashes = span_hashes(texts.sums(lower=True), begins, ends)
    runs = run_hashes(hashes, words)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        out.append(distinct(runs[a : b - words + 1]) if b - a >= words else run_hashes(hashes[a:b], b - a)[: b > a])
    return out


def similarity_sketch(items: np.ndarray, bins: int) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of hashes: one value per bin.

    In each round every item falls into one random bin; a bin keeps the
    smallest (round, hash) it meets, so later rounds only fill bins that are
    still empty. After ``bins`` random rounds, round ``bins + i`` sends every
    item to bin i, so that no bin stays empty. Two sets agree in a bin with a
    chance equal to their Jaccard similarity, and the agreements concentrate
    at least as well as with independent minimum hashes. ``bins`` is a power of two.
    """
    empty = U64(2**64 - 1)
    sketch = np.full(bins, empty, U64)
    done = 0
    while done < bins:
        rounds = min(bins - done, max(1, 2 * bins // len(items)))
        seeds = np.arange(done, done + rounds, dtype=U64)
        hashed = mix(items[None, :] ^ mix(seeds, 7)[:, None])
        where = (hashed & U64(bins - 1)).astype(np.int64).ravel()
        values = ((seeds[:, None] << U64(48)) | (hashed >> U64(16))).ravel()
        np.minimum.at(sketch, where, values)
        done += rounds
        if (sketch != empty).all():
            return sketch
    for i in np.flatnonzero(sketch == empty):
        sketch[i] = (U64(bins + i) << U64(48)) | (mix(items ^ mix(U64([bins + i]), 7)).min() >> U64(16))
    return sketch


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` neighbouring sketch values."""
    bands = len(sketch) // rows
    keys = mix(np.arange(bands, dtype=U64), 11)
    for column in sketch[: bands * rows].reshape(bands, rows).T:
        keys = mix(keys ^ column)
    return keys
