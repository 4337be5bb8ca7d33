"""Fill-in-middle examples: a text cut in three, with the middle moved to the end.

Texts are cut by their UTF-8 bytes, while lengths and cuts are told in
characters. Most characters have one byte, so only the others are recorded:
where each stands and how many bytes it has besides its first. A binary search
in that list converts any position; in plain ASCII text the list is empty and
both kinds of position are the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridpulse.llm.text_arrays import Texts, chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"  # what stands before each part of an example
MADE = "n long, form string, prefix_chars long, middle_chars long, output string"


class WideCharacters:
    """The characters of more than one byte in some UTF-8 bytes."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)  # first bytes
        first = data[self.at]
        self.excess = np.concatenate(([0], np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0))))

    def characters(self, at: np.ndarray) -> np.ndarray:
        """How many characters stand before each byte position (where a character begins)."""
        return at - self.excess[np.searchsorted(self.at, at)]

    def bytes(self, at: np.ndarray) -> np.ndarray:
        """The byte positions at which characters with these numbers begin."""
        return at + self.excess[np.searchsorted(self.at - self.excess[:-1], at)]


def _word_cuts(texts: Texts) -> tuple[np.ndarray, callable]:
    """How many units each text has, and where its first k units end; a unit is a word with the white space before it, or what follows the last word."""
    _, ends, first = texts.words()
    starts, words = texts.starts, np.diff(first)
    ends = np.append(ends, 0)
    last = np.where(words > 0, ends[first[1:] - 1], starts[:-1])

    def cut(k: np.ndarray) -> np.ndarray:
        return np.where(k == 0, starts[:-1], np.where(k > words, starts[1:], ends[first[:-1] + np.maximum(np.minimum(k, words) - 1, 0)]))

    return words + (last < starts[1:]), cut


def _character_cuts(texts: Texts, wide: WideCharacters) -> tuple[np.ndarray, callable]:
    """The same with single characters as units."""
    begins = wide.characters(texts.starts)
    return np.diff(begins), lambda k: wide.bytes(begins[:-1] + k)


def draws(key: Column, seed: int) -> list[Column]:
    """Four whole numbers below 2**32 that depend on the key and the seed only; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(text: Column, key: Column, seed: int = 42, share: int = 50, suffix_first: int = 80, unit: str = "word") -> Column:
    """A training example from each text, as a struct of ``n, form, prefix_chars, middle_chars, output``.

    Two of the ``n + 1`` places around a text's ``n`` units (``word`` or
    ``character``) are drawn from ``key``; the part between them is the
    middle, which may be empty. ``share`` per cent of texts are rearranged, and
    ``suffix_first`` per cent of those have the form ``spm``: suffix, prefix,
    middle. The others are ``psm``: prefix, suffix, middle. Texts that are left
    as they are have the form ``plain`` and no lengths: so are null texts, which
    count as empty, and those that contain one of the marks. Equal keys give
    equal draws, so rows with the same key and text get the same example. A
    task holds one text at least, about ten times its size.
    """

    @F.arrow_udf(f"struct<{MADE.replace(' ', ':').replace(',:', ',')}>")
    def make(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
        for column, *numbers in batches:
            numbers = [n.to_numpy(zero_copy_only=False) for n in numbers]
            parts = [[] for _ in range(5)]
            for row, texts in chunks(column):
                h1, h2, h3, h4 = (n[row : row + len(texts)] for n in numbers)
                wide = WideCharacters(texts.data)
                n, cut = _word_cuts(texts) if unit == "word" else _character_cuts(texts, wide)
                a, b = h1 % (n + 1), h2 % (n + 1)
                edges = np.stack([texts.starts[:-1], cut(np.minimum(a, b)), cut(np.maximum(a, b)), texts.starts[1:]])
                lengths = np.diff(wide.characters(edges), axis=0)
                data, forms, outputs = texts.data.tobytes(), [], []
                for (start, left, right, end), moved, spm in zip(edges.T.tolist(), h3 % 100 < share, h4 % 100 < suffix_first):
                    whole = data[start:end]
                    if not whole or not moved or any(m in whole for m in marks):
                        forms.append("plain")
                        outputs.append(whole)
                        continue
                    prefix, suffix = marks[0] + data[start:left], marks[1] + data[right:end]
                    forms.append("spm" if spm else "psm")
                    outputs.append(b"".join((suffix, prefix, marks[2], data[left:right]) if spm else (prefix, suffix, marks[2], data[left:right])))
                plain = np.array([f == "plain" for f in forms])
                made = [pa.array(n, pa.int64()), pa.array(forms, pa.string()), *(pa.array(x, pa.int64(), mask=plain) for x in lengths[:2]), pa.array(outputs, pa.binary()).cast(pa.string())]
                for whole, part in zip(parts, made):
                    whole.append(part)
            names = [field.split()[0] for field in MADE.split(", ")]
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            yield pa.StructArray.from_arrays([pa.concat_arrays(p) if p else pa.array([], t) for p, t in zip(parts, types)], names)

    return make(text, *draws(key, seed))


def original_text(output: Column, form: Column) -> Column:
    """The text that an example was made from. No mark occurs in it, so the first of each in an example is the one put there."""
    parts, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    first = lambda mark: F.substr(F.substring_index(parts, mark, 1), F.lit(len(mark) + 1))
    rebuilt = {"psm": (first(SUFFIX), middle, F.substring_index(parts, SUFFIX, -1)), "spm": (F.substring_index(parts, PREFIX, -1), middle, first(PREFIX))}
    return F.when(form == "psm", F.concat(*rebuilt["psm"])).when(form == "spm", F.concat(*rebuilt["spm"])).otherwise(output)
