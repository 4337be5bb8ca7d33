"""Quality rules: counts that every text must pass, and its distance from ordinary texts of its language.

Each language gets a reference: how often the kinds of characters and the most
common words occur in all of its documents. A document is dropped when its own
shares lie too far from the reference, by Jensen-Shannon distance. The shorter
a text, the further chance alone takes it from the reference; that much is
allowed for, and very short texts aren't judged by distance at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.text_arrays import U64, Texts, chunks, mix, run_hashes, span_hashes

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
LEAST_WORDS, MOST_REPEATED_PERCENT = 20, 30
WORD_BITS, COMMON_WORDS = 12, 48  # words are counted by a hash; the fullest cells are a language's common words
LEAST_JUDGED_WORDS = 50  # shorter texts, and languages with fewer than 100 times as many, aren't judged by distance
MOST_CHARACTER_DISTANCE, MOST_WORD_DISTANCE = 0.25, 0.3

# Kinds of characters, by byte: anything else, white space, lower-case vowels, other lower case, upper case,
# digits, sentence marks, symbols, other ASCII marks, first bytes of other letters; -1 for bytes inside a character.
KIND = np.zeros(256, np.int64)
for _kind, _bytes in enumerate([b" \t\n\v\f\r", b"aeiou", b"bcdfghjklmnpqrstvwxyz", bytes(range(65, 91)), b"0123456789", b".,;:!?'\"-()", SYMBOLS, b"+/=@[]\\^_`{}~", bytes(range(192, 256))], 1):
    KIND[list(_bytes)] = _kind
KIND[128:192] = -1
KINDS = 10


def _per_text(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[starts])


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them come after an equal one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_[order[1:]] |= same
    any_[order[:-1]] |= same
    return any_, later


def _shares(texts: Texts, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters of each kind in each text, and the cell of each word."""
    kinds, owner = KIND[texts.data], np.repeat(np.arange(len(texts)) * KINDS, np.diff(texts.starts))
    inside = kinds >= 0
    counts = np.bincount(owner[inside] + kinds[inside], minlength=len(texts) * KINDS).reshape(len(texts), KINDS)
    return counts, (mix(words, 5) >> U64(64 - WORD_BITS)).astype(np.int64)


def language_references(docs: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Character kinds and word cells counted over all documents, per language (null: "").

    A task adds up what it reads, so its result doesn't depend on how many
    documents a language has. What reaches the driver is a fixed number of
    counts per language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array([x or "" for x in batch.column("lang").to_pylist()], object)
            for row, texts in chunks(batch.column("text")):
                begins, ends, first = texts.words()
                kinds, cells = _shares(texts, span_hashes(texts.sums(lower=True), begins, ends), first)
                own = langs[row : row + len(texts)]
                word_lang = np.repeat(own, np.diff(first))
                for lang in set(own):
                    total = totals.setdefault(lang, np.zeros(KINDS + 2**WORD_BITS, np.int64))
                    total[:KINDS] += kinds[own == lang].sum(axis=0)
                    total[KINDS:] += np.bincount(cells[word_lang == lang], minlength=2**WORD_BITS)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(total[at])], ["lang", "cell", "n"])

    out: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    found = docs.select("lang", "text").mapInArrow(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    for lang, cell, n in found.collect():
        out.setdefault(lang, (np.zeros(KINDS), np.zeros(2**WORD_BITS)))[cell >= KINDS][cell - KINDS * (cell >= KINDS)] = n
    return out


def _distance(found: np.ndarray, expected: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row's shares from its reference, less what chance explains."""
    p = found / np.maximum(found.sum(axis=1, keepdims=True), 1)
    q = expected / np.maximum(expected.sum(axis=1, keepdims=True), 1)
    middle = (p + q) / 2
    part = lambda x: np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=1)
    chance = (found.shape[1] - 1) / (8 * np.log(2) * np.maximum(size, 1))
    return np.sqrt(np.clip((part(p) + part(q)) / 2 - chance, 0, 1))


SCHEMA = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, character_distance double, word_distance double"


def judge_quality(docs: DataFrame, references: dict[str, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Measures and verdict for every document of ``doc_id, text, lang``.

    ``base_failed`` marks texts with too few words or too much repetition;
    ``kept`` is false for them and for texts too far from their language. A
    null text is empty. A text in a language without enough material passes
    the distance rules; both distances are null where they don't apply.
    """
    names = [lang for lang, (_, words) in references.items() if words.sum() >= 100 * LEAST_JUDGED_WORDS]
    kinds = np.array([references[n][0] for n in names] or [np.ones(KINDS)])
    slots, common = np.zeros((len(kinds), 2**WORD_BITS), np.int64), np.zeros((len(kinds), COMMON_WORDS + 1))
    for i, name in enumerate(names):
        words = references[name][1]
        top = np.argsort(-words, kind="stable")[:COMMON_WORDS]
        slots[i, top] = np.arange(1, COMMON_WORDS + 1)
        common[i] = np.r_[words.sum() - words[top].sum(), words[top]]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [names.index(x or "") if (x or "") in names else -1 for x in batch.column("lang").to_pylist()]
            for row, texts in chunks(batch.column("text")):
                begins, ends, first = texts.words()
                sums = texts.sums()
                words, count = span_hashes(sums, begins, ends), np.diff(first)
                owner = np.repeat(np.arange(len(texts)), count)

                white = KIND[texts.data] == 1
                symbols = np.isin(texts.data, np.frombuffer(SYMBOLS, np.uint8))
                breaks = np.flatnonzero(texts.data == 10)
                line, stop = np.sort(np.r_[texts.starts[:-1], breaks + 1]), np.sort(np.r_[breaks, texts.starts[1:]])
                worded = np.searchsorted(begins, stop) > np.searchsorted(begins, line)
                line, stop = line[worded], stop[worded]
                line_owner = np.searchsorted(texts.starts, line, "right") - 1
                _, later = _repeats(mix(span_hashes(sums, line, stop) ^ mix(line_owner.astype(U64), 2)))

                runs = run_hashes(words, WINDOW_WORDS)
                whole = np.flatnonzero(owner[: len(runs)] == owner[WINDOW_WORDS - 1 :]) if len(runs) else np.zeros(0, np.int64)
                again, _ = _repeats(mix(runs[whole] ^ mix(owner[whole].astype(U64), 3)))
                cover = np.zeros(len(words) + 1, np.int64)
                np.add.at(cover, whole[again], 1)
                np.add.at(cover, whole[again] + WINDOW_WORDS, -1)
                repeated = _per_text(np.cumsum(cover)[:-1] > 0, first)

                failed = (count < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * count)
                lang = np.array(known[row : row + len(texts)])
                found, cells = _shares(texts, span_hashes(texts.sums(lower=True), begins, ends), first)
                slot = slots[lang[owner], cells]
                held = np.bincount(owner * (COMMON_WORDS + 1) + slot, minlength=len(texts) * (COMMON_WORDS + 1)).reshape(len(texts), -1)
                by_kind = _distance(found, kinds[lang], found.sum(axis=1))
                by_word = _distance(held, common[lang], count)
                unjudged = (lang < 0) | (count < LEAST_JUDGED_WORDS)
                far = ~unjudged & ((by_kind > MOST_CHARACTER_DISTANCE) | (by_word > MOST_WORD_DISTANCE))
                columns = [count, _per_text(~white & (KIND[texts.data] >= 0), texts.starts), _per_text(symbols, texts.starts),
                           np.bincount(line_owner[later], minlength=len(texts)), repeated, failed, ~failed & ~far]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)), *map(pa.array, columns), pa.array(by_kind, mask=unjudged), pa.array(by_word, mask=unjudged)],
                    [c.split()[0] for c in SCHEMA.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text", "lang").mapInArrow(judge, SCHEMA)
