"""Fill-in-middle examples against a plain Python version, on made-up texts."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridpulse.llm.infill import WideCharacters, fill_in_middle, original_text

UNITS = {"word": re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"), "character": re.compile(r"(?s).")}
# Null, empty, blank, one word, wide characters at the edges, marks in the text, parts of marks, repeats and a long text.
TEXTS = [None, "", " ", "\n\t ", "a", "é", "  lead and tail \x0b", "日本語 テキスト 😀😀 ß", "x <P> y", "<S>", "a<M", "<P <S <M P> S> M>", "<", "one two\nthree", "one two\nthree", "é" * 999 + " a" * 5000 + "  \xa0end"]


def expected(key, text, unit, seed=42, share=50, suffix_first=80):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    units = UNITS[unit].findall(text)
    assert "".join(units) == text
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= share:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    form = "spm" if h4 % 100 < suffix_first else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


@pytest.mark.parametrize("unit", ["word", "character"])
def test_examples_and_the_way_back(spark, unit):
    rows = [(k, text, "kept") for k, text in enumerate(TEXTS * 12)] + [(None, "no id here", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)
    made = docs.withColumn("made", fill_in_middle(F.col("text"), F.col("doc_id"), unit=unit))
    got = made.withColumn("back", original_text(F.col("made.output"), F.col("made.form"))).collect()
    assert len(got) == len(rows) and {r.made.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert tuple(r.made) == expected(r.doc_id, r.text, unit)
        assert r.back == (r.text or "") and r.output == ("kept" if r.doc_id is not None else None)
    assert made.filter("doc_id < 0").count() == 0


def test_share_of_rearranged_texts(spark):
    docs = spark.range(4000).withColumn("text", F.lit("some words in a row"))
    forms = docs.select(fill_in_middle(F.col("text"), F.col("id"), share=90, suffix_first=25).form.alias("form")).groupBy("form").count()
    got = {r.form: r["count"] / 4000 for r in forms.collect()}
    assert got == pytest.approx({"plain": 0.1, "spm": 0.225, "psm": 0.675}, abs=0.03)


def test_positions_in_bytes_and_characters():
    text = "aé日😀b" * 50 + "plain" + "😀"
    wide = WideCharacters(np.frombuffer(text.encode(), np.uint8))
    characters = np.arange(len(text) + 1)
    places = np.array([len(text[:k].encode()) for k in characters])
    assert (wide.bytes(characters) == places).all() and (wide.characters(places) == characters).all()
    assert len(WideCharacters(np.frombuffer(b"only ascii", np.uint8)).at) == 0
