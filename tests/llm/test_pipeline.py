"""All stages of the corpus pipeline, with extra columns whose names the stages use themselves."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

EXTRA = ["_id", "_words", "_score", "credentials", "row", "words", "size", "slot"]


@pytest.fixture(scope="module")
def folder(spark, small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    docs = spark.read.parquet(f"{small}/documents.parquet")
    # Made-up rows: null and empty texts, a copy, and a made-up credential.
    more = [(9001, None), (9002, ""), (9003, "one two three four five six seven"), (9004, "one two three four five six seven"), (9005, "my password: hunter22x is here and here")]
    more += [(9003, more[2][1]), (9006, "one id with"), (9006, "two different texts"), (9006, "one id with")]
    odd = spark.createDataFrame(more, "doc_id long, text string").select("doc_id", "text", F.lit("en").alias("lang"), F.lit(None).cast("string").alias("source"), F.length("text").cast("long").alias("n_chars"))
    docs.select(odd.columns).union(odd).select("*", *[F.col("doc_id").cast("string").alias(c) for c in EXTRA]).write.parquet(f"{root}/documents.parquet")
    spark.read.parquet(f"{small}/labels.parquet").write.parquet(f"{root}/labels.parquet")
    return root


def test_all_stages(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        rows = kept[name] = docs.collect()
        assert all(r[c] == str(r.doc_id) for r in rows for c in EXTRA)
        assert all(r.n_chars == (r.text and len(r.text) or (0 if r.text == "" else None)) for r in rows)
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    assert {9003, 9004} <= ids["toxicity"] and ids["near_duplicates"] & {9003, 9004} == {9003}
    texts = lambda i: sorted(r.text for r in kept["near_duplicates"] if r.doc_id == i)
    assert len(texts(9003)) == 1 and texts(9006) == ["one id with", "two different texts"]
    assert ids["credentials"] == ids["near_duplicates"] and ids["mix"] <= ids["credentials"]
    assert next(r.text for r in kept["credentials"] if r.doc_id == 9005) == "my [credential] is here and here"
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {p.doc_id for p in packed} == ids["mix"]
    # Every copy in the mix ends with one end mark.
    assert sum(np.frombuffer(bytes(p.ids), "<u4")[-1] == 1 and p.start + p.length == p.doc_tokens for p in packed) == len(kept["mix"])


def test_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
