"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of tables) and works on what the stage
before it kept. All but the last return documents with the columns they got,
whatever their names. A null text counts as empty and an empty table gives an
empty result. Ids identify documents: rows with the same id are kept or
dropped together, and exact repeats of a row's id and text end with near duplicates. The mix decides how often and how far documents are taken,
not their order, which packing sets anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm import jobs
from gridpulse.llm.credentials import find_credentials, fit_randomness, labelled_strings, redact
from gridpulse.llm.mixing import mix_sources, mixed_documents, source_targets, with_text, word_count
from gridpulse.llm.near_duplicates import near_duplicate_groups
from gridpulse.llm.packing import pack_documents
from gridpulse.llm.storage import documents, stored
from gridpulse.llm.toxicity import toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    return docs.filter(toxicity_score(F.col("text"), jobs.toxicity_model(spark, docs, folder)) < jobs.TOXIC)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Of rows that repeat both id and text, one stays. Rows without an id stay.
    """
    copies = near_duplicate_groups(docs).filter(~F.col("kept")).select("doc_id")
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1 and doc_id is not null").select("doc_id")
    # Only repeated rows have their texts compared; the others don't move for it.
    single = docs.join(copies.union(repeated), "doc_id", "left_anti")
    firsts = docs.join(repeated, "doc_id", "left_semi").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return single.select(docs.columns).union(firsts.select(docs.columns))


def redact_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every credential in their texts replaced by a mark."""
    found = find_credentials(docs.select("text", F.struct("*").alias("row")), fit_randomness(labelled_strings(docs)))
    return with_text(found.withColumn("text", redact(F.col("text"), F.col("credentials"))), docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often and as far as the weighted mix of sources takes them."""
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    pieces = mix_sources(sized, source_targets(sized, jobs.MIX_WEIGHTS, jobs.MIX_SHARE, jobs.MIX_MOST))
    return mixed_documents(docs, pieces)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packed sequences, as pieces of documents with their token ids."""
    return pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("credentials", redact_credentials),
    ("mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents; each stage's result is stored before the next reads it."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
