"""Ready-made corpus jobs: each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.credentials import KINDS, find_credentials, fit_randomness, labelled_strings, span_list
from gridpulse.llm.importance import draw_like_target
from gridpulse.llm.infill import fill_in_middle, original_text
from gridpulse.llm.languages import fit_languages, predict_language
from gridpulse.llm.main_text import extract_main_text
from gridpulse.llm.mixing import each_copy, line_of, mix_sources, source_targets, word_count
from gridpulse.llm.near_duplicates import near_duplicate_groups
from gridpulse.llm.packing import pack_documents
from gridpulse.llm.quality import judge_quality, language_references
from gridpulse.llm.repeats import remove_repeats
from gridpulse.llm.storage import documents, stored
from gridpulse.llm.toxicity import fit_toxicity, held_out, toxicity_score, training_sample
from gridpulse.llm.urls import apply_rules, calibrate, contains_any, fit_url_models, url_host, url_path, url_ratio
from gridpulse.session import read_table

MIX_WEIGHTS, MIX_SHARE, MIX_MOST = (3, 1, 2), 1.5, 2  # of sources by name; all words taken; most reads of a source
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]
REJECTED_HOST_WORDS = ("adult", "bets", "casino", "pills", "porn", "spam", "track")  # hosts that train the model of rejected URLs
TOXIC = 0.7  # score from which a document counts as toxic


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and the one document kept of each."""
    return near_duplicate_groups(documents(spark, folder))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model that never saw the held-out third."""
    docs = documents(spark, folder)
    score = toxicity_score(F.col("text"), toxicity_model(spark, docs, folder))
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> tuple:
    """Model learned from the labelled documents that aren't held out."""
    return fit_toxicity(training_sample(docs, read_table(spark, folder, "labels").filter(~held_out())))


def credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: how many of each known format, and where all of them stand."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = find_credentials(docs, fit_randomness(labelled_strings(docs)))
    known = F.filter("credentials", lambda s: s["rank"] < KINDS.index("random"))
    count = lambda kind: F.size(F.filter("credentials", lambda s: s["rank"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(span_list(known), 256).alias("base_sha256"), span_list(F.col("credentials")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes.

    Rows that repeat an id, source and size share what the mix takes of them.
    """
    key = F.struct("doc_id", "source", "size")
    sized = documents(spark, folder).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    lots = stored(sized.groupBy(key.alias("doc_id")).agg(F.count(F.lit(1)).alias("copies")).select(
        "doc_id", "copies", "doc_id.source", (F.col("doc_id.size") * F.col("copies")).alias("size")), "sizes")
    sources = source_targets(lots, MIX_WEIGHTS, MIX_SHARE, MIX_MOST)
    taken = mix_sources(lots, sources).groupBy(F.col("doc_id").alias("id")).agg(F.sum("words").alias("taken"))
    named = sources.select("line", F.col("size").alias("source_size"), "target")
    mixed = lots.drop("size").join(F.broadcast(named), line_of(F.col("source")) == F.col("line")).join(taken, F.col("doc_id") == F.col("id"), "left")
    each = F.floor((F.coalesce("taken", F.lit(0)) + F.col("copy")) / F.col("copies"))
    return each_copy(mixed).select("doc_id.doc_id", "doc_id.size", "source_size", "target", each.alias("taken"))


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its token ids."""
    packed = pack_documents(documents(spark, folder), tokenizer_file())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept."""
    docs = documents(spark, folder)
    return judge_quality(docs, language_references(docs))


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, stored).withColumn("n_chars", F.length("text").cast("long"))


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL: by the rules where one fits, else by models of rejected and of all other URLs.

    A rule that blocks one section of a site says nothing of what bad URLs
    look like, so what it blocks trains neither model.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    pages = read_table(spark, folder, "pages").select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = pages.withColumn("found", apply_rules(F.col("host"), F.col("path"), URL_RULES))
    rejected = contains_any(F.col("host"), REJECTED_HOST_WORDS)
    # The limit comes from hosts that the models haven't seen.
    labelled = ruled.filter(rejected | F.coalesce(F.col("found.verdict") == "allow", F.lit(True))).select(
        "url", (~rejected).alias("accepted"), (F.xxhash64("host") % 4 == 0).alias("unseen"))
    model = fit_url_models(labelled.filter("not unseen"))
    limit = calibrate(labelled.filter("unseen").select("accepted", url_ratio(F.col("url"), model).alias("ratio")))
    judged = F.when(url_ratio(F.col("url"), model) >= limit, "allow").otherwise("block")
    return ruled.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", judged).alias("verdict"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier documents, and a checksum of what is left."""
    left = remove_repeats(documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def infilling(spark: SparkSession, folder: str) -> DataFrame:
    """A fill-in-middle example from every document: its form, lengths and checksum, and that of the text rebuilt from it."""
    made = documents(spark, folder).select("doc_id", fill_in_middle(F.col("text"), F.col("doc_id")).alias("made")).select("doc_id", "made.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out quarter."""
    unseen = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = documents(spark, folder)
    found = predict_language(F.col("text"), fit_languages(docs.filter(~unseen)))
    return docs.select("doc_id", unseen.alias("held_out"), found.alias("found")).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark's texts, in the order of the draw, and all others."""
    return draw_like_target(documents(spark, folder), read_table(spark, folder, "benchmark"))
