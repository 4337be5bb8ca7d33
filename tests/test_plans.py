"""Ready-made jobs over the small tables: streaming results equal their batch counterparts."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from gridpulse.plans import history, inspection
from gridpulse.plans.common import clean, clean_once, messages
from gridpulse.sinks.tables import table_detail


def rows(df, cols=None):
    df = df.select(*(cols or df.columns))
    key = lambda r: tuple(tuple(v) if isinstance(v, list) else v for v in r)
    return Counter(key(r) for r in df.collect())


def test_catalog_compaction_and_preview(spark, small):
    stored = spark.read.parquet(f"{small}/bess_history.parquet")
    parts = history.catalog_history_table(spark, small)
    assert parts.agg(F.sum("rows")).first()[0] == stored.count()
    assert history.default_preview(spark, small).count() == 10
    nan_safe = lambda df: df.select(*[F.when(F.isnan(c), F.lit("nan")).otherwise(F.col(c).cast("string")).alias(c) if t == "float" else F.col(c) for c, t in df.dtypes])
    assert rows(nan_safe(history.history_compaction(spark, small))) == rows(nan_safe(stored))


def test_preview_copies_nothing(spark, small):
    spark.sql("DROP TABLE IF EXISTS bessdatadb.bess")
    assert history.default_preview(spark, small).count() == 10
    assert table_detail(spark, "bessdatadb.bess", "Location").endswith(f"{small}/bess_history.parquet")
    history.catalog_history_table(spark, small)
    landed = table_detail(spark, "bessdatadb.bess", "Location")
    assert history.adhoc_sql(spark, small).count() > 0 and history.catalog_history_table(spark, small).count() > 0
    assert table_detail(spark, "bessdatadb.bess", "Location") == landed


def test_clean_readings_are_stored_once(spark, small):
    first = clean_once(spark, small)
    assert rows(first.drop("event_date")) == rows(clean(spark, small))
    assert set(clean_once(spark, small).inputFiles()) == set(first.inputFiles())


def test_export_and_red_counts(spark, small):
    counts = inspection.inspection_red_counts(spark, small)
    exported = inspection.result_export(spark, small)
    assert rows(exported) == rows(counts.select("name", F.col("total_red_violations").cast("string")))
