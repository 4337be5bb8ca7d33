"""Intermediate tables of the corpus jobs, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.session import read_table, run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to the shared work folder and read it from there.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table of documents in a folder of tables."""
    return read_table(spark, folder, "documents")
