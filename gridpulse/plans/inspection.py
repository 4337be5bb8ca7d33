"""Jobs over the food-safety inspection export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators import inspection
from gridpulse.plans.common import INSPECTIONS, log, table
from gridpulse.session import run_folder
from gridpulse.sinks.files import export_csv, overwrite_parquet
from gridpulse.sources.files import csv_scan


def inspection_red_counts(spark: SparkSession, folder: str) -> DataFrame:
    """RED violations per business name; overwrites the result folder and reports its size."""
    counts = inspection.red_violation_counts(table(spark, folder, INSPECTIONS))
    out = run_folder(spark, "red-counts")
    overwrite_parquet(counts, out)
    result = spark.read.parquet(out)
    log.info("RED violation counts: %d names written to %s", result.count(), out)
    return result


def load_inspections(spark: SparkSession, export: str, table_folder: str, view: str = "inspections", multi_line: bool = True) -> DataFrame:
    """Load the header CSV ``export`` into the Parquet folder of a table, replacing it, and name it as a view for SQL.

    Columns go by their header names, in any order. Cells stay as they are. Turn ``multi_line``
    off for an export without line breaks in its cells, so that tasks can share a large file.
    """
    overwrite_parquet(inspection.with_column_names(csv_scan(spark, export, multi_line)), table_folder)
    loaded = spark.read.parquet(table_folder)
    loaded.createOrReplaceTempView(view)
    return spark.table(view)


def result_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the RED violation counts as header CSV in a fresh folder; read it back."""
    counts = inspection.red_violation_counts(table(spark, folder, INSPECTIONS))
    path = export_csv(counts, run_folder(spark, "exports"))
    log.info("exported RED violation counts to %s", path)
    return csv_scan(spark, path)


def inspection_violation_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per name and violation type, with per-name and grand totals."""
    return inspection.violation_rollup(table(spark, folder, INSPECTIONS))
