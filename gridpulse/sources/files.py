"""Export files: header CSV, JSON lines and pretty-printed JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def csv_scan(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Header CSV with every column as text (no type inference).

    Quotes inside fields are doubled, as RFC 4180 writes them; spaces around
    values are kept. Fields may span lines, which takes one task per file;
    without ``multi_line`` every line is a row and many tasks share a large file.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def json_lines_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """One JSON record per line; malformed lines keep their text in ``_corrupt_record``."""
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def json_document_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Pretty-printed JSON documents; a top-level array gives one row per element."""
    reader = spark.read.option("multiLine", True).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def text_files(spark: SparkSession, path: str, whole_files: bool = False) -> DataFrame:
    """Text files as ``(path, line)`` rows, or ``(path, body)`` with ``whole_files``."""
    from pyspark.sql import functions as F

    if whole_files:
        df = spark.read.text(path, wholetext=True)
        return df.select(F.input_file_name().alias("path"), F.col("value").alias("body"))
    df = spark.read.text(path)
    return df.select(F.input_file_name().alias("path"), F.col("value").alias("line"))
