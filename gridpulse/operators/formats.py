"""Text forms of readings: rounding, stringifying, time parts, paths and JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.functions.jsonfmt import encode_reading_json
from gridpulse.functions.numbers import round_half_away, shortest_text
from gridpulse.functions.times import iso_millis, partition_file_name, partition_path, time_part_columns
from gridpulse.schema import DECIMALS, MEASURES


def round_measures(readings: DataFrame, keys=("partition", "offset"), decimals=DECIMALS) -> DataFrame:
    """Each measure rounded to the decimals devices report, halves away from zero."""
    return readings.select(*keys, *[round_half_away(F.col(m), d).alias(m) for m, d in decimals.items()])


def stringify_measures(readings: DataFrame, keys=("partition", "offset")) -> DataFrame:
    """Readings in the all-string export shape: measures as shortest text, one alert string."""
    return readings.select(
        *keys,
        "device_id",
        *[shortest_text(F.col(m)).alias(m) for m in MEASURES],
        "status",
        F.get(F.col("alerts"), 0).alias("alert"),
    )


def stringify_result(df: DataFrame) -> DataFrame:
    """Every cell as text, null becoming the empty string, as the query handler returns rows.

    Strings stay as they are; numbers use their shortest decimal text.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if not isinstance(f.dataType, T.StringType):
            c = c.cast("string")
        cols.append(F.coalesce(c, F.lit("")).alias(f.name))
    return df.select(*cols)


def with_time_parts(df: DataFrame, time_col: str = "event_time", levels: int = 6) -> DataFrame:
    """Add zero-padded UTC ``year`` … ``second`` text columns of ``time_col``."""
    return df.withColumns(time_part_columns(F.col(time_col), levels))


def partition_paths(messages: DataFrame) -> DataFrame:
    """Per message: the per-second storage folder and file name of its ingest time."""
    ts = F.col("timestamp")
    return messages.select(
        "partition", "offset", partition_path(ts).alias("path"), partition_file_name(ts).alias("file_name")
    )


def iso_timestamps(readings: DataFrame, keys=("partition", "offset")) -> DataFrame:
    """Event time as ISO-8601 UTC text with milliseconds."""
    return readings.select(*keys, "event_time", iso_millis(F.col("event_time")).alias("iso"))


def encode_json(readings: DataFrame, keys=("partition", "offset")) -> DataFrame:
    """Each reading serialised to the live JSON message shape."""
    return readings.select(*keys, encode_reading_json().alias("json"))


def schema_rows(schema: T.StructType) -> list[tuple[int, str, str, bool]]:
    """(position, name, type, nullable) of each top-level field."""
    return [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields)]


def describe_schema(df: DataFrame) -> DataFrame:
    """Column names and types of a DataFrame, one row per column in order."""
    return df.sparkSession.createDataFrame(
        schema_rows(df.schema), "position int, col_name string, data_type string, nullable boolean"
    )
