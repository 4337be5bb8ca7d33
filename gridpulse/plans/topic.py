"""Jobs over the topic's messages (bounded reads)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.operators import analytics, combine, conform, formats, sequences
from gridpulse.plans.common import MESSAGES, log, messages, prepare, valid_topic
from gridpulse.session import run_folder, table_path
from gridpulse.sinks.files import append_parquet
from gridpulse.sinks.topic import outgoing_messages, publish
from gridpulse.schema import MEASURES
from gridpulse.sources.topic import landed_messages


def normalize_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical typed reading of every parseable message, one id spelling."""
    return conform.normalize_messages(messages(spark, folder))


def validate_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Every message marked valid or invalid with all its failure reasons."""
    return conform.validate_messages(messages(spark, folder))


def quarantine_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Append every invalid message with its raw text and reasons to a quarantine folder."""
    out = run_folder(spark, "quarantine")
    append_parquet(conform.quarantine_messages(messages(spark, folder)), out)
    return spark.read.parquet(out)


def explode_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per reported alert of each parsed message, with its position."""
    return conform.explode_alerts(conform.normalize_messages(messages(spark, folder)))


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One valid reading per device and event time, the earliest delivery kept."""
    return combine.dedupe_readings(valid_topic(spark, folder))


def repeated_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads delivered more than once, with copies and first position."""
    return combine.repeated_messages(messages(spark, folder))


def device_id_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw device id spellings on the topic, their canonical id and use count."""
    return combine.device_id_spellings(messages(spark, folder))


def time_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-padded UTC date and time parts of each reading's event time."""
    readings = conform.normalize_messages(messages(spark, folder))
    return formats.with_time_parts(readings.select("partition", "offset", "event_time"))


def partition_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Per-second storage folder and file name of each message's ingest time."""
    return formats.partition_paths(messages(spark, folder))


def encode_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid reading serialised back to the live JSON message shape."""
    return formats.encode_json(valid_topic(spark, folder))


def iso_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Event time of each reading as ISO-8601 UTC text with milliseconds."""
    return formats.iso_timestamps(conform.normalize_messages(messages(spark, folder)))


def round_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every reading rounded to the decimals devices report."""
    return formats.round_measures(conform.normalize_messages(messages(spark, folder)))


def stringify_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings in the all-string export shape."""
    return formats.stringify_measures(valid_topic(spark, folder))


def latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Newest valid reading of every device on the topic."""
    cols = ["event_time", "partition", "offset", *MEASURES, "status", "alerts"]
    return analytics.latest_per_device(valid_topic(spark, folder), cols, ["event_time", "partition", "offset"])


def silent_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices silent for more than an hour before the fleet's newest reading."""
    return analytics.silent_devices(valid_topic(spark, folder))


def reporting_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Activity sessions of each device, split by silences over 30 minutes."""
    from gridpulse.plans.common import materialize

    readings = materialize(valid_topic(spark, folder).select("device_id", "event_time"))
    return sequences.reporting_sessions(readings)


def ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per ingest hour: timed messages and their event-to-ingest delay."""
    return analytics.ingest_lag(conform.normalize_messages(messages(spark, folder)))


def daily_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per ingest day: messages, valid readings and each failure reason."""
    return analytics.daily_quality_report(conform.conform_messages(messages(spark, folder)))


# SQL for the number of messages in the topic, over a view named ``bess_messages``.
MESSAGE_COUNT = "SELECT count(*) AS rows FROM bess_messages"


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of messages in the topic."""
    return analytics.count_rows(messages(spark, folder))


def describe_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Column names and types of the fixed ten-field parse."""
    return formats.describe_schema(conform.fixed_parse_messages(messages(spark, folder)))


def first_parsed_row(spark: SparkSession, folder: str) -> DataFrame:
    """One message under the fixed ten-field parse, from a bounded read."""
    prepare(spark)
    return conform.fixed_parse_messages(landed_messages(spark, table_path(folder, MESSAGES)).limit(1))


def topic_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Read the whole topic as one batch and append it, decoded, to the raw archive."""
    rows = messages(spark, folder).select(
        "partition",
        "offset",
        F.col("timestamp").alias("ingest_time"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )
    out = run_folder(spark, "raw-archive")
    append_parquet(rows, out)
    return spark.read.parquet(out)


def republish_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every valid reading as a JSON message keyed by its device id; returns the messages of the output topic.

    The output topic is a folder of landed messages; with format ``kafka`` the same writer sends to a broker.
    """
    topic = run_folder(spark, "readings-topic")
    publish(outgoing_messages(valid_topic(spark, folder)), "parquet", {"path": topic})
    return spark.read.parquet(topic).select("key", "value")


def archive_reparse(spark: SparkSession, folder: str) -> DataFrame:
    """Re-parse the raw key/value archive into valid readings, landing both sides.

    Builds the archive with the raw archive stream, reads it back as a
    bounded batch, appends valid readings to day-partitioned history and
    quarantines the rest with their reasons.
    """
    from gridpulse.plans.streams import build_raw_archive

    archive_path = build_raw_archive(spark, folder)
    archive = spark.read.parquet(archive_path)
    conformed = conform.conform_values(archive)
    readings = conform.valid_rows(conformed, conform.READING)
    root = run_folder(spark, "reparse")
    append_parquet(readings.withColumn("event_date", F.to_date("event_time")), f"{root}/history", ["event_date"])
    append_parquet(
        conform.invalid_rows(conformed, ["value_text", "reasons"]).withColumnRenamed("value_text", "value"),
        f"{root}/quarantine",
    )
    log.info("archive re-parse wrote %s", root)
    return spark.read.parquet(f"{root}/history").select(*conform.READING)
