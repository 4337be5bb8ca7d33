"""Shared inputs of the ready-made jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators import conform
from gridpulse.operators.history import by_day_and_device, clean_history
from gridpulse.operators.sql import DEFAULT_DATABASE
from gridpulse.session import content_version, read_table, run_folder, table_path, use_utc, work_root
from gridpulse.sinks.tables import build_once
from gridpulse.sources.topic import landed_messages, landed_table_stream

log = logging.getLogger("gridpulse")

MESSAGES = "bess_messages"
HISTORY = "bess_history"
BULK = "bulk_lines"
DUMPS = "history_dumps"
INSPECTIONS = "inspection_rows"
FILES_PER_BATCH = 200  # part files of a backlog that one micro-batch takes


def prepare(spark: SparkSession) -> None:
    """Session settings every job relies on."""
    use_utc(spark)
    # Of a key that a JSON object repeats, the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def spread(df: DataFrame) -> DataFrame:
    """Spread a source read by fewer tasks than the cluster has cores.

    A table stored as a few large row groups is read by a few tasks, which
    then also do all of the JSON parsing. Below the default parallelism the
    raw rows are shuffled round-robin over that many tasks first; a source
    that already has enough splits is left as it is.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The topic's messages as a bounded batch."""
    prepare(spark)
    return spread(landed_messages(spark, table_path(folder, MESSAGES)))


def message_stream(spark: SparkSession, folder: str, parsed: bool = True) -> DataFrame:
    """The topic's messages as a stream, from the earliest landed message.

    The table may be one file or a folder of part files. If the job parses
    messages and the table has fewer splits than the cluster has cores, each
    micro-batch is spread over the cores first, as in :func:`spread`. A Kafka source gets the same effect without a shuffle from its
    ``minPartitions`` option (see :func:`gridpulse.sources.topic.kafka_options`).
    """
    prepare(spark)
    path, target = table_path(folder, MESSAGES), spark.sparkContext.defaultParallelism
    stream = landed_table_stream(spark, path, FILES_PER_BATCH)
    few = parsed and landed_messages(spark, path).rdd.getNumPartitions() < target
    return stream.repartition(target) if few else stream


def history(spark: SparkSession, folder: str) -> DataFrame:
    """Stored history rows as landed."""
    prepare(spark)
    return spread(read_table(spark, folder, HISTORY))


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean history readings."""
    return clean_history(history(spark, folder))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where a job reads the same derived input in several branches (a
    summary joined back to its rows), so the input is computed once instead
    of once per branch, and its lineage is cut.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint(eager=True)


def clean_once(spark: SparkSession, folder: str) -> DataFrame:
    """Clean history readings from a table that is built once for each state of the stored history.

    For jobs that read them more than once or need a few columns or devices only. ``event_date`` is its partition.
    """
    prepare(spark)
    name = f"clean_readings_{content_version(spark, table_path(folder, HISTORY))}"
    build = lambda: by_day_and_device(clean(spark, folder))
    return build_once(spark, DEFAULT_DATABASE, name, build, run_folder(spark, "clean-readings"), ("event_date",))


def valid_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical readings of the valid topic messages."""
    return conform.valid_readings(messages(spark, folder))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Any table of the folder, spread over the cores when it has few splits."""
    prepare(spark)
    return spread(read_table(spark, folder, name))
