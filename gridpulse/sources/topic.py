"""Topic messages, as a stream or as a bounded batch.

A Kafka topic is read with Spark's Kafka source. The same envelope columns
(``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``) can also come from Parquet files holding landed messages,
which is how replays and tests feed the same jobs without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.schema import MESSAGE_ENVELOPE


def kafka_options(
    brokers: str,
    topic: str,
    starting_offsets: str = "latest",
    ending_offsets: str | None = None,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    client: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka source for one topic.

    ``starting_offsets`` applies only to a query's first run; afterwards its
    checkpoint decides where to resume. Client settings go under the
    ``kafka.`` prefix.
    """
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if ending_offsets is not None:
        opts["endingOffsets"] = ending_offsets
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions is not None:
        opts["minPartitions"] = str(min_partitions)
    for k, v in (client or {}).items():
        opts[k if k.startswith("kafka.") else f"kafka.{k}"] = v
    return opts


def kafka_stream(spark: SparkSession, brokers: str, topic: str, starting_offsets: str = "latest", **kw) -> DataFrame:
    """Subscribe to a topic as a stream of envelope rows."""
    return spark.readStream.format("kafka").options(**kafka_options(brokers, topic, starting_offsets, **kw)).load()


def kafka_replay(spark: SparkSession, brokers: str, topic: str, **kw) -> DataFrame:
    """Read a topic from earliest to latest offsets as one bounded batch."""
    opts = kafka_options(brokers, topic, "earliest", "latest", **kw)
    return spark.read.format("kafka").options(**opts).load()


def landed_messages(spark: SparkSession, path: str) -> DataFrame:
    """Landed topic messages (Parquet with the envelope columns) as a bounded batch."""
    return spark.read.schema(MESSAGE_ENVELOPE).parquet(path)


def landed_message_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream landed topic messages from Parquet files in ``folder``.

    New files matching ``file_glob`` are picked up as they appear; each file
    is read once per query, tracked by the query's checkpoint.
    """
    reader = spark.readStream.schema(MESSAGE_ENVELOPE).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def landed_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landed table, stored as one Parquet file or as a folder of part files.

    A backlog arrives in batches of at most ``max_files_per_trigger`` files, or in one batch.
    """
    # A file source takes a plain path for a folder; as a pattern it may also name a single file.
    return landed_message_stream(spark, f"{path[:-1]}[{path[-1]}]", "*.parquet", max_files_per_trigger)
