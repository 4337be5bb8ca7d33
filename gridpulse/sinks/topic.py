"""Publishing keyed messages to a topic: a Kafka topic, or a folder of landed messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridpulse.functions.jsonfmt import encode_reading_json
from gridpulse.streaming.jobs import foreach_batch


def keyed_messages(rows: DataFrame, key: str = "device_id", value: Column | None = None) -> DataFrame:
    """``key`` and ``value`` text of one message per row; the value is the whole row as JSON unless given."""
    value = F.to_json(F.struct(*[F.col(f"`{c}`") for c in rows.columns])) if value is None else value
    return rows.select(F.col(key).cast("string").alias("key"), value.alias("value"))


def outgoing_messages(readings: DataFrame) -> DataFrame:
    """Key/value text of one message per reading: key the device id, value its JSON in the live shape."""
    return keyed_messages(readings, value=encode_reading_json())


def publish(messages: DataFrame, fmt: str, options: dict[str, str], batch_id: int = 0) -> None:
    """Publish ``key, value`` rows as batch ``batch_id``.

    With ``fmt`` ``kafka``, ``options`` are those of Spark's Kafka sink
    (``kafka.bootstrap.servers``, ``topic``), and a repeated batch sends the same messages
    again: the sink can't take them back. With a file format, ``options`` has
    the ``path`` of a folder in which every batch has its own subfolder, so a
    repeated batch replaces what it wrote before.
    """
    if fmt == "kafka":
        messages.write.format(fmt).options(**options).save()
    else:
        folder = {"path": f"{options['path']}/batch={batch_id}"}
        messages.write.format(fmt).mode("overwrite").options(**{**options, **folder}).save()


def publish_stream(messages: DataFrame, fmt: str, options: dict[str, str], checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Publish a stream of ``key, value`` rows batch by batch with :func:`publish`."""
    return foreach_batch(messages, lambda batch, batch_id: publish(batch, fmt, options, batch_id), checkpoint, trigger)
