"""What messages say beyond the reading: firmware versions, sending gateways and the fields they carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.operators.conform import conform_objects, one_json_value
from gridpulse.operators.sequences import latest_flag_time, with_previous


def _text_field(value: Column, name: str) -> Column:
    """A field of a VARIANT object if it holds a string; else null."""
    field = F.try_variant_get(value, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.variant_get(field, "$", "string"))


def tagged_readings(messages: DataFrame) -> DataFrame:
    """Every message's canonical reading and verdict, with its ``firmware`` and ``producer``.

    ``firmware`` is in lower case without surrounding spaces. Both are null
    where the message names none; blank firmware counts as none.
    """
    parsed = messages.select("partition", "offset", F.col("timestamp").alias("ingest_time"), "value",
                             one_json_value(F.col("value").cast("string")).alias("_json"))
    version = F.lower(F.trim(_text_field(F.col("_json"), "firmware")))
    keep = ["partition", "offset", "ingest_time", "value", F.when(version != "", version).alias("firmware"),
            _text_field(F.col("_json"), "producer").alias("producer")]
    return conform_objects(parsed, F.col("_json"), keep)


def fault_rates(readings: DataFrame) -> DataFrame:
    """Per firmware: devices, readings, share of faults, and when it was first and last seen."""
    faults = F.count_if(F.col("status") == "fault")
    return readings.groupBy("firmware").agg(
        F.count_distinct("device_id").alias("devices"),
        F.count(F.lit(1)).alias("readings"),
        faults.alias("faults"),
        (faults / F.count(F.lit(1))).alias("fault_share"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def delivery_report(tagged: DataFrame, late_ms: int = 60_000) -> DataFrame:
    """Per gateway and firmware: messages, repeated payloads, invalid and late messages.

    Payloads are told apart by their SHA-256 digest, so the exchange carries
    32 bytes per payload and not its text.
    """
    late = F.unix_millis("ingest_time") - F.unix_millis("event_time") > late_ms
    messages = tagged.filter("parseable").withColumn("_digest", F.unhex(F.sha2("value", 256)))
    return messages.groupBy("producer", "firmware").agg(
        F.count(F.lit(1)).alias("messages"),
        (F.count(F.lit(1)) - F.count_distinct("_digest")).alias("retries"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if(late).alias("late_messages"),
    )


def first_deliveries(readings: DataFrame) -> DataFrame:
    """``device_id, event_time, firmware, fault`` of the first delivery of each device and event time."""
    first = F.min_by(F.struct("firmware", (F.col("status") == "fault").alias("fault")), F.struct("partition", "offset"))
    return readings.groupBy("device_id", "event_time").agg(first.alias("r")).select("device_id", "event_time", "r.*")


def rollout_impact(readings: DataFrame) -> DataFrame:
    """Fault share before and after each change from one firmware to another.

    ``readings`` come from :func:`first_deliveries`. A device's consecutive
    readings with one version form a run; each change compares two adjacent
    runs. Runs are labelled per device and hour, so a busy device isn't one
    task's work; only the runs themselves are ordered per device.
    """
    previous = with_previous(readings, ["firmware"])
    changed = ~F.col("firmware").eqNullSafe(F.col("prev_firmware"))
    runs = latest_flag_time(previous, changed).groupBy("device_id", "_group_start", "firmware").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("fault").alias("faults"))
    before = F.lag(F.struct("firmware", "n", "faults")).over(Window.partitionBy("device_id").orderBy("_group_start"))
    changes = runs.withColumn("before", before).filter("before is not null")
    return changes.groupBy(F.col("before.firmware").alias("from_firmware"), F.col("firmware").alias("to_firmware")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("device_id").alias("devices"),
        F.sum("before.n").alias("readings_before"),
        (F.sum("before.faults") / F.sum("before.n")).alias("fault_share_before"),
        F.sum("n").alias("readings_after"),
        (F.sum("faults") / F.sum("n")).alias("fault_share_after"),
    )


def field_catalog(messages: DataFrame) -> DataFrame:
    """Every top-level field of the messages of each topic, by JSON type, with its use and first and last ingest time."""
    parsed = messages.select("topic", "timestamp", one_json_value(F.col("value").cast("string")).alias("json"))
    fields = parsed.lateralJoin(messages.sparkSession.tvf.variant_explode(F.col("json").outer())).filter("key is not null")
    found = F.schema_of_variant("value")
    kind = (F.when(found == "STRING", "string").when(found == "VOID", "null").when(found == "BOOLEAN", "boolean")
            .when(found.startswith("ARRAY"), "array").when(found.startswith("OBJECT"), "object").otherwise("number"))
    return fields.groupBy("topic", F.col("key").alias("field"), kind.alias("json_type")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_ingest"), F.max("timestamp").alias("last_ingest"))
