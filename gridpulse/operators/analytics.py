"""Fleet analytics over canonical readings.

All of these are hash aggregations with map-side partial aggregation, so a
device that sends a large share of all readings is pre-aggregated in every
task before the shuffle and never lands in one task whole. Joins of readings
against per-device summaries are left to adaptive execution, which measures
the summary at run time and broadcasts it only when it is small, and splits
skewed partitions when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.schema import MEASURES, REASONS

# Threshold rules: (rule name, measure, comparison, limit). All comparisons are strict.
THRESHOLD_RULES = (
    ("temperature_high", "temperature", ">", 35.0),
    ("low_voltage", "voltage", "<", 365.0),
    ("over_current", "current", ">", 19.0),
    ("battery_depleted", "state_of_charge", "<", 15.0),
)


def _fires(measure: str, op: str, limit: float) -> Column:
    c = F.col(measure)
    return c > limit if op == ">" else c < limit


def metric_rollup(readings: DataFrame, key: str = "device_id", measures=MEASURES) -> DataFrame:
    """Count, min, max and mean of each measure per key, plus one all-rows row with a null key."""
    aggs = [F.count(F.lit(1)).alias("readings")]
    for m in measures:
        aggs += [F.min(m).alias(f"min_{m}"), F.max(m).alias(f"max_{m}"), F.avg(m).alias(f"avg_{m}")]
    return readings.rollup(key).agg(*aggs)


def status_rollup(readings: DataFrame) -> DataFrame:
    """Readings, share of all readings, and mean temperature and power per status."""
    per_status = readings.groupBy("status").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("power_output").alias("avg_power_output"),
    )
    # One row per status value: the window spans a handful of rows.
    total = F.sum("readings").over(Window.partitionBy())
    return per_status.select(
        "status",
        "readings",
        (F.col("readings") / total).alias("share"),
        "avg_temperature",
        "avg_power_output",
    )


def bucket_metrics(readings: DataFrame, width: str = "1 hour") -> DataFrame:
    """Per device and half-open event-time bucket of ``width``, aligned to UTC."""
    return (
        readings.groupBy("device_id", F.window("event_time", width).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("temperature").alias("avg_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.avg("power_output").alias("avg_power_output"),
            F.min("state_of_charge").alias("min_state_of_charge"),
        )
        .select(
            "device_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "readings",
            "avg_temperature",
            "max_temperature",
            "avg_power_output",
            "min_state_of_charge",
        )
    )


def sliding_metrics(readings: DataFrame, width: str = "15 minutes", slide: str = "5 minutes") -> DataFrame:
    """Per device: count and mean temperature over sliding event-time windows."""
    return (
        readings.groupBy("device_id", F.window("event_time", width, slide).alias("w"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature"))
        .select(
            "device_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "readings",
            "avg_temperature",
        )
    )


def breached_rules(rules=THRESHOLD_RULES) -> Column:
    """Array of (rule, value) structs for the rules a reading breaches."""
    return F.array_compact(
        F.array(
            *[
                F.when(
                    _fires(measure, op, limit),
                    F.struct(F.lit(name).alias("rule"), F.col(measure).cast("double").alias("value")),
                )
                for name, measure, op, limit in rules
            ]
        )
    )


def threshold_alerts(readings: DataFrame, keep=("device_id", "event_time"), rules=THRESHOLD_RULES) -> DataFrame:
    """One row per reading and threshold rule it breaches, with the tested value."""
    return readings.select(*keep, F.explode(breached_rules(rules)).alias("a")).select(
        *keep, F.col("a.rule").alias("rule"), F.col("a.value").alias("value")
    )


def daily_alert_counts(alerts: DataFrame) -> DataFrame:
    """Per UTC day and rule: alert rows and distinct devices."""
    return (
        alerts.groupBy(F.to_date("event_time").alias("day"), "rule")
        .agg(F.count(F.lit(1)).alias("alerts"), F.countDistinct("device_id").alias("devices"))
    )


def alert_agreement(readings: DataFrame, rules=THRESHOLD_RULES) -> DataFrame:
    """Reported versus computed alerts per alert name, in one pass.

    A single global aggregate of conditional counts (partial per task), then
    unpivoted to one row per alert name so all names appear, zeros included.
    """
    aggs = []
    for name, measure, op, limit in rules:
        reported = F.array_contains("alerts", name)
        breached = F.coalesce(_fires(measure, op, limit), F.lit(False))
        aggs += [
            F.count_if(reported).alias(f"{name}__reported"),
            F.count_if(breached).alias(f"{name}__breached"),
            F.count_if(reported & breached).alias(f"{name}__both"),
        ]
    totals = readings.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("alert"),
                    F.col(f"{name}__reported").alias("reported"),
                    F.col(f"{name}__breached").alias("breached"),
                    F.col(f"{name}__both").alias("both"),
                )
                for name, _, _, _ in rules
            ]
        )
    )
    return totals.select(rows.alias("r")).select(
        "r.alert",
        "r.reported",
        "r.breached",
        "r.both",
        (F.col("r.reported") - F.col("r.both")).alias("reported_only"),
        (F.col("r.breached") - F.col("r.both")).alias("breached_only"),
    )


def reported_alert_counts(readings: DataFrame) -> DataFrame:
    """Per UTC day and reported alert name: occurrences and readings carrying it.

    Each reading contributes one row per distinct name it carries, with the
    number of times it carries it, so no reading id is needed.
    """
    per_name = readings.select(
        F.to_date("event_time").alias("day"),
        "alerts",
        F.explode(F.array_distinct("alerts")).alias("alert"),
    ).withColumn("n", F.size(F.filter("alerts", lambda a: a == F.col("alert"))))
    return per_name.groupBy("day", "alert").agg(
        F.sum("n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("readings")
    )


def daily_distinct_devices(readings: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct reporting devices and readings per UTC day, exact or HyperLogLog++."""
    if approximate:
        devices = F.approx_count_distinct("device_id", rsd).alias("devices_approx")
    else:
        devices = F.countDistinct("device_id").alias("devices")
    return readings.groupBy(F.to_date("event_time").alias("day")).agg(
        devices, F.count(F.lit(1)).alias("readings")
    )


def measure_quantiles(readings: DataFrame, measure: str = "temperature", accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of a measure per device.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    device's readings are summarised in every task before the shuffle. The
    rank error is at most ``1/accuracy`` of the device's reading count.
    """
    q = F.percentile_approx(measure, [0.5, 0.95], accuracy)
    return readings.groupBy("device_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("q")).select(
        "device_id",
        "readings",
        F.col("q")[0].alias(f"p50_{measure}"),
        F.col("q")[1].alias(f"p95_{measure}"),
    )


def measure_outliers(readings: DataFrame, measure: str = "temperature", limit: float = 3.0) -> DataFrame:
    """Readings more than ``limit`` population standard deviations from their device's mean."""
    stats = readings.groupBy("device_id").agg(
        F.avg(measure).alias("device_mean"), F.stddev_pop(measure).alias("_sd")
    )
    z = (F.col(measure) - F.col("device_mean")) / F.col("_sd")
    return (
        readings.select("device_id", "event_time", measure)
        .join(stats, "device_id")
        .filter((F.col("_sd") > 0) & (F.abs(F.col(measure) - F.col("device_mean")) > limit * F.col("_sd")))
        .select("device_id", "event_time", measure, "device_mean", z.alias("z"))
    )


def hottest_devices(readings: DataFrame, k: int = 10, limit: float = 35.0) -> DataFrame:
    """The ``k`` devices with the highest peak temperature, ranked.

    Ties go to more readings above ``limit``, then to the smaller device id.
    The top-k runs as a per-task top-k followed by a merge of k rows each.
    """
    per_device = readings.groupBy("device_id").agg(
        F.max("temperature").alias("max_temperature"),
        F.count_if(F.col("temperature") > limit).alias("readings_above_35"),
    )
    order = [F.desc("max_temperature"), F.desc("readings_above_35"), F.asc("device_id")]
    top = per_device.orderBy(*order).limit(k)
    # The ranking window runs over the k rows that remain.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "device_id",
        "max_temperature",
        "readings_above_35",
    )


def fleet_power_timeline(readings: DataFrame, width: str = "1 hour") -> DataFrame:
    """Per UTC bucket: reporting devices, readings, and the sum of per-device mean power in kW."""
    per_device = readings.groupBy(
        F.window("event_time", width).start.alias("hour_start"), "device_id"
    ).agg(F.count(F.lit(1)).alias("n"), F.avg("power_output").alias("p"))
    return per_device.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("devices"),
        F.sum("n").alias("readings"),
        (F.sum("p") / 1000.0).alias("fleet_power_kw"),
    )


def status_share_by_device_day(readings: DataFrame) -> DataFrame:
    """Per device and UTC day: readings and the share in each status."""
    n = F.count(F.lit(1))
    return readings.groupBy("device_id", F.to_date("event_time").alias("day")).agg(
        n.alias("readings"),
        (F.count_if(F.col("status") == "operational") / n).alias("operational_share"),
        (F.count_if(F.col("status") == "maintenance") / n).alias("maintenance_share"),
        (F.count_if(F.col("status") == "fault") / n).alias("fault_share"),
    )


def ingest_lag(readings: DataFrame, width: str = "1 hour", late_ms: int = 60000) -> DataFrame:
    """Per ingest-time bucket: readings with a time and their event-to-ingest delay."""
    lag = F.unix_millis("ingest_time") - F.unix_millis("event_time")
    return (
        readings.filter(F.col("event_time").isNotNull())
        .select(F.window("ingest_time", width).start.alias("bucket_start"), lag.alias("lag_ms"))
        .groupBy("bucket_start")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.avg("lag_ms").alias("mean_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
            F.count_if(F.col("lag_ms") > late_ms).alias("late_messages"),
        )
    )


def daily_quality_report(conformed: DataFrame) -> DataFrame:
    """Per UTC ingest day: messages per failure reason, plus ``valid`` and ``all``.

    One aggregate of conditional counts per day (partial per task), then
    unpivoted: every day has ``valid`` (possibly 0) and ``all``; a failure
    reason appears on the days it occurs, a message with several reasons
    counting under each.
    """
    counts = [F.count_if(F.col("valid")).alias("valid"), F.count(F.lit(1)).alias("all")]
    counts += [F.count_if(F.array_contains("reasons", r)).alias(r) for r in REASONS]
    per_day = conformed.groupBy(F.to_date("ingest_time").alias("day")).agg(*counts)
    labels = ["valid", "all", *REASONS]
    unpivoted = per_day.select(
        "day",
        F.explode(F.array(*[F.struct(F.lit(n).alias("reason"), F.col(n).alias("messages")) for n in labels])).alias("r"),
    ).select("day", "r.reason", "r.messages")
    return unpivoted.filter(F.col("reason").isin("valid", "all") | (F.col("messages") > 0))


def latest_per_device(readings: DataFrame, columns: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per device, via ``max_by``.

    ``max_by`` is a partial aggregate: every task keeps one candidate per
    device, so a hot device costs one row per task in the shuffle.
    """
    payload = F.struct(*columns)
    best = F.max_by(payload, F.struct(*order))
    return readings.groupBy("device_id").agg(best.alias("r")).select("device_id", "r.*")


def silent_devices(readings: DataFrame, silence_hours: float = 1.0) -> DataFrame:
    """Devices whose newest reading is more than ``silence_hours`` older than the fleet's newest.

    The fleet's newest time is a scalar subquery over the per-device table.
    """
    last = readings.groupBy("device_id").agg(F.max("event_time").alias("last_seen"))
    newest = last.select(F.max("last_seen")).scalar()
    silent = (F.unix_micros(newest) - F.unix_micros("last_seen")) / 3.6e9
    return last.select("device_id", "last_seen", silent.alias("silent_hours")).filter(
        F.col("silent_hours") > silence_hours
    )


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """The row count of a DataFrame as a one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).alias(name))


