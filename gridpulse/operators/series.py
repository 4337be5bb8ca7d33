"""Device readings as functions of time: regular series, battery wear and faults that overlap.

The operators take one row per device and event time, see :func:`one_per_time`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.operators.sequences import interval_seconds, with_previous

HOUR = 3_600_000_000  # microseconds


def one_per_time(readings: DataFrame, **values: Column) -> DataFrame:
    """Readings of a device at the same time merged into one, which holds the named aggregates."""
    return readings.groupBy("device_id", "event_time").agg(*[v.alias(name) for name, v in values.items()])


def regular_series(readings: DataFrame, measures: list[str], step: str = "1 hour", max_gap: str = "1 day") -> DataFrame:
    """Measures at every full ``step``, on the straight line between the readings around it.

    Steps before a device's first reading, after its last, or within a gap
    longer than ``max_gap`` give no row.
    """
    width = interval_seconds(step) * 1_000_000
    now, before, at = F.unix_micros("event_time"), F.unix_micros("prev_event_time"), F.col("_at")
    last = now - F.pmod(now, F.lit(width))
    near = now - before <= interval_seconds(max_gap) * 1_000_000
    first = F.when(near, before - F.pmod(before, F.lit(width)) + width).when(now == last, last)
    steps = with_previous(readings, measures).withColumn("_at", F.explode(F.when(first <= last, F.sequence(first, last, F.lit(width)))))

    def value(m: str) -> Column:
        old, new = F.col(f"prev_{m}"), F.col(m)
        between = old + (new - old) * ((at - before) / (now - before))
        # Rounding must not carry a value past the readings around it.
        return F.when(at == now, new).otherwise(F.greatest(F.least(old, new), F.least(F.greatest(old, new), between)))

    return steps.select("device_id", F.timestamp_micros(at).alias("at_time"), *[value(m).alias(m) for m in measures])


def cycle_wear(readings: DataFrame) -> DataFrame:
    """Charge and discharge per device and day in percentage points, and full cycles so far.

    A step between two readings counts on the day of the later one.
    """
    change = F.col("state_of_charge") - F.col("prev_state_of_charge")
    total = lambda c: F.coalesce(F.sum(F.greatest(c, F.lit(0.0))), F.lit(0.0))
    steps = with_previous(readings, ["state_of_charge"]).select("device_id", F.to_date("event_time").alias("day"), F.coalesce(change, F.lit(0.0)).alias("change"))
    daily = steps.groupBy("device_id", "day").agg(total(F.col("change")).alias("charged_pct"), total(-F.col("change")).alias("discharged_pct"))
    so_far = Window.partitionBy("device_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("total_cycles", F.sum("discharged_pct").over(so_far) / 100)


def concurrent_faults(readings: DataFrame) -> DataFrame:
    """Per UTC hour: most devices in fault at one moment, when that began, and device hours in fault.

    ``readings`` have a boolean ``fault``. A fault lasts until the device's
    next reading. It is cut at full hours, and equal instants are summed
    before an hour is put in order, so an hour's task holds at most one row
    per distinct instant, however many devices report.
    """
    start, stop = F.unix_micros("prev_event_time"), F.unix_micros("event_time")
    floor = lambda t: t - F.pmod(t, F.lit(HOUR))
    faults = with_previous(readings, ["fault"]).filter("prev_fault")
    pieces = faults.select(start.alias("start"), stop.alias("stop"), F.explode(F.sequence(floor(start), floor(stop - 1), F.lit(HOUR))).alias("hour"))
    steps = F.array(F.struct(F.greatest("start", "hour").alias("at"), F.lit(1).alias("change")),
                    F.struct(F.least(F.col("stop"), F.col("hour") + HOUR).alias("at"), F.lit(-1).alias("change")))
    instants = pieces.select("hour", F.inline(steps)).groupBy("hour", "at").agg(F.sum("change").alias("change"))
    running = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = instants.withColumn("devices", F.sum("change").over(running))
    peak = F.max(F.struct("devices", (-F.col("at")).alias("back")))
    hours = counted.groupBy("hour").agg(peak.alias("peak"), F.sum(F.col("change") * (F.col("hour") + HOUR - F.col("at"))).alias("lasted"))
    return hours.select(F.timestamp_micros("hour").alias("hour_start"), F.col("peak.devices").alias("peak_devices"),
                        F.timestamp_micros(-F.col("peak.back")).alias("peak_start"), (F.col("lasted") / HOUR).alias("device_hours"))
