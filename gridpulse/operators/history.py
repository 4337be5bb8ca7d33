"""Stored history: from landed rows to trustworthy typed readings."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.ids import canonical_device_id
from gridpulse.functions.numbers import float_as_decimal_double, is_finite, round_half_away
from gridpulse.functions.times import parse_iso_instant
from gridpulse.operators.conform import keep_rows
from gridpulse.schema import ALERT_NAMES, DECIMALS, HISTORY_STORED, MEASURES, RANGES, STATUSES

STORED_COLUMNS = [f.name for f in HISTORY_STORED.fields]
READING = ["device_id", "event_time", *MEASURES, "status", "alerts"]


def clean_history(history: DataFrame) -> DataFrame:
    """Clean history readings from stored history rows.

    Per row: one device id spelling, ``event_time`` from the ISO timestamp,
    each float measure rounded to its reported decimals as a double, and
    ``alerts`` parsed from its JSON text. Rows with a missing id or time, a
    missing, NaN or out-of-range measure (after rounding), an unknown status
    or alerts that are not a JSON array of known names are dropped. Rows
    identical in every stored column count once; rows that only share device
    and time all stay.

    Copies are collapsed on the raw stored columns before anything is
    derived, so the de-duplication is a hash aggregation over plain columns;
    validity is a function of the stored columns, so the order of the two
    steps does not change the result. Rows are kept with
    :func:`gridpulse.operators.conform.keep_rows` so the derived columns are
    computed once per row.
    """
    alert_items = F.from_json(F.col("alerts"), "array<string>")
    known = F.array(*[F.lit(a) for a in ALERT_NAMES])
    alerts_ok = F.coalesce(
        (F.size(F.array_except(alert_items, known)) == 0)
        & (F.size(F.array_compact(alert_items)) == F.size(alert_items)),
        F.lit(False),
    )
    derived = {
        "_device": canonical_device_id(F.col("device_id")),
        "_time": parse_iso_instant(F.col("timestamp")),
        "_alerts": alert_items,
        "_alerts_ok": alerts_ok,
    }
    for m in MEASURES:
        derived[f"_{m}"] = round_half_away(float_as_decimal_double(F.col(m)), DECIMALS[m])
    # Copies collapse first, on the raw stored columns: a hash aggregate whose
    # partial step folds repeated rows in every task before the shuffle.
    rows = history.select(*STORED_COLUMNS).distinct().withColumns(derived)

    keep = (
        F.col("_device").isNotNull()
        & F.col("_time").isNotNull()
        & F.col("_alerts_ok")
        & F.coalesce(F.col("status").isin(*STATUSES), F.lit(False))
    )
    for m in MEASURES:
        lo, hi = RANGES[m]
        v = F.col(f"_{m}")
        keep = keep & v.isNotNull() & is_finite(v) & (v >= lo) & (v <= hi)

    canonical = [
        F.col("_device").alias("device_id"),
        F.col("_time").alias("event_time"),
        *[F.col(f"_{m}").alias(m) for m in MEASURES],
        "status",
        F.col("_alerts").alias("alerts"),
    ]
    projected = rows.withColumn("_keep", keep).select(*canonical, "_keep")
    return keep_rows(projected, "_keep", list(READING))


def by_day(readings: DataFrame, writers: int = 16) -> DataFrame:
    """Readings with their ``event_date``, of which up to ``writers`` tasks write a day's folder, in one pass over the readings."""
    dated = readings.withColumn("event_date", F.to_date("event_time"))
    return dated.repartition("event_date", F.pmod(F.xxhash64("device_id", "event_time"), F.lit(writers)))


def by_day_and_device(readings: DataFrame) -> DataFrame:
    """Readings with their ``event_date``, laid out for a table partitioned by it.

    Within a day, a file holds a range of devices in order, so that a lookup
    skips most files and row groups by their statistics. Ranges may end
    within a device, so a device that sends a large share of all readings is spread over several tasks.
    """
    dated = readings.withColumn("event_date", F.to_date("event_time"))
    return dated.repartitionByRange("event_date", "device_id", "event_time").sortWithinPartitions("event_date", "device_id", "event_time")


def history_lookup(readings: DataFrame, devices: list[str], start: str, end: str, columns: list[str]) -> DataFrame:
    """Chosen columns of chosen devices in ``[start, end)`` from clean readings stored by ``event_date``.

    ``start`` and ``end`` are ISO-8601 instants. Only the folders of the days
    that the range touches are read, and in them only what may hold the
    devices. Device ids are compared in canonical spelling.
    """
    first = datetime.fromisoformat(start.replace("Z", "+00:00")).astimezone(timezone.utc)
    last = (datetime.fromisoformat(end.replace("Z", "+00:00")) - timedelta(microseconds=1)).astimezone(timezone.utc)
    return readings.filter(
        F.col("event_date").between(F.lit(first.date()), F.lit(last.date()))
        & F.col("device_id").isin(*[canonical_device_id(F.lit(x)) for x in devices])
        & (F.col("event_time") >= F.lit(start).cast("timestamp"))
        & (F.col("event_time") < F.lit(end).cast("timestamp"))
    ).select("device_id", "event_time", *columns)
