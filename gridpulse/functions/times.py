"""Instant parsing and UTC text forms of times.

These expressions format in the session time zone; jobs pin it to UTC with
:func:`gridpulse.session.use_utc` first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time with a Z or a +hh:mm / -hh:mm offset.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Names and patterns of the six zero-padded time parts.
TIME_PARTS = (
    ("year", "yyyy"),
    ("month", "MM"),
    ("day", "dd"),
    ("hour", "HH"),
    ("minute", "mm"),
    ("second", "ss"),
)


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 text with Z or an offset as a timestamp; null when invalid.

    Text without a zone, with day 32 or in another layout gives null.
    """
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def iso_millis(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def time_part_columns(ts: Column, levels: int = 6) -> dict[str, Column]:
    """Zero-padded UTC ``year`` … ``second`` text columns of a timestamp.

    Fractions of a second are dropped, never rounded.
    """
    return {name: F.date_format(ts, pattern) for name, pattern in TIME_PARTS[:levels]}


def partition_path(ts: Column) -> Column:
    """``year=YYYY/month=MM/day=DD/hour=HH/minute=mm/second=ss`` of a time."""
    return F.date_format(
        ts, "'year='yyyy'/month='MM'/day='dd'/hour='HH'/minute='mm'/second='ss"
    )


def partition_file_name(ts: Column) -> Column:
    """``telemetry-YYYY-MM-DD-HH-mm-ss.json``: one file name per second."""
    return F.date_format(ts, "'telemetry-'yyyy-MM-dd-HH-mm-ss'.json'")
