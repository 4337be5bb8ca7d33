"""Device id spelling rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_space(text: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def canonical_device_id(raw: Column) -> Column:
    """One spelling per device: trimmed, lower-cased, no hyphen after ``bess``.

    ``bess-7``, ``BESS7`` and `` bess7 `` all become ``bess7``. Empty text
    becomes null.
    """
    cleaned = F.regexp_replace(F.lower(trim_space(raw)), r"^bess-", "bess")
    return F.when(cleaned != "", cleaned)
