"""Projections and row filters used across the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the columns named in ``mapping`` and rename them; names may contain spaces."""
    return df.select(*[F.col(f"`{old}`").alias(new) for old, new in mapping.items()])


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Lift the fields of struct ``column`` to the top level, keeping the other columns."""
    others = [F.col(f"`{c}`") for c in df.columns if c != column]
    return df.select(*others, f"`{column}`.*")


def threshold_filter(df: DataFrame, column: str, limit: float) -> DataFrame:
    """Rows whose ``column`` is strictly above ``limit``; null drops out."""
    return df.filter(F.col(column) > limit)


def equality_filter(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case and spaces count)."""
    return df.filter(F.col(column) == value)


def inline_array(df: DataFrame, column: str) -> DataFrame:
    """One row per element of an array-of-structs column, its fields lifted beside the other columns.

    An empty or null array gives no row.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c != column]
    return df.select(*others, F.inline(F.col(f"`{column}`")))
