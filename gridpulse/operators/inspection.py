"""Reports over a food-safety inspection export (all columns text)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# SQL for the count of RED violations per business name, over a view named ``inspections``.
RED_VIOLATIONS_PER_NAME = """
SELECT name, count(*) AS total_red_violations
FROM inspections
WHERE violation_type = 'RED'
GROUP BY name
"""


# SQL for the exported RED violation counts, all text, over a view named ``inspection_rows``.
RED_VIOLATIONS_EXPORTED = """
SELECT name, CAST(count(*) AS VARCHAR) AS total_red_violations
FROM inspection_rows
WHERE violation_type = 'RED'
GROUP BY name
"""

# SQL for the rows per (name, violation type), per name and overall, over a view named ``inspection_rows``.
VIOLATION_ROLLUP = """
SELECT CASE grouping(name, violation_type) WHEN 0 THEN 'name_type' WHEN 1 THEN 'name' ELSE 'all' END AS level,
       name, violation_type, count(*) AS rows
FROM inspection_rows
GROUP BY ROLLUP (name, violation_type)
"""


# Header names of the inspection export and the column names the reports use.
EXPORT_COLUMNS = {
    "Name": "name",
    "Address": "address",
    "City": "city",
    "Inspection Date": "inspection_date",
    "Inspection Type": "inspection_type",
    "Inspection Result": "inspection_result",
    "Violation Type": "violation_type",
    "Violation Code": "violation_code",
    "Violation Description": "violation_description",
    "Violation Points": "violation_points",
    "Record ID": "record_id",
}


def from_export_csv(spark, path: str, mapping: dict[str, str] | None = None) -> DataFrame:
    """Inspection rows from the header CSV export, all text, with report column names.

    Only the columns present in the file's header are kept.
    """
    from gridpulse.operators.columns import select_rename
    from gridpulse.sources.files import csv_scan

    raw = csv_scan(spark, path)
    wanted = {k: v for k, v in (mapping or EXPORT_COLUMNS).items() if k in raw.columns}
    return select_rename(raw, wanted)


def with_column_names(export: DataFrame) -> DataFrame:
    """An export's columns under lower-case names with underscores, all text; empty fields are null."""
    return export.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c.strip().lower().replace(" ", "_")) for c in export.columns])


def red_violation_counts(rows: DataFrame, view: str = "inspections") -> DataFrame:
    """RED violations per business name, through a named view queried in SQL.

    ``violation_type`` must equal ``RED`` exactly; names are compared as exact
    text and a null name is a group of its own.
    """
    rows.createOrReplaceTempView(view)
    return rows.sparkSession.sql(RED_VIOLATIONS_PER_NAME.replace("inspections", view))


def violation_rollup(rows: DataFrame) -> DataFrame:
    """Rows per (name, violation type), per name, and overall, labelled by ``level``."""
    level = (
        F.when(F.col("_g") == 0, "name_type").when(F.col("_g") == 1, "name").otherwise("all")
    )
    return (
        rows.rollup("name", "violation_type")
        .agg(F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("_g"))
        .select(level.alias("level"), "name", "violation_type", "rows")
    )
