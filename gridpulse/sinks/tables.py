"""Named tables in the session catalog: saved results, tables built once, and tables with versions."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridpulse.session import path_exists


def save_table(df: DataFrame, database: str, name: str, location: str) -> DataFrame:
    """Save ``df`` as table ``database.name`` stored at ``location``, replacing the old version.

    Returns the table as read back from the catalog.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    df.write.mode("overwrite").option("path", location).saveAsTable(f"`{database}`.`{name}`")
    return spark.table(f"`{database}`.`{name}`")


def table_detail(spark: SparkSession, table: str, detail: str) -> str | None:
    """One line of a table's catalog entry, such as ``Location``; null if there is no such table or line."""
    if not spark.catalog.tableExists(table):
        return None
    row = spark.sql(f"DESCRIBE EXTENDED {table}").filter(f"col_name = '{detail}'").first()
    return row and row.data_type


def build_once(spark: SparkSession, database: str, name: str, build: Callable[[], DataFrame], location: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """The table ``database.name``, built and stored at ``location`` unless the catalog has it and its files are there."""
    table = f"`{database}`.`{name}`"
    known = table_detail(spark, table, "Location")
    if not known or not path_exists(spark, known):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        build().write.option("path", location).partitionBy(*partition_by).saveAsTable(table)
    return spark.table(table)


def current_version(spark: SparkSession, database: str, name: str) -> DataFrame | None:
    """What :func:`switch_version` last made the content of ``database.name``; none if it never did or the files are gone."""
    location = table_detail(spark, f"`{database}`.`{name}`", "Comment")
    return spark.table(f"`{database}`.`{name}`") if location and path_exists(spark, location) else None


def switch_version(df: DataFrame, database: str, name: str, location: str) -> DataFrame:
    """Make ``df`` the content of ``database.name``, which may be what ``df`` was read from.

    Each version is a table of its own at its own ``location``, and the name is a view
    of the current one. Replacing the view is one change in the catalog: readers get the old or
    the new version, and queries that have begun keep the version they began with.
    """
    spark, version = df.sparkSession, f"{name}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    df.write.option("path", location).saveAsTable(f"`{database}`.`{version}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` COMMENT '{location}' AS SELECT * FROM `{database}`.`{version}`")
    return spark.table(f"`{database}`.`{name}`")
