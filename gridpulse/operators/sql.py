"""SQL access to stored history: views, a catalog table and ad-hoc queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.schema import HISTORY_STORED

DEFAULT_DATABASE = "bessdatadb"
DEFAULT_TABLE = "bess"

# The answer when no query text is given: any ten rows of the history table.
DEFAULT_PREVIEW = 'SELECT * FROM "{database}"."{table}" LIMIT 10'


def view_sql(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Name a DataFrame as a temporary view and run SQL over it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)


def register_history_table(
    spark: SparkSession,
    location: str,
    database: str = DEFAULT_DATABASE,
    table: str = DEFAULT_TABLE,
    partitioned: bool = True,
    version: str = "",
) -> DataFrame:
    """Register stored history as an external table; nothing is copied.

    A ``partitioned`` folder holds Parquet under ``year=/month=/day=``;
    partition values are declared as text so ``01`` never becomes ``1``, and
    every partition folder found is registered. Otherwise the date parts are
    columns of the files. ``version`` is kept with the table, to tell later
    what was registered. Returns the table.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in HISTORY_STORED.fields)
    spark.sql(
        f"CREATE TABLE `{database}`.`{table}` ({columns}) USING parquet "
        f"{'PARTITIONED BY (year, month, day) ' if partitioned else ''}LOCATION '{location}' COMMENT '{version}'"
    )
    if partitioned:
        spark.catalog.recoverPartitions(f"`{database}`.`{table}`")
    return spark.table(f"`{database}`.`{table}`")


def adhoc_sql(
    spark: SparkSession,
    sql: str | None = None,
    database: str = DEFAULT_DATABASE,
    table: str = DEFAULT_TABLE,
) -> DataFrame:
    """Run a caller's SQL in ``database``; no or empty text means the ten-row preview.

    Double-quoted names are identifiers, as in ANSI SQL. The current database
    and the quoting setting are restored afterwards. The SQL runs with the
    caller's rights, so this is for trusted callers; errors propagate.
    """
    text = sql if sql and sql.strip() else DEFAULT_PREVIEW.format(database=database, table=table)
    previous_db = spark.catalog.currentDatabase()
    key = "spark.sql.ansi.doubleQuotedIdentifiers"
    previous_quotes = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        spark.catalog.setCurrentDatabase(database)
        return spark.sql(text)
    finally:
        spark.conf.set(key, previous_quotes)
        spark.catalog.setCurrentDatabase(previous_db)
