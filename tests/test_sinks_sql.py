import pyarrow.parquet as pq

from gridpulse.operators import inspection, sql as sqlops
from gridpulse.plans.inspection import load_inspections
from gridpulse.schema import HISTORY_STORED
from gridpulse.sinks.tables import save_table


def test_red_counts_exact_matching(spark):
    rows = [("A", "RED"), ("A", "RED"), ("A", "red"), ("A ", "RED"), (None, "RED"), ("B", "RED "), ("C", None), ("C", "BLUE")]
    df = spark.createDataFrame(rows, "name string, violation_type string")
    got = {(r.name, r.total_red_violations) for r in inspection.red_violation_counts(df).collect()}
    assert got == {("A", 2), ("A ", 1), (None, 1)}
    roll = {(r.level, r.name, r.violation_type): r.rows for r in inspection.violation_rollup(df).collect()}
    assert roll[("all", None, None)] == 8
    assert roll[("name", "A", None)] == 3 and roll[("name_type", "C", None)] == 1 and roll[("name", "C", None)] == 2


def test_catalog_table_and_adhoc_sql(spark, small, scratch):
    src = spark.read.parquet(f"{small}/bess_history.parquet")
    src.write.partitionBy("year", "month", "day").parquet(f"{scratch}/landed")
    table = sqlops.register_history_table(spark, f"{scratch}/landed", "testdb", "bess")
    parts = table.groupBy("year", "month", "day").count().collect()
    assert sum(r["count"] for r in parts) == src.count()
    assert all(r.month is None or len(r.month) == 2 for r in parts)
    preview = sqlops.adhoc_sql(spark, None, "testdb", "bess")
    assert preview.count() == 10 and preview.columns == [f.name for f in HISTORY_STORED.fields]
    q = sqlops.adhoc_sql(spark, 'SELECT "device_id", count(*) AS n FROM "bess" GROUP BY "device_id"', "testdb", "bess")
    assert q.groupBy().sum("n").first()[0] == src.count()
    assert spark.catalog.currentDatabase() == "default"
    assert spark.conf.get("spark.sql.ansi.doubleQuotedIdentifiers") == "false"


def test_save_table_replaces(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    save_table(df, "testdb2", "t", f"{scratch}/t")
    back = save_table(df.filter("x = 1"), "testdb2", "t", f"{scratch}/t")
    assert [r.x for r in back.collect()] == [1]


def test_inspection_csv_export_is_renamed_and_counted(spark, scratch):
    from gridpulse.operators.columns import equality_filter, flatten_struct, select_rename, threshold_filter

    # Made-up inspection lines for the test.
    with open(f"{scratch}/export.csv", "w") as fh:
        fh.write('Name,Violation Type,City\n"Harbor Burger Co",RED,X\n"Harbor Burger Co",red,X\n,RED,Y\n"Twin, Wok",RED,Z\n')
    rows = inspection.from_export_csv(spark, f"{scratch}/export.csv")
    assert rows.columns == ["name", "city", "violation_type"] or set(rows.columns) == {"name", "violation_type", "city"}
    got = {(r.name, r.total_red_violations) for r in inspection.red_violation_counts(rows).collect()}
    assert got == {("Harbor Burger Co", 1), (None, 1), ("Twin, Wok", 1)}
    df = spark.createDataFrame([(35.0, "RED"), (35.1, "red"), (None, "RED")], "temperature double, `Violation Type` string")
    assert [r.temperature for r in threshold_filter(df, "temperature", 35.0).collect()] == [35.1]
    assert select_rename(df, {"Violation Type": "violation_type"}).columns == ["violation_type"]
    assert equality_filter(select_rename(df, {"Violation Type": "v"}), "v", "RED").count() == 2
    nested = spark.createDataFrame([(1, (2, "a"))], "id int, data struct<x:int, y:string>")
    assert flatten_struct(nested, "data").columns == ["id", "x", "y"]


def test_inspection_load_goes_by_header_names(spark, scratch):
    with open(f"{scratch}/export.csv", "w", newline="") as f:  # made-up rows with quotes, a line break and a leading zero
        f.write('Violation Code,Name,Record Id\n0110," A ""B"", \\\nC ",\n"",é,7\n')
    for _ in range(2):  # a second load replaces the first
        load_inspections(spark, f"{scratch}/export.csv", f"{scratch}/table", "loaded_inspections")
    rows = spark.sql("SELECT name, violation_code, record_id FROM loaded_inspections").collect()
    assert sorted(map(tuple, rows)) == [(' A "B", \\\nC ', "0110", None), ("é", None, "7")]
