from pyspark.sql import functions as F

from gridpulse.functions.numbers import round_half_away, shortest_text
from gridpulse.functions.times import iso_millis, parse_iso_instant, partition_file_name, partition_path, time_part_columns
from gridpulse.operators import formats


def test_time_parts_and_paths(spark):
    df = spark.createDataFrame([("2024-02-29T23:59:59.999Z",), ("2024-03-01T05:29:59.999+05:30",), ("2024-02-30T00:00:00.000Z",)], "s string")
    t = parse_iso_instant(F.col("s"))
    rows = df.select(t.alias("t"), *[c.alias(n) for n, c in time_part_columns(t).items()], partition_path(t).alias("p"),
                     partition_file_name(t).alias("f"), iso_millis(t).alias("iso")).collect()
    assert tuple(rows[0][1:7]) == ("2024", "02", "29", "23", "59", "59")
    assert rows[0].p == "year=2024/month=02/day=29/hour=23/minute=59/second=59"
    assert rows[0].f == "telemetry-2024-02-29-23-59-59.json" and rows[0].iso == "2024-02-29T23:59:59.999Z"
    assert rows[1].iso == "2024-02-29T23:59:59.999Z"
    assert rows[2].t is None and rows[2].year is None


def test_rounding_and_text(spark):
    df = spark.createDataFrame([(2.675,), (-0.05,), (float("nan"),), (None,), (94.0,), (361.87,)], "x double")
    rows = df.select(round_half_away(F.col("x"), 2).alias("r2"), round_half_away(F.col("x"), 1).alias("r1"), shortest_text(F.col("x")).alias("s")).collect()
    assert rows[0].r2 == 2.68 and rows[1].r1 == -0.1 and rows[2].r1 != rows[2].r1 and rows[3].r1 is None
    assert [r.s for r in rows[4:]] == ["94", "361.87"]
    again = df.select(round_half_away(round_half_away(F.col("x"), 2), 2).alias("a"), round_half_away(F.col("x"), 2).alias("b")).collect()
    assert all(r.a == r.b or (r.a != r.a and r.b != r.b) or r.a is None for r in again)


def test_stringify_result(spark):
    df = spark.createDataFrame([("a", 361.87, None), ("", float("nan"), 4500.0), (None, None, None)], "s string, f float, g float")
    rows = formats.stringify_result(df).collect()
    assert [tuple(r) for r in rows] == [("a", "361.87", ""), ("", "NaN", "4500.0"), ("", "", "")]
