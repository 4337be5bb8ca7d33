import glob
import math
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from gridpulse.operators.history import by_day_and_device, clean_history, history_lookup
from gridpulse.schema import HISTORY_STORED
from tests import brute


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_history_matches_row_rules(spark, data_root, folder):
    path = f"{data_root}/{folder}/bess_history.parquet"
    rows = pq.read_table(path).to_pylist()
    distinct = {tuple(sorted(r.items(), key=lambda kv: kv[0])): r for r in rows}
    expected = Counter()
    for r in distinct.values():
        if any(isinstance(r[m], float) and math.isnan(r[m]) for m in brute.MEASURES):
            continue
        c = brute.clean_history_row(r)
        if c is not None:
            expected[c] += 1
    got = Counter(
        (r.device_id, r.event_time, *[getattr(r, m) for m in brute.MEASURES], r.status, tuple(r.alerts))
        for r in clean_history(spark.read.parquet(path)).collect()
    )
    assert got == expected


def history_rows(spark, rows):
    return spark.createDataFrame(rows, HISTORY_STORED)


def stored(device, ts, v=380.0, c=15.0, t=30.0, soc=50.0, p=5000.0, f=60.0, status="operational", alerts="[]"):
    day = ts[:10].split("-") if ts else [None, None, None]
    return (device, ts, v, c, t, soc, p, f, status, alerts, *day)


def test_clean_history_rules(spark):
    # Made-up stored rows for the test.
    rows = [
        stored("bess-7", "2024-01-02T00:00:00.000Z", t=35.05),
        stored("bess-7", "2024-01-02T00:00:00.000Z", t=35.05),
        stored("BESS7", "2024-01-02T00:00:00.000Z", t=35.05),
        stored("bess8", "2024-01-02T00:00:00.000Z", soc=-1.0),
        stored("bess8", "2024-01-02T00:00:00.000Z", t=float("nan")),
        stored("bess8", "", t=30.0),
        stored(None, "2024-01-02T00:00:00.000Z"),
        stored("bess9", "2024-01-02T00:00:00.000Z", status="Fault"),
        stored("bess9", "2024-01-02T00:00:00.000Z", alerts='["fan_failure"]'),
        stored("bess9", "2024-01-02T00:00:00.000Z", alerts="not json"),
        stored("bess9", "2024-01-02T00:00:00.000Z", alerts='["low_voltage","low_voltage"]', v=361.87),
    ]
    got = clean_history(history_rows(spark, rows)).collect()
    by_dev = Counter(r.device_id for r in got)
    assert by_dev == {"bess7": 2, "bess9": 1}
    seven = [r for r in got if r.device_id == "bess7"][0]
    assert seven.temperature == 35.1 and seven.event_time == datetime(2024, 1, 2)
    nine = [r for r in got if r.device_id == "bess9"][0]
    assert nine.voltage == 361.87 and nine.alerts == ["low_voltage", "low_voltage"]


@pytest.fixture()
def many_ranges(spark):
    settings = {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for values in (settings, before):
        for key, value in values.items():
            spark.conf.set(key, value)
        if values is settings:
            yield


def test_history_lookup_skips_days_and_devices(spark, scratch, many_ranges):
    days = [f"2024-02-{d:02d}T{h:02d}:00:00.000Z" for d in (9, 10, 11, 12) for h in (0, 8, 23)]
    rows = [stored(f"BESS-{n}", at) for n in range(1, 41) for at in days]
    by_day_and_device(clean_history(history_rows(spark, rows))).write.partitionBy("event_date").parquet(f"{scratch}/h")
    df = history_lookup(spark.read.parquet(f"{scratch}/h"), ["bess7", "BESS-12"], "2024-02-10T08:00:00Z", "2024-02-12T00:00:00Z", ["voltage", "status"])
    want = [(d, f"2024-02-{day} {h}:00:00") for d in ("bess12", "bess7") for day, h in (("10", "08"), ("10", "23"), ("11", "00"), ("11", "08"), ("11", "23"))]
    assert sorted((r.device_id, str(r.event_time)) for r in df.collect()) == want
    assert df.columns == ["device_id", "event_time", "voltage", "status"]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "event_date" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "In(device_id, [bess12,bess7])" in plan
    # Of the files of a day, only some may hold a device by their statistics.
    files = [pq.ParquetFile(f).metadata.row_group(0).column(0).statistics for f in glob.glob(f"{scratch}/h/event_date=*/*.parquet")]
    assert 4 <= sum(s.min <= "bess7" <= s.max for s in files) < len(files)


def test_device_profiles_read_stored_means(spark, small):
    from gridpulse.plans import history

    profiles = history.device_profile_clusters(spark, small)
    assert not profiles.inputFiles()  # the history isn't read and cleaned again
    assert profiles.filter("profile between 0 and 3").count() == profiles.select("device_id").distinct().count() > 0


def test_training_rows_come_in_small_parts(spark):
    from gridpulse.operators.models import in_small_parts

    rows = spark.range(1000).coalesce(1)
    parts = in_small_parts(rows, rows_per_part=100).rdd.glom().map(len).collect()
    assert sum(parts) == 1000 and max(parts) <= 110
    assert in_small_parts(rows, rows_per_part=1000).rdd.getNumPartitions() == 1
