"""History reports holding means, compared with their DuckDB statements within a tolerance."""

import math

import duckdb
import pytest

from gridpulse.plans import history, history_sql


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(data_root, request):
    con = duckdb.connect()
    folder = f"{data_root}/{request.param}"
    con.execute(f"CREATE VIEW bess_history AS SELECT * FROM '{folder}/bess_history.parquet'")
    return con, folder


def close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize(
    "job,sql,key",
    [
        (history.device_metric_rollup, history_sql.DEVICE_METRIC_ROLLUP, 1),
        (history.cached_summary, history_sql.DEVICE_METRIC_ROLLUP, 1),
        (history.status_metric_rollup, history_sql.STATUS_METRIC_ROLLUP, 1),
        (history.hourly_device_metrics, history_sql.HOURLY_DEVICE_METRICS, 2),
        (history.sliding_window_metrics, history_sql.SLIDING_WINDOW_METRICS, 2),
        (history.fleet_power_timeline, history_sql.FLEET_POWER_TIMELINE, 1),
        (history.historical_trend, history_sql.HISTORICAL_TREND, 2),
        (history.measure_outliers, history_sql.MEASURE_OUTLIERS, 3),
    ],
)
def test_job_matches_sql_within_tolerance(spark, duck, job, sql, key):
    con, folder = duck
    expected = {tuple(r[:key]): r for r in con.execute(sql).fetchall()}
    got = {tuple(r[:key]): tuple(r) for r in job(spark, folder).collect()}
    assert set(got) == set(expected)
    for k, row in got.items():
        assert all(close(a, b) for a, b in zip(row, expected[k])), (row, expected[k])


def test_derived_metrics_on_untied_readings(spark, duck):
    from collections import Counter

    con, folder = duck
    rows = con.execute(history_sql.DERIVED_METRICS).fetchall()
    times = Counter((r[0], r[1]) for r in rows)
    expected = {(r[0], r[1]): r[:5] for r in rows if times[(r[0], r[1])] == 1 and (r[5] is None or times[(r[0], r[5])] == 1)}
    got = {(r.device_id, r.event_time): tuple(r) for r in history.derived_metrics(spark, folder).collect()}
    assert expected and set(expected) <= set(got)
    for k, want in expected.items():
        assert all(close(a, b) for a, b in zip(got[k], want)), (got[k], want)


def test_status_transitions_on_untied_readings(spark, duck):
    from collections import Counter

    con, folder = duck
    times = Counter(map(tuple, con.execute(f"SELECT device_id, event_time FROM ({history_sql.CLEAN_HISTORY})").fetchall()))
    untied = lambda r: times[(r[0], r[1])] == 1 and times[(r[0], r[2])] == 1
    expected = sorted(tuple(r) for r in con.execute(history_sql.STATUS_TRANSITIONS).fetchall() if untied(r))
    got = sorted(tuple(r) for r in history.status_transitions(spark, folder).collect() if untied(tuple(r)))
    assert expected and got == expected


def test_fault_episodes_away_from_ties(spark, duck):
    import bisect
    from collections import Counter, defaultdict

    con, folder = duck
    pairs = con.execute(f"SELECT device_id, event_time FROM ({history_sql.CLEAN_HISTORY})").fetchall()
    counts = Counter(map(tuple, pairs))
    times = defaultdict(set)
    for d, t in pairs:
        times[d].add(t)
    ordered = {d: sorted(ts) for d, ts in times.items()}

    def settled(d, start, end):
        ts = ordered[d]
        lo = max(bisect.bisect_left(ts, start) - 1, 0)
        hi = min(bisect.bisect_right(ts, end), len(ts) - 1)
        return all(counts[(d, t)] == 1 for t in ts[lo:hi + 1])

    expected = sorted(tuple(r) for r in con.execute(history_sql.FAULT_EPISODES).fetchall() if settled(*r[:3]))
    got = sorted(tuple(r) for r in history.fault_episodes(spark, folder).collect() if settled(*tuple(r)[:3]))
    assert expected and got == expected
