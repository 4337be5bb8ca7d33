import math

import numpy as np
import pandas as pd
import pytest

from gridpulse.operators import analytics
from gridpulse.operators.history import clean_history

MEASURES = ["voltage", "current", "temperature", "state_of_charge", "power_output", "frequency"]


@pytest.fixture(scope="module")
def clean(spark, small):
    df = clean_history(spark.read.parquet(f"{small}/bess_history.parquet")).cache()
    pdf = df.toPandas()
    pdf["day"] = pdf.event_time.dt.date
    return df, pdf


def close(a, b):
    return (a is None and b is None) or (pd.isna(a) and pd.isna(b)) or abs(a - b) <= 1e-9 * max(1, abs(b))


def test_metric_rollup(clean):
    df, pdf = clean
    got = {r.device_id: r for r in analytics.metric_rollup(df).collect()}
    groups = list(pdf.groupby("device_id")) + [(None, pdf)]
    assert set(got) == {k for k, _ in groups}
    for dev, g in groups:
        r = got[dev]
        assert r.readings == len(g)
        for m in MEASURES:
            assert r[f"min_{m}"] == g[m].min() and r[f"max_{m}"] == g[m].max()
            assert close(r[f"avg_{m}"], g[m].mean())


def test_status_rollup(clean):
    df, pdf = clean
    got = {r.status: r for r in analytics.status_rollup(df).collect()}
    for status, g in pdf.groupby("status"):
        assert got[status].readings == len(g)
        assert close(got[status].share, len(g) / len(pdf))
        assert close(got[status].avg_temperature, g.temperature.mean())


def test_bucket_and_sliding_metrics(clean):
    df, pdf = clean
    hourly = analytics.bucket_metrics(df, "1 hour").toPandas()
    exp = pdf.assign(ws=pdf.event_time.dt.floor("h")).groupby(["device_id", "ws"]).agg(
        n=("temperature", "size"), mx=("temperature", "max"), soc=("state_of_charge", "min"))
    assert len(hourly) == len(exp)
    merged = hourly.merge(exp.reset_index(), left_on=["device_id", "window_start"], right_on=["device_id", "ws"])
    assert len(merged) == len(exp)
    assert (merged.readings == merged.n).all() and (merged.max_temperature == merged.mx).all()
    assert ((merged.window_end - merged.window_start) == pd.Timedelta(hours=1)).all()

    sliding = analytics.sliding_metrics(df).toPandas()
    assert sliding.readings.sum() == 3 * len(pdf)
    starts = pdf.event_time.dt.floor("5min")
    expected = set()
    for dev, s in zip(pdf.device_id, starts):
        for k in range(3):
            expected.add((dev, s - pd.Timedelta(minutes=5 * k)))
    assert set(zip(sliding.device_id, sliding.window_start)) == expected


def test_threshold_alerts_and_counts(clean):
    df, pdf = clean
    alerts = analytics.threshold_alerts(df).toPandas()
    expected = (
        (pdf.temperature > 35).sum() + (pdf.voltage < 365).sum() + (pdf.current > 19).sum() + (pdf.state_of_charge < 15).sum()
    )
    assert len(alerts) == expected
    assert (alerts[alerts.rule == "temperature_high"].value > 35).all()
    daily = analytics.daily_alert_counts(analytics.threshold_alerts(df)).toPandas()
    hot = pdf[pdf.temperature > 35]
    row = daily[(daily.rule == "temperature_high")]
    assert row.alerts.sum() == len(hot)
    exp_dev = hot.groupby("day").device_id.nunique()
    for r in row.itertuples():
        assert r.devices == exp_dev[r.day]


def test_alert_agreement_and_reported_counts(clean):
    df, pdf = clean
    got = {r.alert: r for r in analytics.alert_agreement(df).collect()}
    rules = {"temperature_high": pdf.temperature > 35, "low_voltage": pdf.voltage < 365,
             "over_current": pdf.current > 19, "battery_depleted": pdf.state_of_charge < 15}
    for name, breached in rules.items():
        reported = pdf.alerts.apply(lambda a: name in list(a))
        r = got[name]
        assert (r.reported, r.breached, r.both) == (reported.sum(), breached.sum(), (reported & breached).sum())
        assert r.reported_only == r.reported - r.both and r.breached_only == r.breached - r.both
    counts = analytics.reported_alert_counts(df).toPandas()
    ex = pdf[["day", "alerts"]].explode("alerts").dropna()
    occ = ex.groupby(["day", "alerts"]).size()
    readings = pdf.assign(a=pdf.alerts.apply(lambda a: sorted(set(a)))).explode("a").dropna(subset=["a"]).groupby(["day", "a"]).size()
    assert len(counts) == len(occ)
    for r in counts.itertuples():
        assert r.occurrences == occ[(r.day, r.alert)] and r.readings == readings[(r.day, r.alert)]


def test_distinct_quantiles_outliers_top(clean):
    df, pdf = clean
    exact = analytics.daily_distinct_devices(df).toPandas().set_index("day")
    approx = analytics.daily_distinct_devices(df, approximate=True).toPandas().set_index("day")
    exp = pdf.groupby("day").device_id.nunique()
    for day, n in exp.items():
        assert exact.loc[day, "devices"] == n
        assert abs(approx.loc[day, "devices_approx"] - n) <= 0.05 * n
    q = analytics.measure_quantiles(df).toPandas()
    for r in q.itertuples():
        temps = np.sort(pdf[pdf.device_id == r.device_id].temperature.values)
        n = len(temps)
        tol = max(1, 0.01 * n)
        for p, v in ((0.5, r.p50_temperature), (0.95, r.p95_temperature)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(temps) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol
    out = analytics.measure_outliers(df, "temperature", 1.5).toPandas()
    stats = pdf.groupby("device_id").temperature.agg(["mean", lambda s: s.std(ddof=0)])
    stats.columns = ["mean", "sd"]
    j = pdf.join(stats, on="device_id")
    exp_out = j[(j.sd > 0) & ((j.temperature - j["mean"]).abs() > 1.5 * j.sd)]
    assert len(out) == len(exp_out)
    top = analytics.hottest_devices(df, 10).toPandas()
    per = pdf.groupby("device_id").agg(mx=("temperature", "max"), hot=("temperature", lambda s: (s > 35).sum())).reset_index()
    per = per.sort_values(["mx", "hot", "device_id"], ascending=[False, False, True]).head(10)
    assert list(top.device_id) == list(per.device_id) and list(top["rank"]) == list(range(1, len(per) + 1))


def test_fleet_power_and_status_share(clean):
    df, pdf = clean
    fleet = analytics.fleet_power_timeline(df).toPandas().set_index("hour_start")
    p = pdf.assign(h=pdf.event_time.dt.floor("h"))
    per = p.groupby(["h", "device_id"]).power_output.mean().groupby("h").sum() / 1000
    for h, kw in per.items():
        assert close(fleet.loc[h, "fleet_power_kw"], kw)
    share = analytics.status_share_by_device_day(df).toPandas()
    assert np.allclose(share.operational_share + share.maintenance_share + share.fault_share, 1.0)
    assert share.readings.sum() == len(pdf)


def test_daily_quality_report_has_valid_and_all_per_day(spark):
    from datetime import datetime

    from gridpulse.operators import conform
    from tests.helpers import envelope, reading_json

    msgs = envelope(spark, [reading_json(), "{bad", None], ingest=datetime(2024, 3, 1)).unionByName(
        envelope(spark, ["{bad"], first_offset=10, ingest=datetime(2024, 3, 2))
    )
    got = {(str(r.day), r.reason): r.messages for r in analytics.daily_quality_report(conform.conform_messages(msgs)).collect()}
    assert got == {
        ("2024-03-01", "valid"): 1, ("2024-03-01", "all"): 3, ("2024-03-01", "corrupt"): 2,
        ("2024-03-02", "valid"): 0, ("2024-03-02", "all"): 1, ("2024-03-02", "corrupt"): 1,
    }
