"""Topic jobs over the small tables, against plain-Python versions built from the row rules."""

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from gridpulse.plans import topic
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def topic_rows(folder):
    out = []
    for m in pq.read_table(f"{folder}/bess_messages.parquet").to_pylist():
        reading, reasons = brute.conform_message(m["value"])
        out.append((m, reading, reasons))
    return out


def test_dedupe_and_latest(spark, folder, topic_rows):
    valid = [(m, r) for m, r, reasons in topic_rows if not reasons]
    first, latest = {}, {}
    for m, r in valid:
        key = (r["device_id"], r["event_time"])
        pos = (m["partition"], m["offset"])
        if key not in first or pos < first[key]:
            first[key] = pos
        order = (r["event_time"], m["partition"], m["offset"])
        if r["device_id"] not in latest or order > latest[r["device_id"]]:
            latest[r["device_id"]] = order
    got = {(r.device_id, r.event_time): (r.partition, r.offset) for r in topic.dedupe_readings(spark, folder).collect()}
    assert got == first
    got_latest = {r.device_id: (r.event_time, r.partition, r.offset) for r in topic.latest_state(spark, folder).collect()}
    assert got_latest == latest


def test_repeats_and_spellings(spark, folder, topic_rows):
    groups = defaultdict(list)
    spellings = Counter()
    for m, _, _ in topic_rows:
        if m["value"] is not None:
            text = bytes(m["value"]).decode()
            groups[text].append(m)
            obj = brute.parse_object(text)
            if obj is not None and isinstance(obj.get("device_id"), str):
                spellings[obj["device_id"]] += 1
    expected = {
        v: (len(ms), min((x["partition"], x["offset"]) for x in ms))
        for v, ms in groups.items() if len(ms) >= 2
    }
    got = {r.value: (r.copies, (r.first_partition, r.first_offset)) for r in topic.repeated_messages(spark, folder).collect()}
    assert got == expected
    got_sp = {r.raw_id: (r.device_id, r.messages) for r in topic.device_id_spellings(spark, folder).collect()}
    assert got_sp == {raw: (brute.canonical_id(raw), n) for raw, n in spellings.items()}


def test_ingest_lag_and_silent_devices(spark, folder, topic_rows):
    buckets = defaultdict(list)
    for m, r, _ in topic_rows:
        if r is not None and r["event_time"] is not None:
            ingest = m["timestamp"].replace(tzinfo=None)
            lag = (ingest.replace(microsecond=ingest.microsecond // 1000 * 1000) - r["event_time"]).total_seconds() * 1000
            buckets[ingest.replace(minute=0, second=0, microsecond=0)].append(round(lag))
    got = {r.bucket_start: r for r in topic.ingest_lag(spark, folder).collect()}
    assert set(got) == set(buckets)
    for b, lags in buckets.items():
        r = got[b]
        assert r.messages == len(lags) and r.max_lag_ms == max(lags)
        assert r.late_messages == sum(x > 60000 for x in lags)
        assert abs(r.mean_lag_ms - sum(lags) / len(lags)) < 1e-6
    valid = [r for _, r, reasons in topic_rows if not reasons]
    newest = max(r["event_time"] for r in valid)
    last = {}
    for r in valid:
        last[r["device_id"]] = max(last.get(r["device_id"], r["event_time"]), r["event_time"])
    expected = {d: (newest - t).total_seconds() / 3600 for d, t in last.items() if (newest - t).total_seconds() > 3600}
    got_silent = {r.device_id: r.silent_hours for r in topic.silent_devices(spark, folder).collect()}
    assert set(got_silent) == set(expected)
    assert all(abs(got_silent[d] - h) < 1e-9 for d, h in expected.items())
