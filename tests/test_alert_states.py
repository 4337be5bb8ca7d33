"""Changes of alert state: the same whatever the batches are, and across restarts."""

import json
from datetime import datetime, timedelta

import numpy as np
import pytest

from gridpulse.operators.analytics import THRESHOLD_RULES
from gridpulse.operators.conform import valid_readings
from gridpulse.sinks.topic import keyed_messages, publish
from tests.helpers import envelope, reading_json


def changes_one_by_one(rows):
    newest, firing, out = {}, {}, []
    for r in sorted(rows, key=lambda r: (r.ingest_time, r.partition, r.offset)):
        if r.event_time <= newest.get(r.device_id, datetime.min):
            continue
        newest[r.device_id] = r.event_time
        for rule, measure, comparison, limit in THRESHOLD_RULES:
            value = r[measure]
            if value is None:
                continue
            breached = value > limit if comparison == ">" else value < limit
            if breached != firing.get((r.device_id, rule), False):
                firing[r.device_id, rule] = breached
                out.append((r.partition, r.offset, rule, r.device_id, r.event_time, "firing" if breached else "cleared", value))
    return sorted(out)


def published(df):
    rows = [(r.key, json.loads(r.value)) for r in df.collect()]
    assert all(key == v["device_id"] for key, v in rows)
    return sorted((v["partition"], v["offset"], v["rule"], v["device_id"], datetime.fromisoformat(v["event_time"]).replace(tzinfo=None), v["state"], v["value"]) for _, v in rows)


@pytest.fixture(scope="module")
def made_up(spark):
    random, start = np.random.default_rng(4), datetime(2024, 3, 1)
    values = []
    for i in range(400):
        late = timedelta(minutes=int(random.choice([0, 0, 0, 7])))
        at = (start + timedelta(minutes=i) - late).strftime("%Y-%m-%dT%H:%M:%S.000Z")
        temperature = random.choice([30.0, 35.0, 36.5, None])
        values.append(reading_json(f"bess{i % 3 + 1}", at, temperature, voltage=float(random.choice([364.0, 365.0])), state_of_charge=14.9 if i % 50 < 20 else 15))
        if i % 9 == 0:
            values.append(values[-4 if i > 9 else 0])  # a retry
    return envelope(spark, [*values, "{bad", None])


def test_repeated_batch_is_published_once(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "device_id string, n int")
    for batch_id in (0, 1, 1):
        publish(keyed_messages(rows), "json", {"path": scratch}, batch_id)
    assert sorted((r.batch, r.key, r.value) for r in spark.read.json(scratch).collect()) == [
        (b, k, f'{{"device_id":"{k}","n":{n}}}') for b in (0, 1) for k, n in (("a", 1), ("b", 2))]
