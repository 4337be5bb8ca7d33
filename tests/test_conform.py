import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridpulse.operators import conform
from gridpulse.schema import MESSAGE_ENVELOPE
from tests import brute


def messages(spark, values):
    rows = [
        (None, None if v is None else v.encode("utf-8"), "bess-telemetry", 0, i, None, 0)
        for i, v in enumerate(values)
    ]
    from datetime import datetime

    rows = [r[:5] + (datetime(2024, 3, 1, 10, 0, 0),) + r[6:] for r in rows]
    return spark.createDataFrame(rows, MESSAGE_ENVELOPE)


# Made-up messages for the test, covering the odd shapes a topic delivers.
ODD_VALUES = [
    '{"device_id":"bess7","timestamp":"2024-03-01T10:00:00.123Z","voltage":380.25,"current":15,"temperature":36.1,'
    '"state_of_charge":80,"power_output":5100.75,"frequency":60,"status":"fault","alerts":["over_current","over_current"]}',
    '{"device_id":" BESS-12 ","voltage":"380.25","current":" 15.5 ","temperature":"NaN","state_of_charge":"abc",'
    '"power_output":null,"status":"Fault","alert":"fan_failure"}',
    '{"device_id":"bess3","timestamp":"2024-03-01T15:30:00.000+05:30","voltage":500,"current":10,"temperature":20,'
    '"state_of_charge":10,"power_output":4500,"frequency":59.9,"status":"operational","alerts":[]}',
    '{"device_id":"bess4","timestamp":"03/01/2024 10:00:00","status":"maintenance","alerts":["low_voltage"],"diag":"x"}',
    '{"device_id":"","timestamp":"2024-03-32T10:00:00.000Z","status":5,"alerts":"low_voltage"}',
    '{"device_id":"bess5","timestamp":"2024-03-01T10:00:00.1Z","voltage":true,"status":"operational","alerts":[1,"low_voltage"]}',
    '{"device_id":"bess6","timest',
    "",
    None,
    "[1,2]",
    '"text"',
    # An object with something after it that closes an array, or follows one.
    '{"device_id":"bess1"},1]',
    '{"device_id":"bess1"},{"device_id":"bess2"}]',
    '{"device_id":"bess1"},"end"]',
    '{"device_id":"bess1"} x',
    '{"device_id":"bess1"},1',
]


def test_odd_messages_match_rules(spark):
    df = conform.conform_messages(messages(spark, ODD_VALUES)).orderBy("offset").collect()
    assert len(df) == len(ODD_VALUES)
    for row, value in zip(df, ODD_VALUES):
        expected, reasons = brute.conform_message(None if value is None else value.encode())
        assert row.reasons == reasons, (value, row.reasons, reasons)
        assert row.valid == (reasons == [])
        if expected is None:
            assert not row.parseable
            continue
        for k, v in expected.items():
            got = getattr(row, k)
            if k == "alerts":
                assert got == v
            elif isinstance(v, float) and math.isnan(v):
                assert math.isnan(got)
            else:
                assert got == v, (k, got, v)


def test_specific_odd_values(spark):
    rows = {r.offset: r for r in conform.conform_messages(messages(spark, ODD_VALUES)).collect()}
    assert rows[0].valid and rows[0].alerts == ["over_current", "over_current"]
    assert rows[1].device_id == "bess12" and rows[1].voltage == 380.25 and rows[1].current == 15.5
    assert math.isnan(rows[1].temperature) and rows[1].state_of_charge is None
    assert rows[1].alerts == ["fan_failure"]
    assert rows[1].reasons == ["bad_measure", "no_time", "unknown_alert", "unknown_status"]
    assert str(rows[2].event_time) == "2024-03-01 10:00:00"
    assert rows[2].reasons == ["out_of_range"]
    assert rows[3].event_time is None
    assert rows[4].device_id is None and rows[4].status is None and rows[4].alerts == []
    assert rows[5].alerts == ["low_voltage"]
    for i in range(6, len(ODD_VALUES)):
        assert rows[i].reasons == ["corrupt"]


def test_normalize_and_quarantine_partition_the_topic(spark):
    df = messages(spark, ODD_VALUES)
    normalized = {r.offset for r in conform.normalize_messages(df).collect()}
    assert normalized == {0, 1, 2, 3, 4, 5}
    valid = {r.offset for r in conform.valid_readings(df).collect()}
    quarantined = conform.quarantine_messages(df).collect()
    assert valid == {0}
    assert {r.offset for r in quarantined} == set(range(len(ODD_VALUES))) - valid
    by_offset = {r.offset: r for r in quarantined}
    assert by_offset[8].value is None and by_offset[7].value == ""


def test_explode_alerts_keeps_repeats_and_positions(spark):
    rows = conform.explode_alerts(conform.normalize_messages(messages(spark, ODD_VALUES))).collect()
    got = sorted((r.offset, r.pos, r.alert) for r in rows)
    assert got == [(0, 0, "over_current"), (0, 1, "over_current"), (1, 0, "fan_failure"), (3, 0, "low_voltage"), (5, 0, "low_voltage")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_topic_matches_row_by_row_rules(spark, data_root, folder):
    path = f"{data_root}/{folder}/bess_messages.parquet"
    got = {(r.partition, r.offset): r for r in conform.conform_messages(spark.read.parquet(path)).collect()}
    table = pq.read_table(path).to_pylist()
    assert len(got) == len(table)
    for msg in table:
        row = got[(msg["partition"], msg["offset"])]
        expected, reasons = brute.conform_message(msg["value"])
        assert row.reasons == reasons, (msg["value"], row.reasons, reasons)
        if expected is None:
            continue
        assert row.device_id == expected["device_id"]
        assert row.event_time == expected["event_time"]
        assert row.status == expected["status"] and row.alerts == expected["alerts"]
        for m in brute.MEASURES:
            a, b = getattr(row, m), expected[m]
            assert (a is None and b is None) or (a == b) or (math.isnan(a) and math.isnan(b)), (m, a, b)


def test_dump_files(spark):
    body = (
        '[\n {"device_id": "bess-1", "timestamp": "2024-01-01T00:00:10.000Z", "voltage": 370, "current": 12,'
        ' "temperature": null, "state_of_charge": 50, "power_output": 5000, "frequency": 60,'
        ' "status": "Fault", "alerts": []},\n {"device_id": "bess-2", "timestamp": "2024-01-01T00:00:00.000Z",'
        ' "voltage": 470, "status": "operational", "alerts": ["low_voltage"]}\n]'
    )
    dumps = spark.createDataFrame([("a.json", body), ("b.json", body[:50])], "path string, body string")
    rows = conform.dump_readings(dumps).orderBy("pos").collect()
    assert [(r.path, r.pos, r.device_id) for r in rows] == [("a.json", 0, "bess1"), ("a.json", 1, "bess2")]
    assert rows[0].temperature is None and rows[0].reasons == ["unknown_status"]
    assert rows[1].reasons == ["out_of_range"]
    assert [r.path for r in conform.invalid_dump_files(conform.conform_dumps(dumps)).collect()] == ["b.json"]


def test_dump_bodies_that_are_no_array_or_more_than_one(spark):
    good = {"a": '[{"device_id":"bess1"}, null, 3]\r\n ', "b": " [ ] ", "c": '["]"]'}
    bad = {"d": '[{"device_id":"bess1"}] x', "e": '[{"device_id":"bess1"}],[2]', "f": "[1]]", "g": "[1,]", "h": "{}", "i": "", "j": None, "k": "[1,2", "l": "[NaN]", "m": "]", "n": "[1] [2]"}
    dumps = spark.createDataFrame(list({**good, **bad}.items()), "path string, body string")
    conformed = conform.conform_dumps(dumps)
    assert sorted((r.path, r.pos) for r in conform.dump_readings(dumps).collect()) == [("a", 0), ("a", 1), ("a", 2), ("c", 0)]
    assert {r.path for r in conform.invalid_dump_files(conformed).collect()} == set(bad)


def test_dump_file_larger_than_any_single_json_value(spark, scratch):
    # Made-up readings, 140 MB in one array.
    reading = '{"device_id":"bess-1","timestamp":"2024-01-01T00:00:00.000Z","voltage":370,"pad":"%s"}' % ("x" * 9_920)
    body = "[" + ",\n".join([reading] * 14_000) + "]"
    assert len(body) > 140_000_000
    pq.write_table(pa.table({"path": ["big.json"], "body": [body]}), f"{scratch}/dumps.parquet")
    conformed = conform.conform_dumps(spark.read.parquet(f"{scratch}/dumps.parquet"))
    got = conformed.groupBy("whole", "device_id", "voltage").count().collect()
    assert [tuple(r) for r in got] == [(True, "bess1", 370.0, 14_000)]


def test_bulk_lines(spark):
    lines = spark.createDataFrame(
        [
            ("f", 1, '{"device_id":"bess-7","voltage":"380.25","temperature":"n/a","frequency":"","status":"Maintenance","alert":"over_current"}'),
            ("f", 2, '{"device_id":"bess-7","voltage":"NaN"}'),
            ("f", 3, '{"device_id":"bess-7","volt'),
        ],
        "path string, line_no int, line string",
    )
    rows = {r.line_no: r for r in conform.normalize_bulk_lines(lines).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].device_id == "bess7" and rows[1].voltage == 380.25
    assert rows[1].temperature is None and rows[1].frequency is None and rows[1].event_time is None
    assert rows[1].alerts == ["over_current"] and rows[2].alerts == []
    assert math.isnan(rows[2].voltage)


def test_fixed_parse_follows_declared_schema(spark):
    df = messages(spark, ['{"device_id":" b ","voltage":"380.1","temperature":36,"frequency":"Infinity","alerts":["a","a"]}', "[1]", None])
    rows = conform.fixed_parse_messages(df).collect()
    plan = conform.fixed_parse_messages(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    assert rows[0].device_id == " b " and rows[0].voltage is None and rows[0].temperature == 36.0
    assert math.isinf(rows[0].frequency) and rows[0].alerts == '["a","a"]'
    assert all(v is None for v in rows[1]) and all(v is None for v in rows[2])
