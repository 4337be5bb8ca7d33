"""Jobs compared with DuckDB statements on NaN-aware values or on parsed JSON."""

import json
import math

import duckdb
import pytest

from gridpulse.plans import topic, topic_sql


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(data_root, request):
    con = duckdb.connect()
    folder = f"{data_root}/{request.param}"
    con.execute(f"CREATE VIEW bess_messages AS SELECT * FROM '{folder}/bess_messages.parquet'")
    return con, folder


def nan_safe(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_round_measures(spark, duck):
    con, folder = duck
    expected = sorted(map(nan_safe, con.execute(topic_sql.ROUND_MEASURES).fetchall()), key=repr)
    got = sorted((nan_safe(r) for r in topic.round_measures(spark, folder).collect()), key=repr)
    assert got == expected


def test_encode_json_same_objects(spark, duck):
    con, folder = duck
    expected = {(p, o): json.loads(j) for p, o, j in con.execute(topic_sql.ENCODE_JSON).fetchall()}
    got = {(r.partition, r.offset): json.loads(r.json) for r in topic.encode_json(spark, folder).collect()}
    assert set(got) == set(expected)
    for k, obj in got.items():
        want = {key: value for key, value in expected[k].items() if value is not None}
        assert obj == want, (obj, want)


def test_republish_topic_same_messages(spark, duck):
    from collections import Counter

    con, folder = duck
    canon = lambda k, j: (k, tuple(sorted((a, tuple(b) if isinstance(b, list) else b) for a, b in json.loads(j).items() if b is not None)))
    expected = Counter(canon(k, v) for k, v in con.execute(topic_sql.REPUBLISH_TOPIC).fetchall())
    got = Counter(canon(r.key, r.value) for r in topic.republish_topic(spark, folder).collect())
    assert got == expected
