"""The ad-hoc SQL job reaches each relational category over the registered history table."""

import pytest

from gridpulse.operators import sql as sqlops
from gridpulse.operators.columns import inline_array
from gridpulse.sources.files import json_document_scan


@pytest.fixture(scope="module")
def table(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    spark.read.parquet(f"{small}/bess_history.parquet").write.mode("overwrite").partitionBy("year", "month", "day").parquet(folder)
    return sqlops.register_history_table(spark, folder, "adhocdb", "bess")


@pytest.mark.parametrize(
    "sql,check",
    [
        ("SELECT a.device_id, count(*) AS n FROM bess a JOIN (SELECT DISTINCT device_id FROM bess WHERE status = 'fault') f ON a.device_id = f.device_id GROUP BY a.device_id", lambda rows: all(r.n > 0 for r in rows)),
        ("SELECT device_id FROM bess LEFT ANTI JOIN (SELECT device_id AS d FROM bess WHERE status = 'fault') ON device_id = d", lambda rows: True),
        ("SELECT device_id, timestamp, row_number() OVER (PARTITION BY device_id ORDER BY timestamp) AS k FROM bess", lambda rows: min(r.k for r in rows) == 1),
        ("SELECT status FROM bess WHERE status IS NOT NULL UNION SELECT 'offline' ORDER BY status", lambda rows: rows[-1].status == "operational" or "offline" in [r.status for r in rows]),
        ("SELECT status FROM bess INTERSECT SELECT 'fault'", lambda rows: [r.status for r in rows] in ([], ["fault"])),
        ("SELECT status, year, count(*) AS n FROM bess GROUP BY CUBE (status, year)", lambda rows: any(r.status is None and r.year is None for r in rows)),
        ("SELECT approx_count_distinct(device_id) AS d FROM bess", lambda rows: rows[0].d > 0),
        ("SELECT device_id, max(temperature) AS t FROM bess GROUP BY device_id ORDER BY t DESC LIMIT 3", lambda rows: len(rows) == 3),
        ('SELECT "device_id", "status" FROM "bess" WHERE "status" = \'fault\'', lambda rows: all(r.status == "fault" for r in rows)),
    ],
)
def test_relational_categories(spark, table, sql, check):
    rows = sqlops.adhoc_sql(spark, sql, "adhocdb", "bess").collect()
    assert check(rows)


def test_nested_documents_inline(spark, scratch):
    # Made-up nested documents for the test: one per customer with an array of its orders.
    with open(f"{scratch}/doc.json", "w") as fh:
        fh.write('{\n "customer": 1,\n "orders": [\n  {"order": 10, "total": 5.5},\n  {"order": 11, "total": 7}\n ]\n}\n')
    docs = json_document_scan(spark, f"{scratch}/doc.json", "customer long, orders array<struct<order:long,total:double>>")
    rows = inline_array(docs, "orders").collect()
    assert [(r.customer, r.order, r.total) for r in rows] == [(1, 10, 5.5), (1, 11, 7.0)]
