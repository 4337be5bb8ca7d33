"""Jobs whose result SQL can state, compared with that SQL run in DuckDB."""

import math

import duckdb
import pytest

from gridpulse.operators.inspection import RED_VIOLATIONS_EXPORTED, RED_VIOLATIONS_PER_NAME, VIOLATION_ROLLUP
from gridpulse.plans import history, history_sql, inspection, topic, topic_sql


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(data_root, request):
    con = duckdb.connect()
    folder = f"{data_root}/{request.param}"
    for name in ("inspection_rows", "bess_messages", "bess_history", "history_dumps", "bulk_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    con.execute("CREATE VIEW inspections AS SELECT * FROM inspection_rows")
    return con, folder


@pytest.mark.parametrize(
    "job,sql",
    [
        (inspection.inspection_red_counts, RED_VIOLATIONS_PER_NAME),
        (inspection.inspection_violation_rollup, VIOLATION_ROLLUP),
        (topic.row_count, topic.MESSAGE_COUNT),
        (history.clean_history, history_sql.CLEAN_HISTORY),
        (history.hottest_devices_top10, history_sql.HOTTEST_DEVICES),
        (history.exact_daily_distinct_devices, history_sql.DAILY_DISTINCT_DEVICES),
        (history.daily_alert_counts, history_sql.DAILY_ALERT_COUNTS),
        (history.alert_agreement, history_sql.ALERT_AGREEMENT),
        (history.reported_alert_counts, history_sql.REPORTED_ALERT_COUNTS),
        (history.threshold_alerts, history_sql.THRESHOLD_ALERTS),
        (history.status_share_by_device_day, history_sql.STATUS_SHARE_BY_DEVICE_DAY),
        (history.reporting_gaps, history_sql.REPORTING_GAPS),
        (topic.repeated_messages, topic_sql.REPEATED_MESSAGES),
        (topic.device_id_spellings, topic_sql.DEVICE_ID_SPELLINGS),
        (topic.validate_telemetry, topic_sql.VALIDATE_TELEMETRY),
        (topic.normalize_telemetry, topic_sql.NORMALIZE_TELEMETRY),
        (topic.quarantine_messages, topic_sql.QUARANTINE_MESSAGES),
        (topic.explode_alerts, topic_sql.EXPLODE_ALERTS),
        (topic.dedupe_readings, topic_sql.DEDUPE_READINGS),
        (topic.latest_state, topic_sql.LATEST_STATE),
        (topic.silent_devices, topic_sql.SILENT_DEVICES),
        (topic.daily_quality_report, topic_sql.DAILY_QUALITY_REPORT),
        (topic.ingest_lag, topic_sql.INGEST_LAG),
        (topic.partition_paths, topic_sql.PARTITION_PATHS),
        (topic.time_parts, topic_sql.TIME_PARTS),
        (topic.topic_backfill, topic_sql.TOPIC_BACKFILL),
        (topic.archive_reparse, topic_sql.ARCHIVE_REPARSE),
        (topic.iso_timestamp, topic_sql.ISO_TIMESTAMP),
        (history.catalog_history_table, history_sql.CATALOG_PARTITIONS),
        (history.history_lookup, history_sql.HISTORY_LOOKUP),
        (inspection.result_export, RED_VIOLATIONS_EXPORTED),
        (topic.reporting_sessions, topic_sql.REPORTING_SESSIONS),
        (history.stringify_result, history_sql.STRINGIFY_RESULT),
        (topic.stringify_measures, topic_sql.STRINGIFY_MEASURES),
    ],
)
def test_job_matches_sql(spark, duck, job, sql):
    con, folder = duck
    key = lambda r: tuple(
        tuple(v) if isinstance(v, list) else ("NaN" if isinstance(v, float) and math.isnan(v) else v) for v in r
    )
    expected = sorted(map(key, con.execute(sql).fetchall()), key=repr)
    got = sorted((key(r) for r in job(spark, folder).collect()), key=repr)
    assert got == expected
