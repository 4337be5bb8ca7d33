"""Jobs over stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.operators import analytics, formats, models, sequences
from gridpulse.operators import history as hist
from gridpulse.operators import sql as sqlops
from gridpulse.plans.common import HISTORY, clean, clean_once, history, log, materialize, prepare
from gridpulse.session import content_version, path_exists, run_folder, table_path, work_root
from gridpulse.sinks.files import compact_partitions, new_version_folder, overwrite_parquet
from gridpulse.sinks.tables import table_detail


def clean_history(spark: SparkSession, folder: str) -> DataFrame:
    """Trustworthy typed readings from stored history."""
    return clean(spark, folder)


def device_metric_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count, min, max and mean of every measure per device, plus a fleet row."""
    return analytics.metric_rollup(clean(spark, folder))


def status_metric_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, share, mean temperature and power per status."""
    return analytics.status_rollup(clean(spark, folder))


def hourly_device_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and UTC hour: count, mean and peak temperature, mean power, lowest charge."""
    return analytics.bucket_metrics(clean(spark, folder), "1 hour")


def sliding_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: count and mean temperature over 15-minute windows every 5 minutes."""
    return analytics.sliding_metrics(clean(spark, folder), "15 minutes", "5 minutes")


def threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per clean reading and breached threshold rule."""
    return analytics.threshold_alerts(clean(spark, folder))


def daily_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and rule: breaches and distinct devices."""
    return analytics.daily_alert_counts(analytics.threshold_alerts(clean(spark, folder)))


def alert_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Reported versus computed alerts per alert name."""
    return analytics.alert_agreement(clean(spark, folder))


def reported_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and reported alert: occurrences and readings carrying it."""
    return analytics.reported_alert_counts(clean(spark, folder))


def derived_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Apparent power, frequency deviation and energy since the previous reading."""
    return sequences.derived_metrics(clean_once(spark, folder), max_gap="1 day")


def daily_device_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Energy per device and UTC day from consecutive readings."""
    return sequences.daily_energy(sequences.derived_metrics(clean_once(spark, folder), max_gap="1 day"))


def device_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and day: readings, fault share, breaches, longest silence and energy."""
    return sequences.device_health_daily(clean_once(spark, folder), max_gap="1 day")


def historical_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean temperature per device, change and trailing seven-day mean."""
    return sequences.historical_trend(clean(spark, folder), "temperature")


def history_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Voltage, temperature and status of bess7 and bess12 from 2024-02-10 to 2024-02-12."""
    return hist.history_lookup(
        clean_once(spark, folder),
        ["bess7", "bess12"],
        "2024-02-10T00:00:00Z",
        "2024-02-12T00:00:00Z",
        ["voltage", "temperature", "status"],
    )


def fleet_power_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: reporting devices, readings and estimated fleet output in kW."""
    return analytics.fleet_power_timeline(clean(spark, folder))


def status_share_by_device_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and day: readings and the share in each status."""
    return analytics.status_share_by_device_day(clean(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Every status change between consecutive readings of a device."""
    return sequences.status_transitions(clean_once(spark, folder))


def fault_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal runs of consecutive fault readings per device."""
    return sequences.fault_episodes(clean_once(spark, folder))


def overheating_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive readings above 35 degrees per device, with start, end, length and peak."""
    return sequences.overheating_episodes(clean_once(spark, folder), 35.0)


def alert_escalations(spark: SparkSession, folder: str) -> DataFrame:
    """Threshold breaches sustained over three or more consecutive readings of a device."""
    return sequences.alert_escalations(clean_once(spark, folder), min_readings=3)


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Silences over six hours between consecutive readings of a device."""
    return sequences.reporting_gaps(clean_once(spark, folder), "6 hours")


def hottest_devices_top10(spark: SparkSession, folder: str) -> DataFrame:
    """The ten devices with the highest peak temperature."""
    return analytics.hottest_devices(clean(spark, folder), 10)


def exact_daily_distinct_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct devices and readings per UTC day."""
    return analytics.daily_distinct_devices(clean(spark, folder))


def approx_daily_distinct_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct devices (HyperLogLog++) and exact readings per UTC day."""
    return analytics.daily_distinct_devices(clean(spark, folder), approximate=True)


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile temperature per device."""
    return analytics.measure_quantiles(clean(spark, folder), "temperature")


def measure_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Readings over three standard deviations from their device's mean temperature."""
    return analytics.measure_outliers(clean_once(spark, folder), "temperature", 3.0)


def stringify_result(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored history cell as text, null becoming the empty string."""
    return formats.stringify_result(history(spark, folder))


def fault_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fault probability of readings from 2024-02-20 on, learned from earlier readings."""
    readings = clean_once(spark, folder)
    model_path = f"{run_folder(spark, 'fault-model')}/model"
    result = models.train_fault_model(readings, "2024-02-20T00:00:00Z", model_path=model_path)
    log.info("fault model saved to %s; ROC AUC on scored readings %.4f", model_path, result.auc)
    return result.scores


def device_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Devices grouped into operating profiles by k-means over their mean measures."""
    return models.device_profiles(materialize(models.device_means(clean(spark, folder))), k=4)


def history_table(spark: SparkSession, folder: str, by_day: bool = False) -> DataFrame:
    """Stored history as table bessdatadb.bess.

    It is registered where it is, without a copy. With ``by_day`` the table
    has day partitions, so the files are landed under such folders first,
    unless the table has them already for the history as it is now.
    """
    source = table_path(folder, HISTORY)
    prepare(spark)
    version, table = content_version(spark, source), f"{sqlops.DEFAULT_DATABASE}.{sqlops.DEFAULT_TABLE}"
    landed = f"{version} by day"
    known, location = table_detail(spark, table, "Comment"), table_detail(spark, table, "Location")
    if known in ((landed,) if by_day else (landed, version)) and path_exists(spark, location):
        return spark.table(table)
    if not by_day:
        return sqlops.register_history_table(spark, source, partitioned=False, version=version)
    out = run_folder(spark, "history")
    overwrite_parquet(history(spark, folder), out, ["year", "month", "day"])
    return sqlops.register_history_table(spark, out, version=landed)


def catalog_history_table(spark: SparkSession, folder: str) -> DataFrame:
    """Register history as table bessdatadb.bess with its day partitions; rows per registered partition."""
    table = history_table(spark, folder, by_day=True)
    return table.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))


def default_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Any ten rows of the history table: the ad-hoc handler's answer to no query."""
    history_table(spark, folder)
    return sqlops.adhoc_sql(spark, None)


# A typical caller query of the ad-hoc handler: readings per status and day.
ADHOC_EXAMPLE = """
SELECT status, year, month, day, count(*) AS readings
FROM bess
GROUP BY status, year, month, day
"""


def adhoc_sql(spark: SparkSession, folder: str) -> DataFrame:
    """A caller's SQL over the history table in its default database."""
    history_table(spark, folder)
    return sqlops.adhoc_sql(spark, ADHOC_EXAMPLE)


def cached_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Save the per-device summary as a named table and read it back."""
    from gridpulse.sinks.tables import save_table

    summary = analytics.metric_rollup(clean(spark, folder))
    return save_table(summary, "bessdatadb", "device_summary", run_folder(spark, "device-summary"))


def history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the history table into a few files per day and switch the table to it.

    The compacted copy goes to a new folder; the catalog table then points
    at it in one metadata change, so readers see the old or the new version,
    never a partial one.
    """
    source = history_table(spark, folder, by_day=True)
    target = new_version_folder(work_root(spark), "history-compacted")
    compact_partitions(source, target, ["year", "month", "day"], rows_per_file=1_000_000)
    spark.sql(f"ALTER TABLE bessdatadb.bess SET LOCATION '{target}'")
    spark.catalog.recoverPartitions("bessdatadb.bess")
    spark.catalog.refreshTable("bessdatadb.bess")
    return spark.table("bessdatadb.bess")
