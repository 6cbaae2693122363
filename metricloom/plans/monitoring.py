"""Anomaly detection queries for app traffic."""

from pyspark.sql import DataFrame, SparkSession

from metricloom.jobs.reports import extract_quarter_hours, run_alert_check
from metricloom.operators import monitoring
from metricloom.operators.events import app_events, filter_time_range, feed_events
from metricloom.plans.settings import GROUPS, RUN_TIME, SOURCES
from metricloom.session import new_work_dir
from metricloom.sources.warehouse import read_feed, read_logs


def quarter_hour_alert_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert check on each metric's latest complete 15-minute bucket."""
    return run_alert_check(
        *read_logs(spark, data_dir), RUN_TIME, new_work_dir(spark, "alerts")
    )


def quarter_hour_tsv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the monitoring counts to TSV files and read them back."""
    work_dir = new_work_dir(spark, "quarter-hour-extract")
    return extract_quarter_hours(*read_logs(spark, data_dir), RUN_TIME, work_dir)


def bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five metrics per complete 15-minute bucket since the start of yesterday."""
    events = app_events(*read_logs(spark, data_dir))
    return monitoring.quarter_hour_metrics(
        filter_time_range(events, *monitoring.get_monitoring_window(RUN_TIME))
    )


def iqr_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centered IQR bands shown on each metric's alert chart."""
    return monitoring.with_iqr_bands(bucket_metrics(spark, data_dir), centered=True)


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the alert check, evaluating each 15-minute bucket as if it were the latest."""
    metrics_df = monitoring.quarter_hour_metrics(
        app_events(*read_logs(spark, data_dir))
    )
    return monitoring.with_alert_flags(metrics_df)


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive historical alerts into incidents with a start, end and peak."""
    return monitoring.merge_alerts_into_incidents(alert_history(spark, data_dir))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each log that a stream would drop, by allowed lateness."""
    return monitoring.arrival_delays(app_events(*read_logs(spark, data_dir)))


def zero_filled_slice_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag feed traffic anomalies per source and experiment group, zero-filling empty buckets."""
    slices = {"source": SOURCES, "exp_group": GROUPS}
    return monitoring.detect_slice_anomalies(
        feed_events(read_feed(spark, data_dir)), slices, RUN_TIME
    )


def user_activity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies in each user's daily activity, using their own history as the baseline."""
    return monitoring.detect_user_anomalies(feed_events(read_feed(spark, data_dir)))
