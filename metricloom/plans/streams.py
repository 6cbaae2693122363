"""Queries that run a streaming job over the stored logs and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from metricloom.jobs import streams
from metricloom.operators import engagement
from metricloom.operators.events import feed_events
from metricloom.plans.settings import AB_WEEK, GROUPS, SOURCES, STREAM_RESTARTS
from metricloom.session import new_work_dir
from metricloom.sources.warehouse import read_feed
from metricloom.streaming.backfill import backfill, stream_landing
from metricloom.streaming.running_totals import RunningTotalsJob


def stream_bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five monitored metrics per 15-minute bucket, including late events."""
    return streams.bucket_metrics(
        spark, data_dir, new_work_dir(spark, "bucket-metrics")
    )


def approx_stream_bucket_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions and approximate distinct users per service and 15-minute bucket."""
    return streams.bucket_estimates(
        spark, data_dir, new_work_dir(spark, "bucket-estimates")
    )


def stream_audience_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily active users by feed and messenger usage, including late events."""
    work_dir = new_work_dir(spark, "audience-split")
    return engagement.audience_split(streams.daily_activity(spark, data_dir, work_dir))


def stream_experiment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment group's running size, pooled CTR, and user CTR mean and variance."""
    work_dir = new_work_dir(spark, "experiment-totals")
    return streams.experiment_totals(spark, data_dir, work_dir, AB_WEEK, GROUPS)


def stream_cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new paid and organic users per day, updating when an earlier visit arrives late."""
    return streams.cohort_sizes(
        spark, data_dir, new_work_dir(spark, "cohort-sizes"), SOURCES
    )


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed KPIs incrementally, reading only new data on each scheduled run."""
    landing_dir = new_work_dir(spark, "feed-landing")
    events = feed_events(stream_landing(spark, landing_dir, "feed_actions"))
    job = RunningTotalsJob(events, new_work_dir(spark, "daily-kpis"), ["day"])
    backfill([job], {landing_dir: read_feed(spark, data_dir)}, STREAM_RESTARTS)
    return engagement.feed_kpis(job.read())


def stream_closed_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed metrics emitted when each 15-minute bucket closed."""
    return streams.closed_buckets(
        spark, data_dir, new_work_dir(spark, "closed-buckets")
    )


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alerts raised by the streaming monitor on the feed and message logs."""
    return streams.anomaly_alerts(spark, data_dir, new_work_dir(spark, "stream-alerts"))
