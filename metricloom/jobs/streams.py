"""Streaming jobs over the warehouse event logs.

Each call processes the files that the job in ``folder`` has not yet read, then stops and returns
the job's output table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.dates import DateRange
from metricloom.operators import monitoring
from metricloom.operators.events import app_events, feed_events, message_events
from metricloom.operators.experiments import filter_experiment_events
from metricloom.sources.schemas import LOGS
from metricloom.sources.warehouse import table_path
from metricloom.streaming.base import StreamJob, run_available_now, stream_log
from metricloom.streaming.closed_buckets import AnomalyAlertsJob, ClosedBucketsJob
from metricloom.streaming.cohorts import CohortSizesJob
from metricloom.streaming.running_totals import (
    EstimatedAudienceJob,
    ExperimentTotalsJob,
    QuarterHourMetricsJob,
    RunningTotalsJob,
)

# Backlogs are processed in micro-batches of this size, so an interruption loses at most one batch
# of progress.
MAX_BYTES_PER_BATCH = 256 * 2**30


def _stream_in_batches(
    spark: SparkSession, data_dir: str, log_name: str = "feed_actions"
) -> DataFrame:
    return stream_log(
        spark, table_path(data_dir, log_name), log_name, MAX_BYTES_PER_BATCH
    )


def _stream_in_single_batch(
    spark: SparkSession, data_dir: str, log_name: str = "feed_actions"
) -> DataFrame:
    """Stream the whole backlog in a single micro-batch.

    Backlog files are unordered, so the watermark must not advance between them.
    """
    return stream_log(spark, table_path(data_dir, log_name), log_name)


def _stream_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_events(
        *[_stream_in_batches(spark, data_dir, log_name) for log_name in LOGS]
    )


def _run_until_caught_up(*jobs: StreamJob) -> DataFrame:
    run_available_now(*jobs)
    return jobs[0].read()


def bucket_metrics(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Compute the five monitored metrics per 15-minute bucket."""
    return _run_until_caught_up(
        QuarterHourMetricsJob(_stream_app_events(spark, data_dir), folder)
    )


def bucket_estimates(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Count actions and estimate distinct users per service and 15-minute bucket."""
    events = monitoring.with_quarter_hour(_stream_app_events(spark, data_dir))
    return _run_until_caught_up(
        EstimatedAudienceJob(events, folder, ["service", "bucket_start"])
    )


def daily_activity(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Compute daily active users and event counts for both services."""
    return _run_until_caught_up(
        RunningTotalsJob(_stream_app_events(spark, data_dir), folder, ["day"])
    )


def experiment_totals(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    dates: DateRange,
    groups: Sequence[int],
) -> DataFrame:
    """Compute the size and rates of each experiment group."""
    events = filter_experiment_events(
        feed_events(_stream_in_batches(spark, data_dir)), dates, groups
    )
    return _run_until_caught_up(ExperimentTotalsJob(events, folder))


def cohort_sizes(
    spark: SparkSession, data_dir: str, folder: str, sources: Sequence[str] = ()
) -> DataFrame:
    """Count new users per day, optionally filtered to the given acquisition sources."""
    events = feed_events(_stream_in_batches(spark, data_dir))
    events = events.filter(F.col("source").isin(*sources)) if sources else events
    return _run_until_caught_up(CohortSizesJob(events, folder))


def closed_buckets(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Compute the feed metrics for each closed 15-minute bucket."""
    buckets = _run_until_caught_up(
        ClosedBucketsJob(feed_events(_stream_in_single_batch(spark, data_dir)), folder)
    )
    return buckets.select("bucket_start", *monitoring.SERVICE_METRICS["feed"])


def anomaly_alerts(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Run anomaly detection on both services and return the alert outbox."""
    streams = {
        "feed": feed_events(_stream_in_single_batch(spark, data_dir)),
        "messages": message_events(
            _stream_in_single_batch(spark, data_dir, "message_actions")
        ),
    }
    return _run_until_caught_up(
        *[
            AnomalyAlertsJob(events, folder, service)
            for service, events in streams.items()
        ]
    )
