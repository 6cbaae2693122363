"""Queries for active user counts, engagement metrics and the daily reports built on them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from metricloom.functions.dates import DateRange, get_lookback_range
from metricloom.jobs import reports
from metricloom.jobs.messages import build_app_message
from metricloom.operators import engagement
from metricloom.operators.events import (
    aggregate_activity,
    app_events,
    feed_events,
    message_events,
)
from metricloom.plans.settings import RUN_TIME, SOURCES
from metricloom.session import new_work_dir
from metricloom.sources.warehouse import read_feed, read_logs, read_table, run_sql

TRAFFIC_BY_SOURCE = """
SELECT day,
       source,
       count(DISTINCT user_id) AS users,
       count_if(action = 'view') AS views,
       count_if(action = 'like') AS likes,
       try_divide(likes, views) AS ctr
FROM feed_actions
WHERE day BETWEEN :first_day AND :last_day
  AND user_id IS NOT NULL
  AND source IS NOT NULL
GROUP BY day, source
"""


def daily_feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled feed report's chart series, with formatted values for yesterday."""
    work_dir = new_work_dir(spark, "feed-report")
    return reports.run_feed_report(
        read_feed(spark, data_dir), RUN_TIME.date(), work_dir
    )


def feed_report_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a week of daily feed reports, retry the last one and return the outbox."""
    feed = read_feed(spark, data_dir)
    work_dir = new_work_dir(spark, "feed-outbox")
    today = RUN_TIME.date()
    reports.publish_feed_messages(
        feed, DateRange(today - timedelta(days=6), today), work_dir
    )
    return reports.publish_feed_messages(feed, DateRange(today, today), work_dir)


def daily_app_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yesterday's eight feed and messenger metrics, compared with prior periods."""
    work_dir = new_work_dir(spark, "app-report")
    return reports.run_app_report(
        app_events(*read_logs(spark, data_dir)), RUN_TIME, work_dir
    )


def app_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the app report's text without publishing it."""
    series = engagement.app_series(app_events(*read_logs(spark, data_dir)), RUN_TIME)
    return build_app_message(
        engagement.compare_with_prior_periods(series, RUN_TIME.date()), RUN_TIME.date()
    )


def publish_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full history of the app report's metrics for dashboards and return it."""
    work_dir = new_work_dir(spark, "dashboard")
    return reports.publish_dashboard_series(
        *read_logs(spark, data_dir), RUN_TIME, work_dir
    )


def warehouse_sql_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the last seven days of feed traffic by day and source using parameterized SQL."""
    week = get_lookback_range(RUN_TIME.date(), 7)
    parameters = {"first_day": week.first, "last_day": week.last}
    return run_sql(spark, data_dir, TRAFFIC_BY_SOURCE, parameters)


def daily_feed_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's active users, views, likes and click-through rate per day."""
    return engagement.feed_kpis(
        aggregate_activity(feed_events(read_feed(spark, data_dir)), "day")
    )


def daily_audience_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users of both services, the feed only and the messenger only."""
    return engagement.audience_split(
        aggregate_activity(app_events(*read_logs(spark, data_dir)), "day")
    )


def daily_actions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily views and likes per feed user, and messages per sender."""
    return engagement.actions_per_user(
        aggregate_activity(app_events(*read_logs(spark, data_dir)), "day")
    )


def user_days_in_both_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-days with both feed activity and a sent message."""
    return engagement.user_days_in_both_services(
        app_events(*read_logs(spark, data_dir))
    )


def user_days_in_one_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-days with activity in only one service, for cross-promotion targeting."""
    return engagement.user_days_in_one_service(app_events(*read_logs(spark, data_dir)))


def weekly_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per ISO week, with the week-over-week ratio."""
    messages = read_table(spark, data_dir, "message_actions")
    return engagement.weekly_messages(message_events(messages))


def stickiness_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed DAU as a share of all-time users."""
    return engagement.all_time_stickiness(
        feed_events(read_feed(spark, data_dir)), RUN_TIME
    )


def stickiness_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed DAU/MAU using an exact distinct count over a rolling 30-day window."""
    return engagement.rolling_stickiness(feed_events(read_feed(spark, data_dir)))


def approx_rolling_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feed DAU, WAU and MAU from stored daily sketches."""
    work_dir = new_work_dir(spark, "audience-sketches")
    return reports.publish_audience_sketches(read_feed(spark, data_dir), work_dir)


def daily_comparison_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report's period-over-period comparisons for every day and source."""
    return engagement.comparison_history(
        feed_events(read_feed(spark, data_dir)), SOURCES
    )
