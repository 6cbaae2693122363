"""Scheduled reports and alerts.

Each run takes its date or time as an argument and publishes its output under that key: messages go
to the ``outbox`` table, from which a sender delivers them, and chart data goes to ``series``. A
retried run overwrites only its own earlier output.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.functions.dates import (
    DateRange,
    format_time_of_day,
    get_lookback_range,
    floor_time,
    timestamp_ntz_literal,
)
from metricloom.jobs import messages as texts
from metricloom.operators import engagement, monitoring, sketches
from metricloom.operators.events import (
    aggregate_activity,
    app_events,
    filter_time_range,
    feed_events,
    message_events,
)
from metricloom.operators.frames import (
    create_literal_df,
    build_struct_array,
    union_by_name,
)
from metricloom.session import checkpoint, run_concurrently
from metricloom.sources.delimited import TAB, read_delimited, write_delimited
from metricloom.sources.tables import publish, publish_all, read_published

CHART_DAYS = 7
REPORT_HOUR = 11


def _compute_feed_kpis(events: DataFrame, dates: DateRange) -> DataFrame:
    return engagement.feed_kpis(
        aggregate_activity(events.filter(dates.contains("day")), "day")
    )


def _get_previous_day_kpis(
    daily_kpis: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Return the previous day's KPIs for each ``run_date``, or nulls if that day has no data."""
    runs = [
        {"run_date": run_date, "day": run_date - timedelta(days=1)}
        for run_date in run_dates
    ]
    report_days = create_literal_df(daily_kpis.sparkSession, runs)
    return report_days.join(F.broadcast(daily_kpis), "day", "left")


def _format_quarter_hour(run_time: datetime) -> str:
    return f"{floor_time(run_time):%Y%m%dT%H%M}"


def run_feed_report(feed: DataFrame, run_date: date, folder: str) -> DataFrame:
    """Publish yesterday's feed KPIs as a message and the past week's as chart series.

    Returns the chart series. For yesterday's points, ``shown`` holds the value as formatted in the
    message.
    """
    week = get_lookback_range(run_date, CHART_DAYS)
    kpis = checkpoint(_compute_feed_kpis(feed_events(feed), week))
    points = build_struct_array(
        {
            "metric": metric,
            "day": F.col("day"),
            "value": texts.scale_feed_metric(metric),
            "day_label": F.date_format("day", "dd-MM"),
            "shown": F.when(
                F.col("day") == week.last, texts.format_feed_metric(metric)
            ),
        }
        for metric in texts.FEED_FORMATS
    )
    yesterday_kpis = _get_previous_day_kpis(kpis, [run_date])
    tables = {
        "outbox": yesterday_kpis.select(
            "run_date", texts.build_feed_message("day").alias("message")
        ),
        "series": kpis.select(F.lit(run_date).alias("run_date"), F.inline(points)),
    }
    return publish_all(tables, folder, run=run_date.isoformat())["series"].drop(
        "run_date"
    )


def publish_feed_messages(
    feed: DataFrame, run_dates: DateRange, folder: str, run_hour: int = REPORT_HOUR
) -> DataFrame:
    """Publish the feed message for each scheduled run and return the full outbox.

    Each run includes only rows received by its scheduled time, so a retry or backfill reproduces
    the original message regardless of late-arriving data. All runs share a single scan of the log.
    """
    one_day = timedelta(days=1)
    cutoff_time = F.col("day").cast("timestamp_ntz") + timedelta(days=1, hours=run_hour)
    kpis = _compute_feed_kpis(
        feed_events(feed).filter(F.col("received_at") <= cutoff_time),
        DateRange(run_dates.first - one_day, run_dates.last - one_day),
    )
    reports = checkpoint(
        _get_previous_day_kpis(kpis, run_dates.days())
        .fillna(0, ["dau", "views", "likes"])
        .select(
            "run_date",
            F.col("day").alias("report_day"),
            texts.date_label("day").alias("date_label"),
            *texts.FEED_FORMATS,
            texts.build_feed_message("day").alias("message"),
        )
    )
    outbox_path = f"{folder}/outbox"
    write_tasks = [
        partial(
            publish,
            reports.filter(F.col("run_date") == day),
            outbox_path,
            day.isoformat(),
        )
        for day in run_dates.days()
    ]
    run_concurrently(feed.sparkSession, write_tasks)
    return read_published(feed.sparkSession, outbox_path, reports.schema)


def run_app_report(events: DataFrame, run_time: datetime, folder: str) -> DataFrame:
    """Publish the combined feed and messenger report and return its prior-period comparisons.

    ``events`` can be the events of both services or their much smaller user-day aggregate.
    """
    run_date = run_time.date()
    run_id = run_date.isoformat()
    history = engagement.app_series(events, run_time)
    series = publish(
        history.withColumn("run_date", F.lit(run_date)), f"{folder}/series", run_id
    )
    comparisons = engagement.compare_with_prior_periods(
        series.drop("run_date"), run_date
    )
    publish(texts.build_app_message(comparisons, run_date), f"{folder}/outbox", run_id)
    return comparisons


def publish_dashboard_series(
    feed: DataFrame, messages: DataFrame, run_time: datetime, folder: str
) -> DataFrame:
    """Overwrite the dashboard table with the full history of app metrics, partitioned by metric."""
    series = engagement.app_series(app_events(feed, messages), run_time)
    return publish(series, f"{folder}/series", partition_by=["metric"])


def publish_audience_sketches(feed: DataFrame, folder: str) -> DataFrame:
    """Publish daily user sketches and estimate rolling active users from the sketches alone."""
    daily_sketches = publish(
        sketches.daily_sketches(feed_events(feed)), f"{folder}/sketches"
    )
    return sketches.rolling_audience(daily_sketches).withColumn(
        "stickiness", F.col("dau") / F.col("mau")
    )


def run_alert_check(
    feed: DataFrame,
    messages: DataFrame,
    run_time: datetime,
    folder: str,
    rule: monitoring.IqrBandConfig = monitoring.DEFAULT_BAND_CONFIG,
) -> DataFrame:
    """Check each metric's latest complete 15-minute bucket for anomalies and return the results.

    For each alerting metric, publishes a message and a chart series with its IQR bands.
    """
    events = filter_time_range(
        app_events(feed, messages), *monitoring.get_monitoring_window(run_time)
    )
    points = monitoring.quarter_hour_metrics(events)
    points_with_bands = checkpoint(
        monitoring.with_iqr_bands(points, rule=rule, centered=True)
    )
    results = monitoring.evaluate_latest_points(points_with_bands).withColumn(
        "message", F.when(F.col("is_alert"), texts.build_alert_message())
    )
    latest_alerts = results.filter(F.col("is_alert"))
    chart_series = points_with_bands.join(
        F.broadcast(latest_alerts), "metric", "left_semi"
    )
    run_time_col = timestamp_ntz_literal(floor_time(run_time)).alias("run_time")
    tables = {
        "outbox": latest_alerts.select(
            run_time_col, "metric", "bucket_start", "message"
        ),
        "series": chart_series.select(run_time_col, "*"),
    }
    publish_all(tables, folder, run=_format_quarter_hour(run_time))
    return results


def extract_quarter_hours(
    feed: DataFrame, messages: DataFrame, run_time: datetime, folder: str
) -> DataFrame:
    """Export each service's monitored counts as TSV files and read them back."""

    def export_service_counts(service: str, events: DataFrame) -> DataFrame:
        users_col, *count_cols = monitoring.SERVICE_METRICS[service]
        recent_events = filter_time_range(
            events, *monitoring.get_monitoring_window(run_time)
        )
        counts = aggregate_activity(
            monitoring.with_quarter_hour(recent_events), "bucket_start"
        ).select(
            "bucket_start",
            F.to_date("bucket_start").alias("day"),
            format_time_of_day("bucket_start").alias("hm"),
            F.col(users_col).alias("users"),
            *count_cols,
        )
        files = write_delimited(
            counts, f"{folder}/{service}", TAB, _format_quarter_hour(run_time)
        )
        exported_counts = read_delimited(feed.sparkSession, files, counts.schema, TAB)
        return exported_counts.select(F.lit(service).alias("service"), *counts.columns)

    export_tasks = [
        partial(export_service_counts, "feed", feed_events(feed)),
        partial(export_service_counts, "messages", message_events(messages)),
    ]
    return union_by_name(run_concurrently(feed.sparkSession, export_tasks))
