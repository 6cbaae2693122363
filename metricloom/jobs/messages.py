"""Message formatting for reports and alerts written to the outbox."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.numbers import format_fixed_point

MISSING_PLACEHOLDER = "n/a"


class MetricFormat(NamedTuple):
    """Display settings for a metric in the feed report."""

    title: str
    places: int
    in_thousands: bool


FEED_FORMATS = {
    "dau": MetricFormat("DAU", places=1, in_thousands=True),
    "views": MetricFormat("Views", places=0, in_thousands=True),
    "likes": MetricFormat("Likes", places=0, in_thousands=True),
    "ctr": MetricFormat("CTR", places=3, in_thousands=False),
}

APP_TITLES = {
    "dau_both": "Users of both feed and messenger",
    "dau_feed_only": "Users of the feed only",
    "dau_messages_only": "Users of the messenger only",
    "messages_per_user": "Messages per user",
    "views_per_user": "Views per user",
    "likes_per_user": "Likes per user",
    "stickiness": "Stickiness",
    "weekly_messages": "Messages per week",
}

COMPARISON_TITLES = {
    "yesterday": "yesterday",
    "week_ago": "a week ago",
    "month_ago": "a month ago",
    "dod": "DoD",
    "wow": "WoW",
}


def _fill_missing(text: Column) -> Column:
    return F.coalesce(text, F.lit(MISSING_PLACEHOLDER))


def date_label(date_col: Column | str) -> Column:
    """Format a date as ``dd/MM/yyyy`` for the feed report."""
    return F.date_format(date_col, "dd/MM/yyyy")


def scale_feed_metric(metric: str) -> Column:
    """Scale a feed KPI to its display unit: counts in thousands, rates unchanged."""
    return F.col(metric) / 1000 if FEED_FORMATS[metric].in_thousands else F.col(metric)


def format_feed_metric(metric: str) -> Column:
    """Format a feed KPI for display, e.g. ``12.0k`` or ``0.210``."""
    fmt = FEED_FORMATS[metric]
    return format_fixed_point(
        scale_feed_metric(metric), fmt.places, "k" if fmt.in_thousands else ""
    )


def build_feed_message(date_col: str) -> Column:
    """Build the feed report message from a row of KPIs, showing both rounded and exact counts."""
    lines = [
        F.format_string("News feed. Metrics for yesterday, %s\n", date_label(date_col))
    ]
    for metric, fmt in FEED_FORMATS.items():
        parts = [F.lit(f"{fmt.title:<6}"), _fill_missing(format_feed_metric(metric))]
        if fmt.in_thousands:
            parts.append(F.concat(F.lit("("), F.col(metric).cast("string"), F.lit(")")))
        lines.append(F.concat_ws(" ", *parts))
    return F.concat_ws("\n", *lines)


def build_app_message(comparisons_df: DataFrame, run_date: date) -> DataFrame:
    """Return one row with the app report ``message``, listing each metric's non-null values."""
    formatted_values = [
        F.concat(
            F.lit(f"{title} "),
            F.call_function("format_number", column, F.lit("#,##0.##")),
        )
        for column, title in COMPARISON_TITLES.items()
    ]
    position = F.array_position(F.lit(list(APP_TITLES)), F.col("metric")).cast("int")
    line = F.format_string(
        "%s: %s",
        F.element_at(F.lit(list(APP_TITLES.values())), position),
        _fill_missing(F.nullif(F.concat_ws("; ", *formatted_values), F.lit(""))),
    )
    lines = F.sort_array(F.collect_list(F.struct(position, line.alias("line"))))["line"]
    message = F.concat_ws("\n", F.lit(f"App report for {run_date}\n"), lines)
    return comparisons_df.agg(
        F.lit(run_date).alias("run_date"), message.alias("message")
    )


def build_alert_message() -> Column:
    """Build an alert message from ``metric``, ``value`` and the ``ratio`` to the previous value."""
    return F.format_string(
        "Metric %s is outside its expected range.\nCurrent value: %d\nOf the previous value: %s",
        "metric",
        "value",
        _fill_missing(format_fixed_point(F.col("ratio") * 100, 2, "%")),
    )
