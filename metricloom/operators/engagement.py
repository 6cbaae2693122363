"""Daily and weekly engagement metrics for the feed and messenger, with period-over-period comparisons.

Functions that take ``daily_activity`` expect ``events.aggregate_activity`` output grouped by day.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.dates import start_of_day, timestamp_ntz_literal, week_start
from metricloom.functions.numbers import round_half_even, total, sum_columns
from metricloom.operators.events import (
    COUNTER_COLUMNS,
    aggregate_activity,
    click_through_rate,
    aggregate_per_user,
    filter_up_to,
)
from metricloom.operators.frames import build_struct_array, with_null_rows

MONTH_DAYS = 30
WEEKLY_METRIC = "weekly_messages"
APP_METRICS = (
    "dau_both",
    "dau_feed_only",
    "dau_messages_only",
    "messages_per_user",
    "views_per_user",
    "likes_per_user",
    "stickiness",
    WEEKLY_METRIC,
)

# Lookback offsets from the report's run date: days for daily metrics, weeks for the weekly metric.
DAYS_BACK = {"yesterday": 1, "day_before": 2, "week_ago": 7, "month_ago": 30}
WEEKS_BACK = {"week_ago": 1, "week_before": 2, "month_ago": 4}


def _to_user_day_rows(events: DataFrame) -> DataFrame:
    """Add the user-day timestamp columns to each event, without aggregating."""
    time = F.col("time")
    feed_time = F.when(F.col("feed_rows") > 0, time)
    return events.withColumns(
        {"first_time": time, "last_time": time, "first_feed_time": feed_time}
    )


def user_days(events: DataFrame) -> DataFrame:
    """Aggregate events per user and day, with summed counters and first and last event times."""
    return combine_user_days(_to_user_day_rows(events))


def combine_user_days(partial_aggregates: DataFrame) -> DataFrame:
    """Merge partial ``user_days`` aggregates into one row per user and day."""
    return partial_aggregates.groupBy("user_id", "day").agg(
        *sum_columns(*COUNTER_COLUMNS),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.min("first_feed_time").alias("first_feed_time"),
    )


def user_days_in_both_services(events: DataFrame) -> DataFrame:
    """Return the user-days with both feed activity and a sent message."""
    used_both = (F.col("feed_rows") > 0) & (F.col("messages") > 0)
    return aggregate_per_user(events, "day").filter(used_both).select("user_id", "day")


def user_days_in_one_service(events: DataFrame) -> DataFrame:
    """Return the user-days with activity in exactly one ``service``, with their ``actions`` count."""
    used_feed = F.col("feed_rows") > 0
    used_messenger = F.col("messages") > 0
    return (
        aggregate_per_user(events, "day")
        .filter(used_feed != used_messenger)
        .select(
            "user_id",
            "day",
            F.when(used_feed, "feed").otherwise("messages").alias("service"),
            (F.col("feed_rows") + F.col("messages")).alias("actions"),
        )
    )


def feed_kpis(daily_activity: DataFrame) -> DataFrame:
    """Return the feed's active users, views, likes and click-through rate per day."""
    return daily_activity.select(
        "day",
        F.col("feed_users").alias("dau"),
        "views",
        "likes",
        click_through_rate().alias("ctr"),
    )


def _audience_split() -> dict[str, Column]:
    return {
        "dau_both": F.col("shared_users"),
        "dau_feed_only": F.col("feed_users") - F.col("shared_users"),
        "dau_messages_only": F.col("message_users") - F.col("shared_users"),
    }


def audience_split(daily_activity: DataFrame) -> DataFrame:
    """Segment daily active users by usage: both services, feed only and messenger only."""
    segments = _audience_split()
    return daily_activity.withColumns(segments).select("day", *segments)


def _per_user_metrics() -> dict[str, Column]:
    return {
        "views_per_user": F.try_divide("views", "feed_users"),
        "likes_per_user": F.try_divide("likes", "feed_users"),
        "messages_per_user": F.try_divide("messages", "message_users"),
    }


def actions_per_user(daily_activity: DataFrame) -> DataFrame:
    """Compute daily views and likes per feed user, and messages per sender."""
    ratios = _per_user_metrics()
    senders = F.col("message_users").alias("senders")
    return daily_activity.withColumns(ratios).select(
        "day", "feed_users", senders, *ratios
    )


def with_previous_week(weekly_counts: DataFrame, count_col: str) -> DataFrame:
    """Add the prior calendar week's ``count_col`` to each ``week`` as ``previous``.

    A missing week is filled with zero counts if the preceding week is present in the input.
    """
    week = F.col("week")
    value_cols = [name for name in weekly_counts.columns if name != "week"]
    current_week = {
        "week": week,
        **{name: F.col(name) for name in value_cols},
        "previous": 0,
    }
    next_week = {
        "week": F.date_add(week, 7),
        **dict.fromkeys(value_cols, 0),
        "previous": F.col(count_col),
    }
    exploded = weekly_counts.select(
        F.inline(build_struct_array([current_week, next_week]))
    )
    return exploded.groupBy(week).agg(*sum_columns(*value_cols, "previous"))


def weekly_messages(message_events: DataFrame) -> DataFrame:
    """Count messages per ISO week, with ``wow`` as the ratio to the previous calendar week."""
    weekly_counts = message_events.groupBy(week_start("day").alias("week")).agg(
        *sum_columns("messages")
    )
    return (
        with_previous_week(weekly_counts, "messages")
        .filter(F.col("messages") > 0)
        .select(
            F.extract(F.lit("YEAROFWEEK"), "week").alias("iso_year"),
            F.weekofyear("week").alias("iso_week"),
            F.col("week").alias("week_start"),
            "messages",
            F.try_divide("messages", "previous").alias("wow"),
        )
    )


def _daily_with_stickiness(df: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate events or user-days into daily activity with ``all_users`` and ``stickiness``.

    Rows that count towards ``all_users`` are duplicated with a null day, so one aggregation also
    yields the overall user count. The unpartitioned window that propagates it sees one row per day.
    """
    day = F.col("day")
    is_event_log = "time" in df.columns
    df = (
        _to_user_day_rows(filter_up_to(df, as_of))
        if is_event_log
        else df.filter(day <= as_of.date())
    )
    seen_by_midnight = F.col("first_feed_time") <= timestamp_ntz_literal(
        start_of_day(as_of)
    )
    day_keys = F.explode_outer(
        F.when(seen_by_midnight, F.array(day, F.lit(None))).otherwise(F.array(day))
    )
    all_users = F.max(F.when(day.isNull(), F.col("feed_users"))).over(
        Window.partitionBy()
    )
    return (
        aggregate_activity(df.withColumn("day", day_keys), "day")
        .withColumn("all_users", F.zeroifnull(all_users))
        .filter(day.isNotNull())
        .withColumn(
            "stickiness", round_half_even(F.try_divide("feed_users", "all_users"), 2)
        )
    )


def all_time_stickiness(feed_events: DataFrame, as_of: datetime) -> DataFrame:
    """Compute DAU as a share of all users seen by the start of the ``as_of`` day, to two decimals."""
    return _daily_with_stickiness(feed_events, as_of).select(
        "day", F.col("feed_users").alias("dau"), "all_users", "stickiness"
    )


def rolling_stickiness(events: DataFrame, window_days: int = MONTH_DAYS) -> DataFrame:
    """Compute DAU/MAU, using the exact distinct user count for the ``window_days`` ending on each day.

    Each visit starts an active interval that ends at the user's next visit or after ``window_days``.
    A user's intervals never overlap, so they can be aggregated before being exploded into dates.
    This avoids fanning out user-level rows by the window length.
    """
    next_visit = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    interval_counts = (
        events.select("user_id", "day")
        .distinct()
        .withColumn(
            "length", F.least(F.datediff(next_visit, "day"), F.lit(window_days))
        )
        .groupBy("day", "length")
        .agg(F.count("*").alias("users"))
    )
    return (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
        )
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            total(F.when(F.col("age") == 0, F.col("users"))).alias("dau"),
            F.sum("users").alias("mau"),
        )
        .filter(F.col("dau") > 0)
        .withColumn("stickiness", F.col("dau") / F.col("mau"))
    )


def app_series(events: DataFrame, as_of: datetime) -> DataFrame:
    """Build time series of all ``APP_METRICS`` up to ``as_of``, as ``(metric, period_start, value)``.

    Service-specific metrics are omitted for periods in which the service has no events. Stored
    ``user_days`` may be passed instead of events, in which case the last day is not cut off at ``as_of``.
    """
    daily_activity = _daily_with_stickiness(events, as_of)
    has_feed = F.col("feed_users") > 0
    has_messages = F.col("message_users") > 0

    def build_point(metric: str, value: Column, exists: Column | bool) -> dict:
        period_start = week_start("day") if metric == WEEKLY_METRIC else F.col("day")
        value = value.cast("double")
        return {
            "metric": metric,
            "period_start": period_start,
            "value": value,
            "exists": exists,
        }

    points = build_struct_array(
        [
            *[
                build_point(name, users, True)
                for name, users in _audience_split().items()
            ],
            *[
                build_point(name, ratio, ratio.isNotNull())
                for name, ratio in _per_user_metrics().items()
            ],
            build_point("stickiness", F.col("stickiness"), has_feed),
            build_point(WEEKLY_METRIC, F.col("messages"), has_messages),
        ]
    )
    # The sum rolls up the weekly metric. Daily metrics have one point per period, so are unaffected.
    return (
        daily_activity.select(F.inline(points))
        .filter(F.col("exists"))
        .groupBy("metric", "period_start")
        .agg(F.sum("value").alias("value"))
    )


def compare_with_prior_periods(series: DataFrame, run_date: date) -> DataFrame:
    """Return each app metric for yesterday, a week ago and a month ago, with ``dod`` and ``wow`` ratios.

    Periods are looked up by date, so a missing period yields null without shifting the others. For
    the weekly metric, ``wow`` compares the last complete week with the week before it.
    """
    is_weekly = F.col("metric") == WEEKLY_METRIC
    current_week = run_date - timedelta(days=run_date.weekday())
    lookback_days = {
        name: run_date - timedelta(days=offset) for name, offset in DAYS_BACK.items()
    }
    lookback_weeks = {
        name: current_week - timedelta(weeks=offset)
        for name, offset in WEEKS_BACK.items()
    }

    def get_period_value(period: str) -> Column:
        start = F.when(is_weekly, F.lit(lookback_weeks.get(period))).otherwise(
            F.lit(lookback_days.get(period))
        )
        return F.max(F.when(F.col("period_start") == start, F.col("value"))).alias(
            period
        )

    output_cols = {
        "yesterday": F.col("yesterday"),
        "week_ago": F.col("week_ago"),
        "month_ago": F.col("month_ago"),
        "dod": F.try_divide("yesterday", "day_before"),
        "wow": F.when(is_weekly, F.try_divide("week_ago", "week_before")).otherwise(
            F.try_divide("yesterday", "week_ago")
        ),
    }
    return (
        with_null_rows(series, [{"metric": metric} for metric in APP_METRICS])
        .groupBy("metric")
        .agg(*[get_period_value(period) for period in lookback_days | lookback_weeks])
        .select(
            "metric",
            *[
                round_half_even(value, 2).alias(name)
                for name, value in output_cols.items()
            ],
        )
    )


def comparison_history(feed_events: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Compute prior-period comparisons per day, source and feed metric, as in the next day's report."""
    series = (
        aggregate_activity(
            feed_events.filter(F.col("source").isin(*sources)), "source", "day"
        )
        .withColumnRenamed("feed_users", "dau")
        .unpivot(["source", "day"], ["dau", "views", "likes"], "metric", "value")
    )
    date_window = Window.partitionBy("source", "metric").orderBy(F.unix_date("day"))

    def get_period_value(period: str) -> Column:
        offset = DAYS_BACK["yesterday"] - DAYS_BACK[period]
        return (
            F.max("value").over(date_window.rangeBetween(offset, offset)).alias(period)
        )

    prior_values = [
        get_period_value(period) for period in ("day_before", "week_ago", "month_ago")
    ]
    return series.select("source", "metric", "day", "value", *prior_values).withColumns(
        {
            "dod": round_half_even(F.try_divide("value", "day_before"), 2),
            "wow": round_half_even(F.try_divide("value", "week_ago"), 2),
        }
    )
