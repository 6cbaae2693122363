"""Normalize feed and message logs to a common event schema and aggregate by user and period.

An event is a log row with a non-null user ID and timestamp. Each event has a ``day`` column and
four counters that indicate its type. Counters are only summed, so Spark partially aggregates them
before the shuffle. This avoids shuffle skew even if one account produces a third of all rows.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.dates import timestamp_ntz_literal
from metricloom.functions.numbers import one_if, sum_columns

COUNTER_COLUMNS = ("feed_rows", "views", "likes", "messages")
AUDIENCE_COLUMNS = ("feed_users", "message_users", "shared_users")


def is_valid_event() -> Column:
    """Return whether a log row has a non-null ``user_id`` and ``time``."""
    return F.col("user_id").isNotNull() & F.col("time").isNotNull()


def with_day(log_df: DataFrame) -> DataFrame:
    """Add ``day`` if missing. Date-partitioned logs keep theirs to allow partition pruning."""
    return (
        log_df
        if "day" in log_df.columns
        else log_df.withColumn("day", F.to_date("time"))
    )


def _normalize_events(
    log_df: DataFrame, service: str, **conditions: Column
) -> DataFrame:
    flags = {
        name: one_if(conditions.get(name, F.lit(False))) for name in COUNTER_COLUMNS
    }
    return (
        with_day(log_df)
        .filter(is_valid_event())
        .withColumns({"service": F.lit(service), **flags})
    )


def feed_events(feed: DataFrame) -> DataFrame:
    """Convert the feed log to events. The ``view`` and ``like`` actions must match exactly."""
    action = F.col("action")
    return _normalize_events(
        feed,
        "feed",
        feed_rows=F.lit(True),
        views=action == "view",
        likes=action == "like",
    )


def message_events(messages: DataFrame) -> DataFrame:
    """Convert the message log to events, one per message sent."""
    return _normalize_events(messages, "messages", messages=F.lit(True))


def app_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the union of feed and message events."""
    return feed_events(feed).unionByName(
        message_events(messages), allowMissingColumns=True
    )


def filter_up_to(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return events with a timestamp at or before ``cutoff``."""
    return events.filter(
        (F.col("day") <= cutoff.date())
        & (F.col("time") <= timestamp_ntz_literal(cutoff))
    )


def filter_time_range(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return events from ``start`` (inclusive) to ``end`` (exclusive)."""
    in_date_range = F.col("day").between(start.date(), end.date())
    in_time_range = (F.col("time") >= timestamp_ntz_literal(start)) & (
        F.col("time") < timestamp_ntz_literal(end)
    )
    return events.filter(in_date_range & in_time_range)


def click_through_rate() -> Column:
    """Return likes divided by views, or null if there are no views."""
    return F.try_divide("likes", "views")


def aggregate_per_user(events: DataFrame, *keys: str) -> DataFrame:
    """Sum the counters by ``keys`` and user."""
    return events.groupBy(*keys, "user_id").agg(*sum_columns(*COUNTER_COLUMNS))


def audience_flags(in_feed: Column, in_messenger: Column) -> dict[str, Column]:
    """Return 0/1 flags for membership in the feed, messenger and shared audiences."""
    return dict(
        zip(
            AUDIENCE_COLUMNS,
            map(one_if, [in_feed, in_messenger, in_feed & in_messenger]),
        )
    )


def aggregate_audiences(user_totals: DataFrame, *keys: str) -> DataFrame:
    """Sum per-user counters by ``keys`` and add the audience sizes in ``AUDIENCE_COLUMNS``."""
    flagged = user_totals.withColumns(
        audience_flags(F.col("feed_rows") > 0, F.col("messages") > 0)
    )
    return flagged.groupBy(*keys).agg(*sum_columns(*AUDIENCE_COLUMNS, *COUNTER_COLUMNS))


def aggregate_activity(events: DataFrame, *keys: str) -> DataFrame:
    """Compute exact distinct user counts and counter totals per key."""
    return aggregate_audiences(aggregate_per_user(events, *keys), *keys)
