"""Anomaly detection using rolling interquartile range (IQR) bands."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import product
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.dates import (
    QUARTER_HOUR,
    floor_time,
    start_of_day,
    timestamp_ntz_literal,
    time_bucket,
)
from metricloom.functions.numbers import sum_columns
from metricloom.operators.events import aggregate_activity, filter_time_range
from metricloom.operators.frames import (
    get_latest_per_key,
    create_literal_df,
    build_struct_array,
    union_by_name,
    with_null_rows,
)

# Monitored metrics per service. The first entry is the service's distinct user count.
SERVICE_METRICS = {
    "feed": ("feed_users", "views", "likes"),
    "messages": ("message_users", "messages"),
}
SERVICE_EVENTS = {"feed": "feed_rows", "messages": "messages"}
ALLOWED_LATENESS_MINUTES = (0, 5, 15, 30, 60, 360, 1440, 5760)


@dataclass(frozen=True)
class IqrBandConfig:
    """Settings for a band ``width`` IQRs beyond the quartiles of the previous ``history`` points.

    The raw bounds are smoothed with a moving average over up to ``history`` neighbouring points.
    """

    width: float = 4
    history: int = 7

    def __post_init__(self) -> None:
        if self.history < 1 or self.width < 0:
            raise ValueError(
                "A band needs at least one point of history and a width of 0 or more"
            )

    @property
    def memory(self) -> int:
        """Total lookback: the number of preceding points that affect a point's alert status."""
        return self.history + self.history // 2


DEFAULT_BAND_CONFIG = IqrBandConfig()


def get_monitoring_window(run_time: datetime) -> tuple[datetime, datetime]:
    """Return the start of the previous day and the end of the last complete 15-minute bucket."""
    return start_of_day(run_time) - timedelta(days=1), floor_time(run_time)


def with_quarter_hour(events: DataFrame) -> DataFrame:
    """Add ``bucket_start``, the event time rounded down to a 15-minute boundary."""
    return events.withColumn("bucket_start", time_bucket("time"))


def is_future_dated() -> Column:
    """Return whether an event was received before its event time, indicating device clock skew."""
    return F.col("received_at") < F.col("time")


def is_late(allowed_lateness: timedelta) -> Column:
    """Return whether an event arrived at least ``allowed_lateness`` after its bucket ended."""
    return F.col("received_at") >= F.col("bucket_start") + (
        QUARTER_HOUR + allowed_lateness
    )


def arrival_delays(
    events: DataFrame, lateness_minutes: Sequence[int] = ALLOWED_LATENESS_MINUTES
) -> DataFrame:
    """Compute the share of each service's events that each lateness threshold would drop."""
    late_counts = build_struct_array(
        {
            "allowance_minutes": minutes,
            "late_rows": F.count_if(is_late(timedelta(minutes=minutes))),
        }
        for minutes in lateness_minutes
    )
    dropped_share = F.try_divide(F.col("early_rows") + F.col("late_rows"), "row_count")
    return (
        with_null_rows(
            with_quarter_hour(events), [{"service": name} for name in SERVICE_EVENTS]
        )
        .groupBy("service")
        .agg(
            F.count("time").alias("row_count"),
            F.count_if(is_future_dated()).alias("early_rows"),
            late_counts.alias("allowances"),
        )
        .select("*", F.inline("allowances"))
        .select("service", "allowance_minutes", "row_count", "early_rows", "late_rows")
        .withColumn("dropped_share", dropped_share)
    )


def unpivot_metrics(buckets: DataFrame) -> DataFrame:
    """Unpivot 15-minute activity aggregates to ``(metric, bucket_start, value)`` rows.

    A service's metrics are omitted for buckets in which it has no events.
    """
    metric_structs = build_struct_array(
        {
            "metric": metric,
            "value": F.col(metric),
            "events": F.col(SERVICE_EVENTS[service]),
        }
        for service, metrics in SERVICE_METRICS.items()
        for metric in metrics
    )
    return (
        buckets.select("bucket_start", F.inline(metric_structs))
        .filter(F.col("events") > 0)
        .select("metric", "bucket_start", "value")
    )


def quarter_hour_metrics(events: DataFrame) -> DataFrame:
    """Compute the monitored metrics for each non-empty 15-minute bucket."""
    return unpivot_metrics(
        aggregate_activity(with_quarter_hour(events), "bucket_start")
    )


def _interpolate_quantile(sorted_values: Column, size: int, quantile: float) -> Column:
    position = (size - 1) * quantile
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    return lower + (position % 1) * (upper - lower)


def with_iqr_bands(
    series: DataFrame,
    by: Sequence[str] = ("metric",),
    time: str = "bucket_start",
    value: str = "value",
    rule: IqrBandConfig = DEFAULT_BAND_CONFIG,
    centered: bool = False,
) -> DataFrame:
    """Add the quartiles ``q25`` and ``q75`` of the preceding points and the resulting IQR band.

    These are null until the lookback window is full. By default the bounds are smoothed over a
    trailing window to avoid lookahead. With ``centered`` the window also includes later points,
    which is useful for charts. A series has one row per period, so window partition size depends
    on the time range rather than the event volume.
    """
    series_window = Window.partitionBy(*by).orderBy(time)
    lagged_values = [
        F.lag(value, k).over(series_window) for k in range(1, rule.history + 1)
    ]
    # Nulls sort first, so the history is complete if and only if its first element is non-null.
    history = F.col("history")
    quartiles = {
        name: F.when(
            history[0].isNotNull(),
            _interpolate_quantile(history, rule.history, quantile),
        )
        for name, quantile in (("q25", 0.25), ("q75", 0.75))
    }
    margin = rule.width * (F.col("q75") - F.col("q25"))
    following_rows = (rule.history - 1) // 2 if centered else 0
    smoothing_window = series_window.rowsBetween(-(rule.history // 2), following_rows)
    return (
        series.withColumn("history", F.sort_array(F.array(*lagged_values)))
        .withColumns(quartiles)
        .withColumns(
            {
                "lower_band": F.avg(F.col("q25") - margin).over(smoothing_window),
                "upper_band": F.avg(F.col("q75") + margin).over(smoothing_window),
            }
        )
        .drop("history")
    )


def _is_outside_band(value: str) -> Column:
    in_band = F.col(value).between(F.col("lower_band"), F.col("upper_band"))
    return F.coalesce(~in_band, F.lit(False))


def with_alert_flags(
    series: DataFrame,
    by: Sequence[str] = ("metric",),
    time: str = "bucket_start",
    value: str = "value",
    rule: IqrBandConfig = DEFAULT_BAND_CONFIG,
) -> DataFrame:
    """Add each point's IQR band and ``is_alert`` flag, computed without lookahead."""
    banded = with_iqr_bands(series, by, time, value, rule).drop("q25", "q75")
    return banded.withColumn("is_alert", _is_outside_band(value))


def merge_alerts_into_incidents(flagged: DataFrame) -> DataFrame:
    """Merge each metric's consecutive alerts into incidents with a start, an end and a peak.

    The peak is the point furthest outside its band, with ties broken by earliest time. Its excess
    is negative below the band. An incident is ``ongoing`` if it includes the metric's latest point.
    """
    start = F.col("bucket_start")
    value = F.col("value")
    series_window = Window.partitionBy("metric").orderBy(start)
    excess = value - F.least(F.greatest(value, "lower_band"), "upper_band")
    peak = F.struct(
        -F.abs(excess), start.alias("at"), value.alias("value"), excess.alias("excess")
    )
    return (
        flagged.withColumns(
            {
                "calm_points": F.count_if(~F.col("is_alert")).over(series_window),
                "is_newest": F.lead(start).over(series_window).isNull(),
            }
        )
        .filter("is_alert")
        .groupBy("metric", "calm_points")
        .agg(
            F.min(start).alias("started_at"),
            (F.max(start) + QUARTER_HOUR).alias("ended_at"),
            F.count("*").alias("alerts"),
            *[
                F.min(peak)[name].alias(f"peak_{name}")
                for name in ("at", "value", "excess")
            ],
            F.bool_or("is_newest").alias("ongoing"),
        )
        .drop("calm_points")
    )


def evaluate_latest_points(banded: DataFrame) -> DataFrame:
    """Return each metric's latest point with its alert flag and ``ratio`` to the previous value."""
    previous_value = F.lag("value").over(
        Window.partitionBy("metric").orderBy("bucket_start")
    )
    flagged = banded.drop("q25", "q75").withColumns(
        {
            "is_alert": _is_outside_band("value"),
            "ratio": F.try_divide("value", previous_value),
        }
    )
    latest = get_latest_per_key(flagged, ["metric"], ["bucket_start"])
    return latest.withColumn("rel_change", F.col("ratio") - 1)


def detect_slice_anomalies(
    events: DataFrame,
    slices: Mapping[str, Sequence[Any]],
    run_time: datetime,
    rule: IqrBandConfig = DEFAULT_BAND_CONFIG,
) -> DataFrame:
    """Flag anomalous 15-minute ``actions`` counts for each combination of slice values.

    Empty buckets are filled with 0 so that outages are evaluated like any other point.
    """
    start, end = get_monitoring_window(run_time)
    filtered_events = filter_time_range(events, start, end)
    for column, values in slices.items():
        filtered_events = filtered_events.filter(F.col(column).isin(*values))
    actions = with_quarter_hour(filtered_events).select(
        *slices, "bucket_start", F.lit(1).alias("actions")
    )

    combinations = [dict(zip(slices, values)) for values in product(*slices.values())]
    bucket_starts = F.sequence(
        timestamp_ntz_literal(start),
        timestamp_ntz_literal(end - QUARTER_HOUR),
        F.lit(QUARTER_HOUR),
    )
    time_spine = create_literal_df(events.sparkSession, combinations).withColumn(
        "bucket_start", F.explode(bucket_starts)
    )
    series = (
        union_by_name([actions, time_spine])
        .groupBy(*slices, "bucket_start")
        .agg(*sum_columns("actions"))
    )
    return with_alert_flags(series, by=list(slices), value="actions", rule=rule)


def detect_user_anomalies(
    events: DataFrame, rule: IqrBandConfig = DEFAULT_BAND_CONFIG
) -> DataFrame:
    """Flag anomalous daily ``actions`` counts per user, excluding days with insufficient history."""
    series = events.groupBy("user_id", "day").agg(F.count("*").alias("actions"))
    flagged = with_alert_flags(
        series, by=["user_id"], time="day", value="actions", rule=rule
    )
    return flagged.filter(F.col("lower_band").isNotNull())
