"""Aggregates and anomaly alerts for 15-minute windows, emitted once when each window closes.

These jobs expect events in arrival order. A watermark then bounds their state to the windows that
are still open.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from metricloom.functions.dates import (
    QUARTER_HOUR,
    to_watermark_timestamp,
    from_watermark_timestamp,
    format_interval,
)
from metricloom.operators import monitoring
from metricloom.operators.events import aggregate_audiences, aggregate_per_user
from metricloom.operators.frames import union_by_name
from metricloom.session import checkpoint
from metricloom.sources.tables import MergedTable, publish, read_published
from metricloom.streaming.base import StreamJob, batch_label

ALLOWED_LATENESS = timedelta(minutes=15)


def _aggregate_closed_window_users(events: DataFrame, lateness: timedelta) -> DataFrame:
    """Aggregate events per user and 15-minute ``window``, emitting all its users when it closes.

    An event is included if it was received no earlier than its event time, and within ``lateness``
    of the window end. This depends only on the event, so batch sizes cannot change the result, and
    a device whose clock runs ahead cannot close windows early. A window closes once an included
    event has an event time at least ``lateness`` after the window end.
    """
    windowed_df = (
        monitoring.with_quarter_hour(events)
        .filter(~monitoring.is_future_dated() & ~monitoring.is_late(lateness))
        .withColumn("instant", to_watermark_timestamp(F.col("time")))
        .withWatermark("instant", format_interval(lateness))
        .select("*", F.window("instant", format_interval(QUARTER_HOUR)))
    )
    return aggregate_per_user(windowed_df, "window")


def _aggregate_bucket_totals(users_df: DataFrame) -> DataFrame:
    bucket_start = from_watermark_timestamp(F.col("window.start")).alias("bucket_start")
    return (
        aggregate_audiences(users_df, "window").select(bucket_start, "*").drop("window")
    )


def _build_metric_points(users_df: DataFrame) -> DataFrame:
    points_df = monitoring.unpivot_metrics(_aggregate_bucket_totals(users_df))
    return points_df.withColumn("day", F.to_date("bucket_start"))


def _append_points(stored: DataFrame, closed: DataFrame) -> DataFrame:
    return stored.unionByName(closed).repartition("day")


class ClosedBucketsJob(StreamJob):
    """Appends each closed 15-minute window to a table exactly once and never updates it."""

    def __init__(
        self, events: DataFrame, folder: str, lateness: timedelta = ALLOWED_LATENESS
    ) -> None:
        super().__init__(events, folder)
        self.buckets = _aggregate_bucket_totals(
            _aggregate_closed_window_users(events, lateness)
        )
        self.path = f"{folder}/buckets"

    def writer(self) -> DataStreamWriter:
        parquet_writer = self.buckets.writeStream.format("parquet").option(
            "path", self.path
        )
        return parquet_writer.outputMode("append")

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.buckets.schema).parquet(self.path)


class AnomalyAlertsJob(StreamJob):
    """Checks one service's windows for anomalies as they close and publishes each alert once.

    Each service runs its own job, because a shared watermark would let an outage in one service
    delay the other's alerts. The jobs share ``folder`` and its ``outbox`` table, and store finalized
    metric points in ``<service>/history``. Writes to both tables are idempotent on batch replay.
    """

    def __init__(
        self,
        events: DataFrame,
        folder: str,
        service: str,
        rule: monitoring.IqrBandConfig = monitoring.DEFAULT_BAND_CONFIG,
        lateness: timedelta = ALLOWED_LATENESS,
    ) -> None:
        super().__init__(
            events.filter(F.col("service") == service), f"{folder}/{service}"
        )
        self.service = service
        self.rule = rule
        self.outbox_path = f"{folder}/outbox"
        self.users = _aggregate_closed_window_users(self.events, lateness)
        self.history = MergedTable(
            self.spark,
            f"{self.folder}/history",
            _build_metric_points(self.users).schema,
            _append_points,
            "day",
        )

    def writer(self) -> DataStreamWriter:
        return self.users.writeStream.outputMode("append").foreachBatch(self._judge)

    def read(self) -> DataFrame:
        """Read the outbox, which holds the alerts of all services."""
        empty_df = self.history.read(last_partitions=0)
        schema = self._alerts(empty_df, empty_df).schema
        return read_published(self.spark, self.outbox_path, schema)

    def _judge(self, users_df: DataFrame, batch_id: int) -> None:
        points_df = checkpoint(_build_metric_points(users_df))
        label = f"{self.service}-{batch_label(batch_id)}"
        if self.history.has(label) or points_df.isEmpty():
            return
        # Every daily partition has a point for every metric, so the last few cover the lookback.
        alerts_df = checkpoint(
            self._alerts(self.history.read(self.rule.memory), points_df)
        )
        if not alerts_df.isEmpty():
            publish(alerts_df, self.outbox_path, label)
        self.history.merge(points_df, label)

    def _alerts(self, history_df: DataFrame, closed: DataFrame) -> DataFrame:
        series_df = union_by_name(
            [history_df, closed.withColumn("is_new", F.lit(True))]
        ).drop("day")
        flagged_df = monitoring.with_alert_flags(series_df, rule=self.rule)
        return flagged_df.filter(F.col("is_new") & F.col("is_alert")).drop(
            "is_new", "is_alert"
        )
