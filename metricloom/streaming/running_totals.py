"""Running totals that stay exact no matter how late events arrive.

These jobs must not drop late events, so they use no watermark and their state grows with the
number of keys. If lateness is bounded, ``closed_buckets`` does the same work with bounded state.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from metricloom.functions.numbers import total, sum_columns
from metricloom.operators.events import (
    AUDIENCE_COLUMNS,
    COUNTER_COLUMNS,
    audience_flags,
    click_through_rate,
)
from metricloom.operators.frames import get_latest_per_key
from metricloom.operators.monitoring import unpivot_metrics, with_quarter_hour
from metricloom.operators.significance import sample_moments
from metricloom.operators.sketches import user_sketch
from metricloom.sources.tables import AppendedTable, MergedTable
from metricloom.streaming.base import StreamJob, append_batch, batch_label


def _merge_batch(table: MergedTable, changes: DataFrame, batch_id: int) -> None:
    if not table.merge(changes, batch_label(batch_id)):
        # Force evaluation: Spark commits state only when a batch is computed, even on replay.
        changes.write.format("noop").mode("append").save()


class RunningTotalsJob(StreamJob):
    """Maintains exact distinct user counts and counters per key, matching ``aggregate_activity``.

    Spark cannot chain per-user and per-key aggregations without a watermark, so one aggregation
    does both: each event is grouped under its ``user_id`` and again under a null one. The null group
    holds the running counters. Per-user state shows whether an earlier batch saw the user in a
    service, which gives the user count deltas. Each batch therefore scans its rows once and touches
    only its own users. The first key must be a date or timestamp, and a batch rewrites only the
    ``period`` partitions that it changes.
    """

    def __init__(self, events: DataFrame, folder: str, keys: Sequence[str]) -> None:
        super().__init__(events.select(*keys, "user_id", *COUNTER_COLUMNS), folder)
        self.keys = keys
        schema = self._changes(self._state()).schema
        self.table = MergedTable(
            self.spark, f"{folder}/totals", schema, self._combine, "period"
        )

    def writer(self) -> DataStreamWriter:
        return self._state().writeStream.outputMode("update").foreachBatch(self._apply)

    def read(self) -> DataFrame:
        return self.table.read().drop("period")

    def _state(self) -> DataFrame:
        # Each micro-batch has a unique timestamp, which is reused on replay.
        batch_time = F.current_timestamp()

        def seen_in_earlier_batch(counter_col: str) -> Column:
            seen_at = F.when(F.col(counter_col) > 0, F.col("batch_time"))
            return (F.min(seen_at) != batch_time) | (F.max(seen_at) != batch_time)

        rollup_user_id = F.explode(F.array("user_id", F.lit(None)))
        return (
            self.events.withColumn("batch_time", batch_time)
            .withColumn("user_id", rollup_user_id)
            .groupBy(*self.keys, "user_id")
            .agg(
                seen_in_earlier_batch("feed_rows").alias("was_in_feed"),
                seen_in_earlier_batch("messages").alias("was_in_messenger"),
                *sum_columns(*COUNTER_COLUMNS),
            )
        )

    def _changes(self, state_df: DataFrame) -> DataFrame:
        """Compute the batch's user count deltas and the cumulative counters for each key."""
        is_user_row = F.col("user_id").isNotNull()
        current_flags = audience_flags(F.col("feed_rows") > 0, F.col("messages") > 0)
        previous_flags = audience_flags(F.col("was_in_feed"), F.col("was_in_messenger"))
        period = F.trunc(F.to_date(self.keys[0]), "month").alias("period")
        return state_df.groupBy(period, *self.keys).agg(
            *[
                total(
                    F.when(is_user_row, current_flags[name] - previous_flags[name])
                ).alias(name)
                for name in AUDIENCE_COLUMNS
            ],
            *[
                total(F.when(~is_user_row, F.col(name))).alias(name)
                for name in COUNTER_COLUMNS
            ],
        )

    def _combine(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        # Counters increase monotonically, so the maximum is the latest value.
        counters = [F.max(name).alias(name) for name in COUNTER_COLUMNS]
        combined_df = stored.unionByName(changes)
        return combined_df.groupBy("period", *self.keys).agg(
            *sum_columns(*AUDIENCE_COLUMNS), *counters
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        _merge_batch(self.table, self._changes(batch_df), batch_id)


class QuarterHourMetricsJob(RunningTotalsJob):
    """Maintains one row per monitored metric and 15-minute window."""

    def __init__(self, events: DataFrame, folder: str) -> None:
        super().__init__(with_quarter_hour(events), folder, ["bucket_start"])

    def _changes(self, state_df: DataFrame) -> DataFrame:
        points_df = unpivot_metrics(super()._changes(state_df))
        return points_df.withColumn("period", F.to_date("bucket_start"))

    def _combine(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        value = F.when(
            F.col("metric").isin(*AUDIENCE_COLUMNS), F.sum("value")
        ).otherwise(F.max("value"))
        combined_df = stored.unionByName(changes).repartition("period")
        return combined_df.groupBy("period", "metric", "bucket_start").agg(
            value.alias("value")
        )


def _merge_latest_counts(stored: DataFrame, changes: DataFrame) -> DataFrame:
    counts = [F.max(name).alias(name) for name in ("likes", "views")]
    return stored.unionByName(changes).groupBy("exp_group", "user_id").agg(*counts)


class ExperimentTotalsJob(StreamJob):
    """Maintains likes and views per experiment unit and derives each group's click-through rates.

    Each batch appends its units' updated counts. Counts never decrease, so the maximum is current.
    """

    def __init__(self, events: DataFrame, folder: str) -> None:
        super().__init__(events, folder)
        self.units = events.groupBy("exp_group", "user_id").agg(
            *sum_columns("likes", "views")
        )
        self.table = AppendedTable(
            self.spark, f"{folder}/units", self.units.schema, _merge_latest_counts
        )

    def writer(self) -> DataStreamWriter:
        update_writer = self.units.writeStream.outputMode("update")
        return update_writer.foreachBatch(partial(append_batch, self.table))

    def read(self) -> DataFrame:
        """Return each group's size, pooled CTR, and the mean and variance of per-user CTR."""
        units_df = self.table.read().withColumn("ctr", click_through_rate())
        group_stats_df = units_df.groupBy("exp_group").agg(
            F.count("*").alias("units"),
            *sum_columns("likes", "views"),
            F.try_divide(F.sum("likes"), F.sum("views")).alias("pooled_ctr"),
            *sample_moments(F.col("ctr"), "ctr"),
        )
        return group_stats_df.withColumnRenamed("n_ctr", "rated_units")


class EstimatedAudienceJob(StreamJob):
    """Maintains exact ``actions`` and approximate ``users``, with one HLL sketch of state per key."""

    def __init__(self, events: DataFrame, folder: str, keys: Sequence[str]) -> None:
        super().__init__(events, folder)
        self.keys = keys
        estimated_users = F.least(F.hll_sketch_estimate(user_sketch()), F.count("*"))
        self.estimates = events.groupBy(*keys).agg(
            F.count("*").alias("actions"), estimated_users.alias("users")
        )
        self.table = MergedTable(
            self.spark, f"{folder}/estimates", self.estimates.schema, self._keep_newest
        )

    def writer(self) -> DataStreamWriter:
        update_writer = self.estimates.writeStream.outputMode("update")
        return update_writer.foreachBatch(partial(_merge_batch, self.table))

    def read(self) -> DataFrame:
        return self.table.read()

    def _keep_newest(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        # Action counts increase monotonically, so the row with the highest count is the latest.
        return get_latest_per_key(stored.unionByName(changes), self.keys, ["actions"])
