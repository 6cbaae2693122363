"""Maintain each user's first-seen date and the daily cohort sizes from an event stream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from metricloom.operators.retention import first_days
from metricloom.sources.tables import AppendedTable
from metricloom.streaming.base import StreamJob, append_batch


def _merge_earliest_days(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Keep the earliest cohort date per user and source, since updates only move it earlier."""
    return first_days(stored.unionByName(changes).withColumnRenamed("cohort", "day"))


class CohortSizesJob(StreamJob):
    """Upserts each user's first-seen date per source, updating it when an earlier event arrives.

    The state store holds each user's first-seen date and the timestamp of the batch that set it. A
    batch therefore looks up only its own users, and writes only those whose date it set.
    """

    def __init__(self, events: DataFrame, folder: str) -> None:
        super().__init__(events.filter(F.col("source").isNotNull()), folder)
        schema = first_days(events).schema
        self.table = AppendedTable(
            self.spark, f"{folder}/first_days", schema, _merge_earliest_days
        )

    def writer(self) -> DataStreamWriter:
        changes_df = (
            self.events.withColumn("batch_time", F.current_timestamp())
            .groupBy("source", "user_id")
            .agg(
                F.min("day").alias("cohort"),
                F.min_by("batch_time", "day").alias("since"),
            )
            .filter(F.col("since") == F.current_timestamp())
        )
        update_writer = changes_df.writeStream.outputMode("update")
        return update_writer.foreachBatch(partial(append_batch, self.table))

    def first_days(self) -> DataFrame:
        """Return each user's current ``cohort`` per source."""
        return self.table.read()

    def read(self) -> DataFrame:
        return (
            self.first_days()
            .groupBy("source", "cohort")
            .agg(F.count("*").alias("cohort_size"))
        )
