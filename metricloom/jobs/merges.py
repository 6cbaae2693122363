"""Incremental merge jobs for persisted tables.

Rerun a job on the same directory to resume after an interruption or to process new data.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from metricloom.jobs.loads import load_export
from metricloom.operators.engagement import combine_user_days, user_days
from metricloom.sources.exports import VERSION_COLUMNS, get_latest_records
from metricloom.sources.increments import split_by_arrival
from metricloom.sources.schemas import EXPORT_LINES, ORDERS
from metricloom.sources.tables import AppendedTable, MergedTable

STORED_ORDER_SCHEMA = StructType(
    [
        *ORDERS,
        StructField("origin", StringType()),
        *[EXPORT_LINES[name] for name in VERSION_COLUMNS],
    ]
)


def _merge_user_days(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return combine_user_days(stored.unionByName(changes)).hint("rebalance", "day")


def merge_user_activity(
    events: DataFrame, folder: str, cutoffs: Sequence[date] = ()
) -> DataFrame:
    """Merge events received since the last run into the user-day table and return the table.

    ``cutoffs`` split the events into batches by ``received_at``, so an interruption loses at most
    one batch of progress. Late-arriving events update the partition for their event date, and
    partitions without new events are not rewritten. Operators that only need daily granularity,
    such as ``aggregate_activity``, accept this table in place of the events.
    """
    schema = user_days(events).schema
    table = MergedTable(events.sparkSession, folder, schema, _merge_user_days, "day")
    for label, batch_df in split_by_arrival(
        events, "received_at", cutoffs, table.newest().label
    ).items():
        table.merge(user_days(batch_df), label)
    return table.read()


def _upsert_orders(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest version of each order.

    The join key ``order_id`` is unique on both sides of the join, so there is no key skew.
    """

    def pack_orders(orders_df: DataFrame, alias: str) -> DataFrame:
        # Structs compare field by field, so the leading version columns determine the ordering.
        order_struct = F.struct(*VERSION_COLUMNS, *ORDERS.names[1:]).alias(alias)
        return orders_df.select(
            "order_id", order_struct, F.col("origin").alias(f"{alias}_origin")
        )

    old, new = F.col("old"), F.col("new")
    is_first_update = (F.col("old_origin") == "kept") & new.isNotNull()
    origin = F.when(is_first_update, "updated").otherwise(
        F.coalesce("old_origin", "new_origin")
    )
    return (
        pack_orders(stored, "old")
        .join(
            pack_orders(get_latest_records(changes, "order_id"), "new"),
            "order_id",
            "full",
        )
        .select(
            "order_id", origin.alias("origin"), F.greatest(old, new).alias("newest")
        )
        .select("order_id", "origin", "newest.*")
    )


class OrderTable:
    """A merge-on-read table of shop orders, updated from exports of new and changed orders.

    Each row tracks its source export line and is only replaced by a later line, so merges are
    idempotent and can run in any order. A merge writes only the orders in the export, and reads
    resolve the latest version of each order. Call ``fold`` to compact the table and speed up reads.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.table = AppendedTable(
            spark, f"{folder}/orders", STORED_ORDER_SCHEMA, _upsert_orders
        )

    def _append(self, df: DataFrame, origin: str, batch_id: str) -> None:
        self.table.append(
            df.withColumn("origin", F.lit(origin)).to(STORED_ORDER_SCHEMA), batch_id
        )

    def start_from(self, snapshot_df: DataFrame) -> None:
        """Initialize the table from a snapshot of orders. Does nothing if already initialized."""
        if not self.table.newest().number:
            self._append(snapshot_df, "kept", "start")

    def merge_export(self, lines_df: DataFrame, batch_id: str) -> None:
        """Upsert valid export lines and quarantine invalid ones in ``exports/<batch_id>``."""
        load_result = load_export(lines_df, ORDERS, f"{self.folder}/exports/{batch_id}")
        self._append(
            get_latest_records(load_result.table, "order_id"), "inserted", batch_id
        )

    def fold(self) -> None:
        """Compact the table, keeping only the latest version of each order."""
        self.table.fold()

    def read(self) -> DataFrame:
        """Return the current orders, each with its ``origin``: kept, updated or inserted."""
        return self.table.read().select(*STORED_ORDER_SCHEMA.names).drop("line_id")
