"""Queries that ingest raw data into tables and return the load results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.jobs.loads import audit_feed, load_export, load_log
from metricloom.jobs.merges import OrderTable, merge_user_activity
from metricloom.operators.events import app_events
from metricloom.operators.frames import union_by_name
from metricloom.plans.settings import EXPORT_SPLIT_DATES, LOG_SPLIT_DATES
from metricloom.session import new_work_dir
from metricloom.sources.exports import infer_column_types
from metricloom.sources.increments import split_by_arrival
from metricloom.sources.schemas import EXPORT_RECORDS, FEED_ACTIONS
from metricloom.sources.warehouse import read_logs, read_table, table_path


def _load_lines(spark: SparkSession, data_dir: str, export: str) -> DataFrame:
    """Load an export and return its valid and quarantined rows, flagged by the ``good`` column."""
    lines = read_table(spark, data_dir, export)
    schema = EXPORT_RECORDS[export]
    result = load_export(lines, schema, new_work_dir(spark, export))
    return union_by_name(
        [
            result.table.select("line_id", F.lit(True).alias("good"), *schema.names),
            result.quarantine.select("line_id", F.lit(False).alias("good")),
        ]
    )


def load_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer CSV export as typed rows, flagging invalid records."""
    return _load_lines(spark, data_dir, "csv_customers")


def load_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order CSV export as typed rows, flagging invalid records."""
    return _load_lines(spark, data_dir, "csv_orders")


def load_order_items_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order item CSV export as typed rows, flagging invalid records."""
    return _load_lines(spark, data_dir, "csv_order_items")


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each export column from all of its values."""
    return union_by_name(
        infer_column_types(read_table(spark, data_dir, export), schema.names).select(
            F.lit(export).alias("table_name"), "*"
        )
        for export, schema in EXPORT_RECORDS.items()
    )


def upsert_order_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all incremental order exports and return the updated order table."""
    orders = OrderTable(spark, new_work_dir(spark, "orders"))
    orders.start_from(read_table(spark, data_dir, "shop_orders"))
    lines = read_table(spark, data_dir, "csv_orders")
    for batch_id, batch in split_by_arrival(
        lines, "exported_at", EXPORT_SPLIT_DATES
    ).items():
        orders.merge_export(batch, batch_id)
    return orders.read()


def load_feed_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed partitioned by date and return an audit of rows per destination."""
    # Infer the schema from the files so the load can validate it against the declared schema.
    feed = spark.read.parquet(table_path(data_dir, "feed_actions"))
    return audit_feed(load_log(feed, FEED_ACTIONS, new_work_dir(spark, "feed-by-day")))


def merge_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both logs incrementally in arrival order and return the daily user activity table."""
    events = app_events(*read_logs(spark, data_dir))
    user_activity = merge_user_activity(
        events, new_work_dir(spark, "user-days"), LOG_SPLIT_DATES
    )
    return user_activity.drop("first_feed_time")
