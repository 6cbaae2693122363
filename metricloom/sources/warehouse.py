"""Readers for the warehouse, which stores each input table as a file or directory NAME.parquet.

An alternative layout stores event logs partitioned by date, as NAME.by_day. Batch jobs read either,
so callers select the layout by choosing the directory. A directory must not hold a log in both.
"""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from metricloom.operators.events import with_day
from metricloom.sources import files
from metricloom.sources.loaded import read_loaded_log
from metricloom.sources.schemas import EXPORT_RECORDS, LOGS, TABLES

# Temp views are session-scoped, so statements on different warehouses must be serialized.
_TABLE_REGISTRATION_LOCK = Lock()


class EventLogs(NamedTuple):
    """The app's two event logs."""

    feed: DataFrame
    messages: DataFrame


class ShopTables(NamedTuple):
    """The shop's three tables."""

    orders: DataFrame
    customers: DataFrame
    items: DataFrame


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the warehouse directory."""
    return f"{data_dir}/{table_name}.parquet"


def partitioned_log_path(data_dir: str, log_name: str) -> str:
    """Return the path of a date-partitioned log."""
    return f"{data_dir}/{log_name}.by_day"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a Spark job for schema inference."""
    raw_path = table_path(data_dir, table_name)
    partitioned_path = partitioned_log_path(data_dir, table_name)
    if table_name not in LOGS or not files.exists(spark, partitioned_path):
        return spark.read.schema(TABLES[table_name]).parquet(raw_path)
    if files.exists(spark, raw_path):
        raise ValueError(
            f"{data_dir} holds {table_name} both raw and by date, and each may lack rows"
        )
    return read_loaded_log(spark, TABLES[table_name], partitioned_path).table


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed log, which has one row per view, like or other action."""
    return read_table(spark, data_dir, "feed_actions")


def read_logs(spark: SparkSession, data_dir: str) -> EventLogs:
    """Read the feed and messenger logs."""
    return EventLogs(*[read_table(spark, data_dir, log_name) for log_name in LOGS])


def read_shop(spark: SparkSession, data_dir: str) -> ShopTables:
    """Read the shop's orders, customers and order items."""
    return ShopTables(
        orders=read_table(spark, data_dir, "shop_orders"),
        customers=read_table(spark, data_dir, "shop_customers"),
        items=read_table(spark, data_dir, "shop_order_items"),
    )


def read_exports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw lines of the shop's three exports, keyed by table name."""
    return {
        table_name: read_table(spark, data_dir, table_name)
        for table_name in EXPORT_RECORDS
    }


@contextmanager
def _scoped_temp_view(rows: DataFrame, name: str) -> Iterator[None]:
    """Register ``rows`` as a temp view, restoring any previous view of that name on exit."""
    spark = rows.sparkSession
    previous_df = spark.table(name) if spark.catalog.tableExists(name) else None
    had_temp_view = spark.catalog.dropTempView(name)
    rows.createTempView(name)
    try:
        yield
    finally:
        spark.catalog.dropTempView(name)
        if had_temp_view:
            previous_df.createTempView(name)


def run_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run ad hoc SQL against the warehouse tables by name, without a database server.

    Parameters use ``:name`` syntax and are bound as values, which avoids quoting and prevents SQL
    injection. Aliases with spaces or non-Latin letters need backticks. The logs have an extra
    ``day`` column, which enables partition pruning on date-partitioned logs. Tables are registered
    as temp views only while the statement is analysed, so the session is left unchanged.
    """
    referenced_tables = [
        table_name for table_name in TABLES if table_name in statement.lower()
    ]
    with _TABLE_REGISTRATION_LOCK, ExitStack() as stack:
        for table_name in referenced_tables:
            df = read_table(spark, data_dir, table_name)
            stack.enter_context(
                _scoped_temp_view(
                    with_day(df) if table_name in LOGS else df, table_name
                )
            )
        return spark.sql(statement, args=dict(parameters or {}))
