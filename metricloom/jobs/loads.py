"""Load raw input into typed tables and quarantine invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricloom.operators.events import is_valid_event
from metricloom.operators.frames import union_by_name
from metricloom.sources import files
from metricloom.sources.csv_files import read_csv_records
from metricloom.sources.exports import parse_lines, parse_records
from metricloom.sources.loaded import (
    DESTINATION,
    LoadResult,
    destination,
    read_loaded_export,
    read_loaded_log,
)
from metricloom.sources.schemas import EXPORT_LINES, TABLES, check_schema
from metricloom.sources.tables import (
    FULL_TABLE_LABEL,
    publish,
    get_published_runs,
    read_published,
)
from metricloom.sources.warehouse import partitioned_log_path, read_table, table_path

HISTORY = "history"


def load_export(lines_df: DataFrame, record: StructType, folder: str) -> LoadResult:
    """Append export lines to the typed table in ``folder`` and return all stored data.

    Invalid lines are quarantined with their file name and raw text. Previously loaded lines are
    skipped, so repeated or overlapping loads do not create duplicates.
    """
    spark = lines_df.sparkSession
    check_schema(lines_df, EXPORT_LINES)
    load_count = len(get_published_runs(spark, folder))
    if load_count:
        existing_ids_df = read_published(
            spark, folder, StructType([EXPORT_LINES["line_id"]])
        )
        lines_df = lines_df.join(existing_ids_df, "line_id", "left_anti")
    return _store_parsed(
        parse_lines(lines_df, record), record, folder, f"load-{load_count + 1}"
    )


def load_csv_files(
    spark: SparkSession, path: str, record: StructType, folder: str
) -> LoadResult:
    """Overwrite the typed table and quarantine in ``folder`` with records from CSV files."""
    records_df = read_csv_records(spark, path, record.names)
    return _store_parsed(
        parse_records(records_df, record), record, folder, FULL_TABLE_LABEL
    )


def _store_parsed(
    parsed_df: DataFrame, record: StructType, folder: str, run_id: str
) -> LoadResult:
    is_valid = F.col("good")
    routed_df = parsed_df.withColumns(
        {
            DESTINATION: destination(is_valid),
            "line_text": F.when(~is_valid, F.col("line_text")),
        }
    )
    publish(routed_df.drop("good"), folder, run_id, [DESTINATION])
    return read_loaded_export(parsed_df.sparkSession, record, folder)


def load_log(
    log_df: DataFrame, schema: StructType, folder: str, batch_id: str = FULL_TABLE_LABEL
) -> LoadResult:
    """Write a batch of log events partitioned by date and return all data stored in ``folder``.

    Spark cannot push ``timestamp_ntz`` filters down to Parquet, so reports rely on partition
    pruning to read only the dates they need. Rows missing a user or timestamp are quarantined.
    Log rows have no unique ID, so idempotency depends on ``batch_id``: reloading a batch
    overwrites its rows instead of duplicating them.
    """
    check_schema(log_df, schema)
    is_valid = is_valid_event()
    partitions = {
        DESTINATION: destination(is_valid),
        "day": F.when(is_valid, F.to_date("time")),
    }
    # Rebalance to write one file for small date partitions and split large ones across tasks.
    routed_df = log_df.withColumns(partitions).hint("rebalance", *partitions)
    publish(routed_df, folder, batch_id, list(partitions))
    return read_loaded_log(log_df.sparkSession, schema, folder)


def load_delivery(
    batch_df: DataFrame, log_name: str, batch_id: str, raw_dir: str, output_dir: str
) -> LoadResult:
    """Load a batch into a date-partitioned log in ``output_dir`` and return the full stored log.

    The first load backfills the log's history from ``raw_dir`` before adding the batch, so the new
    warehouse includes all earlier dates. Batches should contain only rows received after that.
    """
    spark = batch_df.sparkSession
    folder = partitioned_log_path(output_dir, log_name)
    if files.exists(spark, table_path(output_dir, log_name)):
        raise ValueError(
            f"{output_dir} holds the raw {log_name}; load it by date into another folder"
        )
    if batch_id == HISTORY:
        raise ValueError(
            f"A delivery named {HISTORY!r} would replace the log's history"
        )
    if HISTORY not in get_published_runs(spark, folder):
        load_log(
            read_table(spark, raw_dir, log_name), TABLES[log_name], folder, HISTORY
        )
    return load_log(batch_df, TABLES[log_name], folder, batch_id)


def audit_feed(load_result: LoadResult) -> DataFrame:
    """Summarize all stored feed rows by date or quarantine reason."""
    is_other_action = ~F.coalesce(F.col("action").isin("view", "like"), F.lit(False))
    agg_exprs = {
        "row_count": F.count("*"),
        "users": F.count_distinct("user_id"),
        "other_actions": F.count_if(is_other_action),
        "first_time": F.min("time"),
        "last_time": F.max("time"),
    }
    return (
        union_by_name([load_result.table, load_result.quarantine])
        .groupBy("day", "reason")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .select(
            F.coalesce("reason", F.col("day").cast("string")).alias("destination"),
            *agg_exprs,
        )
    )
