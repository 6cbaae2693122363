"""Readers for load output: a typed table and a quarantine of invalid rows.

A load reads its input once and writes both in one commit, as the partitions ``destination=table``
and ``destination=quarantine``. Every row therefore lands in exactly one, even after a crash.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from metricloom.sources.schemas import EXPORT_LINES
from metricloom.sources.tables import read_published

DESTINATION = "destination"


class LoadResult(NamedTuple):
    """The valid and quarantined rows from all loads into a directory."""

    table: DataFrame
    quarantine: DataFrame


def destination(is_valid: Column) -> Column:
    """Return each row's destination partition, named after the matching ``LoadResult`` field."""
    return F.when(is_valid, "table").otherwise("quarantine")


def _read_load_result(
    spark: SparkSession, path: str, fields: list[StructField]
) -> LoadResult:
    schema = StructType([*fields, StructField(DESTINATION, StringType())])
    loaded_df = read_published(spark, path, schema)
    partition_dfs = [
        loaded_df.filter(F.col(DESTINATION) == name).drop(DESTINATION)
        for name in LoadResult._fields
    ]
    return LoadResult(*partition_dfs)


def read_loaded_export(
    spark: SparkSession, record_schema: StructType, path: str
) -> LoadResult:
    """Read an export's typed records and quarantined lines, each with its source file and line."""
    valid_df, quarantine_df = _read_load_result(
        spark, path, [*EXPORT_LINES, *record_schema]
    )
    return LoadResult(
        valid_df.drop("line_text"), quarantine_df.select(*EXPORT_LINES.names)
    )


def read_loaded_log(spark: SparkSession, schema: StructType, path: str) -> LoadResult:
    """Read a log partitioned by ``day``, and its quarantined rows with a rejection ``reason``."""
    valid_df, quarantine_df = _read_load_result(
        spark, path, [*schema, StructField("day", DateType())]
    )
    reason = F.when(F.col("time").isNull(), "no_time").otherwise("no_user")
    return LoadResult(valid_df, quarantine_df.drop("day").withColumn("reason", reason))
