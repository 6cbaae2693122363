"""DataFrame helpers shared across analyses."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# At this row count, a hash table with a few numeric columns takes tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row without a join."""
    unioned = union_by_name(dfs)
    return unioned.agg(
        *[F.first(name, ignorenulls=True).alias(name) for name in unioned.columns]
    )


def build_struct_array(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Build an array of structs from mappings of field names to columns or literals."""
    return F.array(
        *[
            F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
            for row in rows
        ]
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame in the JVM from literal rows."""
    return spark.range(0, 1, 1, 1).select(F.inline(build_struct_array(rows)))


def with_null_rows(rows: DataFrame, keys: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Append a null placeholder row per key so that keys with no data appear in aggregations."""
    return union_by_name([rows, create_literal_df(rows.sparkSession, keys)])


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table with at most ``MAX_BROADCAST_ROWS`` rows."""
    return F.broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


def get_top_n_rows(
    rows: DataFrame, order_by: Sequence[Column], count: int
) -> DataFrame:
    """Return the first ``count`` rows in sort order, with a 1-based row number in ``place``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(count).select(row_number.alias("place"), "*")


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols`` with nulls treated as oldest.

    Partial aggregation keeps only one candidate per key and task before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("latest")
    return (
        rows.groupBy(*keys).agg(latest).select(*keys, "latest.*").select(*rows.columns)
    )
