"""Global row numbers, ranks and running totals without a single-partition sort.

Rows are range-partitioned by the sort key. Each partition is numbered independently, then offset
by the totals of the preceding partitions. Spark samples the data to choose range boundaries, so the
result is checkpointed: both steps must see the same partitions, even after an executor is lost.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.operators.frames import broadcast_if_small
from metricloom.session import checkpoint

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
ROW_NUMBER_BITS = 33


def with_global_row_number(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add ``place``, a 1-based global row number. The sort order must have no ties."""
    partitioned = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id() % 2**ROW_NUMBER_BITS)
    )
    # Safe to collect: one count per shuffle partition, regardless of table size.
    partition_sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (partition_sizes.get(k, 0) for k in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset = F.lit(list(offsets))[F.col("_range")]
    return partitioned.select(*df.columns, (offset + F.col("_row")).alias("place"))


def with_running_totals(
    value_counts: DataFrame,
    value_col: str,
    count_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<count>_below`` and ``<count>_total`` to a DataFrame with one row per group and value.

    These sum each count column over the group's smaller values and over the whole group,
    respectively. Large groups span multiple partitions, while small groups share one.
    """
    partitioned = checkpoint(
        value_counts.repartitionByRange(*by, value_col)
        # A struct provides a null-safe join key that exists even when ``by`` is empty.
        .withColumn("_group", F.struct(F.lit(0), *by)).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy("_group")
    offset_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .select(
            "_group",
            "_range",
            *[
                F.sum(name).over(offset_window).alias(f"{name}_below")
                for name in count_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in count_cols
            ],
        )
    )
    local_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = {
        f"{name}_below": F.zeroifnull(f"{name}_below")
        + F.zeroifnull(F.sum(name).over(local_window))
        for name in count_cols
    }
    return (
        partitioned.join(offsets, ["_group", "_range"])
        .withColumns(running_totals)
        .drop("_group", "_range")
    )


def with_midranks(df: DataFrame, value_col: str) -> DataFrame:
    """Rank rows with non-null values in ascending order, assigning ties their average rank.

    Adds ``tied``, the number of rows with the same value, and ``midrank``. Only distinct values
    are sorted, so frequent values do not skew the sort.
    """
    non_null_df = checkpoint(df.filter(F.col(value_col).isNotNull()))
    value_counts = checkpoint(
        non_null_df.groupBy(value_col).agg(F.count("*").alias("tied"))
    )
    ranks = with_running_totals(value_counts, value_col, ["tied"]).select(
        value_col,
        "tied",
        (F.col("tied_below") + (F.col("tied") + 1) / 2).alias("midrank"),
    )
    return non_null_df.join(
        broadcast_if_small(ranks, value_counts.count()), value_col
    ).select(*df.columns, "tied", "midrank")
