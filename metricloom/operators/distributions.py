"""Exact quantiles and histograms of columns too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.numbers import integer_divide
from metricloom.operators.ranking import with_running_totals
from metricloom.session import checkpoint

NUM_BINS = 50


def value_counts(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each non-null value per group as ``n``."""
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("n"))
    )


def exact_quantiles(
    df: DataFrame, value_col: str, percentiles: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact quantiles of the non-null values, with one row per group and ``pct``.

    Spark's ``percentile`` collects a group's values in a single buffer, so this uses a distributed
    sort instead. With the group's ``n`` values sorted and zero-indexed:

    - ``interpolated`` is the linearly interpolated value at position ``(n - 1) * p``;
    - ``lower`` is the nearest value at or below that position, in the original data type;
    - ``observed`` is the value at position ``floor(n * p)``, clamped to the last position.
    """
    cumulative_counts = with_running_totals(
        value_counts(df, value_col, by), value_col, ["n"], by
    )
    group_size, pct = F.col("n_total"), F.col("pct")

    def get_value_at(position: Column) -> Column:
        offset = F.least(position, group_size - 1) - F.col("n_below")
        return F.max(F.when((offset >= 0) & (offset < F.col("n")), F.col(value_col)))

    lower_position = integer_divide((group_size - 1) * pct, 100)
    fraction = (group_size - 1) * pct % 100 / 100
    gap = (F.col("upper") - F.col("lower")).cast("double")
    return (
        cumulative_counts.withColumn("pct", F.explode(F.lit(list(percentiles))))
        .groupBy(*by, "pct", "n_total")
        .agg(
            get_value_at(lower_position).alias("lower"),
            get_value_at(lower_position + 1).alias("upper"),
            get_value_at(integer_divide(group_size * pct, 100)).alias("observed"),
        )
        .select(
            *by,
            "pct",
            group_size.alias("n"),
            (F.col("lower").cast("double") + fraction * gap).alias("interpolated"),
            "lower",
            "observed",
        )
    )


def histograms(
    df: DataFrame,
    metric_cols: Sequence[str],
    by: Sequence[str] = (),
    bins: int = NUM_BINS,
) -> DataFrame:
    """Count each metric's non-null values in equal-width bins, numbered from 1, as ``units``.

    Bins span the metric's global minimum ``lo`` to its maximum ``hi`` and are shared by all groups,
    so their histograms can be overlaid. Empty bins are omitted.
    """
    unpivoted = df.unpivot(list(by), list(metric_cols), "metric", "value")
    return bin_counts(
        checkpoint(value_counts(unpivoted, "value", ["metric", *by])), by, bins
    )


def bin_counts(
    counts: DataFrame, by: Sequence[str] = (), bins: int = NUM_BINS
) -> DataFrame:
    """Compute ``histograms`` from materialized counts ``n`` per ``metric`` and ``value``."""
    metric_bounds = counts.groupBy("metric").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    position = F.try_divide(
        bins * (F.col("value") - F.col("lo")), F.col("hi") - F.col("lo")
    )
    bin_number = F.least(1 + F.zeroifnull(F.floor(position)), F.lit(bins)).cast("int")
    return (
        counts.join(F.broadcast(metric_bounds), "metric")
        .groupBy("metric", *by, bin_number.alias("bin"), "lo", "hi")
        .agg(F.sum("n").alias("units"))
    )
