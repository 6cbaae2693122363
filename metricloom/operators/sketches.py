"""Approximate distinct user counts from compact, mergeable HyperLogLog sketches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.dates import DateRange

# A sketch has 2^14 registers: at most 16 KB, with a standard error of 0.8%.
HLL_PRECISION_BITS = 14
AUDIENCE_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def user_sketch() -> Column:
    """Return an aggregate expression that builds an HLL sketch of distinct users."""
    return F.hll_sketch_agg("user_id", HLL_PRECISION_BITS)


def daily_sketches(events: DataFrame) -> DataFrame:
    """Build one ``sketch`` of users per day."""
    return events.groupBy("day").agg(user_sketch().alias("sketch"))


def estimate_audience(sketches: DataFrame, dates: DateRange) -> DataFrame:
    """Return one row with the estimated number of distinct ``users`` in the date range."""
    merged = F.hll_union_agg("sketch")
    return sketches.filter(dates.contains("day")).agg(
        F.hll_sketch_estimate(merged).alias("users")
    )


def rolling_audience(
    sketches: DataFrame, windows: Mapping[str, int] = AUDIENCE_WINDOWS
) -> DataFrame:
    """Estimate distinct users over each named trailing window, for every day that has a sketch."""
    age_days = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age_days < days, F.col("sketch")))
        ).alias(name)
        for name, days in windows.items()
    ]
    return (
        sketches.withColumn("age", F.explode(F.lit(list(range(max(windows.values()))))))
        .groupBy(F.date_add("day", age_days).alias("day"))
        .agg(F.min(age_days).alias("newest"), *estimates)
        .filter(F.col("newest") == 0)
        .drop("newest")
    )
