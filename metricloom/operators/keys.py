"""Data quality checks for join keys, to run before joining. Values are compared exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.functions.numbers import total
from metricloom.operators.frames import with_null_rows
from metricloom.operators.ranking import with_global_row_number


def key_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the null, distinct and duplicated values of each key column in a single pass."""
    key_counts = (
        df.select(*[F.col(key).cast("string") for key in keys])
        .unpivot([], list(keys), "column_name", "key")
        .groupBy("column_name", "key")
        .agg(F.count("*").alias("n"))
    )
    has_key = F.col("key").isNotNull()
    return (
        with_null_rows(key_counts, [{"column_name": key} for key in keys])
        .groupBy("column_name")
        .agg(
            total("n").alias("row_count"),
            total(F.when(~has_key, F.col("n"))).alias("null_rows"),
            F.count_if(has_key).alias("distinct_keys"),
            F.count_if(has_key & (F.col("n") > 1)).alias("repeated_keys"),
        )
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate non-null keys, with ``place`` ranking them by descending ``occurrences``."""
    duplicates = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )
    return with_global_row_number(duplicates, [F.desc("occurrences"), F.asc(key)])
