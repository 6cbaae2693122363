"""Resampling of experiment units: A/A subsamples and the Poisson bootstrap.

Both pre-aggregate identical units into counts, so their cost scales with the number of distinct
values rather than users times replicates. Random draws are seeded by replicate or grouping key,
never by partition, so results are deterministic across reruns and task retries.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.numbers import sum_columns, integer_divide
from metricloom.operators.distributions import value_counts
from metricloom.operators.experiments import Pair, compute_pooled_ctr
from metricloom.operators.frames import (
    broadcast_if_small,
    union_by_name,
    with_null_rows,
)
from metricloom.operators.ranking import with_running_totals
from metricloom.operators.significance import welch_test
from metricloom.session import checkpoint

SUBSAMPLE_REPLICATES = 10_000
SUBSAMPLE_SIZE = 500
BOOTSTRAP_REPLICATES = 2_000
SIGNIFICANCE_LEVEL = 0.05

# NumPy rejects negative seed components, so they are wrapped into the uint64 range.
UINT64_MODULUS = 2**64

# The range join from sampled positions to values uses equal-width blocks as its join key. With this
# many blocks per distinct value, a position has 1.25 candidate matches on average, regardless of skew.
BLOCKS_PER_VALUE = 4


def _sample_positions(
    spark: SparkSession,
    group_ranges: Mapping[int, range],
    replicates: int,
    size: int,
    seed: int,
) -> DataFrame:
    """Sample each range without replacement, returning a row per ``replicate`` and ``position``."""

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            samples = []
            for replicate in batch.column("replicate").to_pylist():
                rng = np.random.default_rng([seed % UINT64_MODULUS, replicate])
                group_samples = [
                    span.start
                    + rng.choice(len(span), min(size, len(span)), replace=False)
                    for span in group_ranges.values()
                ]
                samples.append(np.concatenate(group_samples) if group_samples else [])
            yield batch.append_column(
                "positions", pa.array(samples, pa.list_(pa.int64()))
            )

    return (
        spark.range(1, replicates + 1)
        .select(F.col("id").cast("int").alias("replicate"))
        .mapInArrow(sample_batches, "replicate int, positions array<bigint>")
        .select("replicate", F.explode_outer("positions").alias("position"))
    )


def run_subsample_tests(
    units: DataFrame,
    value_col: str,
    pair: Pair,
    seed: int,
    replicates: int = SUBSAMPLE_REPLICATES,
    size: int = SUBSAMPLE_SIZE,
) -> DataFrame:
    """Run Welch's test on independent subsamples of two groups, one row per ``replicate``.

    Each subsample takes ``size`` of a group's non-null values, or all if there are fewer, uniformly
    and without replacement. With units sorted by group and value, each distinct value covers a
    contiguous range of positions. Tasks sample positions, and a range join maps them to values.
    """
    counts = value_counts(
        units.filter(F.col("exp_group").isin(*pair)), value_col, by=["exp_group"]
    )
    return run_subsample_tests_from_counts(
        checkpoint(counts), value_col, pair, seed, replicates, size
    )


def run_subsample_tests_from_counts(
    counts: DataFrame, value_col: str, pair: Pair, seed: int, replicates: int, size: int
) -> DataFrame:
    """Like ``run_subsample_tests``, but from the two groups' materialized ``value_counts``."""
    group_stats = counts.groupBy("exp_group").agg(F.sum("n"), F.count("*")).collect()
    group_ranges = {}
    total_units = 0
    distinct_values = 0
    for group, unit_count, distinct_count in sorted(group_stats):
        group_ranges[group] = range(total_units, total_units + unit_count)
        total_units += unit_count
        distinct_values += distinct_count
    block_width = total_units // (BLOCKS_PER_VALUE * distinct_values + 1) + 1

    keyed_counts = counts.withColumn("key", F.struct("exp_group", value_col))
    blocks = F.sequence(
        integer_divide(F.col("first"), block_width),
        integer_divide(F.col("last"), block_width),
    )
    value_ranges = (
        with_running_totals(keyed_counts, "key", ["n"])
        .withColumns(
            {"first": F.col("n_below"), "last": F.col("n_below") + F.col("n") - 1}
        )
        .select(
            "exp_group", value_col, "first", "last", F.explode(blocks).alias("block")
        )
    )
    position = F.col("position")
    join_condition = (
        integer_divide(position, block_width) == F.col("block")
    ) & position.between(F.col("first"), F.col("last"))
    samples = _sample_positions(
        counts.sparkSession, group_ranges, replicates, size, seed
    ).join(
        broadcast_if_small(value_ranges, (BLOCKS_PER_VALUE + 1) * distinct_values),
        join_condition,
        "left",
    )
    return welch_test(samples, value_col, *pair, by=["replicate"])


def false_positive_rate(
    test_results: DataFrame, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Return the percentage of significant A/A tests and whether the rate is below ``alpha``."""
    significant_count = F.count_if(F.col("p_value") <= alpha)
    return test_results.agg(
        F.count("*").alias("tests"),
        significant_count.alias("significant"),
        F.try_divide(100 * significant_count, F.count("*")).alias("significant_pct"),
        (F.try_divide(significant_count, F.count("*")) < alpha).alias("split_ok"),
    )


def p_value_histogram(test_results: DataFrame, bins: int = 20) -> DataFrame:
    """Count tests per equal-width p-value bin. Bins are right-closed, and the first includes 0."""
    bin_number = F.when(F.col("p_value") == 0, 1).otherwise(
        F.ceil(F.col("p_value") * bins)
    )
    bin_counts = F.array(*[F.count_if(F.col("bin") == k) for k in range(1, bins + 1)])
    return (
        test_results.select(bin_number.alias("bin"))
        .agg(bin_counts.alias("per_bin"), F.count("*").alias("all_tests"))
        .select("all_tests", F.posexplode("per_bin").alias("index", "tests"))
        .select(
            (F.col("index") + 1).alias("bin"),
            ((F.col("index") + 1) / bins).alias("upper_edge"),
            "tests",
            F.try_divide(100 * F.col("tests"), "all_tests").alias("pct"),
        )
    )


def poisson_bootstrap(
    units: DataFrame, seed: int, replicates: int = BOOTSTRAP_REPLICATES
) -> DataFrame:
    """Compute each group's pooled ``ctr`` per ``replicate``, using Poisson(1) unit weights.

    For m units with the same likes and views, only the sum of their weights matters, and it is
    Poisson(m). Drawing that sum once per distinct pair of counts gives the same distribution.
    """

    def compute_weighted_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for group, likes, views, unit_count in zip(*batch.to_pydict().values()):
                rng = np.random.default_rng(
                    [seed % UINT64_MODULUS, group % UINT64_MODULUS, likes, views]
                )
                weighted = np.outer([likes, views], rng.poisson(unit_count, replicates))
                sums[group] = sums.get(group, 0) + weighted
        for group, (likes, views) in sums.items():
            yield pa.record_batch(
                {
                    "exp_group": np.full(replicates, group, np.int32),
                    "replicate": np.arange(1, replicates + 1, dtype=np.int32),
                    "weighted_likes": likes,
                    "weighted_views": views,
                }
            )

    # Repartition explicitly: the counts are small but CPU-heavy to resample, and AQE would
    # coalesce them into a single task.
    num_partitions = units.sparkSession.sparkContext.defaultParallelism
    return (
        units.groupBy("exp_group", "likes", "views")
        .count()
        .repartition(num_partitions, "likes", "views")
        .mapInArrow(
            compute_weighted_sums,
            "exp_group int, replicate int, weighted_likes long, weighted_views long",
        )
        .groupBy("exp_group", "replicate")
        .agg(*sum_columns("weighted_likes", "weighted_views"))
        .withColumn("ctr", F.try_divide("weighted_likes", "weighted_views"))
    )


def bootstrap_intervals(
    units: DataFrame, bootstrap: DataFrame, pair: Pair, confidence: float = 0.95
) -> DataFrame:
    """Compute percentile intervals for both groups' pooled rates and for treatment minus control.

    Returns one row per ``quantity``: ``group_<control>``, ``group_<treatment>`` and
    ``difference``. Each percentile aggregates one value per replicate, regardless of user count.
    """
    observed = compute_pooled_ctr(units, "exp_group").select(
        "exp_group", F.col("pooled_ctr").alias("ctr")
    )
    # Include the observed rates as replicate 0.
    rates = union_by_name([bootstrap, observed.withColumn("replicate", F.lit(0))])
    control, treatment = (
        F.max(F.when(F.col("exp_group") == g, F.col("ctr"))) for g in pair
    )
    quantities = {
        f"group_{pair.control}": control,
        f"group_{pair.treatment}": treatment,
        "difference": treatment - control,
    }
    resampled = F.when(F.col("replicate") > 0, F.col("value"))
    tail_prob = (1 - confidence) / 2
    return (
        with_null_rows(rates, [{"replicate": 0}])
        .groupBy("replicate")
        .agg(*[expr.alias(name) for name, expr in quantities.items()])
        .unpivot("replicate", list(quantities), "quantity", "value")
        .groupBy("quantity")
        .agg(
            F.max(F.when(F.col("replicate") == 0, F.col("value"))).alias("observed"),
            F.avg(resampled).alias("boot_mean"),
            F.percentile(resampled, tail_prob).alias("ci_low"),
            F.percentile(resampled, 1 - tail_prob).alias("ci_high"),
        )
    )
