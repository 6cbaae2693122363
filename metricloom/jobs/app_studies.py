"""Feed log analyses. Each job publishes its chart data and returns its statistical test results."""

from collections.abc import Sequence
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.functions.dates import DateRange
from metricloom.operators import experiments, resampling, retention
from metricloom.operators.distributions import bin_counts, histograms, value_counts
from metricloom.operators.events import feed_events
from metricloom.operators.experiments import ARMS, Pair
from metricloom.operators.frames import combine_single_rows, union_by_name
from metricloom.operators.significance import (
    rename_group_columns,
    mann_whitney_test,
    sample_moments,
    welch_test,
    with_welch_statistics,
)
from metricloom.session import checkpoint, run_concurrently
from metricloom.sources.tables import publish, publish_all


def run_retention_study(
    feed: DataFrame,
    run_time: datetime,
    sources: tuple[str, str],
    output_dir: str,
    lookback_days: int = retention.LOOKBACK_DAYS,
) -> DataFrame:
    """Test whether retention differs between recent cohorts from two acquisition sources.

    Publishes ``retention_matrix`` and ``median_curves``, and returns the result of a rank test
    comparing the two curves.
    """
    retention_df = checkpoint(
        retention.daily_retention(feed_events(feed), run_time, sources, lookback_days)
    )
    tables = {
        "retention_matrix": retention.daily_retention_matrix(
            retention_df, lookback_days
        ),
        "median_curves": retention.median_curves(retention_df),
    }
    return retention.compare_curves(
        publish_all(tables, output_dir)["median_curves"], *sources
    )


def run_aa_validation(
    feed: DataFrame,
    dates: DateRange,
    pair: Pair,
    seed: int,
    output_dir: str,
    replicates: int = resampling.SUBSAMPLE_REPLICATES,
    sample_size: int = resampling.SUBSAMPLE_SIZE,
) -> DataFrame:
    """Validate the experiment split with an A/A test.

    The split passes if fewer than 5% of the subsample tests are significant. Even a valid split
    has a false positive rate near that threshold, so check p-value uniformity for borderline
    failures. Publishes ``ctr_histogram``, ``p_values`` and ``p_value_histogram``.
    """
    units = experiments.build_experiment_units(feed_events(feed), dates, pair)
    ctr_df = checkpoint(units.select("exp_group", "ctr"))
    ctr_counts = checkpoint(value_counts(ctr_df, "ctr", by=["exp_group"]))

    def run_subsample_tests() -> DataFrame:
        results = resampling.run_subsample_tests_from_counts(
            ctr_counts, "ctr", pair, seed, replicates, sample_size
        )
        results = publish(
            rename_group_columns(results, *pair), f"{output_dir}/p_values"
        )
        publish(
            resampling.p_value_histogram(results), f"{output_dir}/p_value_histogram"
        )
        return resampling.false_positive_rate(results).select(
            "significant_pct", "split_ok"
        )

    def run_full_sample_tests() -> DataFrame:
        welch_df = welch_test(ctr_df, "ctr", *pair).select(
            "n_a", "n_b", "t", "df", "p_value"
        )
        effect_size_df = mann_whitney_test(
            ctr_counts, "ctr", *pair, copies=F.col("n")
        ).select("prob_greater")
        return checkpoint(
            union_by_name([rename_group_columns(welch_df, *pair), effect_size_df])
        )

    def publish_histogram() -> DataFrame:
        values_df = ctr_counts.withColumns(
            {"metric": F.lit("ctr"), "value": F.col("ctr")}
        )
        return publish(
            bin_counts(values_df, by=["exp_group"]), f"{output_dir}/ctr_histogram"
        )

    *summaries, _ = run_concurrently(
        feed.sparkSession,
        [run_full_sample_tests, run_subsample_tests, publish_histogram],
    )
    return combine_single_rows(*summaries)


def run_ab_study(
    feed: DataFrame,
    dates: DateRange,
    pair: Pair,
    seed: int,
    output_dir: str,
    replicates: int = resampling.BOOTSTRAP_REPLICATES,
) -> DataFrame:
    """Compare two groups' click-through rates using four methods and return one summary row.

    A t-test on raw per-user CTR misses effects that raise CTR for some users and lower it for
    others. Smoothing, bucketing and bootstrapping weight users differently, so together they serve
    as a robustness check. Publishes the summary as ``verdict`` and each method's CTR distribution
    as ``histograms``.
    """
    units = checkpoint(
        experiments.with_smoothed_ctr(
            experiments.build_experiment_units(feed_events(feed), dates, pair)
        )
    )
    buckets_df, bootstrap_df = run_concurrently(
        feed.sparkSession,
        [
            lambda: checkpoint(experiments.compute_bucket_ctr(units)),
            lambda: checkpoint(resampling.poisson_bootstrap(units, seed, replicates)),
        ],
    )

    def publish_histograms() -> DataFrame:
        bucket_ctr_df = buckets_df.withColumnRenamed("pooled_ctr", "bucket_ctr")
        ctr_df = union_by_name(
            [
                units,
                bucket_ctr_df,
                bootstrap_df.withColumnRenamed("ctr", "bootstrap_ctr"),
            ]
        )
        metrics = ["ctr", "smoothed_ctr", "bucket_ctr", "bootstrap_ctr"]
        return publish(
            histograms(ctr_df, metrics, by=["exp_group"]), f"{output_dir}/histograms"
        )

    def compare_groups() -> DataFrame:
        intervals_df = resampling.bootstrap_intervals(units, bootstrap_df, pair)
        difference_ci_df = intervals_df.filter(F.col("quantity") == "difference")
        bucket_test_df = mann_whitney_test(buckets_df, "pooled_ctr", *pair)
        summary_df = combine_single_rows(
            _compute_sizes_and_t_tests(units, pair),
            bucket_test_df.select("u", "p_value").toDF("bucket_u", "bucket_p"),
            difference_ci_df.select("ci_low", "ci_high").toDF("boot_low", "boot_high"),
        )
        return publish(summary_df, f"{output_dir}/verdict")

    return run_concurrently(feed.sparkSession, [compare_groups, publish_histograms])[0]


def _compute_sizes_and_t_tests(units: DataFrame, pair: Pair) -> DataFrame:
    """Compute group sizes and Welch's t-tests on raw and smoothed CTR in a single aggregation."""
    metrics = {"ctr": F.col("ctr"), "smoothed": F.col("smoothed_ctr")}
    group_sizes = {
        f"units_{group}": F.count_if(F.col("exp_group") == group) for group in pair
    }
    agg_exprs = [size.alias(name) for name, size in group_sizes.items()]
    for (metric, value), (suffix, group) in product(metrics.items(), zip("ab", pair)):
        agg_exprs += sample_moments(
            F.when(F.col("exp_group") == group, value), metric + suffix
        )
    stats_df = units.agg(*agg_exprs)
    for metric in metrics:
        stats_df = with_welch_statistics(
            stats_df, f"{metric}a", f"{metric}b", f"{metric}_"
        )
        stats_df = stats_df.withColumnRenamed(f"{metric}_p_value", f"{metric}_p")
    return stats_df.select(*group_sizes, "ctr_t", "ctr_p", "smoothed_t", "smoothed_p")


def run_linearization_study(
    feed: DataFrame, dates: DateRange, pairs: Sequence[Pair], output_dir: str
) -> DataFrame:
    """Run t-tests on per-user CTR and linearized likes for each pair to compare sensitivity.

    Publishes ``linearized_likes_histogram``.
    """
    units = experiments.build_experiment_units(
        feed_events(feed), dates, experiments.get_experiment_groups(pairs)
    )
    linearized_df = experiments.with_linearized_likes(
        checkpoint(units.drop("user_id")), pairs
    )
    publish(
        histograms(linearized_df, ["linearized_likes"], by=[*ARMS, "exp_group"]),
        f"{output_dir}/linearized_likes_histogram",
    )
    results = experiments.run_pairwise_t_tests(
        linearized_df, pairs, ["ctr", "linearized_likes"]
    )
    mean_diff = (F.col("mean_a") - F.col("mean_b")).alias("mean_diff")
    summary_df = results.select(
        *ARMS, "metric", "n_a", "n_b", mean_diff, "t", "df", "p_value"
    )
    return rename_group_columns(summary_df, *ARMS)
