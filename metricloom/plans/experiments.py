"""Queries for the feed's week-long A/A and A/B experiments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from metricloom.functions.dates import DateRange
from metricloom.jobs.app_studies import (
    run_aa_validation,
    run_ab_study,
    run_linearization_study,
)
from metricloom.operators import experiments, resampling, sensitivity
from metricloom.operators.distributions import histograms
from metricloom.operators.events import feed_events, message_events
from metricloom.operators.experiments import ARMS
from metricloom.operators.mixture import (
    fit_like_rate_mixture,
    estimate_response_subgroups,
)
from metricloom.operators.ranking import with_midranks
from metricloom.operators.significance import (
    rename_group_columns,
    mann_whitney_test,
    welch_test,
)
from metricloom.plans.settings import (
    AA_PAIR,
    AA_WEEK,
    AB_PAIR,
    AB_PAIRS,
    AB_WEEK,
    COMPARISONS,
    GROUPS,
    SEED,
    SOURCES,
)
from metricloom.session import checkpoint, new_work_dir
from metricloom.sources.warehouse import read_feed, read_logs


def _read_experiment_units(
    spark: SparkSession,
    data_dir: str,
    groups: Sequence[int] = AB_PAIR,
    dates: DateRange = AB_WEEK,
) -> DataFrame:
    return experiments.build_experiment_units(
        feed_events(read_feed(spark, data_dir)), dates, groups
    )


def aa_split_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the experiment split with a full-sample test and 10,000 subsample tests."""
    work_dir = new_work_dir(spark, "aa-validation")
    return run_aa_validation(
        read_feed(spark, data_dir), AA_WEEK, AA_PAIR, SEED, work_dir
    )


def ab_ctr_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run raw, smoothed, bucketed and bootstrapped comparisons of click-through rate (CTR)."""
    work_dir = new_work_dir(spark, "ab-study")
    return run_ab_study(read_feed(spark, data_dir), AB_WEEK, AB_PAIR, SEED, work_dir)


def linearized_likes_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test both experiment pairs on CTR and linearized likes."""
    work_dir = new_work_dir(spark, "linearization-study")
    return run_linearization_study(
        read_feed(spark, data_dir), AB_WEEK, AB_PAIRS, work_dir
    )


def user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute likes, views and CTR per group and user."""
    return _read_experiment_units(spark, data_dir, GROUPS)


def experiment_group_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's size, user overlap and pooled CTR in the A/A and A/B weeks."""
    events = feed_events(read_feed(spark, data_dir))
    return experiments.group_balance(events, {"aa": AA_WEEK, "ab": AB_WEEK})


def smoothed_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each user's CTR by shrinking it towards the group's pooled CTR."""
    return experiments.with_smoothed_ctr(_read_experiment_units(spark, data_dir)).drop(
        "ctr"
    )


def linearized_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's linearized likes as ``likes - control_ctr * views``."""
    linearized = experiments.with_linearized_likes(
        _read_experiment_units(spark, data_dir, GROUPS), AB_PAIRS
    )
    return linearized.drop("ctr", *ARMS)


def ctr_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of CTR, smoothed CTR and linearized likes; both groups share bins."""
    units = checkpoint(_read_experiment_units(spark, data_dir).drop("user_id"))
    metrics = experiments.with_linearized_likes(
        experiments.with_smoothed_ctr(units), [AB_PAIR]
    )
    return histograms(
        metrics, ["ctr", "smoothed_ctr", "linearized_likes"], by=["exp_group"]
    )


def bucket_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled and 90th-percentile CTR for each group's 50 user buckets."""
    return experiments.bucket_metrics(_read_experiment_units(spark, data_dir))


def ctr_midranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by CTR across both groups, assigning midranks to ties."""
    return with_midranks(
        _read_experiment_units(spark, data_dir).select("exp_group", "user_id", "ctr"),
        "ctr",
    )


def daily_ctr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and 90th percentile of user CTR per day and group."""
    return experiments.daily_ctr_quantiles(feed_events(read_feed(spark, data_dir)))


def welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on raw user CTR, reporting each group's mean and variance."""
    return rename_group_columns(
        welch_test(_read_experiment_units(spark, data_dir), "ctr", *AB_PAIR), *AB_PAIR
    )


def smoothed_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on smoothed user CTR, reporting each group's mean and variance."""
    return rename_group_columns(
        welch_test(smoothed_ctr(spark, data_dir), "smoothed_ctr", *AB_PAIR), *AB_PAIR
    )


def bucket_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Mann-Whitney U test on the two groups' per-bucket pooled CTR."""
    buckets = experiments.compute_bucket_ctr(_read_experiment_units(spark, data_dir))
    return rename_group_columns(
        mann_whitney_test(buckets, "pooled_ctr", *AB_PAIR), *AB_PAIR
    )


def welch_test_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the A/B test separately for paid and organic users."""
    events = feed_events(read_feed(spark, data_dir))
    results = experiments.ctr_test_by_source(events, AB_WEEK, AB_PAIR, SOURCES)
    return rename_group_columns(results.drop("var_a", "var_b"), *AB_PAIR)


def cumulative_daily_welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the A/B test on cumulative data through the end of each day."""
    events = feed_events(read_feed(spark, data_dir))
    results = experiments.cumulative_ctr_tests(events, AB_WEEK, AB_PAIR)
    return rename_group_columns(results.drop("var_a", "var_b"), *AB_PAIR)


def user_ctr_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Mann-Whitney U tests on all users' CTR for the A/A pair and both A/B pairs."""
    results = experiments.ctr_rank_tests(
        feed_events(read_feed(spark, data_dir)), COMPARISONS
    )
    return results.withColumnsRenamed({"control": "group_a", "treatment": "group_b"})


def sample_ratio_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of groups for sample ratio mismatch (SRM)."""
    return experiments.sample_ratio_tests(
        feed_events(read_feed(spark, data_dir)), COMPARISONS
    )


def pooled_ctr_delta_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pooled CTR within each A/B pair using the delta method."""
    results = experiments.pooled_ctr_tests(
        _read_experiment_units(spark, data_dir, GROUPS), AB_PAIRS
    )
    ctr_results = results.withColumnsRenamed({"mean_a": "ctr_a", "mean_b": "ctr_b"})
    return rename_group_columns(ctr_results.drop("var_a", "var_b"), *ARMS)


def messaging_guardrail_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the feed experiment changed the number of messages sent per user."""
    feed, messages = read_logs(spark, data_dir)
    results = experiments.messaging_guardrail(
        feed_events(feed), message_events(messages), AB_WEEK, AB_PAIRS
    )
    return rename_group_columns(results.drop("var_a", "var_b"), *ARMS)


def aa_resample_pvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 10,000 tests on random subsamples of the A/A groups."""
    units = _read_experiment_units(spark, data_dir, AA_PAIR, AA_WEEK)
    return rename_group_columns(
        resampling.run_subsample_tests(units, "ctr", AA_PAIR, SEED), *AA_PAIR
    )


def aa_pvalue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20-bin histogram of A/A p-values, which should be uniform for a valid split."""
    return resampling.p_value_histogram(aa_resample_pvalues(spark, data_dir))


def aa_false_positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the false positive rate of the A/A tests."""
    return resampling.false_positive_rate(aa_resample_pvalues(spark, data_dir))


def poisson_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 2,000 Poisson bootstrap replicates of each group's pooled CTR."""
    return resampling.poisson_bootstrap(_read_experiment_units(spark, data_dir), SEED)


def bootstrap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for both pooled CTRs and their difference."""
    units = _read_experiment_units(spark, data_dir)
    return resampling.bootstrap_intervals(
        units, resampling.poisson_bootstrap(units, SEED), AB_PAIR
    )


def ab_response_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size and like rate of each group's low- and high-rate mixture components."""
    return fit_like_rate_mixture(_read_experiment_units(spark, data_dir))


def ab_response_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's high-rate subgroup membership probability and its mean per source."""
    events = feed_events(read_feed(spark, data_dir))
    return estimate_response_subgroups(
        experiments.filter_experiment_events(events, AB_WEEK, AB_PAIR), SOURCES
    )


def cuped_linearized_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test both pairs on linearized likes with CUPED, using A/A week data as the covariate."""
    events = feed_events(read_feed(spark, data_dir))
    return sensitivity.run_cuped_tests(events, AB_WEEK, AA_WEEK, AB_PAIRS)


def experiment_size_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the next experiment's required sample size per group from A/A week data."""
    return sensitivity.estimate_sample_sizes(
        _read_experiment_units(spark, data_dir, AA_PAIR, AA_WEEK)
    )
