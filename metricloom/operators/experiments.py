"""Click-through rate (CTR) metrics and significance tests for feed experiments.

Metrics are computed from experiment units: one row per experiment group and user, with like and
view counts. A user who appears in two groups is a separate unit in each.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.dates import DateRange
from metricloom.functions.hashing import hash_bucket
from metricloom.functions.numbers import sum_columns
from metricloom.functions.p_values import normal_p_value
from metricloom.operators.distributions import exact_quantiles
from metricloom.operators.events import click_through_rate
from metricloom.operators.frames import build_struct_array, with_null_rows
from metricloom.operators.significance import mann_whitney_test, welch_test
from metricloom.session import checkpoint

SMOOTHING_VIEWS = 5
NUM_BUCKETS = 50
SRM_ALPHA = 0.001


class Pair(NamedTuple):
    """Two experiment groups to compare."""

    control: int
    treatment: int


# Columns that identify the control/treatment pair a row belongs to.
ARMS = Pair._fields


def get_experiment_groups(pairs: Sequence[Pair]) -> list[int]:
    """Return the sorted, distinct group IDs in ``pairs``."""
    return sorted({group for pair in pairs for group in pair})


def filter_experiment_events(
    events: DataFrame, dates: DateRange, groups: Sequence[int]
) -> DataFrame:
    """Filter events to the given date range and experiment groups."""
    return events.filter(dates.contains("day") & F.col("exp_group").isin(*groups))


def _explode_by_period(
    events: DataFrame, periods: Sequence[tuple[Mapping[str, Any], DateRange]]
) -> DataFrame:
    """Return one row per event and matching period, with the period's label columns."""
    conditions = [dates.contains("day") for _, dates in periods]
    labels = build_struct_array(
        {**label, "inside": cond} for (label, _), cond in zip(periods, conditions)
    )
    labelled = events.filter(reduce(or_, conditions)).select("*", F.inline(labels))
    return labelled.filter(F.col("inside")).drop("inside")


def _is_pair_member() -> Column:
    return F.col("exp_group").isin(F.col("control"), F.col("treatment"))


def _aggregate_units(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return (
        events.filter(F.col("exp_group").isNotNull())
        .groupBy(*by, "exp_group", "user_id")
        .agg(*sum_columns("likes", "views"))
        .withColumn("ctr", click_through_rate())
    )


def build_experiment_units(
    events: DataFrame, dates: DateRange, groups: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``likes``, ``views`` and ``ctr`` per unit. CTR is null for units with no views."""
    return _aggregate_units(filter_experiment_events(events, dates, groups), by)


def compute_pooled_ctr(units: DataFrame, *by: str) -> DataFrame:
    """Compute the ``units`` count, total likes and views, and their ratio ``pooled_ctr`` per key."""
    return (
        units.groupBy(*by)
        .agg(F.count("*").alias("units"), *sum_columns("likes", "views"))
        .withColumn("pooled_ctr", click_through_rate())
    )


def _with_pooled_ctr(
    df: DataFrame, units: DataFrame, group_col: str, output_col: str
) -> DataFrame:
    """Add each group's pooled CTR as ``output_col``, joining on ``group_col``."""
    group_ctr = compute_pooled_ctr(units, "exp_group").select(
        F.col("exp_group").alias(group_col), F.col("pooled_ctr").alias(output_col)
    )
    return df.join(F.broadcast(group_ctr), group_col, "left").select(
        *df.columns, output_col
    )


def with_pairs(units: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Return one row per unit and matching pair, with ``control`` and ``treatment`` columns."""
    candidates = units.select(
        "*", F.inline(build_struct_array(pair._asdict() for pair in pairs))
    )
    return candidates.filter(_is_pair_member())


def with_smoothed_ctr(
    units: DataFrame, prior_views: float = SMOOTHING_VIEWS
) -> DataFrame:
    """Add ``smoothed_ctr``, using a prior of ``prior_views`` pseudo-views at ``group_ctr``.

    CTR is noisy for users with few views, so smoothing shrinks it towards the group's CTR.
    """
    smoothed_likes = F.col("likes") + prior_views * F.col("group_ctr")
    return _with_pooled_ctr(units, units, "exp_group", "group_ctr").withColumn(
        "smoothed_ctr", F.try_divide(smoothed_likes, F.col("views") + prior_views)
    )


def with_linearized_likes(units: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Assign units to pairs and add ``linearized_likes``, or ``likes - control_ctr * views``.

    Its mean tracks the pooled CTR, but it is a per-user metric, so a t-test applies.
    """
    paired = _with_pooled_ctr(with_pairs(units, pairs), units, "control", "control_ctr")
    return paired.withColumn(
        "linearized_likes", F.col("likes") - F.col("control_ctr") * F.col("views")
    )


def with_bucket(units: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Add a deterministic ``bucket`` by hashing ``user_id``."""
    return units.withColumn("bucket", hash_bucket(F.col("user_id"), num_buckets))


def compute_bucket_ctr(units: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Compute pooled CTR per group and bucket, giving independent observations for testing."""
    return compute_pooled_ctr(with_bucket(units, num_buckets), "exp_group", "bucket")


def bucket_metrics(
    units: DataFrame, num_buckets: int = NUM_BUCKETS, percentile: int = 90
) -> DataFrame:
    """Compute pooled CTR and the observed ``percentile`` of user CTR per group and bucket."""
    keys = ["exp_group", "bucket"]
    bucketed = checkpoint(with_bucket(units, num_buckets).drop("user_id"))
    quantiles = exact_quantiles(bucketed, "ctr", [percentile], by=keys).select(
        *keys, F.col("observed").alias(f"ctr_p{percentile}")
    )
    return compute_pooled_ctr(bucketed, *keys).join(quantiles, keys, "left")


def group_balance(events: DataFrame, phases: Mapping[str, DateRange]) -> DataFrame:
    """Compute each group's size, user overlap and pooled CTR per phase."""
    phase_events = _explode_by_period(
        events, [({"phase": name}, dates) for name, dates in phases.items()]
    )
    groups_per_user = F.count("*").over(Window.partitionBy("phase", "user_id"))
    users_in_phase = F.sum("users").over(Window.partitionBy("phase"))
    return (
        _aggregate_units(phase_events, by=["phase"])
        .withColumn("shared", groups_per_user > 1)
        .groupBy("phase", "exp_group")
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.col("views") == 0).alias("users_without_views"),
            F.count_if("shared").alias("shared_users"),
            *sum_columns("likes", "views"),
        )
        .withColumn("pooled_ctr", click_through_rate())
        .withColumn("user_share", F.col("users") / users_in_phase)
    )


def daily_ctr_quantiles(events: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of user CTR per day and group."""
    quantiles = exact_quantiles(
        _aggregate_units(events, ["day"]), "ctr", [50, 90], by=["day", "exp_group"]
    )
    is_median = F.col("pct") == 50
    is_p90 = F.col("pct") == 90
    return quantiles.groupBy("day", "exp_group", F.col("n").alias("users")).agg(
        F.max(F.when(is_median, F.col("interpolated"))).alias("ctr_median"),
        F.max(F.when(is_p90, F.col("interpolated"))).alias("ctr_p90"),
        F.max(F.when(is_p90, F.col("observed"))).alias("ctr_p90_observed"),
    )


def ctr_test_by_source(
    events: DataFrame, dates: DateRange, pair: Pair, sources: Sequence[str]
) -> DataFrame:
    """Run Welch's t-test on user CTR for each acquisition source."""
    source_events = events.filter(F.col("source").isin(*sources))
    units = build_experiment_units(source_events, dates, pair, by=["source"])
    padded_units = with_null_rows(units, [{"source": source} for source in sources])
    return welch_test(padded_units, "ctr", *pair, by=["source"])


def cumulative_ctr_tests(events: DataFrame, dates: DateRange, pair: Pair) -> DataFrame:
    """Run Welch's t-test on cumulative user CTR as of the end of each ``through_day``.

    A single aggregation computes each user's CTR for all days, so the log is shuffled only once.
    """
    cumulative_ctrs = [
        F.try_divide(
            F.sum(F.when(F.col("day") <= day, F.col("likes"))),
            F.sum(F.when(F.col("day") <= day, F.col("views"))),
        )
        for day in dates.days()
    ]
    units = (
        filter_experiment_events(events, dates, pair)
        .groupBy("exp_group", "user_id")
        .agg(F.array(*cumulative_ctrs).alias("rates"))
        .select("exp_group", F.posexplode("rates").alias("day_number", "ctr"))
        .withColumn("through_day", F.date_add(F.lit(dates.first), "day_number"))
    )
    padded_units = with_null_rows(units, [{"through_day": day} for day in dates.days()])
    return welch_test(padded_units, "ctr", *pair, by=["through_day"])


def run_pairwise_t_tests(
    paired: DataFrame, pairs: Sequence[Pair], metrics: Sequence[str]
) -> DataFrame:
    """Run Welch's t-test (control minus treatment) for each group pair and ``metric``."""
    metric_values = paired.unpivot(
        [*ARMS, "exp_group"], list(metrics), "metric", "value"
    )
    test_keys = [
        {**pair._asdict(), "metric": metric} for pair in pairs for metric in metrics
    ]
    return welch_test(
        with_null_rows(metric_values, test_keys),
        "value",
        F.col("control"),
        F.col("treatment"),
        by=[*ARMS, "metric"],
    )


def _build_comparison_units(
    events: DataFrame, comparisons: Mapping[Pair, DateRange]
) -> DataFrame:
    """Build units for all group pairs in a single pass, using each pair's date range."""
    periods = [(pair._asdict(), dates) for pair, dates in comparisons.items()]
    paired = _aggregate_units(
        _explode_by_period(events, periods).filter(_is_pair_member()), by=ARMS
    )
    return with_null_rows(paired, [pair._asdict() for pair in comparisons])


def ctr_rank_tests(
    events: DataFrame, comparisons: Mapping[Pair, DateRange]
) -> DataFrame:
    """Run a Mann-Whitney U test on user CTR for each group pair over its date range."""
    units = _build_comparison_units(events, comparisons)
    return mann_whitney_test(
        units, "ctr", F.col("control"), F.col("treatment"), by=ARMS
    )


def sample_ratio_tests(
    events: DataFrame, comparisons: Mapping[Pair, DateRange], alpha: float = SRM_ALPHA
) -> DataFrame:
    """Test each group pair for sample ratio mismatch (SRM) against an even split.

    A ``mismatch`` indicates missing or misassigned users, which may invalidate all other tests.
    """
    arm_sizes = [
        F.count_if(F.col("exp_group") == F.col(arm)).alias(f"n_{arm}") for arm in ARMS
    ]
    n_control = F.col("n_control")
    n_treatment = F.col("n_treatment")
    return (
        _build_comparison_units(events, comparisons)
        .groupBy(*ARMS)
        .agg(*arm_sizes)
        .withColumn(
            "z", F.try_divide(n_control - n_treatment, F.sqrt(n_control + n_treatment))
        )
        .withColumn("p_value", normal_p_value(F.col("z")))
        .withColumn("mismatch", F.col("p_value") < alpha)
    )


def pooled_ctr_tests(units: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Test each pair's difference in pooled CTR using the delta method, without resampling.

    To first order, a pooled CTR r is the mean of r + (likes - r * views) / mean views over the
    group's units, so Welch's t-test applies to these values.
    """
    group_stats = compute_pooled_ctr(units, "exp_group").select(
        "exp_group", "pooled_ctr", (F.col("views") / F.col("units")).alias("mean_views")
    )
    pooled_ctr = F.col("pooled_ctr")
    influence = F.try_divide(F.col("likes") - pooled_ctr * F.col("views"), "mean_views")
    linearized = units.join(F.broadcast(group_stats), "exp_group").withColumn(
        "delta_ctr", pooled_ctr + influence
    )
    return run_pairwise_t_tests(
        with_pairs(linearized, pairs), pairs, ["delta_ctr"]
    ).drop("metric")


def messaging_guardrail(
    feed_events: DataFrame,
    message_events: DataFrame,
    dates: DateRange,
    pairs: Sequence[Pair],
) -> DataFrame:
    """Run Welch's t-test on messages sent per user for each pair, counting non-senders as 0."""
    feed_units = build_experiment_units(
        feed_events, dates, get_experiment_groups(pairs)
    )
    message_counts = (
        message_events.filter(dates.contains("day"))
        .groupBy("user_id")
        .agg(*sum_columns("messages"))
    )
    units = feed_units.join(message_counts, "user_id", "left").fillna({"messages": 0})
    return run_pairwise_t_tests(with_pairs(units, pairs), pairs, ["messages"]).drop(
        "metric"
    )
