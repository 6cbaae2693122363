"""Variance reduction and sample size estimation for experiments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.dates import DateRange
from metricloom.functions.numbers import sum_columns
from metricloom.operators import experiments
from metricloom.operators.experiments import ARMS, Pair
from metricloom.operators.frames import build_struct_array, with_null_rows
from metricloom.operators.significance import (
    sample_moments,
    sample_variance,
    with_welch_statistics,
)
from metricloom.session import checkpoint

# Sum of the z-scores for a two-sided 5% significance level and 80% power.
Z_SUM = 2.801585
LIFT_PERCENTS = (1, 2, 5, 10)


def _with_covariate(paired_units: DataFrame, pre_period_events: DataFrame) -> DataFrame:
    """Add covariate ``x``: pre-period likes, linearized with the control group's pre-period CTR."""
    pre_period_totals = pre_period_events.groupBy("user_id").agg(
        *sum_columns("likes", "views")
    )
    joined = paired_units.join(pre_period_totals, "user_id", "left").fillna(
        0, ["likes", "views"]
    )
    units = checkpoint(joined.drop("user_id"))
    control_units = units.filter(F.col("exp_group") == F.col("control"))
    control_ctr = experiments.compute_pooled_ctr(control_units, *ARMS).select(
        *ARMS, "pooled_ctr"
    )
    x = F.col("likes") - F.zeroifnull("pooled_ctr") * F.col("views")
    return units.join(F.broadcast(control_ctr), list(ARMS), "left").withColumn("x", x)


def _control_treatment_moments(value: Column, prefix: str) -> list[Column]:
    return [
        moment
        for arm in ARMS
        for moment in sample_moments(
            F.when(F.col("exp_group") == F.col(arm), value), prefix + arm
        )
    ]


def run_cuped_tests(
    events: DataFrame, dates: DateRange, pre_period: DateRange, pairs: Sequence[Pair]
) -> DataFrame:
    """Run Welch's test on linearized likes, adjusted for users' pre-period behaviour.

    Uses CUPED (Deng et al., 2013). ``theta`` is the regression slope on the pre-period covariate,
    ``variance_reduction`` the share of variance removed, and ``plain_p`` the unadjusted p-value.
    """
    units = experiments.build_experiment_units(
        events, dates, experiments.get_experiment_groups(pairs)
    )
    x, y = F.col("x"), F.col("linearized_likes")
    paired_units = experiments.with_linearized_likes(units, pairs).filter(y.isNotNull())
    pre_period_events = events.filter(pre_period.contains("day"))
    paired_units = _with_covariate(
        paired_units.select(*ARMS, "exp_group", "user_id", y), pre_period_events
    )
    theta = F.zeroifnull(F.try_divide(F.covar_samp(x, y), sample_variance(x)))
    cuped_params = paired_units.groupBy(*ARMS).agg(
        theta.alias("theta"), F.avg(x).alias("mean_x")
    )
    adjusted_y = y - F.col("theta") * (x - F.col("mean_x"))
    units_with_params = paired_units.join(F.broadcast(cuped_params), list(ARMS))
    variance_ratio = F.try_divide(sample_variance(adjusted_y), sample_variance(y))
    moments = (
        with_null_rows(units_with_params, [pair._asdict() for pair in pairs])
        .groupBy(*ARMS)
        .agg(
            F.zeroifnull(F.max("theta")).alias("slope"),
            (1 - variance_ratio).alias("variance_reduction"),
            *_control_treatment_moments(adjusted_y, ""),
            *_control_treatment_moments(y, "plain_"),
        )
    )
    unadjusted_stats = with_welch_statistics(
        moments, "plain_control", "plain_treatment", "plain_"
    )
    return with_welch_statistics(unadjusted_stats, *ARMS).select(
        *ARMS,
        "n_control",
        "n_treatment",
        F.col("slope").alias("theta"),
        "variance_reduction",
        (F.col("mean_control") - F.col("mean_treatment")).alias("mean_diff"),
        "t",
        "df",
        "p_value",
        F.col("plain_p_value").alias("plain_p"),
    )


def estimate_sample_sizes(
    units: DataFrame, lift_percents: Sequence[int] = LIFT_PERCENTS
) -> DataFrame:
    """Estimate the users per group needed to detect a lift in likes, by metric and ``lift_pct``.

    All ``units`` should have received the same treatment. Assumes a two-sided test at the 5%
    significance level with 80% power.
    """
    units = checkpoint(units.select("likes", "views", "ctr"))
    pooled_ctr = units.agg(F.try_divide(F.sum("likes"), F.sum("views"))).scalar()
    linearized = F.col("likes") - F.col("pooled_ctr") * F.col("views")
    metric_exprs = {
        "ctr": (F.col("ctr"), F.col("ctr")),
        "linearized_likes": (linearized, F.col("likes")),
    }
    metric_stats = build_struct_array(
        {
            "metric": metric,
            "units": F.count(value),
            "unit_variance": sample_variance(value),
            "level": F.avg(F.when(value.isNotNull(), baseline)),
        }
        for metric, (value, baseline) in metric_exprs.items()
    )
    effect = F.col("lift_pct") / 100 * F.col("level")
    sample_size = 2 * F.col("unit_variance") * F.try_divide(F.lit(Z_SUM), effect) ** 2
    return (
        units.withColumn("pooled_ctr", pooled_ctr)
        .agg(metric_stats.alias("per_metric"))
        .select(F.inline("per_metric"))
        .withColumn("lift_pct", F.explode(F.lit(list(lift_percents))))
        .withColumns({"effect": effect, "users_per_group": sample_size})
        .select(
            "metric", "lift_pct", "units", "unit_variance", "effect", "users_per_group"
        )
    )
