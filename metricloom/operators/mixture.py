"""Model heterogeneous experiment responses as a binomial mixture of low and high like rates."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from metricloom.functions.numbers import sum_columns
from metricloom.operators.frames import build_struct_array
from metricloom.session import checkpoint

ITERATIONS = 30


class Component(NamedTuple):
    """A mixture component: its share of the group's users and its per-view like probability."""

    weight: float
    like_rate: float


Mixture = Mapping[str, Component]
INITIAL_MIXTURE: Mixture = {"low": Component(0.5, 0.1), "high": Component(0.5, 0.3)}


def _with_components(df: DataFrame, mixtures: Mapping[int, Mixture]) -> DataFrame:
    """Add each group's ``low`` and ``high`` structs, or initial values if ``mixtures`` is empty."""

    def build_component(name: str) -> Column:
        if not mixtures:
            return build_struct_array([INITIAL_MIXTURE[name]._asdict()])[0]
        # Codegen inlines scalar literals but not maps, so a map lets iterations reuse compiled code.
        group_params = build_struct_array(
            mixture[name]._asdict() for mixture in mixtures.values()
        )
        return F.map_from_arrays(F.lit(list(mixtures)), group_params)[
            F.col("exp_group")
        ]

    return df.withColumns({name: build_component(name) for name in INITIAL_MIXTURE})


def _log_power(base: Column, exponent: Column) -> Column:
    """Compute ``log(base ** exponent)`` in log space to avoid underflow, treating 0^0 as 1."""
    log_base = F.coalesce(F.ln(base), F.lit(-math.inf))
    return F.when(exponent == 0, 0.0).otherwise(exponent * log_base)


def _log_likelihood(component: Column) -> Column:
    likes = F.least("likes", "views")
    views = F.col("views")
    return (
        _log_power(component.weight, F.lit(1))
        + _log_power(component.like_rate, likes)
        + _log_power(1 - component.like_rate, views - likes)
    )


def _log_odds_of_high() -> Column:
    return _log_likelihood(F.col("high")) - _log_likelihood(F.col("low"))


def _expected_counts(log_odds_against: Column) -> Column:
    """Aggregate a component's expected user, like and view counts (E-step)."""
    expected_users = F.col("users") / (1 + F.exp(log_odds_against))
    return F.array(
        F.sum(expected_users),
        F.sum(expected_users * F.col("likes")),
        F.sum(expected_users * F.col("views")),
    )


def _update_components(previous: Mixture, expected_counts: Row) -> Mixture:
    updated = {}
    for name, component in previous.items():
        users, likes, views = expected_counts[name]
        like_rate = likes / views if views > 0 else component.like_rate
        updated[name] = Component(users / expected_counts.users, like_rate)
    return updated


def _group_users_by_counts(units: DataFrame) -> DataFrame:
    """Count users by experiment group, view count and like count."""
    return checkpoint(
        units.filter(F.col("views") > 0)
        .groupBy("exp_group", "views", F.least("likes", "views").alias("likes"))
        .agg(F.count("*").alias("users"))
    )


def _fit_mixtures(user_counts: DataFrame, iterations: int) -> dict[int, Mixture]:
    """Fit a mixture per group. Each iteration runs one aggregation and collects a row per group."""
    total_users = F.sum("users").alias("users")
    low_counts = _expected_counts(F.col("log_odds")).alias("low")
    high_counts = _expected_counts(-F.col("log_odds")).alias("high")
    log_odds = _log_odds_of_high()
    mixtures: dict[int, Mixture] = {}
    for _ in range(iterations):
        scored = _with_components(user_counts, mixtures).withColumn(
            "log_odds", log_odds
        )
        group_stats = (
            scored.groupBy("exp_group")
            .agg(total_users, low_counts, high_counts)
            .collect()
        )
        mixtures = {
            row.exp_group: _update_components(
                mixtures.get(row.exp_group, INITIAL_MIXTURE), row
            )
            for row in group_stats
        }
    return mixtures


def fit_like_rate_mixture(units: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Fit a two-component binomial mixture to each group by expectation-maximization.

    Users with no views are excluded, and likes are capped at views. The result contains the
    ``weight`` and ``like_rate`` of each ``component``.
    """
    user_counts = _group_users_by_counts(units)
    return (
        _with_components(
            user_counts.groupBy("exp_group").agg(*sum_columns("users")),
            _fit_mixtures(user_counts, iterations),
        )
        .unpivot(["exp_group", "users"], list(INITIAL_MIXTURE), "component", "fit")
        .select("exp_group", "component", "users", "fit.*")
    )


def estimate_response_subgroups(
    events: DataFrame, sources: Sequence[str], iterations: int = ITERATIONS
) -> DataFrame:
    """Estimate ``p_high``, each user's posterior probability of being in the high subgroup.

    A user's ``source`` is one of the two acquisition ``sources``, ``both`` or ``neither``. The mean
    probability per group and source, ``source_high_share``, shows whether the acquisition source
    explains subgroup membership.
    """
    has_first, has_second = [
        F.count_if(F.col("source") == source) > 0 for source in sources
    ]
    source = (
        F.when(has_first & has_second, "both")
        .when(has_first, sources[0])
        .when(has_second, sources[1])
    )
    units = checkpoint(
        events.groupBy("exp_group", "user_id")
        .agg(
            source.otherwise("neither").alias("source"), *sum_columns("views", "likes")
        )
        .filter(F.col("views") > 0)
    )
    p_high = (1 / (1 + F.exp(-_log_odds_of_high()))).alias("p_high")
    users = _with_components(
        units, _fit_mixtures(_group_users_by_counts(units), iterations)
    ).select(*units.columns, p_high)
    keys = ["exp_group", "source"]
    source_shares = users.groupBy(*keys).agg(F.avg("p_high").alias("source_high_share"))
    subgroup = F.when(F.col("p_high") > 0.5, "high").otherwise("low").alias("subgroup")
    # Safe to broadcast: there are at most four rows per experiment group.
    joined = users.join(F.broadcast(source_shares), keys)
    return joined.select(*users.columns, subgroup, "source_high_share")
