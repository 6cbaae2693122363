"""Check resampling for theoretical moments and independence from row order and partitioning."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricloom.operators import frames, resampling
from metricloom.operators.experiments import Pair
from metricloom.plans import experiments
from metricloom.plans.experiments_sql import USER_CTR
from tests.support import (
    assert_same_rows,
    make_df,
    collect_dicts,
    query_duckdb,
    collect_sorted_tuples,
)

PAIR = Pair(1, 2)
UNITS_SCHEMA = "exp_group int, likes long, views long, ctr double"
AA_UNITS_SQL = USER_CTR.replace("2022-11-02", "2022-10-26").replace(
    "2022-11-08", "2022-11-01"
)


def generate_units(count):
    rng = Random(count)
    counts = [(rng.randrange(4), rng.randrange(12)) for _ in range(count)] + [
        (900, 5000)
    ]
    return [
        (rng.choice(PAIR), likes, views, likes / views if views else None)
        for likes, views in counts
    ]


def column(rows, name):
    return np.array([row[name] for row in rows], dtype=float)


def assert_sampling_moments(means, population, size):
    """Assert that sample means have the mean and variance expected without replacement."""
    size = min(size, len(population))
    variance = (1 - size / len(population)) / size * np.var(population, ddof=1)
    assert (
        abs(means.mean() - np.mean(population))
        <= 5 * math.sqrt(variance / len(means)) + 1e-12
    )
    assert means.var(ddof=1) == pytest.approx(variance, rel=0.2, abs=1e-20)


def test_subsamples_are_drawn_uniformly_without_replacement(spark):
    values = [1.0, 2.0, 4.0, 8.0, 8.0]
    units_df = make_df(
        spark,
        UNITS_SCHEMA,
        [(group, 0, 0, x) for group in PAIR for x in [*values, None]],
    )
    results = collect_dicts(
        resampling.run_subsample_tests(
            units_df, "ctr", PAIR, -3, replicates=5000, size=2
        )
    )
    expected = Counter(sum(pair) / 2 for pair in combinations(values, 2))
    for mean_col in ("mean_a", "mean_b"):
        observed = Counter(column(results, mean_col))
        assert observed.keys() == expected.keys()
        assert all(
            abs(observed[mean] - 500 * n_subsets) < 150
            for mean, n_subsets in expected.items()
        )
    assert (
        abs(np.corrcoef(column(results, "mean_a"), column(results, "mean_b"))[0, 1])
        < 0.07
    )


def test_subsamples_do_not_depend_on_row_order_partitioning_or_join_strategy(
    spark, monkeypatch
):
    rows = generate_units(3000)

    def run_subsampling(units_df, seed=5):
        return collect_dicts(
            resampling.run_subsample_tests(units_df, "ctr", PAIR, seed, 1000, size=50)
        )

    baseline = run_subsampling(make_df(spark, UNITS_SCHEMA, rows))
    population = [ctr for group, _, _, ctr in rows if group == 1 and ctr is not None]
    assert_sampling_moments(column(baseline, "mean_a"), population, 50)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(
        run_subsampling(make_df(spark, UNITS_SCHEMA, rows[::-1]).repartition(5)),
        baseline,
    )
    assert set(
        column(run_subsampling(make_df(spark, UNITS_SCHEMA, rows), 6), "t")
    ) != set(column(baseline, "t"))


def test_aa_pvalues_come_from_subsamples_of_the_aa_groups(spark, data_dir):
    results = collect_dicts(experiments.aa_resample_pvalues(spark, data_dir))
    assert sorted(row["replicate"] for row in results) == list(range(1, 10_001))
    units = query_duckdb(
        data_dir, f"SELECT * FROM ({AA_UNITS_SQL}) WHERE ctr IS NOT NULL"
    )
    for group in (2, 3):
        population = [unit["ctr"] for unit in units if unit["exp_group"] == group]
        assert set(column(results, f"n_{group}")) == {min(500, len(population))}
        if population:
            assert_sampling_moments(column(results, f"mean_{group}"), population, 500)

    p_values = column(results, "p_value")
    cumulative_counts = [0, *(int((p_values <= k / 20).sum()) for k in range(1, 21))]
    assert collect_sorted_tuples(experiments.aa_pvalue_histogram(spark, data_dir)) == [
        (k, k / 20, count, count / 100)
        for k, count in enumerate(np.diff(cumulative_counts), start=1)
    ]
    rate = experiments.aa_false_positive_rate(spark, data_dir).first()
    assert rate == (
        10_000,
        cumulative_counts[1],
        cumulative_counts[1] / 100,
        cumulative_counts[1] < 500,
    )


def test_p_values_on_bin_edge_belong_to_lower_bin(spark):
    p_values_df = make_df(
        spark, "p_value double", zip([0.0, 0.05, 0.050001, 1.0, None])
    )
    nonempty_bins_df = resampling.p_value_histogram(p_values_df).filter(
        F.col("tests") > 0
    )
    assert collect_sorted_tuples(nonempty_bins_df, "bin", "tests", "pct") == [
        (1, 2, 40.0),
        (2, 1, 20.0),
        (20, 1, 20.0),
    ]
    assert resampling.false_positive_rate(p_values_df).first() == (5, 2, 40.0, False)


def test_bootstrap_sums_match_poisson_weight_moments(spark, data_dir):
    replicates = collect_dicts(experiments.poisson_bootstrap(spark, data_dir))
    units = query_duckdb(data_dir, USER_CTR)
    for group in PAIR:
        group_units = [unit for unit in units if unit["exp_group"] == group]
        group_replicates = [row for row in replicates if row["exp_group"] == group]
        assert len(group_replicates) == (2000 if group_units else 0)
        if not group_units:
            continue
        counts = np.array([column(group_units, "likes"), column(group_units, "views")])
        sums = np.array(
            [
                column(group_replicates, "weighted_likes"),
                column(group_replicates, "weighted_views"),
            ]
        )
        covariance = counts @ counts.T
        standard_error = np.sqrt(covariance.diagonal() / len(group_replicates))
        assert (abs(sums.mean(axis=1) - counts.sum(axis=1)) <= 5 * standard_error).all()
        assert np.cov(sums) == pytest.approx(covariance, rel=0.2)


def test_bootstrap_does_not_depend_on_row_order_or_partitioning(spark):
    rows = generate_units(500)
    expected_df = resampling.poisson_bootstrap(
        make_df(spark, UNITS_SCHEMA, rows), seed=1, replicates=50
    )
    actual_df = resampling.poisson_bootstrap(
        make_df(spark, UNITS_SCHEMA, rows[::-1]).repartition(5), 1, 50
    )
    assert collect_sorted_tuples(expected_df) == collect_sorted_tuples(actual_df)


def test_bootstrap_intervals_match_numpy_with_per_unit_weights(spark, data_dir):
    rows = experiments.bootstrap_summary(spark, data_dir).collect()
    summary = {row.quantity: row for row in rows}
    assert summary.keys() == {"group_1", "group_2", "difference"}
    units = query_duckdb(data_dir, USER_CTR)
    if not units:
        assert all(row[1:] == (None,) * 4 for row in summary.values())
        return
    rates = {}
    for group in PAIR:
        group_units = [unit for unit in units if unit["exp_group"] == group]
        weights = np.random.default_rng(group).poisson(1, (20_000, len(group_units)))
        weights[0] = 1
        likes = weights @ column(group_units, "likes")
        views = weights @ column(group_units, "views")
        rates[f"group_{group}"] = likes / views
    rates["difference"] = rates["group_2"] - rates["group_1"]
    for name, row in summary.items():
        observed = rates[name][0]
        replicates = rates[name][1:]
        assert row.observed == pytest.approx(observed)
        assert abs(row.boot_mean - replicates.mean()) <= 0.12 * replicates.std()
        assert (
            np.percentile(replicates, 1) <= row.ci_low <= np.percentile(replicates, 4.5)
        )
        assert (
            np.percentile(replicates, 95.5)
            <= row.ci_high
            <= np.percentile(replicates, 99)
        )


def test_delta_method_standard_error_matches_bootstrap(spark, sample_dir):
    delta_result = (
        experiments.pooled_ctr_delta_test(spark, sample_dir)
        .filter("control = 1")
        .first()
    )
    summary_df = experiments.bootstrap_summary(spark, sample_dir)
    interval = summary_df.filter("quantity = 'difference'").first()
    assert delta_result.ctr_treatment - delta_result.ctr_control == pytest.approx(
        interval.observed
    )
    standard_error = -interval.observed / delta_result.t
    assert 2 * 1.96 * standard_error == pytest.approx(
        interval.ci_high - interval.ci_low, rel=0.1
    )
