"""Check ranks, quantiles, histograms and rank tests against brute force across range partitions."""

import math
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metricloom.operators import frames
from metricloom.operators.distributions import exact_quantiles, histograms
from metricloom.operators.ranking import with_midranks, with_global_row_number
from metricloom.operators.significance import mann_whitney_test, welch_test
from tests.support import make_df, session_settings, collect_sorted_tuples

SAMPLES_SCHEMA = "exp_group int, x double"


@pytest.fixture(autouse=True, params=["many_ranges", "one_range"])
def range_layout(request, spark):
    coalesce = str(request.param == "one_range").lower()
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": coalesce}
    ):
        yield


def make_two_samples(spark, a, b):
    return make_df(
        spark, SAMPLES_SCHEMA, [(1, x) for x in a] + [(2, x) for x in b] + [(3, 99.0)]
    )


def generate_skewed_rows(count):
    """Generate rows in a large, a small and a null group, with about a third of the values tied."""
    rng = Random(count)
    groups = rng.choices([1] * 8 + [2, None], k=count)
    return [(group, rng.choice([0.0, rng.random(), -rng.random()])) for group in groups]


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    rows = [(i % 7, f"k{i}") for i in range(500)]
    numbered_df = with_global_row_number(
        make_df(spark, "n long, key string", rows), [F.desc("n"), F.asc("key")]
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert collect_sorted_tuples(numbered_df, "place", "n", "key") == [
        (k, *row) for k, row in enumerate(sorted_rows, 1)
    ]


@pytest.mark.parametrize("max_broadcast_rows", [0, 10**6])
def test_midranks_match_pandas(spark, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rows = generate_skewed_rows(300)
    ranked_df = with_midranks(make_df(spark, SAMPLES_SCHEMA, [*rows, (1, None)]), "x")
    values = pd.Series([x for _, x in rows])
    assert collect_sorted_tuples(ranked_df, "x", "midrank") == sorted(
        zip(values, values.rank())
    )


def test_quantiles_match_numpy(spark):
    rows = [*generate_skewed_rows(600), (5, 42.0), (6, None)]
    percentiles = [0, 20, 50, 90, 100]
    result = exact_quantiles(
        make_df(spark, SAMPLES_SCHEMA, rows), "x", percentiles, by=["exp_group"]
    ).collect()
    assert {(row.exp_group, row.pct) for row in result} == set(
        product([1, 2, 5, None], percentiles)
    )
    for row in result:
        values = sorted(x for group, x in rows if group == row.exp_group)
        assert row.n == len(values)
        assert row.interpolated == pytest.approx(np.percentile(values, row.pct))
        assert row.lower == values[(len(values) - 1) * row.pct // 100]
        assert (
            row.observed == values[min(len(values) * row.pct // 100, len(values) - 1)]
        )


def test_interpolated_and_observed_quantiles_differ(spark):
    row = exact_quantiles(spark.range(1, 11), "id", [90]).first()
    assert (row.interpolated, row.observed) == (pytest.approx(9.1), 10)


def test_histograms_share_bins_and_include_maximum_in_last_bin(spark):
    df = make_df(
        spark, "g int, x double, same double", [(1, 0, 3), (1, 4.9, 3), (2, 10, None)]
    )
    assert collect_sorted_tuples(histograms(df, ["x", "same"], by=["g"], bins=2)) == [
        ("same", 1, 1, 3.0, 3.0, 2),
        ("x", 1, 1, 0.0, 10.0, 2),
        ("x", 2, 2, 0.0, 10.0, 1),
    ]


def test_welch_and_mann_whitney_match_worked_example(spark):
    samples_df = make_two_samples(spark, [1, 2, 3, 4, 5, None], [2, 4, 6, 8, 10])
    welch = welch_test(samples_df, "x", 1, 2).first()
    assert welch[-3:] == pytest.approx((-1.897367, 5.882353, 0.107531), abs=1e-6)
    assert mann_whitney_test(samples_df, "x", 1, 2).first() == pytest.approx(
        (5, 5, 5, 0.16, 0.141238), abs=1e-6
    )


@pytest.mark.parametrize(
    "a, b", [([1], [1, 2]), ([], [1, 2]), ([0.1] * 300, [0.7] * 300)]
)
def test_welch_is_undefined_with_fewer_than_two_values_or_zero_variance(spark, a, b):
    result = welch_test(make_two_samples(spark, a, b).repartition(7), "x", 1, 2).first()
    assert (result.n_a, result.t, result.df, result.p_value) == (
        len(a),
        None,
        None,
        None,
    )


def test_mann_whitney_is_undefined_when_all_values_tie(spark):
    assert mann_whitney_test(
        make_two_samples(spark, [1, 1], [1]), "x", 1, 2
    ).first() == (2, 1, 1.0, 0.0, None)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(*[st.lists(st.integers(-3, 12), min_size=1, max_size=40)] * 2)
def test_u_statistic_matches_pairwise_comparison_counts(spark, a, b):
    result = mann_whitney_test(make_two_samples(spark, a, b), "x", 1, 2).first()
    n_greater, n_tied = (
        sum(compare(x, y) for x, y in product(a, b))
        for compare in (int.__gt__, int.__eq__)
    )
    assert result.u == n_greater + n_tied / 2
    assert math.isclose(result.prob_greater, n_greater / (len(a) * len(b)))
