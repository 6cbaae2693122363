"""Test experiment metrics against worked examples and brute-force reference implementations."""

import struct
from datetime import date

import numpy as np
import pandas as pd
import pytest
import xxhash

from metricloom.functions.dates import DateRange
from metricloom.jobs.app_studies import (
    run_aa_validation,
    run_ab_study,
    run_linearization_study,
)
from metricloom.operators import experiments
from metricloom.operators.events import feed_events
from metricloom.operators.experiments import Pair
from metricloom.operators.mixture import fit_like_rate_mixture
from metricloom.plans import experiments as queries
from metricloom.plans import experiments_sql
from metricloom.plans.settings import AA_PAIR, AA_WEEK, AB_PAIR, AB_PAIRS, AB_WEEK, SEED
from metricloom.plans.shared_sql import mann_whitney_test_sql, welch_test_sql
from metricloom.sources.tables import read_published
from metricloom.sources.warehouse import read_feed
from tests.support import (
    assert_same_rows,
    make_event,
    make_df,
    collect_dicts,
    query_duckdb,
    table,
    collect_sorted_tuples,
)
from tests.test_resampling import AA_UNITS_SQL

DAY = DateRange(date(2023, 1, 1), date(2023, 1, 1))


def make_units(spark, counts):
    """Build experiment units for group 1 from one (likes, views) pair per user."""
    rows = [
        make_event(user, "2023-01-01 23:59:59.999999", action)
        for user, (likes, views) in enumerate(counts)
        for action in ["like"] * likes + ["view"] * views + ["share"]
    ]
    rows.append(make_event(0, "2023-01-02", "like"))
    return experiments.build_experiment_units(
        feed_events(table(spark, "feed_actions", rows)), DAY, [1]
    )


def brute_force_buckets(data_dir):
    units = pd.DataFrame(
        query_duckdb(
            data_dir,
            f"SELECT * FROM ({experiments_sql.USER_CTR}) WHERE exp_group IN (1, 2)",
        ),
        columns=["exp_group", "user_id", "likes", "views", "ctr"],
    )
    units["bucket"] = [
        xxhash.xxh64_intdigest(struct.pack("<q", key)) % 50 for key in units.user_id
    ]
    rows = []
    for (group, bucket), bucket_units in units.groupby(["exp_group", "bucket"]):
        likes = int(bucket_units.likes.sum())
        views = int(bucket_units.views.sum())
        rates = sorted(bucket_units.ctr.dropna())
        rows.append(
            {
                "exp_group": int(group),
                "bucket": int(bucket),
                "units": len(bucket_units),
                "likes": likes,
                "views": views,
                "pooled_ctr": likes / views if views else None,
                "ctr_p90": rates[9 * len(rates) // 10] if rates else None,
            }
        )
    return rows


def brute_force_bucket_test(data_dir):
    buckets = [row for row in brute_force_buckets(data_dir) if row["views"]]
    samples = [
        [repr(row["pooled_ctr"]) for row in buckets if row["exp_group"] == g]
        for g in (1, 2)
    ]
    test_sql = mann_whitney_test_sql(
        *[f"SELECT unnest({sample}::DOUBLE[]) AS x" for sample in samples]
    )
    return query_duckdb(
        data_dir, f"SELECT * RENAME (n_a AS n_1, n_b AS n_2) FROM {test_sql}"
    )


def brute_force_mixture(counts):
    """Fit the binomial mixture by EM with per-user responsibilities and return (weights, rates)."""
    n = np.array([[views] for _, views in counts if views], dtype=float)
    k = np.array([[min(likes, views)] for likes, views in counts if views], dtype=float)
    weights = np.array([0.5, 0.5])
    rates = np.array([0.1, 0.3])
    with np.errstate(all="ignore"):
        for _ in range(30):
            log_probs = np.log(weights) + np.where(k > 0, k * np.log(rates), 0)
            log_probs += np.where(n > k, (n - k) * np.log(1 - rates), 0)
            responsibilities = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
            responsibilities /= responsibilities.sum(axis=1, keepdims=True)
            weights, views = responsibilities.mean(axis=0), (responsibilities * n).sum(
                axis=0
            )
            rates = np.where(
                views > 0, (responsibilities * k).sum(axis=0) / views, rates
            )
    return weights, rates


def expected_mixture(counts_by_group):
    return [
        {
            "exp_group": group,
            "component": name,
            "users": users,
            "weight": w,
            "like_rate": rate,
        }
        for group, counts in counts_by_group.items()
        if (users := sum(views > 0 for _, views in counts))
        for name, w, rate in zip(["low", "high"], *brute_force_mixture(counts))
    ]


def test_user_without_views_has_null_ctr_but_is_included_in_other_metrics(spark):
    units = experiments.with_smoothed_ctr(make_units(spark, [(1, 10), (2, 10), (1, 0)]))
    result = experiments.with_linearized_likes(units, [Pair(1, 2)])
    assert collect_sorted_tuples(
        result, "user_id", "ctr", "smoothed_ctr", "linearized_likes"
    ) == [
        pytest.approx(row)
        for row in [(0, 0.1, 2 / 15, -1), (1, 0.2, 0.2, 0), (2, None, 0.4, 1)]
    ]


def test_treatment_users_are_retained_when_control_is_empty(spark):
    result = experiments.with_linearized_likes(
        make_units(spark, [(1, 2)]), [Pair(0, 1)]
    )
    assert collect_sorted_tuples(
        result, "user_id", "control_ctr", "linearized_likes"
    ) == [(0, None, None)]


def test_control_group_can_be_shared_across_pairs(spark):
    pairs = [Pair(1, 2), Pair(1, 3), Pair(4, 5)]
    paired = experiments.with_pairs(make_units(spark, [(1, 2)]), pairs)
    assert collect_sorted_tuples(paired, "control", "treatment") == [(1, 2), (1, 3)]


def test_buckets_match_brute_force(spark, data_dir):
    assert_same_rows(
        collect_dicts(queries.bucket_ctr(spark, data_dir)),
        brute_force_buckets(data_dir),
    )
    result = queries.bucket_test(spark, data_dir)
    assert_same_rows(collect_dicts(result), brute_force_bucket_test(data_dir))


def test_mixture_matches_per_user_fit(spark, data_dir):
    units = query_duckdb(data_dir, experiments_sql.USER_CTR)
    counts = {
        g: [(u["likes"], u["views"]) for u in units if u["exp_group"] == g]
        for g in (1, 2)
    }
    fitted = queries.ab_response_mixture(spark, data_dir)
    assert_same_rows(collect_dicts(fitted), expected_mixture(counts))


def test_mixture_handles_degenerate_groups(spark):
    counts = {
        0: [(0, 5), (0, 9)],
        1: [(7, 5), (9, 9)],
        2: [(4 * 10**8, 10**9)],
        3: [(0, 10**6), (10**6, 10**6), (3, 0)],
        -4: [(1, 0)],
    }
    rows = [(group, *pair) for group, pairs in counts.items() for pair in pairs]
    fitted = fit_like_rate_mixture(
        make_df(spark, "exp_group int, likes long, views long", rows)
    )
    assert_same_rows(collect_dicts(fitted), expected_mixture(counts))


def test_ab_study_matches_individual_method_results(spark, data_dir):
    (unsmoothed,) = query_duckdb(data_dir, experiments_sql.WELCH_TTEST)
    (smoothed,) = query_duckdb(data_dir, experiments_sql.SMOOTHED_TTEST)
    (bucketed,) = brute_force_bucket_test(data_dir)
    interval = (
        queries.bootstrap_summary(spark, data_dir)
        .where("quantity = 'difference'")
        .first()
    )
    expected = {
        "units_1": smoothed["n_1"],
        "units_2": smoothed["n_2"],
        "ctr_t": unsmoothed["t"],
        "ctr_p": unsmoothed["p_value"],
        "smoothed_t": smoothed["t"],
        "smoothed_p": smoothed["p_value"],
        "bucket_u": bucketed["u"],
        "bucket_p": bucketed["p_value"],
        "boot_low": interval.ci_low,
        "boot_high": interval.ci_high,
    }
    assert_same_rows(collect_dicts(queries.ab_ctr_study(spark, data_dir)), [expected])


def test_aa_validation_reports_full_sample_test_and_false_positive_rate(
    spark, data_dir
):
    sample_queries = [
        f"SELECT ctr AS x FROM ({AA_UNITS_SQL}) WHERE exp_group = {group}"
        for group in AA_PAIR
    ]
    columns = "n_a AS n_2, n_b AS n_3, t, df, p_value"
    (expected,) = query_duckdb(
        data_dir, f"SELECT {columns} FROM {welch_test_sql(*sample_queries)}"
    )
    expected |= query_duckdb(
        data_dir, f"SELECT prob_greater FROM {mann_whitney_test_sql(*sample_queries)}"
    )[0]
    significant_count = (
        queries.aa_resample_pvalues(spark, data_dir).where("p_value <= 0.05").count()
    )
    expected |= {
        "significant_pct": significant_count / 100,
        "split_ok": significant_count < 500,
    }
    assert_same_rows(
        collect_dicts(queries.aa_split_validation(spark, data_dir)), [expected]
    )


def test_aa_validation_rejects_biased_split(spark, tmp_path):
    rows = [
        make_event(user, "2023-01-01", action, exp_group=user % 2)
        for user in range(200)
        for action in ["view"] * (4 + user % 3) + ["like"] * (1 + user % 2)
    ]
    feed = table(spark, "feed_actions", rows)
    result = run_aa_validation(
        feed, DAY, Pair(0, 1), SEED, str(tmp_path), 200, 30
    ).first()
    assert (result.significant_pct, result.split_ok, result.prob_greater) == (
        100,
        False,
        0,
    )


def test_studies_publish_chart_tables(spark, odd_dir, tmp_path):
    feed = read_feed(spark, odd_dir)
    output_dir = str(tmp_path)
    aa = run_aa_validation(feed, AA_WEEK, AA_PAIR, SEED, output_dir, 300, 10).first()
    ab = run_ab_study(feed, AB_WEEK, AB_PAIR, SEED, output_dir, replicates=100).first()
    run_linearization_study(feed, AB_WEEK, AB_PAIRS, output_dir)

    def sum_column(name, column="units", where="true"):
        df = read_published(spark, f"{output_dir}/{name}").where(where)
        return df.groupBy().sum(column).first()[0]

    assert sum_column("ctr_histogram") == aa.n_2 + aa.n_3
    assert sum_column("p_values", "n_2") == 300 * 10
    assert sum_column("p_value_histogram", "tests") == 300
    assert (
        sum_column("histograms", where="metric = 'smoothed_ctr'")
        == ab.units_1 + ab.units_2
    )
    assert sum_column("histograms", where="metric = 'ctr'") <= ab.units_1 + ab.units_2
    assert sum_column("histograms", where="metric = 'bootstrap_ctr'") == 2 * 100
    buckets_with_views = sum(row["views"] > 0 for row in brute_force_buckets(odd_dir))
    assert sum_column("histograms", where="metric = 'bucket_ctr'") == buckets_with_views
    assert (
        sum_column("linearized_likes_histogram")
        == queries.user_ctr(spark, odd_dir).count()
    )
