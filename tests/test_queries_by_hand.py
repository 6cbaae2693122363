"""Check catalog queries against hand-computed results on small tables with ties, gaps and nulls."""

from datetime import date
from decimal import Decimal
from math import sqrt

import numpy as np
import pytest
from pytest import approx

from metricloom.plans.catalog import all_queries
from tests.support import at, make_event, collect_sorted_tuples, write_warehouse

JANUARY = date(2017, 1, 1)
MARCH = date(2017, 3, 1)
DECEMBER = date(2016, 12, 1)


def make_shop_tables(*orders: tuple) -> dict[str, list[dict]]:
    """Build the shop tables from (buyer, time, status, prices...) tuples."""
    rows = [
        {"order_id": f"o{k}", "customer_id": f"c{k}", "customer_unique_id": buyer}
        | {"order_purchase_timestamp": time and at(time), "order_status": status}
        for k, (buyer, time, status, *_) in enumerate(orders)
    ]
    items = [
        {
            "order_id": f"o{k}",
            "product_id": price and "p",
            "price": price and Decimal(price),
        }
        for k, order in enumerate(orders)
        for price in order[3:]
    ]
    return {"shop_orders": rows, "shop_customers": rows, "shop_order_items": items}


COHORT_TABLES = make_shop_tables(
    ("a", "2016-12-31 23:59:59", "delivered", 1, 1),
    ("a", "2017-03-01", "delivered", 4),
    ("b", "2016-12-01", "delivered"),
    ("c", "2016-11-01", "canceled", 50),
    ("c", "2017-01-31", "delivered", 2, None),
    ("c", "2017-04-01", "delivered", 3),
    ("c", "2017-04-30", "delivered", 5),
    ("d", "2017-01-01", "delivered", 6),
    ("e", "2017-03-09", "delivered", 7),
    (None, "2017-01-05", "delivered", 90),
    ("f", None, "delivered", 90),
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        return collect_sorted_tuples(
            all_queries()[name](spark, write_warehouse(tmp_path, tables)), *columns
        )

    return run_query


def test_monthly_cohorts_skip_inactive_months_and_count_distinct_buyers(run):
    assert run("monthly_cohort_retention", **COHORT_TABLES) == [
        (DECEMBER, 0, 2, 2, 1.0),
        (DECEMBER, 3, 1, 2, 0.5),
        (JANUARY, 0, 2, 2, 1.0),
        (JANUARY, 3, 1, 2, 0.5),
        (MARCH, 0, 1, 1, 1.0),
    ]


def test_best_cohort_breaks_ties_by_earliest_month(run):
    assert run("best_cohort", **COHORT_TABLES) == [
        ("2017", JANUARY, 2, 1, 0.5),
        ("all", DECEMBER, 2, 1, 0.5),
    ]


def test_revenue_curve_accumulates_across_gaps_and_counts_unpriced_purchases(run):
    assert run("cohort_revenue_curve", **COHORT_TABLES) == [
        (DECEMBER, 0, 2, 2, 2, 2, 1.0),
        (DECEMBER, 3, 2, 1, 4, 6, 3.0),
        (JANUARY, 0, 2, 2, 8, 8, 4.0),
        (JANUARY, 3, 2, 2, 8, 16, 8.0),
        (MARCH, 0, 1, 1, 7, 7, 7.0),
    ]


def test_rfm_migration_tracks_segment_changes_and_absent_buyers(run):
    purchase_times = {
        "a": "2017-02-01",
        "b": "2017-09-01",
        "c": "2018-03-01",
        "never": "2016-01-01",
    }
    tables = make_shop_tables(
        *[(buyer, time, "delivered", 1) for buyer, time in purchase_times.items()]
    )
    assert run("rfm_segment_migration", **tables) == [
        ("absent", "new customers", 1, 1.0),
        ("hibernating", "absent", 1, 1.0),
        ("new customers", "hibernating", 1, 1.0),
    ]


def test_order_facts_include_orders_with_missing_data(run):
    tables = make_shop_tables(
        ("a", "2017-01-02", "shipped", 2, 2, None), ("b", None, None)
    )
    tables["shop_customers"] = tables["shop_customers"][:1]
    tables["shop_order_items"].append({"order_id": "unknown"})
    assert run("order_facts", **tables) == [
        ("o0", "a", "shipped", at("2017-01-02"), 2017, 1, "Monday", 3, 1, 4),
        ("o1", None, None, None, None, None, None, 0, 0, 0),
    ]


def test_key_profile_compares_exactly_and_counts_nulls_separately(run):
    buyers = ["a", "a", "a", "A", "", None, None]
    profile = run(
        "key_profile", **make_shop_tables(*[(buyer, None, None) for buyer in buyers])
    )
    assert profile[1:3] == [
        ("shop_customers", "customer_unique_id", 7, 2, 3, 1),
        ("shop_order_items", "order_id", 0, 0, 0, 0),
    ]


def test_median_retention_excludes_cohorts_inactive_at_day_offset(run):
    visits = {1: [1, 2, 4], 2: [1], 3: [2, 3], 4: [5]}
    feed = [
        make_event(user, f"2023-01-0{day}")
        for user, days in visits.items()
        for day in days
    ]
    curve = run("median_retention_curve", feed_actions=feed)
    assert curve == [("ads", 1, 2, 0.75), ("ads", 3, 1, 0.5)]


def test_group_balance_counts_overlapping_users_and_users_without_views(run):
    feed = [
        make_event(1, "2022-11-01 23:59:59"),
        make_event(1, "2022-11-02"),
        make_event(2, "2022-11-08", "like"),
    ]
    feed += [
        make_event(1, "2022-11-03", "like", exp_group=2),
        make_event(2, "2022-11-03", exp_group=None),
    ]
    assert run("experiment_group_balance", feed_actions=feed) == [
        ("aa", 1, 1, 0, 0, 0, 1, 0.0, 1.0),
        ("ab", 1, 2, 1, 1, 1, 1, 1.0, 2 / 3),
        ("ab", 2, 1, 1, 1, 1, 0, None, 1 / 3),
    ]


def test_group_retention_counts_return_visits_in_any_group(run):
    feed = [
        make_event(1, "2022-11-08"),
        make_event(2, "2022-11-02"),
        make_event(3, "2022-11-09"),
    ]
    feed += [
        make_event(1, "2022-11-09", exp_group=None),
        *[make_event(2, "2022-11-11", exp_group=4)] * 2,
    ]
    expected = [(1, 1, 1, 2, 0.5), (1, 3, 1, 2, 0.5)]
    assert run("experiment_group_retention", feed_actions=feed) == expected


def test_cumulative_welch_requires_two_values_per_group(run):
    feed = [
        make_event(1, "2022-11-03"),
        make_event(2, "2022-11-03"),
        make_event(2, "2022-11-04", "like"),
    ]
    feed += [
        make_event(3, "2022-11-03", exp_group=2),
        make_event(4, "2022-11-04", exp_group=2),
    ]
    results = run("cumulative_daily_welch_test", feed_actions=feed)
    assert [row[1:] for row in results] == [
        (0, 0, None, None, None, None, None),
        (2, 1, 0.0, 0.0, None, None, None),
        *[(2, 2, 0.5, 0.0, 1.0, 1.0, approx(0.5))] * 5,
    ]


def test_messaging_guardrail_includes_users_without_messages(run):
    feed = [
        make_event(user, "2022-11-03", exp_group=1 + user // 2) for user in range(4)
    ]
    messages = [make_event(0, "2022-11-04")] * 2 + [
        make_event(2, "2022-11-09"),
        make_event(9, "2022-11-04"),
    ]
    assert run(
        "messaging_guardrail_test", feed_actions=feed, message_actions=messages
    ) == [
        (0, 3, 0, 0, None, None, None, None, None),
        (1, 2, 2, 2, 1.0, 0.0, 1.0, 1.0, approx(0.5)),
    ]


def test_sample_ratio_mismatch_flags_only_significant_imbalance(run):
    groups = [0] * 16 + [1] * 3 + [2]
    feed = [
        make_event(user, "2022-11-03", exp_group=group)
        for user, group in enumerate(groups)
    ] * 2
    assert run("sample_ratio_test", feed_actions=feed) == [
        (0, 3, 16, 0, 4.0, approx(6.334248e-5), True),
        (1, 2, 3, 1, 1.0, approx(0.3173105), False),
        (2, 3, 0, 0, None, None, None),
    ]


def test_cuped_reduces_variance_with_correlated_covariate(run):
    likes_by_user = {0: (0, 0), 1: (4, 4), 2: (0, 1), 3: (4, 7)}
    feed = []
    for user, (pre_period_likes, experiment_likes) in likes_by_user.items():
        group = {"exp_group": 1 + user // 2}
        feed += [
            make_event(user, "2022-10-26", "like", exp_group=None)
        ] * pre_period_likes
        feed += [make_event(user, "2022-11-02", **group)]
        feed += [make_event(user, "2022-11-02", "like", **group)] * experiment_likes
    columns = "control", "theta", "variance_reduction", "mean_diff", "t"
    assert run("cuped_linearized_test", *columns, feed_actions=feed) == [
        (0, 0.0, None, None, None),
        (1, approx(1.25), approx(25 / 30), approx(-2), approx(-2 * sqrt(2))),
    ]


def test_response_subgroups_recover_synthetic_split_by_source(run):
    rng, feed = np.random.default_rng(1), []
    for user in range(200):
        source, rate = ("ads", 0.05) if user < 120 else ("organic", 0.5)
        feed += [make_event(user, "2022-11-03", source=source)] * 60
        feed += [make_event(user, "2022-11-03", "like", source=source)] * rng.binomial(
            60, rate
        )
    feed += [make_event(200, "2022-11-03", source=None)] * 50_000
    feed += [
        make_event(201, "2022-11-03"),
        *[make_event(201, "2022-11-03", "like", source="organic")] * 3,
    ]
    columns = "source", "subgroup", "source_high_share"
    assert sorted(set(run("ab_response_subgroups", *columns, feed_actions=feed))) == [
        ("ads", "low", approx(0, abs=0.01)),
        ("both", "high", approx(0.98, abs=0.02)),
        ("neither", "low", 0.0),
        ("organic", "high", approx(1, abs=0.01)),
    ]


def test_audience_flow_tracks_churn_and_reactivation_across_empty_week(run):
    visits = {
        1: ["2022-12-18", "2022-12-19", "2023-01-02"],
        2: ["2022-12-12", "2023-01-10 11:01"],
    }
    feed = [make_event(user, time) for user, times in visits.items() for time in times]
    assert run("weekly_audience_flow", feed_actions=feed) == [
        (date(2022, 12, 12), 2, 2, 0, 0, 0),
        (date(2022, 12, 19), 1, 0, 1, 0, 1),
        (date(2022, 12, 26), 0, 0, 0, 0, 1),
        (date(2023, 1, 2), 1, 0, 0, 1, 0),
        (date(2023, 1, 9), 0, 0, 0, 0, 1),
    ]


def test_all_time_stickiness_has_inclusive_midnight_cutoff_and_rounds_half_even(run):
    feed = [make_event(user, "2020-01-01") for user in range(7)] + [
        make_event(0, "2023-01-09")
    ]
    times = ["00:00", "00:00:00.000001", "11:00", "11:00:01"]
    feed += [
        make_event(user, f"2023-01-10 {time}") for user, time in enumerate(times, 7)
    ]
    assert run("stickiness_all_time", feed_actions=feed) == [
        (date(2020, 1, 1), 7, 8, 0.88),
        (date(2023, 1, 9), 1, 8, 0.12),
        (date(2023, 1, 10), 3, 8, 0.38),
    ]


def test_missing_days_do_not_shift_comparison_dates(run):
    feed = [make_event(1, f"2023-01-{day:02}") for day in [1, *[24] * 8, 28, 30]]
    history = run("daily_comparison_history", feed_actions=feed)
    assert history[-1] == ("ads", "views", date(2023, 1, 30), 1, None, 8, 1, None, 0.12)
    assert history[7] == ("ads", "likes", date(2023, 1, 30), 0, None, 0, 0, None, None)


def test_slice_alerts_when_activity_drops_to_zero(run):
    feed = [make_event(1, f"2023-01-09 0{k // 4}:{k % 4 * 15:02}") for k in range(7)]
    points = run("zero_filled_slice_alerts", feed_actions=feed)
    assert len(points) == 1120
    assert [point for point in points if point[-1]] == [
        ("ads", 1, at("2023-01-09 01:45"), 0, 1.0, 1.0, True),
        ("ads", 1, at("2023-01-09 02:00"), 0, 1.0, 1.0, True),
        ("ads", 1, at("2023-01-09 02:15"), 0, approx(1 / 6), approx(5 / 3), True),
    ]


def test_user_alerts_use_own_active_days_as_baseline(run):
    feed = [make_event(1, f"2023-01-{day:02}") for day in [*range(1, 17, 2), 20, 20]]
    feed += [make_event(2, f"2023-01-{day:02}") for day in range(1, 8)]
    assert run("user_activity_alerts", feed_actions=feed) == [
        (1, date(2023, 1, 15), 1, 1.0, 1.0, False),
        (1, date(2023, 1, 20), 2, 1.0, 1.0, True),
    ]


def test_incident_spans_empty_buckets_and_reports_earliest_tied_peak(run):
    messages = [
        make_event(1, f"2023-01-01 {hour:02}:00")
        for hour in [*range(7), 7, 7, 7, 20, 20, 20]
    ]
    start = at("2023-01-01 07:00")
    end = at("2023-01-01 20:15")
    expected = [("messages", start, end, 2, start, 3, 2.0, True)]
    assert run("alert_incidents", message_actions=messages) == expected
