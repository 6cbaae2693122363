"""Tests for shop, retention, engagement and monitoring logic using hand-calculated examples."""

from datetime import date, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pandas as pd
import pytest

from metricloom.functions.dates import DateRange
from metricloom.operators import commerce, engagement, retention, rfm
from metricloom.operators.events import (
    aggregate_activity,
    app_events,
    feed_events,
    message_events,
)
from metricloom.operators.monitoring import (
    IqrBandConfig,
    with_iqr_bands,
    with_alert_flags,
)
from metricloom.sources.warehouse import ShopTables
from tests.support import at, make_event, make_df, table, collect_sorted_tuples

SERIES_SCHEMA = "metric string, bucket_start int, value long"
YEAR_2024 = DateRange(date(2024, 1, 1), date(2024, 12, 31))


def make_shop(spark, purchases, status="delivered"):
    """Build shop tables with one single-item order per (buyer, time) pair."""
    order_keys = [
        {"order_id": f"o{k}", "customer_id": f"c{k}"} for k in range(len(purchases))
    ]
    rows = [
        {**keys, "customer_unique_id": buyer, "order_purchase_timestamp": at(time)}
        | {"order_status": status, "product_id": "g", "price": Decimal("0.10")}
        for keys, (buyer, time) in zip(order_keys, purchases)
    ]
    table_names = ["shop_orders", "shop_customers", "shop_order_items"]
    return ShopTables(*[table(spark, name, rows) for name in table_names])


def make_feed_events(spark, rows):
    return feed_events(table(spark, "feed_actions", rows))


def test_monthly_mean_excludes_months_without_cancellations(spark):
    shop = make_shop(
        spark, [("p", "2024-01-05")] * 2 + [("p", "2024-03-05")] * 3, "canceled"
    )
    assert collect_sorted_tuples(
        commerce.undelivered_orders(shop.orders, shop.customers)
    ) == [
        ("canceled", 5, 2, 2),
        ("unavailable", 0, 0, None),
    ]


def test_peak_weekday_tiebreak_prefers_friday_over_monday(spark):
    shop = make_shop(spark, [("p", "2024-01-01"), ("p", "2024-01-05")])
    peak_weekdays = commerce.product_peak_weekdays(shop.orders, shop.items)
    assert collect_sorted_tuples(peak_weekdays) == [("g", "Friday", 1, 1)]


def test_weekly_purchase_rate_accounts_for_month_length(spark):
    shop = make_shop(spark, [("p", "2023-02-01"), ("p", "2023-03-31")] * 2)
    rates = commerce.weekly_purchase_rates(
        commerce.purchases(shop.orders, shop.customers)
    )
    assert collect_sorted_tuples(rates, "days_in_month", "purchases_per_week") == [
        (28, 0.5),
        (31, 0.45),
    ]


def test_product_item_rows_returns_first_n_rows(spark):
    items = make_shop(spark, [("p", "2024-01-01")] * 3).items
    assert collect_sorted_tuples(
        commerce.product_item_rows(items, "g", 2), "place", "order_id"
    ) == [
        (1, "o0"),
        (2, "o1"),
    ]


def test_buyer_metrics_use_whole_day_recency_and_exclude_purchases_outside_horizon(
    spark,
):
    purchases = [
        ("old", "2024-01-01 00:59"),
        ("p", "2024-01-01 23:00"),
        ("q", "2024-01-02 01:00"),
    ]
    purchase_totals = commerce.get_purchases_with_totals(
        *make_shop(spark, [*purchases, ("q", "2024-01-01 01:00")])
    )
    assert collect_sorted_tuples(
        rfm.buyer_metrics(purchase_totals, YEAR_2024, horizon_days=2)
    ) == [
        ("old", 2, 0, Decimal("0.00")),
        ("p", 1, 1, Decimal("0.10")),
        ("q", 1, 2, Decimal("0.20")),
    ]


def test_tied_values_get_same_rfm_score_with_identical_quantile_boundaries(spark):
    purchases = [(f"p{k}", "2024-01-01") for k in range(9)] + [("q", "2024-01-01")] * 3
    buyers = rfm.buyer_metrics(
        commerce.get_purchases_with_totals(*make_shop(spark, purchases)), YEAR_2024
    )
    scored_buyers = rfm.score_buyers(buyers)
    assert collect_sorted_tuples(scored_buyers.groupBy("rfm_score").count()) == [
        ("511", 9),
        ("555", 1),
    ]
    assert collect_sorted_tuples(rfm.segment_sizes(scored_buyers)) == [
        ("champions", 1, 10, "1 (10%)"),
        ("new customers", 9, 90, "9 (90%)"),
    ]


def test_retention_uses_per_source_cohort_size(spark):
    rows = [make_event(user_id, "2023-01-01", source="ads") for user_id in (0, 1, 2, 3)]
    rows += [make_event(user_id, "2023-01-01", source="organic") for user_id in (4, 5)]
    rows += [
        make_event(user_id, "2023-01-02", None, source=None) for user_id in (0, 0, 1, 4)
    ]
    retention_df = retention.daily_retention(
        make_feed_events(spark, rows), at("2023-01-03"), ["ads", "organic"]
    )
    assert collect_sorted_tuples(
        retention_df.where("day_offset = 1"),
        "source",
        "users",
        "cohort_size",
        "retention",
    ) == [
        ("ads", 2, 4, 0.5),
        ("organic", 1, 2, 0.5),
    ]


def test_long_lookback_spans_multiple_bitmap_words(spark):
    days = [
        date(2023, 1, 1) + timedelta(days=k) for k in (0, 31, 32, 63, 64, 127, 128, 130)
    ]
    rows = [make_event(1, str(day)) for day in days] + [
        make_event(2, "2022-12-31"),
        make_event(2, "2023-01-01"),
    ]
    activity_df = retention.daily_cohort_activity(
        make_feed_events(spark, rows), at(str(days[-1])), 130
    )
    assert collect_sorted_tuples(activity_df) == [
        ("ads", days[0], day, 1) for day in days
    ]


def test_audience_split_treats_zero_as_valid_user_id(spark):
    feed = table(
        spark,
        "feed_actions",
        [make_event(0, "2023-01-01"), make_event(1, "2023-01-01")],
    )
    messages = table(
        spark,
        "message_actions",
        [make_event(0, "2023-01-01"), make_event(2, "2023-01-01")],
    )
    split = engagement.audience_split(
        aggregate_activity(app_events(feed, messages), "day")
    )
    assert collect_sorted_tuples(split) == [(date(2023, 1, 1), 1, 1, 1)]


def test_weekly_messages_groups_by_iso_year_and_week(spark):
    days = ["2023-01-01", "2023-01-02", "2023-01-08", "2023-12-28"]
    events = message_events(
        table(spark, "message_actions", [make_event(1, day) for day in days])
    )
    assert collect_sorted_tuples(
        engagement.weekly_messages(events), "iso_year", "iso_week", "wow"
    ) == [
        (2022, 52, None),
        (2023, 1, 2.0),
        (2023, 52, None),
    ]


def test_missing_day_does_not_shift_period_comparisons(spark):
    values = {date(2023, 1, 9): 30.0, date(2023, 1, 7): 1.0, date(2023, 1, 3): 20.0}
    rows = [("dau_both", day, value) for day, value in values.items()]
    series = make_df(spark, "metric string, period_start date, value double", rows)
    comparison_df = engagement.compare_with_prior_periods(series, date(2023, 1, 10))
    assert collect_sorted_tuples(comparison_df)[0] == (
        "dau_both",
        30.0,
        20.0,
        None,
        None,
        1.5,
    )


def test_rolling_mau_excludes_users_outside_window(spark):
    rows = [
        make_event(1, "2023-01-01"),
        make_event(2, "2023-01-30"),
        make_event(2, "2023-01-31"),
    ]
    assert collect_sorted_tuples(
        engagement.rolling_stickiness(make_feed_events(spark, rows)), "day", "mau"
    ) == [
        (date(2023, 1, 1), 1),
        (date(2023, 1, 30), 2),
        (date(2023, 1, 31), 1),
    ]


def test_value_on_band_boundary_does_not_alert(spark):
    history = [10, 12, 11, 13, 12, 11, 10]
    rows = [
        (str(x), k, value)
        for x in (4, 5, 18, 19)
        for k, value in enumerate([*history, x])
    ]
    alert_flags_df = with_alert_flags(make_df(spark, SERIES_SCHEMA, rows)).where(
        "is_alert OR lower_band IS NOT NULL"
    )
    assert collect_sorted_tuples(
        alert_flags_df, "value", "lower_band", "upper_band", "is_alert"
    ) == [(x, 4.5, 18.0, x in (4, 19)) for x in (4, 5, 18, 19)]


@pytest.mark.parametrize(
    "rule", [IqrBandConfig(), IqrBandConfig(1.5, 4), IqrBandConfig(0, 1)]
)
def test_centered_iqr_bands_match_pandas_rolling_windows(spark, rule):
    values = pd.Series(Random(1).choices(range(50), k=40))
    series = make_df(
        spark, SERIES_SCHEMA, [("m", k, value) for k, value in values.items()]
    )
    bands_df = with_iqr_bands(series, rule=rule, centered=True)
    q25, q75 = (
        values.rolling(rule.history, closed="left").quantile(p) for p in (0.25, 0.75)
    )
    margin = rule.width * (q75 - q25)
    raw_bounds = pd.concat([q25 - margin, q75 + margin], axis=1)
    expected = raw_bounds.rolling(rule.history, min_periods=1, center=True).mean()
    actual = np.array(
        collect_sorted_tuples(bands_df, "bucket_start", "lower_band", "upper_band"),
        dtype=float,
    )
    np.testing.assert_allclose(actual[:, 1:], expected)
