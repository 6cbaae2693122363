"""Test estimates against their error bounds and evaluate models on held-out data."""

import math
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from metricloom.functions.dates import DateRange, timestamp_ntz_literal
from metricloom.jobs.models import run_buyer_clustering, run_repurchase_model
from metricloom.jobs.reports import publish_audience_sketches
from metricloom.operators import buyer_models, sketches
from metricloom.operators.commerce import get_purchases_with_totals
from metricloom.plans import engagement, engagement_sql, segments, segments_sql, streams
from metricloom.plans.settings import REPURCHASE_CUTOFF, RFM_YEAR
from metricloom.plans.shared_sql import FEED_CTE, PURCHASES_CTE, MESSAGES_CTE
from metricloom.sources.tables import read_published
from metricloom.sources.warehouse import read_shop
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    collect_dicts,
    query_duckdb,
    collect_sorted_tuples,
)

BUYERS_SCHEMA = (
    "customer_unique_id string, recency int, frequency long, monetary decimal(28,2)"
)


def assert_close_count(estimate, exact):
    assert estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank()
    positives = sum(labels)
    u_statistic = ranks[list(labels)].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def standardize_features(buyers):
    raw = [[b["recency"], b["frequency"], max(float(b["monetary"]), 0)] for b in buyers]
    points = np.array(raw, dtype=float)
    points[:, 1:] = np.log1p(points[:, 1:])
    return (points - points.mean(axis=0)) / points.std(axis=0)


def distances_to_centroids(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_known_cost(points):
    """Return the lowest k-means cost across many restarts of Lloyd's algorithm."""
    random, costs = np.random.default_rng(0), []
    for _ in range(150):
        centroids = [random.choice(points)]
        for _ in range(4):
            min_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids.append(
                random.choice(points, p=min_distances / min_distances.sum())
            )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        for _ in range(25):
            distances = distances_to_centroids(points, distances.argmin(axis=1))
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_approx_rolling_audience_is_close_to_exact_counts(spark, data_dir):
    rows = engagement.approx_rolling_audience(spark, data_dir).collect()
    estimates = {row.day: row for row in rows}
    monthly = query_duckdb(data_dir, engagement_sql.STICKINESS_ROLLING)
    weekly = query_duckdb(
        data_dir, engagement_sql.STICKINESS_ROLLING.replace("day - 29", "day - 6")
    )
    assert estimates.keys() == {row["day"] for row in monthly}
    for row in monthly:
        estimate = estimates[row["day"]]
        assert_close_count(estimate.dau, row["dau"])
        assert_close_count(estimate.mau, row["mau"])
        assert estimate.stickiness == estimate.dau / estimate.mau
    for row in weekly:
        assert_close_count(estimates[row["day"]].wau, row["mau"])


def test_stored_sketches_stay_small_and_support_any_date_range(spark, tmp_path):
    day_offset = F.make_dt_interval(F.floor(F.col("id") / 300_000))
    feed = spark.range(900_000).select(
        (F.col("id") % 400_000 * 2**33).alias("user_id"),
        (timestamp_ntz_literal(date(2023, 1, 1)) + day_offset).alias("time"),
        F.lit("view").alias("action"),
    )
    publish_audience_sketches(feed, str(tmp_path))
    stored = read_published(spark, f"{tmp_path}/sketches")
    assert stored.agg(F.max(F.length("sketch"))).first()[0] < 17_000
    for last_day, users in [(1, 300_000), (3, 400_000)]:
        dates = DateRange(date(2023, 1, 1), date(2023, 1, last_day))
        assert_close_count(
            sketches.estimate_audience(stored, dates).first().users, users
        )


def test_streaming_user_estimates_are_close_and_action_counts_exact(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        f"""WITH {FEED_CTE}, {MESSAGES_CTE}
        SELECT service, bucket_start, count(*) AS actions, count(DISTINCT user_id) AS users
        FROM (SELECT 'feed' AS service, bucket_start, user_id FROM feed
              UNION ALL SELECT 'messages', bucket_start, user_id FROM sent)
        GROUP BY ALL ORDER BY ALL""",
    )
    estimated = collect_sorted_tuples(
        streams.approx_stream_bucket_users(spark, data_dir)
    )
    assert [row[:3] for row in estimated] == [tuple(row.values())[:3] for row in exact]
    for (_, _, actions, users), row in zip(estimated, exact):
        assert users <= actions
        assert_close_count(users, row["users"])


def test_approx_quintiles_are_within_half_a_percentile(spark, data_dir):
    buyers = query_duckdb(data_dir, segments_sql.RFM_METRICS)
    cut_points = segments.approx_rfm_quintiles(spark, data_dir).collect()
    assert len(cut_points) == (12 if buyers else 0)
    for metric, pct, count, cut_point in cut_points:
        values = sorted(float(buyer[metric]) for buyer in buyers)
        lower_index = math.floor((count - 1) * (pct - 0.5) / 100)
        upper_index = math.ceil((count - 1) * (pct + 0.5) / 100)
        assert (
            count == len(values)
            and values[lower_index] <= cut_point <= values[upper_index]
        )


def test_clustering_cost_is_close_to_best_known(spark, data_dir):
    clustered = collect_dicts(segments.rfm_clusters(spark, data_dir))
    labels = np.array([buyer.pop("cluster_id") for buyer in clustered])
    assert_same_rows(clustered, query_duckdb(data_dir, segments_sql.RFM_METRICS))
    if clustered:
        points = standardize_features(clustered)
        distances = distances_to_centroids(points, labels)
        assert set(labels) == set(range(5))
        assert (distances.argmin(axis=1) == labels).mean() >= 0.95
        assert distances[
            np.arange(len(labels)), labels
        ].sum() <= 1.15 * best_known_cost(points)


def test_clustering_is_independent_of_partitioning_and_publishes_profiles(
    spark, odd_dir, tmp_path
):
    shop = read_shop(spark, odd_dir)
    repartitioned = shop._replace(
        orders=shop.orders.repartition(5), items=shop.items.repartition(3)
    )
    first = run_buyer_clustering(shop, RFM_YEAR, 1, f"{tmp_path}/first")
    second = run_buyer_clustering(repartitioned, RFM_YEAR, 1, f"{tmp_path}/again")
    assert collect_sorted_tuples(first) == collect_sorted_tuples(second)
    profiles = read_published(spark, f"{tmp_path}/first/cluster_profiles")
    assert collect_sorted_tuples(
        profiles, "cluster_id", "buyers"
    ) == collect_sorted_tuples(first.groupBy("cluster_id").count())


@pytest.mark.parametrize("recencies", [[3], [3, 3, 3], [3, 9, 3, 9]])
def test_fewer_distinct_buyers_than_clusters(spark, recencies):
    rows = [
        (f"p{number}", days, 1, Decimal("0.10"))
        for number, days in enumerate(recencies)
    ]
    clustered = buyer_models.cluster_buyers(make_df(spark, BUYERS_SCHEMA, rows), seed=1)
    expected = [(days, int(days > 3)) for days in sorted(recencies)]
    assert collect_sorted_tuples(clustered, "recency", "cluster_id") == expected


def test_repurchase_model_scores_every_buyer_before_cutoff(spark, data_dir):
    scored = collect_dicts(segments.repurchase_model(spark, data_dir))
    assert all(0 <= buyer.pop("probability") <= 1 for buyer in scored)
    expected_sql = f"""WITH {PURCHASES_CTE}
        SELECT customer_unique_id, count(*) FILTER (purchased_at < '2018-01-01') AS purchases,
               min(date_sub('day', purchased_at, TIMESTAMP '2018-01-01'))
                   FILTER (purchased_at < '2018-01-01') AS recency,
               bool_or(purchased_at >= '2018-01-01' AND purchased_at < '2018-04-01') AS bought_again
        FROM purchases GROUP BY ALL HAVING min(purchased_at) < '2018-01-01'"""
    assert_same_rows(scored, query_duckdb(data_dir, expected_sql))


def test_repurchase_model_generalizes_to_later_period(spark):
    random, rows = Random(4), []
    for buyer in range(3000):
        time = at("2016-06-01") + timedelta(days=random.uniform(0, 660))
        repurchase_prob = random.choice([0.1, 0.1, 0.85])
        while (
            not rows or rows[-1][0] != str(buyer) or random.random() < repurchase_prob
        ):
            rows.append(
                (str(buyer), time, random.choice([Decimal(20), Decimal(-1), None]))
            )
            time += timedelta(days=random.expovariate(1 / 60))
    schema = "customer_unique_id string, purchased_at timestamp_ntz, order_total decimal(28,2)"
    purchases = make_df(spark, schema, rows)
    train_df = buyer_models.label_repurchase_outcomes(purchases, date(2017, 10, 3))
    test_df = buyer_models.label_repurchase_outcomes(purchases, date(2018, 1, 1))
    model = buyer_models.fit_repurchase_model(train_df)
    scored = pd.DataFrame(
        collect_dicts(buyer_models.with_repurchase_probability(test_df, model))
    )
    baseline_auc = area_under_curve(-scored.recency, scored.bought_again)
    assert area_under_curve(scored.probability, scored.bought_again) > baseline_auc
    assert abs(scored.probability.mean() - scored.bought_again.mean()) < 0.05


def test_future_orders_do_not_leak_into_predictions_and_model_reloads(
    spark, odd_dir, tmp_path
):
    shop = read_shop(spark, odd_dir)
    orders_before_cutoff = shop.orders.where(
        F.col("order_purchase_timestamp") < timestamp_ntz_literal(REPURCHASE_CUTOFF)
    )
    full_predictions = run_repurchase_model(shop, REPURCHASE_CUTOFF, f"{tmp_path}/full")
    shop_at_cutoff = shop._replace(orders=orders_before_cutoff)
    cutoff_predictions = run_repurchase_model(
        shop_at_cutoff, REPURCHASE_CUTOFF, f"{tmp_path}/blind"
    )
    assert collect_sorted_tuples(
        full_predictions.drop("bought_again")
    ) == collect_sorted_tuples(cutoff_predictions.drop("bought_again"))

    buyers = buyer_models.label_repurchase_outcomes(
        get_purchases_with_totals(*shop), REPURCHASE_CUTOFF
    )
    model = LogisticRegressionModel.load(f"{tmp_path}/full")
    assert collect_sorted_tuples(
        buyer_models.with_repurchase_probability(buyers, model)
    ) == collect_sorted_tuples(full_predictions)
