"""Tests for query plan properties that affect scalability on a cluster."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from metricloom.cli import main
from metricloom.functions.dates import get_lookback_range
from metricloom.jobs import reports
from metricloom.operators import commerce, frames
from metricloom.operators.ranking import with_midranks
from metricloom.plans import engagement, experiments, monitoring, retention
from metricloom.plans.settings import AB_WEEK
from metricloom.session import checkpoint, get_shared_dir
from metricloom.sources.schemas import LOGS
from metricloom.sources.tables import publish
from metricloom.sources.warehouse import table_path
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    get_final_plan,
    collect_dicts,
    session_settings,
)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_final_plan(experiments.user_ctr(spark, sample_dir))
    match = re.search(r"PushedFilters: (.*), ReadSchema: (.*)", plan)
    assert (
        "GreaterThanOrEqual(time,2022-11-02T00:00)" in match[1]
        and "In(exp_group" in match[1]
    )
    assert "source" not in match[2] and "received_at" not in match[2]


@pytest.mark.parametrize(
    "query",
    [
        retention.daily_retention,
        engagement.stickiness_rolling,
        engagement.stickiness_all_time,
        experiments.smoothed_ctr,
        experiments.linearized_likes,
        experiments.bootstrap_summary,
        experiments.cumulative_daily_welch_test,
        experiments.experiment_group_balance,
    ],
)
def test_query_scans_log_once(spark, sample_dir, query):
    assert get_final_plan(query(spark, sample_dir)).count("FileScan") == 1


@pytest.mark.parametrize(
    "query",
    [
        engagement.app_digest,
        engagement.daily_app_report,
        engagement.publish_chart_series,
    ],
)
def test_app_report_scans_each_log_once(spark, sample_dir, monkeypatch, query):
    plans = []

    def publish_spy(df, *args, **kwargs):
        plans.append(get_final_plan(df))
        return publish(df, *args, **kwargs)

    monkeypatch.setattr(reports, "publish", publish_spy)
    plans.append(get_final_plan(query(spark, sample_dir)))
    assert sorted(
        re.findall(r"FileScan .*/(\w+_actions)\.parquet", "".join(plans))
    ) == list(LOGS)


def test_bootstrap_repartitions_to_default_parallelism(spark, sample_dir):
    plan = get_final_plan(experiments.poisson_bootstrap(spark, sample_dir))
    assert f", {spark.sparkContext.defaultParallelism}), REPARTITION_BY_NUM" in plan


@pytest.fixture(scope="module")
def two_readable_weeks(spark, odd_dir, empty_dir, tmp_path_factory):
    """Store both logs partitioned by date, corrupting days outside the A/B week and lookback."""
    warehouse_dir = tmp_path_factory.mktemp("by-day")
    for log in LOGS:
        dir_args = [f"--data={odd_dir}", f"--out={warehouse_dir}"]
        main(
            [
                "load-delivery",
                log,
                table_path(empty_dir, log),
                "--delivery=1",
                *dir_args,
            ]
        )
    readable_partitions = {
        f"day={day}"
        for day in AB_WEEK.days() + get_lookback_range(date(2023, 1, 11), 8).days()
    }
    for path in warehouse_dir.rglob("*.parquet"):
        if path.parent.name not in readable_partitions:
            # Deliberately corrupt the file so that any read of this partition fails.
            path.write_bytes(b"unreadable")
    return str(warehouse_dir)


@pytest.mark.parametrize(
    "query",
    [
        experiments.user_ctr,
        experiments.messaging_guardrail_test,
        engagement.daily_feed_report,
        engagement.warehouse_sql_extract,
        monitoring.quarter_hour_alert_run,
        monitoring.zero_filled_slice_alerts,
    ],
)
def test_query_prunes_date_partitions(spark, odd_dir, two_readable_weeks, query):
    assert_same_rows(
        collect_dicts(query(spark, two_readable_weeks)),
        collect_dicts(query(spark, odd_dir)),
    )


def test_shop_joins_split_skewed_partitions(spark):
    unique_key = F.col("id").cast("string")
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    base_df = spark.range(0, 90_000, 1, 8).withColumns(
        {
            "order_status": F.lit("delivered"),
            "order_purchase_timestamp": F.timestamp_seconds(F.hash("id")).cast(
                "timestamp_ntz"
            ),
            "customer_unique_id": unique_key,
            "product_id": F.md5(unique_key),
            "price": F.lit(1),
        }
    )
    orders = base_df.withColumns(
        {"order_id": F.md5(unique_key), "customer_id": skewed_key.cast("string")}
    )
    orders = orders.drop("customer_unique_id", "product_id")
    customers = base_df.select(unique_key.alias("customer_id"), "customer_unique_id")
    items = base_df.select(
        F.md5(skewed_key.cast("string")).alias("order_id"), "product_id", "price"
    )
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        for result in [
            commerce.get_purchases_with_totals(orders, customers, items),
            commerce.order_facts(orders, customers, items),
            commerce.undelivered_orders(orders, customers, ["delivered"]),
            commerce.top_product_weekdays(orders, items),
        ]:
            assert "skew=true" in get_final_plan(result)


def test_midrank_join_splits_skewed_partitions(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    ctr = F.when(F.col("id") % 3 == 0, 0.0).otherwise(1 / F.col("id")).alias("ctr")
    users = spark.range(0, 90_000, 1, 8).select(F.xxhash64("id").alias("user_id"), ctr)
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        assert "skew=true" in get_final_plan(with_midranks(users, "ctr"))


def test_checkpoint_writes_to_shared_dir(spark):
    df = checkpoint(spark.range(10))
    checkpoint_path = df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    assert get_shared_dir(spark).removeprefix("file:") in checkpoint_path


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
