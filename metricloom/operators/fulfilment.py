"""Order fulfilment funnel: drop-off and duration for each stage from purchase to delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.functions.dates import month_start
from metricloom.operators.commerce import UNDELIVERED_STATUSES
from metricloom.operators.distributions import exact_quantiles
from metricloom.operators.frames import build_struct_array
from metricloom.session import checkpoint

QUANTILES = {"median_hours": 50, "p90_hours": 90}


def _build_order_stages(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per order and stage. ``hours`` is null unless the stage started and ended."""
    purchased_at = F.col("order_purchase_timestamp")
    approved_at = F.col("order_approved_at")
    shipped_at = F.col("order_delivered_carrier_date")
    delivered_at = F.col("order_delivered_customer_date")
    is_delivery_late = F.to_date(delivered_at) > F.to_date(
        "order_estimated_delivery_date"
    )
    stages = [
        ("approval", purchased_at, approved_at, False),
        ("handover", approved_at, shipped_at, shipped_at > F.col("ship_by")),
        ("transit", shipped_at, delivered_at, is_delivery_late),
    ]
    stage_structs = build_struct_array(
        dict(zip(("stage", "start", "end", "is_late"), row)) for row in stages
    )
    deadlines = items.groupBy("order_id").agg(
        F.min("shipping_limit_date").alias("ship_by")
    )
    duration_seconds = (F.col("end") - F.col("start")).cast("decimal(24,6)")
    return (
        orders.filter(purchased_at.isNotNull())
        .join(deadlines, "order_id", "left")
        .select(
            month_start(purchased_at).alias("purchase_month"),
            F.col("order_status").isin(*UNDELIVERED_STATUSES).alias("given_up"),
            F.inline(stage_structs),
        )
        .withColumn("has_entered", F.col("start").isNotNull())
        .withColumn("hours", duration_seconds.cast("double") / 3600)
        .drop("start", "end")
    )


def fulfilment_by_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count entered, completed, lost and late orders per purchase month and stage.

    An order is lost in a stage if it entered but did not complete it and its status is in
    ``UNDELIVERED_STATUSES``. The exact duration quantiles exclude negative durations, which are
    counted as ``out_of_order``.
    """
    keys = ["purchase_month", "stage"]
    hours = F.col("hours")
    stages = checkpoint(_build_order_stages(orders, items))
    count_exprs = {
        "entered": F.count_if("has_entered"),
        "completed": F.count(hours),
        "lost": F.count_if(F.col("has_entered") & hours.isNull() & F.col("given_up")),
        "out_of_order": F.count_if(hours < 0),
    }
    late_count = F.count_if(hours.isNotNull() & F.col("is_late")).alias("late")
    funnel = stages.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()], late_count
    )
    quantile_exprs = [
        F.max(F.when(F.col("pct") == pct, F.col("interpolated"))).alias(name)
        for name, pct in QUANTILES.items()
    ]
    quantiles = exact_quantiles(
        stages.filter(hours >= 0), "hours", QUANTILES.values(), keys
    )
    durations = quantiles.groupBy(*keys).agg(*quantile_exprs)
    return funnel.join(durations, keys, "left").select(
        *keys, *count_exprs, *QUANTILES, "late"
    )
