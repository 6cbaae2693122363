"""RFM segmentation: scoring buyers by recency, frequency and monetary value."""

from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.dates import DateRange, elapsed_days
from metricloom.functions.numbers import MONEY_TYPE, total, truncated_percent
from metricloom.operators.distributions import exact_quantiles
from metricloom.session import checkpoint, run_concurrently

METRICS = ("recency", "frequency", "monetary")
QUINTILES = (20, 40, 60, 80)
HORIZON_DAYS = 365
ABSENT = "absent"

# Maps a regex on the concatenated r and f scores to a marketing segment.
SEGMENTS = {
    "[1-2][1-2]": "hibernating",
    "[1-2][3-4]": "at risk",
    "[1-2]5": "can't lose",
    "3[1-2]": "about to sleep",
    "33": "need attention",
    "[3-4][4-5]": "loyal customers",
    "41": "promising",
    "51": "new customers",
    "[4-5][2-3]": "potential loyalists",
    "5[4-5]": "champions",
}


def buyer_metrics(
    purchases_with_totals: DataFrame,
    dates: DateRange,
    horizon_days: int = HORIZON_DAYS,
    stored: bool = False,
) -> DataFrame:
    """Compute each buyer's RFM metrics from the period's purchases that have items.

    The anchor time is 24 hours after the period's last purchase. Recency is the number of whole
    days from the buyer's last purchase to the anchor. Frequency and monetary are the count and
    total value of their purchases within ``horizon_days`` of the anchor. The purchases are read
    twice, so they are checkpointed unless ``stored`` indicates they are already materialized.
    """
    purchased_at = F.col("purchased_at")
    anchor = F.col("anchor")
    purchases = purchases_with_totals.select(
        "customer_unique_id", purchased_at, "order_total"
    )
    period_purchases = purchases.filter(
        dates.contains(purchased_at) & F.col("order_total").isNotNull()
    )
    period_purchases = period_purchases if stored else checkpoint(period_purchases)
    last_purchased_at = period_purchases.agg(F.max(purchased_at)).scalar()
    in_horizon = purchased_at >= anchor - timedelta(days=horizon_days)
    return (
        period_purchases.withColumn("anchor", last_purchased_at + timedelta(days=1))
        .groupBy("customer_unique_id")
        .agg(
            F.min(elapsed_days(anchor, purchased_at)).alias("recency"),
            F.count_if(in_horizon).alias("frequency"),
            total(F.when(in_horizon, F.col("order_total")))
            .cast(MONEY_TYPE)
            .alias("monetary"),
        )
    )


def _unpivot_rfm_metrics(buyers: DataFrame) -> DataFrame:
    decimal_metrics = buyers.select(
        *[F.col(metric).cast(MONEY_TYPE) for metric in METRICS]
    )
    return decimal_metrics.unpivot([], list(METRICS), "metric", "value")


def _quintiles(buyers: DataFrame) -> DataFrame:
    return exact_quantiles(
        _unpivot_rfm_metrics(buyers), "value", QUINTILES, by=["metric"]
    )


def compute_quintile_boundaries(buyers: DataFrame) -> DataFrame:
    """Compute each metric's exact quintile boundaries using linear interpolation."""
    return _quintiles(buyers).select(
        "metric", "pct", F.col("interpolated").alias("cut")
    )


def estimate_quintile_boundaries(
    buyers: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate quintile boundaries with a relative rank error of at most ``1 / accuracy``."""
    fractions = [pct / 100 for pct in QUINTILES]
    estimates = [
        F.percentile_approx(F.col(metric).cast("double"), fractions, accuracy).alias(
            metric
        )
        for metric in METRICS
    ]
    return (
        buyers.agg(F.count("*").alias("buyers"), *estimates)
        .unpivot("buyers", list(METRICS), "metric", "cuts")
        .select("metric", "buyers", F.posexplode("cuts").alias("index", "cut"))
        .select(
            "metric",
            F.lit(list(QUINTILES))[F.col("index")].alias("pct"),
            "buyers",
            "cut",
        )
    )


def score_buyers(
    buyers: DataFrame, segments: Mapping[str, str] = SEGMENTS
) -> DataFrame:
    """Add ``r``, ``f`` and ``m`` scores from 1 to 5, the combined ``rfm_score`` and ``segment``.

    A score changes by one for each quintile boundary strictly below the value, so tied values get
    the same score even if that makes the buckets uneven.
    """
    buyers = checkpoint(buyers)
    # No buyer's value lies between an interpolated boundary and its lower data point. Comparing
    # against that point gives the same scores and avoids rounding error.
    quintile_rows = _quintiles(buyers).select("metric", "lower").collect()

    def count_boundaries_below(metric: str) -> Column:
        bounds = [row.lower for row in quintile_rows if row.metric == metric]
        return sum(((F.col(metric) > bound).cast("int") for bound in bounds), F.lit(0))

    rf_score = F.substring("rfm_score", 1, 2)
    segment = F.coalesce(
        *[F.when(rf_score.rlike(pattern), name) for pattern, name in segments.items()]
    )
    return (
        buyers.withColumns(
            {
                "r": 5 - count_boundaries_below("recency"),
                "f": 1 + count_boundaries_below("frequency"),
                "m": 1 + count_boundaries_below("monetary"),
            }
        )
        .withColumn(
            "rfm_score",
            (F.col("r") * 100 + F.col("f") * 10 + F.col("m")).cast("string"),
        )
        .withColumn("segment", segment)
    )


def _count_buyers(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("buyers"))


def _is_largest(*partition_cols: str) -> Column:
    return F.col("buyers") == F.max("buyers").over(Window.partitionBy(*partition_cols))


def score_distribution(scored_buyers: DataFrame) -> DataFrame:
    """Compute the distribution of buyers by recency score and by frequency score."""
    scores = scored_buyers.unpivot([], ["r", "f"], "dimension", "score")
    total_buyers = F.sum("buyers").over(Window.partitionBy("dimension"))
    return _count_buyers(scores, "dimension", "score").withColumns(
        {
            "pct": truncated_percent(F.col("buyers"), total_buyers),
            "is_largest": _is_largest("dimension"),
        }
    )


def monetary_grid(scored_buyers: DataFrame) -> DataFrame:
    """Count buyers by monetary score within each pair of ``r`` and ``f``."""
    return _count_buyers(scored_buyers, "r", "f", "m").withColumn(
        "is_largest", _is_largest("r", "f")
    )


def segment_sizes(scored_buyers: DataFrame) -> DataFrame:
    """Count buyers in each non-empty segment and add a chart label such as ``1,234 (38%)``."""
    sizes = _count_buyers(scored_buyers, "segment").agg(
        F.sum("buyers").alias("all_buyers"),
        F.collect_list(F.struct("segment", "buyers")).alias("one_per_segment"),
    )
    return (
        sizes.select("all_buyers", F.inline("one_per_segment"))
        .withColumn("pct", truncated_percent(F.col("buyers"), F.col("all_buyers")))
        .withColumn("label", F.format_string("%,d (%d%%)", "buyers", "pct"))
        .drop("all_buyers")
    )


def metric_ranges(buyers: DataFrame, by: str) -> DataFrame:
    """Return each group's buyer count and the minimum and maximum of every metric."""
    min_max_exprs = [
        agg_func(metric).alias(f"{metric}_{name}")
        for metric in METRICS
        for name, agg_func in (("min", F.min), ("max", F.max))
    ]
    return buyers.groupBy(by).agg(F.count("*").alias("buyers"), *min_max_exprs)


def segment_migration(
    purchases_with_totals: DataFrame, from_period: DateRange, to_period: DateRange
) -> DataFrame:
    """Count buyers per segment transition between two periods.

    Each period is scored independently. A buyer with no purchase in a period is marked ``absent``.
    """
    in_either_period = from_period.contains("purchased_at") | to_period.contains(
        "purchased_at"
    )
    purchases = checkpoint(
        purchases_with_totals.filter(in_either_period).drop("order_id")
    )

    def assign_segments(dates: DateRange, output_col: str) -> DataFrame:
        scored_buyers = score_buyers(buyer_metrics(purchases, dates))
        return scored_buyers.select(
            "customer_unique_id", F.col("segment").alias(output_col)
        )

    from_segments, to_segments = run_concurrently(
        purchases.sparkSession,
        [
            partial(assign_segments, from_period, "from_segment"),
            partial(assign_segments, to_period, "to_segment"),
        ],
    )
    transitions = from_segments.join(to_segments, "customer_unique_id", "full").fillna(
        ABSENT
    )
    from_segment_size = F.sum("buyers").over(Window.partitionBy("from_segment"))
    return _count_buyers(transitions, "from_segment", "to_segment").withColumn(
        "share", F.col("buyers") / from_segment_size
    )
