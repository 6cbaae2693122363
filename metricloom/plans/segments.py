"""Queries that score, segment and model the shop's buyers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.jobs.models import run_buyer_clustering, run_repurchase_model
from metricloom.operators import rfm
from metricloom.operators.commerce import get_purchases_with_totals
from metricloom.plans.settings import LATER_RFM_YEAR, REPURCHASE_CUTOFF, RFM_YEAR, SEED
from metricloom.session import new_work_dir
from metricloom.sources.warehouse import read_shop


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary value (RFM) for the study year."""
    return rfm.buyer_metrics(
        get_purchases_with_totals(*read_shop(spark, data_dir)), RFM_YEAR
    )


def rfm_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quintile boundaries for each RFM metric."""
    return rfm.compute_quintile_boundaries(rfm_metrics(spark, data_dir))


def approx_rfm_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quintile boundaries for each RFM metric without a full sort."""
    return rfm.estimate_quintile_boundaries(rfm_metrics(spark, data_dir))


def rfm_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign RFM scores and a marketing segment to each buyer in the study year."""
    return rfm.score_buyers(rfm_metrics(spark, data_dir))


def rfm_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of buyers' recency and frequency scores."""
    return rfm.score_distribution(rfm_segmentation(spark, data_dir))


def rfm_monetary_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monetary score distribution for each pair of recency and frequency scores."""
    return rfm.monetary_grid(rfm_segmentation(spark, data_dir))


def rfm_segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number and percentage of buyers in each segment."""
    return rfm.segment_sizes(rfm_segmentation(spark, data_dir))


def rfm_segment_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's minimum and maximum per three-digit RFM score."""
    return rfm.metric_ranges(rfm_segmentation(spark, data_dir), "rfm_score")


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers' transitions between segments over six months."""
    purchases = get_purchases_with_totals(*read_shop(spark, data_dir))
    return rfm.segment_migration(purchases, RFM_YEAR, LATER_RFM_YEAR)


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a clustering model and assign each buyer in the study year to one of five clusters."""
    work_dir = new_work_dir(spark, "buyer-clusters")
    return run_buyer_clustering(read_shop(spark, data_dir), RFM_YEAR, SEED, work_dir)


def repurchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's predicted 90-day repurchase probability and actual outcome."""
    model_path = new_work_dir(spark, "repurchase-model")
    predictions = run_repurchase_model(
        read_shop(spark, data_dir), REPURCHASE_CUTOFF, model_path
    )
    purchases = F.col("frequency").alias("purchases")
    return predictions.select(
        "customer_unique_id", purchases, "recency", "bought_again", "probability"
    )
