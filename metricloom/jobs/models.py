"""Train buyer models and persist their artifacts."""

import uuid
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame

from metricloom.functions.dates import DateRange
from metricloom.operators import buyer_models, rfm
from metricloom.operators.commerce import get_purchases_with_totals
from metricloom.session import checkpoint
from metricloom.sources import files
from metricloom.sources.tables import publish
from metricloom.sources.warehouse import ShopTables


def run_buyer_clustering(
    shop: ShopTables, dates: DateRange, seed: int, folder: str
) -> DataFrame:
    """Cluster the period's buyers, publish assignments and profiles, and return the assignments."""
    buyers_df = rfm.buyer_metrics(get_purchases_with_totals(*shop), dates)
    clustered_df = publish(
        buyer_models.cluster_buyers(buyers_df, seed), f"{folder}/buyers"
    )
    publish(rfm.metric_ranges(clustered_df, "cluster_id"), f"{folder}/cluster_profiles")
    return clustered_df


def run_repurchase_model(
    shop: ShopTables,
    cutoff: date,
    model_path: str,
    horizon_days: int = buyer_models.REPURCHASE_DAYS,
) -> DataFrame:
    """Predict each buyer's probability of repurchasing within ``horizon_days`` of ``cutoff``.

    Loads the model from ``model_path`` if it exists; otherwise trains one and saves it there. The
    training cutoff is one horizon earlier to prevent label leakage. The result also includes the
    ground-truth label ``bought_again``, based on the orders available so far.
    """
    spark = shop.orders.sparkSession
    purchases_df = checkpoint(get_purchases_with_totals(*shop).drop("order_id"))
    if files.exists(spark, model_path):
        model = LogisticRegressionModel.load(model_path)
    else:
        training_cutoff = cutoff - timedelta(days=horizon_days)
        model = buyer_models.fit_repurchase_model(
            buyer_models.label_repurchase_outcomes(
                purchases_df, training_cutoff, horizon_days
            )
        )
        model.save(staging_path := f"{model_path}.{uuid.uuid4().hex}")
        files.rename_atomically(spark, staging_path, model_path)
    buyers_df = buyer_models.label_repurchase_outcomes(
        purchases_df, cutoff, horizon_days
    )
    return buyer_models.with_repurchase_probability(buyers_df, model)
