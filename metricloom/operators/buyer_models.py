"""Spark MLlib models trained on buyers' recency, frequency and monetary (RFM) metrics."""

from datetime import date, timedelta
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.dates import elapsed_days, timestamp_ntz_literal
from metricloom.functions.numbers import total
from metricloom.operators.frames import create_literal_df, union_by_name
from metricloom.operators.rfm import METRICS
from metricloom.session import checkpoint, run_concurrently

POINTS_PER_TASK = 100_000
MIN_TASKS = 4
REPURCHASE_DAYS = 90

# Round training costs so that runs differing only in summation order tie and the first is selected.
COST_PLACES = 6


def _non_negative_spend() -> Column:
    return F.greatest("monetary", F.lit(0))


def _build_features(*extra_features: Column) -> Column:
    """Build the feature vector, log-scaling frequency and spend so one reseller cannot dominate the fit."""
    return array_to_vector(
        F.array(
            "recency",
            F.log1p("frequency"),
            F.log1p(_non_negative_spend()),
            *extra_features,
        )
    )


def _with_repurchase_features(buyers: DataFrame) -> DataFrame:
    """Add ``features``, including log recency because repurchase probability decays fast, then slowly."""
    return buyers.withColumn("features", _build_features(F.log1p("recency")))


def _deduplicate_with_weights(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct rows, with occurrence counts as ``weight``, and the distinct row count.

    MLlib results depend on partitioning and row order. Repartitioning and sorting by exact column
    values makes runs reproducible regardless of the input partitioning.
    """
    weighted = checkpoint(df.groupBy(*df.columns).agg(F.count("*").alias("weight")))
    n_rows = weighted.count()
    n_partitions = max(n_rows // POINTS_PER_TASK, MIN_TASKS)
    repartitioned = weighted.repartition(
        n_partitions, *df.columns
    ).sortWithinPartitions(*df.columns)
    return checkpoint(repartitioned), n_rows


def cluster_buyers(
    buyers: DataFrame, seed: int, n_clusters: int = 5, n_init: int = 8
) -> DataFrame:
    """Add a ``cluster_id`` from k-means on the buyers' standardized RFM metrics.

    k-means can converge to a poor local optimum, so the best of ``n_init`` runs is used. Cluster
    ids follow centroid order, with the most recent buyers first.
    """
    buyers = checkpoint(buyers)
    points, n_points = _deduplicate_with_weights(
        buyers.select(*METRICS).withColumn("monetary", _non_negative_spend())
    )
    k = min(n_points, n_clusters)
    if k < 2:
        return buyers.withColumn("cluster_id", F.lit(0))

    scaler = StandardScaler(inputCol="unscaled", outputCol="features", withMean=True)
    scaler_model = scaler.fit(buyers.withColumn("unscaled", _build_features()))

    def standardize(df: DataFrame) -> DataFrame:
        return scaler_model.transform(df.withColumn("unscaled", _build_features()))

    def fit_kmeans(run_index: int) -> KMeansModel:
        # MLlib fails if initialization finds fewer than k points, which the default two steps can do.
        kmeans = KMeans(
            k=k, initSteps=k, seed=seed + run_index, weightCol="weight", tol=0.01
        )
        return kmeans.fit(standardize(points))

    models = run_concurrently(
        buyers.sparkSession, [partial(fit_kmeans, i) for i in range(n_init)]
    )
    best_model = min(
        models,
        key=lambda model: round(model.summary.trainingCost / n_points, COST_PLACES),
    )

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions = best_model.transform(standardize(buyers))
    return predictions.select(
        *buyers.columns, cluster_ids[F.col("prediction")].alias("cluster_id")
    )


def label_repurchase_outcomes(
    purchases_with_totals: DataFrame, cutoff: date, horizon_days: int = REPURCHASE_DAYS
) -> DataFrame:
    """Compute each buyer's RFM metrics as of ``cutoff`` and a ``bought_again`` label for the horizon."""
    purchased_at = F.col("purchased_at")
    before_cutoff = purchased_at < timestamp_ntz_literal(cutoff)
    return (
        purchases_with_totals.filter(
            purchased_at < timestamp_ntz_literal(cutoff + timedelta(days=horizon_days))
        )
        .groupBy("customer_unique_id")
        .agg(
            elapsed_days(
                timestamp_ntz_literal(cutoff),
                F.max(F.when(before_cutoff, purchased_at)),
            ).alias("recency"),
            F.count_if(before_cutoff).alias("frequency"),
            total(F.when(before_cutoff, F.col("order_total"))).alias("monetary"),
            F.bool_or(~before_cutoff).alias("bought_again"),
        )
        .filter(F.col("frequency") > 0)
    )


def fit_repurchase_model(outcomes: DataFrame) -> LogisticRegressionModel:
    """Fit a lightly regularized logistic regression of ``bought_again`` on the RFM metrics.

    As in Laplace smoothing, one neutral example per class acts as a prior. This keeps the model
    well defined when the training data is empty or contains only one class.
    """
    examples = outcomes.select(
        *METRICS, F.col("bought_again").cast("double").alias("label")
    )
    prior_rows = [{**dict.fromkeys(METRICS, 0), "label": label} for label in (0.0, 1.0)]
    points, _ = _deduplicate_with_weights(
        union_by_name([examples, create_literal_df(outcomes.sparkSession, prior_rows)])
    )
    regression = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=30)
    return regression.fit(_with_repurchase_features(points))


def with_repurchase_probability(
    buyers: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Add each buyer's predicted repurchase ``probability``."""
    probability = vector_to_array(F.col("probability"))[1]
    predictions = model.transform(_with_repurchase_features(buyers))
    return predictions.select(*buyers.columns, probability.alias("probability"))
