"""Cohort and retention queries for app users and buyers."""

from pyspark.sql import DataFrame, SparkSession

from metricloom.jobs.app_studies import run_retention_study
from metricloom.operators import commerce, retention
from metricloom.operators.events import feed_events
from metricloom.plans.settings import AB_WEEK, GROUPS, RFM_YEAR, RUN_TIME, SOURCES
from metricloom.session import new_work_dir
from metricloom.sources.warehouse import read_feed, read_shop


def source_retention_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the retention curves of paid and organic users differ."""
    work_dir = new_work_dir(spark, "retention-study")
    return run_retention_study(read_feed(spark, data_dir), RUN_TIME, SOURCES, work_dir)


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new paid and organic users per day."""
    return retention.cohort_sizes(feed_events(read_feed(spark, data_dir)), SOURCES)


def weekly_audience_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lapsed feed users per week."""
    return retention.weekly_audience_flow(
        feed_events(read_feed(spark, data_dir)), RUN_TIME
    )


def daily_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users per source and cohort, for cohorts from the last 20 days."""
    return retention.daily_cohort_activity(
        feed_events(read_feed(spark, data_dir)), RUN_TIME
    )


def daily_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for recent paid and organic cohorts."""
    return retention.daily_retention(
        feed_events(read_feed(spark, data_dir)), RUN_TIME, SOURCES
    )


def daily_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape daily retention into a matrix for a heat map."""
    return retention.daily_retention_matrix(daily_retention(spark, data_dir))


def median_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median retention curve for each source."""
    return retention.median_curves(daily_retention(spark, data_dir))


def experiment_group_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily post-experiment retention for each experiment group."""
    events = feed_events(read_feed(spark, data_dir))
    return retention.retention_after_experiment(events, AB_WEEK, GROUPS)


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by first purchase month."""
    shop = read_shop(spark, data_dir)
    return retention.monthly_retention(commerce.purchases(shop.orders, shop.customers))


def monthly_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape monthly buyer retention into a matrix for a heat map."""
    return retention.monthly_retention_matrix(monthly_cohort_retention(spark, data_dir))


def best_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cohort with the highest month-3 retention, overall and within the study year."""
    scopes = {"all": None, str(RFM_YEAR.first.year): RFM_YEAR}
    return retention.find_best_cohorts(
        monthly_cohort_retention(spark, data_dir), scopes
    )


def cohort_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per buyer for each monthly cohort, by month offset."""
    return retention.cohort_revenue(
        commerce.get_purchases_with_totals(*read_shop(spark, data_dir))
    )
