"""Command-line interface for ad hoc analysis and scheduled reports."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from metricloom.functions.dates import DateRange
from metricloom.jobs import app_studies, loads, models, reports, streams
from metricloom.jobs.merges import OrderTable, merge_user_activity
from metricloom.jobs.shop_study import run_shop_study, run_shop_study_on_files
from metricloom.operators.events import app_events
from metricloom.operators.experiments import Pair
from metricloom.plans.catalog import all_queries
from metricloom.plans.settings import SEED, SOURCES
from metricloom.session import build_session
from metricloom.sources.schemas import LOGS
from metricloom.sources.tables import publish
from metricloom.sources.warehouse import (
    read_exports,
    read_feed,
    read_logs,
    read_shop,
    read_table,
    run_sql,
)

STREAMS = {
    "bucket-metrics": streams.bucket_metrics,
    "bucket-estimates": streams.bucket_estimates,
    "daily-activity": streams.daily_activity,
    "cohort-sizes": streams.cohort_sizes,
    "closed-buckets": streams.closed_buckets,
    "anomaly-alerts": streams.anomaly_alerts,
}

Arguments = argparse.Namespace


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp as a naive UTC datetime. Schedulers often include a UTC offset."""
    value = datetime.fromisoformat(text)
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


OPTIONS = {
    "name": {
        "choices": list(all_queries()),
        "metavar": "NAME",
        "help": "a name from `list`",
    },
    "statement": {"help": "Spark SQL text, with parameters written :name"},
    "log": {"choices": LOGS},
    "job": {"choices": list(STREAMS)},
    **dict.fromkeys(
        ["customers", "orders", "items"], {"help": "a CSV file or a folder of them"}
    ),
    "--data": {"required": True, "help": "the folder with the input tables"},
    "--user-days": {
        "help": "a folder of `merge-user-days` to bring up to date and report from"
    },
    "--fold": {
        "action": "store_true",
        "help": "then rewrite the table, which speeds up reads",
    },
    "--cutoff": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the day to predict from",
    },
    "files": {"help": "the delivered Parquet file or folder"},
    "--delivery": {
        "required": True,
        "help": "its name; loading it again adds no duplicate",
    },
    "--param": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
    },
    "--save": {"help": "a folder to publish the whole result to"},
    "--out": {"required": True, "help": "the folder for the job's tables"},
    "--run-time": {
        "required": True,
        "type": utc_time,
        "help": "in UTC, unless it has an offset",
    },
    "--dates": {
        "required": True,
        "type": date.fromisoformat,
        "nargs": 2,
        "help": "first and last",
    },
    "--groups": {
        "required": True,
        "type": int,
        "nargs": 2,
        "help": "control and treatment",
    },
    "--sources": {
        "nargs": 2,
        "default": SOURCES,
        "help": "the acquisition sources to compare",
    },
    "--seed": {"type": int, "default": SEED},
}


def _save_if_requested(result_df: DataFrame, args: Arguments) -> DataFrame:
    return publish(result_df, args.save) if args.save else result_df


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query."""
    return _save_if_requested(all_queries()[args.name](spark, args.data), args)


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL statement against the input tables."""
    return _save_if_requested(
        run_sql(spark, args.data, args.statement, dict(args.param)), args
    )


def load_delivery(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load Parquet files into a date-partitioned log in --out and show quarantine counts."""
    delivery_df = spark.read.parquet(args.files)
    load_result = loads.load_delivery(
        delivery_df, args.log, args.delivery, args.data, args.out
    )
    return load_result.quarantine.groupBy("reason").count()


def stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job until all available log data is processed."""
    return STREAMS[args.job](spark, args.data, args.out)


def stream_experiment(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update the running totals for two experiment groups."""
    dates = DateRange(*args.dates)
    return streams.experiment_totals(spark, args.data, args.out, dates, args.groups)


def merge_user_days(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge newly received events from both logs into the user-day table."""
    return merge_user_activity(app_events(*read_logs(spark, args.data)), args.out)


def merge_orders(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert a batch of order export lines into the order table."""
    order_table = OrderTable(spark, args.out)
    order_table.start_from(read_table(spark, args.data, "shop_orders"))
    order_table.merge_export(spark.read.parquet(args.files), args.delivery)
    if args.fold:
        order_table.fold()
    return order_table.read().groupBy("origin").count()


def feed_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the daily feed report."""
    return reports.run_feed_report(
        read_feed(spark, args.data), args.run_time.date(), args.out
    )


def app_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the daily report across feed and messenger."""
    events_df = app_events(*read_logs(spark, args.data))
    activity_df = (
        merge_user_activity(events_df, args.user_days) if args.user_days else events_df
    )
    return reports.run_app_report(activity_df, args.run_time, args.out)


def alert_check(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check the latest complete 15-minute bucket for anomalies and publish alerts."""
    return reports.run_alert_check(
        *read_logs(spark, args.data), args.run_time, args.out
    )


def retention_study(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare the retention of two acquisition sources."""
    feed = read_feed(spark, args.data)
    return app_studies.run_retention_study(
        feed, args.run_time, tuple(args.sources), args.out
    )


def aa_validation(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate the experiment split with an A/A test."""
    feed = read_feed(spark, args.data)
    dates = DateRange(*args.dates)
    pair = Pair(*args.groups)
    return app_studies.run_aa_validation(feed, dates, pair, args.seed, args.out)


def ab_study(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare two groups' click-through rates using four methods."""
    feed = read_feed(spark, args.data)
    dates = DateRange(*args.dates)
    pair = Pair(*args.groups)
    return app_studies.run_ab_study(feed, dates, pair, args.seed, args.out)


def linearization_study(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare two groups with t-tests on click-through rate and linearized likes."""
    feed = read_feed(spark, args.data)
    dates = DateRange(*args.dates)
    pair = Pair(*args.groups)
    return app_studies.run_linearization_study(feed, dates, [pair], args.out)


def shop_study(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the shop exports and run the six analyses, with RFM over the given dates."""
    return run_shop_study(
        read_exports(spark, args.data), DateRange(*args.dates), args.out
    )


def shop_study_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the six shop analyses on three CSV exports and reconcile record counts."""
    paths = args.orders, args.customers, args.items
    return run_shop_study_on_files(spark, *paths, DateRange(*args.dates), args.out)


def cluster_buyers(spark: SparkSession, args: Arguments) -> DataFrame:
    """Cluster buyers with purchases in the given date range."""
    shop = read_shop(spark, args.data)
    dates = DateRange(*args.dates)
    return models.run_buyer_clustering(shop, dates, args.seed, args.out)


def predict_repurchase(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish each buyer's repurchase probability, training a model if none exists in --out."""
    shop = read_shop(spark, args.data)
    model_path = f"{args.out}/model"
    predictions_df = models.run_repurchase_model(shop, args.cutoff, model_path)
    return publish(predictions_df, f"{args.out}/predictions")


COMMANDS: dict[Callable[[SparkSession, Arguments], DataFrame], list[str]] = {
    query: ["name", "--data", "--save"],
    sql: ["statement", "--param", "--data", "--save"],
    load_delivery: ["log", "files", "--delivery", "--data", "--out"],
    stream: ["job", "--data", "--out"],
    stream_experiment: ["--dates", "--groups", "--data", "--out"],
    merge_user_days: ["--data", "--out"],
    merge_orders: ["files", "--delivery", "--fold", "--data", "--out"],
    feed_report: ["--run-time", "--data", "--out"],
    app_report: ["--run-time", "--user-days", "--data", "--out"],
    alert_check: ["--run-time", "--data", "--out"],
    retention_study: ["--run-time", "--sources", "--data", "--out"],
    aa_validation: ["--dates", "--groups", "--seed", "--data", "--out"],
    ab_study: ["--dates", "--groups", "--seed", "--data", "--out"],
    linearization_study: ["--dates", "--groups", "--data", "--out"],
    shop_study: ["--dates", "--data", "--out"],
    shop_study_csv: ["customers", "orders", "items", "--dates", "--out"],
    cluster_buyers: ["--dates", "--seed", "--data", "--out"],
    predict_repurchase: ["--cutoff", "--data", "--out"],
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="metricloom", description="Product analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--show", type=int, default=40, help="how many result rows to print"
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query_fn in all_queries().items():
            print(f"{name:<30}{query_fn.__doc__}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    args.run(spark, args).show(args.show, truncate=False)
