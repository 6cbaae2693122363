"""Shop study job: load three raw exports and answer six questions about buyers and products."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.dates import DateRange
from metricloom.jobs.loads import load_csv_files, load_export
from metricloom.operators import commerce, retention, rfm
from metricloom.operators.frames import union_by_name
from metricloom.operators.keys import key_profile
from metricloom.session import checkpoint, run_concurrently
from metricloom.sources.exports import get_latest_records
from metricloom.sources.schemas import CUSTOMERS, EXPORT_RECORDS, ORDER_ITEMS, ORDERS
from metricloom.sources.tables import publish
from metricloom.sources.warehouse import ShopTables


def run_shop_study(
    exports: Mapping[str, DataFrame], rfm_dates: DateRange, folder: str
) -> DataFrame:
    """Load the raw lines of the three exports, keyed by table name, and run the shop analysis."""
    return publish_shop_analysis(load_shop(exports, folder), rfm_dates, folder)


def run_shop_study_on_files(
    spark: SparkSession,
    orders_path: str,
    customers_path: str,
    items_path: str,
    rfm_dates: DateRange,
    folder: str,
) -> DataFrame:
    """Run the shop analysis on three CSV files or folders, quarantining bad records in ``folder``.

    In addition to the six answers, the result counts every record as ``loaded`` or ``quarantined``,
    and reports the number of customers whose city contains a line break as ``multiline``.
    """
    sources = zip(
        ShopTables._fields,
        (orders_path, customers_path, items_path),
        (ORDERS, CUSTOMERS, ORDER_ITEMS),
    )
    load_tasks = [
        partial(load_csv_files, spark, path, schema, f"{folder}/{name}")
        for name, path, schema in sources
    ]
    load_results = run_concurrently(spark, load_tasks)
    shop = ShopTables(*[result.table for result in load_results])
    has_line_break = F.col("customer_city").contains("\n")
    tables_to_count = {
        ("multiline", "customers"): shop.customers.filter(has_line_break)
    }
    for name, (table, quarantine) in zip(ShopTables._fields, load_results):
        tables_to_count |= {("loaded", name): table, ("quarantined", name): quarantine}
    counts = [
        _build_answer_rows(question, df.agg(F.lit(label), F.count("*")))
        for (question, label), df in tables_to_count.items()
    ]
    return union_by_name([publish_shop_analysis(shop, rfm_dates, folder), *counts])


def load_shop(exports: Mapping[str, DataFrame], folder: str) -> ShopTables:
    """Load the exports into the shop tables, quarantining bad lines in ``folder``.

    Customers and orders are deduplicated to their latest version. Item lines are not deduplicated,
    because each one represents a unit sold.
    """

    def load_table(export_name: str, dedup_key: str | None = None) -> DataFrame:
        schema = EXPORT_RECORDS[export_name]
        df = load_export(exports[export_name], schema, f"{folder}/{export_name}").table
        if dedup_key is None:
            return df.select(*schema.names)
        latest_records = get_latest_records(df, dedup_key).select(*schema.names)
        return publish(latest_records, f"{folder}/{export_name}_current")

    load_tasks = [
        partial(load_table, "csv_orders", "order_id"),
        partial(load_table, "csv_customers", "customer_id"),
        partial(load_table, "csv_order_items"),
    ]
    return ShopTables(*run_concurrently(exports["csv_orders"].sparkSession, load_tasks))


def publish_shop_analysis(
    shop: ShopTables, rfm_dates: DateRange, folder: str
) -> DataFrame:
    """Publish a detail table for each of the six questions and return the summary answers.

    The answers are ``(question, label, value)`` rows. The ``customer_keys`` table profiles
    duplicates in the two customer id columns, since every answer depends on distinguishing them.
    """
    orders, customers, items = shop
    orders_with_buyers = commerce.orders_with_buyers(orders, customers)
    orders_with_totals = orders_with_buyers.join(
        commerce.compute_order_totals(items), "order_id", "left"
    )
    orders_with_totals = checkpoint(orders_with_totals.drop("order_id"))
    purchases = orders_with_totals.filter(commerce.is_purchase())
    purchases_per_buyer = purchases.groupBy("customer_unique_id").agg(
        F.count("*").alias("purchases")
    )
    rfm_metrics = rfm.buyer_metrics(purchases, rfm_dates, stored=True)
    analyses = {
        "rfm_segments": lambda: rfm.score_buyers(rfm_metrics),
        "peak_weekdays": lambda: commerce.product_peak_weekdays(orders, items),
        "customer_keys": lambda: key_profile(
            customers, ["customer_id", "customer_unique_id"]
        ),
        "buyers": lambda: commerce.compute_repeat_buyer_shares(purchases_per_buyer),
        "undelivered": lambda: commerce.summarize_undelivered_by_status(
            orders_with_totals
        ),
        "weekly_rates": lambda: commerce.weekly_purchase_rates(purchases),
        "cohort_retention": lambda: retention.monthly_retention(purchases),
    }

    def publish_analysis(name: str) -> DataFrame:
        return publish(analyses[name](), f"{folder}/{name}")

    tables = run_concurrently(
        orders.sparkSession, [partial(publish_analysis, name) for name in analyses]
    )
    return _summarize_answers(dict(zip(analyses, tables)))


def _build_answer_rows(question: str, labelled_values: DataFrame) -> DataFrame:
    df = labelled_values.toDF("label", "value")
    return df.select(
        F.lit(question).alias("question"), "label", F.col("value").cast("double")
    )


def _format_month(column: str) -> Column:
    return F.date_format(column, "yyyy-MM")


def _summarize_answers(tables: Mapping[str, DataFrame]) -> DataFrame:
    best_cohort = retention.find_best_cohorts(tables["cohort_retention"], {"all": None})
    rates_by_month = (
        tables["weekly_rates"].groupBy("purchase_month").avg("purchases_per_week")
    )
    buyer_metric_cols = ["one_time_buyers", "repeat_share"]
    labelled_values = {
        "buyers": tables["buyers"].unpivot([], buyer_metric_cols, "label", "value"),
        "undelivered": tables["undelivered"].select("order_status", "monthly_mean"),
        "peak_weekday": tables["peak_weekdays"].groupBy("peak_weekday").count(),
        "weekly_rate": rates_by_month.withColumn(
            "purchase_month", _format_month("purchase_month")
        ),
        "best_cohort": best_cohort.select(_format_month("cohort"), "retention"),
        "rfm_segment": tables["rfm_segments"].groupBy("segment").count(),
    }
    return union_by_name(
        _build_answer_rows(question, df) for question, df in labelled_values.items()
    )
