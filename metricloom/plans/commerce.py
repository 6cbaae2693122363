"""Queries on the shop's keys, orders, buyers and products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.jobs.shop_study import run_shop_study
from metricloom.operators import commerce, keys
from metricloom.operators.frames import union_by_name
from metricloom.operators.fulfilment import fulfilment_by_month
from metricloom.plans.settings import RFM_YEAR
from metricloom.session import new_work_dir
from metricloom.sources.warehouse import read_exports, read_shop, read_table

KEY_COLUMNS = {
    "shop_customers": ("customer_id", "customer_unique_id"),
    "shop_orders": ("order_id", "customer_id"),
    "shop_order_items": ("order_id", "product_id"),
}


def commerce_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the shop study on the raw exports and return its six results."""
    work_dir = new_work_dir(spark, "shop-study")
    return run_shop_study(read_exports(spark, data_dir), RFM_YEAR, work_dir)


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, distinct and duplicate values in each of the shop's key columns."""
    return union_by_name(
        keys.key_profile(read_table(spark, data_dir, table), columns).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, columns in KEY_COLUMNS.items()
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with multiple order-level customer IDs, ranked by ID count."""
    customers = read_table(spark, data_dir, "shop_customers")
    duplicates = keys.repeated_keys(customers, "customer_unique_id")
    return duplicates.withColumnRenamed("occurrences", "identities")


def one_time_and_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of one-time buyers and the share of repeat buyers."""
    shop = read_shop(spark, data_dir)
    return commerce.repeat_buying(shop.orders, shop.customers)


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of buyers by purchase count."""
    shop = read_shop(spark, data_dir)
    return commerce.purchase_count_distribution(shop.orders, shop.customers)


def undelivered_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and monthly average counts of canceled and unavailable orders."""
    shop = read_shop(spark, data_dir)
    return commerce.undelivered_orders(shop.orders, shop.customers)


def product_weekday_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units sold per product on each day of the week."""
    shop = read_shop(spark, data_dir)
    return commerce.product_weekday_matrix(shop.orders, shop.items)


def product_peak_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's peak sales weekday, with products ranked by that peak."""
    shop = read_shop(spark, data_dir)
    return commerce.product_peak_weekdays(shop.orders, shop.items)


def top_product_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling combinations of product and weekday."""
    shop = read_shop(spark, data_dir)
    return commerce.top_product_weekdays(shop.orders, shop.items)


def weekly_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchases per week for each buyer and month."""
    shop = read_shop(spark, data_dir)
    return commerce.weekly_purchase_rates(
        commerce.purchases(shop.orders, shop.customers)
    )


def best_seller_item_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 30 item rows of the best-selling product."""
    return commerce.product_item_rows(read_table(spark, data_dir, "shop_order_items"))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact total of every order that has items."""
    return commerce.compute_order_totals(
        read_table(spark, data_dir, "shop_order_items")
    )


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact table with one row per order, including buyer, calendar and item fields."""
    return commerce.order_facts(*read_shop(spark, data_dir))


def order_fulfilment_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fulfilment funnel drop-off, stage durations and late orders by month."""
    shop = read_shop(spark, data_dir)
    return fulfilment_by_month(shop.orders, shop.items)
