"""E-commerce analytics for orders, buyers and products.

The shop issues a new ``customer_id`` for every order, while ``customer_unique_id`` identifies the
buyer across orders. A purchase is a delivered order with a known buyer.

Every join has a unique key on its lookup side, so no join fans out. All three tables grow with
order volume, so no broadcast hints are used. Where the other side cannot be pre-aggregated by join
key, adaptive query execution splits skewed customer or order keys across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.dates import (
    WEEKDAYS,
    days_in_month,
    month_start,
    weekday_name,
)
from metricloom.functions.numbers import MONEY_TYPE, round_half_even, total
from metricloom.operators.frames import get_top_n_rows, with_null_rows
from metricloom.operators.ranking import with_global_row_number

DELIVERED = "delivered"
UNDELIVERED_STATUSES = ("canceled", "unavailable")


def _with_buyer(df: DataFrame, customers: DataFrame) -> DataFrame:
    buyers = customers.select("customer_id", "customer_unique_id").dropna()
    return df.join(buyers, "customer_id").drop("customer_id")


def purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per purchase with ``order_id``, ``purchased_at`` and ``customer_unique_id``."""
    delivered = orders.filter(F.col("order_status") == DELIVERED).select(
        "order_id",
        "customer_id",
        F.col("order_purchase_timestamp").alias("purchased_at"),
    )
    return _with_buyer(delivered, customers)


def compute_order_totals(items: DataFrame) -> DataFrame:
    """Sum item prices per order. Totals are decimals, so they do not depend on row order."""
    return items.groupBy("order_id").agg(
        total("price").cast(MONEY_TYPE).alias("order_total")
    )


def get_purchases_with_totals(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Return purchases with their ``order_total``, which is null for a purchase without items."""
    return purchases(orders, customers).join(
        compute_order_totals(items), "order_id", "left"
    )


def orders_with_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join orders to their buyers, flagging orders with a matching customer as ``known``."""
    customer_lookup = customers.select(
        "customer_id", "customer_unique_id", F.lit(True).alias("known")
    )
    return orders.join(customer_lookup, "customer_id", "left").select(
        "order_id",
        "order_status",
        F.col("order_purchase_timestamp").alias("purchased_at"),
        "customer_unique_id",
        "known",
    )


def is_purchase() -> Column:
    """Return a predicate that matches purchases in the output of ``orders_with_buyers``."""
    return (F.col("order_status") == DELIVERED) & F.col(
        "customer_unique_id"
    ).isNotNull()


def order_facts(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Build one row per order with its buyer, date parts and item totals, keeping incomplete orders."""
    item_totals = items.groupBy("order_id").agg(
        F.count("*").alias("item_rows"),
        F.count_distinct("product_id").alias("products"),
        F.sum("price").alias("order_total"),
    )
    purchased_at = F.col("order_purchase_timestamp")
    return (
        orders.join(customers, "customer_id", "left")
        .join(item_totals, "order_id", "left")
        .select(
            "order_id",
            "customer_unique_id",
            "order_status",
            purchased_at.alias("purchased_at"),
            F.year(purchased_at).alias("purchase_year"),
            F.month(purchased_at).alias("purchase_month"),
            weekday_name(F.weekday(purchased_at)).alias("day_name"),
            F.zeroifnull("item_rows").alias("item_rows"),
            F.zeroifnull("products").alias("products"),
            F.zeroifnull("order_total").cast(MONEY_TYPE).alias("order_total"),
        )
    )


def count_purchases_per_buyer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count each buyer's ``purchases``."""
    # Pre-aggregating by the join key reuses the join's shuffle and removes key skew.
    per_customer = (
        orders.filter(F.col("order_status") == DELIVERED).groupBy("customer_id").count()
    )
    per_buyer = _with_buyer(per_customer, customers).groupBy("customer_unique_id")
    return per_buyer.agg(F.sum("count").alias("purchases"))


def purchase_count_distribution(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count ``buyers`` by their number of ``purchases``."""
    return (
        count_purchases_per_buyer(orders, customers)
        .groupBy("purchases")
        .agg(F.count("*").alias("buyers"))
    )


def compute_repeat_buyer_shares(purchase_counts: DataFrame) -> DataFrame:
    """Summarize ``count_purchases_per_buyer`` output as one row of one-time and repeat buyer metrics."""
    return purchase_counts.agg(
        F.count("*").alias("buyers"),
        F.count_if(F.col("purchases") == 1).alias("one_time_buyers"),
        F.count_if(F.col("purchases") > 1).alias("repeat_buyers"),
    ).withColumn("repeat_share", F.try_divide("repeat_buyers", "buyers"))


def repeat_buying(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return a single row with one-time and repeat buyer counts and the repeat buyer share."""
    return compute_repeat_buyer_shares(count_purchases_per_buyer(orders, customers))


def undelivered_orders(
    orders: DataFrame,
    customers: DataFrame,
    statuses: Sequence[str] = UNDELIVERED_STATUSES,
) -> DataFrame:
    """Return the total and monthly mean order count for each undelivered status."""
    return summarize_undelivered_by_status(
        orders_with_buyers(orders, customers), statuses
    )


def summarize_undelivered_by_status(
    orders: DataFrame, statuses: Sequence[str] = UNDELIVERED_STATUSES
) -> DataFrame:
    """Compute ``undelivered_orders`` from the output of ``orders_with_buyers``.

    The mean includes only orders with a known customer and a purchase timestamp, skips months with
    no such orders, and is rounded to an integer.
    """
    month = F.when(F.col("known"), month_start("purchased_at"))
    monthly_counts = (
        orders.filter(F.col("order_status").isin(*statuses))
        .groupBy("order_status", month.alias("month"))
        .agg(F.count("*").alias("orders"))
    )
    dated_order_count = F.sum(F.when(F.col("month").isNotNull(), F.col("orders")))
    monthly_mean = round_half_even(F.try_divide(dated_order_count, F.count("month")))
    return (
        with_null_rows(
            monthly_counts, [{"order_status": status} for status in statuses]
        )
        .groupBy("order_status")
        .agg(
            total("orders").alias("total_orders"),
            F.count("month").alias("month_count"),
            monthly_mean.cast("long").alias("monthly_mean"),
        )
    )


def weekly_purchase_rates(purchases_df: DataFrame) -> DataFrame:
    """Compute each buyer's purchases per week for every calendar month in which they purchased."""
    month_length = days_in_month("purchase_month")
    return (
        purchases_df.filter(F.col("purchased_at").isNotNull())
        .groupBy(
            "customer_unique_id", month_start("purchased_at").alias("purchase_month")
        )
        .agg(F.count("*").alias("purchases"))
        .select(
            "customer_unique_id",
            "purchase_month",
            month_length.alias("days_in_month"),
            "purchases",
            round_half_even(F.col("purchases") / (month_length / 7), 2).alias(
                "purchases_per_week"
            ),
        )
    )


def _get_units_sold(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each unit sold with its product and purchase weekday, regardless of order status."""
    order_weekdays = orders.filter(
        F.col("order_purchase_timestamp").isNotNull()
    ).select("order_id", F.weekday("order_purchase_timestamp").alias("weekday"))
    return items.filter(F.col("product_id").isNotNull()).join(
        order_weekdays, "order_id"
    )


def product_weekday_matrix(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count units sold per product, pivoted to one column per weekday."""
    weekday_counts = [
        F.count_if(F.col("weekday") == index).alias(name.lower())
        for index, name in enumerate(WEEKDAYS)
    ]
    return _get_units_sold(orders, items).groupBy("product_id").agg(*weekday_counts)


def product_peak_weekdays(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each product's peak weekday and its overall rank (``place``) by units sold on that day.

    Ties between weekdays are broken alphabetically.
    """
    peak_units = F.greatest(*[name.lower() for name in WEEKDAYS])
    peak_weekday = F.coalesce(
        *[F.when(F.col(name.lower()) == peak_units, name) for name in sorted(WEEKDAYS)]
    )
    peaks = product_weekday_matrix(orders, items).select(
        "product_id", peak_weekday.alias("peak_weekday"), peak_units.alias("peak_units")
    )
    return with_global_row_number(peaks, [F.desc("peak_units"), F.asc("product_id")])


def top_product_weekdays(
    orders: DataFrame, items: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top ``limit`` product and weekday combinations by units sold."""
    units_sold = (
        _get_units_sold(orders, items)
        .groupBy("product_id", "weekday")
        .agg(F.count("*").alias("units"))
        .select("product_id", weekday_name(F.col("weekday")).alias("day_name"), "units")
    )
    return get_top_n_rows(
        units_sold, [F.desc("units"), F.asc("product_id"), F.asc("day_name")], limit
    )


def product_item_rows(
    items: DataFrame, product_id: str | None = None, limit: int = 30
) -> DataFrame:
    """Return a product's first ``limit`` item rows for inspection. Defaults to the best seller."""
    if product_id is None:
        product_counts = (
            items.filter(F.col("product_id").isNotNull()).groupBy("product_id").count()
        )
        target_id = product_counts.agg(
            F.min_by("product_id", F.struct(-F.col("count"), "product_id"))
        ).scalar()
    else:
        target_id = F.lit(product_id)
    sort_keys = [
        F.asc_nulls_last(name) for name in ("order_id", "shipping_limit_date", "price")
    ]
    return get_top_n_rows(
        items.filter(F.col("product_id") == target_id), sort_keys, limit
    )
