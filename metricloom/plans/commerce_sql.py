"""DuckDB reference SQL for the queries in ``commerce``."""

from metricloom.plans.loads_sql import latest_valid_records_sql
from metricloom.plans.retention_sql import BEST_COHORT
from metricloom.plans.segments_sql import RFM_SEGMENT_SIZES
from metricloom.plans.shared_sql import PURCHASES_CTE

KEY_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS column_name, count(*) AS row_count,
           count(*) - count(key) AS null_rows, count(DISTINCT key) AS distinct_keys,
           count(DISTINCT key) FILTER (n > 1) AS repeated_keys
    FROM (SELECT {key} AS key, count(*) OVER (PARTITION BY {key}) AS n FROM {table})
    """
    for table, key in [
        ("shop_customers", "customer_id"),
        ("shop_customers", "customer_unique_id"),
        ("shop_orders", "order_id"),
        ("shop_orders", "customer_id"),
        ("shop_order_items", "order_id"),
        ("shop_order_items", "product_id"),
    ]
)

DUPLICATE_KEYS = """
SELECT customer_unique_id, count(*) AS identities,
       row_number() OVER (ORDER BY count(*) DESC, customer_unique_id) AS place
FROM shop_customers WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id HAVING count(*) > 1
"""

ORDERS_PER_CUSTOMER = f"""
WITH {PURCHASES_CTE}
SELECT n AS purchases, count(*) AS buyers
FROM (SELECT count(*) AS n FROM purchases GROUP BY customer_unique_id) GROUP BY n
"""

ONE_TIME_AND_REPEAT_BUYERS = f"""
WITH {PURCHASES_CTE}
SELECT count(*) AS buyers, count(*) FILTER (n = 1) AS one_time_buyers,
       count(*) FILTER (n > 1) AS repeat_buyers, repeat_buyers / nullif(buyers, 0) AS repeat_share
FROM (SELECT count(*) AS n FROM purchases GROUP BY customer_unique_id)
"""

UNDELIVERED_MONTHLY_MEAN = """
WITH dated AS (
    SELECT order_id, order_status,
           if(customer_id IN (SELECT customer_id FROM shop_customers),
              date_trunc('month', order_purchase_timestamp), NULL) AS month
    FROM shop_orders
)
SELECT order_status, count(order_id) AS total_orders, count(DISTINCT month) AS month_count,
       round_even(count(month) / nullif(month_count, 0), 0)::BIGINT AS monthly_mean
FROM (VALUES ('canceled'), ('unavailable')) statuses(order_status)
LEFT JOIN dated USING (order_status) GROUP BY order_status
"""

_SALES_CTE = """sales AS (
    SELECT product_id, dayname(order_purchase_timestamp) AS day_name
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE product_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
)"""

PRODUCT_WEEKDAY_MATRIX = f"""
WITH {_SALES_CTE}
PIVOT sales ON lower(day_name)
    IN ('monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday')
USING count(*) GROUP BY product_id
"""

PRODUCT_PEAK_WEEKDAY = f"""
WITH {_SALES_CTE},
peaks AS (
    SELECT product_id, day_name AS peak_weekday, count(*) AS peak_units
    FROM sales GROUP BY product_id, day_name
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, day_name) = 1
)
SELECT *, row_number() OVER (ORDER BY peak_units DESC, product_id) AS place FROM peaks
"""

TOP_PRODUCT_WEEKDAYS = f"""
WITH {_SALES_CTE}
SELECT (row_number() OVER (ORDER BY count(*) DESC, product_id, day_name))::INT AS place,
       product_id, day_name, count(*) AS units
FROM sales GROUP BY product_id, day_name QUALIFY place <= 5
"""

WEEKLY_PURCHASE_RATE = f"""
WITH {PURCHASES_CTE}
SELECT customer_unique_id, month AS purchase_month, day(last_day(month))::INT AS days_in_month,
       count(*) AS purchases, round(count(*) / (days_in_month / 7), 2) AS purchases_per_week
FROM purchases WHERE month IS NOT NULL GROUP BY customer_unique_id, month
"""

BEST_SELLER_ITEM_ROWS = """
SELECT (row_number() OVER (ORDER BY order_id, shipping_limit_date, price))::INT AS place, *
FROM shop_order_items
WHERE product_id = (
    SELECT product_id FROM shop_order_items WHERE product_id IS NOT NULL
    GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1
)
QUALIFY place <= 30
"""

ORDER_TOTALS = """
SELECT order_id, coalesce(sum(price), 0)::DECIMAL(28, 2) AS order_total
FROM shop_order_items GROUP BY order_id
"""

ORDER_FACTS = """
SELECT order_id, customer_unique_id, order_status, order_purchase_timestamp AS purchased_at,
       year(order_purchase_timestamp)::INT AS purchase_year,
       month(order_purchase_timestamp)::INT AS purchase_month,
       dayname(order_purchase_timestamp) AS day_name,
       count(items.order_id) AS item_rows, count(DISTINCT product_id) AS products,
       coalesce(sum(price), 0)::DECIMAL(28, 2) AS order_total
FROM shop_orders
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN shop_order_items items USING (order_id)
GROUP BY ALL
"""

COMMERCE_SUMMARY = f"""
SELECT 'buyers' AS question, unnest(['one_time_buyers', 'repeat_share']) AS label,
       unnest([one_time_buyers, repeat_share]) AS value
FROM ({ONE_TIME_AND_REPEAT_BUYERS})
UNION ALL
SELECT 'undelivered', order_status, monthly_mean FROM ({UNDELIVERED_MONTHLY_MEAN})
UNION ALL
SELECT 'peak_weekday', peak_weekday, count(*) FROM ({PRODUCT_PEAK_WEEKDAY}) GROUP BY peak_weekday
UNION ALL
SELECT 'weekly_rate', strftime(purchase_month, '%Y-%m'), avg(purchases_per_week)
FROM ({WEEKLY_PURCHASE_RATE}) GROUP BY purchase_month
UNION ALL
SELECT 'best_cohort', strftime(cohort, '%Y-%m'), retention FROM ({BEST_COHORT}) WHERE scope = 'all'
UNION ALL
SELECT 'rfm_segment', segment, buyers FROM ({RFM_SEGMENT_SIZES})
"""

COMMERCE_STUDY = f"""
WITH shop_customers AS ({latest_valid_records_sql("csv_customers", "customer_id")}),
shop_orders AS ({latest_valid_records_sql("csv_orders", "order_id")}),
shop_order_items AS ({latest_valid_records_sql("csv_order_items")})
{COMMERCE_SUMMARY}
"""

ORDER_FULFILMENT_STUDY = """
WITH stages AS (
    SELECT *, 'approval' AS stage, order_purchase_timestamp AS began, order_approved_at AS ended,
           false AS is_late
    FROM shop_orders
    UNION ALL
    SELECT *, 'handover', order_approved_at, order_delivered_carrier_date,
           order_delivered_carrier_date
           > (SELECT min(shipping_limit_date) FROM shop_order_items WHERE order_id = o.order_id)
    FROM shop_orders o
    UNION ALL
    SELECT *, 'transit', order_delivered_carrier_date, order_delivered_customer_date,
           order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE
    FROM shop_orders
),
timed AS (SELECT *, (epoch_us(ended) - epoch_us(began)) / 3.6e9 AS hours FROM stages)
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month, stage,
       count(began) AS entered, count(hours) AS completed,
       count(began) FILTER (ended IS NULL AND order_status IN ('canceled', 'unavailable')) AS lost,
       count(*) FILTER (hours < 0) AS out_of_order,
       quantile_cont(hours, 0.5) FILTER (hours >= 0) AS median_hours,
       quantile_cont(hours, 0.9) FILTER (hours >= 0) AS p90_hours,
       count(hours) FILTER (is_late) AS late
FROM timed WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL
"""
