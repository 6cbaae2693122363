"""DuckDB SQL fragments shared by the reference queries.

The reference queries favor clarity over speed and hard-code their dates. They share no logic with
the Spark code, so they provide an independent check of its results.
"""

FEED_CTE = """feed AS (
    SELECT *, time::DATE AS day, time_bucket(INTERVAL 15 MINUTE, time) AS bucket_start
    FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL
)"""

MESSAGES_CTE = """sent AS (
    SELECT *, time::DATE AS day, time_bucket(INTERVAL 15 MINUTE, time) AS bucket_start
    FROM message_actions WHERE user_id IS NOT NULL AND time IS NOT NULL
)"""

VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"

PURCHASES_CTE = """purchases AS (
    SELECT order_id, customer_unique_id, order_purchase_timestamp AS purchased_at,
           date_trunc('month', order_purchase_timestamp)::DATE AS month
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL
)"""


def round_to_hundredths_sql(value: str) -> str:
    """Build SQL that rounds a double to two decimal places using half-even rounding."""
    return f"round_even(({value}) * 100, 0) / 100"


def normal_p_value_sql(z: str) -> str:
    """Build SQL for twice the normal tail probability above ``z``, using Simpson's rule."""
    return f"""(
        SELECT sum(CASE WHEN i IN (0, 20000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                   * exp(-pow({z} + i / 2000, 2) / 2)) / 6000 * sqrt(2 / pi())
        FROM range(20001) steps(i)
    )"""


def student_p_value_sql(t: str, dof: str) -> str:
    """Build SQL for a two-sided t-test p-value (trapezoid rule over x = |t| + exp(i / 20))."""
    return f"""(
        SELECT 2 * exp(lgamma(({dof} + 1) / 2) - lgamma({dof} / 2)) / sqrt({dof} * pi()) / 20
               * sum(exp(i / 20) * pow(1 + pow(abs({t}) + exp(i / 20), 2) / {dof}, -({dof} + 1) / 2))
        FROM range(-800, 801) steps(i)
    )"""


def welch_test_sql(query_a: str, query_b: str) -> str:
    """Build a single-row subquery for Welch's t-test on column ``x`` of two queries."""
    moments = "count(x), avg(x), if(count(x) > 1 AND min(x) = max(x), 0, var_samp(x))"
    return f"""(
        SELECT *, {student_p_value_sql("t", "df")} AS p_value
        FROM (
            SELECT *, (mean_a - mean_b) / sqrt(nullif(var_a / n_a + var_b / n_b, 0)) AS t,
                   pow(nullif(var_a / n_a + var_b / n_b, 0), 2)
                   / (pow(var_a / n_a, 2) / (n_a - 1) + pow(var_b / n_b, 2) / (n_b - 1)) AS df
            FROM (SELECT {moments} FROM ({query_a})) side_a(n_a, mean_a, var_a)
            POSITIONAL JOIN (SELECT {moments} FROM ({query_b})) side_b(n_b, mean_b, var_b)
        )
    )"""


def mann_whitney_test_sql(query_a: str, query_b: str) -> str:
    """Build a single-row subquery for the Mann-Whitney U test on column ``x`` of two queries."""
    return f"""(
        WITH pooled AS (SELECT x, true AS in_a FROM ({query_a}) UNION ALL SELECT x, false FROM ({query_b})),
        ranked AS (
            SELECT in_a, count(*) OVER (PARTITION BY x) AS tied, rank() OVER (ORDER BY x) AS low,
                   rank() OVER (PARTITION BY in_a ORDER BY x) AS low_in_side
            FROM pooled WHERE x IS NOT NULL
        ),
        sums AS (
            SELECT count(*) FILTER (in_a) AS n_a, count(*) FILTER (NOT in_a) AS n_b, count(*) AS n,
                   coalesce(sum(low + (tied - 1) / 2) FILTER (in_a), 0) - n_a * (n_a + 1) / 2 AS u,
                   sum(low - low_in_side) FILTER (in_a) / nullif(n_a * n_b, 0) AS prob_greater,
                   n_a * n_b / 12 * (n + 1 - sum(tied * tied - 1) / nullif(n * (n - 1), 0)) AS var
            FROM ranked
        )
        SELECT n_a, n_b, u, prob_greater, {normal_p_value_sql("z")} AS p_value
        FROM (
            SELECT *, greatest(abs(u - n_a * n_b / 2) - 0.5, 0) / sqrt(nullif(var, 0)) AS z
            FROM sums
        )
    )"""
