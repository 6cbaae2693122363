"""DuckDB reference SQL for the queries in ``retention``."""

from metricloom.plans.shared_sql import FEED_CTE, PURCHASES_CTE, mann_whitney_test_sql

COHORT_SIZES = f"""
WITH {FEED_CTE}
SELECT source, cohort, count(*) AS cohort_size
FROM (SELECT source, user_id, min(day) AS cohort FROM feed GROUP BY ALL)
WHERE source IN ('ads', 'organic') GROUP BY ALL
"""

WEEKLY_AUDIENCE_FLOW = f"""
WITH {FEED_CTE},
visits AS (
    SELECT DISTINCT user_id, date_trunc('week', day)::DATE AS week_start,
           week_start = min(week_start) OVER (PARTITION BY user_id) AS is_first
    FROM feed WHERE time <= '2023-01-10 11:00'
),
week_before AS (SELECT user_id, week_start + 7 AS week_start, true AS was_there FROM visits)
SELECT week_start, count(is_first) AS users, count(*) FILTER (is_first) AS new,
       count(is_first) FILTER (was_there) AS retained,
       count(*) FILTER (NOT is_first AND was_there IS NULL) AS returned,
       count(*) FILTER (is_first IS NULL) AS lapsed
FROM visits FULL JOIN week_before USING (user_id, week_start)
WHERE week_start <= '2023-01-10' GROUP BY week_start
"""

DAILY_COHORT_ACTIVITY = f"""
WITH {FEED_CTE},
seen AS (SELECT * FROM feed WHERE time <= '2023-01-10 11:00'),
members AS (
    SELECT user_id, source, min(day) AS cohort FROM seen WHERE source IS NOT NULL GROUP BY ALL
)
SELECT source, cohort, day, count(*) AS users
FROM members JOIN (SELECT DISTINCT user_id, day FROM seen) USING (user_id)
WHERE cohort >= '2022-12-21' AND day >= cohort GROUP BY ALL
"""

DAILY_RETENTION = f"""
SELECT source, cohort, (day - cohort)::INT AS day_offset, users,
       first(users) OVER (PARTITION BY source, cohort ORDER BY day) AS cohort_size,
       users / cohort_size AS retention
FROM ({DAILY_COHORT_ACTIVITY}) WHERE source IN ('ads', 'organic')
"""

DAILY_RETENTION_MATRIX = f"""
SELECT source, cohort, cohort_size,
       {", ".join(f"max(retention) FILTER (day_offset = {k}) AS d{k}" for k in range(21))}
FROM ({DAILY_RETENTION}) GROUP BY ALL
"""

MEDIAN_RETENTION_CURVE = f"""
SELECT source, day_offset, count(*) AS cohorts, median(retention) AS median_retention
FROM ({DAILY_RETENTION}) WHERE day_offset >= 1 GROUP BY ALL
"""

_CURVE = "SELECT round(median_retention, 12) AS x FROM curves WHERE source = '{}'"

SOURCE_RETENTION_STUDY = f"""
WITH curves AS ({MEDIAN_RETENTION_CURVE})
SELECT n_a AS n_ads, n_b AS n_organic, u, p_value
FROM {mann_whitney_test_sql(_CURVE.format("ads"), _CURVE.format("organic"))}
"""

EXPERIMENT_GROUP_RETENTION = f"""
WITH {FEED_CTE},
members AS (
    SELECT exp_group, user_id, count(*) OVER (PARTITION BY exp_group) AS group_size FROM feed
    WHERE day BETWEEN '2022-11-02' AND '2022-11-08' AND exp_group BETWEEN 0 AND 3
    GROUP BY exp_group, user_id
)
SELECT members.exp_group, (day - DATE '2022-11-08')::INT AS day_offset,
       count(DISTINCT user_id) AS users, group_size, users / group_size AS retention
FROM members JOIN feed USING (user_id) WHERE day > '2022-11-08'
GROUP BY members.exp_group, day, group_size
"""

_COHORT_PURCHASES_CTE = f"""{PURCHASES_CTE},
placed AS (
    SELECT *, min(month) OVER (PARTITION BY customer_unique_id) AS cohort,
           date_diff('month', cohort, month)::INT AS month_offset
    FROM purchases WHERE month IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT customer_unique_id) AS cohort_size FROM placed GROUP BY ALL)
"""

MONTHLY_COHORT_RETENTION = f"""
WITH {_COHORT_PURCHASES_CTE}
SELECT cohort, month_offset, count(DISTINCT customer_unique_id) AS buyers, cohort_size,
       buyers / cohort_size AS retention
FROM placed JOIN sizes USING (cohort) GROUP BY cohort, month_offset, cohort_size
"""

MONTHLY_RETENTION_MATRIX = f"""
WITH cells AS ({MONTHLY_COHORT_RETENTION}),
grid AS (
    SELECT cohort, cohort_size,
           unnest(generate_series(0, (SELECT max(month_offset) FROM cells))) AS month_offset
    FROM cells WHERE cells.month_offset = 0
)
SELECT cohort, cohort_size, list(retention ORDER BY month_offset) AS retention
FROM grid LEFT JOIN cells USING (cohort, cohort_size, month_offset) GROUP BY ALL
"""

BEST_COHORT = f"""
WITH cells AS (SELECT * FROM ({MONTHLY_COHORT_RETENTION}) WHERE month_offset = 3)
SELECT scope, cohort, cohort_size, buyers AS returned, retention
FROM (
    SELECT 'all' AS scope, * FROM cells
    UNION ALL SELECT '2017', * FROM cells WHERE year(cohort) = 2017
)
QUALIFY row_number() OVER (PARTITION BY scope ORDER BY retention DESC, cohort) = 1
"""

COHORT_REVENUE_CURVE = f"""
WITH {_COHORT_PURCHASES_CTE},
months AS (
    SELECT cohort, month_offset, cohort_size, count(DISTINCT order_id) AS purchases,
           coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue
    FROM placed JOIN sizes USING (cohort) LEFT JOIN shop_order_items USING (order_id) GROUP BY ALL
)
SELECT *, (sum(revenue) OVER so_far)::DECIMAL(28, 2) AS running_revenue,
       running_revenue::DOUBLE / cohort_size AS revenue_per_buyer
FROM months WINDOW so_far AS (PARTITION BY cohort ORDER BY month_offset)
"""
