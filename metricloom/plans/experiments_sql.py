"""DuckDB reference SQL for the queries in ``experiments``.

Queries that use random sampling, user hashing or iterative algorithms have no reference SQL.
"""

from metricloom.plans.shared_sql import (
    FEED_CTE,
    LIKES,
    MESSAGES_CTE,
    VIEWS,
    mann_whitney_test_sql,
    normal_p_value_sql,
    welch_test_sql,
)

_AA_WEEK = "day BETWEEN '2022-10-26' AND '2022-11-01'"
_AB_WEEK = "day BETWEEN '2022-11-02' AND '2022-11-08'"
_PAIRS = [(0, 3), (1, 2)]
_WELCH_1_2 = "n_a AS n_1, n_b AS n_2, mean_a AS mean_1, mean_b AS mean_2"


def _units_sql(condition: str) -> str:
    return f"""
        SELECT exp_group, user_id, {LIKES} AS likes, {VIEWS} AS views,
               likes / nullif(views, 0) AS ctr
        FROM feed WHERE {condition} GROUP BY exp_group, user_id
    """


def _group_samples_sql(units: str, metric: str, *groups: int) -> list[str]:
    return [
        f"SELECT {metric} AS x FROM ({units}) WHERE exp_group = {group}"
        for group in groups
    ]


USER_CTR = f"WITH {FEED_CTE} {_units_sql(_AB_WEEK + ' AND exp_group BETWEEN 0 AND 3')}"

EXPERIMENT_GROUP_BALANCE = f"""
WITH {FEED_CTE},
units AS (
    SELECT *, count(*) OVER (PARTITION BY phase, user_id) AS memberships
    FROM (
        SELECT 'aa' AS phase, * FROM ({_units_sql(_AA_WEEK)})
        UNION ALL SELECT 'ab', * FROM ({_units_sql(_AB_WEEK)})
    )
    WHERE exp_group IS NOT NULL
)
SELECT phase, exp_group, count(*) AS users, count(*) FILTER (views = 0) AS users_without_views,
       count(*) FILTER (memberships > 1) AS shared_users,
       sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views,
       sum(likes) / nullif(sum(views), 0) AS pooled_ctr,
       count(*) / sum(count(*)) OVER (PARTITION BY phase) AS user_share
FROM units GROUP BY phase, exp_group
"""

SMOOTHED_CTR = f"""
SELECT exp_group, user_id, likes, views,
       sum(likes) OVER own / nullif(sum(views) OVER own, 0) AS group_ctr,
       (likes + 5 * group_ctr) / (views + 5) AS smoothed_ctr
FROM ({USER_CTR}) WHERE exp_group IN (1, 2) WINDOW own AS (PARTITION BY exp_group)
"""

LINEARIZED_LIKES = f"""
SELECT exp_group, user_id, likes, views,
       sum(likes) FILTER (exp_group <= 1) OVER pair
       / nullif(sum(views) FILTER (exp_group <= 1) OVER pair, 0) AS control_ctr,
       likes - control_ctr * views AS linearized_likes
FROM ({USER_CTR}) WINDOW pair AS (PARTITION BY exp_group IN (0, 3))
"""

CTR_HISTOGRAMS = f"""
WITH points AS (
    SELECT *, min(x) OVER (PARTITION BY metric) AS lo, max(x) OVER (PARTITION BY metric) AS hi
    FROM (
        SELECT 'ctr' AS metric, exp_group, ctr AS x FROM ({USER_CTR})
        UNION ALL SELECT 'smoothed_ctr', exp_group, smoothed_ctr FROM ({SMOOTHED_CTR})
        UNION ALL SELECT 'linearized_likes', exp_group, linearized_likes FROM ({LINEARIZED_LIKES})
    )
    WHERE exp_group IN (1, 2) AND x IS NOT NULL
)
SELECT metric, exp_group,
       if(hi = lo, 1, least(1 + floor(50 * (x - lo) / (hi - lo)), 50))::INT AS bin,
       lo, hi, count(*) AS units
FROM points GROUP BY ALL
"""

CTR_MIDRANKS = f"""
SELECT exp_group, user_id, ctr, count(*) OVER (PARTITION BY ctr) AS tied,
       rank() OVER (ORDER BY ctr) + (tied - 1) / 2 AS midrank
FROM ({USER_CTR}) WHERE exp_group IN (1, 2) AND ctr IS NOT NULL
"""

DAILY_CTR_QUANTILES = f"""
WITH {FEED_CTE},
rates AS (
    SELECT day, exp_group, {LIKES} / {VIEWS} AS ctr FROM feed WHERE exp_group IS NOT NULL
    GROUP BY day, exp_group, user_id HAVING {VIEWS} > 0
)
SELECT day, exp_group, count(*) AS users, quantile_cont(ctr, 0.5) AS ctr_median,
       quantile_cont(ctr, 0.9) AS ctr_p90,
       list(ctr ORDER BY ctr)[9 * count(*) // 10 + 1] AS ctr_p90_observed
FROM rates GROUP BY day, exp_group
"""

WELCH_TTEST = f"""
SELECT {_WELCH_1_2}, var_a AS var_1, var_b AS var_2, t, df, p_value
FROM {welch_test_sql(*_group_samples_sql(USER_CTR, "ctr", 1, 2))}
"""

SMOOTHED_TTEST = f"""
SELECT {_WELCH_1_2}, var_a AS var_1, var_b AS var_2, t, df, p_value
FROM {welch_test_sql(*_group_samples_sql(SMOOTHED_CTR, "smoothed_ctr", 1, 2))}
"""


def _ctr_test_sql(key_expr: str, condition: str) -> str:
    test_sql = welch_test_sql(*_group_samples_sql(_units_sql(condition), "ctr", 1, 2))
    return f"SELECT {key_expr}, {_WELCH_1_2}, t, df, p_value FROM {test_sql}"


WELCH_TEST_BY_SOURCE = f"WITH {FEED_CTE} " + " UNION ALL ".join(
    _ctr_test_sql(f"'{source}' AS source", f"{_AB_WEEK} AND source = '{source}'")
    for source in ("ads", "organic")
)

CUMULATIVE_DAILY_WELCH_TEST = f"WITH {FEED_CTE} " + " UNION ALL ".join(
    _ctr_test_sql(
        f"DATE '2022-11-0{day}' AS through_day",
        f"{_AB_WEEK} AND day <= '2022-11-0{day}'",
    )
    for day in range(2, 9)
)

LINEARIZED_LIKES_STUDY = " UNION ALL ".join(
    f"""
    SELECT {control} AS control, {treatment} AS treatment, '{metric}' AS metric,
           n_a AS n_control, n_b AS n_treatment, mean_a - mean_b AS mean_diff, t, df, p_value
    FROM {welch_test_sql(*_group_samples_sql(units, metric, control, treatment))}
    """
    for control, treatment in _PAIRS
    for metric, units in [("ctr", USER_CTR), ("linearized_likes", LINEARIZED_LIKES)]
)

_COMPARISONS = [(2, 3, _units_sql(_AA_WEEK)), (1, 2, USER_CTR), (0, 3, USER_CTR)]

USER_CTR_RANK_TEST = f"WITH {FEED_CTE} " + " UNION ALL ".join(
    f"SELECT {a} AS group_a, {b} AS group_b, * FROM {mann_whitney_test_sql(*_group_samples_sql(units, 'ctr', a, b))}"
    for a, b, units in _COMPARISONS
)

_GROUP_SIZES = " UNION ALL ".join(f"""
    SELECT {a} AS control, {b} AS treatment, count(*) FILTER (exp_group = {a}) AS n_control,
           count(*) FILTER (exp_group = {b}) AS n_treatment,
           (n_control - count(*) / 2) / nullif(sqrt(count(*) / 4), 0) AS z
    FROM ({units}) WHERE exp_group IN ({a}, {b})
    """ for a, b, units in _COMPARISONS)

SAMPLE_RATIO_TEST = f"""
WITH {FEED_CTE}
SELECT *, p_value < 0.001 AS mismatch
FROM (SELECT *, {normal_p_value_sql("abs(z)")} AS p_value FROM ({_GROUP_SIZES}))
"""

_DELTA_METHOD_RATES = f"""
    SELECT exp_group, sum(likes) OVER own / nullif(sum(views) OVER own, 0) AS rate,
           rate + (likes - rate * views) / avg(views) OVER own AS first_order
    FROM ({USER_CTR}) WINDOW own AS (PARTITION BY exp_group)
"""

POOLED_CTR_DELTA_TEST = " UNION ALL ".join(f"""
    SELECT {control} AS control, {treatment} AS treatment, n_a AS n_control, n_b AS n_treatment,
           mean_a AS ctr_control, mean_b AS ctr_treatment, t, df, p_value
    FROM {welch_test_sql(*_group_samples_sql(_DELTA_METHOD_RATES, "first_order", control, treatment))}
    """ for control, treatment in _PAIRS)

_MESSAGES_PER_UNIT = f"""
    WITH {MESSAGES_CTE}
    SELECT exp_group, count(time) AS messages
    FROM ({USER_CTR}) LEFT JOIN (SELECT * FROM sent WHERE {_AB_WEEK}) USING (user_id)
    GROUP BY exp_group, user_id
"""

MESSAGING_GUARDRAIL_TEST = " UNION ALL ".join(f"""
    SELECT {control} AS control, {treatment} AS treatment, n_a AS n_control, n_b AS n_treatment,
           mean_a AS mean_control, mean_b AS mean_treatment, t, df, p_value
    FROM {welch_test_sql(*_group_samples_sql(_MESSAGES_PER_UNIT, "messages", control, treatment))}
    """ for control, treatment in _PAIRS)


def _cuped_sql(control: int, treatment: int) -> str:
    adjusted_test_sql, unadjusted_test_sql = (
        welch_test_sql(*_group_samples_sql("FROM adjusted", metric, control, treatment))
        for metric in ("z", "y")
    )
    return f"""(
    WITH {FEED_CTE},
    earlier AS (
        SELECT user_id, {LIKES} AS likes, {VIEWS} AS views FROM feed WHERE {_AA_WEEK} GROUP BY ALL
    ),
    units AS (
        SELECT exp_group, linearized_likes AS y, coalesce(earlier.likes, 0) AS likes,
               coalesce(earlier.views, 0) AS views
        FROM ({LINEARIZED_LIKES}) LEFT JOIN earlier USING (user_id)
        WHERE exp_group IN ({control}, {treatment}) AND linearized_likes IS NOT NULL
    ),
    covariates AS (
        SELECT *, likes - views * (
            SELECT coalesce(sum(likes) / nullif(sum(views), 0), 0)
            FROM units WHERE exp_group = {control}
        ) AS before
        FROM units
    ),
    fit AS (
        SELECT if(min(before) < max(before), regr_slope(y, before), 0) AS theta, avg(before) AS mean
        FROM covariates
    ),
    adjusted AS (SELECT *, y - theta * (before - mean) AS z FROM covariates, fit)
    SELECT {control} AS control, {treatment} AS treatment, n_a AS n_control, n_b AS n_treatment,
           theta, mean_a - mean_b AS mean_diff, t, df, p_value,
           (SELECT if(min(y) < max(y), 1 - var_samp(z) / var_samp(y), NULL) FROM adjusted)
           AS variance_reduction,
           (SELECT p_value FROM {unadjusted_test_sql}) AS plain_p
    FROM {adjusted_test_sql}, fit
    )"""


CUPED_LINEARIZED_TEST = " UNION ALL ".join(_cuped_sql(*pair) for pair in _PAIRS)

EXPERIMENT_SIZE_PLAN = f"""
WITH {FEED_CTE},
units AS (
    SELECT *, likes - views * (sum(likes) OVER () / nullif(sum(views) OVER (), 0)) AS linearized
    FROM ({_units_sql(_AA_WEEK + " AND exp_group IN (2, 3)")})
),
metrics(metric, units, unit_variance, level) AS (
    SELECT 'ctr', count(ctr), var_samp(ctr), avg(ctr) FROM units
    UNION ALL
    SELECT 'linearized_likes', count(*), var_samp(linearized), avg(likes)
    FROM units WHERE linearized IS NOT NULL
)
SELECT metric, lift_pct, units, unit_variance, lift_pct / 100 * level AS effect,
       2 * unit_variance * pow(2.801585 / nullif(effect, 0), 2) AS users_per_group
FROM metrics, unnest([1, 2, 5, 10]) lifts(lift_pct)
"""
