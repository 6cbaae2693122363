"""DuckDB reference SQL for the queries in ``engagement``."""

from metricloom.plans.shared_sql import (
    FEED_CTE,
    LIKES,
    MESSAGES_CTE,
    VIEWS,
    round_to_hundredths_sql,
)

DAILY_FEED_KPIS = f"""
WITH {FEED_CTE}
SELECT day, count(DISTINCT user_id) AS dau, {VIEWS} AS views, {LIKES} AS likes,
       likes / nullif(views, 0) AS ctr
FROM feed GROUP BY day
"""

_DISPLAY_EXPRESSIONS = {
    "dau": "printf('%.1fk', round_even(dau / 1000 * 10, 0) / 10)",
    "views": "printf('%.0fk', round_even(views / 1000, 0))",
    "likes": "printf('%.0fk', round_even(likes / 1000, 0))",
    "ctr": "printf('%.3f', round_even(ctr * 1000, 0) / 1000)",
}

DAILY_FEED_REPORT = f"""
SELECT unnest({list(_DISPLAY_EXPRESSIONS)}) AS metric, day,
       unnest([dau / 1000, views / 1000, likes / 1000, ctr]) AS value,
       strftime(day, '%d-%m') AS day_label,
       unnest(if(day = '2023-01-09', [{", ".join(_DISPLAY_EXPRESSIONS.values())}], NULL)) AS shown
FROM ({DAILY_FEED_KPIS}) WHERE day BETWEEN '2023-01-03' AND '2023-01-09'
"""

FEED_REPORT_OUTBOX = f"""
WITH {FEED_CTE},
reports AS (
    SELECT run::DATE AS run_date, run_date - 1 AS report_day,
           strftime(report_day, '%d/%m/%Y') AS date_label, count(DISTINCT user_id) AS dau,
           {VIEWS} AS views, {LIKES} AS likes, likes / nullif(views, 0) AS ctr
    FROM generate_series(TIMESTAMP '2023-01-04 11:00', '2023-01-10 11:00', INTERVAL 1 DAY) runs(run)
    LEFT JOIN feed ON day = run::DATE - 1 AND received_at <= run GROUP BY run
)
SELECT *, concat_ws(chr(10), 'News feed. Metrics for yesterday, ' || date_label, '',
                    format('DAU    {{}} ({{}})', {_DISPLAY_EXPRESSIONS["dau"]}, dau),
                    format('Views  {{}} ({{}})', {_DISPLAY_EXPRESSIONS["views"]}, views),
                    format('Likes  {{}} ({{}})', {_DISPLAY_EXPRESSIONS["likes"]}, likes),
                    'CTR    ' || coalesce({_DISPLAY_EXPRESSIONS["ctr"]}, 'n/a')) AS message
FROM reports
"""

WAREHOUSE_SQL_EXTRACT = f"""
WITH {FEED_CTE}
SELECT day, source, count(DISTINCT user_id) AS users, {VIEWS} AS views, {LIKES} AS likes,
       likes / nullif(views, 0) AS ctr
FROM feed WHERE day BETWEEN '2023-01-03' AND '2023-01-09' AND source IS NOT NULL
GROUP BY day, source
"""

USER_DAYS_IN_BOTH_SERVICES = f"""
WITH {FEED_CTE}, {MESSAGES_CTE}
SELECT user_id, day FROM feed INTERSECT SELECT user_id, day FROM sent
"""

USER_DAYS_IN_ONE_SERVICE = f"""
WITH {FEED_CTE}, {MESSAGES_CTE}
SELECT user_id, day, 'feed' AS service, count(*) AS actions
FROM feed ANTI JOIN sent USING (user_id, day) GROUP BY user_id, day
UNION ALL
SELECT user_id, day, 'messages', count(*)
FROM sent ANTI JOIN feed USING (user_id, day) GROUP BY user_id, day
"""

DAILY_AUDIENCE_SPLIT = f"""
SELECT day, count(*) FILTER (service = 'both') AS dau_both,
       count(*) FILTER (service = 'feed') AS dau_feed_only,
       count(*) FILTER (service = 'messages') AS dau_messages_only
FROM (
    SELECT day, service FROM ({USER_DAYS_IN_ONE_SERVICE})
    UNION ALL SELECT day, 'both' FROM ({USER_DAYS_IN_BOTH_SERVICES})
)
GROUP BY day
"""

DAILY_ACTIONS_PER_USER = f"""
WITH {MESSAGES_CTE},
messenger AS (SELECT day, count(DISTINCT user_id) AS n, count(*) AS messages FROM sent GROUP BY day)
SELECT day, coalesce(dau, 0) AS feed_users, coalesce(n, 0) AS senders,
       views / dau AS views_per_user, likes / dau AS likes_per_user,
       messages / n AS messages_per_user
FROM ({DAILY_FEED_KPIS}) FULL JOIN messenger USING (day)
"""

WEEKLY_MESSAGES = f"""
WITH {MESSAGES_CTE},
weeks AS (SELECT date_trunc('week', day)::DATE AS monday, count(*) AS n FROM sent GROUP BY monday)
SELECT isoyear(week.monday)::INT AS iso_year, weekofyear(week.monday)::INT AS iso_week,
       week.monday AS week_start, week.n AS messages, week.n / earlier.n AS wow
FROM weeks week LEFT JOIN weeks earlier ON earlier.monday = week.monday - 7
"""

STICKINESS_ALL_TIME = f"""
WITH {FEED_CTE},
days AS (
    SELECT day, count(DISTINCT user_id) AS dau,
           (SELECT count(DISTINCT user_id) FROM feed WHERE time <= '2023-01-10 00:00') AS all_users
    FROM feed WHERE time <= '2023-01-10 11:00' GROUP BY day
)
SELECT *, {round_to_hundredths_sql("dau / nullif(all_users, 0)")} AS stickiness FROM days
"""

STICKINESS_ROLLING = f"""
WITH {FEED_CTE},
visits AS (SELECT DISTINCT user_id, day AS visit FROM feed)
SELECT day, dau, count(DISTINCT user_id) AS mau, dau / mau AS stickiness
FROM ({DAILY_FEED_KPIS}) JOIN visits ON visit BETWEEN day - 29 AND day GROUP BY day, dau
"""

DAILY_COMPARISON_HISTORY = f"""
WITH {FEED_CTE},
series AS (
    SELECT source, unnest(['dau', 'views', 'likes']) AS metric, day,
           unnest([count(DISTINCT user_id), {VIEWS}, {LIKES}]) AS value
    FROM feed WHERE source IN ('ads', 'organic') GROUP BY source, day
)
SELECT *, {round_to_hundredths_sql("value / nullif(day_before, 0)")} AS dod,
       {round_to_hundredths_sql("value / nullif(week_ago, 0)")} AS wow
FROM series
NATURAL LEFT JOIN (SELECT source, metric, day + 1 AS day, value AS day_before FROM series)
NATURAL LEFT JOIN (SELECT source, metric, day + 6 AS day, value AS week_ago FROM series)
NATURAL LEFT JOIN (SELECT source, metric, day + 29 AS day, value AS month_ago FROM series)
"""

PUBLISH_CHART_SERIES = f"""
WITH feed_actions AS (SELECT * FROM feed_actions WHERE time <= '2023-01-10 11:00'),
message_actions AS (SELECT * FROM message_actions WHERE time <= '2023-01-10 11:00')
SELECT metric, day AS period_start, value::DOUBLE AS value
FROM (UNPIVOT ({DAILY_AUDIENCE_SPLIT}) ON COLUMNS('dau_.*') INTO NAME metric VALUE value)
UNION ALL
SELECT metric, day, value
FROM (UNPIVOT ({DAILY_ACTIONS_PER_USER}) ON COLUMNS('.*_per_user') INTO NAME metric VALUE value)
UNION ALL
SELECT 'stickiness', day, stickiness FROM ({STICKINESS_ALL_TIME})
UNION ALL
SELECT 'weekly_messages', week_start, messages FROM ({WEEKLY_MESSAGES})
"""

DAILY_APP_REPORT = f"""
WITH metrics(metric, yesterday, day_before, week_ago, month_ago, wow_top, wow_base) AS (
    SELECT unnest(['dau_both', 'dau_feed_only', 'dau_messages_only', 'messages_per_user',
                   'views_per_user', 'likes_per_user', 'stickiness']),
           '2023-01-09', '2023-01-08', '2023-01-03', '2022-12-11', '2023-01-09', '2023-01-03'
    UNION ALL
    SELECT 'weekly_messages', NULL, NULL, '2023-01-02', '2022-12-12', '2023-01-02', '2022-12-26'
),
picked AS (
    SELECT metric,
           max(if(period_start = COLUMNS('yesterday|day_before|_ago|wow_')::DATE, value, NULL))
    FROM metrics LEFT JOIN ({PUBLISH_CHART_SERIES}) USING (metric) GROUP BY metric
)
SELECT metric, {round_to_hundredths_sql("p.yesterday")} AS yesterday, {round_to_hundredths_sql("week_ago")} AS week_ago,
       {round_to_hundredths_sql("month_ago")} AS month_ago,
       {round_to_hundredths_sql("p.yesterday / nullif(day_before, 0)")} AS dod,
       {round_to_hundredths_sql("wow_top / nullif(wow_base, 0)")} AS wow
FROM picked p(metric, yesterday, day_before, week_ago, month_ago, wow_top, wow_base)
"""
