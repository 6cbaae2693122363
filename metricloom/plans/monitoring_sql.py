"""DuckDB reference SQL for the queries in ``monitoring``."""

from metricloom.plans.shared_sql import FEED_CTE, LIKES, MESSAGES_CTE, VIEWS

_MONITORING_WINDOW_FILTER = "time >= '2023-01-09 00:00' AND time < '2023-01-10 11:00'"


def points(condition: str = "true") -> str:
    """Build SQL for the five metrics per 15-minute bucket, over rows matching ``condition``."""
    return f"""
    WITH {FEED_CTE}, {MESSAGES_CTE}
    SELECT unnest(['feed_users', 'views', 'likes']) AS metric, bucket_start,
           unnest([count(DISTINCT user_id), {VIEWS}, {LIKES}]) AS value
    FROM feed WHERE {condition} GROUP BY bucket_start
    UNION ALL
    SELECT unnest(['message_users', 'messages']), bucket_start,
           unnest([count(DISTINCT user_id), count(*)])
    FROM sent WHERE {condition} GROUP BY bucket_start
    """


def _iqr_bands_sql(
    series_sql: str, by: str, time: str, value: str, later_points: int
) -> str:
    return f"""
    SELECT *, avg(q25 - 4 * (q75 - q25)) OVER near AS lower_band,
           avg(q75 + 4 * (q75 - q25)) OVER near AS upper_band
    FROM (
        SELECT *, if(count(*) OVER past = 7, quantile_cont({value}, 0.25) OVER past, NULL) AS q25,
               if(count(*) OVER past = 7, quantile_cont({value}, 0.75) OVER past, NULL) AS q75
        FROM ({series_sql})
        WINDOW past AS (PARTITION BY {by} ORDER BY {time} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    )
    WINDOW near AS (
        PARTITION BY {by} ORDER BY {time} ROWS BETWEEN 3 PRECEDING AND {later_points} FOLLOWING
    )
    """


def alert_flags_sql(
    series_sql: str,
    by: str = "metric",
    time: str = "bucket_start",
    value: str = "value",
) -> str:
    """Build SQL that adds trailing IQR bands to a time series and flags points outside them."""
    return f"""
    SELECT * EXCLUDE (q25, q75),
           coalesce({value} < lower_band OR {value} > upper_band, false) AS is_alert
    FROM ({_iqr_bands_sql(series_sql, by, time, value, later_points=0)})
    """


BUCKET_METRICS = points(_MONITORING_WINDOW_FILTER)
IQR_BANDS = _iqr_bands_sql(
    BUCKET_METRICS, "metric", "bucket_start", "value", later_points=3
)
ALERT_HISTORY = alert_flags_sql(points())

QUARTER_HOUR_ALERT_RUN = f"""
WITH newest AS (
    SELECT *,
           value / nullif(lag(value) OVER (PARTITION BY metric ORDER BY bucket_start), 0) AS ratio
    FROM ({alert_flags_sql(BUCKET_METRICS)})
    QUALIFY bucket_start = max(bucket_start) OVER (PARTITION BY metric)
)
SELECT *, ratio - 1 AS rel_change,
       if(is_alert, concat_ws(chr(10), 'Metric ' || metric || ' is outside its expected range.',
                              'Current value: ' || value,
                              'Of the previous value: '
                              || coalesce(printf('%.2f%%', ratio * 100), 'n/a')), NULL) AS message
FROM newest
"""

QUARTER_HOUR_TSV_EXTRACT = f"""
WITH {FEED_CTE}, {MESSAGES_CTE}
SELECT service, bucket_start, bucket_start::DATE AS day, strftime(bucket_start, '%H:%M') AS hm,
       users, views, likes, messages
FROM (
    SELECT 'feed' AS service, bucket_start, count(DISTINCT user_id) AS users,
           {VIEWS} AS views, {LIKES} AS likes, NULL AS messages
    FROM feed WHERE {_MONITORING_WINDOW_FILTER} GROUP BY bucket_start
    UNION ALL
    SELECT 'messages', bucket_start, count(DISTINCT user_id), NULL, NULL, count(*)
    FROM sent WHERE {_MONITORING_WINDOW_FILTER} GROUP BY bucket_start
)
"""

_SLICE_ACTIONS = f"""
    WITH {FEED_CTE},
    sources AS (SELECT unnest(['ads', 'organic']) AS source),
    slices AS (SELECT *, unnest([0, 1, 2, 3]) AS exp_group FROM sources),
    grid AS (
        SELECT *, unnest(range(TIMESTAMP '2023-01-09', TIMESTAMP '2023-01-10 11:00',
                               INTERVAL 15 MINUTE)) AS bucket_start
        FROM slices
    )
    SELECT source, exp_group, bucket_start, count(user_id) AS actions
    FROM grid LEFT JOIN feed USING (source, exp_group, bucket_start) GROUP BY ALL
"""

ZERO_FILLED_SLICE_ALERTS = alert_flags_sql(
    _SLICE_ACTIONS, by="source, exp_group", value="actions"
)

_USER_ACTIONS = (
    f"WITH {FEED_CTE} SELECT user_id, day, count(*) AS actions FROM feed GROUP BY ALL"
)

USER_ACTIVITY_ALERTS = f"""
SELECT * FROM ({alert_flags_sql(_USER_ACTIONS, by="user_id", time="day", value="actions")})
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY day) > 7
"""

ALERT_INCIDENTS = f"""
WITH runs AS (
    SELECT *, value - if(value > upper_band, upper_band, lower_band) AS excess,
           bucket_start = max(bucket_start) OVER (PARTITION BY metric) AS is_last,
           row_number() OVER (PARTITION BY metric ORDER BY bucket_start)
           - row_number() OVER (PARTITION BY metric, is_alert ORDER BY bucket_start) AS run
    FROM ({ALERT_HISTORY})
)
SELECT metric, min(bucket_start) AS started_at, max(bucket_start) + INTERVAL 15 MINUTE AS ended_at,
       count(*) AS alerts, first(bucket_start ORDER BY abs(excess) DESC, bucket_start) AS peak_at,
       first(value ORDER BY abs(excess) DESC, bucket_start) AS peak_value,
       first(excess ORDER BY abs(excess) DESC, bucket_start) AS peak_excess,
       bool_or(is_last) AS ongoing
FROM runs WHERE is_alert GROUP BY metric, run
"""

ARRIVAL_DELAYS = f"WITH {FEED_CTE}, {MESSAGES_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{service}' AS service, {minutes} AS allowance_minutes, count(*) AS row_count,
           count(*) FILTER (received_at < time) AS early_rows,
           count(*) FILTER (received_at >= bucket_start + INTERVAL {15 + minutes} MINUTE)
           AS late_rows,
           (early_rows + late_rows) / nullif(row_count, 0) AS dropped_share
    FROM {cte_name}
    """
    for service, cte_name in [("feed", "feed"), ("messages", "sent")]
    for minutes in (0, 5, 15, 30, 60, 360, 1440, 5760)
)
