"""DuckDB reference SQL for the queries in ``streams``."""

from metricloom.plans.engagement_sql import DAILY_AUDIENCE_SPLIT, DAILY_FEED_KPIS
from metricloom.plans.experiments_sql import USER_CTR
from metricloom.plans.monitoring_sql import points, alert_flags_sql
from metricloom.plans.retention_sql import COHORT_SIZES
from metricloom.plans.shared_sql import FEED_CTE, LIKES, VIEWS

STREAM_BUCKET_METRICS = points()
STREAM_AUDIENCE_SPLIT = DAILY_AUDIENCE_SPLIT
STREAM_DAILY_KPIS = DAILY_FEED_KPIS
STREAM_COHORT_SIZES = COHORT_SIZES

STREAM_EXPERIMENT_TOTALS = f"""
SELECT exp_group, count(*) AS units, sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views,
       sum(likes) / nullif(sum(views), 0) AS pooled_ctr, count(ctr) AS rated_units,
       avg(ctr) AS mean_ctr, var_samp(ctr) AS var_ctr
FROM ({USER_CTR}) GROUP BY exp_group
"""


def _closed_bucket_events_cte(table: str) -> str:
    """Build a CTE that filters a log table to on-time events in closed 15-minute buckets."""
    close_time = "time_bucket(INTERVAL 15 MINUTE, time) + INTERVAL 30 MINUTE"
    return f"""{table} AS (
        SELECT * FROM {table}
        WHERE user_id IS NOT NULL AND received_at >= time AND received_at < {close_time}
        QUALIFY {close_time} <= max(time) OVER ()
    )"""


STREAM_CLOSED_BUCKETS = f"""
WITH {_closed_bucket_events_cte("feed_actions")}, {FEED_CTE}
SELECT bucket_start, count(DISTINCT user_id) AS feed_users, {VIEWS} AS views, {LIKES} AS likes
FROM feed GROUP BY bucket_start
"""

STREAM_ANOMALY_ALERTS = f"""
WITH {_closed_bucket_events_cte("feed_actions")}, {_closed_bucket_events_cte("message_actions")}
SELECT * EXCLUDE (is_alert) FROM ({alert_flags_sql(points())}) WHERE is_alert
"""
