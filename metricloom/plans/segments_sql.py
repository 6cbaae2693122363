"""DuckDB reference SQL for the queries in ``segments``."""

from metricloom.plans.shared_sql import PURCHASES_CTE


def _buyer_metrics_sql(start: str, end: str) -> str:
    return f"""
    WITH {PURCHASES_CTE},
    valued AS (
        SELECT customer_unique_id, purchased_at, coalesce(sum(price), 0) AS total,
               max(purchased_at) OVER () + INTERVAL 24 HOUR AS anchor
        FROM purchases JOIN shop_order_items USING (order_id)
        WHERE purchased_at >= '{start}' AND purchased_at < '{end}'
        GROUP BY order_id, customer_unique_id, purchased_at
    )
    SELECT customer_unique_id, min(date_sub('day', purchased_at, anchor))::INT AS recency,
           count(*) FILTER (purchased_at >= anchor - INTERVAL 365 DAY) AS frequency,
           sum(if(purchased_at >= anchor - INTERVAL 365 DAY, total, 0))::DECIMAL(28, 2) AS monetary
    FROM valued GROUP BY customer_unique_id
    """


def _count_boundaries_below_sql(metric: str) -> str:
    # Scaling by 10,000 makes every quintile boundary an integer, so rounding recovers it exactly.
    scaled = f"({metric} * 10000)::DOUBLE"
    boundaries = f"(SELECT quantile_cont({scaled}, [0.2, 0.4, 0.6, 0.8]) FROM buyers)"
    return f"(SELECT count(*) FROM unnest({boundaries}) cuts(cut) WHERE round(cut) < {scaled})::INT"


def _score_buyers_sql(start: str, end: str) -> str:
    return f"""
    WITH buyers AS ({_buyer_metrics_sql(start, end)}),
    scores AS (
        SELECT *, 5 - {_count_boundaries_below_sql("recency")} AS r, 1 + {_count_boundaries_below_sql("frequency")} AS f,
               1 + {_count_boundaries_below_sql("monetary")} AS m
        FROM buyers
    )
    SELECT *, concat(r, f, m) AS rfm_score,
           CASE WHEN r <= 2 AND f <= 2 THEN 'hibernating'
                WHEN r <= 2 AND f <= 4 THEN 'at risk'
                WHEN r <= 2 THEN 'can''t lose'
                WHEN r = 3 AND f <= 2 THEN 'about to sleep'
                WHEN r = 3 AND f = 3 THEN 'need attention'
                WHEN r <= 4 AND f >= 4 THEN 'loyal customers'
                WHEN r = 4 AND f = 1 THEN 'promising'
                WHEN f = 1 THEN 'new customers'
                WHEN f <= 3 THEN 'potential loyalists'
                ELSE 'champions' END AS segment
    FROM scores
    """


RFM_METRICS = _buyer_metrics_sql("2017-01-01", "2018-01-01")
RFM_SEGMENTATION = _score_buyers_sql("2017-01-01", "2018-01-01")

RFM_QUINTILES = f"""
SELECT metric, unnest([20, 40, 60, 80]) AS pct,
       unnest(quantile_cont(x::DOUBLE, [0.2, 0.4, 0.6, 0.8])) AS cut
FROM (UNPIVOT ({RFM_METRICS}) ON recency, frequency, monetary INTO NAME metric VALUE x)
GROUP BY metric
"""

RFM_SCORE_DISTRIBUTION = f"""
SELECT dimension, score, count(*) AS buyers,
       (100 * count(*) // sum(count(*)) OVER (PARTITION BY dimension))::INT AS pct,
       count(*) = max(count(*)) OVER (PARTITION BY dimension) AS is_largest
FROM (UNPIVOT ({RFM_SEGMENTATION}) ON r, f INTO NAME dimension VALUE score)
GROUP BY dimension, score
"""

RFM_MONETARY_GRID = f"""
SELECT r, f, m, count(*) AS buyers, count(*) = max(count(*)) OVER (PARTITION BY r, f) AS is_largest
FROM ({RFM_SEGMENTATION}) GROUP BY r, f, m
"""

RFM_SEGMENT_SIZES = f"""
SELECT segment, count(*) AS buyers, (100 * count(*) // sum(count(*)) OVER ())::INT AS pct,
       format('{{:,}} ({{}}%)', buyers, pct) AS label
FROM ({RFM_SEGMENTATION}) GROUP BY segment
"""

RFM_SEGMENT_BOUNDS = f"""
SELECT rfm_score, count(*) AS buyers,
       min(recency) AS recency_min, max(recency) AS recency_max,
       min(frequency) AS frequency_min, max(frequency) AS frequency_max,
       min(monetary) AS monetary_min, max(monetary) AS monetary_max
FROM ({RFM_SEGMENTATION}) GROUP BY rfm_score
"""

RFM_SEGMENT_MIGRATION = f"""
SELECT coalesce(earlier.segment, 'absent') AS from_segment,
       coalesce(later.segment, 'absent') AS to_segment, count(*) AS buyers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share
FROM ({RFM_SEGMENTATION}) earlier
FULL JOIN ({_score_buyers_sql("2017-07-01", "2018-07-01")}) later USING (customer_unique_id)
GROUP BY from_segment, to_segment
"""
