"""DuckDB reference SQL for the queries in ``loads``."""

from metricloom.plans.shared_sql import FEED_CTE, LIKES, MESSAGES_CTE, VIEWS
from metricloom.sources.schemas import EXPORT_RECORDS

_FIELD_PATTERN = '("([^"]|"")*"|[^,"]*)'


def _split_fields_sql(export: str) -> str:
    """Build SQL that splits each export line into a ``fields`` list, or null if it is malformed."""
    columns = EXPORT_RECORDS[export].names
    well_formed = (
        f"regexp_full_match(line_text || ',', '({_FIELD_PATTERN},){{{len(columns)}}}')"
    )
    return f"""(
        SELECT *, CASE WHEN {well_formed} THEN [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)
        ] END AS fields
        FROM {export} WHERE line_text NOT IN ('', '{",".join(columns)}')
    )"""


def _parse_timestamp_sql(text: str) -> str:
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    matches_format = f"strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text}"
    return f"CASE WHEN {matches_format} AND year({parsed}) BETWEEN 1 AND 9999 THEN {parsed} END"


def _parse_price_sql(text: str) -> str:
    matches_format = rf"regexp_full_match({text}, '-?[0-9]{{1,16}}(\.[0-9][0-9]?)?')"
    return f"CASE WHEN {matches_format} THEN try_cast({text} AS DECIMAL(18, 2)) END"


def _parse_export_sql(export: str) -> str:
    parsers = {
        "string": str,
        "timestamp_ntz": _parse_timestamp_sql,
        "decimal(18,2)": _parse_price_sql,
    }
    exprs = {
        field.name: parsers[field.dataType.simpleString()](f"fields[{position}]")
        for position, field in enumerate(EXPORT_RECORDS[export], start=1)
    }
    parse_checks = [
        f"(fields[{position}] IS NULL OR {expr} IS NOT NULL)"
        for position, expr in enumerate(exprs.values(), start=1)
    ]
    return f"""(
        SELECT line_id, fields[1] IS NOT NULL AND {" AND ".join(parse_checks)} AS good,
               {", ".join(f"if(good, {expr}, NULL) AS {name}" for name, expr in exprs.items())},
               exported_at
        FROM {_split_fields_sql(export)}
    )"""


def latest_valid_records_sql(export: str, key: str = "line_id") -> str:
    """Build SQL that deduplicates an export, keeping the latest valid record per ``key``."""
    return f"""
        SELECT * EXCLUDE (line_id, good) FROM {_parse_export_sql(export)} WHERE good
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY exported_at DESC, line_id DESC) = 1
    """


LOAD_CUSTOMERS_CSV = (
    f"SELECT * EXCLUDE (exported_at) FROM {_parse_export_sql('csv_customers')}"
)
LOAD_ORDERS_CSV = (
    f"SELECT * EXCLUDE (exported_at) FROM {_parse_export_sql('csv_orders')}"
)
LOAD_ORDER_ITEMS_CSV = (
    f"SELECT * EXCLUDE (exported_at) FROM {_parse_export_sql('csv_order_items')}"
)

_VALUE_TYPE_COUNTS = " UNION ALL ".join(
    rf"""
    SELECT '{export}' AS table_name, '{name}' AS column_name,
           count(*) FILTER (x IS NULL) AS null_values,
           count(*) FILTER (regexp_full_match(x, '-?[0-9]{{1,18}}')) AS integer_values,
           count(*) FILTER (regexp_full_match(x, '-?[0-9]{{1,18}}\.[0-9]+')) AS decimal_values,
           count({_parse_timestamp_sql("x")}) AS timestamp_values,
           count(x) - integer_values - decimal_values - timestamp_values AS text_values
    FROM (SELECT fields[{position}] AS x FROM {_split_fields_sql(export)} WHERE fields IS NOT NULL)
    """
    for export, schema in EXPORT_RECORDS.items()
    for position, name in enumerate(schema.names, start=1)
)

INFER_CSV_TYPES = f"""
SELECT *, CASE WHEN text_values > 0 THEN 'string'
               WHEN timestamp_values > 0 AND integer_values + decimal_values > 0 THEN 'string'
               WHEN timestamp_values > 0 THEN 'timestamp'
               WHEN decimal_values > 0 THEN 'double'
               WHEN integer_values > 0 THEN 'bigint'
               ELSE 'string' END AS inferred_type
FROM ({_VALUE_TYPE_COUNTS})
"""

UPSERT_ORDER_EXPORTS = f"""
WITH changes AS ({latest_valid_records_sql("csv_orders", "order_id")})
SELECT * EXCLUDE (exported_at),
       if(order_id IN (SELECT order_id FROM shop_orders), 'updated', 'inserted') AS origin,
       exported_at
FROM changes
UNION ALL
SELECT *, 'kept', NULL FROM shop_orders ANTI JOIN changes USING (order_id)
"""

LOAD_FEED_BY_DAY = f"""
SELECT CASE WHEN time IS NULL THEN 'no_time'
            WHEN user_id IS NULL THEN 'no_user'
            ELSE strftime(time, '%Y-%m-%d') END AS destination,
       count(*) AS row_count, count(DISTINCT user_id) AS users,
       count(*) - {VIEWS} - {LIKES} AS other_actions,
       min(time) AS first_time, max(time) AS last_time
FROM feed_actions GROUP BY destination
"""

MERGE_USER_DAYS = f"""
WITH {FEED_CTE}, {MESSAGES_CTE}
SELECT user_id, day, count(*) FILTER (in_feed) AS feed_rows, {VIEWS} AS views, {LIKES} AS likes,
       count(*) FILTER (NOT in_feed) AS messages, min(time) AS first_time, max(time) AS last_time
FROM (
    SELECT user_id, day, time, action, true AS in_feed FROM feed
    UNION ALL SELECT user_id, day, time, NULL, false FROM sent
)
GROUP BY user_id, day
"""
