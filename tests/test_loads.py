"""Tests for export parsing, loading, incremental merges, and delimited file I/O.

All malformed lines and malicious parameter values are synthetic.
"""

from datetime import date
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from metricloom.jobs.loads import load_csv_files, load_delivery, load_export, load_log
from metricloom.jobs.merges import OrderTable, merge_user_activity
from metricloom.operators.engagement import rolling_stickiness, user_days
from metricloom.operators.events import aggregate_activity, feed_events
from metricloom.sources.delimited import TAB, read_delimited, write_delimited
from metricloom.sources.exports import infer_column_types, parse_lines
from metricloom.sources.increments import split_by_arrival
from metricloom.sources.schemas import CUSTOMERS, FEED_ACTIONS, ORDER_ITEMS
from metricloom.sources.warehouse import partitioned_log_path, read_feed, run_sql
from tests.support import (
    at,
    make_event,
    make_df,
    table,
    collect_sorted_tuples,
    write_warehouse,
)


def make_export_lines(spark, lines, first_id=0, exported_at="2018-09-03"):
    rows = [
        {
            "line_id": line_id,
            "file_name": "a.csv",
            "exported_at": at(exported_at),
            "line_text": text,
        }
        for line_id, text in enumerate(lines, first_id)
    ]
    return table(spark, "csv_orders", rows)


def test_parse_lines_enforces_strict_quoting_and_preserves_text(spark):
    # The malformed lines are synthetic.
    cases = {
        'a," B ","x, ""y"""': ("a", " B ", 'x, "y"'),
        'a,"",': ("a", None, None),
        'a,\\,"\\"': ("a", "\\", "\\"),
        'a,b,"' + '""' * 200_000 + '"': ("a", "b", '"' * 200_000),
        **dict.fromkeys(['a,b,"open', 'a,b"c,d', 'a, "b",c', 'a,"b"c,d']),
        **dict.fromkeys(["a,b", "a,b,c,", '"",b,c']),
    }
    skipped_lines = [None, "", ",".join(CUSTOMERS.names)]
    parsed_df = parse_lines(
        make_export_lines(spark, [*cases, *skipped_lines]), CUSTOMERS
    )
    assert collect_sorted_tuples(parsed_df, "line_id", "good", *CUSTOMERS.names) == [
        (line_id, fields is not None, *(fields or [None] * 3))
        for line_id, fields in enumerate(cases.values())
    ]


def test_parse_lines_rejects_invalid_prices_and_timestamps(spark):
    # The invalid values are synthetic.
    invalid_prices = ["1.", ".5", "1.234", "+1", "1e3", " 1", "9" * 17]
    invalid_times = [
        "2017-02-29 00:00:00",
        "2017-01-01",
        "2017-01-01 24:00:00",
        "0000-01-01 00:00:00",
    ]
    lines = ["o,p,-1.5,2016-02-29 23:59:59", "o,,,"]
    lines += [f"o,p,{price}," for price in invalid_prices] + [
        f"o,p,1,{time}" for time in invalid_times
    ]
    valid_df = parse_lines(make_export_lines(spark, lines), ORDER_ITEMS).filter("good")
    assert collect_sorted_tuples(valid_df, *ORDER_ITEMS.names) == [
        ("o", None, None, None),
        ("o", "p", Decimal("-1.50"), at("2016-02-29 23:59:59")),
    ]


def test_single_mismatched_value_widens_inferred_type(spark):
    lines = [
        "1,1,2017-01-01 00:00:00,1,",
        "-2,1.5,2017-01-02 00:00:00,2017-01-02 00:00:00,",
        "x",
    ]
    types_df = infer_column_types(make_export_lines(spark, lines), list("abcde"))
    assert [
        dtype
        for _, dtype in collect_sorted_tuples(types_df, "column_name", "inferred_type")
    ] == ("bigint double timestamp string string".split())


def test_repeated_and_overlapping_loads_add_no_duplicates(spark, tmp_path):
    lines = ["a,b,c", "a,b,c", "broken", "d,e,f"]
    load_export(make_export_lines(spark, lines[:3]), CUSTOMERS, str(tmp_path))
    load_export(make_export_lines(spark, lines[:3]), CUSTOMERS, str(tmp_path))
    result = load_export(make_export_lines(spark, lines), CUSTOMERS, str(tmp_path))
    assert collect_sorted_tuples(result.table, "line_id", "customer_id") == [
        (0, "a"),
        (1, "a"),
        (3, "d"),
    ]
    assert collect_sorted_tuples(result.quarantine.drop("exported_at")) == [
        (2, "a.csv", "broken")
    ]


def test_load_log_is_idempotent(spark, tmp_path):
    rows = [
        make_event(1, "2023-01-01"),
        make_event(1, "2023-01-01"),
        make_event(2, "1970-01-01"),
    ]
    feed_df = table(
        spark,
        "feed_actions",
        [*rows, make_event(None, "2023-01-01"), make_event(None, None)],
    )
    load_log(feed_df, FEED_ACTIONS, str(tmp_path), "monday")
    load_log(
        table(spark, "feed_actions", rows[:1]), FEED_ACTIONS, str(tmp_path), "tuesday"
    )
    result = load_log(feed_df, FEED_ACTIONS, str(tmp_path), "monday")
    assert collect_sorted_tuples(result.table.drop("day")) == collect_sorted_tuples(
        table(spark, "feed_actions", rows + rows[:1])
    )
    assert collect_sorted_tuples(result.quarantine, "reason") == [
        ("no_time",),
        ("no_user",),
    ]


def test_first_delivery_backfills_history_without_shadowing_raw_log(spark, tmp_path):
    raw_dir = write_warehouse(tmp_path, {"feed_actions": [make_event(1, "2023-01-01")]})
    partitioned_dir = f"{tmp_path}/by-day"
    for user in (2, 3):
        delivery_df = table(spark, "feed_actions", [make_event(user, "2023-01-02")])
        load_delivery(
            delivery_df, "feed_actions", f"delivery-{user}", raw_dir, partitioned_dir
        )
    assert collect_sorted_tuples(read_feed(spark, partitioned_dir), "user_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_tuples(read_feed(spark, raw_dir), "user_id") == [(1,)]
    with pytest.raises(ValueError, match="another folder"):
        load_delivery(delivery_df, "feed_actions", "beside-the-log", raw_dir, raw_dir)
    load_log(delivery_df, FEED_ACTIONS, partitioned_log_path(raw_dir, "feed_actions"))
    with pytest.raises(ValueError, match="both raw and by date"):
        read_feed(spark, raw_dir)


def test_load_log_rejects_schema_mismatch(spark, tmp_path):
    feed_df = table(spark, "feed_actions", []).drop("source")
    expected_error = "user_id is string but should be bigint; source is absent"
    with pytest.raises(ValueError, match=expected_error):
        load_log(feed_df.withColumn("user_id", F.lit("7")), FEED_ACTIONS, str(tmp_path))


def test_user_activity_merge_resumes_after_failure_and_matches_full_recompute(
    spark, tmp_path
):
    rows = [
        make_event(1, "2023-01-01 12:00"),
        make_event(2, "2023-01-02 12:00", "like"),
        make_event(1, "2023-01-01 08:00", "like", received_at="2023-01-03"),
    ]
    events_df = feed_events(table(spark, "feed_actions", rows))
    cutoffs = [date(2023, 1, 3), date(2023, 1, 2)]
    increments = split_by_arrival(events_df, "received_at", cutoffs)
    assert [df.count() for df in increments.values()] == [1, 1, 1]
    failing_expr = F.when(F.hour("time") == 8, F.raise_error("stopped")).otherwise(
        F.col("likes")
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        merge_user_activity(
            events_df.repartition(2).withColumn("likes", failing_expr),
            str(tmp_path),
            cutoffs,
        )
    assert len(list(tmp_path.glob("_versions/[0-9]*"))) == 2
    merged_df = merge_user_activity(events_df, str(tmp_path), cutoffs)
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(
        user_days(events_df)
    )
    assert collect_sorted_tuples(
        aggregate_activity(merged_df, "day")
    ) == collect_sorted_tuples(aggregate_activity(events_df, "day"))
    assert collect_sorted_tuples(
        rolling_stickiness(merged_df)
    ) == collect_sorted_tuples(rolling_stickiness(events_df))


def test_appended_rows_and_new_cutoff_do_not_double_count(spark, tmp_path):
    def merge_and_get_views(days_received, *cutoff_days):
        rows = [
            make_event(1, "2023-01-01", received_at=f"2023-01-0{day}")
            for day in days_received
        ]
        events_df = feed_events(table(spark, "feed_actions", rows))
        cutoffs = [date(2023, 1, day) for day in cutoff_days]
        return merge_user_activity(events_df, str(tmp_path), cutoffs).first().views

    assert merge_and_get_views([1, 3], 2) == 2
    assert merge_and_get_views([1, 3, 5], 2) == 3
    assert merge_and_get_views([1, 3, 5], 2, 4) == 3
    with pytest.raises(ValueError, match="spans that were closed"):
        merge_and_get_views([1, 3, 5, 5], 2)


def test_merge_export_writes_only_upserted_orders_until_compaction(spark, tmp_path):
    orders = OrderTable(spark, str(tmp_path))
    orders.start_from(
        table(spark, "shop_orders", [{"order_id": str(k)} for k in range(500)])
    )
    lines = [f"{k},c,paid,,,,," for k in range(0, 600, 10)]
    for size in (30, 60):
        orders.merge_export(make_export_lines(spark, lines[:size]), "growing")
        increment_path = f"{orders.table.path}/{orders.table.newest().folders[-1]}"
        assert spark.read.parquet(increment_path).count() == size
    rows_before = collect_sorted_tuples(orders.read())
    orders.fold()
    assert (
        collect_sorted_tuples(orders.read()),
        len(orders.table.newest().folders),
    ) == (rows_before, 1)
    expected_counts = [("inserted", 10), ("kept", 450), ("updated", 50)]
    assert (
        collect_sorted_tuples(orders.read().groupBy("origin").count())
        == expected_counts
    )


@pytest.mark.parametrize("order", [("early", "late"), ("late", "early")])
def test_merge_export_is_order_independent_and_idempotent(spark, tmp_path, order):
    early_lines = ["a,c,shipped,,,,,", "n,c,created,,,,,", "junk"]
    late_lines = ["a,c,lost,,,,,", "a,,,,,,,", "n,c,paid,,,,,"]
    exports = {
        "early": make_export_lines(spark, early_lines, first_id=50),
        "late": make_export_lines(spark, late_lines, exported_at="2018-09-10"),
    }
    initial_df = table(
        spark, "shop_orders", [{"order_id": key, "order_status": "old"} for key in "ak"]
    )
    for increment in [*order, order[0], f"{order[0]}.again"]:
        orders = OrderTable(spark, str(tmp_path))
        orders.start_from(initial_df)
        orders.merge_export(exports[increment.split(".")[0]], increment)
    assert collect_sorted_tuples(
        orders.read(), "order_id", "order_status", "origin", "exported_at"
    ) == [
        ("a", None, "updated", at("2018-09-10")),
        ("k", "old", "kept", None),
        ("n", "paid", "inserted", at("2018-09-10")),
    ]


@pytest.mark.parametrize("separator", [",", TAB])
def test_delimited_round_trip_preserves_schema_and_values(spark, tmp_path, separator):
    source_df = make_df(
        spark,
        "`имя поля` string, at timestamp_ntz, day date, price decimal(18,2)",
        [
            (' a,"b"\t\\ ', at("2022-03-13 02:30"), date(1970, 1, 1), Decimal("-0.10")),
            ("x", None, None, None),
        ],
    )
    files = write_delimited(source_df, str(tmp_path), separator)
    actual_df = read_delimited(spark, files, source_df.schema, separator)
    assert (actual_df.dtypes, collect_sorted_tuples(actual_df)) == (
        source_df.dtypes,
        collect_sorted_tuples(source_df),
    )


def test_delimited_round_trip_preserves_line_breaks(spark, tmp_path):
    source_df = make_df(
        spark, "id int, city string", [(1, 'two\n"lines",\n'), (2, "one")]
    )
    files = write_delimited(source_df, str(tmp_path))
    assert collect_sorted_tuples(
        read_delimited(spark, files, source_df.schema, multi_line=True)
    ) == collect_sorted_tuples(source_df)


def test_csv_load_parses_multiline_records_and_quarantines_only_malformed_ones(
    spark, tmp_path
):
    records = {
        'a,u,"x,\n\n ""y""\n"': ("a", "u", 'x,\n\n "y"\n'),
        'b,u,",\nz"': ("b", "u", ",\nz"),
        "cut,off": None,
        'c,"u\nv","w\r\nx"': ("c", "u\nv", "w\r\nx"),
        'left,open,"for good': None,
        "d,u,plain": ("d", "u", "plain"),
        'e,u,"two\nlines"': ("e", "u", "two\nlines"),
        'stray,qu"ote,x': None,
        ",".join(CUSTOMERS.names): tuple(CUSTOMERS.names),
    }
    (input_dir := tmp_path / "in").mkdir()
    for name, bom, newline in [
        ("unix.csv", "", "\n"),
        ("windows.csv", "\ufeff", "\r\n"),
    ]:
        lines = [bom + ",".join(CUSTOMERS.names), *records, "", ""]
        (input_dir / name).write_bytes(newline.join(lines).encode())
    for _ in range(2):
        result = load_csv_files(spark, str(input_dir), CUSTOMERS, str(tmp_path / "out"))
    assert collect_sorted_tuples(result.table, *CUSTOMERS.names) == sorted(
        [*filter(None, records.values())] * 2
    )
    malformed_rows = [(text,) for text, fields in records.items() if not fields]
    assert collect_sorted_tuples(result.quarantine, "line_text") == sorted(
        malformed_rows * 2
    )
    with pytest.raises(SparkRuntimeException, match="Unexpected header"):
        load_csv_files(spark, str(input_dir), ORDER_ITEMS, str(tmp_path / "items"))


def test_read_delimited_infers_schema_or_validates_header(spark, tmp_path):
    path = tmp_path / "items.csv"
    path.write_text("n,price,at\n1,2.5,2017-01-01 10:00:00\n")
    inferred_df = read_delimited(spark, str(path))
    assert inferred_df.dtypes == [
        ("n", "int"),
        ("price", "double"),
        ("at", "timestamp_ntz"),
    ]
    reordered_schema = inferred_df.select("price", "n", "at").schema
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_delimited(spark, str(path), reordered_schema).collect()


def test_run_sql_binds_parameters_and_supports_quoted_aliases(spark, odd_dir):
    statement = """
        SELECT count(*) > 0 AS `есть строки`, max(source) AS `the source`
        FROM Feed_Actions LEFT SEMI JOIN message_actions USING (user_id) WHERE source = :source
    """
    row = run_sql(spark, odd_dir, statement, {"source": "партнёр"}).first()
    assert row.asDict() == {"есть строки": True, "the source": "партнёр"}
    assert run_sql(spark, odd_dir, statement, {"source": "' OR '' = '"}).first() == (
        False,
        None,
    )


def test_run_sql_leaves_session_temp_views_unchanged(spark, odd_dir):
    spark.range(3).createTempView("shop_orders")
    statement = (
        "SELECT count(*) FROM shop_orders LEFT JOIN shop_customers USING (customer_id)"
    )
    try:
        assert run_sql(spark, odd_dir, statement).first()[0] == 400
        assert spark.table("shop_orders").count() == 3
        assert not spark.catalog.tableExists("shop_customers")
    finally:
        spark.catalog.dropTempView("shop_orders")
