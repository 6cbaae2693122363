"""Tests for the published output of scheduled jobs and studies, including on retry."""

import re
from datetime import date, timedelta

from metricloom.functions.dates import DateRange
from metricloom.jobs import reports
from metricloom.jobs.app_studies import run_retention_study
from metricloom.jobs.merges import merge_user_activity
from metricloom.jobs.messages import APP_TITLES
from metricloom.jobs.shop_study import run_shop_study, publish_shop_analysis
from metricloom.operators.engagement import APP_METRICS
from metricloom.operators.events import app_events
from metricloom.plans import engagement, engagement_sql, retention_sql
from metricloom.plans.settings import RFM_YEAR, RUN_TIME, SOURCES
from metricloom.sources.delimited import read_delimited, write_delimited
from metricloom.sources.tables import read_published
from metricloom.sources.warehouse import (
    ShopTables,
    read_exports,
    read_feed,
    read_logs,
    read_shop,
)
from tests.support import (
    assert_same_rows,
    at,
    make_event,
    collect_dicts,
    query_duckdb,
    table,
    collect_sorted_tuples,
)


def test_feed_report_publishes_one_message_per_run_date(spark, tmp_path):
    rows = [make_event(user, "2023-01-09 10:00") for user in range(2500)]
    rows += [make_event(0, "2023-01-09 23:59:59", "like")] * 525 + [
        make_event(0, "2023-01-02 23:59:59")
    ]
    feed_df = table(spark, "feed_actions", rows)
    for run_date in [date(2023, 1, 10), date(2023, 1, 20), date(2023, 1, 10)]:
        reports.run_feed_report(feed_df, run_date, str(tmp_path))
    (_, message), (_, no_data_message) = collect_sorted_tuples(
        read_published(spark, f"{tmp_path}/outbox")
    )
    assert message.splitlines() == [
        "News feed. Metrics for yesterday, 09/01/2023",
        "",
        "DAU    2.5k (2500)",
        "Views  2k (2500)",
        "Likes  1k (525)",
        "CTR    0.210",
    ]
    assert "19/01/2023" in no_data_message and no_data_message.count("n/a") == 4
    assert collect_sorted_tuples(
        read_published(spark, f"{tmp_path}/series"), "metric", "day_label", "value"
    ) == [
        ("ctr", "09-01", 0.21),
        ("dau", "09-01", 2.5),
        ("likes", "09-01", 0.525),
        ("views", "09-01", 2.5),
    ]


def test_late_arriving_rows_do_not_change_message_on_retry(spark, tmp_path):
    rows = [
        make_event(1, "2023-01-08"),
        make_event(2, "2023-01-08", received_at="2023-01-09 11:00"),
    ]
    late_event = make_event(3, "2023-01-08", received_at="2023-01-09 11:00:00.000001")
    run_dates = DateRange(date(2023, 1, 9), date(2023, 1, 10))
    initial_df = reports.publish_feed_messages(
        table(spark, "feed_actions", rows), run_dates, str(tmp_path)
    )
    updated_feed_df = table(spark, "feed_actions", [*rows, late_event])
    retried_df = reports.publish_feed_messages(
        updated_feed_df, DateRange(run_dates.first, run_dates.first), str(tmp_path)
    )
    assert collect_sorted_tuples(retried_df) == collect_sorted_tuples(initial_df)
    assert collect_sorted_tuples(retried_df, "run_date", "dau") == [
        (run_dates.first, 2),
        (run_dates.last, 0),
    ]


def test_app_report_publishes_all_metrics_once(spark, odd_dir, tmp_path):
    for _ in range(2):
        events_df = app_events(*read_logs(spark, odd_dir))
        comparison_df = reports.run_app_report(events_df, RUN_TIME, str(tmp_path))
    ((run_date, message),) = collect_sorted_tuples(
        read_published(spark, f"{tmp_path}/outbox")
    )
    title, _, *lines = message.splitlines()
    assert (run_date, title) == (RUN_TIME.date(), "App report for 2023-01-10")
    assert [line.split(":")[0] for line in lines] == [
        APP_TITLES[name] for name in APP_METRICS
    ]
    dau_both = comparison_df.filter("metric = 'dau_both'").first()
    assert (
        f"yesterday {dau_both.yesterday:g};" in lines[0]
        and f"WoW {dau_both.wow:g}" in lines[0]
    )
    assert "yesterday" not in lines[-1]
    assert collect_sorted_tuples(engagement.app_digest(spark, odd_dir)) == [
        (run_date, message)
    ]
    series = collect_dicts(read_published(spark, f"{tmp_path}/series").drop("run_date"))
    assert_same_rows(series, query_duckdb(odd_dir, engagement_sql.PUBLISH_CHART_SERIES))


def test_app_message_includes_all_non_null_values(spark, data_dir):
    expected = {
        row["metric"]: row
        for row in query_duckdb(data_dir, engagement_sql.DAILY_APP_REPORT)
    }
    lines = engagement.app_digest(spark, data_dir).first().message.splitlines()[2:]
    for metric, line in zip(APP_METRICS, lines, strict=True):
        actual = [
            float(number) for number in re.findall(r"[\d.]+", line.replace(",", ""))
        ]
        assert actual == [
            value for value in expected[metric].values() if isinstance(value, float)
        ]


def test_app_report_lists_every_metric_even_without_data(spark, empty_dir):
    lines = engagement.app_digest(spark, empty_dir).first().message.splitlines()
    assert lines[2:] == [f"{title}: n/a" for title in APP_TITLES.values()]


def test_alert_check_skips_incomplete_bucket_and_alerts_once(spark, tmp_path):
    view_counts = [10, 12, 11, 13, 12, 11, 10, 19, 500]
    rows = [
        make_event(
            1, str(at("2023-01-10 09:00") + timedelta(minutes=15 * bucket_index))
        )
        for bucket_index, count in enumerate(view_counts)
        for _ in range(count)
    ]
    logs = table(spark, "feed_actions", rows), table(spark, "message_actions", [])
    for run_time in ["2023-01-10 10:45", "2023-01-10 11:00", "2023-01-10 11:14"]:
        results_df = reports.run_alert_check(*logs, at(run_time), str(tmp_path))
    assert collect_sorted_tuples(results_df.filter("is_alert"), "metric", "value") == [
        ("views", 19)
    ]
    ((*alert, message),) = collect_sorted_tuples(
        read_published(spark, f"{tmp_path}/outbox")
    )
    assert alert == [at("2023-01-10 11:00"), "views", at("2023-01-10 10:45")]
    assert all(part in message for part in ("views", "19", "190.00%"))
    series_df = read_published(spark, f"{tmp_path}/series")
    chart_points = collect_sorted_tuples(
        series_df, "bucket_start", "value", "upper_band"
    )
    assert [value for _, value, _ in chart_points] == view_counts[:-1] and chart_points[
        -1
    ][2] == 18


def test_retention_study_publishes_matrix_and_curves(spark, odd_dir, tmp_path):
    run_retention_study(read_feed(spark, odd_dir), RUN_TIME, SOURCES, str(tmp_path))
    for name, statement in [
        ("retention_matrix", retention_sql.DAILY_RETENTION_MATRIX),
        ("median_curves", retention_sql.MEDIAN_RETENTION_CURVE),
    ]:
        published = collect_dicts(read_published(spark, f"{tmp_path}/{name}"))
        assert_same_rows(published, query_duckdb(odd_dir, statement))


def test_shop_study_is_idempotent_and_publishes_tables(spark, odd_dir, tmp_path):
    exports = read_exports(spark, odd_dir)
    answers = collect_dicts(run_shop_study(exports, RFM_YEAR, str(tmp_path)))
    assert_same_rows(
        collect_dicts(run_shop_study(exports, RFM_YEAR, str(tmp_path))), answers
    )

    def count_rows(table_name):
        return read_published(spark, f"{tmp_path}/{table_name}").count()

    def sum_answer_values(question):
        return sum(row["value"] for row in answers if row["question"] == question)

    assert (
        count_rows("customer_keys"),
        count_rows("buyers"),
        count_rows("undelivered"),
    ) == (2, 1, 2)
    assert count_rows("peak_weekdays") == sum_answer_values("peak_weekday")
    assert count_rows("rfm_segments") == sum_answer_values("rfm_segment")
    assert count_rows("weekly_rates") >= count_rows("cohort_retention") > 0


def test_shop_study_runs_directly_from_csv_files(spark, sample_dir, tmp_path):
    shop = read_shop(spark, sample_dir)
    files = [
        write_delimited(df, f"{tmp_path}/{name}") for name, df in shop._asdict().items()
    ]
    csv_tables = ShopTables(*[read_delimited(spark, path) for path in files])
    assert_same_rows(
        collect_dicts(
            publish_shop_analysis(csv_tables, RFM_YEAR, f"{tmp_path}/from-files")
        ),
        collect_dicts(publish_shop_analysis(shop, RFM_YEAR, f"{tmp_path}/from-tables")),
    )


def test_app_report_from_merged_user_days_matches_reference_sql(
    spark, odd_dir, tmp_path
):
    merged_df = merge_user_activity(
        app_events(*read_logs(spark, odd_dir)), f"{tmp_path}/user-days"
    )
    comparison_df = reports.run_app_report(merged_df, RUN_TIME, f"{tmp_path}/report")
    assert_same_rows(
        collect_dicts(comparison_df),
        query_duckdb(odd_dir, engagement_sql.DAILY_APP_REPORT),
    )
