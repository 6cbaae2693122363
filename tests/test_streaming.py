"""Tests that streaming output is independent of batch boundaries, restarts and replays."""

import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from metricloom.operators import engagement
from metricloom.operators.events import app_events, feed_events, message_events
from metricloom.operators.experiments import filter_experiment_events
from metricloom.plans import streams_sql
from metricloom.plans.settings import AB_WEEK, GROUPS
from metricloom.sources import files
from metricloom.sources.schemas import LOGS
from metricloom.sources.warehouse import read_logs
from metricloom.streaming.backfill import backfill, stream_landing
from metricloom.streaming.base import STATE_SETTINGS, run_available_now, stream_log
from metricloom.streaming.closed_buckets import AnomalyAlertsJob, ClosedBucketsJob
from metricloom.streaming.cohorts import CohortSizesJob
from metricloom.streaming.running_totals import (
    EstimatedAudienceJob,
    ExperimentTotalsJob,
    QuarterHourMetricsJob,
    RunningTotalsJob,
)
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    make_event,
    collect_dicts,
    session_settings,
    query_duckdb,
    table,
    collect_sorted_tuples,
)


class LandingZone:
    """Per-log input directories that serve as streaming file sources in tests."""

    def __init__(self, spark, folder: Path):
        self.folder = folder
        for log in LOGS:
            (folder / log).mkdir()
        self.feed, self.messages = (
            stream_log(spark, str(folder / log), log) for log in LOGS
        )

    def deliver(self, rows, log="feed_actions"):
        file_index = len(list((self.folder / log).iterdir()))
        staging_path = self.folder / "unfinished"
        pq.write_table(make_arrow_table(log, rows), staging_path)
        staging_path.rename(self.folder / log / f"{file_index}.parquet")


@pytest.fixture
def landing(spark, tmp_path):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield LandingZone(spark, tmp_path)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def crash_before_commit(job):
    """Delete the last checkpoint commit to simulate a crash just after writing batch output."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


def run_in_random_order(landing, new_job):
    """Process shuffled edge-case logs in three runs, recreating the job and replaying one batch."""
    logs = {log: generate_edge_case_tables(seed=1)[log] for log in LOGS}
    for rows in logs.values():
        Random(0).shuffle(rows)
    for run in range(3):
        for log, rows in logs.items():
            landing.deliver(rows[run::3], log)
        run_available_now(job := new_job())
        if run == 1:
            crash_before_commit(job)
    return job.read()


def test_daily_totals_match_batch_query(landing, folder, odd_dir):
    events = app_events(landing.feed, landing.messages)
    daily_totals = run_in_random_order(
        landing, lambda: RunningTotalsJob(events, folder, ["day"])
    )
    split = engagement.audience_split(daily_totals)
    kpis = engagement.feed_kpis(daily_totals).filter("dau > 0")
    assert_same_rows(
        collect_dicts(split), query_duckdb(odd_dir, streams_sql.STREAM_AUDIENCE_SPLIT)
    )
    assert_same_rows(
        collect_dicts(kpis), query_duckdb(odd_dir, streams_sql.STREAM_DAILY_KPIS)
    )


def test_quarter_hour_totals_match_batch_query(landing, folder, odd_dir):
    events = app_events(landing.feed, landing.messages)
    metrics = run_in_random_order(
        landing, lambda: QuarterHourMetricsJob(events, folder)
    )
    assert_same_rows(
        collect_dicts(metrics), query_duckdb(odd_dir, streams_sql.STREAM_BUCKET_METRICS)
    )


def test_experiment_totals_match_batch_query(landing, folder, odd_dir):
    events = filter_experiment_events(feed_events(landing.feed), AB_WEEK, GROUPS)
    group_totals = run_in_random_order(
        landing, lambda: ExperimentTotalsJob(events, folder)
    )
    assert_same_rows(
        collect_dicts(group_totals),
        query_duckdb(odd_dir, streams_sql.STREAM_EXPERIMENT_TOTALS),
    )


def test_cohort_sizes_match_batch_query(landing, folder, odd_dir):
    events = feed_events(landing.feed).filter("source IN ('ads', 'organic')")
    sizes = run_in_random_order(landing, lambda: CohortSizesJob(events, folder))
    assert_same_rows(
        collect_dicts(sizes), query_duckdb(odd_dir, streams_sql.STREAM_COHORT_SIZES)
    )


def test_audience_estimates_are_exact_at_low_cardinality(landing, folder, odd_dir):
    events = feed_events(landing.feed)
    estimates = run_in_random_order(
        landing, lambda: EstimatedAudienceJob(events, folder, ["day"])
    )
    expected_sql = """SELECT time::DATE AS day, count(*) AS actions, count(DISTINCT user_id) AS users
        FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL"""
    assert_same_rows(collect_dicts(estimates), query_duckdb(odd_dir, expected_sql))


def test_backlog_is_split_into_bounded_micro_batches(spark, landing, folder):
    for user_id in (1, 1, 2):
        landing.deliver([make_event(user_id, "2023-01-01")])
    stream = stream_log(spark, f"{landing.folder}/feed_actions", "feed_actions", 1)
    run_available_now(job := RunningTotalsJob(feed_events(stream), folder, ["day"]))
    assert job.table.applied() == ["batch-0", "batch-1", "batch-2"]
    assert collect_sorted_tuples(job.read(), "feed_users", "views") == [(2, 3)]


def test_running_job_processes_new_files(landing, folder):
    job = RunningTotalsJob(feed_events(landing.feed), folder, ["day"])
    query = job.start(every=timedelta(seconds=1))
    try:
        for expected_views in (1, 2):
            landing.deliver([make_event(1, "2023-01-01")])
            query.processAllAvailable()
            assert collect_sorted_tuples(job.read(), "feed_users", "views") == [
                (1, expected_views)
            ]
    finally:
        query.stop()


def test_earlier_event_reassigns_user_and_drops_empty_cohort(landing, folder):
    job = CohortSizesJob(feed_events(landing.feed), folder)
    for time in ["2023-01-05", "2023-01-07", "2023-01-02"]:
        landing.deliver([make_event(0, time)])
        run_available_now(job)
    assert collect_sorted_tuples(job.read()) == [("ads", date(2023, 1, 2), 1)]
    assert collect_sorted_tuples(job.first_days()) == [("ads", 0, date(2023, 1, 2))]


def test_bucket_closes_once_and_drops_late_events(landing, folder):
    job = ClosedBucketsJob(feed_events(landing.feed), folder)

    def run_batch(*rows):
        landing.deliver(rows)
        run_available_now(job)
        return collect_sorted_tuples(job.read(), "bucket_start", "feed_users", "views")

    future_event = make_event(9, "2024-01-01", received_at="2023-01-01 10:02")
    assert run_batch(make_event(1, "2023-01-01 10:00"), future_event) == []
    assert run_batch(make_event(5, "2023-01-01 10:29:59.999998")) == []
    on_time_event = make_event(
        2, "2023-01-01 10:14:59", received_at="2023-01-01 10:29:59.999999"
    )
    first_bucket = [(at("2023-01-01 10:00"), 2, 2)]
    assert run_batch(on_time_event, make_event(5, "2023-01-01 10:30")) == first_bucket
    crash_before_commit(job)
    late_event = make_event(3, "2023-01-01 10:05", received_at="2023-01-01 10:30")
    assert run_batch(late_event) == first_bucket


def test_pre_epoch_buckets_close_normally(landing, folder):
    times = [
        "1969-12-31 23:20",
        "1969-12-31 23:59:59.5",
        "1970-01-01 00:05",
        "1970-01-01 01:00",
    ]
    landing.deliver([make_event(user_id, time) for user_id, time in enumerate(times)])
    run_available_now(job := ClosedBucketsJob(feed_events(landing.feed), folder))
    starts = ["1969-12-31 23:15", "1969-12-31 23:45", "1970-01-01 00:00"]
    assert collect_sorted_tuples(job.read(), "bucket_start", "feed_users") == [
        (at(start), 1) for start in starts
    ]


def test_pre_epoch_spike_triggers_alert(landing, folder):
    hours = [*range(8), 8, 8, 8, 9]
    landing.deliver([make_event(1, f"1969-12-31 {hour:02}:00") for hour in hours])
    run_available_now(
        job := AnomalyAlertsJob(feed_events(landing.feed), folder, "feed")
    )
    assert collect_sorted_tuples(job.read()) == [
        ("views", at("1969-12-31 08:00"), 3, 1.0, 1.0)
    ]


def test_backfill_resumes_after_failure_and_processes_new_rows(
    spark, landing, folder, monkeypatch
):
    rows = [
        make_event(day % 2, "2023-01-01", received_at=f"2023-01-0{day}")
        for day in (1, 2, 3, 4)
    ]
    path = f"{landing.folder}/backfill"
    cutoffs = [date(2023, 1, 2)]
    job = RunningTotalsJob(
        feed_events(stream_landing(spark, path, "feed_actions")), folder, ["day"]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(job, "start", lambda: 1 / 0)
        backfill([job], {path: table(spark, "feed_actions", rows[:3])}, cutoffs)
    for row_count in (3, 4):
        backfill([job], {path: table(spark, "feed_actions", rows[:row_count])}, cutoffs)
        assert collect_sorted_tuples(job.read(), "feed_users", "views") == [
            (2, row_count)
        ]
        cutoffs.append(date(2023, 1, 3))


@pytest.mark.parametrize(
    "new_job", [QuarterHourMetricsJob, ExperimentTotalsJob, CohortSizesJob]
)
def test_micro_batch_reads_and_writes_only_new_data(
    landing, folder, monkeypatch, new_job
):
    landing.deliver([make_event(user_id, "2023-01-01") for user_id in range(50)])
    run_available_now(job := new_job(feed_events(landing.feed), folder))
    # Deliberately corrupt the first batch's output so that any read of it fails.
    for path in Path(job.table.path).rglob("*.parquet"):
        path.write_bytes(b"unreadable")
    original_find, glob_patterns = files.find, []
    monkeypatch.setattr(
        files,
        "find",
        lambda *args: glob_patterns.append(args[-1]) or original_find(*args),
    )

    landing.deliver([make_event(user_id, "2023-01-02") for user_id in (1, 1, 99)])
    query = job.start()
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3
    assert all(pattern.startswith("commit=000002-") for pattern in glob_patterns)
    output_files = Path(job.table.path).glob("commit=000002-*/**/*.parquet")
    assert 1 <= sum(pq.read_metadata(file).num_rows for file in output_files) <= 3


def test_alerts_are_unaffected_by_small_batches_and_replay(
    spark, landing, folder, odd_dir
):
    paths = [f"{landing.folder}/backfill-{log}" for log in LOGS]
    streams = [stream_landing(spark, path, log) for path, log in zip(paths, LOGS)]
    jobs = [
        AnomalyAlertsJob(feed_events(streams[0]), folder, "feed"),
        AnomalyAlertsJob(message_events(streams[1]), folder, "messages"),
    ]
    cutoffs = [
        at(f"2023-01-10 {time}") for time in ("10:20", "10:50", "11:05", "11:20")
    ]
    backfill(jobs, dict(zip(paths, read_logs(spark, odd_dir))), cutoffs)
    crash_before_commit(jobs[0])
    run_available_now(*jobs)
    alerts = collect_dicts(jobs[0].read())
    assert any(alert["bucket_start"] == at("2023-01-10 10:45") for alert in alerts)
    assert_same_rows(alerts, query_duckdb(odd_dir, streams_sql.STREAM_ANOMALY_ALERTS))


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, landing, folder
):
    landing.deliver([make_event(1, "2023-01-01")])
    run_available_now(RunningTotalsJob(feed_events(landing.feed), folder, ["day"]))
    batch_metadata = json.loads(
        Path(folder, "checkpoint", "offsets", "0").read_text().splitlines()[1]
    )
    assert (
        "RocksDB"
        in batch_metadata["conf"]["spark.sql.streaming.stateStore.providerClass"]
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)
