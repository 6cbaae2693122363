"""Test that the CLI dispatches to each job with the given arguments."""

import pyarrow.parquet as pq
import pytest

from metricloom.cli import main
from metricloom.plans.catalog import all_queries
from metricloom.sources.schemas import EXPORT_RECORDS, LOGS
from metricloom.sources.tables import read_published
from tests.support import make_arrow_table, make_event

RUN_TIME_ARGS = "--run-time 2023-01-10T14:00+03:00"
EXPERIMENT_ARGS = "--dates 2022-11-02 2022-11-08 --groups 0 3"


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


def test_sql_saves_full_result(spark, odd_dir, tmp_path):
    statement = "SELECT DISTINCT exp_group FROM feed_actions WHERE exp_group >= :lowest"
    options = ["--param", "lowest", "2", "--show", "1", "--save", str(tmp_path)]
    main(["sql", statement, "--data", odd_dir, *options])
    assert read_published(spark, str(tmp_path)).count() == 3


@pytest.mark.parametrize(
    "command, printed",
    [
        ("query weekly_messages --save", "iso_week"),
        (f"feed-report {RUN_TIME_ARGS} --out", "09-01"),
        (f"app-report {RUN_TIME_ARGS} --out", "stickiness"),
        (f"alert-check {RUN_TIME_ARGS} --out", "2023-01-10 10:45"),
        (f"retention-study {RUN_TIME_ARGS} --sources organic Ads --out", "n_Ads"),
        (f"aa-validation {EXPERIMENT_ARGS} --out", "n_0"),
        (f"ab-study {EXPERIMENT_ARGS} --seed 7 --out", "units_3"),
        (f"linearization-study {EXPERIMENT_ARGS} --out", "linearized_likes"),
        ("shop-study --dates 2017-01-01 2017-12-31 --out", "rfm_segment"),
        (f"stream-experiment {EXPERIMENT_ARGS} --out", "pooled_ctr"),
        (
            "merge-orders {data}/csv_orders.parquet --delivery all --fold --out",
            "inserted",
        ),
    ],
)
def test_command_prints_and_publishes_result(
    spark, odd_dir, tmp_path, capsys, command, printed
):
    args = command.format(data=odd_dir).split()
    main([*args, str(tmp_path), "--data", odd_dir, "--show", "99"])
    assert printed in capsys.readouterr().out
    assert list(tmp_path.rglob("_SUCCESS"))


def parse_printed_rows(capsys) -> list[dict]:
    lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    header, *rows = [[cell.strip() for cell in line.split("|")] for line in lines]
    return [dict(zip(header, row)) for row in rows]


@pytest.mark.parametrize("command", ["stream daily-activity", "merge-user-days"])
def test_second_run_resumes_from_saved_state(spark, tmp_path, capsys, command):
    for log in LOGS:
        (tmp_path / f"{log}.parquet").mkdir()
    for hour in (1, 2):
        batch_path = tmp_path / "feed_actions.parquet" / f"{hour}.parquet"
        pq.write_table(
            make_arrow_table("feed_actions", [make_event(1, f"2023-01-01 0{hour}:00")]),
            batch_path,
        )
        main([*command.split(), f"--data={tmp_path}", f"--out={tmp_path}/out"])
        assert [row["views"] for row in parse_printed_rows(capsys)] == [str(hour)]
        batch_path.unlink()


def test_saved_model_is_reused(spark, odd_dir, empty_dir, tmp_path):
    for data_dir in (empty_dir, odd_dir):
        main(
            f"predict-repurchase --cutoff 2018-01-01 --data {data_dir} --out {tmp_path}".split()
        )
    probabilities = (
        read_published(spark, f"{tmp_path}/predictions")
        .select("probability")
        .distinct()
    )
    assert probabilities.collect() == [(0.5,)]


def test_shop_study_runs_from_three_csv_files(spark, tmp_path, capsys):
    # The malformed record is synthetic test data.
    records = {
        "csv_customers": 'c,u,"two\nlines"\nbroken',
        "csv_orders": "o,c,delivered,2017-01-02 10:00:00,,,,",
        "csv_order_items": "o,p,9.50,",
    }
    for name, schema in EXPORT_RECORDS.items():
        (tmp_path / name).write_text(",".join(schema.names) + "\n" + records[name])
    options = f"--dates 2017-01-01 2017-12-31 --out {tmp_path}/out".split()
    main(["shop-study-csv", *[str(tmp_path / name) for name in records], *options])
    results = {
        (row["question"], row["label"]): row["value"]
        for row in parse_printed_rows(capsys)
    }
    expected_keys = [
        ("peak_weekday", "Monday"),
        ("buyers", "one_time_buyers"),
        ("loaded", "items"),
    ]
    expected_keys += [("multiline", "customers"), ("quarantined", "customers")]
    assert [results[key] for key in expected_keys] == ["1.0"] * 5
