"""Tests that published and merged tables stay consistent after retries and partial writes."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from metricloom.sources.tables import (
    MergedTable,
    publish,
    read_published,
    replaced_folders,
)
from tests.support import make_df, collect_sorted_tuples

COUNTS_SCHEMA = "key string, part string, n long"


def inject_write_failure(df):
    """Return a version of the DataFrame that raises an error when evaluated during a write."""
    return df.repartition(2).withColumn(
        "n",
        F.when(F.spark_partition_id() < 0, F.col("n")).otherwise(F.raise_error("lost")),
    )


def add_up(stored, changes):
    return stored.unionByName(changes).groupBy("key", "part").agg(F.sum("n").alias("n"))


@pytest.fixture(params=[None, "part"])
def counts(request, spark, tmp_path):
    return MergedTable(
        spark,
        str(tmp_path),
        make_df(spark, COUNTS_SCHEMA, []).schema,
        add_up,
        request.param,
    )


def test_retry_overwrites_only_its_own_run(spark, tmp_path):
    path = str(tmp_path)
    publish(make_df(spark, COUNTS_SCHEMA, [("a", "x", 1)]), path, "monday")
    publish(make_df(spark, COUNTS_SCHEMA, [("b", "x", 2)]), path, "tuesday")
    publish(make_df(spark, COUNTS_SCHEMA, [("a", "x", 3)]), path, "monday")
    assert collect_sorted_tuples(read_published(spark, path)) == [
        ("a", "x", 3),
        ("b", "x", 2),
    ]
    publish(make_df(spark, COUNTS_SCHEMA, []), path, "tuesday")
    assert collect_sorted_tuples(read_published(spark, path)) == [("a", "x", 3)]


def test_republish_drops_stale_partitions(spark, tmp_path):
    path = str(tmp_path)
    publish(
        make_df(spark, COUNTS_SCHEMA, [("a", "x", 1), ("b", "y", 2)]),
        path,
        partition_by=["part"],
    )
    publish(make_df(spark, COUNTS_SCHEMA, [("a", "x", 5)]), path, partition_by=["part"])
    assert collect_sorted_tuples(read_published(spark, path), "key", "part", "n") == [
        ("a", "x", 5)
    ]


def test_failed_write_preserves_existing_rows_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    df = make_df(spark, COUNTS_SCHEMA, [("a", "x", 1)])
    first_snapshot = publish(df, str(tmp_path))
    with pytest.raises(SparkRuntimeException, match="lost"):
        publish(inject_write_failure(df), str(tmp_path))
    assert collect_sorted_tuples(read_published(spark, str(tmp_path))) == [
        ("a", "x", 1)
    ]
    publish(df.withColumn("n", F.col("n") + 1), str(tmp_path))
    assert collect_sorted_tuples(first_snapshot) == [("a", "x", 1)]
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_missing_table_requires_schema_and_empty_table_preserves_it(spark, tmp_path):
    empty_df = make_df(spark, COUNTS_SCHEMA, [])
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
    assert (
        read_published(spark, str(tmp_path), empty_df.schema).dtypes == empty_df.dtypes
    )
    assert (
        publish(empty_df, str(tmp_path), partition_by=["part"]).dtypes
        == empty_df.dtypes
    )


@pytest.mark.parametrize("label", ["", "a/b", "a*", "11:00"])
def test_publish_rejects_path_unsafe_labels(spark, tmp_path, label):
    with pytest.raises(ValueError, match="may hold only"):
        publish(make_df(spark, COUNTS_SCHEMA, []), str(tmp_path), label)


def test_merge_is_idempotent(spark, counts):
    assert counts.merge(
        make_df(spark, COUNTS_SCHEMA, [("a", "1:1", 1), ("b", "y", 1)]), "first"
    )
    assert counts.merge(make_df(spark, COUNTS_SCHEMA, []), "quiet")
    second_batch = make_df(spark, COUNTS_SCHEMA, [("a", "1:1", 2), ("c", "z", 1)])
    assert counts.merge(second_batch, "second")
    assert not counts.merge(second_batch, "second")
    assert counts.applied() == ["first", "quiet", "second"]
    assert collect_sorted_tuples(counts.read()) == [
        ("a", "1:1", 3),
        ("b", "y", 1),
        ("c", "z", 1),
    ]


def test_merge_without_commit_marker_is_ignored(spark, counts):
    df = make_df(spark, COUNTS_SCHEMA, [("a", "x", 1)])
    counts.merge(df, "first")
    counts.merge(df, "second")
    Path(counts.path, "_versions", "2").unlink()
    assert (counts.applied(), collect_sorted_tuples(counts.read())) == (
        ["first"],
        [("a", "x", 1)],
    )
    counts.merge(df, "second")
    assert collect_sorted_tuples(counts.read()) == [("a", "x", 2)]


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = MergedTable(
        spark, str(tmp_path), make_df(spark, COUNTS_SCHEMA, []).schema, add_up, "part"
    )
    table.merge(make_df(spark, COUNTS_SCHEMA, [("a", "x", 1), ("b", "y", 1)]), "first")
    table.merge(make_df(spark, COUNTS_SCHEMA, [("c", "y", 1)]), "second")
    assert [folder.name for folder in tmp_path.glob("*-second/part=*")] == ["part=y"]


def delete_files(folders):
    files = [file for folder in folders for file in Path(folder).glob("*.parquet")]
    assert files
    for file in files:
        file.unlink()


def test_superseded_published_versions_can_be_deleted(spark, tmp_path):
    for run_label, n in [("monday", 1), ("tuesday", 2), ("monday", 3)]:
        publish(
            make_df(spark, COUNTS_SCHEMA, [(run_label, "x", n)]),
            str(tmp_path),
            run_label,
        )
    delete_files(replaced_folders(spark, str(tmp_path)))
    assert collect_sorted_tuples(read_published(spark, str(tmp_path)), "n") == [
        (2,),
        (3,),
    ]


def test_superseded_merged_versions_can_be_deleted(spark, counts):
    first_batch = make_df(spark, COUNTS_SCHEMA, [("a", "x", 1), ("b", "y", 1)])
    counts.merge(first_batch, "first")
    counts.merge(make_df(spark, COUNTS_SCHEMA, [("a", "x", 1)]), "second")
    delete_files(counts.replaced_folders())
    assert not counts.merge(first_batch, "first")
    assert collect_sorted_tuples(counts.read()) == [("a", "x", 2), ("b", "y", 1)]
