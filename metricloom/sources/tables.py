"""Parquet tables with atomic commits that tolerate crashes and retries.

Overwriting a Parquet directory deletes the old rows before the new ones are durable. Instead, each
write goes to its own directory, ``<table>/commit=<number>-<label>``, and becomes visible only once
Spark adds the ``_SUCCESS`` marker. Readers never see a partial write, and nothing is ever deleted.
A table supports one writer per label at a time; a keyed table supports only a single writer.
"""

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricloom.session import checkpoint, run_concurrently
from metricloom.sources import files

FULL_TABLE_LABEL = "all"
LABEL_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")


class Commit(NamedTuple):
    """A single write to a table. Commits sort in creation order."""

    number: int
    label: str

    @classmethod
    def of(cls, relative_path: str) -> "Commit":
        """Parse the commit from a path relative to the table root."""
        number, label = (
            relative_path.split("/")[0].removeprefix("commit=").split("-", 1)
        )
        return cls(int(number), label)

    @property
    def folder(self) -> str:
        """The name of the commit's directory."""
        return f"commit={self.number:06d}-{self.label}"


def _check_label(label: str) -> None:
    if not LABEL_PATTERN.fullmatch(label):
        raise ValueError(
            f"The label {label!r} may hold only letters, digits, '_', '.' and '-'"
        )


def list_completed_commits(spark: SparkSession, path: str) -> list[Commit]:
    """List the table's completed commits, oldest first."""
    return sorted(
        Commit.of(marker) for marker in files.find(spark, path, "commit=*/_SUCCESS")
    )


def save_commit(
    spark: SparkSession, writer: DataFrameWriter, path: str, label: str
) -> str:
    """Save a configured writer's output as the next commit and return its directory name."""
    _check_label(label)
    commit_numbers = [
        Commit.of(folder).number for folder in files.find(spark, path, "commit=*")
    ]
    folder = Commit(max(commit_numbers, default=0) + 1, label).folder
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.mode("errorifexists").save(f"{path}/{folder}")
    return folder


def _write_commit(
    rows: DataFrame, path: str, label: str, partition_by: Sequence[str]
) -> str:
    writer = rows.write.format("parquet").partitionBy(*partition_by)
    return save_commit(rows.sparkSession, writer, path, label)


def _read_commits(
    spark: SparkSession, path: str, folders: Sequence[str], schema: StructType | None
) -> DataFrame:
    if not folders:
        if schema is None:
            raise FileNotFoundError(f"Nothing has been published to {path}")
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(1).select(*null_columns).limit(0)
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(*[f"{path}/{folder}" for folder in folders])
    return df.drop("commit") if schema is None else df.select(*schema.names)


def publish(
    rows: DataFrame,
    path: str,
    run: str = FULL_TABLE_LABEL,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Commit one run's rows to a table and return them as read back from storage.

    This replaces the same run's previous output, even if ``rows`` is empty, and does not affect
    other runs. Omit ``run`` for a table that is always fully overwritten.
    """
    folder = _write_commit(rows, path, run, partition_by)
    return _read_commits(rows.sparkSession, path, [folder], rows.schema)


def publish_all(
    tables: Mapping[str, DataFrame], folder: str, run: str = FULL_TABLE_LABEL
) -> dict[str, DataFrame]:
    """Publish several tables concurrently, each to ``<folder>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(publish, df, f"{folder}/{name}", run) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def get_published_runs(spark: SparkSession, path: str) -> dict[str, Commit]:
    """Return the latest commit for each run, ordered by when each run first published."""
    return {commit.label: commit for commit in list_completed_commits(spark, path)}


def replaced_folders(spark: SparkSession, path: str) -> list[str]:
    """List a published table's directories that were superseded by retries and can be expired."""
    commits = list_completed_commits(spark, path)
    latest_commits = {commit.label: commit for commit in commits}
    return [
        f"{path}/{commit.folder}"
        for commit in commits
        if commit != latest_commits[commit.label]
    ]


def read_published(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    runs: Sequence[str] | None = None,
) -> DataFrame:
    """Read the current rows of a published table, optionally restricted to ``runs``.

    If ``schema`` is given, a table with no commits reads as an empty DataFrame.
    """
    latest_commits = get_published_runs(spark, path)
    selected_runs = latest_commits if runs is None else runs
    return _read_commits(
        spark, path, [latest_commits[run].folder for run in selected_runs], schema
    )


class TableVersion(NamedTuple):
    """A snapshot of a keyed table: its data directories after increment ``number``."""

    number: int
    label: str
    folders: list[str]


@dataclass(frozen=True)
class _KeyedTable:
    """A versioned table that commits increments without listing earlier ones.

    An increment is committed by writing a small manifest of the active directories. Manifests are
    numbered consecutively, so binary search finds the latest. ``combine(stored, changes)`` returns
    the rows that replace ``stored``, and must preserve every key.
    """

    spark: SparkSession
    path: str
    schema: StructType
    combine: Callable[[DataFrame, DataFrame], DataFrame]

    def newest(self) -> TableVersion:
        """Return the latest version, or version 0 with an empty label for a new table."""
        low, high = 0, 1
        while files.exists(self.spark, self._version_path(high)):
            low, high = high, 2 * high
        while (mid := (low + high) // 2) > low:
            found = files.exists(self.spark, self._version_path(mid))
            low, high = (mid, high) if found else (low, mid)
        return self._version(low) if low else TableVersion(0, "", [])

    def applied(self) -> list[str]:
        """Return the labels of all applied increments in commit order."""
        return [version.label for version in self._history()]

    def replaced_folders(self) -> list[str]:
        """List the directories that were superseded by later increments and can be expired."""
        all_folders = {
            folder for version in self._history() for folder in version.folders
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted(all_folders - set(self.newest().folders))
        ]

    def _version_path(self, number: int) -> str:
        return f"{self.path}/_versions/{number}"

    def _version(self, number: int) -> TableVersion:
        return TableVersion(
            **json.loads(files.read_text(self.spark, self._version_path(number)))
        )

    def _history(self) -> list[TableVersion]:
        return [self._version(number + 1) for number in range(self.newest().number)]

    def _rows(self, folders: Sequence[str]) -> DataFrame:
        return _read_commits(self.spark, self.path, folders, self.schema)

    def _commit(
        self,
        base_version: TableVersion,
        label: str,
        rows: DataFrame,
        retained_folders: Sequence[str],
        *partition_by: str,
    ) -> None:
        """Commit the next version: ``retained_folders`` plus a new directory holding ``rows``."""
        number = base_version.number + 1
        # The random prefix avoids colliding with output left by a failed attempt.
        folder = Commit(number, f"{uuid.uuid4().hex[:8]}-{label}").folder
        rows.select(*self.schema.names).write.parquet(
            f"{self.path}/{folder}", partitionBy=list(partition_by)
        )
        new_folders = (
            files.find(self.spark, self.path, f"{folder}/*=*")
            if partition_by
            else [folder]
        )
        version = TableVersion(number, label, [*retained_folders, *new_folders])
        files.write_text_atomically(
            self.spark, self._version_path(number), json.dumps(version._asdict())
        )


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


@dataclass(frozen=True)
class MergedTable(_KeyedTable):
    """A read-optimized, copy-on-write keyed table that merges each labelled increment exactly once.

    With ``partition_by``, a merge reads and rewrites only the affected partitions. The partition
    column must be determined by the key and must never be null or empty.
    """

    partition_by: str | None = None

    def read(self, last_partitions: int | None = None) -> DataFrame:
        """Read the current rows, optionally from only the last partitions in lexicographic order."""
        folders = sorted(
            self.newest().folders, key=_parse_partition_value, reverse=True
        )
        return self._rows(folders[:last_partitions])

    def has(self, label: str) -> bool:
        """Return whether the increment with this label has already been merged."""
        _check_label(label)
        return label == self.newest().label or files.exists(
            self.spark, self._label_path(label)
        )

    def merge(self, changes: DataFrame, label: str) -> bool:
        """Upsert ``changes`` into the table. Return ``False`` if ``label`` was already merged.

        One manifest commits both the rows and their label, so a crash cannot leave them out of sync.
        """
        if self.has(label):
            return False
        latest_version = self.newest()
        if latest_version.label and not files.exists(
            self.spark, self._label_path(latest_version.label)
        ):
            files.write_text_atomically(
                self.spark, self._label_path(latest_version.label), ""
            )
        affected_folders = latest_version.folders
        if affected_folders and self.partition_by:
            changes = checkpoint(changes)
            partitions_df = changes.select(
                F.col(self.partition_by).cast("string")
            ).distinct()
            partition_values = {value for (value,) in partitions_df.collect()}
            affected_folders = [
                folder
                for folder in affected_folders
                if _parse_partition_value(folder) in partition_values
            ]
        merged_df = self.combine(self._rows(affected_folders), changes)
        retained_folders = sorted(set(latest_version.folders) - set(affected_folders))
        self._commit(
            latest_version,
            label,
            merged_df,
            retained_folders,
            *filter(None, [self.partition_by]),
        )
        return True

    def _label_path(self, label: str) -> str:
        return f"{self.path}/_labels/{label}.merged"


class AppendedTable(_KeyedTable):
    """A write-optimized, merge-on-read keyed table that stores each increment separately.

    Keys must be unique within an increment. To make retries idempotent, ``combine`` must return the
    same rows no matter how many times an increment was appended.
    """

    def append(self, changes: DataFrame, label: str) -> None:
        """Append an increment without reading the table. The label only names its directory."""
        _check_label(label)
        latest_version = self.newest()
        self._commit(latest_version, label, changes, latest_version.folders)

    def read(self) -> DataFrame:
        """Read the current rows, merging any uncompacted increments."""
        folders = self.newest().folders
        base_df = self._rows(folders[:1])
        return (
            self.combine(base_df, self._rows(folders[1:])) if folders[1:] else base_df
        )

    def fold(self, min_increments: int = 1) -> None:
        """Compact the table into one directory if at least ``min_increments`` are pending."""
        latest_version = self.newest()
        if len(latest_version.folders) > min_increments:
            self._commit(latest_version, "fold", self.read(), [])
