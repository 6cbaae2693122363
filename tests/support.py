"""Helpers for building small test tables and comparing results."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricloom.sources.schemas import TABLES
from metricloom.sources.warehouse import table_path

Record = Mapping[str, Any]

# Settings that make Spark plan a few thousand rows as it would a large table.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_event(
    user_id: int | None, time: str | None, action: str | None = "view", **overrides: Any
) -> dict:
    """Build an event log row. `received_at` defaults to the event time."""
    received_at = at(overrides.pop("received_at", time or "2023-01-01"))
    defaults = {"source": "ads", "exp_group": 1, "received_at": received_at}
    return {
        "user_id": user_id,
        "time": time and at(time),
        "action": action,
        **defaults,
        **overrides,
    }


def make_arrow_table(name: str, rows: Iterable[Record]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def table(spark: SparkSession, name: str, rows: Iterable[Record]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Missing columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a DataFrame from a DDL schema and tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_warehouse(data_dir: Path, tables: Mapping[str, Iterable[Record]]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def query_duckdb(data_dir: str, statement: str) -> list[dict]:
    """Run a DuckDB statement against the warehouse tables and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _sort_key(row: Record) -> list[str]:
    exact_values = [
        value for _, value in sorted(row.items()) if not isinstance(value, float | list)
    ]
    return [repr(value) for value in exact_values]


def _with_tolerance(name: str, value: Any) -> Any:
    if not isinstance(value, float | list):
        return value
    if name.endswith(("p_value", "_p")):
        return pytest.approx(value, rel=1e-7, abs=1e-300)
    return pytest.approx(value, rel=1e-9, abs=1e-12)


def assert_same_rows(actual: Sequence[Record], expected: Sequence[Record]) -> None:
    """Assert that rows match in any order, with a rounding tolerance for doubles only."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        if actual_row != expected_row:
            assert actual_row == {
                name: _with_tolerance(name, value)
                for name, value in expected_row.items()
            }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan")[0]
        )
