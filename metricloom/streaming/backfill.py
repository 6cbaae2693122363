"""Backfill streaming jobs by replaying stored logs in arrival order."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from metricloom.session import run_concurrently
from metricloom.sources import files
from metricloom.sources.increments import LABEL_GLOB, split_by_arrival
from metricloom.sources.schemas import TABLES
from metricloom.streaming.base import StreamJob, run_available_now


def stream_landing(spark: SparkSession, landing_dir: str, table_name: str) -> DataFrame:
    """Stream the increments that ``backfill`` writes to a landing directory."""
    return spark.readStream.schema(TABLES[table_name]).parquet(
        f"{landing_dir}/{LABEL_GLOB}"
    )


def _write_landing_files(rows: DataFrame, path: str) -> None:
    staging_path = files.new_staging_path(path)
    rows.write.parquet(staging_path)
    files.rename_atomically(rows.sparkSession, staging_path, path)


def backfill(
    jobs: Sequence[StreamJob], logs: Mapping[str, DataFrame], boundaries: Sequence[date]
) -> None:
    """Write stored logs to the landing directories in increments, running the jobs after each.

    ``logs`` maps each landing directory to its log, and ``boundaries`` split the logs by
    ``received_at``. Increments are labelled and written atomically, so repeating the call after an
    interruption, or once the logs have grown, resumes after the last increment written.
    """
    spark, pending_writes = jobs[0].spark, []
    for landing_dir, log_df in logs.items():
        last_label = max(files.find(spark, landing_dir, LABEL_GLOB), default="")
        increments = split_by_arrival(log_df, "received_at", boundaries, last_label)
        pending_writes.append(
            [
                partial(
                    _write_landing_files, increments[label], f"{landing_dir}/{label}"
                )
                for label in increments
            ]
        )
    # Run the jobs even with nothing to write, since the last increment may still be unprocessed.
    for write_tasks in list(zip_longest(*pending_writes)) or [()]:
        run_concurrently(spark, filter(None, write_tasks))
        run_available_now(*jobs)
