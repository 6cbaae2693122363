"""Read and write CSV and TSV files with a header, for exchanging tables with other tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from metricloom.sources.tables import FULL_TABLE_LABEL, save_commit

TAB = "\t"

# Escape quotes by doubling them, preserve whitespace, and write timestamps with second precision.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_delimited(
    df: DataFrame, path: str, separator: str = ",", run_label: str = FULL_TABLE_LABEL
) -> str:
    """Write ``df`` as delimited files to a new directory under ``path`` and return its path."""
    writer = df.write.format("csv").options(sep=separator, **CSV_OPTIONS)
    return f"{path}/{save_commit(df.sparkSession, writer, path, run_label)}"


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    separator: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Read well-formed delimited files, inferring the schema in an extra pass if none is given.

    The read fails if a header or value does not match the schema. For files that may contain
    malformed lines, use ``jobs.loads.load_csv_files``, which quarantines them. Values with line
    breaks require ``multi_line``, which forces each file to be read by a single task.
    """
    reader = spark.read.options(sep=separator, multiLine=multi_line, **CSV_OPTIONS)
    if schema is None:
        inferred_schema = reader.csv(path, inferSchema=True).schema
        schema = StructType(
            [_to_timestamp_ntz_field(field) for field in inferred_schema]
        )
    return reader.csv(path, schema=schema, enforceSchema=False, mode="FAILFAST")


def _to_timestamp_ntz_field(field: StructField) -> StructField:
    is_timestamp_ltz = isinstance(field.dataType, TimestampType)
    return StructField(field.name, TimestampNTZType()) if is_timestamp_ltz else field
