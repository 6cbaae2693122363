"""Parse the shop's CSV exports, which arrive as a table of raw lines.

Each line is parsed independently, so a malformed line cannot corrupt adjacent records.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from metricloom.functions.parsing import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    matches,
    parse_value,
    split_fields,
)
from metricloom.operators.frames import get_latest_per_key, with_null_rows

# When deduplicating by key, keep the record that sorts highest on these columns.
VERSION_COLUMNS = ("exported_at", "line_id")
VALUE_TYPES = ("null", "integer", "decimal", "timestamp", "text")


def _drop_header_and_blank_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    return lines.filter(~F.col("line_text").isin("", ",".join(columns)))


def _with_fields(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Add a ``fields`` array, which is null unless the line has exactly one field per column."""
    # Exploding a one-element array acts as an optimizer barrier. Catalyst would otherwise inline
    # the split into every downstream filter and projection, parsing each line many times.
    split_df = lines.withColumn(
        "fields", F.explode_outer(F.array(split_fields(F.col("line_text"))))
    )
    return split_df.withColumn(
        "fields", F.when(F.array_size("fields") == len(columns), F.col("fields"))
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Drop header and blank lines, then parse the rest with ``parse_records``."""
    return parse_records(_drop_header_and_blank_lines(lines, schema.names), schema)


def parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line_text`` into typed columns and add the validity flag ``good``.

    A line is valid if it is quoted correctly, has the expected field count and a non-null key (the
    first field), and every non-empty field parses as its type. Invalid lines get all-null fields.
    """
    raw_fields = {
        name: F.col("fields")[index] for index, name in enumerate(schema.names)
    }
    parsed_fields = [
        parse_value(raw_fields[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    parsed_df = _with_fields(lines, schema.names).select(
        "*", F.inline_outer(F.array(F.struct(*parsed_fields)))
    )
    has_key = F.col(schema.names[0]).isNotNull()
    type_checks = [
        (text == "") | F.col(name).isNotNull() for name, text in raw_fields.items()
    ]
    return parsed_df.withColumn("good", reduce(and_, type_checks, has_key)).select(
        *lines.columns,
        "good",
        *[F.when(F.col("good"), F.col(name)).alias(name) for name in schema.names],
    )


def get_latest_records(records: DataFrame, key: str) -> DataFrame:
    """Return the latest record for each key by export time, breaking ties by ``line_id``."""
    return get_latest_per_key(records, [key], VERSION_COLUMNS)


def infer_column_types(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Infer each column's narrowest type from all its values, and count the values of each type.

    The counts show what prevents a narrower type. Lines with invalid quoting or the wrong number
    of fields are skipped.
    """
    text = F.col("text")
    value_type = (
        F.when(text == "", "null")
        .when(matches(text, INTEGER_PATTERN), "integer")
        .when(matches(text, DECIMAL_PATTERN), "decimal")
        .when(parse_value(text, TimestampNTZType()).isNotNull(), "timestamp")
        .otherwise("text")
    )
    value_types_df = (
        _with_fields(_drop_header_and_blank_lines(lines, columns), columns)
        .select(F.posexplode("fields").alias("index", "text"))
        .select(
            F.lit(columns)[F.col("index")].alias("column_name"),
            value_type.alias("kind"),
        )
    )
    numeric_count = F.col("integer_values") + F.col("decimal_values")
    non_null_count = numeric_count + F.col("timestamp_values") + F.col("text_values")
    inferred_type = (
        F.when(non_null_count == 0, "string")
        .when(F.col("integer_values") == non_null_count, "bigint")
        .when(numeric_count == non_null_count, "double")
        .when(F.col("timestamp_values") == non_null_count, "timestamp")
        .otherwise("string")
    )
    return (
        with_null_rows(value_types_df, [{"column_name": name} for name in columns])
        .groupBy("column_name")
        .agg(
            *[
                F.count_if(F.col("kind") == name).alias(f"{name}_values")
                for name in VALUE_TYPES
            ]
        )
        .withColumn("inferred_type", inferred_type)
    )
