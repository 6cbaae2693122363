"""Split CSV files into records, with support for multiline quoted fields.

In a naive parser, one unmatched quote can consume the rest of a file. Here lines are merged only
from a line that leaves a well-formed quoted field open through the next line that closes it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.functions.parsing import FIELD_PATTERN, QUOTED_CONTENT_PATTERN, matches
from metricloom.session import checkpoint
from metricloom.sources.schemas import EXPORT_LINES

OPEN_QUOTE_PATTERN = rf'(?:{FIELD_PATTERN},)*+"{QUOTED_CONTENT_PATTERN}'
CLOSE_QUOTE_PATTERN = rf'{QUOTED_CONTENT_PATTERN}"(?:,{FIELD_PATTERN})*+\r?'


def _with_record_starts(lines: DataFrame) -> DataFrame:
    """Add ``opened_at``, the record's starting line number, to each line of a multiline record.

    Only lines with an odd quote count can open or close a multiline record. Some could do either,
    so they are paired from the start of each chain in which every line could close the previous one.
    """
    text = F.col("line_text")
    line_id = F.col("line_id")
    has_odd_quotes = F.col("is_odd")
    file_window = Window.partitionBy("file_name")
    running_window = file_window.orderBy(line_id).rowsBetween(
        Window.unboundedPreceding, 0
    )
    preceding_window, following_window = [
        file_window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        for order in (line_id, line_id.desc())
    ]

    def last_where(value: Column, condition: Column, window: Window) -> Column:
        return F.last(F.when(condition, value), ignorenulls=True).over(window)

    follows_opener = last_where(
        matches(text, OPEN_QUOTE_PATTERN), has_odd_quotes, preceding_window
    ).eqNullSafe(True)
    starts_chain = has_odd_quotes & ~(
        F.col("follows_opener") & matches(text, CLOSE_QUOTE_PATTERN)
    )
    chain_offset = F.col("odd_number") - last_where(
        F.col("odd_number"), starts_chain, running_window
    )
    closes_record = F.col("closes")
    start_line_id = F.when(
        closes_record, last_where(line_id, has_odd_quotes, preceding_window)
    ).when(
        last_where(closes_record, has_odd_quotes, following_window),
        last_where(line_id, has_odd_quotes, running_window),
    )
    return (
        lines.withColumn("is_odd", F.regexp_count(text, F.lit('"')) % 2 == 1)
        .withColumn("follows_opener", follows_opener)
        .withColumn("odd_number", F.count_if(has_odd_quotes).over(running_window))
        .withColumn("closes", has_odd_quotes & (chain_offset % 2 == 1))
        .select(*lines.columns, start_line_id.alias("opened_at"))
    )


def read_csv_records(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read raw records from a UTF-8 CSV file or directory into the ``EXPORT_LINES`` schema.

    ``line_id`` is the record's starting line number within its file. Lines end in LF or CRLF, and
    blank lines between records are skipped. The read fails if a header does not match ``columns``.
    Each file is sorted by a single task, so large exports should be split across many files.
    """
    file_window = Window.partitionBy("file_name").orderBy("block", "row")
    lines = (
        spark.read.text(path, lineSep="\n")
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
            F.col("value").alias("line_text"),
        )
        .select(
            "file_name", F.row_number().over(file_window).alias("line_id"), "line_text"
        )
    )
    lines = checkpoint(_with_record_starts(lines))
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "line_text")))
    multiline_records = (
        lines.filter(F.col("opened_at").isNotNull())
        .groupBy("file_name", F.col("opened_at").alias("line_id"))
        .agg(F.array_join(sorted_lines["line_text"], "\n").alias("line_text"))
    )
    text = F.col("line_text")
    header_error = F.raise_error(F.concat(F.lit("Unexpected header in "), "file_name"))
    is_record = (
        F.when(F.col("line_id") > 1, text != "")
        .when(F.ltrim(text, F.lit("\ufeff")) == ",".join(columns), False)
        .otherwise(header_error)
    )
    return (
        lines.filter(F.col("opened_at").isNull())
        .drop("opened_at")
        .unionByName(multiline_records)
        .withColumn("line_text", F.regexp_replace(text, r"\r\z", ""))
        .filter(is_record)
        .to(EXPORT_LINES)
    )
