"""Split a growing table into increments by arrival time.

Each increment covers a finalized range of arrival times. Its label records the end timestamp and
the cumulative row count, so the next run resumes from that point even with different boundaries.
"""

import re
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.functions.dates import timestamp_ntz_literal
from metricloom.functions.numbers import one_if

LABEL_PATTERN = re.compile(r"through-(?P<end>.+)-rows-(?P<rows>[0-9]+)")
LABEL_GLOB = "through-*"


def _format_label(end_time: datetime, row_count: int) -> str:
    """Format an increment label that sorts lexicographically by end time."""
    return f"through-{end_time.isoformat(timespec='microseconds').replace(':', '')}-rows-{row_count}"


def split_by_arrival(
    df: DataFrame, arrival_col: str, boundaries: Sequence[date], last_label: str = ""
) -> dict[str, DataFrame]:
    """Split the rows that arrived after increment ``last_label`` into ordered, labelled increments.

    Each boundary starts a new increment, and empty increments are omitted. ``arrival_col`` must not
    contain nulls. Raises ``ValueError`` if a new row has an arrival time in a finalized range,
    because it cannot be distinguished from the rows already processed.
    """
    arrived_at = F.col(arrival_col)
    is_new = F.lit(True)
    total_rows = 0
    if last_label:
        label_match = LABEL_PATTERN.fullmatch(last_label)
        is_new = arrived_at > timestamp_ntz_literal(
            datetime.fromisoformat(label_match["end"])
        )
    range_index = F.when(
        is_new,
        sum(
            (
                one_if(arrived_at >= timestamp_ntz_literal(bound))
                for bound in boundaries
            ),
            F.lit(1),
        ),
    )
    range_stats = (
        df.groupBy(F.zeroifnull(range_index))
        .agg(F.max(arrived_at), F.count("*"))
        .collect()
    )
    increments = {}
    for index, end_time, row_count in sorted(range_stats):
        total_rows += row_count
        if index:
            increments[_format_label(end_time, total_rows)] = df.filter(
                is_new & (arrived_at <= timestamp_ntz_literal(end_time))
            )
            is_new = arrived_at > timestamp_ntz_literal(end_time)
        elif row_count > int(label_match["rows"]):
            raise ValueError(
                f"{row_count} rows now lie in the spans that were closed as {last_label}"
            )
    return increments
