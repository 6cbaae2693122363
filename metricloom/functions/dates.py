"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
EPOCH = datetime(1970, 1, 1)
QUARTER_HOUR = timedelta(minutes=15)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The range ends on {self.last}, before its start on {self.first}"
            )

    def contains(self, column: Column | str) -> Column:
        """Check whether a date or timestamp is in the range. Supports predicate pushdown."""
        return F.to_date(column).between(self.first, self.last)

    def days(self) -> list[date]:
        """Return all dates in the range in ascending order."""
        return [
            self.first + timedelta(days=i)
            for i in range((self.last - self.first).days + 1)
        ]


def get_lookback_range(day: date, num_days: int) -> DateRange:
    """Return the ``num_days`` days preceding ``day``, excluding ``day`` itself."""
    return DateRange(day - timedelta(days=num_days), day - timedelta(days=1))


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of the day for a date or datetime."""
    return datetime.combine(day, time())


def floor_time(value: datetime, bucket_width: timedelta = QUARTER_HOUR) -> datetime:
    """Round ``value`` down to the start of its epoch-aligned time bucket."""
    return value - (value - EPOCH) % bucket_width


def timestamp_ntz_literal(value: date) -> Column:
    """Build a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    if isinstance(value, datetime) and value.tzinfo:
        raise ValueError(f"Give {value} in UTC and without a time zone")
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{int(duration.total_seconds())} seconds"


def time_bucket(column: Column | str, bucket_width: timedelta = QUARTER_HOUR) -> Column:
    """Return the start of the tumbling window containing a timestamp."""
    return F.window(column, format_interval(bucket_width)).start


def to_watermark_timestamp(column: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a watermark-compatible timestamp with second precision.

    Watermarks require ``TimestampType`` and treat anything before 1970 as late data, so values are
    shifted forward by the whole days between year 1 and 1970. A plain cast would also depend on
    the session time zone.
    """
    return F.timestamp_seconds(
        (column - timestamp_ntz_literal(datetime.min)).cast("long")
    )


def from_watermark_timestamp(column: Column) -> Column:
    """Convert the output of ``to_watermark_timestamp`` back to a ``timestamp_ntz``."""
    return timestamp_ntz_literal(datetime.min) + F.make_dt_interval(
        secs=F.unix_seconds(column)
    )


def week_start(column: Column | str) -> Column:
    """Return the Monday of the ISO week."""
    return F.trunc(F.to_date(column), "week")


def month_start(column: Column | str) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(F.to_date(column), "month")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def days_in_month(column: Column | str) -> Column:
    """Return the number of days in the calendar month (28 to 31)."""
    return F.dayofmonth(F.last_day(column))


def elapsed_days(end: Column, start: Column) -> Column:
    """Count full 24-hour periods between timestamps: 26 hours spanning two midnights is 1."""
    return F.extract(F.lit("DAY"), end - start)


def weekday_name(weekday: Column) -> Column:
    """Map a ``weekday()`` index (Monday = 0) to its English name."""
    return F.get(F.lit(list(WEEKDAYS)), weekday)


def format_time_of_day(column: Column | str) -> Column:
    """Format the time of day as ``HH:mm``."""
    return F.format_string("%02d:%02d", F.hour(column), F.minute(column))
