"""Strict parsing of CSV lines and field values.

Spark's CSV reader tolerates malformed quoting and accepts many number and timestamp formats. This
module defines an exact grammar so that loads can quarantine every malformed line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType, TimestampNTZType

# A field is either quoted, with embedded quotes doubled, or contains no quotes or commas.
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"|[^,"]*+)'

INTEGER_PATTERN = r"-?[0-9]{1,18}"
DECIMAL_PATTERN = INTEGER_PATTERN + r"\.[0-9]+"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _unquote(field: Column) -> Column:
    content = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, returning null if its quoting is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    raw_fields = F.regexp_extract_all(terminated_line, F.lit(f"({FIELD_PATTERN}),"), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        matches(terminated_line, f"(?:{FIELD_PATTERN},)*+"),
        F.transform(raw_fields, _unquote),
    )


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if it is empty or invalid."""
    if isinstance(data_type, StringType):
        return F.when(text != "", text)
    if isinstance(data_type, TimestampNTZType):
        pattern = TIMESTAMP_PATTERN
    elif (
        isinstance(data_type, DecimalType) and 0 < data_type.scale < data_type.precision
    ):
        integer_digits = data_type.precision - data_type.scale
        pattern = rf"-?[0-9]{{1,{integer_digits}}}(?:\.[0-9]{{1,{data_type.scale}}})?"
    else:
        raise TypeError(
            f"No strict text form is defined for {data_type.simpleString()}"
        )
    return F.when(matches(text, pattern), text.try_cast(data_type))
