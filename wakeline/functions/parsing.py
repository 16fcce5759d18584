"""Strict parsers for report fields. Malformed input yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, try_to_timestamp, when

# Receivers write day-first timestamps in UTC.
TIMESTAMP_FORMAT = "dd/MM/yyyy HH:mm:ss"

# Spark's casts also accept strings such as "1.5f", "0x1p3" or "inf", so validate the format first.
_TIMESTAMP_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4} \d\d:\d\d:\d\d\z"
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_DECIMAL_PATTERN = (
    r"\A *[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|Infinity|NaN) *\z"
)


def parse_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp that exactly matches ``TIMESTAMP_FORMAT``, or return null."""
    utc_timestamp = try_to_timestamp(
        concat(text, lit("Z")), lit(f"{TIMESTAMP_FORMAT}X")
    )
    return when(text.rlike(_TIMESTAMP_PATTERN), utc_timestamp)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with optional sign, or return null. Surrounding spaces are ignored."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a double with optional sign, decimal point and exponent, or return null. Surrounding spaces are ignored."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
