"""Time arithmetic on epoch seconds, so results are in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_seconds(end) - unix_seconds(start)


def time_bucket(timestamp: Column | str, width_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket containing ``timestamp``."""
    return floor(unix_seconds(timestamp) / width_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def format_utc(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    second_of_day = pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY))
    hour = floor(second_of_day / 3600)
    minute = floor(second_of_day / 60) % 60
    return format_string(
        "%s %02d:%02d:%02d",
        utc_date(timestamp).cast("string"),
        hour,
        minute,
        second_of_day % 60,
    )
