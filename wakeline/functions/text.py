"""String normalization and human-readable descriptions of encounters."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    format_string,
    lit,
    lower,
    nullif,
    trim,
    upper,
)

from wakeline.functions.clock import format_utc
from wakeline.functions.columns import as_column, to_scaled_integer
from wakeline.schemas import SUPPORT_COLUMNS

UNDEFINED_TYPE = "undefined"

# Analysts and downstream tools depend on this exact wording.
UNKNOWN_NAME = "UNKNOWN"
SUMMARY_TEMPLATE = """\
Selected closest encounter:
  Vessel A: MMSI %d, name %s
  Vessel B: MMSI %d, name %s
  Timestamp: %s UTC
  Coordinates: %s, %s
  Distance: %s meters
  Time delta: %d seconds"""
DISTANCE_TAG_TEMPLATE = "%s m"
CAPTION_TEMPLATE = "%s UTC | %s m separation | %d s timestamp gap"
SUPPORT_TEMPLATE = "Trajectory support: A=%d points (%d before, %d after), B=%d points (%d before, %d after)"


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(text), lit(""))


def normalize_vessel_name(name: Column | str) -> Column:
    """Uppercase a vessel name and strip transponder padding (spaces and ``@``). Return null if blank."""
    return null_if_empty(upper(btrim(name, lit(" @"))))


def tidy_type(ship_type: Column | str) -> Column:
    """Trim and lowercase a ship type. Return null if blank."""
    return null_if_empty(lower(trim(ship_type)))


def normalize_ship_type(ship_type: Column | str) -> Column:
    """Normalize a ship type into a non-null grouping key, defaulting to ``UNDEFINED_TYPE``."""
    return coalesce(tidy_type(ship_type), lit(UNDEFINED_TYPE))


def format_fixed_point(value: Column | str, decimals: int) -> Column:
    """Format a number with exactly ``decimals`` decimal places, rounding ties toward positive infinity."""
    return format_string(
        f"%.{decimals}f", to_scaled_integer(value, decimals) / float(10**decimals)
    )


def vessel_label(mmsi: Column | str, name: Column | str) -> Column:
    """Return ``<mmsi> - <name>``, or just the MMSI if the name is null or empty."""
    return concat_ws(" - ", as_column(mmsi).cast("string"), null_if_empty(name))


def format_summary() -> Column:
    """Format an encounter row as a seven-line summary."""
    return format_string(
        SUMMARY_TEMPLATE,
        "mmsi_a",
        coalesce(null_if_empty("vessel_name_a"), lit(UNKNOWN_NAME)),
        "mmsi_b",
        coalesce(null_if_empty("vessel_name_b"), lit(UNKNOWN_NAME)),
        format_utc("event_timestamp"),
        format_fixed_point("event_latitude", 6),
        format_fixed_point("event_longitude", 6),
        format_fixed_point("distance_meters", 2),
        "time_delta_seconds",
    )


def distance_tag() -> Column:
    """Format the distance label for an encounter's map marker."""
    return format_string(
        DISTANCE_TAG_TEMPLATE, format_fixed_point("distance_meters", 2)
    )


def format_caption() -> Column:
    """Format an encounter's map caption with its timestamp, distance and time delta."""
    return format_string(
        CAPTION_TEMPLATE,
        format_utc("event_timestamp"),
        format_fixed_point("distance_meters", 2),
        "time_delta_seconds",
    )


def support_text() -> Column:
    """Format both vessels' trajectory support counts on one line."""
    return format_string(SUPPORT_TEMPLATE, *SUPPORT_COLUMNS)
