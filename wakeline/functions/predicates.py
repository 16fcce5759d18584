"""Predicates for filtering and validating reports, using the standard column names."""

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower, when

from wakeline.functions.geo import (
    distance_to_center_km,
    max_latitude_delta,
    max_longitude_delta,
)
from wakeline.settings import Circle, Period, SupportRule, TrackRules


def in_period(period: Period) -> Column:
    """Check that ``report_time`` is in the half-open interval ``[period.start, period.end)``."""
    return (col("report_time") >= lit(period.start)) & (
        col("report_time") < lit(period.end)
    )


def has_valid_coordinates() -> Column:
    """Check that both coordinates are in range, which also excludes null and NaN."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def is_valid_position() -> Column:
    """Check that the report has an MMSI, a timestamp and valid coordinates."""
    return (
        col("mmsi").isNotNull()
        & col("report_time").isNotNull()
        & has_valid_coordinates()
    )


def is_within_radius(area: Circle) -> Column:
    """Check that the report is inside ``area``.

    A bounding-box prefilter allows predicate pushdown and avoids most of the trigonometry.
    """
    lat_delta = max_latitude_delta(area.radius_km)
    lon_delta = max_longitude_delta(area.latitude, area.radius_km)
    # The second range is shifted by 360 degrees. It contains valid longitudes only if the box crosses the antimeridian.
    center_lons = (area.longitude, area.longitude - math.copysign(360, area.longitude))
    return (
        col("latitude").between(area.latitude - lat_delta, area.latitude + lat_delta)
        & reduce(
            or_,
            (
                col("longitude").between(center - lon_delta, center + lon_delta)
                for center in center_lons
            ),
        )
        & (distance_to_center_km(area) <= area.radius_km)
    )


def is_plausible_step(rules: TrackRules) -> Column:
    """Check that the report is the vessel's first, or has a positive time delta and a plausible implied speed."""
    # Implied speed is null when the time delta is zero, so such rows fail the comparison.
    return col("prev_timestamp").isNull() | (
        col("implied_speed_knots") <= rules.max_implied_knots
    )


def has_stationary_status(rules: TrackRules) -> Column:
    """Check whether ``nav_status`` indicates a stationary vessel. Never null."""
    status = lower("nav_status")
    matches = (status.contains(substring) for substring in rules.stationary_statuses)
    return col("nav_status").isNotNull() & reduce(or_, matches, lit(False))


def has_known_speed(rules: TrackRules) -> Column:
    """Check that the reported speed is present and within the valid range."""
    return col("sog").between(0, rules.max_reported_knots)


def has_plausible_speed(rules: TrackRules) -> Column:
    """Check that the reported speed is missing or within the valid range. Never null."""
    return col("sog").isNull() | has_known_speed(rules)


def has_movement_evidence(rules: TrackRules) -> Column:
    """Check whether the reported speed or a recent displacement indicates movement. Never null."""
    has_moved = (col("seconds_from_prev") <= rules.max_gap_seconds) & (
        col("distance_from_prev_km") >= rules.min_step_km
    )
    return coalesce((col("sog") >= rules.min_moving_knots) | has_moved, lit(False))


def is_moving(rules: TrackRules) -> Column:
    """Check whether the vessel is moving; a stationary status overrides any speed. Never null."""
    return (
        has_plausible_speed(rules)
        & has_movement_evidence(rules)
        & ~has_stationary_status(rules)
    )


def direction_or_null(col_name: str) -> Column:
    """Return the course or heading, or null if the transponder sent an out-of-range "not available" sentinel."""
    return when((col(col_name) >= 0) & (col(col_name) < 360), col(col_name))


def is_supported(rule: SupportRule) -> Column:
    """Check that both vessels have enough track points in total, before and after the encounter."""

    def has_enough_points(side: str) -> Column:
        return (
            (col(f"points_{side}") >= rule.min_points)
            & (col(f"points_before_{side}") >= rule.min_before)
            & (col(f"points_after_{side}") >= rule.min_after)
        )

    return has_enough_points("a") & has_enough_points("b")
