"""Spherical geometry: distances, speeds and coordinate bounds."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt, when

from wakeline.functions.columns import Operand, as_column, to_scaled_integer
from wakeline.settings import KM_PER_NAUTICAL_MILE, Circle

# Mean radius of the Earth.
EARTH_RADIUS_KM = 6371.0088
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180
METERS_PER_SECOND_PER_KNOT = KM_PER_NAUTICAL_MILE * 1000 / 3600

# Pad prefilter bounds so that floating-point error never drops rows that the exact predicate would keep.
_TOLERANCE_DEGREES = 1e-9


def haversine_km(
    lat_a: Operand, lon_a: Operand, lat_b: Operand, lon_b: Operand
) -> Column:
    """Return the great-circle distance, or null if any coordinate is null. Clamped to avoid NaN near the antipode."""
    lat_a, lon_a, lat_b, lon_b = map(as_column, (lat_a, lon_a, lat_b, lon_b))
    dlat, dlon = lat_b - lat_a, lon_b - lon_a
    squared_half_chord = _haversine(dlat) + cos(radians(lat_a)) * cos(
        radians(lat_b)
    ) * _haversine(dlon)
    half_angle = asin(sqrt(least(squared_half_chord, lit(1.0))))
    return when((dlat + dlon).isNotNull(), half_angle * (2 * EARTH_RADIUS_KM))


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)


def distance_to_center_km(area: Circle) -> Column:
    """Return the distance from a row's ``latitude`` and ``longitude`` to the center of ``area``."""
    return haversine_km(area.latitude, area.longitude, "latitude", "longitude")


def implied_knots(distance_km: Operand, seconds: Operand) -> Column:
    """Return the average speed in knots, or null unless ``seconds`` is positive."""
    seconds = as_column(seconds)
    return when(
        seconds > 0, as_column(distance_km) / (seconds / 3600.0) / KM_PER_NAUTICAL_MILE
    )


def to_micrometers(meters: Operand) -> Column:
    """Convert meters to integer micrometers, so rankings are not affected by floating-point error."""
    return to_scaled_integer(meters, 6)


def max_latitude_delta(distance_km: Column | float) -> Column | float:
    """Return the maximum latitude difference, in degrees, between points at most ``distance_km`` apart."""
    return distance_km / KM_PER_DEGREE + _TOLERANCE_DEGREES


def max_longitude_delta(latitude: Operand, distance_km: Column | float) -> Column:
    """Return an upper bound on the longitude difference within ``distance_km``, or 180 if a pole is in range."""
    lat_delta = lit(max_latitude_delta(distance_km))
    max_abs_lat = least(F.abs(as_column(latitude)) + lat_delta, lit(90.0))
    return least(lat_delta / cos(radians(max_abs_lat)), lit(180.0))


def wrap_longitude(degrees: Column) -> Column:
    """Wrap an angle at most 360 degrees out of range into [-180, 180). In-range values are unchanged."""
    return (
        when(degrees >= 180, degrees - 360)
        .when(degrees < -180, degrees + 360)
        .otherwise(degrees)
    )


def mid_longitude(lon_a: Column, lon_b: Column) -> Column:
    """Return the midpoint of two longitudes along the shorter arc."""
    mean = (lon_a + lon_b) / 2
    return when(F.abs(lon_a - lon_b) > 180, wrap_longitude(mean + 180)).otherwise(mean)


def angle_between(angle_a: Operand, angle_b: Operand) -> Column:
    """Return the smaller angle between two bearings or longitudes, from 0 to 180 degrees."""
    difference = F.abs(as_column(angle_a) - as_column(angle_b))
    return least(difference, 360 - difference)
