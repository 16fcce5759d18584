"""2D vector math in a local planar projection, where x points east and y points north."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import cos, radians, sin, sqrt, try_divide

from wakeline.functions.columns import Operand, as_column
from wakeline.settings import Circle

# Projection scale: kilometers per degree of latitude, and per degree of longitude at the equator.
KM_PER_DEGREE_LATITUDE = 110.574
KM_PER_DEGREE_LONGITUDE = 111.320


@dataclass(frozen=True, eq=False)
class Vector:
    """A 2D vector of column expressions, with operators for writing geometry in vector notation."""

    x: Column
    y: Column

    @classmethod
    def of(cls, x: Operand, y: Operand) -> Self:
        return cls(as_column(x), as_column(y))

    @classmethod
    def named(cls, prefix: str) -> Self:
        """Build a vector from ``<prefix>_x`` and ``<prefix>_y``, as produced by :meth:`columns`."""
        return cls.of(f"{prefix}_x", f"{prefix}_y")

    @classmethod
    def towards(cls, bearing: Column | str) -> Self:
        """Return the unit vector for a bearing in degrees clockwise from north."""
        angle = radians(bearing)
        return cls(sin(angle), cos(angle))

    def columns(self, prefix: str) -> dict[str, Column]:
        """Return the components as ``<prefix>_x`` and ``<prefix>_y``, for ``DataFrame.withColumns``."""
        return {f"{prefix}_x": self.x, f"{prefix}_y": self.y}

    def __add__(self, other: Self) -> Self:
        return Vector(self.x + other.x, self.y + other.y)

    def __sub__(self, other: Self) -> Self:
        return Vector(self.x - other.x, self.y - other.y)

    def __mul__(self, factor: Column | float) -> Self:
        return Vector(self.x * factor, self.y * factor)

    def dot(self, other: Self) -> Column:
        return self.x * other.x + self.y * other.y

    def cross(self, other: Self) -> Column:
        """Return the 2D cross product, which is positive if ``other`` points to the left of this vector."""
        return self.x * other.y - self.y * other.x

    def length(self) -> Column:
        return sqrt(self.dot(self))

    def turned_right(self) -> Self:
        return Vector(self.y, -self.x)


def to_plane_km(
    origin: Circle, latitude: Operand = "latitude", longitude: Operand = "longitude"
) -> Vector:
    """Convert coordinates to kilometers east and north of the center of ``origin`` (equirectangular projection)."""
    return Vector(
        (as_column(longitude) - origin.longitude)
        * KM_PER_DEGREE_LONGITUDE
        * math.cos(math.radians(origin.latitude)),
        (as_column(latitude) - origin.latitude) * KM_PER_DEGREE_LATITUDE,
    )


def from_plane_km(origin: Circle, point: Vector) -> tuple[Column, Column]:
    """Convert a projected point back to latitude and longitude."""
    km_per_degree_lon = KM_PER_DEGREE_LONGITUDE * math.cos(
        math.radians(origin.latitude)
    )
    return (
        origin.latitude + point.y / KM_PER_DEGREE_LATITUDE,
        origin.longitude + point.x / km_per_degree_lon,
    )


def seconds_to_closest(offset: Vector, relative_velocity: Vector) -> Column:
    """Return the time to closest point of approach (TCPA) at constant velocity; null if relative velocity is zero."""
    return try_divide(
        -offset.dot(relative_velocity), relative_velocity.dot(relative_velocity)
    )
