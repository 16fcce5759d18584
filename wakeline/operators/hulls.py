"""Hull-to-hull clearance. Reported positions locate the antenna, which may be a ship's length from the hull's edge."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, sqrt, when

from wakeline.functions.plane import Vector, to_plane_km
from wakeline.functions.predicates import direction_or_null
from wakeline.operators.joins import lookup_join
from wakeline.operators.vessels import HULL_SIZE_COLUMNS
from wakeline.schemas import ENCOUNTER_KEY
from wakeline.settings import Circle


def compute_hull_clearance(
    encounters: DataFrame, register: DataFrame, origin: Circle = Circle()
) -> DataFrame:
    """Compute ``clearance_meters`` between each encounter's rectangular hulls: 0 on contact, null if either is unknown.

    ``encounters`` must include each side's position, heading and course. Hulls are oriented by heading, falling back
    to course, and their dimensions are looked up in ``register``.
    """
    with_hulls = encounters
    for side in "ab":
        with_hulls = _with_hull_geometry(with_hulls, register, side, origin)
    transformed = with_hulls.withColumns(
        _transform_to_hull_frame("a", "b") | _transform_to_hull_frame("b", "a")
    )

    # Two rectangles are disjoint iff an edge of one separates them; the minimum distance is then at a corner.
    is_disjoint = _has_separating_axis("a", "b") | _has_separating_axis("b", "a")
    min_distance = sqrt(
        least(
            *_squared_corner_distances("a", "b"), *_squared_corner_distances("b", "a")
        )
    )
    clearance = when(
        col("is_known_a") & col("is_known_b"),
        when(is_disjoint, min_distance).otherwise(0.0),
    )
    return transformed.select(*ENCOUNTER_KEY, clearance.alias("clearance_meters"))


def _with_hull_geometry(
    encounters: DataFrame, register: DataFrame, side: str, origin: Circle
) -> DataFrame:
    """Add one side's half extents, its unit vector ``ahead`` and its ``centre`` in metres on the local plane."""
    bow, stern, port, starboard = (
        col(name).cast("double") for name in HULL_SIZE_COLUMNS
    )
    dimensions = {
        f"half_length_{side}": (bow + stern) / 2,
        f"half_width_{side}": (port + starboard) / 2,
        "_forward": (bow - stern) / 2,
        "_sideways": (starboard - port) / 2,
    }
    hull_sizes = register.withColumns(dimensions).select(
        col("mmsi").alias(f"mmsi_{side}"), *dimensions
    )

    bearing = coalesce(
        direction_or_null(f"heading_{side}"), direction_or_null(f"cog_{side}")
    )
    antenna = to_plane_km(origin, f"latitude_{side}", f"longitude_{side}") * 1000
    inputs = {name: col(name) for name in dimensions}
    inputs |= Vector.towards(bearing).columns(f"ahead_{side}") | antenna.columns(
        "_antenna"
    )
    ahead = Vector.named(f"ahead_{side}")
    centre = (
        Vector.named("_antenna")
        + ahead * col("_forward")
        + ahead.turned_right() * col("_sideways")
    )
    return (
        lookup_join(encounters, hull_sizes, [f"mmsi_{side}"], "left")
        .withColumn(
            f"is_known_{side}", col("_forward").isNotNull() & bearing.isNotNull()
        )
        # Make inputs non-nullable: per-operation null checks would make the generated code too large for the JVM to compile.
        .withColumns(
            {name: coalesce(value, lit(0.0)) for name, value in inputs.items()}
        )
        .withColumns(centre.columns(f"centre_{side}"))
        .drop("_forward", "_sideways")
    )


def _transform_to_hull_frame(reference: str, hull: str) -> dict[str, Column]:
    """Return the centre and half axes of ``hull`` in the ``reference`` hull's frame: x forward, y to starboard."""
    x_axis = Vector.named(f"ahead_{reference}")
    ahead = Vector.named(f"ahead_{hull}")

    def to_frame(vector: Vector) -> Vector:
        return Vector(vector.dot(x_axis), vector.dot(x_axis.turned_right()))

    return (
        to_frame(
            Vector.named(f"centre_{hull}") - Vector.named(f"centre_{reference}")
        ).columns(f"middle_{hull}")
        | (to_frame(ahead) * col(f"half_length_{hull}")).columns(f"along_{hull}")
        | (to_frame(ahead.turned_right()) * col(f"half_width_{hull}")).columns(
            f"across_{hull}"
        )
    )


def _hull_vectors(hull: str) -> tuple[Vector, Vector, Vector]:
    return (
        Vector.named(f"middle_{hull}"),
        Vector.named(f"along_{hull}"),
        Vector.named(f"across_{hull}"),
    )


def _has_separating_axis(reference: str, hull: str) -> Column:
    centre, along, across = _hull_vectors(hull)
    separated_on_x = F.abs(centre.x) - F.abs(along.x) - F.abs(across.x) > col(
        f"half_length_{reference}"
    )
    separated_on_y = F.abs(centre.y) - F.abs(along.y) - F.abs(across.y) > col(
        f"half_width_{reference}"
    )
    return separated_on_x | separated_on_y


def _squared_corner_distances(reference: str, hull: str) -> list[Column]:
    centre, along, across = _hull_vectors(hull)
    corners = (
        centre + along * along_sign + across * across_sign
        for along_sign, across_sign in product((-1, 1), repeat=2)
    )

    def squared_excess(offset: Column, half_extent: str) -> Column:
        return F.pow(
            greatest(F.abs(offset) - col(f"{half_extent}_{reference}"), lit(0.0)), 2
        )

    return [
        squared_excess(corner.x, "half_length") + squared_excess(corner.y, "half_width")
        for corner in corners
    ]
