"""Closest point of approach (CPA) of vessel pairs, interpolated between reports or predicted by dead reckoning.

Everything is computed on the local plane, in metres and seconds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    least,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from wakeline.functions.clock import time_bucket
from wakeline.functions.columns import explode_cell_range
from wakeline.functions.geo import (
    METERS_PER_SECOND_PER_KNOT,
    implied_knots,
    to_micrometers,
)
from wakeline.functions.plane import Vector, seconds_to_closest, to_plane_km
from wakeline.functions.predicates import direction_or_null
from wakeline.operators.joins import sharded_join, add_column_suffix
from wakeline.operators.ordering import with_previous
from wakeline.schemas import FIX_COLUMNS, REPORT_KEY, VESSEL_PAIR_KEY
from wakeline.settings import Circle, TrackRules
from wakeline.sources.scratch import materialize

# The cell size roughly matches the distance a ship covers between two reports.
_SWEEP_CELL_SECONDS = 120
_SWEEP_CELL_METERS = 1000.0
# Relative speeds below this many metres per second are rounding noise between vessels with the same velocity.
_ZERO_SPEED_EPSILON = 1e-9


def _join_vessel_pairs(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join rows of two different vessels on ``keys``, suffixing the other columns with ``_a`` and ``_b``."""
    pairs = sharded_join(
        add_column_suffix(left, "a", but=keys),
        add_column_suffix(right, "b", but=keys),
        keys,
    )
    return pairs.filter(col("mmsi_a") < col("mmsi_b"))


def _position(side: str) -> Vector:
    return Vector.of(f"x_{side}", f"y_{side}")


def _velocity(side: str) -> Vector:
    return Vector.of(f"vx_{side}", f"vy_{side}")


def _motion_columns(position: Vector, velocity: Vector) -> list[Column]:
    return [
        position.x.alias("x"),
        position.y.alias("y"),
        velocity.x.alias("vx"),
        velocity.y.alias("vy"),
    ]


def build_motion_segments(
    tracks: DataFrame, origin: Circle, rules: TrackRules, max_seconds: int
) -> DataFrame:
    """Build constant-velocity segments between consecutive reports: start position, velocity and epoch-second range."""
    start_position = to_plane_km(origin, "previous.latitude", "previous.longitude")
    delta = to_plane_km(origin) - start_position
    start = unix_seconds("previous.report_time")
    end = unix_seconds("report_time")
    seconds = end - start
    return (
        with_previous(tracks.select(*REPORT_KEY), ["mmsi"], FIX_COLUMNS)
        .filter(
            (seconds <= max_seconds)
            & (implied_knots(delta.length(), seconds) <= rules.max_implied_knots)
        )
        .select(
            "mmsi",
            start.alias("begins"),
            end.alias("ends"),
            *_motion_columns(start_position * 1000, delta * (1000 / seconds)),
        )
    )


def _explode_swept_cells(segments: DataFrame, margin_meters: float) -> DataFrame:
    """Explode each segment into one row per space-time cell within ``margin_meters`` of its path."""
    cells = segments.withColumn(
        "_period", explode_cell_range(col("begins"), col("ends"), _SWEEP_CELL_SECONDS)
    )
    period_start = col("_period") * _SWEEP_CELL_SECONDS
    time_bounds = (
        greatest("begins", period_start),
        least("ends", period_start + _SWEEP_CELL_SECONDS),
    )
    for axis in "xy":
        endpoints = [
            col(axis) + col(f"v{axis}") * (second - col("begins"))
            for second in time_bounds
        ]
        low = least(*endpoints) - margin_meters
        high = greatest(*endpoints) + margin_meters
        cells = cells.withColumn(
            f"_{axis}_cell",
            explode_cell_range(low, high, max(_SWEEP_CELL_METERS, 4 * margin_meters)),
        )
    return cells


def find_closest_approaches(
    tracks: DataFrame,
    origin: Circle = Circle(),
    rules: TrackRules = TrackRules(),
    max_meters: float = 100.0,
    max_segment_seconds: int = 300,
) -> DataFrame:
    """Return the CPA time and distance for each vessel pair that came within ``max_meters`` at the same instant.

    Positions are interpolated, so this finds fast passes whose reports are all far apart.
    """
    cells = _explode_swept_cells(
        materialize(build_motion_segments(tracks, origin, rules, max_segment_seconds)),
        max_meters / 2 + 1,
    )
    overlapping = (
        _join_vessel_pairs(cells, cells, ["_period", "_x_cell", "_y_cell"])
        .withColumns(
            {
                "since": greatest("begins_a", "begins_b"),
                "until": least("ends_a", "ends_b"),
            }
        )
        .filter(col("since") <= col("until"))
    )

    def position_at_overlap_start(side: str) -> Vector:
        return _position(side) + _velocity(side) * (
            col("since") - col(f"begins_{side}")
        )

    offset = Vector.named("offset")
    rel_velocity = Vector.named("drift")
    duration = col("until") - col("since")
    is_candidate = offset.length() - rel_velocity.length() * duration <= max_meters + 1
    time_to_cpa = when(
        rel_velocity.length() > _ZERO_SPEED_EPSILON,
        seconds_to_closest(offset, rel_velocity),
    ).otherwise(0.0)
    return (
        overlapping.withColumns(
            (position_at_overlap_start("b") - position_at_overlap_start("a")).columns(
                "offset"
            )
            | (_velocity("b") - _velocity("a")).columns("drift")
        )
        .filter(is_candidate)
        .withColumn("wait", least(greatest(time_to_cpa, lit(0.0)), duration))
        .withColumns(
            {
                "meters": (offset + rel_velocity * col("wait")).length(),
                "instant": col("since") + col("wait"),
            }
        )
        .groupBy(*VESSEL_PAIR_KEY)
        .agg(
            F.min(struct(to_micrometers("meters"), "instant")).alias("first"),
            F.min("meters").alias("distance_meters"),
        )
        .filter(col("distance_meters") <= max_meters)
        .withColumn(
            "closest_time", timestamp_seconds(floor(col("first.instant") + 0.5))
        )
        .select(*VESSEL_PAIR_KEY, "closest_time", "distance_meters")
    )


def _extrapolate_to_minute_ends(tracks: DataFrame, origin: Circle) -> DataFrame:
    """Extrapolate each vessel's position and velocity to each minute's end from its last report with speed and course."""
    velocity = Vector.towards("cog") * (col("sog") * METERS_PER_SECOND_PER_KNOT)
    position = to_plane_km(origin) * 1000 + velocity * (
        col("minute_end") - unix_seconds("report_time")
    )
    return (
        tracks.filter(col("sog").isNotNull() & direction_or_null("cog").isNotNull())
        .groupBy(
            ((time_bucket("report_time", 60) + 1) * 60).alias("minute_end"), "mmsi"
        )
        .agg(
            *(
                max_by(name, "report_time").alias(name)
                for name in (*FIX_COLUMNS, "sog", "cog")
            )
        )
        .select(
            "mmsi",
            timestamp_seconds("minute_end").alias("check_time"),
            *_motion_columns(position, velocity),
        )
    )


def predict_close_approaches(
    tracks: DataFrame,
    origin: Circle = Circle(),
    max_meters: float = 100.0,
    range_meters: float = 1000.0,
    horizon_seconds: int = 600,
) -> DataFrame:
    """Predict near misses: at the end of each minute, find pairs in range and on course to pass within ``max_meters``."""
    states = materialize(_extrapolate_to_minute_ends(tracks, origin))
    radius = range_meters + 1
    home_cells = search_cells = states
    for axis in "xy":
        coord = col(axis)
        home_cells = home_cells.withColumn(f"_{axis}_cell", floor(coord / (4 * radius)))
        search_cells = search_cells.withColumn(
            f"_{axis}_cell",
            explode_cell_range(coord - radius, coord + radius, 4 * radius),
        )

    offset = _position("b") - _position("a")
    rel_velocity = _velocity("b") - _velocity("a")
    time_to_cpa = col("seconds_to_closest")
    return (
        _join_vessel_pairs(
            home_cells, search_cells, ["check_time", "_x_cell", "_y_cell"]
        )
        .withColumns(
            {
                "range_meters": offset.length(),
                "seconds_to_closest": seconds_to_closest(offset, rel_velocity),
            }
        )
        .withColumn("closest_meters", (offset + rel_velocity * time_to_cpa).length())
        .filter(
            (col("range_meters") <= range_meters)
            & (time_to_cpa > 0)
            & (time_to_cpa <= horizon_seconds)
        )
        .filter(col("closest_meters") <= max_meters)
        .select(
            *VESSEL_PAIR_KEY,
            "check_time",
            "range_meters",
            "seconds_to_closest",
            "closest_meters",
        )
    )
