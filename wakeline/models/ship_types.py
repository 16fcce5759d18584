"""Predict ship types from movement features, to fill in the types that vessels do not declare."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hypot,
    lit,
    percentile_approx,
    pmod,
    stddev_pop,
    when,
    xxhash64,
)

from wakeline.functions.clock import elapsed_seconds
from wakeline.functions.geo import angle_between, haversine_km
from wakeline.functions.plane import Vector
from wakeline.functions.predicates import has_known_speed, direction_or_null
from wakeline.models.forest import classify
from wakeline.operators.ordering import with_previous
from wakeline.operators.vessels import get_declared_types
from wakeline.settings import TrackRules
from wakeline.sources.scratch import materialize

_SHARP_TURN_DEGREES = 20
_SLOW_KNOTS = 5


def build_movement_features(
    points: DataFrame, rules: TrackRules = TrackRules()
) -> DataFrame:
    """Build movement features per vessel, using only timestamps, positions, speeds and courses."""
    motion = points.select(
        "mmsi",
        "report_time",
        "latitude",
        "longitude",
        when(has_known_speed(rules), col("sog")).alias("speed"),
        when(col("sog") >= rules.min_moving_knots, direction_or_null("cog")).alias(
            "course"
        ),
    )
    gap_seconds = elapsed_seconds("previous.report_time", "report_time")
    turn = when(
        gap_seconds <= rules.max_gap_seconds, angle_between("course", "previous.course")
    )
    moving_speed = when(col("speed") >= rules.min_moving_knots, col("speed"))
    direction = Vector.towards("course")
    lat_bounds, lon_bounds = (
        percentile_approx(axis, [0.02, 0.98], 200) for axis in ("latitude", "longitude")
    )
    speed_percentiles = percentile_approx(moving_speed, [0.1, 0.5, 0.9, 0.99], 200)
    features = {
        "low_speed": speed_percentiles[0],
        "usual_speed": speed_percentiles[1],
        "high_speed": speed_percentiles[2],
        "top_speed": speed_percentiles[3],
        "speed_spread": stddev_pop(moving_speed),
        "still_share": avg((col("speed") < rules.min_moving_knots).cast("int")),
        "slow_share": avg((moving_speed < _SLOW_KNOTS).cast("int")),
        "mean_turn": avg(turn),
        "sharp_turn_share": avg((turn > _SHARP_TURN_DEGREES).cast("int")),
        "course_steadiness": hypot(avg(direction.x), avg(direction.y)),
        "usual_pause": percentile_approx(gap_seconds, 0.5, 200),
        "range_km": haversine_km(
            lat_bounds[0], lon_bounds[0], lat_bounds[1], lon_bounds[1]
        ),
        "points_per_voyage": count("*")
        / (1 + count_if(gap_seconds > rules.max_gap_seconds)),
    }
    # Round off floating-point noise from the merge order of partial sums, which would otherwise affect the trees.
    return (
        with_previous(motion, ["mmsi"], ["report_time", "course"])
        .groupBy("mmsi")
        .agg(*(F.round(value, 6).alias(name) for name, value in features.items()))
    )


def predict_ship_types(
    points: DataFrame, rules: TrackRules = TrackRules(), num_folds: int = 3
) -> DataFrame:
    """Return each vessel's ``declared_type`` and an out-of-fold ``predicted_type``.

    Vessels are split into ``num_folds`` folds by id, and each fold is predicted by a forest trained on the others.
    Agreement between the two columns therefore measures held-out accuracy, and mismatches are worth reviewing.
    """
    features = build_movement_features(points, rules)
    feature_columns = features.drop("mmsi").columns
    vessels = materialize(features.join(get_declared_types(points), "mmsi", "left"))
    is_labelled = col("declared_type").isNotNull()

    # Pin two labelled vessels to different folds so that every fold has training data, even with very few labels.
    min_mmsi, max_mmsi = (
        vessels.filter(is_labelled).agg(F.min("mmsi"), F.max("mmsi")).first()
    )
    fold = (
        when(col("mmsi") == lit(min_mmsi), 0)
        .when((col("mmsi") == lit(max_mmsi)) | lit(min_mmsi == max_mmsi), 1)
        .otherwise(pmod(xxhash64("mmsi"), lit(num_folds)))
    )
    predictions = (
        classify(
            vessels.filter(fold == held_out),
            vessels.filter((fold != held_out) & is_labelled),
            "mmsi",
            feature_columns,
            "declared_type",
            "predicted_type",
        )
        for held_out in range(num_folds)
    )
    return reduce(DataFrame.union, predictions).select(
        "mmsi", "declared_type", "predicted_type"
    )
