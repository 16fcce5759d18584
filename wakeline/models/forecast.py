"""Vessel position forecasting over a horizon of a few minutes.

The forecast is dead reckoning plus a learned linear combination of corrections: towards the recent mean velocity, to
smooth noisy courses, towards the velocity implied by consecutive positions, and back towards the start for turning
vessels. Weights are shared across both axes, so the model is independent of course and location.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    first,
    greatest,
    least,
    lit,
    percentile_approx,
    radians,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wakeline.functions.clock import elapsed_seconds
from wakeline.functions.geo import (
    KM_PER_DEGREE,
    METERS_PER_SECOND_PER_KNOT,
    haversine_km,
    wrap_longitude,
)
from wakeline.functions.plane import Vector
from wakeline.functions.predicates import direction_or_null
from wakeline.operators.ordering import with_sliding_aggregates
from wakeline.schemas import FIX_COLUMNS, REPORT_KEY
from wakeline.settings import TrackRules
from wakeline.sources.scratch import materialize

CORRECTIONS = ("straight", "smoothed", "implied", "turning")

_HISTORY_SECONDS = 180
_METERS_PER_DEGREE = 1000 * KM_PER_DEGREE
# Weighting examples by inverse error minimises absolute rather than squared error. Errors below the position
# noise floor all get the same weight.
_POSITION_NOISE_METERS = 20.0
_IRLS_ITERATIONS = 3


def _meters_east_per_degree() -> Column:
    return _METERS_PER_DEGREE * greatest(cos(radians("latitude")), lit(1e-6))


def _offset_to(latitude: str, longitude: str) -> Vector:
    """Return the east and north offset, in metres, from the row's position to the given coordinates."""
    east = wrap_longitude(col(longitude) - col("longitude")) * _meters_east_per_degree()
    return Vector(east, (col(latitude) - col("latitude")) * _METERS_PER_DEGREE)


def _coalesce_vectors(*vectors: Vector) -> Vector:
    return Vector(
        *(
            coalesce(*(getattr(vector, axis) for vector in vectors), lit(0.0))
            for axis in "xy"
        )
    )


def build_forecast_examples(
    tracks: DataFrame,
    min_seconds: int = 300,
    max_seconds: int = 600,
    rules: TrackRules = TrackRules(),
) -> DataFrame:
    """Return each report with its ``target`` and correction features, dropping reports without a target.

    The target is the vessel's earliest report between ``min_seconds`` and ``max_seconds`` later. ``tracks`` must
    include the step columns. The features use only the target's timestamp, so its position does not leak into them.
    """
    reported = Vector.towards(direction_or_null("cog")) * (
        col("sog") * METERS_PER_SECOND_PER_KNOT
    )
    velocity_scale = when(
        col("seconds_from_prev") <= rules.max_gap_seconds, -1 / col("seconds_from_prev")
    )
    implied = _offset_to("prev_latitude", "prev_longitude") * velocity_scale
    velocity = Vector.named("velocity")
    mean_velocity = Vector.named("mean")
    velocities = tracks.withColumns(
        _coalesce_vectors(reported, implied).columns("velocity")
        | _coalesce_vectors(implied, reported).columns("step")
    )

    aggs = {
        "mean_x": (avg(velocity.x), -_HISTORY_SECONDS, 0),
        "mean_y": (avg(velocity.y), -_HISTORY_SECONDS, 0),
        "mean_speed": (avg(velocity.length()), -_HISTORY_SECONDS, 0),
        "target": (first(struct(*FIX_COLUMNS)), min_seconds, max_seconds),
    }
    horizon_seconds = elapsed_seconds("report_time", "target.report_time")
    circular_variance = coalesce(
        1 - try_divide(mean_velocity.length(), "mean_speed"), lit(0.0)
    )
    corrections = (
        (velocity * horizon_seconds).columns("straight")
        | ((mean_velocity - velocity) * horizon_seconds).columns("smoothed")
        | ((Vector.named("step") - velocity) * horizon_seconds).columns("implied")
        | (velocity * (horizon_seconds * circular_variance)).columns("turning")
    )
    examples = with_sliding_aggregates(
        velocities, ["mmsi"], "report_time", aggs
    ).filter(col("target").isNotNull())
    return examples.withColumns(corrections).select(*REPORT_KEY, "target", *corrections)


def _predicted_offset(weights: Sequence[float]) -> Vector:
    terms = (
        Vector.named(name) * weight
        for name, weight in zip(CORRECTIONS, weights, strict=True)
    )
    return reduce(Vector.__add__, terms, Vector.named("straight"))


def fit_weights(examples: DataFrame) -> list[float]:
    """Fit the ``CORRECTIONS`` weights to minimise total position error, using iteratively reweighted least squares.

    Each iteration builds the normal equations in a single aggregation, with one unknown per correction. With no
    examples, all weights are zero and the model reduces to dead reckoning.
    """
    target_offset = _offset_to("target.latitude", "target.longitude")
    examples = examples.withColumns(target_offset.columns("truth"))
    terms = [
        *map(Vector.named, CORRECTIONS),
        Vector.named("truth") - Vector.named("straight"),
    ]
    products = [
        zeroifnull(F.sum(a.dot(b) * col("weight")))
        for a, b in combinations_with_replacement(terms, 2)
    ]

    weights = [0.0] * len(CORRECTIONS)
    for _ in range(_IRLS_ITERATIONS):
        error = (Vector.named("truth") - _predicted_offset(weights)).length()
        sums = (
            examples.withColumn(
                "weight", 1 / greatest(error, lit(_POSITION_NOISE_METERS))
            )
            .agg(*products)
            .first()
        )
        moments = np.zeros((len(terms), len(terms)))
        moments[np.triu_indices(len(terms))] = sums
        moments += np.triu(moments, 1).T
        weights = np.linalg.lstsq(moments[:-1, :-1], moments[:-1, -1])[0].tolist()
    return weights


def forecast_positions(tracks: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on targets before ``cutoff`` and return predicted and target positions for reports at or after it."""
    examples = materialize(build_forecast_examples(tracks))
    offset = _predicted_offset(
        fit_weights(examples.filter(col("target.report_time") < lit(cutoff)))
    )
    latitude = col("latitude") + offset.y / _METERS_PER_DEGREE
    return examples.filter(col("report_time") >= lit(cutoff)).select(
        *REPORT_KEY,
        col("target.report_time").alias("target_time"),
        col("target.latitude").alias("target_latitude"),
        col("target.longitude").alias("target_longitude"),
        least(greatest(latitude, lit(-90.0)), lit(90.0)).alias("predicted_latitude"),
        wrap_longitude(
            col("longitude") + offset.x / _meters_east_per_degree() % 360
        ).alias("predicted_longitude"),
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Return one row with the forecast count, the median error, and the median error of a no-movement baseline."""

    def median_error_meters(latitude: str, longitude: str) -> Column:
        return percentile_approx(
            haversine_km(latitude, longitude, "target_latitude", "target_longitude")
            * 1000,
            0.5,
        )

    return forecasts.agg(
        count("*").alias("forecasts"),
        median_error_meters("predicted_latitude", "predicted_longitude").alias(
            "median_miss_meters"
        ),
        median_error_meters("latitude", "longitude").alias("median_travel_meters"),
    )
