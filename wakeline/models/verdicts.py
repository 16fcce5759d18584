"""Classify incident notices as a confirmed close pass, a data artifact, or unfounded."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    explode,
    lit,
    size,
    when,
)

from wakeline.functions.clock import elapsed_seconds
from wakeline.functions.geo import haversine_km
from wakeline.functions.predicates import has_known_speed
from wakeline.models.forest import classify
from wakeline.operators.incidents import INCIDENT_WINDOW_SECONDS
from wakeline.operators.joins import interval_join
from wakeline.operators.proximity import close_pairs
from wakeline.schemas import REPORT_KEY, VESSEL_PAIR_KEY
from wakeline.settings import Reach, TrackRules
from wakeline.sources.scratch import materialize

VERDICTS = ("confirmed", "artifact", "unfounded")

# Wider than the search thresholds, so that the forest can learn the decision boundary.
_FEATURE_WINDOW_SECONDS = INCIDENT_WINDOW_SECONDS * 3 // 2
_FEATURE_PROXIMITY = Reach(meters=500.0)


def build_incident_features(
    notices: DataFrame, points: DataFrame, rules: TrackRules = TrackRules()
) -> DataFrame:
    """Build features per ``incident_id`` from the notice and its vessels' track points around the reported time."""
    vessel_ids = array_distinct(array_compact(array(*VESSEL_PAIR_KEY)))
    vessels = notices.select(
        "incident_id",
        "incident_time",
        col("latitude").alias("told_latitude"),
        col("longitude").alias("told_longitude"),
        explode(vessel_ids).alias("mmsi"),
    )
    reports = points.select(*REPORT_KEY, "sog")
    matched = materialize(
        interval_join(
            vessels,
            reports,
            ["mmsi"],
            "incident_time",
            "report_time",
            _FEATURE_WINDOW_SECONDS,
        )
    )

    vessel_aggs: dict[str, Column] = {
        "points": count("*"),
        "tracked_seconds": elapsed_seconds(F.min("report_time"), F.max("report_time")),
        "top_speed": F.max(when(has_known_speed(rules), col("sog"))),
        "km_from_told": F.min(
            haversine_km("told_latitude", "told_longitude", "latitude", "longitude")
        ),
    }
    min_max_aggs = (
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in vessel_aggs
        for agg_fn in (F.min, F.max)
    )
    track_features = (
        matched.groupBy("incident_id", "mmsi")
        .agg(*(value.alias(name) for name, value in vessel_aggs.items()))
        .groupBy("incident_id")
        .agg(count("*").alias("vessels_heard"), *min_max_aggs)
    )
    proximity_features = (
        close_pairs(
            matched.select("incident_id", *REPORT_KEY),
            _FEATURE_PROXIMITY,
            scope=["incident_id"],
        )
        .groupBy("incident_id")
        .agg(
            count("*").alias("near_pairs"),
            F.min("distance_meters").alias("least_meters"),
        )
    )
    notice_features = notices.select(
        "incident_id",
        size(vessel_ids).alias("vessels_named"),
        col("incident_time").isNotNull().alias("has_time"),
        (col("latitude") + col("longitude")).isNotNull().alias("has_place"),
    )
    return notice_features.join(track_features, "incident_id", "left").join(
        proximity_features, "incident_id", "left"
    )


def predict_verdicts(
    notices: DataFrame, points: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return a ``predicted_verdict`` for each notice filed at or after ``cutoff``, training on earlier notices."""
    features = build_incident_features(notices, points)
    dataset = materialize(
        notices.select("incident_id", "filed_at", "verdict").join(
            features, "incident_id"
        )
    )
    is_earlier = col("filed_at") < lit(cutoff)
    training = dataset.filter(is_earlier & col("verdict").isin(*VERDICTS))
    feature_columns = features.drop("incident_id").columns
    predictions = classify(
        dataset.filter(~is_earlier),
        training,
        "incident_id",
        feature_columns,
        "verdict",
        "predicted_verdict",
    )
    return predictions.select("incident_id", "verdict", "predicted_verdict")
