"""Enrich encounters with approach geometry, speed changes and declared vessel details.

Every operator expects episodes that already have the required columns from their closest approach.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, coalesce, col, lit, max_by, when

from wakeline.functions.geo import angle_between
from wakeline.functions.plane import Vector
from wakeline.functions.predicates import has_known_speed, direction_or_null
from wakeline.operators.encounters import EPISODE_KEY, explode_participants
from wakeline.operators.joins import interval_join
from wakeline.operators.ordering import asof_join
from wakeline.settings import TrackRules

OVERTAKING_MAX_DEGREES = 10
HEAD_ON_MIN_DEGREES = 170
STATIC_REPORT_COLUMNS = ("call_sign", "ship_type", "draught_m", "destination")


def with_encounter_geometry(episodes: DataFrame) -> DataFrame:
    """Add the angle between the two courses, the ``situation`` that it implies, and the relative speed."""
    course_a = direction_or_null("cog_a")
    course_b = direction_or_null("cog_b")
    rel_velocity = Vector.towards(course_a) * col("sog_a") - Vector.towards(
        course_b
    ) * col("sog_b")
    difference = F.round(angle_between(course_a, course_b), 1)
    situation = (
        when(difference.isNull(), "unknown")
        .when(difference <= OVERTAKING_MAX_DEGREES, "overtaking")
        .when(difference >= HEAD_ON_MIN_DEGREES, "head_on")
        .otherwise("crossing")
    )
    return episodes.withColumns(
        {
            "course_difference": difference,
            "situation": situation,
            "relative_speed_knots": F.round(rel_velocity.length(), 3),
        }
    )


def compute_speed_changes(
    episodes: DataFrame,
    points: DataFrame,
    rules: TrackRules = TrackRules(),
    window_seconds: int = 600,
) -> DataFrame:
    """Compute, per episode and vessel, the mean speed before and after the closest approach and a ``stopped`` flag.

    ``points`` should include stationary reports. A vessel that stops completely after contact has no moving track
    afterwards, so it fails the support check even though it may be the most serious case.
    """
    vessels = explode_participants(episodes, *EPISODE_KEY, "event_timestamp")
    speeds = points.filter(has_known_speed(rules)).select("mmsi", "report_time", "sog")
    matched = interval_join(
        vessels, speeds, ["mmsi"], "event_timestamp", "report_time", window_seconds
    )

    is_before = col("report_time") < col("event_timestamp")
    is_after = col("report_time") > col("event_timestamp")
    last_sog = max_by("sog", when(is_after, col("report_time")))
    was_moving = bool_or(is_before & (col("sog") >= rules.min_moving_knots))
    return (
        matched.unionByName(vessels, allowMissingColumns=True)
        .groupBy(*EPISODE_KEY, "mmsi")
        .agg(
            avg(when(is_before, col("sog"))).alias("sog_before"),
            avg(when(is_after, col("sog"))).alias("sog_after"),
            last_sog.alias("last_sog"),
            coalesce(
                was_moving & (last_sog < rules.min_moving_knots), lit(False)
            ).alias("stopped"),
        )
    )


def get_vessel_details_asof(
    episodes: DataFrame, static_reports: DataFrame
) -> DataFrame:
    """Return the latest static report per episode and vessel as of the closest approach, with no lookback limit."""
    declarations = static_reports.select(
        "mmsi", col("report_time").alias("declared_at"), *STATIC_REPORT_COLUMNS
    )
    vessels = explode_participants(episodes, *EPISODE_KEY, "event_timestamp")
    return asof_join(
        vessels, declarations, ["mmsi"], "event_timestamp", "declared_at"
    ).drop("event_timestamp")
