"""Match incident notices against vessel position data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from wakeline.functions.columns import record
from wakeline.functions.geo import to_micrometers
from wakeline.functions.predicates import has_valid_coordinates
from wakeline.operators.encounters import closeness_sort_key, explode_participants
from wakeline.operators.joins import interval_join, prefilter_by_interval
from wakeline.operators.proximity import close_pairs, join_neighbours
from wakeline.operators.support import RANKED_COLUMNS, with_support
from wakeline.schemas import REPORT_KEY, VESSEL_PAIR_KEY
from wakeline.settings import Reach, SupportRule
from wakeline.sources.scratch import materialize

# Reported incident times are only accurate to within a few minutes.
INCIDENT_WINDOW_SECONDS = 600


def match_incidents(
    notices: DataFrame,
    tracks: DataFrame,
    threshold: Reach = Reach(),
    rule: SupportRule = SupportRule(),
    window_seconds: int = INCIDENT_WINDOW_SECONDS,
) -> DataFrame:
    """Match each notice to an encounter between its two vessels within ``window_seconds`` of the incident time.

    ``outcome`` is ``incomplete``, ``supported``, ``unsupported`` or ``no_encounter``. Time and distance come from
    the closest supported match, falling back to the closest match. Tracks are prefiltered to the named vessels
    around each incident time, since no other reports can affect a match or its support.
    """
    is_complete = coalesce(
        col("incident_time").isNotNull() & (col("mmsi_a") != col("mmsi_b")), lit(False)
    )
    complete_notices = notices.filter(is_complete).select(
        "incident_id",
        "incident_time",
        least(*VESSEL_PAIR_KEY).alias("mmsi_a"),
        greatest(*VESSEL_PAIR_KEY).alias("mmsi_b"),
    )
    margin_seconds = window_seconds + max(threshold.seconds, rule.window_seconds)
    vessels = explode_participants(complete_notices, "incident_time")
    fixes = tracks.select(*REPORT_KEY)
    relevant_fixes = materialize(
        prefilter_by_interval(
            vessels, fixes, ["mmsi"], "incident_time", "report_time", margin_seconds
        )
    )

    candidates = with_support(
        materialize(close_pairs(relevant_fixes, threshold).select(*RANKED_COLUMNS)),
        relevant_fixes,
        rule,
    )
    best_matches = (
        interval_join(
            complete_notices,
            candidates,
            VESSEL_PAIR_KEY,
            "incident_time",
            "event_timestamp",
            window_seconds,
        )
        .groupBy("incident_id")
        .agg(
            F.min(
                record(
                    rejected=~col("supported"),
                    match=closeness_sort_key("distance_meters"),
                )
            ).alias("best")
        )
    )
    outcome = (
        when(~is_complete, "incomplete")
        .when(col("best").isNull(), "no_encounter")
        .when(col("best.rejected"), "unsupported")
        .otherwise("supported")
    )
    return notices.join(best_matches, "incident_id", "left").select(
        "incident_id",
        outcome.alias("outcome"),
        "best.match.event_timestamp",
        "best.match.distance_meters",
    )


def find_vessels_near_incidents(
    notices: DataFrame,
    points: DataFrame,
    threshold: Reach = Reach(INCIDENT_WINDOW_SECONDS, 5000.0),
    limit: int = 5,
) -> DataFrame:
    """Return the ``limit`` vessels nearest each incident around its reported time, as likely parties or witnesses."""
    incident_locations = notices.filter(has_valid_coordinates()).select(
        "incident_id",
        *VESSEL_PAIR_KEY,
        col("incident_time").alias("report_time"),
        "latitude",
        "longitude"
    )
    is_named = col("mmsi_own").eqNullSafe(col("mmsi_a_other")) | col(
        "mmsi_own"
    ).eqNullSafe(col("mmsi_b_other"))
    rank_window = Window.partitionBy("incident_id").orderBy(
        to_micrometers("distance_meters"), "mmsi"
    )
    return (
        join_neighbours(
            points.select(*REPORT_KEY),
            incident_locations,
            threshold,
            others_are_rare=True,
        )
        .groupBy(
            col("incident_id_other").alias("incident_id"), col("mmsi_own").alias("mmsi")
        )
        .agg(
            F.min("distance_meters").alias("distance_meters"),
            bool_or(is_named).alias("is_named"),
        )
        .withColumn("vessel_rank", row_number().over(rank_window))
        .filter(col("vessel_rank") <= limit)
        .select("incident_id", "vessel_rank", "mmsi", "distance_meters", "is_named")
    )
