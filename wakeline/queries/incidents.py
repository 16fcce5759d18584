"""Queries for reported incidents: trajectory windows, maps and related vessels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from wakeline.functions.clock import format_utc
from wakeline.operators import cleaning, incidents, trajectories
from wakeline.operators.encounters import explode_participants
from wakeline.operators.graphs import trace_contacts
from wakeline.operators.maps import draw_maps
from wakeline.operators.proximity import close_pairs
from wakeline.queries.inputs import (
    load_feed_points,
    position_reports,
    load_study_tracks,
)
from wakeline.sources.exports import export_grouped_csv
from wakeline.sources.scratch import materialize, create_scratch_folder
from wakeline.sources.tables import read_table


def _notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_notices")


def _load_incident_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    tracks = cleaning.clean_tracks(position_reports(spark, data_dir))
    return trajectories.extract_trajectory_windows(
        _notices(spark, data_dir),
        tracks,
        "incident_id",
        "incident_time",
        incidents.INCIDENT_WINDOW_SECONDS,
    )


def trajectory_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the named vessels' tracks around each incident time and export them as CSV."""
    windows = materialize(_load_incident_windows(spark, data_dir))
    export_grouped_csv(
        windows,
        f"{create_scratch_folder(spark, 'incidents')}/windows",
        "incident_id",
        ["mmsi", "report_time"],
    )
    return windows


def vessel_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legend label for each incident track."""
    return trajectories.build_track_labels(
        _load_incident_windows(spark, data_dir), "incident_id"
    )


def track_polylines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a polyline for each incident track."""
    return trajectories.build_track_polylines(
        _load_incident_windows(spark, data_dir), "incident_id"
    )


def track_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start point, end point and final leg of each incident track."""
    return trajectories.get_track_endpoints(
        _load_incident_windows(spark, data_dir), "incident_id"
    )


def track_map_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extent and aspect ratio of each incident's map."""
    return trajectories.compute_map_extents(
        _load_incident_windows(spark, data_dir), "incident_id"
    )


def incident_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a map of each incident's tracks, with a marker at the reported location."""
    markers = _notices(spark, data_dir).select(
        "incident_id",
        format_string(
            "Incident %d | %s UTC", "incident_id", format_utc("incident_time")
        ).alias("title"),
        lit("as notified").alias("tag"),
        "latitude",
        "longitude",
    )
    return draw_maps(
        materialize(_load_incident_windows(spark, data_dir)), markers, "incident_id"
    )


def incident_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each incident notice matches an encounter in the position data."""
    tracks = cleaning.clean_tracks(position_reports(spark, data_dir))
    return incidents.match_incidents(_notices(spark, data_dir), tracks)


def incident_nearby_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five vessels nearest to each incident."""
    return incidents.find_vessels_near_incidents(
        _notices(spark, data_dir), load_feed_points(spark, data_dir)
    )


def contact_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace contacts forward in time through encounters, starting from the vessels in confirmed incidents."""
    confirmed_notices = _notices(spark, data_dir).filter(col("verdict") == "confirmed")
    origins = explode_participants(
        confirmed_notices, "incident_time"
    ).withColumnRenamed("incident_time", "reached_at")
    reachable_vessels = trace_contacts(
        close_pairs(load_study_tracks(spark, data_dir)), origins
    )
    return reachable_vessels.withColumnRenamed("is_origin", "from_notice")
