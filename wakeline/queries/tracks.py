"""Queries that clean position reports, build tracks and refine them."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import cleaning, filtering, vessels
from wakeline.operators.simplification import simplify_tracks
from wakeline.queries.inputs import position_reports, load_study_tracks
from wakeline.schemas import REPORT_COLUMNS


def area_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid reports within the study period and area."""
    return cleaning.filter_area_reports(position_reports(spark, data_dir))


def dedup_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed's valid reports and count the copies of each."""
    return cleaning.deduplicate(position_reports(spark, data_dir))


def step_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deduplicated report with its predecessor and the time, distance and implied speed between them."""
    return cleaning.report_steps(position_reports(spark, data_dir))


def gps_jump_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's track points: deduplicated reports with GPS jumps removed."""
    return cleaning.track_points(position_reports(spark, data_dir)).select(
        *REPORT_COLUMNS
    )


def movement_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flags that determine whether each track point is classified as moving."""
    points = cleaning.track_points(
        position_reports(spark, data_dir), attributes=("nav_status", "sog")
    )
    flag_columns = (
        "stationary_status",
        "plausible_speed",
        "movement_evidence",
        "moving",
    )
    return cleaning.with_movement_flags(points).select(
        "mmsi", "report_time", *flag_columns
    )


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned tracks of moving vessels within the study period and area."""
    return cleaning.clean_tracks(position_reports(spark, data_dir))


def vessel_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports each cleaning rule drops per vessel, to identify faulty or shared transponders."""
    return vessels.profile_feed_quality(position_reports(spark, data_dir))


def vessel_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names used by each MMSI with their validity intervals."""
    return vessels.build_name_history(position_reports(spark, data_dir))


def sequential_jump_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove GPS jumps from the feed by comparing each report with the last accepted one."""
    return filtering.filter_jumps_sequentially(position_reports(spark, data_dir))


def shared_identity_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each deduplicated report a track number to separate vessels that share an MMSI."""
    return filtering.split_shared_ids(position_reports(spark, data_dir))


def track_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Kalman-filtered positions and speeds along the moving tracks."""
    return filtering.smooth_tracks(clean_tracks(spark, data_dir))


def track_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify the moving tracks with a 50-metre tolerance."""
    return simplify_tracks(load_study_tracks(spark, data_dir))
