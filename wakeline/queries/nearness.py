"""Additional proximity queries: grid cells, worldwide search, interpolated and predicted approaches, hull clearance."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import approaches, cleaning, grid, hulls, proximity
from wakeline.operators.vessels import build_vessel_register
from wakeline.queries.inputs import position_reports, load_study_tracks
from wakeline.schemas import ENCOUNTER_KEY, REPORT_KEY
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import read_table


def grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local planar coordinates and one-minute, 100-metre grid cell of each moving report."""
    cells = grid.with_cells(cleaning.clean_tracks(position_reports(spark, data_dir)))
    return cells.select(
        "mmsi", "report_time", "time_bucket", "x_km", "y_km", "x_cell", "y_cell"
    )


def cell_neighborhood_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports in each occupied cell, and the reports and vessels in its neighborhood."""
    return grid.compute_neighborhood_load(
        grid.with_cells(load_study_tracks(spark, data_dir))
    )


def cell_pair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vessel pair, count report pairs in adjacent cells and those within the time and distance thresholds."""
    return grid.compute_pair_funnel(grid.with_cells(load_study_tracks(spark, data_dir)))


def worldwide_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find close pairs of moving vessels across the entire feed, without area or period filters."""
    tracks = materialize(
        cleaning.build_moving_tracks(position_reports(spark, data_dir)).select(
            *REPORT_KEY
        )
    )
    return proximity.close_pairs(tracks).select(
        *ENCOUNTER_KEY, "time_delta_seconds", "distance_meters"
    )


def nearest_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest other vessel within 500 metres of each moving report."""
    return proximity.find_nearest_vessels(load_study_tracks(spark, data_dir))


def interpolated_closest_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vessel pair's closest point of approach, interpolating between reports."""
    return approaches.find_closest_approaches(load_study_tracks(spark, data_dir))


def predicted_close_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes in which two vessels were on course to pass within 100 metres."""
    return approaches.predict_close_approaches(
        cleaning.clean_tracks(position_reports(spark, data_dir))
    )


def hull_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hull-to-hull distance for each close pair."""
    pairs = materialize(
        proximity.close_pairs(load_study_tracks(spark, data_dir, "cog", "heading"))
    )
    return hulls.compute_hull_clearance(
        pairs,
        materialize(
            build_vessel_register(read_table(spark, data_dir, "static_reports"))
        ),
    )
