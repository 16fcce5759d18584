"""Queries for the end-to-end encounter search and its individual stages."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.text import format_summary
from wakeline.plans.search import EncounterSearch, search_archive, search_areas
from wakeline.queries.inputs import archive_folder, position_reports
from wakeline.schemas import ENCOUNTER_KEY
from wakeline.sources.scratch import create_scratch_folder
from wakeline.sources.tables import read_table


def closest_encounter_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the CSV archive, write all result files, and return the selected encounter with its summary."""
    search = search_archive(
        spark, archive_folder(spark, data_dir), create_scratch_folder(spark, "search")
    )
    return search.selected.withColumn("summary", format_summary())


def proximity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of reports from different moving vessels within 60 seconds and 100 metres."""
    return EncounterSearch(position_reports(spark, data_dir)).encounters


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 closest pairs before validation and write them to the candidate file."""
    search = EncounterSearch(position_reports(spark, data_dir))
    search.export_candidates(create_scratch_folder(spark, "search"))
    return search.candidates


def validated_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest candidate with enough supporting track points from both vessels."""
    return EncounterSearch(position_reports(spark, data_dir)).selected


def trajectory_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both tracks within ten minutes of the selected encounter and write them to the trajectory file."""
    search = EncounterSearch(position_reports(spark, data_dir))
    search.export_trajectory(create_scratch_folder(spark, "search"))
    return search.trajectory


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and vessels remaining after each search stage."""
    return EncounterSearch(position_reports(spark, data_dir)).stage_counts()


def multi_area_closest_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest validated encounter for each watch area, or nulls if it has none."""
    selected = search_areas(
        position_reports(spark, data_dir), read_table(spark, data_dir, "watch_areas")
    )
    metric_columns = (
        "event_timestamp",
        "time_delta_seconds",
        "distance_meters",
        "points_a",
        "points_b",
    )
    return selected.select("area_id", "event_id", *ENCOUNTER_KEY, *metric_columns)
