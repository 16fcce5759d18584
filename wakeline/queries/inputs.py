"""Input loaders shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import cleaning
from wakeline.schemas import REPORT_KEY
from wakeline.sources.archive import restore_files_from_lines
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import read_table


def position_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed's decoded position reports."""
    return read_table(spark, data_dir, "position_reports")


def archive_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the CSV files from the ``archive_lines`` table and return their directory."""
    return restore_files_from_lines(read_table(spark, data_dir, "archive_lines"))


def load_study_tracks(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    """Load the study's moving tracks with the given attribute columns, materialized for reuse across operators."""
    return materialize(
        cleaning.clean_tracks(position_reports(spark, data_dir)).select(
            *REPORT_KEY, *attributes
        )
    )


def load_feed_points(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    """Load the full feed's track points, moving or stationary, with the given attribute columns."""
    points = cleaning.track_points(
        position_reports(spark, data_dir), attributes=attributes
    )
    return points.select(*REPORT_KEY, *attributes)
