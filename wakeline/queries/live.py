"""Queries that replay recorded data through the streaming jobs.

Each query stops and resumes its job between batches and returns the job's output table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wakeline.queries.inputs import position_reports
from wakeline.sources.archive import replay_files
from wakeline.sources.scratch import create_scratch_folder
from wakeline.sources.tables import read_table
from wakeline.streaming.areas import AreaTraffic, GeofenceTransitions
from wakeline.streaming.encounters import (
    EncounterEpisodes,
    ProximityAlerts,
    ValidatedEncounters,
)
from wakeline.streaming.feed import Feed
from wakeline.streaming.ingest import ArchiveIngest
from wakeline.streaming.jobs import LiveJob
from wakeline.streaming.tracks import (
    CleanTracks,
    DistinctPositions,
    LatestPositions,
    SilenceAlerts,
)


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    make_job: Callable[..., LiveJob],
    *arguments: DataFrame,
) -> DataFrame:
    scratch_dir = create_scratch_folder(spark, "live")
    feed = Feed(spark, f"{scratch_dir}/feed", in_order=True)
    job = make_job(feed, f"{scratch_dir}/job", *arguments)
    for _ in feed.replay(position_reports(spark, data_dir)):
        job.catch_up()
    return job.result()


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the study's reports from archive files as they arrive."""
    scratch_dir = create_scratch_folder(spark, "live")
    job = ArchiveIngest(spark, f"{scratch_dir}/inbox", f"{scratch_dir}/job")
    for _ in replay_files(
        read_table(spark, data_dir, "archive_lines"), f"{scratch_dir}/inbox"
    ):
        job.catch_up()
    return job.result()


def stream_dedup_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the position reports that arrive on time."""
    return _run_replay(spark, data_dir, DistinctPositions)


def stream_clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the study's cleaned moving tracks from the stream."""
    return _run_replay(spark, data_dir, CleanTracks)


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position for each vessel."""
    return _run_replay(spark, data_dir, LatestPositions)


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a vessel has not reported for 30 minutes."""
    return _run_replay(spark, data_dir, SilenceAlerts)


def stream_proximity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each close pair of reports from vessels under way."""
    return _run_replay(spark, data_dir, ProximityAlerts)


def stream_encounter_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize proximity alerts into one record per episode."""
    return _run_replay(spark, data_dir, EncounterEpisodes)


def stream_validated_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the 50 closest supported encounters as reports arrive."""
    return _run_replay(spark, data_dir, ValidatedEncounters)


def stream_area_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per watch area over one-hour windows that slide every 15 minutes."""
    return _run_replay(
        spark, data_dir, AreaTraffic, read_table(spark, data_dir, "watch_areas")
    )


def stream_geofence_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a vessel enters or exits a watch area."""
    return _run_replay(
        spark, data_dir, GeofenceTransitions, read_table(spark, data_dir, "watch_areas")
    )
