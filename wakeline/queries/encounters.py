"""Queries that validate, enrich and aggregate the study's vessel encounters."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.text import (
    format_caption,
    distance_tag,
    format_summary,
    support_text,
)
from wakeline.operators import circumstances, graphs, rollups, support, triage
from wakeline.operators.encounters import (
    EPISODE_KEY,
    get_closest_per_pair,
    episodes,
    find_encounters,
)
from wakeline.queries.inputs import load_feed_points, load_study_tracks
from wakeline.schemas import ENCOUNTER_KEY, SUPPORT_COLUMNS, VESSEL_PAIR_KEY
from wakeline.settings import SearchSettings
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import read_table


def _load_encounters_with_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all encounters with only their key, ranking and trajectory support columns."""
    tracks = load_study_tracks(spark, data_dir)
    return support.with_support(
        materialize(find_encounters(tracks).select(*support.RANKED_COLUMNS)), tracks
    )


def encounter_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter with both vessels' support counts and the ``supported`` flag."""
    return _load_encounters_with_support(spark, data_dir).select(
        *ENCOUNTER_KEY, *SUPPORT_COLUMNS, "supported"
    )


def top_supported_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 closest supported encounters.

    Validation runs before the limit, so artifacts cannot displace valid results.
    """
    tracks = load_study_tracks(spark, data_dir, "vessel_name", "sog", "cog")
    limit = SearchSettings().candidate_limit
    return support.rank_closest_supported(
        find_encounters(tracks), tracks, limit, rank="event_rank"
    )


def ghost_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated reports on another vessel's track, which cause false positives among the closest encounters."""
    return support.find_ghost_reports(load_study_tracks(spark, data_dir))


def pair_closest_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest encounter and the encounter counts for each vessel pair."""
    return get_closest_per_pair(
        find_encounters(load_study_tracks(spark, data_dir, "vessel_name", "sog", "cog"))
    )


def encounter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a text summary of each vessel pair's closest encounter."""
    closest = get_closest_per_pair(
        find_encounters(load_study_tracks(spark, data_dir, "vessel_name"))
    )
    return closest.select(*VESSEL_PAIR_KEY, format_summary().alias("summary"))


def encounter_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map annotations for each vessel pair's closest supported encounter."""
    return get_closest_per_pair(
        _load_encounters_with_support(spark, data_dir).filter("supported")
    ).select(
        *VESSEL_PAIR_KEY,
        distance_tag().alias("distance_tag"),
        format_caption().alias("caption"),
        support_text().alias("support_text"),
    )


def encounter_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vessel pair's encounters into episodes, each with its closest approach."""
    detail_columns = (
        "event_timestamp",
        "timestamp_a",
        "timestamp_b",
        "event_latitude",
        "event_longitude",
        "distance_meters",
    )
    return episodes(find_encounters(load_study_tracks(spark, data_dir)), detail_columns)


def encounter_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each episode as head-on, crossing or overtaking, and compute the relative speed."""
    encounters = find_encounters(load_study_tracks(spark, data_dir, "sog", "cog"))
    episodes_df = circumstances.with_encounter_geometry(
        episodes(encounters, ("sog_a", "sog_b", "cog_a", "cog_b"))
    )
    return episodes_df.select(
        *EPISODE_KEY, "course_difference", "situation", "relative_speed_knots"
    )


def encounter_speed_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's speed before and after the closest approach of each episode."""
    episodes_df = materialize(
        episodes(
            find_encounters(load_study_tracks(spark, data_dir)), ["event_timestamp"]
        )
    )
    return circumstances.compute_speed_changes(
        episodes_df, load_feed_points(spark, data_dir, "sog")
    )


def encounter_vessel_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both vessels' latest static reports as of each episode's closest approach."""
    episodes_df = materialize(
        episodes(
            find_encounters(load_study_tracks(spark, data_dir)), ["event_timestamp"]
        )
    )
    return circumstances.get_vessel_details_asof(
        episodes_df, read_table(spark, data_dir, "static_reports")
    )


def encounter_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count episodes per 1 km grid cell, normalized by the cell's traffic."""
    tracks = load_study_tracks(spark, data_dir)
    episodes_df = episodes(
        find_encounters(tracks),
        ("event_latitude", "event_longitude", "distance_meters"),
    )
    return rollups.compute_hotspots(episodes_df, tracks)


def encounter_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate episodes by ship type pair and day, with subtotals and a grand total."""
    encounters = find_encounters(load_study_tracks(spark, data_dir, "ship_type"))
    return rollups.rollup_by_ship_type(
        materialize(
            episodes(encounters, ("ship_type_a", "ship_type_b", "distance_meters"))
        )
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters for each combination of distance and time thresholds."""
    return rollups.sweep_thresholds(_load_encounters_with_support(spark, data_dir))


def encounter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of vessels linked by supported encounters."""
    return graphs.find_encounter_groups(
        _load_encounters_with_support(spark, data_dir).filter("supported")
    )


def collision_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes that may be collisions, excluding artifacts, harbour traffic and pilot, tug and rescue work."""
    tracks = load_study_tracks(spark, data_dir, "sog", "cog", "ship_type")
    return triage.find_collision_suspects(
        tracks,
        load_feed_points(spark, data_dir, "sog"),
        read_table(spark, data_dir, "ports"),
    )
