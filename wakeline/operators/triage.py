"""Encounter triage: separate suspected collisions and rendezvous from routine encounters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    max_by,
    when,
)

from wakeline.functions.clock import elapsed_seconds, utc_date
from wakeline.functions.columns import record
from wakeline.functions.text import normalize_ship_type
from wakeline.operators.circumstances import (
    compute_speed_changes,
    with_encounter_geometry,
)
from wakeline.operators.encounters import (
    EPISODE_KEY,
    episodes,
    find_encounters,
    explode_participants,
)
from wakeline.operators.joins import interval_join
from wakeline.operators.places import with_port
from wakeline.operators.support import with_support
from wakeline.operators.voyages import resample
from wakeline.schemas import FIX_COLUMNS
from wakeline.settings import Reach, SearchSettings
from wakeline.sources.scratch import materialize

# Ship types that come alongside other vessels during normal operations.
SERVICE_TYPES = ("pilot", "tug", "sar")

_LOCATION_COLUMNS = ("event_latitude", "event_longitude")
_MOTION_COLUMNS = ("sog_a", "sog_b", "cog_a", "cog_b")
_CLUSTER_CELLS_PER_DEGREE = 20


def _filter_at_sea(df: DataFrame, ports: DataFrame) -> DataFrame:
    return with_port(df, ports).filter(col("port_id").isNull()).drop("port_id")


def find_collision_suspects(
    tracks: DataFrame,
    points: DataFrame,
    ports: DataFrame,
    settings: SearchSettings = SearchSettings(),
    min_relative_knots: float = 2.0,
    service_types: Sequence[str] = SERVICE_TYPES,
    min_cluster_size: int = 5,
) -> DataFrame:
    """Find possible collisions: encounter episodes outside ports, at speed, involving no service vessels.

    The closest approach may occur after impact, while the vessels drift together. Relative speed and ``situation``
    therefore come from the last reports before the episode, and ``contact_time`` is the episode's start, unless
    relative speed was higher at the closest approach. Both vessels need track support before that time but not
    after it, since a struck vessel may stop abruptly. ``speed_loss_knots`` is the larger of their drops in mean speed
    around the contact, and ``stopped`` indicates whether either vessel stopped.

    ``nearby_suspects`` counts same-day suspects within a few kilometres, and ``in_gathering`` flags clusters of at
    least ``min_cluster_size``, such as regattas. ``tracks`` holds materialized moving tracks with speed, course and
    ship type; ``points`` also includes stationary reports.
    """
    closest_approach_cols = ("event_timestamp", *_LOCATION_COLUMNS, "distance_meters")
    is_service_a, is_service_b = (
        normalize_ship_type(f"ship_type_{side}").isin(*service_types) for side in "ab"
    )
    candidates = (
        episodes(
            find_encounters(tracks, settings.reach),
            [*closest_approach_cols, *_MOTION_COLUMNS, "ship_type_a", "ship_type_b"],
        )
        .filter(~is_service_a & ~is_service_b)
        .withColumnsRenamed(
            {"event_latitude": "latitude", "event_longitude": "longitude"}
        )
    )
    enriched = _with_contact(
        materialize(_filter_at_sea(candidates, ports)),
        tracks,
        settings.support.window_seconds,
    )
    # Keep candidates with unknown speed or course, since a collision cannot be ruled out.
    fast_candidates = materialize(
        enriched.filter(
            coalesce(col("relative_speed_knots") >= min_relative_knots, lit(True))
        )
    )

    contacts = fast_candidates.select(
        *EPISODE_KEY, col("contact_time").alias("event_timestamp")
    )
    has_prior_support = (
        least("points_before_a", "points_before_b") >= settings.support.min_before
    )
    supported = materialize(
        with_support(contacts, tracks, settings.support).filter(has_prior_support)
    )
    speed_changes = (
        compute_speed_changes(
            supported, points, settings.rules, settings.support.window_seconds
        )
        .groupBy(*EPISODE_KEY)
        .agg(
            F.max(col("sog_before") - col("sog_after")).alias("speed_loss_knots"),
            bool_or("stopped").alias("stopped"),
        )
    )
    suspects = _with_nearby_suspect_count(
        materialize(fast_candidates.join(speed_changes, list(EPISODE_KEY)))
    )
    return suspects.withColumn(
        "in_gathering", col("nearby_suspects") >= min_cluster_size
    )


def _with_contact(
    candidates: DataFrame, tracks: DataFrame, lookback_seconds: int
) -> DataFrame:
    """Derive each episode's contact time, situation and relative speed.

    Uses the vessels' latest reports in the ``lookback_seconds`` before the episode. The closest approach is used
    instead if either vessel has no such report, or if relative speed was higher at that point.
    """
    vessels = explode_participants(candidates, *EPISODE_KEY)
    motion = tracks.select("mmsi", "report_time", "sog", "cog")
    window_reports = interval_join(
        vessels, motion, ["mmsi"], "start_time", "report_time", lookback_seconds
    )
    report_times = {
        side: when(col("mmsi") == col(f"mmsi_{side}"), col("report_time"))
        for side in "ab"
    }
    latest_motion = (
        max_by(name, report_times[side]).alias(f"{name}_{side}")
        for name in ("sog", "cog")
        for side in "ab"
    )
    approaches = (
        window_reports.filter(col("report_time") < col("start_time"))
        .groupBy(*EPISODE_KEY)
        .agg(
            *latest_motion,
            least(*map(count, report_times.values())).alias("fewest_reports"),
        )
        .filter(col("fewest_reports") > 0)
    )

    def build_contact(time_col: str) -> Column:
        return record(
            contact_time=time_col,
            situation="situation",
            relative_speed_knots="relative_speed_knots",
        )

    approach_geometry = with_encounter_geometry(approaches).select(
        *EPISODE_KEY, build_contact("start_time").alias("approach")
    )
    use_closest = col("approach").isNull() | (
        col("relative_speed_knots") > col("approach.relative_speed_knots")
    )
    return (
        with_encounter_geometry(candidates)
        .join(approach_geometry, list(EPISODE_KEY), "left")
        .withColumn(
            "contact",
            when(use_closest, build_contact("event_timestamp")).otherwise(
                col("approach")
            ),
        )
        .select(
            *EPISODE_KEY,
            "event_timestamp",
            "latitude",
            "longitude",
            "distance_meters",
            "contact.*",
        )
    )


def _with_nearby_suspect_count(suspects: DataFrame) -> DataFrame:
    """Add ``nearby_suspects``, the number of suspects on the same UTC day in each one's 3x3 grid neighbourhood."""
    lat_cell, lon_cell = (
        floor(col(axis) * _CLUSTER_CELLS_PER_DEGREE)
        for axis in ("latitude", "longitude")
    )
    binned = suspects.withColumns(
        {"day": utc_date("start_time"), "row": lat_cell, "column": lon_cell}
    )
    cell_key = ["day", "row", "column"]
    offsets = lit([-1, 0, 1])
    counts = binned.groupBy(*cell_key).count()
    for axis in cell_key[1:]:
        counts = counts.withColumn("step", explode(offsets)).withColumn(
            axis, col(axis) + col("step")
        )
    return binned.join(
        counts.groupBy(*cell_key).agg(F.sum("count").alias("nearby_suspects")), cell_key
    ).drop(*cell_key)


def find_rendezvous(
    hops: DataFrame,
    ports: DataFrame,
    max_meters: float = 500.0,
    max_knots: float = 2.0,
    min_seconds: int = 1200,
    interval_seconds: int = 300,
) -> DataFrame:
    """Find periods when two vessels loitered side by side outside any port, such as ship-to-ship transfers.

    The regular encounter search misses these because it excludes stationary vessels. Slow legs are first resampled
    to common timestamps, so a long rendezvous produces one pair per sample regardless of reporting frequency.
    """
    slow_legs = hops.filter(col("is_leg") & (col("implied_speed_knots") <= max_knots))
    samples = (
        resample(slow_legs, interval_seconds)
        .withColumnRenamed("sample_time", "report_time")
        .select("mmsi", *FIX_COLUMNS)
    )
    encounters = find_encounters(
        materialize(_filter_at_sea(samples, ports)), Reach(0, max_meters)
    )
    candidates = episodes(
        encounters,
        [*_LOCATION_COLUMNS, "distance_meters"],
        gap_seconds=2 * interval_seconds,
    )
    rendezvous = candidates.filter(
        elapsed_seconds("start_time", "end_time") >= min_seconds
    )
    return rendezvous.withColumnRenamed("report_pairs", "samples")
