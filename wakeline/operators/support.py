"""Encounter validation: both vessels must have supporting track points before and after the encounter.

The closest pairs in raw data are usually artifacts: single reports on one vessel's track that carry an incorrect
MMSI. These reports have no track of their own, so they can be detected by their low support counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, min_by, struct, when

from wakeline.functions.predicates import is_supported
from wakeline.operators.encounters import (
    closeness_sort_key,
    explode_participants,
    rank_closest,
)
from wakeline.operators.joins import (
    fits_broadcast,
    lookup_join,
    prefilter_by_interval,
    add_column_suffix,
)
from wakeline.operators.ordering import with_counts_around
from wakeline.operators.proximity import join_neighbours
from wakeline.schemas import ENCOUNTER_KEY, FIX_COLUMNS, REPORT_KEY, SUPPORT_COLUMNS
from wakeline.settings import Reach, SupportRule
from wakeline.sources.scratch import materialize

# Columns needed to identify and rank an encounter.
RANKED_COLUMNS = (
    *ENCOUNTER_KEY,
    "event_timestamp",
    "time_delta_seconds",
    "distance_meters",
)


def compute_support_counts(
    encounters: DataFrame,
    tracks: DataFrame,
    rule: SupportRule = SupportRule(),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Count track points in the support window (total, before and after) per ``mmsi`` and encounter timestamp.

    The counts depend only on vessel and timestamp, so dense traffic produces one row per report rather than one per
    pair. A report in the same second as the event counts only towards the total.
    """
    vessel_events = explode_participants(
        encounters, *scope, "event_timestamp"
    ).distinct()
    return with_counts_around(
        vessel_events,
        tracks,
        [*scope, "mmsi"],
        "event_timestamp",
        "report_time",
        rule.window_seconds,
    )


def with_support(
    encounters: DataFrame,
    tracks: DataFrame,
    rule: SupportRule = SupportRule(),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add both vessels' support counts and a ``supported`` flag, without dropping unsupported encounters.

    ``encounters`` is read twice, so it should be materialized.
    """
    counts = materialize(compute_support_counts(encounters, tracks, rule, scope))
    if fits_broadcast(counts):
        counts = broadcast(counts)
    join_keys = [*scope, "event_timestamp"]
    enriched = encounters
    for side in "ab":
        enriched = enriched.join(
            add_column_suffix(counts, side, but=join_keys), [*join_keys, f"mmsi_{side}"]
        )
    return enriched.select(
        *encounters.columns, *SUPPORT_COLUMNS, is_supported(rule).alias("supported")
    )


def rank_closest_supported(
    encounters: DataFrame,
    tracks: DataFrame,
    limit: int,
    rule: SupportRule = SupportRule(),
    rank: str = "event_id",
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the ``limit`` closest supported encounters, overall or per ``scope``, with ranks and support counts.

    Validation and ranking use only the key and ranking columns; the rest are joined back for the top-ranked rows.
    """
    encounters = materialize(encounters)
    flagged = with_support(
        encounters.select(*scope, *RANKED_COLUMNS), tracks, rule, scope
    )
    join_keys = [*scope, *ENCOUNTER_KEY]
    top_ranked = rank_closest(flagged.filter("supported"), limit, rank, scope).select(
        rank, *join_keys, *SUPPORT_COLUMNS
    )
    return lookup_join(encounters, materialize(top_ranked), join_keys).select(
        rank, *encounters.columns, *SUPPORT_COLUMNS
    )


def find_first_supported(
    candidates: DataFrame,
    tracks: DataFrame,
    rule: SupportRule = SupportRule(),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the supported candidate with the lowest ``event_id``, if any, overall or per ``scope``.

    The candidate set is small, so tracks are prefiltered to its support windows and no materialization is needed.
    """
    interval_args = (
        [*scope, "mmsi"],
        "event_timestamp",
        "report_time",
        rule.window_seconds,
    )
    vessels = explode_participants(candidates, *candidates.columns)
    count_aggs = (
        F.max(when(col("mmsi") == col(f"mmsi_{side}"), col(count_col))).alias(
            f"{count_col}_{side}"
        )
        for side in "ab"
        for count_col in ("points", "points_before", "points_after")
    )
    counts = with_counts_around(
        vessels, prefilter_by_interval(vessels, tracks, *interval_args), *interval_args
    )
    supported = (
        counts.groupBy(*candidates.columns).agg(*count_aggs).filter(is_supported(rule))
    )
    first_supported = supported.groupBy(*scope).agg(
        min_by(struct(*supported.columns), "event_id").alias("first")
    )
    return first_supported.filter(col("first").isNotNull()).select("first.*")


def find_ghost_reports(
    tracks: DataFrame, threshold: Reach = Reach(), rule: SupportRule = SupportRule()
) -> DataFrame:
    """Find isolated reports (ghosts) within ``threshold`` of another vessel's non-isolated report (the host).

    A report is isolated if it is its vessel's only report in the support window. Each ghost is returned with its
    closest host, and ``exact_copy`` indicates whether it duplicates the host's position fix.
    """
    fixes = tracks.select(*REPORT_KEY)
    counts = with_counts_around(
        fixes, fixes, ["mmsi"], "report_time", "report_time", rule.window_seconds
    )
    flagged = materialize(
        counts.select(*REPORT_KEY, (col("points") == 1).alias("isolated"))
    )
    hosts, ghosts = (
        flagged.filter(col("isolated") == is_isolated).drop("isolated")
        for is_isolated in (False, True)
    )

    host_is_side_a = col("mmsi_own") < col("mmsi_other")
    pairs = join_neighbours(hosts, ghosts, threshold, others_are_rare=True).filter(
        col("mmsi_own") != col("mmsi_other")
    )
    enriched = pairs.withColumns(
        {
            "event_timestamp": least("report_time_own", "report_time_other"),
            "mmsi_a": least("mmsi_own", "mmsi_other"),
            "mmsi_b": greatest("mmsi_own", "mmsi_other"),
            "timestamp_a": when(host_is_side_a, col("report_time_own")).otherwise(
                col("report_time_other")
            ),
            "host_mmsi": col("mmsi_own"),
            "host_time": col("report_time_own"),
            "exact_copy": struct(*(f"{name}_own" for name in FIX_COLUMNS))
            == struct(*(f"{name}_other" for name in FIX_COLUMNS)),
        }
    )
    detail_cols = ("host_mmsi", "host_time", "distance_meters", "exact_copy")
    return (
        enriched.groupBy(
            col("mmsi_other").alias("mmsi"),
            col("report_time_other").alias("report_time"),
        )
        .agg(F.min(closeness_sort_key(*detail_cols)).alias("closest"))
        .select("mmsi", "report_time", *(f"closest.{name}" for name in detail_cols))
    )
