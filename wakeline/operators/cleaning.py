"""Clean typed reports into tracks by dropping invalid rows, duplicates, GPS jumps and stationary vessels.

Three terms recur across the library. A *step* is the movement from a vessel's previous report to the current one.
*Track points* are the reports left after removing duplicates and jumps, at most one per vessel and second. *Moving
tracks* are the track points of vessels under way. A ``scope`` lists extra key columns, such as an area, whose groups
are cleaned independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    inline,
    max_by,
    struct,
)

from wakeline.functions import predicates
from wakeline.functions.clock import elapsed_seconds
from wakeline.functions.geo import distance_to_center_km, haversine_km, implied_knots
from wakeline.operators.joins import lookup_join
from wakeline.operators.ordering import time_slice, with_previous
from wakeline.schemas import ATTRIBUTE_COLUMNS, FIX_COLUMNS, REPORT_COLUMNS, REPORT_KEY
from wakeline.settings import Circle, Period, SearchSettings, TrackRules
from wakeline.sources.scratch import materialize
from wakeline.sources.sizing import estimate_sort_partitions

STEP_COLUMNS = (
    "prev_timestamp",
    "prev_latitude",
    "prev_longitude",
    "seconds_from_prev",
    "distance_from_prev_km",
    "implied_speed_knots",
)

# One transponder sends a few thousand reports an hour at most. An id above this threshold is treated as a hot key.
FLOODED_SLICE_ROWS = 50_000


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Keep reports that have an id, a timestamp and in-range coordinates."""
    return reports.filter(predicates.is_valid_position())


def filter_area_reports(
    reports: DataFrame, period: Period = Period(), area: Circle = Circle()
) -> DataFrame:
    """Keep valid reports within the period and area, and add ``distance_to_center_km``."""
    filtered = filter_valid_reports(reports).filter(
        predicates.in_period(period) & predicates.is_within_radius(area)
    )
    return filtered.select(
        *REPORT_COLUMNS, distance_to_center_km(area).alias("distance_to_center_km")
    )


def merge_duplicates(reports: DataFrame) -> DataFrame:
    """Return one row per vessel, time and position, with the number of merged rows in ``copies``.

    Duplicates may have conflicting attributes; the maximum row is kept, so the result is independent of input order.
    """
    columns = reports.columns
    attributes = [name for name in ATTRIBUTE_COLUMNS if name in columns]
    max_row = F.max(struct(*attributes))
    return (
        reports.groupBy(*FIX_COLUMNS, "mmsi")
        .agg(
            count("*").alias("copies"),
            *(max_row[name].alias(name) for name in attributes),
        )
        .select(*(name for name in REPORT_COLUMNS if name in columns), "copies")
    )


def deduplicate(reports: DataFrame) -> DataFrame:
    """Drop invalid reports and merge duplicates."""
    return merge_duplicates(filter_valid_reports(reports))


def deduplicate_by_time(reports: DataFrame) -> DataFrame:
    """Return the same reports as :func:`deduplicate`, range-partitioned by time in a single shuffle.

    That shuffle has no map-side combine, so hot keys are deduplicated before it.
    """
    valid, skewed = _split_hot_keys(reports, ATTRIBUTE_COLUMNS)
    if skewed is not None:
        valid = valid.unionByName(deduplicate(skewed).drop("copies"))
    keys = (*FIX_COLUMNS, "mmsi")
    partitions = estimate_sort_partitions(reports)
    repartitioned = (
        valid.repartitionByRange(partitions, *keys)
        if partitions
        else valid.repartitionByRange(*keys)
    )
    return deduplicate(repartitioned).drop("copies")


def find_skewed_slices(reports: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Find the vessel-hours in valid ``reports`` with far more rows than one transponder can send."""
    counts = reports.groupBy(
        time_slice("report_time").alias("slice"), *scope, "mmsi"
    ).count()
    return counts.filter(col("count") > FLOODED_SLICE_ROWS)


def with_steps(
    reports: DataFrame, scope: Sequence[str] = (), slice_by_size: bool = False
) -> DataFrame:
    """Add ``STEP_COLUMNS`` to valid reports, ordered per vessel by time, latitude and longitude.

    Among duplicates, the row that :func:`deduplicate` keeps sorts first.
    """
    columns = reports.columns
    tie_breakers = [desc(name) for name in ATTRIBUTE_COLUMNS if name in columns]
    return (
        with_previous(
            reports, [*scope, "mmsi"], FIX_COLUMNS, tie_breakers, slice_by_size
        )
        .select(
            *columns,
            col("previous.report_time").alias("prev_timestamp"),
            col("previous.latitude").alias("prev_latitude"),
            col("previous.longitude").alias("prev_longitude"),
            elapsed_seconds("previous.report_time", "report_time").alias(
                "seconds_from_prev"
            ),
        )
        .withColumn(
            "distance_from_prev_km",
            haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude"),
        )
        .withColumn(
            "implied_speed_knots",
            implied_knots("distance_from_prev_km", "seconds_from_prev"),
        )
    )


def report_steps(reports: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Return every distinct valid report, including GPS jumps, with the requested ``attributes`` and ``STEP_COLUMNS``."""
    unskewed, skewed = _split_hot_keys(reports, attributes)
    is_duplicate = col("seconds_from_prev").eqNullSafe(0)
    is_duplicate &= (col("latitude") == col("prev_latitude")) & (
        col("longitude") == col("prev_longitude")
    )
    steps = with_steps(unskewed).filter(~is_duplicate)
    if skewed is not None:
        steps = steps.unionByName(
            with_steps(deduplicate(skewed).drop("copies"), slice_by_size=True)
        )
    return steps.select(*REPORT_KEY, *attributes, *STEP_COLUMNS)


def track_points(
    reports: DataFrame,
    rules: TrackRules = TrackRules(),
    attributes: Sequence[str] = ATTRIBUTE_COLUMNS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return valid reports without duplicates or GPS jumps, with the requested ``attributes`` and ``STEP_COLUMNS``.

    Steps are computed once, before filtering, so the good report after a spike is also dropped.
    A duplicate is a step of zero seconds, so a single shuffle removes both duplicates and jumps.
    """
    valid, skewed = _split_hot_keys(reports, attributes, scope)
    if skewed is not None:
        valid = valid.unionByName(
            materialize(_keep_first_and_last_per_second(skewed, scope))
        )
    plausible = with_steps(valid, scope).filter(predicates.is_plausible_step(rules))
    return plausible.select(*scope, *REPORT_KEY, *attributes, *STEP_COLUMNS)


def _split_hot_keys(
    reports: DataFrame, attributes: Sequence[str], scope: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame | None]:
    """Split valid reports into regular rows and hot-key rows (or ``None``), which must be reduced before a shuffle."""
    # Deduplication breaks ties on attributes in order, so those preceding a requested one must be selected too.
    tie_breakers = ATTRIBUTE_COLUMNS[
        : max((ATTRIBUTE_COLUMNS.index(name) + 1 for name in attributes), default=0)
    ]
    valid = filter_valid_reports(reports).select(*scope, *REPORT_KEY, *tie_breakers)

    skewed_slices = find_skewed_slices(valid, scope)
    if skewed_slices.isEmpty():
        return valid, None
    join_keys = [*scope, "mmsi"]
    hot_keys = materialize(skewed_slices.select(*join_keys).distinct())
    return lookup_join(valid, hot_keys, join_keys, "left_anti"), lookup_join(
        valid, hot_keys, join_keys, "left_semi"
    )


def _keep_first_and_last_per_second(
    skewed: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Keep the first and last report per vessel and second.

    Only the first can become a track point, and only the last can be the predecessor of a later report.
    """
    attributes = [name for name in ATTRIBUTE_COLUMNS if name in skewed.columns]
    report = struct("latitude", "longitude", *attributes)
    first = max_by(report, struct(-col("latitude"), -col("longitude"), *attributes))
    return (
        skewed.groupBy("report_time", *scope, "mmsi")
        .agg(array_distinct(array(first, F.max(report))).alias("ends"))
        .select(*scope, "mmsi", "report_time", inline("ends"))
    )


def with_movement_flags(
    points: DataFrame, rules: TrackRules = TrackRules()
) -> DataFrame:
    """Add the ``moving`` flag and its three underlying checks to track points."""
    return points.withColumns(
        {
            "stationary_status": predicates.has_stationary_status(rules),
            "plausible_speed": predicates.has_plausible_speed(rules),
            "movement_evidence": predicates.has_movement_evidence(rules),
            "moving": predicates.is_moving(rules),
        }
    )


def build_moving_tracks(
    reports: DataFrame, rules: TrackRules = TrackRules(), scope: Sequence[str] = ()
) -> DataFrame:
    """Return the track points of vessels under way, without filtering by area or period."""
    return track_points(reports, rules, scope=scope).filter(predicates.is_moving(rules))


def clean_tracks(
    reports: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return the moving tracks for the configured area and period.

    The area filter is applied first, so a step starts at the previous report *inside* the area.
    """
    moving = build_moving_tracks(
        filter_area_reports(reports, settings.period, settings.area), settings.rules
    )
    distance = distance_to_center_km(settings.area).alias("distance_to_center_km")
    return moving.select(*REPORT_COLUMNS, distance, *STEP_COLUMNS)
