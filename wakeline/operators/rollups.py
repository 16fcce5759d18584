"""Aggregate encounters by threshold, location and ship type."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    inline,
    lit,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from wakeline.functions.clock import utc_date
from wakeline.functions.columns import record
from wakeline.functions.plane import Vector, to_plane_km
from wakeline.functions.text import normalize_ship_type
from wakeline.operators.statistics import ALL, exact_median
from wakeline.schemas import VESSEL_PAIR_KEY
from wakeline.settings import Circle

_MEDIAN_BUCKET_METERS = 0.05


def sweep_thresholds(
    encounters: DataFrame,
    meters: Sequence[int] = (5, 10, 25, 50, 100),
    seconds: Sequence[int] = (0, 10, 30, 60),
) -> DataFrame:
    """Count encounters, vessel pairs and supported encounters for each combination of distance and time thresholds.

    ``encounters`` must have the ``supported`` flag and be detected with the largest thresholds. They are
    pre-aggregated by the smallest thresholds they satisfy, so only those counts are replicated to the larger ones.
    """

    def find_smallest_threshold(metric_col: str, thresholds: Sequence[int]) -> Column:
        return coalesce(
            *(
                when(col(metric_col) <= threshold, threshold)
                for threshold in sorted(thresholds)
            )
        )

    threshold_grid = inline(
        array(
            *(
                record(max_meters=distance, max_seconds=time_delta)
                for distance, time_delta in product(meters, seconds)
            )
        )
    )
    matching_counts = (
        encounters.groupBy(
            *VESSEL_PAIR_KEY,
            find_smallest_threshold("distance_meters", meters).alias("meters"),
            find_smallest_threshold("time_delta_seconds", seconds).alias("seconds"),
        )
        .agg(count("*").alias("pairs"), count_if("supported").alias("supported"))
        .select("*", threshold_grid)
        .filter(
            (col("meters") <= col("max_meters"))
            & (col("seconds") <= col("max_seconds"))
        )
    )
    return (
        matching_counts.unionByName(
            encounters.sparkSession.range(1).select(threshold_grid),
            allowMissingColumns=True,
        )
        .groupBy("max_meters", "max_seconds")
        .agg(
            zeroifnull(F.sum("pairs")).alias("report_pairs"),
            count_distinct(*VESSEL_PAIR_KEY).alias("vessel_pairs"),
            zeroifnull(F.sum("supported")).alias("supported_pairs"),
        )
    )


def compute_hotspots(
    episodes: DataFrame, tracks: DataFrame, origin: Circle = Circle()
) -> DataFrame:
    """Compute the episode count and rate per vessel-day for each 1 km grid cell with at least one episode."""

    def to_grid_cell(position: Vector) -> list[Column]:
        return [
            floor(position.x).alias("x_square"),
            floor(position.y).alias("y_square"),
        ]

    episode_stats = episodes.groupBy(
        *to_grid_cell(to_plane_km(origin, "event_latitude", "event_longitude"))
    ).agg(
        count("*").alias("episodes"),
        F.min("distance_meters").alias("min_distance_meters"),
    )
    traffic = tracks.groupBy(*to_grid_cell(to_plane_km(origin))).agg(
        count_distinct("mmsi", utc_date("report_time")).alias("vessel_days")
    )
    return episode_stats.join(traffic, ["x_square", "y_square"], "left").withColumns(
        {
            "vessel_days": zeroifnull("vessel_days"),
            "episodes_per_vessel_day": try_divide("episodes", "vessel_days"),
        }
    )


def rollup_by_ship_type(episodes: DataFrame) -> DataFrame:
    """Aggregate episodes by ship type pair and day, with subtotals and the grand total labelled ``ALL``.

    Pilot boats, tugs and rescue boats routinely approach other vessels; this shows their share of the total.
    """
    type_pair = array_join(
        sort_array(
            array(
                normalize_ship_type("ship_type_a"), normalize_ship_type("ship_type_b")
            )
        ),
        "|",
    )
    group_keys = ["type_pair", "event_day"]
    exploded = episodes.withColumn(
        "type_pair", explode(array(type_pair, lit(ALL)))
    ).withColumn(
        "event_day", explode(array(utc_date("start_time").cast("string"), lit(ALL)))
    )
    totals = exploded.groupBy(*group_keys).agg(
        count("*").alias("episodes"),
        count_distinct(*VESSEL_PAIR_KEY).alias("vessel_pairs"),
        F.min("distance_meters").alias("min_distance_meters"),
    )
    medians = exact_median(
        exploded,
        group_keys,
        "distance_meters",
        _MEDIAN_BUCKET_METERS,
        "median_distance_meters",
    )
    return totals.join(medians, group_keys)
