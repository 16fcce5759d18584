"""Voyage, stop, activity and density metrics derived from vessel track points.

A *hop* connects two consecutive track points of a vessel. It is a *leg* if its time gap and implied speed are low
enough to assume straight-line travel between them. Only legs count toward tracked time and distance sailed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from wakeline.functions.clock import SECONDS_PER_DAY, time_bucket
from wakeline.functions.columns import explode_cell_range, record
from wakeline.functions.geo import wrap_longitude
from wakeline.functions.predicates import has_known_speed, has_stationary_status
from wakeline.operators.cleaning import STEP_COLUMNS, with_steps
from wakeline.operators.ordering import collapse_runs
from wakeline.schemas import FIX_COLUMNS
from wakeline.settings import TrackRules


def with_hops(points: DataFrame, rules: TrackRules = TrackRules()) -> DataFrame:
    """Recompute the step columns between consecutive track points and add the ``is_leg`` flag."""
    is_leg = (col("seconds_from_prev") <= rules.max_gap_seconds) & (
        col("implied_speed_knots") <= rules.max_implied_knots
    )
    return with_steps(points.drop(*STEP_COLUMNS)).withColumn(
        "is_leg", coalesce(is_leg, lit(False))
    )


def _leg_value_or_zero(column_name: str) -> Column:
    return when(col("is_leg"), col(column_name)).otherwise(0)


def segment_voyages(hops: DataFrame, rules: TrackRules = TrackRules()) -> DataFrame:
    """Split tracks at long reporting gaps and return each voyage's endpoints, point count and distance sailed."""
    aggregations = {
        "first": (F.min, struct(*FIX_COLUMNS)),
        "last": (F.max, struct(*FIX_COLUMNS)),
        "points": (F.sum, 1),
        "distance_km": (F.sum, _leg_value_or_zero("distance_from_prev_km")),
    }
    # Long gaps separate voyages, so window partitions stay small: a few dozen rows per day for the busiest MMSI.
    voyage_no = (
        row_number()
        .over(Window.partitionBy("mmsi").orderBy("start_time"))
        .cast("bigint")
    )
    return collapse_runs(
        hops, ["mmsi"], "report_time", rules.max_gap_seconds, aggregations
    ).select(
        "mmsi",
        voyage_no.alias("voyage_no"),
        "start_time",
        "end_time",
        col("first.latitude").alias("start_latitude"),
        col("first.longitude").alias("start_longitude"),
        col("last.latitude").alias("end_latitude"),
        col("last.longitude").alias("end_longitude"),
        "points",
        "distance_km",
    )


def stops(
    points: DataFrame, rules: TrackRules = TrackRules(), min_seconds: int = 600
) -> DataFrame:
    """Return stationary periods of at least ``min_seconds``, with a count of reports declaring a stationary status.

    Points without a known speed are ignored and do not interrupt a stop.
    """
    points_with_speed = points.filter(has_known_speed(rules)).withColumn(
        "still", col("sog") < rules.min_moving_knots
    )
    aggregations = {
        "first": (F.min, struct(*FIX_COLUMNS)),
        "points": (F.sum, 1),
        "declared_points": (
            F.sum,
            (col("still") & has_stationary_status(rules)).cast("int"),
        ),
    }
    return (
        collapse_runs(
            points_with_speed,
            ["mmsi"],
            "report_time",
            rules.max_gap_seconds,
            aggregations,
            same=["still"],
        )
        .filter(
            col("still")
            & (unix_seconds("end_time") - unix_seconds("start_time") >= min_seconds)
        )
        .select(
            "mmsi",
            "start_time",
            "end_time",
            "first.latitude",
            "first.longitude",
            "points",
            "declared_points",
        )
    )


def resample(hops: DataFrame, every_seconds: int = 60) -> DataFrame:
    """Resample positions at multiples of ``every_seconds``, flagging those ``interpolated`` along legs."""
    report_second = unix_seconds("report_time")
    exclusive_start = report_second - greatest(
        _leg_value_or_zero("seconds_from_prev"), lit(1)
    )
    tick_ranges = hops.withColumns(
        {
            "first_tick": floor(exclusive_start / every_seconds) + 1,
            "last_tick": time_bucket("report_time", every_seconds),
        }
    )
    has_ticks = col("first_tick") <= col("last_tick")
    samples = tick_ranges.withColumn(
        "tick", explode(when(has_ticks, sequence("first_tick", "last_tick")))
    )

    sample_second = col("tick") * every_seconds
    is_interpolated = sample_second != report_second
    fraction = (sample_second - unix_seconds("prev_timestamp")) / col(
        "seconds_from_prev"
    )
    latitude = (
        col("prev_latitude") + (col("latitude") - col("prev_latitude")) * fraction
    )
    longitude = (
        col("prev_longitude")
        + wrap_longitude(col("longitude") - col("prev_longitude")) * fraction
    )
    return samples.select(
        "mmsi",
        timestamp_seconds(sample_second).alias("sample_time"),
        when(is_interpolated, latitude).otherwise(col("latitude")).alias("latitude"),
        when(is_interpolated, wrap_longitude(longitude))
        .otherwise(col("longitude"))
        .alias("longitude"),
        is_interpolated.alias("interpolated"),
    )


def aggregate_daily_activity(
    hops: DataFrame, rules: TrackRules = TrackRules()
) -> DataFrame:
    """Aggregate point count, maximum speed, tracked time and distance per vessel and UTC day.

    Legs that span midnight are prorated by time.
    """
    end_second = unix_seconds("report_time")
    day_start = col("day") * SECONDS_PER_DAY
    overlap_seconds = least(end_second, day_start + SECONDS_PER_DAY) - greatest(
        "begins", day_start
    )
    is_report_day = col("day") == time_bucket("report_time", SECONDS_PER_DAY)
    prorated_km = col("distance_from_prev_km") * try_divide(
        overlap_seconds, "seconds_from_prev"
    )
    return (
        hops.withColumn("begins", end_second - _leg_value_or_zero("seconds_from_prev"))
        .withColumn(
            "day", explode_cell_range(col("begins"), end_second, SECONDS_PER_DAY)
        )
        .groupBy(
            "mmsi", date_from_unix_date(col("day").cast("int")).alias("report_date")
        )
        .agg(
            count_if(is_report_day).alias("points"),
            F.max(when(is_report_day & has_known_speed(rules), col("sog"))).alias(
                "max_sog"
            ),
            F.sum(overlap_seconds).alias("tracked_seconds"),
            zeroifnull(F.sum(prorated_km)).alias("distance_km"),
        )
    )


def build_density_map(
    hops: DataFrame, cells_per_degree: Sequence[int] = (1, 10, 100)
) -> DataFrame:
    """Aggregate points, distinct vessels and the duration of departing legs per resolution and occupied grid cell.

    Weighting by time avoids overrepresenting vessels that report every few seconds rather than every minute.
    """
    arrival = record(
        lat="latitude", lon="longitude", points=1, seconds=lit(0).cast("bigint")
    )
    departure = record(
        lat="prev_latitude", lon="prev_longitude", points=0, seconds="seconds_from_prev"
    )
    resolution = col("cells_per_degree")
    return (
        hops.select(
            "mmsi",
            inline(
                when(col("is_leg"), array(arrival, departure)).otherwise(array(arrival))
            ),
        )
        .withColumn("cells_per_degree", explode(lit(list(cells_per_degree))))
        .groupBy(
            resolution,
            floor(col("lat") * resolution).alias("lat_cell"),
            floor(col("lon") * resolution).alias("lon_cell"),
        )
        .agg(
            F.sum("points").alias("points"),
            count_distinct("mmsi").alias("vessels"),
            F.sum("seconds").alias("vessel_seconds"),
        )
    )
