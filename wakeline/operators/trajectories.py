"""Extract trajectories around events and prepare them for map rendering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    collect_list,
    cos,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    radians,
    sort_array,
    struct,
    try_element_at,
)

from wakeline.functions.text import null_if_empty, vessel_label
from wakeline.operators.joins import interval_join
from wakeline.schemas import FIX_COLUMNS, TRACK_COLUMNS, VESSEL_PAIR_KEY

# Lower bound on the east-west scale; without it, the map's aspect ratio would be unbounded near the poles.
_MIN_EAST_WEST_SCALE = 0.1


def extract_trajectory_windows(
    events: DataFrame,
    tracks: DataFrame,
    event_id_col: str,
    event_time_col: str,
    window_seconds: int,
) -> DataFrame:
    """Return the track points of ``mmsi_a`` and ``mmsi_b`` within ``window_seconds`` (inclusive) of each event.

    Null MMSIs and timestamps never match. If both MMSIs are the same, the track is returned once.
    """
    vessels = events.select(
        event_id_col,
        event_time_col,
        explode(array_distinct(array(*VESSEL_PAIR_KEY))).alias("mmsi"),
    )
    windows = interval_join(
        vessels,
        tracks.select(*TRACK_COLUMNS),
        ["mmsi"],
        event_time_col,
        "report_time",
        window_seconds,
    )
    return windows.select(event_id_col, *TRACK_COLUMNS)


def build_track_labels(windows: DataFrame, event_id_col: str) -> DataFrame:
    """Build a legend label per track from its lexicographically greatest vessel name, and count distinct names."""
    vessel_name = null_if_empty("vessel_name")
    return (
        windows.groupBy(event_id_col, "mmsi")
        .agg(
            F.max(vessel_name).alias("name"),
            count_distinct(vessel_name).alias("name_count"),
        )
        .select(
            event_id_col,
            "mmsi",
            vessel_label("mmsi", "name").alias("vessel_label"),
            "name_count",
        )
    )


def build_track_polylines(windows: DataFrame, event_id_col: str) -> DataFrame:
    """Collect each track into a time-ordered ``points`` array, which has at most one point per second of the window."""
    return windows.groupBy(event_id_col, "mmsi").agg(
        count("*").alias("point_count"),
        sort_array(collect_list(struct(*FIX_COLUMNS))).alias("points"),
    )


def get_track_endpoints(windows: DataFrame, event_id_col: str) -> DataFrame:
    """Return each track's first and last points, plus the penultimate point used to draw the direction arrow."""
    start, penultimate, end = (
        try_element_at("points", lit(index)) for index in (1, -2, -1)
    )
    return build_track_polylines(windows, event_id_col).select(
        event_id_col,
        "mmsi",
        start["report_time"].alias("start_time"),
        start["latitude"].alias("start_latitude"),
        start["longitude"].alias("start_longitude"),
        end["report_time"].alias("end_time"),
        end["latitude"].alias("end_latitude"),
        end["longitude"].alias("end_longitude"),
        penultimate["latitude"].alias("leg_from_latitude"),
        penultimate["longitude"].alias("leg_from_longitude"),
    )


def map_aspect_ratio(latitude: Column | str) -> Column:
    """Return the length ratio of a degree of latitude to a degree of longitude, for drawing a map to scale."""
    return 1 / greatest(cos(radians(latitude)), lit(_MIN_EAST_WEST_SCALE))


def compute_map_extents(windows: DataFrame, event_id_col: str) -> DataFrame:
    """Compute each event's bounding box and the ``aspect`` ratio that gives both axes the same distance scale."""
    return (
        windows.groupBy(event_id_col)
        .agg(
            count("*").alias("point_count"),
            F.min("latitude").alias("min_latitude"),
            F.max("latitude").alias("max_latitude"),
            F.min("longitude").alias("min_longitude"),
            F.max("longitude").alias("max_longitude"),
            avg("latitude").alias("mean_latitude"),
        )
        .withColumn("aspect", map_aspect_ratio("mean_latitude"))
    )
