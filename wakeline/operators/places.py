"""Match tracks to ports, regulated zones and counting lines, and infer stopping areas from the data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    get,
    lag,
    least,
    lit,
    min_by,
    when,
)

from wakeline.functions.clock import elapsed_seconds, utc_date
from wakeline.operators.graphs import connected_components
from wakeline.operators.joins import lookup_join
from wakeline.operators.ordering import collapse_runs
from wakeline.operators.shapes import (
    join_crossed_lines,
    join_polygons,
    ports_to_circles,
    with_circles,
)
from wakeline.operators.statistics import exact_median
from wakeline.settings import TrackRules
from wakeline.sources.scratch import materialize

# Grid resolution sized for ports, which are one or two kilometres across.
_PORT_CELLS_PER_DEGREE = 20
_MEDIAN_BUCKET_SECONDS = 60


def with_port(points: DataFrame, ports: DataFrame) -> DataFrame:
    """Add the ``port_id`` of the nearest port that contains each point, or null at sea."""
    located = with_circles(
        points, ports_to_circles(ports), "port_id", _PORT_CELLS_PER_DEGREE
    )
    return located.withColumn("port_id", get("circles", 0)).drop("circles")


def find_reporting_gaps(
    hops: DataFrame, ports: DataFrame, rules: TrackRules = TrackRules()
) -> DataFrame:
    """Find long reporting gaps and flag those that ``began_at_sea``, since switching off in port is routine."""
    gaps = hops.filter(col("seconds_from_prev") > rules.max_gap_seconds).select(
        "mmsi",
        col("prev_timestamp").alias("gap_start"),
        col("report_time").alias("gap_end"),
        col("seconds_from_prev").alias("gap_seconds"),
        col("distance_from_prev_km").alias("distance_km"),
        col("prev_latitude").alias("latitude"),
        col("prev_longitude").alias("longitude"),
    )
    flagged_gaps = with_port(gaps, ports).withColumn(
        "began_at_sea", col("port_id").isNull()
    )
    return flagged_gaps.drop("latitude", "longitude", "port_id")


def find_port_calls(
    points: DataFrame,
    ports: DataFrame,
    rules: TrackRules = TrackRules(),
    min_seconds: int = 600,
) -> DataFrame:
    """Return each continuous stay of a vessel in one port that lasted at least ``min_seconds``."""
    located = with_port(points, ports)
    return (
        collapse_runs(
            located,
            ["mmsi"],
            "report_time",
            rules.max_gap_seconds,
            {"points": (F.sum, 1)},
            same=["port_id"],
        )
        .filter(
            col("port_id").isNotNull()
            & (elapsed_seconds("start_time", "end_time") >= min_seconds)
        )
        .withColumnsRenamed(
            {"start_time": "arrival_time", "end_time": "departure_time"}
        )
        .select("mmsi", "arrival_time", "departure_time", "port_id", "points")
    )


def aggregate_port_flows(port_calls: DataFrame, max_seconds: int = 86_400) -> DataFrame:
    """Compute the direct passage count, vessel count and median duration per origin-destination port pair."""
    # Port calls have a minimum duration, so even a hot MMSI adds only a few rows per hour to this window.
    vessel_window = Window.partitionBy("mmsi").orderBy("arrival_time")
    consecutive_calls = port_calls.select(
        "mmsi",
        lag("port_id").over(vessel_window).alias("from_port_id"),
        col("port_id").alias("to_port_id"),
        elapsed_seconds(
            lag("departure_time").over(vessel_window), "arrival_time"
        ).alias("seconds"),
    )
    passages = materialize(
        consecutive_calls.filter(
            (col("from_port_id") != col("to_port_id")) & (col("seconds") <= max_seconds)
        )
    )
    route_keys = ["from_port_id", "to_port_id"]
    totals = passages.groupBy(*route_keys).agg(
        count("*").alias("passages"), count_distinct("mmsi").alias("vessels")
    )
    return totals.join(
        exact_median(
            passages, route_keys, "seconds", _MEDIAN_BUCKET_SECONDS, "median_seconds"
        ),
        route_keys,
    )


def find_zone_visits(
    hops: DataFrame, zones: DataFrame, rules: TrackRules = TrackRules()
) -> DataFrame:
    """Return each continuous stay of a vessel in a zone, with the number of reports above the zone's speed limit."""
    zone_points = join_polygons(
        hops, zones.select("zone_id", "speed_limit_knots", "corners")
    )
    is_speeding = (col("sog") > col("speed_limit_knots")) & (
        col("sog") <= rules.max_reported_knots
    )
    totals = {
        "points": (F.sum, 1),
        "speeding_points": (F.sum, when(is_speeding, 1).otherwise(0)),
    }
    # If the previous point in the zone is older than the vessel's previous point overall, it left the zone in between.
    max_gap = least("seconds_from_prev", lit(rules.max_gap_seconds))
    return (
        collapse_runs(zone_points, ["zone_id", "mmsi"], "report_time", max_gap, totals)
        .withColumnsRenamed({"start_time": "entry_time", "end_time": "exit_time"})
        .select(
            "zone_id", "mmsi", "entry_time", "exit_time", "points", "speeding_points"
        )
    )


def count_line_crossings(hops: DataFrame, lines: DataFrame) -> DataFrame:
    """Count crossings and distinct vessels per counting line, UTC day and direction."""
    direction = when(col("to_left"), "to_left").otherwise("to_right")
    return (
        join_crossed_lines(hops.filter("is_leg"), lines)
        .groupBy(
            "line_id",
            utc_date("report_time").alias("crossing_date"),
            direction.alias("direction"),
        )
        .agg(count("*").alias("crossings"), count_distinct("mmsi").alias("vessels"))
    )


def find_stopping_areas(
    points: DataFrame,
    rules: TrackRules = TrackRules(),
    cells_per_degree: int = 500,
    min_points: int = 5,
) -> DataFrame:
    """Find harbours and anchorages by clustering adjacent grid cells with at least ``min_points`` stationary reports.

    Returns one row per such cell. Each area is identified by its lowest-numbered cell and has ``area_cells`` and
    ``area_vessels`` counts.
    """
    # Cell IDs are row-major, with padding so that the end of one row is not adjacent to the start of the next.
    row_stride = 2 * 360 * cells_per_degree
    stationary_counts = materialize(
        points.filter((col("sog") >= 0) & (col("sog") < rules.min_moving_knots))
        .groupBy(
            floor(col("latitude") * cells_per_degree).alias("lat_cell"),
            floor(col("longitude") * cells_per_degree).alias("lon_cell"),
            "mmsi",
        )
        .count()
        .withColumn("node", col("lat_cell") * row_stride + col("lon_cell"))
    )
    dense_cells = stationary_counts.groupBy("node", "lat_cell", "lon_cell").agg(
        F.sum("count").alias("points")
    )
    dense_cells = dense_cells.filter(col("points") >= min_points)

    forward_neighbours = array(
        *(
            col("node") + offset
            for offset in (1, row_stride - 1, row_stride, row_stride + 1)
        )
    )
    candidate_edges = dense_cells.select(
        col("node").alias("other"), explode(forward_neighbours).alias("node")
    )
    components = connected_components(
        candidate_edges.join(dense_cells, "node", "left_semi")
    )
    cells = materialize(
        dense_cells.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )

    areas = (
        lookup_join(stationary_counts, cells.select("node", "component"), ["node"])
        .groupBy("component")
        .agg(
            min_by("lat_cell", "node").alias("area_lat_cell"),
            min_by("lon_cell", "node").alias("area_lon_cell"),
            count_distinct("node").alias("area_cells"),
            count_distinct("mmsi").alias("area_vessels"),
        )
    )
    return lookup_join(cells, areas, ["component"]).drop("component", "node")
