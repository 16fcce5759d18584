"""Spatial joins between positions and circles, polygons or line segments.

Each shape is indexed by the latitude-longitude grid cells it may overlap. Positions are equi-joined on their grid
cell, so the cost per position does not grow with the number of shapes in other cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)

from wakeline.functions.columns import record
from wakeline.functions.geo import haversine_km, max_latitude_delta, max_longitude_delta
from wakeline.functions.plane import Vector
from wakeline.operators.joins import lookup_join
from wakeline.settings import KM_PER_NAUTICAL_MILE

_CELL_COLUMNS = ("_lat_cell", "_lon_cell")
_CIRCLE_COLUMNS = ("center_latitude", "center_longitude", "radius_km")


def _explode_cell_range(start: Column, end: Column, per_degree: int) -> Column:
    """Explode an ascending or descending coordinate range into grid cell indices."""
    return explode(sequence(floor(start * per_degree), floor(end * per_degree)))


def _wrap_longitude_cell(rows: DataFrame, per_degree: int) -> DataFrame:
    return rows.withColumn("_lon_cell", pmod("_lon_cell", lit(360 * per_degree)))


def _with_grid_cell(points: DataFrame, per_degree: int) -> DataFrame:
    cell_indices = (floor(col(axis) * per_degree) for axis in ("latitude", "longitude"))
    return _wrap_longitude_cell(
        points.withColumns(dict(zip(_CELL_COLUMNS, cell_indices, strict=True))),
        per_degree,
    )


def areas_to_circles(watch_areas: DataFrame) -> DataFrame:
    """Convert watch areas to circles with an id, ``center_latitude``, ``center_longitude`` and ``radius_km``."""
    radius_km = col("radius_nm") * KM_PER_NAUTICAL_MILE
    return watch_areas.select(
        "area_id", "center_latitude", "center_longitude", radius_km.alias("radius_km")
    )


def ports_to_circles(ports: DataFrame) -> DataFrame:
    """Convert ports to circles with the same geometry columns as :func:`areas_to_circles`."""
    return ports.select("port_id", "latitude", "longitude", "radius_km").toDF(
        "port_id", *_CIRCLE_COLUMNS
    )


def _explode_circle_cells(circles: DataFrame, per_degree: int) -> DataFrame:
    latitude, longitude, radius_km = map(col, _CIRCLE_COLUMNS)
    lat_delta = max_latitude_delta(radius_km)
    lon_delta = max_longitude_delta(latitude, radius_km)
    south = greatest(latitude - lat_delta, lit(-90.0))
    north = least(latitude + lat_delta, lit(90.0))
    west = floor((longitude - lon_delta) * per_degree)
    east = least(
        floor((longitude + lon_delta) * per_degree), west + 360 * per_degree - 1
    )
    lat_bands = circles.withColumn(
        "_lat_cell", _explode_cell_range(south, north, per_degree)
    )
    return _wrap_longitude_cell(
        lat_bands.withColumn("_lon_cell", explode(sequence(west, east))), per_degree
    )


def join_circles(
    points: DataFrame, circles: DataFrame, cells_per_degree: int = 2
) -> DataFrame:
    """Join each point to every circle that contains it, adding the circle's id. ``points`` may be a stream."""
    candidates = lookup_join(
        _with_grid_cell(points, cells_per_degree),
        _explode_circle_cells(circles, cells_per_degree),
        _CELL_COLUMNS,
    )
    distance_km = haversine_km(
        "center_latitude", "center_longitude", "latitude", "longitude"
    )
    return candidates.filter(distance_km <= col("radius_km")).drop(
        *_CELL_COLUMNS, *_CIRCLE_COLUMNS
    )


def with_circles(
    points: DataFrame, circles: DataFrame, id_col: str, cells_per_degree: int = 2
) -> DataFrame:
    """Add ``circles``, the ids of the circles containing each point, sorted by distance to the centre, then by id."""
    circle_cells = _explode_circle_cells(circles, cells_per_degree)
    circles_by_cell = circle_cells.groupBy(*_CELL_COLUMNS).agg(
        collect_list(struct(id_col, *_CIRCLE_COLUMNS)).alias("_nearby")
    )

    def to_distance_struct(circle: Column) -> Column:
        distance_km = haversine_km(
            circle["center_latitude"],
            circle["center_longitude"],
            "latitude",
            "longitude",
        )
        return record(km=distance_km, id=circle[id_col], radius_km=circle["radius_km"])

    matches = F.filter(
        transform("_nearby", to_distance_struct),
        lambda circle: circle["km"] <= circle["radius_km"],
    )
    joined = lookup_join(
        _with_grid_cell(points, cells_per_degree),
        circles_by_cell,
        _CELL_COLUMNS,
        "left",
        entries=circle_cells,
    )
    return joined.select(
        *points.columns, coalesce(sort_array(matches)["id"], array()).alias("circles")
    )


def _explode_polygon_cells(polygons: DataFrame, per_degree: int) -> DataFrame:
    """Explode polygons into grid cells, each with the ``_edges`` in its latitude band.

    Edges outside the band cannot intersect an eastward ray cast from the cell.
    """
    attribute_cols = [name for name in polygons.columns if name != "corners"]
    start = col("corner")
    end = get("corners", (col("place") + 1) % size("corners"))
    edge = record(
        y1=start["latitude"],
        x1=start["longitude"],
        y2=end["latitude"],
        x2=end["longitude"],
    )
    return (
        polygons.select("*", posexplode("corners").alias("place", "corner"))
        .select(*attribute_cols, edge.alias("edge"))
        .withColumn(
            "_lat_cell", _explode_cell_range(col("edge.y1"), col("edge.y2"), per_degree)
        )
        .groupBy(*attribute_cols, "_lat_cell")
        .agg(
            collect_list("edge").alias("_edges"),
            F.min(least("edge.x1", "edge.x2")).alias("west"),
            F.max(greatest("edge.x1", "edge.x2")).alias("east"),
        )
        .withColumn(
            "_lon_cell", _explode_cell_range(col("west"), col("east"), per_degree)
        )
        .drop("west", "east")
        .transform(_wrap_longitude_cell, per_degree)
    )


def _crosses_eastward_ray(edge: Column) -> Column:
    x, y = col("longitude"), col("latitude")
    crossing_x = edge["x1"] + try_divide(
        (y - edge["y1"]) * (edge["x2"] - edge["x1"]), edge["y2"] - edge["y1"]
    )
    return ((edge["y1"] > y) != (edge["y2"] > y)) & (x < crossing_x)


def join_polygons(
    points: DataFrame, polygons: DataFrame, cells_per_degree: int = 20
) -> DataFrame:
    """Join each point to every polygon that contains it (even-odd rule), adding the polygon's attribute columns.

    ``corners`` lists a polygon's vertices in order; edges are straight lines in longitude-latitude space.
    """
    polygon_cells = _explode_polygon_cells(polygons, cells_per_degree)
    edges = polygon_cells.select(explode("_edges"))
    candidates = lookup_join(
        _with_grid_cell(points, cells_per_degree),
        polygon_cells,
        _CELL_COLUMNS,
        entries=edges,
    )
    return candidates.filter(
        size(F.filter("_edges", _crosses_eastward_ray)) % 2 == 1
    ).drop(*_CELL_COLUMNS, "_edges")


def join_crossed_lines(
    legs: DataFrame, lines: DataFrame, cells_per_degree: int = 4
) -> DataFrame:
    """Join each leg to every line segment it crosses, adding the line's columns and a ``to_left`` flag.

    Left and right are relative to the line's start-to-end direction; collinear points count as right. A leg runs
    from the ``prev_`` position to the current one. Legs that cross the antimeridian are excluded.
    """
    leg_from = Vector.of("prev_longitude", "prev_latitude")
    leg_to = Vector.of("longitude", "latitude")
    line_from = Vector.of("start_longitude", "start_latitude")
    line_to = Vector.of("end_longitude", "end_latitude")
    leg, line = leg_to - leg_from, line_to - line_from

    def explode_cells(segments: DataFrame, start: Vector, end: Vector) -> DataFrame:
        lat_bands = segments.withColumn(
            "_lat_cell", _explode_cell_range(start.y, end.y, cells_per_degree)
        )
        return lat_bands.withColumn(
            "_lon_cell", _explode_cell_range(start.x, end.x, cells_per_degree)
        )

    # A leg and a line may match in several cells; keep only the south-western one to avoid a deduplication step.
    south = greatest(least(leg_from.y, leg_to.y), least(line_from.y, line_to.y))
    west = greatest(least(leg_from.x, leg_to.x), least(line_from.x, line_to.x))
    starts_left, ends_left = (
        line.cross(endpoint - line_from) > 0 for endpoint in (leg_from, leg_to)
    )
    line_straddles_leg = (
        signum(leg.cross(line_from - leg_from)) * signum(leg.cross(line_to - leg_from))
        <= 0
    )
    return (
        lookup_join(
            explode_cells(legs.filter(F.abs(leg.x) <= 180), leg_from, leg_to),
            explode_cells(lines, line_from, line_to),
            _CELL_COLUMNS,
        )
        .filter(col("_lat_cell") == floor(south * cells_per_degree))
        .filter(col("_lon_cell") == floor(west * cells_per_degree))
        .filter((starts_left != ends_left) & line_straddles_leg)
        .withColumn("to_left", ends_left)
        .drop(*_CELL_COLUMNS)
    )
