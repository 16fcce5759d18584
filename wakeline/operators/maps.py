"""Render each event's tracks as an SVG map, using column expressions to scale to any number of events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    atan2,
    coalesce,
    col,
    collect_list,
    concat,
    degrees,
    element_at,
    flatten,
    format_string,
    get,
    greatest,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from wakeline.functions.columns import record
from wakeline.functions.geo import wrap_longitude
from wakeline.functions.plane import Vector
from wakeline.functions.predicates import has_valid_coordinates
from wakeline.functions.text import format_caption, distance_tag
from wakeline.operators.trajectories import (
    map_aspect_ratio,
    build_track_labels,
    build_track_polylines,
)

_CANVAS_SIZE = 800
_PLOT_SIZE = 640
# Minimum map extent in degrees of latitude (about ten metres).
_MIN_SPAN_DEGREES = 1e-4
_TRACK_COLOURS = ["#0072b2", "#e69f00"]

_SVG_TEMPLATE = (
    f'<svg xmlns="http://www.w3.org/2000/svg" viewBox="0 0 {_CANVAS_SIZE} {_CANVAS_SIZE}" font-family="sans-serif" '
    f'font-size="14"><rect width="{_CANVAS_SIZE}" height="{_CANVAS_SIZE}" fill="white"/>'
    f'<text x="{_CANVAS_SIZE // 2}" y="32" text-anchor="middle" font-size="18">%s</text>%s%s'
    f'<text x="{_CANVAS_SIZE // 2}" y="54" text-anchor="middle" fill="#555">'
    "latitude %.5f to %.5f, longitude %.5f to %.5f</text></svg>"
)
_TRACK_TEMPLATE = (
    '<g fill="%1$s"><polyline points="%2$s" fill="none" stroke="%1$s" stroke-width="2"/>'
    '<g transform="translate(%3$s)"><rect x="-4" y="-4" width="8" height="8"/><text x="8" y="-6">start</text></g>'
    '<g transform="translate(%4$s)"><circle r="5"/><text x="8" y="14">end</text></g>'
    '<text x="20" y="%5$d">%6$s</text>%7$s</g>'
)
_ARROW_TEMPLATE = (
    '<polygon points="7,-6 21,0 7,6" transform="translate(%s) rotate(%.1f)"/>'
)
_MARKER_TEMPLATE = (
    '<g transform="translate(%s)"><path d="M-7,-7L7,7M-7,7L7,-7" stroke="black" stroke-width="3"/>'
    '<text x="12" y="-10" font-weight="bold">%s</text></g>'
)


def build_encounter_annotations(
    encounters: DataFrame, event_col: str = "event_id"
) -> DataFrame:
    """Build the annotations required by :func:`draw_maps` from ranked encounters."""
    return encounters.select(
        event_col,
        format_caption().alias("title"),
        distance_tag().alias("tag"),
        col("event_latitude").alias("latitude"),
        col("event_longitude").alias("longitude"),
    )


def draw_maps(windows: DataFrame, annotations: DataFrame, event_col: str) -> DataFrame:
    """Render one ``svg`` per event in ``windows``, with labelled tracks to scale and start, end and direction markers.

    ``annotations`` provides each event's ``title``, and a ``tag`` to show at its ``latitude`` and ``longitude`` if
    they are valid. The bounding box covers the tracks and that position, even across the antimeridian.
    """
    track = record(mmsi="mmsi", label="vessel_label", points="points")
    tracks = (
        build_track_polylines(windows, event_col)
        .join(build_track_labels(windows, event_col), [event_col, "mmsi"])
        .groupBy(event_col)
        .agg(sort_array(collect_list(track)).alias("tracks"))
    )
    event_point = when(has_valid_coordinates(), struct("latitude", "longitude"))
    track_points = transform(
        flatten("tracks.points"), lambda point: point.dropFields("report_time")
    )
    with_bounds = (
        tracks.join(annotations, event_col)
        .withColumns(
            {
                "told": event_point,
                "shown": array_compact(concat(track_points, array(event_point))),
            }
        )
        .withColumn("meridian", col("shown")[0]["longitude"])
        .withColumn("easts", transform("shown", _relative_longitude))
        .withColumns(
            {"south": array_min("shown.latitude"), "north": array_max("shown.latitude")}
        )
        .withColumns({"west": array_min("easts"), "east": array_max("easts")})
        .withColumn("aspect", map_aspect_ratio((col("south") + col("north")) / 2))
    )
    marker = format_string(
        _MARKER_TEMPLATE,
        _format_pixel_coordinates(col("told")),
        _escape_xml(col("tag")),
    )
    svg = format_string(
        _SVG_TEMPLATE,
        _escape_xml(col("title")),
        array_join(transform("tracks", _render_track), ""),
        when(col("told").isNotNull(), marker).otherwise(""),
        "south",
        "north",
        *(wrap_longitude(col("meridian") + col(bound)) for bound in ("west", "east")),
    )
    return with_bounds.select(event_col, svg.alias("svg"))


def _relative_longitude(point: Column) -> Column:
    """Return the longitude relative to the row's ``meridian``, avoiding the discontinuity at the antimeridian."""
    return wrap_longitude(point["longitude"] - col("meridian"))


def _project_to_canvas(point: Column) -> Vector:
    """Project a point to canvas coordinates (y down), with the row's bounding box centred and scaled to fit."""
    height = col("north") - col("south")
    width = (col("east") - col("west")) / col("aspect")
    scale = _PLOT_SIZE / greatest(height, width, lit(_MIN_SPAN_DEGREES))
    east_offset = (_relative_longitude(point) - col("west")) / col("aspect") - width / 2
    north_offset = point["latitude"] - col("south") - height / 2
    return Vector(
        _CANVAS_SIZE / 2 + east_offset * scale, _CANVAS_SIZE / 2 - north_offset * scale
    )


def _format_pixel_coordinates(point: Column) -> Column:
    pixel = _project_to_canvas(point)
    return format_string("%.1f,%.1f", pixel.x, pixel.y)


def _render_track(track: Column, number: Column) -> Column:
    points = track["points"]
    return format_string(
        _TRACK_TEMPLATE,
        get(lit(_TRACK_COLOURS), number % len(_TRACK_COLOURS)),
        array_join(transform(points, _format_pixel_coordinates), " "),
        _format_pixel_coordinates(element_at(points, 1)),
        _format_pixel_coordinates(element_at(points, -1)),
        _CANVAS_SIZE - 40 + 20 * number,
        _escape_xml(track["label"]),
        when(size(points) > 1, _render_arrow(points)).otherwise(""),
    )


def _render_arrow(points: Column) -> Column:
    """Render an arrowhead at the end of a track, pointing along the last leg on which the vessel moved."""
    end = element_at(points, -1)
    other_points = F.filter(
        points,
        lambda point: (_project_to_canvas(point) - _project_to_canvas(end)).length()
        > 0,
    )
    leg = _project_to_canvas(end) - _project_to_canvas(
        coalesce(try_element_at(other_points, lit(-1)), end)
    )
    return format_string(
        _ARROW_TEMPLATE, _format_pixel_coordinates(end), degrees(atan2(leg.y, leg.x))
    )


def _escape_xml(text: Column) -> Column:
    """Escape XML element text and replace control characters, since transponders can send arbitrary names."""
    printable = regexp_replace(text, r"\p{Cntrl}", " ")
    return regexp_replace(
        regexp_replace(regexp_replace(printable, "&", "&amp;"), "<", "&lt;"),
        ">",
        "&gt;",
    )
