import re
from collections import defaultdict
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    CENTRE,
    feed,
    create_dataframe,
    moved,
    report,
    to_sorted_tuples,
)
from wakeline.operators.maps import draw_maps
from wakeline.queries import incidents


def elements(svg, tag):
    return list(
        ElementTree.fromstring(svg).iter(f"{{http://www.w3.org/2000/svg}}{tag}")
    )


def parse_polylines(svg):
    lines = elements(svg, "polyline")
    return [
        [tuple(map(float, point.split(","))) for point in line.get("points").split()]
        for line in lines
    ]


def placement(element):
    return tuple(map(float, re.findall(r"-?[\d.]+", element.get("transform"))))


def render_test_map(spark, reports, told=(None, None)):
    schema = "event bigint, title string, tag string, latitude double, longitude double"
    markers_df = create_dataframe(spark, schema, [(1, "a\0<b>", "c", *told)])
    ((_, svg),) = to_sorted_tuples(
        draw_maps(feed(spark, reports).withColumn("event", lit(1)), markers_df, "event")
    )
    return svg


@pytest.mark.parametrize("place", [CENTRE, (-31.0, 179.999)])
def test_map_preserves_scale_with_north_up(spark, place):
    l_shaped_track = [
        report(1, 0, moved(place, 1000)),
        report(1, 60, place),
        report(1, 120, moved(place, 0, 500)),
    ]
    ((north, middle, east),) = parse_polylines(render_test_map(spark, l_shaped_track))
    assert (north[0], east[1]) == middle
    assert middle[1] - north[1] == pytest.approx(2 * (east[0] - middle[0]), abs=0.5)


def test_map_bounds_include_distant_reported_position_unless_invalid(spark):
    track = [report(1, 0), report(1, 60, moved(CENTRE, 100))]
    assert placement(
        elements(render_test_map(spark, track, told=moved(CENTRE, -9000)), "g")[-1]
    ) == (400, 720)
    assert not elements(render_test_map(spark, track, told=(91.0, 181.0)), "path")


def test_multi_point_tracks_have_arrow_along_last_movement(spark):
    east = moved(CENTRE, 0, 300)
    north = moved(CENTRE, 300)
    stopping_track = [report(1, 0), report(1, 60, east), report(1, 120, east)]
    svg = render_test_map(
        spark, [*stopping_track, report(2, 0), report(2, 60, north), report(3, 0)]
    )
    first, second, _ = parse_polylines(svg)
    assert list(map(placement, elements(svg, "polygon"))) == [
        (*first[-1], 0),
        (*second[-1], -90),
    ]


def test_incident_maps_draw_all_track_points_within_canvas(spark, fleet_dir):
    expected = defaultdict(list)
    for incident_id, _, point_count in to_sorted_tuples(
        incidents.track_polylines(spark, fleet_dir).drop("points")
    ):
        expected[incident_id].append(point_count)
    maps = {
        incident_id: parse_polylines(svg)
        for incident_id, svg in to_sorted_tuples(
            incidents.incident_maps(spark, fleet_dir)
        )
    }
    assert {
        incident_id: list(map(len, lines)) for incident_id, lines in maps.items()
    } == expected
    assert all(
        0 < value < 800
        for lines in maps.values()
        for line in lines
        for point in line
        for value in point
    )
