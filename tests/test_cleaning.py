import math
from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    CENTRE,
    feed,
    create_dataframe,
    moved,
    offset,
    report,
    to_sorted_tuples,
)
from tests.comparison import assert_same_rows
from wakeline.functions.predicates import is_moving
from wakeline.operators import cleaning
from wakeline.schemas import ATTRIBUTE_COLUMNS
from wakeline.settings import Circle, TrackRules
from wakeline.sources.tables import read_table


def test_filters_reports_by_half_open_time_range_and_radius(spark):
    start, end = (
        offset(datetime(*day, tzinfo=UTC)) for day in ((2021, 12, 1), (2022, 1, 1))
    )
    included_rows = [
        report(1, start),
        report(2, end - 1),
        report(3, 0, (56.057, 14.245)),
        report(3, 0, (56.057, 14.245)),
    ]
    excluded_rows = [
        report(4, start - 1),
        report(5, end),
        report(6, None),
        report(None, 0),
        report(7, 0, (91.0, 0.0)),
    ]
    excluded_rows += [
        report(8, 0, (56.058, 14.245)),
        report(9, 0, (56.0, 15.6)),
        report(10, 0, (math.nan, 14.245)),
    ]
    assert to_sorted_tuples(
        cleaning.filter_area_reports(feed(spark, included_rows + excluded_rows)), "mmsi"
    ) == [(1,), (2,), (3,), (3,)]


def test_area_filter_handles_pole_and_antimeridian(spark):
    reports = feed(
        spark,
        [
            report(1, 0, (89.5, -160.0)),
            report(2, 0, (-31.0, -179.9)),
            report(3, 0, (-31.0, 178.0)),
        ],
    )
    assert to_sorted_tuples(
        cleaning.filter_area_reports(reports, area=Circle(89.0, 20.0, 95.0)), "mmsi"
    ) == [(1,)]
    assert to_sorted_tuples(
        cleaning.filter_area_reports(reports, area=Circle(-31.0, 179.95, 25.0)), "mmsi"
    ) == [(2,)]


def test_deduplicate_keeps_max_row_with_nulls_ranked_lowest(spark):
    duplicates = [
        report(1, 0, nav_status=None, sog=9.0),
        report(1, 0, nav_status="a", sog=None, vessel_name="Z"),
        report(1, 0, nav_status="a", sog=1.0, vessel_name="A"),
        report(1, 0, nav_status="Z", sog=5.0),
    ]
    reports = feed(spark, duplicates)
    assert to_sorted_tuples(
        cleaning.deduplicate(reports), "nav_status", "sog", "vessel_name", "copies"
    ) == [("a", 1.0, "A", 4)]
    assert to_sorted_tuples(
        cleaning.track_points(reports, attributes=["sog"]), "sog"
    ) == [(1.0,)]


def test_filters_position_jumps_in_single_pass(spark):
    latitudes = [
        (0, 55.225),
        (0, 55.225),
        (60, 55.226),
        (120, 55.326),
        (180, 55.228),
        (240, 55.229),
        (240, 55.2291),
    ]
    latitudes += [(300, 55.23), (360, 55.33), (420, 55.331), (480, 55.233)]
    points = cleaning.track_points(
        feed(
            spark,
            [report(1, second, (latitude, 14.245)) for second, latitude in latitudes],
        )
    )
    # The valid report at 180 s is dropped because it follows a spike; the second report of the spike starting at 360 s is kept.
    assert to_sorted_tuples(points, "report_time", "latitude", "prev_latitude") == [
        (0, 55.225, None),
        (60, 55.226, 55.225),
        (240, 55.229, 55.228),
        (300, 55.23, 55.2291),
        (420, 55.331, 55.33),
    ]


def test_is_moving_checks_speed_displacement_and_nav_status(spark):
    cases = [
        (0.5, None, None, None, True),
        (0.49, None, None, None, False),
        (None, None, None, None, False),
        (None, None, 0.05, 1800, True),
        (0.0, None, 0.05, 1801, False),
        (0.0, None, 0.049, 60, False),
        (80.0, None, None, None, True),
        *((speed, None, 1.0, 60, False) for speed in (102.3, -1.0, math.nan)),
        *(
            (5.0, status, 1.0, 60, False)
            for status in ("MOORED", "Unmoored", "Not defined", "At anchor", "aground")
        ),
        *(
            (5.0, status, 1.0, 60, True)
            for status in ("Undefined", "Under way using engine", "")
        ),
    ]
    schema = "sog double, nav_status string, distance_from_prev_km double, seconds_from_prev bigint, expected boolean"
    assert (
        to_sorted_tuples(
            create_dataframe(spark, schema, cases).filter(
                ~is_moving(TrackRules()).eqNullSafe(col("expected"))
            )
        )
        == []
    )


def test_prev_timestamp_skips_reports_outside_area(spark):
    reports = [
        report(1, 0),
        report(1, 60, (0.0, 0.0)),
        report(1, 5 * 86_400, moved(CENTRE, 100)),
    ]
    tracks = cleaning.clean_tracks(feed(spark, reports))
    assert to_sorted_tuples(tracks, "report_time", "prev_timestamp") == [
        (0, None),
        (432_000, 0),
    ]


@pytest.mark.parametrize(
    "clean",
    [
        cleaning.track_points,
        partial(cleaning.report_steps, attributes=ATTRIBUTE_COLUMNS),
    ],
)
def test_skew_handling_does_not_change_results(
    spark, fleet_dir, monkeypatch, scattered_tasks, clean
):
    same_timestamp_rows = [
        report(1, 0, moved(CENTRE, meters % 97, meters)) for meters in range(400)
    ]
    reports = read_table(spark, fleet_dir, "position_reports").union(
        feed(spark, same_timestamp_rows + [report(2, 0)] * 400)
    )
    expected = clean(reports)
    monkeypatch.setattr(cleaning, "FLOODED_SLICE_ROWS", 300)
    assert_same_rows(clean(reports), expected)
