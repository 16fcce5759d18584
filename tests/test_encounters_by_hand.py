"""Boundary tests for the encounter and incident queries, using synthetic reports and hand-computed results."""

import pytest

from tests.builders import (
    CENTRE,
    at,
    moved,
    report,
    to_rounded_tuples,
    to_sorted_tuples,
    write_tables,
)
from wakeline.queries import encounters, incidents, search

SUPPORT_OFFSETS_SECONDS = (-600, -300, 300, 600)


def isolated_position(index):
    """Return a position in the study area, spaced so that vessels at different indices cannot form an encounter."""
    return moved(CENTRE, 0, 8000 * index - 40_000)


def make_encounter_reports(
    first_mmsi, position, meters=0.0, second=0, delay=0, a=None, b=None
):
    """Build one report each for vessels ``first_mmsi`` and ``first_mmsi + 1``."""
    return [
        report(first_mmsi, second, position, **a or {}),
        report(first_mmsi + 1, second + delay, moved(position, meters), **b or {}),
    ]


def make_supporting_tracks(first_mmsi, position):
    """Build the minimal tracks that support the pair's encounter, far enough apart to add no new encounters."""
    return [
        report(first_mmsi + side, second, moved(position, 1000 - 2000 * side))
        for side in (0, 1)
        for second in SUPPORT_OFFSETS_SECONDS
    ]


def test_ghost_report_requires_ten_minute_isolation_and_non_isolated_host(answer):
    host_reports = [
        report(1, 0),
        report(1, 30, moved(CENTRE, 50)),
        report(1, 5000),
        report(1, 5600),
    ]
    other_reports = [
        report(2, 0),
        report(3, 10, moved(CENTRE, 40)),
        report(4, 5000),
        report(4, 4400, isolated_position(4)),
    ]
    other_reports += [
        report(5, 5600),
        report(5, 6201, isolated_position(4)),
        *make_encounter_reports(6, isolated_position(1)),
    ]
    assert to_rounded_tuples(
        answer(encounters.ghost_reports, host_reports + other_reports)
    ) == [
        (2, 0, 1, 0, 0, True),
        (3, 10, 1, 30, 10, False),
        (5, 5600, 1, 5600, 0, True),
    ]


def test_situation_changes_at_10_and_170_degrees(answer):
    courses = [(355.0, 5.0), (0.0, 10.1), (0.0, 169.9), (90.0, 260.0), (0.0, 360.0)]
    reports = [
        row
        for n, (a, b) in enumerate(courses)
        for row in make_encounter_reports(
            10 * n, isolated_position(n), a={"cog": a}, b={"cog": b}
        )
    ]
    reports += make_encounter_reports(
        50,
        isolated_position(5),
        a={"cog": 0.0, "sog": 3.0},
        b={"cog": 90.0, "sog": 4.0},
    )
    result = answer(encounters.encounter_geometry, reports)
    assert to_sorted_tuples(
        result, "mmsi_a", "course_difference", "situation", "relative_speed_knots"
    ) == [
        (0, 10.0, "overtaking", 0.349),
        (10, 10.1, "crossing", 0.352),
        (20, 169.9, "crossing", 3.984),
        (30, 170.0, "head_on", 3.985),
        (40, None, "unknown", None),
        (50, 90.0, "crossing", 5.0),
    ]


def test_speed_change_uses_ten_minute_windows_excluding_event_time(answer):
    speeds = {
        1: {
            -601: 50.0,
            -600: 10.0,
            -100: 6.0,
            100: 102.3,
            200: 1.6,
            600: 0.4,
            601: 9.0,
        },
        2: {600: 0.5},
    }
    reports = [
        report(mmsi, t, moved(CENTRE, 500 * mmsi), sog=sog)
        for mmsi in speeds
        for t, sog in speeds[mmsi].items()
    ]
    result = answer(
        encounters.encounter_speed_change, reports + make_encounter_reports(1, CENTRE)
    )
    assert to_rounded_tuples(result.drop("mmsi_a", "mmsi_b", "start_time")) == [
        (1, 8, 1, 0.4, True),
        (2, None, 0.5, 0.5, False),
    ]


def test_hotspots_compute_episodes_per_vessel_day(answer):
    hotspot = moved(CENTRE, -500, 500)
    encounter_reports = (
        make_encounter_reports(1, hotspot, 30)
        + make_encounter_reports(1, hotspot, 20, second=600)
        + make_encounter_reports(1, hotspot, 40, second=1201)
    )
    background_reports = [
        report(1, 86_400, hotspot),
        report(3, 5000, hotspot),
        report(4, 5000, moved(CENTRE, 500, 500)),
    ]
    assert to_rounded_tuples(
        answer(encounters.encounter_hotspots, encounter_reports + background_reports)
    ) == [(0, -1, 2, 20, 4, 0.5)]


def test_type_rollup_ignores_pair_order_and_case_and_interpolates_median(answer):
    reports = make_encounter_reports(
        1, isolated_position(0), 10, a={"ship_type": "Tug "}, b={"ship_type": "CARGO"}
    )
    reports += make_encounter_reports(
        1,
        isolated_position(0),
        40,
        second=86_400,
        a={"ship_type": "cargo"},
        b={"ship_type": "tug"},
    )
    reports += make_encounter_reports(3, isolated_position(1), 90, a={"ship_type": ""})
    assert to_rounded_tuples(answer(encounters.encounter_type_rollup, reports)) == [
        ("ALL", "2021-12-16", 2, 2, 10, 50),
        ("ALL", "2021-12-17", 1, 1, 40, 40),
        ("ALL", "ALL", 3, 2, 10, 40),
        ("cargo|tug", "2021-12-16", 1, 1, 10, 10),
        ("cargo|tug", "2021-12-17", 1, 1, 40, 40),
        ("cargo|tug", "ALL", 2, 1, 10, 25),
        ("undefined|undefined", "2021-12-16", 1, 1, 90, 90),
        ("undefined|undefined", "ALL", 1, 1, 90, 90),
    ]


def test_threshold_sweep_counts_pairs_within_each_distance_and_time_limit(answer):
    reports = make_encounter_reports(
        1, isolated_position(0), 5.1, delay=10
    ) + make_supporting_tracks(1, isolated_position(0))
    reports += make_encounter_reports(
        3, isolated_position(1), 49.9, delay=11
    ) + make_encounter_reports(3, isolated_position(1), 99.9, second=500, delay=60)
    rows = to_sorted_tuples(
        answer(
            encounters.threshold_sweep,
            reports
            + make_encounter_reports(5, isolated_position(2), 100.1)
            + make_encounter_reports(7, isolated_position(3), delay=61),
        )
    )
    no_matches = (0, 0, 0)
    one_match = (1, 1, 1)
    two_matches = (2, 2, 1)
    three_matches = (3, 2, 1)
    assert [row[2:] for row in rows] == [
        *(no_matches, no_matches, no_matches, no_matches),
        *(no_matches, one_match, one_match, one_match),
        *(no_matches, one_match, one_match, one_match),
        *(no_matches, one_match, two_matches, two_matches),
        *(no_matches, one_match, two_matches, three_matches),
    ]


def test_multi_area_search_uses_only_reports_within_each_area(answer):
    reports = (
        make_encounter_reports(1, CENTRE, 20)
        + make_supporting_tracks(1, CENTRE)
        + make_encounter_reports(3, moved(CENTRE, 3000), 1)
    )
    areas = [(1, *CENTRE, 2.0), (2, *CENTRE, 1.0), (3, *CENTRE, 0.5)]
    result = answer(search.multi_area_closest_encounters, reports, watch_areas=areas)
    assert to_sorted_tuples(result, "area_id", "event_id", "mmsi_a") == [
        (1, 2, 1),
        (2, 1, 1),
        (3, None, None),
    ]


def test_notice_matches_within_ten_minutes_and_prefers_supported_pair(answer):
    reports = (
        make_encounter_reports(1, CENTRE, 30)
        + make_supporting_tracks(1, CENTRE)
        + make_encounter_reports(1, CENTRE, 5, second=1000)
    )
    notice_cases = [(600, 2, 1), (601, 1, 2), (1601, 1, 2), (0, 1, 1), (0, 1, None)]
    notices = [
        (notice_id, at(second), mmsi_a, mmsi_b, *CENTRE)
        for notice_id, (second, mmsi_a, mmsi_b) in enumerate(notice_cases)
    ]
    assert to_rounded_tuples(
        answer(incidents.incident_matching, reports, incident_notices=notices)
    ) == [
        (0, "supported", 0, 30),
        (1, "unsupported", 1000, 5),
        (2, "no_encounter", None, None),
        (3, "incomplete", None, None),
        (4, "incomplete", None, None),
    ]


def test_returns_five_nearest_vessels_within_five_km_and_ten_minutes(answer):
    nearby_reports = [
        report(mmsi, 0, moved(CENTRE, 100), sog=0.0) for mmsi in range(6)
    ] + [report(5, 600), report(4, 601)]
    boundary_reports = [
        report(8, 0, moved(isolated_position(0), 4999)),
        report(9, 0, moved(isolated_position(0), 5001)),
    ]
    notices = [
        (1, at(0), None, 2, *CENTRE),
        (2, at(0), 8, 9, *isolated_position(0)),
        (3, None, 1, 2, *CENTRE),
    ]
    assert to_rounded_tuples(
        answer(
            incidents.incident_nearby_vessels,
            nearby_reports + boundary_reports,
            incident_notices=notices,
        )
    ) == [
        (1, 1, 5, 0, False),
        *((1, mmsi + 2, mmsi, 100, mmsi == 2) for mmsi in range(4)),
        (2, 1, 8, 4999, True),
    ]


def make_collision_reports(first_mmsi, position, post_contact_knots, **overrides):
    """Build tracks for two vessels that approach at right angles at 12 knots, then move together and converge from second 0."""
    reports = []
    for side, course in enumerate([0.0, 90.0]):
        for second in range(-300, 0, 60):
            offset_meters = 6.17 * second
            reports.append(
                report(
                    first_mmsi + side,
                    second,
                    moved(position, offset_meters * (1 - side), offset_meters * side),
                    sog=12.0,
                    cog=course,
                )
            )
        for second in range(0, 360, 60):
            post_contact_position = moved(
                position, 0.514 * post_contact_knots * second, side * (10 - second / 60)
            )
            knots = post_contact_knots if second else max(post_contact_knots, 0.8)
            reports.append(
                report(
                    first_mmsi + side, second, post_contact_position, sog=knots, cog=0.0
                )
            )
    return [row | overrides for row in reports]


@pytest.fixture(scope="module")
def suspects(spark, tmp_path_factory):
    convoy_reports = [
        row
        for t in range(0, 600, 60)
        for row in make_encounter_reports(50, moved(isolated_position(8), 6 * t), 50, t)
    ]
    ghost_pair_reports = [
        row
        for row in make_collision_reports(60, isolated_position(10), 0.8)
        if row["mmsi"] == 60
    ] + [report(61, 0, isolated_position(10), sog=9.0)]
    reports = (
        make_collision_reports(10, isolated_position(0), 0.8)
        + make_collision_reports(20, isolated_position(2), 0.0)
        + make_collision_reports(30, isolated_position(4), 0.8, ship_type="Pilot")
    )
    reports += (
        make_collision_reports(40, isolated_position(6), 0.8)
        + [row | {"sog": 12.0, "cog": 0.0} for row in convoy_reports]
        + ghost_pair_reports
    )
    reports += [
        row
        for n in range(5)
        for row in make_collision_reports(
            100 + 2 * n, moved(CENTRE, 30_000 + 300 * n, 300 * n), 0.8
        )
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("suspects"),
        position_reports=reports,
        ports=[(1, *isolated_position(6), 1.0)],
    )
    return encounters.collision_suspects(spark, data_dir)


def test_detects_collisions_by_approach_and_excludes_pilots_ports_convoys_and_ghosts(
    suspects,
):
    columns = (
        "mmsi_a",
        "event_timestamp",
        "contact_time",
        "situation",
        "relative_speed_knots",
        "speed_loss_knots",
    )
    assert to_rounded_tuples(suspects.filter("mmsi_a < 100"), *columns, "stopped") == [
        (10, 300, 0, "crossing", 16.97, 11.2, False),
        (20, 0, 0, "crossing", 16.97, 12.0, True),
    ]


def test_flags_and_retains_suspects_clustered_by_location_and_day(suspects):
    expected = [
        (10, 1, False),
        (20, 1, False),
        *((mmsi, 5, True) for mmsi in range(100, 110, 2)),
    ]
    assert (
        to_sorted_tuples(suspects, "mmsi_a", "nearby_suspects", "in_gathering")
        == expected
    )
