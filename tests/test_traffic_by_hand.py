"""Boundary tests for the traffic and vessel queries, using small synthetic inputs and hand-computed results."""

import random
from itertools import combinations

from tests.builders import (
    CENTRE,
    at,
    moved,
    report,
    to_rounded_tuples,
    to_sorted_tuples,
)
from tests.fleet import MIDNIGHT
from wakeline.queries import tracks, traffic

AT_SEA = moved(CENTRE, 3000)
OTHER_PORT = moved(CENTRE, 6000)
PORTS = [(1, *CENTRE, 1.0), (2, *OTHER_PORT, 1.0)]


def make_northbound_reports(mmsi, meters_by_second, **fields):
    return [
        report(mmsi, second, moved(CENTRE, meters), **fields)
        for second, meters in meters_by_second.items()
    ]


def make_stationary_reports(mmsi, position, *seconds, **fields):
    return [report(mmsi, second, position, **fields) for second in seconds]


def test_voyages_split_on_gaps_over_30_minutes_and_sum_only_valid_legs(answer):
    # The report at second 1801 is an outlier. The next one is kept, but its implied speed is too high for a valid leg.
    reports = make_northbound_reports(
        1, {0: 0, 1800: 2000, 1801: 50_000, 1810: 50_100, 3611: 51_000}
    )
    result = answer(traffic.voyage_segments, reports)
    columns = ("voyage_no", "start_time", "end_time", "points", "distance_km")
    assert to_rounded_tuples(result, *columns) == [
        (1, 0, 1810, 3, 2.0),
        (2, 3611, 3611, 1, 0.0),
    ]


def test_reporting_gaps_exceed_30_minutes_and_are_classified_by_start_position(answer):
    reports = make_northbound_reports(1, {0: 0, 1800: 999, 3601: 1001, 9000: 1})
    gaps = answer(traffic.reporting_gaps, reports, ports=PORTS)
    assert to_rounded_tuples(gaps, decimals=3) == [
        (1, 1800, 3601, 1801, 0.002, False),
        (1, 3601, 9000, 5399, 1.0, True),
    ]


def test_stops_require_ten_minutes_below_half_a_knot(answer):
    reports = [
        report(1, 0, sog=0.49, nav_status="Moored"),
        report(1, 300, sog=102.3),
        report(1, 600, sog=0.0),
    ]
    reports += [
        report(1, 700, sog=0.5),
        *make_stationary_reports(1, CENTRE, 800, 1399, 3200, 5000, sog=0.0),
    ]
    stops = answer(traffic.vessel_stops, reports)
    assert to_sorted_tuples(
        stops, "start_time", "end_time", "points", "declared_points"
    ) == [(0, 600, 2, 1), (3200, 5000, 2, 0)]


def test_port_calls_require_ten_minutes_in_nearest_port(answer):
    reports = make_northbound_reports(
        1, {0: 0, 600: -999, 700: -1001, 800: 0, 1399: 0}
    ) + make_northbound_reports(2, {0: 300, 1800: 300, 3601: 300})
    calls = answer(
        traffic.port_calls,
        reports,
        ports=[*PORTS, (3, *CENTRE, 1.0), (4, *moved(CENTRE, 500), 0.4)],
    )
    assert to_sorted_tuples(calls) == [(1, 0, 600, 1, 2), (2, 0, 1800, 4, 2)]


def test_port_flows_require_arrival_at_different_port_within_one_day(answer):
    def make_passage_reports(mmsi, seconds):
        return make_stationary_reports(mmsi, CENTRE, 0, 600) + make_stationary_reports(
            mmsi, OTHER_PORT, 600 + seconds, 1200 + seconds
        )

    reports = (
        make_passage_reports(1, 1000)
        + make_passage_reports(2, 86_400)
        + make_passage_reports(3, 86_401)
    )
    reports += make_stationary_reports(
        1, OTHER_PORT, 9000, 9600
    ) + make_stationary_reports(1, CENTRE, 10_100, 10_700)
    assert to_sorted_tuples(
        answer(traffic.port_to_port_flows, reports, ports=PORTS)
    ) == [(1, 2, 2, 2, 43_700), (2, 1, 1, 1, 500)]


def test_resampling_interpolates_legs_at_whole_minutes_across_antimeridian(answer):
    fixes = [(-33, (0.0, 179.995)), (87, (0.012, -179.993)), (1917, (0.1, 179.9))]
    samples = answer(
        traffic.track_resampling,
        [report(1, second, position) for second, position in fixes],
    )
    assert to_rounded_tuples(samples, decimals=6) == [
        (1, -3, 0.003, 179.998, True),
        (1, 57, 0.009, -179.996, True),
        (1, 1917, 0.1, 179.9, False),
    ]


def test_daily_activity_prorates_legs_across_midnight(answer):
    reports = make_northbound_reports(
        1, {MIDNIGHT - 100: 0}, sog=80.0
    ) + make_northbound_reports(1, {MIDNIGHT + 300: 2000}, sog=80.1)
    daily_activity = answer(
        traffic.vessel_daily_activity,
        reports + make_northbound_reports(1, {MIDNIGHT + 2101: 9000}, sog=None),
    )
    assert [
        (day.day, *rest) for _, day, *rest in to_rounded_tuples(daily_activity)
    ] == [(16, 1, 80, 100, 0.5), (17, 2, None, 300, 1.5)]


def test_density_map_assigns_leg_to_start_cell(answer):
    reports = [
        report(1, 0, (-0.005, 0.015)),
        report(1, 200, (-0.005, 0.025)),
        *make_stationary_reports(2, (-0.005, 0.025), 0, 1801),
    ]
    assert to_sorted_tuples(answer(traffic.traffic_density_map, reports)) == [
        (1, -1, 0, 4, 2, 200),
        (10, -1, 0, 4, 2, 200),
        (100, -1, 1, 1, 1, 200),
        (100, -1, 2, 3, 2, 0),
    ]


def test_zone_visit_ends_on_concave_polygon_exit_or_reporting_gap(answer):
    concave_polygon = [
        (0.0, 0.0),
        (0.02, 0.0),
        (0.005, 0.01),
        (0.02, 0.02),
        (0.0, 0.02),
    ]
    fixes = [
        (0, 0.001, 8.0),
        (100, 0.002, 8.1),
        (200, 0.01, 9.0),
        (300, 0.018, 80.1),
        (2100, 0.019, None),
    ]
    reports = [
        report(1, second, (0.01, lon), sog=sog)
        for second, lon, sog in [*fixes, (3901, 0.019, 80.0)]
    ]
    visits = answer(traffic.zone_visits, reports, sea_zones=[(5, 8.0, concave_polygon)])
    assert [row[2:] for row in to_sorted_tuples(visits)] == [
        (0, 100, 2, 1),
        (300, 2100, 2, 0),
        (3901, 3901, 1, 1),
    ]


def test_line_crossings_treat_collinear_points_as_right_side_and_include_endpoint(
    answer,
):
    lon_by_second = {0: -0.001, 60: 0.0, 120: 0.001, 180: -0.001, 1981: 0.001}
    reports = [report(1, second, (0.25, lon)) for second, lon in lon_by_second.items()]
    for mmsi, lat in [(2, 0.5), (3, 0.5001)]:
        reports += [report(mmsi, 0, (lat, -0.002)), report(mmsi, 60, (lat, 0.002))]
    crossings = answer(
        traffic.passage_line_crossings, reports, passage_lines=[(1, 0.0, 0.0, 0.5, 0.0)]
    )
    assert to_sorted_tuples(crossings, "direction", "crossings", "vessels") == [
        ("to_left", 1, 1),
        ("to_right", 2, 2),
    ]


def test_stopping_areas_merge_diagonally_adjacent_dense_cells(answer):
    def make_cell_reports(mmsi, row, column, count, sog=0.49):
        return make_stationary_reports(
            mmsi, ((row + 0.5) / 500, (column + 0.5) / 500), *range(count), sog=sog
        )

    reports = (
        make_cell_reports(1, -1, 1, 5)
        + make_cell_reports(2, 0, 0, 3)
        + make_cell_reports(3, 0, 0, 2)
        + make_cell_reports(4, 1, 0, 4)
        + make_cell_reports(5, 2, 0, 6)
    )
    assert to_sorted_tuples(
        answer(
            traffic.stopping_area_discovery,
            reports + make_cell_reports(6, 1, 0, 5, sog=0.5),
        )
    ) == [
        (-1, 1, 5, -1, 1, 2, 3),
        (0, 0, 5, -1, 1, 2, 3),
        (2, 0, 6, 2, 0, 1, 1),
    ]


def test_rendezvous_requires_twenty_minutes_within_500_meters_outside_port(answer):
    def make_pair_reports(mmsi, position, meters, seconds):
        return make_stationary_reports(
            mmsi, position, -4, seconds - 3
        ) + make_stationary_reports(mmsi + 1, moved(position, meters), -4, seconds - 3)

    reports = make_pair_reports(1, AT_SEA, 499, 1200) + make_pair_reports(
        3, CENTRE, 10, 1200
    )
    reports += make_pair_reports(
        5, moved(AT_SEA, 0, 5000), 501, 1200
    ) + make_pair_reports(7, moved(AT_SEA, 0, 9000), 10, 1199)
    rendezvous = answer(traffic.rendezvous_at_sea, reports, ports=PORTS)
    assert to_sorted_tuples(
        rendezvous, "mmsi_a", "mmsi_b", "start_time", "end_time", "samples"
    ) == [(1, 2, -3, 1197, 5)]


def make_cell_visit_reports(mmsi, cells):
    positions = (
        moved(CENTRE, 1005.6 * (cell // 40 + 0.5), 1000 * (cell % 40 + 0.5))
        for cell in cells
    )
    return [
        report(mmsi, 2000 * step, position) for step, position in enumerate(positions)
    ]


def test_similar_routes_require_ten_cells_and_jaccard_of_at_least_half(answer):
    routes = {
        1: range(12),
        2: range(4, 16),
        3: range(5, 17),
        4: range(100, 109),
        5: range(100, 109),
    }
    reports = [
        row
        for mmsi, cells in routes.items()
        for row in make_cell_visit_reports(mmsi, [*cells, cells[0]])
    ]
    assert to_rounded_tuples(answer(traffic.similar_route_vessels, reports)) == [
        (1, 2, 0.5),
        (2, 3, 0.85),
    ]


def test_similar_routes_have_high_recall_and_no_false_positives(answer):
    rng = random.Random(9)
    starts = [rng.randrange(400) for _ in range(150)]
    routes = [{0, *range(start, start + rng.randint(15, 40))} for start in starts]
    jaccard_by_pair = {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(enumerate(routes), 2)
    }
    expected = {
        (*pair, similarity)
        for pair, similarity in jaccard_by_pair.items()
        if similarity >= 0.5
    }
    reports = [
        row
        for mmsi, cells in enumerate(routes)
        for row in make_cell_visit_reports(mmsi, cells)
    ]
    actual = set(to_sorted_tuples(answer(traffic.similar_route_vessels, reports)))
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 200


def test_name_history_starts_new_period_when_name_reverts(answer):
    names = [(0, " alpha@@"), (0, "ALPHA"), (9000, "Alpha"), (9010, "@")]
    names += [(9020, "ALPHA"), (9020, "Straße"), (9030, "alpha")]
    history = answer(
        tracks.vessel_name_history,
        [report(1, t, (None, None), vessel_name=name) for t, name in names],
    )
    assert to_sorted_tuples(history) == [
        (1, 0, 9020, "ALPHA", 2),
        (1, 9020, 9030, "STRASSE", 1),
        (1, 9030, None, "ALPHA", 1),
    ]


def test_feed_quality_assigns_each_report_exactly_one_outcome(answer):
    reports = [
        report(1, None),
        report(1, 5, (91.0, 0.0)),
        report(None, 0),
        report(1, 0, received_at=at(601)),
    ]
    reports += [
        report(1, 0, received_at=at(600)),
        *make_northbound_reports(1, {0: 10, 10: 430}),
        *make_northbound_reports(1, {20: 440}, sog=0.4),
    ]
    quality = answer(
        tracks.vessel_feed_quality,
        [*reports, *make_northbound_reports(1, {30: 850}), report(2, None)],
    )
    assert to_sorted_tuples(quality) == [
        (1, 8, 2, 1, 1, 1, 1, 2, 1),
        (2, 1, 1, 0, 0, 0, 0, 0, 0),
    ]
