"""Test lane extraction on synthetic traffic with a known network. Scenarios are far apart and share a single run."""

import math
import random
from itertools import count, pairwise

import pytest

from tests.builders import (
    CENTRE,
    distance_meters,
    moved,
    to_records,
    report,
    write_tables,
)
from wakeline.queries.learning import shipping_lane_extraction

SCENARIO_ORIGINS = {
    "crossing": CENTRE,
    "bend": (40.0, -40.0),
    "fork": (10.0, 65.0),
    "date line": (-31.0, 179.99),
    "in parts": (72.0, 30.0),
    "random": (-10.0, -20.0),
}
KM_PER_REPORT = 1.5


def make_route_reports(mmsi, origin, waypoints):
    """Generate position reports along waypoints given in kilometres north and east of ``origin``."""
    offsets = [waypoints[0]]
    for start, end in pairwise(waypoints):
        steps = math.ceil(math.dist(start, end) / KM_PER_REPORT)
        offsets += [
            [a + (b - a) * step / steps for a, b in zip(start, end)]
            for step in range(1, steps + 1)
        ]
    return [
        report(mmsi, 240 * n, moved(origin, 1000 * north, 1000 * east))
        for n, (north, east) in enumerate(offsets)
    ]


def traffic():
    rng, ids = random.Random(4), count()

    def make_transit(scenario, *waypoints, jitter_km=0.5):
        north = rng.gauss(0, jitter_km)
        east = rng.gauss(0, jitter_km)
        return make_route_reports(
            next(ids),
            SCENARIO_ORIGINS[scenario],
            [(a + north, b + east) for a, b in waypoints],
        )

    reports = make_transit("crossing", (-40, -40), (40, 40))
    for _ in range(20):
        reports += make_transit(
            "crossing", (-30, 10), (30, 10), jitter_km=1.0
        ) + make_transit("crossing", (0, 40), (0, -30), jitter_km=0.2)
        reports += make_transit("bend", (-30, 0), (0, 0), (0, 30))
        reports += make_transit("fork", (-30, 0), (0, 0), (30, -20)) + make_transit(
            "fork", (-30, 0), (0, 0), (30, 20)
        )
        reports += make_transit("date line", (-10, -25), (10, 25))
    for start in range(80):
        reports += make_transit("in parts", (start, 0), (start + 11, 0))
        reports += make_transit(
            "random", *((rng.uniform(-50, 50), rng.uniform(-50, 50)) for _ in "ab")
        )
    return reports


def run_lane_extraction(spark, data_dir, reports):
    return to_records(
        shipping_lane_extraction(
            spark, write_tables(data_dir, position_reports=reports)
        ).orderBy("lane_id")
    )


def get_coordinates(point):
    return point["latitude"], point["longitude"]


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory):
    return run_lane_extraction(spark, tmp_path_factory.mktemp("lanes"), traffic())


def get_scenario_lanes(network, scenario):
    lanes = [
        lane
        for lane in network
        if distance_meters(
            get_coordinates(lane["centre_line"][0]), SCENARIO_ORIGINS[scenario]
        )
        < 200_000
    ]
    return sorted(lanes, key=lambda lane: lane["length_km"])


def test_extracts_crossing_lanes_with_widths_and_junction(network):
    northbound, westbound = get_scenario_lanes(network, "crossing")
    assert (northbound["transits"], westbound["transits"]) == (20, 20)
    assert min(northbound["course"], 360 - northbound["course"]) < 1 and westbound[
        "course"
    ] == pytest.approx(270, abs=1)
    assert (northbound["width_km"], westbound["width_km"]) == pytest.approx(
        (4.0, 0.8), rel=0.35
    )
    assert all(
        abs(point["latitude"] - CENTRE[0]) < 0.002 for point in westbound["centre_line"]
    )
    (junction,) = northbound["junctions"]
    assert junction["lane_id"] == westbound["lane_id"]
    assert distance_meters(get_coordinates(junction), moved(CENTRE, 0, 10_000)) < 700


def test_bend_is_extracted_as_single_lane(network):
    (lane,) = get_scenario_lanes(network, "bend")
    assert lane["length_km"] == pytest.approx(60, abs=4) and lane["transits"] == 20
    assert (
        min(
            distance_meters(get_coordinates(point), SCENARIO_ORIGINS["bend"])
            for point in lane["centre_line"]
        )
        < 1000
    )


def test_fork_branch_joins_main_lane_without_duplicating_shared_segment(network):
    branch, main_lane = get_scenario_lanes(network, "fork")
    assert (branch["length_km"], main_lane["length_km"]) == pytest.approx(
        (36, 66), abs=5
    )
    (junction,) = branch["junctions"]
    assert (
        junction["lane_id"] == main_lane["lane_id"]
        and distance_meters(get_coordinates(junction), SCENARIO_ORIGINS["fork"]) < 4000
    )


def test_extracts_lane_across_antimeridian(network):
    (lane,) = get_scenario_lanes(network, "date line")
    assert lane["length_km"] == pytest.approx(54, abs=4)


def test_reconstructs_full_lane_from_partial_transits(network):
    (lane,) = get_scenario_lanes(network, "in parts")
    assert lane["length_km"] == pytest.approx(84, abs=5)


def test_random_traffic_produces_no_lanes(network):
    assert get_scenario_lanes(network, "random") == []


def test_quadrupled_traffic_produces_same_network(spark, tmp_path, network):
    replicated_reports = [
        row | {"mmsi": row["mmsi"] + 1000 * replica}
        for row in traffic()
        for replica in range(4)
    ]
    expected_lanes = [
        lane | {"transits": 4 * lane["transits"], "vessels": 4 * lane["vessels"]}
        for lane in network
    ]
    for lane, expected in zip(
        run_lane_extraction(spark, tmp_path, replicated_reports),
        expected_lanes,
        strict=True,
    ):
        columns = ("lane_id", "transits", "vessels", "length_km", "width_km")
        assert [lane[name] for name in columns] == pytest.approx(
            [expected[name] for name in columns]
        )
