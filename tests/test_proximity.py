import math
import random
from itertools import permutations

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.builders import (
    CENTRE,
    METERS_PER_DEGREE,
    feed,
    create_dataframe,
    distance_meters,
    moved,
    report,
    to_sorted_tuples,
)
from wakeline.operators import approaches, grid, hulls
from wakeline.operators.encounters import find_encounters
from wakeline.operators.proximity import close_pairs, find_nearest_vessels
from wakeline.schemas import ENCOUNTER_KEY, REPORT_KEY
from wakeline.settings import Reach


def make_positions_df(spark, reports):
    return feed(spark, reports).select(*REPORT_KEY)


def random_position_near(rng, centre, meters):
    """Return a random position within about ``meters`` of ``centre``, handling the poles and the antimeridian."""
    if abs(centre[0]) + meters / METERS_PER_DEGREE >= 90:
        return math.copysign(
            90 - rng.uniform(0, meters) / METERS_PER_DEGREE, centre[0]
        ), rng.uniform(-180, 180)
    return moved(centre, rng.uniform(-meters, meters), rng.uniform(-meters, meters))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.floats(-90, 90), st.floats(-180, 180), st.integers(0, 300), st.floats(1, 20_000)
)
@example(56.05, 14.245, 60, 100.0)
@example(90.0, 0.0, 60, 100.0)
@example(-89.99, 180.0, 60, 100.0)
@example(0.0, -180.0, 0, 100.0)
@example(10.0, 10.0, 60, 0.0)
def test_grid_join_matches_brute_force(spark, latitude, longitude, seconds, meters):
    rng = random.Random(3)
    centre = (latitude, longitude)
    positions = [centre] * 4 + [
        random_position_near(rng, centre, 9 * meters + 1) for _ in range(600)
    ]
    observations = [
        (mmsi, rng.randint(0, 3 * seconds), position)
        for mmsi, position in enumerate(positions)
    ]
    expected = [
        (a[0], b[0], a[1], b[1])
        for a, b in permutations(observations, 2)
        if a[0] < b[0]
        and abs(a[1] - b[1]) <= seconds
        and distance_meters(a[2], b[2]) <= meters
    ]
    pairs_df = close_pairs(
        make_positions_df(spark, [report(*row) for row in observations]),
        Reach(seconds, meters),
    )
    assert to_sorted_tuples(pairs_df, *ENCOUNTER_KEY) == sorted(expected) != []


def test_thresholds_are_inclusive_and_self_pairs_are_excluded(spark):
    just_inside = (55.225899, 14.245)
    just_outside = (55.2241, 14.245)
    reports = [
        report(5, 0),
        report(5, -1),
        report(2, 60, just_inside),
        report(3, -62),
        report(4, -1, just_outside),
    ]
    pairs_df = close_pairs(make_positions_df(spark, reports))
    assert to_sorted_tuples(
        pairs_df, *ENCOUNTER_KEY, "event_timestamp", "time_delta_seconds"
    ) == [(2, 5, 60, 0, 0, 60)]


def test_finds_close_pair_two_local_grid_cells_apart(spark):
    tracks_df = make_positions_df(
        spark, [report(1, 0, (56.0, 14.244995)), report(2, 0, (56.0, 14.24658))]
    )
    cells_df = grid.with_cells(tracks_df)
    assert to_sorted_tuples(cells_df, "x_cell") == [(-1,), (1,)]
    assert grid.compute_pair_funnel(cells_df).isEmpty()
    assert to_sorted_tuples(close_pairs(tracks_df), "distance_meters") == [
        (pytest.approx(98.555, abs=1e-3),)
    ]


def test_encounter_midpoint_handles_antimeridian(spark):
    tracks_df = make_positions_df(
        spark, [report(1, 0, (0.0, 179.9997)), report(2, 0, (0.0, -179.9999))]
    )
    assert to_sorted_tuples(find_encounters(tracks_df), "event_longitude") == [
        (pytest.approx(179.9999),)
    ]


def test_nearest_vessel_breaks_ties_by_time_then_id_and_keeps_unmatched_reports(spark):
    nearby = moved(CENTRE, 200)
    reports = [
        report(1, 0),
        report(2, 30, nearby),
        report(4, -10, nearby),
        report(3, 10, nearby),
        report(9, 9999),
    ]
    nearest_df = find_nearest_vessels(make_positions_df(spark, reports)).filter(
        "mmsi IN (1, 9)"
    )
    assert to_sorted_tuples(
        nearest_df, "mmsi", "vessels_near", "nearest_mmsi", "nearest_time"
    ) == [(1, 3, 3, 10), (9, 0, None, None)]


def test_closest_approach_is_interpolated_between_reports(spark):
    eastbound = [
        report(1, 0, moved(CENTRE, 0, -1000)),
        report(1, 200, moved(CENTRE, 0, 1000)),
    ]
    westbound = [
        report(2, 0, moved(CENTRE, 40, 1000)),
        report(2, 200, moved(CENTRE, 40, -1000)),
    ]
    long_gap_track = [
        report(3, -60, moved(CENTRE, -1000)),
        report(3, 260, moved(CENTRE, 1000)),
    ]
    tracks_df = make_positions_df(spark, eastbound + westbound + long_gap_track)
    assert to_sorted_tuples(approaches.find_closest_approaches(tracks_df)) == [
        (1, 2, 100, pytest.approx(40, rel=0.01))
    ]


def test_predicts_close_approaches_only_for_converging_vessels(spark):
    knots = 5 * 3600 / 1852
    reports = [
        report(1, 0, sog=knots, cog=0.0),
        report(2, 0, moved(CENTRE, 1400, 30), sog=knots, cog=180.0),
    ]
    parallel = report(3, 0, moved(CENTRE, 0, -90), sog=knots, cog=0.0)
    diverging = report(4, 0, moved(CENTRE, -50), sog=knots, cog=180.0)
    predictions_df = approaches.predict_close_approaches(
        feed(spark, [*reports, parallel, diverging])
    )
    assert to_sorted_tuples(predictions_df) == [
        pytest.approx((1, 2, 57, 822.7, 82.2, 30.0), abs=0.1)
    ]


def test_hull_clearance_for_parallel_intersecting_contained_and_unknown_hulls(spark):
    schema = (
        "mmsi bigint, to_bow_m int, to_stern_m int, to_port_m int, to_starboard_m int"
    )
    hull_dimensions = [
        (1, 80, 20, 5, 15),
        (2, 50, 50, 4, 2),
        (3, 50, 50, 2, 2),
        (4, 1, 1, 1, 1),
        (6, 9, 9, 2, 2),
    ]
    registry_df = create_dataframe(spark, schema, hull_dimensions)
    reports = [
        report(1, 0, heading=0.0, cog=90.0),
        report(2, 0, moved(CENTRE, 0, 49.94), heading=511.0, cog=0.0),
        report(3, 0, moved(CENTRE, 30), heading=90.0),
        report(4, 0, moved(CENTRE, 30), heading=45.0),
        report(5, 0, heading=0.0),
        report(6, 0, heading=511.0, cog=360.0),
    ]
    pairs_df = close_pairs(
        feed(spark, reports).select(*REPORT_KEY, "cog", "heading")
    ).filter("mmsi_a = 1")
    clearances = to_sorted_tuples(
        hulls.compute_hull_clearance(pairs_df, registry_df),
        "mmsi_b",
        "clearance_meters",
    )
    assert clearances == [
        (2, pytest.approx(50 - 15 - 4, abs=0.01)),
        (3, 0.0),
        (4, 0.0),
        (5, None),
        (6, None),
    ]
