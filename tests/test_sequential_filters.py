"""Compare the chunked filters with whole-track reference implementations written directly from their definitions."""

import math
import random
import time
from itertools import accumulate, groupby

import numpy as np
import pytest

from tests.builders import (
    CENTRE,
    shrink_size_limits,
    feed,
    distance_meters,
    moved,
    report,
    to_sorted_tuples,
)
from wakeline.operators import filtering, walking
from wakeline.operators.simplification import simplify_tracks
from wakeline.queries import tracks as queries
from wakeline.schemas import REPORT_KEY
from wakeline.settings import TrackRules

MAX_SPEED_MPS = 80 * 1852 / 3600


def group_by_vessel(fixes):
    return [
        list(track) for _, track in groupby(sorted(set(fixes)), key=lambda fix: fix[0])
    ]


def split_into_runs(fixes):
    runs = []
    for track in group_by_vessel(fixes):
        for prev_fix, fix in zip([None, *track], track):
            if prev_fix is None or fix[1] - prev_fix[1] > 1800:
                runs.append([])
            runs[-1].append(fix)
    return runs


def project_to_plane(fix):
    return (
        np.array(
            [
                (fix[3] - 14.245) * 111.320 * math.cos(math.radians(55.225)),
                (fix[2] - 55.225) * 110.574,
            ]
        )
        * 1000
    )


def plain_jump_filter(fixes):
    accepted = []
    for track in group_by_vessel(fixes):
        accepted.append((*track[0], 0))
        accepted_idx = 0
        for idx, fix in enumerate(track):
            dt = fix[1] - track[accepted_idx][1]
            if dt > 1800 or (
                dt > 0
                and distance_meters(fix[2:], track[accepted_idx][2:]) / dt
                <= MAX_SPEED_MPS
            ):
                accepted.append((*fix, idx - accepted_idx - 1))
                accepted_idx = idx
    return accepted


def plain_split(fixes):
    assignments = []
    for track in group_by_vessel(fixes):
        last_fix_by_track = {}
        for fix in track:
            candidates = [
                (-last_fix[1], track_no)
                for track_no, last_fix in last_fix_by_track.items()
                if fix[1] - last_fix[1] <= 1800
                and distance_meters(fix[2:], last_fix[2:])
                <= 100 + MAX_SPEED_MPS * (fix[1] - last_fix[1])
            ]
            track_no = min(candidates)[1] if candidates else len(last_fix_by_track) + 1
            last_fix_by_track[track_no] = fix
            assignments.append((*fix, track_no))
    return assignments


def reference_kalman(fixes):
    smoothed = []
    for run in split_into_runs(fixes):
        state = np.array([project_to_plane(run[0]), [0.0, 0.0]])
        covariance = np.eye(2) * 100
        for prev_fix, fix in zip([None, *run], run):
            if prev_fix:
                dt = fix[1] - prev_fix[1]
                transition = np.array([[1, dt], [0, 1]])
                state = transition @ state
                covariance = transition @ covariance @ transition.T + 0.01 * np.array(
                    [[dt**3 / 3, dt**2 / 2], [dt**2 / 2, dt]]
                )
                gain = covariance[:, :1] / (covariance[0, 0] + 100)
                state = state + gain * (project_to_plane(fix) - state[0])
                covariance = covariance - gain @ covariance[:1]
            smoothed.append(
                (*fix[:2], *state[0] / 1000, np.linalg.norm(state[1]) * 3600 / 1852)
            )
    return smoothed


def reference_simplification(fixes):
    def distance_to_segment(fix, start, end):
        chord = project_to_plane(end) - project_to_plane(start)
        offset = project_to_plane(fix) - project_to_plane(start)
        fraction = np.clip(offset @ chord / (chord @ chord), 0, 1) if chord.any() else 0
        return round(float(np.linalg.norm(offset - fraction * chord)), 6)

    def simplify(run):
        distances = [distance_to_segment(fix, run[0], run[-1]) for fix in run]
        split = distances.index(max(distances))
        return (
            simplify(run[: split + 1]) | simplify(run[split:])
            if distances[split] > 50
            else {run[0], run[-1]}
        )

    return sorted(
        (*fix[:2], run[0][1], *fix[2:])
        for run in split_into_runs(fixes)
        for fix in simplify(run)
    )


@pytest.fixture(scope="module")
def tangled():
    """Return position fixes for the jump filter and identity split tests.

    MMSI 1 is shared by three distant vessels with no reporting gaps, MMSI 2 has noisy positions with
    duplicate timestamps and gaps, and MMSI 3 has a single report.
    """
    rng = random.Random(5)
    origins = [CENTRE, (-31.0, 179.999), (89.99, 0.0)]
    fixes = [
        (1, 10 * step, *moved(rng.choice(origins), rng.uniform(-90, 90), 500))
        for step in range(1300)
    ]
    second = 0
    for _ in range(900):
        second += rng.choice([0, 0, 0, 1, 2, 5, 30] * 30 + [1800, 1801])
        fixes.append(
            (
                2,
                second,
                *moved(
                    CENTRE, rng.choice([0, 0, 150, 300, 30_000]), rng.uniform(-60, 60)
                ),
            )
        )
    return [*fixes, (3, 0, 0.0, 0.0)]


@pytest.fixture(scope="module")
def wandering():
    """Return position fixes for the smoothing and simplification tests.

    MMSI 1 is a random walk with gaps, MMSI 2 alternates between two exact positions, MMSI 3 is a long
    straight run, and MMSI 4 has a single report.
    """
    rng = random.Random(6)
    fixes = []
    second = 0
    position = CENTRE
    course = 0.0
    for _ in range(700):
        second += rng.choice([1, 10, 60] * 90 + [1800, 1801])
        course += rng.gauss(0, 0.3)
        position = moved(position, 60 * math.cos(course), 60 * math.sin(course))
        fixes.append((1, second, *position))
    fixes += [(2, 60 * step, *moved(CENTRE, 400 * (step % 2))) for step in range(9)]
    fixes += [
        (3, 10 * step, *moved(CENTRE, 20 * step, rng.uniform(-20, 20)))
        for step in range(200)
    ]
    return [*fixes, (4, 0, *CENTRE)]


def make_reports_df(spark, fixes, *extra_rows):
    return feed(
        spark,
        [
            *(report(mmsi, second, position) for mmsi, second, *position in fixes),
            *extra_rows,
        ],
    ).repartition(3)


def make_dirty_reports_df(spark, fixes):
    return make_reports_df(
        spark,
        fixes + fixes[::9],
        report(None, 0),
        report(2, None),
        report(2, 5, (91.0, 0.0)),
    )


def to_column_arrays(fixes):
    return dict(
        zip(
            ("mmsi", "second", "latitude", "longitude"),
            map(np.array, zip(*fixes)),
            strict=True,
        )
    )


@pytest.mark.parametrize(
    ("rule", "plain"),
    [
        (filtering.JumpFilter(TrackRules()), plain_jump_filter),
        (filtering.TrackSplitter(TrackRules(), 100), plain_split),
    ],
)
def test_track_processor_matches_reference_at_any_chunk_boundary(rule, plain):
    rng = random.Random(7)
    for _ in range(300):
        seconds = accumulate(rng.choices([0, 0, 0, 1, 3, 900, 1800, 1801], k=30))
        positions = (
            moved(CENTRE, rng.choice([0, 70, 140, 210, 90_000]), rng.uniform(0, 40))
            for _ in range(30)
        )
        fixes = sorted(
            (rng.choice([1, 1, 1, 2]), second, *position)
            for second, position in zip(seconds, positions)
        )
        boundary = rng.choice(
            [i for i in range(1, 30) if fixes[i][0] == fixes[i - 1][0]]
        )
        first_output, state = rule.walk(None, to_column_arrays(fixes[:boundary]))
        second_output, _ = rule.walk(state, to_column_arrays(fixes[boundary:]))
        assert [*zip(*first_output.values()), *zip(*second_output.values())] == plain(
            fixes
        )


@pytest.mark.parametrize("seconds", [1, 1800])
def test_filters_process_50k_scattered_positions_for_one_mmsi_within_time_limit(
    seconds,
):
    rng = random.Random(8)
    positions = ((rng.uniform(-60, 60), rng.uniform(-180, 180)) for _ in range(50_000))
    chunk = to_column_arrays(
        sorted((1, rng.randrange(seconds), *position) for position in positions)
    )
    start_time = time.process_time()
    assignments, (track_count, tracks) = filtering.TrackSplitter(
        TrackRules(), 100
    ).walk(None, chunk)
    filtering.JumpFilter(TrackRules()).walk(None, chunk)
    assert time.process_time() - start_time < 30
    assert len(set(assignments["track_no"])) == len(tracks) == track_count > 30_000


def test_chunked_jump_filter_matches_reference(spark, tangled, monkeypatch):
    shrink_size_limits(monkeypatch)
    assert to_sorted_tuples(
        filtering.filter_jumps_sequentially(make_dirty_reports_df(spark, tangled))
    ) == plain_jump_filter(tangled)


def test_rejection_count_carries_across_fully_rejected_chunks(spark, monkeypatch):
    monkeypatch.setattr(walking, "PIECE_ROWS", 4)
    fixes = [
        (1, 0, *CENTRE),
        *((1, second, 0.0, 0.0) for second in range(1, 12)),
        (1, 12, *CENTRE),
    ]
    filtered_df = filtering.filter_jumps_sequentially(make_reports_df(spark, fixes))
    assert to_sorted_tuples(filtered_df, "report_time", "rejected_before") == [
        (0, 0),
        (12, 11),
    ]


def test_chunked_identity_split_matches_reference(spark, tangled, monkeypatch):
    shrink_size_limits(monkeypatch)
    assert to_sorted_tuples(
        filtering.split_shared_ids(make_dirty_reports_df(spark, tangled))
    ) == plain_split(tangled)


def test_chunked_smoothing_matches_reference(spark, wandering, monkeypatch):
    shrink_size_limits(monkeypatch)
    smoothed = to_sorted_tuples(
        filtering.smooth_tracks(make_reports_df(spark, wandering))
    )
    np.testing.assert_allclose(smoothed, reference_kalman(wandering), rtol=0, atol=1e-7)


def test_simplification_of_runs_too_long_for_one_task(spark, wandering, monkeypatch):
    shrink_size_limits(monkeypatch)
    assert to_sorted_tuples(
        simplify_tracks(make_reports_df(spark, wandering))
    ) == reference_simplification(wandering)


def test_feed_queries_match_reference_on_dirty_fleet_data(spark, fleet_dir):
    fixes = to_sorted_tuples(queries.dedup_positions(spark, fleet_dir), *REPORT_KEY)
    assert to_sorted_tuples(
        queries.sequential_jump_filter(spark, fleet_dir)
    ) == plain_jump_filter(fixes)
    assert to_sorted_tuples(
        queries.shared_identity_split(spark, fleet_dir)
    ) == plain_split(fixes)


def test_track_queries_match_reference_on_dirty_fleet_data(spark, fleet_dir):
    fixes = to_sorted_tuples(queries.clean_tracks(spark, fleet_dir), *REPORT_KEY)
    smoothed = to_sorted_tuples(queries.track_smoothing(spark, fleet_dir))
    np.testing.assert_allclose(smoothed, reference_kalman(fixes), rtol=0, atol=1e-7)
    assert to_sorted_tuples(
        queries.track_simplification(spark, fleet_dir)
    ) == reference_simplification(fixes)


@pytest.mark.parametrize("piece_rows", [70_000, 500_000])
def test_long_track_is_processed_in_bounded_chunks_with_state_preserved(
    spark, monkeypatch, piece_rows
):
    class RowNumberProcessor(walking.TrackProcessor):
        inputs, outputs = (), "place bigint, held bigint"

        def walk(self, state, rows):
            track_start = np.searchsorted(rows["mmsi"], rows["mmsi"])
            row_numbers = (
                np.arange(len(track_start))
                - track_start
                + (track_start == 0) * (state or 0)
            )
            return (
                rows
                | {
                    "place": row_numbers,
                    "held": np.full(len(row_numbers), len(row_numbers)),
                },
                int(row_numbers[-1]) + 1,
            )

    monkeypatch.setattr(walking, "PIECE_ROWS", piece_rows)
    tracks_df = spark.range(240_000).selectExpr(
        "id % 2 AS mmsi", "timestamp_seconds(id DIV 2) AS report_time"
    )
    result_df = walking.process_tracks(tracks_df, RowNumberProcessor())
    correct_count, max_chunk_rows = result_df.selectExpr(
        "count_if(place = unix_seconds(report_time))", "max(held)"
    ).first()
    assert correct_count == 240_000 and max_chunk_rows <= 50_000
