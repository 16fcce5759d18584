"""Stateful track filters, where the result for each report depends on the results for earlier reports.

The filters operate on NumPy arrays. Decisions that depend only on neighbouring reports are vectorized, so loops
run only over the ambiguous parts of a track.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hypot

from wakeline.functions.geo import (
    EARTH_RADIUS_KM,
    METERS_PER_SECOND_PER_KNOT,
    max_latitude_delta,
)
from wakeline.functions.plane import to_plane_km
from wakeline.operators.cleaning import deduplicate
from wakeline.operators.walking import (
    ColumnBatch,
    State,
    TrackProcessor,
    process_tracks,
)
from wakeline.settings import Circle, TrackRules

_FIX_COLUMNS = ("second", "latitude", "longitude")
# Spikes are one or two reports long, so the next accepted row is almost always within this many rows.
_LOOKAHEAD_ROWS = 4
_KALMAN_BLOCK_ROWS = 128
# Differences in filter state below this tolerance (one nanometre) are treated as rounding error.
_KALMAN_TOLERANCE = 1e-9


def filter_jumps_sequentially(
    reports: DataFrame, rules: TrackRules = TrackRules()
) -> DataFrame:
    """Remove GPS jumps by comparing with the last *accepted* report, so valid reports after a spike are kept.

    Any position is accepted after a long reporting gap. ``rejected_before`` counts the reports dropped since the
    previous accepted one.
    """
    return process_tracks(deduplicate(reports), JumpFilter(rules))


def split_shared_ids(
    reports: DataFrame, rules: TrackRules = TrackRules(), slack_meters: float = 100.0
) -> DataFrame:
    """Assign each distinct report a ``track_no`` that distinguishes vessels transmitting the same MMSI.

    A report is assigned to the most recently updated track that could have reached its position, with ties going
    to the older track. If no track qualifies, it starts a new one.
    """
    return process_tracks(deduplicate(reports), TrackSplitter(rules, slack_meters))


def smooth_tracks(
    tracks: DataFrame, origin: Circle = Circle(), rules: TrackRules = TrackRules()
) -> DataFrame:
    """Estimate plane positions and speeds with a forward Kalman filter that resets after long reporting gaps."""
    position = to_plane_km(origin) * 1000
    filtered = process_tracks(
        tracks.withColumns({"x": position.x, "y": position.y}), KalmanFilter(rules)
    )
    return filtered.select(
        "mmsi",
        "report_time",
        (col("x") / 1000).alias("x_km"),
        (col("y") / 1000).alias("y_km"),
        (hypot("vx", "vy") / METERS_PER_SECOND_PER_KNOT).alias("speed_knots"),
    )


class _FixBatch:
    """A batch of sorted rows, prefixed with the ``prior_fixes`` of its first vessel. Methods take row indices."""

    def __init__(self, prior_fixes: list[list], rows: ColumnBatch, rules: TrackRules):
        self.mmsi = np.concatenate(
            [np.full(len(prior_fixes), rows["mmsi"][0]), rows["mmsi"]]
        )
        self.second, self.latitude, self.longitude = (
            np.concatenate(
                [
                    np.array([fix[i] for fix in prior_fixes], rows[name].dtype),
                    rows[name],
                ]
            )
            for i, name in enumerate(_FIX_COLUMNS)
        )
        self.max_gap_seconds = rules.max_gap_seconds
        self.top_speed = rules.max_implied_knots * METERS_PER_SECOND_PER_KNOT
        lat = np.radians(self.latitude)
        lon = np.radians(self.longitude)
        self._on_sphere = np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
        )

    def __len__(self) -> int:
        return len(self.mmsi)

    def fix(self, row: int) -> list:
        return [
            int(self.second[row]),
            float(self.latitude[row]),
            float(self.longitude[row]),
        ]

    def unrelated(
        self, earlier: np.ndarray | int, later: np.ndarray | int
    ) -> np.ndarray:
        """Return whether the rows belong to different vessels or are more than ``max_gap_seconds`` apart."""
        gap_seconds = self.second[later] - self.second[earlier]
        return (self.mmsi[earlier] != self.mmsi[later]) | (
            gap_seconds > self.max_gap_seconds
        )

    def reaches(
        self,
        earlier: np.ndarray | int,
        later: np.ndarray | int,
        slack_meters: float = 0.0,
    ) -> np.ndarray:
        """Return whether the later fix is reachable from the earlier one at top speed, to within ``slack_meters``."""
        half_chord = (
            np.sqrt(
                np.square(self._on_sphere[later] - self._on_sphere[earlier]).sum(
                    axis=-1
                )
            )
            / 2
        )
        distance_meters = (
            2000 * EARTH_RADIUS_KM * np.arcsin(np.minimum(half_chord, 1.0))
        )
        return distance_meters <= slack_meters + self.top_speed * (
            self.second[later] - self.second[earlier]
        )


@dataclass(frozen=True)
class JumpFilter(TrackProcessor):
    """Drop GPS jumps. The state holds the last accepted fix and the number of reports rejected since."""

    rules: TrackRules

    inputs = ("latitude", "longitude")
    outputs = "latitude double, longitude double, rejected_before bigint"

    def walk(self, state: State, rows: ColumnBatch) -> tuple[ColumnBatch, State]:
        prior_fixes, prior_rejections = ([state[0]], state[1]) if state else ([], 0)
        fixes = _FixBatch(prior_fixes, rows, self.rules)
        successors = self._near_successors(fixes)
        is_accepted = np.ones(len(fixes), bool)
        next_accepted = 0
        for last_accepted in np.flatnonzero(
            successors != np.arange(len(fixes)) + 1
        ).tolist():
            if last_accepted >= next_accepted:
                next_accepted = successors[last_accepted] or self._far_successor(
                    fixes, last_accepted
                )
                is_accepted[last_accepted + 1 : next_accepted] = False

        accepted = np.flatnonzero(is_accepted)
        rejected_after = np.diff(accepted, append=len(fixes)) - 1
        rejected_after[0] += prior_rejections
        rejected_before = np.r_[
            0,
            rejected_after[:-1]
            * (fixes.mmsi[accepted[1:]] == fixes.mmsi[accepted[:-1]]),
        ]
        output = {
            name: values[is_accepted[len(prior_fixes) :]]
            for name, values in rows.items()
        }
        output["rejected_before"] = rejected_before[len(prior_fixes) :]
        return output, [fixes.fix(accepted[-1]), int(rejected_after[-1])]

    @staticmethod
    def _can_follow(
        fixes: _FixBatch, earlier: np.ndarray | int, later: np.ndarray
    ) -> np.ndarray:
        return fixes.unrelated(earlier, later) | (
            fixes.second[later] > fixes.second[earlier]
        ) & fixes.reaches(earlier, later)

    def _near_successors(self, fixes: _FixBatch) -> np.ndarray:
        """Return the index of the next acceptable row after each row, or 0 if there is none within the lookahead."""
        successors = np.zeros(len(fixes), np.int64)
        unresolved = np.arange(len(fixes))
        for offset in range(1, _LOOKAHEAD_ROWS + 1):
            unresolved = unresolved[unresolved + offset < len(fixes)]
            can_follow = self._can_follow(fixes, unresolved, unresolved + offset)
            successors[unresolved[can_follow]] = unresolved[can_follow] + offset
            unresolved = unresolved[~can_follow]
        return successors

    def _far_successor(self, fixes: _FixBatch, last_accepted: int) -> int:
        """Find the next acceptable row, doubling the search window so cost is proportional to the rows rejected."""
        start = last_accepted + 1
        while start < len(fixes):
            candidates = np.arange(
                start, min(2 * start - last_accepted + 32, len(fixes))
            )
            if (can_follow := self._can_follow(fixes, last_accepted, candidates)).any():
                return candidates[can_follow.argmax()]
            start = candidates[-1] + 1
        return len(fixes)


class _OpenTrackIndex:
    """An index of the open tracks that a report could extend. ``ends`` lists their last rows in order.

    Endpoints in the same second as the report are already sorted by latitude. Earlier endpoints are kept sorted
    too, so each lookup scans only a latitude band.
    """

    def __init__(self, fixes: _FixBatch, ends: np.ndarray, slack_meters: float):
        self.is_open = np.ones(len(ends), bool)
        self._fixes = fixes
        self._ends = ends
        self._slack_meters = slack_meters
        self._seconds = fixes.second[ends]
        self._latitudes = fixes.latitude[ends]
        self.forget_before(0)

    def forget_before(self, end: int) -> None:
        self._indexed_until, self._oldest = end, 0
        self._earlier, self._earlier_latitudes = self._ends[:0], self._latitudes[:0]

    def latest_in_reach(self, row: int, same_second: slice) -> np.ndarray:
        """Return the latest open endpoints that can reach ``row``. ``same_second`` selects those with its timestamp."""
        if same_second.stop > same_second.start:
            band = self._band(self._latitudes[same_second], row, 0)
            if (
                matches := self._reaching(
                    np.arange(band.start, band.stop) + same_second.start, row
                )
            ).size:
                return matches
        now = self._fixes.second[row]
        if same_second.start > self._indexed_until:
            self._index_until(same_second.start, now)
        band = self._band(
            self._earlier_latitudes,
            row,
            min(now - self._oldest, self._fixes.max_gap_seconds),
        )
        matches = self._reaching(self._earlier[band], row)
        return (
            matches[self._seconds[matches] == self._seconds[matches].max()]
            if matches.size > 1
            else matches
        )

    def _index_until(self, end: int, now: int) -> None:
        ends = self._alive(
            np.concatenate([self._earlier, np.arange(self._indexed_until, end)]), now
        )
        self._earlier = ends[self._latitudes[ends].argsort(kind="stable")]
        self._earlier_latitudes = self._latitudes[self._earlier]
        self._indexed_until, self._oldest = end, self._seconds[ends].min(initial=now)

    def _band(self, latitudes: np.ndarray, row: int, seconds: int) -> slice:
        max_delta = max_latitude_delta(
            (self._slack_meters + self._fixes.top_speed * seconds) / 1000
        )
        latitude = self._fixes.latitude[row]
        return slice(
            latitudes.searchsorted(latitude - max_delta),
            latitudes.searchsorted(latitude + max_delta),
        )

    def _alive(self, ends: np.ndarray, now: int) -> np.ndarray:
        return ends[
            self.is_open[ends]
            & (self._seconds[ends] >= now - self._fixes.max_gap_seconds)
        ]

    def _reaching(self, ends: np.ndarray, row: int) -> np.ndarray:
        if not ends.size:
            return ends
        ends = self._alive(ends, self._fixes.second[row])
        return ends[self._fixes.reaches(self._ends[ends], row, self._slack_meters)]


@dataclass(frozen=True)
class TrackSplitter(TrackProcessor):
    """Assign reports to tracks. The state holds the count of tracks started and each open track's number and last fix, oldest first."""

    rules: TrackRules
    slack_meters: float

    inputs = ("latitude", "longitude")
    outputs = "latitude double, longitude double, track_no bigint"

    def walk(self, state: State, rows: ColumnBatch) -> tuple[ColumnBatch, State]:
        track_count, tracks = state or (0, [])
        prior_tracks = sorted(tracks, key=lambda track: track[1])
        fixes = _FixBatch([fix for _, fix in prior_tracks], rows, self.rules)
        starts, is_reset, same_second_start = self._stretches(fixes, len(prior_tracks))
        ends = np.r_[starts[1:], len(fixes)] - 1

        track_nos = np.zeros(len(starts), np.int64)
        track_nos[: len(prior_tracks)] = [track_no for track_no, _ in prior_tracks]
        index = _OpenTrackIndex(fixes, ends, self.slack_meters)
        for segment, start in enumerate(
            starts[len(prior_tracks) :].tolist(), len(prior_tracks)
        ):
            if is_reset[segment]:
                index.forget_before(segment)
                track_nos[segment] = track_count = 1 + track_count * (
                    fixes.mmsi[start] == fixes.mmsi[start - 1]
                )
            elif (
                matches := index.latest_in_reach(
                    start, slice(same_second_start[segment], segment)
                )
            ).size:
                predecessor = matches[track_nos[matches].argmin()]
                track_nos[segment], index.is_open[predecessor] = (
                    track_nos[predecessor],
                    False,
                )
            else:
                track_nos[segment] = track_count = track_count + 1

        open_segments = np.flatnonzero(
            index.is_open & ~fixes.unrelated(ends, len(fixes) - 1)
        )
        tracks = sorted(
            [int(track_nos[segment]), fixes.fix(ends[segment])]
            for segment in open_segments
        )
        return rows | {
            "track_no": track_nos.repeat(ends - starts + 1)[len(prior_tracks) :]
        }, [int(track_count), tracks]

    def _stretches(
        self, fixes: _FixBatch, prior_fix_count: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split the rows into segments that are each guaranteed to belong to a single track.

        A row extends the previous row's track if it is reachable from it and no other track reported in that second.
        Returns each segment's first row, whether it is independent of all earlier rows, and the first segment that
        ends in the second in which it starts.
        """
        row = np.arange(len(fixes))
        is_reset = fixes.unrelated(row - 1, row) | (row == 0)
        is_new_second = is_reset | (fixes.second != fixes.second[row - 1])
        can_follow = (
            ~is_reset
            & (row > prior_fix_count)
            & fixes.reaches(row - 1, row, self.slack_meters)
        )
        first_of_second = np.maximum.accumulate(row * is_new_second)
        is_ambiguous = np.maximum.accumulate(row * ~can_follow) > first_of_second
        is_start = ~can_follow | is_ambiguous[row - 1]
        return (
            row[is_start],
            is_reset[is_start],
            (np.cumsum(is_start) - 1)[first_of_second[is_start]],
        )

    def foresee(
        self, initial_state: State, attempts: list[tuple[State, State]]
    ) -> tuple[State, bool]:
        """Predict the final state by renumbering an attempt that started from the same fixes; exact if their order matches."""
        track_count, tracks = initial_state or (0, [])
        track_no_by_fix = {tuple(fix): track_no for track_no, fix in tracks}
        predicted_state = attempts[0][1]
        for state_before, (count_after, tracks_after) in reversed(attempts):
            count_before, tracks_before = state_before or (0, [])
            fixes_before = [tuple(fix) for _, fix in tracks_before]
            if set(fixes_before) == track_no_by_fix.keys():
                mapping = {
                    track_no: track_no_by_fix[tuple(fix)]
                    for track_no, fix in tracks_before
                }
                offset = track_count - count_before
                renumbered = sorted(
                    [mapping.get(track_no, track_no + offset), fix]
                    for track_no, fix in tracks_after
                )
                predicted_state = [count_after + offset, renumbered]
                if fixes_before == list(track_no_by_fix):
                    return predicted_state, True
        return predicted_state, False


@dataclass(frozen=True)
class KalmanFilter(TrackProcessor):
    """A constant-velocity Kalman filter in metres and seconds. Both axes share a covariance, so it is stored once."""

    rules: TrackRules
    measurement_variance: float = 100.0
    initial_speed_variance: float = 100.0
    acceleration_noise: float = 0.01

    inputs = ("x", "y")
    outputs = "x double, y double, vx double, vy double"

    def walk(self, state: State, rows: ColumnBatch) -> tuple[ColumnBatch, State]:
        """Filter the rows in short blocks, vectorized across blocks, starting each from an estimated state.

        A block is recomputed whenever its initial state differs from the previous block's final state. The effect of
        the initial state decays quickly, so the block boundaries converge after a few iterations.
        """
        row_count = len(rows["second"])
        elapsed = np.diff(
            rows["second"], prepend=state[0] if state else rows["second"][0]
        )
        resets = np.r_[state is None, rows["mmsi"][1:] != rows["mmsi"][:-1]] | (
            elapsed > self.rules.max_gap_seconds
        )
        measurements = np.array([resets, elapsed * ~resets, rows["x"], rows["y"]])
        steps = np.pad(
            measurements, [(0, 0), (0, -row_count % _KALMAN_BLOCK_ROWS)]
        ).reshape(4, -1, _KALMAN_BLOCK_ROWS)
        steps = np.ascontiguousarray(steps.transpose(2, 0, 1))

        initial_states = self._restarted(*steps[0, 2:])
        if state:
            initial_states[:, 0] = state[1:]
        states = np.empty((_KALMAN_BLOCK_ROWS, *initial_states.shape))
        stale_blocks = np.arange(initial_states.shape[1])
        while stale_blocks.size:
            current = initial_states[:, stale_blocks]
            for step, (is_reset, dt, x, y) in enumerate(steps[:, :, stale_blocks]):
                current = np.where(
                    is_reset, self._restarted(x, y), self._advanced(current, dt, x, y)
                )
                states[step][:, stale_blocks] = current
            stale_blocks = 1 + np.flatnonzero(
                np.abs(states[-1, :, :-1] - initial_states[:, 1:]).max(axis=0)
                > _KALMAN_TOLERANCE
            )
            initial_states[:, stale_blocks] = states[-1][:, stale_blocks - 1]

        row_states = states.transpose(1, 2, 0).reshape(len(initial_states), -1)[
            :, :row_count
        ]
        estimates = dict(zip(("x", "y", "vx", "vy"), row_states, strict=False))
        return rows | estimates, [int(rows["second"][-1]), *row_states[:, -1].tolist()]

    def _restarted(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        initial_values = (
            0.0,
            0.0,
            self.measurement_variance,
            0.0,
            self.initial_speed_variance,
        )
        return np.array([x, y, *np.outer(initial_values, np.ones_like(x))])

    def _advanced(
        self,
        state: np.ndarray,
        dt: np.ndarray,
        measured_x: np.ndarray,
        measured_y: np.ndarray,
    ) -> tuple:
        x, y, vx, vy, position_variance, covariance, speed_variance = state
        process_noise = self.acceleration_noise * dt

        x, y = x + vx * dt, y + vy * dt
        position_variance = position_variance + dt * (
            2 * covariance + dt * (speed_variance + process_noise / 3)
        )
        covariance = covariance + dt * (speed_variance + process_noise / 2)
        speed_variance = speed_variance + process_noise

        innovation_variance = position_variance + self.measurement_variance
        position_gain = position_variance / innovation_variance
        speed_gain = covariance / innovation_variance
        innovation_x = measured_x - x
        innovation_y = measured_y - y
        return (
            x + position_gain * innovation_x,
            y + position_gain * innovation_y,
            vx + speed_gain * innovation_x,
            vy + speed_gain * innovation_y,
            (1 - position_gain) * position_variance,
            (1 - position_gain) * covariance,
            speed_variance - speed_gain * covariance,
        )
