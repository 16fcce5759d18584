"""Encounter search thresholds. The defaults match the standard study: the southern Baltic, December 2021."""

import math
from dataclasses import dataclass
from datetime import UTC, datetime

KM_PER_NAUTICAL_MILE = 1.852

# Maximum delivery delay before a report is considered late.
MAX_DELAY_SECONDS = 600


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class Period:
    """A time interval from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime = datetime(2021, 12, 1, tzinfo=UTC)
    end: datetime = datetime(2022, 1, 1, tzinfo=UTC)

    def __post_init__(self) -> None:
        _require(
            None not in (self.start.tzinfo, self.end.tzinfo),
            "a period needs time-zone-aware bounds",
        )
        _require(self.start <= self.end, "a period cannot end before it starts")


@dataclass(frozen=True)
class Circle:
    """A circular sea area."""

    latitude: float = 55.225
    longitude: float = 14.245
    radius_nm: float = 50.0

    def __post_init__(self) -> None:
        _require(
            abs(self.latitude) <= 90 and abs(self.longitude) <= 180,
            "the centre is not on the globe",
        )
        _require(self.radius_nm >= 0, "the radius cannot be negative")

    @property
    def radius_km(self) -> float:
        return self.radius_nm * KM_PER_NAUTICAL_MILE


@dataclass(frozen=True)
class TrackRules:
    """Thresholds for detecting implausible reports, vessel movement and track gaps."""

    max_implied_knots: float = 80.0
    max_reported_knots: float = 80.0
    min_moving_knots: float = 0.5
    min_step_km: float = 0.05
    max_gap_seconds: int = 1800
    # Lowercase substrings of a navigational status that mark a vessel as not under way.
    stationary_statuses: tuple[str, ...] = (
        "at anchor",
        "anchored",
        "moored",
        "aground",
        "not defined",
    )

    def __post_init__(self) -> None:
        _require(
            self.max_implied_knots > 0 and self.max_reported_knots > 0,
            "speed limits must be positive",
        )
        _require(self.max_gap_seconds > 0, "the longest gap must be positive")


@dataclass(frozen=True)
class Reach:
    """Maximum time difference and distance (both inclusive) for two reports to count as close."""

    seconds: int = 60
    meters: float = 100.0

    def __post_init__(self) -> None:
        _require(self.seconds >= 0 and self.meters >= 0, "a reach cannot be negative")


@dataclass(frozen=True)
class SupportRule:
    """Minimum track point counts each vessel needs around an encounter for it to pass validation."""

    window_seconds: int = 600
    min_points: int = 5
    min_before: int = 2
    min_after: int = 2

    def __post_init__(self) -> None:
        _require(self.window_seconds >= 0, "the support window cannot be negative")


@dataclass(frozen=True)
class SearchSettings:
    """Configuration for the encounter search.

    By default, only the closest ``candidate_limit`` pairs are validated, so the result can be empty if all of them
    are artifacts. With ``validate_first``, every pair is validated and only supported pairs become candidates.
    """

    period: Period = Period()
    area: Circle = Circle()
    rules: TrackRules = TrackRules()
    reach: Reach = Reach()
    support: SupportRule = SupportRule()
    candidate_limit: int = 50
    validate_first: bool = False
    trajectory_seconds: int = 600

    def __post_init__(self) -> None:
        _require(self.candidate_limit > 0, "the candidate limit must be positive")
        _require(
            self.trajectory_seconds >= 0, "the trajectory window cannot be negative"
        )

    @property
    def lookback_seconds(self) -> int:
        """Maximum time over which a report can affect the cleaning of the vessel's next report.

        After this time, even a step across the whole area is neither a position jump nor evidence of movement, so
        the next report is treated exactly as if it were the vessel's first.
        """
        crossing_seconds = 3600 * 2 * self.area.radius_nm / self.rules.max_implied_knots
        return max(self.rules.max_gap_seconds, math.ceil(crossing_seconds)) + 1
