"""Find encounters (close pairs of reports), rank them, and aggregate them by vessel pair and episode."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, row_number, struct

from wakeline.functions.clock import utc_date
from wakeline.functions.geo import to_micrometers, mid_longitude
from wakeline.operators.ordering import collapse_runs
from wakeline.operators.proximity import close_pairs
from wakeline.schemas import ENCOUNTER_COLUMNS, VESSEL_PAIR_KEY
from wakeline.settings import Reach

EPISODE_GAP_SECONDS = 600
EPISODE_KEY = (*VESSEL_PAIR_KEY, "start_time")

_TIE_BREAK_COLUMNS = (
    "time_delta_seconds",
    "event_timestamp",
    "mmsi_a",
    "mmsi_b",
    "timestamp_a",
)


def find_encounters(
    tracks: DataFrame,
    threshold: Reach = Reach(),
    scope: Sequence[str] = (),
    superset: DataFrame | None = None,
) -> DataFrame:
    """Return the :func:`close_pairs` of ``tracks`` with each pair's midpoint. Standard columns come first."""
    pairs = close_pairs(tracks, threshold, scope, superset=superset).withColumns(
        {
            "event_latitude": (col("latitude_a") + col("latitude_b")) / 2,
            "event_longitude": mid_longitude(col("longitude_a"), col("longitude_b")),
        }
    )
    columns = pairs.columns
    return pairs.select(
        *dict.fromkeys(
            [*scope, *(name for name in ENCOUNTER_COLUMNS if name in columns), *columns]
        )
    )


def closeness_sort_key(*payload: str) -> Column:
    """Build a struct that sorts encounters closest first and includes the ``payload`` columns.

    The ordering is total: distance in micrometres, then time difference, event time, both MMSIs and the timestamp of
    side ``a``. This makes ``min(closeness_sort_key(...))`` deterministic regardless of partitioning.
    """
    return struct(
        to_micrometers("distance_meters").alias("_micrometers"),
        *dict.fromkeys([*_TIE_BREAK_COLUMNS, *payload]),
    )


def rank_closest(
    encounters: DataFrame,
    limit: int,
    rank_column: str = "event_id",
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the ``limit`` closest encounters, globally or per ``scope``, ranked from 1 in ``rank_column``.

    In both cases each task emits only its local top rows, which avoids a full sort.
    """
    sort_keys = [to_micrometers("distance_meters"), *_TIE_BREAK_COLUMNS]
    candidates = encounters if scope else encounters.orderBy(*sort_keys).limit(limit)
    return (
        candidates.withColumn(
            "_rank", row_number().over(Window.partitionBy(*scope).orderBy(*sort_keys))
        )
        .filter(col("_rank") <= limit)
        .select(col("_rank").cast("bigint").alias(rank_column), *encounters.columns)
    )


def get_closest_per_pair(encounters: DataFrame) -> DataFrame:
    """Return each vessel pair's closest encounter, with the pair's ``report_pairs`` and ``days_met`` counts."""
    columns = encounters.columns
    return (
        encounters.groupBy(*VESSEL_PAIR_KEY, utc_date("event_timestamp"))
        .agg(
            F.min(closeness_sort_key(*columns)).alias("closest"),
            count("*").alias("report_pairs"),
        )
        .groupBy(*VESSEL_PAIR_KEY)
        .agg(
            F.min("closest").alias("closest"),
            F.sum("report_pairs").alias("report_pairs"),
            count("*").alias("days_met"),
        )
        .select(*(f"closest.{name}" for name in columns), "report_pairs", "days_met")
    )


def episodes(
    encounters: DataFrame,
    detail_columns: Sequence[str],
    gap_seconds: int = EPISODE_GAP_SECONDS,
) -> DataFrame:
    """Sessionize each vessel pair's encounters into episodes, splitting at gaps longer than ``gap_seconds``.

    Returns one row per episode, with ``detail_columns`` taken from its closest encounter.
    """
    aggregations = {
        "report_pairs": (F.sum, 1),
        "closest": (F.min, closeness_sort_key(*detail_columns)),
    }
    return collapse_runs(
        encounters, VESSEL_PAIR_KEY, "event_timestamp", gap_seconds, aggregations
    ).select(
        *EPISODE_KEY,
        "end_time",
        "report_pairs",
        *(f"closest.{name}" for name in detail_columns),
    )


def explode_participants(encounters: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each encounter into two rows, one per vessel ``mmsi``, retaining ``extra_columns``."""
    return encounters.select(
        *extra_columns, explode(array(*VESSEL_PAIR_KEY)).alias("mmsi")
    )
