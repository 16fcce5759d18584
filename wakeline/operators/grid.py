"""A fixed space-time grid on the local plane, for measuring traffic density and neighbour search cost."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit

from wakeline.functions.clock import elapsed_seconds, time_bucket
from wakeline.functions.columns import explode_cell_range
from wakeline.functions.geo import haversine_km
from wakeline.functions.plane import to_plane_km
from wakeline.operators.joins import sharded_join, add_column_suffix
from wakeline.schemas import REPORT_KEY, VESSEL_PAIR_KEY
from wakeline.settings import Circle, Reach

AXES = ("time_bucket", "x_cell", "y_cell")

_BLOCK_CELLS = 8


@dataclass(frozen=True)
class LocalGrid:
    """A grid with cells of ``seconds`` by ``cell_km`` by ``cell_km``, indexed from the centre of ``origin``."""

    origin: Circle = Circle()
    seconds: int = 60
    cell_km: float = 0.1


def with_plane_position(df: DataFrame, origin: Circle = Circle()) -> DataFrame:
    """Add ``x_km`` and ``y_km``, the offsets east and north of the centre of ``origin``."""
    position = to_plane_km(origin)
    return df.withColumns({"x_km": position.x, "y_km": position.y})


def with_cells(tracks: DataFrame, grid: LocalGrid = LocalGrid()) -> DataFrame:
    """Add the plane position and the cell indices (``AXES``). Indices south or west of the centre are negative."""
    return with_plane_position(tracks, grid.origin).withColumns(
        {
            "time_bucket": time_bucket("report_time", grid.seconds),
            "x_cell": floor(col("x_km") / grid.cell_km),
            "y_cell": floor(col("y_km") / grid.cell_km),
        }
    )


def join_adjacent_cells(left_cells: DataFrame, right_cells: DataFrame) -> DataFrame:
    """Join each row of ``left_cells`` (suffix ``_a``) to the ``right_cells`` (``_b``) in its 27-cell neighbourhood.

    Cells are grouped into blocks and only rows on a block boundary are replicated to adjacent blocks, so each row
    is shuffled about twice rather than 27 times.
    """
    left = add_column_suffix(left_cells, "a")
    right = add_column_suffix(right_cells, "b")
    is_adjacent = lit(True)
    for axis in AXES:
        cell_a = col(f"{axis}_a")
        cell_b = col(f"{axis}_b")
        left = left.withColumn(f"_{axis}_block", floor(cell_a / _BLOCK_CELLS))
        right = right.withColumn(
            f"_{axis}_block", explode_cell_range(cell_b - 1, cell_b + 1, _BLOCK_CELLS)
        )
        is_adjacent &= F.abs(cell_a - cell_b) <= 1
    join_keys = [f"_{axis}_block" for axis in AXES]
    return sharded_join(left, right, join_keys).filter(is_adjacent).drop(*join_keys)


def compute_neighborhood_load(cells: DataFrame) -> DataFrame:
    """Count the reports in each occupied cell, and the reports and distinct vessels in its 27-cell neighbourhood."""
    cell_counts = cells.groupBy(*AXES).agg(count("*").alias("reports"))
    counts_by_vessel = cells.groupBy(*AXES, "mmsi").agg(count("*").alias("reports"))
    return (
        join_adjacent_cells(cell_counts, counts_by_vessel)
        .groupBy(
            *(col(f"{name}_a").alias(name) for name in (*AXES, "reports")), "mmsi_b"
        )
        .agg(F.sum("reports_b").alias("vessel_reports"))
        .groupBy(*AXES, "reports")
        .agg(
            F.sum("vessel_reports").alias("neighborhood_reports"),
            count("*").alias("neighborhood_vessels"),
        )
    )


def compute_pair_funnel(cells: DataFrame, threshold: Reach = Reach()) -> DataFrame:
    """Count each vessel pair's report pairs after each successive filter: cell adjacency, time, then distance."""
    reports = cells.select(*AXES, *REPORT_KEY)
    within_time = (
        F.abs(elapsed_seconds("report_time_a", "report_time_b")) <= threshold.seconds
    )
    within_distance = (
        haversine_km("latitude_a", "longitude_a", "latitude_b", "longitude_b") * 1000
        <= threshold.meters
    )
    return (
        join_adjacent_cells(reports, reports)
        .filter(col("mmsi_a") < col("mmsi_b"))
        .groupBy(*VESSEL_PAIR_KEY)
        .agg(
            count("*").alias("cell_pairs"),
            count_if(within_time).alias("timely_pairs"),
            count_if(within_time & within_distance).alias("close_pairs"),
        )
    )
