"""Spatiotemporal proximity joins between reports, using a global grid index.

The grid only serves to avoid a cross join. Results depend solely on time difference and great-circle distance,
at any latitude and across the antimeridian.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    cos,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    radians,
    sequence,
    shiftleft,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from wakeline.functions.clock import elapsed_seconds, time_bucket
from wakeline.functions.columns import explode_cell_range
from wakeline.functions.geo import (
    haversine_km,
    max_latitude_delta,
    max_longitude_delta,
    to_micrometers,
)
from wakeline.operators.joins import (
    find_skewed_keys,
    probe_join,
    sharded_join,
    add_column_suffix,
)
from wakeline.schemas import REPORT_KEY
from wakeline.settings import Reach
from wakeline.sources.sizing import repartition_for_sorting

CELL = "_cell"

# Cell size in multiples of the proximity threshold. Larger cells shuffle fewer copies of each report, but
# produce more distant candidate pairs to filter out.
_CELL_REACHES_WIDE = 8
_CELL_REACHES_LONG = 2
# Tiles are much larger than cells, so only one report in fifteen is replicated to a second tile.
_TILE_REACHES_WIDE = 128
_TILE_REACHES_LONG = 30
TILE_SHARD_ROWS = 10_000


class GlobeGrid:
    """Spatiotemporal grid sized for a proximity threshold, with a whole number of columns per latitude band.

    Both public methods read ``report_time``, ``latitude`` and ``longitude`` and add the ``CELL`` column. Joining
    their outputs on it yields every pair within the threshold exactly once.
    """

    def __init__(
        self,
        threshold: Reach,
        reaches_wide: int = _CELL_REACHES_WIDE,
        reaches_long: int = _CELL_REACHES_LONG,
    ):
        self.reach = threshold
        self._seconds = max(reaches_long * threshold.seconds, 1)
        self._degrees = reaches_wide * max_latitude_delta(
            max(threshold.meters, 1.0) / 1000
        )
        self._axis_bits = math.ceil(360 / self._degrees + 4).bit_length()

    def home_cells(self, rows: DataFrame) -> DataFrame:
        """Assign each row to the cell that contains it."""
        band = floor(col("latitude") / self._degrees)
        num_columns = self._columns_in(band)
        column = pmod(
            self._unwrapped_column(col("longitude"), num_columns), num_columns
        )
        return rows.withColumn(
            CELL, self._packed(time_bucket("report_time", self._seconds), band, column)
        )

    def reached_cells(self, rows: DataFrame, look_back: bool = True) -> DataFrame:
        """Replicate each row to every cell within the threshold, skipping earlier time buckets unless ``look_back``."""
        unix_time = unix_seconds("report_time")
        latitude = col("latitude")
        longitude = col("longitude")
        band = col("_band")
        num_columns = col("_columns")
        lon_delta = col("_east_west")
        earliest = unix_time - self.reach.seconds if look_back else unix_time
        lat_delta = max_latitude_delta(self.reach.meters / 1000)
        west = self._unwrapped_column(longitude - lon_delta, num_columns)
        east = least(
            self._unwrapped_column(longitude + lon_delta, num_columns),
            west + num_columns - 1,
        )
        return (
            rows.withColumn(
                "_east_west", max_longitude_delta(latitude, self.reach.meters / 1000)
            )
            .withColumn(
                "_band",
                explode_cell_range(
                    latitude - lat_delta, latitude + lat_delta, self._degrees
                ),
            )
            .withColumn("_columns", self._columns_in(band))
            .withColumn("_column", explode(sequence(west, east)))
            .withColumn(
                "_period",
                explode_cell_range(
                    earliest, unix_time + self.reach.seconds, self._seconds
                ),
            )
            .select(
                *rows.columns,
                self._packed(col("_period"), band, pmod("_column", num_columns)).alias(
                    CELL
                ),
            )
        )

    def _columns_in(self, band: Column) -> Column:
        mid_latitude = (band + 0.5) * self._degrees
        return greatest(
            floor(cos(radians(mid_latitude)) * (360 / self._degrees)), lit(1)
        )

    @staticmethod
    def _unwrapped_column(longitude: Column, num_columns: Column) -> Column:
        return floor((longitude + 180) / 360 * num_columns)

    def _packed(self, period: Column, band: Column, column: Column) -> Column:
        """Bit-pack the cell coordinates into one integer, since Spark can radix-sort a single key.

        IDs of cells far apart in time may collide, which is harmless: the exact filter rejects their pairs.
        """
        spatial_id = shiftleft(
            pmod(band, lit(1 << self._axis_bits)), self._axis_bits
        ).bitwiseOR(column)
        return shiftleft(period, 2 * self._axis_bits).bitwiseOR(spatial_id)


def _filter_by_distance(
    pairs: DataFrame, first: str, second: str, meters: float
) -> DataFrame:
    """Add ``distance_meters`` between the two suffixed positions and keep the pairs at most ``meters`` apart."""
    point_a, point_b = (
        (col(f"latitude_{suffix}"), col(f"longitude_{suffix}"))
        for suffix in (first, second)
    )
    return (
        pairs.filter(
            F.abs(point_a[0] - point_b[0]) <= max_latitude_delta(meters / 1000)
        )
        .withColumn("distance_meters", haversine_km(*point_a, *point_b) * 1000)
        .filter(col("distance_meters") <= meters)
    )


def _find_candidates_by_cell(
    tracks: DataFrame, threshold: Reach, scope: Sequence[str], shard_rows: int | None
) -> DataFrame:
    """Pair each report (suffix ``_earlier``) with the reports (``_later``) in the cells within ``threshold``."""
    grid = GlobeGrid(threshold)
    join_keys = [CELL, *scope]
    earlier = add_column_suffix(
        grid.reached_cells(tracks, look_back=False), "earlier", but=join_keys
    )
    later = add_column_suffix(grid.home_cells(tracks), "later", but=join_keys)
    return sharded_join(later, earlier, join_keys, shard_rows=shard_rows)


def _find_candidates_by_tile(
    tracks: DataFrame,
    superset: DataFrame,
    threshold: Reach,
    scope: Sequence[str],
    shard_rows: int | None,
) -> DataFrame:
    """Like :func:`_find_candidates_by_cell`, but shuffle reports by tile before replicating them to cells.

    Skewed tiles are salted: later reports are assigned to shards by hash, and earlier ones are replicated to
    every shard.
    """
    cell_grid = GlobeGrid(threshold)
    tile_grid = GlobeGrid(threshold, _TILE_REACHES_WIDE, _TILE_REACHES_LONG)
    replicated = tile_grid.reached_cells(tracks, look_back=False)
    skewed_tiles = find_skewed_keys(
        tile_grid.home_cells(superset), [CELL, *scope], shard_rows or TILE_SHARD_ROWS
    )
    partition_keys = ["_tile", *scope]
    is_primary_copy = (col("_tile") == col("_home_tile")) & (
        col(CELL) == col("_home_cell")
    )
    if skewed_tiles is not None:
        shard_count = coalesce("_shards", lit(1))
        shard_ids = explode(sequence(lit(0), shard_count - 1))
        replicated = replicated.join(skewed_tiles, [CELL, *scope], "left").withColumn(
            "_shard", shard_ids
        )
        partition_keys.append("_shard")
        is_primary_copy &= col("_shard") == pmod(xxhash64(*REPORT_KEY), shard_count)

    partitioned = repartition_for_sorting(
        replicated.withColumnRenamed(CELL, "_tile"), *partition_keys
    )
    for grid, name in ((tile_grid, "_home_tile"), (cell_grid, "_home_cell")):
        partitioned = grid.home_cells(partitioned).withColumnRenamed(CELL, name)

    def alias_columns(suffix: str) -> list[Column]:
        return [
            col(name).alias(f"{name}_{suffix}")
            for name in tracks.columns
            if name not in scope
        ]

    cell_reports = collect_list(
        when(is_primary_copy, struct(*alias_columns("later")))
    ).over(Window.partitionBy(CELL, *partition_keys))
    candidates = cell_grid.reached_cells(partitioned, look_back=False).withColumn(
        "_residents", cell_reports
    )
    return candidates.select(*scope, *alias_columns("earlier"), inline("_residents"))


def close_pairs(
    tracks: DataFrame,
    threshold: Reach = Reach(),
    scope: Sequence[str] = (),
    shard_rows: int | None = None,
    superset: DataFrame | None = None,
) -> DataFrame:
    """Return each pair of reports from different vessels within ``threshold`` once, with the lower MMSI as side ``a``.

    Each input column not in ``scope`` appears twice, suffixed ``_a`` and ``_b``; ``report_time`` becomes
    ``timestamp_a`` and ``timestamp_b``. Adds ``event_timestamp`` (the earlier time), ``time_delta_seconds``
    and ``distance_meters``. ``tracks`` is read several times, so it should be materialized.

    The search only runs forward in time. This evaluates each pair once instead of twice, and shuffles about
    2.3 copies of each report instead of 27 for a full neighbourhood. Cells with more than ``shard_rows`` reports
    are salted to spread them over several tasks.

    Given a ``superset`` of the tracks that is cheap to read, such as the reports before cleaning, skew is measured
    on it instead, per tile of many cells. ``tracks`` is then read only once, and about 1.1 copies of it are shuffled.
    """
    report_columns = [name for name in tracks.columns if name not in scope]
    if superset is None:
        candidates = _find_candidates_by_cell(tracks, threshold, scope, shard_rows)
    else:
        candidates = _find_candidates_by_tile(
            tracks, superset, threshold, scope, shard_rows
        )

    start = col("report_time_earlier")
    end = col("report_time_later")
    in_id_order = col("mmsi_earlier") < col("mmsi_later")
    time_filtered = candidates.filter(
        (col("mmsi_earlier") != col("mmsi_later"))
        & end.between(start, start + timedelta(seconds=threshold.seconds))
        & (in_id_order | (start != end))
    )

    def build_side_columns(
        suffix: str, ordered_suffix: str, swapped_suffix: str
    ) -> list[Column]:
        return [
            when(in_id_order, col(f"{name}_{ordered_suffix}"))
            .otherwise(col(f"{name}_{swapped_suffix}"))
            .alias(f"{'timestamp' if name == 'report_time' else name}_{suffix}")
            for name in report_columns
        ]

    return _filter_by_distance(
        time_filtered, "earlier", "later", threshold.meters
    ).select(
        *scope,
        *build_side_columns("a", "earlier", "later"),
        *build_side_columns("b", "later", "earlier"),
        start.alias("event_timestamp"),
        elapsed_seconds(start, end).alias("time_delta_seconds"),
        "distance_meters",
    )


def join_neighbours(
    reports: DataFrame,
    others: DataFrame,
    threshold: Reach,
    others_are_rare: bool = False,
) -> DataFrame:
    """Join ``reports`` (suffix ``_own``) to all ``others`` (suffix ``_other``) within ``threshold``.

    If ``others_are_rare`` is set, ``others`` is counted and broadcast where possible to avoid shuffling ``reports``.
    """
    grid = GlobeGrid(threshold)
    own = add_column_suffix(grid.home_cells(reports), "own", but=[CELL])
    other = add_column_suffix(grid.reached_cells(others), "other", but=[CELL])
    candidates = (probe_join if others_are_rare else sharded_join)(own, other, [CELL])
    time_delta = F.abs(elapsed_seconds("report_time_own", "report_time_other"))
    time_filtered = candidates.filter(time_delta <= threshold.seconds).withColumn(
        "time_delta_seconds", time_delta
    )
    return _filter_by_distance(time_filtered, "own", "other", threshold.meters).drop(
        CELL
    )


def find_nearest_vessels(
    tracks: DataFrame, threshold: Reach = Reach(meters=500.0)
) -> DataFrame:
    """For each report, count the other vessels within ``threshold`` and find the nearest of their reports.

    Ties are broken by the smaller time difference, then the lower MMSI, then the earlier report.
    """
    positions = tracks.select(*REPORT_KEY)
    # Each report matches itself, which keeps reports with no neighbours in the result without an outer join.
    is_other_vessel = col("mmsi_own") != col("mmsi_other")
    pairs = join_neighbours(positions, positions, threshold).filter(
        is_other_vessel | (col("time_delta_seconds") == 0)
    )

    # Encode distance and time difference as one number, so the many pairs use hash rather than sort aggregation.
    distance_key = to_micrometers("distance_meters") * (threshold.seconds + 1) + col(
        "time_delta_seconds"
    )
    ranking_key = distance_key * 2 + (
        col("report_time_other") > col("report_time_own")
    ).cast("int")
    per_neighbour = pairs.groupBy("report_time_own", "mmsi_own", "mmsi_other").agg(
        F.min(distance_key).alias("remoteness"),
        min_by("report_time_other", ranking_key).alias("nearest_time"),
        min_by("distance_meters", ranking_key).alias("distance_meters"),
    )
    neighbour = struct(
        "remoteness",
        col("mmsi_other").alias("nearest_mmsi"),
        "nearest_time",
        "distance_meters",
    )
    return (
        per_neighbour.groupBy(
            col("report_time_own").alias("report_time"), col("mmsi_own").alias("mmsi")
        )
        .agg(
            count_if(is_other_vessel).alias("vessels_near"),
            F.min(when(is_other_vessel, neighbour)).alias("nearest"),
        )
        .select("mmsi", "report_time", "vessels_near", "nearest.*")
        .drop("remoteness")
    )
