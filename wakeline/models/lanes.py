"""Extract the shipping lane network from moving tracks anywhere on the globe.

Legs are aggregated into *flows*, one per square kilometre and course bin, so everything after the first shuffle scales
with the area covered rather than with traffic volume. A flow that is a local density maximum across its course, and
exceeds the background traffic, is a *station* on a lane's centre line. Stations are linked into centre lines, one per
direction of travel, so a lane is detected once even if it bends or no vessel sails all of it. Junctions are the points
where lanes cross or merge.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    count_distinct,
    explode,
    first,
    floor,
    greatest,
    lag,
    least,
    lit,
    median,
    min_by,
    pmod,
    radians,
    sequence,
    sort_array,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from wakeline.functions.columns import record
from wakeline.functions.geo import (
    KM_PER_DEGREE,
    angle_between,
    haversine_km,
    mid_longitude,
    wrap_longitude,
)
from wakeline.functions.plane import Vector
from wakeline.operators.graphs import connected_components
from wakeline.operators.joins import lookup_join, add_column_suffix
from wakeline.operators.ordering import collapse_runs
from wakeline.operators.proximity import CELL, GlobeGrid
from wakeline.operators.voyages import with_hops
from wakeline.schemas import REPORT_KEY
from wakeline.settings import Reach, TrackRules
from wakeline.sources.scratch import ScratchGenerations, materialize

_LEG_COLUMNS = ("prev_latitude", "prev_longitude", "latitude", "longitude")
_FLOW_KM = 1.0
_FLOW_DEGREES = 15
# Smoothing window: a flow is aggregated with those this far ahead and behind whose course is within this angle.
_WINDOW_KM = 2.0
_WINDOW_DEGREES = 20.0
# Flows within this angle are candidates for the same centre line. Larger angles count as turns or crossings.
_PARALLEL_DEGREES = 30.0
_NEIGHBOURHOOD_KM = 20.0
# Penalty for a 90-degree turn when linking stations, in equivalent kilometres.
_RIGHT_ANGLE_KM = 12.0
# Turns accumulate over this many stations, so that traffic which doubles back in a harbour starts a new lane.
_TURN_STATIONS = 12


@dataclass(frozen=True)
class LaneSettings:
    """Thresholds for lane detection.

    A lane must carry ``contrast`` times the traffic expected if the surrounding traffic were uniformly distributed
    over positions and courses, plus ``min_passages`` to rule out noise. Parallel traffic within ``half_width_km``
    is merged into one lane, and gaps or corners of up to ``link_km`` and ``max_turn_degrees`` are bridged.
    """

    contrast: float = 3.0
    min_passages: float = 3.5
    half_width_km: float = 3.0
    link_km: float = 7.0
    max_turn_degrees: float = 110.0
    min_length_km: float = 10.0
    rules: TrackRules = TrackRules()


def extract_lanes(
    tracks: DataFrame, settings: LaneSettings = LaneSettings()
) -> DataFrame:
    """Return one row per directed lane: its traffic, overall course, length, width, ``centre_line`` and ``junctions``.

    The width covers about 95% of the traffic. A transit is a continuous run along the lane of at least half of
    ``min_length_km``. Each junction holds the other lane's id and the position where the two meet. Legs with identical
    endpoints are treated as replays: they count as traffic but are deduplicated for lane detection.
    """
    hops = with_hops(tracks.select(*REPORT_KEY), settings.rules)
    legs = materialize(
        hops.filter("is_leg AND distance_from_prev_km > 0").select(
            "mmsi", "report_time", *_LEG_COLUMNS
        )
    )
    flows = materialize(_aggregate_flows(legs.select(*_LEG_COLUMNS).distinct()))
    stations = materialize(
        _trace_lanes(materialize(_find_centerline_stations(flows, settings)), settings)
    )

    point = record(latitude="latitude", longitude="longitude", width_km="width_km")
    heading = Vector.towards("course")
    geometries = stations.groupBy("lane_id").agg(
        _bearing(Vector(F.sum(heading.x), F.sum(heading.y))).alias("course"),
        first("length_km").alias("length_km"),
        median("width_km").alias("width_km"),
        sort_array(collect_list(record(number="number", place=point)))["place"].alias(
            "centre_line"
        ),
    )
    return (
        _aggregate_lane_traffic(legs, flows, stations, settings)
        .join(geometries, "lane_id")
        .join(_find_junctions(stations, settings), "lane_id", "left")
        .withColumn("junctions", coalesce("junctions", array()))
    )


def _bearing(direction: Vector) -> Column:
    return pmod(F.degrees(atan2(direction.x, direction.y)), lit(360.0))


def _offset_km(start: tuple[Column, Column], end: tuple[Column, Column]) -> Vector:
    """Return the east/north offset in kilometres between two nearby (latitude, longitude) points."""
    east = wrap_longitude(end[1] - start[1]) * cos(radians((start[0] + end[0]) / 2))
    return Vector(east, end[0] - start[0]) * KM_PER_DEGREE


def _place(suffix: str = "") -> tuple[Column, Column]:
    return col(f"latitude{suffix}"), col(f"longitude{suffix}")


def _grid_cell(cell_km: float) -> tuple[Column, tuple[Column, Column]]:
    """Return the id and centre of a row's grid cell, about ``cell_km`` wide. No cell crosses the antimeridian."""
    degrees = cell_km / KM_PER_DEGREE
    band = floor(col("latitude") / degrees)
    n_cols = greatest(
        floor(cos(radians((band + 0.5) * degrees)) * (360 / degrees)), lit(1)
    )
    column = floor((col("longitude") + 180) / 360 * n_cols)
    return band * math.ceil(360 / degrees + 1) + column, (
        (band + 0.5) * degrees,
        (column + 0.5) / n_cols * 360 - 180,
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    # Round off floating-point noise from summation order, so that ties between flows break deterministically.
    return F.round(try_divide(F.sum(value * weight), F.sum(weight)), 9)


def _sample_legs(legs: DataFrame) -> DataFrame:
    """Sample points along each leg, at most half a cell apart, with ``course``, ``flow_id`` and the ``km`` each covers."""
    start = (col("prev_latitude"), col("prev_longitude"))
    end = _place()
    step = _offset_km(start, end)
    fraction = (col("part") - 0.5) / col("parts")
    return (
        legs.withColumns(
            {"course": _bearing(step), "parts": floor(step.length() * 2 / _FLOW_KM) + 1}
        )
        .withColumn("km", step.length() / col("parts"))
        .withColumn("part", explode(sequence(lit(1), "parts")))
        .withColumns(
            {
                "latitude": start[0] + (end[0] - start[0]) * fraction,
                "longitude": wrap_longitude(
                    start[1] + wrap_longitude(end[1] - start[1]) * fraction
                ),
            }
        )
        .withColumn(
            "flow_id",
            _grid_cell(_FLOW_KM)[0] * 360 + floor(col("course") / _FLOW_DEGREES),
        )
    )


def _aggregate_flows(legs: DataFrame) -> DataFrame:
    """Aggregate legs by grid cell and course bin into total ``km``, mean position and course, and cross-track variance."""
    km = col("km")
    across = _offset_km(_grid_cell(_FLOW_KM)[1], _place()).dot(
        Vector.towards("course").turned_right()
    )
    return (
        _sample_legs(legs)
        .groupBy("flow_id")
        .agg(
            F.round(F.sum(km), 9).alias("km"),
            *(
                _weighted_mean(col(name), km).alias(name)
                for name in ("latitude", "longitude", "course")
            ),
            (_weighted_mean(across**2, km) - _weighted_mean(across, km) ** 2).alias(
                "variance"
            ),
        )
        .filter(km > 0)
    )


def _join_nearby(left: DataFrame, right: DataFrame, max_km: float) -> DataFrame:
    """Join ``left`` to the ``right`` rows (columns suffixed ``_other``) within ``max_km``, and add their ``offset``."""
    grid = GlobeGrid(Reach(0, 1000 * max_km), reaches_wide=2)
    dummy_time = timestamp_seconds(lit(0))
    left_cells = grid.home_cells(left.withColumn("report_time", dummy_time)).drop(
        "report_time"
    )
    right_cells = grid.reached_cells(right.withColumn("report_time", dummy_time)).drop(
        "report_time"
    )
    # These joins are small in bytes but compute-heavy, so pin the partition count to preserve parallelism.
    partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = left_cells.repartition(partitions, CELL).join(
        add_column_suffix(right_cells, "other", but=[CELL]).hint("merge"), CELL
    )
    pairs = pairs.withColumns(_offset_km(_place(), _place("_other")).columns("offset"))
    return pairs.withColumn("gap_km", Vector.named("offset").length()).filter(
        col("gap_km") <= max_km
    )


def _join_aligned(
    left: DataFrame, right: DataFrame, max_km: float, max_degrees: float
) -> DataFrame:
    """Return :func:`_join_nearby` pairs whose course difference (``turn``) is at most ``max_degrees``.

    The ``along`` and ``across`` offsets are relative to the left row's course.
    """
    heading = Vector.towards("course")
    offset = Vector.named("offset")
    pairs = _join_nearby(left, right, max_km).withColumn(
        "turn", wrap_longitude(col("course_other") - col("course"))
    )
    aligned = pairs.filter(F.abs("turn") <= max_degrees)
    return aligned.withColumns(
        {"along": offset.dot(heading), "across": offset.dot(heading.turned_right())}
    )


def _find_centerline_stations(flows: DataFrame, settings: LaneSettings) -> DataFrame:
    """Select the locally strongest flows, shift each to the centre of its traffic and estimate its ``width_km``."""
    along = col("along")
    across = col("across")
    turn = col("turn")
    # Triangular along-track kernel, normalised so that a vessel passing through has a total weight of one.
    weight = col("km_other") * (1 - F.abs(along) / _WINDOW_KM) / _WINDOW_KM
    centrality = (1 - (across / settings.half_width_km) ** 2) * (
        1 - (turn / _WINDOW_DEGREES) ** 2
    )
    scored = (
        _join_aligned(
            flows,
            flows,
            math.hypot(_WINDOW_KM, settings.half_width_km),
            _WINDOW_DEGREES,
        )
        .filter((F.abs(along) < _WINDOW_KM) & (F.abs(across) <= settings.half_width_km))
        .groupBy(CELL, "flow_id", "latitude", "longitude", "course")
        .agg(
            F.sum(weight).alias("passages"),
            F.round(F.sum(weight * centrality), 6).alias("strength"),
            _weighted_mean(across, weight).alias("shift"),
            _weighted_mean(turn, weight).alias("veer"),
            _weighted_mean(across**2 + col("variance_other"), weight).alias(
                "mean_square"
            ),
        )
        .withColumn("region", _grid_cell(_NEIGHBOURHOOD_KM / 4)[0])
        .join(_estimate_background_passages(flows, settings), "region")
        .filter(
            col("passages")
            >= settings.min_passages + settings.contrast * col("by_chance")
        )
    )
    candidates = materialize(scored.drop(CELL))

    # Non-maximum suppression: a flow competes with those beside it or on another course.
    # Flows directly ahead or behind are exempt because they are the adjacent stations.
    competes = (
        F.abs(along) <= F.abs(across) + _WINDOW_KM * F.abs(turn) / _WINDOW_DEGREES
    )
    is_stronger = record(a="strength_other", b="flow_id_other") > record(
        a="strength", b="flow_id"
    )
    suppressed = _join_aligned(
        candidates, candidates, 1.5 * settings.half_width_km, _PARALLEL_DEGREES
    ).filter(competes & is_stronger)
    lateral_shift = Vector.towards("course").turned_right() * (
        col("shift") / KM_PER_DEGREE
    )
    return candidates.join(
        suppressed.select("flow_id").distinct(), "flow_id", "left_anti"
    ).select(
        col("flow_id").alias("station"),
        (col("latitude") + lateral_shift.y).alias("latitude"),
        wrap_longitude(
            col("longitude") + lateral_shift.x / cos(radians("latitude"))
        ).alias("longitude"),
        pmod(col("course") + col("veer"), lit(360.0)).alias("course"),
        (4 * sqrt(greatest(col("mean_square") - col("shift") ** 2, lit(0.0)))).alias(
            "width_km"
        ),
    )


def _estimate_background_passages(
    flows: DataFrame, settings: LaneSettings
) -> DataFrame:
    """Estimate, per ``region``, the passages expected in a flow's window if the surrounding traffic were uniform."""
    cell_id, (latitude, longitude) = _grid_cell(_NEIGHBOURHOOD_KM / 4)
    regions = flows.groupBy(
        cell_id.alias("region"),
        latitude.alias("latitude"),
        longitude.alias("longitude"),
    )
    regions = regions.agg(F.sum("km").alias("km"))
    window_share = (
        2
        * settings.half_width_km
        * (_WINDOW_DEGREES / 180)
        / (math.pi * _NEIGHBOURHOOD_KM**2)
    )
    neighbours = _join_nearby(regions, regions, _NEIGHBOURHOOD_KM).groupBy("region")
    # Use the median across regions so that one busy ferry route does not mask the lanes that cross it.
    return neighbours.agg(
        (median("km_other") * count("*") * window_share).alias("by_chance")
    )


def _link_stations(stations: DataFrame, settings: LaneSettings) -> DataFrame:
    """Greedily match each station to its ``next``, if any, lowest cost first, until no candidate links remain."""
    turn = F.abs("turn")
    is_ahead = (
        Vector.named("offset").dot(Vector.towards(col("course") + col("turn") / 2)) > 0
    )
    cost = col("gap_km") + F.abs("across") + _RIGHT_ANGLE_KM * turn / 90
    candidates = (
        _join_aligned(stations, stations, settings.link_km, settings.max_turn_degrees)
        # Both segments overshoot slightly at a corner, so the next station may lie behind the current one.
        .filter(is_ahead | (turn > _PARALLEL_DEGREES)).select(
            "station", col("station_other").alias("next"), cost.alias("cost")
        )
    )
    # A station only has candidates within link_km, so these window partitions are small.
    windows = [Window.partitionBy(key) for key in ("station", "next")]
    sort_key = struct("cost", "station", "next")
    generations = ScratchGenerations()
    while True:
        flagged = candidates.withColumn(
            "taken",
            least(*(F.min(sort_key).over(window) for window in windows)) == sort_key,
        )
        is_blocked = greatest(
            *(F.max("taken").over(window) for window in windows)
        ) & ~col("taken")
        with generations.next():
            candidates = materialize(
                flagged.withColumn("blocked", is_blocked).filter("NOT blocked")
            )
        if candidates.filter("NOT taken").isEmpty():
            return candidates.select("station", "next")


def _trace_lanes(stations: DataFrame, settings: LaneSettings) -> DataFrame:
    """Group stations into lanes, add ``lane_id``, ``length_km`` and a sequence ``number``, and drop short lanes."""
    links = _link_stations(stations, settings)
    chains = (
        connected_components(links)
        .toDF("station", "chain")
        .join(stations.select("station", "course"), "station")
    )
    by_chain = chains.join(links, "station", "left").groupBy("chain")
    numbered = by_chain.applyInArrow(
        lambda chain: _order_chain_stations(chain, settings),
        "lane_id long, station long, number long",
    )
    lane_window = Window.partitionBy("lane_id")
    step_km = haversine_km(
        *(lag(axis).over(lane_window.orderBy("number")) for axis in _place()), *_place()
    )
    return (
        stations.join(numbered, "station")
        .withColumn("step_km", step_km)
        .withColumn("length_km", F.sum("step_km").over(lane_window))
        .withColumn(
            "is_end", col("number").isin(lit(0), F.max("number").over(lane_window))
        )
        .filter(col("length_km") >= settings.min_length_km)
    )


def _order_chain_stations(chain: pa.Table, settings: LaneSettings) -> pa.Table:
    """Order a chain's stations (about one per kilometre) and split it into lanes, each identified by its first station."""
    columns = chain.to_pydict()
    successors, course_by_id = (
        dict(zip(columns["station"], columns[name], strict=True))
        for name in ("next", "course")
    )
    # In a cycle every station has a predecessor, so start at the smallest id.
    ordered = [min(successors.keys() - successors.values() or successors)]
    while len(ordered) < len(successors):
        ordered.append(successors[ordered[-1]])

    courses = np.array([course_by_id[station] for station in ordered])
    lane_starts = [0]
    for i in range(1, len(ordered)):
        turns = (
            courses[max(lane_starts[-1], i - _TURN_STATIONS) : i] - courses[i] + 180
        ) % 360 - 180
        lane_starts.append(
            i if np.abs(turns).max() > settings.max_turn_degrees else lane_starts[-1]
        )
    sequence_numbers = np.arange(len(ordered)) - lane_starts
    return pa.table(
        {
            "lane_id": np.take(ordered, lane_starts),
            "station": ordered,
            "number": sequence_numbers,
        }
    )


def _aggregate_lane_traffic(
    legs: DataFrame, flows: DataFrame, stations: DataFrame, settings: LaneSettings
) -> DataFrame:
    """Count ``transits`` and their distinct ``vessels`` per lane, assigning each flow to its nearest aligned station."""
    nearest_lane = min_by("lane_id_other", struct("gap_km", "station_other")).alias(
        "lane_id"
    )
    flow_lanes = (
        _join_aligned(flows, stations, settings.half_width_km, _PARALLEL_DEGREES)
        .groupBy("flow_id")
        .agg(nearest_lane)
    )
    leg_distances = (
        lookup_join(
            _sample_legs(legs).select("flow_id", "mmsi", "report_time", "km"),
            materialize(flow_lanes),
            ["flow_id"],
        )
        .groupBy("lane_id", "mmsi", "report_time")
        .agg(F.sum("km").alias("km"))
    )
    max_gap = settings.rules.max_gap_seconds
    runs = collapse_runs(
        leg_distances,
        ["lane_id", "mmsi"],
        "report_time",
        max_gap,
        {"km": (F.sum, "km")},
    )
    transit_mmsi = when(col("km") >= settings.min_length_km / 2, col("mmsi"))
    return runs.groupBy("lane_id").agg(
        count(transit_mmsi).alias("transits"),
        count_distinct(transit_mmsi).alias("vessels"),
    )


def _find_junctions(stations: DataFrame, settings: LaneSettings) -> DataFrame:
    """Find each lane's junctions: the closest point to another lane where the two cross or one ends on the other."""
    angle = angle_between("course", "course_other")
    is_crossing = (col("gap_km") <= _WINDOW_KM) & (angle >= _WINDOW_DEGREES)
    is_junction = (is_crossing | col("is_end") | col("is_end_other")) & (
        angle <= 180 - _WINDOW_DEGREES
    )
    junction = record(
        lane_id="lane_id_other",
        latitude=(col("latitude") + col("latitude_other")) / 2,
        longitude=mid_longitude(col("longitude"), col("longitude_other")),
    )
    return (
        _join_nearby(stations, stations, settings.link_km)
        .filter(is_junction & (col("lane_id") != col("lane_id_other")))
        .groupBy("lane_id", "lane_id_other")
        .agg(
            F.min(record(gap="gap_km", junction=junction))["junction"].alias("junction")
        )
        .groupBy("lane_id")
        .agg(sort_array(collect_list("junction")).alias("junctions"))
    )
