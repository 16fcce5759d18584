"""Distributed Douglas-Peucker simplification for tracks of any length.

The algorithm splits a track section at the point farthest from its chord, then processes each part independently.
Long sections are split with Spark aggregations until they are small enough to simplify within a single task.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from wakeline.functions.geo import to_micrometers
from wakeline.functions.plane import Vector, to_plane_km
from wakeline.operators.joins import lookup_join
from wakeline.operators.ordering import with_run_start
from wakeline.schemas import REPORT_KEY
from wakeline.settings import Circle, TrackRules
from wakeline.sources.scratch import ScratchGenerations, materialize

SECTION_ROWS = 200_000

# A section's id is the timestamp of its first point, in epoch seconds.
_SECTION = ("section", "mmsi")


def simplify_tracks(
    tracks: DataFrame,
    origin: Circle = Circle(),
    rules: TrackRules = TrackRules(),
    tolerance_meters: float = 50.0,
) -> DataFrame:
    """Simplify each continuous run of a track to within ``tolerance_meters``, tagging its points with ``run_start``.

    Distances are measured to the segment between two retained points and compared at micrometre precision. Ties are
    broken by earliest timestamp.
    """
    position = to_plane_km(origin) * 1000
    tolerance = round(tolerance_meters * 1e6)
    points = materialize(
        with_run_start(
            tracks.select(*REPORT_KEY), ["mmsi"], "report_time", rules.max_gap_seconds
        ).select(
            "mmsi",
            unix_seconds("report_time").alias("second"),
            unix_seconds("run_start").alias("run"),
            unix_seconds("run_start").alias("section"),
            "latitude",
            "longitude",
            position.x.alias("x"),
            position.y.alias("y"),
        )
    )

    short_sections = []
    generations = ScratchGenerations()
    while not (chords := _get_long_section_chords(points)).isEmpty():
        chords = materialize(chords)
        short_sections.append(
            materialize(lookup_join(points, chords, _SECTION, "left_anti"))
        )
        with generations.next():
            points = materialize(_split(points, chords, tolerance))

    # A split point is duplicated across adjacent sections; keep the copy that ends the earlier one.
    is_duplicate = (col("second") == col("section")) & (col("section") != col("run"))
    return (
        reduce(DataFrame.unionByName, short_sections, points)
        .repartition(*_SECTION)
        .sortWithinPartitions(*_SECTION, "second")
        .mapInArrow(partial(_simplify_batches, tolerance=tolerance), points.schema)
        .filter(~is_duplicate)
        .withColumns(
            {
                "report_time": timestamp_seconds("second"),
                "run_start": timestamp_seconds("run"),
            }
        )
        .select("mmsi", "report_time", "run_start", "latitude", "longitude")
    )


def _get_long_section_chords(points: DataFrame) -> DataFrame:
    start_coords = (min_by(axis, "second").alias(f"start_{axis}") for axis in "xy")
    end_coords = (max_by(axis, "second").alias(f"end_{axis}") for axis in "xy")
    chords = points.groupBy(*_SECTION).agg(
        count("*").alias("size"),
        F.max("second").alias("last"),
        *start_coords,
        *end_coords,
    )
    return chords.filter(col("size") > SECTION_ROWS)


def _split(points: DataFrame, chords: DataFrame, tolerance: int) -> DataFrame:
    """Split each section in ``chords`` at its farthest point, or keep only its endpoints if within ``tolerance``."""
    chord = Vector.named("end") - Vector.named("start")
    offset = Vector.of("x", "y") - Vector.named("start")
    projection = least(
        greatest(try_divide(offset.dot(chord), chord.dot(chord)), lit(0.0)), lit(1.0)
    )
    distance = to_micrometers((offset - chord * projection).length())
    split_points = materialize(
        lookup_join(points, chords, _SECTION)
        .groupBy(*_SECTION, "last")
        .agg(
            F.min(when(distance > tolerance, struct(-distance, "second")))[
                "second"
            ].alias("split")
        )
    )

    second = col("second")
    section = col("section")
    split = col("split")
    section_ids = (
        when(second == split, array(section, split))
        .when(second > split, array(split))
        .when(
            (second < split) | (second == section) | (second == col("last")),
            array(section),
        )
    )
    return (
        lookup_join(points, split_points, _SECTION)
        .withColumn("section", explode(section_ids))
        .select(*points.columns)
    )


def _simplify_batches(
    batches: Iterator[pa.RecordBatch], tolerance: int
) -> Iterator[pa.RecordBatch]:
    """Simplify sorted sections batch by batch, buffering only the section that may continue in the next batch."""
    buffer = []
    for batch in batches:
        section_starts = np.flatnonzero(_is_section_start(batch))
        if section_starts.size:
            yield _simplify_sections(
                pa.concat_batches([*buffer, batch.slice(0, section_starts[-1])]),
                tolerance,
            )
            buffer = []
            batch = batch.slice(section_starts[-1])
        buffer.append(batch)
    if buffer:
        yield _simplify_sections(pa.concat_batches(buffer), tolerance)


def _is_section_start(points: pa.RecordBatch) -> np.ndarray:
    return points["second"].to_numpy() == points["section"].to_numpy()


def _simplify_sections(sections: pa.RecordBatch, tolerance: int) -> pa.RecordBatch:
    """Run vectorized Douglas-Peucker on complete sections. Each pass processes all spans between retained points."""
    x = sections["x"].to_numpy()
    y = sections["y"].to_numpy()
    keep_mask = _is_section_start(sections)
    keep_mask |= np.roll(keep_mask, -1)
    candidates = np.flatnonzero(~keep_mask)
    while candidates.size:
        anchors = np.flatnonzero(keep_mask)
        span_ids = np.searchsorted(anchors, candidates)
        start_idx = anchors[span_ids - 1]
        end_idx = anchors[span_ids]
        chord_x = x[end_idx] - x[start_idx]
        chord_y = y[end_idx] - y[start_idx]
        dx = x[candidates] - x[start_idx]
        dy = y[candidates] - y[start_idx]
        chord_length_sq = np.maximum(
            chord_x * chord_x + chord_y * chord_y, np.finfo(float).tiny
        )
        projection = ((dx * chord_x + dy * chord_y) / chord_length_sq).clip(0.0, 1.0)
        distance = np.floor(
            np.sqrt((dx - chord_x * projection) ** 2 + (dy - chord_y * projection) ** 2)
            * 1e6
            + 0.5
        )

        max_distance = np.zeros(anchors.size)
        np.maximum.at(max_distance, span_ids, distance)
        needs_split = max_distance[span_ids] > tolerance
        farthest_idx = np.flatnonzero(
            needs_split & (distance == max_distance[span_ids])
        )
        keep_mask[
            candidates[
                farthest_idx[np.unique(span_ids[farthest_idx], return_index=True)[1]]
            ]
        ] = True
        candidates = candidates[needs_split & ~keep_mask[candidates]]
    return sections.filter(keep_mask)
