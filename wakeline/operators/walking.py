"""Exact, stateful processing of vessel tracks, with long tracks split across tasks to avoid skew.

Some processors compute each row from the results for earlier rows, which window functions cannot express. Short
tracks are processed whole, many at a time. Long tracks are split into bounded segments (the ``piece`` column), which
are first processed in parallel from an empty state. Each segment is then re-evaluated from its predecessor's exit
states until the states form a consistent chain from the start of the track. State rarely depends on much earlier
rows, so this usually converges in two or three passes; the result never depends on a speculative state. Spark sorts
the rows, and Python receives them one chunk at a time, regardless of track or segment length.
"""

import json
import math
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count, groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
    zeroifnull,
)

from wakeline.operators.joins import lookup_join
from wakeline.operators.ordering import with_ordinal
from wakeline.sources.scratch import ScratchGenerations, materialize
from wakeline.sources.sizing import repartition_for_sorting
from wakeline.sources.tables import create_empty_table

PIECE_ROWS = 500_000
# Maximum rows per processor call. A processor's working arrays use many times the memory of its input.
CHUNK_ROWS = 50_000

# State carried between rows: any value that round-trips through JSON. A track's initial state is None.
State = Any
# Equal-length columns keyed by name: ``mmsi``, the epoch ``second``, and a processor's inputs or outputs.
ColumnBatch = dict[str, np.ndarray]

_PIECE = ("mmsi", "piece")
_ENTRIES = "mmsi bigint, piece bigint, entry string"
_TRIALS = f"{_ENTRIES}, exit string, attempt bigint"


class TrackProcessor(ABC):
    """Base class for processing each vessel's rows in order while maintaining a small state."""

    # Input column names and output schema, excluding ``mmsi`` and ``second``. Input rows must be distinct.
    inputs: tuple[str, ...]
    outputs: str

    @abstractmethod
    def walk(self, state: State, rows: ColumnBatch) -> tuple[ColumnBatch, State]:
        """Process sorted ``rows`` from the first vessel's ``state``; return the output and the last vessel's state."""

    def foresee(
        self, entry: State, transitions: list[tuple[State, State]]
    ) -> tuple[State, bool]:
        """Predict a segment's exit state from ``entry``, and return it with a flag for whether it is certain.

        ``transitions`` holds the (entry, exit) state pairs from the segment's previous trials, latest first.
        """
        return next(
            ((end, True) for start, end in transitions if start == entry),
            (transitions[0][1], False),
        )


def process_tracks(rows: DataFrame, processor: TrackProcessor) -> DataFrame:
    """Return ``mmsi``, ``report_time`` and the ``processor`` outputs, as if each track were processed sequentially."""
    rows = materialize(
        rows.select(
            "mmsi", unix_seconds("report_time").alias("second"), *processor.inputs
        )
    )
    schema = f"mmsi bigint, second bigint, {processor.outputs}"
    track_sizes = rows.groupBy("mmsi").count()
    (max_track_size,) = track_sizes.agg(zeroifnull(F.max("count"))).first()

    def process_short_tracks(tracks: DataFrame) -> DataFrame:
        sorted_rows = repartition_for_sorting(tracks, "mmsi").sortWithinPartitions(
            "mmsi", "second", *processor.inputs
        )
        return sorted_rows.mapInArrow(
            lambda batches: _process_whole_tracks(batches, processor), schema
        )

    def process_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, entries, chunks in _iter_segments(batches, processor):
            state = json.loads(entries[0]) if entries else None
            for chunk in chunks:
                output, state = processor.walk(state, chunk)
                yield pa.record_batch(output)

    if max_track_size <= PIECE_ROWS:
        result = process_short_tracks(rows)
    else:
        skewed_keys = materialize(track_sizes.filter(col("count") > PIECE_ROWS))
        numbered = with_ordinal(
            lookup_join(rows, skewed_keys, ["mmsi"], "left_semi"),
            ["mmsi"],
            ["second", *processor.inputs],
        )
        segments = materialize(
            numbered.select(
                *rows.columns, floor(col("ordinal") / PIECE_ROWS).alias("piece")
            )
        )
        result = _with_entry_states(
            segments, _resolve_entry_states(segments, processor), processor
        ).mapInArrow(process_segments, schema)
        result = result.union(
            process_short_tracks(lookup_join(rows, skewed_keys, ["mmsi"], "left_anti"))
        )
    return result.withColumn("second", timestamp_seconds("second")).withColumnRenamed(
        "second", "report_time"
    )


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], processor: TrackProcessor
) -> Iterator[ColumnBatch]:
    """Yield the processor's input in chunks of ``CHUNK_ROWS`` rows. The last chunk may be smaller."""

    def to_column_batch(table: pa.Table) -> ColumnBatch:
        return {
            name: table[name].to_numpy()
            for name in ("mmsi", "second", *processor.inputs)
        }

    buffer = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        while table.num_rows >= CHUNK_ROWS:
            yield to_column_batch(table.slice(0, CHUNK_ROWS))
            table = table.slice(CHUNK_ROWS)
        buffer = table.to_batches() if table.num_rows else []
    if buffer:
        yield to_column_batch(pa.Table.from_batches(buffer))


def _process_whole_tracks(
    batches: Iterator[pa.RecordBatch], processor: TrackProcessor
) -> Iterator[pa.RecordBatch]:
    """Process complete, sorted tracks, carrying state over when a track spans chunks."""
    prev_mmsi, state = None, None
    for chunk in _iter_chunks(batches, processor):
        output, state = processor.walk(
            state if chunk["mmsi"][0] == prev_mmsi else None, chunk
        )
        prev_mmsi = chunk["mmsi"][-1]
        yield pa.record_batch(output)


def _with_entry_states(
    segments: DataFrame, entries: DataFrame, processor: TrackProcessor
) -> DataFrame:
    """Partition and sort by segment, prepending one header row (null ``second``) for each of its ``entries``."""
    with_headers = segments.unionByName(
        entries.select(*_PIECE, "entry"), allowMissingColumns=True
    )
    return repartition_for_sorting(with_headers, *_PIECE).sortWithinPartitions(
        *_PIECE, "second", *processor.inputs
    )


def _iter_segments(
    batches: Iterator[pa.RecordBatch], processor: TrackProcessor
) -> Iterator[tuple[dict, list[str], Iterator[ColumnBatch]]]:
    """Yield the key, entry states and row chunks of each segment in a partition from :func:`_with_entry_states`."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            labels = np.stack(
                [
                    *(batch[name] for name in _PIECE),
                    batch["entry"].is_valid().cast(pa.int64()),
                ]
            )
            boundaries = 1 + np.flatnonzero(
                (labels[:, 1:] != labels[:, :-1]).any(axis=0)
            )
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries.tolist(), len(batch)])
            )

    for key, segment_batches in groupby(
        split_batches(), lambda b: {name: b[name][0].as_py() for name in _PIECE}
    ):
        entries = []
        for segment_batch in segment_batches:
            if segment_batch["entry"].null_count:
                yield key, entries, _iter_chunks(
                    chain([segment_batch], segment_batches), processor
                )
                break
            entries += segment_batch["entry"].to_pylist()


def _resolve_entry_states(segments: DataFrame, processor: TrackProcessor) -> DataFrame:
    """Resolve the exact entry state of every segment after a track's first. Only states are collected per vessel."""
    predecessors = (
        segments.filter(col("piece") > 0)
        .select("mmsi", (col("piece") - 1).alias("piece"))
        .distinct()
    )
    pending = predecessors.withColumn("entry", lit(json.dumps(None)))
    trials = create_empty_table(segments.sparkSession, _TRIALS)
    generations = ScratchGenerations()
    for attempt in count():
        with generations.next():
            trials = materialize(
                trials.union(
                    _evaluate_entry_states(segments, pending, processor, attempt)
                )
            )
            entry_states = materialize(
                trials.groupBy("mmsi").applyInArrow(
                    lambda group: _chain_trial_states(group, processor),
                    f"{_ENTRIES}, settled boolean",
                )
            )
        pending = entry_states.filter(~col("settled"))
        if pending.isEmpty():
            return entry_states


def _evaluate_entry_states(
    segments: DataFrame, pending: DataFrame, processor: TrackProcessor, attempt: int
) -> DataFrame:
    """Process segments from each ``pending`` entry state, recording exit states and discarding the output rows."""

    def compute_exit_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, entries, chunks in _iter_segments(batches, processor):
            states = {entry: json.loads(entry) for entry in entries}
            for chunk in chunks:
                states = {
                    entry: processor.walk(state, chunk)[1]
                    for entry, state in states.items()
                }
            yield pa.RecordBatch.from_pylist(
                [
                    key
                    | {"entry": entry, "exit": json.dumps(state), "attempt": attempt}
                    for entry, state in states.items()
                ]
            )

    pending_segments = lookup_join(
        segments, pending.select(*_PIECE), _PIECE, "left_semi"
    )
    return _with_entry_states(pending_segments, pending, processor).mapInArrow(
        compute_exit_states, _TRIALS
    )


def _chain_trial_states(trials: pa.Table, processor: TrackProcessor) -> pa.Table:
    """Return a vessel's resolved entry states if its trials form a complete chain, or else the states to try next."""
    history = defaultdict(list)
    for trial in trials.sort_by(
        [("piece", "ascending"), ("attempt", "descending")]
    ).to_pylist():
        history[trial["piece"]].append(
            (json.loads(trial["entry"]), json.loads(trial["exit"]))
        )

    entry_states, pending, state = set(), set(), None
    for segment, transitions in history.items():
        exit_state, is_certain = processor.foresee(state, transitions)
        if not is_certain:
            pending.add((segment, json.dumps(state)))
        entry_states.add((segment + 1, json.dumps(exit_state)))
        state = exit_state

    if pending:
        # If a prediction was wrong, the correct entry state is most likely another of the predecessor's exit states.
        candidates = (
            (segment + 1, exit_state)
            for segment in history
            if segment + 1 in history
            for _, exit_state in history[segment]
        )
        pending |= {
            (segment, json.dumps(entry))
            for segment, entry in candidates
            if not processor.foresee(entry, history[segment])[1]
        }
    common_fields = {"mmsi": trials["mmsi"][0].as_py(), "settled": not pending}
    return pa.Table.from_pylist(
        [
            common_fields | {"piece": segment, "entry": entry}
            for segment, entry in pending or entry_states
        ]
    )
