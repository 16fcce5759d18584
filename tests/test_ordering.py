"""Verify that time-bucketed operators match a single sequential pass over each key's rows."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.builders import at, create_dataframe, in_order, to_sorted_tuples
from wakeline.operators import ordering
from wakeline.sources import sizing
from wakeline.sources.scratch import materialize

SCHEMA = "key bigint, time timestamp, value bigint"
SECONDS_TO_NEXT_HOUR = 2097


def generate_time_series(seed, steps=(1, 1, 599, 600, 601, 1799, 3599, 3600, 40_000)):
    """Generate sorted (key, second, value) rows on, near and far from time bucket boundaries."""
    rng = random.Random(seed)
    rows = []
    for key, length in enumerate((1, 2, 40, 300)):
        second = SECONDS_TO_NEXT_HOUR - 2
        for _ in range(length):
            second += rng.choice(steps)
            rows.append((key, second, rng.choice([1, 1, 1, 2, 3])))
    return sorted(rows)


def table(spark, rows, schema=SCHEMA):
    return create_dataframe(
        spark, schema, [(key, at(second), value) for key, second, value in rows]
    ).repartition(3)


def tracks(rows):
    return [list(track) for _, track in groupby(rows, key=lambda row: row[0])]


def test_with_previous_spans_bucket_boundaries_and_gaps(spark):
    rows = generate_time_series(1, steps=(0, 1, 3599, 3600, 40_000))
    result_df = ordering.with_previous(table(spark, rows), ["key"], ["time", "value"])
    expected = [
        (*row, *previous[1:])
        for track in tracks(rows)
        for previous, row in zip([(None,) * 3, *track], track)
    ]
    flattened_df = result_df.select(
        "key", "time", "value", "previous.time", "previous.value"
    ).toDF(*"abcde")
    assert to_sorted_tuples(flattened_df) == in_order(expected)


def test_ordinals_are_consecutive_per_key(spark, scattered_tasks):
    rows = generate_time_series(2)
    expected = [
        (*row, ordinal) for track in tracks(rows) for ordinal, row in enumerate(track)
    ]
    assert (
        to_sorted_tuples(ordering.with_ordinal(table(spark, rows), ["key"], ["time"]))
        == expected
    )


def test_asof_join_selects_latest_fact_and_breaks_ties_by_max_value(spark):
    events, facts = generate_time_series(3), generate_time_series(
        4, steps=(0, 0, 1, 600, 90_000)
    )
    facts += events[::7]
    joined_df = ordering.asof_join(
        table(spark, events),
        table(spark, facts, "key bigint, since timestamp, fact bigint"),
        ["key"],
        "time",
        "since",
    )

    def get_latest_fact(key, second):
        return max(
            (fact[1:] for fact in facts if fact[0] == key and fact[1] <= second),
            default=(None, None),
        )

    assert to_sorted_tuples(joined_df) == [
        (*event, *get_latest_fact(*event[:2])) for event in events
    ]


@pytest.mark.parametrize("seconds", [0, 600, 9000])
def test_counts_around_events(spark, seconds):
    rows = generate_time_series(5)
    events = sorted(generate_time_series(6) + rows[::3] + [(99, 0, 0)])
    input_dfs = table(spark, events), table(spark, rows)
    counts_df = ordering.with_counts_around(
        *input_dfs, ["key"], "time", "time", seconds
    )

    def count_in_window(key, second):
        offsets = [
            row[1] - second
            for row in rows
            if row[0] == key and abs(row[1] - second) <= seconds
        ]
        return (
            len(offsets),
            sum(offset < 0 for offset in offsets),
            sum(offset > 0 for offset in offsets),
        )

    assert to_sorted_tuples(counts_df) == [
        (*event, *count_in_window(*event[:2])) for event in events
    ]


def test_sliding_aggregates_support_preceding_and_following_frames(spark):
    rows = generate_time_series(7)
    frames = {"behind": (-1800, 0), "ahead": (600, 3600)}
    aggregates = {name: (F.sum("value"), *frame) for name, frame in frames.items()}
    result_df = ordering.with_sliding_aggregates(
        table(spark, rows), ["key"], "time", aggregates
    )

    def sum_in_window(key, second, low, high):
        return (
            sum(
                row[2]
                for row in rows
                if row[0] == key and low <= row[1] - second <= high
            )
            or None
        )

    assert to_sorted_tuples(result_df) == [
        (*row, *(sum_in_window(*row[:2], *frame) for frame in frames.values()))
        for row in rows
    ]


def reference_runs(track, max_gap, by_value):
    runs = [[track[0]]]
    for previous, row in zip(track, track[1:]):
        if (max_gap is not None and row[1] - previous[1] > max_gap) or (
            by_value and row[2] != previous[2]
        ):
            runs.append([])
        runs[-1].append(row)
    return runs


@pytest.mark.parametrize(
    ("max_gap", "by_value"), [(600, False), (9000, False), (1800, True), (None, True)]
)
def test_runs_are_merged_across_time_buckets(spark, max_gap, by_value):
    if by_value:
        rows = [
            (key, second, None if value == 3 else value)
            for key, second, value in generate_time_series(8)
        ]
    else:
        rows = generate_time_series(9, steps=(0, 0, 1, 300, 600, 601, 3600, 40_000))
    state_columns = ["value"] if by_value else []
    runs_df = ordering.collapse_runs(
        table(spark, rows),
        ["key"],
        "time",
        max_gap,
        {"rows": (F.sum, 1)},
        state_columns,
    )

    expected = []
    for track in tracks(rows):
        runs = reference_runs(track, max_gap, by_value)
        next_starts = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (*run[0][:2], run[-1][1], len(run), next_start)
            for run, next_start in zip(runs, next_starts)
        ]
    assert (
        to_sorted_tuples(
            runs_df, "key", "start_time", "end_time", "rows", "next_start_time"
        )
        == expected
    )


@pytest.mark.parametrize("tasks", [16, 64])
def test_collapse_runs_balances_partitions_for_single_row_runs(
    spark, monkeypatch, tasks
):
    rows = [(key, 600 * step, step % 2) for key in range(1000) for step in range(12)]
    materialized_df = materialize(table(spark, rows))
    monkeypatch.setattr(
        sizing,
        "SUMMARY_TASK_BYTES",
        sizing.get_input_size_bytes(materialized_df) / tasks,
    )
    runs_df = ordering.collapse_runs(
        materialized_df, ["key"], "time", None, {}, ["value"]
    )
    actual = to_sorted_tuples(
        runs_df.select("key", "start_time", "value", spark_partition_id().alias("task"))
    )
    assert [run[:3] for run in actual] == rows
    assert max(Counter(run[3] for run in actual).values()) < 2 * len(rows) / tasks


def test_adds_run_start_time_to_each_row(spark):
    rows = generate_time_series(10)
    expected = [
        (*row, run[0][1])
        for track in tracks(rows)
        for run in reference_runs(track, 1800, False)
        for row in run
    ]
    assert (
        to_sorted_tuples(
            ordering.with_run_start(table(spark, rows), ["key"], "time", 1800)
        )
        == expected
    )
