"""Skew-resistant window operations over each key's time-ordered rows.

A window partitioned only by vessel fails when one vessel accounts for a third of the data. These operators
partition each key into hourly slices and carry state between slices through a summary of one or two rows each.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    lit,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from wakeline.functions.clock import elapsed_seconds, time_bucket
from wakeline.functions.columns import Operand, as_column, explode_cell_range
from wakeline.sources.scratch import materialize
from wakeline.sources.sizing import repartition_for_sorting, repartition_summary

SLICE_SECONDS = 3600

# An aggregate function that can merge its own partial results (sum, min or max), and its input value.
AggregateSpec = tuple[Callable[[Column | str], Column], Operand]


def time_slice(time_col: Column | str) -> Column:
    """Return the ID of the time slice that contains the timestamp."""
    return time_bucket(time_col, SLICE_SECONDS)


def _plan_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], by_size: bool
) -> tuple[DataFrame, Column]:
    """Return the DataFrame to slice and a slice ID expression that increases with ``order_by`` within each key.

    Hourly slices add no cost, but their size is bounded only if a key has few rows per second. Slicing ``by_size``
    materializes a range partitioning and works for any distinct rows, even if they all share one timestamp.
    """
    if not by_size:
        return df, time_slice(order_by[0])
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    return materialize(partitioned), col("_range")


def _repartition_by_slice(
    df: DataFrame, keys: Sequence[str], slice_id: Column
) -> DataFrame:
    # Partitioning by the expression, not by the helper column, lets consecutive operators share one shuffle.
    return repartition_for_sorting(df, slice_id, *keys).withColumn("_slice", slice_id)


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _compute_slice_carryover(
    df: DataFrame, keys: Sequence[str], slice_id: Column, value: Column
) -> DataFrame:
    """For each key and slice, return the maximum ``value`` of the latest preceding slice with a non-null value."""
    slice_maxima = df.groupBy(slice_id.alias("_slice"), *keys).agg(
        F.max(value).alias("_last")
    )
    carryover = last("_last", ignorenulls=True).over(_preceding_slices_window(keys))
    return repartition_summary(slice_maxima, keys, df).select(
        "_slice", *keys, carryover.alias("_inherited")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    tie_break: Sequence[Column] = (),
    slice_by_size: bool = False,
) -> DataFrame:
    """Add a ``previous`` struct with the ``columns`` of the key's preceding row, or null for its first row.

    Rows are ordered by ``columns``, the first of which is a timestamp, and then by ``tie_break``. The lookback is
    unbounded. Keys and timestamps must not be null. Set ``slice_by_size`` if one hour of a key's data may be too
    large for a single task.
    """
    source, slice_id = _plan_slices(df, keys, columns, slice_by_size)
    value = struct(*columns)
    slice_window = Window.partitionBy("_slice", *keys).orderBy(*columns, *tie_break)
    return (
        _repartition_by_slice(source, keys, slice_id)
        .withColumn("_preceding", lag(value).over(slice_window))
        .join(
            _compute_slice_carryover(source, keys, slice_id, value),
            ["_slice", *keys],
            "left",
        )
        .select(*df.columns, coalesce("_preceding", "_inherited").alias("previous"))
    )


def with_ordinal(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``ordinal``, the zero-based row number within each key. ``order_by`` must have no ties."""
    source, slice_id = _plan_slices(df, keys, order_by, by_size=True)
    counts = source.groupBy(slice_id.alias("_slice"), *keys).count()
    offsets = counts.select(
        "_slice",
        *keys,
        F.sum("count").over(_preceding_slices_window(keys)).alias("_offset"),
    )
    return (
        _repartition_by_slice(source, keys, slice_id)
        .withColumn(
            "_place",
            row_number().over(Window.partitionBy("_slice", *keys).orderBy(*order_by)),
        )
        .join(offsets, ["_slice", *keys])
        .select(
            *df.columns, (zeroifnull("_offset") + col("_place") - 1).alias("ordinal")
        )
    )


def asof_join(
    events: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    fact_time_col: str,
) -> DataFrame:
    """Left-join each event to the latest fact with the same key at or before the event time.

    Ties between facts with the same timestamp go to the greatest, comparing their other columns in order.
    """
    fact = struct(
        fact_time_col,
        *(name for name in facts.columns if name not in (*keys, fact_time_col)),
    )
    facts_by_time = facts.dropna(subset=[*keys, fact_time_col]).groupBy(
        *keys, col(fact_time_col).alias("_time")
    )
    timeline = events.withColumn("_time", col(event_time_col)).unionByName(
        facts_by_time.agg(F.max(fact).alias("_fact")), allowMissingColumns=True
    )
    slice_id = time_slice("_time")
    return (
        _repartition_by_slice(timeline, keys, slice_id)
        .withColumn(
            "_latest",
            F.max("_fact").over(Window.partitionBy("_slice", *keys).orderBy("_time")),
        )
        .filter(col("_fact").isNull())
        .join(
            _compute_slice_carryover(timeline, keys, slice_id, col("_fact")),
            ["_slice", *keys],
            "left",
        )
        .withColumn("_latest", coalesce("_latest", "_inherited"))
        .select(*events.columns, "_latest.*")
    )


def with_counts_around(
    events: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    row_time_col: str,
    seconds: int,
) -> DataFrame:
    """Count the ``rows`` with the same key within ``seconds`` of each event, without a join.

    Adds ``points`` (bounds inclusive), ``points_before`` and ``points_after`` (both excluding the event time).
    Events and rows are unioned and sorted by time, and each count is the difference of two running totals, so
    the work is linear regardless of how many event windows overlap.
    """
    unix_time = unix_seconds(row_time_col)
    row_markers = rows.select(
        *keys,
        unix_time.alias("_second"),
        explode_cell_range(
            unix_time - seconds, unix_time + seconds, SLICE_SECONDS
        ).alias("_slice"),
        lit(True).alias("_mark"),
    )
    probes = events.withColumns(
        {"_second": unix_seconds(event_time_col), "_slice": time_slice(event_time_col)}
    )
    slice_window = Window.partitionBy("_slice", *keys).orderBy("_second")

    def count_up_to(offset: int) -> Column:
        return count("_mark").over(
            slice_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    running_counts = {
        "_opened": count_up_to(-seconds - 1),
        "_before": count_up_to(-1),
        "_now": count_up_to(0),
        "_closed": count_up_to(seconds),
    }
    return (
        probes.unionByName(row_markers, allowMissingColumns=True)
        .withColumns(running_counts)
        .filter(col("_mark").isNull())
        .select(
            *events.columns,
            (col("_closed") - col("_opened")).alias("points"),
            (col("_before") - col("_opened")).alias("points_before"),
            (col("_closed") - col("_now")).alias("points_after"),
        )
    )


def with_sliding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, tuple[Column, int, int]],
) -> DataFrame:
    """Add per-key aggregates over a sliding time window around each row (bounds inclusive).

    Each value of ``aggregates`` is an aggregate expression and its bounds in seconds, such as
    ``(F.avg("sog"), -300, 0)``. Rows near a slice boundary are replicated to the slices whose windows include them.
    """
    unix_time = unix_seconds(time_col)
    offsets = [0, *(offset for _, *bounds in aggregates.values() for offset in bounds)]
    slice_window = Window.partitionBy("_slice", *keys).orderBy("_second")
    return (
        df.select("*", unix_time.alias("_second"))
        .withColumn(
            "_slice",
            explode_cell_range(
                unix_time - max(offsets), unix_time - min(offsets), SLICE_SECONDS
            ),
        )
        .withColumns(
            {
                name: agg.over(slice_window.rangeBetween(*bounds))
                for name, (agg, *bounds) in aggregates.items()
            }
        )
        .filter(col("_slice") == time_slice(time_col))
        .drop("_slice", "_second")
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap_seconds: Column | int | None,
    totals: Mapping[str, AggregateSpec],
    same: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each maximal run of a key's consecutive rows into one row (gaps and islands).

    A row continues the previous row's run if their ``same`` columns match (null-safe) and the time gap is at most
    ``max_gap_seconds``, if given. The result has the keys, ``same``, ``start_time``, ``end_time``, the ``totals``,
    and ``next_start_time``, which is null for a key's last run.

    Partial runs are first built within each slice. Only a slice's first and last run can cross a slice boundary,
    so only those two go to the key's shared window partition (null ``_lane``); the rest stay partitioned by slice.
    Sparse or frequently changing data yields nearly one run per row, so the partition count of this merge step
    also scales with the input size.
    """
    run_aggregates = [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        *(agg_func(name).alias(name) for name, (agg_func, _) in totals.items()),
        when(count("next_start_time") == count("*"), F.max("next_start_time")).alias(
            "next_start_time"
        ),
    ]
    single_row_runs = _repartition_by_slice(df, keys, time_slice(time_col)).select(
        "_slice",
        *keys,
        *same,
        col(time_col).alias("start_time"),
        col(time_col).alias("end_time"),
        lit(None).cast("timestamp").alias("next_start_time"),
        lit(max_gap_seconds).cast("bigint").alias("_max_gap"),
        *(as_column(value).alias(name) for name, (_, value) in totals.items()),
    )
    is_interior_run = (col("_run") > 1) & col("next_start_time").isNotNull()
    partial_runs = (
        _assign_run_ids(single_row_runs, ["_slice", *keys], same)
        .groupBy("_slice", *keys, "_run", *same)
        .agg(*run_aggregates, min_by("_max_gap", "start_time").alias("_max_gap"))
        .withColumn("_lane", when(is_interior_run, col("_slice")))
    )
    merge_keys = ["_lane", *keys]
    runs = (
        _assign_run_ids(
            repartition_summary(partial_runs, merge_keys, df), merge_keys, same
        )
        .groupBy(*merge_keys, "_run", *same)
        .agg(*run_aggregates)
    )
    return runs.drop("_lane", "_run")


def _assign_run_ids(
    partial_runs: DataFrame, partition_keys: Sequence[str], same: Sequence[str]
) -> DataFrame:
    """Assign one ``_run`` ID to consecutive parts of a run. A part with ``next_start_time`` set ends its run."""
    window = Window.partitionBy(*partition_keys).orderBy("start_time")
    gap = elapsed_seconds(lag("end_time").over(window), "start_time")
    continues_run = lag("next_start_time").over(window).isNull() & (
        gap <= coalesce("_max_gap", gap)
    )
    for name in same:
        continues_run &= lag(name).over(window).eqNullSafe(col(name))
    next_start = coalesce("next_start_time", lead("start_time").over(window))
    flagged = partial_runs.withColumns(
        {"_opens": when(continues_run, 0).otherwise(1), "next_start_time": next_start}
    )
    return flagged.withColumn("_run", F.sum("_opens").over(window))


def with_run_start(
    df: DataFrame, keys: Sequence[str], time_col: str, max_gap_seconds: int
) -> DataFrame:
    """Add ``run_start``: the time of the first row since the key's last gap of more than ``max_gap_seconds``."""
    runs = collapse_runs(df, keys, time_col, max_gap_seconds, totals={}).select(
        *keys,
        explode_cell_range(
            unix_seconds("start_time"), unix_seconds("end_time"), SLICE_SECONDS
        ).alias("_slice"),
        col("start_time").alias("run_start"),
        col("end_time").alias("_run_end"),
    )
    return (
        _repartition_by_slice(df, keys, time_slice(time_col))
        .join(runs, ["_slice", *keys])
        .filter(col(time_col).between(col("run_start"), col("_run_end")))
        .select(*df.columns, "run_start")
    )
