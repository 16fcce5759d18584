"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    unix_seconds,
    xxhash64,
    zeroifnull,
)

from wakeline.functions.clock import elapsed_seconds, time_bucket
from wakeline.functions.columns import explode_cell_range
from wakeline.sources.scratch import cached, materialize

# Maximum row count for a broadcast. For narrow rows, this is a few tens of megabytes.
BROADCAST_ROWS = 250_000
# Target rows per shard of a skewed key: low for many-to-many joins, high for lookups with about one match per row.
PAIRING_SHARD_ROWS = 1_000
LOOKUP_SHARD_ROWS = 1_000_000

_MIN_BUCKET_SECONDS = 60


def add_column_suffix(
    rows: DataFrame, suffix: str, but: Sequence[str] = ()
) -> DataFrame:
    """Append ``_<suffix>`` to every column name not listed in ``but``, to disambiguate a self-join."""
    return rows.toDF(
        *(name if name in but else f"{name}_{suffix}" for name in rows.columns)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. Triggers a count."""
    return df.count() <= BROADCAST_ROWS


def plan_broadcast_groups(df: DataFrame, column: str) -> list[list]:
    """Split the sorted values of a low-cardinality ``column`` into groups whose rows fit in a broadcast.

    A value that exceeds the broadcast limit by itself gets its own group.
    """
    counts = df.groupBy(column).count().toArrow().to_pydict()
    groups, remaining_capacity = [], 0
    for value, row_count in sorted(zip(counts[column], counts["count"], strict=True)):
        if row_count > remaining_capacity:
            groups.append([])
            remaining_capacity = BROADCAST_ROWS
        groups[-1].append(value)
        remaining_capacity -= row_count
    return groups


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], shard_rows: int
) -> DataFrame | None:
    """Return the keys with more than ``shard_rows`` rows and their ``_shards`` counts, or None if there are none."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_count = least(ceil(col("count") / shard_rows), lit(4 * num_partitions)).alias(
        "_shards"
    )
    skewed_keys = (
        rows.groupBy(*keys)
        .count()
        .filter(col("count") > shard_rows)
        .select(*keys, shard_count)
    )
    with cached(skewed_keys):
        num_skewed_keys = skewed_keys.count()
        if not num_skewed_keys:
            return None
        skewed_keys = materialize(skewed_keys)
    return broadcast(skewed_keys) if num_skewed_keys <= BROADCAST_ROWS else skewed_keys


def sharded_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    shard_rows: int | None = None,
) -> DataFrame:
    """Join on ``keys``, salting the keys that are skewed in ``left`` to spread them over several tasks.

    A skewed key's left rows are assigned to shards by hash and its right rows are replicated to every shard,
    so each pair is still produced exactly once. Adaptive query execution (AQE) cannot handle this many-to-many
    skew: it splits partitions by byte size, but a few megabytes in one cell already mean billions of comparisons.
    ``how`` must be ``inner`` or a left join type. ``left`` is read twice, so it should be cheap to compute.
    """
    skewed_keys = find_skewed_keys(left, keys, shard_rows or PAIRING_SHARD_ROWS)
    if skewed_keys is None:
        return left.join(right.hint("merge"), list(keys), how)
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_repartition(df: DataFrame, shard_id: Column) -> DataFrame:
        salted = (
            df.join(skewed_keys, list(keys), "left")
            .withColumn("_shard", shard_id)
            .drop("_shards")
        )
        # An explicit partition count stops AQE from coalescing the small but compute-heavy shards.
        return salted.repartition(num_partitions, *keys, "_shard")

    shard_count = coalesce("_shards", lit(1))
    salted_left = salt_and_repartition(left, pmod(xxhash64(*left.columns), shard_count))
    replicated_right = salt_and_repartition(
        right, explode(sequence(lit(0), shard_count - 1))
    )
    return salted_left.join(
        replicated_right.hint("merge"), [*keys, "_shard"], how
    ).drop("_shard")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    entries: DataFrame | None = None,
) -> DataFrame:
    """Join large or streaming ``facts`` to ``lookup``, broadcasting the lookup table if it is small enough.

    Otherwise, batch input uses a salted join and streaming input uses a plain join. If ``lookup`` has array
    columns, pass the ``entries`` they were collected from so that the size check counts those instead.
    """
    if fits_broadcast(lookup if entries is None else entries):
        return facts.join(broadcast(lookup), list(keys), how)
    if facts.isStreaming:
        return facts.join(lookup, list(keys), how)
    return sharded_join(facts, lookup, keys, how, LOOKUP_SHARD_ROWS)


def probe_join(rows: DataFrame, probes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join ``rows`` with a much smaller set of ``probes``, which may have duplicate join keys.

    Probes are broadcast only if they fit the limit and are not skewed, since a single task could otherwise have
    to match a hot key's rows against all of its probes. Every strategy computes ``rows`` only once.
    """
    key_counts = probes.groupBy(*keys).count()
    num_probes, max_per_key = key_counts.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    if max_per_key > PAIRING_SHARD_ROWS:
        return sharded_join(probes, rows, keys)
    if num_probes > BROADCAST_ROWS:
        return sharded_join(materialize(rows), probes, keys)
    return rows.join(broadcast(probes), list(keys))


def interval_join(
    events: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    row_time_col: str,
    seconds: int,
) -> DataFrame:
    """Join each event to the rows with the same key within ``seconds`` of it (inclusive).

    The join key includes a time bucket, so an event is never compared with the full history of a hot key. Only
    the events are replicated, into the buckets (at most two) that their window overlaps.
    """
    probes, bucketed = _add_time_buckets(
        events, rows, event_time_col, row_time_col, seconds
    )
    joined = probe_join(bucketed, probes, ["_bucket", *keys])
    return joined.filter(
        F.abs(elapsed_seconds(event_time_col, row_time_col)) <= seconds
    ).drop("_bucket")


def prefilter_by_interval(
    events: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    row_time_col: str,
    seconds: int,
) -> DataFrame:
    """Return a cheap superset of the ``rows`` within ``seconds`` of a same-key event, without duplicating rows."""
    probes, bucketed = _add_time_buckets(
        events, rows, event_time_col, row_time_col, seconds
    )
    join_keys = ["_bucket", *keys]
    return lookup_join(
        bucketed, probes.select(*join_keys).distinct(), join_keys, "left_semi"
    ).select(*rows.columns)


def _add_time_buckets(
    events: DataFrame,
    rows: DataFrame,
    event_time_col: str,
    row_time_col: str,
    seconds: int,
) -> tuple[DataFrame, DataFrame]:
    bucket_seconds = max(2 * seconds, _MIN_BUCKET_SECONDS)
    unix_time = unix_seconds(event_time_col)
    return (
        events.withColumn(
            "_bucket",
            explode_cell_range(
                unix_time - seconds, unix_time + seconds, bucket_seconds
            ),
        ),
        rows.withColumn("_bucket", time_bucket(row_time_col, bucket_seconds)),
    )
