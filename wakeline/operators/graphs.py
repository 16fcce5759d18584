"""Graph algorithms over vessel encounters: connected components and temporal contact tracing."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
)

from wakeline.functions.columns import record
from wakeline.operators.encounters import explode_participants
from wakeline.operators.joins import lookup_join
from wakeline.schemas import VESSEL_PAIR_KEY
from wakeline.sources.scratch import ScratchGenerations, cached, materialize

# Per-task memory limits: the maximum number of edges, and the approximate maximum number of contacts.
TASK_ROWS = 1_000_000
SPAN_ROWS = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node id connected to it. Self-loops are ignored.

    ``edges`` has two integer columns. Large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014) contract each component to a star around its minimum node in a few iterations,
    regardless of path length. Before each iteration, every task also contracts its own edges locally.
    """
    contract_partition = partial(spanning_stars, task_rows=TASK_ROWS)

    def contract_locally(df: DataFrame) -> DataFrame:
        return materialize(
            df.hint("rebalance", "high").mapInArrow(
                contract_partition, "high bigint, low bigint"
            )
        )

    generations = ScratchGenerations()
    with generations.next():
        edges = contract_locally(_orient_edges(edges))
    while not _is_star_forest(edges):
        with generations.next():
            edges = contract_locally(_small_star(materialize(_large_star(edges))))
    roots = edges.select(col("low").alias("high"), "low").distinct()
    return edges.union(roots).toDF("node", "component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = [col(name).cast("bigint") for name in edges.columns]
    oriented = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    return oriented.filter(col("high") != col("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has two lower neighbours, or both a lower and a higher one."""
    endpoints = edges.select(
        inline(array(record(node="high", lower=1), record(node="low", lower=0)))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("lower").alias("lower"), count("*").alias("degree")
    )
    return degrees.filter((col("lower") > 0) & (col("degree") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return _orient_edges(
        lookup_join(edges, min_neighbours, ["low"], "left").select(
            "high", coalesce("least", "low").alias("low")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its lower neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    return _orient_edges(
        lookup_join(edges, min_neighbours, ["high"])
        .select("low", "least")
        .union(min_neighbours)
    )


def spanning_stars(
    batches: Iterator[pa.RecordBatch], task_rows: int
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges (``high``, ``low``) to stars with the same connectivity, ``task_rows`` at a time."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= task_rows:
            stars = _contract_to_stars(pa.Table.from_batches(buffer))
            # Keep small results buffered to merge with later edges, so a dense cluster is emitted only once.
            buffer, row_count = [stars], stars.num_rows
            if row_count > task_rows // 2:
                yield stars
                buffer, row_count = [], 0
    if row_count:
        yield _contract_to_stars(pa.Table.from_batches(buffer))


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Return edges that link each node directly to the minimum node of its component within ``edges``."""
    nodes, node_indices = np.unique(
        np.concatenate([edges["high"].to_numpy(), edges["low"].to_numpy()]),
        return_inverse=True,
    )
    endpoints = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parent != np.arange(len(nodes))
    return pa.record_batch(
        {"high": nodes[is_leaf], "low": nodes[parent[is_leaf]]}, schema=edges.schema
    )


def find_encounter_groups(encounters: DataFrame) -> DataFrame:
    """Return each participating vessel's group id (smallest MMSI), group size and number of direct ``partners``."""
    edges = materialize(encounters.select(*VESSEL_PAIR_KEY).distinct())
    members = connected_components(edges).toDF("mmsi", "group_id")
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    partner_counts = (
        explode_participants(edges).groupBy("mmsi").agg(count("*").alias("partners"))
    )
    enriched = lookup_join(
        members.join(partner_counts, "mmsi"), group_sizes, ["group_id"]
    )
    return enriched.select("mmsi", "group_id", "group_size", "partners")


def trace_contacts(encounters: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute the earliest time at which each vessel is reached from ``origins`` (``mmsi``, ``reached_at``).

    A vessel is reached through an encounter if the other vessel was reached strictly before it. ``is_origin`` marks
    vessels that were not reached earlier than their own entry in ``origins``.

    Contacts are partitioned into time spans and materialized once. Each task propagates fully within its span, and
    each iteration reads only the spans in which a newly improved arrival time can propagate further.
    """
    seeds = materialize(
        origins.dropna()
        .groupBy("mmsi")
        .agg(unix_seconds(F.min("reached_at")).alias("since"))
    )
    contacts = _partition_by_time_span(
        encounters.select(
            *VESSEL_PAIR_KEY, unix_seconds("event_timestamp").alias("second")
        ).distinct()
    )
    vessel_spans = explode_participants(contacts, "span", "second").groupBy(
        "span", "mmsi"
    )
    vessel_spans = materialize(
        vessel_spans.agg(F.min("second").alias("first"), F.max("second").alias("last"))
    )
    # An update cannot affect a span if the vessel was already reached before its first contact in that span.
    affects_span = (col("since") < col("last")) & coalesce(
        col("before") >= col("first"), lit(True)
    )
    is_improved = ~col("since").eqNullSafe(col("before"))

    generations = ScratchGenerations()
    reached = seeds.withColumn("before", lit(None).cast("bigint"))
    while (
        active_spans := vessel_spans.join(reached.filter(is_improved), "mmsi")
        .filter(affects_span)
        .select("span")
        .distinct()
        .collect()
    ):
        is_active = col("span").isin([row.span for row in active_spans])
        known = (
            vessel_spans.filter(is_active)
            .join(reached, "mmsi")
            .select(col("span").alias("part"), "mmsi", "since")
        )
        by_span = (
            contacts.filter(is_active).groupBy("span").cogroup(known.groupBy("part"))
        )
        updates = by_span.applyInArrow(_propagate_contacts, "mmsi bigint, since bigint")
        merged = reached.withColumn("before", col("since")).unionByName(
            updates, allowMissingColumns=True
        )
        with generations.next():
            reached = materialize(
                merged.groupBy("mmsi").agg(
                    *(F.min(name).alias(name) for name in ("since", "before"))
                )
            )

    flagged = reached.join(
        seeds.withColumn("is_origin", lit(True)), ["mmsi", "since"], "left"
    ).fillna(False)
    return flagged.select(
        "mmsi", timestamp_seconds("since").alias("reached_at"), "is_origin"
    )


def _partition_by_time_span(contacts: DataFrame) -> DataFrame:
    """Range-partition contacts by time and add an increasing ``span`` id. One file per span enables file skipping."""
    with cached(contacts):
        span_count = max(
            math.ceil(contacts.count() / SPAN_ROWS),
            contacts.sparkSession.sparkContext.defaultParallelism,
        )
        partitioned = contacts.repartitionByRange(
            span_count, "second", *VESSEL_PAIR_KEY
        )
        return materialize(partitioned.withColumn("span", spark_partition_id()))


def _propagate_contacts(contacts: pa.Table, known: pa.Table) -> pa.Table:
    """Return the improved earliest arrival times in one span. Each step relaxes only the frontier's edges."""
    endpoints = np.concatenate([contacts[side].to_numpy() for side in VESSEL_PAIR_KEY])
    vessels, sources = np.unique(endpoints, return_inverse=True)
    by_source = np.argsort(sources)
    targets = np.roll(sources, len(contacts))[by_source]
    seconds = np.tile(contacts["second"].to_numpy(), 2)[by_source]
    degrees = np.bincount(sources)
    end_offsets = np.cumsum(degrees)

    arrivals = np.full(len(vessels), np.iinfo(np.int64).max)
    frontier = np.searchsorted(vessels, known["mmsi"].to_numpy())
    arrivals[frontier] = known["since"].to_numpy()
    initial_arrivals = arrivals.copy()
    while frontier.size:
        counts = degrees[frontier]
        edges = np.arange(counts.sum()) + np.repeat(
            end_offsets[frontier] - np.cumsum(counts), counts
        )
        edges = edges[
            (np.repeat(arrivals[frontier], counts) < seconds[edges])
            & (seconds[edges] < arrivals[targets[edges]])
        ]
        np.minimum.at(arrivals, targets[edges], seconds[edges])
        frontier = np.unique(targets[edges])
    return pa.table(
        {
            "mmsi": vessels[arrivals < initial_arrivals],
            "since": arrivals[arrivals < initial_arrivals],
        }
    )
