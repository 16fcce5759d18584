"""Shard assignment using consistent hashing with virtual nodes and bounded loads.

A key maps to the next virtual node clockwise from its hash. If that node's shard is full, the key overflows
clockwise to the first node whose shard has capacity (Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with
Bounded Loads", 2018). This guarantees balance, and adding a shard or a few rows reassigns only a small share of rows.

All keys on an arc of the ring share a probe sequence, so placement is planned from per-arc counts. Ranks are computed
from two hashes per row, and the full rows are shuffled once to join with them. Only built-in functions are used.
"""

import hashlib
import math
from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    log2,
    row_number,
    xxhash64,
)

from wakeline.llm.expressions import (
    create_literal_table,
    count_below,
    pack_row,
    unpack_row,
)
from wakeline.llm.offsets import with_offset
from wakeline.operators.joins import lookup_join
from wakeline.sources.files import escape_glob_path
from wakeline.sources.scratch import materialize

# Limits the size of the collected counts and the broadcast placement plan, regardless of row count.
MAX_RING_NODES = 1 << 18

_HASH_COLUMNS = ["draw", "position"]


@dataclass(frozen=True)
class Placement:
    """Assignment of ranks ``[start, stop)`` within a tier and arc to ``shard``, starting at ``first_slot``."""

    tier: int
    arc: int
    start: int
    stop: int
    shard: int
    first_slot: int


class HashRing:
    """The virtual nodes of all shards in clockwise order. Node positions are independent of the shard count."""

    def __init__(self, shards: int, virtual_nodes: int):
        if min(shards, virtual_nodes) < 1 or shards * virtual_nodes > MAX_RING_NODES:
            raise ValueError(
                f"shards times virtual nodes must lie between 1 and {MAX_RING_NODES}"
            )
        nodes = sorted(
            (_place(shard, node), shard)
            for shard in range(shards)
            for node in range(virtual_nodes)
        )
        self.positions = [position for position, _ in nodes]
        self.owners = [shard for _, shard in nodes]

    def arc(self, position: Column) -> Column:
        """Return the index of the first node at or after ``position``, wrapping around the ring."""
        return count_below(self.positions, position) % len(self.positions)

    def place(
        self, counts: Mapping[tuple[int, int], int], capacities: list[int]
    ) -> Iterator[Placement]:
        """Yield shard placements from row counts keyed by tier and arc, highest tier first.

        Within a tier, all rows try their primary node before any overflow is placed, so overflow never displaces them.
        """
        loads = [0] * len(capacities)
        for tier in sorted({tier for tier, _ in counts}, reverse=True):
            pending = deque(
                (arc, arc, 0) for arc_tier, arc in sorted(counts) if arc_tier == tier
            )
            while pending:
                arc, node, start = pending.popleft()
                shard = self.owners[node]
                stop = min(counts[tier, arc], start + capacities[shard] - loads[shard])
                if stop > start:
                    yield Placement(tier, arc, start, stop, shard, loads[shard])
                    loads[shard] += stop - start
                if stop < counts[tier, arc]:
                    pending.append((arc, (node + 1) % len(self.owners), stop))


def _place(shard: int, node: int) -> int:
    return int.from_bytes(
        hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), signed=True
    )


def shard_capacities(num_rows: int, shards: int, slack: float) -> list[int]:
    """Split a total capacity of ``num_rows`` plus a ``slack`` fraction as evenly as possible across shards."""
    base_capacity, remainder = divmod(num_rows + math.ceil(slack * num_rows), shards)
    return [base_capacity + (shard < remainder) for shard in range(shards)]


def assign_shards(
    df: DataFrame,
    shards: int,
    *,
    key: str = "doc_id",
    doc_id: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 128,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    No shard exceeds the mean size by more than the fraction ``slack``, rounded up to a whole row. With zero slack,
    row counts differ by at most one; more slack means fewer reassignments when the data or shard count changes.

    Rows with the same ``key``, including null, hash to the same ring position and are split only if a shard fills
    up during their placement. More frequent keys are placed first, so shards normally fill up on single-row keys.
    Ties are broken by the hash of ``doc_id``; rows equal in both columns get distinct slots in arbitrary order. The
    result is independent of input order and partitioning, and empty input gives empty output. Load is measured in
    rows, regardless of text length. Existing ``shard`` and ``slot`` columns are overwritten; all others are preserved.
    """
    if slack < 0:
        raise ValueError("slack must not be negative")
    ring = HashRing(shards, virtual_nodes)
    hashed = pack_row(df, position=xxhash64(key), draw=xxhash64(doc_id, key))
    entries = materialize(_assign_ring_arcs(hashed, ring))
    counts = {
        (tier, arc): count
        for tier, arc, count in entries.groupBy("tier", "arc").sum("count").collect()
    }
    placements = ring.place(
        counts, shard_capacities(sum(counts.values()), shards, slack)
    )
    plan = create_literal_table(
        df.sparkSession,
        [asdict(placement) for placement in placements],
        "tier bigint, arc int, start bigint, stop bigint, shard int, first_slot bigint",
    )
    offsets = with_offset(entries, ["tier", "arc"], _HASH_COLUMNS, col("count")).drop(
        "count"
    )
    duplicate_index = (
        row_number().over(Window.partitionBy(*_HASH_COLUMNS).orderBy(lit(0))) - 1
    )
    ranked = hashed.join(offsets.hint("merge"), _HASH_COLUMNS).withColumn(
        "rank", col("offset") + duplicate_index
    )
    rank = col("rank")
    assigned = ranked.join(broadcast(plan), ["tier", "arc"]).filter(
        (rank >= col("start")) & (rank < col("stop"))
    )
    return unpack_row(
        assigned, shard="shard", slot=col("first_slot") + rank - col("start")
    )


def _assign_ring_arcs(hashed: DataFrame, ring: HashRing) -> DataFrame:
    """Return the row ``count``, ``arc`` and ``tier`` (floored log2 of key frequency) for each distinct hash pair."""
    entries = materialize(hashed.groupBy(*_HASH_COLUMNS).count())
    duplicate_keys = (
        entries.groupBy("position")
        .agg(F.sum("count").alias("rows"))
        .filter(col("rows") > 1)
    )
    tiers = materialize(
        duplicate_keys.select("position", floor(log2("rows")).alias("tier"))
    )
    tiered = lookup_join(entries, tiers, ["position"], "left")
    return tiered.withColumns(
        {"tier": coalesce("tier", lit(0)), "arc": ring.arc(col("position"))}
    )


def write_shards(assigned: DataFrame, output_dir: str) -> DataFrame:
    """Write rows as Parquet partitioned by ``shard`` and read the table back. ``output_dir`` must not exist.

    Each task writes its own rows in slot order, which avoids a shuffle and routing a whole shard through one task.
    """
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return assigned.sparkSession.read.schema(assigned.schema).parquet(
        escape_glob_path(output_dir)
    )
