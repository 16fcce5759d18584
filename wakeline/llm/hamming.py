"""Hamming distance similarity join for 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into partitions, and give partition i a threshold t(i) >= -1 such that the t(i) + 1 sum to the
distance + 1. Two fingerprints within the distance then differ in at most t(i) bits of some partition i. Any such
allocation gives exact results, so each fingerprint uses the one with the fewest estimated candidates, which avoids
partitions in which its value is common (Qin et al., "GPH: Similarity Search in Hamming Space", 2018).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    inline,
    lit,
    pmod,
    size,
)

from wakeline.functions.columns import record
from wakeline.llm.expressions import indices
from wakeline.operators.graphs import spanning_stars
from wakeline.operators.joins import lookup_join
from wakeline.sources.scratch import materialize

BITS = 64
# Buckets with more fingerprints than this are sharded to spread their comparisons across tasks.
BUCKET_SHARD_ROWS = 1_024

# Exact counts are kept for groups of this many bits. Groups within a partition are assumed to be independent.
_GROUP_BITS = 11
# Shuffling a probe costs about as much as verifying this many candidates.
_PROBE_COST = 50.0
# Above this many fingerprints, three partitions produce large buckets and two wider partitions are cheaper.
_THREE_PARTITION_ROWS = 1 << 30
# Up to this many candidate pairs are prefiltered in the JVM. Larger sets are faster to compare as a matrix.
_SCREENED_PAIRS = 256
_BATCH_ROWS = 1 << 18


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, partitions: int | None = None
) -> DataFrame:
    """Return edges (``high``, ``low``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` is a materialized table of distinct ``fingerprint`` values. No match is missed, but each task
    reduces its matches to star graphs, so a dense cluster yields about one edge per member rather than one per pair.
    The number of bit ``partitions`` affects only the cost, and by default depends on the number of fingerprints.
    """
    if not 0 <= max_distance < BITS or not 2 <= (partitions or 2) <= BITS:
        raise ValueError(
            f"max_distance must lie between 0 and {BITS - 1}, and partitions between 2 and {BITS}"
        )
    if partitions is None:
        partitions = max(
            3 if fingerprints.count() <= _THREE_PARTITION_ROWS else 2,
            max_distance // 3 + 1,
        )
    layout = Layout.fit(fingerprints, partitions, max_distance)
    layout_bc = fingerprints.sparkSession.sparkContext.broadcast(
        (layout.partitions, layout.nearby, max_distance)
    )

    fp_col = col("fingerprint")
    bucket_keys = ["part", "value"]
    values = (
        fp_col.bitwiseAND(lit(int(_bit_mask(bits)))) for bits in layout.partitions
    )
    entries = fingerprints.select(
        fp_col, inline(array(*(record(part=n, value=v) for n, v in enumerate(values))))
    )
    shard_counts = entries.groupBy(*bucket_keys).agg(
        ceil(count("*") / BUCKET_SHARD_ROWS).cast("int").alias("shards")
    )
    hot_buckets = materialize(shard_counts.filter(col("shards") > 1))
    num_shards = coalesce("shards", lit(1))
    buckets = (
        lookup_join(entries, hot_buckets, bucket_keys, "left")
        .groupBy(*bucket_keys, pmod(F.hash(fp_col), num_shards).alias("shard"))
        .agg(collect_list(fp_col).alias("members"))
    )

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from Layout(*layout_bc.value).probes(batch["fingerprint"].to_numpy())

    def has_match(query: Column) -> Column:
        return exists(
            "members",
            lambda x: (x < query) & (bit_count(x.bitwiseXOR(query)) <= max_distance),
        )

    # Sorting puts similar fingerprints in the same batch, where their probes are packed together.
    probes = fingerprints.sortWithinPartitions(fp_col).mapInArrow(
        emit_probes, "part int, value bigint, asking array<bigint>"
    )
    probes = lookup_join(probes, hot_buckets, bucket_keys, "left").withColumn(
        "shard", explode(indices(num_shards))
    )
    blocks = probes.join(buckets.hint("merge"), [*bucket_keys, "shard"]).select(
        "asking", "members"
    )
    candidates = blocks.filter(
        (size("asking") * size("members") > _SCREENED_PAIRS)
        | exists("asking", has_match)
    )
    return candidates.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance),
        "high bigint, low bigint",
    )


@dataclass(frozen=True)
class Layout:
    """The bits in each partition, with distance histograms per bit group for estimating candidate counts.

    ``nearby[partition][group][value, distance]`` counts the fingerprints whose bits in that group differ from
    ``value`` in exactly ``distance`` positions.
    """

    partitions: list[list[int]]
    nearby: list[list[np.ndarray]]
    max_distance: int

    @classmethod
    def fit(
        cls, fingerprints: DataFrame, partitions: int, max_distance: int
    ) -> "Layout":
        """Fit a layout to all ``fingerprints``. The collected statistics have a fixed size regardless of row count."""
        moments = _sum_statistic(fingerprints, _bit_moments).reshape(BITS + 1, BITS + 1)
        part_bits = partition_correlated_bits(moments, partitions)
        groups = [group for bits in part_bits for group in _split_bit_groups(bits)]
        histograms = iter(
            _sum_statistic(fingerprints, partial(_histograms, groups)).reshape(
                len(groups), -1
            )
        )
        nearby = [
            [
                _counts_by_distance(next(histograms), max_distance)
                for _ in _split_bit_groups(bits)
            ]
            for bits in part_bits
        ]
        return cls(part_bits, nearby, max_distance)

    def candidate_counts(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate candidate counts, indexed by partition, threshold (starting at 0) and fingerprint."""
        total = max(self.nearby[0][0][:, 0].sum(), 1)

        def convolve(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return (
                np.array(
                    [
                        (left[: n + 1] * right[n::-1]).sum(axis=0)
                        for n in range(len(left))
                    ]
                )
                / total
            )

        def estimate_by_distance(
            bits: list[int], tables: list[np.ndarray]
        ) -> np.ndarray:
            groups = zip(_split_bit_groups(bits), tables, strict=True)
            return reduce(
                convolve,
                (
                    table[_extract_bits(fingerprints, group)].T
                    for group, table in groups
                ),
            )

        return np.cumsum(
            list(map(estimate_by_distance, self.partitions, self.nearby)), axis=1
        )

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the per-partition thresholds that minimise each fingerprint's combined probe and candidate cost."""
        distances = range(self.max_distance + 1)
        probe_counts = np.cumsum(
            [[math.comb(len(bits), n) for n in distances] for bits in self.partitions],
            axis=1,
        )
        return allocate_thresholds(
            self.candidate_counts(fingerprints) + _PROBE_COST * probe_counts[:, :, None]
        )

    def probes(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield each partition value within a fingerprint's threshold, with its query fingerprints in ``asking``."""
        for part, (bits, thresholds) in enumerate(
            zip(self.partitions, self.thresholds(fingerprints), strict=True)
        ):
            for distance in range(thresholds.max(initial=-1) + 1):
                flips = np.array(
                    [_bit_mask(flipped) for flipped in combinations(bits, distance)],
                    np.int64,
                )
                queries = fingerprints[thresholds >= distance]
                for chunk in np.array_split(
                    queries, len(queries) * len(flips) // _BATCH_ROWS + 1
                ):
                    yield _pack_probes(
                        part,
                        ((chunk & _bit_mask(bits))[:, None] ^ flips).ravel(),
                        chunk.repeat(len(flips)),
                    )


def partition_correlated_bits(moments: np.ndarray, partitions: int) -> list[list[int]]:
    """Greedily group strongly correlated bits into partitions of near-equal width.

    This concentrates skew in a few partitions, which queries can skip, and keeps the others selective.
    """
    means = moments / max(moments[BITS, BITS], 1)
    covariance = means[:BITS, :BITS] - np.outer(means[BITS, :BITS], means[BITS, :BITS])
    std_devs = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = np.abs(covariance) / np.outer(std_devs, std_devs)
    np.fill_diagonal(abs_correlation, 0)

    unassigned, part_bits = list(range(BITS)), []
    for remaining in range(partitions, 0, -1):
        bits = []
        for _ in range(len(unassigned) // remaining):
            bits.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, bits or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        part_bits.append(bits)
    return part_bits


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the cheapest exact thresholds by dynamic programming over ``costs[partition, threshold, fingerprint]``.

    A threshold t uses t + 1 units of a budget equal to the number of available thresholds. Allocating zero units
    gives the threshold -1, which skips the partition at no cost.
    """
    partitions, budget, num_fingerprints = costs.shape
    costs_by_allocation = np.concatenate(
        [np.zeros((partitions, 1, num_fingerprints)), costs], axis=1
    )
    min_costs = np.full((budget + 1, num_fingerprints), np.inf)
    min_costs[0] = 0
    choices = []
    for partition_costs in costs_by_allocation:
        options = [
            partition_costs[: allocated + 1] + min_costs[allocated::-1]
            for allocated in range(budget + 1)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])

    remaining = np.full(num_fingerprints, budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(num_fingerprints)])
        remaining = remaining - allocations[-1]
    return np.array(allocations[::-1]) - 1


def _pack_probes(
    part: int, values: np.ndarray, fingerprints: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(values)
    distinct, starts = np.unique(values[order], return_index=True)
    queries = pa.ListArray.from_arrays(np.r_[starts, len(values)], fingerprints[order])
    return pa.record_batch(
        {
            "part": np.full(len(distinct), part, np.int32),
            "value": distinct,
            "asking": queries,
        }
    )


def _bit_mask(bits: list[int] | tuple[int, ...]) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64)


def _split_bit_groups(bits: list[int]) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / _GROUP_BITS))


def _extract_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Extract the given ``bits`` from each fingerprint and pack them into a small integer."""
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def _bit_moments(fingerprints: np.ndarray) -> np.ndarray:
    """Count how often each pair of bits is set together. An extra, always-set bit provides the per-bit counts."""
    bits = np.ones((len(fingerprints), BITS + 1))
    bits[:, :BITS] = fingerprints[:, None] >> np.arange(BITS) & 1
    return (bits.T @ bits).astype(np.int64).ravel()


def _histograms(groups: list[np.ndarray], fingerprints: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            np.bincount(_extract_bits(fingerprints, bits), minlength=1 << _GROUP_BITS)
            for bits in groups
        ]
    )


def _counts_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Compute the counts at each exact Hamming distance from every value, accumulating one bit at a time."""
    table = np.zeros((len(histogram), max_distance + 1))
    table[:, 0] = histogram
    for bit in range(_GROUP_BITS):
        table[:, 1:] += table[np.arange(len(histogram)) ^ 1 << bit, :-1]
    return table


def _sum_statistic(
    fingerprints: DataFrame, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum an additive ``statistic`` over all fingerprints. Each task pre-aggregates before the shuffle."""
    zero_counts = statistic(np.zeros(0, np.int64))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (statistic(batch["fingerprint"].to_numpy()) for batch in batches),
            zero_counts,
        )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts[cells]})

    totals = (
        fingerprints.mapInArrow(sum_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(zero_counts))


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each bucket's query fingerprints with its members, and reduce the matching pairs to star graphs."""

    def find_edges(
        queries: np.ndarray, members: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        step = _BATCH_ROWS // len(members) + 1
        for start in range(0, len(queries), step):
            distances = np.bitwise_count(
                (queries[start : start + step, None] ^ members).view(np.uint64)
            )
            rows, columns = np.divmod(
                np.flatnonzero(distances <= max_distance), len(members)
            )
            high = queries[start + rows]
            low = members[columns]
            if (is_ordered := low < high).any():
                yield pa.record_batch(
                    {"high": high[is_ordered], "low": low[is_ordered]}
                )

    blocks = (block for batch in batches for block in zip(*batch.columns, strict=True))
    edge_batches = (
        batch
        for block in blocks
        for batch in find_edges(*(side.values.to_numpy() for side in block))
    )
    return spanning_stars(edge_batches, _BATCH_ROWS)
