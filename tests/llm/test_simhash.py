import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    preserves_conflicting_columns,
    documents,
    edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from wakeline.llm import hamming
from wakeline.llm.hamming import Layout, allocate_thresholds, find_hamming_edges
from wakeline.llm.queries import simhash_groups
from wakeline.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from wakeline.operators import joins
from wakeline.operators.graphs import connected_components
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import read_table


def reference_simhash(text, shingle_size=4):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [
            " ".join(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force_edges(fingerprints, max_distance):
    unsigned = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance, 1)
    ).tolist()


def materialize_fingerprints(spark, fingerprints):
    return materialize(
        table(spark, "fingerprint bigint", [(value,) for value in fingerprints])
    )


def generate_fingerprint_chains():
    """Generate fingerprint chains with steps on both sides of every tested Hamming distance, plus one dense cluster."""
    rng, fingerprints = random.Random(0), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(12):
            fingerprints.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 8)))
            )
    centre = rng.getrandbits(64)
    variable_bits = [0, 63, *rng.sample(range(1, 63), 10)]
    fingerprints |= {
        centre ^ sum(1 << bit for bit in variable_bits if rng.random() < 0.5)
        for _ in range(300)
    }
    return sorted(value - 2**64 * (value >= 2**63) for value in fingerprints)


@pytest.mark.parametrize("length", [1, 4])
def test_simhash_matches_reference(spark, length):
    rows = [
        *edge_case_rows(),
        (10, "A b\x0bC"),
        (11, "ÄB Äb äb ab AB"),
        (12, "a b c d e"),
    ]
    for row in (
        documents(spark, rows)
        .select("text", simhash("text", length).alias("value"))
        .collect()
    ):
        assert row.value % 2**64 == reference_simhash(row.text, length)


def test_allocates_lowest_cost_thresholds_for_exact_search():
    costs = np.random.default_rng(0).random((3, 5, 40)).cumsum(axis=1)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    for query, thresholds in enumerate(allocate_thresholds(costs).T):
        total_costs = {
            allocation: sum(
                costs[n, t, query] for n, t in enumerate(allocation) if t >= 0
            )
            for allocation in valid_allocations
        }
        assert tuple(thresholds) == min(total_costs, key=total_costs.get)


def test_groups_correlated_bits_into_unprobed_partition(spark):
    correlated_bits = list(range(1, 64, 3))
    mask = sum(1 << bit for bit in correlated_bits)
    rng = random.Random(1)
    fingerprints = [
        rng.getrandbits(63) & ~mask | rng.choice([0, mask]) for _ in range(60_000)
    ]
    layout = Layout.fit(
        materialize_fingerprints(spark, fingerprints), partitions=3, max_distance=4
    )
    assert sorted(layout.partitions[0]) == correlated_bits and sorted(
        sum(layout.partitions, [])
    ) == list(range(64))
    assert set(layout.thresholds(np.array(fingerprints))[0]) == {-1}


@pytest.mark.parametrize(
    ("distance", "partitions"), [(0, None), (3, 2), (4, None), (4, 5), (7, None)]
)
def test_sparse_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, distance, partitions
):
    monkeypatch.setattr(hamming, "BUCKET_SHARD_ROWS", 16)
    fingerprints = generate_fingerprint_chains()
    edges = find_hamming_edges(
        materialize_fingerprints(spark, fingerprints), distance, partitions
    ).collect()
    pairs = [
        (fingerprints[a], fingerprints[b])
        for a, b in brute_force_edges(fingerprints, distance)
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, pairs)
    assert len(edges) <= min(2 * len(fingerprints), len(pairs))


def test_dense_cluster_stays_connected_with_bounded_edge_count(spark):
    fingerprints = [
        sum((n >> bit & 1) << 4 * bit for bit in range(13)) for n in range(1 << 13)
    ]
    edges = materialize(
        find_hamming_edges(materialize_fingerprints(spark, fingerprints), 4)
    )
    assert edges.count() <= 8 * len(fingerprints)
    assert connected_components(edges).filter("component = 0").count() == len(
        fingerprints
    )


def test_handles_edge_case_rows_and_large_duplicate_group(spark, monkeypatch):
    monkeypatch.setattr(joins, "LOOKUP_SHARD_ROWS", 5)
    duplicates = [
        (100 + n, generate_text(50, 900) + " more" * (n % 2)) for n in range(30)
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*edge_case_rows(), *duplicates, (None, generate_text(50, 900))]
        )
    )
    groups = Counter(
        (row.doc_id, row.component_id)
        for row in find_near_duplicate_groups(docs).collect()
    )
    singletons = [(doc_id, doc_id) for doc_id in (4, 5, 6, 7, 7, 7, None, -9)]
    assert groups == Counter(
        [
            (1, 1),
            (2, 1),
            (3, 1),
            *singletons,
            *((doc_id, 100) for doc_id, _ in duplicates),
            (None, 100),
        ]
    )

    deduplicated_df = materialize(drop_near_duplicates(docs))
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 4, 5, 6, 7, 7, None, -9, 100]
    )
    assert deduplicated_df.columns == docs.columns and preserves_conflicting_columns(
        deduplicated_df
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = read_table(spark, data_dir, "documents").collect()
    fingerprints = [reference_simhash(row.text) for row in docs]
    ids = [row.doc_id for row in docs]
    component_ids = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in brute_force_edges(fingerprints, 4)]
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in zip(ids, fingerprints, strict=True)
    ]
    assert sorted(map(tuple, simhash_groups(spark, data_dir).collect())) == sorted(
        expected
    )
