import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import table, with_conflicting_columns
from wakeline.llm import queries_sql, top_k
from wakeline.llm.cover_tree import CoverTree, DualTreeSearch
from wakeline.llm.queries import nearest_embeddings
from wakeline.llm.top_k import top_inner_products

INTEGER_VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_top_k(queries, candidates, k):
    matches = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        matches += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(matches)


def generate_clustered_vectors(count, width, spread, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-100, 100, (12, width))
    return centres[rng.integers(0, 12, count)] + rng.integers(
        -spread, spread + 1, (count, width)
    )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = generate_clustered_vectors(600, 5, 20)
    tree = CoverTree.from_bytes(
        CoverTree.build(np.arange(600), points, leaf_size=4).to_bytes()
    )
    assert sorted(tree.ids) == list(range(600)) and np.array_equal(
        tree.points, points[tree.ids]
    )
    for node, (start, stop, radius) in enumerate(
        zip(tree.starts, tree.stops, tree.radii, strict=True)
    ):
        assert np.linalg.norm(
            tree.points[start:stop] - tree.points[start], axis=1
        ).max() == pytest.approx(radius)
        children = np.arange(*tree.child_bounds[node : node + 2])
        if len(children):
            assert [*tree.starts[children], stop] == [start, *tree.stops[children]]
            centres = tree.centres(children)
            centre_distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
                np.triu_indices(len(children), 1)
            ]
            assert tree.radii[children].max() <= radius / 1.3 < centre_distances.min()


@pytest.mark.parametrize(
    ("width", "spread", "most_scored"),
    [(3, 15, 0.3), (32, 4, 0.3), (32, 300, 1.0), (2, 0, 0.3)],
)
def test_pruning_skips_pairs_without_losing_matches(width, spread, most_scored):
    points = generate_clustered_vectors(900, width, spread)
    ids = np.arange(900)
    search = DualTreeSearch(CoverTree.build(ids[::9], points[::9], leaf_size=4), k=5)
    for block in range(2):
        search.search(CoverTree.build(ids[block::2], points[block::2], leaf_size=4))
    rows = list(enumerate(points.tolist()))
    expected = {
        (query_id, match_id, score)
        for query_id, _, match_id, score in brute_force_top_k(rows[::9], rows, 5)
    }
    assert set(zip(*search.matches(), strict=True)) == expected
    assert search.scored_pairs <= most_scored * 100 * 900


@pytest.mark.parametrize(
    "room",
    [1, 800, top_k._TASK_NUMBERS],
    ids=["one tree a task", "two trees", "all trees"],
)
def test_multi_block_search_matches_brute_force_with_tied_scores(
    spark, scattered_tasks, monkeypatch, room
):
    monkeypatch.setattr(top_k, "_TASK_NUMBERS", room)
    rows = [
        (n, [70, 70, -70, 70] if n % 3 == 0 else point)
        for n, point in enumerate(generate_clustered_vectors(300, 4, 30).tolist())
    ]
    df = with_conflicting_columns(table(spark, INTEGER_VECTOR_SCHEMA, rows))
    matches = top_inner_products(
        df.filter("vec_id % 4 = 0"), df, 7, block_rows=20, leaf_size=2
    )
    assert sorted(map(tuple, matches.collect())) == brute_force_top_k(
        rows[::4], rows, 7
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [3, 4]),
        (2, [0, 0]),
        (3, []),
        (4, [5]),
        (5, [2**30 + 1, 1]),
        (6, [2**30 + 3, -1]),
        (-7, [-1, -1, 9]),
    ]
    df = table(
        spark,
        INTEGER_VECTOR_SCHEMA,
        [*valid_rows, (1, [3, 4]), (4, [6]), (8, None), (9, [1, None]), (None, [9, 9])],
    )
    assert sorted(
        map(tuple, top_inner_products(df, df, 20).collect())
    ) == brute_force_top_k(valid_rows, valid_rows, 20)
    assert (
        top_inner_products(df.limit(0), df, 3).isEmpty()
        and top_inner_products(df, df.limit(0), 3).isEmpty()
    )


def test_clamps_scores_to_long_range(spark):
    df = table(
        spark,
        INTEGER_VECTOR_SCHEMA,
        [(1, [2**62]), (2, [2**62]), (3, [-(2**62)]), (4, [1])],
    )
    matches = (
        top_inner_products(df.filter("vec_id = 1"), df, 3).orderBy("rank").collect()
    )
    assert [(row.vec_id, row.score) for row in matches] == [
        (2, 2**63 - 1),
        (4, 2**62),
        (3, 1 - 2**63),
    ]


def test_excludes_non_finite_float_vectors(spark, tmp_path):
    rows = [
        (0, [0.5, -0.26]),
        (1, [1.0, 1.0]),
        (2, [math.nan, 1.0]),
        (20, [math.inf, 0.0]),
        (4, [-0.01, 0.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    matches = (
        top_inner_products(df.filter(col("vec_id") % 20 == 0), df, 5)
        .orderBy("rank")
        .collect()
    )
    assert [(row.vec_id, row.score) for row in matches] == [
        (1, pytest.approx(0.24)),
        (4, pytest.approx(-0.005)),
    ]
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(map(tuple, nearest_embeddings(spark, str(tmp_path)).collect())) == [
        (0, 1, 1, 960),
        (0, 2, 4, -32),
    ]


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    assert_same_rows(
        nearest_embeddings(spark, data_dir),
        run_sql(queries_sql.NEAREST_EMBEDDINGS, data_dir),
    )
