from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tests.llm.corpus import (
    preserves_conflicting_columns,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wakeline.llm import mixing
from wakeline.llm.mixing import mix_sources, build_schedule, compute_source_targets
from wakeline.llm.queries import rotating_weights, source_mix
from wakeline.session import shuffle_partitions
from wakeline.sources.tables import read_table

WEIGHTS = {"big": 1, "middle": 2, "small": 2}


def corpus():
    """Return document rows from three sources: big (6,000 words), middle (2,000) and small (200)."""
    sources = ["big"] * 120 + ["middle"] * 40 + ["small"] * 4
    return [
        (doc_id, generate_text(doc_id, 20 if doc_id % 2 else 80), None, source)
        for doc_id, source in enumerate(sources)
    ]


def test_targets_redistribute_excess_from_capped_sources():
    sizes = {"a": 100, "b": 12, "c": 2, "d": 6}
    assert compute_source_targets(sizes, {"a": 1, "b": 1, "c": 4}, 120, 3) == {
        "a": 78,
        "b": 36,
        "c": 6,
        "d": 0,
    }
    assert compute_source_targets(sizes, {"c": 1}, 120, 3) == {
        "a": 0,
        "b": 0,
        "c": 6,
        "d": 0,
    }


@pytest.mark.parametrize("quotas", [[], [1], [4, 4], [0, 700, 1, 0, 230, 69, 0]])
def test_schedule_follows_van_der_corput_sequence(spark, quotas):
    bounds = list(accumulate(quotas))
    ranks = Counter()
    expected = []
    for index in range(1024):
        point = (
            int(f"{index:010b}"[::-1], 2)
            / 1024
            * 2 ** max(sum(quotas) - 1, 1).bit_length()
        )
        if point < sum(quotas) and len(expected) < sum(quotas):
            stream = bisect_right(bounds, point)
            expected.append((len(expected), stream, ranks[stream]))
            ranks[stream] += 1
            assert abs(ranks[stream] - len(expected) * quotas[stream] / sum(quotas)) < 4
    assert sorted(map(tuple, build_schedule(spark, quotas).collect())) == expected
    assert [ranks[stream] for stream in range(len(quotas))] == quotas


def test_large_schedule_prefix_is_proportional_to_quotas(spark):
    first_rows = (
        build_schedule(spark, [4 * 10**9, 8 * 10**9]).filter("block >= 0").take(300)
    )
    assert [row.slot for row in first_rows] == list(range(300))
    assert [row.block for row in first_rows if row.stream == 0] in [
        list(range(count)) for count in range(98, 103)
    ]


def test_sources_meet_token_targets_with_one_partial_block_each(spark):
    mix = mix_sources(documents(spark, corpus()), WEIGHTS, block_tokens=64)
    tokens_by_source = Counter()
    epochs_by_source = defaultdict(set)
    for row in mix.usage().collect():
        tokens_by_source[row.source] += row.taken
        epochs_by_source[row.source].add(row.taken // row.size)
    assert tokens_by_source == {"big": 2533, "middle": 5067, "small": 600}
    assert epochs_by_source == {"big": {0, 1}, "middle": {2, 3}, "small": {3}}

    tokens_by_slot, source_by_slot = Counter(), {}
    for span in sorted(mix.spans().collect()):
        assert (
            span.position == tokens_by_slot[span.slot]
            and source_by_slot.setdefault(span.slot, span.source) == span.source
        )
        tokens_by_slot[span.slot] += span.tokens
    assert list(tokens_by_slot) == list(range(130))
    assert Counter(tokens_by_slot.values()) == {
        64: 127,
        2533 % 64: 1,
        5067 % 64: 1,
        600 % 64: 1,
    }


def test_whole_documents_follow_schedule_regardless_of_partitioning(spark):
    def collect_mix(num_partitions, seed):
        with shuffle_partitions(spark, num_partitions):
            docs = documents(spark, corpus(), num_partitions)
            return (
                mix_sources(docs, WEIGHTS, block_tokens=64, seed=seed)
                .documents()
                .collect()
            )

    rows = collect_mix(8, seed=0)
    assert {tuple(row)[:4] for row in rows} <= set(corpus())
    for prefix, fraction, tolerance in [
        (rows, 1, 40),
        (rows[: len(rows) // 2], 0.5, 300),
    ]:
        for source, target in {"big": 2533, "middle": 5067, "small": 600}.items():
            assert (
                abs(
                    sum(len(row.text.split()) for row in prefix if row.source == source)
                    - fraction * target
                )
                <= tolerance
            )
    assert collect_mix(2, seed=0) == rows != collect_mix(2, seed=1)


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    mix = mix_sources(docs, rotating_weights)
    rows = mix.usage().collect()
    assert len(rows) == len(edge_case_rows())
    assert {row.source: row.target for row in rows} == {
        "": 3,
        "books": 51_647,
        "web": 504,
        None: 30,
    }
    assert all(row.taken == 3 * row.size for row in rows if row.source != "books")
    assert {row.doc_id for row in rows if row.size == 0} == {1, 2, 3}
    doc_counts = Counter(
        row.doc_id for row in mix.documents().select("doc_id").collect()
    )
    assert (doc_counts[7], doc_counts[None], doc_counts[6], doc_counts[2]) == (
        9,
        3,
        1,
        0,
    ) and preserves_conflicting_columns(mix.documents())


def test_handles_empty_input_and_blank_documents(spark):
    assert mix_sources(documents(spark, []), rotating_weights).documents().isEmpty()
    blank_mix = mix_sources(documents(spark, [(1, " ")]), rotating_weights)
    assert blank_mix.usage().collect() == [(1, 0, 0, 0.0, 0, None)]


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        mix_sources(documents(spark, corpus()), WEIGHTS)


def test_query_assigns_source_weights_in_code_point_order(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    sizes = {
        row.doc_id: len(row.text.encode().split())
        for row in read_table(spark, data_dir, "documents").collect()
    }
    rows = source_mix(spark, data_dir).collect()
    assert {row.doc_id: row.size for row in rows} == sizes and all(
        row.taken <= 3 * row.size for row in rows
    )
    for source, weight in {
        "src0": 1,
        "src1": 2,
        "src10": 3,
        "src11": 1,
        "src9": 2,
    }.items():
        source_rows = [row for row in rows if row.source == source]
        assert source_rows[0].target == pytest.approx(weight / 39 * sum(sizes.values()))
        assert sum(row.taken for row in source_rows) == round(source_rows[0].target)
        assert sum(row.size for row in source_rows) == source_rows[0].source_size
