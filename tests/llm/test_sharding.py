import re
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from tests.llm.corpus import (
    preserves_conflicting_columns,
    documents,
    edge_case_rows,
    uses_python_workers,
    with_conflicting_columns,
)
from wakeline.llm.queries import ring_shards
from wakeline.llm.sharding import Placement, HashRing, assign_shards, write_shards
from wakeline.operators import joins
from wakeline.session import shuffle_partitions
from wakeline.sources.tables import read_table


def loads(rows, num_shards):
    """Return the row count per shard, asserting that each shard's slots are contiguous from zero."""
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard) and sum(
        map(len, slots_by_shard)
    ) == len(rows)
    return list(map(len, slots_by_shard))


def ids(spark, count):
    return spark.range(count).toDF("doc_id")


def test_overflow_moves_clockwise_and_skips_full_shards():
    ring = HashRing(3, 1)
    ring.owners = [0, 1, 2]
    assert list(ring.place({(0, 2): 5, (0, 0): 2}, [2, 3, 2])) == [
        Placement(tier=0, arc=0, start=0, stop=2, shard=0, first_slot=0),
        Placement(tier=0, arc=2, start=0, stop=2, shard=2, first_slot=0),
        Placement(tier=0, arc=2, start=2, stop=5, shard=1, first_slot=0),
    ]


def test_keys_map_to_ring_owner_when_capacity_allows(spark):
    ring = HashRing(5, 128)
    for row in assign_shards(
        ids(spark, 2_000).withColumn("hash", xxhash64("doc_id")), 5, slack=5
    ).collect():
        assert (
            row.shard
            == ring.owners[bisect_left(ring.positions, row.hash) % len(ring.owners)]
        )


def test_adding_shard_preserves_balance_and_moves_few_rows(spark):
    before, after = (
        assign_shards(ids(spark, 9_003), num_shards).orderBy("doc_id").collect()
        for num_shards in (8, 9)
    )
    assert (
        loads(before, 8) == [1126] * 3 + [1125] * 5
        and loads(after, 9) == [1001] * 3 + [1000] * 6
    )
    assert (
        sum(old.shard != new.shard for old, new in zip(before, after, strict=True))
        < 1.5 * 1000
    )


def test_splits_hot_key_and_colocates_small_groups(spark, monkeypatch):
    doc_id = col("doc_id")
    docs = ids(spark, 3_000).withColumn(
        "text",
        when(doc_id < 1_000, -1).when(doc_id < 1_300, doc_id % 60).otherwise(doc_id),
    )
    rows = assign_shards(docs, 8, key="text", slack=0.1).orderBy("doc_id").collect()
    assert max(loads(rows, 8)) == 413
    shard_counts = Counter(text for text, _ in {(row.text, row.shard) for row in rows})
    assert [text for text, count in shard_counts.items() if count > 1] == [-1]

    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "LOOKUP_SHARD_ROWS", 100)
    with shuffle_partitions(spark, 3):
        assert (
            assign_shards(docs.repartition(5), 8, key="text", slack=0.1)
            .orderBy("doc_id")
            .collect()
            == rows
        )


def test_shuffles_rows_once_with_many_duplicate_keys(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assign_shards(
        ids(spark, 100).withColumn("text", col("doc_id") % 40), 8, key="text"
    ).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert sum("row#" in columns for columns in exchange_inputs) == 1


def test_handles_edge_case_rows(spark, tmp_path):
    assigned_df = assign_shards(
        with_conflicting_columns(documents(spark, edge_case_rows())).withColumn(
            "shard", lit("")
        ),
        4,
    )
    assert not uses_python_workers(assigned_df)
    written_df = write_shards(assigned_df, f"{tmp_path}/odd")
    assert loads(written_df.collect(), 4) == [
        3,
        3,
        3,
        2,
    ] and preserves_conflicting_columns(written_df)
    assert Counter(tuple(row)[:4] for row in written_df.collect()) == Counter(
        edge_case_rows()
    )
    assert write_shards(
        assign_shards(documents(spark, []), 4), f"{tmp_path}/empty"
    ).isEmpty()


def test_hash_ring_rejects_zero_shards():
    with pytest.raises(ValueError):
        HashRing(0, 128)


def test_query_colocates_duplicate_texts(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, data_dir, "documents").collect()
    }
    rows = ring_shards(spark, data_dir).collect()
    assert loads(rows, 8) == [125] * 8
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: (row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    } == expected
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert len(shards_by_text) < len(texts) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )
