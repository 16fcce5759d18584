import pytest
from pyspark.sql.functions import col, floor, spark_partition_id, when

from tests.builders import at, shrink_size_limits, create_dataframe, to_sorted_tuples
from tests.comparison import assert_same_rows
from wakeline.operators import joins


@pytest.fixture
def skewed(spark):
    """Return skewed join inputs: a third of the left rows have key 0, and some left keys have no match."""
    key = when(col("id") % 3 == 0, 0).when(col("id") > 1, col("id"))
    left_df = spark.range(3000).select(key.alias("key"), col("id").alias("left_id"))
    right_df = spark.range(500).select(
        floor(col("id") / 2).alias("key"), col("id").alias("right_id")
    )
    return left_df, right_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sharded_join_matches_regular_join(skewed, how):
    left_df, right_df = skewed
    assert_same_rows(
        joins.sharded_join(left_df, right_df, ["key"], how, shard_rows=30),
        left_df.join(right_df, "key", how),
    )


def test_sharded_join_distributes_hot_key_across_partitions(skewed):
    joined_df = joins.sharded_join(*skewed, ["key"], shard_rows=30).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = [
        size
        for (size,) in to_sorted_tuples(
            joined_df.filter("key = 0").groupBy("task").count(), "count"
        )
    ]
    assert sum(partition_sizes) == 2000
    assert max(partition_sizes) < 2000 / 3


def test_probe_join_distributes_skewed_probes_even_below_broadcast_limit(
    skewed, monkeypatch
):
    monkeypatch.setattr(joins, "PAIRING_SHARD_ROWS", 30)
    probes_df, input_df = skewed
    joined_df = joins.probe_join(input_df, probes_df, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = [
        size
        for (size,) in to_sorted_tuples(
            joined_df.filter("key = 0").groupBy("task").count(), "count"
        )
    ]
    assert sum(partition_sizes) == 2000
    assert max(partition_sizes) < 2000 / 3


@pytest.mark.parametrize("cramped", [False, True])
def test_interval_join_has_inclusive_bounds_and_ignores_nulls(
    spark, monkeypatch, cramped
):
    if cramped:
        shrink_size_limits(monkeypatch)
    events = [(event_id, 1, at(0)) for event_id in range(5)] + [
        (5, 1, None),
        (6, None, at(0)),
        (7, 2, at(0)),
    ]
    events_df = create_dataframe(
        spark, "event bigint, key bigint, moment timestamp", events
    )
    input_df = create_dataframe(
        spark,
        "key bigint, time timestamp",
        [(1, at(second)) for second in (-9000, -601, -600, 0, 600, 601)],
    )

    joined_df = joins.interval_join(events_df, input_df, ["key"], "moment", "time", 600)
    assert to_sorted_tuples(joined_df, "event", "time") == [
        (event_id, second) for event_id in range(5) for second in (-600, 0, 600)
    ]

    candidate_times = [
        second
        for (second,) in to_sorted_tuples(
            joins.prefilter_by_interval(
                events_df, input_df, ["key"], "moment", "time", 600
            ),
            "time",
        )
    ]
    assert [second for second in candidate_times if abs(second) != 601] == [
        -600,
        0,
        600,
    ]


def test_probe_join_computes_input_once_when_probes_exceed_broadcast_limit(
    spark, skewed, monkeypatch
):
    shrink_size_limits(monkeypatch)
    input_df, probes_df = skewed
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    joined_df = joins.probe_join(
        input_df.mapInArrow(count_rows, input_df.schema), probes_df, ["key"]
    )
    assert_same_rows(joined_df, input_df.join(probes_df, "key"))
    assert rows_computed.value == 3000
