"""Exact top-k inner-product search, with cover trees over both the queries and the data."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from wakeline.llm.cover_tree import CoverTree, DualTreeSearch
from wakeline.sources.scratch import materialize

# Maximum vector components per block, which bounds task memory regardless of vector dimension.
_BLOCK_COMPONENTS = 1 << 21
# Maximum number of 8-byte values a task holds for its queries and their matches.
_TASK_NUMBERS = 1 << 23


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = 4_096,
    leaf_size: int = 64,
) -> DataFrame:
    """Return each query's top ``k`` matches in ``data``: ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    The score is the inner product: a long if both inputs hold integers (exact within the long range), else a double.
    Ties are broken by ascending id, a query never matches its own id, and all candidates are returned if there are
    fewer than ``k``. Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded, ids are deduplicated by keeping the minimum vector, and other columns are ignored
    regardless of name. If either input is empty, so is the result.

    Both inputs are hash-partitioned by id into balanced blocks, so duplicate vectors cause no skew, and each block
    is indexed once. A task holds as many query trees as fit in 64 MB and searches its data trees one at a time.
    The data is therefore replicated once per query group, and the kth-best scores from one block prune the next.
    """
    if min(k, block_rows, leaf_size) < 1:
        raise ValueError("k, block_rows and leaf_size must be positive")
    is_integral = all(
        isinstance(df.schema[vector].dataType.elementType, IntegralType)
        for df in (queries, data)
    )
    element_type = "bigint" if is_integral else "double"
    cleaned_dfs = [
        materialize(_clean_vectors(df, vec_id, vector, element_type))
        for df in (queries, data)
    ]
    counts, widths = zip(
        *(df.agg(F.count("*"), F.max(size("vector"))).first() for df in cleaned_dfs),
        strict=True,
    )
    width = max(1, *(width or 0 for width in widths))
    rows_per_block = max(min(block_rows, _BLOCK_COMPONENTS // width), 1)
    num_query_blocks, num_data_blocks = (
        max(math.ceil(count / rows_per_block), 1) for count in counts
    )
    num_partitions = int(data.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_query_groups = math.ceil(
        num_query_blocks / max(_TASK_NUMBERS // (rows_per_block * (width + 2 * k)), 1)
    )
    num_splits = min(num_data_blocks, math.ceil(num_partitions / num_query_groups))

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    query_trees = _build_cover_trees(
        cleaned_dfs[0], num_query_blocks, num_partitions, width, leaf_size
    )
    data_trees = _build_cover_trees(
        cleaned_dfs[1], num_data_blocks, num_partitions, width, leaf_size
    )
    candidates = (
        query_trees.select(
            col("block") % num_query_groups,
            explode_range(num_splits),
            lit(False),
            "tree",
        )
        .union(
            data_trees.select(
                explode_range(num_query_groups),
                col("block") % num_splits,
                lit(True),
                "tree",
            )
        )
        .toDF("group", "lane", "is_data", "tree")
        .withColumn("job", col("group").cast("bigint") * num_splits + col("lane"))
        .repartitionById(
            min(num_partitions, num_query_groups * num_splits),
            (col("job") % num_partitions).cast("int"),
        )
        .sortWithinPartitions("job", "is_data")
        .mapInArrow(
            partial(_search_trees, k=k),
            f"query_id bigint, vec_id bigint, score {element_type}",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _clean_vectors(rows: DataFrame, vec_id: str, vector: str, number: str) -> DataFrame:
    typed = rows.select(
        col(vec_id).cast("bigint"), col(vector).cast(f"array<{number}>")
    ).toDF("id", "vector")
    is_finite = forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    return (
        typed.filter(col("id").isNotNull() & is_finite)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _build_cover_trees(
    rows: DataFrame, num_blocks: int, num_partitions: int, width: int, leaf_size: int
) -> DataFrame:
    """Return one row per non-empty ``block`` with its serialized cover ``tree``."""

    def build_tree(block_table: pa.Table) -> pa.Table:
        block_table = block_table.sort_by("id")
        vectors = block_table["vector"].combine_chunks()
        components = vectors.flatten().to_numpy()
        points = np.zeros((len(vectors), width), components.dtype)
        points[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
            components
        )
        tree = CoverTree.build(block_table["id"].to_numpy(), points, leaf_size)
        return pa.table({"block": block_table["block"][:1], "tree": [tree.to_bytes()]})

    bucketed = rows.withColumn(
        "block", pmod(xxhash64("id"), lit(num_blocks)).cast("int")
    )
    # Hash partitioning so few block ids would cause collisions, and AQE would coalesce the partitions further.
    partitioned = bucketed.repartitionById(min(num_partitions, num_blocks), "block")
    return partitioned.groupBy("block").applyInArrow(
        build_tree, "block int, tree binary"
    )


def _search_trees(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Search each query tree against its job's data trees. Input must be sorted by job, with query trees first."""
    rows = (
        row
        for batch in batches
        for i in range(batch.num_rows)
        for row in batch.slice(i, 1).to_pylist()
    )
    for _, job_rows in groupby(rows, itemgetter("job")):
        searches = []
        for row in job_rows:
            tree = CoverTree.from_bytes(row["tree"])
            if row["is_data"]:
                for search in searches:
                    search.search(tree)
            else:
                searches.append(DualTreeSearch(tree, k))
        for search in searches:
            yield pa.record_batch(
                list(search.matches()), ["query_id", "vec_id", "score"]
            )
