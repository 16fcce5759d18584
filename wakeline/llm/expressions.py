"""Column expressions shared by the corpus operators. All of them run in the JVM."""

import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    from_json,
    get,
    inline,
    lit,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from wakeline.functions.columns import Operand, as_column, record


def pack_row(rows: DataFrame, **temp_cols: Operand) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions, and add ``temp_cols`` alongside it."""
    return rows.select(
        struct("*").alias("row"),
        *(as_column(value).alias(name) for name, value in temp_cols.items()),
    )


def unpack_row(rows: DataFrame, /, **result_cols: Operand) -> DataFrame:
    """Restore the columns packed by ``pack_row`` and add ``result_cols``, replacing columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): as_column(value).alias(name)
        for name, value in result_cols.items()
    }
    return rows.select(*columns.values())


def document_key(doc_id: Operand, *content: Operand) -> Column:
    """Build a non-null join key that sorts by ``id`` with nulls last and distinguishes documents sharing an id."""
    return record(
        anonymous=as_column(doc_id).isNull(), id=doc_id, content=xxhash64(*content)
    )


def join_packed_rows(df: DataFrame, packed_df: DataFrame) -> DataFrame:
    """Join each row of ``df`` to one packed ``row`` with the same document ``key``. The rows are shuffled once."""
    # Joining on structs would cast one key to the other's nullability, which costs a second shuffle.
    join_key = to_json("key").alias("key_text")
    deduplicated_df = packed_df.select(join_key, "row").dropDuplicates(["key_text"])
    return df.select("*", join_key).join(deduplicated_df, "key_text").drop("key_text")


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal. It is sent to the JVM as one JSON string, whereas ``lit`` makes a call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_table(
    spark: SparkSession, rows: Sequence[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame that, unlike one from ``createDataFrame``, can be read without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``body`` to it. Spark would otherwise recompute it at each use in a lambda."""
    return transform(F.array(value), lambda x: body(x))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so that Spark does not inline it into downstream filters."""
    return explode(F.array(value))


def indices(count: Column) -> Column:
    """Return the integers from 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def runs(items: Column, is_boundary: Callable[[Column, Column], Column]) -> Column:
    """Split an array into consecutive runs wherever ``is_boundary`` is true for two adjacent elements."""

    def split_runs(array: Column) -> Column:
        size = F.size(array)
        starts = F.filter(
            indices(size),
            lambda i: (i == 0) | is_boundary(get(array, i - 1), get(array, i)),
        )

        def slice_at(offsets: Column) -> Column:
            return transform(
                offsets,
                lambda i, n: F.slice(
                    array, i + 1, coalesce(get(offsets, n + 1), size) - i
                ),
            )

        return let(starts, slice_at)

    return let(items, split_runs)


def count_below(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the ascending ``sorted_values`` that are less than ``value`` using binary search. Return 0 for null."""
    sorted_array = nested_literal(list(sorted_values), "array<bigint>")
    strides = nested_literal(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))],
        "array<int>",
    )

    def binary_search(target: Column) -> Column:
        def advance(acc: Column, stride: Column) -> Column:
            return when(
                get(sorted_array, acc + stride - 1) < target, acc + stride
            ).otherwise(acc)

        return aggregate(strides, lit(0), advance)

    # Spark can lose track of a column referenced only inside a lambda, and then infers filters for the wrong table.
    return let(value, binary_search)
