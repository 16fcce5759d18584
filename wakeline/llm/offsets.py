"""Compute running totals in pseudo-random order without sending all rows for a key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright

_SLICES_PER_TASK = 4


def with_offset(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], amount: Column
) -> DataFrame:
    """Add ``offset``, the sum of ``amount`` over the preceding rows with the same keys. Keys must not be null.

    The first of ``order_cols`` must be a 64-bit hash. Its leading bits split each key into evenly sized slices, whose
    totals are aggregated before the shuffle, so no window over the input rows spans more than one slice. The number
    of slices scales with ``spark.sql.shuffle.partitions`` and does not affect the result. The input is shuffled once
    and read twice.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_id = shiftright(
        order_cols[0], 64 - (_SLICES_PER_TASK * num_partitions).bit_length()
    )
    slice_keys = [*keys, "slice"]

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value).over(window), lit(0))

    slice_totals_df = df.groupBy(*keys, slice_id.alias("slice")).agg(
        F.sum(amount).alias("sum")
    )
    slice_offsets_df = slice_totals_df.select(
        *slice_keys, sum_preceding(col("sum"), keys, ["slice"]).alias("offset")
    )
    joined_df = df.withColumn("slice", slice_id).join(
        slice_offsets_df.hint("merge"), slice_keys
    )
    return joined_df.select(
        *df.columns,
        (col("offset") + sum_preceding(amount, slice_keys, order_cols)).alias("offset")
    )
