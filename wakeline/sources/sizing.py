"""Scale shuffle partition counts with the input size."""

import math
from collections.abc import Sequence
from itertools import groupby
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame

from wakeline.sources.files import FileSystem

# Target on-disk bytes per sort task: about half a million reports, which are many times larger in memory.
TASK_BYTES = 16 << 20
# The same target for a summary, which has at most one row per report but is buffered by half as many sorts.
SUMMARY_TASK_BYTES = 32 << 20


def get_input_size_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the input files of ``rows``."""
    total_bytes = 0
    for _, uris in groupby(
        sorted(rows.inputFiles()), key=lambda uri: urlsplit(uri)[:2]
    ):
        paths = [unquote(uri) for uri in uris]
        total_bytes += FileSystem(rows.sparkSession, paths[0]).total_bytes(paths)
    return total_bytes


def estimate_sort_partitions(rows: DataFrame) -> int | None:
    """Return the partition count for sorting ``rows``, or None if the input is small enough to leave to Spark.

    Adaptive query execution never adds partitions, and coalesces them by compressed size, up to millions of reports
    per task. The estimate is rounded up to a power of two, so joining a small table between two operators rarely
    changes it and they can still share a shuffle.
    """
    return _estimate_partitions(rows, TASK_BYTES)


def _estimate_partitions(rows: DataFrame, bytes_per_task: int) -> int | None:
    spark = rows.sparkSession
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_partitions = math.ceil(get_input_size_bytes(rows) / bytes_per_task)
    if required_partitions <= min(
        configured_partitions, spark.sparkContext.defaultParallelism
    ):
        return None
    return max(configured_partitions, 1 << (required_partitions - 1).bit_length())


def repartition_for_sorting(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition ``rows`` by ``keys`` so that a larger input produces more partitions rather than larger ones."""
    num_partitions = estimate_sort_partitions(rows)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def repartition_summary(
    summary_df: DataFrame, keys: Sequence[str], source: DataFrame
) -> DataFrame:
    """Repartition a summary of ``source`` for a window over ``keys``, using more partitions for a larger source.

    This replaces the window's own shuffle. If the source is small, the shuffle is left to Spark.
    """
    num_partitions = _estimate_partitions(source, SUMMARY_TASK_BYTES)
    return (
        summary_df.repartition(num_partitions, *keys) if num_partitions else summary_df
    )
