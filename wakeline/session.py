"""Recommended Spark session configuration. All operators also work with a caller-provided session."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy INT96 default, this type has row-group statistics, so time filters skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression dominates the time to build a large plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A search compiles more classes than the default cache holds, and streaming jobs reuse them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_CONFIG_OVERRIDE_LOCK = threading.Lock()


def session_builder(app_name: str = "wakeline") -> SparkSession.Builder:
    """Return a builder with the recommended config. The deployment sets master, memory and partition counts."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_CONFIG)


@contextmanager
def shuffle_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily override the shuffle partition count. Streaming queries started in the block keep the override."""
    with _CONFIG_OVERRIDE_LOCK:
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, partitions)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
