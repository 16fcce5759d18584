"""Streaming source: a directory that receives Parquet deliveries in ``received_at`` order."""

import math
import time
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    spark_partition_id,
    struct,
    when,
)

from wakeline.functions.clock import elapsed_seconds
from wakeline.functions.predicates import is_valid_position
from wakeline.operators.cleaning import merge_duplicates
from wakeline.schemas import FEED_SCHEMA, REPORT_COLUMNS, REPORT_KEY
from wakeline.settings import MAX_DELAY_SECONDS
from wakeline.sources.files import FileSystem
from wakeline.sources.scratch import create_scratch_folder

# Sentinel timestamp that closes a feed. Advancing event time to it flushes everything that jobs still buffer.
END_OF_FEED = datetime(9000, 1, 1, tzinfo=UTC)
# By default Spark ignores files a week older than the newest, and moved files keep their modification time.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
ROWS_PER_FILE = 1_000_000


def write_in_order(
    reports: DataFrame, output_dir: str, num_partitions: int
) -> list[str]:
    """Write ``reports`` to a new directory, range-partitioned by ``received_at``; return file names, earliest first."""
    with_partition_id = reports.select(
        *FEED_SCHEMA.names, spark_partition_id().alias("_split")
    )
    with_partition_id.repartitionByRange(num_partitions, "received_at", "_split").drop(
        "_split"
    ).write.parquet(output_dir)
    return [
        name
        for name in FileSystem(reports.sparkSession, output_dir).names_in(output_dir)
        if name.endswith(".parquet")
    ]


@dataclass(frozen=True)
class Feed:
    """Provides streaming DataFrames over the feed in ``folder``.

    A report is on time if it was received within ``max_delay_seconds`` after its event time. This depends only on
    the row, not on its micro-batch, so results never depend on batch boundaries or restarts.

    A backlog is read oldest file first, in batches of about ``batch_bytes``, which bounds a job's state. Files within
    a delivery may overlap in ``received_at``, so jobs with a watermark read a sorted copy. Set ``in_order`` to skip
    the copy if no file contains a report received before one in an older file, as is the case after :meth:`replay`.
    """

    spark: SparkSession
    folder: str
    max_delay_seconds: int = MAX_DELAY_SECONDS
    batch_bytes: int = 1 << 30
    in_order: bool = False

    def reports(self) -> DataFrame:
        """Stream all reports as they arrive."""
        return self._rows().filter(col("received_at") < lit(END_OF_FEED))

    def not_on_time(self) -> DataFrame:
        """Stream reports that are late, future-dated or missing a timestamp."""
        return self.reports().filter(~self._is_on_time())

    def reports_and_ticks(self, predicate: Column | None = None) -> DataFrame:
        """Stream valid, on-time reports matching ``predicate`` as they arrive, including duplicates.

        Other rows become heartbeats with a null ``mmsi``, timestamped with ``received_at``. Event time therefore
        advances even when nothing matches, and a transponder with a fast clock cannot push it past pending reports.
        """
        is_accepted = (
            self._is_on_time()
            & is_valid_position()
            & (lit(True) if predicate is None else predicate)
        )
        return (
            self._rows()
            .select(
                "received_at",
                when(is_accepted, struct(*REPORT_COLUMNS)).alias("report"),
            )
            .select("report.*", "received_at")
            .withColumn("report_time", coalesce("report_time", "received_at"))
            .drop("received_at")
        )

    def distinct_reports(self, predicate: Column | None = None) -> DataFrame:
        """Deduplicate valid, on-time reports matching ``predicate`` under a watermark, emitting each on first arrival.

        Spark's streaming deduplication has no map-side combine. Deduplicating first with the input partition ID as
        a salt prevents a heavily duplicated report from overloading one task.
        """
        reports = self._watermarked(predicate).filter(
            col("report_time") < lit(END_OF_FEED)
        )
        partially_deduped = reports.withColumn(
            "_salt", spark_partition_id()
        ).dropDuplicates([*REPORT_KEY, "_salt"])
        return partially_deduped.drop("_salt").dropDuplicates(list(REPORT_KEY))

    def settled_reports(
        self, predicate: Column | None = None, attributes: bool = True
    ) -> DataFrame:
        """Deduplicate valid, on-time reports matching ``predicate``, emitting each once the watermark passes it.

        Each micro-batch therefore covers a complete event-time range following the previous one. The ``attributes``
        come from the duplicate that sorts highest. A row with a null ``mmsi`` at ``END_OF_FEED`` ends the stream.
        """
        return merge_duplicates(
            self._watermarked(predicate).select(
                *(REPORT_COLUMNS if attributes else REPORT_KEY)
            )
        )

    def close(self) -> None:
        """Mark the end of the feed with two sentinel rows. The second advances the watermark past the first."""
        sentinel_times = [
            END_OF_FEED,
            END_OF_FEED + timedelta(days=1, seconds=self.max_delay_seconds),
        ]
        sentinels = self.spark.range(1, numPartitions=1).select(
            explode(lit(sentinel_times)).alias("received_at")
        )
        sentinels.write.parquet(f"{self.folder}/end-of-feed", "ignore")

    def replay(
        self,
        reports: DataFrame,
        num_deliveries: int = 2,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> Iterator[int]:
        """Replay recorded ``reports`` in ``received_at`` order, then close the feed.

        Yields each delivery's index once its files are in the feed directory. Each file covers its own time range,
        so a delivery of any size can be read in bounded batches.
        """
        num_partitions = max(
            num_deliveries,
            self.spark.sparkContext.defaultParallelism,
            math.ceil(reports.count() / rows_per_file),
        )
        staging_dir = f"{create_scratch_folder(self.spark, 'replay')}/files"
        names = write_in_order(reports, staging_dir, num_partitions)

        fs = FileSystem(self.spark, self.folder)
        base_mtime = time.time() - len(names) - 1
        fs.make_folder(self.folder)
        for delivery in range(num_deliveries):
            for index in range(
                len(names) * delivery // num_deliveries,
                len(names) * (delivery + 1) // num_deliveries,
            ):
                fs.set_modified(f"{staging_dir}/{names[index]}", base_mtime + index)
                fs.move(
                    f"{staging_dir}/{names[index]}", f"{self.folder}/{names[index]}"
                )
            if delivery == num_deliveries - 1:
                self.close()
            yield delivery

    def _rows(self) -> DataFrame:
        reader = self.spark.readStream.schema(FEED_SCHEMA)
        return reader.options(
            **FILE_STREAM_OPTIONS, maxBytesPerTrigger=self.batch_bytes
        ).parquet(self.folder)

    def _is_on_time(self) -> Column:
        return (
            elapsed_seconds("report_time", "received_at")
            .between(0, self.max_delay_seconds)
            .eqNullSafe(True)
        )

    def _watermarked(self, predicate: Column | None) -> DataFrame:
        """Stream valid, on-time, matching reports and end-of-feed sentinels, with a watermark that drops none."""
        return (
            self.reports_and_ticks(predicate)
            .withWatermark("report_time", f"{self.max_delay_seconds + 1} seconds")
            .filter(col("mmsi").isNotNull() | (col("report_time") >= lit(END_OF_FEED)))
        )
