"""Streaming job base classes: checkpoints, a side table for late or misdated reports, and exactly-once output."""

import logging
import math
import time
import uuid
from abc import ABC, abstractmethod
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, unix_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wakeline.schemas import FEED_SCHEMA, FIX_COLUMNS
from wakeline.session import shuffle_partitions
from wakeline.sources.files import FileSystem
from wakeline.sources.scratch import ScratchGenerations
from wakeline.sources.stored import SnapshotTable
from wakeline.sources.tables import read_table_or_empty
from wakeline.streaming.feed import (
    FILE_STREAM_OPTIONS,
    ROWS_PER_FILE,
    Feed,
    write_in_order,
)

logger = logging.getLogger(__name__)

FIX_SCHEMA = "mmsi bigint, report_time timestamp, latitude double, longitude double"
# Spark retains progress for only the last 100 batches of a query, so poll it while the query runs.
_PROGRESS_INTERVAL_SECONDS = 2


class LiveJob(ABC):
    """Streaming queries whose tables and checkpoints are stored in ``output_dir``. Restarting resumes the job."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        self.batches = ScratchGenerations()

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the stream writers by query name, with no checkpoint location or trigger set."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, state_partitions: int | None = None, **trigger: Any
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger such as ``processingTime="1 minute"``.

        Every batch commits every state partition, and the partition count is fixed at the first start. It defaults
        to one per core rather than to the session's shuffle partitions, which are sized for batch jobs.
        """
        writers = self.writers()
        with shuffle_partitions(
            self.spark, state_partitions or self.spark.sparkContext.defaultParallelism
        ):
            return [
                writer.option(
                    "checkpointLocation", f"{self.output_dir}/checkpoints/{name}"
                )
                .trigger(**trigger)
                .start()
                for name, writer in writers.items()
            ]

    def run(self, state_partitions: int | None = None, **trigger: Any) -> None:
        """Run the queries until all terminate or one fails, logging reports dropped due to out-of-order delivery."""
        queries = self.start(state_partitions, **trigger)
        active_queries = dict.fromkeys(queries, -1)
        try:
            while active_queries:
                for query, last_logged_batch_id in list(active_queries.items()):
                    try:
                        terminated = query.awaitTermination(_PROGRESS_INTERVAL_SECONDS)
                    finally:
                        active_queries[query] = _log_watermark_drops(
                            query, last_logged_batch_id
                        )
                    if terminated:
                        del active_queries[query]
        finally:
            for query in queries:
                query.stop()

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self.run(state_partitions, availableNow=True)


class FeedSorter(LiveJob):
    """Copies new data from ``source`` to ``feed`` as files ordered by ``received_at``.

    All pending files are sorted together, regardless of size. This is stateless, and wherever batch boundaries
    later fall in the copy, no batch advances the watermark past the reports in the next.
    """

    def __init__(self, source: Feed, output_dir: str):
        super().__init__(source.spark, output_dir)
        self.source = source
        self.feed = replace(source, folder=f"{output_dir}/feed", in_order=True)
        self._files = FileSystem(self.spark, output_dir)

    def writers(self) -> dict[str, DataStreamWriter]:
        stream = (
            self.spark.readStream.schema(FEED_SCHEMA)
            .options(**FILE_STREAM_OPTIONS)
            .parquet(self.source.folder)
        )
        with_file_metadata = stream.select(
            "*", "_metadata.file_path", "_metadata.file_size"
        )
        return {"feed": with_file_metadata.writeStream.foreachBatch(self._deliver)}

    def result(self) -> DataFrame:
        return self.spark.read.schema(FEED_SCHEMA).parquet(
            self.feed.folder, recursiveFileLookup=True
        )

    def _deliver(self, reports: DataFrame, batch_id: int) -> None:
        prev_dir, target_dir = (
            f"{self.feed.folder}/delivery-{delivery}"
            for delivery in (batch_id - 1, batch_id)
        )
        # A delivery is published in a single move, so an interrupted attempt leaves it either complete or absent.
        if self._files.exists(target_dir):
            return
        staging_dir = f"{self.output_dir}/staging/{uuid.uuid4().hex}"
        names = write_in_order(reports, staging_dir, self._parts(reports))
        prev_mtimes = (
            self._files.modified(f"{prev_dir}/{name}")
            for name in self._files.names_in(prev_dir)
        )
        base_mtime = max([time.time() - len(names), *prev_mtimes])
        for offset, name in enumerate(names, 1):
            self._files.set_modified(f"{staging_dir}/{name}", base_mtime + offset)
        self._files.move(staging_dir, target_dir)

    def _parts(self, reports: DataFrame) -> int:
        """Return the output file count. Batches read whole files, so inputs are not merged beyond the batch size."""
        file_stats = reports.groupBy("file_path", "file_size").count()
        num_files, total_bytes, num_rows = (
            file_stats.agg(count("*"), F.sum("file_size"), F.sum("count"))
            .fillna(0)
            .first()
        )
        return max(
            1,
            math.ceil(num_rows / ROWS_PER_FILE),
            min(num_files, math.ceil(total_bytes / self.feed.batch_bytes)),
        )


class OnTimeJob(LiveJob):
    """A job over the on-time reports of ``feed``. The others go to a side table, for a batch job to pick up.

    Unless the feed is ``in_order``, the job keeps a sorted copy of it in ``output_dir`` and reads that.
    """

    def __init__(self, feed: Feed, output_dir: str):
        super().__init__(feed.spark, output_dir)
        self._sorter = (
            None if feed.in_order else FeedSorter(feed, f"{output_dir}/sorted")
        )
        self.feed = self._sorter.feed if self._sorter else feed
        self._files = FileSystem(self.spark, output_dir)
        if self._sorter:
            self._files.make_folder(self.feed.folder)
        self.table = f"{output_dir}/result"
        self._side_table = f"{output_dir}/set_aside"

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer for the result table."""

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "set_aside": _build_append_writer(
                self.feed.not_on_time(), self._side_table
            ),
            "result": self.writer(),
        }

    def start(
        self, state_partitions: int | None = None, **trigger: Any
    ) -> list[StreamingQuery]:
        # Checkpoints track files by path, so switching the source directory would reprocess every report.
        is_resuming, was_sorted = (
            self._files.exists(f"{self.output_dir}/{prefix}checkpoints")
            for prefix in ("", "sorted/")
        )
        if is_resuming and was_sorted != bool(self._sorter):
            raise ValueError(
                f"the job in {self.output_dir} can only resume on a feed with in_order={not was_sorted}"
            )
        if not self._sorter:
            return super().start(state_partitions, **trigger)
        self._sorter.catch_up()
        queries = super().start(state_partitions, **trigger)
        is_bounded = trigger.get("availableNow") or trigger.get("once")
        return queries if is_bounded else [*queries, *self._sorter.start(**trigger)]

    def set_aside(self) -> DataFrame:
        """Return the reports that were late, future-dated or missing a timestamp."""
        return read_table_or_empty(self.spark, self._side_table, FEED_SCHEMA)


class AppendJob(OnTimeJob):
    """Base job for append-only queries that need only Spark's built-in stateful operators."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the stream of rows to append."""

    def writer(self) -> DataStreamWriter:
        return _build_append_writer(self.stream(), self.table)

    def result(self) -> DataFrame:
        return read_table_or_empty(
            self.spark, self.table, self.stream().schema.simpleString()
        )


class StatefulBatchJob(OnTimeJob):
    """Base job that runs batch operators on each micro-batch and persists a small state table between batches."""

    result_schema: str
    carried_schema: str = FIX_SCHEMA

    @abstractmethod
    def inflow(self) -> DataFrame:
        """Return the job's input stream."""

    @abstractmethod
    def step(self, batch: DataFrame, state: DataFrame, batch_id: int) -> DataFrame:
        """Write the output for ``batch`` idempotently and return the state for the next batch."""

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` in a staging table, which the next batch overwrites to keep storage bounded."""
        table_path = f"{self.output_dir}/working/{name}"
        df.write.parquet(table_path, "overwrite")
        return read_table_or_empty(self.spark, table_path, df.schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` to the batch's result partition, overwriting any output from an interrupted attempt."""
        df.write.parquet(f"{self.table}/batch_id={batch_id}", "overwrite")

    def writer(self) -> DataStreamWriter:
        return self.inflow().writeStream.foreachBatch(self._process)

    def result(self) -> DataFrame:
        return read_table_or_empty(self.spark, self.table, self.result_schema)

    def _process(self, micro_batch: DataFrame, batch_id: int) -> None:
        # Consume the whole batch even if it was already processed, since that is what commits the state store.
        batch = self.stage(micro_batch, "inflow")
        state_table = SnapshotTable(self.spark, f"{self.output_dir}/carried")
        if state_table.version < batch_id and not batch.isEmpty():
            with self.batches.next():
                state_table.write(
                    self.step(batch, state_table.read(self.carried_schema), batch_id),
                    batch_id,
                )


class EventTimeOrderedJob(StatefulBatchJob):
    """Base job that processes each vessel's reports in event-time order.

    Spark's state store buffers reports until the watermark passes them, so each micro-batch continues where the
    previous one ended. Batch operators then do the processing, which spreads even a single high-volume vessel over
    many tasks, and a few rows per vessel are kept as state for the next batch.
    """

    @abstractmethod
    def settled(self) -> DataFrame:
        """Stream the job's input reports, emitting each once the watermark passes it."""

    def inflow(self) -> DataFrame:
        return self.settled()


def log_out_of_order_reports(dropped_count: int) -> None:
    """Log an error if any reports were dropped because they were delivered out of order."""
    if dropped_count:
        logger.error(
            "%d on-time reports were delivered after later ones and are not in the result",
            dropped_count,
        )


def get_latest_epoch_second(reports: DataFrame) -> int | None:
    """Return the latest ``report_time`` in epoch seconds, or ``None`` if there are no reports."""
    return reports.agg(unix_seconds(F.max("report_time"))).first()[0]


def get_latest_fixes(reports: DataFrame) -> DataFrame:
    """Return the latest fix for each vessel, breaking ties by latitude and then longitude."""
    latest = (
        reports.dropna(subset=["mmsi"])
        .groupBy("mmsi")
        .agg(F.max(struct(*FIX_COLUMNS)).alias("last"))
    )
    return latest.select("mmsi", "last.*")


def _log_watermark_drops(query: StreamingQuery, last_logged_batch_id: int) -> int:
    """Log watermark drop counts for batches after ``last_logged_batch_id``; return the ID of the last batch logged."""
    for progress in query.recentProgress:
        dropped_count = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if dropped_count and progress.batchId > last_logged_batch_id:
            log_out_of_order_reports(dropped_count)
            last_logged_batch_id = progress.batchId
    return last_logged_batch_id


def _build_append_writer(stream: DataFrame, table_path: str) -> DataStreamWriter:
    return stream.writeStream.format("parquet").option("path", table_path)
