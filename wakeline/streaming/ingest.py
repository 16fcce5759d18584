"""Streaming ingestion of CSV files as they arrive in a directory."""

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DoubleType, StructField, StructType

from wakeline.functions.clock import utc_date
from wakeline.operators.cleaning import filter_area_reports
from wakeline.operators.conforming import conform_reports
from wakeline.schemas import REPORT_SCHEMA
from wakeline.settings import SearchSettings
from wakeline.sources.archive import (
    CsvArchive,
    needs_alias,
    path_named,
    get_readable_path,
)
from wakeline.sources.files import FileSystem, escape_glob_path
from wakeline.sources.stored import write_partitioned
from wakeline.sources.tables import read_table_or_empty
from wakeline.streaming.feed import FILE_STREAM_OPTIONS
from wakeline.streaming.jobs import LiveJob

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class ArchiveIngest(LiveJob):
    """Appends the study's reports from each new CSV file to a table partitioned by ``report_date``.

    Spark's CSV stream assumes one schema for all files, so the stream only discovers new files without opening
    them, and each batch of files is read using its own headers. For a file that Spark would skip because of its name,
    a second query writes a marker file to the job's directory, which the stream tracks instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        settings: SearchSettings = SearchSettings(),
        files_per_batch: int = 1000,
    ):
        super().__init__(spark, output_dir)
        self.archive = CsvArchive(spark, input_dir)
        self.settings = settings
        self.files_per_batch = files_per_batch
        self.table = f"{output_dir}/result"
        self._notices = f"{output_dir}/notices"

    def writers(self) -> dict[str, DataStreamWriter]:
        self._notice_hidden_files()
        new_files = self._new_files(self.archive.root).union(
            self._new_files(self._notices)
        )
        rate_stream = (
            self.spark.readStream.format("rate").option("numPartitions", 1).load()
        )
        return {
            "result": new_files.writeStream.foreachBatch(self._load),
            "notices": rate_stream.writeStream.foreachBatch(
                lambda *_: self._notice_hidden_files()
            ),
        }

    def result(self) -> DataFrame:
        schema = StructType(
            [*REPORT_SCHEMA.fields, StructField("distance_to_center_km", DoubleType())]
        )
        return read_table_or_empty(self.spark, self.table, schema)

    def _new_files(self, directory: str) -> DataFrame:
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(_FILE_SCHEMA)
            .options(**FILE_STREAM_OPTIONS)
        )
        files = reader.load(
            escape_glob_path(directory),
            pathGlobFilter="*.csv",
            maxFilesPerTrigger=self.files_per_batch,
        )
        prefix = FileSystem(self.spark, directory).absolute(directory).rstrip("/") + "/"
        return files.select("_metadata.file_path", lit(prefix).alias("prefix"))

    def _notice_hidden_files(self) -> None:
        fs = FileSystem(self.spark, self._notices)
        fs.make_folder(self._notices)
        required_markers = {
            get_readable_path(name)
            for name in self.archive.stored_names()
            if needs_alias(name)
        }
        for marker in required_markers.difference(fs.names_in(self._notices)):
            fs.publish(f"{self._notices}/{marker}", path_named(marker))

    def _load(self, files: DataFrame, batch_id: int) -> None:
        names = (
            unquote(urlsplit(uri).path).removeprefix(prefix)
            for uri, prefix in files.collect()
        )
        # Some files with a marker are also discovered directly. Use only the marker so each file is read once.
        paths = [path_named(name) for name in names if not needs_alias(name)]
        with self.batches.next():
            conformed = conform_reports(self.archive.read(self.archive.layouts(paths)))
            reports = filter_area_reports(
                conformed, self.settings.period, self.settings.area
            )
            output = reports.withColumns(
                {"report_date": utc_date("report_time"), "batch_id": lit(batch_id)}
            )
            # A retried batch has the same files, so it overwrites exactly the partitions of its interrupted attempt.
            write_partitioned(
                output,
                self.table,
                "report_date",
                "batch_id",
                keep_other_partitions=True,
            )
