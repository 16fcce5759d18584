"""Ingest raw reports into typed tables: as a full load, with a quarantine, or incrementally with a file ledger."""

from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, StringType, StructField, StructType

from wakeline.functions.clock import utc_date
from wakeline.functions.predicates import in_period
from wakeline.operators.conforming import conform_reports, rejection_reason
from wakeline.schemas import REPORT_COLUMNS, REPORT_SCHEMA
from wakeline.settings import Period
from wakeline.sources.archive import CsvArchive, Layout
from wakeline.sources.scratch import cached
from wakeline.sources.stored import write_partitioned
from wakeline.sources.tables import read_table_or_empty

LANDED_SCHEMA = StructType(
    [
        *REPORT_SCHEMA.fields,
        StructField("file_path", StringType()),
        StructField("report_date", DateType()),
    ]
)
LEDGER_SCHEMA = "file_path string, status string, missing_columns string, rows_read bigint, rows_loaded bigint"


def load_positions(
    spark: SparkSession, input_dir: str, period: Period = Period()
) -> DataFrame:
    """Load typed reports for ``period`` from a CSV directory, filtering by row timestamp rather than file name."""
    return conform_reports(CsvArchive(spark, input_dir).read()).filter(
        in_period(period)
    )


def land_reports(
    raw_reports: DataFrame,
    output_dir: str,
    period: Period | None = None,
    keep: tuple[str, ...] = (),
) -> tuple[DataFrame, DataFrame]:
    """Write raw reports to a valid table and a quarantine table, and return both. A rerun overwrites them.

    ``landed/section=reports`` holds the valid, typed reports with the ``keep`` columns, partitioned by
    ``report_date``. ``landed/section=quarantine`` holds rejected rows with their ``reason`` and all original fields.
    Both are written in a single pass, so every row lands in exactly one of them.
    """
    original = struct(*raw_reports.columns).alias("original")
    is_valid = col("reason").isNull()
    routed = (
        conform_reports(raw_reports, *keep, original)
        .withColumn("reason", rejection_reason(period))
        .withColumns(
            {
                "original": when(~is_valid, col("original")),
                "section": when(is_valid, "reports").otherwise("quarantine"),
                "report_date": when(is_valid, utc_date("report_time")),
            }
        )
    )
    write_partitioned(routed, f"{output_dir}/landed", "section", "report_date")

    def read_section(section: str, *columns: str) -> DataFrame:
        return read_table_or_empty(
            raw_reports.sparkSession,
            f"{output_dir}/landed/section={section}",
            routed.select(*columns).schema,
        )

    quarantine = read_section("quarantine", "reason", "original").select(
        "reason", "original.*"
    )
    return read_section("reports", *REPORT_COLUMNS, *keep, "report_date"), quarantine


def land_archive(
    spark: SparkSession, input_dir: str, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Ingest a directory of CSV files with :func:`land_reports`, recording each row's ``file_path``."""
    return land_reports(
        CsvArchive(spark, input_dir).read(), output_dir, keep=("file_path",)
    )


def describe_landing(landed_reports: DataFrame) -> DataFrame:
    """Return the report, vessel and source file counts and the time range for each day of a landed archive."""
    return landed_reports.groupBy("report_date").agg(
        count("*").alias("reports"),
        count_distinct("mmsi").alias("vessels"),
        count_distinct("file_path").alias("files"),
        F.min("report_time").alias("first_time"),
        F.max("report_time").alias("last_time"),
    )


class IncrementalLoader:
    """Loads each delivered CSV file exactly once into ``reports`` in ``store_dir``, and records it in ``ledger``.

    Each load writes its reports under the next ``load_id``, then commits its ledger entries as a single file. If it
    is interrupted in between, the next run reuses the ID and overwrites the uncommitted reports.
    """

    def __init__(self, spark: SparkSession, store_dir: str, period: Period = Period()):
        self.spark = spark
        self.period = period
        self._reports = f"{store_dir}/reports"
        self._ledger = f"{store_dir}/ledger"

    def ledger(self) -> DataFrame:
        """Return each processed file's status (``loaded`` or ``rejected``), missing columns and row counts."""
        return read_table_or_empty(self.spark, self._ledger, LEDGER_SCHEMA)

    def reports(self) -> DataFrame:
        """Return the reports from all committed loads."""
        loaded = read_table_or_empty(
            self.spark,
            self._reports,
            StructType([*LANDED_SCHEMA.fields]).add("load_id", "integer"),
        )
        return loaded.filter(col("load_id") < self._next_load_id()).drop("load_id")

    def run(self, input_dir: str, files_per_load: int = 1000) -> int:
        """Load files not yet in the ledger, committing every ``files_per_load`` files; return the new file count."""
        archive = CsvArchive(self.spark, input_dir)
        processed_files = set(
            self.ledger().select("file_path").toArrow()["file_path"].to_pylist()
        )
        new_files = [
            path for path in archive.file_paths() if path not in processed_files
        ]
        for paths in batched(new_files, files_per_load):
            self._load(archive, archive.layouts(paths), self._next_load_id())
        return len(new_files)

    def _next_load_id(self) -> int:
        (max_load_id,) = (
            read_table_or_empty(
                self.spark, self._ledger, "file_path string, load_id int"
            )
            .agg(F.max("load_id"))
            .first()
        )
        return 0 if max_load_id is None else max_load_id + 1

    def _load(
        self, archive: CsvArchive, layouts: dict[str, Layout], load_id: int
    ) -> None:
        missing_columns = pa.array(
            [",".join(layout.missing) or None for layout in layouts.values()],
            pa.string(),
        )
        files = self.spark.createDataFrame(
            pa.table({"file_path": list(layouts), "missing_columns": missing_columns})
        )
        with cached(conform_reports(archive.read(layouts), "file_path")) as conformed:
            period_reports = conformed.filter(in_period(self.period)).withColumn(
                "report_date", utc_date("report_time")
            )
            write_partitioned(
                period_reports, f"{self._reports}/load_id={load_id}", "report_date"
            )

            row_counts = conformed.groupBy("file_path").agg(
                count("*").alias("rows_read"),
                count_if(in_period(self.period)).alias("rows_loaded"),
            )
            ledger_entries = files.join(row_counts, "file_path", "left").select(
                "file_path",
                when(col("missing_columns").isNull(), "loaded")
                .otherwise("rejected")
                .alias("status"),
                "missing_columns",
                zeroifnull("rows_read").alias("rows_read"),
                zeroifnull("rows_loaded").alias("rows_loaded"),
            )
            ledger_entries.repartition(1).write.parquet(
                f"{self._ledger}/load_id={load_id}", "overwrite"
            )
