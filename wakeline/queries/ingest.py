"""Ingest queries that read, parse and store reports."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.conforming import conform_reports, profile_parsing
from wakeline.plans import loading
from wakeline.queries.inputs import archive_folder
from wakeline.schemas import REQUIRED_FIELDS
from wakeline.settings import Period
from wakeline.sources.archive import CsvArchive, replay_files
from wakeline.sources.scratch import create_scratch_folder
from wakeline.sources.tables import read_table


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive as string columns, mapping each file's header to the standard column names."""
    return CsvArchive(spark, archive_folder(spark, data_dir)).read()


def load_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed reports for the study period from the archive."""
    return loading.load_positions(spark, archive_folder(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the raw reports to the typed report schema."""
    return conform_reports(read_table(spark, data_dir, "raw_reports"))


def parse_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable values per typed field, and report the most frequent unparseable value."""
    return profile_parsing(read_table(spark, data_dir, "raw_reports"))


def raw_report_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid raw reports to a typed table and return the quarantined rows with their rejection reasons."""
    raw_reports = read_table(spark, data_dir, "raw_reports")
    _, quarantine = loading.land_reports(
        raw_reports, create_scratch_folder(spark, "quarantine"), Period()
    )
    return quarantine.select("reason", *REQUIRED_FIELDS)


def archive_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archive in a date-partitioned table and return summary statistics per day."""
    landed_reports, _ = loading.land_archive(
        spark, archive_folder(spark, data_dir), create_scratch_folder(spark, "landing")
    )
    return loading.describe_landing(landed_reports)


def incremental_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archive files incrementally as each batch arrives and return the load ledger."""
    scratch_dir = create_scratch_folder(spark, "loads")
    loader = loading.IncrementalLoader(spark, f"{scratch_dir}/store")
    for _ in replay_files(
        read_table(spark, data_dir, "archive_lines"), f"{scratch_dir}/inbox"
    ):
        loader.run(f"{scratch_dir}/inbox")
    return loader.ledger()
