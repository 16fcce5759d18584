"""The persisted vessel register, updated from batches of static reports."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.vessels import (
    merge_entries,
    drop_entry_timestamps,
    build_register_entries,
)
from wakeline.schemas import STATIC_REPORT_SCHEMA
from wakeline.sources.stored import SnapshotTable
from wakeline.sources.tables import create_empty_table


class VesselRegister:
    """One row per vessel with its latest known name, call sign, type and hull size."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self._table = SnapshotTable(spark, f"{store_dir}/register")
        self._schema = build_register_entries(
            create_empty_table(spark, STATIC_REPORT_SCHEMA)
        ).schema

    def upsert(self, static_reports: DataFrame) -> None:
        """Upsert a batch. Stored values keep their report timestamps, so late or duplicate rows are safe to merge."""
        entries = self._table.read(self._schema).unionByName(
            build_register_entries(static_reports)
        )
        self._table.write(merge_entries(entries))

    def read(self) -> DataFrame:
        """Read the current snapshot of the register."""
        return drop_entry_timestamps(self._table.read(self._schema))
