"""Plain Parquet tables with crash-safe, in-place updates.

Each table expects one writer at a time.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StructField, StructType

from wakeline.sources.files import FileSystem
from wakeline.sources.tables import create_empty_table, read_table_or_empty

_COMPRESSION = "zstd"


def write_partitioned(
    df: DataFrame,
    folder: str,
    *partition_columns: str,
    keep_other_partitions: bool = False,
    arranged: bool = False,
) -> None:
    """Overwrite a table, or only the partitions in ``df``. Large partitions are split and small ones coalesced.

    Rebalancing requires a shuffle. Set ``arranged`` to skip it if ``df`` is already balanced and each task writes
    to only a few table partitions.
    """
    FileSystem(df.sparkSession, folder).require_replaceable(
        folder, f"{partition_columns[0]}="
    )
    balanced_df = df if arranged else df.hint("rebalance", *partition_columns)
    writer = (
        balanced_df.write.partitionBy(*partition_columns)
        .mode("overwrite")
        .option("compression", _COMPRESSION)
    )
    writer.option(
        "partitionOverwriteMode", "dynamic" if keep_other_partitions else "static"
    ).parquet(folder)


def collect_distinct_days(df: DataFrame, day: Column | str) -> list[date]:
    """Collect the sorted distinct values of a date column. Dates have low cardinality, so the result stays small."""
    return sorted(df.select(day).distinct().toArrow().column(0).to_pylist())


class DailyTable:
    """A large table partitioned by the date column ``day``. ``schema`` excludes the partition column."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, day: str):
        self.spark = spark
        self.folder = folder
        self.day = day
        self.schema = StructType([*schema.fields, StructField(day, DateType())])
        self._files = FileSystem(spark, folder)
        self._staged = f"{folder}/_rewrite/rows"

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for ``days``."""
        df = read_table_or_empty(self.spark, self.folder, self.schema)
        return df if days is None else df.filter(col(self.day).isin(list(days)))

    def create(self, df: DataFrame, arranged: bool = False) -> None:
        """Create or overwrite the whole table with ``df``. See :func:`write_partitioned` for ``arranged``."""
        write_partitioned(
            df.select(*self.schema.names), self.folder, self.day, arranged=arranged
        )

    def replace_days(
        self, df: DataFrame, days: Collection[date], arranged: bool = False
    ) -> None:
        """Overwrite only the partitions for ``days`` with ``df``, truncating those that have no rows in ``df``.

        ``df`` may be derived from this table. It is fully staged first, so a crash during the partition swap
        loses no data: :meth:`recover` completes the swap.
        """
        self.recover()
        replacement_df = df.filter(col(self.day).isin(list(days))).select(
            *self.schema.names
        )
        write_partitioned(replacement_df, self._staged, self.day, arranged=arranged)
        for day in days:
            self._files.make_folder(f"{self._staged}/{self.day}={day}")
        self._files.touch(f"{self._staged}/_PENDING")
        self.recover()

    def recover(self) -> None:
        """Commit any pending staged partitions. Writers must call this before reading the table."""
        if not self._files.exists(f"{self._staged}/_PENDING"):
            return
        staged_partitions = {
            name
            for name in self._files.names_in(self._staged)
            if name.startswith(f"{self.day}=")
        }
        partitions_to_overwrite = staged_partitions.intersection(
            self._files.names_in(self.folder)
        )
        for name in staged_partitions - partitions_to_overwrite:
            self._files.move(f"{self._staged}/{name}", f"{self.folder}/{name}")
        if partitions_to_overwrite:
            staged_df = read_table_or_empty(self.spark, self._staged, self.schema)
            writer = staged_df.write.options(
                partitionOverwriteMode="dynamic", compression=_COMPRESSION
            )
            writer.parquet(self.folder, "overwrite", self.day)
            for name in partitions_to_overwrite:
                if not self._files.names_in(f"{self._staged}/{name}"):
                    staged_df.drop(self.day).limit(0).write.parquet(
                        f"{self.folder}/{name}", "overwrite"
                    )
        self._files.move(f"{self._staged}/_PENDING", f"{self._staged}/_SWAPPED")


class SnapshotTable:
    """A small table, such as one row per vessel, written as full snapshots with increasing version numbers.

    Versions alternate between two folders and are committed by a marker file, so the latest committed
    version stays readable while the next one is computed from it.
    """

    _MARKER = "_VERSION_"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._slots = (f"{folder}/a", f"{folder}/b")
        self._files = FileSystem(spark, folder)

    def _version_in(self, slot: str) -> int:
        markers = (
            name for name in self._files.names_in(slot) if name.startswith(self._MARKER)
        )
        return max(
            (int(name.removeprefix(self._MARKER)) for name in markers), default=-1
        )

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there is none."""
        return max(map(self._version_in, self._slots))

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the latest version (empty if there is none). The result stays valid across one subsequent write."""
        if self.version < 0:
            return create_empty_table(self.spark, schema)
        return read_table_or_empty(
            self.spark, max(self._slots, key=self._version_in), schema
        )

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as ``version``, which defaults to the next version number."""
        latest_version = self.version
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            raise ValueError(
                f"version {version} does not follow version {latest_version}"
            )
        slot = min(self._slots, key=self._version_in)
        df.write.parquet(slot, "overwrite")
        self._files.touch(f"{slot}/{self._MARKER}{version}")
