"""The persisted position table, kept up to date with the provider's corrections (upserts and deletes)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from wakeline.functions.clock import utc_date
from wakeline.operators.cleaning import deduplicate_by_time, filter_valid_reports
from wakeline.operators.joins import plan_broadcast_groups, fits_broadcast, lookup_join
from wakeline.schemas import (
    ATTRIBUTE_COLUMNS,
    REPORT_COLUMNS,
    REPORT_KEY,
    REPORT_SCHEMA,
)
from wakeline.sources.stored import DailyTable

# The latest correction applied to a row. Deleted reports remain as tombstones so older upserts cannot restore them.
_CORRECTION_STATE_SCHEMA = StructType(
    [
        StructField("issued_at", TimestampType()),
        StructField("correction_id", LongType()),
        StructField("withdrawn", BooleanType()),
    ]
)


def filter_valid_corrections(corrections: DataFrame) -> DataFrame:
    """Return the corrections that reference a valid report and have a supported ``change_type``."""
    return filter_valid_reports(corrections).filter(
        col("change_type").isin("upsert", "delete")
    )


class PositionStore:
    """A table with one row per vessel, time and position, partitioned by ``report_date``."""

    def __init__(self, spark: SparkSession, store_dir: str):
        schema = StructType([*REPORT_SCHEMA.fields, *_CORRECTION_STATE_SCHEMA.fields])
        self._table = DailyTable(spark, f"{store_dir}/positions", schema, "report_date")

    def create(self, reports: DataFrame) -> None:
        """Create or replace the table from the deduplicated, valid ``reports``."""
        null_state = {
            field.name: lit(None).cast(field.dataType)
            for field in _CORRECTION_STATE_SCHEMA
        }
        positions = deduplicate_by_time(reports).withColumns(
            null_state | {"report_date": utc_date("report_time")}
        )
        # A vessel's consecutive reports are similar, so this sort order improves compression.
        self._table.create(
            positions.sortWithinPartitions("report_date", *REPORT_KEY), arranged=True
        )

    def read(self) -> DataFrame:
        """Read the current reports with their latest ``correction_id``, if any, and ``report_date``."""
        current = self._table.read().filter(~col("withdrawn").eqNullSafe(True))
        return current.select(*REPORT_COLUMNS, "correction_id", "report_date")

    def apply(self, corrections: DataFrame) -> list[date]:
        """Merge a batch of corrections, rewriting only the affected date partitions, and return those dates.

        For each report, the latest issued correction across all batches wins, with ties broken by the highest ID.
        Merges are therefore idempotent and order-independent. An interrupted batch may have updated only some of
        its partitions; reapply it to complete the merge.
        """
        self._table.recover()
        changes = filter_valid_corrections(corrections).withColumns(
            {
                "withdrawn": col("change_type") == "delete",
                "report_date": utc_date("report_time"),
            }
        )
        day_groups = plan_broadcast_groups(changes, "report_date")
        for days in day_groups:
            self._merge(changes.filter(col("report_date").isin(days)), days)
        return [day for days in day_groups for day in days]

    def _merge(self, changes: DataFrame, days: list[date]) -> None:
        """Rewrite the ``days`` partitions. If ``changes`` can be broadcast, uncorrected reports are not shuffled."""
        existing = self._table.read(days)
        was_corrected = col("correction_id").isNotNull()
        latest_corrections = (
            existing.filter(was_corrected)
            .unionByName(changes.select(*existing.columns))
            .groupBy(*REPORT_KEY, "report_date")
            .agg(
                F.max(
                    struct(*_CORRECTION_STATE_SCHEMA.names, *ATTRIBUTE_COLUMNS)
                ).alias("winner")
            )
            .select(*REPORT_KEY, "report_date", "winner.*")
        )
        changed_keys = changes.select(*REPORT_KEY).distinct()
        uncorrected = lookup_join(
            existing.filter(~was_corrected), changed_keys, REPORT_KEY, "left_anti"
        )
        merged = uncorrected.unionByName(
            latest_corrections.hint("rebalance", "report_date")
        )
        self._table.replace_days(merged, days, arranged=fits_broadcast(changed_keys))
        return days
