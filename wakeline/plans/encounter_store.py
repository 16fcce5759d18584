"""The persisted encounter table, backfilled by date range and refreshed incrementally after position corrections."""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    least,
    lit,
    struct,
    unix_seconds,
    when,
)

from wakeline.functions.clock import SECONDS_PER_DAY, utc_date
from wakeline.functions.columns import explode_cell_range
from wakeline.functions.predicates import in_period
from wakeline.operators.cleaning import filter_area_reports
from wakeline.operators.ordering import time_slice
from wakeline.plans.positions import filter_valid_corrections
from wakeline.plans.search import EncounterSearch
from wakeline.schemas import ENCOUNTER_KEY, ENCOUNTER_SCHEMA, VESSEL_PAIR_KEY
from wakeline.settings import Period, SearchSettings
from wakeline.sources.files import FileSystem
from wakeline.sources.scratch import materialize
from wakeline.sources.sizing import repartition_for_sorting
from wakeline.sources.stored import DailyTable, collect_distinct_days

_REPORT_PAIR_COLUMNS = [
    f"{name}_{side}"
    for side in "ab"
    for name in ("latitude", "longitude", "vessel_name", "sog", "cog")
]


def inclusive_date_range(first_day: date, last_day: date) -> list[date]:
    """Return the dates from ``first_day`` to ``last_day``, inclusive."""
    return [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]


class EncounterStore:
    """A table of all encounters in the study, partitioned by ``event_date``.

    A day's encounters depend only on reports from shortly before that day until a minute after it. Any set of days
    can therefore be computed independently, and the table always matches a single run over the full period.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        settings: SearchSettings = SearchSettings(),
    ):
        self.spark = spark
        self.settings = settings
        self._table = DailyTable(
            spark, f"{store_dir}/encounters", ENCOUNTER_SCHEMA, "event_date"
        )
        self._finished = f"{store_dir}/encounters/_finished"
        self._files = FileSystem(spark, store_dir)

    def read(self) -> DataFrame:
        """Read the stored encounters, including ``event_date``."""
        return self._table.read()

    def finished_days(self) -> set[date]:
        """Return the days that a backfill has completed."""
        return set(map(date.fromisoformat, self._files.names_in(self._finished)))

    def backfill(
        self,
        reports: DataFrame,
        first_day: date,
        last_day: date,
        redo: bool = False,
        days_per_batch: int = 31,
    ) -> list[date]:
        """Compute the unfinished days in a range, or all days if ``redo`` is set, and return the processed days.

        Progress is checkpointed every ``days_per_batch`` days, so an interruption loses at most one batch.
        """
        skipped_days = set() if redo else self.finished_days()
        pending_days = [
            day
            for day in inclusive_date_range(first_day, last_day)
            if day not in skipped_days
        ]
        self._table.recover()
        for days in batched(pending_days, days_per_batch):
            self._table.replace_days(self._encounters_on(reports, days), days)
            for day in days:
                self._files.touch(f"{self._finished}/{day}")
        return pending_days

    def refresh(self, positions: DataFrame, corrections: DataFrame) -> DataFrame:
        """Recompute the finished days that ``corrections`` can affect, using the corrected ``positions``.

        Returns the encounters that were ``added``, ``removed`` or ``changed``. Only their partitions are rewritten.
        """
        self._table.recover()
        days = self.finished_days().intersection(self._days_affected_by(corrections))
        recomputed = materialize(self._encounters_on(positions, days))
        changes = materialize(compare_encounters(self._table.read(days), recomputed))
        if changed_days := collect_distinct_days(
            changes, utc_date(least("timestamp_a", "timestamp_b"))
        ):
            self._table.replace_days(recomputed, changed_days)
        return changes

    def describe(self, first_day: date, last_day: date) -> DataFrame:
        """Return encounter counts, cross-midnight counts and minimum distance per day, including empty days."""
        calendar = self.spark.range(1).select(
            explode(lit(inclusive_date_range(first_day, last_day))).alias("event_date")
        )
        return (
            self.read()
            .filter(col("event_date").between(first_day, last_day))
            .unionByName(calendar, allowMissingColumns=True)
            .groupBy("event_date")
            .agg(
                count("mmsi_a").alias("report_pairs"),
                count_distinct(*VESSEL_PAIR_KEY).alias("vessel_pairs"),
                count_if(utc_date("timestamp_a") != utc_date("timestamp_b")).alias(
                    "midnight_pairs"
                ),
                F.min("distance_meters").alias("min_distance_meters"),
            )
        )

    def _encounters_on(self, reports: DataFrame, days: Collection[date]) -> DataFrame:
        if not days:
            return self._table.read(days)
        lookback = timedelta(seconds=self.settings.lookback_seconds)
        lookahead = timedelta(days=1, seconds=self.settings.reach.seconds)
        day_starts = [datetime.combine(day, time(), UTC) for day in sorted(days)]
        periods = [
            Period(day_start - lookback, day_start + lookahead)
            for day_start in day_starts
        ]
        input_days = sorted(
            {
                day
                for period in periods
                for day in inclusive_date_range(period.start.date(), period.end.date())
            }
        )

        # The time range is pushed down to any scan; the date list also prunes partitions of a date-partitioned table.
        report_date = (
            col("report_date")
            if "report_date" in reports.columns
            else utc_date("report_time")
        )
        input_reports = reports.filter(
            in_period(Period(periods[0].start, periods[-1].end))
            & report_date.isin(input_days)
        )
        encounters = EncounterSearch(
            input_reports, self.settings
        ).encounters_in_one_pass()
        dated_encounters = encounters.withColumn(
            "event_date", utc_date("event_timestamp")
        )
        return dated_encounters.filter(col("event_date").isin(list(days)))

    def _days_affected_by(self, corrections: DataFrame) -> list[date]:
        """Return the days whose encounters ``corrections`` can affect.

        A corrected report affects its own pairs and those of the vessel's next report, which is validated against it.
        """
        second = unix_seconds("report_time")
        earliest = second - self.settings.reach.seconds
        latest = second + self.settings.lookback_seconds
        area_corrections = filter_area_reports(
            filter_valid_corrections(corrections),
            self.settings.period,
            self.settings.area,
        )
        epoch_days = area_corrections.select(
            explode_cell_range(earliest, latest, SECONDS_PER_DAY).alias("day")
        )
        return collect_distinct_days(
            epoch_days, date_from_unix_date(col("day").cast("int"))
        )


def compare_encounters(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the encounters that differ between two tables, with their ``change_type`` and old and new distances."""

    def project_version(df: DataFrame, name: str) -> DataFrame:
        distance = col("distance_meters").alias(f"{name}_distance_meters")
        return df.select(
            *ENCOUNTER_KEY, struct(*_REPORT_PAIR_COLUMNS).alias(name), distance
        )

    versions = project_version(old, "old").unionByName(
        project_version(new, "new"), allowMissingColumns=True
    )
    distance_columns = ("old_distance_meters", "new_distance_meters")
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    # Encounters for one vessel pair and time slice repeat reports, so colocating them improves shuffle compression.
    return (
        repartition_for_sorting(
            versions.withColumn("_slice", time_slice("timestamp_a")),
            *VESSEL_PAIR_KEY,
            "_slice",
        )
        .groupBy(*ENCOUNTER_KEY, "_slice")
        .agg(*(F.max(name).alias(name) for name in ("old", "new", *distance_columns)))
        .filter(~col("old").eqNullSafe(col("new")))
        .select(*ENCOUNTER_KEY, change_type.alias("change_type"), *distance_columns)
    )
