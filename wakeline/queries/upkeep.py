"""Incremental table maintenance: correction merges, static report upserts and daily backfills."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wakeline.plans.encounter_store import EncounterStore
from wakeline.plans.positions import PositionStore
from wakeline.plans.register import VesselRegister
from wakeline.queries.inputs import position_reports
from wakeline.settings import Period
from wakeline.sources.scratch import create_scratch_folder
from wakeline.sources.tables import read_table

_FIRST_DAY = Period().start.date()
_LAST_DAY = (Period().end - timedelta(seconds=1)).date()
_MIDWAY = Period().start + (Period().end - Period().start) / 2


def _split_at_period_midpoint(rows: DataFrame, time: str) -> list[DataFrame]:
    """Split ``rows`` into those before the study period midpoint and the rest, including null timestamps."""
    is_before_midpoint = (col(time) < lit(_MIDWAY)).eqNullSafe(True)
    return [rows.filter(is_before_midpoint), rows.filter(~is_before_midpoint)]


def corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feed's deduplicated positions, merge the provider's corrections in batches, and return the table."""
    store = PositionStore(spark, create_scratch_folder(spark, "positions"))
    store.create(position_reports(spark, data_dir))
    for batch in _split_at_period_midpoint(
        read_table(spark, data_dir, "report_corrections"), "issued_at"
    ):
        store.apply(batch)
    return store.read().drop("report_date")


def vessel_register_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert static reports into the vessel register in batches and return the register."""
    register = VesselRegister(spark, create_scratch_folder(spark, "register"))
    for batch in _split_at_period_midpoint(
        read_table(spark, data_dir, "static_reports"), "report_time"
    ):
        register.upsert(batch)
    return register.read()


def daily_encounter_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the encounter table in two runs, the second skipping completed days, and return daily statistics."""
    store = EncounterStore(spark, create_scratch_folder(spark, "encounters"))
    reports = position_reports(spark, data_dir)
    store.backfill(reports, _FIRST_DAY, _MIDWAY.date())
    store.backfill(reports, _FIRST_DAY, _LAST_DAY)
    return store.describe(_FIRST_DAY, _LAST_DAY)


def encounter_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store positions and encounters, apply the corrections to both, and return the encounters that changed."""
    store_dir = create_scratch_folder(spark, "refresh")
    position_store = PositionStore(spark, store_dir)
    encounter_store = EncounterStore(spark, store_dir)
    position_store.create(position_reports(spark, data_dir))
    encounter_store.backfill(position_store.read(), _FIRST_DAY, _LAST_DAY)

    corrections = read_table(spark, data_dir, "report_corrections")
    position_store.apply(corrections)
    return encounter_store.refresh(position_store.read(), corrections)
