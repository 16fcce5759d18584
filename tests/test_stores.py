"""Tests for jobs that maintain stored tables. Repeated, reordered and interrupted runs must produce the same table."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import (
    CENTRE,
    at,
    feed,
    create_dataframe,
    moved,
    report,
    to_sorted_tuples,
)
from tests.comparison import assert_same_rows
from tests.fleet import MIDNIGHT
from wakeline import cli
from wakeline.operators import joins, proximity
from wakeline.operators.vessels import build_vessel_register
from wakeline.plans.census import VesselCensus
from wakeline.plans.encounter_store import EncounterStore
from wakeline.plans.loading import IncrementalLoader, land_archive, load_positions
from wakeline.plans.positions import PositionStore
from wakeline.plans.register import VesselRegister
from wakeline.plans.search import EncounterSearch
from wakeline.queries.inputs import archive_folder
from wakeline.schemas import REPORT_COLUMNS, REPORT_SCHEMA
from wakeline.sources.archive import CsvArchive, replay_files
from wakeline.sources.tables import read_table

EVE = date(2021, 12, 16)
MORNING = date(2021, 12, 17)


@pytest.fixture(scope="module")
def archive(spark, fleet_dir):
    return archive_folder(spark, fleet_dir)


def files_under(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def corrections(spark, *changes):
    """Build a corrections DataFrame from (correction_id, issued_second, change_type, report) tuples."""
    schema = f"correction_id bigint, issued_at timestamp, change_type string, {REPORT_SCHEMA.toDDL()}"
    rows = [
        {
            "correction_id": correction_id,
            "issued_at": at(issued_second),
            "change_type": change_type,
        }
        | row
        for correction_id, issued_second, change_type, row in changes
    ]
    return create_dataframe(spark, schema, rows)


def test_landing_is_idempotent_and_accounts_for_every_line(spark, archive, tmp_path):
    cli.main(["land", archive, str(tmp_path)])
    landed_df, quarantine_df = land_archive(spark, archive, str(tmp_path))
    raw_df = CsvArchive(spark, archive).read()
    assert landed_df.count() + quarantine_df.count() == raw_df.count()
    assert (
        not quarantine_df.isEmpty()
        and quarantine_df.drop("reason").exceptAll(raw_df).isEmpty()
    )
    assert (tmp_path / "landed" / "section=reports" / f"report_date={EVE}").is_dir()


def test_load_interrupted_before_ledger_write_recovers_without_loss_or_duplicates(
    spark, fleet_dir, tmp_path, monkeypatch
):
    inbox_dir = str(tmp_path / "inbox")
    loader = IncrementalLoader(spark, str(tmp_path))
    deliveries = replay_files(read_table(spark, fleet_dir, "archive_lines"), inbox_dir)
    next(deliveries)
    assert loader.run(inbox_dir) == 3
    initial_count = loader.reports().count()
    next(deliveries)

    write_parquet = DataFrameWriter.parquet

    def fail_on_ledger_write(writer, path, *args):
        if "/ledger/" in path:
            raise InterruptedError
        write_parquet(writer, path, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "parquet", fail_on_ledger_write)
        loader.run(inbox_dir)
    assert loader.reports().count() == initial_count

    assert loader.run(inbox_dir, files_per_load=2) == 3
    assert_same_rows(
        loader.reports().select(*REPORT_COLUMNS), load_positions(spark, inbox_dir)
    )

    mtimes_before = files_under(tmp_path)
    cli.main(["load", inbox_dir, str(tmp_path)])
    assert files_under(tmp_path) == mtimes_before


def test_late_arriving_correction_does_not_overwrite_newer_one(spark, tmp_path):
    store = PositionStore(spark, str(tmp_path))
    store.create(feed(spark, [report(1, 0), report(2, 0), report(3, 0), report(3, 0)]))
    newer_df = corrections(
        spark,
        (1, 9, "delete", report(1, 0)),
        (8, 5, "upsert", report(2, 0, sog=None)),
        (2, 9, "delete", report(4, 0)),
    )
    older_df = corrections(
        spark,
        (9, 1, "upsert", report(1, 0)),
        (7, 5, "upsert", report(2, 0, sog=7.0)),
        (3, 1, "upsert", report(4, 0)),
        (4, 1, "upsert", report(5, 86_400)),
        (5, 99, "DELETE", report(3, 0)),
        (6, 99, "upsert", report(None, 0)),
    )
    for batch_df in (newer_df, older_df, older_df):
        store.apply(batch_df)
    assert to_sorted_tuples(store.read(), "mmsi", "sog", "correction_id") == [
        (2, None, 8),
        (3, 2.0, None),
        (5, 2.0, 4),
    ]


def test_reports_are_shuffled_once_on_create_and_not_by_large_correction_batch(
    spark, tmp_path, monkeypatch, capsys
):
    shuffle_counts = []
    write_parquet = DataFrameWriter.parquet

    def count_shuffles(writer, *args):
        writer._df.explain()
        shuffle_counts.append(
            capsys.readouterr().out.split("Scan")[0].count("Exchange")
        )
        write_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_shuffles)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
    seconds = [0, 86_400, 172_800]
    store = PositionStore(spark, str(tmp_path))
    store.create(
        feed(spark, [report(mmsi, second) for mmsi in (1, 2, 2) for second in seconds])
    )
    affected_days = store.apply(
        corrections(
            spark, *((second, 0, "delete", report(1, second)) for second in seconds)
        )
    )
    assert affected_days == [EVE, MORNING, date(2021, 12, 18)]
    assert to_sorted_tuples(store.read(), "mmsi", "report_time") == [
        (2, second) for second in seconds
    ]
    assert shuffle_counts[0] == sum(shuffle_counts) == 1


def test_register_upsert_is_independent_of_batching(spark, fleet_dir, tmp_path):
    static_reports_df = read_table(spark, fleet_dir, "static_reports")
    register = VesselRegister(spark, str(tmp_path))
    for batch_df in static_reports_df.randomSplit([1.0, 1.0, 1.0], seed=1):
        register.upsert(batch_df)
    assert_same_rows(register.read(), build_vessel_register(static_reports_df))
    cli.main(["register", f"{fleet_dir}/static_reports.parquet", str(tmp_path)])
    assert_same_rows(register.read(), build_vessel_register(static_reports_df))


def test_census_command_is_idempotent(spark, fleet_dir, tmp_path):
    command = [
        "census",
        f"{fleet_dir}/position_reports.parquet",
        f"{fleet_dir}/watch_areas.parquet",
        str(tmp_path),
    ]
    cli.main(command)
    initial_estimates = to_sorted_tuples(VesselCensus(spark, str(tmp_path)).estimates())
    cli.main(command)
    assert (
        to_sorted_tuples(VesselCensus(spark, str(tmp_path)).estimates())
        == initial_estimates
        != []
    )


def make_midnight_reports():
    """Return a close pair spanning midnight and a third vessel that jumps there from its report an hour earlier."""
    position = moved(CENTRE, 90_000)
    distant_position = moved(CENTRE, -90_000)
    pair = [report(1, MIDNIGHT - 1, position), report(2, MIDNIGHT + 59, position)]
    return [
        *pair,
        report(3, MIDNIGHT + 100, position),
        report(3, MIDNIGHT - 4000, distant_position),
    ]


def test_incremental_backfill_matches_full_run_and_overwrites_only_on_redo(
    spark, tmp_path
):
    reports_df = feed(spark, make_midnight_reports())
    store = EncounterStore(spark, str(tmp_path))
    assert store.backfill(reports_df, MORNING, MORNING) == [MORNING]
    assert store.backfill(reports_df, EVE, MORNING) == [EVE]
    assert_same_rows(
        store.read().drop("event_date"), EncounterSearch(reports_df).encounters
    )
    assert to_sorted_tuples(store.describe(EVE, MORNING)) == [
        (EVE, 1, 1, 1, 0.0),
        (MORNING, 0, 0, 0, None),
    ]

    updated_df = feed(spark, make_midnight_reports()[1:3])
    assert store.backfill(updated_df, EVE, MORNING) == []
    store.backfill(updated_df, MORNING, MORNING, redo=True)
    assert to_sorted_tuples(store.read(), "event_date", "mmsi_a", "mmsi_b") == [
        (EVE, 1, 2),
        (MORNING, 2, 3),
    ]


def test_deleting_report_restores_next_day_encounter(spark, tmp_path):
    reports = make_midnight_reports()
    deletes_df = corrections(
        spark, (1, 0, "delete", reports[0]), (2, 0, "delete", reports[3])
    )
    reports_dir, corrections_dir, store_dir = (
        str(tmp_path / name) for name in ("reports", "corrections", "store")
    )
    feed(spark, reports).write.parquet(reports_dir)
    deletes_df.write.parquet(corrections_dir)

    cli.main(["store-positions", reports_dir, store_dir])
    cli.main(["backfill", store_dir, str(EVE), str(MORNING)])
    cli.main(["correct", corrections_dir, store_dir])

    store = EncounterStore(spark, store_dir)
    assert to_sorted_tuples(store.read(), "event_date", "mmsi_a", "mmsi_b") == [
        (MORNING, 2, 3)
    ]
    mtimes_before = files_under(tmp_path)
    assert store.refresh(PositionStore(spark, store_dir).read(), deletes_df).isEmpty()
    assert files_under(tmp_path) == mtimes_before


@pytest.mark.parametrize("shard_rows", [40, 10_000])
def test_backfill_finds_all_encounters_without_materializing_tracks(
    spark, fleet_dir, tmp_path, monkeypatch, shard_rows
):
    reports_df = read_table(spark, fleet_dir, "position_reports")
    expected = EncounterSearch(reports_df).encounters.toArrow()
    monkeypatch.delattr(EncounterSearch, "tracks")
    monkeypatch.setattr(proximity, "TILE_SHARD_ROWS", shard_rows)
    store = EncounterStore(spark, str(tmp_path))
    store.backfill(reports_df, date(2021, 12, 1), date(2021, 12, 31))
    assert expected.num_rows
    assert_same_rows(store.read().drop("event_date"), expected)
