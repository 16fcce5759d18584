"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.operators.statistics import ALL
from wakeline.plans.census import VesselCensus
from wakeline.plans.encounter_store import EncounterStore
from wakeline.plans.loading import IncrementalLoader, describe_landing, land_archive
from wakeline.plans.positions import PositionStore
from wakeline.plans.register import VesselRegister
from wakeline.plans.search import EncounterSearch, search_archive
from wakeline.queries import (
    encounters,
    incidents,
    ingest,
    learning,
    live,
    nearness,
    search,
    tracks,
    traffic,
    upkeep,
)
from wakeline.session import session_builder
from wakeline.settings import SearchSettings
from wakeline.sources.tables import read_parquet
from wakeline.streaming.areas import AreaTraffic, GeofenceTransitions
from wakeline.streaming.encounters import (
    EncounterEpisodes,
    ProximityAlerts,
    ValidatedEncounters,
)
from wakeline.streaming.feed import Feed
from wakeline.streaming.ingest import ArchiveIngest
from wakeline.streaming.jobs import LiveJob
from wakeline.streaming.tracks import (
    CleanTracks,
    DistinctPositions,
    LatestPositions,
    SilenceAlerts,
)

Arguments = argparse.Namespace

FEED_JOBS = {
    "positions": DistinctPositions,
    "latest": LatestPositions,
    "silences": SilenceAlerts,
}
STUDY_JOBS = {
    "tracks": CleanTracks,
    "alerts": ProximityAlerts,
    "episodes": EncounterEpisodes,
    "encounters": ValidatedEncounters,
}
AREA_JOBS = {"traffic": AreaTraffic, "geofences": GeofenceTransitions}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            tracks,
            search,
            nearness,
            encounters,
            incidents,
            traffic,
            upkeep,
            live,
            learning,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _search(spark: SparkSession, arguments: Arguments) -> None:
    """Find the closest supported encounter and write stage counts, candidates, trajectory, summary and map."""
    if arguments.format == "csv":
        encounter_search = search_archive(
            spark, arguments.input, arguments.output, settings_from_args(arguments)
        )
    else:
        encounter_search = EncounterSearch(
            read_parquet(spark, arguments.input), settings_from_args(arguments)
        )
        encounter_search.export(arguments.output)
    spark.read.csv(f"{arguments.output}/stage_counts", header=True).show()
    summary = encounter_search.summary().first()
    print(
        summary.text
        if summary
        else "No candidate is supported by both vessels' tracks."
    )


def _land(spark: SparkSession, arguments: Arguments) -> None:
    """Land a folder of CSV files as a typed table stored by day, with a quarantine for bad lines."""
    landed_df, quarantine_df = land_archive(spark, arguments.input, arguments.output)
    describe_landing(landed_df).orderBy("report_date").show(366)
    quarantine_df.groupBy("reason").count().show()


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Load the CSV files that the store's ledger does not list yet."""
    loader = IncrementalLoader(
        spark, arguments.store, settings_from_args(arguments).period
    )
    print(f"{loader.run(arguments.input)} new files")


def _store_positions(spark: SparkSession, arguments: Arguments) -> None:
    """Start the store's position table from a Parquet table of reports."""
    PositionStore(spark, arguments.store).create(read_parquet(spark, arguments.reports))


def _backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Fill the store's encounter table for a range of days, skipping those already finished."""
    store = EncounterStore(spark, arguments.store, settings_from_args(arguments))
    if arguments.reports:
        reports = read_parquet(spark, arguments.reports)
    else:
        reports = PositionStore(spark, arguments.store).read()
        if reports.isEmpty():
            raise SystemExit(
                "the store has no positions: run store-positions first, or pass --reports"
            )
    print(
        f"{len(store.backfill(reports, arguments.first_day, arguments.last_day, arguments.redo))} days computed"
    )


def _correct(spark: SparkSession, arguments: Arguments) -> None:
    """Merge a Parquet table of corrections into the store's positions, and refresh its encounters."""
    corrections = read_parquet(spark, arguments.corrections)
    position_store = PositionStore(spark, arguments.store)
    position_store.apply(corrections)
    changes = EncounterStore(
        spark, arguments.store, settings_from_args(arguments)
    ).refresh(position_store.read(), corrections)
    changes.groupBy("change_type").count().show()


def _register(spark: SparkSession, arguments: Arguments) -> None:
    """Merge a Parquet table of vessels' declarations into the store's register."""
    VesselRegister(spark, arguments.store).upsert(
        read_parquet(spark, arguments.declarations)
    )


def _census(spark: SparkSession, arguments: Arguments) -> None:
    """Add a Parquet table of reports to the store's vessel counts per watch area, and show the totals."""
    vessel_counts = VesselCensus(spark, arguments.store)
    vessel_counts.add(
        read_parquet(spark, arguments.reports),
        read_parquet(spark, arguments.watch_areas),
    )
    vessel_counts.estimates().filter(col("report_day") == ALL).orderBy("area_id").show()


def _watch(spark: SparkSession, arguments: Arguments) -> None:
    """Run a live job on a feed folder, or the job "archive" on a folder of CSV files."""
    job = _build_streaming_job(spark, arguments)
    if arguments.every is None:
        job.catch_up()
    else:
        job.run(processingTime=arguments.every)


def _build_streaming_job(spark: SparkSession, arguments: Arguments) -> LiveJob:
    feed = Feed(
        spark,
        arguments.input,
        batch_bytes=arguments.batch_bytes,
        in_order=arguments.in_order,
    )
    if arguments.job in FEED_JOBS:
        return FEED_JOBS[arguments.job](feed, arguments.output)
    if arguments.job in STUDY_JOBS:
        return STUDY_JOBS[arguments.job](
            feed, arguments.output, settings_from_args(arguments)
        )
    if arguments.job in AREA_JOBS:
        if arguments.watch_areas is None:
            raise SystemExit(f"the job {arguments.job} needs --watch-areas")
        return AREA_JOBS[arguments.job](
            feed, arguments.output, read_parquet(spark, arguments.watch_areas)
        )
    return ArchiveIngest(
        spark, arguments.input, arguments.output, settings_from_args(arguments)
    )


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    result = discover_queries()[arguments.name](spark, arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _add_settings_options(
    parser: argparse.ArgumentParser, defaults: Any, prefix: str = ""
) -> None:
    """One option per field of a settings object, named by its path: ``--reach-meters``, ``--area-radius-nm``."""
    for field in fields(defaults):
        default = getattr(defaults, field.name)
        name = f"{prefix}{field.name}"
        option = f"--{name.replace('_', '-')}"
        common_kwargs = {"default": default, "help": "default: %(default)s"}
        if is_dataclass(default):
            _add_settings_options(parser, default, f"{name}_")
        elif isinstance(default, bool):
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, **common_kwargs
            )
        elif isinstance(default, tuple):
            parser.add_argument(option, nargs="*", metavar="TEXT", **common_kwargs)
        elif isinstance(default, datetime):
            parser.add_argument(option, type=_instant, metavar="TIME", **common_kwargs)
        else:
            parser.add_argument(
                option, type=type(default), metavar="N", **common_kwargs
            )


def settings_from_args(
    arguments: Arguments, defaults: Any = SearchSettings(), prefix: str = ""
) -> Any:
    """Build a settings object from the parsed options, falling back to ``defaults``."""

    def resolve_field(name: str) -> Any:
        default = getattr(defaults, name)
        if is_dataclass(default):
            return settings_from_args(arguments, default, f"{prefix}{name}_")
        value = getattr(arguments, f"{prefix}{name}", default)
        return tuple(value) if isinstance(default, tuple) else value

    return replace(
        defaults,
        **{field.name: resolve_field(field.name) for field in fields(defaults)},
    )


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(
        prog="wakeline", description="Vessel-track analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, run: Callable[[SparkSession, Arguments], None], *paths: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for path in paths:
            subparser.add_argument(path)
        return subparser

    search_parser = add_command("search", _search, "input", "output")
    search_parser.add_argument(
        "--format",
        choices=("csv", "parquet"),
        default="csv",
        help="format of the input folder",
    )

    add_command("land", _land, "input", "output")
    _add_settings_options(
        add_command("load", _load, "input", "store"), SearchSettings().period, "period_"
    )
    add_command("store-positions", _store_positions, "reports", "store")

    backfill_parser = add_command("backfill", _backfill, "store")
    backfill_parser.add_argument("first_day", type=date.fromisoformat)
    backfill_parser.add_argument("last_day", type=date.fromisoformat)
    backfill_parser.add_argument(
        "--reports",
        help="Parquet table of reports to use instead of the store's positions",
    )
    backfill_parser.add_argument(
        "--redo", action="store_true", help="also replace days that are finished"
    )

    correct_parser = add_command("correct", _correct, "corrections", "store")
    add_command("register", _register, "declarations", "store")
    add_command("census", _census, "reports", "watch_areas", "store")

    watch_parser = add_command("watch", _watch, "input", "output")
    watch_parser.add_argument(
        "--job", required=True, choices=[*FEED_JOBS, *STUDY_JOBS, *AREA_JOBS, "archive"]
    )
    watch_parser.add_argument(
        "--every",
        help='keep running at this interval, such as "1 minute"; else catch up and stop',
    )
    watch_parser.add_argument(
        "--batch-bytes",
        type=int,
        default=Feed.batch_bytes,
        metavar="N",
        help="feed bytes per batch",
    )
    watch_parser.add_argument(
        "--in-order",
        action="store_true",
        help="the feed's files never overlap, so do not sort them",
    )
    watch_parser.add_argument("--watch-areas", help="Parquet table of circular areas")

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("data")
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; else its first rows are shown",
    )

    for command_parser in (
        search_parser,
        backfill_parser,
        correct_parser,
        watch_parser,
    ):
        _add_settings_options(command_parser, SearchSettings())
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand in the current Spark session, or in a new one."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("wakeline").setLevel(logging.INFO)
    arguments.run(session_builder().getOrCreate(), arguments)
