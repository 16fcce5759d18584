"""Find the closest encounter between two moving vessels that has enough supporting track data."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    when,
    zeroifnull,
)

from wakeline.functions.columns import record
from wakeline.functions.predicates import is_within_radius, in_period, is_valid_position
from wakeline.functions.text import format_summary, support_text
from wakeline.operators.cleaning import (
    filter_area_reports,
    clean_tracks,
    build_moving_tracks,
    filter_valid_reports,
)
from wakeline.operators.encounters import find_encounters, rank_closest
from wakeline.operators.maps import draw_maps, build_encounter_annotations
from wakeline.operators.shapes import areas_to_circles, join_circles
from wakeline.operators.support import rank_closest_supported, find_first_supported
from wakeline.operators.trajectories import extract_trajectory_windows
from wakeline.plans.loading import load_positions
from wakeline.schemas import (
    ATTRIBUTE_COLUMNS,
    REPORT_COLUMNS,
    SUPPORT_COLUMNS,
    TRACK_COLUMNS,
)
from wakeline.settings import SearchSettings
from wakeline.sources.exports import export_single_csv, export_text
from wakeline.sources.scratch import materialize

STAGES = ("in_period", "valid", "in_area", "moving", "candidates")


class EncounterSearch:
    """An encounter search pipeline over typed reports. Each stage is computed lazily and only once."""

    def __init__(self, reports: DataFrame, settings: SearchSettings = SearchSettings()):
        self.reports = reports
        self.settings = settings

    @cached_property
    def tracks(self) -> DataFrame:
        """The moving tracks inside the period and area."""
        return materialize(
            clean_tracks(self.reports, self.settings).select(*TRACK_COLUMNS)
        )

    @cached_property
    def encounters(self) -> DataFrame:
        """All report pairs that are close in space and time. This is the largest stage, so it is not materialized."""
        return find_encounters(self.tracks, self.settings.reach)

    def encounters_in_one_pass(self) -> DataFrame:
        """Compute ``encounters`` without materializing the tracks, for callers that need no other stage."""
        tracks = clean_tracks(self.reports, self.settings).select(*TRACK_COLUMNS)
        area_reports = filter_area_reports(
            self.reports, self.settings.period, self.settings.area
        )
        return find_encounters(tracks, self.settings.reach, superset=area_reports)

    @cached_property
    def candidates(self) -> DataFrame:
        """The closest encounters, ranked by ``event_id``."""
        return materialize(_shortlist(self.encounters, self.tracks, self.settings))

    @cached_property
    def selected(self) -> DataFrame:
        """The closest candidate supported by both tracks, with its support counts; empty if none qualifies."""
        return materialize(
            find_first_supported(self.candidates, self.tracks, self.settings.support)
        )

    @cached_property
    def trajectory(self) -> DataFrame:
        """Both vessels' tracks around the selected encounter."""
        seconds = self.settings.trajectory_seconds
        return materialize(
            extract_trajectory_windows(
                self.selected, self.tracks, "event_id", "event_timestamp", seconds
            )
        )

    def stage_counts(self) -> DataFrame:
        """Return the row count after each of the ``STAGES``, with distinct vessel counts where relevant.

        Before validation, a null MMSI counts as one additional vessel.
        """
        is_inside = is_valid_position() & is_within_radius(self.settings.area)
        counts_per_vessel = (
            self.reports.filter(in_period(self.settings.period))
            .groupBy("mmsi")
            .agg(
                count("*").alias("heard"),
                count_if(is_valid_position()).alias("valid"),
                count_if(is_inside).alias("inside"),
            )
        )
        filter_counts = _aggregate_stage_counts(
            counts_per_vessel,
            in_period=(F.sum("heard"), count("*")),
            valid=(F.sum("valid"), None),
            in_area=(F.sum("inside"), count_if(col("inside") > 0)),
        )
        moving_counts = _aggregate_stage_counts(
            self.tracks, moving=(count("*"), count_distinct("mmsi"))
        )
        return filter_counts.union(moving_counts).union(
            _aggregate_stage_counts(self.candidates, candidates=(count("*"), None))
        )

    def summary(self) -> DataFrame:
        """Format the selected encounter and its support counts as a ``text`` column."""
        return self.selected.select(
            concat_ws("\n", format_summary(), support_text()).alias("text")
        )

    def export_candidates(self, output_dir: str) -> None:
        """Write the ranked candidates to ``candidates`` in ``output_dir``."""
        export_single_csv(self.candidates, f"{output_dir}/candidates", ["event_id"])

    def export_trajectory(self, output_dir: str) -> None:
        """Write the selected encounter's tracks to ``trajectory`` in ``output_dir``."""
        export_single_csv(
            self.trajectory, f"{output_dir}/trajectory", ["mmsi", "report_time"]
        )

    def export(self, output_dir: str) -> None:
        """Write ``stage_counts``, ``candidates``, ``trajectory``, ``summary`` and ``map``, overwriting old output."""
        export_single_csv(
            self.stage_counts(), f"{output_dir}/stage_counts", ["stage_no"]
        )
        self.export_candidates(output_dir)
        self.export_trajectory(output_dir)
        export_text(self.summary(), f"{output_dir}/summary", "summary.txt")
        maps = draw_maps(
            self.trajectory, build_encounter_annotations(self.selected), "event_id"
        )
        export_text(maps.select("svg"), f"{output_dir}/map", "encounter.svg")


def _aggregate_stage_counts(
    df: DataFrame, **stages: tuple[Column, Column | None]
) -> DataFrame:
    stage_structs = (
        record(
            stage_no=STAGES.index(stage) + 1,
            stage=lit(stage),
            row_count=zeroifnull(row_count),
            vessel_count=lit(vessel_count).cast("bigint"),
        )
        for stage, (row_count, vessel_count) in stages.items()
    )
    return df.agg(array(*stage_structs).alias("stages")).select(inline("stages"))


def _shortlist(
    encounters: DataFrame,
    tracks: DataFrame,
    settings: SearchSettings,
    scope: tuple[str, ...] = (),
) -> DataFrame:
    if settings.validate_first:
        ranked = rank_closest_supported(
            encounters, tracks, settings.candidate_limit, settings.support, scope=scope
        )
        return ranked.drop(*SUPPORT_COLUMNS)
    return rank_closest(encounters, settings.candidate_limit, scope=scope)


def search_archive(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: SearchSettings = SearchSettings(),
) -> EncounterSearch:
    """Run the full search on a directory of CSV files and write the results to ``output_dir``.

    The files are parsed once. Reports outside the area are needed only for the stage counts, so their attributes
    are set to null before materialization.
    """
    parsed = load_positions(spark, input_dir, settings.period).withColumn(
        "is_inside", is_within_radius(settings.area)
    )
    pruned = parsed.withColumns(
        {name: when(col("is_inside"), col(name)) for name in ATTRIBUTE_COLUMNS}
    )
    search = EncounterSearch(materialize(pruned.select(*REPORT_COLUMNS)), settings)
    search.export(output_dir)
    return search


def search_areas(
    reports: DataFrame,
    watch_areas: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Search all watch areas in one pass and return each ``area_id`` with its selected encounter, or nulls if none.

    The watch areas override ``settings.area``. Track steps, candidates and support are computed separately per area.
    """
    scope = ("area_id",)
    area_reports = join_circles(
        filter_valid_reports(reports).filter(in_period(settings.period)),
        areas_to_circles(watch_areas),
    )
    tracks = materialize(
        build_moving_tracks(area_reports, settings.rules, scope).select(
            *scope, *TRACK_COLUMNS
        )
    )
    candidates = materialize(
        _shortlist(
            find_encounters(tracks, settings.reach, scope), tracks, settings, scope
        )
    )
    selected = find_first_supported(candidates, tracks, settings.support, scope)
    return watch_areas.select("area_id").join(selected, "area_id", "left")
