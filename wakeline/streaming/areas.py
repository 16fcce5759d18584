"""Streaming jobs for watch areas: traffic counts and geofence transitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    max_by,
    struct,
    transform,
    window,
)

from wakeline.functions.columns import record
from wakeline.operators.ordering import with_previous
from wakeline.operators.shapes import areas_to_circles, join_circles, with_circles
from wakeline.schemas import REPORT_KEY
from wakeline.streaming.feed import Feed
from wakeline.streaming.jobs import AppendJob, EventTimeOrderedJob


class AreaTraffic(AppendJob):
    """Appends report counts and exact distinct vessel counts per area and sliding window, once the window closes."""

    def __init__(
        self,
        feed: Feed,
        output_dir: str,
        watch_areas: DataFrame,
        duration: str = "1 hour",
        slide: str = "15 minutes",
    ):
        super().__init__(feed, output_dir)
        self.circles = areas_to_circles(watch_areas)
        self.window = window("report_time", duration, slide)

    def stream(self) -> DataFrame:
        return (
            join_circles(self.feed.distinct_reports().select(*REPORT_KEY), self.circles)
            .groupBy("area_id", self.window, "mmsi")
            .count()
            .groupBy("area_id", "window")
            .agg(F.sum("count").alias("reports"), count("*").alias("vessels"))
            .select(
                "area_id",
                col("window.start").alias("window_start"),
                "reports",
                "vessels",
            )
        )


class GeofenceTransitions(EventTimeOrderedJob):
    """Appends an ``enter`` or ``exit`` event whenever a vessel crosses an area boundary. Vessels start outside."""

    result_schema = (
        "area_id bigint, mmsi bigint, report_time timestamp, transition string"
    )
    carried_schema = "mmsi bigint, report_time timestamp, circles array<bigint>"

    def __init__(self, feed: Feed, output_dir: str, watch_areas: DataFrame):
        super().__init__(feed, output_dir)
        self.circles = areas_to_circles(watch_areas)

    def settled(self) -> DataFrame:
        return self.feed.settled_reports(attributes=False)

    def step(
        self, batch_df: DataFrame, state_df: DataFrame, batch_id: int
    ) -> DataFrame:
        deduplicated_df = (
            batch_df.dropna(subset=["mmsi"])
            .groupBy("report_time", "mmsi")
            .agg(F.min(struct("latitude", "longitude")).alias("position"))
            .select("mmsi", "report_time", "position.*")
        )
        membership_df = with_circles(deduplicated_df, self.circles, "area_id")
        history_df = self.stage(
            membership_df.unionByName(state_df, allowMissingColumns=True), "history"
        )

        curr = col("circles")
        prev = coalesce("previous.circles", array())
        transitions = concat(
            _build_transitions("enter", curr, prev),
            _build_transitions("exit", prev, curr),
        )
        is_new = col("latitude").isNotNull()
        changed_df = with_previous(
            history_df, ["mmsi"], ["report_time", "circles"]
        ).filter(is_new & (curr != prev))
        self.append(
            changed_df.select("mmsi", "report_time", inline(transitions)), batch_id
        )
        return history_df.groupBy("mmsi").agg(
            F.max("report_time").alias("report_time"),
            max_by("circles", "report_time").alias("circles"),
        )


def _build_transitions(kind: str, areas: Column, excluded_areas: Column) -> Column:
    return transform(
        array_except(areas, excluded_areas),
        lambda area: record(area_id=area, transition=lit(kind)),
    )
