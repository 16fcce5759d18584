"""Streaming jobs for individual vessels: positions, tracks and reporting gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from wakeline.functions.predicates import is_within_radius, in_period
from wakeline.operators.cleaning import clean_tracks, filter_valid_reports
from wakeline.operators.ordering import collapse_runs
from wakeline.schemas import (
    ATTRIBUTE_COLUMNS,
    FIX_COLUMNS,
    REPORT_COLUMNS,
    REPORT_SCHEMA,
)
from wakeline.settings import SearchSettings, TrackRules
from wakeline.sources.stored import SnapshotTable
from wakeline.streaming.feed import Feed
from wakeline.streaming.jobs import (
    AppendJob,
    LiveJob,
    EventTimeOrderedJob,
    get_latest_fixes,
    get_latest_epoch_second,
)


class DistinctPositions(AppendJob):
    """Deduplicates valid positions, appending each on first arrival."""

    def stream(self) -> DataFrame:
        return self.feed.distinct_reports()


def continue_tracks(
    batch: DataFrame, prev_fixes: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Return the moving tracks in ``batch``, given each vessel's last fix from earlier batches.

    Rows in ``prev_fixes`` have no reported speed or preceding fix, so they never count as moving or get re-emitted.
    """
    return clean_tracks(
        batch.unionByName(prev_fixes, allowMissingColumns=True), settings
    )


class CleanTracks(EventTimeOrderedJob):
    """Appends the study's moving tracks once they are final; the table equals a batch run over on-time reports."""

    result_schema = (
        "report_time timestamp, mmsi bigint, latitude double, longitude double, nav_status string, sog double, "
        "cog double, heading double, vessel_name string, ship_type string, distance_to_center_km double, "
        "prev_timestamp timestamp, prev_latitude double, prev_longitude double, seconds_from_prev bigint, "
        "distance_from_prev_km double, implied_speed_knots double"
    )

    def __init__(
        self, feed: Feed, output_dir: str, settings: SearchSettings = SearchSettings()
    ):
        super().__init__(feed, output_dir)
        self.settings = settings

    def settled(self) -> DataFrame:
        return self.feed.settled_reports(
            in_period(self.settings.period) & is_within_radius(self.settings.area)
        )

    def step(self, batch: DataFrame, state: DataFrame, batch_id: int) -> DataFrame:
        self.append(continue_tracks(batch, state, self.settings), batch_id)
        return get_latest_fixes(batch.unionByName(state, allowMissingColumns=True))


class SilenceAlerts(EventTimeOrderedJob):
    """Appends an alert when a vessel's reporting gap exceeds ``silence_seconds``, measured in feed event time."""

    result_schema = "mmsi bigint, last_heard timestamp, alert_time timestamp"
    carried_schema = "mmsi bigint, report_time timestamp"

    def __init__(
        self,
        feed: Feed,
        output_dir: str,
        silence_seconds: int = TrackRules().max_gap_seconds,
    ):
        super().__init__(feed, output_dir)
        self.silence_seconds = silence_seconds

    def settled(self) -> DataFrame:
        return self.feed.settled_reports(attributes=False)

    def step(self, batch: DataFrame, state: DataFrame, batch_id: int) -> DataFrame:
        reports = batch.select(*state.columns).dropna().union(state)
        max_time = lit(get_latest_epoch_second(reports))
        candidate_alerts = collapse_runs(
            reports, ["mmsi"], "report_time", self.silence_seconds, totals={}
        ).select(
            "mmsi",
            col("end_time").alias("last_heard"),
            (col("end_time") + timedelta(seconds=self.silence_seconds)).alias(
                "alert_time"
            ),
        )
        self.append(
            candidate_alerts.filter(unix_seconds("alert_time") < max_time), batch_id
        )

        latest = reports.groupBy("mmsi").agg(F.max("report_time").alias("report_time"))
        return latest.filter(
            unix_seconds("report_time") + self.silence_seconds >= max_time
        )


class LatestPositions(LiveJob):
    """Upserts each vessel's latest valid report. Late reports are accepted but never overwrite newer ones."""

    def __init__(self, feed: Feed, output_dir: str):
        super().__init__(feed.spark, output_dir)
        self.feed = feed
        self._table = SnapshotTable(feed.spark, f"{output_dir}/result")

    def writers(self) -> dict[str, DataStreamWriter]:
        valid_reports = filter_valid_reports(self.feed.reports()).filter(
            col("report_time") <= col("received_at")
        )
        return {
            "result": valid_reports.select(*REPORT_COLUMNS).writeStream.foreachBatch(
                self._upsert
            )
        }

    def result(self) -> DataFrame:
        return self._table.read(REPORT_SCHEMA)

    def _upsert(self, batch: DataFrame, batch_id: int) -> None:
        if self._table.version < batch_id:
            combined = batch.unionByName(self.result())
            latest = combined.groupBy("mmsi").agg(
                F.max(struct(*FIX_COLUMNS, *ATTRIBUTE_COLUMNS)).alias("latest")
            )
            self._table.write(
                latest.select("mmsi", "latest.*").select(*REPORT_COLUMNS), batch_id
            )
