"""Streaming jobs for vessel pairs: proximity alerts, encounter episodes and top validated encounters."""

import math
from abc import abstractmethod
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    greatest,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from wakeline.functions.clock import time_bucket
from wakeline.functions.predicates import (
    has_stationary_status,
    is_within_radius,
    in_period,
)
from wakeline.operators.encounters import (
    EPISODE_GAP_SECONDS,
    find_encounters,
    rank_closest,
)
from wakeline.operators.joins import PAIRING_SHARD_ROWS
from wakeline.operators.proximity import close_pairs
from wakeline.operators.support import with_support
from wakeline.schemas import ENCOUNTER_KEY, REPORT_KEY, VESSEL_PAIR_KEY
from wakeline.settings import SearchSettings
from wakeline.sources.stored import SnapshotTable
from wakeline.streaming.feed import Feed
from wakeline.streaming.jobs import (
    FIX_SCHEMA,
    StatefulBatchJob,
    EventTimeOrderedJob,
    get_latest_fixes,
    get_latest_epoch_second,
    log_out_of_order_reports,
)
from wakeline.streaming.tracks import continue_tracks


class PairingJob(StatefulBatchJob):
    """Base job that finds close pairs among vessels reporting as under way in the study period and area.

    A pair is detected in the batch that contains its second report. Position jumps are not filtered, since that
    would require waiting for each vessel's delayed reports. State holds only the feed's maximum event time and the
    reports that a delayed report could still match, so it does not grow with batch size.
    """

    def __init__(
        self, feed: Feed, output_dir: str, settings: SearchSettings = SearchSettings()
    ):
        super().__init__(feed, output_dir)
        self.settings = settings

    @abstractmethod
    def record(
        self, pairs: DataFrame, state: DataFrame, watermark: int, batch_id: int
    ) -> DataFrame | None:
        """Write the output for the new ``pairs`` and return any job-specific state for the next batch.

        Future pairs contain no report earlier than ``watermark``, given in epoch seconds.
        """

    def inflow(self) -> DataFrame:
        rules = self.settings.rules
        in_speed_range = col("sog").between(
            rules.min_moving_knots, rules.max_reported_knots
        )
        in_study = in_period(self.settings.period) & is_within_radius(
            self.settings.area
        )
        return self.feed.reports_and_ticks(
            in_study & in_speed_range & ~has_stationary_status(rules)
        ).select(*REPORT_KEY)

    def step(self, batch: DataFrame, state: DataFrame, batch_id: int) -> DataFrame:
        event_time = unix_seconds("report_time")
        is_report = col("mmsi").isNotNull()
        prev_max_time = lit(get_latest_epoch_second(state)).cast("bigint")
        is_out_of_order = (
            event_time < prev_max_time - self.feed.max_delay_seconds
        ).eqNullSafe(True)
        max_time, dropped_count = batch.agg(
            greatest(F.max(event_time), prev_max_time),
            count_if(is_report & is_out_of_order),
        ).first()
        log_out_of_order_reports(dropped_count)

        prev_reports = state.select(*REPORT_KEY, lit(False).alias("is_new"))
        combined = (
            batch.filter(~is_out_of_order)
            .withColumn("is_new", lit(True))
            .unionByName(prev_reports)
            .filter(is_report)
        )
        reports = self.stage(
            combined.groupBy(*REPORT_KEY).agg(bool_and("is_new").alias("is_new")),
            "reports",
        )
        # In a small batch, a cell is already skewed if it holds more than one core's share of the reports.
        rows_per_core = math.ceil(
            reports.count() / self.spark.sparkContext.defaultParallelism
        )
        pairs = close_pairs(
            reports,
            self.settings.reach,
            shard_rows=min(rows_per_core, PAIRING_SHARD_ROWS),
        )

        watermark = max_time - self.feed.max_delay_seconds - self.settings.reach.seconds
        job_state = self.record(
            pairs.filter(col("is_new_a") | col("is_new_b")), state, watermark, batch_id
        )
        heartbeat = self.spark.range(1, numPartitions=1).select(
            timestamp_seconds(lit(max_time)).alias("report_time")
        )
        next_state = (
            reports.filter(event_time >= watermark)
            .drop("is_new")
            .unionByName(heartbeat, allowMissingColumns=True)
        )
        return (
            next_state
            if job_state is None
            else next_state.unionByName(job_state, allowMissingColumns=True)
        )


class ProximityAlerts(PairingJob):
    """Appends an alert for each close pair as soon as its second report arrives."""

    result_schema = (
        "mmsi_a bigint, mmsi_b bigint, timestamp_a timestamp, timestamp_b timestamp, latitude_a double, "
        "longitude_a double, latitude_b double, longitude_b double, distance_meters double"
    )

    def record(
        self, pairs: DataFrame, state: DataFrame, watermark: int, batch_id: int
    ) -> None:
        position_columns = ("latitude_a", "longitude_a", "latitude_b", "longitude_b")
        self.append(
            pairs.select(*ENCOUNTER_KEY, *position_columns, "distance_meters"), batch_id
        )


class EncounterEpisodes(PairingJob):
    """Appends one record per encounter episode, once the two vessels have been apart for ``gap_seconds``."""

    result_schema = (
        "mmsi_a bigint, mmsi_b bigint, start_time timestamp, end_time timestamp, alerts bigint, "
        "min_distance_meters double"
    )
    carried_schema = f"{FIX_SCHEMA}, {result_schema}"

    def __init__(
        self,
        feed: Feed,
        output_dir: str,
        settings: SearchSettings = SearchSettings(),
        gap_seconds: int = EPISODE_GAP_SECONDS,
    ):
        super().__init__(feed, output_dir, settings)
        self.gap_seconds = gap_seconds

    def record(
        self, pairs: DataFrame, state: DataFrame, watermark: int, batch_id: int
    ) -> DataFrame:
        new_intervals = pairs.select(
            *VESSEL_PAIR_KEY,
            col("event_timestamp").alias("start_time"),
            col("event_timestamp").alias("end_time"),
            lit(1).alias("alerts"),
            col("distance_meters").alias("min_distance_meters"),
        )
        open_episodes = state.select(*new_intervals.columns).dropna(subset=["alerts"])
        episodes = self.stage(
            self._joined_up(new_intervals.union(open_episodes)), "episodes"
        )
        is_closed = unix_seconds("end_time") + self.gap_seconds < watermark
        self.append(episodes.filter(is_closed), batch_id)
        return episodes.filter(~is_closed)

    def _joined_up(self, intervals: DataFrame) -> DataFrame:
        """Sessionize each vessel pair's intervals, merging those that overlap or are at most ``gap_seconds`` apart."""
        aggregations = [
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("alerts").alias("alerts"),
            F.min("min_distance_meters").alias("min_distance_meters"),
        ]
        # Intervals starting in the same gap-sized bucket share an episode; pre-aggregating keeps hot-key sorts small.
        bucket = time_bucket("start_time", max(self.gap_seconds, 1)).alias("_bucket")
        pair_window = Window.partitionBy(*VESSEL_PAIR_KEY).orderBy("_bucket")
        prev_end_time = F.max("end_time").over(
            pair_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = col("start_time") <= prev_end_time + timedelta(
            seconds=self.gap_seconds
        )
        return (
            intervals.groupBy(*VESSEL_PAIR_KEY, bucket)
            .agg(*aggregations)
            .withColumn("_opens", when(is_within_gap, 0).otherwise(1))
            .withColumn("_episode", F.sum("_opens").over(pair_window))
            .groupBy(*VESSEL_PAIR_KEY, "_episode")
            .agg(*aggregations)
            .drop("_episode")
        )


class ValidatedEncounters(EventTimeOrderedJob):
    """Maintains a table of the closest supported encounters, validating each once its support window is complete.

    Each state row has one of three roles: a vessel's ``last`` fix, a recent moving ``track`` point, or the
    ``horizon``, which is the maximum event time processed so far.
    """

    result_schema = (
        "event_rank bigint, mmsi_a bigint, mmsi_b bigint, timestamp_a timestamp, timestamp_b timestamp, "
        "event_timestamp timestamp, time_delta_seconds bigint, event_latitude double, event_longitude double, "
        "distance_meters double, points_a bigint, points_before_a bigint, points_after_a bigint, "
        "points_b bigint, points_before_b bigint, points_after_b bigint"
    )
    carried_schema = f"{FIX_SCHEMA}, role string"

    def __init__(
        self, feed: Feed, output_dir: str, settings: SearchSettings = SearchSettings()
    ):
        super().__init__(feed, output_dir)
        self.settings = settings
        self._shortlist = SnapshotTable(feed.spark, self.table)
        self._wait_seconds = max(
            settings.support.window_seconds, settings.reach.seconds
        )

    def settled(self) -> DataFrame:
        return self.feed.settled_reports(
            in_period(self.settings.period) & is_within_radius(self.settings.area)
        )

    def result(self) -> DataFrame:
        return self._shortlist.read(self.result_schema)

    def step(self, batch: DataFrame, state: DataFrame, batch_id: int) -> DataFrame:
        state_by_role = {
            role: state.filter(col("role") == role).drop("role")
            for role in ("last", "track", "horizon")
        }
        new_tracks = continue_tracks(batch, state_by_role["last"], self.settings)
        tracks = self.stage(
            new_tracks.select(*REPORT_KEY).union(state_by_role["track"]), "tracks"
        )
        max_time = get_latest_epoch_second(batch)
        if self._shortlist.version < batch_id:
            self._shortlist.write(
                self._judge(
                    tracks, get_latest_epoch_second(state_by_role["horizon"]), max_time
                ),
                batch_id,
            )

        retention_cutoff = (
            max_time - self._wait_seconds - self.settings.support.window_seconds
        )
        next_state_by_role = {
            "last": get_latest_fixes(
                batch.unionByName(state_by_role["last"], allowMissingColumns=True)
            ),
            "track": tracks.filter(unix_seconds("report_time") >= retention_cutoff),
            "horizon": batch.agg(F.max("report_time").alias("report_time")),
        }
        labelled_dfs = (
            df.withColumn("role", lit(role)) for role, df in next_state_by_role.items()
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
        )

    def _judge(
        self, tracks: DataFrame, prev_max_time: int | None, max_time: int
    ) -> DataFrame:
        """Validate encounters whose windows closed in ``(prev_max_time, max_time]`` and return the updated ranking."""
        window_end = unix_seconds("event_timestamp") + self._wait_seconds
        ready_encounters = find_encounters(tracks, self.settings.reach).filter(
            window_end <= max_time
        )
        if prev_max_time is not None:
            ready_encounters = ready_encounters.filter(window_end > prev_max_time)
        top_encounters = self.result().drop("event_rank")
        evaluated = with_support(
            self.stage(ready_encounters, "due"), tracks, self.settings.support
        )
        candidates = (
            evaluated.filter("supported")
            .select(*top_encounters.columns)
            .union(top_encounters)
        )
        return rank_closest(candidates, self.settings.candidate_limit, "event_rank")
