"""Tests for streaming job timing and recovery. The query tests compare the jobs' final tables with SQL results."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    CENTRE,
    at,
    feed,
    distance_meters,
    moved,
    report,
    to_sorted_tuples,
)
from tests.comparison import assert_same_rows, run_sql
from wakeline import cli
from wakeline.queries import live
from wakeline.queries.inputs_sql import IS_VALID, REPORT_SELECT_LIST
from wakeline.queries.live_sql import ON_TIME_REPORTS
from wakeline.schemas import ENCOUNTER_KEY, REPORT_KEY, SUPPORT_COLUMNS
from wakeline.sources.stored import SnapshotTable
from wakeline.streaming.encounters import (
    EncounterEpisodes,
    ProximityAlerts,
    ValidatedEncounters,
)
from wakeline.streaming.feed import Feed
from wakeline.streaming.ingest import ArchiveIngest
from wakeline.streaming.tracks import CleanTracks, DistinctPositions, SilenceAlerts


class StreamingHarness:
    """Append reports to a feed and run a job on the available data after each append."""

    def __init__(self, spark, folder):
        (folder / "feed").mkdir()
        self.feed = Feed(spark, str(folder / "feed"))
        self.output_dir = str(folder / "job")

    def deliver(self, job, *reports):
        feed(self.feed.spark, reports).coalesce(1).write.parquet(
            self.feed.folder, "append"
        )
        job.catch_up(state_partitions=2)

    def finish(self, job):
        self.feed.close()
        job.catch_up(state_partitions=2)


@pytest.fixture
def receiver(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def test_lateness_is_evaluated_per_row_not_per_batch(receiver):
    job = DistinctPositions(receiver.feed, receiver.output_dir)
    receiver.deliver(
        job, report(1, 0), report(2, 600), report(3, 9000, received_at=at(600))
    )
    delayed_keys = [(1, 0), (4, 0), (5, -1), (6, None)]
    receiver.deliver(
        job,
        *(report(mmsi, second, received_at=at(600)) for mmsi, second in delayed_keys),
    )
    receiver.finish(job)
    assert to_sorted_tuples(job.result(), "mmsi") == [(1,), (2,), (4,)]
    assert to_sorted_tuples(job.set_aside(), "mmsi") == [(3,), (5,), (6,)]


def test_deduplication_keeps_one_intact_on_time_row_per_key(spark, fleet_dir):
    on_time_df = spark.createDataFrame(
        run_sql(
            f"SELECT {REPORT_SELECT_LIST} FROM ({ON_TIME_REPORTS}) WHERE {IS_VALID}",
            fleet_dir,
        )
    )
    result_df = live.stream_dedup_positions(spark, fleet_dir)
    assert_same_rows(
        result_df.select(*REPORT_KEY), on_time_df.select(*REPORT_KEY).distinct()
    )
    assert result_df.exceptAll(on_time_df).isEmpty()


def test_tracks_use_event_time_order_and_recover_from_crash_before_state_write(
    receiver, monkeypatch
):
    job = CleanTracks(receiver.feed, receiver.output_dir)
    receiver.deliver(job, report(1, 0), report(1, 1000))
    assert to_sorted_tuples(job.result(), "report_time") == [(0,)]

    def fail_write(table, rows, version):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SnapshotTable, "write", fail_write)
        receiver.deliver(job, report(1, 500, received_at=at(1100)), report(1, 90_000))
    receiver.finish(CleanTracks(receiver.feed, receiver.output_dir))
    assert to_sorted_tuples(job.result(), "report_time", "prev_timestamp") == [
        (0, None),
        (500, 0),
        (1000, 500),
        (90_000, 1000),
    ]


def test_silence_alert_fires_for_ongoing_gap_but_not_for_end_of_feed(receiver):
    job = SilenceAlerts(receiver.feed, receiver.output_dir)
    receiver.deliver(
        job,
        report(1, 0),
        report(2, 1),
        report(2, 1801),
        report(3, 700),
        report(2, 2500),
    )
    assert to_sorted_tuples(job.result()) == [(1, 0, 1800)]
    receiver.finish(job)
    assert to_sorted_tuples(job.result()) == [(1, 0, 1800)]


def test_out_of_order_pair_merges_two_episodes(receiver):
    def make_pair(second, **fields):
        return report(1, second, **fields), report(2, second, **fields)

    job = EncounterEpisodes(receiver.feed, receiver.output_dir)
    receiver.deliver(job, *make_pair(0), *make_pair(1200))
    receiver.deliver(
        job,
        *make_pair(600, received_at=at(1200)),
        *make_pair(1801),
        report(9, 2600, (0.0, 0.0)),
    )
    assert to_sorted_tuples(job.result(), "start_time", "end_time", "alerts") == [
        (0, 1200, 3)
    ]
    receiver.finish(job)
    assert to_sorted_tuples(job.result(), "start_time", "end_time", "alerts") == [
        (0, 1200, 3),
        (1801, 1801, 1),
    ]


def count_state_rows(job):
    assert not Path(job.output_dir, "checkpoints/result/state").exists()
    return (
        SnapshotTable(job.spark, f"{job.output_dir}/carried")
        .read(job.carried_schema)
        .count()
    )


def test_long_episode_keeps_aggregated_state_and_stays_open_for_allowed_lateness(
    receiver,
):
    job = EncounterEpisodes(receiver.feed, receiver.output_dir)
    colocated_reports = [
        report(mmsi, second) for mmsi in (1, 2) for second in range(0, 30_001, 100)
    ]
    receiver.deliver(
        job, *colocated_reports, report(1, 30_600), report(9, 31_260, (0.0, 0.0))
    )
    assert job.result().isEmpty() and count_state_rows(job) == 3
    receiver.deliver(
        job, report(2, 30_660, received_at=at(31_260)), report(9, 31_861, (0.0, 0.0))
    )
    assert to_sorted_tuples(job.result()) == [(1, 2, 0, 30_600, 302, 0.0)]


def test_alerts_keep_bounded_state_and_emit_exactly_once_despite_duplicates_and_crash(
    receiver, monkeypatch, caplog
):
    def fail_write(table, rows, version):
        raise InterruptedError

    job = ProximityAlerts(receiver.feed, receiver.output_dir)
    seconds = range(0, 30_001, 100)
    receiver.deliver(
        job, *(report(mmsi, second) for mmsi in (1, 2) for second in seconds)
    )
    assert job.result().count() == len(seconds) and count_state_rows(job) == 2 * 7 + 1

    delayed_reports = [report(mmsi, 29_400, received_at=at(30_000)) for mmsi in (2, 3)]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SnapshotTable, "write", fail_write)
        receiver.deliver(job, *delayed_reports, report(1, 0), report(2, 0))
    ProximityAlerts(receiver.feed, receiver.output_dir).catch_up()
    expected = [(1, 2, second) for second in seconds] + [(1, 3, 29_400), (2, 3, 29_400)]
    assert to_sorted_tuples(job.result(), "mmsi_a", "mmsi_b", "timestamp_a") == expected
    assert "2 on-time reports were delivered after later ones" in caplog.text


def test_encounter_is_validated_only_after_its_window_closes(receiver):
    def make_crossing_reports(*seconds):
        northbound = [
            report(1, second, moved(CENTRE, 2 * second)) for second in seconds
        ]
        return northbound + [
            report(2, second, moved(CENTRE, -2 * second)) for second in seconds
        ]

    job = ValidatedEncounters(receiver.feed, receiver.output_dir)
    receiver.deliver(
        job, *make_crossing_reports(-600, -300, 0, 200, 400), report(9, 1100)
    )
    assert job.result().isEmpty()
    receiver.deliver(
        job,
        *(row | {"received_at": at(1200)} for row in make_crossing_reports(600)),
        report(9, 2000),
    )
    assert to_sorted_tuples(
        job.result(), "event_rank", "event_timestamp", *SUPPORT_COLUMNS
    ) == [(1, 0, 6, 2, 3, 6, 2, 3)]


def test_file_with_old_modification_time_is_read(receiver):
    job = DistinctPositions(receiver.feed, receiver.output_dir)
    receiver.deliver(job, report(1, 0))
    feed(receiver.feed.spark, [report(2, 10)]).coalesce(1).write.parquet(
        f"{receiver.feed.folder}/moved"
    )
    for path in Path(receiver.feed.folder, "moved").iterdir():
        os.utime(path, (0, time.time() - 30 * 86_400))
    receiver.finish(job)
    assert to_sorted_tuples(job.result(), "mmsi") == [(1,), (2,)]


def test_out_of_order_deliveries_are_logged(receiver, caplog):
    job = DistinctPositions(receiver.feed, receiver.output_dir)
    receiver.deliver(job, report(1, 9000))
    assert "on-time reports" not in caplog.text
    receiver.deliver(job, report(2, 0))
    assert "1 on-time reports were delivered after later ones" in caplog.text


def test_overlapping_files_exceeding_batch_size_are_processed_exactly_once(
    spark, tmp_path
):
    for part in range(3):
        reports = [
            report(part, part),
            report(part, 9000 + part),
            report(9, part, received_at=at(5000)),
        ]
        feed(spark, reports).coalesce(1).write.parquet(f"{tmp_path}/feed", "append")
    job = DistinctPositions(
        Feed(spark, f"{tmp_path}/feed", batch_bytes=1), f"{tmp_path}/job"
    )
    job.catch_up(state_partitions=2)
    job.catch_up(state_partitions=2)
    assert to_sorted_tuples(job.result(), "mmsi", "report_time") == [
        (n, start + n) for n in range(3) for start in (0, 9000)
    ]
    assert to_sorted_tuples(job.set_aside(), "mmsi", "report_time") == [
        (9, 0),
        (9, 1),
        (9, 2),
    ]
    assert (
        len(list(Path(job.output_dir, "checkpoints/set_aside/commits").glob("[0-9]*")))
        == 3
    )


def test_long_running_job_logs_out_of_order_reports(receiver, caplog):
    def wait_for(condition):
        deadline = time.monotonic() + 60
        while (
            not condition() and not watch_future.done() and time.monotonic() < deadline
        ):
            time.sleep(0.2)

    spark = receiver.feed.spark
    feed_dir = receiver.feed.folder
    feed(spark, [report(1, 9000)]).coalesce(1).write.parquet(feed_dir, "append")
    command = [
        "watch",
        "--job",
        "positions",
        "--every",
        "200 milliseconds",
        feed_dir,
        receiver.output_dir,
    ]
    args = cli.build_parser().parse_args(command)
    with ThreadPoolExecutor(1) as pool:
        watch_future = pool.submit(args.run, spark, args)
        try:
            wait_for(Path(receiver.output_dir, "checkpoints/result/commits/1").exists)
            feed(spark, [report(2, 0)]).coalesce(1).write.parquet(feed_dir, "append")
            wait_for(lambda: "on-time reports" in caplog.text)
        finally:
            for query in spark.streams.active:
                query.stop()
    watch_future.result()
    assert caplog.text.count("1 on-time reports were delivered after later ones") == 1


def test_job_checkpointed_on_original_feed_cannot_resume_on_sorted_copy(receiver):
    Path(receiver.output_dir, "checkpoints").mkdir(parents=True)
    with pytest.raises(ValueError, match="in_order=True"):
        DistinctPositions(receiver.feed, receiver.output_dir).catch_up()


def test_dense_traffic_backlog_runs_in_bounded_batches_across_restart(spark, tmp_path):
    rng = random.Random(3)
    fixes = [
        (mmsi, second + rng.randrange(100), moved(CENTRE, rng.uniform(0, 130)))
        for mmsi in range(16)
        for second in range(0, 9000, 300)
    ]
    reports_df = feed(
        spark,
        [
            report(*fix, received_at=at(fix[1] + rng.choice([0, 600])))
            for fix in fixes * 2
        ],
    )
    live_feed = Feed(spark, f"{tmp_path}/feed", batch_bytes=1)
    job = ProximityAlerts(live_feed, f"{tmp_path}/job")
    for _ in live_feed.replay(reports_df, rows_per_file=160):
        job.catch_up(state_partitions=4)

    assert to_sorted_tuples(job.result(), *ENCOUNTER_KEY) == sorted(
        (a[0], b[0], a[1], b[1])
        for a, b in combinations(fixes, 2)
        if a[0] < b[0] and abs(a[1] - b[1]) <= 60 and distance_meters(a[2], b[2]) <= 100
    )
    assert (
        len(list(Path(job.output_dir, "checkpoints/result/commits").glob("[0-9]*")))
        >= 6
    )


def test_pairing_for_skewed_cell_is_distributed_across_tasks(receiver):
    job = ProximityAlerts(receiver.feed, receiver.output_dir)
    feed(receiver.feed.spark, [report(mmsi, 0) for mmsi in range(60)]).write.parquet(
        receiver.feed.folder, "append"
    )
    job.catch_up(state_partitions=8)
    pairs_per_task = [
        count
        for (count,) in to_sorted_tuples(
            job.result().groupBy("_metadata.file_name").count(), "count"
        )
    ]
    assert sum(pairs_per_task) == 60 * 59 / 2 and len(pairs_per_task) > 2


def test_traffic_windows_are_start_inclusive_and_end_exclusive(answer):
    hour_start = 2097
    reports = [
        report(1, hour_start - 1),
        report(1, hour_start - 1),
        report(2, hour_start),
        report(2, hour_start + 1),
    ]
    reports += [
        report(3, hour_start, moved(CENTRE, 1853)),
        report(4, hour_start, received_at=at(hour_start + 601)),
    ]
    windows = to_sorted_tuples(
        answer(live.stream_area_traffic, reports, watch_areas=[(7, *CENTRE, 1.0)])
    )
    counts = [(1, 1), (3, 2), (3, 2), (3, 2), (2, 1)]
    assert windows == [
        (7, hour_start + 900 * slide_idx, *count)
        for slide_idx, count in enumerate(counts, -4)
    ]


def test_geofence_transitions_alternate_and_break_timestamp_ties_by_min_position(
    answer,
):
    north = moved(CENTRE, 1853)
    south = moved(CENTRE, -1853)
    just_inside = moved(CENTRE, 1851)
    track = [
        (0, north),
        (10, just_inside),
        (20, CENTRE),
        (20, north),
        (30, CENTRE),
        (30, south),
        (9000, CENTRE),
    ]
    reports = [
        *(report(1, second, position) for second, position in track),
        report(2, 5),
        report(2, 9000),
    ]
    assert to_sorted_tuples(
        answer(
            live.stream_geofence_transitions, reports, watch_areas=[(7, *CENTRE, 1.0)]
        )
    ) == [
        (7, 1, 10, "enter"),
        (7, 1, 30, "exit"),
        (7, 1, 9000, "enter"),
        (7, 2, 5, "enter"),
    ]


def test_latest_position_accepts_late_reports_and_ignores_future_timestamps(answer):
    reports = [
        report(1, 100, sog=3.0),
        report(1, 100, sog=None),
        report(1, 50, sog=9.0, received_at=at(9000)),
    ]
    reports += [
        report(1, 101, received_at=at(100)),
        report(2, 0, received_at=at(9000)),
        report(3, 0, (91.0, 0.0)),
    ]
    assert to_sorted_tuples(
        answer(live.stream_latest_positions, reports), "mmsi", "report_time", "sog"
    ) == [(1, 100, 3), (2, 0, 2)]


def test_new_files_are_ingested_once_across_restarts(spark, tmp_path):
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    (source / "later").mkdir(parents=True)
    command = ["watch", "--job", "archive", str(source), output]
    (source / "first.csv").write_text(
        "# Timestamp,MMSI,Latitude,Longitude\n16/12/2021 10:25:03,1,55.2,14.2\n"
    )
    cli.main(command)
    duplicate_lines = "2,14.2,55.2,02/12/2021 00:00:00\n" * 2
    (source / "later" / "old.csv").write_text(
        f"MMSI,Longitude,Latitude,Timestamp\n{duplicate_lines}"
    )
    cli.main(command)
    cli.main(command)
    assert to_sorted_tuples(
        ArchiveIngest(spark, str(source), output).result(), "mmsi"
    ) == [(1,), (2,), (2,)]
