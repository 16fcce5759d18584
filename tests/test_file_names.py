"""Verify that every .csv file is read exactly once, regardless of name or modification time, using synthetic files."""

import os
import time
from pathlib import Path

import pytest

from tests.builders import to_sorted_tuples, write_tables
from wakeline.plans.loading import IncrementalLoader
from wakeline.queries import ingest, live
from wakeline.sources.archive import CsvArchive
from wakeline.sources.scratch import get_shared_folder
from wakeline.streaming.ingest import ArchiveIngest

PATHS = [
    "a.csv",
    "_b.csv",
    "_resent/c.csv",
    ".d.csv",
    "ais-2021-12-02T00:00.csv",
    "_e=1 +%.csv",
    "10:30/f.csv",
]
NUMBERED_PATHS = list(enumerate(PATHS))


def make_csv_lines(mmsi):
    return [
        "Timestamp,MMSI,Latitude,Longitude",
        f"16/12/2021 10:25:03,{mmsi},55.2,14.2",
    ]


def deliver(directory, files, days_old=0):
    for mmsi, path in files:
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_text("\n".join(make_csv_lines(mmsi)))
        os.utime(directory / path, (0, time.time() - days_old * 86_400))


def test_reads_all_csv_files_in_directory(spark, tmp_path):
    deliver(tmp_path, [*NUMBERED_PATHS, (99, "_g.csv.part")])
    assert to_sorted_tuples(
        CsvArchive(spark, str(tmp_path)).read(), "mmsi", "file_path"
    ) == [(str(n), p) for n, p in NUMBERED_PATHS]


@pytest.mark.parametrize("path", ["ais-2021-12-02T00:00.csv", "_resent/.b.csv"])
def test_file_not_listed_by_spark_is_read_in_parallel_without_copying(
    spark, tmp_path, path
):
    lines = [
        f'16/12/2021 10:25:03,{mmsi},55.2,,"Ærø, ""{mmsi}"""' for mmsi in range(500)
    ]
    text = "\r\n".join(
        [
            "\N{BYTE ORDER MARK}Timestamp,MMSI,Latitude,Longitude,Name",
            *lines,
            "",
            "cut,short",
        ]
    )
    for name in (path, "plain.csv"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    session = spark.newSession()
    initial_scratch_paths = set(Path(get_shared_folder(spark)).iterdir())
    session.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    archive = CsvArchive(session, str(tmp_path))
    actual_df, expected_df = (
        archive.read(archive.layouts([name])).drop("file_path")
        for name in (path, "plain.csv")
    )
    assert actual_df.count() == 501 and set(actual_df.collect()) == set(
        expected_df.collect()
    )
    assert actual_df.rdd.getNumPartitions() > 4
    assert set(Path(get_shared_folder(spark)).iterdir()) <= initial_scratch_paths


def test_loader_and_stream_ingest_old_and_hidden_files_exactly_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    loader = IncrementalLoader(spark, f"{tmp_path}/store")
    stream = ArchiveIngest(spark, str(inbox), f"{tmp_path}/job")
    for files, days_old in [
        (NUMBERED_PATHS[1:3], 0),
        ([NUMBERED_PATHS[0], *NUMBERED_PATHS[3:]], 30),
        ([], 0),
    ]:
        deliver(inbox, files, days_old)
        assert loader.run(str(inbox)) == len(files)
        stream.catch_up()
    assert to_sorted_tuples(loader.reports(), "mmsi", "file_path") == NUMBERED_PATHS
    assert to_sorted_tuples(loader.ledger(), "file_path", "rows_loaded") == [
        (path, 1) for path in sorted(PATHS)
    ]
    assert to_sorted_tuples(stream.result(), "mmsi") == [
        (mmsi,) for mmsi, _ in NUMBERED_PATHS
    ]


def test_running_stream_detects_single_new_hidden_file(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    stream = ArchiveIngest(spark, f"{tmp_path}/inbox", f"{tmp_path}/job")
    queries = stream.start(processingTime="500 milliseconds")
    try:
        deliver(tmp_path / "inbox", [(1, "_b.part")])
        (tmp_path / "inbox/_b.part").rename(tmp_path / "inbox/_b.csv")
        deadline = time.monotonic() + 120
        while (
            not (tmp_path / "job/checkpoints/result/commits/0").exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
    finally:
        for query in queries:
            query.stop()
    assert to_sorted_tuples(stream.result(), "mmsi") == [(1,)]


@pytest.mark.parametrize(
    ("query", "column", "expected"),
    [
        (ingest.csv_scan, "file_path", sorted(PATHS)),
        (ingest.incremental_archive_load, "file_path", sorted(PATHS)),
        (live.stream_archive_ingest, "mmsi", range(len(PATHS))),
    ],
)
def test_ingests_all_files_from_archive_lines_table(
    spark, tmp_path, query, column, expected
):
    lines = [
        (path, line_number, line)
        for mmsi, path in NUMBERED_PATHS
        for line_number, line in enumerate(make_csv_lines(mmsi), 1)
    ]
    assert to_sorted_tuples(
        query(spark, write_tables(tmp_path, archive_lines=lines)), column
    ) == [(value,) for value in expected]
