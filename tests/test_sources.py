"""Tests for archive reads, exports, scratch storage and stored tables. The malformed files are synthetic."""

import csv
from datetime import date
from itertools import groupby
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tests.builders import T0, create_dataframe, to_sorted_tuples
from wakeline.sources import archive
from wakeline.sources.archive import CsvArchive, Layout, restore_files_from_lines
from wakeline.sources.exports import export_grouped_csv
from wakeline.sources.files import FileSystem
from wakeline.sources.scratch import ScratchGenerations, materialize, get_shared_folder
from wakeline.sources.stored import DailyTable, SnapshotTable
from wakeline.sources.tables import read_table

LINE_SCHEMA = "file_path string, line_no bigint, line_text string"
DAYS = [date(2021, 12, day) for day in (1, 2, 3)]


def test_layout_prefers_hash_prefixed_timestamp_and_first_duplicate_column():
    layout = Layout.of_header('Timestamp,"# Timestamp",MMSI,MMSI,latitude,Longitude')
    assert dict(layout.positions) == {"timestamp_raw": 1, "mmsi": 2, "longitude": 5}
    assert layout.missing == ["latitude"]
    assert Layout.of_header("").missing == [
        "timestamp_raw",
        "mmsi",
        "latitude",
        "longitude",
    ]


def test_archive_uses_per_file_headers_and_logs_rejected_files(spark, tmp_path, caplog):
    root = tmp_path / "drop {1}"
    contents = {
        "top.csv": '# Timestamp,MMSI,Latitude,Longitude,Name\nt, 1 ,2,3,"""a"", \\""b"""\n\n# t,4,,"",x,surplus\nt,5',
        "one/two/windows.csv": "\N{BYTE ORDER MARK}Longitude,Latitude,MMSI,Timestamp\r\n3,2,6,t\r\n",
        "one/no id.csv": "Timestamp,Latitude,Longitude\nt,2,3",
        "empty.csv": "",
        "notes.txt": "# Timestamp,MMSI,Latitude,Longitude\nt,7,2,3",
    }
    for path, text in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())

    raw_df = CsvArchive(spark, str(root)).read()
    assert to_sorted_tuples(
        raw_df, "file_path", "timestamp_raw", "mmsi", "longitude", "vessel_name"
    ) == [
        ("one/two/windows.csv", "t", "6", "3", None),
        ("top.csv", "# t", "4", None, "x"),
        ("top.csv", "t", " 1 ", "3", '"a", \\"b"'),
        ("top.csv", "t", "5", None, None),
    ]
    assert "Rejected one/no id.csv: its header lacks mmsi" in caplog.text
    assert "Rejected empty.csv" in caplog.text


def test_empty_archive_returns_no_rows(spark, tmp_path):
    assert CsvArchive(spark, str(tmp_path)).read().isEmpty()


def test_restore_preserves_file_contents(spark):
    files = {
        "a=b/c %2F+.csv": [f'line "{number}", ø ' for number in range(500)],
        "other.bak": ["first", "", "last"],
    }
    rows = [
        (path, line_no, text)
        for path, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    folder = Path(
        urlsplit(
            restore_files_from_lines(
                create_dataframe(spark, LINE_SCHEMA, rows[::-1]).repartition(4)
            )
        ).path
    )
    assert {
        path: (folder / path).read_text(encoding="utf-8").splitlines() for path in files
    } == files


@pytest.mark.parametrize("path", ["day 1/long+.csv", "_long.csv"])
def test_large_file_is_restored_in_parts_and_read_as_one_file(spark, monkeypatch, path):
    monkeypatch.setattr(archive, "PART_LINES", 10)
    lines = [
        (path, 19, "Timestamp,MMSI,Latitude,Longitude"),
        *((path, 20 + n, f"t,{n:02d},1,2") for n in range(25)),
    ]
    raw_df = CsvArchive(
        spark, restore_files_from_lines(create_dataframe(spark, LINE_SCHEMA, lines))
    ).read()
    assert to_sorted_tuples(raw_df, "file_path", "mmsi") == [
        (path, f"{n:02d}") for n in range(25)
    ]
    assert len(raw_df.inputFiles()) == 4


def test_restore_rejects_path_traversal(spark):
    with pytest.raises(ValueError, match="outside the archive"):
        restore_files_from_lines(
            create_dataframe(spark, LINE_SCHEMA, [("../escape.csv", 1, "text")])
        )


def test_naive_timestamps_are_read_as_utc(spark, tmp_path):
    pq.write_table(
        pa.table({"time": [T0.replace(tzinfo=None)], "id": [1]}),
        tmp_path / "naive.parquet",
    )
    assert to_sorted_tuples(read_table(spark, str(tmp_path), "naive")) == [(0, 1)]


def test_grouped_export_keeps_groups_contiguous_and_sorted(spark, tmp_path):
    df = spark.range(600, numPartitions=5).select(
        (col("id") % 7).alias("event"), (-col("id")).alias("time")
    )
    export_grouped_csv(df, str(tmp_path / "out"), "event", ["time"])
    part_files = (tmp_path / "out").glob("*.csv")
    output_rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    groups = [
        [int(row["time"]) for row in group]
        for _, group in groupby(output_rows, key=lambda row: row["event"])
    ]
    assert len(output_rows) == 600 and len(groups) == 7
    assert all(times == sorted(times) for times in groups)


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        export_grouped_csv(spark.range(1), str(tmp_path), "id", [])
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_cleanup_retains_only_last_successful_generation(spark):
    def get_table_dir(df):
        return Path(urlsplit(df.inputFiles()[0]).path).parent

    table_dirs = [get_table_dir(materialize(spark.range(1)))]
    generations = ScratchGenerations()
    for _ in range(3):
        with generations.next():
            table_dirs.append(get_table_dir(materialize(spark.range(1))))
    with pytest.raises(InterruptedError), generations.next():
        raise InterruptedError
    assert [table_dir.exists() for table_dir in table_dirs] == [
        True,
        False,
        False,
        True,
    ]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture
def daily(spark, tmp_path):
    table = DailyTable(
        spark,
        str(tmp_path / "table"),
        StructType.fromDDL("value bigint, note string"),
        "day",
    )
    table.create(
        create_dataframe(spark, table.schema, [(day.day, "kept", day) for day in DAYS])
    )
    return table


def test_replace_days_clears_partitions_without_new_rows_and_preserves_unlisted_ones(
    spark, daily
):
    untouched_files = [
        path for path in daily.read().inputFiles() if str(DAYS[2]) in path
    ]
    daily.replace_days(
        daily.read(DAYS[:1]).withColumn("value", col("value") * 10), DAYS[:2]
    )
    assert to_sorted_tuples(spark.read.parquet(daily.folder), "day", "value") == [
        (DAYS[0], 10),
        (DAYS[2], 3),
    ]
    assert set(untouched_files) <= set(daily.read().inputFiles())


def test_recover_completes_interrupted_partition_swap(daily, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(DailyTable, "recover", lambda table: None)
        daily.replace_days(daily.read().withColumn("value", col("value") * 10), DAYS)
    daily.read().drop("day").limit(0).write.parquet(
        f"{daily.folder}/day={DAYS[0]}", "overwrite"
    )
    daily.recover()
    assert to_sorted_tuples(daily.read(), "value") == [(10,), (20,), (30,)]


def test_snapshot_is_visible_only_after_commit(spark, tmp_path, monkeypatch):
    table = SnapshotTable(spark, str(tmp_path))
    assert table.read("id bigint").isEmpty()
    for _ in range(3):
        table.write(table.read("id bigint").union(spark.range(1)))
    with monkeypatch.context() as patch:
        patch.setattr(FileSystem, "touch", lambda fs, path: None)
        table.write(spark.range(100))
    assert (table.version, table.read("id bigint").count()) == (2, 3)
    with pytest.raises(ValueError):
        table.write(spark.range(1), version=2)
