import csv
from pathlib import Path
from xml.etree import ElementTree

import pytest

from tests.builders import (
    CENTRE,
    at,
    feed,
    create_dataframe,
    moved,
    report,
    to_sorted_tuples,
)
from wakeline import cli
from wakeline.operators.proximity import close_pairs
from wakeline.operators.support import compute_support_counts, with_support
from wakeline.plans.search import EncounterSearch
from wakeline.schemas import SUPPORT_COLUMNS
from wakeline.settings import SearchSettings

STEPS = range(-3, 4)
EASTBOUND = [
    report(
        111, 60 * k, (55.225, round(14.245 + 0.001 * k, 6)), vessel_name=' A, "ONE" <&>'
    )
    for k in STEPS
]
NORTHBOUND = [
    report(222, 4 + 60 * k, (round(55.22501 + 0.0006 * k, 6), 14.245)) for k in STEPS
]
SINGLE_REPORT_VESSEL = report(333, -180, (55.225, 14.242))
CROSSING = [*EASTBOUND, *NORTHBOUND, SINGLE_REPORT_VESSEL]


def read_single_csv(directory: Path) -> list[dict[str, str]]:
    (part_file,) = directory.glob("*.csv")
    with part_file.open(newline="") as file:
        return list(csv.DictReader(file))


def test_search_selects_crossing_over_closer_unsupported_pair(spark):
    search = EncounterSearch(feed(spark, CROSSING))
    distances = [
        distance
        for _, distance in to_sorted_tuples(
            search.candidates, "event_id", "distance_meters"
        )
    ]
    assert distances == pytest.approx(
        [0.0, 1.112, 63.421, 63.430, 65.605, 91.248, 92.860], abs=1e-3
    )
    selected = to_sorted_tuples(
        search.selected,
        "event_id",
        "mmsi_a",
        "mmsi_b",
        "event_timestamp",
        *SUPPORT_COLUMNS,
    )
    assert selected == [(2, 111, 222, 0, 7, 3, 3, 7, 3, 4)]
    assert search.trajectory.count() == 14


def test_validate_first_prevents_unsupported_pairs_from_filling_candidate_list(spark):
    reports_df = feed(
        spark, CROSSING + [report(900 + i, 0, moved(CENTRE, 5000)) for i in range(11)]
    )
    assert EncounterSearch(reports_df).selected.isEmpty()
    selected_df = EncounterSearch(
        reports_df, SearchSettings(validate_first=True)
    ).selected
    assert to_sorted_tuples(selected_df, "event_id", "mmsi_a", "mmsi_b") == [
        (1, 111, 222)
    ]


def test_support_window_and_threshold_boundaries(spark):
    offsets = {
        1: (-600, -1, 0, 1, 600),
        2: (-601, -1, 0, 1, 600),
        3: (-2, -1, 1, 2),
        4: (-3, -2, -1, 0, 1),
        9: STEPS,
    }
    tracks_df = feed(
        spark,
        [
            report(mmsi, second)
            for mmsi, seconds in offsets.items()
            for second in seconds
        ],
    )
    encounter_rows = [(mmsi, 9, at(0)) for mmsi in range(1, 6)]
    encounters_df = create_dataframe(
        spark, "mmsi_a bigint, mmsi_b bigint, event_timestamp timestamp", encounter_rows
    )
    assert to_sorted_tuples(
        with_support(encounters_df, tracks_df),
        "mmsi_a",
        *SUPPORT_COLUMNS[:3],
        "supported",
    ) == [
        (1, 5, 2, 2, True),
        (2, 4, 1, 2, False),
        (3, 4, 2, 2, False),
        (4, 5, 3, 1, False),
        (5, 0, 0, 0, False),
    ]


def test_support_in_dense_traffic_is_counted_once_per_vessel_and_second(spark):
    tracks_df = feed(
        spark,
        [report(mmsi, second) for mmsi in range(40) for second in range(0, 100, 10)],
    )
    pairs_df = close_pairs(tracks_df)
    assert (pairs_df.count(), compute_support_counts(pairs_df, tracks_df).count()) == (
        68_640,
        400,
    )


def test_stage_counts_exist_for_empty_input(spark):
    assert to_sorted_tuples(EncounterSearch(feed(spark, [])).stage_counts()) == [
        (1, "in_period", 0, 0),
        (2, "valid", 0, None),
        (3, "in_area", 0, 0),
        (4, "moving", 0, 0),
        (5, "candidates", 0, None),
    ]


def test_search_command_writes_all_outputs_and_overwrites_on_rerun(
    spark, tmp_path, capsys
):
    source = tmp_path / "in" / "deep"
    output = tmp_path / "out"
    source.mkdir(parents=True)
    with (source / "day.csv").open("w", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(["# Timestamp", "MMSI", "Latitude", "Longitude", "SOG", "Name"])
        for row in [*CROSSING, report(None, 0), report(7, 0, (0.0, 0.0))]:
            values = (
                row[name]
                for name in ("mmsi", "latitude", "longitude", "sog", "vessel_name")
            )
            writer.writerow([f"{row['report_time']:%d/%m/%Y %H:%M:%S}", *values])

    cli.main(["search", str(source.parent), str(output)])

    counts = [
        (row["stage"], row["row_count"], row["vessel_count"])
        for row in read_single_csv(output / "stage_counts")
    ]
    assert counts == [
        ("in_period", "17", "5"),
        ("valid", "16", ""),
        ("in_area", "15", "3"),
        ("moving", "15", "3"),
        ("candidates", "7", ""),
    ]
    candidates = read_single_csv(output / "candidates")
    assert [row["event_id"] for row in candidates] == list("1234567")
    assert candidates[1]["event_timestamp"] == "2021-12-16T10:25:03.000Z"
    assert candidates[1]["vessel_name_a"] == ' A, "ONE" <&>'
    trajectory = [
        (row["mmsi"], row["report_time"])
        for row in read_single_csv(output / "trajectory")
    ]
    assert trajectory == sorted(trajectory) and len(trajectory) == 14
    summary = (output / "summary" / "summary.txt").read_text()
    assert (
        "Distance: 1.11 meters" in summary
        and "B=7 points (3 before, 4 after)" in summary
    )
    assert summary in capsys.readouterr().out
    map_labels = set(
        ElementTree.parse(output / "map" / "encounter.svg").getroot().itertext()
    )
    assert {'111 -  A, "ONE" <&>', "222", "1.11 m"} <= map_labels

    cli.main(["search", str(source.parent), str(output), "--reach-meters", "0.5"])

    assert [row["mmsi_b"] for row in read_single_csv(output / "candidates")] == ["333"]
    assert read_single_csv(output / "trajectory") == []
    assert (output / "summary" / "summary.txt").read_text() == ""
    assert "No candidate is supported" in capsys.readouterr().out
