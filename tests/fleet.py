"""Generate a complete set of synthetic input tables, deliberately including corrupt rows and edge cases."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import CENTRE, at, moved, offset, report
from wakeline.operators.vessels import HULL_SIZE_COLUMNS

WEST_PORT = moved(CENTRE, 5000, -4000)
EAST_PORT = moved(CENTRE, 5000, 4000)
DATE_LINE = (-31.0, 179.9999)
POLE = (89.9985, 20.0)
DAY = 86_400
MIDNIGHT = offset(datetime(2021, 12, 17, tzinfo=UTC))
PERIOD_START = offset(datetime(2021, 12, 1, tzinfo=UTC))
UNIX_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

NAMES = ["ALPHA", "alpha@@", " Straße ", 'BRAVO, "II"', "<ØRN & CO>", "", None]
STATUSES = ["Under way using engine"] * 12 + ["MOORED", "Unmoored", "Undefined", None]
TYPES = ["Cargo", " cargo", "Tug", "Undefined", "", None]
DIRTY_VALUES = [
    None,
    "",
    "  ",
    "n/a",
    "1,5",
    " 12 ",
    "+7",
    "1e1",
    "1.5f",
    "NaN",
    "99999999999999999999",
    "31/11/2021 08:00:00",
]
HEADERS = {
    "timestamp_raw": "# Timestamp",
    "mmsi": "MMSI",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "nav_status": "Navigational status",
    "sog": "SOG",
    "cog": "COG",
    "heading": "Heading",
    "vessel_name": "Name",
    "ship_type": "Ship type",
}
# (start offset in seconds, centre position, MMSIs) for each group of vessels moving in close proximity.
VESSEL_CLUSTERS = [
    (0, CENTRE, (1, 2, 3)),
    (MIDNIGHT - 900, moved(CENTRE, -800, -700), (2, 4, -5)),
    (PERIOD_START - 700, CENTRE, (1, 6)),
    (3 * DAY, moved(CENTRE, 92_550), (4, 7)),
    (8 * DAY, moved(CENTRE, 900, 900), (1, 2, 8)),
    (9 * DAY, moved(CENTRE, 3000), (20, 21)),
    (DAY, DATE_LINE, (9, 10, 11)),
    (2 * DAY, POLE, (12, 13, 14)),
]


def write_fleet(data_dir: Path) -> None:
    rng = random.Random(7)
    clean_reports = [
        row
        for cluster in VESSEL_CLUSTERS
        for row in _generate_cluster_reports(rng, *cluster)
    ]
    clean_reports += [
        row for mmsi in (30, 31, 32) for row in _generate_ferry_reports(rng, mmsi)
    ]
    clean_reports += [
        row for mmsi in range(40, 46) for row in _generate_loitering_reports(rng, mmsi)
    ]
    reports = _generate_dirty_reports(rng, clean_reports)
    raw_records = [_to_raw_record(rng, row) for row in reports]
    tables = {
        "position_reports": reports,
        "raw_reports": raw_records,
        "archive_lines": _generate_archive_lines(rng, raw_records),
        "report_corrections": _generate_corrections(rng, reports),
        "static_reports": _generate_declarations(rng),
        "incident_notices": _notices(rng),
        **_build_location_tables(),
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows)
        fields = [
            field.with_type(pa.int32()) if field.name.startswith("to_") else field
            for field in table.schema
        ]
        pq.write_table(table.cast(pa.schema(fields)), data_dir / f"{name}.parquet")


def _random_report(
    rng: random.Random,
    mmsi: int,
    second: int,
    position: tuple[float, float],
    **overrides: Any,
) -> dict:
    random_fields = {
        "nav_status": rng.choice(STATUSES),
        "sog": rng.choice(
            [round(rng.uniform(0.5, 15), 1)] * 8 + [0.0, 0.5, 102.3, -1.0, None]
        ),
        "cog": rng.choice([round(rng.uniform(0, 359.9), 1)] * 6 + [360.0, None]),
        "heading": rng.choice([float(rng.randrange(360)), 511.0, None]),
        "vessel_name": rng.choice([NAMES[mmsi % 5]] * 25 + NAMES),
        "ship_type": rng.choice(TYPES),
        "received_at": at(
            second + rng.choice([0, 1, 5, 20, 200, 599, 600] * 4 + [601, DAY, -3600])
        ),
    }
    return report(
        mmsi,
        second,
        (round(position[0], 6), round(position[1], 6)),
        **random_fields | overrides,
    )


def _generate_cluster_reports(
    rng: random.Random,
    start: int,
    centre: tuple[float, float],
    vessels: tuple[int, ...],
) -> list[dict]:
    rows = []
    for mmsi in vessels:
        second = start
        for _ in range(45):
            second += rng.choice([10, 20, 30, 47, 60, 61] * 6 + [600, 601, 1801])
            position = moved(centre, rng.uniform(-120, 120), rng.uniform(-120, 120))
            rows.append(_random_report(rng, mmsi, second, position))
    return rows


def _generate_ferry_reports(rng: random.Random, mmsi: int) -> list[dict]:
    """Generate reports for a ferry shuttling between two ports on an indirect route, with stops of about 15 minutes."""
    rows = []
    for step in range(200):
        trip, phase = divmod(step, 40)
        progress = max(phase - 15, 0) / 25
        east = 8000 * (1 - progress if trip % 2 else progress)
        north = 4000 * min(progress, 1 - progress)
        position = moved(
            WEST_PORT, north + rng.uniform(-150, 150), east + rng.uniform(-90, 90)
        )
        speed = rng.choice([12.0 if progress else 0.1] * 9 + [None])
        rows.append(
            _random_report(
                rng,
                mmsi,
                MIDNIGHT - 5000 + 400 * (mmsi - 30) + step * 70,
                position,
                sog=speed,
            )
        )
    return rows


def _generate_loitering_reports(rng: random.Random, mmsi: int) -> list[dict]:
    """Generate about 50 minutes of loitering beside another vessel: at sea, in port or across the antimeridian."""
    centre = (moved(CENTRE, -20_000), EAST_PORT, moved(DATE_LINE, 5000))[mmsi // 2 % 3]
    positions = (
        moved(centre, rng.uniform(-15, 15), 90 if mmsi % 2 else -60) for _ in range(25)
    )
    return [
        _random_report(rng, mmsi, 5 * DAY + 130 * step + mmsi, position, sog=0.2)
        for step, position in enumerate(positions)
    ]


def _generate_dirty_reports(
    rng: random.Random, clean_reports: list[dict]
) -> list[dict]:
    rows = list(clean_reports)
    for index, row in enumerate(rng.sample(clean_reports, 270)):
        faults = [
            {},
            {"sog": 3.0, "vessel_name": "COPY", "nav_status": None},
            {
                "received_at": row["report_time"] + timedelta(seconds=400),
                "ship_type": "Tanker",
            },
            {"latitude": round(row["latitude"] - 0.0002, 6)},
            {"latitude": round(row["latitude"] + 0.0002, 6)},
            {
                "report_time": row["report_time"] + timedelta(seconds=3),
                "latitude": row["latitude"] - 0.2,
            },
            {"mmsi": 900 + index, "sog": 4.0},
            {rng.choice(["mmsi", "report_time", "latitude", "longitude"]): None},
            rng.choice(
                [
                    {"latitude": 91.0},
                    {"latitude": 0.0, "longitude": 0.0},
                    {"report_time": UNIX_EPOCH},
                ]
            ),
        ]
        rows.append(row | faults[index % len(faults)])
    rng.shuffle(rows)
    return rows


def _to_raw_record(rng: random.Random, row: dict) -> dict[str, str | None]:
    timestamp = row["report_time"] and row["report_time"].strftime("%d/%m/%Y %H:%M:%S")
    record = {
        name: None if row.get(name) is None else str(row[name]) for name in HEADERS
    } | {"timestamp_raw": timestamp}
    if rng.random() < 0.15:
        record[
            rng.choice(
                ["timestamp_raw", "mmsi", "latitude", "longitude", "sog", "heading"]
            )
        ] = rng.choice(DIRTY_VALUES)
    return record


def _generate_archive_lines(rng: random.Random, raw_records: list[dict]) -> list[dict]:
    layouts = {
        "plain.csv": list(HEADERS.items()),
        "a b+c/reversed [1].csv": list(HEADERS.items())[::-1],
        "deep/er/both%20times.csv": [
            ("mmsi", "Timestamp"),
            ("unused", "Extra"),
            *HEADERS.items(),
            ("cog", "SOG"),
        ],
        "deep/brief.csv": [("timestamp_raw", "Timestamp"), *list(HEADERS.items())[1:6]],
        "anonymous.csv": [
            ("timestamp_raw", "# Timestamp"),
            ("mmsi", "mmsi"),
            ("latitude", "Latitude"),
        ],
        "backup.csv.bak": list(HEADERS.items()),
    }
    files = {
        path: [_to_csv_line([header for _, header in columns])]
        for path, columns in layouts.items()
    }
    for record in raw_records:
        path = rng.choice(list(layouts)[:4] * 5 + list(layouts))
        fields = [record.get(name) for name, _ in layouts[path]]
        files[path].append(
            _to_csv_line(rng.choice([fields] * 30 + [fields[:3], [*fields, "surplus"]]))
        )
    files["plain.csv"] += ["", files["plain.csv"][0], ",,,"]
    files["header only.csv"] = files["plain.csv"][:1]
    return [
        {"file_path": path, "line_no": line_no, "line_text": line}
        for path, lines in files.items()
        for line_no, line in reversed(list(enumerate(lines, 1)))
    ]


def _to_csv_line(fields: list[str | None]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_corrections(rng: random.Random, reports: list[dict]) -> list[dict]:
    targets = rng.sample(reports, 90)
    rows = []
    for correction_id in rng.sample(range(1000), 200):
        target = {
            name: value
            for name, value in rng.choice(targets).items()
            if name != "received_at"
        }
        shifted_longitude = (target["longitude"] or 0) - 1e-4
        change = rng.choice(
            [
                {"vessel_name": "AMENDED"},
                {"sog": None},
                {"longitude": shifted_longitude},
            ]
        )
        change_type = rng.choice(
            ["upsert", "upsert", "upsert", "delete", "delete", "DELETE"]
        )
        issued_at = at(rng.choice([-DAY, 5 * DAY, 6 * DAY]))
        rows.append(
            {
                "correction_id": correction_id,
                "issued_at": issued_at,
                "change_type": change_type,
            }
            | target
            | change
        )
    return rows + rows[:10]


def _generate_declarations(rng: random.Random) -> list[dict]:
    return [
        {
            "mmsi": rng.choice([1, 1, 2, 3, 4, -5, 8, 30, None]),
            "report_time": rng.choice(
                [
                    at(-20 * DAY),
                    at(300),
                    at(MIDNIGHT),
                    at(rng.randrange(12 * DAY)),
                    None,
                ]
            ),
            "vessel_name": rng.choice(NAMES),
            "call_sign": rng.choice(["Q1", "q2", "", None]),
            "ship_type": rng.choice(TYPES),
            **{
                column: rng.choice([3, 8, 20, 45, 70, 0, 0, -1, None])
                for column in HULL_SIZE_COLUMNS
            },
            "draught_m": rng.choice([4.5, 7.0, None]),
            "destination": rng.choice(["EAST", "WEST", None]),
        }
        for _ in range(90)
    ]


def _notices(rng: random.Random) -> list[dict]:
    rows = []
    for incident_id in range(60):
        start, centre, vessels = rng.choice(VESSEL_CLUSTERS)
        mmsi_pair = [rng.choice([*vessels * 4, 30, None]) for _ in "ab"]
        rows.append(
            {
                "incident_id": incident_id,
                "filed_at": at(start + 7200),
                "incident_time": rng.choice(
                    [at(start + rng.randrange(3000))] * 9 + [None]
                ),
                "mmsi_a": mmsi_pair[0],
                "mmsi_b": mmsi_pair[1],
                "latitude": rng.choice([centre[0]] * 9 + [91.0, None]),
                "longitude": centre[1],
                "verdict": rng.choice(
                    [
                        "confirmed",
                        "artifact",
                        "artifact",
                        "unfounded",
                        "Confirmed",
                        None,
                    ]
                ),
            }
        )
    return rows


def _build_location_tables() -> dict[str, list[dict]]:
    def build_rows(columns: str, *values: tuple) -> list[dict]:
        return [dict(zip(columns.split(), row, strict=True)) for row in values]

    def build_polygon(*offsets: tuple[int, int]) -> list[dict]:
        return build_rows(
            "latitude longitude",
            *(moved(WEST_PORT, north, east) for north, east in offsets),
        )

    concave_polygon = build_polygon(
        (-500, 900), (3000, 900), (-300, 4000), (3000, 7100), (-500, 7100)
    )
    return {
        "watch_areas": build_rows(
            "area_id center_latitude center_longitude radius_nm",
            (1, *CENTRE, 50.0),
            (2, *moved(CENTRE, 60), 0.07),
            (3, -31.0, -179.99, 5.0),
            (4, 89.0, -100.0, 90.0),
            (5, -52.0, 95.0, 30.0),
        ),
        "ports": build_rows(
            "port_id latitude longitude radius_km",
            (1, *WEST_PORT, 0.9),
            (2, *EAST_PORT, 0.9),
            (3, *EAST_PORT, 1.1),
            (4, *moved(WEST_PORT, 0, 900), 1.0),
            (5, *DATE_LINE, 0.3),
        ),
        "sea_zones": build_rows(
            "zone_id speed_limit_knots corners",
            (1, 8.0, concave_polygon),
            (2, None, build_polygon((-5030, 3950), (-5030, 9000), (900, 9000))),
        ),
        "passage_lines": build_rows(
            "line_id start_latitude start_longitude end_latitude end_longitude",
            (1, 54.9, 14.2451, 55.6, 14.2451),
            (2, 55.2253, 14.2440, 55.2247, 14.2455),
            (3, -31.1, 0.0, -30.9, 0.0),
        ),
    }
