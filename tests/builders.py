"""Helpers for building small test inputs. All vessels, names and positions in the tests are synthetic."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.operators import cleaning, graphs, joins, simplification, walking
from wakeline.schemas import FEED_SCHEMA
from wakeline.sources import archive

CENTRE = (55.225, 14.245)
T0 = datetime(2021, 12, 16, 10, 25, 3, tzinfo=UTC)
METERS_PER_DEGREE = 6371008.8 * math.pi / 180
TABLE_SCHEMAS = {
    "position_reports": FEED_SCHEMA,
    "archive_lines": "file_path string, line_no bigint, line_text string",
    "incident_notices": (
        "incident_id bigint, incident_time timestamp, mmsi_a bigint, mmsi_b bigint, latitude double, longitude double"
    ),
    "watch_areas": "area_id bigint, center_latitude double, center_longitude double, radius_nm double",
    "ports": "port_id bigint, latitude double, longitude double, radius_km double",
    "sea_zones": "zone_id bigint, speed_limit_knots double, corners array<struct<latitude double, longitude double>>",
    "passage_lines": (
        "line_id bigint, start_latitude double, start_longitude double, end_latitude double, end_longitude double"
    ),
}


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def offset(timestamp: datetime | None) -> int | None:
    return None if timestamp is None else round((timestamp - T0).total_seconds())


def moved(
    place: tuple[float, float], north: float = 0.0, east: float = 0.0
) -> tuple[float, float]:
    """Return ``place`` offset by the given distances north and east, in metres."""
    longitude = place[1] + east / METERS_PER_DEGREE / math.cos(math.radians(place[0]))
    return (
        min(place[0] + north / METERS_PER_DEGREE, 90.0),
        (longitude + 180) % 360 - 180,
    )


def distance_meters(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Compute great-circle distance from the chord length, independently of the library's formula."""

    def to_unit_vector(latitude: float, longitude: float) -> tuple[float, float, float]:
        phi = math.radians(latitude)
        lam = math.radians(longitude)
        return (
            math.cos(phi) * math.cos(lam),
            math.cos(phi) * math.sin(lam),
            math.sin(phi),
        )

    return (
        2
        * 6371008.8
        * math.asin(min(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2, 1.0))
    )


def report(
    mmsi: int | None, second: int | None, place: tuple = CENTRE, **overrides: Any
) -> dict[str, Any]:
    """Build a position report ``second`` seconds after ``T0``, by default under way and received without delay."""
    report_time = None if second is None else at(second)
    defaults = {
        "mmsi": mmsi,
        "report_time": report_time,
        "latitude": place[0],
        "longitude": place[1],
        "sog": 2.0,
    }
    return (
        dict.fromkeys(FEED_SCHEMA.names)
        | defaults
        | {"received_at": report_time or T0}
        | overrides
    )


def _to_arrow_table(schema: StructType | str, rows: Iterable[tuple | dict]) -> pa.Table:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a JVM-backed DataFrame, so that reading it starts no Python workers."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write each table to ``folder`` as Parquet using ``TABLE_SCHEMAS``, and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(TABLE_SCHEMAS[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)


def feed(spark: SparkSession, reports: Iterable[dict]) -> DataFrame:
    return create_dataframe(spark, FEED_SCHEMA, reports)


def to_records(df: DataFrame) -> list[dict[str, Any]]:
    """Collect the rows as dictionaries with time-zone-aware timestamps."""
    return df.toArrow().to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted nulls first, with timestamps converted to seconds after ``T0``."""
    rows = (
        tuple(
            offset(value) if isinstance(value, datetime) else value
            for value in row.values()
        )
        for row in to_records(df.select(*(columns or df.columns)))
    )
    return in_order(rows)


def to_rounded_tuples(df: DataFrame, *columns: str, decimals: int = 2) -> list[tuple]:
    """Like :func:`to_sorted_tuples`, but round floats for comparison with hand-calculated values."""
    return [
        tuple(
            round(value, decimals) if isinstance(value, float) else value
            for value in row
        )
        for row in to_sorted_tuples(df, *columns)
    ]


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def shrink_size_limits(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower every size threshold so that small inputs exercise the code paths for large and skewed data."""
    monkeypatch.setattr(archive, "PART_LINES", 200)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 3)
    monkeypatch.setattr(joins, "PAIRING_SHARD_ROWS", 3)
    monkeypatch.setattr(joins, "LOOKUP_SHARD_ROWS", 50)
    monkeypatch.setattr(cleaning, "FLOODED_SLICE_ROWS", 20)
    monkeypatch.setattr(graphs, "TASK_ROWS", 5)
    monkeypatch.setattr(graphs, "SPAN_ROWS", 100)
    monkeypatch.setattr(walking, "PIECE_ROWS", 150)
    monkeypatch.setattr(simplification, "SECTION_ROWS", 60)
