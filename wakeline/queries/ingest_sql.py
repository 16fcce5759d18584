"""The ingest queries in DuckDB SQL."""

from wakeline.queries.inputs_sql import (
    IN_PERIOD,
    IS_VALID,
    HAS_VALID_COORDINATES,
    REPORT_SELECT_LIST,
    utc_date,
)


def _parse_number_sql(column: str) -> str:
    pattern = r" *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity|NaN) *"
    return f"CASE WHEN regexp_full_match(raw.{column}, '{pattern}') THEN try_cast(raw.{column} AS DOUBLE) END"


def _field_by_header_sql(*headers: str) -> str:
    index_exprs = ", ".join(f"list_position(titles, '{header}')" for header in headers)
    return f"nullif(fields[coalesce({index_exprs})], '')"


_PARSE_EXPRESSIONS = {
    "timestamp_raw": r"""CASE
        WHEN regexp_full_match(raw.timestamp_raw, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
             AND raw.timestamp_raw NOT LIKE '%/0000 %'
        THEN try_strptime(raw.timestamp_raw, '%d/%m/%Y %H:%M:%S') AT TIME ZONE 'UTC' END""",
    "mmsi": r"CASE WHEN regexp_full_match(raw.mmsi, ' *[+-]?\d+ *') THEN try_cast(raw.mmsi AS BIGINT) END",
    **{
        name: _parse_number_sql(name)
        for name in ("latitude", "longitude", "sog", "cog", "heading")
    },
}
_TYPED_COLUMNS = """{timestamp_raw} AS report_time, {mmsi} AS mmsi, {latitude} AS latitude, {longitude} AS longitude,
    nav_status, {sog} AS sog, {cog} AS cog, {heading} AS heading, vessel_name, ship_type""".format_map(
    _PARSE_EXPRESSIONS
)

_SPLIT_LINES = """
SELECT file_path, line_no, line_text,
       list_transform(
           regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
FROM archive_lines WHERE file_path LIKE '%.csv'"""

_FILE_HEADERS = f"""
SELECT file_path, fields AS titles,
       nullif(concat_ws(',',
           CASE WHEN NOT list_has_any(fields, ['# Timestamp', 'Timestamp']) THEN 'timestamp_raw' END,
           CASE WHEN NOT list_contains(fields, 'MMSI') THEN 'mmsi' END,
           CASE WHEN NOT list_contains(fields, 'Latitude') THEN 'latitude' END,
           CASE WHEN NOT list_contains(fields, 'Longitude') THEN 'longitude' END), '') AS missing_columns
FROM ({_SPLIT_LINES}) WHERE line_no = 1"""

CSV_SCAN = f"""
SELECT file_path, {_field_by_header_sql("# Timestamp", "Timestamp")} AS timestamp_raw, {_field_by_header_sql("MMSI")} AS mmsi,
       {_field_by_header_sql("Latitude")} AS latitude, {_field_by_header_sql("Longitude")} AS longitude,
       {_field_by_header_sql("Navigational status")} AS nav_status, {_field_by_header_sql("SOG")} AS sog, {_field_by_header_sql("COG")} AS cog,
       {_field_by_header_sql("Heading")} AS heading, {_field_by_header_sql("Name")} AS vessel_name, {_field_by_header_sql("Ship type")} AS ship_type
FROM ({_SPLIT_LINES}) JOIN ({_FILE_HEADERS}) USING (file_path)
WHERE line_no > 1 AND trim(line_text) <> '' AND missing_columns IS NULL"""

_TYPED_ARCHIVE = f"SELECT file_path, {_TYPED_COLUMNS} FROM ({CSV_SCAN}) raw"

LOAD_POSITIONS = (
    f"SELECT {REPORT_SELECT_LIST} FROM ({_TYPED_ARCHIVE}) WHERE {IN_PERIOD}"
)

CONFORM_SCHEMA = f"SELECT {_TYPED_COLUMNS} FROM raw_reports raw"

PARSE_FAILURE_PROFILE = " UNION ALL ".join(f"""(
WITH texts AS (
    SELECT {name} AS text, coalesce(trim({name}, ' '), '') = '' AS is_missing, {parse_expr} IS NOT NULL AS is_parsed
    FROM raw_reports raw
)
SELECT '{name}' AS field_name, count(*) FILTER (is_missing) AS missing, count(*) FILTER (is_parsed) AS parsed,
       count(*) FILTER (NOT is_missing AND NOT is_parsed) AS unreadable,
       (SELECT text FROM texts WHERE NOT is_missing AND NOT is_parsed
        GROUP BY text ORDER BY count(*) DESC, text LIMIT 1) AS commonest_unreadable
FROM texts)""" for name, parse_expr in _PARSE_EXPRESSIONS.items())

RAW_REPORT_QUARANTINE = f"""
SELECT CASE WHEN report_time IS NULL THEN 'bad_time'
            WHEN NOT {IN_PERIOD} THEN 'outside_period'
            WHEN mmsi IS NULL THEN 'bad_mmsi'
            WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_position'
            WHEN NOT {HAS_VALID_COORDINATES} THEN 'position_out_of_range' END AS reason,
       original.timestamp_raw, original.mmsi, original.latitude, original.longitude
FROM (SELECT {_TYPED_COLUMNS}, raw AS original FROM raw_reports raw)
WHERE reason IS NOT NULL"""

ARCHIVE_LANDING = f"""
SELECT {utc_date("report_time")} AS report_date, count(*) AS reports, count(DISTINCT mmsi) AS vessels,
       count(DISTINCT file_path) AS files, min(report_time) AS first_time, max(report_time) AS last_time
FROM ({_TYPED_ARCHIVE}) WHERE {IS_VALID} GROUP BY report_date"""

INCREMENTAL_ARCHIVE_LOAD = f"""
SELECT file_path, CASE WHEN missing_columns IS NULL THEN 'loaded' ELSE 'rejected' END AS status, missing_columns,
       count(typed.file_path) AS rows_read, count(*) FILTER ({IN_PERIOD}) AS rows_loaded
FROM ({_FILE_HEADERS}) LEFT JOIN ({_TYPED_ARCHIVE}) typed USING (file_path)
GROUP BY file_path, missing_columns"""
