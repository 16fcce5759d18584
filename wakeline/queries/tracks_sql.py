"""DuckDB SQL equivalents of the track queries."""

from wakeline.queries.inputs_sql import (
    DEDUP_ORDER,
    IN_PERIOD,
    IS_PLAUSIBLE_STEP,
    IS_MOVING,
    IS_PLAUSIBLE_SPEED,
    IS_STATIONARY,
    IS_VALID,
    REPORT_SELECT_LIST,
    SHOWS_MOVEMENT,
    km,
    seconds,
)


def build_step_metrics_sql(reports_sql: str, partition_by: str = "mmsi") -> str:
    """Build a query that deduplicates ``reports_sql`` and adds step metrics. The input must already be validated."""
    return f"""
WITH kept AS (
    SELECT * FROM ({reports_sql})
    QUALIFY row_number() OVER (
        PARTITION BY {partition_by}, report_time, latitude, longitude ORDER BY {DEDUP_ORDER}) = 1
), preceded AS (
    SELECT *, lag(report_time) OVER track AS prev_timestamp, lag(latitude) OVER track AS prev_latitude,
           lag(longitude) OVER track AS prev_longitude
    FROM kept WINDOW track AS (PARTITION BY {partition_by} ORDER BY report_time, latitude, longitude)
)
SELECT *, {seconds("prev_timestamp", "report_time")} AS seconds_from_prev,
       {km("prev_latitude", "prev_longitude", "latitude", "longitude")} AS distance_from_prev_km,
       CASE WHEN seconds_from_prev > 0 THEN distance_from_prev_km / (seconds_from_prev / 3600e0) / 1.852e0
       END AS implied_speed_knots
FROM preceded"""


AREA_REPORTS = f"""
SELECT {REPORT_SELECT_LIST}, {km("55.225e0", "14.245e0", "latitude", "longitude")} AS distance_to_center_km
FROM position_reports
WHERE CASE WHEN {IN_PERIOD} AND {IS_VALID} THEN distance_to_center_km <= 50 * 1.852e0 END"""

DEDUP_POSITIONS = f"""
SELECT {REPORT_SELECT_LIST}, count(*) OVER same_report AS copies
FROM position_reports WHERE {IS_VALID}
WINDOW same_report AS (PARTITION BY mmsi, report_time, latitude, longitude)
QUALIFY row_number() OVER (same_report ORDER BY {DEDUP_ORDER}) = 1"""

FEED_STEP_METRICS = build_step_metrics_sql(
    f"SELECT {REPORT_SELECT_LIST} FROM position_reports WHERE {IS_VALID}"
)

STEP_METRICS = f"""
SELECT mmsi, report_time, latitude, longitude, prev_timestamp, prev_latitude, prev_longitude,
       seconds_from_prev, distance_from_prev_km, implied_speed_knots
FROM ({FEED_STEP_METRICS})"""

GPS_JUMP_FILTER = (
    f"SELECT {REPORT_SELECT_LIST} FROM ({FEED_STEP_METRICS}) WHERE {IS_PLAUSIBLE_STEP}"
)

MOVEMENT_FLAGS = f"""
SELECT mmsi, report_time, {IS_STATIONARY} AS stationary_status, {IS_PLAUSIBLE_SPEED} AS plausible_speed,
       {SHOWS_MOVEMENT} AS movement_evidence, {IS_MOVING} AS moving
FROM ({FEED_STEP_METRICS}) WHERE {IS_PLAUSIBLE_STEP}"""

CLEAN_TRACKS = f"SELECT * FROM ({build_step_metrics_sql(AREA_REPORTS)}) WHERE {IS_PLAUSIBLE_STEP} AND {IS_MOVING}"

VESSEL_FEED_QUALITY = f"""
WITH received AS (
    SELECT mmsi, count(*) AS reports, count(*) FILTER ({IS_VALID}) AS valid,
           count(*) FILTER ({seconds("report_time", "received_at")} > 600) AS late
    FROM position_reports WHERE mmsi IS NOT NULL GROUP BY mmsi
)
SELECT mmsi, reports, reports - valid AS invalid, valid - count(report_time) AS duplicates,
       count(*) FILTER (seconds_from_prev = 0) AS same_second,
       count(*) FILTER (implied_speed_knots > 80) AS jumps,
       count(report_time) FILTER ({IS_PLAUSIBLE_STEP} AND NOT {IS_MOVING}) AS not_moving,
       count(report_time) FILTER ({IS_PLAUSIBLE_STEP} AND {IS_MOVING}) AS moving, late
FROM received LEFT JOIN ({FEED_STEP_METRICS}) USING (mmsi)
GROUP BY mmsi, reports, valid, late"""

# DuckDB uppercases the sharp s to a capital sharp s, whereas Unicode case mapping gives SS.
VESSEL_NAME_HISTORY = """
WITH names AS (
    SELECT mmsi, report_time, max(upper(replace(trim(vessel_name, ' @'), 'ß', 'SS'))) AS name
    FROM position_reports
    WHERE mmsi IS NOT NULL AND report_time IS NOT NULL AND trim(vessel_name, ' @') <> ''
    GROUP BY mmsi, report_time
), changes AS (
    SELECT *, name IS DISTINCT FROM lag(name) OVER (PARTITION BY mmsi ORDER BY report_time) AS opens FROM names
), runs AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY mmsi ORDER BY report_time) AS run FROM changes
)
SELECT mmsi, min(report_time) AS valid_from,
       lead(min(report_time)) OVER (PARTITION BY mmsi ORDER BY run) AS valid_to,
       name AS vessel_name, count(*) AS report_times
FROM runs GROUP BY mmsi, run, name"""
