"""DuckDB SQL equivalent of the encounter search. Candidate pairs are joined on time buckets, with no spatial grid."""

from wakeline.queries.ingest_sql import LOAD_POSITIONS
from wakeline.queries.inputs_sql import (
    CLOSEST_FIRST,
    IN_PERIOD,
    IS_PLAUSIBLE_STEP,
    IS_MOVING,
    IS_VALID,
    km,
    km_between,
    substitute_reports_table,
    seconds,
)
from wakeline.queries.tracks_sql import (
    AREA_REPORTS,
    CLEAN_TRACKS,
    build_step_metrics_sql,
)

IS_SUPPORTED = """(least(points_a, points_b) >= 5
    AND least(points_before_a, points_after_a, points_before_b, points_after_b) >= 2)"""


def close_pairs_sql(tracks_sql: str, per_area: bool = False) -> str:
    """Build a query that self-joins ``tracks_sql`` to find close report pairs."""
    return f"""
WITH timed AS MATERIALIZED (SELECT *, CAST(floor(epoch(report_time) / 60) AS BIGINT) AS minute_no FROM ({tracks_sql})),
     reaching AS (SELECT *, unnest([minute_no - 1, minute_no, minute_no + 1]) AS reached FROM timed)
SELECT {"a.area_id," if per_area else ""}
       a.mmsi AS mmsi_a, a.vessel_name AS vessel_name_a, b.mmsi AS mmsi_b, b.vessel_name AS vessel_name_b,
       least(a.report_time, b.report_time) AS event_timestamp,
       a.report_time AS timestamp_a, b.report_time AS timestamp_b,
       abs({seconds("a.report_time", "b.report_time")}) AS time_delta_seconds,
       (a.latitude + b.latitude) / 2 AS event_latitude, (a.longitude + b.longitude) / 2 AS event_longitude,
       a.latitude AS latitude_a, a.longitude AS longitude_a, b.latitude AS latitude_b, b.longitude AS longitude_b,
       {km_between("a", "b")} * 1000 AS distance_meters,
       a.sog AS sog_a, b.sog AS sog_b, a.cog AS cog_a, b.cog AS cog_b
FROM timed a JOIN reaching b ON a.minute_no = b.reached {"AND a.area_id = b.area_id" if per_area else ""}
WHERE a.mmsi < b.mmsi AND time_delta_seconds <= 60 AND distance_meters <= 100"""


def support_counts_sql(
    encounters_sql: str, tracks_sql: str, per_area: bool = False
) -> str:
    """Build a query that adds the six support counts from ``tracks_sql`` to ``encounters_sql``."""
    area_key_sql = "area_id," if per_area else ""
    return f"""
WITH judged AS MATERIALIZED ({encounters_sql}),
     moments AS (SELECT DISTINCT {area_key_sql} unnest([mmsi_a, mmsi_b]) AS mmsi, event_timestamp FROM judged),
     counts AS MATERIALIZED (
         SELECT mmsi, count(*) FILTER (abs(lead_time) <= 600) AS total,
                count(*) FILTER (lead_time BETWEEN -600 AND -1) AS earlier,
                count(*) FILTER (lead_time BETWEEN 1 AND 600) AS later, {area_key_sql} event_timestamp
         FROM (SELECT *, {seconds("event_timestamp", "report_time")} AS lead_time
               FROM moments JOIN ({tracks_sql}) USING ({area_key_sql} mmsi))
         GROUP BY ALL
     )
SELECT * FROM judged
JOIN counts a(mmsi_a, points_a, points_before_a, points_after_a) USING ({area_key_sql} mmsi_a, event_timestamp)
JOIN counts b(mmsi_b, points_b, points_before_b, points_after_b) USING ({area_key_sql} mmsi_b, event_timestamp)"""


def format_fixed_point(value_expr: str, decimals: int) -> str:
    """Build a SQL expression that formats a number as a fixed-point string, rounding half up."""
    return f"printf('%.{decimals}f', floor({value_expr} * 1e{decimals} + 0.5) / 1e{decimals})"


EVENT_TIME_TEXT = "strftime(event_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')"
SUMMARY_TEXT = f"""concat_ws(chr(10),
    'Selected closest encounter:',
    '  Vessel A: MMSI ' || mmsi_a || ', name ' || coalesce(nullif(vessel_name_a, ''), 'UNKNOWN'),
    '  Vessel B: MMSI ' || mmsi_b || ', name ' || coalesce(nullif(vessel_name_b, ''), 'UNKNOWN'),
    '  Timestamp: ' || {EVENT_TIME_TEXT} || ' UTC',
    '  Coordinates: ' || {format_fixed_point("event_latitude", 6)} || ', ' || {format_fixed_point("event_longitude", 6)},
    '  Distance: ' || {format_fixed_point("distance_meters", 2)} || ' meters',
    '  Time delta: ' || time_delta_seconds || ' seconds')"""

PROXIMITY_JOIN = close_pairs_sql(CLEAN_TRACKS)

CLOSE_ENCOUNTERS = f"""
SELECT row_number() OVER (ORDER BY {CLOSEST_FIRST}) AS event_id, * FROM ({PROXIMITY_JOIN}) QUALIFY event_id <= 50"""

VALIDATED_ENCOUNTER = f"""
SELECT * FROM ({support_counts_sql(CLOSE_ENCOUNTERS, CLEAN_TRACKS)}) WHERE {IS_SUPPORTED} ORDER BY event_id LIMIT 1"""

TRAJECTORY_EXPORT = f"""
SELECT event_id, mmsi, vessel_name, report_time, latitude, longitude, sog, cog
FROM ({VALIDATED_ENCOUNTER}) JOIN ({CLEAN_TRACKS})
ON mmsi IN (mmsi_a, mmsi_b) AND abs({seconds("event_timestamp", "report_time")}) <= 600"""

STAGE_COUNTS = f"""
SELECT 1 AS stage_no, 'in_period' AS stage, count(*) AS row_count, count(DISTINCT [mmsi]) AS vessel_count
FROM position_reports WHERE {IN_PERIOD}
UNION ALL SELECT 2, 'valid', count(*), NULL FROM position_reports WHERE {IN_PERIOD} AND {IS_VALID}
UNION ALL SELECT 3, 'in_area', count(*), count(DISTINCT mmsi) FROM ({AREA_REPORTS})
UNION ALL SELECT 4, 'moving', count(*), count(DISTINCT mmsi) FROM ({CLEAN_TRACKS})
UNION ALL SELECT 5, 'candidates', count(*), NULL FROM ({CLOSE_ENCOUNTERS})"""

CLOSEST_ENCOUNTER_RUN = f"""
SELECT *, {SUMMARY_TEXT} AS summary FROM ({substitute_reports_table(LOAD_POSITIONS, VALIDATED_ENCOUNTER)})"""

IS_IN_WATCH_AREA = f"({km('center_latitude', 'center_longitude', 'latitude', 'longitude')} <= radius_nm * 1.852e0)"
WATCH_AREA_REPORTS = f"""
SELECT area_id, report.* FROM (SELECT * FROM position_reports WHERE {IS_VALID}) report
JOIN watch_areas ON {IS_IN_WATCH_AREA}"""

MULTI_AREA_CLOSEST_ENCOUNTERS = f"""
WITH area_tracks AS MATERIALIZED (
    SELECT * FROM ({build_step_metrics_sql(f"SELECT * FROM ({WATCH_AREA_REPORTS}) WHERE {IN_PERIOD}", "area_id, mmsi")})
    WHERE {IS_PLAUSIBLE_STEP} AND {IS_MOVING}
), candidates AS (
    SELECT row_number() OVER (PARTITION BY area_id ORDER BY {CLOSEST_FIRST}) AS event_id, *
    FROM ({close_pairs_sql("SELECT * FROM area_tracks", per_area=True)}) QUALIFY event_id <= 50
), winners AS (
    SELECT * FROM ({support_counts_sql("SELECT * FROM candidates", "SELECT * FROM area_tracks", per_area=True)})
    WHERE {IS_SUPPORTED} QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY event_id) = 1
)
SELECT area_id, event_id, mmsi_a, mmsi_b, timestamp_a, timestamp_b, event_timestamp, time_delta_seconds,
       distance_meters, points_a, points_b
FROM watch_areas LEFT JOIN winners USING (area_id)"""
