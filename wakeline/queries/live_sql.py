"""DuckDB SQL for the expected output of each streaming job once the feed has ended."""

from wakeline.queries.encounters_sql import TOP_SUPPORTED_ENCOUNTERS, episodes_sql
from wakeline.queries.ingest_sql import LOAD_POSITIONS
from wakeline.queries.inputs_sql import (
    DEDUP_ORDER,
    IS_STATIONARY,
    IS_VALID,
    REPORT_SELECT_LIST,
    substitute_reports_table,
    seconds,
)
from wakeline.queries.search_sql import (
    IS_IN_WATCH_AREA,
    WATCH_AREA_REPORTS,
    close_pairs_sql,
)
from wakeline.queries.tracks_sql import AREA_REPORTS, CLEAN_TRACKS

ON_TIME_REPORTS = f"SELECT * FROM position_reports WHERE {seconds('report_time', 'received_at')} BETWEEN 0 AND 600"

_UNDER_WAY_REPORTS = f"""
SELECT DISTINCT ON (mmsi, report_time, latitude, longitude) * FROM ({substitute_reports_table(ON_TIME_REPORTS, AREA_REPORTS)})
WHERE sog BETWEEN 0.5 AND 80 AND NOT {IS_STATIONARY}"""

STREAM_ARCHIVE_INGEST = substitute_reports_table(LOAD_POSITIONS, AREA_REPORTS)

STREAM_CLEAN_TRACKS = substitute_reports_table(ON_TIME_REPORTS, CLEAN_TRACKS)

STREAM_LATEST_POSITIONS = f"""
SELECT {REPORT_SELECT_LIST} FROM position_reports WHERE {IS_VALID} AND report_time <= received_at
QUALIFY row_number() OVER (
    PARTITION BY mmsi ORDER BY report_time DESC, latitude DESC, longitude DESC, {DEDUP_ORDER}) = 1"""

STREAM_SILENCE_ALERTS = f"""
SELECT mmsi, report_time AS last_heard, report_time + INTERVAL 1800 SECOND AS alert_time
FROM (SELECT DISTINCT mmsi, report_time FROM ({ON_TIME_REPORTS}) WHERE {IS_VALID})
QUALIFY coalesce(lead(report_time) OVER (PARTITION BY mmsi ORDER BY report_time), max(report_time) OVER ())
        > alert_time"""

STREAM_PROXIMITY_ALERTS = f"""
SELECT mmsi_a, mmsi_b, timestamp_a, timestamp_b, latitude_a, longitude_a, latitude_b, longitude_b, distance_meters
FROM ({close_pairs_sql(_UNDER_WAY_REPORTS)})"""

STREAM_ENCOUNTER_EPISODES = f"""
SELECT mmsi_a, mmsi_b, start_time, end_time, report_pairs AS alerts, distance_meters AS min_distance_meters
FROM ({episodes_sql(close_pairs_sql(_UNDER_WAY_REPORTS))})"""

STREAM_VALIDATED_ENCOUNTERS = f"""
SELECT event_rank, mmsi_a, mmsi_b, timestamp_a, timestamp_b, event_timestamp, time_delta_seconds,
       event_latitude, event_longitude, distance_meters,
       points_a, points_before_a, points_after_a, points_b, points_before_b, points_after_b
FROM ({substitute_reports_table(ON_TIME_REPORTS, TOP_SUPPORTED_ENCOUNTERS)})"""

STREAM_AREA_TRAFFIC = f"""
WITH kept AS (
    SELECT DISTINCT area_id, mmsi, report_time, latitude, longitude
    FROM ({substitute_reports_table(ON_TIME_REPORTS, WATCH_AREA_REPORTS)})
)
SELECT area_id, window_start, count(*) AS reports, count(DISTINCT mmsi) AS vessels
FROM (SELECT *, to_timestamp((floor(epoch(report_time) / 900) - unnest([0, 1, 2, 3])) * 900) AS window_start FROM kept)
GROUP BY ALL"""

STREAM_GEOFENCE_TRANSITIONS = f"""
WITH kept AS MATERIALIZED (
    SELECT * FROM ({ON_TIME_REPORTS}) WHERE {IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY mmsi, report_time ORDER BY latitude, longitude) = 1
)
SELECT area_id, mmsi, report_time, CASE WHEN is_inside THEN 'enter' ELSE 'exit' END AS transition
FROM (SELECT *, {IS_IN_WATCH_AREA} AS is_inside FROM kept, watch_areas)
QUALIFY is_inside <> lag(is_inside, 1, false) OVER (PARTITION BY area_id, mmsi ORDER BY report_time)"""
