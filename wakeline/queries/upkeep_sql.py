"""DuckDB SQL for the expected final table contents, fully recomputed rather than built incrementally."""

from wakeline.queries.inputs_sql import (
    IS_VALID,
    REPORT_SELECT_LIST,
    substitute_reports_table,
    utc_date,
)
from wakeline.queries.search_sql import PROXIMITY_JOIN
from wakeline.queries.tracks_sql import DEDUP_POSITIONS

CORRECTIONS_MERGE = f"""
WITH deciding AS (
    SELECT * FROM report_corrections WHERE {IS_VALID} AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY mmsi, report_time, latitude, longitude ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT {REPORT_SELECT_LIST}, correction_id FROM deciding WHERE change_type = 'upsert'
UNION ALL
SELECT {REPORT_SELECT_LIST}, NULL FROM ({DEDUP_POSITIONS}) ANTI JOIN deciding USING (mmsi, report_time, latitude, longitude)"""

VESSEL_REGISTER_UPSERT = """
WITH latest AS (
    SELECT mmsi, min(report_time) AS first_seen, max(report_time) AS last_seen,
           first(vessel_name ORDER BY report_time DESC, vessel_name DESC) FILTER (vessel_name <> '') AS vessel_name,
           first(call_sign ORDER BY report_time DESC, call_sign DESC) FILTER (call_sign <> '') AS call_sign,
           first(ship_type ORDER BY report_time DESC, ship_type DESC) FILTER (ship_type <> '') AS ship_type,
           first([to_bow_m, to_stern_m, to_port_m, to_starboard_m]
                 ORDER BY report_time DESC, to_bow_m DESC, to_stern_m DESC, to_port_m DESC, to_starboard_m DESC)
           FILTER (to_bow_m >= 0 AND to_stern_m >= 0 AND to_port_m >= 0 AND to_starboard_m >= 0
                   AND to_bow_m + to_stern_m > 0 AND to_port_m + to_starboard_m > 0) AS hull
    FROM static_reports WHERE mmsi IS NOT NULL AND report_time IS NOT NULL GROUP BY mmsi
)
SELECT * EXCLUDE (hull), hull[1] AS to_bow_m, hull[2] AS to_stern_m, hull[3] AS to_port_m, hull[4] AS to_starboard_m
FROM latest"""

DAILY_ENCOUNTER_BACKFILL = f"""
SELECT event_date, count(mmsi_a) AS report_pairs,
       count(DISTINCT (mmsi_a, mmsi_b)) FILTER (mmsi_a IS NOT NULL) AS vessel_pairs,
       count(*) FILTER ({utc_date("timestamp_a")} <> {utc_date("timestamp_b")}) AS midnight_pairs,
       min(distance_meters) AS min_distance_meters
FROM (SELECT make_date(2021, 12, unnest(range(1, 32))) AS event_date)
LEFT JOIN ({PROXIMITY_JOIN}) ON event_date = {utc_date("event_timestamp")}
GROUP BY event_date"""

_REPORTED_VALUES = """(latitude_a, longitude_a, vessel_name_a, sog_a, cog_a,
    latitude_b, longitude_b, vessel_name_b, sog_b, cog_b)"""

ENCOUNTER_REFRESH = f"""
WITH stale AS (SELECT *, {_REPORTED_VALUES} AS reported FROM ({PROXIMITY_JOIN})),
     fresh AS (SELECT *, {_REPORTED_VALUES} AS reported FROM ({substitute_reports_table(CORRECTIONS_MERGE, PROXIMITY_JOIN)}))
SELECT mmsi_a, mmsi_b, timestamp_a, timestamp_b,
       CASE WHEN stale.distance_meters IS NULL THEN 'added' WHEN fresh.distance_meters IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       stale.distance_meters AS old_distance_meters, fresh.distance_meters AS new_distance_meters
FROM stale FULL JOIN fresh USING (mmsi_a, mmsi_b, timestamp_a, timestamp_b)
WHERE stale.reported IS DISTINCT FROM fresh.reported"""
