"""The incident queries in DuckDB SQL."""

from wakeline.queries.encounters_sql import ENCOUNTERS_WITH_SUPPORT
from wakeline.queries.inputs_sql import (
    CLOSEST_FIRST,
    HAS_VALID_COORDINATES,
    km_between,
    seconds,
)
from wakeline.queries.search_sql import PROXIMITY_JOIN
from wakeline.queries.tracks_sql import CLEAN_TRACKS, GPS_JUMP_FILTER

TRAJECTORY_WINDOWS = f"""
SELECT incident_id, mmsi, vessel_name, report_time, latitude, longitude, sog, cog
FROM (SELECT DISTINCT incident_id, incident_time, unnest([mmsi_a, mmsi_b]) AS mmsi FROM incident_notices)
JOIN ({CLEAN_TRACKS}) USING (mmsi)
WHERE abs({seconds("incident_time", "report_time")}) <= 600"""

VESSEL_LABELS = f"""
SELECT incident_id, mmsi, concat_ws(' - ', mmsi, max(nullif(vessel_name, ''))) AS vessel_label,
       count(DISTINCT nullif(vessel_name, '')) AS name_count
FROM ({TRAJECTORY_WINDOWS}) GROUP BY incident_id, mmsi"""

TRACK_POLYLINES = f"""
SELECT incident_id, mmsi, count(*) AS point_count,
       list(struct_pack(report_time, latitude, longitude) ORDER BY report_time) AS points
FROM ({TRAJECTORY_WINDOWS}) GROUP BY ALL"""

TRACK_ENDPOINTS = f"""
SELECT incident_id, mmsi, first(report_time) OVER track AS start_time, first(latitude) OVER track AS start_latitude,
       first(longitude) OVER track AS start_longitude,
       report_time AS end_time, latitude AS end_latitude, longitude AS end_longitude,
       lag(latitude) OVER track AS leg_from_latitude, lag(longitude) OVER track AS leg_from_longitude
FROM ({TRAJECTORY_WINDOWS}) WINDOW track AS (PARTITION BY incident_id, mmsi ORDER BY report_time)
QUALIFY lead(report_time) OVER track IS NULL"""

TRACK_MAP_FRAMES = f"""
SELECT incident_id, count(*) AS point_count, min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude, avg(latitude) AS mean_latitude,
       1 / greatest(0.1e0, cos(radians(mean_latitude))) AS aspect
FROM ({TRAJECTORY_WINDOWS}) GROUP BY incident_id"""

INCIDENT_MATCHING = f"""
SELECT incident_id,
       CASE WHEN incident_time IS NULL OR named_a IS NULL OR named_b IS NULL OR named_a = named_b THEN 'incomplete'
            WHEN supported THEN 'supported' WHEN NOT supported THEN 'unsupported' ELSE 'no_encounter' END AS outcome,
       event_timestamp, distance_meters
FROM (SELECT incident_id, incident_time, mmsi_a AS named_a, mmsi_b AS named_b FROM incident_notices)
LEFT JOIN ({ENCOUNTERS_WITH_SUPPORT})
ON mmsi_a = least(named_a, named_b) AND mmsi_b = greatest(named_a, named_b)
AND epoch(event_timestamp) BETWEEN epoch(incident_time) - 600 AND epoch(incident_time) + 600
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY supported DESC, {CLOSEST_FIRST}) = 1"""

INCIDENT_NEARBY_VESSELS = f"""
WITH near AS (
    SELECT incident_id, mmsi, min({km_between("notice", "point")} * 1000) AS distance_meters,
           coalesce(mmsi IN (mmsi_a, mmsi_b), false) AS is_named
    FROM (SELECT * FROM incident_notices WHERE {HAS_VALID_COORDINATES}) notice JOIN ({GPS_JUMP_FILTER}) point
    ON epoch(report_time) BETWEEN epoch(incident_time) - 600 AND epoch(incident_time) + 600
    GROUP BY ALL
)
SELECT incident_id,
       CAST(row_number() OVER (PARTITION BY incident_id ORDER BY round(distance_meters, 6), mmsi) AS INTEGER)
           AS vessel_rank,
       mmsi, distance_meters, is_named
FROM near WHERE distance_meters <= 5000 QUALIFY vessel_rank <= 5"""

CONTACT_CHAINS = f"""
WITH RECURSIVE named AS (
    SELECT unnest([mmsi_a, mmsi_b]) AS mmsi, incident_time FROM incident_notices
    WHERE verdict = 'confirmed' AND incident_time IS NOT NULL
), contacts AS MATERIALIZED (
    SELECT DISTINCT unnest([mmsi_a, mmsi_b]) AS mmsi, unnest([mmsi_b, mmsi_a]) AS partner, event_timestamp
    FROM ({PROXIMITY_JOIN})
), reached(mmsi, moment, is_notice) AS (
    SELECT mmsi, incident_time, true FROM named WHERE mmsi IS NOT NULL
    UNION
    SELECT partner, min(event_timestamp), false FROM reached JOIN contacts USING (mmsi)
    WHERE moment < event_timestamp GROUP BY partner
)
SELECT mmsi, min(moment) AS reached_at, first(is_notice ORDER BY moment, is_notice DESC) AS from_notice
FROM reached GROUP BY mmsi"""
