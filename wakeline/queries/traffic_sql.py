"""DuckDB SQL equivalents of the traffic queries."""

from wakeline.queries.encounters_sql import episodes_sql
from wakeline.queries.inputs_sql import (
    IS_STATIONARY,
    is_at_sea,
    km_between,
    seconds,
    utc_date,
)
from wakeline.queries.nearness_sql import GRIDDED_TRACKS
from wakeline.queries.tracks_sql import GPS_JUMP_FILTER, build_step_metrics_sql


def build_sessionization_sql(
    points_sql: str, state_expr: str = "true", partition_by: str = "mmsi"
) -> str:
    """Build a query that adds a session number, ``run``, incremented after a long gap or a ``state_expr`` change."""
    return f"""
SELECT *, count(*) FILTER (opens) OVER (PARTITION BY {partition_by} ORDER BY report_time) AS run
FROM (
    SELECT *, coalesce({seconds("lag(report_time) OVER track", "report_time")} > 1800, true)
              OR lag({state_expr}) OVER track IS DISTINCT FROM ({state_expr}) AS opens
    FROM ({points_sql}) WINDOW track AS (PARTITION BY {partition_by} ORDER BY report_time)
)"""


_HOPS = f"""
SELECT *, coalesce(seconds_from_prev <= 1800 AND implied_speed_knots <= 80, false) AS is_leg
FROM ({build_step_metrics_sql(GPS_JUMP_FILTER)})"""

VOYAGE_SEGMENTS = f"""
SELECT mmsi, run AS voyage_no, min(report_time) AS start_time, max(report_time) AS end_time,
       arg_min(latitude, report_time) AS start_latitude, arg_min(longitude, report_time) AS start_longitude,
       arg_max(latitude, report_time) AS end_latitude, arg_max(longitude, report_time) AS end_longitude,
       count(*) AS points, coalesce(sum(distance_from_prev_km) FILTER (is_leg), 0) AS distance_km
FROM ({build_sessionization_sql(_HOPS)}) GROUP BY mmsi, run"""

REPORTING_GAPS = f"""
SELECT mmsi, prev_timestamp AS gap_start, report_time AS gap_end, seconds_from_prev AS gap_seconds,
       distance_from_prev_km AS distance_km, {is_at_sea("prev_latitude", "prev_longitude")} AS began_at_sea
FROM ({_HOPS}) WHERE seconds_from_prev > 1800"""

VESSEL_STOPS = f"""
SELECT mmsi, min(report_time) AS start_time, max(report_time) AS end_time,
       arg_min(latitude, report_time) AS latitude, arg_min(longitude, report_time) AS longitude,
       count(*) AS points, count(*) FILTER ({IS_STATIONARY}) AS declared_points
FROM ({build_sessionization_sql(f"SELECT * FROM ({GPS_JUMP_FILTER}) WHERE sog BETWEEN 0 AND 80", "sog < 0.5")})
WHERE sog < 0.5 GROUP BY mmsi, run HAVING {seconds("start_time", "end_time")} >= 600"""

_POINTS_WITH_PORT = f"""
SELECT mmsi, report_time, port_id
FROM ({GPS_JUMP_FILTER}) point LEFT JOIN ports ON {km_between("ports", "point")} <= radius_km
QUALIFY row_number() OVER (PARTITION BY mmsi, report_time ORDER BY {km_between("ports", "point")}, port_id) = 1"""

PORT_CALLS = f"""
SELECT mmsi, min(report_time) AS arrival_time, max(report_time) AS departure_time, port_id, count(*) AS points
FROM ({build_sessionization_sql(_POINTS_WITH_PORT, "port_id")})
WHERE port_id IS NOT NULL GROUP BY mmsi, run, port_id HAVING {seconds("arrival_time", "departure_time")} >= 600"""

PORT_TO_PORT_FLOWS = f"""
WITH consecutive AS (
    SELECT mmsi, port_id AS from_port_id, lead(port_id) OVER calls AS to_port_id,
           {seconds("departure_time", "lead(arrival_time) OVER calls")} AS duration
    FROM ({PORT_CALLS}) WINDOW calls AS (PARTITION BY mmsi ORDER BY arrival_time)
)
SELECT from_port_id, to_port_id, count(*) AS passages, count(DISTINCT mmsi) AS vessels,
       median(duration) AS median_seconds
FROM consecutive WHERE from_port_id <> to_port_id AND duration <= 86400 GROUP BY ALL"""

TRACK_RESAMPLING = f"""
WITH hops AS MATERIALIZED ({_HOPS}),
     ticks AS (
         SELECT *, 60 * unnest(range(CAST(floor(epoch(prev_timestamp) / 60) AS BIGINT) + 1,
                                     CAST(ceil(epoch(report_time) / 60) AS BIGINT))) AS tick
         FROM hops WHERE is_leg
     ), shares AS (
         SELECT *, (tick - epoch(prev_timestamp)) / seconds_from_prev AS part, longitude - prev_longitude AS eastward,
                prev_longitude + (eastward - 360 * floor((eastward + 180) / 360)) * part AS unwrapped
         FROM ticks
     )
SELECT mmsi, report_time AS sample_time, latitude, longitude, false AS interpolated
FROM hops WHERE second(report_time) = 0
UNION ALL
SELECT mmsi, to_timestamp(tick), prev_latitude + (latitude - prev_latitude) * part,
       unwrapped - 360 * floor((unwrapped + 180) / 360), true
FROM shares"""

VESSEL_DAILY_ACTIVITY = f"""
WITH hops AS MATERIALIZED (
    SELECT *, least(seconds_from_prev, CAST(fmod(epoch(report_time), 86400) AS BIGINT)) AS since_midnight
    FROM ({_HOPS})
), shares AS (
    SELECT mmsi, {utc_date("unnest([report_time, prev_timestamp])")} AS report_date,
           unnest([since_midnight, seconds_from_prev - since_midnight]) AS duration,
           distance_from_prev_km / seconds_from_prev AS km_per_second
    FROM hops WHERE is_leg
), heard AS (
    SELECT mmsi, {utc_date("report_time")} AS report_date, count(*) AS points,
           max(sog) FILTER (sog BETWEEN 0 AND 80) AS max_sog
    FROM hops GROUP BY ALL
)
SELECT heard.*, CAST(coalesce(sum(duration), 0) AS BIGINT) AS tracked_seconds,
       coalesce(sum(duration * km_per_second), 0) AS distance_km
FROM heard LEFT JOIN shares USING (mmsi, report_date) GROUP BY ALL"""

TRAFFIC_DENSITY_MAP = f"""
WITH timed AS (
    SELECT *, lead(CASE WHEN is_leg THEN seconds_from_prev END) OVER (PARTITION BY mmsi ORDER BY report_time) AS onward
    FROM ({_HOPS})
)
SELECT cells_per_degree, CAST(floor(latitude * cells_per_degree) AS BIGINT) AS lat_cell,
       CAST(floor(longitude * cells_per_degree) AS BIGINT) AS lon_cell, count(*) AS points,
       count(DISTINCT mmsi) AS vessels, CAST(coalesce(sum(onward), 0) AS BIGINT) AS vessel_seconds
FROM (SELECT *, unnest([1, 10, 100]) AS cells_per_degree FROM timed) GROUP BY ALL"""

ZONE_VISITS = f"""
WITH points AS MATERIALIZED ({GPS_JUMP_FILTER}),
     edges AS (SELECT zone_id, unnest(corners) AS p, unnest(corners[2:] || corners[:1]) AS q FROM sea_zones),
     inside AS (
         SELECT zone_id, mmsi, report_time, true AS is_inside
         FROM points JOIN edges
         ON latitude >= least(p.latitude, q.latitude) AND latitude < greatest(p.latitude, q.latitude)
         WHERE longitude < p.longitude
               + (latitude - p.latitude) * (q.longitude - p.longitude) / (q.latitude - p.latitude)
         GROUP BY zone_id, mmsi, report_time HAVING count(*) % 2 = 1
     ), sided AS (
         SELECT * FROM (SELECT DISTINCT zone_id, mmsi FROM inside) JOIN points USING (mmsi)
         LEFT JOIN inside USING (zone_id, mmsi, report_time)
     )
SELECT zone_id, mmsi, min(report_time) AS entry_time, max(report_time) AS exit_time, count(*) AS points,
       count(*) FILTER (sog > speed_limit_knots AND sog <= 80) AS speeding_points
FROM ({build_sessionization_sql("SELECT * FROM sided", "is_inside", "zone_id, mmsi")}) JOIN sea_zones USING (zone_id)
WHERE is_inside GROUP BY zone_id, mmsi, run"""

PASSAGE_LINE_CROSSINGS = f"""
WITH sided AS (
    SELECT *, end_longitude - start_longitude AS east, end_latitude - start_latitude AS north,
           east * (prev_latitude - start_latitude) - north * (prev_longitude - start_longitude) AS left_before,
           east * (latitude - start_latitude) - north * (longitude - start_longitude) AS left_after,
           ((prev_longitude - start_longitude) * (latitude - prev_latitude)
            - (prev_latitude - start_latitude) * (longitude - prev_longitude)) / (left_after - left_before) AS along
    FROM ({_HOPS}) JOIN passage_lines ON is_leg AND abs(longitude - prev_longitude) <= 180
)
SELECT line_id, {utc_date("report_time")} AS crossing_date,
       CASE WHEN left_after > 0 THEN 'to_left' ELSE 'to_right' END AS direction,
       count(*) AS crossings, count(DISTINCT mmsi) AS vessels
FROM sided WHERE (left_before > 0) <> (left_after > 0) AND along BETWEEN 0 AND 1 GROUP BY ALL"""

_IDLING_PAIRS = f"""
WITH idling AS MATERIALIZED (
    SELECT tick.* FROM ({TRACK_RESAMPLING}) tick
    ASOF JOIN ({_HOPS}) hop ON tick.mmsi = hop.mmsi AND sample_time <= report_time
    WHERE minute(sample_time) % 5 = 0 AND is_leg AND implied_speed_knots <= 2
    AND {is_at_sea("tick.latitude", "tick.longitude")}
)
SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, sample_time AS event_timestamp, sample_time AS timestamp_a,
       0 AS time_delta_seconds, (a.latitude + b.latitude) / 2 AS event_latitude,
       degrees(atan2(sin(radians(a.longitude)) + sin(radians(b.longitude)),
                     cos(radians(a.longitude)) + cos(radians(b.longitude)))) AS event_longitude,
       {km_between("a", "b")} * 1000 AS distance_meters
FROM idling a JOIN idling b USING (sample_time) WHERE a.mmsi < b.mmsi AND distance_meters <= 500"""

RENDEZVOUS_AT_SEA = f"""
SELECT mmsi_a, mmsi_b, start_time, end_time, report_pairs AS samples, event_latitude, event_longitude, distance_meters
FROM ({episodes_sql(_IDLING_PAIRS)}) WHERE {seconds("start_time", "end_time")} >= 1200"""

SIMILAR_ROUTE_VESSELS = f"""
WITH visits AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY mmsi) AS squares
    FROM (SELECT DISTINCT mmsi, floor(x_km) AS x, floor(y_km) AS y FROM ({GRIDDED_TRACKS})) QUALIFY squares >= 10
)
SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, count(*) / (a.squares + b.squares - count(*)) AS similarity
FROM visits a JOIN visits b USING (x, y) WHERE a.mmsi < b.mmsi
GROUP BY a.mmsi, b.mmsi, a.squares, b.squares HAVING similarity >= 0.5"""

STOPPING_AREA_DISCOVERY = f"""
WITH RECURSIVE still AS MATERIALIZED (
    SELECT mmsi, [CAST(floor(latitude * 500) AS BIGINT), CAST(floor(longitude * 500) AS BIGINT)] AS cell
    FROM ({GPS_JUMP_FILTER}) WHERE sog >= 0 AND sog < 0.5
), dense AS MATERIALIZED (
    SELECT cell, count(*) AS points FROM still GROUP BY cell HAVING points >= 5
), connected(cell, member) AS (
    SELECT cell, cell FROM dense
    UNION
    SELECT connected.cell, dense.cell FROM connected
    JOIN dense ON abs(dense.cell[1] - member[1]) <= 1 AND abs(dense.cell[2] - member[2]) <= 1
), named AS MATERIALIZED (
    SELECT cell, min(member) AS area, count(*) AS area_cells FROM connected GROUP BY cell
)
SELECT cell[1] AS lat_cell, cell[2] AS lon_cell, points, area[1] AS area_lat_cell, area[2] AS area_lon_cell,
       area_cells, area_vessels
FROM dense JOIN named USING (cell)
JOIN (SELECT area, count(DISTINCT mmsi) AS area_vessels FROM named JOIN still USING (cell) GROUP BY area)
USING (area)"""
