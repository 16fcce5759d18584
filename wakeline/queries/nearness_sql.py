"""DuckDB SQL equivalents of the proximity queries."""

from wakeline.queries.inputs_sql import (
    IS_PLAUSIBLE_STEP,
    IS_MOVING,
    km_between,
    seconds,
    x_km,
    y_km,
)
from wakeline.queries.search_sql import PROXIMITY_JOIN, close_pairs_sql
from wakeline.queries.tracks_sql import CLEAN_TRACKS, FEED_STEP_METRICS
from wakeline.queries.upkeep_sql import VESSEL_REGISTER_UPSERT

GRIDDED_TRACKS = f"""
SELECT *, CAST(floor(epoch(report_time) / 60) AS BIGINT) AS time_bucket,
       {x_km("longitude")} AS x_km, {y_km("latitude")} AS y_km,
       CAST(floor(x_km / 0.1e0) AS BIGINT) AS x_cell, CAST(floor(y_km / 0.1e0) AS BIGINT) AS y_cell
FROM ({CLEAN_TRACKS})"""

_GRID_NEIGHBOR_CTES = f"""
placed AS MATERIALIZED ({GRIDDED_TRACKS}),
reaching AS (SELECT *, unnest([time_bucket - 1, time_bucket, time_bucket + 1]) AS reached FROM placed)"""
_ARE_ADJACENT = "a.time_bucket = b.reached AND abs(a.x_cell - b.x_cell) <= 1 AND abs(a.y_cell - b.y_cell) <= 1"
_SECONDS_APART = f"abs({seconds('a.report_time', 'b.report_time')})"

GRID_CELLS = f"SELECT mmsi, report_time, time_bucket, x_km, y_km, x_cell, y_cell FROM ({GRIDDED_TRACKS})"

CELL_NEIGHBORHOOD_LOAD = f"""
WITH {_GRID_NEIGHBOR_CTES},
     occupied AS (SELECT time_bucket, x_cell, y_cell, count(*) AS reports FROM placed GROUP BY ALL)
SELECT a.*, count(*) AS neighborhood_reports, count(DISTINCT b.mmsi) AS neighborhood_vessels
FROM occupied a JOIN reaching b ON {_ARE_ADJACENT} GROUP BY ALL"""

CELL_PAIR_CANDIDATES = f"""
WITH {_GRID_NEIGHBOR_CTES}
SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, count(*) AS cell_pairs,
       count(*) FILTER ({_SECONDS_APART} <= 60) AS timely_pairs,
       count(*) FILTER ({_SECONDS_APART} <= 60 AND {km_between("a", "b")} * 1000 <= 100) AS close_pairs
FROM placed a JOIN reaching b ON {_ARE_ADJACENT} AND a.mmsi < b.mmsi GROUP BY ALL"""

WORLDWIDE_PROXIMITY = f"""
SELECT mmsi_a, mmsi_b, timestamp_a, timestamp_b, time_delta_seconds, distance_meters
FROM ({close_pairs_sql(f"SELECT * FROM ({FEED_STEP_METRICS}) WHERE {IS_PLAUSIBLE_STEP} AND {IS_MOVING}")})"""

NEAREST_VESSEL = f"""
WITH {_GRID_NEIGHBOR_CTES},
     near AS (
         SELECT a.mmsi, a.report_time, b.mmsi AS nearest_mmsi, b.report_time AS nearest_time,
                {_SECONDS_APART} AS seconds_apart, {km_between("a", "b")} * 1000 AS distance_meters
         FROM placed a JOIN reaching b ON a.time_bucket = b.reached AND a.mmsi <> b.mmsi
         WHERE seconds_apart <= 60 AND distance_meters <= 500
     )
SELECT mmsi, report_time, count(DISTINCT nearest_mmsi) OVER report AS vessels_near,
       nearest_mmsi, nearest_time, distance_meters
FROM placed LEFT JOIN near USING (mmsi, report_time)
WINDOW report AS (PARTITION BY mmsi, report_time)
QUALIFY row_number() OVER (report ORDER BY round(distance_meters, 6), seconds_apart, nearest_mmsi, nearest_time) = 1"""

INTERPOLATED_CLOSEST_APPROACH = f"""
WITH points AS (SELECT mmsi, epoch(report_time) AS t, x_km * 1000 AS x, y_km * 1000 AS y FROM ({GRIDDED_TRACKS})),
     hops AS (
         SELECT *, lead(t) OVER track AS t_end, (lead(x) OVER track - x) / (t_end - t) AS vx,
                (lead(y) OVER track - y) / (t_end - t) AS vy
         FROM points WINDOW track AS (PARTITION BY mmsi ORDER BY t)
     ), stretches AS MATERIALIZED (
         SELECT *, unnest(list_distinct([floor(t / 600), floor(t_end / 600)])) AS ten_minutes
         FROM hops WHERE t_end - t <= 300 AND sqrt(vx * vx + vy * vy) * 3600 / 1852 <= 80
     ), relative AS (
         SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, greatest(a.t, b.t) AS since, least(a.t_end, b.t_end) AS till,
                (b.x + b.vx * (since - b.t)) - (a.x + a.vx * (since - a.t)) AS dx,
                (b.y + b.vy * (since - b.t)) - (a.y + a.vy * (since - a.t)) AS dy,
                b.vx - a.vx AS ux, b.vy - a.vy AS uy
         FROM stretches a JOIN stretches b USING (ten_minutes)
         WHERE a.mmsi < b.mmsi AND since <= till
     ), approaches AS (
         SELECT *, CASE WHEN ux * ux + uy * uy <= 1e-18 THEN 0
                        ELSE least(greatest(-(dx * ux + dy * uy) / (ux * ux + uy * uy), 0), till - since) END AS delay,
                sqrt(pow(dx + ux * delay, 2) + pow(dy + uy * delay, 2)) AS meters
         FROM relative
     )
SELECT mmsi_a, mmsi_b,
       to_timestamp(floor(first(since + delay ORDER BY round(meters, 6), since + delay) + 0.5)) AS closest_time,
       min(meters) AS distance_meters
FROM approaches WHERE meters <= 100 GROUP BY ALL"""

PREDICTED_CLOSE_APPROACHES = f"""
WITH states AS MATERIALIZED (
    SELECT mmsi, (time_bucket + 1) * 60 AS minute_end,
           sog * 1852 / 3600 * sin(radians(cog)) AS vx, sog * 1852 / 3600 * cos(radians(cog)) AS vy,
           x_km * 1000 + vx * (minute_end - epoch(report_time)) AS x,
           y_km * 1000 + vy * (minute_end - epoch(report_time)) AS y
    FROM ({GRIDDED_TRACKS}) WHERE sog IS NOT NULL AND cog >= 0 AND cog < 360
    QUALIFY row_number() OVER (PARTITION BY mmsi, time_bucket ORDER BY report_time DESC) = 1
), relative AS (
    SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, minute_end,
           b.x - a.x AS dx, b.y - a.y AS dy, b.vx - a.vx AS ux, b.vy - a.vy AS uy
    FROM states a JOIN states b USING (minute_end) WHERE a.mmsi < b.mmsi
)
SELECT mmsi_a, mmsi_b, to_timestamp(minute_end) AS check_time, sqrt(dx * dx + dy * dy) AS range_meters,
       -(dx * ux + dy * uy) / nullif(ux * ux + uy * uy, 0) AS seconds_to_closest,
       sqrt(pow(dx + ux * seconds_to_closest, 2) + pow(dy + uy * seconds_to_closest, 2)) AS closest_meters
FROM relative
WHERE range_meters <= 1000 AND seconds_to_closest > 0 AND seconds_to_closest <= 600 AND closest_meters <= 100"""

# Model hulls as lists of edges. They intersect if two edges cross or a vertex of one lies inside the other.
HULL_CLEARANCE = f"""
WITH pairs AS MATERIALIZED (SELECT mmsi_a, mmsi_b, timestamp_a, timestamp_b FROM ({PROXIMITY_JOIN})),
     pointed AS (
         SELECT mmsi, report_time, x_km, y_km, unnest([0, 1, 2, 3]) AS corner,
                radians(CASE WHEN heading >= 0 AND heading < 360 THEN heading
                             WHEN cog >= 0 AND cog < 360 THEN cog END) AS angle,
                unnest([to_bow_m, to_bow_m, -to_stern_m, -to_stern_m]) AS ahead,
                unnest([-to_port_m, to_starboard_m, to_starboard_m, -to_port_m]) AS aside
         FROM ({GRIDDED_TRACKS}) JOIN ({VESSEL_REGISTER_UPSERT}) USING (mmsi)
     ), corners AS (
         SELECT mmsi, report_time, corner, x_km * 1000 + ahead * sin(angle) + aside * cos(angle) AS x,
                y_km * 1000 + ahead * cos(angle) - aside * sin(angle) AS y
         FROM pointed WHERE x IS NOT NULL
     ), sides AS MATERIALIZED (
         SELECT p.*, q.x - p.x AS dx, q.y - p.y AS dy
         FROM corners p JOIN corners q
         ON p.mmsi = q.mmsi AND p.report_time = q.report_time AND q.corner = (p.corner + 1) % 4
     ), both_ways AS (
         SELECT *, unnest([mmsi_a, mmsi_b]) AS mmsi_p, unnest([timestamp_a, timestamp_b]) AS time_p,
                unnest([mmsi_b, mmsi_a]) AS mmsi_s, unnest([timestamp_b, timestamp_a]) AS time_s
         FROM pairs
     ), corner_to_side AS (
         SELECT mmsi_a, mmsi_b, timestamp_a, timestamp_b, mmsi_p, p.corner, p.x - s.x AS ox, p.y - s.y AS oy,
                least(greatest((ox * s.dx + oy * s.dy) / (s.dx * s.dx + s.dy * s.dy), 0), 1) AS along,
                sqrt(pow(ox - along * s.dx, 2) + pow(oy - along * s.dy, 2)) AS meters,
                s.dx * oy - s.dy * ox AS leftward,
                leftward * (s.dx * (oy + p.dy) - s.dy * (ox + p.dx)) < 0
                AND (p.dy * ox - p.dx * oy) * (p.dx * (s.dy - oy) - p.dy * (s.dx - ox)) < 0 AS crosses
         FROM both_ways
         JOIN sides p ON p.mmsi = mmsi_p AND p.report_time = time_p
         JOIN sides s ON s.mmsi = mmsi_s AND s.report_time = time_s
     ), corner_to_hull AS (
         SELECT mmsi_a, mmsi_b, timestamp_a, timestamp_b, mmsi_p, corner,
                CASE WHEN bool_or(crosses) OR bool_and(leftward <= 0) THEN 0 ELSE min(meters) END AS meters
         FROM corner_to_side GROUP BY ALL
     )
SELECT mmsi_a, mmsi_b, timestamp_a, timestamp_b, min(meters) AS clearance_meters
FROM pairs LEFT JOIN corner_to_hull USING (mmsi_a, mmsi_b, timestamp_a, timestamp_b) GROUP BY ALL"""
