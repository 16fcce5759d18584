"""The encounter queries in DuckDB SQL."""

from wakeline.queries.inputs_sql import (
    CLOSEST_FIRST,
    is_at_sea,
    type_or_undefined,
    utc_date,
    x_km,
    y_km,
)
from wakeline.queries.nearness_sql import GRIDDED_TRACKS
from wakeline.queries.search_sql import (
    EVENT_TIME_TEXT,
    IS_SUPPORTED,
    PROXIMITY_JOIN,
    SUMMARY_TEXT,
    format_fixed_point,
    support_counts_sql,
)
from wakeline.queries.tracks_sql import CLEAN_TRACKS, GPS_JUMP_FILTER


def episodes_sql(encounters: str) -> str:
    """Build SQL that sessionizes ``encounters`` and returns each episode's closest encounter and time range."""
    return f"""
WITH marked AS (
    SELECT *, count(*) OVER (
        PARTITION BY mmsi_a, mmsi_b ORDER BY epoch(event_timestamp) RANGE BETWEEN 600 PRECEDING AND 1 PRECEDING
    ) = 0 AS opens
    FROM ({encounters})
), started AS (
    SELECT *, max(event_timestamp) FILTER (opens) OVER (
        PARTITION BY mmsi_a, mmsi_b ORDER BY event_timestamp) AS start_time
    FROM marked
)
SELECT *, max(event_timestamp) OVER meeting AS end_time, count(*) OVER meeting AS report_pairs
FROM started WINDOW meeting AS (PARTITION BY mmsi_a, mmsi_b, start_time)
QUALIFY row_number() OVER (meeting ORDER BY {CLOSEST_FIRST}) = 1"""


def _participants_sql(episodes: str) -> str:
    return f"SELECT mmsi_a, mmsi_b, start_time, unnest([mmsi_a, mmsi_b]) AS mmsi, event_timestamp FROM ({episodes})"


def _geometry_sql(episodes: str) -> str:
    return f"""
SELECT mmsi_a, mmsi_b, start_time,
       CASE WHEN known THEN round(180 - abs(180 - abs(cog_a - cog_b)), 1) END AS course_difference,
       CASE WHEN course_difference <= 10 THEN 'overtaking' WHEN course_difference >= 170 THEN 'head_on'
            WHEN known THEN 'crossing' ELSE 'unknown' END AS situation,
       CASE WHEN known THEN round(sqrt(
           pow(sog_a * sin(radians(cog_a)) - sog_b * sin(radians(cog_b)), 2)
           + pow(sog_a * cos(radians(cog_a)) - sog_b * cos(radians(cog_b)), 2)), 3) END AS relative_speed_knots
FROM (SELECT *, cog_a >= 0 AND cog_a < 360 AND cog_b >= 0 AND cog_b < 360 AS known FROM ({episodes}))"""


def _speed_changes_sql(episodes: str) -> str:
    return f"""
SELECT mmsi_a, mmsi_b, start_time, vessel.mmsi,
       avg(sog) FILTER (report_time < event_timestamp) AS sog_before,
       avg(sog) FILTER (report_time > event_timestamp) AS sog_after,
       arg_max(sog, report_time) FILTER (report_time > event_timestamp) AS last_sog,
       coalesce(last_sog < 0.5 AND max(sog) FILTER (report_time < event_timestamp) >= 0.5, false) AS stopped
FROM ({_participants_sql(episodes)}) vessel
LEFT JOIN (SELECT * FROM ({GPS_JUMP_FILTER}) WHERE sog BETWEEN 0 AND 80) point
ON point.mmsi = vessel.mmsi
AND epoch(report_time) BETWEEN epoch(event_timestamp) - 600 AND epoch(event_timestamp) + 600
GROUP BY mmsi_a, mmsi_b, start_time, vessel.mmsi"""


ENCOUNTERS_WITH_SUPPORT = f"SELECT *, {IS_SUPPORTED} AS supported FROM ({support_counts_sql(PROXIMITY_JOIN, CLEAN_TRACKS)})"

_EPISODES = episodes_sql(PROXIMITY_JOIN)
_IS_CLOSEST_PER_PAIR = (
    f"row_number() OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY {CLOSEST_FIRST}) = 1"
)

ENCOUNTER_SUPPORT = f"""
SELECT mmsi_a, mmsi_b, timestamp_a, timestamp_b, points_a, points_before_a, points_after_a,
       points_b, points_before_b, points_after_b, supported
FROM ({ENCOUNTERS_WITH_SUPPORT})"""

TOP_SUPPORTED_ENCOUNTERS = f"""
SELECT row_number() OVER (ORDER BY {CLOSEST_FIRST}) AS event_rank, * EXCLUDE (supported)
FROM ({ENCOUNTERS_WITH_SUPPORT}) WHERE supported QUALIFY event_rank <= 50"""

GHOST_REPORTS = f"""
WITH isolated AS (
    SELECT mmsi, report_time FROM ({CLEAN_TRACKS})
    QUALIFY count(*) OVER (
        PARTITION BY mmsi ORDER BY epoch(report_time) RANGE BETWEEN 600 PRECEDING AND 600 FOLLOWING) = 1
), both_ways AS (
    SELECT *, unnest([mmsi_a, mmsi_b]) AS mmsi, unnest([timestamp_a, timestamp_b]) AS report_time,
           unnest([mmsi_b, mmsi_a]) AS host_mmsi, unnest([timestamp_b, timestamp_a]) AS host_time
    FROM ({PROXIMITY_JOIN})
)
SELECT mmsi, report_time, host_mmsi, host_time, distance_meters,
       timestamp_a = timestamp_b AND latitude_a = latitude_b AND longitude_a = longitude_b AS exact_copy
FROM both_ways SEMI JOIN isolated USING (mmsi, report_time)
ANTI JOIN isolated host(host_mmsi, host_time) USING (host_mmsi, host_time)
QUALIFY row_number() OVER (PARTITION BY mmsi, report_time ORDER BY {CLOSEST_FIRST}) = 1"""

PAIR_CLOSEST_ENCOUNTERS = f"""
SELECT *, count(*) OVER pair AS report_pairs, count(DISTINCT {utc_date("event_timestamp")}) OVER pair AS days_met
FROM ({PROXIMITY_JOIN}) WINDOW pair AS (PARTITION BY mmsi_a, mmsi_b) QUALIFY {_IS_CLOSEST_PER_PAIR}"""

ENCOUNTER_SUMMARY = f"""
SELECT mmsi_a, mmsi_b, {SUMMARY_TEXT} AS summary FROM ({PROXIMITY_JOIN}) QUALIFY {_IS_CLOSEST_PER_PAIR}"""

ENCOUNTER_CAPTIONS = f"""
SELECT mmsi_a, mmsi_b, {format_fixed_point("distance_meters", 2)} || ' m' AS distance_tag,
       printf('%s UTC | %s separation | %d s timestamp gap', {EVENT_TIME_TEXT}, distance_tag, time_delta_seconds)
           AS caption,
       printf('Trajectory support: A=%d points (%d before, %d after), B=%d points (%d before, %d after)',
              points_a, points_before_a, points_after_a, points_b, points_before_b, points_after_b) AS support_text
FROM ({ENCOUNTERS_WITH_SUPPORT}) WHERE supported QUALIFY {_IS_CLOSEST_PER_PAIR}"""

ENCOUNTER_EPISODES = f"""
SELECT mmsi_a, mmsi_b, start_time, end_time, report_pairs, event_timestamp, timestamp_a, timestamp_b,
       event_latitude, event_longitude, distance_meters
FROM ({_EPISODES})"""

ENCOUNTER_GEOMETRY = _geometry_sql(_EPISODES)

ENCOUNTER_SPEED_CHANGE = _speed_changes_sql(_EPISODES)

ENCOUNTER_VESSEL_DETAILS = f"""
SELECT mmsi_a, mmsi_b, start_time, vessel.mmsi, report_time AS declared_at, call_sign, ship_type, draught_m, destination
FROM ({_participants_sql(_EPISODES)}) vessel
LEFT JOIN static_reports declared ON declared.mmsi = vessel.mmsi AND report_time <= event_timestamp
QUALIFY row_number() OVER (
    PARTITION BY mmsi_a, mmsi_b, start_time, vessel.mmsi
    ORDER BY report_time DESC, call_sign DESC NULLS LAST, ship_type DESC NULLS LAST, draught_m DESC NULLS LAST,
             destination DESC NULLS LAST) = 1"""

ENCOUNTER_HOTSPOTS = f"""
WITH meetings AS (
    SELECT CAST(floor({x_km("event_longitude")}) AS BIGINT) AS x_square,
           CAST(floor({y_km("event_latitude")}) AS BIGINT) AS y_square,
           count(*) AS episodes, min(distance_meters) AS min_distance_meters
    FROM ({_EPISODES}) GROUP BY ALL
), traffic AS (
    SELECT CAST(floor(x_km) AS BIGINT) AS x_square, CAST(floor(y_km) AS BIGINT) AS y_square,
           count(DISTINCT (mmsi, {utc_date("report_time")})) AS visits
    FROM ({GRIDDED_TRACKS}) GROUP BY ALL
)
SELECT meetings.*, coalesce(visits, 0) AS vessel_days, episodes / visits AS episodes_per_vessel_day
FROM meetings LEFT JOIN traffic USING (x_square, y_square)"""

_TYPED_EPISODES = f"""
SELECT episode.*, {type_or_undefined("a.ship_type")} AS type_a, {type_or_undefined("b.ship_type")} AS type_b
FROM ({_EPISODES}) episode
JOIN ({CLEAN_TRACKS}) a ON a.mmsi = mmsi_a AND a.report_time = timestamp_a
JOIN ({CLEAN_TRACKS}) b ON b.mmsi = mmsi_b AND b.report_time = timestamp_b"""

ENCOUNTER_TYPE_ROLLUP = f"""
WITH typed AS (
    SELECT *, least(type_a, type_b) || '|' || greatest(type_a, type_b) AS both_types,
           CAST({utc_date("start_time")} AS VARCHAR) AS start_day
    FROM ({_TYPED_EPISODES})
)
SELECT coalesce(both_types, 'ALL') AS type_pair, coalesce(start_day, 'ALL') AS event_day, count(*) AS episodes,
       count(DISTINCT (mmsi_a, mmsi_b)) AS vessel_pairs, min(distance_meters) AS min_distance_meters,
       median(distance_meters) AS median_distance_meters
FROM typed GROUP BY CUBE (both_types, start_day) HAVING count(*) > 0"""

THRESHOLD_SWEEP = f"""
SELECT max_meters, max_seconds, count(mmsi_a) AS report_pairs,
       count(DISTINCT (mmsi_a, mmsi_b)) FILTER (mmsi_a IS NOT NULL) AS vessel_pairs,
       count(*) FILTER (supported) AS supported_pairs
FROM (SELECT *, unnest([0, 10, 30, 60]) AS max_seconds FROM (SELECT unnest([5, 10, 25, 50, 100]) AS max_meters))
LEFT JOIN ({ENCOUNTERS_WITH_SUPPORT}) ON distance_meters <= max_meters AND time_delta_seconds <= max_seconds
GROUP BY ALL"""

ENCOUNTER_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT unnest([mmsi_a, mmsi_b]) AS mmsi, unnest([mmsi_b, mmsi_a]) AS partner
    FROM ({ENCOUNTERS_WITH_SUPPORT}) WHERE supported
), connected(mmsi, member) AS (
    SELECT mmsi, partner FROM links
    UNION SELECT connected.mmsi, partner FROM connected JOIN links ON links.mmsi = member
)
SELECT mmsi, min(member) AS group_id, count(*) AS group_size, partners
FROM connected JOIN (SELECT mmsi, count(*) AS partners FROM links GROUP BY mmsi) USING (mmsi) GROUP BY ALL"""

COLLISION_SUSPECTS = f"""
WITH meetings AS MATERIALIZED (
    SELECT * FROM ({_TYPED_EPISODES})
    WHERE NOT list_has_any([type_a, type_b], ['pilot', 'tug', 'sar'])
    AND {is_at_sea("event_latitude", "event_longitude")}
), last_heard AS MATERIALIZED (
    SELECT mmsi_a, mmsi_b, start_time, mmsi, sog, cog
    FROM ({_participants_sql("FROM meetings")}) JOIN ({CLEAN_TRACKS}) USING (mmsi)
    WHERE epoch(start_time) - epoch(report_time) BETWEEN 1 AND 600
    QUALIFY row_number() OVER (PARTITION BY mmsi_a, mmsi_b, start_time, mmsi ORDER BY report_time DESC) = 1
), approaches AS (
    SELECT mmsi_a, mmsi_b, start_time, a.sog AS sog_a, b.sog AS sog_b, a.cog AS cog_a, b.cog AS cog_b
    FROM last_heard a JOIN last_heard b USING (mmsi_a, mmsi_b, start_time) WHERE a.mmsi < b.mmsi
), contacts AS MATERIALIZED (
    SELECT mmsi_a, mmsi_b, start_time, meetings.event_timestamp AS closest_time, event_latitude AS latitude,
           event_longitude AS longitude, distance_meters,
           far.situation IS NULL OR near.relative_speed_knots > far.relative_speed_knots AS sped_up,
           if(sped_up, meetings.event_timestamp, start_time) AS event_timestamp,
           if(sped_up, near.situation, far.situation) AS situation,
           if(sped_up, near.relative_speed_knots, far.relative_speed_knots) AS relative_speed_knots
    FROM meetings JOIN ({_geometry_sql("FROM meetings")}) near USING (mmsi_a, mmsi_b, start_time)
    LEFT JOIN ({_geometry_sql("FROM approaches")}) far USING (mmsi_a, mmsi_b, start_time)
), suspects AS MATERIALIZED (
    SELECT mmsi_a, mmsi_b, start_time, closest_time AS event_timestamp, latitude, longitude, distance_meters,
           contact.event_timestamp AS contact_time, situation, relative_speed_knots,
           max(sog_before - sog_after) AS speed_loss_knots, bool_or(stopped) AS stopped
    FROM ({support_counts_sql("FROM contacts", CLEAN_TRACKS)}) contact
    JOIN ({_speed_changes_sql("FROM contacts")}) USING (mmsi_a, mmsi_b, start_time)
    WHERE coalesce(relative_speed_knots >= 2, true) AND least(points_before_a, points_before_b) >= 2
    GROUP BY ALL
)
SELECT own.*, count(*) AS nearby_suspects, count(*) >= 5 AS in_gathering
FROM suspects own JOIN suspects other ON {utc_date("own.start_time")} = {utc_date("other.start_time")}
AND abs(floor(own.latitude * 20) - floor(other.latitude * 20)) <= 1
AND abs(floor(own.longitude * 20) - floor(other.longitude * 20)) <= 1
GROUP BY ALL"""
