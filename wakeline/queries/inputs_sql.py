"""SQL fragments shared by the DuckDB queries."""

REPORT_SELECT_LIST = "report_time, mmsi, latitude, longitude, nav_status, sog, cog, heading, vessel_name, ship_type"
DEDUP_ORDER = """nav_status DESC NULLS LAST, sog DESC NULLS LAST, cog DESC NULLS LAST,
    heading DESC NULLS LAST, vessel_name DESC NULLS LAST, ship_type DESC NULLS LAST"""
CLOSEST_FIRST = "round(distance_meters, 6), time_delta_seconds, event_timestamp, mmsi_a, mmsi_b, timestamp_a"

IN_PERIOD = """(report_time >= TIMESTAMPTZ '2021-12-01 00:00:00+00'
    AND report_time < TIMESTAMPTZ '2022-01-01 00:00:00+00')"""
HAS_VALID_COORDINATES = (
    "(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"
)
IS_VALID = f"(mmsi IS NOT NULL AND report_time IS NOT NULL AND {HAS_VALID_COORDINATES})"
IS_PLAUSIBLE_STEP = (
    "(prev_timestamp IS NULL OR (seconds_from_prev > 0 AND implied_speed_knots <= 80))"
)
IS_STATIONARY = "coalesce(regexp_matches(lower(nav_status), 'at anchor|anchored|moored|aground|not defined'), false)"
IS_PLAUSIBLE_SPEED = "(sog IS NULL OR sog BETWEEN 0 AND 80)"
SHOWS_MOVEMENT = "coalesce(sog >= 0.5 OR (distance_from_prev_km >= 0.05 AND seconds_from_prev <= 1800), false)"
IS_MOVING = f"(NOT {IS_STATIONARY} AND {IS_PLAUSIBLE_SPEED} AND {SHOWS_MOVEMENT})"


def km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Build SQL for the haversine distance in kilometres, which is null if any coordinate is null."""
    return f"""(CASE WHEN {lat_a} + {lon_a} + {lat_b} + {lon_b} IS NOT NULL THEN 2 * 6371.0088e0 * asin(sqrt(least(1,
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)))) END)"""


def km_between(alias_a: str, alias_b: str) -> str:
    """Build SQL for the haversine distance in kilometres between the positions of two table aliases."""
    return km(
        f"{alias_a}.latitude",
        f"{alias_a}.longitude",
        f"{alias_b}.latitude",
        f"{alias_b}.longitude",
    )


def is_at_sea(latitude: str, longitude: str) -> str:
    """Build a SQL predicate that is true when a position is outside every port's radius."""
    distance = km("ports.latitude", "ports.longitude", latitude, longitude)
    return f"(NOT EXISTS (SELECT 1 FROM ports WHERE {distance} <= radius_km))"


def seconds(start: str, end: str) -> str:
    """Build SQL for the elapsed time from ``start`` to ``end`` in whole seconds."""
    return f"CAST(epoch({end}) - epoch({start}) AS BIGINT)"


def utc_date(timestamp: str) -> str:
    """Build SQL for the UTC date of a timestamp."""
    return f"CAST({timestamp} AT TIME ZONE 'UTC' AS DATE)"


def x_km(longitude: str) -> str:
    """Build SQL that projects a longitude to kilometres east of the study area's centre."""
    return f"(({longitude} - 14.245e0) * 111.320e0 * cos(radians(55.225e0)))"


def y_km(latitude: str) -> str:
    """Build SQL that projects a latitude to kilometres north of the study area's centre."""
    return f"(({latitude} - 55.225e0) * 110.574e0)"


def type_or_undefined(ship_type: str) -> str:
    """Build SQL that trims and lowercases a ship type for grouping, mapping null or blank to 'undefined'."""
    return f"coalesce(nullif(lower(trim({ship_type}, ' ')), ''), 'undefined')"


def substitute_reports_table(reports: str, statement: str) -> str:
    """Wrap ``statement`` so it reads from the ``reports`` query instead of the ``position_reports`` table."""
    return f"""
WITH replacement AS MATERIALIZED ({reports})
SELECT * FROM (WITH position_reports AS (SELECT * FROM replacement) SELECT * FROM ({statement}))"""
