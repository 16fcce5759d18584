"""Schema definitions and column groups shared by the operators."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

REPORT_SCHEMA = StructType(
    [
        StructField("report_time", TimestampType()),
        StructField("mmsi", LongType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("nav_status", StringType()),
        StructField("sog", DoubleType()),
        StructField("cog", DoubleType()),
        StructField("heading", DoubleType()),
        StructField("vessel_name", StringType()),
        StructField("ship_type", StringType()),
    ]
)
FEED_SCHEMA = StructType(
    [*REPORT_SCHEMA.fields, StructField("received_at", TimestampType())]
)
STATIC_REPORT_SCHEMA = (
    "mmsi bigint, report_time timestamp, vessel_name string, call_sign string, ship_type string, "
    "to_bow_m int, to_stern_m int, to_port_m int, to_starboard_m int, draught_m double, destination string"
)

REPORT_COLUMNS = tuple(REPORT_SCHEMA.names)
RAW_COLUMNS = ("timestamp_raw", *REPORT_COLUMNS[1:])
REQUIRED_FIELDS = ("timestamp_raw", "mmsi", "latitude", "longitude")

# A fix is a timestamped position. The MMSI and the fix form the report key; all other columns are attributes.
FIX_COLUMNS = ("report_time", "latitude", "longitude")
REPORT_KEY = ("mmsi", *FIX_COLUMNS)
ATTRIBUTE_COLUMNS = ("nav_status", "sog", "cog", "heading", "vessel_name", "ship_type")

# Track columns required by the encounter search and the trajectory exports.
TRACK_COLUMNS = (
    "mmsi",
    "vessel_name",
    "report_time",
    "latitude",
    "longitude",
    "sog",
    "cog",
)

VESSEL_PAIR_KEY = ("mmsi_a", "mmsi_b")
ENCOUNTER_KEY = (*VESSEL_PAIR_KEY, "timestamp_a", "timestamp_b")
ENCOUNTER_SCHEMA = StructType(
    [
        StructField("mmsi_a", LongType()),
        StructField("vessel_name_a", StringType()),
        StructField("mmsi_b", LongType()),
        StructField("vessel_name_b", StringType()),
        StructField("event_timestamp", TimestampType()),
        StructField("timestamp_a", TimestampType()),
        StructField("timestamp_b", TimestampType()),
        StructField("time_delta_seconds", LongType()),
        StructField("event_latitude", DoubleType()),
        StructField("event_longitude", DoubleType()),
        StructField("latitude_a", DoubleType()),
        StructField("longitude_a", DoubleType()),
        StructField("latitude_b", DoubleType()),
        StructField("longitude_b", DoubleType()),
        StructField("distance_meters", DoubleType()),
        StructField("sog_a", DoubleType()),
        StructField("sog_b", DoubleType()),
        StructField("cog_a", DoubleType()),
        StructField("cog_b", DoubleType()),
    ]
)
ENCOUNTER_COLUMNS = tuple(ENCOUNTER_SCHEMA.names)
SUPPORT_COLUMNS = (
    "points_a",
    "points_before_a",
    "points_after_a",
    "points_b",
    "points_before_b",
    "points_after_b",
)
