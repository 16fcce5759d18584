"""Per-vessel static attributes, name history and feed quality metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    min_by,
    struct,
    when,
    zeroifnull,
)

from wakeline.functions.clock import elapsed_seconds
from wakeline.functions.predicates import (
    is_plausible_step,
    is_moving,
    is_valid_position,
)
from wakeline.functions.text import (
    UNDEFINED_TYPE,
    null_if_empty,
    normalize_vessel_name,
    tidy_type,
)
from wakeline.operators.cleaning import report_steps
from wakeline.operators.ordering import collapse_runs
from wakeline.settings import MAX_DELAY_SECONDS, TrackRules

REGISTER_TEXT_COLUMNS = ("vessel_name", "call_sign", "ship_type")
HULL_SIZE_COLUMNS = ("to_bow_m", "to_stern_m", "to_port_m", "to_starboard_m")


def build_register_entries(static_reports: DataFrame) -> DataFrame:
    """Convert valid static reports to register entries, pairing each attribute with its report timestamp.

    The four hull dimensions are treated as one attribute, and are kept only if all are non-negative and give a
    positive length and width.
    """
    bow, stern, port, starboard = map(col, HULL_SIZE_COLUMNS)
    is_valid_hull = (bow >= 0) & (stern >= 0) & (port >= 0) & (starboard >= 0)
    is_valid_hull &= (greatest(bow, stern) > 0) & (greatest(port, starboard) > 0)
    return static_reports.dropna(subset=["mmsi", "report_time"]).select(
        "mmsi",
        col("report_time").alias("first_seen"),
        col("report_time").alias("last_seen"),
        *(
            when(null_if_empty(name).isNotNull(), struct("report_time", name)).alias(
                name
            )
            for name in REGISTER_TEXT_COLUMNS
        ),
        when(is_valid_hull, struct("report_time", *HULL_SIZE_COLUMNS)).alias("hull"),
    )


def merge_entries(entries: DataFrame) -> DataFrame:
    """Merge entries into one row per vessel with the latest value of each attribute.

    The merge is commutative, associative and idempotent, so it can be applied incrementally.
    """
    latest_values = (
        F.max(name).alias(name)
        for name in ("last_seen", *REGISTER_TEXT_COLUMNS, "hull")
    )
    return entries.groupBy("mmsi").agg(
        F.min("first_seen").alias("first_seen"), *latest_values
    )


def drop_entry_timestamps(entries: DataFrame) -> DataFrame:
    """Flatten merged entries, dropping the per-attribute timestamps."""
    value_cols = [
        *(f"{name}.{name}" for name in REGISTER_TEXT_COLUMNS),
        *(f"hull.{name}" for name in HULL_SIZE_COLUMNS),
    ]
    return entries.select("mmsi", "first_seen", "last_seen", *value_cols)


def build_vessel_register(static_reports: DataFrame) -> DataFrame:
    """Return each vessel's latest known name, call sign, ship type and hull dimensions."""
    return drop_entry_timestamps(merge_entries(build_register_entries(static_reports)))


def get_declared_types(reports: DataFrame) -> DataFrame:
    """Return each vessel's most frequent ship type as ``declared_type``, omitting vessels where it is "undefined"."""
    type_counts = (
        reports.groupBy("mmsi", tidy_type("ship_type").alias("declared_type"))
        .count()
        .dropna()
    )
    most_frequent = min_by("declared_type", struct(-col("count"), "declared_type"))
    return (
        type_counts.groupBy("mmsi")
        .agg(most_frequent.alias("declared_type"))
        .filter(col("declared_type") != UNDEFINED_TYPE)
    )


def build_name_history(reports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of vessel names per MMSI, ignoring case and padding.

    Frequent name changes indicate an MMSI shared by multiple vessels.
    """
    names = (
        reports.select(
            "mmsi",
            "report_time",
            normalize_vessel_name("vessel_name").alias("vessel_name"),
        )
        .dropna()
        .groupBy("report_time", "mmsi")
        .agg(F.max("vessel_name").alias("vessel_name"))
    )
    periods = collapse_runs(
        names,
        ["mmsi"],
        "report_time",
        None,
        {"report_times": (F.sum, 1)},
        same=["vessel_name"],
    )
    return periods.select(
        "mmsi",
        col("start_time").alias("valid_from"),
        col("next_start_time").alias("valid_to"),
        "vessel_name",
        "report_times",
    )


def profile_feed_quality(
    reports: DataFrame,
    rules: TrackRules = TrackRules(),
    max_delay_seconds: int = MAX_DELAY_SECONDS,
) -> DataFrame:
    """Count each vessel's ``reports``, with a breakdown by cleaning outcome and the number that arrived ``late``."""
    raw_counts = (
        reports.dropna(subset=["mmsi"])
        .groupBy("mmsi")
        .agg(
            count("*").alias("reports"),
            count_if(is_valid_position()).alias("valid"),
            count_if(
                elapsed_seconds("report_time", "received_at") > max_delay_seconds
            ).alias("late"),
        )
    )
    outcomes: dict[str, Column] = {
        "same_second": col("seconds_from_prev") == 0,
        "jumps": col("implied_speed_knots") > rules.max_implied_knots,
        "not_moving": is_plausible_step(rules) & ~col("is_moving"),
        "moving": is_plausible_step(rules) & col("is_moving"),
    }
    outcome_counts = (
        report_steps(reports, ("nav_status", "sog"))
        .withColumn("is_moving", is_moving(rules))
        .groupBy("mmsi")
        .agg(
            count("*").alias("distinct"),
            *(
                count_if(condition).alias(outcome)
                for outcome, condition in outcomes.items()
            ),
        )
    )
    return raw_counts.join(outcome_counts, "mmsi", "left").select(
        "mmsi",
        "reports",
        (col("reports") - col("valid")).alias("invalid"),
        (col("valid") - zeroifnull("distinct")).alias("duplicates"),
        *(zeroifnull(outcome).alias(outcome) for outcome in outcomes),
        "late",
    )
