"""Parse raw string-typed reports into the typed report schema and profile parse failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    min_by,
    struct,
    trim,
    when,
)

from wakeline.functions.columns import record
from wakeline.functions.parsing import parse_decimal, parse_integer, parse_timestamp
from wakeline.functions.predicates import in_period, has_valid_coordinates
from wakeline.schemas import RAW_COLUMNS, REPORT_COLUMNS, REPORT_KEY, REQUIRED_FIELDS
from wakeline.settings import Period

FIELD_PARSERS = {
    "timestamp_raw": parse_timestamp,
    "mmsi": parse_integer,
    "latitude": parse_decimal,
    "longitude": parse_decimal,
    "sog": parse_decimal,
    "cog": parse_decimal,
    "heading": parse_decimal,
}


def conform_reports(raw_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return the ten typed report columns, then ``extra_columns``. Unparseable values and absent optional fields become null."""
    input_columns = raw_df.columns
    if missing := [name for name in REQUIRED_FIELDS if name not in input_columns]:
        raise ValueError(f"reports need the fields {', '.join(missing)}")

    def parse_field(name: str) -> Column:
        text = col(name) if name in input_columns else lit(None).cast("string")
        return FIELD_PARSERS[name](text) if name in FIELD_PARSERS else text

    fields = {
        target: parse_field(source)
        for source, target in zip(RAW_COLUMNS, REPORT_COLUMNS, strict=True)
    }
    # The generator is an optimizer barrier: without it, parsing would be repeated in every downstream filter predicate.
    key_columns = inline(
        array(record(**{name: fields.pop(name) for name in REPORT_KEY}))
    )
    parsed = raw_df.select(
        key_columns,
        *(value.alias(name) for name, value in fields.items()),
        *extra_columns,
    )
    return parsed.select(*REPORT_COLUMNS, *parsed.columns[len(REPORT_COLUMNS) :])


def rejection_reason(period: Period | None = None) -> Column:
    """Return the first validation failure for a typed report, or null if the report is valid."""
    outside_period = ~in_period(period) if period else lit(False)
    return (
        when(col("report_time").isNull(), "bad_time")
        .when(outside_period, "outside_period")
        .when(col("mmsi").isNull(), "bad_mmsi")
        .when(col("latitude").isNull() | col("longitude").isNull(), "missing_position")
        .when(~has_valid_coordinates(), "position_out_of_range")
    )


def profile_parsing(raw_df: DataFrame) -> DataFrame:
    """Count missing, parsed and unparseable values per typed field, and report the most frequent unparseable value."""

    def parse_result(name: str) -> Column:
        text = col(name)
        return record(
            field_name=lit(name),
            text=text,
            is_parsed=FIELD_PARSERS[name](text).isNotNull(),
        )

    unparseable_text = when(~col("is_parsed") & (trim("text") != ""), col("text"))
    counts = (
        raw_df.select(inline(array(*map(parse_result, FIELD_PARSERS))))
        .groupBy("field_name", "is_parsed", unparseable_text.alias("junk"))
        .count()
    )
    all_fields = raw_df.sparkSession.range(1).select(
        explode(lit(list(FIELD_PARSERS))).alias("field_name")
    )

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_unparseable = col("junk").isNotNull()
    return (
        counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            sum_counts_if(~col("is_parsed") & ~is_unparseable).alias("missing"),
            sum_counts_if(col("is_parsed")).alias("parsed"),
            sum_counts_if(is_unparseable).alias("unreadable"),
            min_by("junk", when(is_unparseable, struct(-col("count"), "junk"))).alias(
                "commonest_unreadable"
            ),
        )
    )
