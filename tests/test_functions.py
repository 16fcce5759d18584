import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import T0, create_dataframe, to_records
from wakeline.functions import clock, geo, parsing, text
from wakeline.operators.conforming import conform_reports, profile_parsing
from wakeline.schemas import RAW_COLUMNS, REPORT_SCHEMA
from wakeline.settings import Circle, Period, Reach, SearchSettings


def evaluate(spark, schema, rows, expression):
    return [
        row["value"]
        for row in to_records(
            create_dataframe(spark, schema, rows).select(expression.alias("value"))
        )
    ]


def parsed(spark, parser, raw_values):
    values = evaluate(
        spark, "text string", [(item,) for item in raw_values], parser(col("text"))
    )
    return dict(zip(raw_values, values, strict=True))


def test_haversine_distance_from_zero_to_antipodal(spark):
    expected_meters = {
        (55.225, 14.245, 55.225, 14.245): 0.0,
        (55.225, 14.245, 55.225899, 14.245): 99.964,
        (0.0, 179.9999, 0.0, -179.9999): 22.239,
        (0.0, 0.0, 1.0, 0.0): 111_195.080,
        (0.0, 0.0, 0.0, 180.0): 20_015_114.442,
        (-12.0, 0.0, 12.0, 180.0): 20_015_114.442,
        (0.0, None, 1.0, 1.0): None,
    }
    actual = evaluate(
        spark,
        "a double, b double, c double, d double",
        expected_meters,
        geo.haversine_km(*"abcd") * 1000,
    )
    assert actual == pytest.approx(list(expected_meters.values()), abs=1e-3)


def test_implied_speed_requires_positive_duration(spark):
    segments = [(1.852, 3600), (1.0, 0), (1.0, -5), (None, 60)]
    assert evaluate(
        spark, "km double, s bigint", segments, geo.implied_knots("km", "s")
    ) == [1.0, None, None, None]


def test_mid_longitude_uses_shorter_arc(spark):
    endpoints = [(14.0, 15.0), (179.0, -177.0), (-179.0, 177.0)]
    assert evaluate(
        spark, "a double, b double", endpoints, geo.mid_longitude(col("a"), col("b"))
    ) == [14.5, -179, 179]


def test_dates_and_formatted_timestamps_use_utc_including_pre_epoch(spark):
    timestamps = [
        (datetime(2021, 12, 31, 23, 59, 59, tzinfo=UTC),),
        (datetime(1969, 12, 31, 23, 0, 7, tzinfo=UTC),),
    ]
    assert evaluate(spark, "t timestamp", timestamps, clock.utc_date("t")) == [
        date(2021, 12, 31),
        date(1969, 12, 31),
    ]
    assert evaluate(spark, "t timestamp", timestamps, clock.format_utc("t")) == [
        "2021-12-31 23:59:59",
        "1969-12-31 23:00:07",
    ]


def test_parse_timestamp_requires_exact_day_first_format(spark):
    # Synthetic examples of malformed receiver timestamps.
    malformed = [
        "1/12/2021 10:25:03",
        "31/11/2021 08:00:00",
        "16/12/2021 24:00:00",
        "16/12/2021 10:25:60",
        "16/12/2021",
    ]
    malformed += [
        " 16/12/2021 10:25:03",
        "16/12/2021 10:25:03 UTC",
        "16/12/2021 10:25:03\n",
        "01/01/0000 00:00:00",
    ]
    malformed += [
        "29/02/2021 00:00:00",
        "00/12/2021 00:00:00",
        "12/25/2021 10:15:00",
        "16/12/2021 10:60:00",
        "",
        None,
    ]
    expected = {
        "16/12/2021 10:25:03": T0,
        "29/02/2020 23:59:59": datetime(2020, 2, 29, 23, 59, 59, tzinfo=UTC),
    }
    expected |= dict.fromkeys(malformed)
    assert parsed(spark, parsing.parse_timestamp, list(expected)) == expected


def test_parse_integer_accepts_only_digits_with_optional_sign_and_padding(spark):
    expected = {"002190047": 2190047, " +7 ": 7, "-9223372036854775808": -(2**63)}
    expected |= dict.fromkeys(
        ["9223372036854775808", "123.0", "1e3", "12X", "1 2", "\t1", "-", "", None]
    )
    assert parsed(spark, parsing.parse_integer, list(expected)) == expected


def test_parse_decimal_rejects_language_specific_literals(spark):
    expected = {
        "55.5": 55.5,
        " -.5 ": -0.5,
        "5.": 5.0,
        "+1E-2": 0.01,
        "Infinity": math.inf,
        "-Infinity": -math.inf,
    }
    expected |= dict.fromkeys(
        ["1,5", "1.5f", "2d", "0x1p3", "inf", "nan", "12 kn", "--", ".", "1e", "", None]
    )
    assert parsed(spark, parsing.parse_decimal, list(expected)) == expected
    assert math.isnan(parsed(spark, parsing.parse_decimal, ["NaN"])["NaN"])


def test_missing_columns_become_typed_nulls_if_optional_and_raise_if_required(spark):
    schema = "timestamp_raw string, mmsi string, latitude string, longitude string, extra string"
    raw_df = create_dataframe(
        spark, schema, [("16/12/2021 10:25:03", "1", "55", "14", "x")]
    )
    assert conform_reports(raw_df).schema == REPORT_SCHEMA
    assert list(to_records(conform_reports(raw_df))[0].values()) == [
        T0,
        1,
        55.0,
        14.0,
        *[None] * 6,
    ]
    with pytest.raises(ValueError, match="mmsi"):
        conform_reports(raw_df.drop("mmsi"))


def test_parse_profile_lists_all_fields_for_empty_input(spark):
    empty_df = create_dataframe(
        spark, ", ".join(f"{name} string" for name in RAW_COLUMNS), []
    )
    assert [
        list(row.values())[1:] for row in to_records(profile_parsing(empty_df))
    ] == [[0, 0, 0, None]] * 7


def test_fixed_point_rounds_half_up_and_avoids_negative_zero(spark):
    values = [(0.125,), (-0.125,), (-0.001,), (12345.0,)]
    assert evaluate(spark, "x double", values, text.format_fixed_point("x", 2)) == [
        "0.13",
        "-0.12",
        "0.00",
        "12345.00",
    ]


def test_encounter_text_formatting(spark):
    values = {
        "mmsi_a": 111,
        "vessel_name_a": " Alpha 100%",
        "mmsi_b": 222,
        "vessel_name_b": "",
        "event_timestamp": T0,
    }
    values |= {
        "event_latitude": 55.5,
        "event_longitude": -14.3569534,
        "distance_meters": 0.194,
    }
    values |= {
        "time_delta_seconds": 4,
        "points_a": 9,
        "points_before_a": 5,
        "points_after_a": 3,
    }
    values |= {"points_b": 1100, "points_before_b": 600, "points_after_b": 500}
    encounter_df = spark.range(1).withColumns(
        {name: lit(value) for name, value in values.items()}
    )
    summary, tag, caption, support = encounter_df.select(
        text.format_summary(),
        text.distance_tag(),
        text.format_caption(),
        text.support_text(),
    ).first()
    assert summary.split("\n") == [
        "Selected closest encounter:",
        "  Vessel A: MMSI 111, name  Alpha 100%",
        "  Vessel B: MMSI 222, name UNKNOWN",
        "  Timestamp: 2021-12-16 10:25:03 UTC",
        "  Coordinates: 55.500000, -14.356953",
        "  Distance: 0.19 meters",
        "  Time delta: 4 seconds",
    ]
    assert tag == "0.19 m"
    assert caption == "2021-12-16 10:25:03 UTC | 0.19 m separation | 4 s timestamp gap"
    assert (
        support
        == "Trajectory support: A=9 points (5 before, 3 after), B=1100 points (600 before, 500 after)"
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: Period(start=datetime(2021, 12, 1)),
        lambda: Period(start=datetime(2023, 1, 1, tzinfo=UTC)),
        lambda: Circle(latitude=91.0),
        lambda: Reach(meters=-1.0),
        lambda: SearchSettings(candidate_limit=0),
    ],
)
def test_invalid_settings_raise_value_error(build):
    with pytest.raises(ValueError):
        build()
