import random
from bisect import bisect_left, bisect_right
from statistics import median

import pytest
from pyspark.sql.functions import col, floor

from tests.builders import create_dataframe, to_records, to_sorted_tuples
from tests.comparison import assert_same_rows, run_sql
from wakeline.operators import statistics
from wakeline.queries import traffic
from wakeline.queries.inputs_sql import type_or_undefined, utc_date
from wakeline.queries.search_sql import WATCH_AREA_REPORTS
from wakeline.queries.tracks_sql import FEED_STEP_METRICS


def test_exact_median_handles_ties_nulls_and_middle_values_in_different_buckets(spark):
    rng = random.Random(1)
    groups = {0: [4.0], 1: [-3.0, 90.0], 2: [1.0] * 50, 3: [0.0, 0.0, 7.5, 7.5]}
    groups |= {
        size: [round(rng.uniform(-5, 5), 1) for _ in range(size)] for size in (200, 201)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = statistics.exact_median(
        create_dataframe(spark, "key bigint, value double", rows),
        ["key"],
        "value",
        1.0,
        "median",
    )
    assert to_sorted_tuples(medians_df) == [
        (key, median(values)) for key, values in groups.items()
    ]


def test_merged_sketches_ignore_duplicates_and_estimate_within_five_percent(spark):
    visits_df = spark.range(300_000).select(
        (col("id") % 3).alias("day"), floor(col("id") / 2).alias("mmsi")
    )
    estimate, estimate_with_duplicates = (
        statistics.estimate_distinct_vessels(
            statistics.build_vessel_sketches(df, ["day"]), []
        )
        .first()
        .vessels
        for df in (visits_df, visits_df.union(visits_df).repartition(3))
    )
    assert estimate == estimate_with_duplicates == pytest.approx(150_000, rel=0.05)


def test_distinct_vessel_estimates_are_exact_for_small_fleet(spark, fleet_dir):
    exact_counts_sql = f"""
    SELECT area_id, coalesce(heard_on, 'ALL') AS report_day, count(DISTINCT mmsi) AS vessels
    FROM (SELECT *, CAST({utc_date("report_time")} AS VARCHAR) AS heard_on FROM ({WATCH_AREA_REPORTS}))
    GROUP BY area_id, ROLLUP (heard_on)"""
    assert_same_rows(
        traffic.approx_distinct_vessels(spark, fleet_dir),
        run_sql(exact_counts_sql, fleet_dir),
    )


@pytest.mark.parametrize("source", ["fleet", "sample"])
def test_speed_quantiles_are_observed_values_within_rank_tolerance(
    spark, fleet_dir, data_root, source
):
    data_dir = fleet_dir if source == "fleet" else str(data_root / "sf0.01")
    speeds_sql = f"""
    SELECT {type_or_undefined("ship_type")} AS tidy_type, kind, list(knots ORDER BY knots) AS speeds
    FROM (SELECT ship_type, unnest(['reported', 'implied']) AS kind, unnest([sog, implied_speed_knots]) AS knots
          FROM ({FEED_STEP_METRICS}))
    WHERE knots IS NOT NULL GROUP BY ALL"""
    groups = {
        (row["tidy_type"], row["kind"]): row["speeds"]
        for row in run_sql(speeds_sql, data_dir).to_pylist()
    }
    estimates = to_records(traffic.approx_speed_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        speeds = groups[row["ship_type"], row["speed_kind"]]
        assert row["value_count"] == len(speeds)
        for name, quantile in statistics.SPEED_QUANTILES.items():
            min_rank = bisect_left(speeds, row[name] - 1e-7) + 1
            max_rank = bisect_right(speeds, row[name] + 1e-7)
            tolerance = 0.001 * len(speeds) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(speeds)
                <= max_rank + tolerance
            )
