"""Exact medians and mergeable sketches, computed without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from wakeline.functions.text import normalize_ship_type

# Placeholder for a rolled-up grouping column in a total row.
ALL = "ALL"

SPEED_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bucket_width: float,
    output_col: str,
) -> DataFrame:
    """Compute the exact median of ``value_col`` per key as ``output_col``.

    Nulls are ignored. For an even count, the two middle values are averaged.

    Spark's built-in ``median`` holds every distinct value of a group in one task's memory. This function uses a
    histogram to find the one or two buckets containing the middle ranks, and sorts only their values. Choose
    ``bucket_width`` so that the values span a few thousand buckets.
    """
    value_counts = df.dropna(subset=[value_col]).groupBy(*keys, value_col).count()
    value_counts = value_counts.withColumn(
        "_bucket", floor(col(value_col) / bucket_width)
    )
    key_window = Window.partitionBy(*keys)
    total_count = F.sum("_size").over(key_window)
    median_buckets = (
        value_counts.groupBy(*keys, "_bucket")
        .agg(F.sum("count").alias("_size"))
        .withColumns(
            {
                "_below": F.sum("_size").over(key_window.orderBy("_bucket"))
                - col("_size"),
                "_lower": floor((total_count + 1) / 2),
                "_upper": floor(total_count / 2) + 1,
            }
        )
        .filter(
            (col("_below") < col("_upper"))
            & (col("_below") + col("_size") >= col("_lower"))
        )
    )
    rank = col("_below") + F.sum("count").over(
        Window.partitionBy(*keys, "_bucket").orderBy(value_col)
    )
    lower, upper = (
        F.min(when(col("_rank") >= col(rank_col), col(value_col)))
        for rank_col in ("_lower", "_upper")
    )
    ranked = value_counts.join(median_buckets, [*keys, "_bucket"]).withColumn(
        "_rank", rank
    )
    return ranked.groupBy(*keys).agg(((lower + upper) / 2).alias(output_col))


def build_vessel_sketches(
    df: DataFrame, keys: Sequence[str], log2_entries: int = 14
) -> DataFrame:
    """Build a Theta ``sketch`` of the distinct ``mmsi`` values per key.

    Estimates are exact up to ``2 ** log2_entries`` ids and within about 2% beyond that. Theta sketches depend only
    on the set of ids, so duplicates, row order and partitioning do not affect the estimate.
    """
    return df.groupBy(*keys).agg(theta_sketch_agg("mmsi", log2_entries).alias("sketch"))


def estimate_distinct_vessels(
    sketches: DataFrame, keys: Sequence[str], log2_entries: int = 14
) -> DataFrame:
    """Estimate the number of distinct ``vessels`` per key by merging sketches of any finer grain."""
    merged_sketch = theta_union_agg("sketch", log2_entries)
    return sketches.groupBy(*keys).agg(
        theta_sketch_estimate(merged_sketch).alias("vessels")
    )


def compute_speed_quantiles(steps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute ``SPEED_QUANTILES`` of reported and implied speed per ship type, with rank error ``1 / accuracy``."""
    speeds = steps.select(
        normalize_ship_type("ship_type").alias("ship_type"),
        col("sog").alias("reported"),
        col("implied_speed_knots").alias("implied"),
    )
    quantiles = percentile_approx("knots", list(SPEED_QUANTILES.values()), accuracy)
    return (
        speeds.unpivot("ship_type", ["reported", "implied"], "speed_kind", "knots")
        .dropna(subset=["knots"])
        .groupBy("ship_type", "speed_kind")
        .agg(count("*").alias("value_count"), quantiles.alias("quantiles"))
        .withColumns(
            {
                name: col("quantiles")[index]
                for index, name in enumerate(SPEED_QUANTILES)
            }
        )
        .drop("quantiles")
    )
