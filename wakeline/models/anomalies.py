"""Voyage anomaly scoring against the speeds and courses of other vessels in the same grid cell.

The baseline is a histogram per grid cell and ship type. Sparse histograms are smoothed towards the cell's histogram
for all vessels, which is in turn smoothed towards the ship type's global histogram. Each vessel has a total weight of
one vote per histogram. Scoring is leave-one-out, so a vessel's own repeated behaviour cannot make it look normal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    inline,
    lit,
    log,
    log2,
    struct,
    when,
)

from wakeline.functions.columns import record
from wakeline.functions.predicates import direction_or_null
from wakeline.functions.text import UNDEFINED_TYPE
from wakeline.operators.joins import lookup_join
from wakeline.operators.ordering import with_run_start
from wakeline.operators.vessels import get_declared_types
from wakeline.schemas import REPORT_KEY
from wakeline.settings import TrackRules
from wakeline.sources.scratch import materialize

# Number of bins for both course (30-degree sectors) and speed (each bin 45% wider than the previous one).
BINS = 12
_SPEED_CLASS_RATIO = 1.45

_CELL_COLUMNS = ("lat_cell", "lon_cell")
# Ordered from coarsest to finest; each level is the prior for the next, with a weight of _PRIOR_VOTES.
_GROUPING_LEVELS = (("ship_type",), _CELL_COLUMNS, (*_CELL_COLUMNS, "ship_type"))
_PRIOR_VOTES = 2.0


def count_observations(
    tracks: DataFrame, rules: TrackRules, cells_per_degree: int
) -> DataFrame:
    """Count each voyage's ``points`` by grid cell, ``aspect`` (speed or course) and ``bin`` (null if unknown)."""
    speed_bin = floor(log(_SPEED_CLASS_RATIO, 1 + col("sog")))
    aspects = array(
        record(
            aspect=lit("speed"),
            bin=when(speed_bin >= BINS, BINS - 1).otherwise(speed_bin),
        ),
        record(aspect=lit("course"), bin=floor(direction_or_null("cog") * BINS / 360)),
    )
    cell_indices = (
        floor(col(axis) * cells_per_degree) for axis in ("latitude", "longitude")
    )
    counts = (
        with_run_start(
            tracks.select(*REPORT_KEY, "sog", "cog"),
            ["mmsi"],
            "report_time",
            rules.max_gap_seconds,
        )
        .withColumns(dict(zip(_CELL_COLUMNS, cell_indices, strict=True)))
        .select("*", inline(aspects))
        .groupBy("mmsi", "run_start", *_CELL_COLUMNS, "aspect", "bin")
        .agg(count("*").alias("points"), F.max("report_time").alias("last_time"))
    )
    ship_types = materialize(get_declared_types(tracks).toDF("mmsi", "ship_type"))
    return lookup_join(counts, ship_types, ["mmsi"], "left").fillna(
        {"ship_type": UNDEFINED_TYPE}
    )


def _leave_one_out_votes(
    observations: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return other vessels' ``votes`` for each bin a vessel used, and their count (``voters``) in that histogram."""
    histogram_keys = [*group_keys, "aspect"]
    vessel_window = Window.partitionBy(*histogram_keys, "mmsi")
    votes = (
        observations.dropna(subset=["bin"])
        .groupBy(*histogram_keys, "mmsi", "bin")
        .agg(F.sum("points").alias("points"))
        .select(
            *histogram_keys,
            "mmsi",
            "bin",
            (col("points") / F.sum("points").over(vessel_window)).alias("vote")
        )
    )
    bin_totals = votes.groupBy(*histogram_keys, "bin").agg(F.sum("vote").alias("votes"))
    bin_totals = bin_totals.withColumn(
        "voters", F.sum("votes").over(Window.partitionBy(*histogram_keys))
    )
    joined = lookup_join(votes, materialize(bin_totals), [*histogram_keys, "bin"])
    return joined.withColumns(
        {"votes": col("votes") - col("vote"), "voters": col("voters") - 1}
    ).drop("vote")


def score_voyages(
    tracks: DataFrame, rules: TrackRules = TrackRules(), cells_per_degree: int = 10
) -> DataFrame:
    """Score each voyage in moving ``tracks`` by mean speed and course surprisal, in bits, and locate its peak.

    ``anomaly_score`` is the mean over both aspects. A score of 1 means other vessels fall in the same bins half the
    time, 3.6 matches a uniform distribution, and higher scores indicate deviation from local traffic. It is null
    for a voyage that reports neither speed nor course.
    """
    observations = materialize(count_observations(tracks, rules, cells_per_degree))
    scored = observations.withColumn("chance", lit(1 / BINS))
    for group_keys in _GROUPING_LEVELS:
        smoothed_probability = (col("votes") + _PRIOR_VOTES * col("chance")) / (
            col("voters") + _PRIOR_VOTES
        )
        peer_votes = materialize(_leave_one_out_votes(observations, group_keys))
        scored = lookup_join(
            scored, peer_votes, [*group_keys, "aspect", "mmsi", "bin"], "left"
        )
        scored = scored.withColumn("chance", smoothed_probability).drop(
            "votes", "voters"
        )

    surprisal = -log2("chance")

    def mean_surprisal(*aspects: str) -> Column:
        points = when(
            col("aspect").isin(*aspects) & surprisal.isNotNull(), col("points")
        )
        return F.round(F.sum(points * surprisal) / F.sum(points), 6)

    peak = F.max(
        when(
            surprisal.isNotNull(),
            struct(F.round(surprisal, 6), "last_time", "aspect", *_CELL_COLUMNS),
        )
    )
    return scored.groupBy("mmsi", col("run_start").alias("start_time")).agg(
        F.max("last_time").alias("end_time"),
        F.max("ship_type").alias("ship_type"),
        F.sum(when(col("aspect") == "speed", col("points"))).alias("points"),
        mean_surprisal("speed").alias("speed_score"),
        mean_surprisal("course").alias("course_score"),
        mean_surprisal("speed", "course").alias("anomaly_score"),
        peak["aspect"].alias("peak_aspect"),
        peak["last_time"].alias("peak_time"),
        ((peak["lat_cell"] + 0.5) / cells_per_degree).alias("peak_latitude"),
        ((peak["lon_cell"] + 0.5) / cells_per_degree).alias("peak_longitude"),
    )
