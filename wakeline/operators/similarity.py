"""Route similarity search using MinHash locality-sensitive hashing (LSH)."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    transform,
    xxhash64,
)

from wakeline.functions.plane import to_plane_km
from wakeline.operators.joins import lookup_join, sharded_join, add_column_suffix
from wakeline.schemas import VESSEL_PAIR_KEY
from wakeline.settings import Circle
from wakeline.sources.scratch import materialize

# Exceeds the number of 1 km grid squares from pole to pole, so a square's x and y indices pack into a single id.
_SQUARES_PER_COLUMN = 1 << 16
# A band matches with probability similarity ** _HASHES_PER_BAND, so routes that only cross rarely become candidates.
_HASHES_PER_BAND = 4


def build_footprints(tracks: DataFrame, origin: Circle = Circle()) -> DataFrame:
    """Collect the distinct 1 km grid ``squares`` each vessel visited. The array size is bounded by the area."""
    position = to_plane_km(origin)
    square_id = floor(position.x) * _SQUARES_PER_COLUMN + floor(position.y)
    visits = tracks.select("mmsi", square_id.alias("square")).distinct()
    return visits.groupBy("mmsi").agg(collect_list("square").alias("squares"))


def find_similar_routes(
    tracks: DataFrame,
    origin: Circle = Circle(),
    min_similarity: float = 0.5,
    min_squares: int = 10,
    miss_rate: float = 0.01,
) -> DataFrame:
    """Find vessel pairs whose footprints have a Jaccard ``similarity`` of at least ``min_similarity``.

    Footprints smaller than ``min_squares`` are ignored. Candidates must match on a MinHash band, so sharing a
    high-traffic square is not enough to pair two vessels. Exact similarity is then computed for each candidate.
    The false negative rate is at most ``miss_rate`` at the threshold, and much lower for more similar pairs.
    """
    if not (0 < min_similarity < 1 and 0 < miss_rate < 1):
        raise ValueError(
            "min_similarity and miss_rate must lie strictly between 0 and 1"
        )
    footprints = materialize(
        build_footprints(tracks, origin).filter(size("squares") >= min_squares)
    )
    pairs = _find_lsh_candidates(footprints, min_similarity, miss_rate)
    squares = footprints.select(explode("squares"))
    for side in "ab":
        pairs = lookup_join(
            pairs,
            add_column_suffix(footprints, side),
            [f"mmsi_{side}"],
            entries=squares,
        )
    similarity = col("shared") / (size("squares_a") + size("squares_b") - col("shared"))
    return (
        pairs.withColumn("shared", size(array_intersect("squares_a", "squares_b")))
        .select(*VESSEL_PAIR_KEY, similarity.alias("similarity"))
        .filter(col("similarity") >= min_similarity)
    )


def _find_lsh_candidates(
    footprints: DataFrame, min_similarity: float, miss_rate: float
) -> DataFrame:
    """Materialize the vessel pairs that share an LSH bucket and whose footprint sizes allow ``min_similarity``."""
    num_bands = math.ceil(
        math.log(miss_rate) / math.log1p(-(min_similarity**_HASHES_PER_BAND))
    )

    def minhash(hash_index: int) -> Column:
        return array_min(
            transform(
                "squares", lambda square: xxhash64("band", lit(hash_index), square)
            )
        )

    bucket = xxhash64(*map(minhash, range(_HASHES_PER_BAND)))
    banded = footprints.withColumn("band", explode(sequence(lit(1), lit(num_bands))))
    buckets = materialize(
        banded.select("mmsi", size("squares").alias("size"), bucket.alias("bucket"))
    )
    size_filter = (
        least("size_a", "size_b") / greatest("size_a", "size_b") >= min_similarity
    )
    pairs = sharded_join(
        *(add_column_suffix(buckets, side, but=["bucket"]) for side in "ab"), ["bucket"]
    )
    return materialize(
        pairs.filter((col("mmsi_a") < col("mmsi_b")) & size_filter)
        .select(*VESSEL_PAIR_KEY)
        .distinct()
    )
