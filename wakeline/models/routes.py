"""Find typical routes by clustering passages through the area on their start and end positions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from wakeline.operators.grid import with_plane_position
from wakeline.operators.ordering import collapse_runs
from wakeline.settings import Circle, TrackRules
from wakeline.sources.scratch import materialize

ENDPOINT_COLUMNS = ("start_x_km", "start_y_km", "end_x_km", "end_y_km")

_SEED = 17


def passages(
    tracks: DataFrame,
    origin: Circle = Circle(),
    rules: TrackRules = TrackRules(),
    min_points: int = 5,
) -> DataFrame:
    """Return each continuous run of at least ``min_points``, with ``run_start`` and local-plane ``ENDPOINT_COLUMNS``."""
    point = struct("report_time", "x_km", "y_km")
    aggs = {"start": (F.min, point), "end": (F.max, point), "points": (F.sum, 1)}
    runs = collapse_runs(
        with_plane_position(tracks, origin),
        ["mmsi"],
        "report_time",
        rules.max_gap_seconds,
        aggs,
    )
    valid_runs = runs.filter(col("points") >= min_points)
    endpoints = valid_runs.select(
        "mmsi", "start_time", "start.x_km", "start.y_km", "end.x_km", "end.y_km"
    )
    return endpoints.toDF("mmsi", "run_start", *ENDPOINT_COLUMNS)


def cluster_routes(runs: DataFrame, max_clusters: int = 12) -> DataFrame:
    """Add a k-means ``cluster_id`` to the output of :func:`passages`, using at most ``max_clusters`` clusters."""
    runs = materialize(runs)
    num_clusters = min(max_clusters, runs.select(*ENDPOINT_COLUMNS).distinct().count())
    if num_clusters < 2:
        return runs.withColumn("cluster_id", lit(0))
    vectors = VectorAssembler(
        inputCols=list(ENDPOINT_COLUMNS), outputCol="features"
    ).transform(runs)
    model = KMeans(k=num_clusters, predictionCol="cluster_id", seed=_SEED, tol=0.1).fit(
        vectors
    )
    return model.transform(vectors).drop("features")
