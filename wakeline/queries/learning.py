"""Model training and inference queries. Holdout metrics are logged and stored."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.models import anomalies, forecast, lanes, routes
from wakeline.models.forest import accuracy
from wakeline.models.scores import record_scores
from wakeline.models.ship_types import predict_ship_types
from wakeline.models.verdicts import predict_verdicts
from wakeline.operators import cleaning
from wakeline.queries.inputs import load_feed_points, position_reports
from wakeline.schemas import REPORT_KEY
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import read_table

# Time-based split: models that predict future events train on the study's first three weeks and are tested on the rest.
TRAINING_CUTOFF = datetime(2021, 12, 22, tzinfo=UTC)


def ship_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's declared ship type and the type predicted from its movement."""
    predictions = materialize(
        predict_ship_types(
            materialize(load_feed_points(spark, data_dir, "sog", "cog", "ship_type"))
        )
    )
    record_scores(
        "ship_type_classifier", accuracy(predictions, "declared_type", "predicted_type")
    )
    return predictions


def incident_verdict_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a verdict for each notice filed since the training cutoff."""
    notices = read_table(spark, data_dir, "incident_notices")
    predictions = materialize(
        predict_verdicts(
            notices, load_feed_points(spark, data_dir, "sog"), TRAINING_CUTOFF
        )
    )
    record_scores(
        "incident_verdict_classifier",
        accuracy(predictions, "verdict", "predicted_verdict"),
    )
    return predictions


def position_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual positions five to ten minutes after each moving report since the training cutoff."""
    forecasts = forecast.forecast_positions(
        cleaning.clean_tracks(position_reports(spark, data_dir)), TRAINING_CUTOFF
    )
    record_scores("position_forecast", forecast.forecast_error(forecasts))
    return forecasts.drop("latitude", "longitude")


def voyage_route_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the passages through the study area into twelve routes."""
    return routes.cluster_routes(
        routes.passages(cleaning.clean_tracks(position_reports(spark, data_dir)))
    )


def track_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each voyage in the feed by how anomalous its speeds and courses are for the location and ship type."""
    tracks = cleaning.build_moving_tracks(position_reports(spark, data_dir)).select(
        *REPORT_KEY, "sog", "cog", "ship_type"
    )
    return anomalies.score_voyages(materialize(tracks))


def shipping_lane_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract shipping lanes from the full feed, with centre lines, widths and junctions."""
    return lanes.extract_lanes(
        cleaning.build_moving_tracks(position_reports(spark, data_dir))
    )
