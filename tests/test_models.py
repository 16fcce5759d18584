"""Test held-out model accuracy on the sample tables and correctness on small synthetic fleets with known results."""

from pyspark.sql.functions import col, lit, when

from tests.builders import CENTRE, at, feed, moved, to_records, report, to_sorted_tuples
from wakeline.models import anomalies, forecast, routes
from wakeline.models.forest import accuracy
from wakeline.models.scores import read_score_history
from wakeline.models.ship_types import predict_ship_types
from wakeline.models.verdicts import VERDICTS, predict_verdicts
from wakeline.operators.cleaning import clean_tracks
from wakeline.queries import learning
from wakeline.queries.inputs import load_feed_points
from wakeline.sources.tables import read_table


def make_straight_track(mmsi, start, end, depart=0, reports=40, **fields):
    """Generate a straight track between two points given in kilometres north and east of ``CENTRE``."""
    fractions = (step / (reports - 1) for step in range(reports))
    positions = (
        moved(CENTRE, *(1000 * (a + (b - a) * fraction) for a, b in zip(start, end)))
        for fraction in fractions
    )
    return [
        report(mmsi, depart + 120 * step, position, **fields)
        for step, position in enumerate(positions)
    ]


def test_ship_type_classifier_beats_majority_class_baseline(spark, data_root):
    predictions_df = learning.ship_type_classifier(spark, str(data_root / "sf0.1"))
    metrics = accuracy(predictions_df, "declared_type", "predicted_type").first()
    assert metrics.labelled >= 400 and metrics.accuracy >= metrics.commonest_share + 0.5
    assert predictions_df.where("predicted_type IS NULL").isEmpty()
    assert (
        read_score_history(spark, "ship_type_classifier").first().accuracy
        == metrics.accuracy
    )


def test_vessel_label_does_not_leak_into_its_own_prediction(spark):
    reports = make_straight_track(
        1, (0, 0), (9, 0), ship_type=" Tug"
    ) + make_straight_track(2, (0, 0), (0, 30), ship_type="CARGO", sog=15.0)
    reports += [
        report(3, second, ship_type=ship_type)
        for second, ship_type in enumerate(["Undefined", "undefined", "Tug"])
    ]
    *labelled, unlabelled = to_sorted_tuples(predict_ship_types(feed(spark, reports)))
    assert labelled == [(1, "tug", "cargo"), (2, "cargo", "tug")]
    assert unlabelled in [(3, None, "tug"), (3, None, "cargo")]


def test_single_label_is_predicted_for_all_other_vessels(spark):
    reports = [
        report(5, 0, ship_type="Tug"),
        *(report(mmsi, 0, ship_type="") for mmsi in range(4)),
    ]
    expected = [*((mmsi, None, "tug") for mmsi in range(4)), (5, "tug", None)]
    assert to_sorted_tuples(predict_ship_types(feed(spark, reports))) == expected


def test_verdict_classifier_beats_majority_class_baseline(spark, data_root):
    predictions_df = learning.incident_verdict_classifier(
        spark, str(data_root / "sf0.1")
    )
    metrics = accuracy(predictions_df, "verdict", "predicted_verdict").first()
    assert metrics.labelled >= 200 and metrics.accuracy >= metrics.commonest_share + 0.4
    assert (
        read_score_history(spark, "incident_verdict_classifier").first().accuracy
        == metrics.accuracy
    )


def test_held_out_verdicts_do_not_leak_into_predictions(spark, fleet_dir):
    notices_df = read_table(spark, fleet_dir, "incident_notices")
    points_df = load_feed_points(spark, fleet_dir, "sog")
    cutoff = at(200_000)
    is_before_cutoff = col("filed_at") < lit(cutoff)
    relabelled_df = notices_df.withColumn(
        "verdict", when(is_before_cutoff, col("verdict")).otherwise("artifact")
    )
    baseline, actual = (
        to_sorted_tuples(predict_verdicts(df, points_df, cutoff).drop("verdict"))
        for df in (notices_df, relabelled_df)
    )
    assert (
        baseline == actual
        and len(baseline) == notices_df.where(~is_before_cutoff).count()
    )
    assert {verdict for _, verdict in baseline} <= set(VERDICTS)


def test_forecast_error_is_small_relative_to_distance_travelled(spark, data_root):
    learning.position_forecast(spark, str(data_root / "sf0.01"))
    metrics = read_score_history(spark, "position_forecast").first()
    assert (
        metrics.forecasts >= 1000
        and metrics.median_miss_meters <= 0.1 * metrics.median_travel_meters
    )


def test_forecast_corrects_for_reported_speed_bias(spark):
    inflated_speed = 2 * (10_000 / 39 / 120) * 3600 / 1852
    reports = make_straight_track(1, (0, 0), (10, 0), sog=inflated_speed, cog=0.0)
    reports += make_straight_track(
        2, (0, 0), (0, -10), depart=50_000, sog=inflated_speed, cog=270.0
    )
    reports += [report(3, 50_000, cog=360.0), report(3, 50_600), report(3, 51_201)]
    forecasts_df = forecast.forecast_positions(
        clean_tracks(feed(spark, reports)), at(40_000)
    )
    assert forecast.forecast_error(forecasts_df).first().median_miss_meters < 1
    missing_course_df = forecasts_df.where("mmsi = 3")
    assert to_sorted_tuples(
        missing_course_df, "target_time", "predicted_latitude", "predicted_longitude"
    ) == [(50_600, *CENTRE)]


def test_route_clusters_explain_most_endpoint_variance(spark, data_root):
    clusters_pdf = learning.voyage_route_clusters(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    endpoints_pdf = clusters_pdf[list(routes.ENDPOINT_COLUMNS)]
    within_cluster_sse = (
        (
            (
                endpoints_pdf
                - endpoints_pdf.groupby(clusters_pdf.cluster_id).transform("mean")
            )
            ** 2
        )
        .to_numpy()
        .sum()
    )
    assert set(clusters_pdf.cluster_id) <= set(range(12))
    assert (
        within_cluster_sse
        <= 0.25 * ((endpoints_pdf - endpoints_pdf.mean()) ** 2).to_numpy().sum()
    )


def test_fewer_routes_than_clusters(spark):
    reports = (
        make_straight_track(1, (0, 0), (9, 0))
        + make_straight_track(2, (0, 0), (9, 0))
        + make_straight_track(3, (9, 0), (0, 0))
    )
    clustered_df = routes.cluster_routes(
        routes.passages(
            feed(spark, reports + make_straight_track(4, (0, 0), (1, 1), reports=4))
        )
    )
    (_, first), (_, second), (_, third) = to_sorted_tuples(
        clustered_df, "mmsi", "cluster_id"
    )
    assert first == second != third


def test_detects_course_and_speed_anomalies_regardless_of_frequency(spark):
    northbound = {
        "start": (0, 0),
        "end": (30, 0),
        "sog": 12.0,
        "cog": 5.0,
        "ship_type": "Cargo",
    }
    reports = [
        row for mmsi in range(20) for row in make_straight_track(mmsi, **northbound)
    ]
    reports += [
        row
        for day in range(25)
        for row in make_straight_track(
            50, **northbound | {"cog": 185.0, "depart": 86_400 * day}
        )
    ]
    reports += make_straight_track(
        60, **northbound | {"sog": 40.0}
    ) + make_straight_track(70, **northbound | {"sog": None, "cog": 360.0})
    scores = {
        row["mmsi"]: row
        for row in to_records(anomalies.score_voyages(feed(spark, reports)))
    }
    assert max(scores[mmsi]["anomaly_score"] for mmsi in range(20)) < 0.2
    assert (
        scores[50]["course_score"] > 6 > 0.2 > scores[50]["speed_score"]
        and scores[50]["peak_aspect"] == "course"
    )
    assert scores[60]["speed_score"] > 6 > 0.2 > scores[60]["course_score"]
    assert (scores[70]["points"], scores[70]["anomaly_score"]) == (40, None)
