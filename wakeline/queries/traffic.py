"""Voyages, stops, ports, zones and traffic statistics over the whole feed."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import cleaning, places, statistics, triage, voyages
from wakeline.operators.similarity import find_similar_routes
from wakeline.plans.census import VesselCensus
from wakeline.queries.inputs import load_feed_points, position_reports
from wakeline.sources.scratch import create_scratch_folder
from wakeline.sources.tables import read_table


def _load_hops(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    return voyages.with_hops(load_feed_points(spark, data_dir, *attributes))


def voyage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each vessel's track into voyages at long reporting gaps."""
    return voyages.segment_voyages(_load_hops(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps, during which encounters cannot be detected, and flag those that began at sea."""
    return places.find_reporting_gaps(
        _load_hops(spark, data_dir), read_table(spark, data_dir, "ports")
    )


def vessel_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which each vessel was stationary."""
    return voyages.stops(load_feed_points(spark, data_dir, "nav_status", "sog"))


def port_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vessel's port calls."""
    return places.find_port_calls(
        load_feed_points(spark, data_dir), read_table(spark, data_dir, "ports")
    )


def port_to_port_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the passages between ports and compute their median duration."""
    return places.aggregate_port_flows(port_calls(spark, data_dir))


def track_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each track to one position per minute boundary."""
    return voyages.resample(_load_hops(spark, data_dir))


def vessel_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tracked time, distance and maximum speed per vessel and day."""
    return voyages.aggregate_daily_activity(_load_hops(spark, data_dir, "sog"))


def traffic_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted traffic density at three resolutions."""
    return voyages.build_density_map(_load_hops(spark, data_dir))


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vessel's visits to regulated zones and count its reports above the speed limit."""
    return places.find_zone_visits(
        _load_hops(spark, data_dir, "sog"), read_table(spark, data_dir, "sea_zones")
    )


def passage_line_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the crossings of each passage line per day and direction."""
    return places.count_line_crossings(
        _load_hops(spark, data_dir), read_table(spark, data_dir, "passage_lines")
    )


def stopping_area_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stationary positions to find harbours and anchorages, where close proximity is expected."""
    return places.find_stopping_areas(load_feed_points(spark, data_dir, "sog"))


def rendezvous_at_sea(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which two vessels idled within 500 metres of each other outside any port."""
    return triage.find_rendezvous(
        _load_hops(spark, data_dir), read_table(spark, data_dir, "ports")
    )


def similar_route_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessel pairs whose routes largely overlap within the study area."""
    return find_similar_routes(cleaning.clean_tracks(position_reports(spark, data_dir)))


def approx_distinct_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a cardinality sketch per watch area and day, then estimate daily and overall distinct vessel counts."""
    census = VesselCensus(spark, create_scratch_folder(spark, "census"))
    census.add(
        position_reports(spark, data_dir), read_table(spark, data_dir, "watch_areas")
    )
    return census.estimates()


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reported and implied speed quantiles per ship type, for tuning the movement and jump thresholds."""
    return statistics.compute_speed_quantiles(
        cleaning.report_steps(position_reports(spark, data_dir), ("sog", "ship_type"))
    )
