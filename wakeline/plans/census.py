"""Persisted vessel sketches per watch area and day, used to estimate distinct vessel counts over any date range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from wakeline.functions.clock import utc_date
from wakeline.operators.cleaning import filter_valid_reports
from wakeline.operators.shapes import areas_to_circles, join_circles
from wakeline.operators.statistics import (
    ALL,
    estimate_distinct_vessels,
    build_vessel_sketches,
)
from wakeline.sources.tables import read_table_or_empty


class VesselCensus:
    """An append-only table of sketches. They merge by set union, so re-adding reports does not change the counts."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self._table = f"{store_dir}/census"

    def add(self, reports: DataFrame, watch_areas: DataFrame) -> None:
        """Append one sketch per area and UTC day, built from the valid ``reports``."""
        area_reports = join_circles(
            filter_valid_reports(reports), areas_to_circles(watch_areas)
        )
        dated_reports = area_reports.withColumn("report_date", utc_date("report_time"))
        build_vessel_sketches(dated_reports, ["area_id", "report_date"]).write.parquet(
            self._table, "append"
        )

    def estimates(self) -> DataFrame:
        """Estimate distinct ``vessels`` per area and ``report_day``, with an ``ALL`` days rollup per area."""
        sketches = read_table_or_empty(
            self.spark, self._table, "area_id bigint, report_date date, sketch binary"
        )
        report_day = explode(array(col("report_date").cast("string"), lit(ALL)))
        return estimate_distinct_vessels(
            sketches.withColumn("report_day", report_day), ["area_id", "report_day"]
        )
