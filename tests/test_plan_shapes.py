"""Verify the physical plans the search needs to scale. Automatic broadcasts are disabled to simulate large tables."""

import re

import pytest

from tests.comparison import assert_same_rows
from wakeline.operators import support
from wakeline.queries import encounters, incidents, nearness, search, tracks, traffic
from wakeline.queries.inputs import position_reports
from wakeline.sources import sizing
from wakeline.sources.scratch import materialize


@pytest.fixture
def plan_of(spark, fleet_dir, capsys):
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "5000",
    }

    def explain(query):
        query(spark, fleet_dir).explain()
        return capsys.readouterr().out

    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield explain
    for key in overrides:
        spark.conf.unset(key)


def test_period_and_bounding_box_filters_are_pushed_down(plan_of):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\], ReadSchema", plan_of(tracks.area_reports)
    )[1]
    assert (
        "LessThan(report_time" in pushed_filters
        and "GreaterThanOrEqual(latitude,54.39" in pushed_filters
    )
    assert "GreaterThanOrEqual(longitude,12.7" in pushed_filters


def test_position_only_query_prunes_attribute_columns(plan_of):
    schemas = re.findall(r"ReadSchema: (\S+)", plan_of(traffic.voyage_segments))
    assert schemas and not any(
        "string" in schema or "sog" in schema for schema in schemas
    )


def test_cleaning_shuffles_reports_once(plan_of):
    main_branch = plan_of(tracks.clean_tracks).split("FileScan")[0]
    assert main_branch.count("Exchange") == 1


def test_resampling_reuses_cleaning_shuffle(plan_of):
    assert plan_of(traffic.track_resampling).split("FileScan")[0].count("Exchange") == 1


@pytest.mark.parametrize("tasks", [16, 64])
def test_voyage_segmentation_repartitions_once_based_on_input_size(
    spark, fleet_dir, plan_of, monkeypatch, tasks
):
    monkeypatch.setattr(
        sizing,
        "TASK_BYTES",
        sizing.get_input_size_bytes(position_reports(spark, fleet_dir)) / tasks,
    )
    main_branch = plan_of(traffic.voyage_segments).split("FileScan")[0]
    assert re.findall(r"(\d+)\), (REPARTITION\w+)", main_branch) == [
        (str(tasks), "REPARTITION_BY_NUM")
    ]


def test_stop_detection_scales_partitions_without_changing_results(
    spark, fleet_dir, plan_of, monkeypatch
):
    expected = traffic.vessel_stops(spark, fleet_dir).toArrow()
    monkeypatch.setattr(
        sizing,
        "TASK_BYTES",
        sizing.get_input_size_bytes(position_reports(spark, fleet_dir)) / 32,
    )
    main_branch = plan_of(traffic.vessel_stops).split("FileScan")[0]
    assert re.findall(r"(\d+)\), (REPARTITION\w+)", main_branch) == [
        ("32", "REPARTITION_BY_NUM")
    ]
    assert_same_rows(traffic.vessel_stops(spark, fleet_dir), expected)


@pytest.mark.parametrize(
    "query", [traffic.vessel_stops, traffic.port_calls, traffic.voyage_segments]
)
def test_hourly_bucket_merge_scales_partitions_without_extra_shuffles(
    spark, fleet_dir, plan_of, monkeypatch, query
):
    expected = query(spark, fleet_dir).toArrow()
    shuffle_count = plan_of(query).count("Exchange")
    input_bytes = sizing.get_input_size_bytes(position_reports(spark, fleet_dir))
    monkeypatch.setattr(sizing, "TASK_BYTES", input_bytes / 24)
    monkeypatch.setattr(sizing, "SUMMARY_TASK_BYTES", input_bytes / 12)
    plan = plan_of(query)
    repartitions = re.findall(
        r"hashpartitioning\((\w+).*, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert set(repartitions) == {("FLOOR", "32"), ("mmsi", "16"), ("_lane", "16")}
    assert plan.count("Exchange") == shuffle_count
    assert_same_rows(query(spark, fleet_dir), expected)


def test_proximity_join_uses_single_equi_join(plan_of):
    plan = plan_of(search.proximity_join)
    assert (
        re.findall(r"\w*Join\b", plan) == ["SortMergeJoin"]
        and plan.count("Exchange") == 2
    )


def test_top_encounters_avoid_global_sort(plan_of, monkeypatch):
    monkeypatch.setattr(
        support, "materialize", lambda df: df.explain() or materialize(df)
    )
    plan = plan_of(encounters.top_supported_encounters)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "query",
    [
        encounters.threshold_sweep,
        incidents.incident_nearby_vessels,
        nearness.hull_clearance,
        traffic.port_calls,
        traffic.zone_visits,
    ],
)
def test_plan_has_no_cartesian_products_nested_loops_or_python_udfs(plan_of, query):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InArrow|InPandas", plan_of(query)
    )
