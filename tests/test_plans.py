"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from lakesmelt.operators.joins import lookup_join
from lakesmelt.queries.registry import all_queries
from tests.comparison import physical_plan


@pytest.fixture
def plan_of(spark, small_dir):
    return lambda name: physical_plan(all_queries()[name].run(spark, small_dir))


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def extract_plan_details(plan, label):
    return " ".join(re.findall(rf"^{label}: (.*)", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("order_total", 0),
        ("geometry_decode", 0),
        ("csv_file_validation", 0),
        ("denormalise_left_join", 0),
        ("group_summary", 1),
        ("forecast_join_audit", 1),
        ("forecast_rolling_rain", 2),
        ("forecast_hourly_daily_check", 2),
    ],
)
def test_number_of_shuffles(plan_of, name, count):
    assert count_shuffles(plan_of(name)) == count


def test_customer_key_filters_are_pushed_down(plan_of):
    pushed_filters = extract_plan_details(plan_of("group_summary"), "PushedFilters")
    assert all(
        f"IsNotNull({name})" in pushed_filters for name in ("id", "name", "email")
    )


def test_parameter_filter_is_pushed_down(plan_of):
    assert "StringEndsWith(source_file,.rain_h.csv)" in extract_plan_details(
        plan_of("forecast_rolling_rain"), "PushedFilters"
    )


def test_unused_columns_are_pruned(plan_of):
    plan = plan_of("forecast_heavy_points_approx")
    assert (
        extract_plan_details(plan, "ReadSchema")
        == "struct<point_id:bigint,point_type_id:bigint>"
    )


def test_partial_aggregation_and_rank_limit_run_before_shuffles(plan_of):
    plan = plan_of("forecast_daily_extremes")
    assert "partial_max(struct(issued_at" in plan
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    "name", ["order_total", "order_value_by_country", "run_event_reconciliation"]
)
def test_json_is_parsed_in_single_plan_node(plan_of, name):
    assert sum("from_json" in line for line in plan_of(name).splitlines()) == 1


def test_broadcast_decision_uses_uncompressed_dimension_size(spark, tmp_path):
    spark.range(5000).selectExpr("id", "repeat('x', 10000) AS note").write.mode(
        "append"
    ).parquet(str(tmp_path))
    joined_df = lookup_join(
        spark.range(10**6), spark.read.parquet(str(tmp_path)), ["id"]
    )
    assert "Broadcast" not in physical_plan(joined_df)
