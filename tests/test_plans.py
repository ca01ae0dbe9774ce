"""Tests for physical plan properties that affect performance on large tables."""

from __future__ import annotations

import re

import pytest

from tests.helpers import explain_plan, settings
from tillroll.queries import all_queries

QUERIES = all_queries()


@pytest.fixture
def plan(spark, typical_data):
    """Return a function that explains a query with automatic broadcast joins disabled."""

    def explain(name: str, mode: str = "simple") -> str:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return explain_plan(QUERIES[name](spark, typical_data), mode)

    return explain


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("lines_in_region", "EqualTo(region,West)"),
        ("lines_in_category", "EqualTo(category,Technology)"),
        ("lines_in_state", "EqualTo(state,Texas)"),
        ("high_sales_lines", "GreaterThan(sales,500.0)"),
        ("high_value_lines", "GreaterThan(profit,250.0)"),
        ("discounted_lines", "GreaterThan(discount,0.0)"),
        ("loss_lines", "LessThan(profit,0.0)"),
        ("invalid_sales_lines", "LessThanOrEqual(sales,0.0)"),
        ("high_rated_count", "GreaterThan(rating,4.5)"),
    ],
)
def test_filters_are_pushed_down(plan, name, pushed):
    assert pushed in plan(name, "formatted")


@pytest.mark.parametrize(
    "name, widest",
    [
        ("total_records", 0),
        ("regions_over_count", 1),
        ("sales_by_category", 2),
        ("monthly_sales", 2),
        ("top_customers", 2),
        ("single_order_customers", 2),
        ("customer_max_lines", 3),
        ("customer_scorecard", 3),
        ("customer_line_sequence", 5),
    ],
)
def test_scans_prune_unused_columns(plan, name, widest):
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan(name, "formatted"))
    assert max(schema.count(":") for schema in read_schemas) == widest


@pytest.mark.parametrize(
    "name",
    [
        "top_lines",
        "top_products",
        "bottom_customers",
        "sales_preview",
        "catalog_head_tail",
    ],
)
def test_top_k_queries_avoid_global_sort(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "customer_leaderboard",
        "customer_line_sequence",
        "customer_order_history",
        "customer_sales_concentration",
        "lines_by_sales_desc",
        "yearly_customer_rank_moves",
    ],
)
def test_ranks_and_running_totals_stay_parallel_and_in_the_jvm(plan, name):
    assert not re.search("SinglePartition|Python|Cartesian|NestedLoop", plan(name))


def test_customer_dimension_has_no_broadcast_hint(plan):
    assert "Broadcast" not in plan("customer_max_sale")
