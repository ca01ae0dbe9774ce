"""Tests that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from tests.helpers import connect_duckdb, rows
from tillroll.plans import estimates as plans
from tillroll.queries import estimates


@pytest.fixture(params=["typical_data", "awkward_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_monthly_buyers_are_within_five_percent(spark, data_dir):
    exact_rows = run_duckdb_query(data_dir, estimates.EXACT_MONTHLY_BUYERS_SQL)
    expected = {row[:3]: row[3:] for row in exact_rows}
    actual = rows(estimates.approx_monthly_buyers(spark, data_dir))
    assert len(actual) == len(expected)
    for row in actual:
        n_lines, *exact_counts = expected[row[:3]]
        assert row[3] == n_lines
        assert row[4:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_monthly_buyers_stay_accurate_at_high_cardinality(spark):
    lines = spark.range(1_200_000).select(
        F.lit("West").alias("region"),
        F.make_date(F.lit(2016), F.col("id") % 12 + 1, F.lit(1)).alias("order_date"),
        F.floor(F.col("id") / 24).cast("string").alias("customer_id"),
        F.col("id").cast("string").alias("order_id"),
    )
    for row in rows(
        plans.approx_monthly_buyers(lines), "approx_customers", "approx_orders"
    ):
        assert row == pytest.approx((50_000, 100_000), rel=0.03)


def test_percentiles_are_observed_totals_within_rank_tolerance(spark, data_dir):
    totals = [
        total
        for (total,) in run_duckdb_query(data_dir, estimates.SORTED_CUSTOMER_TOTALS_SQL)
    ]
    actual = rows(estimates.approx_customer_total_percentiles(spark, data_dir))
    assert [row[0] for row in actual] == (list(plans.PERCENTILES) if totals else [])
    for percentile, total, n in actual:
        min_rank = bisect.bisect_left(totals, total) + 1
        max_rank = bisect.bisect_right(totals, total)
        tolerance = 0.001 * n + 1
        assert n == len(totals) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile * n / 100 <= max_rank + tolerance


def assert_frequent_items(actual: list[tuple], exact_counts: dict[str, int]) -> None:
    n = sum(exact_counts.values())
    assert {p for p, count in exact_counts.items() if count > 0.005 * n} <= {
        row[0] for row in actual
    }
    for product, estimate, total in actual:
        assert total == n and exact_counts[product] >= 0.004 * n
        assert abs(estimate - exact_counts[product]) <= 0.001 * n


def test_finds_all_frequent_products(spark, data_dir):
    actual = rows(estimates.approx_frequent_products(spark, data_dir))
    assert_frequent_items(
        actual, dict(run_duckdb_query(data_dir, estimates.LINES_PER_PRODUCT_SQL))
    )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.pmod(F.xxhash64("id"), 10_000)
    product = (
        F.when(bucket < 53, "above")
        .when(bucket < 91, "below")
        .when(bucket < 3400, "hot")
    )
    lines = spark.range(500_000).withColumn(
        "product_id", product.otherwise(F.hex("id"))
    )
    exact_counts = dict(rows(lines.groupBy("product_id").count()))
    assert_frequent_items(rows(plans.approx_frequent_products(lines)), exact_counts)
