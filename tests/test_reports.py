"""Tests for reports, using a dataset small enough to verify by hand."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, with_read_counter, rows
from tests.samples import create_dataframe, line, write_tables
from tillroll.jobs.reports import audit_sales, write_sales_reports
from tillroll.plans import customers, extracts, quality, sales, star
from tillroll.plans.views import create_views
from tillroll.sources.tables import store_lines

COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "customer_name",
    "city",
    "state",
    "sales",
)
LINES = [
    ("A1", "9/5/2016", "C1", "Ann", "Waco", "Alpha", 120.0),
    ("A1", "9/5/2016", "C1", "Ann", "Waco", "Alpha", 120.0),
    ("A2", "10/1/2016", "C1", "Ann", "Bend", "Omega", 60.0),
    ("B1", "1/1/2016", "C2", "Bo", "Reno", "Alpha", 200.0),
    ("B2", "6/1/2017", "C3", "Bo", "Reno", "Alpha", 150.0),
    ("D1", "6/2/2017", "C4", "Di", "Reno", "Alpha", 100.0),
    ("D1", "6/2/2017", "C4", "Di", "Reno", "Alpha", 50.0),
    ("E1", "bad", "C5", None, "Reno", "Alpha", 0.0),
]


@pytest.fixture(scope="module")
def lines(spark):
    return create_dataframe(
        spark, [line(n, **dict(zip(COLUMNS, row))) for n, row in enumerate(LINES, 1)]
    )


@pytest.fixture(scope="module")
def orders(lines):
    return star.build_order_lines(lines)


def values(df, column: str) -> list:
    return [row[column] for row in df.collect()]


def test_period_bounds_are_inclusive(lines, orders):
    assert sorted(values(extracts.lines_in_period(lines), "row_id")) == [1, 2, 3, 4, 5]
    typed_df = extracts.lines_in_period(orders, "2017-06-02", "2017-06-02")
    assert sorted(values(typed_df, "row_id")) == [6, 7]


def test_same_name_customers_are_grouped_by_name_but_distinct_by_id(lines, orders):
    by_name_df = sales.top_customer_names(lines)
    assert rows(by_name_df) == [("Bo", 350), ("Ann", 300), ("Di", 150), (None, 0)]
    single_order_df = customers.single_order_customers(
        orders, star.build_customers(lines)
    )
    assert_rows(
        single_order_df.select("customer_name"), [("Bo",), ("Bo",), ("Di",), (None,)]
    )


def test_dimension_takes_max_of_each_column_independently(lines):
    customer_df = star.build_customers(lines).filter("customer_id = 'C1'")
    assert rows(customer_df, "city", "state") == [("Waco", "Omega")]


def test_above_average_excludes_lines_equal_to_mean(orders):
    assert sorted(values(customers.above_average_lines(orders), "sales")) == [
        120,
        120,
        150,
        200,
    ]


def test_customer_max_lines_keeps_ties(orders):
    max_lines_df = customers.customer_max_lines(orders)
    assert sorted(values(max_lines_df, "order_id")) == [
        "A1",
        "A1",
        "B1",
        "B2",
        "D1",
        "E1",
    ]


def test_ties_share_a_rank_and_leave_a_gap(orders):
    assert values(customers.customer_ranks(orders), "sales_rank") == [1, 2, 3, 3, 5]
    assert sorted(values(customers.top_ranked_customers(orders), "sales_rank")) == [
        1,
        2,
        3,
        3,
    ]


def test_line_sequence_orders_by_parsed_date(orders):
    sequence_df = customers.customer_line_sequence(orders).filter("customer_id = 'C1'")
    assert_rows(
        sequence_df.select("order_id", "order_number"),
        [("A1", 1), ("A1", 2), ("A2", 3)],
    )


def test_unmatched_customers_are_unranked_but_included_in_average(spark, lines):
    unmatched_lines = [
        line(9, customer_id="C9", sales=500.0),
        line(10, customer_id=None, sales=400.0),
    ]
    orders_df = star.build_order_lines(
        lines.union(create_dataframe(spark, unmatched_lines))
    )
    customers_df = star.build_customers(lines)
    leaderboard_df = customers.customer_leaderboard(orders_df, customers_df)
    assert rows(leaderboard_df, "customer_id", "sales_rank")[:2] == [
        ("C1", 1),
        ("C2", 2),
    ]
    assert values(
        customers.top_customers(orders_df, customers_df, 3), "customer_id"
    ) == ["C1", "C2", "C3"]
    assert values(
        customers.bottom_customers(orders_df, customers_df, 2), "customer_id"
    ) == ["C5", "C3"]
    assert values(
        customers.above_average_customer_names(orders_df, customers_df), "customer_id"
    ) == ["C1"]


def test_thresholds_apply_before_rounding_and_top_k_sorts_after(spark):
    near_tie_df = create_dataframe(
        spark,
        [line(1, category="B", sales=100.004), line(2, category="A", sales=100.0)],
    )
    assert rows(sales.categories_over_sales(near_tie_df, above=100)) == [("B", 100)]
    assert rows(sales.top_categories(near_tie_df, k=1)) == [("A", 100)]


def test_region_threshold_applies_to_line_count(lines):
    assert rows(sales.regions_over_count(lines, above=7)) == [("West", 8)]
    assert rows(sales.regions_over_count(lines, above=8)) == []


def test_distinguishes_duplicate_lines_from_multi_line_orders(lines):
    assert_rows(quality.repeated_order_ids(lines), [("A1", 2), ("D1", 2)])
    assert rows(quality.double_entered_lines(lines)) == [(2, "A1", 120.0, 1, 2)]


def test_collation_makes_reports_ignore_case_and_accents(spark, tmp_path):
    region_variants = [
        line(n, region=region)
        for n, region in enumerate(["West", "WEST", "Wést", "East"])
    ]
    lines = store_lines(
        spark, write_tables(tmp_path, store_lines=region_variants), "UNICODE_CI_AI"
    )
    assert extracts.lines_in_region(lines).count() == 3
    assert values(sales.sales_by_region(lines), "total_sales") == [30, 10]
    assert rows(sales.monthly_sales(lines)) == [(2016, 3, 40)]


def test_views_support_raw_and_normalized_column_names(spark, lines):
    view_names = create_views(lines)
    try:
        yearly_sales_df = spark.sql(
            "SELECT year(`Order Date`), sum(Sales) FROM sales_export GROUP BY 1"
        )
        assert_rows(yearly_sales_df, [(2016, 500), (2017, 300), (None, 0)])
        join_clause = "order_lines JOIN customers USING (customer_id) JOIN products USING (product_id)"
        assert rows(
            spark.sql(f"SELECT count(*) FROM {join_clause} WHERE state = 'Omega'")
        ) == [(3,)]
    finally:
        for name in view_names:
            spark.catalog.dropTempView(name)


def test_report_job_writes_all_reports_and_overwrites_on_rerun(spark, lines, tmp_path):
    write_sales_reports(lines, str(tmp_path))
    summary_df = write_sales_reports(lines.filter("row_id < 5"), str(tmp_path))
    assert len(list(tmp_path.iterdir())) == 15
    assert summary_df.select("report").distinct().count() == 10
    assert rows(spark.read.parquet(f"{tmp_path}/top_states")) == [
        ("Alpha", 440),
        ("Omega", 60),
    ]
    scorecard_df = spark.read.parquet(f"{tmp_path}/customer_scorecard")
    assert rows(scorecard_df) == [("Ann", 2, 300, 3), ("Bo", 1, 200, 1)]


def test_sum_and_top_k_reports_are_written_in_descending_order(
    spark, typical_data, tmp_path
):
    write_sales_reports(store_lines(spark, typical_data), str(tmp_path))
    for report_dir in [*tmp_path.glob("[spq]*_by_*"), *tmp_path.glob("top_*")]:
        metric_values = pq.read_table(report_dir).column(1).to_pylist()
        assert len(metric_values) > 1 and metric_values == sorted(
            metric_values, reverse=True
        )


def test_report_job_scans_input_four_times(lines, tmp_path):
    instrumented_df, read_counter = with_read_counter(lines, "row_id")
    write_sales_reports(instrumented_df, str(tmp_path)).collect()
    assert read_counter.value == 4 * len(LINES)


def test_report_job_validates_schema_before_writing(lines, tmp_path):
    with pytest.raises(ValueError, match="ship_mode"):
        write_sales_reports(lines.drop("ship_mode"), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_audit_counts_match_written_rows(spark, lines, tmp_path):
    counts_df = audit_sales(
        lines.withColumn("profit", F.col("sales") - 100), str(tmp_path)
    )
    assert rows(counts_df) == [(8, 1, 0, 2, 3, 1)]
    assert sorted(values(spark.read.parquet(f"{tmp_path}/loss_lines"), "row_id")) == [
        3,
        7,
        8,
    ]
    assert values(spark.read.parquet(f"{tmp_path}/invalid_sales_lines"), "row_id") == [
        8
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/repeated_order_ids"), [("A1", 2), ("D1", 2)]
    )
