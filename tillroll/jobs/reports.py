"""Reporting and data quality audit jobs for the flat sales table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import with_optimizer_barrier
from tillroll.functions.dates import column_as_date
from tillroll.functions.money import exact_sum, round_to_cents, cast_decimals_to_double
from tillroll.functions.text import (
    BINARY_COLLATION,
    CASE_INSENSITIVE_COLLATION,
    with_collation,
)
from tillroll.operators.aggregates import summarize
from tillroll.operators.cleaning import require_columns
from tillroll.operators.joins import union_all
from tillroll.operators.profile import row_count
from tillroll.plans import extracts, quality, sales
from tillroll.schemas import SALES_LINES
from tillroll.session import run_concurrently
from tillroll.sources.scratch import checkpoint
from tillroll.sources.tables import write_outputs

CASE_INSENSITIVE_GROUPS = ("region", "category", "segment", "state", "product_name")
CASE_INSENSITIVE_FILTERS = {
    "west": extracts.lines_in_region,
    "technology": extracts.lines_in_category,
    "texas": extracts.lines_in_state,
    "discounted_furniture": extracts.discounted_lines,
    "high_value_west": extracts.high_value_lines,
}


def write_sales_reports(lines: DataFrame, output_folder: str) -> DataFrame:
    """Write each sales report to a Parquet table of the same name, overwriting any previous run.

    Returns the union of the ten written summary reports as `report, label, report_value`.
    """
    require_columns(lines.columns, SALES_LINES.fieldNames())
    lines_with_month = lines.withColumn(
        "month",
        with_optimizer_barrier(F.trunc(column_as_date(lines, "order_date"), "month")),
    )
    group_keys = ("category", "region", "state", "month")
    metrics, scorecard = run_concurrently(
        lines.sparkSession,
        [
            partial(checkpoint, sales.aggregate_metrics(lines_with_month, group_keys)),
            partial(checkpoint, sales.customer_scorecard(lines)),
        ],
    )
    categories, regions, states, months = (
        sales.SalesMetrics.rolled_up(metrics, key) for key in group_keys
    )
    trend = months.rows.selectExpr("month", "n_lines AS n_rows", "total_sales AS total")
    summary_reports = {
        "sales_by_category": categories.totals("sales"),
        "profit_by_category": categories.totals("profit"),
        "quantity_by_category": categories.totals("quantity"),
        "sales_by_region": regions.totals("sales"),
        "avg_sales_by_category": categories.averages("sales"),
        "avg_discount_by_category": categories.averages("discount"),
        "avg_profit_by_region": regions.averages("profit"),
        "top_customer_names": scorecard.select("customer_name", "total_sales"),
        "top_states": states.top(sales.TOP_STATES),
        "top_categories": categories.top(sales.TOP_CATEGORIES),
    }
    reports = {
        "top_products": sales.top_products(lines),
        "monthly_sales": sales.trend_report(trend).drop("n_lines"),
        "customer_scorecard": scorecard,
        "categories_over_sales": categories.over_sales(sales.CATEGORY_SALES_THRESHOLD),
        "regions_over_count": regions.over_count(sales.REGION_COUNT_THRESHOLD),
        **summary_reports,
    }
    tables = {name: cast_decimals_to_double(report) for name, report in reports.items()}
    outputs = write_outputs(output_folder, **tables)
    return union_all([_summary_rows(name, outputs[name]) for name in summary_reports])


def write_case_insensitive_reports(
    lines: DataFrame, output_folder: str, collation: str = CASE_INSENSITIVE_COLLATION
) -> DataFrame:
    """Overwrite five extracts and five grouped reports, ignoring case and accents in comparisons.

    Original spellings are preserved. Returns one row per group and one per extract as
    `report, label, n_lines, total_sales, total_profit`, all computed from the written tables.
    """
    require_columns(lines.columns, SALES_LINES.fieldNames())
    collated = with_collation(lines, collation)
    groups = checkpoint(
        cast_decimals_to_double(
            sales.collated_totals(lines, CASE_INSENSITIVE_GROUPS, collation)
        )
    )
    tables = {
        name: with_collation(filter_fn(collated), BINARY_COLLATION)
        for name, filter_fn in CASE_INSENSITIVE_FILTERS.items()
    }
    for name in CASE_INSENSITIVE_GROUPS:
        tables[name] = groups.filter(F.col("report") == name).orderBy(
            F.desc("total_sales"), "label"
        )
    outputs = write_outputs(output_folder, **tables)

    totals = {
        f"total_{name}": round_to_cents(exact_sum(name)).cast("double")
        for name in ("sales", "profit")
    }
    for name in CASE_INSENSITIVE_FILTERS:
        labels = {"report": F.lit(name), "label": F.lit(None).cast("string")}
        outputs[name] = summarize(
            outputs[name], [], **labels, n_lines=F.count("*"), **totals
        )
    return union_all(list(outputs.values()))


def audit_sales(lines: DataFrame, output_folder: str) -> DataFrame:
    """Write the repeated order ids, loss lines and invalid sales, and return one row of counts.

    Those three counts are computed from the written tables, so they always match the output.
    """
    require_columns(
        lines.columns, ["order_id", "customer_name", "product_name", "sales", "profit"]
    )
    findings = {
        "repeated_order_ids": quality.repeated_order_ids(lines),
        "loss_lines": quality.loss_lines(lines),
        "invalid_sales_lines": quality.invalid_sales_lines(lines),
    }
    outputs = write_outputs(
        output_folder, **findings, counts=quality.flag_counts(lines)
    )
    return outputs["counts"].select(
        "total_records",
        "missing_customer_name",
        "missing_product_name",
        *[row_count(outputs[name]).scalar().alias(name) for name in findings],
    )


def _summary_rows(name: str, report: DataFrame) -> DataFrame:
    label_column, value_column = report.columns
    return report.select(
        F.lit(name).alias("report"),
        F.col(label_column).alias("label"),
        F.col(value_column).cast("double").alias("report_value"),
    )
