"""Profiling queries and aggregate reports on the flat sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import cast_decimals_to_double
from tillroll.jobs.reports import (
    CASE_INSENSITIVE_GROUPS,
    write_case_insensitive_reports,
    write_sales_reports,
)
from tillroll.operators.profile import table_overview
from tillroll.plans import sales
from tillroll.queries import sql
from tillroll.schemas import SALES_LINES
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import read_table, store_lines


def _total_sql(group_column: str, measure: str = "sales") -> str:
    return f"""
        SELECT {group_column}, {sql.cents(sql.total(measure))} AS total_{measure}
        FROM store_lines GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST"""


def _average_sql(group_column: str, measure: str) -> str:
    return f"""
        SELECT {group_column}, {sql.mean_cents(measure)} AS average_{measure}
        FROM store_lines GROUP BY 1"""


def sales_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored table's column names and types, with row and column counts."""
    overview = table_overview(read_table(spark, data_dir, "store_lines")).drop(
        "nullable"
    )
    return overview.withColumnsRenamed(
        {"n_rows": "total_records", "n_columns": "total_columns"}
    )


SALES_TABLE_OVERVIEW_SQL = " UNION ALL ".join(
    f"""SELECT {position} AS column_position, '{field.name}' AS column_name,
        '{field.dataType.simpleString()}' AS data_type,
        COUNT(*) AS total_records, {len(SALES_LINES)} AS total_columns FROM store_lines"""
    for position, field in enumerate(SALES_LINES, 1)
)


def distinct_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct regions, including spelling variants."""
    return sales.distinct_regions(store_lines(spark, data_dir))


DISTINCT_REGIONS_SQL = "SELECT DISTINCT region FROM store_lines"


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct categories, including spelling variants."""
    return sales.distinct_categories(store_lines(spark, data_dir))


DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM store_lines"


def distinct_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct customer segments, including spelling variants."""
    return sales.distinct_segments(store_lines(spark, data_dir))


DISTINCT_SEGMENTS_SQL = "SELECT DISTINCT segment FROM store_lines"


def distinct_sales_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of distinct regions, categories and segments."""
    return sales.distinct_labels(store_lines(spark, data_dir))


DISTINCT_SALES_LABELS_SQL = """
SELECT 'region' AS column_name, region AS label FROM store_lines
UNION SELECT 'category', category FROM store_lines
UNION SELECT 'segment', segment FROM store_lines
"""


def order_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest order dates."""
    return sales.order_date_range(store_lines(spark, data_dir))


ORDER_DATE_RANGE_SQL = f"""
SELECT MIN(ordered) AS first_order, MAX(ordered) AS last_order
FROM (SELECT {sql.parse_date("order_date")} AS ordered FROM store_lines)
"""


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per category, highest first."""
    return cast_decimals_to_double(
        sales.sales_by_category(store_lines(spark, data_dir))
    )


SALES_BY_CATEGORY_SQL = _total_sql("category")


def profit_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total profit per category, highest first."""
    return cast_decimals_to_double(
        sales.profit_by_category(store_lines(spark, data_dir))
    )


PROFIT_BY_CATEGORY_SQL = _total_sql("category", "profit")


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per region, highest first."""
    return cast_decimals_to_double(sales.sales_by_region(store_lines(spark, data_dir)))


SALES_BY_REGION_SQL = _total_sql("region")


def quantity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per category, net of refunds, highest first."""
    return sales.quantity_by_category(store_lines(spark, data_dir))


QUANTITY_BY_CATEGORY_SQL = """
SELECT category, CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM store_lines GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST
"""


def avg_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average order line sales per category."""
    return cast_decimals_to_double(
        sales.avg_sales_by_category(store_lines(spark, data_dir))
    )


AVG_SALES_BY_CATEGORY_SQL = _average_sql("category", "sales")


def avg_profit_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average order line profit per region."""
    return cast_decimals_to_double(
        sales.avg_profit_by_region(store_lines(spark, data_dir))
    )


AVG_PROFIT_BY_REGION_SQL = _average_sql("region", "profit")


def avg_discount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order line discount per category."""
    return cast_decimals_to_double(
        sales.avg_discount_by_category(store_lines(spark, data_dir))
    )


AVG_DISCOUNT_BY_CATEGORY_SQL = _average_sql("category", "discount")


def categories_over_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories with total sales above 650,000."""
    return cast_decimals_to_double(
        sales.categories_over_sales(store_lines(spark, data_dir))
    )


CATEGORIES_OVER_SALES_SQL = f"""
SELECT category, {sql.cents(sql.total("sales"))} AS total_sales
FROM store_lines GROUP BY 1 HAVING {sql.total("sales")} > 650000
"""


def regions_over_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regions with more than 1,100 order lines."""
    return sales.regions_over_count(store_lines(spark, data_dir))


REGIONS_OVER_COUNT_SQL = """
SELECT region, COUNT(*) AS orders_count FROM store_lines GROUP BY 1 HAVING orders_count > 1100
"""


def top_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customer names by sales. Customers with the same name are grouped together."""
    return cast_decimals_to_double(
        sales.top_customer_names(store_lines(spark, data_dir))
    )


TOP_CUSTOMER_NAMES_SQL = f"{_total_sql('customer_name')} LIMIT 10"


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product names by sales."""
    return cast_decimals_to_double(sales.top_products(store_lines(spark, data_dir)))


TOP_PRODUCTS_SQL = f"{_total_sql('product_name')} LIMIT 10"


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states by sales."""
    return cast_decimals_to_double(sales.top_states(store_lines(spark, data_dir)))


TOP_STATES_SQL = f"{_total_sql('state')} LIMIT 10"


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories by sales."""
    return cast_decimals_to_double(sales.top_categories(store_lines(spark, data_dir)))


TOP_CATEGORIES_SQL = f"{_total_sql('category')} LIMIT 5"


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per month in chronological order."""
    return cast_decimals_to_double(sales.monthly_sales(store_lines(spark, data_dir)))


MONTHLY_SALES_SQL = f"""
SELECT CAST(year(order_date) AS INT) AS order_year, CAST(month(order_date) AS INT) AS order_month,
    {sql.cents(sql.total("sales"))} AS monthly_sales
FROM (SELECT {sql.fact_columns()} FROM store_lines)
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct order counts, sales and profit for the top ten customer names by sales."""
    return cast_decimals_to_double(
        sales.customer_scorecard(store_lines(spark, data_dir))
    )


CUSTOMER_SCORECARD_SQL = f"""
SELECT customer_name, COUNT(DISTINCT order_id) AS total_orders,
    {sql.cents(sql.total("sales"))} AS total_sales,
    {sql.cents(sql.total("profit"))} AS total_profit
FROM store_lines GROUP BY 1 ORDER BY 3 DESC NULLS LAST, 1 NULLS FIRST LIMIT 10
"""


def customer_name_totals_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per customer name, ignoring case and accents."""
    return cast_decimals_to_double(
        sales.customer_name_totals_folded(store_lines(spark, data_dir))
    )


CUSTOMER_NAME_TOTALS_FOLDED_SQL = f"""
SELECT MIN(customer_name) AS customer_name, COUNT(DISTINCT customer_name) AS n_spellings,
    COUNT(*) AS n_lines, {sql.cents(sql.total("sales"))} AS total_sales
FROM store_lines AS l GROUP BY {sql.folded("l.customer_name")}
"""


def case_blind_sales_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the case- and accent-insensitive filtering and aggregation job end to end."""
    return write_case_insensitive_reports(
        store_lines(spark, data_dir), new_scratch_path(spark, "reports")
    )


_METRICS = f"""COUNT(*) AS n_lines, {sql.cents(sql.total("sales"))} AS total_sales,
    {sql.cents(sql.total("profit"))} AS total_profit FROM store_lines"""

CASE_BLIND_SALES_RUN_SQL = " UNION ALL ".join(
    [
        f"SELECT '{name}' AS report, MIN({name}) AS label, {_METRICS} GROUP BY {sql.folded(name)}"
        for name in CASE_INSENSITIVE_GROUPS
    ]
    + [
        f"SELECT '{report}', NULL, {_METRICS} WHERE {sql.folded(name)} = {condition}"
        for report, name, condition in [
            ("west", "region", "'WEST'"),
            ("technology", "category", "'TECHNOLOGY'"),
            ("texas", "state", "'TEXAS'"),
            ("discounted_furniture", "category", "'FURNITURE' AND discount > 0"),
            ("high_value_west", "region", "'WEST' AND sales > 1500 AND profit > 250"),
        ]
    ]
)


def discount_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return losses and margin per category and discount, with subtotals and a grand total."""
    return cast_decimals_to_double(
        sales.discount_loss_report(store_lines(spark, data_dir))
    )


DISCOUNT_LOSS_REPORT_SQL = f"""
SELECT ['detail', 'category', 'all'][GROUPING(category) + GROUPING(step) + 1] AS total_level,
    category, {sql.double("step")} AS discount,
    COUNT(*) AS n_lines, COUNT(*) FILTER (profit < 0) AS loss_lines,
    {sql.double(sql.total("sales"))} AS total_sales,
    {sql.double(sql.total("profit"))} AS total_profit,
    total_profit / NULLIF(total_sales, 0) AS margin
FROM (SELECT category, {sql.amount("discount")} AS step, sales, profit FROM store_lines)
GROUP BY ROLLUP (category, step) HAVING COUNT(*) > 0
"""


def sales_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reporting job end to end: write fifteen reports and return the ten summary reports."""
    lines = read_table(spark, data_dir, "store_lines")
    return write_sales_reports(lines, new_scratch_path(spark, "reports"))


SALES_REPORT_RUN_SQL = " UNION ALL ".join(
    f"""SELECT '{report}' AS report, label, CAST(figure AS DOUBLE) AS report_value
    FROM ({statement}) AS r(label, figure)"""
    for report, statement in {
        "sales_by_category": SALES_BY_CATEGORY_SQL,
        "profit_by_category": PROFIT_BY_CATEGORY_SQL,
        "quantity_by_category": QUANTITY_BY_CATEGORY_SQL,
        "sales_by_region": SALES_BY_REGION_SQL,
        "avg_sales_by_category": AVG_SALES_BY_CATEGORY_SQL,
        "avg_discount_by_category": AVG_DISCOUNT_BY_CATEGORY_SQL,
        "avg_profit_by_region": AVG_PROFIT_BY_REGION_SQL,
        "top_customer_names": TOP_CUSTOMER_NAMES_SQL,
        "top_states": TOP_STATES_SQL,
        "top_categories": TOP_CATEGORIES_SQL,
    }.items()
)
