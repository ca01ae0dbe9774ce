"""Row-level filter and sort queries on the flat sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import extracts
from tillroll.queries import sql
from tillroll.sources.tables import store_lines


def _sorted_sql(order_by: str) -> str:
    return f"""
        SELECT *, ROW_NUMBER() OVER (ORDER BY {order_by}, row_id) AS sort_position
        FROM store_lines ORDER BY sort_position"""


def scan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows and columns of the sales table."""
    return store_lines(spark, data_dir)


SCAN_SALES_SQL = "SELECT * FROM store_lines"


def sales_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten order lines by row ID."""
    return extracts.sales_preview(store_lines(spark, data_dir))


SALES_PREVIEW_SQL = "SELECT * FROM store_lines ORDER BY row_id LIMIT 10"


def lines_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines in the West region."""
    return extracts.lines_in_region(store_lines(spark, data_dir))


LINES_IN_REGION_SQL = "SELECT * FROM store_lines WHERE region = 'West'"


def lines_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines in the Technology category."""
    return extracts.lines_in_category(store_lines(spark, data_dir))


LINES_IN_CATEGORY_SQL = "SELECT * FROM store_lines WHERE category = 'Technology'"


def lines_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines shipped to Texas."""
    return extracts.lines_in_state(store_lines(spark, data_dir))


LINES_IN_STATE_SQL = "SELECT * FROM store_lines WHERE state = 'Texas'"


def high_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with sales above 500."""
    return extracts.high_sales_lines(store_lines(spark, data_dir))


HIGH_SALES_LINES_SQL = "SELECT * FROM store_lines WHERE sales > 500"


def high_profit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with profit above 300."""
    return extracts.high_profit_lines(store_lines(spark, data_dir))


HIGH_PROFIT_LINES_SQL = "SELECT * FROM store_lines WHERE profit > 300"


def discounted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discounted order lines in the Furniture category."""
    return extracts.discounted_lines(store_lines(spark, data_dir))


DISCOUNTED_LINES_SQL = (
    "SELECT * FROM store_lines WHERE category = 'Furniture' AND discount > 0"
)


def lines_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with an order date from 2016-01-01 to 2017-06-01, inclusive."""
    return extracts.lines_in_period(store_lines(spark, data_dir))


LINES_IN_PERIOD_SQL = f"""
SELECT * FROM store_lines
WHERE {sql.parse_date("order_date")} BETWEEN DATE '2016-01-01' AND DATE '2017-06-01'
"""


def high_value_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines in the West region with sales above 1500 and profit above 250."""
    return extracts.high_value_lines(store_lines(spark, data_dir))


HIGH_VALUE_LINES_SQL = f"{LINES_IN_REGION_SQL} AND sales > 1500 AND profit > 250"


def lines_by_sales_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort order lines by sales descending and add their sort positions."""
    return extracts.lines_by_sales_desc(store_lines(spark, data_dir))


LINES_BY_SALES_DESC_SQL = _sorted_sql("sales DESC NULLS LAST")


def lines_by_profit_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort order lines by profit descending and add their sort positions."""
    return extracts.lines_by_profit_desc(store_lines(spark, data_dir))


LINES_BY_PROFIT_DESC_SQL = _sorted_sql("profit DESC NULLS LAST")


def lines_by_profit_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort order lines by profit ascending and add their sort positions."""
    return extracts.lines_by_profit_asc(store_lines(spark, data_dir))


LINES_BY_PROFIT_ASC_SQL = _sorted_sql("profit NULLS FIRST")


def top_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten order lines with the highest sales."""
    return extracts.top_lines(store_lines(spark, data_dir))


TOP_LINES_SQL = (
    "SELECT * FROM store_lines ORDER BY sales DESC NULLS LAST, row_id LIMIT 10"
)
