"""Queries for customer dimension history and sales restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.history import audit_restatements, build_customer_history
from tillroll.queries import sql
from tillroll.schemas import CUSTOMERS
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import line_feed, store_lines


def customer_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history, with line counts and total sales per version."""
    return build_customer_history(
        store_lines(spark, data_dir), new_scratch_path(spark, "history")
    )


CUSTOMER_DIMENSION_HISTORY_SQL = f"""
WITH days AS (
    SELECT customer_id, {sql.parse_date("order_date")} AS day,
        COUNT(*) AS n, {sql.total("sales")} AS total,
        arg_max(struct_pack({", ".join(CUSTOMERS.attributes)}), row_id) AS held
    FROM store_lines WHERE customer_id IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2
), starts AS (
    FROM days QUALIFY held IS DISTINCT FROM LAG(held) OVER (PARTITION BY customer_id ORDER BY day)
), versions AS (
    SELECT customer_id, ROW_NUMBER() OVER by_day AS version_no, day AS valid_from,
        LEAD(day) OVER by_day AS valid_to, held.*
    FROM starts WINDOW by_day AS (PARTITION BY customer_id ORDER BY day)
)
SELECT v.*, CAST(SUM(n) AS BIGINT) AS n_lines, {sql.double("SUM(total)")} AS total_sales
FROM versions AS v JOIN days AS d
    ON v.customer_id = d.customer_id AND day >= valid_from AND (day < valid_to) IS NOT FALSE
GROUP BY ALL
"""


def sales_restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly line counts and sales before and after each feed delivery that restates them."""
    lines = store_lines(spark, data_dir)
    feed = line_feed(spark, data_dir)
    return audit_restatements(lines, feed, new_scratch_path(spark, "restatements"))


SALES_RESTATEMENT_AUDIT_SQL = f"""
WITH states AS (
    SELECT delivery, is_after, order_date, sales
    FROM (SELECT DISTINCT delivery_no AS delivery FROM line_feed),
        (VALUES (FALSE), (TRUE)) AS sides(is_after),
        (SELECT delivery_no, sent_at, message_id, {sql.fact_columns()}
         FROM (FROM store_lines UNION ALL BY NAME FROM line_feed))
    WHERE row_id IS NOT NULL
        AND (delivery_no IS NULL OR delivery_no < delivery OR is_after AND delivery_no = delivery)
    QUALIFY 1 = ROW_NUMBER() OVER (
        PARTITION BY delivery, is_after, row_id ORDER BY sent_at DESC NULLS LAST, message_id DESC)
)
SELECT delivery AS delivery_no,
    CAST(year(order_date) AS INT) AS order_year, CAST(month(order_date) AS INT) AS order_month,
    COUNT(*) FILTER (NOT is_after) AS lines_before, COUNT(*) FILTER (is_after) AS lines_after,
    COALESCE({sql.double(sql.total("sales") + " FILTER (NOT is_after)")}, 0) AS sales_before,
    COALESCE({sql.double(sql.total("sales") + " FILTER (is_after)")}, 0) AS sales_after
FROM states GROUP BY 1, 2, 3 HAVING lines_before <> lines_after OR sales_before <> sales_after
"""
