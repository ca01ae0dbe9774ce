"""Queries that run the streaming jobs until all available feed data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import cast_decimals_to_double
from tillroll.plans.star import build_customers
from tillroll.queries import sql
from tillroll.schemas import CUSTOMERS, ORDER_LINES
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import store_lines, table_path
from tillroll.streaming.feed import read_feed
from tillroll.streaming.ingest import OrderLineIngest
from tillroll.streaming.monitor import QualityMonitor
from tillroll.streaming.totals import CustomerLeaderboard, MonthlySales


def _read_line_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "line_feed"))


def _latest_versions_sql(source: str) -> str:
    return f"""(
        SELECT {sql.fact_columns()} FROM {source} WHERE row_id IS NOT NULL
        QUALIFY 1 = ROW_NUMBER() OVER (
            PARTITION BY row_id ORDER BY sent_at DESC NULLS LAST, message_id DESC))"""


def stream_order_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid feed messages as deduplicated, typed rows."""
    return OrderLineIngest(spark, new_scratch_path(spark, "ingest")).catch_up(
        _read_line_feed(spark, data_dir)
    )


STREAM_ORDER_LINES_INGEST_SQL = f"""
SELECT DISTINCT message_id, {sql.fact_columns()}
FROM line_feed WHERE NOT {sql.violates_constraints(ORDER_LINES)}
"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and data quality issues by date sent."""
    return QualityMonitor(spark, new_scratch_path(spark, "monitor")).catch_up(
        _read_line_feed(spark, data_dir)
    )


STREAM_QUALITY_MONITOR_SQL = """
SELECT CAST(make_timestamp(epoch_us(sent_at)) AS DATE) AS sent_day,
    COUNT(*) AS n_received, COUNT(DISTINCT message_id) AS n_messages,
    COUNT(DISTINCT message_id) FILTER (customer_name IS NULL) AS missing_customer_name,
    COUNT(DISTINCT message_id) FILTER (product_name IS NULL) AS missing_product_name,
    COUNT(DISTINCT message_id) FILTER (profit < 0) AS loss_lines,
    COUNT(DISTINCT message_id) FILTER (sales <= 0) AS invalid_sales_lines
FROM line_feed GROUP BY 1
"""


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly sales as new, late and corrected lines arrive."""
    job = MonthlySales(
        spark, new_scratch_path(spark, "trend"), history=store_lines(spark, data_dir)
    )
    return cast_decimals_to_double(job.catch_up(_read_line_feed(spark, data_dir)))


STREAM_MONTHLY_SALES_SQL = f"""
SELECT CAST(year(order_date) AS INT) AS order_year, CAST(month(order_date) AS INT) AS order_month,
    COUNT(*) AS n_lines, {sql.cents(sql.total("sales"))} AS monthly_sales
FROM {_latest_versions_sql("(FROM store_lines UNION ALL BY NAME FROM line_feed)")}
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""


def stream_customer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a sales leaderboard of existing customers from the incoming lines."""
    customers = build_customers(store_lines(spark, data_dir), ["customer_name"])
    job = CustomerLeaderboard(spark, new_scratch_path(spark, "leaderboard"), customers)
    return cast_decimals_to_double(job.catch_up(_read_line_feed(spark, data_dir)))


STREAM_CUSTOMER_LEADERBOARD_SQL = f"""
SELECT customer_id, customer_name, {sql.double(sql.total("sales"))} AS total_sales,
    RANK() OVER (ORDER BY {sql.total("sales")} DESC NULLS LAST) AS sales_rank
FROM {_latest_versions_sql("line_feed")} JOIN ({sql.dimension(CUSTOMERS)}) USING (customer_id)
GROUP BY 1, 2 ORDER BY 4, 1
"""
