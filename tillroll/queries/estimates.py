"""Approximate aggregations and machine learning queries.

These results have no SQL equivalent. The SQL statements here compute the exact values used to
validate each estimate, or the input data for a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import cast_decimals_to_double
from tillroll.models import clusters, forecast, losses, recommendations
from tillroll.plans import estimates
from tillroll.plans.star import build_order_lines
from tillroll.queries import sql
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import store_lines

_DATED_LINES = f"""(
    FROM (SELECT *, {sql.parse_date("order_date")} AS ordered FROM store_lines)
    WHERE ordered IS NOT NULL)"""


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and order counts per region and month."""
    return estimates.approx_monthly_buyers(store_lines(spark, data_dir))


EXACT_MONTHLY_BUYERS_SQL = f"""
SELECT region, year(ordered), month(ordered),
    COUNT(*), COUNT(DISTINCT customer_id), COUNT(DISTINCT order_id)
FROM {_DATED_LINES} GROUP BY ALL
"""


def approx_customer_total_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of total sales per customer."""
    return estimates.approx_customer_total_percentiles(store_lines(spark, data_dir))


SORTED_CUSTOMER_TOTALS_SQL = f"""
SELECT {sql.double(sql.total("sales"))} AS total FROM store_lines
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING total IS NOT NULL ORDER BY 1
"""


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that appear in more than 0.5% of order lines, with approximate counts."""
    return estimates.approx_frequent_products(store_lines(spark, data_dir))


LINES_PER_PRODUCT_SQL = """
SELECT product_id, COUNT(*) FROM store_lines WHERE product_id IS NOT NULL GROUP BY 1
"""


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four clusters by recency, frequency and monetary value (RFM)."""
    order_lines = build_order_lines(store_lines(spark, data_dir))
    return cast_decimals_to_double(clusters.cluster_customers(order_lines))


BUYING_PROFILES_SQL = f"""
SELECT customer_id, CAST(MAX(MAX(ordered)) OVER () - MAX(ordered) AS INT) AS recency_days,
    COUNT(DISTINCT order_id) AS total_orders,
    COALESCE({sql.double(sql.total("sales"))}, 0) AS total_sales
FROM {_DATED_LINES} WHERE customer_id IS NOT NULL GROUP BY 1
"""


def loss_line_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the loss probability of each order line from 2017 onward, training on earlier years."""
    return losses.train_and_score(
        store_lines(spark, data_dir), new_scratch_path(spark, "loss-model")
    )


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast sales per category for the next twelve months."""
    return forecast.monthly_sales_forecast(store_lines(spark, data_dir))


CATEGORY_MONTHS_SQL = f"""
SELECT category, year(ordered) * 12 + month(ordered) - 1 AS t, {sql.double(sql.total("sales"))} AS y
FROM {_DATED_LINES} WHERE category IS NOT NULL AND sales IS NOT NULL GROUP BY 1, 2
"""


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products per customer, excluding previous purchases."""
    return recommendations.recommend_products(store_lines(spark, data_dir))
