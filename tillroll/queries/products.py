"""Product reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import cast_decimals_to_double
from tillroll.plans import products
from tillroll.plans.star import build_customers, build_order_lines, build_products
from tillroll.queries import sql
from tillroll.schemas import CUSTOMERS, PRODUCTS
from tillroll.sources.tables import store_lines


def top_products_by_region_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products in the top three sales ranks per customer region and product category."""
    lines = store_lines(spark, data_dir)
    top_products = products.top_products_by_region_category(
        build_order_lines(lines),
        build_customers(lines, ["region"]),
        build_products(lines, ["category", "product_name"]),
    )
    return cast_decimals_to_double(top_products)


TOP_PRODUCTS_BY_REGION_CATEGORY_SQL = f"""
SELECT c.region, p.category, product_id, p.product_name,
    {sql.double(sql.total("sales"))} AS total_sales,
    RANK() OVER (PARTITION BY c.region, p.category ORDER BY {sql.total("sales")} DESC)
        AS sales_rank
FROM store_lines
JOIN ({sql.dimension(CUSTOMERS)}) AS c USING (customer_id)
JOIN ({sql.dimension(PRODUCTS)}) AS p USING (product_id)
WHERE sales IS NOT NULL GROUP BY 1, 2, 3, 4 QUALIFY sales_rank <= 3
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return products.products_bought_together(store_lines(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (
    SELECT order_id, product_id, COUNT(*) OVER (PARTITION BY product_id) AS support
    FROM store_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS n_orders,
    COUNT(*) * (SELECT COUNT(DISTINCT order_id) FROM items) / (a.support * b.support) AS lift
FROM items AS a JOIN items AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support HAVING n_orders >= 3
"""


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of product IDs linked by shared names, with their sizes and sales."""
    return cast_decimals_to_double(
        products.product_identity_groups(store_lines(spark, data_dir))
    )


PRODUCT_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE totals AS (
    SELECT product_id, {sql.total("sales")} AS total
    FROM store_lines WHERE product_id IS NOT NULL GROUP BY 1
), named AS (
    SELECT DISTINCT product_id, product_name
    FROM store_lines WHERE product_id IS NOT NULL AND product_name <> ''
), reach AS (
    SELECT product_id, product_id AS other FROM totals
    UNION
    SELECT reach.product_id, b.product_id
    FROM reach JOIN named AS a ON a.product_id = reach.other JOIN named AS b USING (product_name)
)
SELECT product_id, group_id, COUNT(*) OVER (PARTITION BY group_id) AS group_size,
    {sql.double("SUM(total) OVER (PARTITION BY group_id)")} AS group_sales
FROM totals JOIN (SELECT product_id, MIN(other) AS group_id FROM reach GROUP BY 1)
    USING (product_id)
"""
