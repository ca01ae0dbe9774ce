"""Customer report queries on the star schema built from the flat sales table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import cast_decimals_to_double
from tillroll.jobs.star import answer_customer_questions
from tillroll.plans import customers, history
from tillroll.plans.star import build_customers, build_order_lines
from tillroll.queries import sql
from tillroll.sources.tables import store_lines
from tillroll.sources.warehouse import create_scratch_database

# One row per customer ID, including the null ID.
_CUSTOMER_METRICS = f"""(
    SELECT *, {sql.double("total")} AS total_sales,
        total * COUNT(total) OVER () > SUM(total) OVER () AS is_above_average
    FROM (
        SELECT customer_id, MAX(customer_name) AS customer_name, {sql.total("sales")} AS total,
            COUNT(DISTINCT order_id) AS total_orders, MAX(sales) AS highest_order_value
        FROM store_lines GROUP BY 1))"""
_KNOWN_CUSTOMERS = f"(FROM {_CUSTOMER_METRICS} WHERE customer_id IS NOT NULL)"
_ORDERS = f"(SELECT {sql.fact_columns()} FROM store_lines)"
_RANK = "RANK() OVER (ORDER BY total DESC NULLS LAST) AS sales_rank"
_ORDER_BY_TOTAL_DESC = "ORDER BY total DESC NULLS LAST, customer_id NULLS FIRST"
_ORDER_BY_TOTAL_ASC = "ORDER BY total NULLS FIRST, customer_id"


def _run_report_by_id(
    report_fn: Callable[..., DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    return cast_decimals_to_double(
        report_fn(build_order_lines(store_lines(spark, data_dir)))
    )


def _run_report_by_name(
    report_fn: Callable[..., DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    lines = store_lines(spark, data_dir)
    report = report_fn(
        build_order_lines(lines), build_customers(lines, ["customer_name"])
    )
    return cast_decimals_to_double(report).drop("customer_id")


def customer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's name, total sales and rank, sorted by sales descending."""
    return _run_report_by_name(customers.customer_leaderboard, spark, data_dir)


CUSTOMER_LEADERBOARD_SQL = f"SELECT customer_name, total_sales, {_RANK} FROM {_KNOWN_CUSTOMERS} {_ORDER_BY_TOTAL_DESC}"


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five customers with the highest total sales."""
    return _run_report_by_name(customers.top_customers, spark, data_dir)


TOP_CUSTOMERS_SQL = f"SELECT customer_name, total_sales FROM {_KNOWN_CUSTOMERS} {_ORDER_BY_TOTAL_DESC} LIMIT 5"


def bottom_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five customers with the lowest total sales."""
    return _run_report_by_name(customers.bottom_customers, spark, data_dir)


BOTTOM_CUSTOMERS_SQL = f"SELECT customer_name, total_sales FROM {_KNOWN_CUSTOMERS} {_ORDER_BY_TOTAL_ASC} LIMIT 5"


def single_order_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with exactly one order."""
    return _run_report_by_name(customers.single_order_customers, spark, data_dir)


SINGLE_ORDER_CUSTOMERS_SQL = f"""
SELECT customer_name, total_orders FROM {_KNOWN_CUSTOMERS} WHERE total_orders = 1
"""


def above_average_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of customers with above-average total sales."""
    return _run_report_by_name(customers.above_average_customer_names, spark, data_dir)


ABOVE_AVERAGE_CUSTOMER_NAMES_SQL = f"""
SELECT customer_name, total_sales FROM {_KNOWN_CUSTOMERS} WHERE is_above_average {_ORDER_BY_TOTAL_DESC}
"""


def customer_max_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's name and maximum order line amount, highest first."""
    return _run_report_by_name(customers.customer_max_sale, spark, data_dir)


CUSTOMER_MAX_SALE_SQL = f"""
SELECT customer_name, highest_order_value FROM {_KNOWN_CUSTOMERS} ORDER BY 2 DESC NULLS LAST, customer_id
"""


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per customer ID, highest first."""
    return _run_report_by_id(customers.customer_totals, spark, data_dir)


CUSTOMER_TOTALS_SQL = (
    f"SELECT customer_id, total_sales FROM {_CUSTOMER_METRICS} {_ORDER_BY_TOTAL_DESC}"
)


def above_average_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer IDs with above-average total sales, highest first."""
    return _run_report_by_id(customers.above_average_customers, spark, data_dir)


ABOVE_AVERAGE_CUSTOMERS_SQL = f"""
SELECT customer_id, total_sales FROM {_CUSTOMER_METRICS} WHERE is_above_average {_ORDER_BY_TOTAL_DESC}
"""


def customer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer IDs by total sales."""
    return _run_report_by_id(customers.customer_ranks, spark, data_dir)


CUSTOMER_RANKS_SQL = f"SELECT customer_id, total_sales, {_RANK} FROM {_CUSTOMER_METRICS} {_ORDER_BY_TOTAL_DESC}"


def top_ranked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer IDs in the top three sales ranks, including ties."""
    return _run_report_by_id(customers.top_ranked_customers, spark, data_dir)


TOP_RANKED_CUSTOMERS_SQL = f"""
SELECT customer_id, total_sales, {_RANK} FROM {_CUSTOMER_METRICS} QUALIFY sales_rank <= 3 {_ORDER_BY_TOTAL_DESC}
"""


def above_average_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with above-average sales."""
    return _run_report_by_id(customers.above_average_lines, spark, data_dir)


ABOVE_AVERAGE_LINES_SQL = f"""
SELECT order_id, customer_id, sales FROM store_lines
QUALIFY {sql.amount("sales")} * COUNT(sales) OVER () > {sql.total("sales")} OVER ()
"""


def customer_max_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order line with the highest sales for each customer, including ties."""
    return _run_report_by_id(customers.customer_max_lines, spark, data_dir)


CUSTOMER_MAX_LINES_SQL = """
SELECT order_id, customer_id, sales FROM store_lines WHERE customer_id IS NOT NULL
QUALIFY sales = MAX(sales) OVER (PARTITION BY customer_id)
"""


def customer_line_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to each customer's order lines by order date."""
    return _run_report_by_id(customers.customer_line_sequence, spark, data_dir)


CUSTOMER_LINE_SEQUENCE_SQL = f"""
SELECT customer_id, order_id, order_date, sales, ROW_NUMBER() OVER by_date AS order_number
FROM {_ORDERS}
WINDOW by_date AS (PARTITION BY customer_id ORDER BY order_date NULLS FIRST, row_id)
"""


def customer_sales_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative shares of sales and customers in descending order of total sales."""
    return _run_report_by_id(customers.customer_sales_concentration, spark, data_dir)


CUSTOMER_SALES_CONCENTRATION_SQL = f"""
SELECT customer_id, total_sales,
    {sql.double("SUM(total) OVER (ORDER BY total DESC)")} AS cumulative_sales,
    cumulative_sales / {sql.double("SUM(total) OVER ()")} AS sales_share,
    CUME_DIST() OVER (ORDER BY total DESC) AS customer_share
FROM {_KNOWN_CUSTOMERS} WHERE total > 0
"""


def customer_spend_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign spend tiers by repeatedly splitting the top tier at its mean (head/tail breaks)."""
    return _run_report_by_id(customers.customer_spend_tiers, spark, data_dir)


CUSTOMER_SPEND_TIERS_SQL = f"""
WITH RECURSIVE reached AS (
    SELECT customer_id, total, 0 AS tier FROM {_KNOWN_CUSTOMERS} WHERE total IS NOT NULL
    UNION ALL
    SELECT customer_id, total, tier + 1 FROM reached
    QUALIFY total * COUNT(*) OVER () > SUM(total) OVER ()
)
SELECT customer_id, {sql.double("total")} AS total_sales, MAX(tier) AS tier
FROM reached GROUP BY ALL
"""


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders by date, with days between orders, running sales and a largest-order flag."""
    return _run_report_by_id(history.customer_order_history, spark, data_dir)


CUSTOMER_ORDER_HISTORY_SQL = f"""
SELECT customer_id, order_id, order_date, {sql.double("total")} AS order_value,
    ROW_NUMBER() OVER by_date AS order_number,
    CAST(order_date - LAG(order_date) OVER by_date AS INT) AS days_since_previous,
    {sql.double("SUM(total) OVER by_date")} AS running_sales,
    COALESCE(total = MAX(total) OVER (PARTITION BY customer_id), FALSE) AS is_highest
FROM (
    SELECT customer_id, order_id, MIN(order_date) AS order_date, {sql.total("sales")} AS total
    FROM {_ORDERS} WHERE customer_id IS NOT NULL AND order_id IS NOT NULL GROUP BY 1, 2)
WINDOW by_date AS (PARTITION BY customer_id ORDER BY order_date NULLS FIRST, order_id)
"""


def yearly_customer_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's yearly sales rank and year-over-year rank change."""
    return _run_report_by_id(history.yearly_customer_rank_moves, spark, data_dir)


YEARLY_CUSTOMER_RANK_MOVES_SQL = f"""
WITH ranks AS (
    SELECT CAST(year(order_date) AS INT) AS order_year, customer_id,
        {sql.double(sql.total("sales"))} AS total_sales,
        RANK() OVER (PARTITION BY order_year ORDER BY {sql.total("sales")} DESC) AS sales_rank
    FROM {_ORDERS}
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND sales IS NOT NULL
    GROUP BY 1, 2
)
SELECT this.*, earlier.sales_rank AS previous_rank,
    earlier.sales_rank - this.sales_rank AS places_gained
FROM ranks AS this LEFT JOIN ranks AS earlier
    ON earlier.customer_id = this.customer_id AND earlier.order_year = this.order_year - 1
"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first order month."""
    return _run_report_by_id(history.customer_cohort_retention, spark, data_dir)


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH dated AS (
    SELECT *, CAST(date_trunc('month', MIN(order_date) OVER (PARTITION BY customer_id)) AS DATE)
        AS cohort_month
    FROM {_ORDERS} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, COUNT(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY 1
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INT) AS months_since,
    cohort_size, COUNT(DISTINCT customer_id) AS active_customers,
    {sql.double(sql.total("sales"))} AS total_sales
FROM dated JOIN cohorts USING (cohort_month) GROUP BY 1, 2, 3
"""


def customer_insights_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the insights job end to end: write the tables, then run five customer queries on them."""
    database = create_scratch_database(spark, "insights")
    return answer_customer_questions(store_lines(spark, data_dir), database)


CUSTOMER_INSIGHTS_RUN_SQL = " UNION ALL ".join(
    f"""(SELECT '{question}' AS question, customer_id, customer_name,
        CAST({metric} AS DOUBLE) AS answer FROM {_KNOWN_CUSTOMERS} {clause})"""
    for question, metric, clause in [
        ("top_customers", "total_sales", f"{_ORDER_BY_TOTAL_DESC} LIMIT 5"),
        ("bottom_customers", "total_sales", f"{_ORDER_BY_TOTAL_ASC} LIMIT 5"),
        ("single_order", "total_orders", "WHERE total_orders = 1"),
        ("above_average", "total_sales", "WHERE is_above_average"),
        ("highest_order_value", "highest_order_value", ""),
    ]
)
