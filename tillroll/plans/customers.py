"""Customer sales reports on the star schema.

`orders` is the order line fact table and `customers` is the dimension. Totals are exact decimals.
Lines are always aggregated per customer before names are joined, so large accounts cause no join
skew. Reports by id group lines with a null customer id as one customer. Reports by name exclude
customers missing from the dimension and keep customers with the same name separate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum, exceeds_mean, sum_money
from tillroll.operators.aggregates import above_average, rows_at_group_max, summarize
from tillroll.operators.ranking import number_rows, rank_rows, top_k, top_ranked
from tillroll.operators.sliced_window import SlicedWindow, asc, desc
from tillroll.sources.scratch import checkpoint

_LINE_COLUMNS = ("order_id", "customer_id", "sales")

# Returns each known customer's total and whether it exceeds the mean total across all customer
# ids. The Spark session's current database must be the star schema.
CUSTOMER_RANKING_SQL = """
WITH totals AS (
    SELECT customer_id, CAST(sum(CAST(sales AS DECIMAL(23, 4))) AS DECIMAL(23, 4)) AS total_sales
    FROM order_lines GROUP BY customer_id
)
SELECT customer_id, CAST(customer_name AS STRING), total_sales,
    coalesce(
        total_sales * (SELECT CAST(count(total_sales) AS DECIMAL(14, 0)) FROM totals)
            > (SELECT sum(total_sales) FROM totals),
        false) AS above_average
FROM totals JOIN customers USING (customer_id)
"""


def sales_per_customer(orders: DataFrame) -> DataFrame:
    """Return `total_sales` per customer id, unsorted."""
    return summarize(orders, ["customer_id"], total_sales=exact_sum("sales"))


def above_average_lines(orders: DataFrame) -> DataFrame:
    """Return order lines with above-average sales."""
    return above_average(orders.select(*_LINE_COLUMNS), "sales")


def customer_max_lines(orders: DataFrame) -> DataFrame:
    """Return each customer's order line with the highest sales, including ties."""
    return rows_at_group_max(orders.select(*_LINE_COLUMNS), ["customer_id"], "sales")


def customer_line_sequence(orders: DataFrame) -> DataFrame:
    """Number each customer's lines by date as `order_number`, with null dates first."""
    lines = orders.select("customer_id", "order_id", "order_date", "sales", "row_id")
    numbered_df = number_rows(
        lines, [asc("order_date")], "row_id", ["customer_id"], "order_number"
    )
    return numbered_df.drop("row_id")


def customer_totals(orders: DataFrame) -> DataFrame:
    """Return total sales per customer, highest first."""
    return sales_per_customer(orders).orderBy(F.desc("total_sales"), "customer_id")


def above_average_customers(orders: DataFrame) -> DataFrame:
    """Return customers with above-average total sales, highest first."""
    above_avg_df = above_average(sales_per_customer(orders), "total_sales")
    return above_avg_df.orderBy(F.desc("total_sales"), "customer_id")


def customer_ranks(orders: DataFrame) -> DataFrame:
    """Return every customer's `sales_rank`, in rank order."""
    return rank_by_sales(sales_per_customer(orders))


def top_ranked_customers(orders: DataFrame, k: int = 3) -> DataFrame:
    """Return customers in the top k ranks, including ties, in rank order."""
    ranked_df = top_ranked(
        sales_per_customer(orders), "total_sales", k, name="sales_rank"
    )
    return ranked_df.orderBy("sales_rank", "customer_id")


def customer_leaderboard(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank known customers only, returning name, total and `sales_rank` in rank order."""
    return rank_by_sales(with_customer_names(sales_per_customer(orders), customers))


def top_customers(orders: DataFrame, customers: DataFrame, k: int = 5) -> DataFrame:
    """Return the k known customers with the highest totals."""
    named_totals = with_customer_names(sales_per_customer(orders), customers)
    return top_k(named_totals, "total_sales", k, tiebreak="customer_id")


def bottom_customers(orders: DataFrame, customers: DataFrame, k: int = 5) -> DataFrame:
    """Return the k known customers with the lowest totals, with null totals first."""
    named_totals = with_customer_names(sales_per_customer(orders), customers)
    return top_k(named_totals, "total_sales", k, tiebreak="customer_id", ascending=True)


def above_average_customer_names(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return known customers with above-average totals. The average includes unknown customers."""
    above_avg_df = above_average(checkpoint(sales_per_customer(orders)), "total_sales")
    return with_customer_names(above_avg_df, customers).orderBy(
        F.desc("total_sales"), "customer_id"
    )


def single_order_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return known customers with exactly one order, regardless of its line count."""
    single_order_df = summarize(
        orders,
        ["customer_id"],
        having=F.col("total_orders") == 1,
        total_orders=F.count_distinct("order_id"),
    )
    return with_customer_names(single_order_df, customers)


def customer_max_sale(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each known customer's maximum line amount as `highest_order_value`, highest first."""
    max_sales = summarize(orders, ["customer_id"], highest_order_value=F.max("sales"))
    return with_customer_names(max_sales, customers).orderBy(
        F.desc("highest_order_value"), "customer_id"
    )


def customer_sales_concentration(orders: DataFrame) -> DataFrame:
    """Compute the cumulative share of sales and of customers at or above each customer's total.

    Only customers with a positive total are included.
    """
    total = F.col("total_sales")
    positive_totals = checkpoint(sales_per_customer(orders).dropna().filter(total > 0))
    window = SlicedWindow(
        positive_totals, [desc("total_sales")], tiebreak=["customer_id"]
    )
    cum_sales = window.sum_through_ties(total)
    grand_total = window.partition_sum(total)
    cum_customers = window.sum_through_ties(F.lit(1))
    n_customers = window.partition_sum(F.lit(1))
    return window.select(
        "customer_id",
        total,
        cum_sales.alias("cumulative_sales"),
        (cum_sales.cast("double") / grand_total.cast("double")).alias("sales_share"),
        (cum_customers / n_customers).alias("customer_share"),
    )


def customer_spend_tiers(orders: DataFrame) -> DataFrame:
    """Assign 0-based spend tiers by splitting the top tier at its mean until its totals are equal.

    Implements head/tail breaks (Jiang, 2013), which suit long-tailed spending. Each split depends
    only on the tier's sum and count, so it takes one aggregation that returns a single row.
    """
    total = F.col("total_sales")
    totals = checkpoint(sales_per_customer(orders).dropna())
    tier, in_top_tier = F.lit(0), F.lit(True)
    while True:
        tier_stats = summarize(
            totals.filter(in_top_tier),
            [],
            sales=sum_money("total_sales"),
            size=F.count("*"),
            is_mixed=F.min(total) < F.max(total),
        ).first()
        if not tier_stats.is_mixed:
            return totals.withColumn("tier", tier)
        in_top_tier = exceeds_mean(
            total, F.lit(tier_stats.sales), F.lit(tier_stats.size)
        )
        tier += in_top_tier.cast("int")


def with_customer_names(customer_metrics: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join per-customer rows to the dimension, adding `customer_name` after the id."""
    return customers.select("customer_id", "customer_name").join(
        customer_metrics, "customer_id"
    )


def rank_by_sales(totals: DataFrame) -> DataFrame:
    """Add `sales_rank` to customer totals and sort by rank."""
    return rank_rows(
        checkpoint(totals), "total_sales", "customer_id", name="sales_rank"
    )
