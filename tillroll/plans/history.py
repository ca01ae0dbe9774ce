"""Customer behavior over time. `orders` is the order line fact table, with typed date columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_index
from tillroll.functions.money import exact_sum, sum_money
from tillroll.operators.aggregates import summarize
from tillroll.operators.ranking import rank_rows
from tillroll.operators.sliced_window import SlicedWindow, asc
from tillroll.sources.scratch import checkpoint


def customer_order_history(orders: DataFrame) -> DataFrame:
    """Return each customer's orders by date with day gaps, running sales and a max-value flag."""
    order_totals = summarize(
        orders.dropna(subset=["customer_id", "order_id"]),
        ["customer_id", "order_id"],
        order_date=F.min("order_date"),
        order_value=exact_sum("sales"),
    )
    order_date = F.col("order_date")
    value = F.col("order_value")
    window = SlicedWindow(
        checkpoint(order_totals),
        [asc("order_date")],
        ["order_id"],
        partition_by=["customer_id"],
    )
    return window.select(
        *order_totals.columns,
        window.row_number().alias("order_number"),
        F.datediff(order_date, window.preceding_max(order_date)).alias(
            "days_since_previous"
        ),
        window.running_sum(value).alias("running_sales"),
        F.coalesce(value == window.partition_max(value), F.lit(False)).alias(
            "is_highest"
        ),
    )


def yearly_customer_rank_moves(orders: DataFrame) -> DataFrame:
    """Return each customer's yearly sales rank and year-over-year rank improvement."""
    dated_df = orders.withColumn("order_year", F.year("order_date"))
    totals = summarize(
        dated_df, ["order_year", "customer_id"], total_sales=exact_sum("sales")
    )
    ranks = rank_rows(
        checkpoint(totals.dropna()),
        "total_sales",
        "customer_id",
        ["order_year"],
        "sales_rank",
    )
    # Each customer has one row per year, so window partitions stay small for any account size.
    prior_year_window = (
        Window.partitionBy("customer_id").orderBy("order_year").rangeBetween(-1, -1)
    )
    rank_history = ranks.withColumn(
        "previous_rank", F.max("sales_rank").over(prior_year_window)
    )
    return rank_history.withColumn(
        "places_gained", F.col("previous_rank") - F.col("sales_rank")
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Return monthly active customers and sales for each cohort, defined by first order month."""
    dated_df = orders.withColumn("month", F.trunc("order_date", "month"))
    monthly_sales = summarize(
        dated_df.dropna(subset=["customer_id", "month"]),
        ["customer_id", "month"],
        total=exact_sum("sales"),
    )
    # Partitions of both windows have one row per month, regardless of account or cohort size.
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    months_since = month_index(F.col("month")) - month_index(F.col("cohort_month"))
    retention = summarize(
        monthly_sales.withColumn("cohort_month", cohort).withColumn(
            "months_since", months_since
        ),
        ["cohort_month", "months_since"],
        active_customers=F.count("*"),
        total_sales=sum_money("total"),
    )
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return retention.select(
        "cohort_month",
        "months_since",
        size.alias("cohort_size"),
        "active_customers",
        "total_sales",
    )
