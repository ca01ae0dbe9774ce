"""Approximate dashboard metrics from mergeable sketches, which avoid shuffling raw keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import column_as_date
from tillroll.operators.aggregates import summarize
from tillroll.plans.customers import sales_per_customer
from tillroll.sources.scratch import checkpoint

PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)
# Merge sketches in two stages so that no single task receives every sketch from a large scan.
MERGE_TASKS = 1000


def approx_monthly_buyers(lines: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct customers and orders per region and month, with exact line counts.

    Uses HyperLogLog with 2**precision registers; the default has a standard error of 0.8 percent.
    """

    def estimate_distinct(name: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, precision))

    dated_df = lines.withColumn(
        "month", F.trunc(column_as_date(lines, "order_date"), "month")
    )
    monthly_counts = summarize(
        dated_df,
        ["month", "region"],
        having=F.col("n_lines") > 0,
        n_lines=F.count("month"),
        approx_customers=estimate_distinct("customer_id"),
        approx_orders=estimate_distinct("order_id"),
    )
    return monthly_counts.select(
        "region",
        F.year("month").alias("order_year"),
        F.month("month").alias("order_month"),
        "n_lines",
        "approx_customers",
        "approx_orders",
    )


def approx_customer_total_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of customer totals, with a relative rank error of at most 1/accuracy."""
    totals = sales_per_customer(orders).dropna()
    quantiles = [percentile / 100 for percentile in percentiles]
    summary_df = summarize(
        totals,
        [],
        having=F.col("n_customers") > 0,
        n_customers=F.count("*"),
        found=F.percentile_approx(
            F.col("total_sales").cast("double"), quantiles, accuracy
        ),
    )
    percentile_rows = F.inline(F.arrays_zip(F.lit(list(percentiles)), "found"))
    return summary_df.select(
        percentile_rows.alias("percentile_no", "total_sales"), "n_customers"
    )


def approx_frequent_products(
    orders: DataFrame, support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return every product whose share of lines exceeds `support`, and none below `support - error`.

    Computes a top-k sketch for each bucket of partitions and sums the counts. A sketch overcounts
    by less than 3.5 / max_tracked of its lines, and any product it omits accounts for less than
    1 / k of them. Both parameters are sized to keep these errors within half of `error`, and the
    threshold is the midpoint of the error band.
    """
    k = math.ceil(4 / error)
    max_tracked = math.ceil(16 / error)
    lines = orders.dropna(subset="product_id")
    partial_aggs = checkpoint(
        summarize(
            lines.withColumn("part", F.spark_partition_id() % MERGE_TASKS),
            ["part"],
            n_lines=F.count("*"),
            top=F.expr(f"approx_top_k(product_id, {k}, {max_tracked})"),
        )
    )
    total_lines = partial_aggs.agg(F.sum("n_lines")).scalar()
    partial_counts = partial_aggs.select(F.inline("top").alias("product_id", "n"))
    counts = summarize(partial_counts, ["product_id"], approx_lines=F.sum("n"))
    frequent_products = counts.filter(
        F.col("approx_lines") >= (support - error / 2) * total_lines
    )
    return frequent_products.withColumn("total_lines", total_lines)
