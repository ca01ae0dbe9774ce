"""Restatements of previously reported monthly totals caused by each feed delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY, exact_sum, sum_money
from tillroll.operators.aggregates import monthly_trend, summarize
from tillroll.operators.joins import semi_join_batch_keys, union_all
from tillroll.plans.star import with_typed_dates
from tillroll.schemas import VERSION_COLUMNS


def changed_lines(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each delivery's inserts and order date or sales updates, with old and new values.

    Only stored lines with keys in the feed are read. Window partitions hold one row per delivery.
    """
    messages = feed.filter(F.col("row_id").isNotNull())
    existing = semi_join_batch_keys(history, messages, "row_id")
    latest_per_delivery = summarize(
        with_typed_dates(messages).unionByName(
            with_typed_dates(existing), allowMissingColumns=True
        ),
        ["row_id", "delivery_no"],
        new=F.max(F.struct(*VERSION_COLUMNS, "order_date", "sales")),
    )
    window = Window.partitionBy("row_id").orderBy("delivery_no")
    previous_version = F.max("new").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_changed = "NOT (new.order_date <=> old.order_date AND new.sales <=> old.sales)"
    return (
        latest_per_delivery.withColumn("old", previous_version)
        .filter(
            f"delivery_no IS NOT NULL AND (old IS NULL OR new > old AND {has_changed})"
        )
        .selectExpr(
            "delivery_no",
            "row_id",
            "new.message_id",
            "old IS NULL AS is_new",
            "old.order_date AS old_order_date",
            "new.order_date AS new_order_date",
            "old.sales AS old_sales",
            "new.sales AS new_sales",
        )
    )


def monthly_restatements(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Return line counts and sales before and after each delivery, for each month it changes."""

    def sum_deltas(lines: DataFrame, prefix: str, sign: int) -> DataFrame:
        return summarize(
            lines.withColumn("month", F.trunc(f"{prefix}_order_date", "month")),
            ["delivery_no", "month"],
            n_rows=F.count("*") * sign,
            total=(exact_sum(f"{prefix}_sales") * sign).cast(MONEY),
        )

    # The historical baseline gets a null `delivery_no` so it sorts first in the running totals.
    baseline = monthly_trend(history, "order_date", "sales").withColumn(
        "delivery_no", F.lit(None)
    )
    deltas = summarize(
        union_all(
            [
                sum_deltas(changes, "new", 1),
                sum_deltas(changes.filter("NOT is_new"), "old", -1),
                baseline,
            ]
        ),
        ["delivery_no", "month"],
        n_rows=F.sum("n_rows"),
        total=F.zeroifnull(sum_money("total")),
    )
    window = Window.partitionBy("month").orderBy("delivery_no")
    running_count = F.sum("n_rows").over(window)
    running_sales = F.sum("total").over(window)
    return (
        deltas.withColumns({"lines_after": running_count, "sales_after": running_sales})
        .filter("delivery_no IS NOT NULL AND (n_rows != 0 OR total != 0)")
        .selectExpr(
            "delivery_no",
            "year(month) AS order_year",
            "month(month) AS order_month",
            "lines_after - n_rows AS lines_before",
            "lines_after",
            "sales_after - total AS sales_before",
            "sales_after",
        )
    )
