"""Type 2 slowly changing dimension (SCD) of customers, for point-in-time sales reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum, sum_money
from tillroll.operators.aggregates import summarize
from tillroll.operators.joins import lookup_join
from tillroll.plans.star import build_order_lines, with_typed_dates
from tillroll.schemas import CUSTOMERS

_CUSTOMER_DAY_KEY = ["customer_id", "order_date"]


def customer_days(lines: DataFrame) -> DataFrame:
    """Return the last line's attributes and a `version_no` for each customer and order date.

    Window partitions hold one row per day, so they stay small even for high-volume customers.
    """
    snapshots = summarize(
        with_typed_dates(lines).dropna(subset=_CUSTOMER_DAY_KEY),
        _CUSTOMER_DAY_KEY,
        held=F.max_by(F.struct(*CUSTOMERS.attributes), "row_id"),
        n_lines=F.count("*"),
        total_sales=exact_sum("sales"),
    )
    window = Window.partitionBy("customer_id").orderBy("order_date")
    changed = ~F.col("held").eqNullSafe(F.lag("held").over(window))
    version = F.count_if("changed").over(window)
    return (
        snapshots.withColumn("changed", changed)
        .withColumn("version_no", version)
        .drop("changed")
    )


def customer_versions(snapshots: DataFrame) -> DataFrame:
    """Return one row per customer version. `valid_from` is inclusive; `valid_to` is exclusive."""
    versions = summarize(
        snapshots,
        ["customer_id", "version_no", "held"],
        valid_from=F.min("order_date"),
        n_lines=F.sum("n_lines"),
        total_sales=sum_money("total_sales"),
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("customer_id").orderBy("version_no")
    )
    return versions.withColumn("valid_to", valid_to).select(
        "customer_id",
        "version_no",
        "valid_from",
        "valid_to",
        "held.*",
        "n_lines",
        "total_sales",
    )


def versioned_order_lines(lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add each line's `version_no` as of its order date; null if the customer or date is null."""
    return lookup_join(
        build_order_lines(lines),
        snapshots.select(*_CUSTOMER_DAY_KEY, "version_no"),
        _CUSTOMER_DAY_KEY,
        "left",
    )
