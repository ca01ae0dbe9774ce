"""Temporary views for ad hoc Spark SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.plans.star import (
    build_customers,
    build_order_lines,
    build_products,
    with_typed_dates,
)
from tillroll.schemas import SALES_HEADER, SALES_LINES


def create_views(lines: DataFrame) -> list[str]:
    """Register the flat sales table and its star schema as views, and return their names.

    `sales_export` is `sales_lines` with the CSV export's column names, such as `Order Date`,
    for queries written against an import of that file. Dates are typed. Amounts remain
    doubles, so SQL sums can differ slightly from report totals due to floating-point error.
    """
    typed_lines = with_typed_dates(lines).select(SALES_LINES.fieldNames())
    views = {
        "sales_lines": typed_lines,
        "sales_export": typed_lines.toDF(*SALES_HEADER.split(",")),
        "customers": build_customers(lines),
        "products": build_products(lines),
        "order_lines": build_order_lines(lines),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return list(views)
