"""Row-level filters and sorts on the flat sales table.

Column values are returned unchanged. Labels must match exactly, thresholds are exclusive, and
nulls never match a filter.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import column_as_date
from tillroll.operators.profile import head
from tillroll.operators.ranking import first_rows, number_rows
from tillroll.operators.sliced_window import SortKey, asc, desc


def sales_preview(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the first n lines ordered by `row_id`."""
    return head(lines, ["row_id"], n)


def lines_in_region(lines: DataFrame, region: str = "West") -> DataFrame:
    return lines.filter(F.col("region") == region)


def lines_in_category(lines: DataFrame, category: str = "Technology") -> DataFrame:
    return lines.filter(F.col("category") == category)


def lines_in_state(lines: DataFrame, state: str = "Texas") -> DataFrame:
    return lines.filter(F.col("state") == state)


def high_sales_lines(lines: DataFrame, threshold: float = 500) -> DataFrame:
    return lines.filter(F.col("sales") > threshold)


def high_profit_lines(lines: DataFrame, threshold: float = 300) -> DataFrame:
    return lines.filter(F.col("profit") > threshold)


def discounted_lines(lines: DataFrame, category: str = "Furniture") -> DataFrame:
    return lines_in_category(lines, category).filter(F.col("discount") > 0)


def lines_in_period(
    lines: DataFrame,
    start: datetime.date | str = "2016-01-01",
    end: datetime.date | str = "2017-06-01",
) -> DataFrame:
    """Return lines with `order_date` between `start` and `end` inclusive, compared as dates."""
    start_date, end_date = (F.lit(bound).cast("date") for bound in (start, end))
    return lines.filter(
        column_as_date(lines, "order_date").between(start_date, end_date)
    )


def high_value_lines(
    lines: DataFrame, region: str = "West", sales: float = 1500, profit: float = 250
) -> DataFrame:
    """Return lines in `region` that exceed both the `sales` and `profit` thresholds."""
    return high_profit_lines(
        high_sales_lines(lines_in_region(lines, region), sales), profit
    )


def sorted_lines(lines: DataFrame, key: SortKey) -> DataFrame:
    """Sort all lines by `key` and add `sort_position`. Ties are broken by lowest `row_id`."""
    return number_rows(lines, [key], tiebreak="row_id", name="sort_position")


def lines_by_sales_desc(lines: DataFrame) -> DataFrame:
    return sorted_lines(lines, desc("sales"))


def lines_by_profit_desc(lines: DataFrame) -> DataFrame:
    return sorted_lines(lines, desc("profit"))


def lines_by_profit_asc(lines: DataFrame) -> DataFrame:
    return sorted_lines(lines, asc("profit"))


def top_lines(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the k lines with the highest sales. Ties are broken by lowest `row_id`."""
    return first_rows(lines, [desc("sales"), asc("row_id")], k)
