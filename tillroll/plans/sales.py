"""Aggregate reports on the flat sales table.

Amounts are exact decimals rounded to cents. Null keys form their own group. Customers and
products are grouped by name, so those sharing a name are merged; `plans.customers` groups by id.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import column_as_date
from tillroll.functions.money import (
    MONEY,
    exact_sum,
    mean_to_cents,
    sum_money,
    round_to_cents,
)
from tillroll.functions.text import (
    BINARY_COLLATION,
    CASE_INSENSITIVE_COLLATION,
    fold_case_and_accents,
)
from tillroll.operators.aggregates import pre_deduplicate, monthly_trend, summarize
from tillroll.operators.joins import lookup_join
from tillroll.operators.profile import distinct_values, value_range
from tillroll.operators.ranking import top_k

AMOUNTS = ("sales", "profit", "discount")

# Default thresholds (sales per category, lines per region) and top-k limits.
CATEGORY_SALES_THRESHOLD = 650_000
REGION_COUNT_THRESHOLD = 1100
TOP_CATEGORIES = 5
TOP_STATES = 10


class SalesMetrics(NamedTuple):
    """Unrounded sums and counts grouped by the `label` column, with methods to derive reports.

    A report run on its own reads and computes only the metrics it outputs.
    """

    label: str
    rows: DataFrame

    @classmethod
    def by(cls, lines: DataFrame, group_col: str) -> SalesMetrics:
        return cls(group_col, aggregate_metrics(lines, [group_col]))

    @classmethod
    def rolled_up(cls, metrics: DataFrame, group_col: str) -> SalesMetrics:
        """Roll up `aggregate_metrics` output to one grouping column, so reports share one scan."""
        count_cols = [
            "n_lines",
            "total_quantity",
            *(f"n_{amount}" for amount in AMOUNTS),
        ]
        measures = {name: F.sum(name) for name in count_cols}
        measures |= {
            f"total_{amount}": sum_money(f"total_{amount}") for amount in AMOUNTS
        }
        return cls(group_col, summarize(metrics, [group_col], **measures))

    def totals(self, measure: str) -> DataFrame:
        """Return `total_<measure>` per group, highest first, breaking ties by ascending label."""
        total_col = f"total_{measure}"
        rounded = self.rows.select(
            self.label, round_to_cents(total_col).alias(total_col)
        )
        return rounded.orderBy(F.desc(total_col), self.label)

    def top(self, k: int) -> DataFrame:
        """Return the top k groups by sales."""
        return self.totals("sales").limit(k)

    def averages(self, amount: str) -> DataFrame:
        """Return `average_<amount>` per group: the unweighted mean of non-null values."""
        mean = mean_to_cents(F.col(f"total_{amount}"), F.col(f"n_{amount}"))
        return self.rows.select(self.label, mean.alias(f"average_{amount}"))

    def over_sales(self, above: int | Decimal) -> DataFrame:
        """Return groups whose unrounded sales are strictly greater than `above`."""
        filtered = self.rows.filter(F.col("total_sales") > above)
        return filtered.select(
            self.label, round_to_cents("total_sales").alias("total_sales")
        )

    def over_count(self, above: int) -> DataFrame:
        """Return groups with more than `above` lines. `orders_count` counts lines, not orders."""
        filtered = self.rows.filter(F.col("n_lines") > above)
        return filtered.select(self.label, F.col("n_lines").alias("orders_count"))


def aggregate_metrics(lines: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the unrounded sums and counts for `SalesMetrics`, grouped by `group_cols`."""
    measures = {"n_lines": F.count("*"), "total_quantity": F.sum("quantity")}
    measures |= {f"total_{amount}": exact_sum(amount) for amount in AMOUNTS}
    measures |= {f"n_{amount}": F.count(amount) for amount in AMOUNTS}
    return summarize(lines, group_cols, **measures)


def distinct_regions(lines: DataFrame) -> DataFrame:
    return distinct_values(lines, "region")


def distinct_categories(lines: DataFrame) -> DataFrame:
    return distinct_values(lines, "category")


def distinct_segments(lines: DataFrame) -> DataFrame:
    return distinct_values(lines, "segment")


def distinct_labels(
    lines: DataFrame, cols: Sequence[str] = ("region", "category", "segment")
) -> DataFrame:
    """Return the distinct values of several string columns as `column_name, label` in one scan."""
    return lines.unpivot([], list(cols), "column_name", "label").distinct()


def order_date_range(lines: DataFrame) -> DataFrame:
    """Return one row with the chronologically earliest and latest order dates."""
    dates = pre_deduplicate(lines.select("order_date"))
    return value_range(dates, column_as_date(dates, "order_date")).toDF(
        "first_order", "last_order"
    )


def sales_by_category(lines: DataFrame) -> DataFrame:
    return SalesMetrics.by(lines, "category").totals("sales")


def profit_by_category(lines: DataFrame) -> DataFrame:
    return SalesMetrics.by(lines, "category").totals("profit")


def quantity_by_category(lines: DataFrame) -> DataFrame:
    return SalesMetrics.by(lines, "category").totals("quantity")


def sales_by_region(lines: DataFrame) -> DataFrame:
    return SalesMetrics.by(lines, "region").totals("sales")


def avg_sales_by_category(lines: DataFrame) -> DataFrame:
    return SalesMetrics.by(lines, "category").averages("sales")


def avg_discount_by_category(lines: DataFrame) -> DataFrame:
    return SalesMetrics.by(lines, "category").averages("discount")


def avg_profit_by_region(lines: DataFrame) -> DataFrame:
    return SalesMetrics.by(lines, "region").averages("profit")


def categories_over_sales(
    lines: DataFrame, above: int | Decimal = CATEGORY_SALES_THRESHOLD
) -> DataFrame:
    return SalesMetrics.by(lines, "category").over_sales(above)


def regions_over_count(
    lines: DataFrame, above: int = REGION_COUNT_THRESHOLD
) -> DataFrame:
    return SalesMetrics.by(lines, "region").over_count(above)


def top_customer_names(lines: DataFrame, k: int = 10) -> DataFrame:
    return SalesMetrics.by(lines, "customer_name").top(k)


def top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    return SalesMetrics.by(lines, "product_name").top(k)


def top_states(lines: DataFrame, k: int = TOP_STATES) -> DataFrame:
    return SalesMetrics.by(lines, "state").top(k)


def top_categories(lines: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    return SalesMetrics.by(lines, "category").top(k)


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Return monthly sales, oldest first. Any lines without a valid date form the first row."""
    return trend_report(monthly_trend(lines, "order_date", "sales")).drop("n_lines")


def trend_report(trend: DataFrame) -> DataFrame:
    """Format `monthly_trend` output (`month, n_rows, total`) as a report, oldest first."""
    return trend.select(
        F.year("month").alias("order_year"),
        F.month("month").alias("order_month"),
        F.col("n_rows").alias("n_lines"),
        round_to_cents("total").alias("monthly_sales"),
    ).orderBy("order_year", "order_month")


def customer_scorecard(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the distinct order count, sales and profit for the top k customer names by sales.

    Orders are counted after filtering to the top k names to avoid shuffling all orders.
    """
    top_customers = F.broadcast(top_customer_names(lines, k))
    scorecard = summarize(
        lookup_join(lines, top_customers, ["customer_name"]),
        ["customer_name", "total_sales"],
        total_orders=F.count_distinct("order_id"),
        total_profit=round_to_cents(exact_sum("profit")),
    ).select("customer_name", "total_orders", "total_sales", "total_profit")
    return top_k(scorecard, "total_sales", k, tiebreak="customer_name")


def customer_name_totals_folded(lines: DataFrame) -> DataFrame:
    """Sum sales per customer name, ignoring case and accents; report the smallest spelling."""
    subtotals = summarize(
        lines, ["customer_name"], n_lines=F.count("*"), total=exact_sum("sales")
    )
    return summarize(
        subtotals.withColumn("folded", fold_case_and_accents(F.col("customer_name"))),
        ["folded"],
        customer_name=F.min("customer_name"),
        n_spellings=F.count("customer_name"),
        n_lines=F.sum("n_lines"),
        total_sales=round_to_cents(sum_money("total")),
    ).drop("folded")


def collated_totals(
    lines: DataFrame, cols: Sequence[str], collation: str = CASE_INSENSITIVE_COLLATION
) -> DataFrame:
    """Aggregate line counts, sales and profit by each column (`report`) using `collation`.

    A group's `label` is its smallest spelling by code point. Lines are pre-aggregated by exact
    spelling in one scan, so the expensive collation comparison processes each spelling once.
    """
    unpivoted = lines.unpivot(["sales", "profit"], list(cols), "report", "label")
    subtotals = summarize(
        unpivoted.withColumn("label", F.collate("label", BINARY_COLLATION)),
        ["report", "label"],
        n_lines=F.count("*"),
        sales=exact_sum("sales"),
        profit=exact_sum("profit"),
    )
    return summarize(
        subtotals.withColumn("matched", F.collate("label", collation)),
        ["report", "matched"],
        label=F.min("label"),
        n_lines=F.sum("n_lines"),
        total_sales=round_to_cents(sum_money("sales")),
        total_profit=round_to_cents(sum_money("profit")),
    ).drop("matched")


def discount_loss_report(lines: DataFrame) -> DataFrame:
    """Report losses and margin by category and discount, with category subtotals and a grand total.

    The rollup triples its input rows, so it runs on pre-aggregated metrics rather than raw lines.
    """
    metrics = summarize(
        lines,
        ["category", "discount"],
        n_lines=F.count("*"),
        loss_lines=F.count_if(F.col("profit") < 0),
        total_sales=exact_sum("sales"),
        total_profit=exact_sum("profit"),
    ).withColumn("discount", F.col("discount").cast(MONEY))
    rollup_level = (
        F.when(F.grouping("category") == 1, "all")
        .when(F.grouping("discount") == 1, "category")
        .otherwise("detail")
    )
    rollup_totals = metrics.rollup("category", "discount").agg(
        rollup_level.alias("total_level"),
        *[F.sum(name).alias(name) for name in ("n_lines", "loss_lines")],
        *[sum_money(name).alias(name) for name in ("total_sales", "total_profit")],
    )
    margin = F.try_divide(
        F.col("total_profit").cast("double"), F.col("total_sales").cast("double")
    )
    return rollup_totals.select("total_level", *metrics.columns, margin.alias("margin"))
