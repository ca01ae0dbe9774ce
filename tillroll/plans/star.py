"""Build the star schema (customers, products and order lines) from the flat sales table.

When a customer or product has conflicting attribute values, the dimension keeps the maximum of
each attribute independently. A row can therefore combine values from different source lines;
`dimension_conflicts` reports these conflicts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillroll.functions.dates import column_as_date
from tillroll.functions.money import exact_sum, sum_money
from tillroll.operators.aggregates import build_dimension, summarize
from tillroll.operators.joins import union_all
from tillroll.schemas import CUSTOMERS, DATE_COLUMNS, ORDER_LINES, PRODUCTS, TableSpec


def build_customers(
    lines: DataFrame, attributes: Sequence[str] | None = None
) -> DataFrame:
    """Build the customer dimension, one row per id. Pass `attributes` to limit the columns read."""
    return _build_dimension(lines, CUSTOMERS, attributes)


def build_products(
    lines: DataFrame, attributes: Sequence[str] | None = None
) -> DataFrame:
    """Build the product dimension, one row per id. Pass `attributes` to limit the columns read."""
    return _build_dimension(lines, PRODUCTS, attributes)


def build_order_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the order line fact table with typed dates, prepending any `keep` columns."""
    return with_typed_dates(lines).select(*keep, *ORDER_LINES.columns)


def with_typed_dates(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {name: column_as_date(lines, name) for name in DATE_COLUMNS}
    )


def merge_customers(existing: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Upsert customers from `new_lines` into the dimension, adding a `merge_action` to each row.

    Taking the maximum is associative, so the result is equivalent to a full rebuild.
    """
    target = existing.select(
        CUSTOMERS.key, F.struct(*CUSTOMERS.attributes).alias("old")
    )
    joined = target.join(build_customers(new_lines), CUSTOMERS.key, "full")
    merged_cols = [
        F.greatest(name, f"old.{name}").alias(name) for name in CUSTOMERS.attributes
    ]
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.struct(*merged_cols) == F.col("old"), "unchanged")
        .otherwise("updated")
    )
    return joined.select(CUSTOMERS.key, *merged_cols, action.alias("merge_action"))


def dimension_conflicts(lines: DataFrame) -> DataFrame:
    """Return customer and product attributes with conflicting values, and the value retained."""
    return union_all(
        [_find_attribute_conflicts(lines, spec) for spec in (CUSTOMERS, PRODUCTS)]
    )


def star_coverage(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return line counts and sales per dimension and key status: `matched`, `unknown`, `missing`.

    Foreign keys are not enforced, so inner joins drop orphaned (`unknown`) and null (`missing`) ids.
    """

    def compute_coverage(spec: TableSpec, dimension: DataFrame) -> DataFrame:
        totals_by_key = summarize(
            orders, [spec.key], n=F.count("*"), total=exact_sum("sales")
        )
        dimension_keys = dimension.select(spec.key, F.lit("matched").alias("status"))
        unmatched = F.when(F.col(spec.key).isNull(), "missing").otherwise("unknown")
        group_cols = {
            "table_name": F.lit(spec.name),
            "status": F.coalesce("status", unmatched),
        }
        return summarize(
            totals_by_key.join(dimension_keys, spec.key, "left").withColumns(
                group_cols
            ),
            list(group_cols),
            n_ids=F.count(spec.key),
            n_lines=F.sum("n"),
            total_sales=sum_money("total"),
        )

    return compute_coverage(CUSTOMERS, customers).union(
        compute_coverage(PRODUCTS, products)
    )


def _build_dimension(
    lines: DataFrame, spec: TableSpec, attributes: Sequence[str] | None
) -> DataFrame:
    keyed_lines = lines.filter(F.col(spec.key).isNotNull())
    return build_dimension(keyed_lines, spec.key, attributes or spec.attributes)


def _find_attribute_conflicts(lines: DataFrame, spec: TableSpec) -> DataFrame:
    keyed_lines = lines.filter(F.col(spec.key).isNotNull())
    variants = summarize(keyed_lines, spec.columns, n_lines=F.count("*"))

    def to_struct(name: str) -> Column:
        is_numeric = isinstance(spec.schema[name].dataType, NumericType)
        return F.struct(
            F.lit(name).alias("attribute"),
            (F.col(name) if is_numeric else F.lit(None)).cast("long").alias("number"),
            F.col(name).cast("string").alias("value"),
        )

    unpivoted = variants.select(
        spec.key, "n_lines", F.inline(F.array(*map(to_struct, spec.attributes)))
    )
    value_counts = summarize(
        unpivoted.filter(F.col("value").isNotNull()),
        [spec.key, "attribute", "number", "value"],
        n_lines=F.sum("n_lines"),
    )
    conflicts = summarize(
        value_counts,
        [spec.key, "attribute"],
        having=F.col("n_values") > 1,
        n_values=F.count("*"),
        all_lines=F.sum("n_lines"),
        kept=F.max(F.struct("number", "value", "n_lines")),
    )
    return conflicts.select(
        F.lit(spec.name).alias("table_name"),
        F.col(spec.key).alias("entity_id"),
        "attribute",
        "n_values",
        F.col("kept.value").alias("kept_value"),
        (F.col("all_lines") - F.col("kept.n_lines")).alias("n_other_lines"),
    )
