"""Product reports: best sellers, market basket analysis and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum, sum_money
from tillroll.operators.aggregates import summarize
from tillroll.operators.baskets import frequent_pairs
from tillroll.operators.components import connected_components
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import top_ranked
from tillroll.sources.scratch import checkpoint


def top_products_by_region_category(
    orders: DataFrame, customers: DataFrame, products: DataFrame, k: int = 3
) -> DataFrame:
    """Return the products in the top k sales ranks for each customer region and category."""
    lines = orders.dropna(subset=["customer_id", "product_id", "sales"])
    subtotals = summarize(
        lines, ["customer_id", "product_id"], total=exact_sum("sales")
    )
    with_region = lookup_join(
        subtotals, customers.select("customer_id", "region"), ["customer_id"]
    )
    totals = summarize(
        with_region, ["region", "product_id"], total_sales=sum_money("total")
    )
    enriched = totals.join(products, "product_id").select(
        "region", "category", "product_id", "product_name", "total_sales"
    )
    return top_ranked(
        checkpoint(enriched), "total_sales", k, ["region", "category"], "sales_rank"
    )


def products_bought_together(orders: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, with their lift."""
    pairs = frequent_pairs(orders, "order_id", "product_id", min_orders)
    return pairs.toDF("product_a", "product_b", "n_orders", "lift")


def product_identity_groups(lines: DataFrame) -> DataFrame:
    """Group product ids that are transitively connected by shared names.

    Each id is linked only to the smallest id with the same name. This yields the same connected
    components as linking every pair, with just one edge per id and name.
    """
    sales_by_id_name = checkpoint(
        summarize(
            lines.filter(F.col("product_id").isNotNull()),
            ["product_id", "product_name"],
            total=exact_sum("sales"),
        )
    )
    named = sales_by_id_name.filter(F.col("product_name") != "")
    min_ids = summarize(
        named,
        ["product_name"],
        F.col("n_ids") > 1,
        n_ids=F.count("*"),
        first=F.min("product_id"),
    )
    edges = lookup_join(named, min_ids, ["product_name"]).select("product_id", "first")
    components = connected_components(edges).toDF("product_id", "group_id")

    members = checkpoint(
        summarize(sales_by_id_name, ["product_id"], total=sum_money("total"))
        .join(components, "product_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "product_id"))
    )
    group_totals = summarize(
        members, ["group_id"], group_size=F.count("*"), group_sales=sum_money("total")
    )
    return lookup_join(members, group_totals, ["group_id"]).drop("total")
