"""Top-k recommendations of products that a customer has not yet purchased.

The model has two levels. A customer chooses a sub-category (the `shelf` column) by preference,
then a product by its popularity within that sub-category::

    P(product | customer) = P(sub_category | customer) * P(product | sub_category)

Preference is the customer's purchase distribution over sub-categories, smoothed towards the
global distribution. The smoothing strength is estimated from how often two purchases by the same
customer share a sub-category.

The top k are exact even though few products are scored. Within a sub-category, products rank by
popularity, so only the top n + k can qualify for a customer who has purchased n of them. The same
bound applies to the global ranking, which covers sub-categories they have never purchased from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.aggregates import summarize
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import number_rows
from tillroll.operators.sliced_window import desc
from tillroll.plans.star import build_products
from tillroll.sources.scratch import checkpoint

RANKS_PER_PAGE = 16
MIN_SMOOTHING, MAX_SMOOTHING = 0.1, 1000.0

# The full catalog is treated as an extra group. Sub-categories are prefixed to avoid collisions.
_GLOBAL_GROUP = "shop"
_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]


def recommend_products(
    lines: DataFrame, k: int = 5, smoothing: float | None = None
) -> DataFrame:
    """Return each customer's top k unpurchased products, with `recommendation_rank` and `score`.

    The score is the model's probability that the customer buys this product next. Fewer than k
    are returned only if fewer unpurchased products remain. Refunded products count as purchased.
    """
    group_col = F.concat_ws(":", F.lit("shelf"), "sub_category").alias("shelf")
    products = build_products(lines, ["sub_category"]).select("product_id", group_col)
    purchases = checkpoint(
        lookup_join(
            lines.select(_CUSTOMER_PRODUCT_KEY).dropna().distinct(),
            products,
            ["product_id"],
        )
    )
    n_purchases = max(purchases.count(), 1)
    ranks, purchase_counts = _product_ranks_and_purchase_counts(purchases)
    if smoothing is None:
        smoothing = _estimate_smoothing(purchase_counts, n_purchases)

    is_global = F.col("shelf") == _GLOBAL_GROUP
    affinity = F.when(is_global, 0).otherwise(
        F.col("n_owned") / F.col("shelf_purchases")
    )
    weight = F.col("buyers") * (affinity + smoothing / n_purchases)
    candidates = _generate_candidates(purchase_counts, ranks, weight, k).join(
        purchases, _CUSTOMER_PRODUCT_KEY, "anti"
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("weight"), "product_id"
    )
    return (
        summarize(candidates, _CUSTOMER_PRODUCT_KEY, weight=F.max(weight))
        .withColumn("recommendation_rank", F.row_number().over(rank_window))
        .filter(F.col("recommendation_rank") <= k)
        .join(purchase_counts.filter(is_global), "customer_id")
        .withColumn("score", F.col("weight") / (F.col("n_owned") + smoothing))
        .select("customer_id", "recommendation_rank", "product_id", "score")
    )


def _product_ranks_and_purchase_counts(
    purchases: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return product ranks (`place`) and customer purchase counts (`n_owned`) per group."""
    exploded = purchases.withColumn(
        "shelf", F.explode(F.array("shelf", F.lit(_GLOBAL_GROUP)))
    )
    products = checkpoint(
        summarize(exploded, ["shelf", "product_id"], buyers=F.count("*"))
    )
    ranks = number_rows(products, [desc("buyers")], "product_id", ["shelf"], "place")
    purchase_counts = lookup_join(
        summarize(exploded, ["customer_id", "shelf"], n_owned=F.count("*")),
        summarize(products, ["shelf"], shelf_purchases=F.sum("buyers")),
        ["shelf"],
    )
    return checkpoint(ranks), checkpoint(purchase_counts)


def _estimate_smoothing(purchase_counts: DataFrame, n_purchases: int) -> float:
    """Estimate the concentration of a Dirichlet prior on preferences by the method of moments.

    Two purchases by one customer share a sub-category with probability (1 + s * c) / (1 + s),
    where c is that probability between different customers and s is the concentration. Customers
    are weighted equally, so one large shared account cannot dominate the estimate.
    """
    n = F.col("n_owned").cast("double")
    match_rates = summarize(
        purchase_counts.filter(F.col("shelf") != _GLOBAL_GROUP),
        ["customer_id"],
        own=F.try_divide(F.sum(n * (n - 1)), F.sum(n) * (F.sum(n) - 1)),
        strangers=F.sum(n * F.col("shelf_purchases") / n_purchases) / F.sum(n),
    )
    p_within, p_between = (
        match_rates.dropna().agg(F.avg("own"), F.avg("strangers")).first()
    )
    if p_within is None or p_within <= p_between:
        return MAX_SMOOTHING
    return round(
        min(max((1 - p_within) / (p_within - p_between), MIN_SMOOTHING), MAX_SMOOTHING),
        3,
    )


def _generate_candidates(
    purchase_counts: DataFrame, ranks: DataFrame, weight: Column, k: int
) -> DataFrame:
    """Return the top n_owned + k products per customer and group, pruned by a minimum weight.

    Ranks are bucketed into pages to spread a long candidate list over many join keys.
    """
    max_rank = F.col("n_owned") + k
    # A group has k unpurchased products weighted at least as high as the one at max_rank,
    # so that weight is a lower bound for the customer's top k.
    cutoffs = lookup_join(
        purchase_counts.withColumn("place", max_rank), ranks, ["shelf", "place"]
    )
    lower_bounds = summarize(cutoffs, ["customer_id"], needed=F.max(weight))

    pages = summarize(
        ranks.withColumn("page", _page_index(F.col("place"))),
        ["shelf", "page"],
        products=F.collect_list(F.struct("place", "product_id", "buyers")),
    )
    page_requests = lookup_join(
        purchase_counts, lower_bounds, ["customer_id"], "left"
    ).withColumn("page", F.explode(F.sequence(F.lit(0), _page_index(max_rank))))
    candidates = lookup_join(page_requests, pages, ["shelf", "page"]).select(
        *page_requests.columns, F.inline("products")
    )
    return candidates.filter(
        (F.col("place") <= max_rank) & (weight >= F.zeroifnull("needed"))
    )


def _page_index(rank: Column) -> Column:
    return F.floor(rank / RANKS_PER_PAGE)
