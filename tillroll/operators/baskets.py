"""Exact frequent item pair mining for baskets of any size.

Enumerating a basket's pairs is quadratic in its size. That is cheap for small baskets, but one
bulk order can contain most of the catalog. Bulk baskets therefore use prefix filtering
(Chaudhuri, Ganti and Kaushik, ICDE 2006): if two items share at least t baskets, the smallest of
those is not among the t - 1 largest baskets of either item. Each item's t - 1 largest bulk
baskets are *deferred*, candidates are generated from the rest (its *prefix*), and the deferred
baskets are then checked only for those candidates.

That would still pair all items in a basket that occur in more than t - 1 bulk baskets. An item is
therefore *light* if it has fewer t-subsets of bulk baskets than it would have such partners. Two
light items are candidates only if they share a t-subset, which guarantees that the pair is
frequent. The cost per item is thus bounded by the smaller of the two counts plus its output pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.aggregates import summarize
from tillroll.operators.joins import lookup_join
from tillroll.operators.profile import find_duplicate_keys
from tillroll.sources.scratch import checkpoint, stage_as_parquet

MAX_SMALL_BASKET = 32
ITEMS_PER_BLOCK = 128


def frequent_pairs(
    df: DataFrame, basket: str, item: str, min_baskets: int
) -> DataFrame:
    """Return frequent pairs `item_a < item_b` with co-occurrence count `n_baskets` and `lift`.

    Lift is the ratio of observed co-occurrence to that expected under independence. Rows with a
    null basket or item are ignored, and an item counts once per basket.
    """
    if min_baskets < 2:
        raise ValueError(
            "min_baskets must be at least 2; otherwise every pair is an answer"
        )
    entries = df.select(basket, item).toDF("basket", "item").dropna()
    sizes = summarize(
        entries, ["basket"], F.col("size") > MAX_SMALL_BASKET, size=F.count("*")
    )
    # Staging gives Spark accurate size statistics to choose between a broadcast and a shuffle.
    bulk_sizes = stage_as_parquet(sizes, "bulk-baskets")
    small_entries = lookup_join(entries, bulk_sizes, ["basket"], "left_anti")
    small = checkpoint(
        summarize(small_entries, ["basket"], items=F.collect_set("item")).select(
            "items"
        )
    )
    bulk = checkpoint(lookup_join(entries, bulk_sizes, ["basket"]).distinct())

    items = checkpoint(_frequent_items(small, bulk, min_baskets))
    light_items, shared_subsets = _find_light_items(bulk, items, min_baskets)
    items = checkpoint(
        items.join(light_items, "item", "left").drop("n_bulk", "n_partners")
    )
    occurrences = (
        _small_basket_pairs(small)
        .union(_bulk_candidate_pairs(bulk, items))
        .withColumn("n", F.lit(1))
    )
    light_pairs = _pairs_in_groups(shared_subsets).withColumn("n", F.lit(0))
    candidates = summarize(
        occurrences.union(light_pairs), ["item_a", "item_b"], n_baskets=F.sum("n")
    )
    for side in ("a", "b"):
        item_stats = items.select("item", F.struct(items.columns).alias(side))
        candidates = lookup_join(
            candidates, item_stats.toDF(f"item_{side}", side), [f"item_{side}"]
        )
    pairs = _add_deferred_counts(candidates, bulk, min_baskets)

    support_product = F.col("a.support").cast("double") * F.col("b.support")
    lift = (
        F.col("n_baskets").cast("double")
        * (small.count() + bulk_sizes.count())
        / support_product
    )
    return pairs.select("item_a", "item_b", "n_baskets", lift.alias("lift"))


def _frequent_items(small: DataFrame, bulk: DataFrame, min_baskets: int) -> DataFrame:
    """Return the items that occur in at least `min_baskets` baskets, with their `support`.

    Items in bulk baskets also get `withheld` (deferred baskets, smallest first), `offers` (whether
    the prefix is non-empty) and `n_partners` (total size of the prefix baskets).
    """
    small_entries = small.select(
        F.explode("items").alias("item"), F.lit(None).alias("size")
    )
    frequent = summarize(
        small_entries.union(bulk.select("item", "size")),
        ["item"],
        having=F.col("support") >= min_baskets,
        support=F.count("*"),
        offers=F.count("size") >= min_baskets,
        n_bulk=F.count("size"),
        n_partners=F.sum("size"),
    )
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), F.desc("basket"))
    size_rank = F.row_number().over(size_window)
    largest = bulk.withColumn("place", size_rank).filter(F.col("place") < min_baskets)
    deferred_baskets = F.sort_array(F.collect_list(F.struct("size", "basket")))
    deferred_by_item = summarize(
        largest, ["item"], withheld=deferred_baskets, spared=F.sum("size")
    )
    items = frequent.join(deferred_by_item, "item", "left")
    return items.withColumn("n_partners", F.col("n_partners") - F.col("spared")).drop(
        "spared"
    )


def _find_light_items(
    bulk: DataFrame, items: DataFrame, t: int
) -> tuple[DataFrame, DataFrame]:
    """Return the light items with all their bulk `baskets`, and the groups sharing a t-subset.

    An item is excluded if its subsets would generate more pairs than `n_partners`, which happens
    when they repeatedly match the same partners.
    """
    n_subsets = math.prod((F.col("n_bulk") - i) / (i + 1) for i in range(t))
    eligible = items.filter(F.col("offers") & (n_subsets <= F.col("n_partners")))
    item_baskets = summarize(
        lookup_join(bulk, eligible.select("item", "n_partners"), ["item"]),
        ["item", "n_partners"],
        baskets=F.sort_array(F.collect_list("basket")),
    )
    item_baskets = checkpoint(item_baskets)

    # Identify each subset by a chained hash. A collision only adds an extra candidate.
    subsets = item_baskets.selectExpr("item", "0L AS group", "baskets AS rest")
    for n_remaining in reversed(range(t)):
        exploded = subsets.selectExpr(
            "*", f"posexplode(slice(rest, 1, size(rest) - {n_remaining}))"
        )
        subsets = exploded.selectExpr(
            "item",
            "xxhash64(group, col) AS group",
            "slice(rest, pos + 2, size(rest)) AS rest",
        )
    subsets = subsets.drop("rest")
    shared = checkpoint(
        lookup_join(
            subsets, find_duplicate_keys(subsets, ["group"], "n_items"), ["group"]
        )
    )
    pair_counts = summarize(shared, ["item"], n_met=F.sum(F.col("n_items") - 1))
    light_items = item_baskets.join(pair_counts, "item", "left").filter(
        F.zeroifnull("n_met") <= F.col("n_partners")
    )
    groups = shared.join(light_items, "item", "left_semi").selectExpr(
        "group", "item", "true AS asks"
    )
    return light_items.select("item", "baskets"), groups


def _small_basket_pairs(small: DataFrame) -> DataFrame:
    exploded = small.filter(F.size("items") > 1).select(
        F.explode("items").alias("item_a"), "items"
    )
    return exploded.select("item_a", F.explode("items").alias("item_b")).filter(
        "item_a < item_b"
    )


def _bulk_candidate_pairs(bulk: DataFrame, items: DataFrame) -> DataFrame:
    """Emit a pair for each bulk basket in both items' prefixes, unless both items are light."""
    in_prefix = F.struct("size", "basket") < F.get("withheld", 0)
    prefix_items = items.filter("offers").selectExpr(
        "item", "withheld", "baskets IS NULL AS asks"
    )
    prefix_entries = lookup_join(bulk, prefix_items, ["item"]).filter(in_prefix)
    return _pairs_in_groups(
        prefix_entries.selectExpr("basket AS group", "item", "asks")
    )


def _pairs_in_groups(members: DataFrame) -> DataFrame:
    """Emit each pair containing at least one probe item (`asks` is true), once per `group`.

    Probe items are hashed into blocks to spread a group's self-join across several tasks.
    """
    members = checkpoint(members)
    n_blocks = F.ceil(F.count_if("asks") / ITEMS_PER_BLOCK)
    block_counts = summarize(
        members, ["group"], F.col("n_blocks") > 0, n_blocks=n_blocks
    )
    members = lookup_join(members, block_counts, ["group"])
    left = members.filter("asks").selectExpr(
        "group", "pmod(xxhash64(item), n_blocks) AS block", "item AS asker"
    )
    right = members.selectExpr(
        "group", "explode(sequence(0, n_blocks - 1)) AS block", "item", "asks"
    )
    # Pin the partition count: based on input size alone, Spark would run this join as one task.
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        side.repartition(n_partitions, "group", "block") for side in (left, right)
    )
    pairs = left.join(right, ["group", "block"]).filter("asker < item OR NOT asks")
    return pairs.selectExpr(
        "least(asker, item) AS item_a", "greatest(asker, item) AS item_b"
    )


def _add_deferred_counts(
    candidates: DataFrame, bulk: DataFrame, min_baskets: int
) -> DataFrame:
    """Add the shared baskets that either item deferred to each count, and keep frequent pairs.

    Baskets deferred by both items are counted by array intersection. Any other is deferred by one
    item and smaller than all of the other item's deferred baskets, so only those need a membership
    lookup. For two light items, all bulk baskets are treated as deferred by both.
    """
    a_is_lower = F.get("a.withheld", 0) <= F.get("b.withheld", 0)
    lower = F.when(a_is_lower, F.col("a")).otherwise(F.col("b"))
    upper = F.when(a_is_lower, F.col("b")).otherwise(F.col("a"))
    deferred_overlap = F.array_size(F.array_intersect("a.withheld", "b.withheld"))
    light_overlap = F.array_size(F.array_intersect("a.baskets", "b.baskets"))
    to_check = F.filter(
        lower["withheld"], lambda basket: basket < F.get(upper["withheld"], 0)
    )
    pairs = candidates.withColumns(
        {
            "n_baskets": F.col("n_baskets")
            + F.coalesce(light_overlap, deferred_overlap, F.lit(0)),
            "unchecked": F.when(
                upper["offers"] & light_overlap.isNull(), to_check["basket"]
            ),
            "item": upper["item"],
        }
    )

    members = bulk.select("basket", "item", F.lit(1).alias("found"))
    for index in range(min_baskets - 1):
        n_unchecked = F.greatest(F.array_size("unchecked") - index, F.lit(0))
        viable_pairs = pairs.filter(F.col("n_baskets") + n_unchecked >= min_baskets)
        probes = viable_pairs.withColumn("basket", F.get("unchecked", index))
        joined = lookup_join(probes, members, ["basket", "item"], "left")
        updated_count = F.col("n_baskets") + F.zeroifnull("found")
        pairs = joined.withColumn("n_baskets", updated_count).drop("found")
    return pairs.filter(F.col("n_baskets") >= min_baskets)
