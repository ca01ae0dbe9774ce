"""Tests for joins, frequent pairs, connected components and duplicates, checked by brute force."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, explain_plan, rows, settings
from tillroll.operators import baskets, components, joins
from tillroll.operators.aggregates import above_average, latest_per_key
from tillroll.operators.duplicates import find_duplicate_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_lookup_join_matches_null_keys_and_keeps_all_rows(spark):
    lines = spark.createDataFrame(
        [("a", 1), (None, 2), ("", 3), ("z", 4)], "key string, n int"
    )
    names = spark.createDataFrame(
        [("a", "A"), (None, "none"), ("", "empty")], ["key", "name"]
    )
    expected = [("a", 1, "A"), (None, 2, "none"), ("", 3, "empty"), ("z", 4, None)]
    assert_rows(joins.lookup_join(lines, names, ["key"], "left"), expected)


def test_lookup_join_enables_aqe_skew_handling_unlike_plain_join(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    lines = spark.range(200_000, numPartitions=16).withColumn("key", key)
    key_counts = lines.groupBy("key").count()
    skew_conf = {
        **NO_BROADCAST,
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "30k",
    }
    with settings(spark, skew_conf):
        baseline, actual = lines.join(key_counts, "key"), joins.lookup_join(
            lines, key_counts, ["key"]
        )
        baseline, actual = (
            df.agg(F.sum(F.col("id") * F.col("count"))) for df in (baseline, actual)
        )
        assert baseline.collect() == actual.collect()
    assert "skew=true" not in explain_plan(baseline)
    assert "skew=true" in explain_plan(actual)


def test_semi_join_pushes_down_key_range_filters(spark, tmp_path):
    spark.range(-5, 1000).union(spark.range(2**62, 2**62 + 3)).write.parquet(
        f"{tmp_path}/t"
    )
    batch = spark.createDataFrame(
        [(-1,), (7,), (7,), (9,), (None,), (2**62,), (2**40,)], "id long"
    )
    actual = joins.semi_join_batch_keys(
        spark.read.parquet(f"{tmp_path}/t"), batch, "id"
    )
    assert_rows(actual, [(-1,), (7,), (9,), (2**62,)])
    assert "GreaterThanOrEqual(id,-1),LessThanOrEqual(id,-1)" in explain_plan(
        actual, "formatted"
    )


def test_semi_join_matches_sparse_keys_across_bigint_range(spark):
    stored, batch = (
        spark.range(n).select(F.xxhash64("id").alias("key")) for n in (30_000, 20_000)
    )
    assert joins.semi_join_batch_keys(stored, batch, "key").count() == 20_000


def test_keys_are_broadcast_only_within_the_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)
    with settings(spark, NO_BROADCAST):
        at_limit, over_limit = (
            joins.semi_join_batch_keys(spark.range(99), spark.range(n), "id")
            for n in (10, 11)
        )
        assert "Broadcast" in explain_plan(
            at_limit
        ) and "Broadcast" not in explain_plan(over_limit)
        assert (at_limit.count(), over_limit.count()) == (10, 11)


def test_latest_per_key_returns_whole_rows(spark):
    versions = [
        (1, None, None, "stored"),
        (1, 5, 1, "old"),
        (1, 5, 2, None),
        (2, None, None, "b"),
    ]
    df = spark.createDataFrame(versions, "key int, sent int, id int, value string")
    assert_rows(latest_per_key(df, "key", ["sent", "id"]), versions[2:])


def test_above_average_compares_rounded_amounts_with_the_exact_mean(spark):
    amounts = [0.1, 0.2, 0.3, 0.20004, 0.20005, 0.1999, None]
    df = spark.createDataFrame([(amount,) for amount in amounts], "x double")
    assert_rows(above_average(df, "x"), [(0.3,), (0.20005,)])


def test_hash_collisions_are_not_reported_as_duplicates(spark):
    # Spark's hash skips nulls, so the first two rows collide.
    values = [(1, "x", None), (2, None, "x"), (4, None, "x"), (3, None, "x")]
    df = spark.createDataFrame(values, "id int, a string, b string")
    assert_rows(
        find_duplicate_rows(df, "id"), [(3, None, "x", 2, 3), (4, None, "x", 2, 3)]
    )


def brute_force_pairs(entries, min_baskets):
    items_by_basket = defaultdict(set)
    for basket, item in entries:
        if basket is not None and item is not None:
            items_by_basket[basket].add(item)
    support = Counter(itertools.chain.from_iterable(items_by_basket.values()))
    pair_counts = Counter(
        p
        for items in items_by_basket.values()
        for p in itertools.combinations(sorted(items), 2)
    )
    return [
        (a, b, n, n * len(items_by_basket) / (support[a] * support[b]))
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]


@pytest.mark.parametrize("max_small", [2, baskets.MAX_SMALL_BASKET])
@pytest.mark.parametrize("min_baskets", [2, 3, 5])
def test_frequent_pairs_match_brute_force(spark, monkeypatch, min_baskets, max_small):
    monkeypatch.setattr(baskets, "MAX_SMALL_BASKET", max_small)
    monkeypatch.setattr(baskets, "ITEMS_PER_BLOCK", 8)
    rng = random.Random(min_baskets)
    sizes = [200, 60, 60, 40, 40, 30, *[rng.randint(1, 5) for _ in range(250)]]
    entries = [
        (b, int(rng.expovariate(0.04)))
        for b, size in enumerate(sizes)
        for _ in range(size)
    ]
    entries += [(None, 1), (None, 2), (1, None), (999, None)]
    df = spark.createDataFrame(entries, "basket int, item int")
    actual = baskets.frequent_pairs(df, "basket", "item", min_baskets)
    assert_rows(actual, brute_force_pairs(entries, min_baskets))


def test_large_baskets_add_support_without_enumerating_pairs(spark):
    # Enumerating the pairs in these two baskets would produce ten billion rows.
    large_baskets = spark.range(200_000).select(
        F.col("id") % 2 - 2, F.floor(F.col("id") / 2)
    )
    small_baskets = spark.range(100_000).select(F.floor(F.col("id") / 2), "id")
    actual = baskets.frequent_pairs(
        large_baskets.union(small_baskets).toDF("basket", "item"), "basket", "item", 3
    )
    assert rows(actual.groupBy("n_baskets").count()) == [(3, 50_000)]


def count_bulk_pair_rows(spark, monkeypatch, entries) -> tuple[list[tuple], int]:
    """Return pairs found in at least three baskets and the candidate row count for bulk baskets."""
    generate_pairs = baskets._pairs_in_groups
    counts = []

    def generate_and_count_pairs(members):
        counts.append((pairs := generate_pairs(members)).count())
        return pairs

    monkeypatch.setattr(baskets, "_pairs_in_groups", generate_and_count_pairs)
    df = spark.createDataFrame(entries, "basket int, item int")
    return rows(baskets.frequent_pairs(df, "basket", "item", 3)), sum(counts)


@pytest.mark.parametrize("side", [37, 73])
def test_low_overlap_bulk_baskets_generate_no_extra_candidates(
    spark, monkeypatch, side
):
    # Items are points and baskets are lines in a finite plane, so two share at most one item.
    entries = [
        (slope * side + (y - slope * x) % side, x * side + y)
        for x, y, slope in itertools.product(range(side), range(side), range(4))
    ]
    entries += [(basket, -1) for basket, item in entries if item == 0]
    actual, n_candidates = count_bulk_pair_rows(spark, monkeypatch, entries)
    assert [pair[:3] for pair in actual] == [(-1, 0, 4)] and n_candidates == 4


def test_candidates_for_items_in_many_bulk_baskets_are_bounded_by_cooccurrences(
    spark, monkeypatch
):
    # Forty items share 12 baskets (220 basket triples), and one item is also in 500 other baskets.
    entries = list(itertools.product(range(12), range(40)))
    entries += [
        (b, item) for b in range(100, 600) for item in (0, *range(40 * b, 40 * b + 40))
    ]
    actual, n_candidates = count_bulk_pair_rows(spark, monkeypatch, entries)
    assert len(actual) == 40 * 39 / 2 and n_candidates <= 12 * len(actual)


def test_frequent_pairs_rejects_min_baskets_below_two(spark):
    with pytest.raises(ValueError, match="at least 2"):
        baskets.frequent_pairs(spark.range(1), "id", "id", 1)


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    chain = range(400)
    star = range(1000, 1200)
    ring = range(2000, 2003)
    edges = [*itertools.pairwise(chain), *[(1100, leaf) for leaf in star]]
    edges += [*itertools.permutations(ring, 2), (3000, 3000), (3001, None)]
    graph = spark.createDataFrame(edges, "a int, b int")
    labels = components.connected_components(graph)
    nodes_by_label = defaultdict(list)
    for node, label in sorted(rows(labels)):
        nodes_by_label[label].append(node)
    assert sorted(nodes_by_label.values()) == [list(chain), list(star), list(ring)]
    assert all(label == min(nodes) for label, nodes in nodes_by_label.items())


def test_component_labels_do_not_depend_on_partitioning(spark):
    chain = spark.range(500).select("id", F.col("id") + 1)
    for n_partitions in ("1", "7"):
        with settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            labels = components.connected_components(chain)
            assert rows(labels.select("component").distinct()) == [(0,)]
