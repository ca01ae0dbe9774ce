"""Test that sliced windows match native Spark windows and keep partitions balanced."""

from __future__ import annotations

import random
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_rows, rows
from tillroll.operators.ranking import (
    first_rows,
    number_rows,
    rank_rows,
    top_k,
    top_ranked,
)
from tillroll.operators.sliced_window import SlicedWindow, SortKey, asc, desc


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return skewed, null-heavy data: one group and one value each cover a third of the rows."""
    rng = random.Random(2)
    records = [
        (
            row_id,
            rng.choice(
                [
                    "hot",
                    rng.choice([None, "", "é", "🛒", "～"]),
                    f"g{rng.randint(1, 99)}",
                ]
            ),
            rng.choice([5, rng.choice([None, -1, 7]), rng.randint(-300, 300)]),
            rng.choice([None, rng.randint(-9, 9)]),
        )
        for row_id in range(3000)
    ]
    return spark.createDataFrame(
        records, "id int, group string, value int, amount int"
    ).checkpoint()


@pytest.mark.parametrize("slices", [1, 2, 7, 64])
@pytest.mark.parametrize("key", [asc("value"), desc("value")])
@pytest.mark.parametrize("groups", [[], ["group"]])
def test_all_functions_match_native_window(lopsided, groups, key, slices):
    amount = F.col("amount")
    partition_window = Window.partitionBy(*groups)
    value_window = partition_window.orderBy(key.order())
    row_window = partition_window.orderBy(key.order(), "id")
    expected_df = lopsided.select(
        "id",
        F.row_number().over(row_window),
        F.rank().over(value_window),
        F.sum(amount).over(row_window),
        F.sum(amount).over(value_window),
        F.sum(amount).over(partition_window),
        F.max(amount).over(partition_window),
        F.max(amount).over(row_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    window = SlicedWindow(lopsided, [key], ["id"], groups, slices)
    actual_df = window.select(
        "id",
        window.row_number(),
        window.rank(),
        window.running_sum(amount),
        window.sum_through_ties(amount),
        window.partition_sum(amount),
        window.partition_max(amount),
        window.preceding_max(amount),
    )
    assert_rows(actual_df, expected_df.collect())


@pytest.mark.parametrize(
    "kind, values",
    [
        (
            "double",
            [None, float("-inf"), -0.0, 0.0, 1e-320, 0.1, float("inf"), float("nan")],
        ),
        ("string", [None, "", " ", '"', "\\", "a\nb", "é", "～", "🛒"]),
        (
            "decimal(38,4)",
            [None, *[Decimal(10**30 + n).scaleb(-4) for n in (1000, 2000, 3000)]],
        ),
        (
            "date",
            [
                None,
                date(1, 1, 1),
                date(1582, 10, 10),
                date(2016, 2, 29),
                date(9999, 12, 31),
            ],
        ),
        (
            "timestamp",
            [None, *[datetime(2018, 1, 1, 0, 0, 0, n, timezone.utc) for n in range(4)]],
        ),
    ],
)
@pytest.mark.parametrize("descending", [False, True])
def test_slice_boundaries_preserve_sort_order_for_each_type(
    spark, kind, values, descending
):
    df = spark.createDataFrame(
        list(enumerate(values * 20)), f"id int, value {kind}"
    ).checkpoint()
    key = SortKey("value", descending)
    window = SlicedWindow(df, [key], ["id"], slices=25)
    expected_df = df.withColumn("rank", F.rank().over(Window.orderBy(key.order())))
    expected = rows(expected_df.orderBy("rank", "id"), "id", "rank")
    assert rows(window.select("id", window.rank())) == expected


@pytest.mark.parametrize("keys", [[], ["group"]])
def test_hot_keys_and_ties_are_split_across_partitions(spark, keys):
    constant_df = spark.range(40_000).withColumns(
        {"group": F.lit("hot"), "value": F.lit(1)}
    )
    window = SlicedWindow(
        constant_df.checkpoint(), [desc("value")], ["id"], keys, slices=10
    )
    ranked_df = window.select(
        window.rank().alias("rank"), F.spark_partition_id().alias("task")
    )
    partition_counts = rows(ranked_df.groupBy("rank", "task").count())
    assert {rank for rank, _, _ in partition_counts} == {1}
    assert max(count for _, _, count in partition_counts) < 8000


def test_supports_cluster_scale_slice_count(lopsided):
    window = SlicedWindow(lopsided, [desc("value")], ["id"], ["group"], slices=1500)
    native_rank = F.rank().over(Window.partitionBy("group").orderBy(F.desc("value")))
    assert_rows(
        window.select("id", window.rank()), lopsided.select("id", native_rank).collect()
    )


def test_rows_are_numbered_in_order_without_gaps(lopsided):
    numbered_df = number_rows(lopsided, [desc("value"), asc("amount")], "id")
    sorted_df = lopsided.orderBy(F.desc("value"), "amount", "id")
    assert rows(numbered_df) == [(*row, n) for n, row in enumerate(rows(sorted_df), 1)]


def test_row_numbers_are_stable_under_downstream_transformations(lopsided):
    numbered_df = number_rows(lopsided, [desc("value")], "id").select(
        "id", "row_number"
    )
    expected = rows(numbered_df)
    assert rows(numbered_df.coalesce(1)) == expected
    assert rows(numbered_df.limit(700)) == expected[:700]
    assert rows(numbered_df.filter("id < 100").orderBy("id")) == sorted(expected)[:100]


@pytest.mark.parametrize("keys", [[], ["group"]])
@pytest.mark.parametrize("k", [1, 3, 2900])
def test_top_ranked_matches_rank_filter(lopsided, keys, k):
    ranked_df = rank_rows(lopsided, "value", "id", keys)
    assert_rows(
        top_ranked(lopsided, "value", k, keys),
        ranked_df.filter(F.col("rank") <= k).collect(),
    )


@pytest.mark.parametrize("key", [asc("value"), desc("value"), desc("group")])
@pytest.mark.parametrize("n", [0, 3, 1000, 2900, 5000])
def test_first_rows_matches_sort_and_limit(lopsided, key, n):
    expected_df = lopsided.orderBy(key.order(), "id").limit(n)
    assert rows(first_rows(lopsided, [key, asc("id")], n)) == rows(expected_df)


def test_top_k_breaks_ties_and_treats_null_as_lowest(spark):
    df = spark.createDataFrame(
        [(3, 5), (1, 5), (2, 5), (4, None), (5, 1)], "id int, value int"
    )
    assert rows(top_k(df, "value", 2, "id"), "id") == [(1,), (2,)]
    assert rows(top_k(df, "value", 3, "id", ascending=True), "id") == [(4,), (5,), (1,)]
