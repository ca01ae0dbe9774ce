"""Tests that packing places every token exactly once in a near-optimal number of sequences."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import sort_rows, rows, settings
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, unpacked, with_conflicting_columns
from tillroll.llm.packing import assemble_sequences, split_into_pieces, pack
from tillroll.llm.packing_plan import best_fit, plan_packing
from tillroll.llm.queries import END_ID


def brute_force_min_sequences(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    options = {
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    }
    return min(
        brute_force_min_sequences(rest, capacity, option)
        for option in options
        if max(option) <= capacity
    )


def assert_valid_plan(plan, histogram, capacity):
    packed_counts = Counter()
    for configuration, count in plan.sequences.items():
        assert sum(configuration) <= capacity and count > 0
        packed_counts.update(
            {length: count * n for length, n in Counter(configuration).items()}
        )
    assert packed_counts == histogram and plan.lower_bound <= plan.n_sequences


def count_contiguous_sequences(packed_df, capacity: int) -> int:
    next_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == next_offsets[sequence_id] <= capacity - length
        next_offsets[sequence_id] += length
    assert sorted(next_offsets) == list(range(len(next_offsets)))
    return len(next_offsets)


@pytest.mark.parametrize("seed", range(12))
def test_small_plans_are_within_one_sequence_of_optimum(seed):
    lengths = random.Random(seed).choices(range(3, 18), k=9)
    plan = plan_packing(Counter(lengths), 24)
    optimum = brute_force_min_sequences(lengths, 24)
    assert_valid_plan(plan, Counter(lengths), 24)
    assert plan.lower_bound <= optimum <= plan.n_sequences <= optimum + 1


def test_plan_is_optimal_for_best_fit_decreasing_worst_case():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert best_fit(histogram, 100, {}).total() == 11_000
    assert plan_packing(histogram, 100).n_sequences == 9000


@pytest.mark.parametrize(
    "mean, spread, scale", [(6.5, 1.1, 1), (6.5, 1.1, 10**7), (5.5, 0.5, 1)]
)
def test_large_plans_beat_best_fit_and_approach_lower_bound(mean, spread, scale):
    lengths = (
        np.random.default_rng(0).lognormal(mean, spread, 200_000).astype(int) % 1024 + 1
    )
    histogram = {length: n * scale for length, n in Counter(lengths.tolist()).items()}
    plan = plan_packing(histogram, 1024)
    assert_valid_plan(plan, histogram, 1024)
    assert plan.n_sequences < min(
        best_fit(histogram, 1024, {}).total(), 1.001 * plan.lower_bound
    )


def test_packing_preserves_all_tokens(odd_docs, tokenizer_file, plain_ids):
    expected = []
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        ids = plain_ids(text)
        for piece, end in enumerate(range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)):
            expected.append(
                (doc_id, piece, max(end - 64, 0), ids[max(end - 64, 0) : end])
            )

    packed_df = pack(split_into_pieces(odd_docs, tokenizer_file, 64, END_ID), 64)
    sequences = {
        row.sequence_id: unpacked(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert count_contiguous_sequences(packed_df, 64) == -(
        -sum(len(row[-1]) for row in expected) // 64
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    length = F.when(F.col("id") % 3 == 0, 7).otherwise(
        F.pmod(F.xxhash64("id"), F.lit(30)) + 1
    )
    pieces = spark.range(6000).select(
        F.col("id").alias("doc_id"), length.alias("length")
    )
    pieces = with_conflicting_columns(
        pieces.withColumns({"piece": F.lit(0), "offset": F.lit("old")})
    )
    layouts = []
    plan = plan_packing(dict(rows(pieces.groupBy("length").count())), 30)
    assert plan.n_sequences <= 1.002 * plan.lower_bound
    for n_partitions in (1, 7):
        with settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
            packed_df = pack(pieces.repartition(n_partitions), 30)
            assert count_contiguous_sequences(packed_df, 30) == plan.n_sequences
            layouts.append(
                sorted(rows(packed_df, "doc_id", "sequence_id", "offset", "rank"))
            )
    assert (
        layouts[0] == layouts[1]
        and len(layouts[0]) == 6000
        and layouts[0][0][-1] == "rank"
    )


def test_empty_input_produces_no_sequences(no_docs, tokenizer_file):
    assert rows(pack(split_into_pieces(no_docs, tokenizer_file, 64, END_ID), 64)) == []


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 64"):
        pack(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            64,
        )
