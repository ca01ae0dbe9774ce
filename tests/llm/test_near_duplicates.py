"""Tests for near-duplicate grouping against a brute-force reference, and for sketch accuracy."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from tests.helpers import assert_rows, rows
from tests.llm.corpus import EDGE_CASE_TEXTS_BY_ID, documents, edge_case_texts, words
from tillroll.llm import near_duplicates
from tillroll.llm.minhash import (
    SKETCH_BITS,
    SimilarityConfig,
    band_keys,
    minhash_samples,
    odd_sketches,
    shingle_sets,
)
from tillroll.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def shingles(text: str | None) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_groups(texts: dict[int, str], percent: int) -> list[tuple]:
    sets, components = {n: shingles(text) for n, text in texts.items()}, {
        n: n for n in texts
    }
    for a, b in combinations(texts, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((components[a], components[b]))
            components = {
                n: low if label == high else label for n, label in components.items()
            }
    return [(n, len(sets[n]), components[n], components[n] == n) for n in texts]


def replace_random_words(rng: random.Random, original: list[str], n_edits: int) -> str:
    edit_indices = set(rng.sample(range(len(original)), n_edits))
    return " ".join(
        f"x{rng.random()}" if i in edit_indices else w for i, w in enumerate(original)
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=strategies.lists(edge_case_texts, min_size=2, max_size=2))
def test_shingle_hashing_preserves_intersection_sizes(texts):
    texts = [*texts, " ".join(texts)]
    hashed = [set(hashes.tolist()) for hashes in shingle_sets(pa.array(texts), 5)]
    unhashed = list(map(shingles, texts))
    overlaps = [len(a & b) for a in hashed for b in hashed]
    assert overlaps == [len(a & b) for a in unhashed for b in unhashed]


def test_sketches_estimate_similarity_and_accept_pairs_at_threshold():
    config = SimilarityConfig(85)
    rng = np.random.default_rng(0)
    unions = rng.integers(0, 2**63, (3000, 200)).astype(np.uint64)
    a, b = (
        minhash_samples(list(s), config.n_samples)
        for s in (unions[:, :185], unions[:, 15:])
    )
    odd_bits = np.bitwise_count(
        (odd_sketches(a) ^ odd_sketches(b)).view(np.uint64)
    ).sum(axis=1)
    n_differing = -SKETCH_BITS / 4 * np.log(1 - 2 * odd_bits / SKETCH_BITS)
    estimates = 1 - n_differing / config.n_samples
    assert abs(estimates.mean() - 0.85) < 0.003 and estimates.std() < 0.026
    assert odd_bits.max() <= config.max_odd_bits < 0.15 * SKETCH_BITS

    band_matches = band_keys(a, config.n_bands) == band_keys(b, config.n_bands)
    assert band_matches.any(axis=1).all() and abs(band_matches.mean() - 0.85**6) < 0.01


@pytest.mark.parametrize("percent, tile_side", [(85, 3), (80, 1024)])
def test_groups_match_brute_force(spark, percent, tile_side):
    rng = random.Random(percent)
    original = words(rng, 120)
    prefix = words(rng, 60)
    unique_words = [f"w{n}" for n in range(400)]
    texts = [
        *(replace_random_words(rng, original, rng.randint(1, 4)) for _ in range(60)),
        *(" ".join(prefix + words(rng, rng.randint(3, 12))) for _ in range(60)),
        *(" ".join(unique_words[start : start + 100]) for start in range(0, 300, 6)),
        # Threshold boundary cases: 17/20 shared shingles is exactly 85%, and 16/20 exactly 80%.
        *(
            " ".join(f"{tag}{n}" for n in range(size))
            for tag, size in zip("aabb", (24, 21, 24, 20))
        ),
        *(
            "Few words",
            "few\tWORDS\n",
            "few words more",
            "Émile",
            "émile",
            "few\xa0words",
        ),
    ]
    texts_by_id = dict(zip(rng.sample(range(-50, 900), len(texts)), texts))
    groups = near_duplicate_groups(
        documents(spark, texts_by_id.items()), SimilarityConfig(percent), tile_side
    )
    assert_rows(groups, brute_force_groups(texts_by_id, percent))


def test_large_group_needs_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(3)
    original_confirmed = near_duplicates._confirmed
    pair_counts = []
    original = words(rng, 200)
    texts = [replace_random_words(rng, original, n % 3) for n in range(3000)]

    def confirmed_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    groups = near_duplicate_groups(
        documents(spark, enumerate(texts)), SimilarityConfig(85)
    )
    assert rows(groups.groupBy("component_id").count()) == [(0, 3000)]
    assert sum(pair_counts) < 10 * len(texts)


def test_edge_count_stays_linear_for_many_documents_near_threshold(spark, monkeypatch):
    rng = random.Random(4)
    original_merged = near_duplicates._merged
    edge_counts = []
    original = words(rng, 150)
    texts = dict(
        enumerate(replace_random_words(rng, original, 2 + n % 3) for n in range(700))
    )

    def merged_spy(groups, edges):
        edge_counts.append(edges.count())
        return original_merged(groups, edges)

    monkeypatch.setattr(near_duplicates, "_merged", merged_spy)
    groups = near_duplicate_groups(
        documents(spark, texts.items()), SimilarityConfig(85)
    )
    assert_rows(groups, brute_force_groups(texts, 85))
    assert 0 < edge_counts[0] < SimilarityConfig(85).n_bands * len(texts)


def test_deduplication_handles_edge_cases_and_preserves_columns(odd_docs):
    expected = brute_force_groups(EDGE_CASE_TEXTS_BY_ID, 80)
    assert_rows(near_duplicate_groups(odd_docs), expected)
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_rows(deduplicated_df, odd_docs.filter("doc_id != 5").distinct().collect())


def test_empty_input_produces_no_groups(no_docs):
    assert rows(near_duplicate_groups(no_docs)) == []


def test_rejects_low_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(30)
