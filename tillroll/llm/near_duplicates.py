"""Near-duplicate document detection using MinHash LSH, odd sketches and exact verification.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates add no work.
2. Nodes with a matching band share a bucket. Each is compared with the bucket's *hub*, its most
   connected member, so linking a group of n near-duplicates takes about n comparisons.
3. Members outside their hub's group are *unmatched* (the `stray` column). They are compared with
   the rest of their bucket in tiles of bounded size, so no bucket is ever capped or skipped. Each
   tile returns only the links needed to merge its groups, rather than all matching pairs.

Pairs are prefiltered by the XOR of their odd sketches. Only the remaining candidates are verified
against their full shingle sets, and only those documents are shingled a second time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import column
from tillroll.llm.batches import (
    to_list_array,
    matrix_to_list_array,
    sizes_to_offsets,
    positions_within_runs,
    slice_batches,
)
from tillroll.llm.inputs import deduplicate_by_id, select_texts
from tillroll.llm.minhash import (
    SKETCH_BITS,
    SimilarityConfig,
    band_keys,
    minhash_samples,
    odd_sketches,
    shingle_sets,
)
from tillroll.operators.components import connected_components
from tillroll.operators.joins import broadcast_if_small, lookup_join
from tillroll.sources.scratch import stage_as_parquet, temporary_stages

# Approximate limits on members and shingles per tile side; whichever is reached first applies.
TILE_SIDE = 1024
TILE_SHINGLES = 500_000
_SKETCH_WORDS = SKETCH_BITS // 64


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, kept` for every document.

    Documents are linked if the Jaccard similarity of their shingle sets is at or above the
    threshold. `component_id` is the smallest id in the connected component, and that document is
    kept. Null texts and texts without words are never linked. Long texts are not truncated. Rows
    with a null id are dropped, and the rest are deduplicated by id.
    Empty input returns no rows, and extra columns are ignored regardless of their names.
    """
    texts = deduplicate_by_id(select_texts(docs), "doc_id", "text")
    with temporary_stages(docs.sparkSession) as persist_result:
        return persist_result(_compute_groups(texts, similarity, tile_side), "groups")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the document kept from each `near_duplicate_groups` group, with all its columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    with temporary_stages(docs.sparkSession) as persist_result:
        groups = _compute_groups(select_texts(docs), similarity, TILE_SIDE)
        duplicates = persist_result(
            groups.filter("NOT kept").select("doc_id"), "copies"
        )
    deduplicated = docs.join(
        broadcast_if_small(duplicates, duplicates.count()), "doc_id", "left_anti"
    )
    return deduplicated.select(*map(column, docs.columns))


def _compute_groups(
    texts: DataFrame, similarity: SimilarityConfig, tile_side: int
) -> DataFrame:
    sketches = stage_as_parquet(_compute_sketches(texts, similarity), "sketches")
    non_empty = sketches.filter("n_shingles > 0")
    representatives = non_empty.groupBy("digest").agg(F.min("doc_id").alias("node"))
    nodes = stage_as_parquet(
        non_empty.withColumnRenamed("doc_id", "node").join(
            representatives, "node", "left_semi"
        ),
        "nodes",
    )

    members = _bucket_members(nodes)
    links = _confirmed(
        _hub_candidate_pairs(members, nodes, similarity), texts, similarity
    )
    groups = connected_components(links)
    assignments = _assign_to_tiles(members, groups, nodes, tile_side)
    groups = _merged(groups, _link_unmatched_members(assignments, texts, similarity))

    digest_components = nodes.select("digest", "node").join(groups, "node", "left")
    labelled = lookup_join(
        sketches.select("doc_id", "n_shingles", "digest"),
        digest_components,
        ["digest"],
        "left",
    )
    return labelled.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "node", "doc_id").alias("component_id"),
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], similarity.shingle_words)
            samples = minhash_samples(sets, similarity.n_samples)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingle_set) for shingle_set in sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets
                    ],
                    "bands": matrix_to_list_array(
                        band_keys(samples, similarity.n_bands)
                    ),
                    "sketch": matrix_to_list_array(odd_sketches(samples)),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return `bucket, size, hub, node, n_shingles` for each non-hub member of a bucket.

    The hub is the member with the largest total bucket size. Among edited copies of a document,
    this is the one closest to the original.
    """
    entries = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    bucket_sizes = (
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    collisions = stage_as_parquet(
        lookup_join(entries, bucket_sizes, ["bucket"]), "buckets"
    )
    connectivity = collisions.groupBy("node").agg(F.sum("size").alias("reach"))
    hub_node = F.max_by("node", F.struct("reach", F.bitwise_not("node")))
    hubs = (
        collisions.join(connectivity, "node")
        .groupBy("bucket")
        .agg(hub_node.alias("hub"))
    )
    return stage_as_parquet(
        lookup_join(collisions, hubs, ["bucket"]).filter("node != hub"), "members"
    )


def _hub_candidate_pairs(
    members: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the member-hub pairs `a, b` that pass the size and sketch filters."""
    pairs = members.selectExpr("node AS a", "hub AS b").distinct()
    with_sketches = _join_node_attributes(
        pairs, nodes.select("node", "n_shingles", "sketch")
    )
    odd_bits = " + ".join(
        f"bit_count(sketch_a[{i}] ^ sketch_b[{i}])" for i in range(_SKETCH_WORDS)
    )
    size_columns = ("n_shingles_a", "n_shingles_b")
    return with_sketches.filter(
        (F.expr(odd_bits) <= similarity.max_odd_bits)
        & (
            100 * F.least(*size_columns)
            >= similarity.percent * F.greatest(*size_columns)
        )
    ).select("a", "b")


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    pairs = stage_as_parquet(pairs, "pairs")
    sets = _compute_shingle_sets(
        pairs.select(F.explode(F.array("a", "b"))), texts, similarity
    )
    # intersection >= p * union, rearranged so that the intersection is computed only once.
    intersection_size = F.size(F.array_intersect("shingles_a", "shingles_b")).cast(
        "long"
    )
    total_size = F.size("shingles_a").cast("long") + F.size("shingles_b")
    meets_threshold = (
        100 + similarity.percent
    ) * intersection_size >= similarity.percent * total_size
    return (
        _join_node_attributes(pairs, stage_as_parquet(sets, "sets"))
        .filter(meets_threshold)
        .select("a", "b")
    )


def _compute_shingle_sets(
    ids: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `node, shingles` for the documents in the single-column DataFrame `ids`."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], similarity.shingle_words)
            shingles = to_list_array(
                np.concatenate(sets).view(np.int64),
                [len(shingle_set) for shingle_set in sets],
            )
            yield pa.record_batch({"node": batch["doc_id"], "shingles": shingles})

    distinct_ids = broadcast_if_small(ids.toDF("doc_id").distinct(), ids.count())
    selected_texts = texts.join(distinct_ids, "doc_id", "left_semi")
    return selected_texts.mapInArrow(shingle_batches, "node long, shingles array<long>")


def _assign_to_tiles(
    members: DataFrame, groups: DataFrame, nodes: DataFrame, tile_side: int
) -> DataFrame:
    """Partition each bucket that still spans multiple groups into a grid of tiles.

    Unmatched members are hashed to grid rows as queries (`asks`), and all members to grid columns.
    """
    labelled = members.filter("size > 2").join(groups, "node", "left")
    labelled = lookup_join(
        labelled, groups.toDF("hub", "hub_component"), ["hub"], "left"
    ).selectExpr(
        "bucket",
        "node",
        "n_shingles",
        "coalesce(component, node) AS component",
        "coalesce(component, node) != coalesce(hub_component, hub) AS stray",
    )
    side_fraction = F.greatest(
        F.lit(1 / tile_side), F.col("n_shingles") / TILE_SHINGLES
    )
    weight = side_fraction.cast("decimal(18, 9)")
    grids = (
        labelled.groupBy("bucket")
        .agg(
            F.ceil(F.sum(F.when(F.col("stray"), weight))).cast("long").alias("n_rows"),
            F.ceil(F.sum(weight)).cast("long").alias("n_columns"),
            (F.min("component") != F.max("component")).alias("mixed"),
        )
        .filter("mixed")
    )
    assignments_expr = """inline(concat(
        transform(sequence(0, n_rows - 1), r ->
            struct(xxhash64(bucket, r, pmod(xxhash64(node), n_columns)) AS tile, false AS asks)),
        IF(NOT stray, array(), transform(sequence(0, n_columns - 1), c ->
            struct(xxhash64(bucket, pmod(xxhash64(node), n_rows), c) AS tile, true AS asks)))))"""
    return (
        lookup_join(labelled, grids, ["bucket"])
        .join(nodes.select("node", "sketch"), "node")
        .selectExpr(
            "node", "component", "stray", "n_shingles", "sketch", assignments_expr
        )
    )


def _link_unmatched_members(
    assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prefilter each tile by sketch, then verify the candidates against their full shingle sets."""
    find_pairs = partial(
        _find_candidate_pairs, percent=similarity.percent, odd=similarity.max_odd_bits
    )

    def select_candidates(tile: pa.RecordBatch) -> pa.RecordBatch:
        return tile.take(np.union1d(*find_pairs(tile)))

    def find_links(tile: pa.RecordBatch) -> pa.RecordBatch:
        return _verify_candidate_pairs(tile, *find_pairs(tile), similarity.percent)

    candidates = stage_as_parquet(
        _apply_per_tile(assignments, select_candidates, assignments.schema), "seats"
    )
    with_shingles = candidates.join(
        _compute_shingle_sets(candidates.select("node"), texts, similarity), "node"
    )
    return _apply_per_tile(with_shingles, find_links, "a long, b long")


def _apply_per_tile(
    assignments: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema
) -> DataFrame:
    """Apply `func` to each tile. Most tiles are tiny, so they are sent to Python in batches."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "seats", 4 * TILE_SIDE):
            tiles = (
                pa.RecordBatch.from_struct_array(tile.values) for tile in batch["seats"]
            )
            yield pa.concat_batches(list(map(func, tiles)))

    tiles = assignments.groupBy("tile").agg(
        F.collect_list(F.struct(assignments.columns)).alias("seats")
    )
    return tiles.select("seats").mapInArrow(process_batches, schema)


def _find_candidate_pairs(
    tile: pa.RecordBatch, percent: int, odd: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of cross-group pairs that pass the size and sketch filters."""
    node, group, is_unmatched, is_query, size = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("node", "component", "stray", "asks", "n_shingles")
    )
    left = np.flatnonzero(is_query)[:, None]
    right = np.flatnonzero(~is_query)
    odd_bits = np.zeros((len(left), len(right)), np.uint16)
    for word in (
        tile["sketch"].flatten().to_numpy().view(np.uint64).reshape(-1, _SKETCH_WORDS).T
    ):
        odd_bits += np.bitwise_count(word[left] ^ word[right])
    rows, columns = np.nonzero(
        (odd_bits <= odd)
        & (group[left] != group[right])
        & (~is_unmatched[right] | (node[left] < node[right]))
        & (100 * size[left] >= percent * size[right])
        & (100 * size[right] >= percent * size[left])
    )
    return left[rows, 0], right[columns]


def _verify_candidate_pairs(
    tile: pa.RecordBatch,
    query_indices: np.ndarray,
    candidate_indices: np.ndarray,
    percent: int,
) -> pa.RecordBatch:
    """Verify pairs by exact Jaccard similarity and return one link per merge of two groups."""
    node, group, size = (
        np.array(tile[name]) for name in ("node", "component", "n_shingles")
    )
    shingles = tile["shingles"].flatten().dictionary_encode()
    codes = shingles.indices.to_numpy()
    offsets = sizes_to_offsets(size)
    in_query = np.zeros(len(shingles.dictionary), bool)
    links = []

    distinct_queries, starts = np.unique(query_indices, return_index=True)
    for query, candidates in zip(
        distinct_queries, np.split(candidate_indices, starts[1:])
    ):
        candidates = candidates[group[candidates] != group[query]]
        query_codes = codes[offsets[query] : offsets[query + 1]]
        candidate_codes = codes[
            np.repeat(offsets[candidates], size[candidates])
            + positions_within_runs(size[candidates])
        ]
        in_query[query_codes] = True
        intersection_size = np.diff(
            sizes_to_offsets(in_query[candidate_codes])[
                sizes_to_offsets(size[candidates])
            ]
        )
        in_query[query_codes] = False

        matches = candidates[
            100 * intersection_size
            >= percent * (size[query] + size[candidates] - intersection_size)
        ]
        matched_groups, first_per_group = np.unique(group[matches], return_index=True)
        links += [
            (node[query], matched_node)
            for matched_node in node[matches[first_per_group]]
        ]
        group[np.isin(group, matched_groups)] = group[query]
    return pa.record_batch(
        list(np.array(links, np.int64).reshape(-1, 2).T), names=["a", "b"]
    )


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the groups connected by `links` and return the updated `node, component` mapping."""
    links = stage_as_parquet(links, "links")
    if links.isEmpty():
        return groups
    component_links = _join_node_attributes(links, groups, "left")
    merged_components = connected_components(
        component_links.selectExpr(
            "coalesce(component_a, a)", "coalesce(component_b, b)"
        )
    )
    with_new_labels = lookup_join(
        groups, merged_components.toDF("component", "joined"), ["component"], "left"
    )
    relabelled = with_new_labels.selectExpr(
        "node", "coalesce(joined, component) AS component"
    )
    return relabelled.unionByName(merged_components).distinct()


def _join_node_attributes(
    pairs: DataFrame, attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `attributes` on its first column, adding each other column `x` as `x_a` and `x_b`."""
    for endpoint in ("a", "b"):
        names = [endpoint, *(f"{name}_{endpoint}" for name in attributes.columns[1:])]
        pairs = lookup_join(pairs, attributes.toDF(*names), [endpoint], how)
    return pairs
