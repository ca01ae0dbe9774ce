"""Join helpers for skewed keys and very large stored tables."""

from __future__ import annotations

import heapq
import operator
from collections.abc import Sequence
from functools import reduce
from itertools import chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# About 16 MB of bigint keys.
MAX_BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_BYTES = 8 * MAX_BROADCAST_KEYS
# Limits on the key blocks collected per batch and the key ranges pushed down to the scan.
MAX_KEY_BLOCKS = 10_000
MAX_KEY_RANGES = 32


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides of the join come
    directly from a shuffle. A side already grouped by the join key would skip its shuffle,
    leaving all rows of a hot key in one task. Also joining on the key's hash forces the
    shuffle and provides a cheap leading sort key.
    """
    key_aliases = {key: f"_key{index}" for index, key in enumerate(keys)}
    same_key = [
        F.col(left).eqNullSafe(F.col(right)) for left, right in key_aliases.items()
    ]
    same_hash = F.xxhash64(*key_aliases) == F.xxhash64(*key_aliases.values())
    joined = df.join(
        lookup.withColumnsRenamed(key_aliases), [same_hash, *same_key], how
    )
    return joined.drop(*key_aliases.values())


def broadcast_if_small(keys: DataFrame, n_keys: int) -> DataFrame:
    """Add a broadcast hint if `n_keys` is within the limit. Assumes a few fixed-width columns."""
    return F.broadcast(keys) if n_keys <= MAX_BROADCAST_KEYS else keys


def semi_join_batch_keys(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large stored table whose key occurs in a much smaller batch.

    Integer keys are assigned sequentially, so a batch covers a few narrow key ranges. Those
    range predicates are pushed down to the scan, where Parquet statistics skip most of the table.
    """
    keys = batch.select(key).filter(F.col(key).isNotNull())
    if not isinstance(keys.schema[key].dataType, IntegralType):
        return stored.join(keys.distinct(), key, "left_semi")
    ranges, n_keys = _key_ranges(keys, key)
    in_range = reduce(
        operator.or_, [F.col(key).between(*bounds) for bounds in ranges], F.lit(False)
    )
    return stored.filter(in_range).join(
        broadcast_if_small(keys.distinct(), n_keys), key, "left_semi"
    )


def anti_join_stored_keys(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the batch rows whose key is not already in a large stored table."""
    return batch.join(
        semi_join_batch_keys(stored.select(key), batch, key), key, "left_anti"
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def _key_ranges(keys: DataFrame, key: str) -> tuple[list[tuple[int, int]], int]:
    """Return a few ranges covering all keys, split at the widest gaps, and the key count."""
    # Increase the block size until the count fits the limit; the last shift yields at most 4,096.
    for shift in (16, 28, 40, 52):
        blocks = (
            keys.groupBy(F.shiftright(key, shift))
            .agg(
                F.min(key).alias("low"),
                F.max(key).alias("high"),
                F.count("*").alias("n_keys"),
            )
            .take(MAX_KEY_BLOCKS + 1)
        )
        if len(blocks) <= MAX_KEY_BLOCKS:
            break
    if not blocks:
        return [], 0
    blocks.sort(key=lambda block: block.low)
    gaps = [(prev.high, curr.low) for prev, curr in pairwise(blocks)]
    widest_gaps = sorted(
        heapq.nlargest(MAX_KEY_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [blocks[0].low, *chain.from_iterable(widest_gaps), blocks[-1].high]
    return list(zip(bounds[::2], bounds[1::2])), sum(block.n_keys for block in blocks)
