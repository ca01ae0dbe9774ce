"""Detection of duplicate rows that have different keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.aggregates import summarize
from tillroll.operators.joins import broadcast_if_small, lookup_join
from tillroll.operators.profile import find_duplicate_keys
from tillroll.sources.scratch import checkpoint


def find_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Return rows that match a row with a smaller key on all non-key columns (null-safe).

    Adds `first_key` and `n_copies`, which includes the first occurrence. Only 64-bit hashes are
    shuffled for the full table. Rows that share a hash are then compared in full, so a hash
    collision adds a little work but does not affect the result.
    """
    value_cols = [name for name in df.columns if name != key]
    hashed = df.withColumn("_content_hash", F.xxhash64(*value_cols))
    dup_hashes = checkpoint(
        find_duplicate_keys(hashed, ["_content_hash"]).select("_content_hash")
    )
    candidates = hashed.join(
        broadcast_if_small(dup_hashes, dup_hashes.count()), "_content_hash", "left_semi"
    )
    candidates = checkpoint(candidates.select(df.columns))
    dup_groups = summarize(
        candidates,
        value_cols,
        F.col("n_copies") > 1,
        first_key=F.min(key),
        n_copies=F.count("*"),
    )
    return lookup_join(candidates, dup_groups, value_cols).filter(
        F.col(key) > F.col("first_key")
    )
