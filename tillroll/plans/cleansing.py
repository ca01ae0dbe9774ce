"""Label normalization and deduplication for the flat sales table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import fold_case_and_accents
from tillroll.operators.duplicates import find_duplicate_rows
from tillroll.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    lookup_join,
)
from tillroll.plans.quality import find_spelling_variants
from tillroll.sources.scratch import checkpoint

NORMALIZED_COLUMNS = (
    "ship_mode",
    "segment",
    "country",
    "state",
    "region",
    "category",
    "sub_category",
    "product_name",
)


def normalize_labels(
    lines: DataFrame, cols: Sequence[str] = NORMALIZED_COLUMNS
) -> DataFrame:
    """Map labels differing only in case, accents or space padding to their most common spelling.

    Only the variant spellings are joined to the lines, using a broadcast join when small enough.
    """
    match_key = F.trim(fold_case_and_accents(F.col("label")))
    variants = checkpoint(find_spelling_variants(lines, cols, match_key))
    estimated_bytes = F.sum(
        F.octet_length("label") + F.octet_length("usual_label") + 32
    )
    for name, n_bytes in variants.groupBy("column_name").agg(estimated_bytes).collect():
        lookup_df = variants.filter(F.col("column_name") == name).select(
            "label", "usual_label"
        )
        lookup_df = (
            F.broadcast(lookup_df) if n_bytes <= MAX_BROADCAST_BYTES else lookup_df
        )
        lines = lookup_join(
            lines, lookup_df.withColumnRenamed("label", name), [name], "left"
        )
        lines = lines.withColumn(name, F.coalesce("usual_label", name)).drop(
            "usual_label"
        )
    return lines


def split_duplicates(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into first occurrences with `n_copies` and duplicates with `kept_row_id`."""
    duplicates = checkpoint(find_duplicate_rows(lines, "row_id"))
    # Duplicates get a count of 0 so that they are filtered out below.
    counts = duplicates.selectExpr(
        "stack(2, row_id, 0L, first_key, n_copies) AS (row_id, n_copies)"
    )
    counts = broadcast_if_small(counts.distinct(), 2 * duplicates.count())
    deduped_df = (
        lines.join(counts, "row_id", "left")
        .fillna({"n_copies": 1})
        .filter("n_copies > 0")
    )
    return deduped_df, duplicates.drop("n_copies").withColumnRenamed(
        "first_key", "kept_row_id"
    )
