"""Helpers for normalising, deduplicating and sampling operator input DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import column
from tillroll.llm.batches import limit_arrow_batch_size
from tillroll.operators.joins import broadcast_if_small


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` for Python workers, replacing null text with an empty string."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def deduplicate_by_id(df: DataFrame, key: str, *content_cols: str) -> DataFrame:
    """Deduplicate rows by an integer key column, dropping rows with a null key.

    For each duplicate key, keep the row with the largest hash of `content_cols`. Duplicates are
    detected from the key column alone, so only rows with duplicate keys are shuffled in full.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    n_duplicate_keys = duplicate_keys.count()
    if not n_duplicate_keys:
        return df
    duplicate_keys = broadcast_if_small(duplicate_keys, n_duplicate_keys)
    max_hash_row = F.max_by(
        F.struct(*map(column, df.columns)), F.xxhash64(*content_cols)
    )
    deduped = (
        df.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(max_hash_row.alias("row"))
    )
    return deduped.select("row.*").unionByName(
        df.join(duplicate_keys, key, "left_anti")
    )


def labels_to_targets(labels: DataFrame, label_col: str) -> DataFrame:
    """Return `doc_id, target`, averaging each document's non-null labels to a value in [0, 1]."""
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), column(label_col).cast("double").alias("target")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.avg("target").alias("target"))


def sample_by_key_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return the `max_rows` rows with the smallest key hashes, independent of partitioning."""
    # Prefilter to about twice the sample size, since a single task applies the final limit.
    scaled_hash = F.xxhash64(F.lit("draw"), key) / 2.0**64 + 0.5
    candidates = df.filter(scaled_hash <= (2 * max_rows + 100) / max(df.count(), 1))
    return candidates.orderBy(scaled_hash, key).limit(max_rows)


def sample_labelled_documents(
    docs: DataFrame, targets: DataFrame, max_rows: int
) -> DataFrame:
    """Return `doc_id, text, target` for at most `max_rows` documents, sampled by id only."""
    texts = select_texts(docs)
    sampled_targets = sample_by_key_hash(
        targets.join(texts, "doc_id", "left_semi"), "doc_id", max_rows
    )
    grouped = texts.join(F.broadcast(sampled_targets), "doc_id").groupBy("doc_id")
    return grouped.agg(F.max("text").alias("text"), F.max("target").alias("target"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
