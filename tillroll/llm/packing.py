"""Pack documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split. The plan is computed from the histogram of piece
lengths (see `packing_plan`), and each piece is assigned a position by its rank among pieces of the
same length. Packing is therefore global, but each task processes only a small subset of the pieces.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import column
from tillroll.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    positions_within_runs,
    slice_batches,
)
from tillroll.llm.inputs import select_texts
from tillroll.llm.packing_plan import PackingPlan, plan_packing
from tillroll.llm.tokenizer import TOKEN_ID_DTYPE, shared_encoder
from tillroll.sources.scratch import stage_as_parquet

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents into `doc_id, piece, start, length, ids`.

    `end_id` is appended to every document, so a null or empty text yields one piece of length 1.
    Documents longer than `capacity` are split into full-length pieces; only the first may be
    shorter. Every row is treated as a document, including rows with a null or duplicate id.
    Empty input returns no rows, and extra columns are ignored regardless of their names.
    """
    get_encoder = shared_encoder(docs.sparkSession, tokenizer_file, end_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids, offsets = flatten_bytes(get_encoder().encode(batch["text"]))
            n_tokens = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
            n_pieces = -(-n_tokens // capacity)
            row = np.repeat(np.arange(len(batch)), n_pieces)
            piece = positions_within_runs(n_pieces)
            end = n_tokens[row] - (n_pieces[row] - 1 - piece) * capacity
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": to_binary_array(
                        ids, sizes_to_offsets(end - start) * TOKEN_ID_DTYPE.itemsize
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_texts(docs).mapInArrow(tokenize_and_split, schema)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each `doc_id, piece, length` row a `sequence_id` and an `offset` in that sequence.

    Sequences are numbered from 0 and filled without gaps. Existing `sequence_id` and `offset`
    columns are replaced, and other columns are preserved. Duplicate rows are packed separately.
    Raises ValueError if a length is null or outside [1, capacity]. Empty input returns no rows.
    """
    pieces = stage_as_parquet(pieces.drop("sequence_id", "offset"), "pieces")
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = dict(pieces.groupBy(length_or_zero).count().collect())
    # Safe to broadcast: the plan has a few configurations per length, regardless of piece count.
    slots = F.broadcast(
        _build_slots(pieces.sparkSession, plan_packing(histogram, capacity))
    )

    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    return (
        _rank_within_length(pieces, histogram)
        .join(slots, join_condition)
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * slot_length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into `sequence_id, doc_ids, offsets, ids`, without padding.

    The offsets mark the document boundaries needed to build an attention mask.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def _rank_within_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0 and return `row, length, rank`.

    The n pieces of each length are salted into about sqrt(n) groups, which keeps window partitions
    small for both the row number within a group and the running total across groups.
    """
    salt_counts = [(length, math.isqrt(count)) for length, count in histogram.items()]
    salted = (
        pieces.select(F.struct(*map(column, pieces.columns)).alias("row"), "length")
        .join(
            F.broadcast(
                _create_long_dataframe(
                    pieces.sparkSession, salt_counts, ("length", "n_salts")
                )
            ),
            "length",
        )
        .withColumn("salt", F.pmod(F.xxhash64("row.doc_id", "row.piece"), "n_salts"))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    group_sizes = salted.groupBy("length", "salt").count()
    group_offsets = group_sizes.select(
        "length", "salt", (running_total - F.col("count")).alias("earlier")
    )
    group_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    numbered = salted.withColumn("place", F.row_number().over(group_window) - 1)
    ranked = numbered.join(group_offsets, ["length", "salt"])
    return ranked.select(
        "row", "length", (F.col("earlier") + F.col("place")).alias("rank")
    )


def _build_slots(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Return the range of piece ranks assigned to each length in each configuration."""
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for configuration, n_sequences in sorted(plan.sequences.items(), reverse=True):
        offset = 0
        for length, copies in Counter(configuration).items():
            end_rank = assigned_counts[length] + copies * n_sequences
            slots.append(
                (
                    length,
                    assigned_counts[length],
                    end_rank,
                    copies,
                    first_sequence,
                    offset,
                )
            )
            assigned_counts[length] = end_rank
            offset += copies * length
        first_sequence += n_sequences
    return _create_long_dataframe(spark, slots, _SLOT_COLUMNS)


def _create_long_dataframe(
    spark: SparkSession, rows: list[tuple], names: tuple[str, ...]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(list(columns), names=names))
