"""Split a folder of CSV files into raw records, regardless of file or field size.

Spark's `multiLine` reader processes each file in one task, and a single unclosed quote makes it
consume the records that follow. This module reads files as lines, which Spark splits into blocks.

A line that leaves a quoted field open is joined with the following lines if the next line with an
unescaped quote validly closes the record. Otherwise the quote is treated as a stray and the line
is its own record. Only lines *flagged* by `_quote_flags` therefore matter, and the parser state is
a single bit, whether a record is open:

1. A first pass summarizes each block's state transition.
2. A window over the blocks of each file computes each block's initial state.
3. A second pass splits each block locally. Only records that cross a block boundary (a `seam`)
   are shuffled.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.aggregates import summarize
from tillroll.sources.scratch import checkpoint

REJECT_REASON = "reject_reason"
STRAY_QUOTES = "stray_quotes"

# An RFC 4180 field: either quoted, with embedded quotes doubled, or unquoted.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",\r\n]*+)'

# Bit flags. A flagged line cannot be an inner line of a multiline record, but may close or open one.
_MARKED, _CLOSES, _OPENS = 1, 2, 4
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class CsvRecords:
    """A CSV header and its records as `file_name`, `raw_text` and an optional `reject_reason`."""

    header: list[str]
    records: DataFrame


def resolve_records(spark: SparkSession, source: str | CsvRecords) -> CsvRecords:
    """Read records from a CSV folder, or return `source` if it is already a `CsvRecords`."""
    return source if isinstance(source, CsvRecords) else read_records(spark, source)


def read_records(
    spark: SparkSession, path: str, trust_quotes: bool = False
) -> CsvRecords:
    """Read UTF-8 CSV files with LF or CRLF line endings, assigning every line to one record.

    Only the first line of a file is treated as its header. Raises ValueError unless all headers
    have the same columns.

    Two stray quotes can enclose valid records so that they parse as a single field. Unless
    `trust_quotes` is set, a multiline record whose inner lines all parse as records with the
    header's field count is therefore given the `reject_reason` `stray_quotes`.
    """
    # Both passes must see the same blocks; block size otherwise varies with the available cores.
    if spark.conf.get(_MIN_PARTITIONS_KEY, None) is None:
        spark.conf.set(_MIN_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    text_df = spark.read.text(path, lineSep="\n")
    header = next(csv.reader(row.value for row in text_df.take(1)), None)
    if not header:
        raise ValueError(f"No CSV header found in {path}")

    lines = text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").alias("text"),
        _quote_flags(F.col("value")).alias("marks"),
    )
    blocks = checkpoint(_link_blocks(_summarize_blocks(lines, header)))
    invalid_file = F.min(
        F.when((F.col("start") == 0) & ~F.col("has_header"), F.col("file_name"))
    )
    invalid_file, has_fragments = blocks.agg(
        invalid_file, F.count("seam_before")
    ).first()
    if invalid_file:
        raise ValueError(f"{invalid_file} does not begin with the header {header}")

    segments = _split_blocks_into_records(lines, blocks)
    records = segments.filter("seam IS NULL").select("file_name", "text")
    if has_fragments:
        full_text = F.array_join(
            F.sort_array(F.collect_list(F.struct("start", "text")))["text"], "\n"
        )
        reassembled = summarize(
            segments.filter("seam IS NOT NULL"), ["file_name", "seam"], text=full_text
        )
        records = records.union(reassembled.drop("seam"))
    records = records.selectExpr(
        "file_name",
        r"IF(endswith(text, '\r'), left(text, length(text) - 1), text) AS raw_text",
    )
    is_ambiguous = F.lit(False) if trust_quotes else _has_embedded_records(len(header))
    return CsvRecords(
        header, records.withColumn(REJECT_REASON, F.when(is_ambiguous, STRAY_QUOTES))
    )


def has_valid_quoting(record: Column) -> Column:
    """Check whether a record would round-trip through a CSV file as a single record."""
    return record.rlike(rf"\A{FIELD}(?:,{FIELD})*+\z")


def _quote_flags(line: Column) -> Column:
    opening_pattern = rf'(?:{FIELD},)*+"{_QUOTED_TEXT}\z'
    is_continuation = line.rlike(rf'\A{_QUOTED_TEXT}(?:\z|",{opening_pattern})')
    closes = line.rlike(rf'\A{_QUOTED_TEXT}"(?:,{FIELD})*+\r?\z').cast("int")
    opens = line.rlike(rf"\A{opening_pattern}").cast("int")
    flags = _MARKED + _CLOSES * closes + _OPENS * opens
    return (
        F.when(line.contains('"') & ~is_continuation, flags).otherwise(0).cast("byte")
    )


def _has_embedded_records(n_fields: int) -> Column:
    field_pattern = r'(?:"(?:[^"\n]++|"")*+"|[^",\r\n]*+)'
    inner_lines = rf"(?:{field_pattern}(?:,{field_pattern}){{{n_fields - 1}}}+\r?\n)++"
    record = F.col("raw_text")
    return (
        record.contains("\n")
        & record.rlike(rf"\A[^\n]*+\n{inner_lines}[^\n]*+\z")
        & (n_fields > 1)
    )


def _summarize_blocks(lines: DataFrame, header: list[str]) -> DataFrame:
    """Summarize each block's parser state transition.

    A line that could both close and open a record toggles the state; any other flagged line sets
    it. `sets` is the block's final state if any of its lines sets the state, and null otherwise.
    """
    header_pattern = ",".join(
        '"?' + re.escape(name.replace('"', '""')) + '"?' for name in header
    )
    is_header = F.col("text").rlike(rf"\A{header_pattern}\r?\z")
    line_id, flags = F.col("line"), F.col("marks")
    is_toggle = flags == _MARKED | _CLOSES | _OPENS
    # Pack the flags into the low bits of the line ID so the aggregates use primitive types.
    packed = F.when(flags > 0, line_id * 8 + flags)
    blocks = summarize(
        lines.withColumn("line", F.monotonically_increasing_id()),
        ["file_name", "start"],
        has_header=F.min(F.when(is_header, line_id)).eqNullSafe(F.min(line_id)),
        closes=F.min(packed).bitwiseAND(_CLOSES) > 0,
        last_set=F.max(F.when(~is_toggle, packed)),
        flipping=F.collect_list(F.when(is_toggle, packed)),
    )
    n_flips = F.size(
        F.filter("flipping", lambda flip: flip > F.coalesce("last_set", F.lit(-1)))
    )
    opens = (F.col("last_set").bitwiseAND(_OPENS) > 0).cast("int")
    return blocks.withColumns({"n_flips": n_flips, "sets": (opens + n_flips) % 2}).drop(
        "flipping"
    )


def _link_blocks(blocks: DataFrame) -> DataFrame:
    """Identify the records, if any, that cross each block's start and end boundaries.

    A record is identified by the start offset of the block in which it begins.
    """
    file_window = Window.partitionBy("file_name").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    reverse_window = Window.partitionBy("file_name").orderBy(F.desc("start"))

    cumulative_flips = F.col("flips_so_far")
    state_offset = F.zeroifnull(
        F.last(F.col("sets") - cumulative_flips, ignorenulls=True).over(
            preceding_window
        )
    )
    is_open = F.pmod(state_offset + cumulative_flips - F.col("n_flips"), F.lit(2)) == 1
    will_close = F.last("closes", ignorenulls=True).over(reverse_window)
    last_flagged_start = F.max(
        F.when(F.col("closes").isNotNull(), F.col("start"))
    ).over(preceding_window)
    return (
        blocks.withColumn("flips_so_far", F.sum("n_flips").over(file_window))
        .withColumn("seam_before", F.when(is_open & will_close, last_flagged_start))
        .withColumn("seam_after", F.lead("seam_before").over(file_window))
    )


def _split_blocks_into_records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Split blocks into `file_name, start, seam, text` rows; only record fragments have a `seam`."""

    def slice_by_block(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, pa.RecordBatch]]:
        for batch in filter(len, batches):
            boundaries = np.flatnonzero(np.diff(batch["block"].to_numpy())) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                chunk = batch.slice(start, end - start)
                yield chunk.drop_columns(["text", "marks"]).slice(0, 1).to_pylist()[
                    0
                ], chunk

    def split_block(
        block: dict, chunks: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, int | None]]:
        """Yield a block's records and fragments, buffering only the lines of an open record."""
        fragment_key = block["seam_before"]
        buffer = []
        n_buffered = 0
        open_index = None if fragment_key is None else 0
        for chunk_index, chunk in enumerate(chunks):
            if block["start"] == chunk_index == 0:
                chunk = chunk[1:]
            flags = chunk["marks"].to_numpy()
            is_record_start = np.ones(n_buffered + len(chunk) + 1, bool)
            flagged = np.flatnonzero(flags)
            for index, line_flags in zip(
                (flagged + n_buffered).tolist(), flags[flagged].tolist()
            ):
                if open_index is not None and line_flags & _CLOSES:
                    is_record_start[open_index + 1 : index + 1], open_index = (
                        False,
                        None,
                    )
                else:
                    open_index = index if line_flags & _OPENS else None
            buffer.append(chunk["text"])
            n_buffered += len(chunk)
            if n_ready := n_buffered if open_index is None else open_index:
                text = pa.concat_arrays(buffer)
                records = join_lines(text, is_record_start[: n_ready + 1].nonzero()[0])
                yield from [(records[:1], fragment_key), (records[1:], None)]
                fragment_key = None
                buffer = [text[n_ready:]]
                n_buffered = n_buffered - n_ready
                open_index = open_index and 0
        remaining = pa.concat_arrays(buffer)
        fragment_key = block["seam_after"]
        yield (
            remaining
            if fragment_key is None
            else join_lines(remaining, [0, n_buffered])
        ), fragment_key

    def join_lines(text: pa.Array, offsets) -> pa.Array:
        records = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), text)
        return pc.binary_join(records, pa.scalar("\n", text.type))

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, group in groupby(slice_by_block(batches), key=lambda pair: pair[0]):
            if not block["is_known"]:
                raise RuntimeError(
                    f"The blocks of {block['file_name']} changed while it was read"
                )
            for text, fragment_key in split_block(block, (chunk for _, chunk in group)):
                metadata = [
                    block["file_name"],
                    block["start"],
                    pa.scalar(fragment_key, pa.int64()),
                ]
                columns = [*(pa.repeat(value, len(text)) for value in metadata), text]
                yield pa.record_batch(columns, ["file_name", "start", "seam", "text"])

    # Safe to broadcast: three numbers per block take less memory than Spark's own list of splits.
    block_id = F.xxhash64("file_name", "start").alias("block")
    block_links = blocks.select(
        block_id, "seam_before", "seam_after", F.lit(True).alias("is_known")
    )
    joined = lines.select("*", block_id).join(F.broadcast(block_links), "block", "left")
    return joined.mapInArrow(
        split_partition, "file_name string, start long, seam long, text string"
    )
