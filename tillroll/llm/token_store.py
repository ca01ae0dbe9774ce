"""Compressed storage for a tokenized corpus, with random access by document.

In file name order, a store's files contain the token ids of all documents sorted by `doc_id`.
Token ids are 16-bit if the vocabulary fits and 32-bit otherwise. Each file is a self-contained
seekable Zstandard file (see `seekable`) whose metadata holds the token width and a document index.
The manifest has one row per file.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    SLICE_BYTES,
    rows_to_batches,
    flatten_bytes,
    sizes_to_offsets,
    slice_batches,
)
from tillroll.llm.files import create, new_file_name, open_file, repartition_by_file
from tillroll.llm.inputs import deduplicate_by_id, select_texts
from tillroll.llm.seekable import SeekableReader, SeekableWriter
from tillroll.llm.tokenizer import TOKEN_ID_DTYPE, shared_encoder
from tillroll.sources.folders import qualified_uri

_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_DOCUMENT_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    frame_bytes: int = 64 << 10,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenize documents into a new store and return its manifest.

    Each document is stored as its token ids followed by `end_id`. Null or empty text is stored as
    `end_id` alone, and long documents span multiple frames. Since `doc_id` is the lookup key, rows
    with null ids are dropped and the rest are deduplicated by id. Files roll over once they reach
    `file_bytes` uncompressed. Empty input creates a store with no data files. An existing store is
    never overwritten. Extra columns are ignored regardless of their names.
    """
    spark = docs.sparkSession
    get_encoder = shared_encoder(spark, tokenizer_file, end_id)
    root = qualified_uri(spark, folder)

    def write_file(name: str, slices: Iterator[pa.RecordBatch]) -> dict:
        token_width = 2 if get_encoder().largest_id < 1 << 16 else 4
        index_chunks, n_bytes = [], 0
        with create(f"{root}/{name}") as sink:
            writer = SeekableWriter(sink, frame_bytes)
            for batch in slices:
                token_buffer, offsets = flatten_bytes(
                    get_encoder().encode(batch["text"])
                )
                serialized = (
                    token_buffer.view(TOKEN_ID_DTYPE)
                    .astype(f"<u{token_width}")
                    .tobytes()
                )
                writer.write(serialized)
                index_chunks.append(
                    np.stack(
                        [batch["doc_id"], np.diff(offsets) // TOKEN_ID_DTYPE.itemsize]
                    )
                )
                n_bytes += len(serialized) + index_chunks[-1].nbytes
                if n_bytes >= file_bytes:
                    break
            doc_ids, n_tokens = doc_index = np.hstack(index_chunks).astype("<i8")
            writer.finish(bytes([token_width]) + doc_index.tobytes())
        return {
            "file": name,
            "first_doc_id": doc_ids[0],
            "last_doc_id": doc_ids[-1],
            "n_documents": len(doc_ids),
            "n_tokens": n_tokens.sum(),
        }

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, limit=min(file_bytes, SLICE_BYTES))
        for file_index, first_slice in enumerate(slices):
            entry = write_file(
                new_file_name(file_index, ".tokens.zst"), chain([first_slice], slices)
            )
            yield pa.RecordBatch.from_pylist([entry])

    texts = deduplicate_by_id(select_texts(docs), "doc_id", "text")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    sorted_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, with the file's global token offset in `start`."""
    files = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("first_doc_id"))
    return files.withColumn("start", cumulative_tokens - F.col("n_tokens"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents in a store as `doc_id, start, n_tokens, ids`.

    `start` is the document's global token offset, and `ids` holds little-endian unsigned
    32-bit integers. The read fails if any frame has a checksum mismatch.
    """
    root = qualified_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                documents = _read_documents(f"{root}/{entry['file']}", entry["start"])
                yield from rows_to_batches(documents, _DOCUMENT_ARROW_SCHEMA)

    return repartition_by_file(read_manifest(spark, folder), "file").mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


def fetch_tokens(requested_docs: DataFrame, folder: str) -> DataFrame:
    """Look up documents by `doc_id`, decompressing only the frames that contain them.

    The output schema matches `read_tokens`. Null and unknown ids are skipped, and duplicate ids
    return one row. Like any file listing, the manifest is held in memory; the requested ids
    stay distributed.
    """
    spark = requested_docs.sparkSession
    root = qualified_uri(spark, folder)
    manifest = (
        read_manifest(spark, folder).select("last_doc_id", "file", "start").toArrow()
    )
    broadcast_manifest = spark.sparkContext.broadcast(manifest.sort_by("last_doc_id"))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_ids = broadcast_manifest.value["last_doc_id"].to_numpy()
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            file_indices = np.searchsorted(last_ids, doc_ids)
            for file_index in np.unique(file_indices[file_indices < len(last_ids)]):
                (entry,) = broadcast_manifest.value.slice(file_index, 1).to_pylist()
                uri = f"{root}/{entry['file']}"
                file_doc_ids = doc_ids[file_indices == file_index]
                yield from rows_to_batches(
                    _read_documents(uri, entry["start"], file_doc_ids),
                    _DOCUMENT_ARROW_SCHEMA,
                )

    doc_ids = requested_docs.select(F.col("doc_id").cast("long")).dropna().distinct()
    partitioned_ids = doc_ids.repartitionByRange(max(len(manifest), 1), "doc_id")
    return partitioned_ids.sortWithinPartitions("doc_id").mapInArrow(
        fetch_partition, _DOCUMENT_SCHEMA
    )


def _read_documents(
    uri: str, base_offset: int, requested_ids: np.ndarray | None = None
) -> Iterator[tuple]:
    with open_file(uri) as source:
        reader = SeekableReader(source)
        metadata = reader.note()
        token_width, (doc_ids, n_tokens) = metadata[0], np.frombuffer(
            metadata[1:], "<i8"
        ).reshape(2, -1)
        offsets = sizes_to_offsets(n_tokens).tolist()
        indices = (
            range(len(doc_ids))
            if requested_ids is None
            else np.flatnonzero(np.isin(doc_ids, requested_ids))
        )
        for i in indices:
            start, end = offsets[i : i + 2]
            token_ids = np.frombuffer(
                reader.read(start * token_width, end * token_width), f"<u{token_width}"
            )
            yield int(doc_ids[i]), base_offset + start, len(
                token_ids
            ), token_ids.astype(TOKEN_ID_DTYPE).tobytes()
