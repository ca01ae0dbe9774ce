"""Byte-level BPE encoding and decoding with `tiktoken` and a local rank file."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import to_list_array, cache_per_worker, slice_batches
from tillroll.llm.inputs import select_texts

# Pre-tokenization pattern for byte-level vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Text can be split after any match: SPLIT_PATTERN never matches or looks ahead across that point.
SAFE_BOUNDARY = r"\S(?=\s)|\p{L}(?=[\p{P}\p{N}])|\p{N}(?=[\p{P}\p{L}])"
CHUNK_CHARS = 16_384


class ByteBpe:
    """Byte-level BPE tokenizer that encodes one text at a time, chunking long texts."""

    def __init__(self, rank_data: bytes, chunk_chars: int = CHUNK_CHARS):
        fields = rank_data.split()
        self._ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))
        )
        self._chunk_chars = chunk_chars
        self._splitting = self._encoding(SPLIT_PATTERN)
        self._unsplit: tiktoken.Encoding | None = None

    def encode(self, text: str) -> np.ndarray:
        parts = [
            self._encode_chunk(chunk)
            for chunk in split_at_safe_boundaries(text, self._chunk_chars)
        ]
        return np.concatenate(parts)

    def decode(self, ids: list[int]) -> bytes | None:
        try:
            return self._splitting.decode_bytes(ids)
        except (KeyError, OverflowError):
            return None

    def _encode_chunk(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * self._chunk_chars:
            return self._splitting.encode_to_numpy(chunk, disallowed_special=())
        # A long run without a boundary can overflow the stack in tiktoken's regex engine.
        self._unsplit = self._unsplit or self._encoding(r"(?s).+")
        matches = regex.findall(SPLIT_PATTERN, chunk)
        return np.concatenate(
            [self._unsplit.encode_to_numpy(match) for match in matches]
        )

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def split_at_safe_boundaries(text: str, size: int) -> Iterator[str]:
    """Yield chunks of `text`, splitting at the first safe boundary after every `size` characters."""
    start = 0
    while len(text) - start > size and (
        match := regex.search(SAFE_BOUNDARY, text, pos=start + size)
    ):
        yield text[start : match.end()]
        start = match.end()
    yield text[start:]


def encode(
    docs: DataFrame, rank_file: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Tokenize every row into `doc_id, ids`, including rows with a null or duplicate `doc_id`.

    Null or empty text yields no token ids, and special tokens are not used. `chunk_chars` only
    limits how much text is passed to tiktoken per call and does not affect the result.
    Empty input returns no rows. Extra columns are ignored regardless of their names.
    """
    get_bpe = _shared_bpe(docs, rank_file, chunk_chars)

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            ids = [get_bpe().encode(text.decode(errors="replace")) for text in texts]
            column = to_list_array(
                np.concatenate(ids).astype(np.int32), [len(tokens) for tokens in ids]
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": column})

    return select_texts(docs).mapInArrow(encode_texts, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Decode the token ids of each `doc_id, ids` row and return `doc_id, ids, decoded`.

    `decoded` is binary because a token sequence may start or end inside a multi-byte character.
    It is null if `ids` is null or contains a null or an out-of-vocabulary id.
    """
    get_bpe = _shared_bpe(encoded, rank_file, CHUNK_CHARS)

    def decode_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids", 1 << 19):
            decoded = [
                (
                    get_bpe().decode(ids.values.to_numpy().tolist())
                    if ids.is_valid and not ids.values.null_count
                    else None
                )
                for ids in batch["ids"]
            ]
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    rows = encoded.select(
        F.col("doc_id").cast("long"), F.col("ids").try_cast("array<int>")
    )
    return rows.mapInArrow(decode_ids, "doc_id long, ids array<int>, decoded binary")


def _shared_bpe(
    df: DataFrame, rank_file: str, chunk_chars: int
) -> Callable[[], ByteBpe]:
    return cache_per_worker(
        df.sparkSession, ByteBpe, Path(rank_file).read_bytes(), chunk_chars
    )
