"""Encode texts as token ids using a `tokenizers` vocabulary file.

Ids are stored as binary columns of little-endian unsigned 32-bit integers. Training code
memory-maps this format, and it is far cheaper for Spark to transfer than arrays.
"""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillroll.llm.batches import to_binary_array, flatten_bytes, cache_per_worker

TOKEN_ID_DTYPE = np.dtype("<u4")
# About 45 MB per worker. Once the cache is full, uncached words are re-encoded on every lookup.
WORD_CACHE_SIZE = 300_000
WORDS_PER_CALL = 4096

# UTF-8 byte classes. A class >= _VISIBLE means the byte starts a non-whitespace character.
_UNSURE, _SPACE, _NEWLINE, _VISIBLE, _LETTER, _MARK = range(6)
_BYTE_CLASSES = np.full(256, _UNSURE, np.uint8)
_BYTE_CLASSES[[*string.digits.encode(), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = (
    _VISIBLE
)
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(string.punctuation.encode())] = _MARK
_BYTE_CLASSES[list(b" \n")] = _SPACE, _NEWLINE


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


class DocumentEncoder:
    """Tokenizes documents and appends an end-of-sequence (EOS) id to each.

    Special token strings are treated as ordinary text. A byte-level BPE never merges across
    matches of its split pattern, so each distinct word is encoded once rather than at every
    occurrence. Other tokenizer types encode the full text.
    """

    def __init__(self, tokenizer_json: str, eos_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(tokenizer_json))
        self._end = np.array([eos_id], TOKEN_ID_DTYPE).tobytes()
        self._known: dict[bytes, bytes] = {}
        self.largest_id = max(eos_id, *self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return one binary value of packed token ids per text."""
        data, offsets = flatten_bytes(texts)
        is_boundary = (
            _word_boundaries(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        # Clear any boundary before a text's last byte, as it may depend on the next text's bytes.
        is_boundary[offsets[offsets > 0] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids_by_word = pa.array(self._look_up(words.dictionary), pa.large_binary())
        ids, id_offsets = flatten_bytes(ids_by_word.take(words.indices))
        ids_by_text = to_binary_array(
            ids, id_offsets[np.searchsorted(boundaries, offsets)]
        )
        return pc.binary_join_element_wise(ids_by_text, self._end, b"")

    def _look_up(self, distinct_words: pa.Array) -> list[bytes]:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        token_ids = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(token_ids) if ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            indices = cache_misses[start : start + WORDS_PER_CALL]
            uncached_words = [words[i].decode(errors="replace") for i in indices]
            encodings = self._tokenizer.encode_batch_fast(
                uncached_words, add_special_tokens=False
            )
            for i, encoding in zip(indices, encodings):
                token_ids[i] = array("I", encoding.ids).tobytes()
            if self._by_word and len(self._known) < WORD_CACHE_SIZE:
                self._known.update(
                    (words[i], token_ids[i]) for i in indices if len(words[i]) <= 32
                )
        return token_ids


def shared_encoder(
    spark: SparkSession, tokenizer_file: str, eos_id: int
) -> Callable[[], DocumentEncoder]:
    """Return a getter for the per-worker encoder. The file only needs to exist on the driver."""
    return cache_per_worker(
        spark, DocumentEncoder, Path(tokenizer_file).read_text("utf-8"), eos_id
    )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark the byte offsets where splitting preserves all byte-level split pattern matches."""
    byte_class = _BYTE_CLASSES.take(data)
    is_visible = byte_class >= _VISIBLE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (byte_class[:-1] == _SPACE) & is_visible[1:]
    is_boundary[1:-1] |= (byte_class[:-1] == _LETTER) & (byte_class[1:] == _MARK)
    is_single_newline = (
        is_visible[:-2] & (byte_class[1:-1] == _NEWLINE) & is_visible[2:]
    )
    is_boundary[1:-2] |= is_single_newline
    is_boundary[2:-1] |= is_single_newline
    return is_boundary


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
    )
