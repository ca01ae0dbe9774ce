"""Count terms in texts and select the terms that are predictive of a label.

A term is a lower-case word, or a stem such as `idio*` that matches every word with that prefix.
Its count (`uses`) in a text is the number of distinct words it matches; repeats are ignored.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    SLICE_BYTES,
    Words,
    to_binary_array,
    flatten_bytes,
    slice_batches,
    split_words,
)
from tillroll.llm.linear import SparseMatrix

STEM_LENGTHS = (4, 5, 6, 7)
# Multiple matches in a document are a stronger signal than one, but with diminishing returns.
MAX_OCCURRENCES_PER_DOCUMENT = 5
MIN_PRECISION = 0.6
# Minimum log-likelihood ratio, rarely reached by chance even across a large vocabulary.
MIN_EVIDENCE = 9.0

_BYTE_NORMALIZATION_TABLE = np.arange(256, dtype=np.uint8)
_BYTE_NORMALIZATION_TABLE[
    [*range(32), *(string.punctuation + string.digits).encode()]
] = ord(" ")
_TYPOGRAPHIC_MARKS = "¡¿«»‘’‚“”„…–—"


def term_counts(texts: pa.Array, vocabulary: Sequence[str]) -> SparseMatrix:
    """Return a sparse document-term count matrix for the given vocabulary."""
    words = _extract_words(texts)
    vocab_array = pa.array(vocabulary, pa.string())
    flat_indices = []
    for terms in _words_and_stems(words.distinct):
        term_ids = pc.index_in(terms, vocab_array).fill_null(-1).to_numpy()
        matches = _deduplicate_words(
            words, np.flatnonzero((term_ids >= 0).take(words.codes))
        )
        flat_indices.append(matches.rows * len(vocab_array) + term_ids[matches.codes])
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(flat_indices, len(vocab_array))
    return SparseMatrix(
        rows, columns, counts.astype(float), (len(texts), len(vocab_array))
    )


def select_discriminative_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Return the terms that predict a high target in a `text, target` sample, strongest first."""
    n_docs, n_positive = sample.agg(F.count("*"), F.sum("target")).first()
    base_rate = ((n_positive or 0) + 0.5) / (n_docs + 1)

    precision = F.col("marked_uses") / F.col("uses")
    log_likelihood_ratio = F.col("uses") * (
        precision * (F.log(precision + 1e-12) - math.log(base_rate))
        + (1 - precision) * (F.log(1 - precision + 1e-9) - math.log(1 - base_rate))
    )
    count_columns = ("docs", "uses", "marked_uses")
    schema = ", ".join(["term string", *(f"{name} double" for name in count_columns)])
    ranked_terms = (
        sample.select("text", "target")
        .mapInArrow(_term_statistics, schema)
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .filter((precision >= MIN_PRECISION) & (F.col("docs") > 1))
        .select("term", F.round(log_likelihood_ratio, 6).alias("evidence"))
        .filter(F.col("evidence") >= MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "term")
    )
    return [row.term for row in ranked_terms.take(max_terms)]


def _term_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, limit=2 * SLICE_BYTES):
        words = _deduplicate_words(_extract_words(batch["text"]))
        targets = batch["target"].to_numpy()
        for terms in _words_and_stems(words.distinct):
            encoded = terms.dictionary_encode()
            term_ids = (
                encoded.indices.fill_null(-1).to_numpy().astype(np.int64)[words.codes]
            )
            flat_indices, counts = np.unique(
                (term_ids * len(batch) + words.rows)[term_ids >= 0], return_counts=True
            )
            if len(flat_indices):
                term_ids, rows = np.divmod(flat_indices, len(batch))
                counts = np.minimum(counts, MAX_OCCURRENCES_PER_DOCUMENT)
                yield pa.record_batch(
                    {
                        "term": encoded.dictionary,
                        "docs": np.bincount(term_ids).astype(float),
                        "uses": np.bincount(term_ids, counts),
                        "marked_uses": np.bincount(term_ids, counts * targets[rows]),
                    }
                )


def _extract_words(texts: pa.Array) -> Words:
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    words = split_words(
        to_binary_array(_BYTE_NORMALIZATION_TABLE.take(data), offsets).view(pa.string())
    )
    normalized = pc.utf8_lower(
        pc.utf8_trim(words.distinct, _TYPOGRAPHIC_MARKS)
    ).dictionary_encode()
    return Words(
        words.rows,
        normalized.indices.to_numpy().take(words.codes),
        normalized.dictionary,
    )


def _deduplicate_words(
    words: Words, indices: np.ndarray | slice = slice(None)
) -> Words:
    """Deduplicate words within each text, considering only those at `indices`."""
    flat_indices = np.sort(
        words.rows[indices] * len(words.distinct) + words.codes[indices]
    )
    flat_indices = flat_indices[np.diff(flat_indices, prepend=-1) > 0]
    return Words(*np.divmod(flat_indices, len(words.distinct)), words.distinct)


def _words_and_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length, with null where a word is too short."""
    yield words
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)
