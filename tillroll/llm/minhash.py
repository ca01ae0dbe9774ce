"""Compute shingle sets, MinHash signatures, LSH band keys and odd sketches for a batch of texts.

An *odd sketch* (Mitzenmacher, Pagh and Pham, WWW 2014) flips one bit of a bitmap for each MinHash
sample. Samples shared by two documents cancel in the XOR of their sketches, so its population
count depends only on the samples that differ. This makes the sketch most accurate at high
similarity, while using an eighth of the space of the full signature.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillroll.llm.batches import sizes_to_offsets, split_words

SAMPLES_PER_BAND = 6
MIN_SAMPLES = 256
SKETCH_BITS = 1024
# Number of shingles hashed per block, sized so that the working arrays fit in the CPU cache.
_BLOCK = 1 << 16
# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching criteria and the sketch sizes derived from them.

    `miss_rate` bounds the false negative rate of LSH banding, and separately of the sketch filter,
    for a pair exactly at the threshold. The rate drops sharply for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_rate: float = 1e-7

    def __post_init__(self):
        if not 50 <= self.percent < 100:
            raise ValueError("Odd sketches need a threshold from 50 to 99 percent")

    @property
    def n_bands(self) -> int:
        band_match_prob = (self.percent / 100) ** SAMPLES_PER_BAND
        return math.ceil(math.log(self.miss_rate) / math.log1p(-band_match_prob))

    @property
    def n_samples(self) -> int:
        return max(self.n_bands * SAMPLES_PER_BAND, MIN_SAMPLES)

    @property
    def max_odd_bits(self) -> int:
        """The popcount that a pair at the threshold exceeds with probability at most `miss_rate`.

        Computed from the exact distribution, where each differing sample flips two random bits.
        """
        clear_probs = np.arange(SKETCH_BITS + 1) / SKETCH_BITS

        def apply_bit_flip(pmf: np.ndarray) -> np.ndarray:
            return np.roll(pmf * clear_probs, -1) + np.roll(pmf * (1 - clear_probs), 1)

        pmf, match_prob = (clear_probs == 0).astype(float), self.percent / 100
        for _ in range(self.n_samples):
            pmf = match_prob * pmf + (1 - match_prob) * apply_bit_flip(
                apply_bit_flip(pmf)
            )
        return int(np.searchsorted(pmf.cumsum(), 1 - self.miss_rate))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct `width`-word shingles.

    Lowercasing and whitespace splitting are ASCII-only. A text with fewer than `width` words
    yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that shingles never span two texts and short texts fill one shingle.
    n_words = np.bincount(words.rows, minlength=len(texts))
    starts = sizes_to_offsets(n_words + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[np.arange(len(words.rows)) + words.rows * width] = hashes[words.codes]
    shingles = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        shingles *= _GOLDEN
        shingles += padded[shift : shift + len(shingles)]
    shingles = _mix_bits(shingles)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    return [
        _sorted_unique(shingles[start : start + n])
        for start, n in zip(starts, n_shingles)
    ]


def minhash_samples(sets: list[np.ndarray], n_samples: int) -> np.ndarray:
    """Return one MinHash signature per set: its minimum under each of `n_samples` permutations."""
    seeds = _mix_bits(
        np.arange(1, 2 * n_samples + 1, dtype=np.uint64) * _GOLDEN
    ).astype(np.uint32)
    masks = seeds[:n_samples]
    factors = seeds[n_samples:] | 1
    elements = np.concatenate(sets).astype(np.uint32)
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    samples = np.full((len(sets), n_samples), np.iinfo(np.uint32).max, np.uint32)
    for start, end in pairwise([*range(0, len(elements), _BLOCK), len(elements)]):
        block = elements[start:end]
        permuted = np.empty(end - start, np.uint32)
        set_offsets = np.flatnonzero(np.diff(set_ids[start:end], prepend=-1))
        min_hashes = np.empty((n_samples, len(set_offsets)), np.uint32)
        for mask, factor, row in zip(masks, factors, min_hashes):
            np.multiply(np.bitwise_xor(block, mask, out=permuted), factor, out=permuted)
            np.minimum.reduceat(permuted, set_offsets, out=row)
        block_set_ids = set_ids[start + set_offsets]
        samples[block_set_ids] = np.minimum(samples[block_set_ids], min_hashes.T)
    return samples


def band_keys(
    samples: np.ndarray, n_bands: int, band_size: int = SAMPLES_PER_BAND
) -> np.ndarray:
    """Return one 64-bit LSH key per band. Different bands produce different keys."""
    hashes = _hash_with_permutation_index(samples[:, : n_bands * band_size])
    return hashes.reshape(len(samples), n_bands, band_size).sum(axis=2).view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Return one parity bitmap per row of samples, packed into 64-bit words."""
    bits = (_hash_with_permutation_index(samples) % SKETCH_BITS).astype(np.int64)
    bits += SKETCH_BITS * np.arange(len(samples))[:, None]
    parity = np.bincount(bits.ravel(), minlength=SKETCH_BITS * len(samples)) & 1
    return np.packbits(parity).view(np.int64).reshape(len(samples), -1)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def _hash_with_permutation_index(samples: np.ndarray) -> np.ndarray:
    """Hash each sample together with its permutation index."""
    indices = np.arange(1, samples.shape[1] + 1, dtype=np.uint64)
    return _mix_bits((indices << 32) | samples)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_A
    values = (values ^ (values >> 27)) * _MIX_B
    return values ^ (values >> 31)
