"""Shingle sets and their HyperMinHash sketches.

Each shingle is hashed into one of 256 buckets. A bucket stores its minimum hash in a 16-bit register, encoded like
a floating-point number: six bits for the leading-zero count and ten for the bits after the leading one (Yu and
Weber, "HyperMinHash: MinHash in LogLog space", 2017). A register value of 0 marks an empty bucket.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockstrata.llm.arrays import (
    RaggedArray,
    to_ragged_bytes,
    find_words,
    hash_slices,
    mix64,
    lengths_to_offsets,
    is_run_start,
    parent_indices,
)

BUCKET_BITS = 8
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10

_VALUE_BITS = 52


def shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the distinct shingles of each text as 64-bit hashes, sorted ascending.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with at least one word but fewer than
    ``shingle_words`` produces a single shingle.
    """
    text_bytes = to_ragged_bytes(pc.ascii_lower(texts))
    starts, lengths = find_words(
        text_bytes,
        (text_bytes.values != 0x20)
        & ((text_bytes.values < 0x09) | (text_bytes.values > 0x0D)),
    )
    word_hashes = hash_slices(text_bytes.values, starts.values, lengths)
    word_counts = starts.lengths
    remaining_words = np.repeat(starts.offsets[1:], word_counts) - np.arange(
        len(word_hashes)
    )
    shingles = word_hashes
    for offset in range(1, shingle_words):
        shingles = np.where(
            remaining_words > offset,
            mix64(shingles) + np.roll(word_hashes, -offset),
            shingles,
        )
    shingles = shingles[
        remaining_words
        >= np.repeat(np.minimum(word_counts, shingle_words), word_counts)
    ]
    shingles_by_text = RaggedArray(
        shingles,
        lengths_to_offsets(
            np.maximum(word_counts - shingle_words + 1, word_counts > 0)
        ),
    )
    for text_idx in range(len(word_counts)):
        shingles_by_text.at(text_idx).sort()
    is_first = is_run_start(shingles, parent_indices(shingles_by_text.lengths))
    return RaggedArray(
        shingles[is_first], lengths_to_offsets(is_first)[shingles_by_text.offsets]
    )


def compute_registers(hash_sets: RaggedArray) -> np.ndarray:
    """Compute one row of registers per set. Each set's hashes must be sorted ascending."""
    set_idx = parent_indices(hash_sets.lengths)
    bucket = hash_sets.values >> (64 - BUCKET_BITS)
    min_idx = np.flatnonzero(is_run_start(set_idx, bucket))
    value = (hash_sets.values[min_idx] << BUCKET_BITS) >> (64 - _VALUE_BITS)
    fraction, bit_length = np.frexp(np.maximum(value, 1).astype(np.float64))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((len(hash_sets.lengths), BUCKETS), np.uint16)
    registers[set_idx[min_idx], bucket[min_idx]] = (
        _VALUE_BITS - bit_length + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def registers_per_band(similarity: float, false_negative_rate: float) -> int:
    """Return the largest LSH band size that meets ``false_negative_rate`` for sets with the given ``similarity``."""
    valid_sizes = (
        rows
        for rows in range(1, BUCKETS + 1)
        if (1 - similarity**rows) ** (BUCKETS // rows) <= false_negative_rate
    )
    return max(valid_sizes, default=1)


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Compute the LSH band keys for each row of ``registers``. Every row must have a non-empty bucket.

    Each empty bucket is filled from the first non-empty bucket in its own random probe order, so the collision
    probability of short texts still reflects their similarity (Shrivastava, "Optimal Densification for Fast and
    Accurate Minwise Hashing", 2017).
    """
    probe_order = (
        mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64))
        .reshape(BUCKETS, BUCKETS)
        .argsort(axis=0)
    )
    densified = registers.astype(np.uint64) << BUCKET_BITS | np.arange(
        BUCKETS, dtype=np.uint64
    )
    row, bucket = np.nonzero(registers == 0)
    for probe in probe_order:
        is_found = registers[row, probe[bucket]] != 0
        densified[row[is_found], bucket[is_found]] = densified[
            row[is_found], probe[bucket[is_found]]
        ]
        row, bucket = row[~is_found], bucket[~is_found]
        if not row.size:
            break
    n_bands = BUCKETS // band_size
    register_hashes = mix64(
        densified << BUCKET_BITS | np.arange(BUCKETS, dtype=np.uint64)
    )
    return (
        register_hashes[:, : n_bands * band_size]
        .reshape(len(registers), n_bands, band_size)
        .sum(axis=2)
    )


def estimate_similarity(
    registers: np.ndarray,
    sizes: np.ndarray,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity of set pairs from their registers and sizes. Supports one-to-many comparison."""
    n_matches = np.count_nonzero(
        (registers == other_registers) & (registers != 0), axis=1
    )
    return (n_matches - expected_collisions(sizes, other_sizes)) / np.count_nonzero(
        registers | other_registers, axis=1
    )


def expected_collisions(sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions caused by rounding, for disjoint sets of the given sizes.

    This integrates the product of the two minima's densities over bins whose width is proportional to their value.
    """
    total = sizes + other_sizes
    occupancy = np.expm1(-total / BUCKETS / math.sqrt(2)) ** 2
    return (
        BUCKETS
        / 2**MANTISSA_BITS
        * (sizes / total)
        * (other_sizes / total)
        * occupancy
        / math.log(4)
    )


def least_estimate(similarity: float, false_negative_rate: float) -> float:
    """Return the Hoeffding lower bound on the estimate of ``similarity``, at confidence ``1 - false_negative_rate``."""
    return similarity - math.sqrt(-math.log(false_negative_rate) / (2 * BUCKETS))
