"""Executor-side fuzzy hashing of 64-bit fingerprints with the binary Golay code.

The Golay code is perfect: each 23-bit word is within Hamming distance 3 of exactly one of its 4,096
codewords. A word at distance exactly 3 has five more codewords at distance 4; other words have none. Two
words within distance 2 therefore share a nearby codeword: the one that their midpoint decodes to.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np

WORD_BITS, INDEX_BITS, SEGMENTS = 23, 12, 3
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_CHECK_BITS = WORD_BITS - INDEX_BITS
_NEARBY, _REACH, _TOLERATED_ERRORS = 6, 4, 2


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial. Codewords have syndrome 0."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (_GENERATOR << shift)
    return words


def _build_error_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to 4 bits, in ascending Hamming weight and padded with -1."""
    error_positions = (
        bits
        for weight in range(_REACH + 1)
        for bits in combinations(range(WORD_BITS), weight)
    )
    patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions], np.int32
    )
    patterns = patterns[np.argsort(compute_syndromes(patterns), kind="stable")]
    syndromes = compute_syndromes(patterns)
    table = np.full((1 << _CHECK_BITS, _NEARBY), -1, np.int32)
    table[
        syndromes, np.arange(len(syndromes)) - np.searchsorted(syndromes, syndromes)
    ] = patterns
    return table


_ERROR_PATTERNS = _build_error_table()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of the codewords within distance 4 of each word, nearest first and padded with -1."""
    errors = _ERROR_PATTERNS[compute_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _CHECK_BITS)


def generate_blocking_keys(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and blocking keys such that any two within Hamming distance ``max_distance`` share a key.

    Each fingerprint is split into three segments. Two segments share a codeword unless they differ in
    at least 3 bits, so by the pigeonhole principle all but at most ``max_distance // 3`` segments do. A key
    concatenates the codewords of that many intact segments. Each fingerprint only needs to cover half the
    distance, which limits how many segments use a non-nearest codeword in one key. For a distance of 2,
    this gives at most 16 keys of 36 bits.
    """
    unsigned = fingerprints.view(np.uint64)
    mask = (1 << WORD_BITS) - 1
    codewords = [
        find_nearby_codewords((unsigned >> WORD_BITS * i & mask).astype(np.int64))
        for i in range(SEGMENTS)
    ]
    segments_per_key = SEGMENTS - max_distance // (_TOLERATED_ERRORS + 1)
    for table, segments in enumerate(combinations(codewords, segments_per_key)):
        for choices in product(range(_NEARBY), repeat=segments_per_key):
            if np.count_nonzero(choices) <= (max_distance + 1) // 2:
                indices = np.stack(
                    [segment[:, choice] for segment, choice in zip(segments, choices)],
                    axis=1,
                )
                is_valid = (indices >= 0).all(axis=1)
                keys = (
                    indices[is_valid] << INDEX_BITS * np.arange(segments_per_key)
                ).sum(axis=1)
                yield fingerprints[
                    is_valid
                ], keys | table << INDEX_BITS * segments_per_key
