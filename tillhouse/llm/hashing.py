"""Vectorized hashing of byte spans on executors. Use the hashes as features or partition keys, not to prove equality."""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, span_indices

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * GOLDEN_GAMMA + second)


def sliding_uint64(content: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    return np.ndarray(len(content), "<u8", padded, strides=(1,))


def find_word_spans(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word starts, word lengths and per-text offsets into both. Words never cross text boundaries."""
    is_continuation = np.zeros(len(word_mask) + 1, bool)
    is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
    last_indices = np.flatnonzero(word_mask & ~is_continuation[1:])
    return starts, last_indices - starts + 1, np.searchsorted(starts, offsets)


def hash_spans(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash the full contents of each span. Spans must be non-empty."""
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = 8 * span_indices(np.zeros_like(starts), chunk_counts)
    values = sliding_uint64(content)[np.repeat(starts, chunk_counts) + chunk_offsets]
    values &= _LOW_BYTE_MASKS[
        np.minimum(np.repeat(lengths, chunk_counts) - chunk_offsets, 8)
    ]
    return np.add.reduceat(
        combine_hashes(chunk_offsets.astype(np.uint64), values),
        lengths_to_offsets(chunk_counts)[:-1],
    )
