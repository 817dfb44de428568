"""Executor-side selection of anchors: one long, content-defined substring per sliding window of text.

Identical windows select the same anchor, and adjacent windows usually do. Selection uses the mod-minimizer
of Groot Koerkamp and Pibiri (2024): the position of a window's minimum 8-byte hash, modulo the number of
candidate start positions. 50-byte windows yield 29-byte anchors, with a new anchor about every 15 bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillhouse.llm import arrays, hashing

SEED_BYTES = 8
# A seed's hash and position are packed into 32 bits, which limits the number of windows per batch.
_POSITION_MASK = 0xFFFF
_WINDOW_BATCH_SIZE = 1 << 15
MAX_WINDOW_LENGTH = _POSITION_MASK - _WINDOW_BATCH_SIZE


class Runs(NamedTuple):
    """Run-length encoded window values: all windows starting in ``[starts[i], stops[i])`` have ``values[i]``."""

    starts: np.ndarray
    stops: np.ndarray
    values: np.ndarray

    def joined(self) -> Runs:
        """Merge contiguous runs that have the same value."""
        segment_ids = np.cumsum(self.starts != np.roll(self.stops, 1))
        first_indices = arrays.find_run_starts(self.values, segment_ids)
        return Runs(
            self.starts[first_indices],
            self.stops[np.roll(first_indices, -1) - 1],
            self.values[first_indices],
        )


def compute_anchor_runs(
    content: np.ndarray,
    offsets: np.ndarray,
    window: int,
    num_candidates: int | None = None,
) -> Runs:
    """Return anchor hash runs for all windows contained in a single text. Each text must be at least ``window`` bytes.

    Fewer candidate start positions (``num_candidates``) give longer anchors; with one, the anchor is the whole window.
    """
    num_candidates = num_candidates or (window - SEED_BYTES) // 2 + 1
    anchor_length = window - num_candidates + 1
    valid_mask = np.ones(len(content), bool)
    valid_mask[offsets[1:, None] - np.arange(1, window)] = False
    batch_runs = []
    for batch_start in range(0, len(content) - window + 1, _WINDOW_BATCH_SIZE):
        seed_hashes = (
            hashing.sliding_uint64(
                content[batch_start : batch_start + _WINDOW_BATCH_SIZE + window - 1]
            )
            * hashing.GOLDEN_GAMMA
        )
        anchor_positions = _find_anchor_positions(
            seed_hashes[: 1 - SEED_BYTES], window, num_candidates
        )
        batch_mask = valid_mask[batch_start : batch_start + len(anchor_positions)]
        boundaries = np.append(
            arrays.find_run_starts(anchor_positions, batch_mask), len(anchor_positions)
        )
        starts = boundaries[:-1][batch_mask[boundaries[:-1]]]
        stops = boundaries[1:][batch_mask[boundaries[:-1]]]
        anchors = anchor_positions[starts]
        hashes = np.zeros(len(starts), np.uint64)
        for seed_offset in (
            *range(0, anchor_length - SEED_BYTES, SEED_BYTES),
            anchor_length - SEED_BYTES,
        ):
            hashes = hashing.mix64(hashes + seed_hashes[seed_offset:][anchors])
        batch_runs.append((batch_start + starts, batch_start + stops, hashes))
    return Runs(*map(np.concatenate, zip(*batch_runs)))


def _find_anchor_positions(
    seed_hashes: np.ndarray, window: int, num_candidates: int
) -> np.ndarray:
    positions = np.arange(len(seed_hashes), dtype=np.int32)
    packed_minima = (seed_hashes >> 32).astype(np.int32) & ~_POSITION_MASK | positions
    span = 1
    seeds_per_window = window - SEED_BYTES + 1
    while span < seeds_per_window:
        step = min(span, seeds_per_window - span)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        span = span + step
    min_positions = packed_minima & _POSITION_MASK
    return (
        min_positions
        - (min_positions - positions[: len(min_positions)])
        // num_candidates
        * num_candidates
    )
