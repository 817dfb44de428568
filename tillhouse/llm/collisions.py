"""Calibration and per-task search for collision-counting LSH over sorted projections (Huang et al., 2015)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np

NUM_PROJECTIONS = 32
# Window half-width, as a multiple of the maximum distance between matching vectors.
_WINDOW_RADIUS_FACTOR = 1.6
_QUERY_BATCH_SIZE = 64
_SEED = 7
_ROUNDING_TOLERANCE = 1e-9


class LshSearch(NamedTuple):
    """LSH search for pairs of unit vectors with a cosine similarity of at least ``min_cosine``.

    Two vectors are compared if they share a cell (a hash bucket keyed by the signs of ``bits``
    projections) in any of the ``tables`` hash tables. They are a candidate pair if they lie within
    ``half_width`` of each other on at least ``needed`` of the sorted projections.
    """

    min_cosine: float
    tables: int
    bits: int
    half_width: float
    needed: int

    @classmethod
    def calibrated(
        cls, min_cosine: float, recall: float, vectors: int, cell_rows: int
    ) -> LshSearch:
        """Return the cheapest search that finds a pair at exactly ``min_cosine`` with probability ``recall``.

        The false-negative budget is split evenly between bucketing and collision counting. The probability
        is over the random projections only, so it holds for any data, and closer pairs have higher recall.
        """
        if not (0 < min_cosine < 1 and 0 < recall < 1):
            raise ValueError(
                "The cosine and the recall must lie strictly between 0 and 1"
            )
        max_miss_prob = (1 - recall) / 2
        num_bits = math.ceil(math.log2(max(vectors / cell_rows, 1)))
        same_cell_prob = (1 - math.acos(min_cosine) / math.pi) ** num_bits
        num_tables = (
            math.ceil(math.log(max_miss_prob) / math.log1p(-same_cell_prob))
            if num_bits
            else 1
        )
        collision_prob = math.erf(_WINDOW_RADIUS_FACTOR / math.sqrt(2))
        pmf = (
            math.comb(NUM_PROJECTIONS, n)
            * collision_prob**n
            * (1 - collision_prob) ** (NUM_PROJECTIONS - n)
            for n in range(NUM_PROJECTIONS)
        )
        min_collisions = sum(
            cumulative_prob <= max_miss_prob for cumulative_prob in accumulate(pmf)
        )
        return cls(
            min_cosine,
            num_tables,
            num_bits,
            _WINDOW_RADIUS_FACTOR * math.sqrt(2 - 2 * min_cosine),
            min_collisions,
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id in each hash table."""
        signs = _project(vectors, self.tables * self.bits, purpose=0) > 0
        return signs.reshape(len(vectors), self.tables, self.bits) @ (
            1 << np.arange(self.bits)
        )

    def crowd_centres(self, sample: np.ndarray, min_members: float) -> np.ndarray:
        """Return the unit centroid of each dense cluster, where one vector matches at least ``min_members`` of the sample."""
        is_match = sample @ sample.T >= self.min_cosine
        centres = []
        while (
            members := is_match[is_match.sum(axis=1).argmax()].copy()
        ).sum() >= min_members:
            centres.append(sample[members].mean(axis=0))
            is_match[:, members] = False
        return normalize_vectors(np.reshape(centres, (-1, sample.shape[1])))

    def crowds(self, vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Assign each vector a centre within half the threshold angle, or -1. Vectors sharing a centre always match."""
        within_radius = (
            vectors @ centres.T
            >= math.cos(math.acos(self.min_cosine) / 2) + _ROUNDING_TOLERANCE
        )
        return (
            np.column_stack([np.zeros(len(vectors), bool), within_radius]).argmax(
                axis=1
            )
            - 1
        )

    def candidates(
        self, queries: np.ndarray, targets: np.ndarray | None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of query indices, target indices and a mask of the pairs that meet the collision threshold.

        If ``targets`` is None, each query is compared with the queries after it.
        """
        query_proj = _project(queries, NUM_PROJECTIONS, purpose=1).T
        target_proj = (
            query_proj
            if targets is None
            else _project(targets, NUM_PROJECTIONS, purpose=1).T
        )
        rank_dtype = np.min_scalar_type(target_proj.shape[1])
        ranks, target_proj = np.argsort(np.argsort(target_proj)).astype(
            rank_dtype
        ), np.sort(target_proj)
        low = np.array(
            [
                np.searchsorted(target, query - self.half_width)
                for target, query in zip(target_proj, query_proj)
            ],
            rank_dtype,
        )
        high = np.array(
            [
                np.searchsorted(target, query + self.half_width)
                for target, query in zip(target_proj, query_proj)
            ],
            rank_dtype,
        )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            rows = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries)))
            columns = np.arange(start if targets is None else 0, target_proj.shape[1])
            counts = np.zeros((len(rows), len(columns)), np.uint8)
            for rank, window_start, window_stop in zip(
                ranks[:, columns[0] :], low[:, rows, None], high[:, rows, None]
            ):
                # Unsigned subtraction wraps around, so one comparison checks both window bounds.
                counts += (rank - window_start < window_stop - window_start).view(
                    np.uint8
                )
            is_candidate = counts >= self.needed
            if targets is None:
                is_candidate &= rows[:, None] < columns
            has_candidate = is_candidate.any(axis=0)
            yield rows, columns[has_candidate], is_candidate[:, has_candidate]


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize in double precision. Scaling first avoids overflow and underflow when squaring components."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _project(vectors: np.ndarray, num_projections: int, purpose: int) -> np.ndarray:
    return vectors @ np.random.default_rng([_SEED, purpose]).standard_normal(
        (vectors.shape[1], num_projections)
    )
