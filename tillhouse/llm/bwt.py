"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Implements the algorithm of Bauer, Cox and Rosone (2013) with the longest common prefix (LCP) update of
Cox et al. (2016). Iteration k inserts each string's suffix of length k. Its position is derived from that
of the suffix of length k - 1, so suffixes are never compared and each iteration is one sequential merge.
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets

# Byte values are shifted up by one to reserve 0 for the string separator.
END_MARKER = 0


class BurrowsWheelerTransform(NamedTuple):
    """Partial BWT over the sorted suffixes inserted so far. Equal suffixes are ordered by string index.

    ``symbols`` holds the symbol preceding each suffix, and ``common`` its LCP with the previous row. The
    first rows are the empty suffixes. For each unfinished string, ``places`` holds the row of its longest
    inserted suffix, in ascending order, and ``cursors`` the index of its next symbol in ``pending``.
    """

    symbols: np.ndarray
    common: np.ndarray
    places: np.ndarray
    cursors: np.ndarray
    pending: np.ndarray

    @classmethod
    def begin(cls, content: np.ndarray, offsets: np.ndarray) -> BurrowsWheelerTransform:
        """Initialize a transform containing only the empty suffixes."""
        shifted = (
            content.astype(np.min_scalar_type(int(content.max(initial=0)) + 1)) + 1
        )
        pending = np.insert(shifted, offsets[:-1], END_MARKER)
        last_indices = lengths_to_offsets(np.diff(offsets) + 1)[1:] - 1
        lcp = np.zeros(
            len(last_indices), np.min_scalar_type(np.diff(offsets).max(initial=0) + 1)
        )
        unfinished = np.flatnonzero(pending[last_indices] != END_MARKER)
        return cls(
            pending[last_indices],
            lcp,
            unfinished,
            last_indices[unfinished] - 1,
            pending,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> BurrowsWheelerTransform:
        stream = io.BytesIO(data)
        return cls(*(np.load(stream) for _ in cls._fields))

    def to_bytes(self) -> bytes:
        stream = io.BytesIO()
        for values in self:
            np.save(stream, values)
        return stream.getvalue()

    def advance(self, num_columns: int) -> BurrowsWheelerTransform:
        """Insert up to ``num_columns`` more symbols per string and drop them from ``pending``."""
        transform = self
        for _ in range(num_columns):
            if len(transform.places):
                transform = transform._insert_column()
        markers = np.flatnonzero(transform.pending == END_MARKER)
        deltas = np.zeros(len(transform.pending) + 1, np.int8)
        deltas[markers[np.searchsorted(markers, transform.cursors, "right") - 1]] = 1
        deltas[transform.cursors + 1] -= 1
        remaining = np.flatnonzero(np.cumsum(deltas, dtype=np.int8))
        return transform._replace(
            cursors=np.searchsorted(remaining, transform.cursors),
            pending=transform.pending[remaining],
        )

    def suffix_rows(self, num_strings: int, max_length: int) -> np.ndarray:
        """Return the inverse suffix array of a completed transform.

        Entry ``[k, s]`` is the row of string s's suffix of length k. It is undefined if k exceeds the string's length.
        """
        lf_mapping = np.empty(len(self.symbols), np.int32)
        lf_mapping[np.argsort(self.symbols, kind="stable")] = np.arange(
            len(self.symbols), dtype=np.int32
        )
        rows = [np.arange(num_strings, dtype=np.int32)]
        for _ in range(max_length):
            rows.append(lf_mapping[rows[-1]])
        return np.stack(rows)

    def _insert_column(self) -> BurrowsWheelerTransform:
        symbols, lcp, positions, cursors, pending = self
        # LF mapping: a stable sort by symbol gives the sorted order of the suffixes extended by that symbol.
        rows_by_symbol = np.argsort(symbols, kind="stable")
        is_latest = np.zeros(len(symbols), bool)
        is_latest[positions] = True
        ranks = np.flatnonzero(is_latest.take(rows_by_symbol, mode="clip"))
        order = np.argsort(symbols[positions], kind="stable")
        prev_lcp, next_lcp = self._shared_with_neighbours(rows_by_symbol, ranks, order)

        positions = ranks + len(positions)
        cursors = cursors[order]
        is_existing = np.ones(len(symbols) + len(positions), bool)
        is_existing[positions] = False
        merged_symbols = np.empty(len(is_existing), symbols.dtype)
        merged_lcp = np.empty(len(is_existing) + 1, lcp.dtype)
        merged_symbols[is_existing], merged_lcp[:-1][is_existing] = symbols, lcp
        merged_symbols[positions], merged_lcp[positions + 1], merged_lcp[positions] = (
            pending[cursors],
            next_lcp,
            prev_lcp,
        )
        unfinished = pending[cursors] != END_MARKER
        return BurrowsWheelerTransform(
            merged_symbols,
            merged_lcp[:-1],
            positions[unfinished],
            cursors[unfinished] - 1,
            pending,
        )

    def _shared_with_neighbours(
        self, rows_by_symbol: np.ndarray, ranks: np.ndarray, order: np.ndarray
    ) -> list[np.ndarray]:
        """Compute each new suffix's LCP with its predecessor and its successor.

        If the neighbour starts with the same symbol, the LCP is one plus the minimum LCP between the
        two rows being extended. Otherwise it is 0.
        """
        rows = self.places[order]
        prev_rows = rows_by_symbol.take(ranks - 1, mode="clip")
        next_rows = rows_by_symbol.take(ranks + 1, mode="clip")
        same_symbol = [
            (neighbours != rows) & (self.symbols[neighbours] == self.symbols[rows])
            for neighbours in (prev_rows, next_rows)
        ]
        bounds = np.empty((len(rows), 3), np.intp)
        bounds[order] = np.stack(
            [
                np.where(same_symbol[0], prev_rows, rows),
                rows,
                np.where(same_symbol[1], next_rows, rows),
            ],
            axis=1,
        )
        # Reverse the rows so that reduceat does not scan the gaps between one row's ranges and the next's.
        min_lcp = np.minimum.reduceat(
            np.append(self.common, self.common[:1]), bounds[::-1].ravel() + 1
        )
        min_lcp = min_lcp.reshape(-1, 3)[::-1][order]
        return [(min_lcp[:, side] + 1) * same_symbol[side] for side in (0, 1)]
