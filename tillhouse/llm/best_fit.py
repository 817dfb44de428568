"""Best-fit-decreasing bin packing in O(log capacity) per item (Ding et al., 2024)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence


class OpenBins:
    """Bins indexed by remaining capacity, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[list[int]]] = defaultdict(list)

    def put(self, items: list[int], remaining: int) -> None:
        self._bins[remaining].append(items)
        self._update(remaining)

    def take_tightest(self, size: int) -> tuple[list[int], int] | None:
        """Pop the best-fit bin for ``size`` and return it with its remaining capacity, or None if no bin fits."""
        if self._greatest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < size)
        remaining = node - self._leaves
        items = self._bins[remaining].pop()
        self._update(remaining)
        return items, remaining

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._greatest[node] = remaining if self._bins[remaining] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the item indices in each bin. Sizes must be between 1 and ``capacity``; ties keep their input order."""
    bins, open_bins = [], OpenBins(capacity)
    for index in sorted(range(len(sizes)), key=lambda index: -sizes[index]):
        items, remaining = open_bins.take_tightest(sizes[index]) or ([], capacity)
        if not items:
            bins.append(items)
        items.append(index)
        if remaining > sizes[index]:
            open_bins.put(items, remaining - sizes[index])
    return bins
