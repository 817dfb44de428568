"""Executor-side conversions between Arrow columns and flat NumPy arrays.

A column of strings or lists is represented as a flat array of values plus ``offsets``, which holds the
start index of each row followed by the total length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_LENGTH = 1 << 20


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, length: int = SLICE_LENGTH
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``length`` bytes or elements of ``column``, excluding each slice's first row."""
    for batch in batches:
        for start, stop in split_ranges_by_size(get_lengths(batch[column]), length):
            yield batch.slice(start, stop - start)


def split_ranges_by_size(
    lengths: np.ndarray, max_size: int
) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose ``lengths``, excluding the first in each, sum to at most ``max_size``."""
    return pairwise(
        [*find_run_starts(np.cumsum(lengths) // max_size).tolist(), len(lengths)]
    )


def get_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the byte length of each string or the element count of each list. Nulls have length 0."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string column into bytes and offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into values and offsets. Nulls are treated as empty lists."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        get_lengths(lists)
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array, inverting ``flatten_bytes``. Multi-byte values keep their in-memory layout."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array, inverting ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices covered by each span, concatenated in span order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the string or list that each flattened value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and each index where any of the equal-length columns differs from its previous value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def find_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search ``sorted_values`` for ``queries``. Return a mask of the queries found and their positions."""
    positions = np.searchsorted(sorted_values, queries)
    found = (
        sorted_values.take(positions, mode="clip") == queries
        if len(sorted_values)
        else np.zeros(len(queries), bool)
    )
    return found, positions[found]
