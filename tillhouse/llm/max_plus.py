"""Viterbi decoding over long chains of transfer matrices, using a parallel scan in the max-plus semiring.

Entry ``[i, j]`` of a link's matrix is the best path score from entry state ``i`` to exit state ``j``, or
negative infinity if no path exists. The product of two adjacent matrices covers both links. Because the
product is associative, a chain can be tree-reduced and its boundary states propagated back down the tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

FAN_IN = 64
MATRIX_TYPE = pa.list_(pa.list_(pa.float64()))

_LINKS_SCHEMA = pa.schema(
    {"chain": pa.int64(), "link": pa.int64(), "matrix": MATRIX_TYPE}
)
_STATES_SCHEMA = pa.schema(
    {"chain": pa.int64(), "link": pa.int64(), "entry": pa.int64(), "exit": pa.int64()}
)


def max_plus_product(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first[:, :, None] + second[None, :, :]).max(axis=1)


def find_best_path(
    matrices: Sequence[np.ndarray], entry_state: int, exit_state: int
) -> list[int]:
    """Return all boundary states on the Viterbi path between the given states. Ties go to the lowest state."""
    best_scores = np.where(np.arange(len(matrices[0])) == entry_state, 0.0, -np.inf)
    backpointers = []
    for matrix in matrices:
        path_scores = best_scores[:, None] + matrix
        backpointers.append(path_scores.argmax(axis=0))
        best_scores = path_scores.max(axis=0)
    if best_scores[exit_state] == -np.inf:
        raise ValueError("No path leads through the chain")
    states = [exit_state]
    for predecessors in reversed(backpointers):
        states.append(int(predecessors[states[-1]]))
    return states[::-1]


def resolve_chains(
    links: DataFrame, max_chain_length: int, fan_in: int = FAN_IN
) -> DataFrame:
    """Return each link's ``entry`` and ``exit`` state on its chain's best path from state 0 to state 0.

    ``links`` must have ``chain``, a zero-based ``link`` index and ``matrix``, with at most ``max_chain_length``
    links per chain. A task processes at most ``fan_in`` matrices of a chain at a time.
    """
    members = collect_list(struct("link", "matrix")).alias("members")
    parents = links.groupBy("chain", expr(f"link div {fan_in}").alias("link")).agg(
        members
    )
    if max_chain_length <= fan_in:
        resolved = parents.withColumns({"entry": lit(0), "exit": lit(0)})
    else:
        products = parents.mapInArrow(
            _multiply_link_matrices, from_arrow_schema(_LINKS_SCHEMA)
        )
        resolved = parents.join(
            resolve_chains(products, math.ceil(max_chain_length / fan_in), fan_in),
            ["chain", "link"],
        )
    return resolved.mapInArrow(_propagate_states, from_arrow_schema(_STATES_SCHEMA))


def _get_sorted_links(parent: dict) -> tuple[list[int], list[np.ndarray]]:
    members = sorted(parent["members"], key=lambda member: member["link"])
    return [member["link"] for member in members], [
        np.array(member["matrix"]) for member in members
    ]


def _iter_row_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    return (
        batch.slice(offset, FAN_IN).to_pylist()
        for batch in batches
        for offset in range(0, batch.num_rows, FAN_IN)
    )


def _multiply_link_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for parents in _iter_row_chunks(batches):
        rows = [
            {
                **parent,
                "matrix": reduce(
                    max_plus_product, _get_sorted_links(parent)[1]
                ).tolist(),
            }
            for parent in parents
        ]
        yield pa.RecordBatch.from_pylist(rows, _LINKS_SCHEMA)


def _propagate_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for parents in _iter_row_chunks(batches):
        rows = []
        for parent in parents:
            links, matrices = _get_sorted_links(parent)
            states = find_best_path(matrices, parent["entry"], parent["exit"])
            rows += [
                (parent["chain"], *link_states)
                for link_states in zip(links, states, states[1:])
            ]
        yield pa.record_batch(list(zip(*rows)), schema=_STATES_SCHEMA)
