"""Cluster near duplicates by finding the connected components of their similarity graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.workspace import materialize_with_metrics, delete_materialized

EDGES_PER_TASK = 1_000_000


def with_component_ids(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add ``root`` and ``component_id``, the minimum ``node`` and ``first_id`` in each node's connected component.

    ``nodes`` must have one row per node, and ``edges`` the columns ``node`` and ``other``. Each task first
    reduces its edges to a star forest, so the subsequent joins need few edges and few iterations.
    """
    edges, metrics = materialize_with_metrics(edges.select("node", "other"), "links")
    star_edges = edges.coalesce(metrics["rows"] // links_per_task + 1).mapInArrow(
        _reduce_edges, "node bigint, other bigint"
    )
    roots = connected_components(star_edges, "node", "other")
    delete_materialized(edges)
    nodes_with_roots = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    component_ids = nodes_with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(nodes_with_roots, component_ids, "root", "inner")


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the components joined by each edge in place. ``roots`` maps each node to its component's minimum node."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _reduce_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= EDGES_PER_TASK:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer, num_rows = [], 0
    if num_rows:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([edges["node"], edges["other"]]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    union_components(roots, *np.split(endpoints, 2))
    return pa.record_batch({"node": nodes, "other": nodes[roots]})
