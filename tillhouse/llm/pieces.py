"""Partition a corpus into small groups of short pieces so that identical windows are always colocated.

A suffix index over a whole corpus is too large for one machine. Identical windows share an anchor, so
only windows whose anchor occurs in at least two documents need indexing. Each such anchor is assigned a
route, a partition key identifying the text span where it first occurred. The anchors of a duplicated
passage all first occur in the same few spans, so the passage is shuffled as a few pieces rather than one
per anchor. Hash collisions only send extra text to the index and never cause a duplicate to be missed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    isnotnull,
    lit,
    octet_length,
    pmod,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.functions.aggregates import row_count, total
from tillhouse.llm import arrays
from tillhouse.llm.anchors import Runs, compute_anchor_runs
from tillhouse.operators.joins import lookup_join
from tillhouse.workspace import (
    materialize,
    materialize_with_metrics,
    delete_materialized,
)

BLOCK_BYTES = 1 << 22
ROUTE_LIMIT = 1_000
PIECE_WINDOWS = 78

_CUT_BYTES = 1 << 19
# Anchors used to split a skewed route cover all but about 1/N of a window, where N is this value.
_FINER_ANCHOR_PARTS = 7
_SPAN_BYTES = 48
_SEGMENTS_PER_BLOCK = 8
_PIECES_SCHEMA = pa.schema(
    {
        "route": pa.int64(),
        "piece": pa.binary(),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "divided": pa.bool_(),
        "windows": pa.int64(),
        "starts": pa.list_(pa.int64()),
    }
)


def assign_text_blocks(
    texts: DataFrame, window: int, block_bytes: int = BLOCK_BYTES
) -> tuple[DataFrame, int]:
    """Hash texts of at least ``window`` bytes into blocks of about ``block_bytes``. Return the rows and block count.

    Long texts are flagged as ``divided`` and split into overlapping segments, each starting at offset ``base``.
    Duplicate rows hash to the same ``block``, so they are deduplicated first if they could overflow it.
    """
    texts = texts.filter(isnotnull("doc_id") & (octet_length("text") >= window))
    length = octet_length("text")
    doc_sizes = texts.groupBy("doc_id").agg(
        F.sum(length).alias("size"), (F.sum(length) - F.max(length)).alias("repeated")
    )
    total_bytes, num_skewed_ids = doc_sizes.agg(
        total("size"), count_if(col("repeated") > block_bytes)
    ).first()
    if num_skewed_ids:
        texts = texts.dropDuplicates(["doc_id", "text_hash"])
    num_blocks = total_bytes // block_bytes + 1
    stride = max(block_bytes // _SEGMENTS_PER_BLOCK, 1)
    segments = texts.selectExpr(
        "*",
        f"explode(sequence(0, greatest(length(text) - {window}, 0), {stride})) AS base",
    )
    segment_columns = {
        "text": substring("text", col("base") + 1, stride + window - 1),
        "divided": length >= stride + window,
        "block": pmod(xxhash64("doc_id", "text_hash", "base"), lit(num_blocks)),
    }
    return segments.withColumns(segment_columns), num_blocks


def find_candidate_pieces(
    texts: DataFrame, window: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Materialize every candidate duplicate ``piece`` with its ``route`` and its ``starts`` in each document.

    ``texts`` must have ``doc_id``, ``text_hash`` and a binary ``text``. The ``windows`` column counts a piece's
    windows, and each document window belongs to at most one piece. Each block from ``assign_text_blocks``
    emits an anchor only once, however often it occurs in the block.
    """
    segments, num_blocks = assign_text_blocks(texts, window, block_bytes)
    blocks = segments.groupBy("block")
    block_anchors = blocks.applyInArrow(
        lambda block: _collect_block_anchors(block, window, num_blocks),
        "bucket bigint, block bigint, anchors binary, seen binary",
    )
    routes = block_anchors.groupBy("bucket").applyInArrow(
        _route_anchors, "block bigint, anchors binary, routes binary"
    )
    routes = materialize(routes, "anchor-routes")
    pieces = blocks.cogroup(routes.groupBy("block")).applyInArrow(
        lambda block, anchor_routes: _extract_pieces(block, anchor_routes, window),
        from_arrow_schema(_PIECES_SCHEMA),
    )
    pieces = materialize(pieces, "pieces")
    delete_materialized(routes)
    return pieces


def deduplicate_pieces(
    pieces: DataFrame, window: int, route_limit: int = ROUTE_LIMIT
) -> DataFrame:
    """Materialize the distinct pieces per route, keeping each piece's ``starts`` from its earliest document.

    This indexes a passage only once even if many documents share it. Its boundaries vary between
    documents, however, so routes with more than ``route_limit`` pieces are split using longer anchors.
    Only routes that remain skewed after that are split into individual windows.
    """
    regrouped = _group_by_document(pieces.filter("divided"))
    pieces = (
        pieces.filter("NOT divided").select(regrouped.columns).unionByName(regrouped)
    )
    return _split_skewed_routes(
        _keep_earliest_document(pieces),
        window,
        route_limit,
        [window // _FINER_ANCHOR_PARTS, 1],
    )


def _split_skewed_routes(
    pieces: DataFrame, window: int, route_limit: int, candidate_counts: Sequence[int]
) -> DataFrame:
    """Materialize the pieces, recursively splitting skewed routes with each anchor candidate count in turn."""
    distinct = materialize(pieces, "distinct-pieces")
    if not candidate_counts:
        return distinct
    route_sizes = distinct.groupBy("route").agg(row_count().alias("pieces"))
    skewed_routes, metrics = materialize_with_metrics(
        route_sizes.filter(col("pieces") > route_limit).select("route"),
        "crowded-routes",
    )
    if metrics["rows"]:
        unskewed_pieces, skewed_pieces = (
            lookup_join(distinct, skewed_routes, "route", how)
            for how in ("left_anti", "left_semi")
        )
        rerouted = _split_skewed_routes(
            _reroute_by_anchor(skewed_pieces, window, candidate_counts[0]),
            window,
            route_limit,
            candidate_counts[1:],
        )
        previous, distinct = distinct, materialize(
            unskewed_pieces.unionByName(rerouted), "distinct-pieces"
        )
        delete_materialized(previous, rerouted)
    delete_materialized(skewed_routes)
    return distinct


def _group_by_document(pieces: DataFrame) -> DataFrame:
    starts = flatten(collect_list("starts")).alias("starts")
    return pieces.groupBy("route", "piece", "doc_id", "text_hash").agg(starts)


def _keep_earliest_document(pieces: DataFrame) -> DataFrame:
    earliest = F.min(struct("doc_id", "text_hash", "starts")).alias("first")
    return (
        pieces.groupBy("route", "piece")
        .agg(earliest)
        .select("route", "piece", "first.*")
    )


def _reroute_by_anchor(
    pieces: DataFrame, window: int, num_candidates: int
) -> DataFrame:
    """Split pieces into shorter ones keyed by anchor. A route's pieces are batched to deduplicate shared windows."""
    split_pieces = pieces.sortWithinPartitions("route").mapInArrow(
        lambda batches: (
            _split_by_anchor(batch, window, num_candidates)
            for batch in arrays.split_batches(batches, "piece", _CUT_BYTES)
        ),
        "route bigint, piece binary, doc_id bigint, text_hash bigint, starts array<bigint>, skip bigint",
    )
    return _keep_earliest_document(
        _group_by_document(
            split_pieces.withColumn(
                "starts", expr("transform(starts, start -> start + skip)")
            )
        )
    )


def _split_by_anchor(
    pieces: pa.RecordBatch, window: int, num_candidates: int
) -> pa.RecordBatch:
    """Split pieces into anchor runs at byte offset ``skip``, dropping runs fully covered by the batch's earlier documents."""
    pieces = pieces.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
    doc_starts = arrays.find_run_starts(
        pieces["doc_id"].to_numpy(), pieces["text_hash"].to_numpy()
    )
    content, offsets = arrays.flatten_bytes(pieces["piece"])
    runs = compute_anchor_runs(content, offsets, window, num_candidates)
    piece_indices, window_counts = (
        np.searchsorted(offsets, runs.starts, "right") - 1,
        runs.stops - runs.starts,
    )

    windows = sliding_window_view(content, window)[
        arrays.span_indices(runs.starts, window_counts)
    ]
    window_ids = (
        arrays.to_binary_array(windows, np.arange(len(windows) + 1) * window)
        .dictionary_encode()
        .indices.to_numpy()
    )
    doc_ranks = np.repeat(
        np.searchsorted(doc_starts, piece_indices, "right"), window_counts
    )
    in_earliest_doc = (
        doc_ranks == doc_ranks[np.unique(window_ids, return_index=True)[1]][window_ids]
    )
    keep_mask = np.logical_or.reduceat(
        in_earliest_doc, arrays.lengths_to_offsets(window_counts)[:-1]
    )

    piece_indices, starts, lengths = (
        piece_indices[keep_mask],
        runs.starts[keep_mask],
        window_counts[keep_mask] + window - 1,
    )
    return pa.record_batch(
        {
            "route": runs.values[keep_mask].view(np.int64),
            "piece": arrays.to_binary_array(
                content[arrays.span_indices(starts, lengths)],
                arrays.lengths_to_offsets(lengths),
            ),
            **{
                name: pieces[name].take(piece_indices)
                for name in ("doc_id", "text_hash", "starts")
            },
            "skip": starts - offsets[piece_indices],
        }
    )


def _get_distinct_segments(block: pa.Table) -> pa.Table:
    """Sort and deduplicate the block's segments."""
    keys = ("doc_id", "text_hash", "base")
    block = block.sort_by([(key, "ascending") for key in keys])
    return block.take(arrays.find_run_starts(*(block[key].to_numpy() for key in keys)))


def _collect_block_anchors(block: pa.Table, window: int, num_buckets: int) -> pa.Table:
    """Bucket the block's anchors and first-seen spans by hash. The low bit of ``seen`` flags multi-segment anchors."""
    block = _get_distinct_segments(block)
    content, offsets = arrays.flatten_bytes(block["text"])
    runs = compute_anchor_runs(content, offsets, window)
    segment_indices = arrays.get_parent_indices(np.searchsorted(runs.starts, offsets))
    order = np.argsort(runs.values)
    group_starts = arrays.find_run_starts(runs.values[order])
    first = np.minimum.reduceat(order, group_starts)
    last = np.maximum.reduceat(order, group_starts)
    anchors = runs.values[first]
    first_seen = (
        runs.starts[first] // _SPAN_BYTES * 2
        + (segment_indices[first] != segment_indices[last])
    ).astype(np.uint32)
    bucket_ids = ((anchors >> 32) * np.uint64(num_buckets) >> 32).astype(np.int64)
    bounds = np.append(arrays.find_run_starts(bucket_ids), len(bucket_ids))
    return pa.table(
        {
            "bucket": bucket_ids[bounds[:-1]],
            "block": np.full(len(bounds) - 1, block["block"][0].as_py()),
            "anchors": arrays.to_binary_array(anchors, bounds),
            "seen": arrays.to_binary_array(first_seen, bounds),
        }
    )


def _route_anchors(block_anchors: pa.Table) -> pa.Table:
    """Return each block's anchors that occur in multiple segments, along with their routes."""
    content, offsets = arrays.flatten_bytes(block_anchors["anchors"])
    anchors, offsets = content.view(np.uint64), offsets // 8
    first_seen = arrays.flatten_bytes(block_anchors["seen"])[0].view(np.uint32)
    span_ids = (
        np.repeat(block_anchors["block"].to_numpy(), np.diff(offsets)) << 32
        | first_seen >> 1
    )
    order = np.argsort(anchors)
    group_starts = arrays.find_run_starts(anchors[order])
    block_counts = np.diff(group_starts, append=len(order))
    routes, is_shared = np.empty_like(span_ids), (first_seen & 1).astype(bool)
    routes[order] = np.repeat(
        np.minimum.reduceat(span_ids[order], group_starts), block_counts
    )
    is_shared[order[np.repeat(block_counts > 1, block_counts)]] = True
    bounds = arrays.lengths_to_offsets(is_shared)[offsets]
    anchors, routes = (
        arrays.to_binary_array(values[is_shared], bounds)
        for values in (anchors, routes)
    )
    return pa.table(
        {"block": block_anchors["block"], "anchors": anchors, "routes": routes}
    ).filter(np.diff(bounds) > 0)


def _extract_pieces(block: pa.Table, anchor_routes: pa.Table, window: int) -> pa.Table:
    if not anchor_routes.num_rows:
        return _PIECES_SCHEMA.empty_table()
    block = _get_distinct_segments(block)
    content, offsets = arrays.flatten_bytes(block["text"])
    runs = _assign_run_routes(
        compute_anchor_runs(content, offsets, window), anchor_routes
    )
    piece_counts = -((runs.starts - runs.stops) // PIECE_WINDOWS)
    starts = np.repeat(runs.starts, piece_counts) + PIECE_WINDOWS * arrays.span_indices(
        np.zeros_like(piece_counts), piece_counts
    )
    window_counts = np.minimum(
        np.repeat(runs.stops, piece_counts) - starts, PIECE_WINDOWS
    )

    max_length = PIECE_WINDOWS + window - 1
    lengths = window_counts + window - 1
    padded = sliding_window_view(np.pad(content, (0, max_length)), max_length)[starts]
    segment_indices = np.searchsorted(offsets, starts, "right") - 1
    columns = {
        "route": np.repeat(runs.values, piece_counts),
        "piece": arrays.to_binary_array(
            padded[np.arange(max_length) < lengths[:, None]],
            arrays.lengths_to_offsets(lengths),
        ),
        **{
            name: block[name].take(segment_indices)
            for name in ("doc_id", "text_hash", "divided")
        },
        "windows": window_counts,
    }
    occurrences = pa.table(
        {
            **columns,
            "start": starts
            - offsets[segment_indices]
            + block["base"].to_numpy()[segment_indices],
        }
    )
    grouped = occurrences.group_by(list(columns), use_threads=False).aggregate(
        [("start", "list")]
    )
    return grouped.rename_columns({"start_list": "starts"})


def _assign_run_routes(runs: Runs, anchor_routes: pa.Table) -> Runs:
    """Replace each run's anchor with its route, dropping runs that have no route."""
    anchors = arrays.flatten_bytes(anchor_routes["anchors"])[0].view(np.uint64)
    routes = arrays.flatten_bytes(anchor_routes["routes"])[0].view(np.int64)
    route_indices = pc.index_in(pa.array(runs.values), pa.array(anchors))
    has_route = route_indices.is_valid().to_numpy(zero_copy_only=False)
    return Runs(
        runs.starts[has_route],
        runs.stops[has_route],
        routes[route_indices.drop_null().to_numpy()],
    ).joined()
