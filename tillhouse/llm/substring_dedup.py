"""Exact substring deduplication across documents, using suffix indexes built column by column.

Candidate duplicate text is split into collections of short pieces (see ``pieces``). Each collection's
Burrows-Wheeler transform and longest common prefix (LCP) array grow by one symbol per piece per iteration
(see ``bwt``). Iterations are batched into passes. Each pass reads the previous index sequentially from
shared storage and writes the next, so losing an executor only requires recomputing part of one pass.
In the final index, all occurrences of a window are adjacent, and the document with the minimum id keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    octet_length,
    sha2,
    size,
    xxhash64,
)

from tillhouse.llm import arrays
from tillhouse.llm.anchors import MAX_WINDOW_LENGTH, SEED_BYTES
from tillhouse.llm.bwt import BurrowsWheelerTransform
from tillhouse.llm.corpus import doc_id, read_documents, text_bytes
from tillhouse.llm.pieces import (
    BLOCK_BYTES,
    PIECE_WINDOWS,
    ROUTE_LIMIT,
    find_candidate_pieces,
    deduplicate_pieces,
)
from tillhouse.workspace import (
    enable_shuffle_cleanup,
    materialize,
    delete_materialized,
    get_shuffle_partitions,
)

WINDOW_BYTES = 50
COLUMNS_PER_PASS = 64

_COLLECTION_BYTES = 1 << 17
_OCCURRENCE_SCHEMA = "doc_id bigint, text_hash bigint, starts array<bigint>"
_INDEX_SCHEMA = (
    f"members array<struct<{_OCCURRENCE_SCHEMA}, length bigint>>, transform binary"
)
_FIRST_OCCURRENCES_SCHEMA = f"{_OCCURRENCE_SCHEMA}, skip bigint, windows bigint"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start bigint, stop bigint>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    block_bytes: int = BLOCK_BYTES,
    route_limit: int = ROUTE_LIMIT,
) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs in a document with a smaller id.

    For each row, returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``, ``stop``) and
    the ``kept`` bytes, which may end mid-character. Matches are computed on the original input and never
    cross document boundaries. The result is exact: ``block_bytes`` and ``route_limit`` only affect how
    the work is partitioned.

    Null text is treated as empty, texts shorter than the window are unchanged, and very long texts are
    split across tasks. Repeats within a document are kept, so duplicate rows get the same result.
    Different texts with the same id are ordered by hash. Rows with null ids are unchanged and do not
    affect other rows. Other columns are ignored.
    """
    if not SEED_BYTES <= window <= MAX_WINDOW_LENGTH:
        raise ValueError(
            f"The window must have from {SEED_BYTES} to {MAX_WINDOW_LENGTH} bytes"
        )
    texts_df = docs.select(
        doc_id(), xxhash64(text_bytes()).alias("text_hash"), text_bytes().alias("text")
    )
    with enable_shuffle_cleanup(docs.sparkSession):
        pieces_df = find_candidate_pieces(texts_df, window, block_bytes)
        index_df = _build_index(
            deduplicate_pieces(pieces_df, window, route_limit),
            PIECE_WINDOWS + window - 1,
        )
        first_occurrences_df = index_df.mapInArrow(
            partial(_find_first_occurrences, window=window), _FIRST_OCCURRENCES_SCHEMA
        )
        signed_runs_df = materialize(
            _build_signed_runs(pieces_df, first_occurrences_df), "repeat-marks"
        )
        delete_materialized(pieces_df, index_df)
    joined_df = texts_df.join(signed_runs_df, ["doc_id", "text_hash"], "left").select(
        "doc_id", "text", "marks"
    )
    return joined_df.mapInArrow(
        partial(_remove_duplicate_spans, window=window), _RESULT_SCHEMA
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's removed byte and span counts for a 50-byte window, with a digest of the remaining text."""
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _build_index(pieces_df: DataFrame, max_piece_length: int) -> DataFrame:
    """Materialize each collection's ``members`` and completed ``transform``. Deletes the materialized ``pieces_df``."""
    partitioned_df = pieces_df.repartition(
        get_shuffle_partitions(pieces_df.sparkSession), "route"
    ).sortWithinPartitions("route")
    index_df = materialize(
        partitioned_df.mapInArrow(
            lambda batches: _advance_transforms(_init_transforms(batches)),
            _INDEX_SCHEMA,
        ),
        "generation",
    )
    delete_materialized(pieces_df)
    for _ in range(COLUMNS_PER_PASS, max_piece_length, COLUMNS_PER_PASS):
        previous_df = index_df
        index_df = materialize(
            index_df.mapInArrow(_advance_transforms, _INDEX_SCHEMA), "generation"
        )
        delete_materialized(previous_df)
    return index_df


def _batch_by_route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by ``route`` to fit the CPU cache, without splitting a route across batches."""
    buffer = None
    for batch in arrays.split_batches(batches, "piece", _COLLECTION_BYTES):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        if last_route_start := arrays.find_run_starts(buffer["route"].to_numpy())[-1]:
            yield buffer.slice(0, last_route_start)
            buffer = buffer.slice(last_route_start)
    if buffer is not None:
        yield buffer


def _init_transforms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _batch_by_route(batches):
        content, offsets = arrays.flatten_bytes(batch["piece"])
        members = batch.select(["doc_id", "text_hash", "starts"]).append_column(
            "length", pa.array(np.diff(offsets))
        )
        members = arrays.to_list_array(
            members.to_struct_array(), np.array([0, batch.num_rows])
        )
        yield pa.record_batch(
            {
                "members": members,
                "transform": [
                    BurrowsWheelerTransform.begin(content, offsets).to_bytes()
                ],
            }
        )


def _advance_transforms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "transform"):
        transforms = [
            BurrowsWheelerTransform.from_bytes(serialized.as_py()).advance(
                COLUMNS_PER_PASS
            )
            for serialized in batch["transform"]
        ]
        yield pa.record_batch(
            {
                "members": batch["members"],
                "transform": [transform.to_bytes() for transform in transforms],
            }
        )


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows found in no document with a smaller id, as piece offset ``skip`` and count ``windows``."""
    for members, serialized in (
        row for batch in batches for row in zip(batch["members"], batch["transform"])
    ):
        members = pa.RecordBatch.from_struct_array(members.values)
        transform = BurrowsWheelerTransform.from_bytes(serialized.as_py())
        lengths = members["length"].to_numpy()
        counts = lengths - window + 1
        piece_indices = np.repeat(np.arange(len(counts)), counts)
        window_offsets = arrays.span_indices(np.zeros_like(counts), counts)
        suffix_rows = transform.suffix_rows(len(lengths), lengths.max())[
            lengths[piece_indices] - window_offsets, piece_indices
        ]
        group_ids = np.cumsum(transform.common < window)[suffix_rows]
        doc_ranks = _document_ranks(members)[piece_indices]
        min_ranks = np.full(group_ids.max() + 1, doc_ranks.max())
        np.minimum.at(min_ranks, group_ids, doc_ranks)
        is_first = doc_ranks == min_ranks[group_ids]
        run_starts = arrays.find_run_starts(piece_indices, is_first)
        run_lengths = np.diff(run_starts, append=len(piece_indices))[
            is_first[run_starts]
        ]
        run_starts = run_starts[is_first[run_starts]]
        first_occurrences = members.drop_columns("length").take(
            piece_indices[run_starts]
        )
        yield first_occurrences.append_column(
            "skip", pa.array(window_offsets[run_starts])
        ).append_column("windows", pa.array(run_lengths))


def _document_ranks(members: pa.RecordBatch) -> np.ndarray:
    id_ranks, hash_ranks = (
        np.unique(members[key], return_inverse=True)[1]
        for key in ("doc_id", "text_hash")
    )
    return id_ranks * members.num_rows + hash_ranks


def _build_signed_runs(
    pieces_df: DataFrame, first_occurrences_df: DataFrame
) -> DataFrame:
    """Collect each document's window runs, signed +1 for candidates and -1 for first occurrences.

    Windows with a positive sum are duplicates. Tracking first occurrences instead of duplicates avoids a
    join on the most frequent pieces.
    """
    keys = ("doc_id", "text_hash")
    candidates_df = pieces_df.selectExpr(
        *keys, "starts", "0L AS skip", "windows", "1 AS sign"
    )
    first_occurrences_df = first_occurrences_df.selectExpr(
        *keys, "starts", "skip", "windows", "-1 AS sign"
    )
    runs_df = candidates_df.unionByName(first_occurrences_df).withColumn(
        "start", explode("starts")
    )
    signed_run = expr(
        "struct(int(start + skip) AS start, int(start + skip + windows) AS stop, tinyint(sign) AS sign)"
    )
    return runs_df.groupBy(*keys).agg(collect_list(signed_run).alias("marks"))


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text"):
        content, offsets = arrays.flatten_bytes(batch["text"])
        base_offsets = np.repeat(offsets[:-1], arrays.get_lengths(batch["marks"]))
        starts, stops, signs = (
            field.to_numpy() for field in batch["marks"].flatten().flatten()
        )
        is_duplicate = _coverage_mask(
            len(content), base_offsets + starts, base_offsets + stops, signs
        )
        edges = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        starts = edges[::2]
        stops = edges[1::2] + window - 1
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        run_starts = arrays.find_run_starts(
            doc_indices, np.cumsum(starts > np.roll(stops, 1))
        )
        starts = starts[run_starts]
        stops = stops[np.roll(run_starts, -1) - 1]
        doc_indices = doc_indices[run_starts]

        span_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
        spans = pa.record_batch(
            {
                "start": starts - offsets[doc_indices],
                "stop": stops - offsets[doc_indices],
            }
        )
        remaining_bytes = content[
            ~_coverage_mask(len(content), starts, stops, np.int8(1))
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": arrays.to_list_array(spans.to_struct_array(), span_offsets),
                "kept": arrays.to_binary_array(
                    remaining_bytes,
                    offsets - arrays.lengths_to_offsets(stops - starts)[span_offsets],
                ),
            }
        )


def _coverage_mask(
    length: int, starts: np.ndarray, stops: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions where the signs of the covering intervals have a positive sum."""
    deltas = np.zeros(length + 1, np.int8)
    np.add.at(deltas, starts, signs)
    np.subtract.at(deltas, stops, signs)
    return np.cumsum(deltas[:-1], dtype=np.int8) > 0
