"""Byte-balanced sharding using histogram sort (Kale and Krishnan, 1993). No Python runs on executors.

Each iteration scans a narrow table of sort keys to count the exact bytes below candidate boundaries, then
refines the candidates. Once every splitter is within tolerance, the documents are shuffled a single time.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    crc32,
    expr,
    floor,
    lit,
    lpad,
    octet_length,
    row_number,
    substring,
    unhex,
    when,
    xxhash64,
)

from tillhouse.functions.aggregates import row_count
from tillhouse.llm.corpus import read_documents, text_bytes, unique_column_name
from tillhouse.workspace import materialize, delete_materialized, get_shuffle_partitions

SHARDS = 24
RECORD_OVERHEAD = 8

_KEY_BYTES = 16
_MIN_LONG = -(2**63)
_PROBES_PER_SPLITTER = 64
_PROBES_PER_ROUND = 1 << 17
# Ranges within a shard only add parallelism, so they can tolerate more skew than the shards themselves.
_RANGE_TOLERANCE = 0.1


class _HistogramBin(NamedTuple):
    """Minimum key, maximum key, byte size and row count of the rows between two adjacent probes."""

    first: int
    last: int
    size: int
    rows: int


class _Splitter(NamedTuple):
    key: int
    rows_below: int


def record_size() -> Column:
    return octet_length(text_bytes()).cast("bigint") + RECORD_OVERHEAD


def shard_by_bytes(
    docs: DataFrame, shards: int, key: Column | None = None, tolerance: float = 0.001
) -> DataFrame:
    """Sort rows by an integer ``key``, then by id, and add ``shard`` and ``slot`` (zero-based position in the shard).

    Each boundary is within ``tolerance`` (a fraction of the shard size in bytes) of its target, or as close
    as row boundaries allow. The default key is a hash of the text, which randomises the corpus order and
    keeps identical texts together unless a boundary must split them. Large shards are sorted in several
    range partitions, so that the total number of ranges is at least the session's shuffle partition count.

    Null text is treated as empty, and null keys and ids sort first. Rows with the same key and id get
    adjacent slots in one shard. Texts are never split, so very long texts or too few rows can leave shards
    empty. All columns are preserved, except that existing ``shard`` and ``slot`` columns are overwritten.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    sort_key = _encode_sort_key(
        xxhash64(text_bytes()) if key is None else key, col("doc_id")
    )
    ranges_per_shard = math.ceil(get_shuffle_partitions(docs.sparkSession) / shards)
    keys_df = materialize(
        docs.select(sort_key.alias("key"), record_size().alias("size")), "sort-keys"
    )
    splitters = _find_splitters(keys_df, shards, ranges_per_shard, tolerance)
    delete_materialized(keys_df)

    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    slot_offsets = [
        offset - row_offsets[idx - idx % ranges_per_shard]
        for idx, offset in enumerate(row_offsets)
    ]
    key_col = unique_column_name(docs, "sort_key")
    range_col = unique_column_name(docs, "key_range")
    keyed_df = docs.withColumn(key_col, sort_key)
    keyed_df = keyed_df.withColumn(
        range_col, _rank(col(key_col), [splitter.key for splitter in splitters])
    )
    slot_offset = expr(f"array({', '.join(f'{slot}L' for slot in slot_offsets)})")[
        col(range_col)
    ]
    shard_columns = {
        "shard": floor(col(range_col) / ranges_per_shard).cast("int"),
        "slot": slot_offset
        + row_number().over(Window.partitionBy(range_col).orderBy(key_col))
        - 1,
    }
    return (
        keyed_df.repartitionById(len(slot_offsets), range_col)
        .withColumns(shard_columns)
        .drop(key_col, range_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``shard_by_bytes`` output to a new path as Parquet, partitioned by shard with files in slot order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Return each document's shard and slot, with its record size and text checksum computed after the shuffle."""
    return shard_by_bytes(read_documents(spark, data_dir), shards).select(
        "doc_id",
        record_size().alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _find_splitters(
    keys_df: DataFrame, shards: int, ranges_per_shard: int, tolerance: float
) -> list[_Splitter]:
    """Return a splitter at the start key of every range except the first. Trailing empty ranges are omitted."""
    bins = _build_histogram(keys_df, [])
    if not bins:
        return []
    range_size = bins[0].size / (shards * ranges_per_shard)
    tolerance_by_target = {
        idx
        * range_size: range_size
        * (_RANGE_TOLERANCE if idx % ranges_per_shard else tolerance * ranges_per_shard)
        for idx in range(1, shards * ranges_per_shard)
    }
    while True:
        byte_offsets = list(accumulate((hist_bin.size for hist_bin in bins), initial=0))
        edges, unresolved_counts = [], Counter()
        for target, max_error in tolerance_by_target.items():
            idx = bisect_right(byte_offsets, target) - 1
            edges.append(
                idx
                if target - byte_offsets[idx] <= byte_offsets[idx + 1] - target
                else idx + 1
            )
            unresolved_counts[idx] += (
                abs(byte_offsets[edges[-1]] - target) > max_error
                and bins[idx].first < bins[idx].last
            )
        if not unresolved_counts.total():
            row_offsets = list(
                accumulate((hist_bin.rows for hist_bin in bins), initial=0)
            )
            return [
                _Splitter(bins[edge].first, row_offsets[edge])
                for edge in edges
                if edge < len(bins)
            ]
        bins = _build_histogram(keys_df, _choose_next_probes(bins, unresolved_counts))


def _choose_next_probes(
    bins: Sequence[_HistogramBin], unresolved_counts: Counter[int]
) -> list[int]:
    """Return the edges of each bin that contains a target, plus evenly spaced probes for its unresolved targets."""
    probes_per_target = max(
        2, min(_PROBES_PER_SPLITTER, _PROBES_PER_ROUND // unresolved_counts.total())
    )
    probes = set()
    for idx, num_targets in unresolved_counts.items():
        probes.update(hist_bin.first for hist_bin in bins[idx : idx + 2])
        min_key, width, num_steps = (
            bins[idx].first,
            bins[idx].last - bins[idx].first,
            num_targets * probes_per_target,
        )
        probes.update(
            min_key + width * step // num_steps for step in range(1, num_steps + 1)
        )
    return sorted(probes)


def _build_histogram(keys_df: DataFrame, probes: Sequence[int]) -> list[_HistogramBin]:
    """Return the non-empty bins in key order. There are at most ``len(probes) + 1``."""
    grouped = keys_df.groupBy(_rank(col("key"), probes).alias("cell"))
    bin_stats = grouped.agg(
        F.min("key"), F.max("key"), F.sum("size"), row_count()
    ).collect()
    return sorted(
        _HistogramBin(int.from_bytes(min_key), int.from_bytes(max_key), *counts)
        for _, min_key, max_key, *counts in bin_stats
    )


def _encode_sort_key(*columns: Column) -> Column:
    """Encode signed integer columns as an order-preserving binary key."""
    unsigned_columns = [
        coalesce(column.cast("bigint").bitwiseXOR(_MIN_LONG), lit(0))
        for column in columns
    ]
    return unhex(concat(*[lpad(F.hex(column), 16, "0") for column in unsigned_columns]))


def _rank(key: Column, boundaries: Sequence[int]) -> Column:
    """Count the sorted boundaries that are less than or equal to ``key``, using binary search."""
    packed_boundaries = lit(
        b"".join(boundary.to_bytes(_KEY_BYTES) for boundary in boundaries)
    )

    def advance(rank: Column, step: Column) -> Column:
        boundary = substring(
            packed_boundaries, (rank + step - 1) * _KEY_BYTES + 1, _KEY_BYTES
        )
        return when(
            (rank + step <= len(boundaries)) & (boundary <= key), rank + step
        ).otherwise(rank)

    steps = [1 << power for power in range(len(boundaries).bit_length(), -1, -1)]
    return aggregate(lit(steps), lit(0), advance)
