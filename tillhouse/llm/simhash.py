"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and Golay-code blocking keys."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, lower, lpad

from tillhouse.functions.aggregates import row_count
from tillhouse.llm.clusters import with_component_ids
from tillhouse.llm.corpus import (
    doc_id,
    select_distinct_by_row_key,
    read_documents,
    row_key,
    text_bytes,
)
from tillhouse.llm.golay import generate_blocking_keys
from tillhouse.operators.frames import spread
from tillhouse.operators.joins import lookup_join
from tillhouse.workspace import materialize, delete_materialized

SHINGLE_WORDS, MAX_DISTANCE = 3, 2
BUCKET_LIMIT = 256

_SEED = 42
_MAX_HAMMING_DISTANCE = 4
_CHUNK_BYTES = 1 << 18
_WHITE_SPACE = re.compile(rb"\s")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: a strict bitwise majority vote over the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Fewer than ``shingle_words`` words form a
    single shingle, and a text with no words returns 0.
    """
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for words in _iter_overlapping_chunks(text, shingle_words):
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``root`` and ``identity`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are clustered into connected components.
    ``component_id`` is the component's minimum id and ``root`` its minimum fingerprint. Every matching
    pair is found, and fingerprints are deduplicated before matching.

    Null, empty and blank texts have fingerprint 0, which is matched like any other. Long texts are not
    truncated, and duplicate rows get the same result. Rows with null ids are matched but contribute no id,
    so a component containing only such rows has a null ``component_id``. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"A shingle needs a word, and the distance must be from 0 to {_MAX_HAMMING_DISTANCE}"
        )
    texts_df = spread(docs).select(
        doc_id(), row_key(docs).alias("identity"), text_bytes().alias("text")
    )
    schema = texts_df.drop("text").schema.add("node", "long")
    fingerprints_df = materialize(
        texts_df.mapInArrow(
            partial(_compute_fingerprints, shingle_words=shingle_words), schema
        ),
        "fingerprints",
    )
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(F.min("doc_id").alias("first_id")),
        "distinct-fingerprints",
    )
    keyed_df = nodes_df.select("node").mapInArrow(
        partial(_compute_blocking_keys, max_distance=max_distance),
        "node bigint, key bigint",
    )
    keyed_df = materialize(keyed_df, "golay-keys")
    components_df = with_component_ids(
        nodes_df, _find_similar_pairs(keyed_df, max_distance, bucket_limit)
    )
    delete_materialized(keyed_df)
    clustered_df = lookup_join(fingerprints_df, components_df, "node", "inner")
    return clustered_df.select(
        "doc_id", col("node").alias("fingerprint"), "component_id", "root", "identity"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row with the minimum id from each ``simhash_groups`` component, preserving all columns."""
    min_id_df = simhash_groups(docs, shingle_words, max_distance).filter(
        equal_null("doc_id", "component_id")
    )
    return select_distinct_by_row_key(
        docs, min_id_df.groupBy("root").agg(F.min("identity")).drop("root")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its connected component (Hamming distance <= 2)."""
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return simhash_groups(read_documents(spark, data_dir)).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def _find_similar_pairs(
    keyed_df: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Find fingerprint pairs within ``max_distance`` by self-joining on the blocking key.

    Hot keys with more than ``bucket_limit`` fingerprints use a meet-in-the-middle join instead, in which
    each side flips up to half the allowed bits. That join has no false positives, and its bucket sizes
    are bounded by the number of bit-flip masks.
    """
    bucket_sizes_df = keyed_df.groupBy("key").agg(row_count().alias("members"))
    hot_keys_df = materialize(
        bucket_sizes_df.filter(col("members") > bucket_limit).select("key"),
        "crowded-keys",
    )
    unskewed_df = lookup_join(keyed_df, hot_keys_df, "key", "left_anti")
    skewed_df = (
        lookup_join(keyed_df, hot_keys_df, "key", "left_semi").select("node").distinct()
    )
    left_df = _generate_bit_flip_keys(skewed_df, max_distance // 2)
    right_df = _generate_bit_flip_keys(skewed_df, (max_distance + 1) // 2)
    return _verify_candidate_pairs(unskewed_df, unskewed_df, max_distance).unionByName(
        _verify_candidate_pairs(left_df, right_df, max_distance)
    )


def _verify_candidate_pairs(
    left_df: DataFrame, right_df: DataFrame, max_distance: int
) -> DataFrame:
    candidates_df = left_df.join(right_df.withColumnRenamed("node", "other"), "key")
    return candidates_df.filter(
        f"node < other AND bit_count(node ^ other) <= {max_distance}"
    ).drop("key")


def _generate_bit_flip_keys(nodes_df: DataFrame, max_flips: int) -> DataFrame:
    bit_combinations = (
        bits
        for count in range(max_flips + 1)
        for bits in combinations(range(64), count)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    ).view(np.int64)
    exploded_df = nodes_df.selectExpr(
        "node", f"explode(array({', '.join(f'{mask}L' for mask in masks)})) AS mask"
    )
    return exploded_df.selectExpr("node", "node ^ mask AS key")


def _iter_overlapping_chunks(text: bytes, shingle_words: int) -> Iterator[list[bytes]]:
    """Yield the words in size-bounded chunks that overlap so each shingle falls in exactly one chunk."""
    start, words, has_yielded = 0, [], False
    while start < len(text):
        whitespace_match = _WHITE_SPACE.search(text, start + _CHUNK_BYTES)
        stop = whitespace_match.end() if whitespace_match else len(text)
        words += text[start:stop].lower().split()
        start = stop
        if len(words) >= shingle_words:
            yield words
            words = words[len(words) - shingle_words + 1 :]
            has_yielded = True
    if words and not has_yielded:
        yield words


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = [
            fingerprint(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield batch.drop_columns("text").append_column(
            "node", pa.array(fingerprints, pa.int64())
        )


def _compute_blocking_keys(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for nodes, keys in generate_blocking_keys(
            batch["node"].to_numpy(), max_distance
        ):
            yield pa.record_batch({"node": nodes, "key": keys})
