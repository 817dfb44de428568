import hashlib
import os
import random
import re
from collections import Counter
from itertools import compress, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support.compare import assert_same_rows, collect_rows
from tillhouse.llm.anchors import compute_anchor_runs
from tillhouse.llm.arrays import flatten_bytes
from tillhouse.llm.bwt import BurrowsWheelerTransform
from tillhouse.llm.pieces import deduplicate_pieces, assign_text_blocks
from tillhouse.llm.substring_dedup import remove_duplicate_substrings, repeated_passages
from tillhouse.operators.frames import literal_frame

SHORT_BYTE_STRINGS = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=14).map(bytes)


def reference_substring_dedup(rows, window=50):
    """Compute ``(doc_id, n_bytes, spans, kept)`` by brute force, looking up each window in an index of all windows."""
    rows, min_id_by_window, results = (
        [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows],
        {},
        [],
    )
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), reverse=True
    ):
        min_id_by_window.update(
            (text[i : i + window], doc_id) for i in range(len(text) - window + 1)
        )
    for doc_id, text in rows:
        keep_mask = bytearray(b"\x01" * len(text))
        for i in range(len(text) - window + 1):
            if doc_id is not None and min_id_by_window[text[i : i + window]] < doc_id:
                keep_mask[i : i + window] = bytes(window)
        spans = [match.span() for match in re.finditer(b"\x00+", keep_mask)]
        results.append((doc_id, len(text), spans, bytes(compress(text, keep_mask))))
    return results


def collect_dedup_rows(result):
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result.collect()
    ]


@settings(deadline=None, database=None)
@given(st.lists(SHORT_BYTE_STRINGS, min_size=1, max_size=8), st.integers(1, 6))
def test_incremental_bwt_matches_naive_suffix_sort(strings, columns_per_step):
    bwt = BurrowsWheelerTransform.begin(*flatten_bytes(pa.array(strings)))
    while len(bwt.places):
        bwt = BurrowsWheelerTransform.from_bytes(
            bwt.advance(columns_per_step).to_bytes()
        )
    suffixes = sorted(
        (text[offset:], i, offset)
        for i, text in enumerate(strings)
        for offset in range(len(text) + 1)
    )
    assert bwt.symbols.tolist() == [
        strings[i][offset - 1] + 1 if offset else 0 for _, i, offset in suffixes
    ]
    assert bwt.common.tolist() == [
        0,
        *(len(os.path.commonprefix([a[0], b[0]])) for a, b in pairwise(suffixes)),
    ]
    rows = bwt.suffix_rows(len(strings), max(map(len, strings)))
    assert [rows[len(suffix), i] for suffix, i, _ in suffixes] == list(
        range(len(suffixes))
    )


@pytest.mark.parametrize("window", [8, 9, 50, 51])
def test_anchor_depends_only_on_window_content(window):
    long_text = generate_text(12_000, 1)
    texts = [long_text, "a" * window, long_text[777:] + "ab" * 60]
    content, offsets = flatten_bytes(pa.array(texts))
    runs = compute_anchor_runs(content, offsets, window)
    anchors = {}
    assert (runs.stops - runs.starts).sum() == len(content) - len(texts) * (window - 1)
    for start, stop, anchor in zip(*runs):
        assert all(
            anchors.setdefault(bytes(content[i : i + window]), anchor) == anchor
            for i in range(start, stop)
        )


def test_query_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, spans, deduped_text in reference_substring_dedup(
            read_table_rows(sample_dir, "documents", "doc_id", "text")
        )
    ]
    assert_same_rows(repeated_passages(spark, sample_dir), expected)


def test_edge_case_rows(spark):
    assert_same_rows(
        collect_dedup_rows(
            remove_duplicate_substrings(make_edge_case_documents(spark))
        ),
        reference_substring_dedup(make_edge_case_rows()),
    )


@pytest.mark.parametrize(("window", "route_limit"), [(50, 4), (12, 50_000)])
def test_small_blocks_and_skewed_routing_keys_match_brute_force(
    spark, window, route_limit
):
    rng = random.Random(window)
    passage = generate_text(40, 0)
    rows = [
        (
            i,
            f"{generate_text(15, i)}{passage[i % 7 :]}{generate_text(i % 9, -i)}"
            * (1 + i % 2),
        )
        for i in range(90)
    ]
    rows += [
        (100 + i, "".join(rng.choices(["ab", "a", "aab" * 9], k=200)))
        for i in range(20)
    ]
    rows += [
        (200, passage[:49]),
        (201, "q" * 30),
        (202, "q" * 30),
        (203, "q" * 60),
        (-1, passage[20:80]),
    ]
    result = remove_duplicate_substrings(
        documents(spark, rows), window, block_bytes=4_000, route_limit=route_limit
    )
    assert_same_rows(
        collect_dedup_rows(result), reference_substring_dedup(rows, window)
    )


def test_skewed_routing_key_is_split_without_emitting_a_row_per_window(spark):
    rng = random.Random(0)
    passage = generate_text(60, 0).encode()[:60]
    texts = [rng.randbytes(20) + passage + rng.randbytes(20) for _ in range(300)]
    rows = [(1, text, doc_id, 0, False, [0]) for doc_id, text in enumerate(texts)]
    schema = "route bigint, piece binary, doc_id bigint, text_hash bigint, divided boolean, starts array<bigint>"

    def get_min_id_by_window(pieces):
        return {
            text[i : i + 50]: doc_id
            for doc_id, text in sorted(pieces, reverse=True)
            for i in range(len(text) - 49)
        }

    result = deduplicate_pieces(
        literal_frame(spark, rows, schema), 50, route_limit=100
    ).collect()
    expected_windows = get_min_id_by_window(enumerate(texts))
    assert (
        get_min_id_by_window((row.doc_id, bytes(row.piece)) for row in result)
        == expected_windows
    )
    assert max(Counter(row.route for row in result).values()) <= 100
    assert len(result) < len(expected_windows) / 2


def test_heavily_duplicated_row_does_not_create_oversized_block(spark):
    rows = (
        [(doc_id, generate_text(20, doc_id % 150)) for doc_id in range(200)]
        + [(7, generate_text(20, 7))] * 400
        + [(7, generate_text(20, -1))]
    )
    docs = documents(spark, rows)
    texts = docs.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "binary(text) AS text"
    )
    segments, _ = assign_text_blocks(texts, window=50, block_bytes=4_000)
    block_sizes = (
        segments.selectExpr("block", "length(text) AS size")
        .groupBy("block")
        .sum("size")
    )
    assert max(size for _, size in block_sizes.collect()) <= 8_000
    assert_same_rows(
        collect_dedup_rows(remove_duplicate_substrings(docs, block_bytes=4_000)),
        reference_substring_dedup(rows),
    )


def test_empty_input(spark):
    assert collect_rows(remove_duplicate_substrings(documents(spark, []))) == []
