from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    read_table_rows,
)
from tests.support.compare import assert_same_rows, collect_rows
from tillhouse.llm.best_fit import best_fit_decreasing
from tillhouse.llm.byte_bpe import ByteBpe, load_encoding
from tillhouse.llm.packing import RANKS_FILE, as_matrix, pack_tokens, packed_sequences
from tillhouse.llm.vocabulary import read_vocabulary

END_OF_TEXT = 50_256
FRAGMENTS = st.sampled_from(
    [" ", " ", "\n", " ", " ", "a", "'s", "é", "1", "!", "語", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def tokenizers(spark):
    ranks = read_vocabulary(spark, None, RANKS_FILE)
    return ByteBpe(ranks), load_encoding(ranks)


def extract_segments(sequences):
    """Validate position IDs and padding, and yield ``(doc_id, offset, ids)`` for each segment."""
    ids = as_matrix(sequences).tolist()
    positions = as_matrix(sequences, "position_ids").tolist()
    for row, row_ids, row_positions in zip(sequences.to_pylist(), ids, positions):
        spans, padding = (
            list(pairwise(row["cu_seqlens"])),
            len(row_ids) - row["n_tokens"],
        )
        assert (
            row_positions
            == [i for start, stop in spans for i in range(stop - start)] + [0] * padding
        )
        assert row_ids[row["n_tokens"] :] == [END_OF_TEXT] * padding
        yield from zip(
            row["doc_ids"],
            row["doc_offsets"],
            (row_ids[start:stop] for start, stop in spans),
            strict=True,
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=40))
def test_best_fit_decreasing_matches_linear_scan(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= 16), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    bins = best_fit_decreasing(sizes, 16)
    assert sorted(sum(sizes[item] for item in items) for items in bins) == sorted(loads)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(tokenizers, texts):
    bpe, reference = tokenizers
    ids, offsets = bpe.encode(pa.array(texts))
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == list(
        map(reference.encode_ordinary, texts)
    )


def test_encodes_very_long_whitespace_runs_and_words_losslessly(tokenizers):
    bpe, reference = tokenizers
    long_whitespace = "a" + "\n" * 1_500_000 + "b"
    long_word = "語、é's\u3000\n\n1" * 20_000
    ids, offsets = bpe.encode(pa.array([long_whitespace, long_word]))
    assert reference.decode(ids[: offsets[1]].tolist()) == long_whitespace
    assert ids[offsets[1] :].tolist() == reference.encode_ordinary(long_word)


def test_packed_files_round_trip_with_low_padding_overhead(
    spark, sample_dir, target, tokenizers
):
    result = packed_sequences(spark, sample_dir, target)
    written_table = pq.read_table(target)
    assert as_matrix(written_table).shape == (result.count(), 2_048)
    tokens_by_doc = defaultdict(list)
    for doc_id, offset, segment in sorted(extract_segments(written_table)):
        assert offset == len(tokens_by_doc[doc_id]) and offset % 2_048 == 0
        tokens_by_doc[doc_id] += segment
    texts = {
        doc_id: tokenizers[1].decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert texts == dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    assert sum(map(len, tokens_by_doc.values())) > 0.97 * as_matrix(written_table).size


def test_edge_case_rows_with_small_pools(spark, tokenizers):
    encoded = [
        (doc_id, [*tokenizers[1].encode_ordinary(text or ""), END_OF_TEXT])
        for doc_id, text, _ in make_edge_case_rows()
    ]
    expected = [
        (doc_id, offset, ids[offset : offset + 100])
        for doc_id, ids in encoded
        for offset in range(0, len(ids), 100)
    ]
    packed_df = pack_tokens(
        make_edge_case_documents(spark), context=100, pool_tokens=5_000
    )
    assert_same_rows(list(extract_segments(packed_df.toArrow())), expected)


def test_empty_input(spark):
    assert collect_rows(pack_tokens(documents(spark, []))) == []
