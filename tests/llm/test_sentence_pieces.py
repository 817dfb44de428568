from functools import reduce
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support.compare import assert_same_rows, collect_rows
from tillhouse.llm import max_plus
from tillhouse.llm.piece_model import PieceModel
from tillhouse.llm.sentence_pieces import (
    MODEL_FILE,
    SentencePieces,
    encode_and_verify,
    piece_encodings,
)
from tillhouse.llm.vocabulary import read_vocabulary
from tillhouse.operators.frames import literal_frame

# Texts without word boundaries, where a token at one end affects the segmentation at the other end.
EDGE_CASE_TEXTS = [
    "a" * 333,
    "b" + "ab" * 150,
    " " * 75 + "x",
    "-" * 70,
    generate_text(90, 1).replace(" ", ""),
    "日本語🙂の" * 40,
]
# Appending this protobuf message to a model file turns it into a unigram model with the same pieces and scores.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_file(spark):
    return read_vocabulary(spark, None, MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_proto=model_file)


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(model_file)


def encode_in_chunks(model, text, length):
    chunks = model.chunks(text.encode(), length)
    states = max_plus.find_best_path(
        [model.transfer_matrix(chunk) for chunk in chunks], 0, 0
    )
    return model.trace(chunks, states[:-1], states[1:]).flatten().to_pylist()


def test_best_path_matches_brute_force():
    rng = np.random.default_rng(3)
    matrices = [rng.normal(size=shape) for shape in ((2, 3), (3, 4), (4, 2), (2, 2))]

    def score_path(states):
        return sum(matrix[a, b] for matrix, a, b in zip(matrices, states, states[1:]))

    best_path = max(
        ([1, *inner, 0] for inner in product(range(3), range(4), range(2))),
        key=score_path,
    )
    assert max_plus.find_best_path(matrices, 1, 0) == best_path
    partial_products = [
        reduce(max_plus.max_plus_product, half) for half in (matrices[:2], matrices[2:])
    ]
    assert max_plus.max_plus_product(*partial_products)[1, 0] == pytest.approx(
        score_path(best_path)
    )


def test_query_matches_sentencepiece_and_round_trips(spark, sample_dir, library):
    encoded = [
        (doc_id, library.encode(text))
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        piece_encodings(spark, sample_dir),
        [(doc_id, ids, len(ids), True) for doc_id, ids in encoded],
    )


def test_edge_case_rows(spark, library):
    encoded = [
        (doc_id, library.encode(text or ""))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_same_rows(
        encode_and_verify(make_edge_case_documents(spark)),
        [(doc_id, ids, len(ids), True) for doc_id, ids in encoded],
    )


def test_multilevel_scan_over_small_chunks_preserves_token_ids(spark, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(200, 2), "x", "▁ ▁▁a"]),
        (0, EDGE_CASE_TEXTS[0]),
        (None, generate_text(20, 3)),
    ]
    encoded_df = SentencePieces(spark).encode(
        documents(spark, rows), giant_bytes=0, chunk_characters=37, fan_in=4
    )
    assert_same_rows(
        encoded_df.select("doc_id", "token_ids"),
        [(doc_id, library.encode(text)) for doc_id, text in rows],
    )


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "ab", "the", "in", " ", ".", "🙂"]),
            st.integers(1, 60),
        ),
        max_size=9,
    )
)
def test_chunked_bpe_matches_full_text_encoding_on_repeated_fragments(
    model, library, runs
):
    text = "".join(fragment * count for fragment, count in runs)
    assert encode_in_chunks(model, text, 110) == library.encode(text)


def test_chunked_unigram_encoding_achieves_optimal_score(model_file):
    model = PieceModel(model_file + UNIGRAM_MODEL_OVERRIDE)
    processor = SentencePieceProcessor(model_proto=model_file + UNIGRAM_MODEL_OVERRIDE)
    for text in (EDGE_CASE_TEXTS[0], EDGE_CASE_TEXTS[4], generate_text(100, 4)):
        ids = encode_in_chunks(model, text, 40)
        assert processor.decode(ids) == text
        assert sum(processor.get_score(ids)) == pytest.approx(
            sum(processor.get_score(processor.encode(text)))
        )


def test_decoding_matches_sentencepiece(spark, library):
    token_id_lists = [
        [],
        [1, *library.encode("  two spaces"), 2],
        [0, 500],
        library.encode("🙂\x00")[:-2],
        None,
    ]
    decoded_df = literal_frame(spark, zip(token_id_lists), "ids array<int>").select(
        "ids", SentencePieces(spark).decode("ids")
    )
    for ids, text in decoded_df.collect():
        assert text.rstrip("�") == library.decode(ids or [1]).rstrip("�")


def test_empty_input(spark):
    assert collect_rows(encode_and_verify(documents(spark, []))) == []
