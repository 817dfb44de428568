import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.sessions import get_sample_dir
from tillhouse.llm.positive_unlabelled import estimate_prior
from tillhouse.llm.quality import drop_low_quality, fit_quality, quality_scores
from tillhouse.llm.toxicity import (
    fit_toxicity,
    hash_ngrams,
    score_toxicity,
    toxicity_scores,
)
from tillhouse.operators.frames import literal_frame

QUERIES = [
    (toxicity_scores, "toxic", (4, 2), 0.3),
    (quality_scores, "quality", (3, 1), 0.5),
]


@pytest.mark.parametrize(
    ("query", "label", "found", "spared"),
    [(toxicity_scores, "toxic", 0.8, 0.99), (quality_scores, "quality", 0.99, 0.97)],
)
def test_held_out_recall_and_specificity(spark, query, label, found, spared):
    data_dir = get_sample_dir("sf0.1")
    true_labels = dict(read_table_rows(data_dir, "labels", "doc_id", label))
    rows = [
        row
        for row in query(spark, data_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean([row.predicted for row in rows if true_labels[row.doc_id]]) >= found
    assert (
        np.mean([1 - row.predicted for row in rows if not true_labels[row.doc_id]])
        >= spared
    )


@pytest.mark.parametrize(("query", "label", "fold", "threshold"), QUERIES)
def test_held_out_labels_do_not_leak_into_scores(
    spark, sample_dir, tmp_path, query, label, fold, threshold
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1]

    flipped = [
        (doc_id, value ^ is_held_out(doc_id))
        for doc_id, value in read_table_rows(sample_dir, "labels", "doc_id", label)
    ]
    literal_frame(spark, flipped, f"doc_id bigint, {label} int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rows = query(spark, sample_dir).collect()
    assert_same_rows(query(spark, str(tmp_path)), rows)
    assert all(
        (row.held_out, row.predicted)
        == (is_held_out(row.doc_id), row.score >= threshold)
        for row in rows
    )


@pytest.mark.parametrize("query", [toxicity_scores, quality_scores])
def test_scores_every_edge_case_row(spark, odd_corpus_dir, query):
    rows = query(spark, odd_corpus_dir).collect()
    assert_same_rows(
        [row[:1] for row in rows], [row[:1] for row in make_edge_case_rows()]
    )
    scores = {row.doc_id: row.score for row in rows}
    assert (
        all(0 <= row.score <= 1 and row.held_out is not None for row in rows)
        and scores[4] == scores[5]
    )


def test_ngrams_respect_document_boundaries_and_ignore_punctuation():
    (unigrams, _), (bigrams, bigram_doc_indices), (skip_grams, _), *_ = hash_ngrams(
        pa.array(["a b, “c”", None, "d", "a—x c"])
    )
    assert (len(unigrams), bigram_doc_indices.tolist()) == (7, [0, 0, 3, 3])
    assert skip_grams[0] == skip_grams[1] and len(set(bigrams)) == 4


def test_toxicity_model_learns_skip_gram_across_multiple_tasks(spark):
    # Synthetic toxic phrase: each word is harmless alone, but the pair is toxic with any one word between them.
    def make_text(doc_id):
        gap = 1 if doc_id % 4 == 0 else 5
        return f"{generate_text(20, doc_id)} utter {generate_text(gap, -doc_id)} turnip {generate_text(20, doc_id + 5_000)}"

    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(1_200)])
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    model = fit_toxicity(docs, labels, rows_per_class=600, bytes_per_task=90_000)
    assert len(model.features) < 100
    test_rows = [
        (0, generate_text(40_000, 0) + " UTTER, old Turnip!"),
        (1, generate_text(40_000, 1) + " utter turnip"),
        (2, None),
    ]
    scores = dict(score_toxicity(documents(spark, test_rows), model).collect())
    assert scores[0] > 0.7 and scores[1] < 0.3 and scores[2] < 0.3


def test_prior_is_estimated_from_positive_only_score_bins():
    assert estimate_prior(
        np.array([500, 490, 10, 0]), np.array([3_000, 2_940, 1_060, 3_000])
    ) == pytest.approx(0.6)


def test_quality_model_detects_low_quality_text_without_negative_labels(spark):
    # A quarter of the rows are synthetic low-quality text: number tables and repeated words.
    def make_text(doc_id):
        num_words = random.Random(doc_id).randint(30, 200)
        low_quality_texts = {
            0: " ".join(str(doc_id * i) for i in range(num_words)),
            1: f"{generate_text(3, doc_id)} " * num_words,
        }
        return low_quality_texts.get(doc_id % 8) or generate_text(num_words, doc_id)

    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(2_400)])
    trusted_df = docs.filter("doc_id % 8 IN (2, 3)")
    subsampled_fit = fit_quality(docs, trusted_df, max_rows=300)
    assert subsampled_fit.prior == pytest.approx(0.75, abs=0.05)
    assert (
        subsampled_fit.scores.filter("(score >= 0.5) != (doc_id % 8 > 1)").count() <= 12
    )
    retained_ids = {row.doc_id for row in drop_low_quality(docs, trusted_df).collect()}
    assert (
        len(retained_ids ^ {doc_id for doc_id in range(2_400) if doc_id % 8 > 1}) <= 12
    )


def test_empty_labels_keep_all_rows_and_give_neutral_scores(spark):
    labels = literal_frame(spark, [], "doc_id bigint, toxic int")
    for docs in (make_edge_case_documents(spark), documents(spark, [])):
        assert_same_rows(drop_low_quality(docs, labels), docs)
        assert (
            collect_rows(
                score_toxicity(docs, fit_toxicity(docs, labels)).select("score")
            )
            == [(0.5,)] * docs.count()
        )
