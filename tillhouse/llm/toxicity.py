"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    isnotnull,
    lit,
    lower,
    octet_length,
    pmod,
)

from tillhouse.functions.aggregates import total
from tillhouse.llm import arrays, hashing
from tillhouse.llm.corpus import doc_id, read_documents, read_labels, text_or_empty
from tillhouse.llm.ftrl import Ftrl
from tillhouse.llm.labels import (
    bounded_sample,
    in_fold,
    build_score_report,
    sigmoid,
    get_valid_labels,
)
from tillhouse.operators.frames import spread, union_all
from tillhouse.workspace import materialize_with_metrics, delete_materialized

THRESHOLD = 0.3
# Word offsets relative to an n-gram's first word: unigrams, bigrams and one-word skip-grams.
GRAM_SHAPES = ((), (1,), (2,))
# Prefix lengths in bytes. Longer words also emit these prefixes as features, so weights generalize across word forms.
STEM_BYTES = (4, 6, 8)

_WORD_BYTES = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# The first two bytes of U+2000 to U+203F in UTF-8: typographic spaces, dashes and quotes.
_PUNCTUATION_PREFIX = (0xE2, 0x80)
_FILTER_MASK = (1 << 20) - 1


class ToxicityModel(NamedTuple):
    """Sparse model parameters: sorted 64-bit feature hashes, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    learner: Ftrl = Ftrl(),
    rows_per_class: int = 12_000,
    bytes_per_task: int = 1 << 24,
    max_weights: int = 100_000,
) -> ToxicityModel:
    """Train a toxicity model on the full text of at most ``rows_per_class`` documents per class.

    Toxic documents are rare and their terms rarer, so sampling is stratified by class and the intercept
    is corrected for the sampling rates. The sample is split into tasks of about ``bytes_per_task`` of
    text, each task runs FTRL, and the weights are averaged. The L1 penalty keeps the model sparse, and
    at most ``max_weights`` weights are retained, by magnitude.

    Null or conflicting labels, and labels without a document, are ignored. Rows that share an id are
    deduplicated with ``max(text)``. Without labels, every text scores 0.5.
    """
    class_filters = {"clean": col("label") == 0, "toxic": col("label") == 1}
    count_exprs = {
        name: count_if(condition) for name, condition in class_filters.items()
    }
    valid_labels, class_counts = materialize_with_metrics(
        get_valid_labels(labels, label_col, docs), "labels", **count_exprs
    )
    sampled_labels = union_all(
        bounded_sample(valid_labels.filter(condition), rows_per_class)
        for condition in class_filters.values()
    )
    sample = docs.select(doc_id(), "text").join(broadcast(sampled_labels), "doc_id")
    sample = sample.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    examples, metrics = materialize_with_metrics(
        _select_lowercase_text(sample, "label"),
        "examples",
        size=total(octet_length("text")),
    )

    num_tasks = max(
        1, min(metrics["rows"], math.ceil(metrics["size"] / bytes_per_task))
    )
    # Sampled ids have similar sampling hashes, so partition by a different hash to avoid skew.
    partitioned = examples.groupBy(pmod(F.hash("doc_id"), lit(num_tasks)))
    task_weights = partitioned.applyInArrow(
        lambda partition: _fit_partition(partition, learner),
        "feature bigint, weight double",
    )
    avg_weights = task_weights.groupBy("feature").agg(
        (F.sum("weight") / num_tasks).alias("weight")
    )
    top_weights = avg_weights.orderBy(
        isnotnull("feature"), -F.abs("weight"), "feature"
    ).limit(max_weights + 1)
    weights = dict(top_weights.collect())
    delete_materialized(valid_labels, examples)

    clean_rate, toxic_rate = (
        rows_per_class / max(class_counts[name], rows_per_class)
        for name in class_filters
    )
    intercept = weights.pop(None, 0.0) + math.log(clean_rate / toxic_rate)
    features = sorted(weights)
    return ToxicityModel(
        np.array(features, np.int64),
        np.array([weights[feature] for feature in features]),
        intercept,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for every row. Large tables are scored without a shuffle.

    Each feature counts once regardless of text length, so a few toxic words are detected even at the end
    of a very long text. Null and empty texts are scored on the intercept alone. Null ids and duplicate
    rows are scored normally, and other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return _select_lowercase_text(spread(docs)).mapInArrow(
        partial(_score_batches, shared=broadcast_model), "doc_id bigint, score double"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on three of four folds, holding out the fourth."""
    docs = read_documents(spark, data_dir)
    is_holdout = in_fold(2, 4)
    model = fit_toxicity(docs, read_labels(spark, data_dir).filter(~is_holdout))
    return build_score_report(score_toxicity(docs, model), is_holdout, THRESHOLD)


def hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield feature hashes and their source row indices for each entry of ``GRAM_SHAPES`` and ``STEM_BYTES``."""
    content, offsets = arrays.flatten_bytes(texts)
    is_word_byte = _WORD_BYTES[content]
    punctuation_starts = np.flatnonzero(
        (content[:-2] == _PUNCTUATION_PREFIX[0])
        & (content[1:-1] == _PUNCTUATION_PREFIX[1])
    )
    is_word_byte[punctuation_starts[:, None] + np.arange(3)] = False
    starts, lengths, word_offsets = hashing.find_word_spans(is_word_byte, offsets)
    word_hashes = hashing.hash_spans(content, starts, lengths)
    row_indices = arrays.get_parent_indices(word_offsets)
    for shape in GRAM_SHAPES:
        max_offset = max(shape, default=0)
        ngram_count = max(len(word_hashes) - max_offset, 0)
        ngrams = word_hashes[:ngram_count]
        for offset in shape:
            ngrams = hashing.combine_hashes(
                ngrams + np.uint64(offset), word_hashes[offset : offset + ngram_count]
            )
        in_same_row = row_indices[:ngram_count] == row_indices[max_offset:]
        yield ngrams[in_same_row].view(np.int64), row_indices[:ngram_count][in_same_row]
    for stem_length in STEM_BYTES:
        exceeds_stem = lengths > stem_length
        yield ~hashing.hash_spans(
            content, starts[exceeds_stem], np.full(exceeds_stem.sum(), stem_length)
        ).view(np.int64), row_indices[exceeds_stem]


def _select_lowercase_text(docs: DataFrame, *extra_cols: str) -> DataFrame:
    return docs.select(
        doc_id(), *extra_cols, lower(text_or_empty()).cast("binary").alias("text")
    )


def _distinct_features(partition: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature hashes as a flat array with per-text offsets."""
    features = []
    for batch in arrays.split_batches(partition.to_batches(), "text"):
        ngrams, row_indices = map(np.concatenate, zip(*hash_ngrams(batch["text"])))
        ngrams = ngrams[np.argsort(row_indices, kind="stable")]
        for start, stop in pairwise(
            arrays.lengths_to_offsets(
                np.bincount(row_indices, minlength=batch.num_rows)
            )
        ):
            sorted_ngrams = np.sort(ngrams[start:stop])
            features.append(sorted_ngrams[arrays.find_run_starts(sorted_ngrams)])
    return np.concatenate(features), arrays.lengths_to_offsets(
        np.array(list(map(len, features)))
    )


def _fit_partition(partition: pa.Table, learner: Ftrl) -> pa.Table:
    """Fit weights on one partition. The row with a null feature holds the intercept."""
    partition = partition.sort_by("doc_id")
    features, weights, intercept = learner.fit(
        *_distinct_features(partition), partition["label"].to_numpy()
    )
    features = pa.array([*features.tolist(), None], pa.int64())
    return pa.table({"feature": features, "weight": np.append(weights, intercept)})


def _score_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    model = ToxicityModel(*shared.value)
    # Almost no n-grams have a weight, and prefiltering on the low hash bits is faster than searching for each one.
    prefilter = np.zeros(_FILTER_MASK + 1, bool)
    prefilter[model.features & _FILTER_MASK] = True
    for batch in arrays.split_batches(batches, "text"):
        margins = np.full(batch.num_rows, model.intercept)
        for ngrams, row_indices in hash_ngrams(batch["text"]):
            candidates = np.flatnonzero(prefilter[ngrams & _FILTER_MASK])
            matches, feature_indices = arrays.find_sorted(
                model.features, ngrams[candidates]
            )
            matched_rows, feature_indices = np.divmod(
                np.unique(row_indices[candidates[matches]] << 32 | feature_indices),
                1 << 32,
            )
            margins += np.bincount(
                matched_rows, model.weights[feature_indices], batch.num_rows
            )
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": sigmoid(margins)})
