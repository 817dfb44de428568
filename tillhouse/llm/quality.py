"""Document quality scoring, trained only on trusted documents and unlabelled text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, floor, lit, pmod, when

from tillhouse.functions.aggregates import row_count
from tillhouse.llm import arrays
from tillhouse.llm.corpus import doc_id, read_documents, read_labels, text_bytes
from tillhouse.llm.labels import (
    bounded_sample,
    in_fold,
    build_score_report,
    get_valid_labels,
)
from tillhouse.llm.positive_unlabelled import (
    AdditiveModel,
    estimate_prior,
    fit_pu_classifier,
    fit_non_negative_pu,
    sum_losses_and_gradients,
)
from tillhouse.llm.text_statistics import STATISTICS, text_statistics
from tillhouse.operators.frames import spread
from tillhouse.operators.joins import flag_matched_keys
from tillhouse.workspace import materialize

THRESHOLD = 0.5
_SCORE_BINS = 1_000


class QualityFit(NamedTuple):
    """Fitted model, estimated fraction of high-quality documents, and ``doc_id`` and ``score`` per training row."""

    model: AdditiveModel
    prior: float
    scores: DataFrame


def fit_quality(
    docs: DataFrame, trusted_df: DataFrame, max_rows: int = 10_000, num_passes: int = 2
) -> QualityFit:
    """Fit a quality model using the ``doc_id`` values in ``trusted_df`` as positives, and score every row.

    All of ``docs`` is treated as unlabelled, with an unknown class balance. A preliminary classifier
    ranks all rows to estimate the class prior. The final model minimises the non-negative PU risk for
    that prior, evaluated on the full dataset in ``num_passes`` scans of the text statistics. The
    preliminary classifier and the gradient steps between scans use at most ``max_rows`` trusted rows
    and ``max_rows`` unlabelled rows.

    Scores depend only on the text, which is never truncated. Null text is scored as empty, null ids
    are never trusted, and duplicate rows count once per occurrence. If either cross-fitting fold has
    no trusted rows, training is skipped and every row scores 0.5.
    """
    texts_df = spread(docs).select(doc_id(), text_bytes().alias("text"))
    features_df = texts_df.mapInArrow(
        _compute_statistics, "doc_id bigint, statistics array<double>"
    )
    features_df = materialize(
        flag_matched_keys(
            features_df, "doc_id", trusted_df.select(doc_id()), "doc_id", "trusted"
        ),
        "statistics",
    )
    features_df = features_df.withColumn("half", pmod(F.hash("statistics"), lit(2)))
    samples = [
        bounded_sample(df, max_rows).toArrow()
        for df in (features_df.filter("trusted"), features_df)
    ]
    if len(samples[0]["half"].unique()) == 2:
        prior = _estimate_positive_prior(features_df, samples)
        positives, unlabelled = (_as_matrix(sample["statistics"]) for sample in samples)
        model = fit_non_negative_pu(
            positives,
            unlabelled,
            prior,
            partial(_compute_mean_losses, features_df),
            num_passes,
        )
    else:
        model = AdditiveModel.undecided(
            np.zeros(len(STATISTICS)), np.ones(len(STATISTICS))
        )
        prior = 0.5
    return QualityFit(
        model,
        prior,
        features_df.select("doc_id", _score_statistics(model).alias("score")),
    )


def quality_score(model: AdditiveModel) -> Column:
    """Score the ``text`` column. Also works on documents outside the training data."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        ranges = arrays.split_ranges_by_size(
            arrays.get_lengths(texts), arrays.SLICE_LENGTH
        )
        return pa.array(
            np.concatenate(
                [
                    model.scores(text_statistics(texts[start:stop]))
                    for start, stop in ranges
                ]
            )
        )

    return score(text_bytes())


def drop_low_quality(
    docs: DataFrame, trusted_df: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that ``fit_quality`` scores at or above ``threshold``, preserving all columns.

    Rescoring the texts during the scan is cheaper than a shuffle join with the existing scores.
    """
    return docs.filter(quality_score(fit_quality(docs, trusted_df).model) >= threshold)


def get_trusted_documents(
    spark: SparkSession, data_dir: str, docs: DataFrame
) -> DataFrame:
    """Return the ``doc_id`` of each document labelled high quality, excluding the held-out third."""
    labels_df = get_valid_labels(
        read_labels(spark, data_dir).filter(~_is_held_out()), "quality", docs
    )
    return labels_df.filter("label = 1").select("doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a model trained without negative labels or labels from the held-out third."""
    docs = read_documents(spark, data_dir)
    return build_score_report(
        fit_quality(docs, get_trusted_documents(spark, data_dir, docs)).scores,
        _is_held_out(),
        THRESHOLD,
    )


def _is_held_out() -> Column:
    return in_fold(1, 3)


def _compute_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text"):
        features = text_statistics(batch["text"])
        statistics = arrays.to_list_array(
            features.ravel(), np.arange(batch.num_rows + 1) * len(STATISTICS)
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": statistics})


def _as_matrix(statistics: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return arrays.flatten_lists(statistics)[0].reshape(-1, len(STATISTICS))


def _score_statistics(model: AdditiveModel) -> Column:
    @arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(model.scores(_as_matrix(statistics)))

    return score("statistics")


def _estimate_positive_prior(
    features_df: DataFrame, samples: Sequence[pa.Table]
) -> float:
    """Estimate the class prior by two-fold cross-fitting, so overfitting cannot inflate the scores of trusted rows."""

    def fit_and_score(train_fold: int) -> Column:
        train_features = (
            _as_matrix(sample.filter(pc.field("half") == train_fold)["statistics"])
            for sample in samples
        )
        return _score_statistics(fit_pu_classifier(*train_features))

    out_of_fold_score = when(col("half") == 0, fit_and_score(1)).otherwise(
        fit_and_score(0)
    )
    binned_df = features_df.select(
        floor(out_of_fold_score * _SCORE_BINS).alias("bin"), "trusted"
    )
    counts = np.array(
        sorted(
            binned_df.groupBy("bin").agg(count_if("trusted"), row_count()).collect(),
            reverse=True,
        )
    )
    return estimate_prior(counts[:, 1], counts[:, 2])


def _compute_mean_losses(features_df: DataFrame, model: AdditiveModel) -> np.ndarray:
    """Average ``sum_losses_and_gradients`` over trusted rows and over all rows. Decimal sums are order-independent."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design_matrix = model.terms(_as_matrix(batch["statistics"]))
            groups = (
                design_matrix[batch["trusted"].to_numpy(zero_copy_only=False)],
                design_matrix,
            )
            sums = np.concatenate(
                [
                    np.append(len(rows), sum_losses_and_gradients(rows, model.weights))
                    for rows in groups
                ]
            )
            yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})

    partial_sums_df = features_df.select("statistics", "trusted").mapInArrow(
        compute_partial_sums, "place bigint, part double"
    )
    totals = sorted(
        partial_sums_df.groupBy("place")
        .agg(F.sum(col("part").cast("decimal(28,8)")))
        .collect()
    )
    sums = np.array([float(total) for _, total in totals]).reshape(2, -1)
    return (sums[:, 1:] / sums[:, :1]).reshape(2, 2, -1)
