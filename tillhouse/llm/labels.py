"""Helpers for selecting labelled training documents and reporting classifier scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, equal_null, lit, xxhash64

from tillhouse.llm.corpus import doc_id


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null ids match no fold."""
    return equal_null(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds, lit(fold)
    )


def get_valid_labels(labels: DataFrame, label_col: str, docs: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id`` in ``docs``, skipping nulls, other values and ids with conflicting labels."""
    binary_labels = labels.select(
        doc_id(), col(label_col).try_cast("int").alias("label")
    ).filter("label IN (0, 1)")
    label_bounds = binary_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return (
        label_bounds.filter("label = highest")
        .drop("highest")
        .join(docs.select(doc_id()), "doc_id", "left_semi")
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by a hash of ``doc_id``."""
    return df.orderBy(xxhash64("doc_id"), *df.columns).limit(max_rows)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def build_score_report(
    scored_df: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
