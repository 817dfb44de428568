"""Corpus table readers and helpers shared by the document operators.

A documents table has an integer ``doc_id`` and a ``text`` column. Both are nullable, and duplicate rows are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, xxhash64

from tillhouse.functions.conditions import quote_identifier


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 ``quality`` and ``toxic`` labels by ``doc_id``. Only some documents are labelled."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_key(docs: DataFrame) -> Column:
    """Build a compact join key from ``doc_id`` and a row hash, so results join back even with null or duplicate ids."""
    non_text_columns = [
        quote_identifier(name) for name in docs.columns if name.lower() != "text"
    ]
    return struct(
        doc_id(), xxhash64("text", to_json(struct(*non_text_columns))).alias("row_hash")
    )


def select_distinct_by_row_key(docs: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return the deduplicated rows whose ``row_key`` is in the single-column DataFrame ``row_keys``."""
    key_column = unique_column_name(docs, "identity")
    distinct_docs = docs.withColumn(key_column, row_key(docs)).dropDuplicates(
        [key_column]
    )
    return distinct_docs.join(row_keys.toDF(key_column), key_column, "left_semi").drop(
        key_column
    )
