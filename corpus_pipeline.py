"""Corpus pipeline from raw documents to token IDs: quality filtering, deduplication, source mixing, tokenization.

Each stage takes the Spark session, the output of the previous stage, and the input directory.
Every stage accepts nulls, empty and very long texts, duplicate rows, extra columns and empty tables;
see the underlying operator for how they are handled. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import read_documents
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.mixing import plan_source_mix
from tillhouse.llm.quality import drop_low_quality, get_trusted_documents
from tillhouse.llm.sentence_pieces import encode_and_verify
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.workspace import (
    enable_shuffle_cleanup,
    make_scratch_path,
    materialization_scope,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.5 by a classifier trained on the trusted documents in ``sf_dir``."""
    return drop_low_quality(docs, get_trusted_documents(spark, sf_dir, docs))


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest ID per group."""
    return drop_exact_duplicates(docs)


def deduplicate_simhash(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per SimHash cluster (3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def resample_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of the word count."""
    return plan_source_mix(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the SentencePiece token IDs for each row and whether they decode to the original text."""
    return encode_and_verify(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", deduplicate_exact),
    ("simhash_dedup", deduplicate_simhash),
    ("source_mix", resample_by_source),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result by stage name to a new ``output_dir``."""
    output_dir = output_dir or make_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with materialization_scope(), enable_shuffle_cleanup(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
