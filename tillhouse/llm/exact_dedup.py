"""Exact deduplication against a persistent index of previously seen texts. No Python runs on executors."""

from __future__ import annotations

import hashlib
import json
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    equal_null,
    length,
    lower,
    octet_length,
    sha2,
    unhex,
    when,
)

from tillhouse.functions.aggregates import row_count
from tillhouse.functions.conditions import quote_literal
from tillhouse.functions.text import lower_ascii
from tillhouse.llm.corpus import (
    doc_id,
    select_distinct_by_row_key,
    read_documents,
    row_key,
    text_or_empty,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.storage import Folder
from tillhouse.workspace import materialize, make_scratch_path, get_shuffle_partitions

_LAYOUT_FILE = "_layout.json"


def text_digest() -> Column:
    """Return the binary SHA-256 digest of ``text`` after ASCII lowercasing. Null is treated as empty."""
    text = text_or_empty()
    # For pure ASCII text, lower() is equivalent to translate() and many times faster.
    lowercased = when(length(text) == octet_length(text), lower(text)).otherwise(
        lower_ascii(text)
    )
    return unhex(sha2(lowercased, 256))


class DigestIndex:
    """Parquet table with one row of ``digest`` and ``keep_id`` per distinct text, bucketed and sorted by digest.

    Bucketing lets a batch be joined to the index without shuffling the index, regardless of its size. The
    bucket count is fixed at creation and defaults to the session's shuffle partition count. The index can
    be reopened by later sessions, but supports only one writer at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        folder = Folder(spark, path)
        if not folder.has(_LAYOUT_FILE):
            folder.create(
                _LAYOUT_FILE,
                json.dumps(
                    {"buckets": buckets or get_shuffle_partitions(spark)}
                ).encode(),
            )
        self.buckets = json.loads(folder.read(_LAYOUT_FILE))["buckets"]
        if buckets not in (None, self.buckets):
            raise ValueError(f"The index has {self.buckets} buckets, not {buckets}")
        self.spark = spark
        self.table = f"digest_index_{hashlib.sha256(folder.address().encode()).hexdigest()[:24]}_{self.buckets}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {quote_literal(folder.address())}"
        )

    def close(self) -> None:
        """Drop the table from the catalog. Its data files remain, so DataFrames that read them stay valid."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def entries(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, using a sort-merge anti-join."""
        return digests.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Append a batch's new digests to the index and return a deduplication result for each row.

        An already indexed text keeps its original document. For a new text, the row with the largest id
        is kept. The output columns are ``doc_id``, ``keep_id``, ``group_size`` (rows in this batch with
        the same text), ``kept``, ``text_sha256`` and ``identity`` (the row key). The operation is idempotent:
        re-adding a batch appends nothing and returns the same results, so an interrupted job can be rerun.

        Null text is treated as empty, and null ids sort lowest. Duplicate rows are all counted and get the
        same result. The full text is hashed, other columns are ignored, and empty input gives empty output.
        """
        digests = docs.select(
            doc_id(), text_digest().alias("digest"), row_key(docs).alias("identity")
        )
        digests = materialize(digests, "digests")
        groups = digests.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), row_count().alias("group_size")
        )
        # Materialize to compute the groups once and prevent the anti-join from being pushed below the aggregation.
        groups = materialize(groups, "digest-groups")
        new_entries = self.unseen(groups.select("digest", "keep_id"))
        new_entries.repartition(self.buckets, "digest").write.insertInto(self.table)
        indexed_groups = groups.drop("keep_id").join(
            self.entries().hint("merge"), "digest"
        )
        return lookup_join(digests, indexed_groups, "digest", "inner").select(
            "doc_id",
            "keep_id",
            "group_size",
            equal_null("doc_id", "keep_id").alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
            "identity",
        )


def drop_exact_duplicates(docs: DataFrame, index_path: str | None = None) -> DataFrame:
    """Deduplicate ``docs`` by text, within the batch and against previously indexed batches, preserving all columns.

    Uses a new index if ``index_path`` is not given. See ``DigestIndex.add`` for which row is kept.
    """
    kept_rows = _add_to_index(index_path, docs).filter("kept")
    return select_distinct_by_row_key(
        docs,
        kept_rows.groupBy("text_sha256").agg(F.max("identity")).drop("text_sha256"),
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Return, for each document, the id of the document kept for its text and the size of its duplicate group."""
    return _add_to_index(index_path, read_documents(spark, data_dir)).drop("identity")


def _add_to_index(index_path: str | None, docs: DataFrame) -> DataFrame:
    with closing(
        DigestIndex(
            docs.sparkSession,
            index_path or make_scratch_path(docs.sparkSession, "digest-index"),
        )
    ) as index:
        return index.add(docs)
