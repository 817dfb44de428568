import re
import zlib
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import col, spark_partition_id

from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.sessions import get_executed_plan, override_spark_conf
from tillhouse.llm.sharding import (
    balanced_shards,
    record_size,
    shard_by_bytes,
    write_shards,
)


def assert_balanced(rows, shards, tolerance):
    """Assert that ``(shard, slot, size)`` rows have contiguous slots and shard boundaries close to an even split."""
    slots, sizes = defaultdict(list), [0] * shards
    for shard, slot, size in rows:
        slots[shard].append(slot)
        sizes[shard] += size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert all(
        abs(sum(sizes[:i]) - sum(sizes) * i / shards) <= tolerance
        for i in range(shards)
    )


def test_assigns_each_document_to_exactly_one_balanced_shard(spark, corpus_dir):
    result = balanced_shards(spark, corpus_dir).collect()
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert_same_rows([row[:4] for row in result], expected)
    assert_balanced(
        [(row.shard, row.slot, row.size) for row in result],
        24,
        max(row.size for row in result) / 2,
    )


def test_skewed_input_is_balanced_with_a_single_shuffle(spark):
    docs = documents(
        spark,
        [
            (doc_id, generate_text(10, doc_id if doc_id % 3 else 0))
            for doc_id in range(3_000)
        ],
    )
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "20"}):
        sharded_df = shard_by_bytes(docs, 6).select(
            "shard", "slot", record_size(), spark_partition_id()
        )
        plan = get_executed_plan(sharded_df)
        rows = collect_rows(sharded_df)
    assert_balanced([row[:3] for row in rows], 6, 60)
    assert len({row[3] for row in rows}) == 24
    assert plan.count("Exchange ") == 1 and not re.search("Python|Arrow", plan)


def test_writes_rows_in_key_order(spark, target):
    docs = documents(spark, [(doc_id, "text") for doc_id in range(-50, 50)])
    write_shards(shard_by_bytes(docs, 4, key=-col("doc_id")), target)
    files = sorted(Path(target).glob("shard=*/*.parquet"))
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == list(range(49, -51, -1))


def test_preserves_extra_columns(spark):
    docs = make_edge_case_documents(spark)
    sharded_df = shard_by_bytes(docs, 3)
    assert sharded_df.columns == [*docs.columns, "slot"]
    assert_same_rows(sharded_df.drop("shard", "slot"), docs.drop("shard"))


def test_empty_input(spark):
    assert collect_rows(shard_by_bytes(documents(spark, []), 3)) == []
