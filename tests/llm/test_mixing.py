import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support.compare import assert_same_rows, collect_rows
from tillhouse.llm.mixing import plan_source_mix, compute_shard_quota, source_mix


def reference_mix_targets(sizes):
    """Allocate the word budget by source weight, redistributing the excess until no source exceeds its cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not over_cap:
            return {**shares, **capped}
        for source in over_cap:
            capped[source] = 2.0 * sizes[source]
            del weights[source]


def test_source_word_counts_are_close_to_targets(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "source", "text")
    rows = {
        doc_id: (source, len(re.findall(r"[^\x20\x09-\x0D]+", text)))
        for doc_id, source, text in rows
    }
    sizes, sampled_sizes = Counter(), Counter()
    for source, num_words in rows.values():
        sizes[source] += num_words
    targets = reference_mix_targets(sizes)
    result = source_mix(spark, sample_dir).collect()
    expected = [
        (doc_id, num_words, sizes[source], targets[source])
        for doc_id, (source, num_words) in rows.items()
    ]
    assert_same_rows([row[:4] for row in result], expected)
    for row in result:
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[rows[row.doc_id][0]] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.01)


def test_shard_quotas_sum_to_totals_and_are_balanced():
    quotas = np.array([9_000, 0, 1, 3_000])
    offsets, counts = map(
        np.array,
        zip(*(compute_shard_quota(quotas, shard, 7, seed=1) for shard in range(7))),
    )
    assert (counts.sum(axis=0) == quotas).all() and (
        offsets == counts.cumsum(axis=0) - counts
    ).all()
    assert np.ptp(counts.sum(axis=1)) <= 1 and 0 < np.ptp(counts[:, 0]) < 120


def test_shards_are_deterministic_shuffled_samples_of_the_mix(spark):
    sources = ("hot", "hot", "hot", "hot", None, "unwanted")
    docs = documents(
        spark,
        [
            (doc_id, generate_text(5 + doc_id % 11, doc_id), sources[doc_id % 6])
            for doc_id in range(3_000)
        ],
    )
    options = {
        "weights": {"hot": 3, None: 2},
        "budget": 0.625,
        "shards": 4,
        "block_rows": 2,
    }
    sampled_rows, rerun_rows = (
        collect_rows(
            plan_source_mix(df, **options)
            .documents()
            .select("doc_id", "source", spark_partition_id())
        )
        for df in (docs, docs.repartition(5))
    )
    assert sampled_rows == rerun_rows
    word_counts, shards = Counter(), defaultdict(list)
    for doc_id, source, shard in sampled_rows:
        word_counts[source] += 5 + doc_id % 11
        shards[shard].append(source)
    assert word_counts == pytest.approx({"hot": 11_245, None: 7_497}, abs=4)
    repeat_counts = Counter(doc_id for doc_id, _, _ in sampled_rows)
    assert {
        (sources[doc_id % 6], count) for doc_id, count in repeat_counts.items()
    } == {("hot", 1), (None, 1), (None, 2)}
    assert (
        len(shards) == 4
        and np.ptp([len(shard_sources) for shard_sources in shards.values()]) <= 4
    )
    assert all(
        45 < shard_sources[:100].count("hot") < 75 for shard_sources in shards.values()
    )


def test_reported_word_counts_match_sampled_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    mix = plan_source_mix(docs)
    doc_stats = mix.accounts().collect()
    sampled_df = mix.documents()
    assert sampled_df.columns == docs.columns and len(doc_stats) == docs.count()
    assert all(
        row.taken <= 2 * row.size and row.target <= 2 * row.source_size
        for row in doc_stats
    )
    assert sum(row.taken for row in doc_stats) == sum(
        len((row.text or "").encode().split()) for row in sampled_df.collect()
    )


def test_empty_input(spark):
    mix = plan_source_mix(documents(spark, []))
    assert collect_rows(mix.accounts()) == collect_rows(mix.documents()) == []
