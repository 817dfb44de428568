import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    documents,
    reference_component_ids,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support.compare import assert_same_rows, collect_rows
from tillhouse.llm.clusters import with_component_ids
from tillhouse.llm.golay import generate_blocking_keys
from tillhouse.llm.simhash import drop_near_duplicates, near_duplicates, simhash_groups


def reference_fingerprint(text, shingle_words=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[i : i + shingle_words]
        for i in range(max(len(words) - shingle_words + 1, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_simhash_groups(rows, max_distance=2):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return list(
        zip(
            ids,
            (f"{fingerprint:016x}" for fingerprint in fingerprints),
            reference_component_ids(ids, edges),
        )
    )


@pytest.mark.parametrize("distance", range(5))
def test_fingerprints_within_hamming_distance_share_a_blocking_key(distance):
    rng = random.Random(distance)
    for _ in range(12):
        base, bit_flips = rng.getrandbits(64), list(
            combinations(range(64), min(distance, 2))
        )
        bit_flips = (
            [rng.sample(range(64), distance) for _ in bit_flips]
            if distance > 2
            else bit_flips
        )
        fingerprints = np.array(
            [base, *(base ^ sum(1 << bit for bit in bits) for bits in bit_flips)],
            np.uint64,
        )
        blocking_keys = defaultdict(set)
        for nodes, keys in generate_blocking_keys(
            fingerprints.view(np.int64), distance
        ):
            for node, key in zip(nodes.view(np.uint64).tolist(), keys.tolist()):
                blocking_keys[node].add(key)
        assert all(
            blocking_keys[base] & blocking_keys[fingerprint]
            for fingerprint in fingerprints.tolist()
        )
        assert distance > 2 or max(map(len, blocking_keys.values())) <= 16


def test_query_matches_brute_force(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    assert_same_rows(near_duplicates(spark, corpus_dir), reference_simhash_groups(rows))


@pytest.mark.parametrize(("max_distance", "bucket_limit"), [(2, 256), (2, 3), (3, 10)])
def test_dense_near_duplicate_clusters_match_brute_force(
    spark, max_distance, bucket_limit
):
    rows = [
        (doc_id, f"{generate_text(150, doc_id % 2)} {generate_text(3, doc_id + 9)}")
        for doc_id in range(300)
    ]
    expected = [
        (doc_id, component)
        for doc_id, _, component in reference_simhash_groups(rows, max_distance)
    ]
    assert 2 < len({component for _, component in expected}) < 250
    groups = simhash_groups(
        documents(spark, rows), max_distance=max_distance, bucket_limit=bucket_limit
    )
    assert_same_rows(groups.select("doc_id", "component_id"), expected)


def test_path_graph_forms_one_component_across_edge_partitions(spark):
    nodes = spark.range(202).selectExpr("id AS node", "1000 - id AS first_id")
    edges = spark.range(200).selectExpr("id AS node", "id + 1 AS other").repartition(3)
    component_sizes = (
        with_component_ids(nodes, edges, links_per_task=50)
        .groupBy("component_id")
        .count()
    )
    assert_same_rows(component_sizes, [(800, 201), (799, 1)])


def test_keeps_one_full_row_per_cluster(spark):
    docs = make_edge_case_documents(spark)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, 3, 4, 7, 8, 9, 9, None, -(2**63), 2**63 - 1)],
    )


def test_empty_input(spark):
    assert collect_rows(drop_near_duplicates(documents(spark, []))) == []
