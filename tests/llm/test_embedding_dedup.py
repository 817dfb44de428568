import math

import numpy as np
import pytest

from tests.llm.corpora import (
    reference_component_ids,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows
from tillhouse.llm.collisions import LshSearch, normalize_vectors
from tillhouse.llm.embedding_dedup import embedding_duplicates, cluster_embeddings
from tillhouse.operators.frames import literal_frame

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_embedding_groups(rows):
    ids = [vec_id for vec_id, _ in rows]
    vectors = np.array([vector for _, vector in rows], float)
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= 0.95
    components = reference_component_ids(ids, zip(*np.nonzero(adjacency)))
    return [
        (vec_id, int(row.sum()) - 1, min_id, vec_id == min_id)
        for vec_id, row, min_id in zip(ids, adjacency, components)
    ]


def rotate_vectors(vectors, cosine, rng):
    """Rotate each unit vector in a random direction so that its cosine similarity to the original is ``cosine``."""
    directions = rng.standard_normal(vectors.shape)
    directions = normalize_vectors(
        directions - (directions * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * directions


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_table_rows(sample_dir, "embeddings", "vec_id", "embedding")
    assert_same_rows(
        embedding_duplicates(spark, sample_dir), reference_embedding_groups(rows)
    )


@pytest.mark.parametrize("closeness", [0.974, 0.988, 0.999])
def test_dense_cluster_with_small_cells_matches_brute_force(spark, closeness):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.standard_normal((150, 24)))
    dense_cluster = rotate_vectors(
        np.repeat(base_vectors[:1], 260, axis=0), closeness, rng
    )
    borderline = [
        rotate_vectors(base_vectors, cosine, rng) for cosine in (0.951, 0.949)
    ]
    vectors = np.vstack(
        [
            base_vectors,
            *borderline,
            dense_cluster,
            dense_cluster[:20],
            3 * base_vectors[:9],
        ]
    )
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist()))
    assert_same_rows(
        cluster_embeddings(literal_frame(spark, rows, EMBEDDINGS_SCHEMA), cell_rows=50),
        reference_embedding_groups(rows),
    )


@pytest.mark.parametrize("tables_per_pass", [1, 100])
def test_pairs_are_counted_once_regardless_of_tables_per_pass(spark, tables_per_pass):
    rng = np.random.default_rng(3)
    base_vectors = normalize_vectors(rng.standard_normal((60, 24)))
    rows = list(
        enumerate(
            np.vstack(
                [
                    base_vectors,
                    rotate_vectors(base_vectors, 0.96, rng),
                    rotate_vectors(base_vectors, 0.99, rng),
                ]
            ).tolist()
        )
    )
    assert LshSearch.calibrated(0.95, 0.9999, len(rows), cell_rows=100).tables > 3
    groups = cluster_embeddings(
        literal_frame(spark, rows, EMBEDDINGS_SCHEMA),
        cell_rows=100,
        tables_per_pass=tables_per_pass,
    )
    assert_same_rows(groups, reference_embedding_groups(rows))


def test_large_dense_cluster_avoids_pairwise_comparison(spark):
    noisy_embedding_expr = (
        "transform(sequence(1, 8), at -> at + xxhash64(id, at) / 1e20) AS embedding"
    )
    groups = cluster_embeddings(
        spark.range(60_000).selectExpr("id AS vec_id", noisy_embedding_expr)
    )
    assert collect_rows(groups.groupBy("n_links", "component_id").count()) == [
        (59_999, 0, 60_000)
    ]


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_lsh_meets_calibrated_recall_at_threshold_with_few_false_positives(recall):
    rng = np.random.default_rng(2)
    search = LshSearch.calibrated(0.95, recall, vectors=10**7, cell_rows=2_048)
    queries = normalize_vectors(rng.standard_normal((2_000, 256)))
    targets = rotate_vectors(queries, 0.95, rng)
    is_candidate = np.zeros((2_000, 2_000), bool)
    for rows, columns, block_mask in search.candidates(queries, targets):
        is_candidate[np.ix_(rows, columns)] = block_mask
    assert (
        is_candidate.diagonal()
        & (search.cells(queries) == search.cells(targets)).any(axis=1)
    ).mean() >= recall - 0.005
    assert is_candidate.sum() - is_candidate.trace() < 100


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [0.0, 0.0],
    ]
    rows = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [1e300, 1e300]),
        (3, [1e-300, 1e-300]),
        (4, [1.0, 1.0, 0.0]),
    ]
    rows += [(5, [-1.0, -1.0]), (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    expected = [(vec_id, 3, 1, vec_id == 1) for vec_id in (1, 1, 2, 3)] + [
        (vec_id, 0, vec_id, True) for vec_id, _ in rows[4:]
    ]
    assert_same_rows(
        cluster_embeddings(
            with_conflicting_columns(literal_frame(spark, rows, EMBEDDINGS_SCHEMA))
        ),
        expected,
    )


def test_empty_input(spark):
    assert (
        collect_rows(cluster_embeddings(literal_frame(spark, [], EMBEDDINGS_SCHEMA)))
        == []
    )
