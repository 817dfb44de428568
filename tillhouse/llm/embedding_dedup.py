"""Near-duplicate detection by embedding cosine similarity, using collision counting on sorted projections.

An all-pairs comparison would be quadratic, so vectors are hashed into cells (LSH buckets) of bounded size
in several hash tables, and collisions are counted within each cell. Larger inputs need finer cells and more
tables. Each pass searches only a few tables, which keeps disk usage proportional to the input.

Hashing cannot split a dense cluster of nearly identical vectors. However, vectors within half the threshold
angle of a cluster's centre are guaranteed to match each other, so they are only compared with non-members.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    sequence,
)

from tillhouse.functions.aggregates import row_count, total
from tillhouse.llm import arrays
from tillhouse.llm.clusters import union_components, with_component_ids
from tillhouse.llm.collisions import LshSearch, normalize_vectors
from tillhouse.llm.corpus import read_embeddings
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.workspace import (
    enable_shuffle_cleanup,
    materialize,
    materialize_with_metrics,
    delete_materialized,
)

MIN_COSINE, RECALL = 0.95, 0.9999
MAX_BUCKET_ROWS = 2_048
TABLES_PER_PASS = 3

_BUCKET_KEY_COLUMNS = ("dimensions", "table", "cell")
_BUCKETS_PER_TASK = 8
# Dense clusters are detected from a sample. Missing one affects performance but not results.
_CROWD_SAMPLE, _LEAST_IN_SAMPLE = 2_048, 4
_IS_VALID_EMBEDDING = """
    exists(embedding, x -> x != 0)
    AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))
"""


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    cell_rows: int = MAX_BUCKET_ROWS,
    tables_per_pass: int = TABLES_PER_PASS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row of ``vec_id`` and ``embedding``.

    Every match is verified in double precision, and a pair at ``min_cosine`` is found with probability at
    least ``recall``. ``component_id`` is the minimum id in the connected component, and that row is kept.
    Identical vectors are deduplicated before the search. Tasks return match counts and a spanning forest
    rather than pairs, and oversized cells are split across tasks. Each pass shuffles ``tables_per_pass``
    copies of the vectors; this setting does not affect results.

    Rows with a null id never match, nor do vectors that are null, empty or zero, or that contain a null
    or non-finite component. Vectors only match others of the same dimension. Duplicate rows match each
    other and get the same result. Other columns are ignored.
    """
    if tables_per_pass < 1:
        raise ValueError("A pass must search at least one table")
    digest = expr(
        f"if(vec_id IS NOT NULL AND {_IS_VALID_EMBEDDING}, unhex(sha2(string(embedding), 256)), NULL)"
    )
    rows = embeddings.select(
        col("vec_id").cast("bigint"), "embedding", digest.alias("digest")
    )
    distinct_vectors = rows.groupBy("digest").agg(
        F.min("vec_id").alias("first_id"),
        row_count().alias("copies"),
        first("embedding").alias("embedding"),
    )
    distinct_vectors = distinct_vectors.filter("digest IS NOT NULL").withColumn(
        "node", monotonically_increasing_id()
    )
    with enable_shuffle_cleanup(embeddings.sparkSession):
        distinct_vectors, metrics = materialize_with_metrics(
            distinct_vectors, "distinct-vectors"
        )
        search = LshSearch.calibrated(min_cosine, recall, metrics["rows"], cell_rows)
        nodes = materialize(
            _assign_buckets(
                distinct_vectors, search, cell_rows / max(metrics["rows"], 1)
            ),
            "located-vectors",
        )
        delete_materialized(distinct_vectors)
        edges = union_all(
            [
                _build_dense_cluster_edges(nodes),
                *_run_lsh_passes(
                    nodes, metrics["rows"], search, cell_rows, tables_per_pass
                ),
            ]
        )

    components = with_component_ids(nodes.drop("embedding"), edges)
    components = components.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    component_id = coalesce("component_id", "vec_id")
    return lookup_join(rows, components, "digest").select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        equal_null("vec_id", component_id).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.95, its component, and whether it is kept."""
    return cluster_embeddings(read_embeddings(spark, data_dir))


def _assign_buckets(
    nodes: DataFrame, search: LshSearch, min_fraction: float
) -> DataFrame:
    """Add each vector's ``cells`` (one per hash table) and ``crowd`` (its dense cluster id, or -1)."""
    schema = nodes.selectExpr(
        "*", "array(bigint(NULL)) AS cells", "bigint(NULL) AS crowd"
    ).schema.toNullable()
    return nodes.mapInArrow(
        partial(
            _assign_cells_in_batches,
            search=search,
            centres=_find_dense_cluster_centres(nodes, search, min_fraction),
        ),
        schema,
    )


def _build_dense_cluster_edges(nodes: DataFrame) -> DataFrame:
    """Connect each ``node`` to its dense cluster's minimum node, ``other``. ``links`` counts the other members' rows."""
    members = nodes.filter("crowd >= 0").select("node", "copies", "crowd")
    clusters = members.groupBy("crowd").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("other")
    )
    return lookup_join(members, clusters, "crowd").selectExpr(
        "node", "rows - copies AS links", "other"
    )


def _run_lsh_passes(
    nodes: DataFrame,
    num_nodes: int,
    search: LshSearch,
    cell_rows: int,
    tables_per_pass: int,
) -> Iterator[DataFrame]:
    """Yield one materialized DataFrame of per-tile edges per pass, with the schema of ``_build_dense_cluster_edges``."""
    oversized_cells = _find_oversized_cells(
        _assign_cells(nodes, range(search.tables)), 2 * cell_rows
    )
    oversized_cells, metrics = materialize_with_metrics(
        oversized_cells, "crowded-cells", added=total("added_rows")
    )
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    rows_per_table = num_nodes + metrics["added"] // search.tables
    for first_table in range(0, search.tables, tables_per_pass):
        tables = range(first_table, min(first_table + tables_per_pass, search.tables))
        # Set the partition count explicitly: AQE sizes partitions by bytes, which underestimates the compute per row.
        num_partitions = max(
            parallelism, rows_per_table * len(tables) // (cell_rows * _BUCKETS_PER_TASK)
        )
        tiles = (
            _assign_tiles(_assign_cells(nodes, tables), oversized_cells)
            .repartition(num_partitions, *_BUCKET_KEY_COLUMNS, "tile")
            .groupBy(*_BUCKET_KEY_COLUMNS, "tile")
        )
        edges = tiles.applyInArrow(
            lambda tile: _search_tile(tile, search),
            "node bigint, links bigint, other bigint",
        )
        yield materialize(edges, "tile-links")
    delete_materialized(oversized_cells)


def _find_dense_cluster_centres(
    nodes: DataFrame, search: LshSearch, min_fraction: float
) -> dict[int, np.ndarray]:
    """Return, by dimension, the centres of dense clusters that hold roughly ``min_fraction`` or more of all vectors."""
    sample = nodes.orderBy("digest").limit(_CROWD_SAMPLE).toArrow()["embedding"]
    dims = arrays.get_lengths(sample)
    min_members = max(_LEAST_IN_SAMPLE, min_fraction * len(sample))
    return {
        dim: search.crowd_centres(
            _to_unit_matrix(sample.filter(dims == dim)), min_members
        )
        for dim in set(dims)
    }


def _assign_cells(nodes: DataFrame, tables: range) -> DataFrame:
    """Explode to one row per vector and ``table``, with its ``cell`` and its ``earlier_cells`` from preceding tables."""
    vector_columns = (
        "node",
        "copies",
        "crowd",
        "embedding",
        "size(embedding) AS dimensions",
    )
    exploded = nodes.withColumn(
        "table", explode(sequence(lit(tables[0]), lit(tables[-1])))
    )
    return exploded.selectExpr(
        *vector_columns,
        "table",
        "cells[table] AS cell",
        "slice(cells, 1, table) AS earlier_cells",
    )


def _find_oversized_cells(assignments: DataFrame, block_rows: int) -> DataFrame:
    """Find cells over ``block_rows``, with block counts for the largest dense cluster and the rest, and rows added by tiling."""
    sizes = (
        assignments.groupBy(*_BUCKET_KEY_COLUMNS, "crowd")
        .agg(row_count().alias("rows"))
        .groupBy(*_BUCKET_KEY_COLUMNS)
    )
    sizes = sizes.agg(
        expr("sum(rows) AS rows"),
        expr("max(struct(rows, crowd)) FILTER (WHERE crowd >= 0) AS main"),
    )
    oversized_cells = sizes.filter(col("rows") > block_rows).withColumn(
        "others", expr("rows - coalesce(main.rows, 0)")
    )
    other_blocks = f"ceil(others / {block_rows})"
    main_blocks = f"ceil((rows - others) / {block_rows})"
    return oversized_cells.selectExpr(
        *_BUCKET_KEY_COLUMNS,
        "main.crowd AS main_crowd",
        f"{other_blocks} AS other_blocks",
        f"{main_blocks} AS main_blocks",
        f"rows * ({other_blocks} - 1) + others * {main_blocks} AS added_rows",
    )


def _assign_tiles(assignments: DataFrame, oversized_cells: DataFrame) -> DataFrame:
    """Explode to one row per vector and ``tile``. A tile is a whole cell or a pair of blocks of an oversized cell.

    An oversized cell's largest dense cluster is assigned the last blocks, which are never paired with each other.
    """
    with_block_counts = lookup_join(
        assignments, oversized_cells, _BUCKET_KEY_COLUMNS
    ).fillna({"other_blocks": 1, "main_blocks": 0})
    block = "if(crowd = main_crowd, other_blocks + pmod(hash(node), main_blocks), pmod(hash(node), other_blocks))"
    num_partners = "other_blocks + if(crowd = main_crowd, 0, main_blocks)"
    partner = f"explode(slice(sequence(0, {num_partners}), 1, {num_partners}))"
    block_pairs = with_block_counts.selectExpr(
        *assignments.columns, f"{block} AS block", f"{partner} AS partner"
    )
    return block_pairs.withColumn(
        "tile", expr("shiftleft(least(block, partner), 32) + greatest(block, partner)")
    )


def _to_unit_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalize_vectors(
        arrays.flatten_lists(embeddings)[0].reshape(len(embeddings), -1)
    )


def _assign_cells_in_batches(
    batches: Iterator[pa.RecordBatch],
    search: LshSearch,
    centres: Mapping[int, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "embedding"):
        dims = arrays.get_lengths(batch["embedding"])
        for dim in set(dims):
            dim_batch = batch.filter(dims == dim)
            vectors = _to_unit_matrix(dim_batch["embedding"])
            cells = arrays.to_list_array(
                search.cells(vectors).ravel(),
                np.arange(len(vectors) + 1) * search.tables,
            )
            cluster_ids = search.crowds(vectors, centres.get(dim, np.empty((0, dim))))
            yield dim_batch.append_column("cells", cells).append_column(
                "crowd", pa.array(cluster_ids)
            )


def _search_tile(tile: pa.Table, search: LshSearch) -> pa.Table:
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    match_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for rows, columns, is_match in _verify_candidate_pairs(tile, search):
        match_counts[rows] += is_match @ copies[columns]
        match_counts[columns] += copies[rows] @ is_match
        match_rows, match_columns = np.nonzero(is_match)
        union_components(roots, rows[match_rows], columns[match_columns])
    return pa.table(
        {"node": nodes, "links": match_counts, "other": nodes[roots]}
    ).filter(match_counts > 0)


def _verify_candidate_pairs(
    tile: pa.Table, search: LshSearch
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, column indices and a match mask, skipping pairs counted in a dense cluster or an earlier table."""
    vectors = _to_unit_matrix(tile["embedding"])
    blocks = tile["block"].to_numpy()
    cluster_ids = tile["crowd"].to_numpy()
    earlier_cells = (
        arrays.flatten_lists(tile["earlier_cells"])[0]
        .reshape(len(vectors), tile["table"][0].as_py())
        .T
    )
    if tile["block"][0] == tile["partner"][0]:
        target_offset = 0
        candidates = search.candidates(vectors, None)
    else:
        target_offset = np.searchsorted(blocks, blocks[-1])
        candidates = search.candidates(vectors[:target_offset], vectors[target_offset:])
    for rows, columns, is_candidate in candidates:
        columns = columns + target_offset
        is_candidate &= (cluster_ids[rows, None] != cluster_ids[columns]) | (
            cluster_ids[columns] < 0
        )
        for cells in earlier_cells:
            is_candidate &= cells[rows, None] != cells[columns]
        if is_candidate.any():
            yield rows, columns, is_candidate & (
                vectors[rows] @ vectors[columns].T >= search.min_cosine
            )
