"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, greatest, least, lit

from tillhouse.operators.joins import lookup_join
from tillhouse.workspace import (
    materialize,
    materialize_with_metrics,
    delete_materialized,
)


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Paths shrink geometrically, the edge count never grows, and adjacency
    lists are never collected, so it scales to both long paths and giant components.
    """
    links = edges.filter(col(src_col) != col(dst_col))
    links = links.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    links = materialize(links, "links")
    while True:
        previous_links = links
        links, metrics = materialize_with_metrics(
            _small_star(_large_star(previous_links)), "links", moved=count_if("moved")
        )
        delete_materialized(previous_links)
        if not metrics["moved"]:
            return links.select("node", "root")


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge to its smaller endpoint's minimum neighbor, if that neighbor is smaller still."""
    min_neighbors = (
        links.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return lookup_join(links, min_neighbors, "root").select(
        "node",
        coalesce("least", "root").alias("root"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to the smallest of them."""
    min_neighbors = links.groupBy("node").agg(
        F.min("root").alias("least"), bool_or("moved").alias("moved")
    )
    other_neighbors = lookup_join(links, min_neighbors.drop("moved"), "node").filter(
        col("root") != col("least")
    )
    relinked = min_neighbors.unionByName(
        other_neighbors.select(
            col("root").alias("node"), "least", lit(True).alias("moved")
        )
    )
    return relinked.groupBy("node", col("least").alias("root")).agg(
        bool_or("moved").alias("moved")
    )
