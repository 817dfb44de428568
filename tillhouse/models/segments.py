"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillhouse.catalog import ORDERS
from tillhouse.functions.aggregates import row_count
from tillhouse.gold.customers import compute_rfm_metrics
from tillhouse.sources.inputs import read_current
from tillhouse.workspace import materialize, run_concurrently, materialization_scope

_RFM_FEATURES = ("order_count", "spend", "recency_days")
_CELLS_PER_DEVIATION = 16
# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def segment_customers(orders: DataFrame, segments: int = 5) -> DataFrame:
    """Assign each purchasing customer a ``segment`` using k-means on log-transformed, standardized RFM features.

    Segments are numbered by ascending spend so their labels keep the same meaning across runs.
    """
    customers, _ = compute_rfm_metrics(orders)
    customers = customers.withColumn("spend", greatest("spend", lit(0))).select(
        "customer_id", *_RFM_FEATURES
    )
    log_features = [log1p(name) for name in _RFM_FEATURES]
    means, stddevs = customers.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    if not any(stddevs):
        return customers.withColumn("segment", lit(0))
    scaled_features = [
        (value - mean) / stddev if stddev else lit(0.0)
        for value, mean, stddev in zip(log_features, means, stddevs)
    ]

    model = _fit_kmeans(customers, scaled_features, segments)
    centroid_spends = [
        centroid[_RFM_FEATURES.index("spend")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = lit(
        sorted(range(len(centroid_spends)), key=centroid_spends.__getitem__)
    )
    predictions = model.transform(
        customers.withColumn("features", array_to_vector(array(*scaled_features)))
    )
    segment = (array_position(clusters_by_spend, col("prediction")) - 1).cast("int")
    return predictions.select(*customers.columns, segment.alias("segment"))


@materialization_scope()
def _fit_kmeans(
    customers: DataFrame, features: list[Column], segments: int
) -> KMeansModel:
    """Fit k-means to the count-weighted cell means of a fine grid, to avoid rescanning customers on each iteration."""
    grid_cells = customers.groupBy(
        array(*[floor(value * _CELLS_PER_DEVIATION) for value in features]).alias(
            "cell"
        )
    )
    grid_cells = grid_cells.agg(
        array(*map(avg, features)).alias("mean"), row_count().alias("buyers")
    )
    grid_cells = materialize(grid_cells, "buyer-cells").select(
        array_to_vector("mean").alias("features"), "buyers"
    )

    def fit_with_seed(seed: int) -> KMeansModel:
        return KMeans(
            k=segments, weightCol="buyers", seed=seed, maxIter=100, tol=0.01
        ).fit(grid_cells)

    return min(
        run_concurrently(customers.sparkSession, fit_with_seed, _SEEDS),
        key=lambda model: model.summary.trainingCost,
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers with a completed order into five segments for targeted marketing."""
    return segment_customers(read_current(spark, data_dir, ORDERS))
