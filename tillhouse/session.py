"""Build a Spark session tuned for these jobs. The jobs themselves can run in any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Joins on a hot key rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when the smaller side's partitions each fit in a task, to avoid sorting the larger side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let a task write to a few output partitions, such as accepted and rejected, without sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Every micro-batch runs the same plans, which generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "tillhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Master, memory, shuffle partitions and ``spark.checkpoint.dir`` are left to the cluster or to ``settings``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
