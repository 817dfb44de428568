"""Materialize intermediate data in a shared directory and run Spark actions concurrently."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tillhouse.storage import ScratchFolder

SHARED_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_ACTIONS = 10

Item = TypeVar("Item")
Result = TypeVar("Result")

_dirs_to_clean_up: ContextVar[list[ScratchFolder]] = ContextVar("copies_to_remove")
_materialized_dirs: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or context.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return context.getCheckpointDir()


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, for jobs that aren't given a target."""
    return f"{get_shared_dir(spark)}/tillhouse/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write ``df`` to the shared directory, optionally partitioned on the column ``by``, and read it back.

    This survives executor loss, truncates the lineage and gives the optimizer accurate size statistics.
    The files remain until ``delete_materialized`` is called or an enclosing ``materialization_scope`` exits.
    """
    spark = df.sparkSession
    scratch_dir = ScratchFolder(
        spark, f"{get_shared_dir(spark)}/tillhouse/copies", name
    )
    _dirs_to_clean_up.get([]).append(scratch_dir)
    df.write.parquet(scratch_dir.path, partitionBy=by)
    materialized = spark.read.schema(df.schema).parquet(scratch_dir.path)
    _materialized_dirs[materialized] = scratch_dir
    return materialized


def materialize_with_metrics(
    df: DataFrame, name: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it with the ``rows`` count and ``metrics`` collected during the write."""
    observed, observation = measure(df, **metrics)
    return materialize(observed, name), observation.get


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files of DataFrames that are no longer needed. Pass the exact objects ``materialize`` returned."""
    for df in dfs:
        _materialized_dirs.pop(df).remove()


@contextmanager
def enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when each action ends, instead of waiting for garbage collection.

    This limits the peak disk usage of a job with several large steps to that of its largest step.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def materialization_scope() -> Iterator[None]:
    """On exit, delete the files that ``materialize`` wrote within the block or decorated function.

    DataFrames used outside the scope must not depend on those files, so publish results before it exits.
    """
    scratch_dirs: list[ScratchFolder] = []
    token = _dirs_to_clean_up.set(scratch_dirs)
    try:
        yield
    finally:
        _dirs_to_clean_up.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def measure(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the ``rows`` count and ``metrics`` when ``df`` is written.

    There must be no shuffle between this call and the write. Tasks retried after executor loss
    are counted exactly once only in a job's final stage.
    """
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        df.observe(observation, expr("count(1) AS rows"), *metric_columns),
        observation,
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run a Spark action for each item concurrently, so that small tables don't leave the cluster idle.

    With ``max_workers=1``, items run sequentially and the first failure stops the rest.
    """
    if max_workers == 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
