"""Tests that materialized DataFrames use the shared directory, survive task failures and are deleted after the job."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext

from tests.support.failures import INJECTED_FAILURE_MESSAGE
from tillhouse.sinks.journal import Journal
from tillhouse.sinks.table import Table
from tillhouse.workspace import (
    materialize,
    materialize_with_metrics,
    delete_materialized,
    get_shared_dir,
    run_concurrently,
    materialization_scope,
)


def get_storage_dir(materialized_df) -> Path:
    return Path(urlparse(materialized_df.inputFiles()[0]).path).parent


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        get_shared_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))


def test_only_materialized_dataframes_can_be_deleted(spark):
    materialized_df = materialize(spark.range(3), "released")
    storage_dir = get_storage_dir(materialized_df)
    with pytest.raises(KeyError):
        delete_materialized(spark.read.parquet(str(storage_dir)))
    assert storage_dir.exists()
    delete_materialized(materialized_df)
    assert not storage_dir.exists()


def test_materialization_scope_cleans_up_only_its_own_data_even_on_failure(spark):
    def materialize_range(num_rows):
        return get_storage_dir(materialize(spark.range(num_rows), "numbers"))

    unscoped_dir = materialize_range(1)
    with pytest.raises(
        RuntimeError, match=INJECTED_FAILURE_MESSAGE
    ), materialization_scope():
        outer_dirs = run_concurrently(spark, materialize_range, [1, 2])
        with materialization_scope():
            inner_dir = materialize_range(1)
        assert all(path.exists() for path in outer_dirs) and not inner_dir.exists()
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)
    assert unscoped_dir.exists() and not any(path.exists() for path in outer_dirs)


def test_task_retries_do_not_duplicate_rows_or_inflate_metrics(spark, target):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost")

    df = spark.range(0, 100, 1, 4).mapInArrow(fail_on_first_attempt, "id bigint")
    materialized_df, metrics = materialize_with_metrics(df, "numbers")
    table = Table(spark, target, partition="id % 2")
    assert (
        metrics["rows"],
        materialized_df.count(),
        table.replace(df).rows_written,
        table.read().count(),
    ) == (100,) * 4


def test_journal_returns_latest_entry(spark, target):
    journal = Journal(spark, target)
    assert journal.latest() is None
    for number in range(1, 13):
        journal.add({"number": number})
    assert (journal.latest(), journal.numbers()) == ({"number": 12}, list(range(1, 13)))
