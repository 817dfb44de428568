"""Spark session setup for tests, and helpers for inspecting query execution."""

from __future__ import annotations

import os
import uuid
from contextlib import contextmanager
from pathlib import Path

from tillhouse.session import build_session
from tillhouse.workspace import SHARED_DIR_SETTING


def get_sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def start_session(tmp_dir: Path):
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    spark = build_session("tillhouse-tests", settings)
    spark.sparkContext.setLogLevel("OFF")
    if not spark.conf.get(SHARED_DIR_SETTING, None):
        spark.sparkContext.setCheckpointDir(str(tmp_dir / "shared"))
    return spark


def embedded_database_url(spark) -> str:
    """Return the JDBC URL of a new, empty Derby database. Derby ships with Spark and runs in the JVM without a server."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def hadoop_only_path(spark, directory: Path) -> str:
    """Mount a directory in ViewFS and return a URI that only the Hadoop client can open."""
    mount_table = f"store{uuid.uuid4().hex}"
    spark.conf.set(f"fs.viewfs.mounttable.{mount_table}.link./data", directory.as_uri())
    return f"viewfs://{mount_table}/data"


@contextmanager
def override_spark_conf(spark, overrides: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_max_operator_rows(df) -> int:
    """Execute a DataFrame and return the largest output row count of any operator in its physical plan."""

    def get_max_rows(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return get_max_rows(node.plan())
        row_metric = node.metrics().get("numOutputRows")
        children = node.children()
        child_max_rows = [
            get_max_rows(children.apply(i)) for i in range(children.size())
        ]
        return max(
            [row_metric.get().value() if row_metric.isDefined() else 0, *child_max_rows]
        )

    df.collect()
    return get_max_rows(df._jdf.queryExecution().executedPlan().executedPlan())
