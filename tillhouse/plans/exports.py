"""Export tables as CSV or JSON Lines for consumers outside Spark."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    from_json,
    inline,
    json_object_keys,
    size,
)

from tillhouse import catalog
from tillhouse.operators.frames import union_with_label
from tillhouse.schema import Dataset
from tillhouse.sinks.exports import export_csv, export_table, land_jsonl
from tillhouse.sinks.table import Table
from tillhouse.sources.inputs import read_input, read_inputs
from tillhouse.workspace import make_scratch_path

# The built-in queries use a fixed timestamp so that their results are comparable across runs.
FIXED_CLOCK = datetime(2026, 10, 6, 4, 5, 6, 123456, timezone.utc)


def export_inputs(
    spark: SparkSession,
    data_dir: str,
    source_groups: Mapping[str, Sequence[Dataset]],
    target: str,
) -> DataFrame:
    """Export input tables as CSV under their source groups, and return the manifest."""
    return export_csv(
        spark,
        {
            group: read_inputs(spark, data_dir, datasets)
            for group, datasets in source_groups.items()
        },
        target,
    )


def csv_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export customers and orders as database seed files, and return the exported records as pipe-delimited text."""
    group = "postgres_seed"
    datasets = (catalog.CUSTOMERS, catalog.ORDERS)
    target = target or make_scratch_path(spark, "export")
    export_inputs(spark, data_dir, {group: datasets}, target)

    def read_exported_records(dataset: Dataset) -> DataFrame:
        record_text = array_join(array(*dataset.columns), "|", null_replacement="")
        return (
            export_table(spark, target, group, dataset.name)
            .read()
            .select(record_text.alias("record_text"))
        )

    return union_with_label(
        {dataset.name: read_exported_records(dataset) for dataset in datasets},
        "dataset",
    )


def export_manifest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export all ten datasets under their source groups, and return a manifest of the rows and columns written."""
    return export_inputs(
        spark,
        data_dir,
        catalog.SOURCE_GROUPS,
        target or make_scratch_path(spark, "export"),
    ).drop("file")


def jsonl_land(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = FIXED_CLOCK,
    target: str | None = None,
) -> DataFrame:
    """Write customers to a JSON Lines landing table, and return each line's parsed values and key count."""
    landing_table = Table(spark, target or make_scratch_path(spark, "landing"))
    land_jsonl(
        read_input(spark, data_dir, catalog.CUSTOMERS), landing_table.path, clock
    )
    lines_df = spark.read.text(landing_table.data_paths(), lineSep="\n")
    parsed_record = from_json("value", landing_table.read().schema)
    return lines_df.select(
        inline(array(parsed_record)), size(json_object_keys("value")).alias("key_count")
    )
