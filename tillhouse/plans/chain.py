"""End-to-end pipeline for delivered workbooks: split, load, audit, land weather data, ingest and verify.

Each stage overwrites its outputs atomically and reads only what earlier stages persisted, so the
pipeline is idempotent and can be rerun after a failure at any point. IDs are scoped to their
workbook, so every table includes the workbook's ``file_id``.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from tillhouse import catalog
from tillhouse.functions.aggregates import zero_if_null, row_count, total
from tillhouse.functions.conditions import first_matching_label
from tillhouse.functions.times import Period
from tillhouse.operators.frames import union_with_label
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import (
    DATABASE,
    FLAT_FILE,
    WEATHER_LANDING,
    filter_by_period,
)
from tillhouse.plans import bronze
from tillhouse.plans.audit import run_audit
from tillhouse.plans.load import load_exports
from tillhouse.plans.split import read_exported, read_sheet, split
from tillhouse.schema import Dataset
from tillhouse.sinks.exports import land_jsonl, publish
from tillhouse.sinks.table import Table
from tillhouse.sources.inputs import read_delivered_files
from tillhouse.weather.records import (
    OK,
    RECORD_FIELDS,
    validate_batches,
    build_sample_records,
)
from tillhouse.workspace import make_scratch_path, run_concurrently

_BRONZE_SHEETS = [dataset.name for dataset in (*catalog.OPERATIONAL, *catalog.MASTER)]


def run_pipeline(
    files_df: DataFrame, target: str, period: Period = catalog.DEFAULT_PERIOD
) -> DataFrame:
    """Run the pipeline, and return each workbook's ``failed_gate`` and Bronze row counts.

    A workbook is ingested into Bronze only if it passes three quality gates: ``split`` (required sheets
    and declared row counts), ``load`` (types and constraints) and ``weather`` (a valid sample for the period).
    """
    spark = files_df.sparkSession
    exports_dir = f"{target}/sources"
    sheet_checks_df = split(files_df, exports_dir)
    load_results_df = load_exports(spark, exports_dir, f"{target}/operational")
    operational_dfs = {
        dataset.name: Table(spark, f"{target}/operational/{dataset.name}").read()
        for dataset in catalog.OPERATIONAL
    }
    weather_df = build_sample_records(
        read_sheet(spark, exports_dir, catalog.WEATHER_SAMPLE), ["file_id"]
    )
    weather_df = filter_by_period(weather_df, "observed_date", period)

    validation_jobs = [
        lambda: publish(
            _evaluate_quality_gates(
                sheet_checks_df,
                load_results_df,
                validate_batches(weather_df, ["file_id"]),
            ),
            f"{target}/gates",
        ),
        lambda: run_audit(operational_dfs, catalog.FOREIGN_KEYS, f"{target}/audit"),
    ]
    gates_df, _ = run_concurrently(spark, lambda job: job(), validation_jobs)
    passed_df = gates_df.filter("failed_gate IS NULL")

    sources = [
        *(
            bronze.frame_source(
                name, _filter_rows_by_workbooks(passed_df, df), DATABASE
            )
            for name, df in operational_dfs.items()
        ),
        *(
            _filter_source_by_workbooks(
                passed_df, exported_source(spark, exports_dir, dataset)
            )
            for dataset in catalog.MASTER
        ),
        _publish_weather_landing(
            _filter_rows_by_workbooks(passed_df, weather_df),
            Table(spark, f"{target}/landing"),
        ),
    ]
    bronze.ingest(spark, sources, f"{target}/bronze")
    expected_counts = (
        passed_df.agg(*[total(source.name).alias(source.name) for source in sources])
        .first()
        .asDict()
    )
    bronze.verify_tables(spark, f"{target}/bronze", expected_counts)
    return _add_bronze_row_counts(
        gates_df,
        {name: Table(spark, f"{target}/bronze/{name}") for name in expected_counts},
    )


def exported_source(
    spark: SparkSession, exports_dir: str, dataset: Dataset
) -> bronze.Source:
    """Create a Bronze source from a master sheet's CSV exports, recording each row's source file as its origin."""
    exported_df = read_exported(spark, exports_dir, dataset).withColumnRenamed(
        "source_file", "_source_object"
    )
    return bronze.frame_source(
        dataset.name, exported_df, FLAT_FILE, col("_source_object")
    )


def _evaluate_quality_gates(
    sheet_checks_df: DataFrame, load_results_df: DataFrame, weather_checks_df: DataFrame
) -> DataFrame:
    """Return each workbook's first failed quality gate and its expected row count for each Bronze table."""
    results_df = sheet_checks_df.unionByName(
        load_results_df, allowMissingColumns=True
    ).unionByName(weather_checks_df, allowMissingColumns=True)
    failure_conditions = {
        "split": "NOT bool_and(exported)",
        "load": "bool_or(load_status != 'loaded')",
        "weather": f"count_if(outcome = '{OK}') = 0",
    }
    return results_df.groupBy("file_id").agg(
        first_matching_label(failure_conditions).alias("failed_gate"),
        *[
            expr(f"max(expected_rows) FILTER (WHERE sheet_name = '{name}') AS {name}")
            for name in _BRONZE_SHEETS
        ],
        F.max("record_count").alias(catalog.WEATHER),
    )


def _filter_rows_by_workbooks(workbooks_df: DataFrame, df: DataFrame) -> DataFrame:
    return lookup_join(df, workbooks_df.select("file_id"), "file_id", "left_semi")


def _filter_source_by_workbooks(
    workbooks_df: DataFrame, source: bronze.Source
) -> bronze.Source:
    return dataclasses.replace(
        source,
        read=lambda spark: _filter_rows_by_workbooks(workbooks_df, source.read(spark)),
    )


def _publish_weather_landing(
    weather_df: DataFrame, landing_table: Table
) -> bronze.Source:
    """Write the weather records to the landing table, and return it as a Bronze source."""
    land_jsonl(weather_df.select("file_id", *RECORD_FIELDS), landing_table.path)
    return bronze.frame_source(
        catalog.WEATHER,
        landing_table.read(),
        WEATHER_LANDING,
        landing_table.data_paths()[0],
    )


def _add_bronze_row_counts(
    gates_df: DataFrame, tables: Mapping[str, Table]
) -> DataFrame:
    """Join each workbook's quality gate result with its total and weather row counts in Bronze."""
    bronze_df = union_with_label(
        {name: table.read().select("file_id") for name, table in tables.items()},
        "table_name",
    )
    counts_df = bronze_df.groupBy("file_id").agg(
        row_count().alias("bronze_rows"),
        count_if(col("table_name") == catalog.WEATHER).alias("weather_rows"),
    )
    return gates_df.join(counts_df, "file_id", "left").select(
        "file_id",
        "failed_gate",
        *[zero_if_null(name).alias(name) for name in ("bronze_rows", "weather_rows")],
    )


def workbook_to_bronze(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest the delivered workbooks into verified Bronze tables, and report the outcome for each workbook."""
    return run_pipeline(
        read_delivered_files(spark, data_dir),
        target or make_scratch_path(spark, "chain"),
    )
