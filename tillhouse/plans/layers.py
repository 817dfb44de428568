"""Strict medallion pipeline: Bronze, Silver with referential integrity enforced, and Gold built only from Silver.

Each layer reads only the previous layer's persisted output and overwrites each of its tables atomically,
so the job can safely be rerun after a failure at any point.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr

from tillhouse import catalog
from tillhouse.functions.conditions import first_matching_label
from tillhouse.functions.text import trim_to_null
from tillhouse.functions.values import DATE
from tillhouse.gold.stores import build_daily_store_report
from tillhouse.operators.frames import union_with_label
from tillhouse.operators.latest import get_max_row_per_key
from tillhouse.operators.rows import DATABASE, FLAT_FILE, WEATHER_LANDING
from tillhouse.operators.rules import require_checks_passed
from tillhouse.plans import bronze
from tillhouse.silver.cascade import publish_closed_set
from tillhouse.silver.master_data import publish_master_data, filter_valid_master_rows
from tillhouse.sinks.exports import publish, publish_all
from tillhouse.sinks.table import Table
from tillhouse.sources.inputs import read_input
from tillhouse.weather.records import GRAIN, MEASURES, parse_dated_sample_rows
from tillhouse.workspace import make_scratch_path, run_concurrently

_RELATIONSHIPS = [
    fk
    for fk in (*catalog.FOREIGN_KEYS, *catalog.CROSS_SOURCE_KEYS)
    if fk.child in catalog.OPERATIONAL
]
_ROW_OUTCOMES = ("published", "superseded", "quarantined")


def run_layers(
    spark: SparkSession, sources: Sequence[bronze.Source], target: str
) -> DataFrame:
    """Write ``bronze``, ``silver`` and ``gold`` under ``target``, in that order, and return the store report."""
    bronze.ingest(spark, sources, f"{target}/bronze")
    build_silver(
        spark, bronze.read_bronze(spark, f"{target}/bronze"), f"{target}/silver"
    )
    return publish(
        build_store_report(spark, f"{target}/silver"),
        f"{target}/gold/daily_store_report",
    )


def build_silver(
    spark: SparkSession, bronze_dfs: Mapping[str, DataFrame], silver: str
) -> DataFrame:
    """Overwrite the nine typed Silver tables and their quarantine tables from the output of ``read_bronze``.

    Rejections cascade from parent to child rows, never the reverse. Returns the row count reconciliation
    saved as ``accounts``. Raises ``CheckFailed`` unless each table's Bronze row count equals the sum of
    its published, superseded and quarantined rows.
    """
    independent_jobs = [
        lambda: publish_master_data(spark, bronze_dfs, catalog.MASTER, silver),
        lambda: _publish_weather(bronze_dfs[catalog.WEATHER_SAMPLE.name], silver),
    ]
    run_concurrently(spark, lambda job: job(), independent_jobs)
    master_dfs = {
        dataset.name: Table(spark, f"{silver}/{dataset.name}").read()
        for dataset in catalog.MASTER
    }
    publish_closed_set(
        spark, bronze_dfs, catalog.OPERATIONAL, _RELATIONSHIPS, silver, master_dfs
    )
    reconciliation_df = publish(
        _reconcile_row_counts(spark, bronze_dfs, silver), f"{silver}/accounts", "json"
    )
    require_checks_passed(reconciliation_df, "Accounting for the Bronze rows")
    return reconciliation_df


def build_store_report(spark: SparkSession, silver: str) -> DataFrame:
    """``daily_store_report`` of the tables that ``build_silver`` stored."""
    table_names = (
        "orders",
        "order_items",
        "payments",
        "products",
        "stores",
        catalog.WEATHER,
    )
    return build_daily_store_report(
        *(Table(spark, f"{silver}/{name}").read() for name in table_names)
    )


def _get_daily_weather(sample_df: DataFrame) -> DataFrame:
    return (
        parse_dated_sample_rows(sample_df)
        .dropna(subset="store_id")
        .select(*GRAIN, *MEASURES)
    )


def _publish_weather(sample_df: DataFrame, silver: str) -> None:
    failure_conditions = {
        "null_id": "store_id IS NULL",
        "unreadable_date": f"{DATE.read_sql('observed_date')} IS NULL",
    }
    accepted_df = get_max_row_per_key(_get_daily_weather(sample_df), GRAIN, MEASURES)
    rejected_df = sample_df.withColumn(
        "cause", first_matching_label(failure_conditions)
    ).dropna(subset="cause")
    dfs_by_path = {
        f"{silver}/{catalog.WEATHER}": accepted_df,
        f"{silver}/quarantine/{catalog.WEATHER}": rejected_df,
    }
    publish_all(sample_df.sparkSession, dfs_by_path)


def _reconcile_row_counts(
    spark: SparkSession, bronze_dfs: Mapping[str, DataFrame], silver: str
) -> DataFrame:
    """Reconcile Bronze and Silver row counts. Superseded counts come from Bronze keys, other outcomes from write metrics."""
    bronze_dfs = {
        **bronze_dfs,
        catalog.WEATHER: bronze_dfs[catalog.WEATHER_SAMPLE.name],
    }
    dedup_key_dfs = {
        **{
            dataset.name: bronze_dfs[dataset.name].select(dataset.key).dropna()
            for dataset in catalog.OPERATIONAL
        },
        **{
            dataset.name: filter_valid_master_rows(
                bronze_dfs[dataset.name], dataset
            ).select(trim_to_null(dataset.key))
            for dataset in catalog.MASTER
        },
        catalog.WEATHER: _get_daily_weather(bronze_dfs[catalog.WEATHER]).select(
            concat("observed_date", "store_id")
        ),
    }
    keys_df = union_with_label(
        {name: df.toDF("key") for name, df in dedup_key_dfs.items()}, "table_name"
    )
    superseded_df = (
        keys_df.groupBy("table_name", "key")
        .agg(expr("count(1) - 1 AS superseded"))
        .drop("key")
    )

    def get_row_counts(name: str) -> DataFrame:
        published_version, quarantine_version = (
            Table(spark, f"{silver}/{subpath}").version()
            for subpath in (name, f"quarantine/{name}")
        )
        count_exprs = (
            f"{published_version.rows_written}L AS published",
            f"{quarantine_version.rows_written}L AS quarantined",
        )
        return bronze_dfs[name].selectExpr(
            "count(1) AS bronze_rows", "0L AS superseded", *count_exprs
        )

    counts_df = union_with_label(
        {name: get_row_counts(name) for name in dedup_key_dfs}, "table_name"
    )
    totals = counts_df.unionByName(superseded_df, allowMissingColumns=True).groupBy(
        "table_name"
    )
    totals = totals.agg(
        *[F.sum(name).alias(name) for name in ("bronze_rows", *_ROW_OUTCOMES)]
    )
    return totals.withColumn(
        "passed", expr(f"bronze_rows = {' + '.join(_ROW_OUTCOMES)}")
    )


def bronze_to_gold(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the nine inputs through all layers, and return sales, margin, payments and weather per store and day."""
    datasets_by_system = {DATABASE: catalog.OPERATIONAL, FLAT_FILE: catalog.MASTER}
    sources = [
        *(
            bronze.frame_source(
                dataset.name, read_input(spark, data_dir, dataset), system
            )
            for system in datasets_by_system
            for dataset in datasets_by_system[system]
        ),
        bronze.frame_source(
            catalog.WEATHER,
            read_input(spark, data_dir, catalog.WEATHER_SAMPLE),
            WEATHER_LANDING,
        ),
    ]
    return run_layers(spark, sources, target or make_scratch_path(spark, "layers"))
