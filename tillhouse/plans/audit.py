"""Source audit: row counts per table and orphan counts per relationship."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tillhouse import catalog
from tillhouse.functions.conditions import quote_literal
from tillhouse.operators.frames import (
    row_counts,
    explode_rows_sql,
    union_all,
    union_with_label,
)
from tillhouse.operators.keys import FOREIGN_KEY, check_key_constraints, find_orphans
from tillhouse.schema import Relationship
from tillhouse.sinks.exports import publish
from tillhouse.sources.inputs import (
    read_delivered_files,
    read_inputs,
    read_response_log,
)
from tillhouse.workspace import make_scratch_path

# The foreign key check allows nulls, but the audit counts rows with a null key as orphans too.
_ORPHAN_COUNT_SQL = "failure_count + null_rows"


def orphan_counts(
    tables: Mapping[str, DataFrame], relationships: Sequence[Relationship]
) -> DataFrame:
    """Return ``check_name`` and ``failure_count`` per relationship. Rows with a null foreign key count as orphans."""
    fk_results_df = check_key_constraints(tables, [], relationships).filter(
        f"rule = '{FOREIGN_KEY}'"
    )
    return fk_results_df.selectExpr(
        "check_name", f"{_ORPHAN_COUNT_SQL} AS failure_count"
    )


def run_audit(
    tables: Mapping[str, DataFrame],
    relationships: Sequence[Relationship],
    report_path: str,
) -> DataFrame:
    """Write and return a ``kind, name, n`` report: row counts by table name, then orphan counts.

    Orphans never fail the audit. Each table is read once: for tables in a relationship, the row count
    comes from the key check.
    """
    related_tables = {
        dataset.name for rel in relationships for dataset in (rel.child, rel.parent)
    }
    row_count_exprs = {"kind": "'row_count'", "name": "dataset", "n": "rows"}
    orphan_count_exprs = {
        "kind": "'orphans'",
        "name": "check_name",
        "n": f"if(rule = '{FOREIGN_KEY}', {_ORPHAN_COUNT_SQL}, NULL)",
    }
    section_dfs = [
        df.selectExpr(
            "'row_count' AS kind", f"{quote_literal(name)} AS name", "count(*) AS n"
        )
        for name, df in tables.items()
        if name not in related_tables
    ]
    if relationships:
        section_dfs.append(
            check_key_constraints(tables, [], relationships).selectExpr(
                explode_rows_sql([row_count_exprs, orphan_count_exprs])
            )
        )
    # With one row per table and relationship, the report is small enough for a single sorted file.
    report_df = (
        union_all(section_dfs)
        .dropna()
        .coalesce(1)
        .distinct()
        .sortWithinPartitions(desc("kind"), "name")
    )
    return publish(report_df, report_path, "json")


def source_audit(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Count the rows and orphans in the four operational tables as a pre-ingestion baseline."""
    tables = read_inputs(spark, data_dir, catalog.OPERATIONAL)
    return run_audit(
        tables, catalog.FOREIGN_KEYS, report_path or make_scratch_path(spark, "audit")
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphan rows counted by the audit, each with its unmatched foreign key."""
    tables = read_inputs(spark, data_dir, catalog.OPERATIONAL)
    orphans_by_check = {
        rel.name: find_orphans(
            tables[rel.child.name], rel.column, tables[rel.parent.name], rel.parent.key
        ).select(
            col(rel.child.key).alias("child_id"), col(rel.column).alias("parent_key")
        )
        for rel in catalog.FOREIGN_KEYS
    }
    return union_with_label(orphans_by_check, "check_name")


def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact row counts for the twelve input tables as a baseline for reconciliation."""
    datasets = (
        *catalog.OPERATIONAL,
        *catalog.MASTER,
        catalog.WEATHER_SAMPLE,
        catalog.EVENT_DELIVERIES,
    )
    tables = read_inputs(spark, data_dir, datasets)
    tables["weather_responses"] = read_response_log(spark, data_dir)
    tables["source_files"] = read_delivered_files(spark, data_dir)
    return row_counts(tables)


def sorted_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit's row counts for the operational tables, sorted by table name."""
    return row_counts(read_inputs(spark, data_dir, catalog.OPERATIONAL)).orderBy(
        "table_name"
    )


def stacked_orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit's orphan counts, with one labelled row per relationship."""
    return orphan_counts(
        read_inputs(spark, data_dir, catalog.OPERATIONAL), catalog.FOREIGN_KEYS
    )
