"""Validate unmodified tables against their declared types, rules and key constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse import catalog
from tillhouse.functions.conditions import any_of, quote_literal, quote_identifier
from tillhouse.operators import keys, rules
from tillhouse.operators.frames import aggregate_to_rows, union_all, union_with_label
from tillhouse.operators.rows import rows_with_nulls, cast_failure_conditions
from tillhouse.schema import NOT_NULL, Dataset, Relationship
from tillhouse.sinks.exports import publish
from tillhouse.sinks.table import Table
from tillhouse.sources.inputs import read_input, read_inputs
from tillhouse.workspace import run_concurrently


def publish_if_valid(
    tables: Mapping[str, DataFrame],
    datasets: Sequence[Dataset],
    relationships: Sequence[Relationship],
    target: str,
) -> DataFrame:
    """Replace the tables under ``target`` if every declared rule passes; otherwise raise ``CheckFailed``.

    Rules are evaluated on the staged files, so the published data is exactly what was validated. The
    report is saved whether or not validation passes.
    """
    spark = tables[datasets[0].name].sparkSession
    target_tables = {
        dataset.name: Table(spark, f"{target}/{dataset.name}") for dataset in datasets
    }
    staged_writes = dict(
        zip(
            target_tables,
            run_concurrently(
                spark,
                lambda name: target_tables[name].stage(tables[name]),
                target_tables,
            ),
        )
    )
    staged_dfs = {
        name: target_tables[name].read_staged(staged_write)
        for name, staged_write in staged_writes.items()
    }
    report = publish(
        rules.evaluate_rules({**tables, **staged_dfs}, datasets, relationships),
        f"{target}/report",
        "json",
    )
    rules.require_checks_passed(report, "The constraint check")
    for name, staged_write in staged_writes.items():
        target_tables[name].replace(staged_write)
    return report


def type_report(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count blank, valid and uncastable values in an all-string DataFrame for each column with a declared type."""
    failure_conditions = cast_failure_conditions(dataset, blanks_pass=True)
    flagged = raw_df.withColumns(
        {
            f"_bad_{index}": expr(condition)
            for index, condition in enumerate(failure_conditions.values())
        }
    )
    metric_exprs = (
        {
            "column_name": quote_literal(column),
            "type_name": quote_literal(dataset.types[column].name),
            "blank_count": f"count(*) - count_if(trim({quote_identifier(column)}) != '')",
            "valid_count": f"count_if(trim({quote_identifier(column)}) != '') - count_if(_bad_{index})",
            "failure_count": f"count_if(_bad_{index})",
            "least_bad_value": f"min({quote_identifier(column)}) FILTER (WHERE _bad_{index})",
            "passed": f"count_if(_bad_{index}) = 0",
        }
        for index, column in enumerate(failure_conditions)
    )
    return aggregate_to_rows(flagged, metric_exprs)


def mandatory_columns(dataset: Dataset) -> list[str]:
    """Return the primary key and the NOT NULL columns, in table order."""
    return [
        dataset.key,
        *(
            bound_rule.column
            for bound_rule in dataset.rules
            if bound_rule.rule is NOT_NULL
        ),
    ]


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the operational rows that violate each rule and key constraint, and that a database would reject."""
    return rules.evaluate_rules(
        read_inputs(spark, data_dir, catalog.OPERATIONAL),
        catalog.OPERATIONAL,
        catalog.FOREIGN_KEYS,
    )


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operational rows that fail row-level rules, once per violated rule."""
    violations = {
        dataset.table: rules.find_violations(
            read_input(spark, data_dir, dataset), dataset
        )
        for dataset in catalog.OPERATIONAL
    }
    return union_with_label(violations, "table_name")


def any_null_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order rows with nulls in mandatory columns, listing those columns so they can be backfilled."""
    return rows_with_nulls(
        read_input(spark, data_dir, catalog.ORDERS), mandatory_columns(catalog.ORDERS)
    )


def failing_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a violation in at least one column, per operational table and rule type."""

    def count_failing_rows(dataset: Dataset) -> DataFrame:
        rule_names = dict.fromkeys(bound_rule.rule.name for bound_rule in dataset.rules)
        failure_conditions = {
            name: any_of(
                bound_rule.broken
                for bound_rule in dataset.rules
                if bound_rule.rule.name == name
            )
            for name in rule_names
        }
        return rules.count_failures(
            read_input(spark, data_dir, dataset), failure_conditions
        )

    return union_with_label(
        {dataset.table: count_failing_rows(dataset) for dataset in catalog.OPERATIONAL},
        "table_name",
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the operational and master tables, distinguishing exact duplicates from conflicts."""
    datasets = (*catalog.OPERATIONAL, *catalog.MASTER)
    violations = {
        dataset.table: keys.find_key_conflicts(
            read_input(spark, data_dir, dataset), dataset.key
        )
        for dataset in datasets
    }
    return union_with_label(violations, "table_name")


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each of the three foreign keys. Unlike in the audit, null keys pass."""
    return rules.key_report(
        read_inputs(spark, data_dir, catalog.OPERATIONAL), [], catalog.FOREIGN_KEYS
    )


def check_cross_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store, promotion, product and supplier IDs that are missing from the master files."""
    datasets = (
        catalog.ORDERS,
        catalog.ORDER_ITEMS,
        catalog.WEATHER_SAMPLE,
        *catalog.MASTER,
    )
    return keys.find_missing_parent_keys(
        read_inputs(spark, data_dir, datasets), catalog.CROSS_SOURCE_KEYS
    )


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw strings in the master files and the weather sample against their declared types."""
    datasets = (*catalog.MASTER, catalog.WEATHER_SAMPLE)
    reports = {
        dataset.table: type_report(read_input(spark, data_dir, dataset), dataset)
        for dataset in datasets
    }
    return union_with_label(reports, "table_name")


def _build_rule_report(spark: SparkSession, data_dir: str, rule_name: str) -> DataFrame:
    """Build the constraint report for one type of row-level rule, reading only the columns it applies to."""
    rules_by_dataset = [
        (
            dataset,
            [
                bound_rule
                for bound_rule in dataset.rules
                if bound_rule.rule.name == rule_name
            ],
        )
        for dataset in catalog.OPERATIONAL
    ]
    return union_all(
        rules.row_rule_report(
            read_input(spark, data_dir, dataset), dataset.table, bound_rules
        )
        for dataset, bound_rules in rules_by_dataset
        if bound_rules
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each mandatory column."""
    return _build_rule_report(spark, data_dir, "not_null")


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tiers, statuses, channels, payment methods and currencies outside their allowed values."""
    return _build_rule_report(spark, data_dir, "allowed")


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count amounts that are negative and quantities below 1."""
    return _build_rule_report(spark, data_dir, "range")


def check_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows whose update timestamp precedes their order timestamp."""
    return _build_rule_report(spark, data_dir, "time_order")


def check_email_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count email addresses that have no @ or start with one."""
    return _build_rule_report(spark, data_dir, "email")
