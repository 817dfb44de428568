"""Data quality rule evaluation, and checks that block a write when a rule fails."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tillhouse.functions.conditions import (
    all_matching_labels,
    any_of,
    quote_literal,
    quote_identifier,
)
from tillhouse.operators.frames import aggregate_to_rows, struct_sql, union_all
from tillhouse.operators.keys import FOREIGN_KEY, check_key_constraints
from tillhouse.schema import Dataset, Relationship, RowRule

_MAX_FAILURES_IN_MESSAGE = 10
# Rules whose violations include the invalid value, because it is needed to diagnose them.
_QUOTING_RULES = ("allowed", "email")
_REPORT_COLUMNS = (
    "table_name",
    "column_name",
    "rule",
    "failure_count",
    "failure_count = 0 AS passed",
)


class CheckFailed(Exception):
    """Raised when a data quality check fails. ``report`` holds the full results, if there are any beyond the message."""

    def __init__(self, message: str, report: DataFrame | None = None) -> None:
        super().__init__(message)
        self.report = report


def require_checks_passed(report_df: DataFrame, subject: str) -> None:
    """Raise ``CheckFailed`` unless ``passed`` is true in every row of ``report_df``."""
    failures = report_df.filter("passed IS NOT TRUE").take(_MAX_FAILURES_IN_MESSAGE)
    if failures:
        raise CheckFailed(
            f"{subject} failed: {[row.asDict() for row in failures]}", report_df
        )


def missing_columns(df: DataFrame, required_cols: Iterable[str]) -> list[str]:
    """Return the required columns that are missing from the schema. The comparison is case-sensitive."""
    return [column for column in required_cols if column not in df.columns]


def require_columns(df: DataFrame, required_cols: Iterable[str], subject: str) -> None:
    """Raise ``CheckFailed`` if any required column is missing."""
    if missing_cols := missing_columns(df, required_cols):
        raise CheckFailed(f"{subject} lacks the columns {', '.join(missing_cols)}")


def any_violation_sql(rules: Iterable[RowRule]) -> str:
    """Build a SQL condition that is true when a row violates at least one rule."""
    return any_of(row_rule.broken for row_rule in rules)


def violated_rules(rules: Iterable[RowRule]) -> Column:
    """Return a column listing each row's violated rules as ``column:rule``, or null if there are none."""
    return all_matching_labels(
        {
            f"{row_rule.column}:{row_rule.rule.name}": row_rule.broken
            for row_rule in rules
        }
    )


def count_failures(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Return ``check_name`` and ``failure_count`` per failure condition, in one pass. Passing checks report 0."""
    report_rows = (
        {"check_name": quote_literal(name), "failure_count": f"count_if({condition})"}
        for name, condition in conditions.items()
    )
    return aggregate_to_rows(df, report_rows)


def find_violations(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row per input row and violated row rule: ``row_id``, ``column_name``, ``rule``, ``bad_value``."""

    def build_violation_sql(row_rule: RowRule) -> str:
        value_sql = (
            quote_identifier(row_rule.column)
            if row_rule.rule.name in _QUOTING_RULES
            else "NULL"
        )
        return f"if({row_rule.broken}, {struct_sql({**_rule_label_columns(row_rule), 'bad_value': f'string({value_sql})'})}, NULL)"

    violations_sql = f"inline(array_compact(array({', '.join(map(build_violation_sql, dataset.rules))})))"
    return df.filter(any_violation_sql(dataset.rules)).selectExpr(
        f"{quote_identifier(dataset.key)} AS row_id", violations_sql
    )


def row_rule_report(
    df: DataFrame, table_name: str, rules: Sequence[RowRule]
) -> DataFrame:
    """Return one report row per rule, computed in a single scan."""
    report_rows = (
        {
            **_rule_label_columns(row_rule),
            "failure_count": f"count_if({row_rule.broken})",
        }
        for row_rule in rules
    )
    return (
        aggregate_to_rows(df, report_rows)
        .withColumn("table_name", lit(table_name))
        .selectExpr(*_REPORT_COLUMNS)
    )


def key_report(
    tables: Mapping[str, DataFrame],
    datasets: Sequence[Dataset],
    relationships: Sequence[Relationship],
) -> DataFrame:
    """Return one report row per primary key of ``datasets`` and one per relationship."""
    report_filter = any_of(
        [
            f"rule = '{FOREIGN_KEY}'",
            *(f"dataset = {quote_literal(dataset.name)}" for dataset in datasets),
        ]
    )
    return (
        check_key_constraints(tables, datasets, relationships)
        .filter(report_filter)
        .selectExpr(*_REPORT_COLUMNS)
    )


def evaluate_rules(
    tables: Mapping[str, DataFrame],
    datasets: Sequence[Dataset],
    relationships: Sequence[Relationship] = (),
) -> DataFrame:
    """Evaluate all declared rules and keys, returning ``table_name, column_name, rule, failure_count, passed``.

    ``tables`` maps each dataset name to its DataFrame.
    """
    row_reports = [
        row_rule_report(tables[dataset.name], dataset.table, dataset.rules)
        for dataset in datasets
        if dataset.rules
    ]
    return union_all([*row_reports, key_report(tables, datasets, relationships)])


def _rule_label_columns(row_rule: RowRule) -> dict[str, str]:
    return {
        "column_name": quote_literal(row_rule.column),
        "rule": quote_literal(row_rule.rule.name),
    }
