"""Key uniqueness and referential integrity checks.

Counts are pre-aggregated per key before the shuffle, so a hot key costs one row per partition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, length, trim

from tillhouse.functions.aggregates import row_count, total
from tillhouse.functions.conditions import quote_literal, quote_identifier
from tillhouse.functions.text import lower_ascii
from tillhouse.operators.frames import aggregate_to_rows, explode_rows_sql, union_all
from tillhouse.operators.joins import flag_matched_keys, lookup_join
from tillhouse.schema import Dataset, Relationship

PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key"


class _KeyCheck(NamedTuple):
    """A check on a ``column`` of ``dataset`` that holds keys of ``owner`` (the dataset itself or its parent)."""

    rule: str
    name: str
    dataset: Dataset
    column: str
    owner: Dataset


def check_key_constraints(
    tables: Mapping[str, DataFrame],
    datasets: Sequence[Dataset],
    relationships: Sequence[Relationship],
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Check primary and foreign keys with one scan per table and a single shuffle for all of them.

    Each row is exploded into its primary and foreign key values, and all occurrences of a key are aggregated
    into one row of counts. With ``scope_cols``, keys are only compared between rows that match on those columns.

    The result has a row for the primary key of each of ``datasets`` and each parent dataset, and for each
    relationship: its ``rule``, ``check_name``, ``dataset``, ``table_name`` and ``column_name``, the table's
    ``rows``, the ``null_rows``, and the ``failure_count``. A primary key fails in every row where it is null
    or duplicated. A foreign key fails where it is not null and has no parent.
    """
    owners = {
        dataset.name: dataset
        for dataset in (*datasets, *(rel.parent for rel in relationships))
    }
    checks = [
        *(
            _KeyCheck(PRIMARY_KEY, name, dataset, dataset.key, dataset)
            for name, dataset in owners.items()
        ),
        *(
            _KeyCheck(FOREIGN_KEY, rel.name, rel.child, rel.column, rel.parent)
            for rel in relationships
        ),
    ]
    key_exprs_by_table = defaultdict(list)
    report_rows = []
    for check_idx, check in enumerate(checks):
        owner_idx = list(owners).index(check.owner.name)
        key_exprs = {
            "owner_no": str(owner_idx),
            "key": f"string({quote_identifier(check.column)})",
            "check_no": str(check_idx),
        }
        key_exprs_by_table[check.dataset.name].append(key_exprs)
        report_rows.append(
            _report_row_sql(check, f"mentions_{check_idx}", f"mentions_{owner_idx}")
        )
    keys_df = union_all(
        tables[name].selectExpr(*scope_cols, explode_rows_sql(exprs))
        for name, exprs in key_exprs_by_table.items()
    )
    count_exprs = [
        expr(f"count_if(check_no = {check_idx}) AS mentions_{check_idx}")
        for check_idx in range(len(checks))
    ]
    return aggregate_to_rows(
        keys_df.groupBy(*scope_cols, "owner_no", "key").agg(*count_exprs),
        report_rows,
        scope_cols,
    )


def _report_row_sql(
    check: _KeyCheck, count_col: str, owner_count_col: str
) -> dict[str, str]:
    """Build the SQL aggregates for a check's report row from each key's counts in the checked column and its owner."""

    def count_where_sql(condition: str) -> str:
        return f"coalesce(sum(if({condition}, {count_col}, 0)), 0)"

    failure_conditions = {
        PRIMARY_KEY: f"key IS NULL OR {count_col} > 1",
        FOREIGN_KEY: f"key IS NOT NULL AND {owner_count_col} = 0",
    }
    return {
        "rule": quote_literal(check.rule),
        "check_name": quote_literal(check.name),
        "dataset": quote_literal(check.dataset.name),
        "table_name": quote_literal(check.dataset.table),
        "column_name": quote_literal(check.column),
        "rows": count_where_sql("true"),
        "null_rows": count_where_sql("key IS NULL"),
        "failure_count": count_where_sql(failure_conditions[check.rule]),
    }


def find_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return each null or duplicated ``key_value`` with its ``row_count`` and ``distinct_rows``."""
    distinct_rows_df = df.groupBy(*df.columns).agg(row_count().alias("_copies"))
    counts_df = distinct_rows_df.groupBy(col(key).alias("key_value")).agg(
        F.sum("_copies").alias("row_count"), row_count().alias("distinct_rows")
    )
    return counts_df.filter("key_value IS NULL OR row_count > 1")


def check_grain(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with ``row_count``, ``distinct_keys`` (including null) and ``passed``, true if they are equal."""
    key_counts_df = df.groupBy(*keys).agg(row_count().alias("_rows"))
    totals_df = key_counts_df.agg(
        total("_rows").alias("row_count"), row_count().alias("distinct_keys")
    )
    return totals_df.withColumn("passed", expr("row_count = distinct_keys"))


def find_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return child rows with no matching parent, including those with a null ``foreign_key``."""
    return lookup_join(
        child_df,
        parent_df.select(col(parent_key).alias(foreign_key)).distinct(),
        foreign_key,
        "left_anti",
    )


def find_missing_parent_keys(
    tables: Mapping[str, DataFrame], relationships: Sequence[Relationship]
) -> DataFrame:
    """Return each non-null ``missing_key`` and its ``child_rows`` count per ``child_table`` and ``child_column``.

    ``near_match`` is true if the key matches a parent key when case and surrounding spaces are ignored.
    """

    def select_keys(dataset: Dataset, column: str, parent: Dataset) -> DataFrame:
        return tables[dataset.name].selectExpr(
            f"{quote_literal(dataset.table)} AS child_table",
            f"{quote_literal(column)} AS child_column",
            f"{quote_literal(parent.name)} AS parent",
            f"string({quote_identifier(column)}) AS missing_key",
        )

    child_keys_df = union_all(
        select_keys(rel.child, rel.column, rel.parent) for rel in relationships
    ).dropna()
    child_keys_df = child_keys_df.groupBy(*child_keys_df.columns).agg(
        row_count().alias("child_rows")
    )
    parents = {rel.parent.name: rel.parent for rel in relationships}.values()
    parent_keys_df = (
        union_all(select_keys(parent, parent.key, parent) for parent in parents)
        .select("parent", "missing_key")
        .distinct()
    )
    normalized_key = concat_ws(
        ":", length("parent"), "parent", lower_ascii(trim("missing_key"))
    )
    missing_df = child_keys_df.join(
        parent_keys_df, ["parent", "missing_key"], "left_anti"
    ).withColumn("loose", normalized_key)
    flagged_df = flag_matched_keys(
        missing_df,
        "loose",
        parent_keys_df.dropna().withColumn("loose", normalized_key),
        "loose",
        "near_match",
    )
    return flagged_df.select(
        "child_table", "child_column", "missing_key", "child_rows", "near_match"
    )
