"""Compare two copies of a table by checksum, without joining or sorting their rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.conditions import quote_literal, quote_identifier
from tillhouse.operators.frames import aggregate_to_rows

WHOLE_ROW = "*"


def column_checksums(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Compute a ``value_count`` and an order-independent ``checksum`` for each column and for ``WHOLE_ROW``.

    Each value is hashed with its row's ``key``, so a column's checksum detects values that changed or
    moved between keys. Swaps between rows with the same key affect only the whole-row checksum. Hashes
    are summed, which takes one scan and shuffles one row per partition.
    """

    def build_checksum_exprs(
        name: str, count_expr: str, hash_cols: Sequence[str]
    ) -> dict[str, str]:
        # xxhash64 skips nulls, so include a null indicator for each column.
        hash_args = ", ".join(
            f"{quote_identifier(column)}, {quote_identifier(column)} IS NULL"
            for column in hash_cols
        )
        checksum = f"sum(cast(xxhash64({hash_args}) AS decimal(28,0)))"
        return {
            "column_name": quote_literal(name),
            "value_count": f"count({count_expr})",
            "checksum": checksum,
        }

    column_exprs = [
        build_checksum_exprs(column, quote_identifier(column), [key, column])
        for column in columns
    ]
    return aggregate_to_rows(
        df, [*column_exprs, build_checksum_exprs(WHOLE_ROW, "1", columns)]
    )


def compare_columns(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return ``source_values``, ``stored_values`` and ``passed`` for each column of ``source`` and for whole rows.

    Columns missing from ``target`` fail with null ``stored_values``. Extra columns in ``target`` are ignored.
    """
    common_cols = [column for column in source.columns if column in target.columns]
    expected = column_checksums(source, source.columns, key).toDF(
        "column_name", "source_values", "wanted"
    )
    actual = column_checksums(target, common_cols, key).toDF(
        "column_name", "stored_values", "found"
    )
    passed_sql = "source_values <=> stored_values AND wanted <=> found AS passed"
    return expected.join(actual, "column_name", "left").selectExpr(
        "column_name", "source_values", "stored_values", passed_sql
    )
