"""Helpers for comparing query results as multisets of rows."""

from __future__ import annotations

import math
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark import inheritable_thread_target

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def collect_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, including duplicates, ignoring row order and float rounding errors."""
    actual, expected = (
        collect_rows(data) if hasattr(data, "collect") else data
        for data in (actual, expected)
    )
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected)


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB with the directory's Parquet files as views, and return the column names and rows."""
    schema, rows = _run_sql_with_schema(data_dir, statement)
    return [name for name, _ in schema], rows


def _run_sql_with_schema(
    data_dir: str, statement: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Like ``run_sql``, but return each column as a (name, Spark type name) pair."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.execute(statement)
        schema = [(name, str(dtype).lower()) for name, dtype, *_ in result.description]
        return [
            (name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in schema
        ], result.fetchall()


def run_selected_queries(request, spark, data_dir: str) -> dict[object, Future]:
    """Run the ``query`` of each selected test in a module concurrently, since small jobs are latency-bound."""

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df.dtypes, collect_rows(result_df)

    selected = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    queries = dict.fromkeys(
        item.callspec.params["query"]
        for item in selected
        if "query" in item.callspec.params
    )
    with ThreadPoolExecutor(5) as pool:
        return {
            query: pool.submit(inheritable_thread_target(spark)(run_query), query)
            for query in queries
        }


def assert_matches_sql(
    future: Future, data_dir: str, statement: str, allow_empty: bool = False
) -> None:
    (schema, rows), (expected_schema, expected_rows) = (
        future.result(),
        _run_sql_with_schema(data_dir, statement),
    )
    assert schema == expected_schema
    assert expected_rows or allow_empty, "an empty result proves little"
    assert_same_rows(rows, expected_rows)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return (
        non_float_key,
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
