"""Strict parsing of strings into typed values.

Spark's casts accept values that are invalid in source files (``NaN``, ``1d``, ``2026-6``), so each
type validates the format first. Surrounding spaces are ignored. Unparseable strings become null
instead of raising an error, which lets a job count, report and route invalid values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.conditions import quote_identifier


@dataclass(frozen=True)
class ValueType:
    """A declared column type: its display name, its Spark SQL type, and the regex that input strings must match."""

    name: str
    sql_type: str
    spelling: str | None = None

    def read(self, column: str) -> Column:
        """Parse a string column as this type."""
        return F.expr(self.read_sql(quote_identifier(column)))

    def read_sql(self, expr: str) -> str:
        """Return SQL that parses the SQL expression ``expr`` as this type."""
        if self.spelling is None:
            return expr
        cast_expr = f"try_cast(trim({expr}) AS {self.sql_type})"
        if self.sql_type.startswith("decimal"):
            # The cast detects overflow from the exponent alone, so it rejects zeros such as 0e99.
            cast_expr = (
                f"coalesce({cast_expr}, if(try_cast({expr} AS double) = 0, 0, NULL))"
            )
        return rf"if({expr} RLIKE r'\A *(?:{self.spelling}) *\z', {cast_expr}, NULL)"


TEXT = ValueType("text", "string")
NUMBER = ValueType("number", "double", r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]{1,2})?")
# Rounded half away from zero to two decimal places. The absolute value must be below 10^12.
MONEY = ValueType("money", "decimal(14,2)", NUMBER.spelling)
INT = ValueType("int", "int", "[+-]?[0-9]+")
DATE = ValueType("date", "date", "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
TIMESTAMP = ValueType(
    "timestamp", "timestamp_ntz", DATE.spelling + " [0-9]{2}:[0-9]{2}:[0-9]{2}"
)
BOOLEAN = ValueType("boolean", "boolean", "(?i)true|false|t|f|yes|no|y|n|1|0")


def truncate_to_long(number: Column) -> Column:
    """Truncate toward zero: 57.9 becomes 57 and -57.9 becomes -57. Return null on 64-bit overflow."""
    return number.try_cast("bigint")
