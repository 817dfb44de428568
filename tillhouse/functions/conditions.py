"""Helpers for combining and labelling conditions.

Conditions are SQL strings. Declared rules expand into hundreds of them, and using strings sends a
whole batch to the JVM in one call instead of several calls per operator.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR. The expression is false if there are no conditions."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    cases = " ".join(
        f"WHEN {condition} THEN {quote_literal(label)}"
        for label, condition in conditions.items()
    )
    return expr(
        f"CASE {cases} ELSE {'NULL' if otherwise is None else quote_literal(otherwise)} END"
    )


def all_matching_labels(conditions: Mapping[str, str]) -> Column:
    """Return the comma-separated labels of all true conditions, in order, or null if none is true."""
    labels = "".join(
        f", if({condition}, {quote_literal(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return expr(f"nullif(concat_ws(','{labels}), '')")
