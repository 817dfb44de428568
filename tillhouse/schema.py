"""Building blocks for dataset schemas: typed columns, row-level rules and foreign key relationships."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from tillhouse.functions.conditions import quote_literal, quote_identifier
from tillhouse.functions.values import TEXT, ValueType


@dataclass(frozen=True)
class Rule:
    """A named SQL condition on ``{value}``. As in a CHECK constraint, a null result passes.

    Length rules also define a ``limit`` and the ``text_type`` a database uses to enforce it.
    """

    name: str
    holds: str
    limit: int | None = None
    text_type: str | None = None


NOT_NULL = Rule("not_null", "{value} IS NOT NULL")
NOT_NEGATIVE = Rule("range", "{value} >= 0")
POSITIVE = Rule("range", "{value} > 0")
EMAIL = Rule("email", "instr({value}, '@') > 1")


def max_length(limit: int, sql_type: str = "VARCHAR") -> Rule:
    """Require at most ``limit`` code points, ignoring trailing spaces. Counting is skipped if the byte length fits."""
    condition = (
        f"octet_length({{value}}) <= {limit} OR length(rtrim({{value}})) <= {limit}"
    )
    return Rule("length", condition, limit, f"{sql_type}({limit})")


def one_of(*allowed: str) -> Rule:
    """Require an exact match with one of the allowed strings, including case and whitespace."""
    return Rule("allowed", f"{{value}} IN ({', '.join(map(quote_literal, allowed))})")


def not_before(other_column: str) -> Rule:
    """Require a value no earlier than ``other_column`` in the same row."""
    return Rule("time_order", f"{{value}} >= {quote_identifier(other_column)}")


@dataclass(frozen=True)
class RowRule:
    """A rule bound to a column."""

    column: str
    rule: Rule

    @property
    def broken(self) -> str:
        """The SQL condition that is true when a row violates the rule. It never evaluates to null."""
        return f"({self.rule.holds.replace('{value}', quote_identifier(self.column))}) IS FALSE"


@dataclass(frozen=True)
class Dataset:
    """A dataset definition whose first column is the primary key.

    ``name`` identifies the dataset in deliveries and Bronze; ``table`` identifies it in the input directory.
    ``version`` optionally names the column that orders record versions with the same key.
    """

    name: str
    table: str
    types: Mapping[str, ValueType]
    rules: tuple[RowRule, ...] = ()
    version: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def typed_columns(self) -> dict[str, ValueType]:
        """The non-string columns and their types."""
        return {
            name: value_type
            for name, value_type in self.types.items()
            if value_type is not TEXT
        }

    @property
    def precedence(self) -> list[str]:
        """The sort columns for deduplication: the version, then the other non-key columns in order as tie-breakers."""
        tie_breakers = [name for name in self.columns[1:] if name != self.version]
        return [self.version, *tie_breakers] if self.version else tie_breakers

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {value_type.sql_type}" for name, value_type in self.types.items()
        )

    @property
    def text_ddl(self) -> str:
        """The all-string DDL schema of the raw dataset, before its values are parsed."""
        return ", ".join(f"`{name}` string" for name in self.types)


def declare_dataset(
    name: str,
    columns: Mapping[str, ValueType | tuple],
    table: str | None = None,
    version: str | None = None,
) -> Dataset:
    """Declare a dataset. Each column maps to its type, or to a tuple of its type and its rules."""
    specs = {
        column: spec if isinstance(spec, tuple) else (spec,)
        for column, spec in columns.items()
    }
    types = {column: spec[0] for column, spec in specs.items()}
    rules = tuple(
        RowRule(column, rule) for column, spec in specs.items() for rule in spec[1:]
    )
    return Dataset(name, table or name, types, rules, version)


@dataclass(frozen=True)
class Relationship:
    """A foreign key from ``column`` of ``child`` to the key of ``parent``. ``name`` labels the rows that violate it."""

    name: str
    child: Dataset
    column: str
    parent: Dataset
