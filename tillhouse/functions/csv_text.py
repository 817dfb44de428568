"""Parse and format CSV text stored in a column.

``spark.read.csv`` only reads paths, and ``from_csv`` parses one record without exposing its field count.
These expressions handle a whole file. All regex quantifiers are possessive, so matching takes
linear time and constant stack space regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

_NEEDS_QUOTES = r'[",\r\n]'
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED = rf'(?:"{_INSIDE_QUOTES}"?+)?+'
_BARE_CR = r"\r(?!\n|\z)"
_FIELD = rf"{_QUOTED}(?:[^,\r\n]++|{_BARE_CR})*+"
_RECORD = rf"(?=[^\r\n]|{_BARE_CR}){_FIELD}(?:,{_FIELD})*+"


def split_csv_records(text: Column) -> Column:
    """Split CSV text into its header and records, dropping the byte order mark, line endings and empty lines.

    Line breaks inside quotes are preserved, and an unclosed quote extends to the end of the text.
    """
    return regexp_extract_all(text, lit(rf"(?:\A\x{{FEFF}})?+({_RECORD})"), 1)


def parse_csv_fields(line: Column) -> Column:
    """Parse one CSV record into an array of unquoted fields."""
    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(rf",({_QUOTED}[^,]*+)"), 1
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def format_csv_record(fields: Column) -> Column:
    """Format fields as a CSV record, quoting as needed. Nulls become empty fields; the line is never empty."""

    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike(_NEEDS_QUOTES), quoted).otherwise(field)

    escaped = when(
        array_join(fields, "").rlike(_NEEDS_QUOTES), transform(fields, quote_if_needed)
    ).otherwise(fields)
    return regexp_replace(array_join(escaped, ",", ""), r"\A\z", '""')


def _unquote(field: Column) -> Column:
    quoted_content = regexp_extract(field, rf'\A"({_INSIDE_QUOTES})', 1)
    suffix = substr(field, length(quoted_content) + 3)
    unquoted = concat(replace(quoted_content, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)
