"""Strict parsing and lossless serialization of JSON objects."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    concat,
    expr,
    from_json,
    get,
    json_object_keys,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import MapType, StringType, StructField, StructType, VariantType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_text"
_STRING_MAP_TYPE = MapType(StringType(), StringType())
_NUMERIC_TYPE_PATTERN = r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, wrap the text in an array
    followed by a sentinel holding the text's hash. The sentinel parses second only if there is no such content.
    """
    checksum = xxhash64(text).cast("string")
    wrapped = concat(
        lit("["), text, lit(f',{{"{_END_SENTINEL}":"'), checksum, lit('"}]')
    )
    sentinels = from_json(
        wrapped, f"array<struct<{_END_SENTINEL}: string>>", _STRICT_JSON_OPTIONS
    )[_END_SENTINEL]
    return F.slice(sentinels, 2, 2).eqNullSafe(array(checksum)) & text.rlike(r"\A\s*\{")


def variant_schema(names: Iterable[str]) -> StructType:
    """Build a schema of variant fields, which accept values of any JSON type."""
    return StructType([StructField(name, VariantType()) for name in names])


def parse_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse one complete JSON object with ``schema``, or return null. Structs keep a duplicate key's last value.

    ``from_json`` alone would skip a malformed field value and continue with the next field.
    """
    return when(is_json_object(text), from_json(text, schema, _STRICT_JSON_OPTIONS))


def object_keys(text: Column) -> Column:
    """Return the distinct top-level keys, or null if the text is not one complete JSON object."""
    return when(is_json_object(text), array_distinct(json_object_keys(text)))


def infer_value_types(text: Column) -> Column:
    """Return each top-level ``key`` with its last value's type (``kind``), or null for an invalid JSON object.

    The types are null, string, boolean, nested, bigint and double.
    """
    # 12 and "12" are identical once parsed as strings, so prefix every string literal with a marker first.
    marked = regexp_replace(text, _STRING_LITERAL, "\"'$1")
    entries = array(reverse(map_entries(parse_object(marked, _STRING_MAP_TYPE))))
    return transform(
        get(transform(entries, _deduplicate_by_key), 0), _extract_key_and_type
    )


def _deduplicate_by_key(entries: Column) -> Column:
    keys = entries["key"]
    deduplicated = F.filter(
        entries, lambda entry, index: array_position(keys, entry["key"]) == index + 1
    )
    return when(size(array_distinct(keys)) == size(entries), entries).otherwise(
        deduplicated
    )


def _extract_key_and_type(entry: Column) -> Column:
    value = entry["value"]
    value_type = (
        when(value.isNull(), "null")
        .when(value.startswith("'"), "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("{") | value.startswith("["), "nested")
        .when(value.contains(".") | value.try_cast("bigint").isNull(), "double")
        .otherwise("bigint")
    )
    return struct(substr(entry["key"], lit(2)).alias("key"), value_type.alias("kind"))


def json_string(value: str) -> Column:
    """Return the JSON string at a column path, or null for any other type."""
    return _cast_if_schema_matches(value, "STRING", "string")


def json_number(value: str) -> Column:
    """Return a JSON number as a double, or null for any other type, including numeric strings."""
    return _cast_if_schema_matches(value, _NUMERIC_TYPE_PATTERN, "double")


def json_numbers(value: str) -> Column:
    """Return a JSON array of only numbers and nulls as an array of doubles, or null for anything else."""
    return _cast_if_schema_matches(
        value, f"ARRAY<(VOID|{_NUMERIC_TYPE_PATTERN})>", "array<double>"
    )


def _cast_if_schema_matches(value: str, schema_pattern: str, sql_type: str) -> Column:
    return expr(
        f"if(schema_of_variant({value}) RLIKE r'^({schema_pattern})$', try_cast({value} AS {sql_type}), NULL)"
    )


def row_to_json(columns: Iterable[str]) -> Column:
    """Serialize the columns as a single-line JSON object, preserving null fields and non-ASCII text."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
