"""Column expressions for building request URLs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, replace, url_encode


def form_encode(value: Column) -> Column:
    """Form-encode a value, leaving only letters, digits and ``_.-~`` unescaped. Null becomes an empty string."""
    encoded = url_encode(coalesce(value.cast("string"), lit("")))
    # The JVM's encoder predates RFC 3986: it escapes '~' and leaves '*' unescaped.
    return replace(replace(encoded, lit("%7E"), lit("~")), lit("*"), lit("%2A"))


def request_url(endpoint: str, query_params: Mapping[str, Column]) -> Column:
    """Append the query parameters to the endpoint, preserving their order."""
    pairs = [
        concat(lit(f"{name}="), form_encode(value))
        for name, value in query_params.items()
    ]
    return concat(
        lit(endpoint + ("&" if "?" in endpoint else "?")), concat_ws("&", *pairs)
    )
