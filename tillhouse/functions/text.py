"""String normalization helpers. Only U+0020 counts as a space; other whitespace is treated as data."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    nullif,
    regexp_replace,
    translate,
    trim,
    when,
)


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z only, so the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def phone_digits(phone: Column | str, min_digits: int = 7) -> Column:
    """Return the digits of a phone number, or null if there are fewer than ``min_digits``."""
    digits = regexp_replace(phone, "[^0-9]", "")
    return when(length(digits) >= min_digits, digits)
