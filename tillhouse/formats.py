"""Reader and writer options for lossless round trips through text file formats."""

# RFC 4180: embedded quotes are doubled, quoted fields may span lines, and whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Write null fields explicitly, because consumers distinguish a null value from a missing key.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]xxx",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

# CSV tables set an explicit line separator, so a carriage return inside a value is never read as a line ending.
TABLE_OPTIONS = {
    "parquet": {},
    "csv": {**CSV_OPTIONS, "lineSep": "\n"},
    "json": JSON_OPTIONS,
}
