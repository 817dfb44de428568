"""Test column expressions against Python's standard parsers. The malformed inputs are synthetic."""

import json
import random
from datetime import date, datetime, timedelta, timezone
from urllib.parse import urlencode

import pytest
from pyspark.sql.functions import col, isnotnull, lit, sort_array, struct, transform

from tests.support import plain
from tests.support.sessions import override_spark_conf
from tests.support.tables import DST_GAP_TIMESTAMP
from tillhouse.functions import json_text, times, values
from tillhouse.functions.conditions import (
    all_matching_labels,
    first_matching_label,
    quote_literal,
    quote_identifier,
)
from tillhouse.functions.csv_text import parse_csv_fields, split_csv_records
from tillhouse.functions.urls import request_url
from tillhouse.operators.frames import literal_frame

VALUE_TEXTS = [
    *(
        None,
        "",
        " ",
        "0",
        "007",
        " +4 ",
        "-0",
        "4.5",
        "1.005",
        "-1.005",
        "1.0049",
        "1.",
        ".5",
        "12,50",
        "1 0",
        "3\n",
    ),
    *(
        "1e2",
        "1E-2",
        "1e13",
        "1e100",
        "0e99",
        "5e-99",
        "999999999999.994",
        "999999999999.995",
        "0." + "3" * 60,
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "0" * 30 + "1",
        "NaN",
        "inf",
        "1d",
        "0x1",
        "\t1",
        "٣",
        "1_0",
    ),
    *(
        "2026-06-01",
        " 2024-02-29 ",
        "2026-02-29",
        "2026-6-1",
        "0000-01-01",
        "1582-10-10",
        "2026-06-01T00:00:00",
    ),
    *(
        "2026-09-06 00:15:00",
        "2026-06-01 24:00:00",
        "2026-06-01 23:59:60",
        "2026-06-01 10:00:00.5",
        "2026-06-01 10:00",
    ),
    *("true", "FALSE", " t", "F ", "Yes", "nO", "y", "n", "on", "yeſ", "truer", "null"),
]


def evaluate(spark, inputs, column, data_type="string"):
    df = literal_frame(spark, [(value,) for value in inputs], f"text {data_type}")
    return [row[0] for row in df.select(column).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("kind", "reader"),
    [
        (values.NUMBER, plain.number),
        (values.MONEY, plain.parse_money),
        (values.INT, plain.parse_integer),
        (values.DATE, plain.parse_date),
        (values.TIMESTAMP, plain.moment),
        (values.BOOLEAN, plain.parse_boolean),
    ],
)
def test_strict_value_parsing_matches_reference_parsers(spark, kind, reader, ansi):
    with override_spark_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(spark, VALUE_TEXTS, kind.read("text"))
    assert dict(zip(VALUE_TEXTS, actual)) == {
        text: plain.parse_or_none(reader, text) for text in VALUE_TEXTS
    }


def test_truncate_to_long_rounds_toward_zero(spark):
    truncated = values.truncate_to_long(values.NUMBER.read("text"))
    assert evaluate(spark, ["57.9", "-57.9", "", "1e30"], truncated) == [
        57,
        -57,
        None,
        None,
    ]


def test_csv_parsing_matches_csv_module(spark):
    rng = random.Random(1)
    tokens = ["a", "é\U0001f600", ",", ",", '"', '"', '""', "\n", "\r\n", " ", "\\"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 14))) for _ in range(3000)]
    texts += ["﻿" + text for text in texts[:200]] + [
        'h\n"' + 'long ""field""\n' * 5000 + '",end'
    ]
    actual = evaluate(
        spark, texts, transform(split_csv_records(col("text")), parse_csv_fields)
    )
    for text, rows in zip(texts, actual):
        assert rows == plain.parse_csv_rows(text.encode()), repr(text)


def generate_malformed_json(count):
    rng = random.Random(2)
    samples = [
        1,
        -0.5,
        2**63,
        1e300,
        "12",
        'q"\\é',
        "",
        None,
        True,
        [1, "x"],
        {"a": {}},
    ]
    for _ in range(count):
        pairs = (
            f'"{rng.choice("abA")}": {json.dumps(rng.choice(samples))}'
            for _ in range(rng.randint(0, 4))
        )
        text = "{" + ", ".join(pairs) + "}"
        position = rng.randint(0, len(text))
        token = rng.choice(
            ["", "", " ", "\t", ",", '"', "'", "{}", "]", "}", "0", "\\", "NaN", ",{}"]
        )
        yield text[:position] + token + text[position + rng.randint(0, 1) :]


def test_json_parsing_accepts_only_a_single_valid_object(spark):
    texts = [
        *generate_malformed_json(4000),
        "null",
        "[{}]",
        "",
        '{"a": {"x": 1, "x": 2}, "b": "kept"}',
        '{"a": 1}]',
    ]
    parsed_df = literal_frame(
        spark, [(text,) for text in texts], "text string"
    ).withColumn(
        "record", json_text.parse_object(col("text"), json_text.variant_schema("ab"))
    )
    result_df = parsed_df.select(
        json_text.is_json_object(col("text")),
        isnotnull("record"),
        sort_array(json_text.object_keys(col("text"))),
        json_text.json_number("record.a"),
        json_text.json_string("record.b"),
    )
    for text, row in zip(texts, result_df.collect()):
        record = plain.parse_json_object(text)
        expected = False, False, None, None, None
        if record is not None:
            a, b = record.get("a"), record.get("b")
            number = float(a) if type(a) in (int, float) else None
            expected = True, True, sorted(record), number, b if type(b) is str else None
        assert tuple(row) == expected, text


def test_json_value_types_are_inferred_from_literal_syntax(spark):
    def infer_type(value):
        if type(value) is int:
            return "bigint" if -(2**63) <= value < 2**63 else "double"
        return {
            type(None): "null",
            str: "string",
            bool: "boolean",
            float: "double",
        }.get(type(value), "nested")

    texts = [
        *generate_malformed_json(2000),
        '{"a": 1.0, "b": 1e2, "": "true", "c": 1e999, "d": -9223372036854775808}',
    ]
    for text, inferred_types in zip(
        texts, evaluate(spark, texts, json_text.infer_value_types(col("text")))
    ):
        record = plain.parse_json_object(text)
        expected = (
            None
            if record is None
            else sorted((key, infer_type(value)) for key, value in record.items())
        )
        assert (inferred_types and sorted(map(tuple, inferred_types))) == expected, text


def test_url_encoding_matches_urlencode(spark):
    texts = ["31.5", " -7 ", "a~*b&c=d/+%2A", "é\U0001f600\n", "", None]
    url = request_url(
        "https://weather.example/v1", {"q": col("text"), "list": lit("a,b")}
    )
    expected = [
        f"https://weather.example/v1?{urlencode({'q': text or '', 'list': 'a,b'})}"
        for text in texts
    ]
    assert evaluate(spark, texts, url) == expected


def test_timestamp_ntz_functions_ignore_session_time_zone(spark):
    timestamp_col = col("text")
    result_col = struct(
        times.format_timestamp_seconds(timestamp_col),
        times.hour_start(timestamp_col),
        times.time_bucket(timestamp_col, 60),
        times.whole_seconds(times.hour_start(timestamp_col) - timestamp_col),
    )
    timestamps = [
        DST_GAP_TIMESTAMP + timedelta(seconds=0.9),
        datetime(1969, 12, 31, 23, 1),
    ]
    actual = evaluate(spark, timestamps, result_col, "timestamp_ntz")
    assert list(map(tuple, actual)) == [
        (
            "2026-09-06 00:15:00",
            datetime(2026, 9, 6),
            (date(2026, 9, 6) - date(1970, 1, 1)).days * 24,
            -901,
        ),
        ("1969-12-31 23:01:00", datetime(1969, 12, 31, 23), -1, -60),
    ]


def test_timestamps_are_formatted_as_utc_with_microseconds():
    utc_plus_five = datetime(2026, 1, 1, 5, tzinfo=timezone(timedelta(hours=5)))
    assert times.format_utc(utc_plus_five) == "2026-01-01T00:00:00.000000+00:00"
    with pytest.raises(ValueError, match="time zone"):
        times.format_utc(datetime(2026, 1, 1))


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="cannot start"):
        times.Period(date(2026, 6, 2), date(2026, 6, 1))


def test_quotes_are_escaped_in_identifiers_and_labels(spark):
    name, label = "odd `name`.x", "it's \\ here"
    df = literal_frame(spark, [(label,), (None,)], "text string").toDF(name)
    conditions = {
        label: f"{quote_identifier(name)} = {quote_literal(label)}",
        "second": f"{quote_identifier(name)} > ''",
    }
    actual = df.select(
        first_matching_label(conditions, "none"), all_matching_labels(conditions)
    ).collect()
    assert list(map(tuple, actual)) == [(label, f"{label},second"), ("none", None)]
