"""Tests for column expressions, checked against Python's hmac, json and number formatting."""

import json
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hireloom.functions.dates import parse_date_prefix, week_start
from hireloom.functions.numbers import format_amount, format_fixed_point, percent
from hireloom.functions.payloads import json_object
from hireloom.functions.signatures import hmac_sha256
from hireloom.functions.text import words
from hireloom.sources.tables import create_local_df
from tests.support import at, records, sign


def evaluate(spark, expression, data_type, values):
    """Evaluate the expression over a `value` column and return the results in input order."""
    input_df = create_local_df(
        spark, list(enumerate(values)), f"number int, value {data_type}"
    )
    result_df = input_df.select("number", expression.alias("result")).orderBy("number")
    return [record["result"] for record in records(result_df)]


# These are dummy secrets; the longer ones equal or exceed the SHA-256 block size.
@pytest.mark.parametrize("secret", ["short", "clé", "k" * 64, "k" * 65])
def test_hmac_matches_python(spark, secret):
    messages = [b"", b"{}", b"\xff\x00cut \xc3", b"x" * 100_000]
    digests = evaluate(
        spark, hmac_sha256(spark, F.col("value"), secret), "binary", messages
    )
    assert [f"sha256={digest}" for digest in digests] == [
        sign(m, secret) for m in messages
    ]


def test_json_object_returns_null_unless_input_is_single_valid_object(spark):
    # Every payload is intentionally invalid.
    invalid_payloads = [
        None,
        b"",
        b" ",
        b"null",
        b'"text"',
        b'[{"a": "x"}]',
        b'{"a": "x"',
        b"{'a': 'x'}",
        b'{a: "x"}',
        b'{"a": NaN}',
        b'{"a": 01}',
        b'{"a": "x",}',
        b'{"a": "x"} trailing',
        b'{"a": "x"}{"a": "y"}',
        b'{"a": "x"},{"a": "y"}',
        b'{"a": "x"}]',
        b'{"a": "x"},0]',
        b'{"a": "raw\ttab"}',
        b'{"a": "cut \xc3"}',
    ]
    assert (
        evaluate(spark, json_object("value", "a string"), "binary", invalid_payloads)
        == [None] * 19
    )


def test_json_type_mismatch_does_not_affect_other_fields(spark):
    cases = {
        ' {"a": "x"}\r\n': {"a": "x", "items": None},
        '{"A": "x", "b": {"a": "y"}}': {"a": None, "items": None},
        '{"a": 4915112345678, "items": "[{}]"}': {"a": "4915112345678", "items": None},
        '{"a": true, "items": {"q": "x"}}': {"a": "true", "items": None},
        '{"a": "", "items": [7, null, {"q": 3}]}': {
            "a": "",
            "items": [None, None, {"q": "3"}],
        },
        '{"a": "first", "a": "last"}': {"a": "last", "items": None},
    }
    parsed = json_object("value", "a string, items array<struct<q string>>")
    assert evaluate(spark, parsed, "string", cases) == list(cases.values())


@settings(max_examples=10, deadline=None, database=None)
@given(texts=st.lists(st.text(), min_size=1, max_size=50), escaped=st.booleans())
def test_arbitrary_text_round_trips_through_json(spark, texts, escaped):
    payloads = [
        json.dumps({"a": text}, ensure_ascii=escaped).encode() for text in texts
    ]
    parsed = evaluate(spark, json_object("value", "a string"), "binary", payloads)
    assert [record["a"] for record in parsed] == texts


def test_percentage_formatting_matches_python(spark):
    counts = list(range(801))
    formatted = evaluate(
        spark, format_fixed_point(percent("value", F.lit(800)), 1), "int", counts
    )
    assert formatted == [f"{count / 800 * 100:.1f}" for count in counts]
    assert formatted[50] == "6.2"


def test_format_amount_uses_plain_decimal_notation(spark):
    amounts = [
        "50000.0",
        "17.25",
        "-3.5",
        "0.000000001",
        "999999999999.999999999",
        "10000000.0",
    ]
    assert (
        evaluate(spark, format_amount("value"), "decimal(21,9)", map(Decimal, amounts))
        == amounts
    )


def test_parse_date_prefix_requires_valid_iso_date(spark):
    invalid_dates = [
        None,
        "",
        "2023-02-29",
        "2024-1-5",
        "2024",
        " 2024-01-05",
        "05/01/2024",
    ]
    dates = evaluate(
        spark,
        parse_date_prefix("value"),
        "string",
        ["2024-02-29T10:00:00Z", *invalid_dates],
    )
    assert dates == [date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_week_start_is_monday_across_year_boundary(spark):
    timestamps = [
        at("2024-12-30 00:00"),
        at("2025-01-05 23:59:59.999999"),
        at("2025-01-06 00:00"),
    ]
    week_starts = evaluate(spark, week_start("value"), "timestamp", timestamps)
    assert week_starts == [date(2024, 12, 30), date(2024, 12, 30), date(2025, 1, 6)]


def test_words_strips_html_markup(spark):
    tokens = evaluate(
        spark, words("value"), "string", ["<p>C++ &amp; Café, 4 DAYS</p>", None]
    )
    assert tokens == [["c++", "café", "4", "days"], []]
