"""Tests for row-level expressions. The malformed numbers and files are synthetic."""

import re
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.functions import csv_text
from loanloom.functions.conversions import days_past_due, finite, to_amount, to_integer
from loanloom.functions.sql_text import literal
from tests import brute_force

CENT = Decimal("0.01")


def evaluate(spark, expression, texts):
    values_sql = ", ".join(f"(string({literal(text)}))" for text in texts)
    result_df = spark.sql(f"SELECT {expression} FROM VALUES {values_sql} AS t(x)")
    return [row[0] for row in result_df.collect()]


def assert_evaluates_to(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, cases))) == cases


def test_to_integer_accepts_only_sign_and_digits(spark):
    invalid = [
        "-1187.0",
        "12.7",
        "1e3",
        "",
        " ",
        "+",
        "abc",
        "2147483648",
        "\t5",
        "5\n",
        "５",
        None,
    ]
    cases = {"5": 5, " 5 ": 5, "+5": 5, "-005": -5, "-2147483648": -(2**31)}
    assert_evaluates_to(spark, to_integer("x"), cases | dict.fromkeys(invalid))


def test_to_integer_accepts_whole_floats_when_enabled(spark):
    invalid = ["12.7", "5.", ".0", "5.01", "1e3", "2147483648.0"]
    cases = {"-412.0": -412, " +7.000 ": 7, "3": 3} | dict.fromkeys(invalid)
    assert_evaluates_to(spark, to_integer("x", whole_floats=True), cases)


def test_to_amount_rounds_to_cents_half_away_from_zero(spark):
    valid = {
        "1.235": "1.24",
        "-1.235": "-1.24",
        " 7.5 ": "7.50",
        "5.": "5.00",
        ".5": "0.50",
    }
    invalid = [
        "1e5",
        "$5",
        "1,000",
        ".",
        "12345678901234567.89",
        "9999999999999999.995",
    ]
    cases = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_evaluates_to(spark, to_amount("x"), cases)


def test_conversions_match_reference_on_all_short_strings(spark):
    alphabet = " +-.,/07eEdL_\t\n\x00\x7f\N{NO-BREAK SPACE}\N{FULLWIDTH DIGIT FIVE}"
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    df = spark.createDataFrame(pa.table({"x": texts}))
    converted = (
        df.checkpoint().selectExpr("x", to_integer("x"), to_amount("x")).toArrow()
    )
    for text, integer, amount in zip(*converted.to_pydict().values()):
        is_integer = re.fullmatch(" *[+-]?[0-9]+ *", text)
        is_amount = re.fullmatch(" *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *", text)
        assert integer == (is_integer and int(text)), repr(text)
        assert amount == (
            is_amount and Decimal(text).quantize(CENT, ROUND_HALF_UP)
        ), repr(text)


@pytest.mark.parametrize(
    ("due", "paid", "expected"),
    [
        (-30, -25, 5),
        (-30, -35, 0),
        (None, -1, None),
        (-1, None, None),
        (-2, 2**31 - 1, None),
    ],
)
def test_days_past_due(spark, due, paid, expected):
    assert (
        spark.sql(f"SELECT {days_past_due(literal(due), literal(paid))}").first()[0]
        == expected
    )


def test_non_finite_values_become_null(spark):
    assert_evaluates_to(
        spark,
        finite("x"),
        {"1e308": 1e308, "NaN": None, "inf": None, "-inf": None, None: None},
    )


def test_null_markers_require_exact_match(spark):
    cases = dict.fromkeys(csv_text.NULL_MARKERS) | {
        text: text for text in ("na", " ", "NA ")
    }
    assert_evaluates_to(spark, csv_text.null_if_missing("x"), cases)


@settings(max_examples=20, deadline=None, database=None)
@given(st.lists(st.text() | st.text("'\\${}:?u0041env\n"), min_size=10, max_size=20))
def test_sql_literal_round_trips_any_string(spark, texts):
    texts = [*texts, "${spark.app.name}", "\\u0041"]
    assert evaluate(spark, "x", texts) == texts


@settings(max_examples=30, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                ["a", " ", "\\", ",", ",", "\n", "\r\n", "\r", '"', '""', '"x,\r\n"']
            ),
            max_size=9,
        ).map("".join),
        min_size=30,
        max_size=40,
    )
)
def test_csv_parsing_matches_reference_parser(spark, files):
    parse_expr = f"transform({csv_text.records('x')}, record -> {csv_text.split_fields('record')})"
    for text, records in zip(files, evaluate(spark, parse_expr, files)):
        assert (None if None in records else records) == brute_force.parse_csv(
            text
        ), repr(text)
    field_count_matches = f"{csv_text.count_fields('record')} <=> array_size({csv_text.split_fields('record')})"
    all_counts_match = (
        f"forall({csv_text.records('x')}, record -> {field_count_matches})"
    )
    assert all(evaluate(spark, all_counts_match, files))


def test_long_csv_fields_are_not_truncated(spark):
    df = spark.sql("""SELECT '1,"' || repeat('a""\n,', 200000) || '"' AS x""")
    fields = df.selectExpr(csv_text.split_fields(csv_text.extract_header("x"))).first()[
        0
    ]
    assert fields == ["1", 'a"\n,' * 200000]
