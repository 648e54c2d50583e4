from datetime import date

import pytest
from pyspark.sql import functions as F

from martwright.functions.numeric import round_to_bigint, snap_to_zero
from martwright.functions.parsing import parse_date, parse_integer
from martwright.functions.text import (
    blank_to_null,
    contains_any,
    decode,
    is_blank,
    is_not_blank,
)
from tests.support import make_df, settings


def assert_expression_results(spark, data_type, expression, expected):
    """Assert that the expression over column ``x`` maps each key of ``expected`` to its value."""
    input_df = make_df(spark, f"n int, x {data_type}", enumerate(expected))
    results = dict(input_df.select("n", expression).collect())
    assert {value: results[n] for n, value in enumerate(expected)} == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_integer_handles_valid_and_invalid_strings(spark, ansi):
    valid_cases = {
        "4": 4,
        "04": 4,
        " 4 ": 4,
        "+4.0": 4,
        "4.": 4,
        ".5": 1,
        "2.5": 3,
        "-2.5": -3,
        "2.49": 2,
        "4E1": 40,
    }
    edge_cases = {
        "9" * 38: 10**38 - 1,
        "0" * 60 + "7": 7,
        "1e37": 10**37,
        "0e99": 0,
        "1e-999999999": 0,
        "1e0001": 10,
    }
    invalid_inputs = [
        "",
        " ",
        "x",
        "4 4",
        "\t4",
        "4\n",
        "٤",
        "4d",
        "0x10",
        "NaN",
        "1e",
        ".",
        "1e38",
        "1e999999999",
        None,
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_expression_results(
            spark,
            "string",
            parse_integer("x"),
            {**valid_cases, **edge_cases, **dict.fromkeys(invalid_inputs)},
        )


def test_parse_date_handles_valid_and_invalid_strings(spark):
    valid_cases = {
        "20240229": date(2024, 2, 29),
        "00010101": date.min,
        "99991231": date.max,
        "15821010": date(1582, 10, 10),
    }
    invalid_inputs = [
        "00000000",
        "00000101",
        "20230229",
        "15000229",
        "20221301",
        "2022011",
        "202201011",
        "20220101\n",
        None,
    ]
    assert_expression_results(
        spark,
        "string",
        parse_date("x"),
        {**valid_cases, **dict.fromkeys(invalid_inputs)},
    )


def test_only_empty_or_all_space_strings_are_blank(spark):
    assert_expression_results(
        spark,
        "string",
        is_blank("x"),
        {"": True, "  ": True, "\t": False, " a": False, None: None},
    )
    assert_expression_results(
        spark,
        "string",
        is_not_blank("x"),
        {"": False, "  ": False, "\t": True, " a": True, None: False},
    )
    assert_expression_results(
        spark,
        "string",
        blank_to_null("x"),
        {"": None, "  ": None, "\t": "\t", " a ": " a ", None: None},
    )


def test_contains_any_matches_literal_substrings(spark):
    has_match = contains_any(F.col("x"), ["fel", "a%b"])
    assert_expression_results(
        spark,
        "string",
        has_match,
        {"Eiffel": True, "FEL": False, "a%b": True, "axb": False, None: None},
    )
    assert_expression_results(
        spark, "string", contains_any(F.col("x"), []), {"anything": False}
    )


def test_unknown_codes_decode_to_null(spark):
    assert_expression_results(
        spark,
        "int",
        decode(F.col("x"), {1: "one", 2: "two"}),
        {1: "one", 2: "two", 3: None, None: None},
    )


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    expected = {
        2.5: 3,
        2.49999999999: 3,
        2.4999: 2,
        -2.5: -3,
        -0.2: 0,
        1e30: None,
        float("inf"): None,
        None: None,
    }
    assert_expression_results(spark, "double", round_to_bigint(F.col("x")), expected)


def test_near_zero_values_snap_to_zero(spark):
    assert_expression_results(
        spark,
        "double",
        snap_to_zero(F.col("x")),
        {1e-9: 0.0, -1e-9: 0.0, 1e-6: 1e-6, None: None},
    )
