import random

import pytest

from martwright.operators.series import (
    cap_carry_forward,
    explode_periods,
    linear_fit_aggregates,
)
from tests.support import assert_same_rows, make_df, sort_rows, collect_sorted

SERIES_SCHEMA = "key string, year int, value bigint, cap bigint"


def apply_cap(df):
    return cap_carry_forward(df, ["key"], "year", "value", "cap", start=2023)


@pytest.mark.parametrize(
    ("cap", "values", "expected"),
    [
        pytest.param(10, [6, 8, 11, 14], [6, 8, 10, 10], id="crosses the cap"),
        pytest.param(10, [12, 13, 14, 15], [12, 12, 12, 12], id="already above"),
        pytest.param(10, [14, 12, 9, 7], [14, 14, 9, 7], id="falls below"),
        pytest.param(10, [4, None, None, None], [4, 10, 10, 10], id="no values"),
        pytest.param(10, [12, 9, 13], [None, 9, 10], id="no year before"),
        pytest.param(None, [4, 5, 6, 7], [4, 4, 4, 4], id="no cap"),
    ],
)
def test_caps_series_ending_in_2025(spark, cap, values, expected):
    rows = [
        ("a", year, value, cap)
        for year, value in enumerate(values, start=2026 - len(values))
    ]
    assert [
        value
        for _, value in collect_sorted(
            apply_cap(make_df(spark, SERIES_SCHEMA, rows)), "year", "value"
        )
    ] == expected


def test_cap_matches_iterative_reference_and_is_idempotent(spark):
    rng = random.Random(5)
    sample_values = [None, *range(-1, 7)]
    rows = [
        (f"k{key}", year, rng.choice(sample_values), rng.choice(sample_values))
        for key in range(400)
        for year in range(2020, 2031)
        if rng.random() < 0.9
    ]

    def is_less_than(left, right):
        return None not in (left, right) and left < right

    capped_values = {}
    for key, year, value, cap in rows:
        previous = capped_values.get((key, year - 1))
        if year >= 2023 and not is_less_than(value, cap):
            value = cap if is_less_than(previous, cap) else previous
        capped_values[key, year] = value
    expected = sort_rows(
        (key, year, capped_values[key, year], cap) for key, year, _, cap in rows
    )

    capped_df = apply_cap(
        make_df(spark, SERIES_SCHEMA, rng.sample(rows, len(rows))).repartition(3)
    )
    assert collect_sorted(capped_df) == expected
    assert collect_sorted(apply_cap(capped_df)) == expected


def test_linear_fit_requires_two_distinct_periods_with_values(spark):
    rows = [
        ("line", 1, 3),
        ("line", 3, 7),
        ("line", 9, None),
        ("line", None, 5),
        ("point", 1, 1),
        ("point", 1, 9),
    ]
    fits_df = (
        make_df(spark, "key string, x int, y int", [*rows, ("none", 1, None)])
        .groupBy("key")
        .agg(*linear_fit_aggregates("y", "x"))
    )
    expected = [
        ("line", 2, 1, 3, 2.0, 1.0),
        ("point", 2, 1, 1, None, None),
        ("none", 0, None, None, None, None),
    ]
    assert_same_rows(fits_df.collect(), expected)


def test_explode_periods_returns_one_row_per_period(spark):
    assert collect_sorted(spark.range(1).select(explode_periods(range(3, 6)))) == [
        (3,),
        (4,),
        (5,),
    ]
    assert collect_sorted(spark.range(1).select(explode_periods(range(3, 3)))) == []
