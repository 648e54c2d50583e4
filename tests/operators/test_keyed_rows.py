"""Test the version, ordering, change, interval and distinct count operators against plain Python results."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martwright.operators.changes import diff_snapshots, update_from
from martwright.operators.intervals import lookup_effective_period
from martwright.operators.ordering import add_running_aggregates
from martwright.operators.reach import count_distinct_holders
from martwright.operators.skew import TASK_ROWS_CONF
from martwright.operators.versions import get_latest_rows, deduplicate_by_precedence
from tests.support import make_df, sort_rows, collect_sorted, settings


@pytest.fixture(params=["250000", "2"], ids=["plain", "crowded"])
def either_plan(spark, request):
    conf = {
        TASK_ROWS_CONF: request.param,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        yield


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("distinct", [False, True])
def test_latest_rows_keep_ties_and_drop_nulls(spark, distinct):
    latest_rows = [("a", "9", "x"), ("a", "9", "x"), ("a", "9", None), ("b", "", "x")]
    dropped_rows = [
        ("a", "10", "x"),
        ("b", None, "x"),
        ("c", None, "x"),
        (None, "1", "x"),
    ]
    df = make_df(
        spark, "key string, version string, payload string", dropped_rows + latest_rows
    )
    expected = set(latest_rows) if distinct else latest_rows
    assert collect_sorted(
        get_latest_rows(df, ["key"], "version", distinct=distinct)
    ) == sort_rows(expected)


def test_deduplicate_keeps_one_row_per_key_and_preserves_nulls(spark):
    rows = [
        ("a", 1, 9),
        ("a", 2, None),
        ("b", 1, None),
        ("b", 1, -5),
        (None, None, None),
    ]
    deduplicated_df = deduplicate_by_precedence(
        make_df(spark, "key string, time int, value int", rows),
        ["key"],
        ["time", "value"],
    )
    assert collect_sorted(deduplicated_df) == [
        ("a", 2, None),
        ("b", 1, -5),
        (None, None, None),
    ]


@pytest.mark.usefixtures("either_plan")
def test_running_aggregates_follow_sort_order(spark):
    rng = random.Random(2)
    group_sizes = {
        "hot": 600,
        "single": 1,
        **{f"k{i}": rng.randrange(1, 30) for i in range(20)},
    }
    rows, expected = [], []
    for key, size in group_sizes.items():
        prior_values = []
        for step in range(size):
            value = rng.choice([None, rng.randrange(step + 5)])
            rows += [(key, step, value)] * rng.choice([1, 1, 2])
            expected.append(
                (
                    key,
                    step,
                    value,
                    step + 1,
                    size,
                    max(prior_values, default=None),
                    sum(prior_values),
                )
            )
            prior_values += [] if value is None else [value]
    shuffled_df = make_df(
        spark, "key string, step int, value int", rng.sample(rows, len(rows))
    )
    assert collect_sorted(
        add_running_aggregates(
            shuffled_df, ["key"], ["step"], F.col("value"), F.col("value")
        )
    ) == sort_rows(expected)


def test_update_overwrites_with_null_and_does_not_insert(spark):
    target_df = make_df(
        spark,
        "value int, key string",
        [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, None)],
    )
    changes_df = make_df(
        spark,
        "key string, value int",
        [("a", 7), ("b", None), ("new", 8), (None, 9), (None, 10)],
    )
    expected = [
        (3, "c", False),
        (4, None, False),
        (7, "a", True),
        (7, "a", True),
        (None, "b", True),
    ]
    assert (
        collect_sorted(update_from(target_df, changes_df, ["key"], flag="updated"))
        == expected
    )


def test_update_rejects_multiple_changes_per_key(spark):
    changes_df = make_df(spark, "key string, value int", [("a", 1), ("a", 2)])
    with pytest.raises(PySparkException, match="Several changes for key"):
        update_from(
            make_df(spark, "key string, value int", [("a", 0)]), changes_df, ["key"]
        ).collect()


def test_snapshot_diff_is_null_safe(spark):
    old_df, new_df = (
        make_df(spark, "x int", rows)
        for rows in ([(1,), (1,), (None,)], [(None,), (2,)])
    )
    assert collect_sorted(diff_snapshots(old_df, new_df)) == [
        (1, "removed"),
        (2, "added"),
        (None, "kept"),
    ]


def test_effective_period_lookup_handles_nested_reversed_and_open_periods(spark):
    rng = random.Random(4)
    days = [date(2022, 1, 1) + timedelta(offset) for offset in range(30)]
    endpoints = [*days, date.min, date.max, None]
    periods = [
        (
            rng.choice("aaabcdef"),
            rng.choice(endpoints),
            rng.choice(endpoints),
            rng.randrange(50),
        )
        for _ in range(90)
    ]
    lookups = [(key, day) for key in [*"abcdefg", None] for day in endpoints]

    expected = []
    for key, day in lookups:
        matches = [
            (first_day, value)
            for period_key, first_day, last_day, value in periods
            if period_key == key
            and None not in (first_day, day, last_day)
            and first_day <= day <= last_day
        ]
        expected += [(key, day, max(matches)[1])] if matches else []

    result_df = lookup_effective_period(
        make_df(spark, "key string, day date", lookups * 2),
        make_df(spark, "key string, first_day date, last_day date, value int", periods),
        "key",
        "value",
    )
    assert collect_sorted(result_df) == sort_rows(expected)


def test_counts_distinct_holders_per_item_and_group(spark):
    rng = random.Random(6)
    contents = {(rng.randrange(12), rng.randrange(25)) for _ in range(90)}
    contents |= {
        (box, item) for box in (0, 1) for item in range(10 + 300 * box, 700 + 200 * box)
    }
    holdings = {
        (rng.randrange(14), rng.randrange(30), rng.choice(["x", "", None]))
        for _ in range(200)
    }
    joined_rows = {
        (group, item, holder)
        for box, holder, group in holdings
        for item_box, item in contents
        if item_box == box
    }
    expected = [
        (*key, count) for key, count in Counter(row[:2] for row in joined_rows).items()
    ]

    counts_df = count_distinct_holders(
        make_df(spark, "box int, item int", contents),
        make_df(spark, "box int, holder int, kind string", holdings),
        "box",
        "holder",
    )
    assert collect_sorted(counts_df) == sort_rows(expected)
