"""Test that approximate jobs match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from martwright.plans.boms.queries import approx_line_value_quantiles
from martwright.plans.boms.sql import LINE_VALUES_SQL
from martwright.plans.materials.queries import approx_material_reach
from martwright.plans.materials.sql import EXACT_REACH_SQL
from martwright.plans.materials.usage import (
    add_to_reach_summary,
    estimate_material_reach,
)
from tests.support import make_landing_df, collect_sorted, run_duckdb_sql

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["sf0.1", "dirty", "empty"], indirect=True
)


@parametrize_datasets
def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    _, exact_rows = run_duckdb_sql(data_dir, LINE_VALUES_SQL)
    estimates = approx_line_value_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len({spare for spare, _ in exact_rows})
    for spare, percentile, count, estimate in estimates:
        values = sorted(value for group, value in exact_rows if group == spare)
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.001 * count + 1
        assert count == len(values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


@parametrize_datasets
def test_approx_reach_is_within_five_percent(spark, data_dir):
    exact_rows = sorted(run_duckdb_sql(data_dir, EXACT_REACH_SQL)[1])
    estimates = collect_sorted(approx_material_reach(spark, data_dir))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_rows]
    assert all(
        abs(estimate[3] - exact[3]) <= max(1, 0.05 * exact[3])
        for estimate, exact in zip(estimates, exact_rows)
    )


def test_incremental_reach_summary_merge_is_idempotent(spark, namespace):
    table = f"{namespace}.reach"
    for load_id, bom_ids in [(1, "aab"), (2, "bc"), (2, "bc")]:
        add_to_reach_summary(
            make_landing_df(
                spark, "bom_lines", [dict(stlnr=bom_id) for bom_id in bom_ids]
            ),
            table,
            load_id,
        )
    assert collect_sorted(estimate_material_reach(spark, table)) == [
        ("M", "2022", 5, 3),
        ("M", "all", 5, 3),
    ]
