from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException

from martwright.llm import queries
from martwright.llm.mixing import (
    plan_mix,
    assign_schedules_round_robin,
    build_training_order,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

SCHEDULES_SCHEMA = "source string, schedule array<double>"


def compute_redistributed_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return sizes, targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(plan_rows, input_rows):
    sizes, targets = compute_redistributed_targets(input_rows)
    by_source = defaultdict(list)
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert len(row.positions) <= 3 and all(
            0 < position <= 1 for position in row.positions
        )
        by_source[row.source].append(row)
    assert len(plan_rows) == len(input_rows)
    for source, source_rows in by_source.items():
        sampled_size = sum(row.size * len(row.positions) for row in source_rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def make_single_word_docs(**counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [(doc_id, "word", source) for doc_id, source in enumerate(sources)]


def test_job_meets_targets_on_sample(spark, data_root):
    plan_rows = queries.curriculum_mix(spark, str(data_root / "sf0.01")).collect()
    assert_meets_targets(plan_rows, read_sample_rows(data_root, "sf0.01"))
    assert all(row.taken == row.size * len(row.positions) for row in plan_rows)


def test_plan_for_edge_case_rows_is_independent_of_partitioning(spark):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    plan_df = plan_mix(docs, assign_schedules_round_robin(docs))
    assert_meets_targets(plan_df.collect(), EDGE_CASE_ROWS)
    assert_conflicting_columns_preserved(plan_df.collect(), "size", "positions")
    assert collect_sorted(plan_df) == collect_sorted(
        plan_mix(docs.repartition(5), assign_schedules_round_robin(docs))
    )


def test_positions_follow_inverse_cdf_of_schedule(spark):
    docs = make_documents_df(
        spark, make_single_word_docs(rising=4, falling=4, flat=4, late=4, unlisted=4)
    )
    schedules = [
        ("rising", [0.0, 2.0]),
        ("falling", [2.0, 0.0]),
        ("flat", [1.0]),
        ("late", [0.0, 0.0, 4.0]),
    ]
    plan_rows = plan_mix(
        docs, make_df(spark, SCHEDULES_SCHEMA, schedules), share=0.8
    ).collect()
    fractions = [1 / 8, 3 / 8, 5 / 8, 7 / 8]
    for source, expected in {
        "rising": [fraction**0.5 for fraction in fractions],
        "falling": [1 - (1 - fraction) ** 0.5 for fraction in fractions],
        "flat": fractions,
        "late": [0.5 + fraction**0.5 / 2 for fraction in fractions],
        "unlisted": [],
    }.items():
        assert sorted(
            position
            for row in plan_rows
            if row.source == source
            for position in row.positions
        ) == pytest.approx(expected)


def test_training_order_upsamples_small_source_and_follows_curriculum(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, make_single_word_docs(early=10, late=90))
    )
    ordered_df = build_training_order(
        docs,
        make_df(
            spark,
            SCHEDULES_SCHEMA,
            [("early", [1.0, 0.0, 0.0]), ("late", [0.0, 0.0, 1.0])],
        ),
    )
    rows = ordered_df.collect()
    assert ordered_df.dtypes == docs.dtypes
    assert [row.source for row in rows] == ["early"] * 30 + ["late"] * 70
    assert Counter(Counter(row.doc_id for row in rows).values()) == {3: 10, 1: 70}


@pytest.mark.parametrize("shapes", [[("a", [1.0, -1.0])], [("a", [1.0]), ("a", [2.0])]])
def test_rejects_invalid_schedules(spark, shapes):
    with pytest.raises(PySparkException, match="one schedule"):
        plan_mix(
            make_documents_df(spark, make_single_word_docs(a=1)),
            make_df(spark, SCHEDULES_SCHEMA, shapes),
        )


def test_empty_table(spark):
    docs = make_documents_df(spark, [])
    assert (
        build_training_order(docs, assign_schedules_round_robin(docs)).collect() == []
    )
