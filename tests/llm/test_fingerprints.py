import pytest
from pyspark.sql import functions as F

from martwright.llm.fingerprints import (
    FINGERPRINT_DIM,
    add_fingerprints,
    fingerprint,
    fingerprint_similarity,
    update_fingerprint,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_document_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_fingerprints_match_only_for_same_paragraphs_in_any_order(spark):
    texts = ["a b\nc\nc", "c\n\n a b \r\nc\n", "a b\nc", "b a\nc\nc", "a b c c"]
    fingerprints = [
        row[1]
        for row in collect_sorted(
            add_fingerprints(make_documents_df(spark, make_document_rows(texts))),
            "doc_id",
            "fingerprint",
        )
    ]
    assert fingerprints[0] == fingerprints[1]
    assert len(set(map(tuple, fingerprints))) == 4


def test_incremental_update_matches_full_recompute(spark):
    edits = [
        (
            make_paragraphs(range(50)),
            make_paragraphs([3, 7]),
            make_paragraphs([99, 4]),
            make_paragraphs([4, 99, *set(range(50)) - {3, 7}]),
        ),
        ("again\n" * 70_000, "again\n" * 69_999, None, "again"),
        (None, None, "new", "new"),
        ("old", "old", "", None),
    ]
    edits_df = make_df(
        spark, "before string, removed string, inserted string, after string", edits
    )
    updated = update_fingerprint(
        fingerprint(F.col("before")), F.col("removed"), F.col("inserted")
    )
    assert collect_sorted(edits_df.select(updated == fingerprint(F.col("after")))) == [
        (True,)
    ] * len(edits)


def test_similarity_estimates_paragraph_overlap(spark):
    pairs = [
        (
            n / 4000,
            make_paragraphs(range(4000)),
            make_paragraphs(range(4000 - n, 8000 - n)),
        )
        for n in (0, 1000, 3600)
    ]
    pairs_df = make_df(
        spark,
        "share double, a string, b string",
        [*pairs, (1.0, "", None), (1.0, "x", "x"), (0.0, "", "x")],
    )
    for overlap, estimate in pairs_df.select(
        "share",
        fingerprint_similarity(fingerprint(F.col("a")), fingerprint(F.col("b"))),
    ).collect():
        assert estimate == pytest.approx(overlap, abs=0.15 * (overlap < 1))


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_edge_case_rows(spark, rows):
    results = add_fingerprints(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert len(results) == len(rows)
    assert all(
        (row.fingerprint == [0] * FINGERPRINT_DIM) == (not (row.text or "").strip())
        for row in results
    )
    assert_conflicting_columns_preserved(results)
