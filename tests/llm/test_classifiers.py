import random
import zlib

import numpy as np
import pytest

from martwright.llm import queries
from martwright.llm.boosting import BoostingParams, fit_boosted_trees
from martwright.llm.ordinal import SparseMatrix, fit_ordinal
from martwright.llm.quality import (
    FEATURE_NAMES,
    fit_quality,
    filter_by_quality,
    score_quality,
    extract_text_features,
)
from martwright.llm.toxicity import fit_toxicity, score_toxicity
from martwright.llm.training import sample_labelled_docs, sigmoid
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_document_rows,
    random_words,
    read_sample_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df, collect_sorted

EDGE_CASE_LABELS = [
    (900, 0, 0),
    (901, 0, 1),
    (903, None, None),
    (907, 1, 1),
    (907, 0, 0),
    (908, 1, 0),
]
EDGE_CASE_LABELS += [(None, 1, 1), (5, 1, 0)]


def read_sample_labels(data_root, scale):
    return read_sample_rows(data_root, scale, "labels", ("doc_id", "quality", "toxic"))


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def compute_held_out_recalls(predictions, true_labels):
    """Return the recall for classes 0 and 1 on the held-out documents."""
    held_out = [
        (predictions[doc_id], actual)
        for doc_id, actual in true_labels
        if is_held_out(doc_id)
    ]
    return [
        np.mean(
            [predicted == label for predicted, actual in held_out if actual == label]
        )
        for label in (0, 1)
    ]


def test_quality_classifier_has_high_held_out_recall(spark, data_root):
    scored_rows = queries.quality_scores(spark, str(data_root / "sf0.1")).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    true_labels = [
        (doc_id, quality)
        for doc_id, quality, _ in read_sample_labels(data_root, "sf0.1")
    ]
    low_quality_recall, high_quality_recall = compute_held_out_recalls(
        {row.doc_id: row.predicted for row in scored_rows}, true_labels
    )
    assert low_quality_recall > 0.95 and high_quality_recall > 0.99


def test_toxicity_classifier_has_high_held_out_recall(spark, data_root):
    predictions = dict(
        collect_sorted(
            queries.toxicity_grades(spark, str(data_root / "sf0.1")), "doc_id", "toxic"
        )
    )
    non_toxic_recall, toxic_recall = compute_held_out_recalls(
        predictions,
        [
            (doc_id, toxic)
            for doc_id, _, toxic in read_sample_labels(data_root, "sf0.1")
        ],
    )
    assert non_toxic_recall > 0.99 and toxic_recall > 0.9


@pytest.mark.parametrize("job", [queries.quality_scores, queries.toxicity_grades])
def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path, job):
    labels = read_sample_labels(data_root, "sf0.001")
    flipped_labels = [
        (
            (doc_id, 1 - quality, 1 - toxic)
            if is_held_out(doc_id)
            else (doc_id, quality, toxic)
        )
        for doc_id, quality, toxic in labels
    ]
    corpus_dir = write_corpus(
        tmp_path, read_sample_rows(data_root, "sf0.001")[::-1], flipped_labels
    )
    assert collect_sorted(job(spark, corpus_dir)) == collect_sorted(
        job(spark, str(data_root / "sf0.001"))
    )


def test_toxicity_model_predicts_ordinal_grades_and_severity(spark):
    rng = random.Random(0)
    grades = [rng.choice([0, 0, 1, 2, 5]) for _ in range(900)]
    # Made-up words represent insults of increasing severity.
    insults = {0: [], 1: ["grumph"], 2: ["snarlk"], 5: ["vexxor"]}
    docs_df = make_documents_df(
        spark,
        make_document_rows(
            " ".join(random_words(n, 40) + insults[grade])
            for n, grade in enumerate(grades)
        ),
    )
    model = fit_toxicity(
        docs_df,
        make_df(spark, "doc_id bigint, harm int", list(enumerate(grades[:600]))),
        grade="harm",
    )
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    held_out_rows = score_toxicity(docs_df.filter("doc_id >= 600"), model).collect()
    assert all(row.grade == grades[row.doc_id] for row in held_out_rows)
    assert all(
        row.severity == pytest.approx(grades[row.doc_id], abs=0.3)
        for row in held_out_rows
    )


def test_binary_labels_are_split_into_grades_by_insult_count(spark):
    insult_counts = [(0, 0, 0, 1, 3, 9)[n % 6] for n in range(720)]
    docs_df = make_documents_df(
        spark,
        make_document_rows(
            " ".join(random_words(n, 40) + ["grumph"] * count)
            for n, count in enumerate(insult_counts)
        ),
    )
    labels_df = make_df(
        spark,
        "doc_id bigint, toxic int",
        [(n, int(count > 0)) for n, count in enumerate(insult_counts[:600])],
    )
    held_out_df = score_toxicity(
        docs_df.filter("doc_id >= 600"),
        fit_toxicity(docs_df, labels_df, split_worst_into=3),
    )
    assert {
        (insult_counts[row.doc_id], row.grade) for row in held_out_df.collect()
    } == {(0, 0), (1, 1), (3, 2), (9, 3)}


@pytest.mark.parametrize(
    ("rows", "labels"),
    [(EDGE_CASE_ROWS, EDGE_CASE_LABELS), (EDGE_CASE_ROWS, []), ([], EDGE_CASE_LABELS)],
)
def test_classifiers_handle_edge_case_rows_and_labels(spark, rows, labels):
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    labels_df = make_df(spark, LABELS_SCHEMA, labels)
    quality_model = fit_quality(docs_df, labels_df)
    for scored_df, default_score in [
        (score_quality(docs_df, quality_model), 0.5),
        (score_toxicity(docs_df, fit_toxicity(docs_df, labels_df)), 0),
    ]:
        scored_rows = scored_df.collect()
        assert len(scored_rows) == len(rows)
        assert all(
            0 <= row.score <= 1 if labels else row.score == default_score
            for row in scored_rows
        )
        assert len({row.score for row in scored_rows if not row.text}) <= 1
        assert_conflicting_columns_preserved(scored_rows, "score")
    assert filter_by_quality(docs_df, quality_model).dtypes == docs_df.dtypes


def test_training_sample_size_is_capped(spark):
    labels_df = make_df(spark, LABELS_SCHEMA, [(doc_id, 1, 0) for doc_id in range(100)])
    assert (
        sample_labelled_docs(
            make_documents_df(spark, make_document_rows(["x"] * 100)),
            labels_df,
            "quality",
            30,
        ).count()
        == 30
    )


def test_extract_text_features_returns_expected_values():
    features = dict(
        zip(
            FEATURE_NAMES,
            extract_text_features(b"Go on.\nGo on.\nSTOP!! 7"),
            strict=True,
        )
    )
    expected = dict(
        words=6,
        distinct_word_share=4 / 6,
        words_per_line=2,
        repeated_line_share=6 / 22,
        upper_case=6 / 22,
    )
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_boosted_trees_learn_feature_interaction_and_match_reference_traversal():
    features = np.random.default_rng(0).normal(size=(4000, 3))
    labels = (features[:, 0] > 0.3) != (features[:, 1] > -0.2)
    model = fit_boosted_trees(
        features[:3000], labels[:3000], BoostingParams(trees=30, depth=3)
    )
    assert (
        np.mean((model.probabilities(features[3000:]) >= 0.5) == labels[3000:]) > 0.97
    )

    def get_leaf_value(tree, row):
        node = 0
        while node < 7:
            node = 2 * node + (
                2
                if row[model.features[tree, node]] > model.thresholds[tree, node]
                else 1
            )
        return model.leaves[tree, node - 7]

    expected_logits = [
        model.prior + sum(get_leaf_value(tree, row) for tree in range(30))
        for row in features[:50]
    ]
    assert model.probabilities(features[:50]) == pytest.approx(
        sigmoid(np.array(expected_logits))
    )


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((8000, 3)) < 0.3
    weights = [2.0, 0.0, 1.0]
    thresholds = [0.5, 1.5, 3.0]
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_ordinal(
        SparseMatrix(len(features), *np.nonzero(features), np.ones(features.sum())),
        3,
        ranks,
        lasso=0,
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.15
    )
