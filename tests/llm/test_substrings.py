import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import queries
from martwright.llm.lempel_ziv import find_duplicate_spans
from martwright.llm.substrings import remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_document_rows,
    random_words,
    read_sample_rows,
    random_sentence,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted


def windows(words, window):
    return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]


def brute_force_substring_dedup(rows, window):
    tokenized_docs = [(text or "").encode().split() for _, text, _ in rows]
    counts = Counter(
        ngram for words in tokenized_docs for ngram in windows(words, window)
    )
    for (doc_id, _, _), words in zip(rows, tokenized_docs):
        duplicate_starts = [
            i for i, ngram in enumerate(windows(words, window)) if counts[ngram] > 1
        ]
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_positions), b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def make_overlapping_texts():
    rng = random.Random(0)
    source = random_words("source", 300)
    slices = [(rng.randrange(250), length) for length in range(30, 50)]
    return [
        *(
            " ".join(
                [
                    *random_words(n, 20),
                    *source[start : start + n],
                    *random_words(-n - 1000, n % 3),
                ]
            )
            for start, n in slices
        ),
        *(
            f"{random_sentence(n, n % 50)} {random_sentence('shared', 60)}\n{random_sentence(n + 500, 40)}"
            for n in range(100, 180)
        ),
        *(
            f"{random_sentence(n, 30)} {random_sentence('short line', 25)} {random_sentence(n // 2, 10)}"
            for n in range(1000, 1080)
        ),
        *(" ".join(random_words(n, 200, vocabulary=2)) for n in range(5)),
        *(f"echo{length} " * length for length in (34, 35, 36, 500)),
        "tick tock " * 19,
        f"{random_sentence('inner', 35)} between {random_sentence('inner', 35)} {random_sentence('inner', 35).upper()}",
    ]


@pytest.mark.parametrize("window", [35, 9, 1])
def test_removal_matches_brute_force(spark, window):
    rows = make_document_rows(make_overlapping_texts()) + EDGE_CASE_ROWS
    results = remove_duplicate_substrings(
        with_conflicting_columns(make_documents_df(spark, rows)), window
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, b" ".join((r.text or "").encode().split()))
        for r in results
    ]
    assert sort_rows(actual) == sort_rows(brute_force_substring_dedup(rows, window))
    assert_conflicting_columns_preserved(results, "spans")


def test_preserves_whitespace_in_remaining_text(spark):
    cleaned_df = remove_duplicate_substrings(
        make_documents_df(
            spark, make_document_rows([" x\ty  a b\nc z\n", "a b c", "a b", None])
        ),
        window=3,
    )
    assert collect_sorted(cleaned_df, "doc_id", "text", "spans") == [
        (0, " x\ty  z\n", [(2, 5)]),
        (1, "", [(0, 3)]),
        (2, "a b", []),
        (3, None, []),
    ]


def test_job_matches_brute_force_on_sample(spark, data_root):
    expected = brute_force_substring_dedup(read_sample_rows(data_root, "sf0.01"), 35)
    result_df = queries.repeated_passages(spark, str(data_root / "sf0.01")).drop(
        "spans"
    )
    assert collect_sorted(result_df) == sort_rows(
        (*counts, hashlib.sha256(cleaned_text).hexdigest())
        for *counts, cleaned_text in expected
    )


def test_empty_table(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []


def test_finds_match_spanning_greedy_parse_boundary():
    assert find_duplicate_spans(b"a b c d e", [b"a b c", b"b c d e"], window=4) == [
        (1, 5)
    ]


token_list_strategy = st.lists(
    st.sampled_from([b"a", b"b", b"ab"]), min_size=1, max_size=14
)


@settings(max_examples=500, deadline=None, database=None)
@given(
    token_list_strategy, st.lists(token_list_strategy, max_size=4), st.integers(1, 6)
)
def test_parse_covers_exactly_the_shared_windows(block, references, window):
    reference_ngrams = {
        ngram for reference in references for ngram in windows(reference, window)
    }
    expected = {
        i + offset
        for i, ngram in enumerate(windows(block, window))
        if ngram in reference_ngrams
        for offset in range(window)
    }
    spans = find_duplicate_spans(b" ".join(block), map(b" ".join, references), window)
    assert {i for start, end in spans for i in range(start, end)} == expected
