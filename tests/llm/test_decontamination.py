import random
import re

import pytest
from pyspark.sql import functions as F

from martwright.llm import decontamination, queries
from martwright.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from martwright.llm.simhash import (
    BITS,
    block_keys,
    fingerprint_of,
    compute_window_fingerprints,
)
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_document_rows,
    random_words,
    read_sample_rows,
    random_sentence,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted


def find_leaks_by_id(spark, texts, items, config=ContaminationConfig()):
    result_df = find_contamination(
        make_documents_df(spark, make_document_rows(texts)),
        make_df(spark, BENCHMARK_SCHEMA, items),
        config,
    )
    return dict(collect_sorted(result_df, "doc_id", "leaks"))


def test_detects_items_of_any_length_at_any_offset(spark):
    lengths = [7, 10, 11, 14, 15, 26, 27, 59, 150]
    cases = [(length, start) for length in lengths for start in (0, 1, 2, 3, 50)] + [
        (59, 16_350),
        (7, 40_001),
    ]
    texts = [
        f"{random_sentence(-1, start)} {random_sentence(length + 100, length)} {random_sentence(-2, start % 2)}"
        for length, start in cases
    ]
    leaks_by_id = find_leaks_by_id(
        spark,
        texts,
        [(length, random_sentence(length + 100, length)) for length in lengths],
    )
    assert leaks_by_id == {
        doc_id: [(length, 1.0, start)] for doc_id, (length, start) in enumerate(cases)
    }


@pytest.mark.parametrize(
    "rule", [ContaminationConfig(), ContaminationConfig(least_words=1)]
)
def test_detects_short_items_down_to_min_word_count(spark, rule):
    items = {
        length: " ".join(f"item{length}word{i}" for i in range(length))
        for length in range(1, 9)
    }
    cases = [(length, start) for length in items for start in range(4)] + [(5, 16_382)]
    texts = [
        f"{random_sentence(-1, start)} {items[length]} {random_sentence(-2, start % 2)}"
        for length, start in cases
    ]
    expected = [
        [(length, 1.0, start)] if length >= rule.least_words else []
        for length, start in cases
    ]
    reversed_text = " ".join(reversed(items[5].split()))
    assert find_leaks_by_id(
        spark, [*texts, reversed_text], list(items.items()), rule
    ) == dict(enumerate([*expected, []]))


def test_similarity_is_weighted_fraction_of_item_shingles(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_ENTRIES", 0)
    item = random_words("item", 54)
    preamble = random_sentence("preamble", 44)
    questions = [(10 + i, f"{preamble} {random_sentence(i, 5)}") for i in range(4)]
    texts = [
        "!! ".join(item).upper(),
        " ".join([*item[:40], "changed", *item[41:]]),
        " ".join([*item[:10], "added", *item[10:]]),
        " ".join(item[:44]),
        " ".join(item[:43]),
        " ".join(random.Random(0).sample(item, len(item))),
        preamble,
        questions[2][1],
    ]
    leaks_by_id = find_leaks_by_id(spark, texts, [(1, " ".join(item)), *questions])
    scores = [
        [leak[:2] for leak in leaks_by_id[doc_id]] for doc_id in range(len(texts))
    ]
    assert scores == [
        [(1, 1.0)],
        [(1, 45 / 50)],
        [(1, 46 / 50)],
        [(1, 40 / 50)],
        [],
        [],
        [],
        [(12, 1.0)],
    ]


def test_edge_case_documents_and_items(spark):
    leaked_text = random_sentence("twice", 50)
    benchmark = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [
            (1, leaked_text),
            (1, leaked_text),
            (None, leaked_text),
            (2, None),
            (3, ""),
            (4, "one"),
        ],
    )
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    results = find_contamination(docs, benchmark).collect()
    assert len(results) == len(EDGE_CASE_ROWS)
    assert all(
        row.leaks == ([(None, 1.0, 0), (1, 1.0, 0)] if row.text == leaked_text else [])
        for row in results
    )
    assert_conflicting_columns_preserved(results, "leaks")
    assert collect_sorted(drop_contaminated(docs, benchmark)) == collect_sorted(
        docs.filter(~F.col("text").eqNullSafe(leaked_text))
    )


def test_empty_tables(spark):
    assert find_leaks_by_id(spark, [], [(1, random_sentence(1, 20))]) == {}
    assert find_leaks_by_id(spark, [random_sentence(1, 20)], []) == {0: []}


def test_job_flags_contaminated_sample_documents(spark, data_root):
    def normalize(text):
        return " {} ".format(" ".join(re.findall(r"[^\W_]+", text.upper())))

    items = [
        (item_id, normalize(text))
        for item_id, text in read_sample_rows(
            data_root, "sf0.01", "benchmark", ("item_id", "text")
        )
    ]
    texts = [
        (doc_id, normalize(text))
        for doc_id, text, _ in read_sample_rows(data_root, "sf0.01")
    ]
    expected = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in texts
    ]
    assert any(item_ids for _, item_ids in expected)
    assert collect_sorted(
        queries.benchmark_leaks(spark, str(data_root / "sf0.01")), "doc_id", "item_ids"
    ) == sorted(expected)


def test_rolling_simhash_matches_naive_majority_vote(spark):
    words = random_words("votes", 110, vocabulary=40)
    words_df = make_df(spark, "id int, words array<string>", [(1, words)])
    hashes, doc_fingerprint = words_df.select(
        F.transform("words", lambda w: F.xxhash64(w)), fingerprint_of(F.col("words"))
    ).first()

    def naive_simhash(word_hashes):
        return sum(
            1 << bit
            for bit in range(BITS)
            if 2 * sum(word_hash >> bit & 1 for word_hash in word_hashes)
            > len(word_hashes)
        )

    expected = [
        (1, start, n, naive_simhash(hashes[start : start + n]))
        for n in (8, 96)
        for start in range(0, len(words) - n + 1, 4)
    ]
    assert collect_sorted(
        compute_window_fingerprints(words_df, "id", F.col("words"), [8, 96], 4)
    ) == sorted(expected)
    assert doc_fingerprint == naive_simhash(hashes)


def test_fingerprints_within_hamming_radius_share_block_key(spark):
    rng = random.Random(0)
    for radius in (0, 3, 5):
        fingerprints = [rng.getrandbits(BITS) for _ in range(2000)]
        pairs = [
            (fp, fp ^ sum(1 << bit for bit in rng.sample(range(BITS), radius)))
            for fp in fingerprints
        ]
        keys = (block_keys(F.col(side), F.lit(96), radius) for side in "ab")
        assert (
            make_df(spark, "a bigint, b bigint", pairs)
            .filter(~F.arrays_overlap(*keys))
            .isEmpty()
        )
