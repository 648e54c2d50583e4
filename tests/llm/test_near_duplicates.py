import random
from collections import Counter, defaultdict

import pytest

from martwright.llm import overlap_join, queries
from martwright.llm.components import find_connected_components
from martwright.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from martwright.operators import joins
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
from tests.support import make_df, sort_rows, collect_sorted

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_near_duplicates(rows, percent=80, shingle_words=5):
    shingle_sets = []
    for _, text, _ in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_words])
                for start in range(max(1, len(words) - shingle_words + 1))
            }
            - {()}
        )
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    neighbors = []
    for i, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            j for shingle in shingles for j in inverted_index[shingle] if j != i
        )
        neighbors.append(
            {
                j
                for j, n in overlaps.items()
                if 100 * n >= percent * (len(shingles) + len(shingle_sets[j]) - n)
            }
        )

    expected = []
    for i, row in enumerate(rows):
        visited = frontier = {i}
        while (
            frontier := set().union(*(neighbors[member] for member in frontier))
            - visited
        ):
            visited = visited | frontier
        component_id = min(
            (rows[member][0] for member in visited if rows[member][0] is not None),
            default=None,
        )
        expected.append((row[0], len(shingle_sets[i]), component_id, len(neighbors[i])))
    return sort_rows(expected)


def make_near_duplicate_texts(seed):
    """Build rows of varied-length edited copies near the threshold, chained overlaps, and mostly boilerplate text."""
    rng, texts = random.Random(seed), []
    for group_id, length in enumerate(
        [1, 4, 5, 6, 8, 9, 13, 14, 24, 25, 40, 60, 100, 200, 700] * 2
    ):
        for _ in range(5):
            words = random_words(f"{seed}-{group_id}", length)
            for _ in range(rng.randrange(2 + length // 35)):
                position = rng.choice([0, len(words), rng.randrange(length)])
                words[position : position + rng.randrange(2)] = random_words(
                    rng.random(), rng.randrange(2)
                )
            texts.append(" ".join(words))
    chain_words = random_words("drift", 600)
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 400, 10)]
    texts += [
        f"{random_sentence('line', 30)} {random_sentence(i, i % 8)}" for i in range(60)
    ]
    rng.shuffle(texts)
    return make_document_rows(texts)


@pytest.mark.parametrize("boundary", [None, 0, 30, 10**6])
def test_matches_brute_force_for_any_size_boundary(spark, boundary):
    rows = make_near_duplicate_texts(boundary) + EDGE_CASE_ROWS
    results = find_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows)), boundary=boundary
    ).collect()
    assert sort_rows(
        [row[name] for name in RESULT_COLUMNS] for row in results
    ) == brute_force_near_duplicates(rows)
    assert_conflicting_columns_preserved(results)


def test_large_cluster_is_split_into_cells_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(overlap_join, "CELL_SETS", 16)
    monkeypatch.setattr(joins, "PREFILTER_KEYS", 0)
    base = random_words("crowd", 40)
    rows = make_document_rows(
        " ".join([*base[: n % 40], *random_words(n, 1 + n % 5), *base[n % 40 + 1 :]])
        for n in range(200)
    )
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(percent=65, shingle_words=3)
    )
    assert collect_sorted(result_df, *RESULT_COLUMNS) == brute_force_near_duplicates(
        rows, 65, 3
    )


def test_large_cluster_needs_few_comparisons_without_link_counts(spark, monkeypatch):
    monkeypatch.setattr(overlap_join, "CELL_SETS", 8)
    original_verify = overlap_join._verify
    cell_counts = []

    def verify_spy(assignments_df, *args):
        cell_counts.append(assignments_df.selectExpr("sum(met.cells)").first()[0])
        return original_verify(assignments_df, *args)

    monkeypatch.setattr(overlap_join, "_verify", verify_spy)
    cluster_texts = [
        f"{random_sentence('crowd', 60)} {random_sentence(i, 2)}" for i in range(800)
    ]
    # Each of these is a near-duplicate of at most one document in the cluster.
    borderline_texts = [
        f"{random_sentence('crowd', 60)} {random_sentence(i, 16 + i % 2)}"
        for i in range(0, 800, 133)
    ]
    rows = make_document_rows(cluster_texts + borderline_texts)
    result_df = find_near_duplicates(make_documents_df(spark, rows), count_links=False)
    assert collect_sorted(result_df, *RESULT_COLUMNS[:3]) == [
        row[:3] for row in brute_force_near_duplicates(rows)
    ]
    assert sum(cell_counts) < 10 * len(rows)


def test_job_matches_brute_force_on_sample(spark, data_root):
    result_df = queries.near_duplicate_groups(spark, str(data_root / "sf0.01"))
    assert collect_sorted(result_df) == brute_force_near_duplicates(
        read_sample_rows(data_root, "sf0.01")
    )


def test_keeps_one_row_per_duplicate_group(spark):
    words = random_words("tie", 10)
    threshold_rows = [
        (5, " ".join(words[:8]), "a"),
        (3, " ".join(words[:9]), "b"),
        (4, " ".join(words[3:]), "a"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, threshold_rows + EDGE_CASE_ROWS)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert [row[0] for row in collect_sorted(deduplicated_df)] == [
        3,
        4,
        900,
        901,
        902,
        903,
        905,
        906,
        907,
        908,
        908,
        None,
        None,
    ]


def test_empty_table(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_size_boundary_is_at_subset_enumeration_break_even(spark):
    sets_df = make_df(
        spark,
        "size int, prefix array<bigint>",
        [(8, [1, 2, 3]), (16, [1, 2, 3]), (500, list(range(100)))],
    )
    long_postings_df = make_df(
        spark, "largest int, length bigint", [(8, 40), (16, 40), (500, 40)]
    )
    assert overlap_join.choose_size_boundary(sets_df, long_postings_df) == 16
    assert (
        overlap_join.choose_size_boundary(
            sets_df, make_df(spark, "largest int, length bigint", [(8, 2)])
        )
        == 0
    )


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 110)),
        (200, 200),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 110), 150]
    ]
    assert (
        collect_sorted(
            find_connected_components(make_df(spark, "a bigint, b bigint", edges))
        )
        == expected
    )


def test_rejects_50_percent_similarity_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=50)


def test_deduplicating_many_rows_with_same_id_and_text_is_independent_of_partitioning(
    spark,
):
    duplicates = [(1, random_sentence("twin", 20), f"source {i}") for i in range(2000)]
    docs = make_documents_df(spark, duplicates + [(None, None, None)] * 2000)
    deduplicated = collect_sorted(drop_near_duplicates(docs))
    assert len(deduplicated) == 2001 and len(set(deduplicated) & set(duplicates)) == 1
    assert collect_sorted(drop_near_duplicates(docs.repartition(7))) == deduplicated
