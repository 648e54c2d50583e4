"""Test the set operators against brute-force pairwise comparisons."""

import random
from fractions import Fraction
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from martwright.operators.sets import (
    mine_association_rules,
    group_equal_sets,
    find_similar_pairs,
)
from martwright.sources.scratch import materialize
from tests.support import assert_same_rows, make_df, sort_rows, collect_sorted


def make_sample_sets():
    """Build sets with exact and near duplicates, an item common to most sets, and two sets far larger than a shard."""
    rng = random.Random(3)
    base_sets = [
        set(rng.sample(range(60), size)) for size in (1, 3, 6, 7, 10, 10, 20, 30)
    ]
    sets = [
        {item for item in rng.choice(base_sets) if rng.random() < 0.92}
        | {rng.choice([0, 0, 0, rng.randrange(60)])}
        for _ in range(150)
    ]
    return {
        f"s{i:03}": items
        for i, items in enumerate([*sets, set(range(700)), set(range(30, 720))])
    }


SETS = make_sample_sets()


@pytest.fixture(scope="module")
def members(spark):
    rows = [(set_id, item) for set_id, items in SETS.items() for item in items]
    return materialize(make_df(spark, "set_id string, item int", rows))


def group_identical_sets(sets):
    for set_id, items in sets.items():
        matching_ids = [other_id for other_id in sets if sets[other_id] == items]
        yield set_id, len(items), min(matching_ids), len(matching_ids)


def test_groups_equal_sets(members):
    assert collect_sorted(
        group_equal_sets(members), "set_id", "size", "first_id", "copies"
    ) == sort_rows(group_identical_sets(SETS))


def test_hash_collisions_do_not_merge_different_sets(spark):
    sets = {"a": {1, 2}, "b": {1, 3}, "c": {1, 2}, "d": {1, 3}, "e": {4, 5}}
    members_df = make_df(
        spark,
        "set_id string, item int",
        [(set_id, item) for set_id in sets for item in sets[set_id]],
    )
    groups_df = group_equal_sets(members_df, item_hash=F.lit(0))
    assert collect_sorted(
        groups_df, "set_id", "size", "first_id", "copies"
    ) == sort_rows(group_identical_sets(sets))


@pytest.mark.parametrize(("bound", "least_size"), [("0.7", 5), ("0.35", 1)])
def test_similar_pairs_match_brute_force_jaccard(members, bound, least_size):
    eligible_ids = sorted(set_id for set_id in SETS if len(SETS[set_id]) >= least_size)
    pairs = [
        (a, b, len(SETS[a] & SETS[b]), len(SETS[a] | SETS[b]))
        for a, b in combinations(eligible_ids, 2)
    ]
    expected = [pair for pair in pairs if Fraction(*pair[2:]) >= Fraction(bound)]
    assert (
        collect_sorted(find_similar_pairs(members, float(bound), least_size))
        == expected
    )


@pytest.mark.parametrize(("least_together", "confidence"), [(5, "0.5"), (3, "0.1")])
def test_association_rules_match_brute_force(members, least_together, confidence):
    set_ids_by_item = {
        item: {set_id for set_id in SETS if item in SETS[set_id]} for item in range(720)
    }
    expected = []
    for antecedent, consequent in permutations(set_ids_by_item, 2):
        pair_count = len(set_ids_by_item[antecedent] & set_ids_by_item[consequent])
        support = len(set_ids_by_item[antecedent])
        if pair_count >= least_together and Fraction(pair_count, support) >= Fraction(
            confidence
        ):
            lift = pair_count / support / (len(set_ids_by_item[consequent]) / len(SETS))
            expected.append(
                (antecedent, consequent, pair_count, pair_count / support, lift)
            )
    assert_same_rows(
        mine_association_rules(members, least_together, float(confidence)).collect(),
        expected,
    )


def test_association_rules_avoid_pair_explosion_for_large_set(spark):
    """Self-joining the large set's 60,000 frequent items would produce billions of rows."""
    items_df = spark.range(60_000).toDF("item")
    two_item_sets_df = items_df.selectExpr(
        "explode(sequence(1, 4)) AS copy", "item"
    ).selectExpr("concat(copy, '-', item div 2) AS set_id", "item")
    members_df = materialize(
        two_item_sets_df.union(items_df.selectExpr("'huge'", "item"))
    )
    rules_df = mine_association_rules(
        members_df, least_together=5, least_confidence=0.5
    )
    assert collect_sorted(
        rules_df.groupBy(F.expr("item ^ companion"), "together").count()
    ) == [(1, 5, 60_000)]
