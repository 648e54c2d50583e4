"""Set equality, similarity and association rules over distinct non-null rows of ``set_id`` and ``item``.

All results are exact. Sets are never collected into arrays, so they may be of any size, and duplicate
sets are compared only once. The input is read several times and should be materialized.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.joins import join_dimension, salted_join, union_all
from martwright.operators.ordering import add_running_aggregates
from martwright.sources.scratch import materialize, materialize_measured


def group_equal_sets(members: DataFrame, item_hash: Column | None = None) -> DataFrame:
    """Return each ``set_id`` with its ``size`` and the minimum ID (``first_id``) and count (``copies``) of equal sets.

    Sets are grouped by size and an order-independent fingerprint, then verified item by item against the
    first set in their group. Sets that fail verification because of a hash collision are regrouped separately.
    """
    fingerprint = F.bit_xor(F.xxhash64("item") if item_hash is None else item_hash)
    pending = members.groupBy("set_id").agg(
        F.count("*").alias("size"), fingerprint.alias("fingerprint")
    )
    verified_batches, collisions = [], True

    while collisions:
        representatives = pending.groupBy("size", "fingerprint").agg(
            F.min("set_id").alias("first_id")
        )
        candidates = join_dimension(
            pending, representatives, ["size", "fingerprint"], "inner"
        )
        mismatches = (
            join_dimension(
                members, candidates.filter("set_id <> first_id"), "set_id", "inner"
            )
            .join(
                members.withColumnRenamed("set_id", "first_id"),
                ["first_id", "item"],
                "left_anti",
            )
            .select("set_id", F.lit(True).alias("differs"))
            .distinct()
        )
        checked, collisions = materialize_measured(
            candidates.join(mismatches, "set_id", "left"), F.count("differs")
        )
        verified_batches.append(
            checked.filter("differs IS NULL").select("set_id", "size", "first_id")
        )
        pending = checked.filter("differs").select("set_id", "size", "fingerprint")

    sets = union_all(verified_batches)
    return join_dimension(
        sets,
        sets.groupBy("first_id").agg(F.count("*").alias("copies")),
        "first_id",
        "inner",
    )


def find_similar_pairs(
    members: DataFrame, min_similarity: float, min_size: int = 1
) -> DataFrame:
    """Find all set pairs that meet a Jaccard similarity threshold: ``set_a`` < ``set_b``, ``shared``, ``combined``.

    Uses prefix and positional filtering (Xiao et al., WWW 2008). With items ordered rarest first, similar
    sets must share an item in their prefixes, so a frequent item does not pair up all the sets containing it.
    """
    threshold = _to_fraction(min_similarity)
    sets = materialize(group_equal_sets(members).filter(F.col("size") >= min_size))
    representative_members = _get_representative_members(members, sets)

    similar_pairs = (
        _find_prefix_candidates(
            representative_members.select("set_id", "size", "item"), threshold
        )
        .join(members.toDF("larger", "item"), "larger")
        .join(members.toDF("smaller", "item"), ["smaller", "item"], "left_semi")
        .groupBy("larger", "smaller", "sizes")
        .agg(F.count("*").alias("shared"))
        .withColumn("combined", F.col("sizes") - F.col("shared"))
        .filter(F.col("shared") >= _min_required_count(threshold, F.col("combined")))
        .drop("sizes")
    )
    duplicate_pairs = sets.filter("set_id = first_id AND copies > 1").selectExpr(
        "set_id AS larger", "set_id AS smaller", "size AS shared", "size AS combined"
    )
    pairs = _expand_duplicate_sets(
        _expand_duplicate_sets(
            similar_pairs.unionByName(duplicate_pairs), sets, "larger"
        ),
        sets,
        "smaller",
    )
    return pairs.filter("larger <> smaller OR larger_copy < smaller_copy").select(
        F.least("larger_copy", "smaller_copy").alias("set_a"),
        F.greatest("larger_copy", "smaller_copy").alias("set_b"),
        "shared",
        "combined",
    )


def _find_prefix_candidates(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return distinct candidate pairs (``larger``, ``smaller``) with the sum of their sizes as ``sizes``."""
    frequencies = members.groupBy("item").agg(F.count("*").alias("frequency"))
    with_frequencies = materialize(
        join_dimension(members, frequencies, "item", "inner")
    )
    size = F.col("size")
    ranked = (
        add_running_aggregates(with_frequencies, ["set_id"], ["frequency", "item"])
        .filter("frequency > 1")
        .select(
            "item", "set_id", "size", (size - F.col("position") + 1).alias("items_left")
        )
    )
    # Each item flips one bit of its set's bitmap, so Hamming distance is a lower bound on the differing item count.
    bitmaps = members.groupBy("set_id").agg(
        F.expr("bit_xor(shiftleft(1L, pmod(hash(item), 64))) AS bitmap")
    )
    # The first shared item must leave room for the required overlap, which is a larger fraction of the smaller set.
    probes = materialize(
        join_dimension(
            ranked.filter(F.col("items_left") >= _min_required_count(threshold, size)),
            bitmaps,
            "set_id",
        )
    )
    inverted_index = probes.filter(
        F.col("items_left")
        >= _min_required_count(2 * threshold / (1 + threshold), size)
    )
    posting_counts = inverted_index.groupBy("item").agg(F.count("*").alias("postings"))

    def prepare_join_side(df: DataFrame, side: str) -> DataFrame:
        renames = {
            "set_id": side,
            "size": f"{side}_size",
            "items_left": f"{side}_left",
            "bitmap": f"{side}_bitmap",
        }
        return join_dimension(
            df.withColumnsRenamed(renames), posting_counts, "item", "inner"
        )

    return (
        salted_join(
            prepare_join_side(probes, "larger"),
            prepare_join_side(inverted_index, "smaller"),
            "item",
            "smaller",
            "postings",
        )
        .withColumn("sizes", F.col("larger_size") + F.col("smaller_size"))
        .withColumn(
            "needed", _min_required_count(threshold / (1 + threshold), F.col("sizes"))
        )
        .filter(
            "larger_size > smaller_size OR (larger_size = smaller_size AND larger > smaller)"
        )
        .filter("least(larger_left, smaller_left) >= needed")
        .filter("bit_count(larger_bitmap ^ smaller_bitmap) <= sizes - 2 * needed")
        .select("larger", "smaller", "sizes")
        .distinct()
    )


def _expand_duplicate_sets(pairs: DataFrame, sets: DataFrame, side: str) -> DataFrame:
    """Repeat each pair for every copy of the set on one side, adding the copy's ID as ``<side>_copy``."""
    copies = sets.select(
        F.col("first_id").alias(side), F.col("set_id").alias(f"{side}_copy"), "copies"
    )
    counts = sets.filter("set_id = first_id").select(
        F.col("first_id").alias(side), "copies"
    )
    return salted_join(
        join_dimension(pairs, counts, side, "inner"),
        copies,
        side,
        f"{side}_copy",
        "copies",
    ).drop("copies")


def mine_association_rules(
    members: DataFrame, least_together: int, least_confidence: float
) -> DataFrame:
    """Mine rules ``item`` -> ``companion``, with co-occurrence count ``together``, ``confidence`` and ``lift``.

    A consequent that must occur in n of an item's sets still occurs in one after any n - 1 are excluded.
    Candidate generation therefore skips each item's largest sets. Those sets are then probed only for the
    few candidates that can still meet the threshold, so their item pairs are never fully enumerated.
    """
    sets, set_count = materialize_measured(group_equal_sets(members), F.count("*"))
    representative_members = _get_representative_members(members, sets).withColumn(
        "size_class", F.floor(2 * F.log2("size"))
    )
    frequent_items = _plan_frequent_items(
        representative_members, least_together, _to_fraction(least_confidence)
    )
    frequent_members = materialize(
        join_dimension(representative_members, frequent_items, "item", "inner")
    )

    consequents = frequent_members.selectExpr(
        "set_id", "size", "item AS companion", "support AS companion_support"
    )
    rule_cols = [
        "item",
        "companion",
        "support",
        "companion_support",
        "needed",
        "put_aside",
    ]
    is_searched = F.col("size_class") <= F.col("largest_searched")
    candidates = materialize(
        salted_join(
            frequent_members.filter(is_searched),
            consequents,
            "set_id",
            "companion",
            "size",
        )
        .filter("companion <> item AND companion_support >= needed")
        .groupBy(*rule_cols)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies + put_aside >= needed")
    )
    large_set_matches = (
        frequent_members.filter(~is_searched)
        .select("item", "set_id", "copies")
        .join(candidates.drop("copies"), "item")
        .join(consequents, ["set_id", "companion"], "left_semi")
    )
    confidence = F.col("together") / F.col("support")
    return (
        candidates.unionByName(large_set_matches.drop("set_id"))
        .groupBy(*rule_cols)
        .agg(F.sum("copies").alias("together"))
        .filter("together >= needed")
        .withColumns(
            {
                "confidence": confidence,
                "lift": confidence * set_count / F.col("companion_support"),
            }
        )
        .select("item", "companion", "together", "confidence", "lift")
    )


def _plan_frequent_items(
    members: DataFrame, least_together: int, least_confidence: Fraction
) -> DataFrame:
    """Compute each frequent item's ``support``, required co-occurrence count (``needed``) and sets to skip.

    Skipping only about half as many sets as allowed leaves a threshold on the searched sets that prunes most
    chance co-occurrences. Each window partition has one row per size class.
    """
    item_window = Window.partitionBy("item")
    required_count = F.greatest(
        F.lit(least_together), _min_required_count(least_confidence, F.col("support"))
    )
    is_skipped = F.col("as_large") <= F.greatest(
        F.lit(least_together - 1), F.floor(F.col("needed") / 2)
    )
    return (
        members.groupBy("item", "size_class")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("support", F.sum("copies").over(item_window))
        .withColumn(
            "as_large", F.sum("copies").over(item_window.orderBy(F.desc("size_class")))
        )
        .filter(F.col("support") >= least_together)
        .withColumn("needed", required_count)
        .groupBy("item", "support", "needed")
        .agg(
            F.zeroifnull(F.max(F.when(is_skipped, F.col("as_large")))).alias(
                "put_aside"
            ),
            F.max(F.when(~is_skipped, F.col("size_class"))).alias("largest_searched"),
        )
    )


def _get_representative_members(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the members of one representative per group of equal sets, with its ``size`` and ``copies``."""
    return join_dimension(
        members, sets.filter("set_id = first_id").drop("first_id"), "set_id", "inner"
    )


def _to_fraction(ratio: float) -> Fraction:
    if not 0 < ratio <= 1:
        raise ValueError(f"A share must be above 0 and at most 1, not {ratio}.")
    return Fraction(ratio).limit_denominator(1_000_000)


def _min_required_count(ratio: Fraction, count: Column) -> Column:
    """Compute ``ceil(ratio * count)`` using integer arithmetic."""
    return F.call_function(
        "div",
        count * ratio.numerator + (ratio.denominator - 1),
        F.lit(ratio.denominator),
    )
