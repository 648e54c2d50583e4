"""Recommend materials that are likely missing from a BOM, based on similar BOMs.

BOMs are clustered with several MinHash functions (Das et al., WWW 2007): two BOMs share a cluster with
probability equal to their Jaccard similarity. A BOM's candidates are the frequent materials in its clusters,
ranked by total support across those clusters. There is no pairwise comparison, so cost is linear in the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.joins import join_dimension
from martwright.operators.ordering import add_running_aggregates
from martwright.operators.skew import (
    estimate_volume,
    repartition_by_row_count,
    get_max_task_rows,
)
from martwright.plans.boms.lines import has_material, is_stock_item
from martwright.sources.scratch import materialize, materialize_measured

# Added to the cluster size when computing support, to down-weight very small clusters.
_CLUSTER_SMOOTHING = 2
_SLICE_PAIRS = 10_000


def suggest_missing_parts(
    lines: DataFrame,
    num_suggestions: int = 5,
    num_hashes: int = 8,
    min_support: float = 0.15,
) -> DataFrame:
    """Return the top ``num_suggestions`` materials for each BOM, excluding any it has ever contained.

    If a BOM's clusters yield too few candidates, fill the remaining slots with the most widely used materials.
    """
    bom_materials = lines.filter(is_stock_item() & has_material()).select(
        "stlnr", "idnrk"
    )
    row_count, is_skewed = estimate_volume(bom_materials, ["stlnr"])
    known_pairs = materialize(
        (
            bom_materials
            if is_skewed
            else repartition_by_row_count(bom_materials, row_count, ["stlnr"])
        ).distinct()
    )
    clusters = F.array(
        *(F.min(F.xxhash64(F.lit(seed), "idnrk")) for seed in range(num_hashes))
    )
    boms, (pair_count, max_bom_size) = materialize_measured(
        known_pairs.groupBy("stlnr").agg(
            F.count("*").alias("known_materials"), clusters.alias("clusters")
        ),
        F.struct(
            F.zeroifnull(F.sum("known_materials")),
            F.zeroifnull(F.max("known_materials")),
        ),
    )

    candidates, candidate_count = _get_cluster_candidates(
        known_pairs, boms, min_support
    )
    # If each BOM's candidates are guaranteed to fit in one task, scoring, filtering and ranking share one shuffle.
    fits_in_one_task = (
        max_bom_size * num_hashes <= get_max_task_rows(lines.sparkSession) * min_support
    )
    combined = candidates.unionByName(known_pairs, allowMissingColumns=True)
    scored_candidates = (
        repartition_by_row_count(
            combined,
            candidate_count + pair_count,
            ["stlnr"] if fits_in_one_task else ["stlnr", "idnrk"],
        )
        .groupBy("stlnr", "idnrk")
        .agg(
            F.max("known_materials").alias("known_materials"),
            F.sum("share").cast("double").alias("score"),
            F.bool_or(F.isnull("share")).alias("is_known"),
        )
        .filter("NOT is_known")
        .drop("is_known")
    )
    top_candidates = materialize(_select_top_k(scored_candidates, num_suggestions))
    boms_needing_fallback = boms.join(
        top_candidates.filter(F.col("rank") == num_suggestions), "stlnr", "left_anti"
    )
    fallback = (
        _get_popular_candidates(
            known_pairs, boms_needing_fallback, num_suggestions, max_bom_size
        )
        .join(known_pairs, ["stlnr", "idnrk"], "left_anti")
        .join(top_candidates, ["stlnr", "idnrk"], "left_anti")
    )
    return _select_top_k(
        top_candidates.drop("rank").unionByName(fallback), num_suggestions
    ).select("stlnr", F.col("rank").alias("suggestion_no"), "idnrk", "known_materials")


def _get_cluster_candidates(
    known_pairs: DataFrame, boms: DataFrame, min_support: float
) -> tuple[DataFrame, int]:
    """Return each BOM's candidates whose cluster support (``share``) is at least ``min_support``, and the row count.

    A cluster yields at most its mean BOM size divided by ``min_support``, regardless of its number of BOMs.
    Materials present in every BOM of a cluster cannot be missing and are excluded, so singleton clusters are skipped.
    """
    members = boms.select(
        "stlnr", "known_materials", F.explode("clusters").alias("cluster")
    )
    cluster_sizes = members.groupBy("cluster").agg(
        F.count("*").alias("cluster_size"), F.sum("known_materials").alias("pairs")
    )
    members, (cluster_material_count, max_cluster_size) = materialize_measured(
        join_dimension(
            members, cluster_sizes.filter("cluster_size > 1"), "cluster", "inner"
        ),
        F.struct(
            F.zeroifnull(F.sum("known_materials")), F.zeroifnull(F.max("cluster_size"))
        ),
    )
    clusters_by_bom = members.groupBy("stlnr").agg(
        F.collect_list(F.struct("cluster", "cluster_size", "pairs")).alias("shared")
    )

    # Co-locate each cluster's rows for better shuffle compression. Only large clusters are salted by material hash.
    num_slices = F.ceil(F.col("pairs") / _SLICE_PAIRS)
    cluster_materials = (
        join_dimension(known_pairs, clusters_by_bom, "stlnr", "inner")
        .select("idnrk", F.inline("shared"))
        .select(
            "cluster",
            F.pmod(F.xxhash64("idnrk"), num_slices).alias("slice"),
            "cluster_size",
            "idnrk",
        )
    )
    # In a skewed cluster a single material can overload a task, so pre-aggregate those rows before the shuffle.
    max_task_rows = get_max_task_rows(known_pairs.sparkSession)
    is_skewed = F.col("cluster_size") > max_task_rows
    counts = (
        repartition_by_row_count(
            cluster_materials.filter(~is_skewed),
            cluster_material_count,
            ["cluster", "slice"],
        )
        .groupBy(*cluster_materials.columns)
        .count()
    )
    if max_cluster_size > max_task_rows:
        counts = counts.union(
            cluster_materials.filter(is_skewed)
            .groupBy(*cluster_materials.columns)
            .count()
        )

    support = F.col("holders") / (F.col("cluster_size") + _CLUSTER_SMOOTHING)
    # Decimal sums are order-independent, so tied scores stay tied.
    frequent_materials, candidate_count = materialize_measured(
        counts.withColumnRenamed("count", "holders")
        .filter((support >= min_support) & (F.col("holders") < F.col("cluster_size")))
        .select(
            "cluster",
            "cluster_size",
            "idnrk",
            support.cast("decimal(7,6)").alias("share"),
        ),
        F.zeroifnull(F.sum("cluster_size")),
    )
    candidates = join_dimension(
        members, frequent_materials.drop("cluster_size"), "cluster", "inner"
    )
    return (
        candidates.select("stlnr", "known_materials", "idnrk", "share"),
        candidate_count,
    )


def _get_popular_candidates(
    known_pairs: DataFrame, boms: DataFrame, num_suggestions: int, max_bom_size: int
) -> DataFrame:
    """Return enough popular materials to give each BOM ``num_suggestions`` new ones. Scores are negative."""
    usage = materialize(
        known_pairs.groupBy("idnrk").agg(
            (-F.count("*")).alias("rarity"), F.lit(0).alias("all")
        )
    )
    ranking = add_running_aggregates(usage, ["all"], ["rarity", "idnrk"]).select(
        "position", "idnrk"
    )
    ranking = ranking.filter(F.col("position") <= max_bom_size + num_suggestions)
    positions = F.sequence(
        F.lit(1).cast("bigint"), F.col("known_materials") + num_suggestions
    )
    return join_dimension(
        boms.withColumn("position", F.explode(positions)), ranking, "position", "inner"
    ).select(
        "stlnr",
        "known_materials",
        "idnrk",
        (-F.col("position")).cast("double").alias("score"),
    )


def _select_top_k(scored_candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` materials per BOM. Spark also applies the limit before the shuffle, so skew is safe."""
    rank_window = Window.partitionBy("stlnr").orderBy(F.desc("score"), "idnrk")
    return scored_candidates.withColumn(
        "rank", F.row_number().over(rank_window)
    ).filter(F.col("rank") <= k)
