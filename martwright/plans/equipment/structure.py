"""The equipment hierarchy, flattened top-down for reporting.

A tree is identified by ``level1``, the first segment of its paths. This equals the root's label, unless the
label itself contains a '/'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import contains_any
from martwright.operators.hierarchy import (
    SEPARATOR,
    label_path,
    level_columns,
    split_path,
    build_root_paths,
)
from martwright.operators.joins import join_dimension
from martwright.plans.equipment.master import build_equipment_master, get_model_families
from martwright.plans.rules import DEFAULT_RULES, MartRules
from martwright.sources.landing import Landing


def build_hierarchy_paths(master: DataFrame) -> DataFrame:
    """Return one row per root-to-equipment path, with its root, depth and label path."""
    return (
        _build_equipment_chains(master)
        .withColumn("path", label_path("labels"))
        .drop("labels")
    )


def flatten_ancestor_levels(
    master: DataFrame, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Flatten each path into level columns, keeping labels intact.

    ``shifted`` flags paths where a label contains the separator, so splitting the path would misalign the levels.
    """
    labels = F.transform("labels", lambda label: F.coalesce(label, F.lit("")))
    has_separator = F.array_join("labels", "").contains(SEPARATOR)
    return (
        _build_equipment_chains(master)
        .withColumn("labels", labels)
        .select(
            "equnr",
            "root",
            "depth",
            *level_columns("labels", rules.level_count),
            has_separator.alias("shifted"),
        )
    )


def explode_path_segments(master: DataFrame) -> DataFrame:
    """Explode each distinct path into one row per segment, adding the maximum segment per label and parent."""
    paths = _get_distinct_paths(master).drop("level1")
    max_segments = paths.groupBy("label", "parent").agg(
        F.max(F.array_max(split_path("path"))).alias("greatest_piece")
    )
    return (
        join_dimension(paths, max_segments, ["label", "parent"], nulls_match=True)
        .select("*", F.posexplode(split_path("path")).alias("level_no", "piece"))
        .select(
            *paths.columns,
            (F.col("level_no") + 1).alias("piece_no"),
            "level_no",
            "piece",
            "greatest_piece",
        )
    )


def screen_trees(master: DataFrame, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Return each tree's size and screening outcome: 'kept' or the first matching exclusion reason."""
    tree_sizes = (
        _get_distinct_paths(master)
        .groupBy("level1")
        .agg(
            F.count("*").alias("nodes_in_tree"),
            F.count_distinct("equnr").alias("equipment_count"),
        )
    )
    size_outcome = F.when(
        F.col("nodes_in_tree") < rules.least_tree_size, "too_small"
    ).otherwise("kept")
    return tree_sizes.withColumn(
        "outcome", F.coalesce(_exclusion_reason(F.col("level1"), rules), size_outcome)
    )


def build_equipment_structure(
    master: DataFrame, families: DataFrame, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Build the spare-part trees with path, level columns, tree size and root model.

    A tree's name depends only on its root, so excluded roots are filtered out before the traversal.
    """
    tree_name = _extract_tree_name(label_path(F.array("label")))
    paths = _get_distinct_paths(
        master.filter(
            F.col("parent").isNotNull() | _exclusion_reason(tree_name, rules).isNull()
        )
    )
    tree_sizes = paths.groupBy("level1").agg(F.count("*").alias("nodes_in_tree"))
    root_models = (
        families.selectExpr(
            "label AS level1", "typbz AS root_model", "family AS root_family"
        )
        .filter(_exclusion_reason(F.col("level1"), rules).isNull())
        .distinct()
    )
    eligible_paths = join_dimension(
        paths,
        tree_sizes.filter(F.col("nodes_in_tree") >= rules.least_tree_size),
        "level1",
        "inner",
    )
    return (
        join_dimension(eligible_paths, root_models, "level1")
        .withColumn("levels", F.slice(split_path("path"), 2, rules.level_count))
        .select(
            "equnr",
            "parent",
            "label",
            F.col("equnr").alias("equip_limiter"),
            "path",
            *level_columns("levels", rules.level_count),
            "nodes_in_tree",
            "root_model",
            "root_family",
        )
    )


def build_structure_from_landing(
    landing: Landing, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Build the equipment structure from the landing tables without persisting the intermediate master."""
    return build_equipment_structure(
        build_equipment_master(landing, rules),
        get_model_families(landing, rules),
        rules,
    )


def aggregate_installed_base(structure: DataFrame, master: DataFrame) -> DataFrame:
    """Count distinct equipment and trees by country and root family, with country subtotals and a grand total."""
    equipment_with_country = join_dimension(
        structure.select("equnr", "level1", "root_family"),
        master.select("equnr", "landx").distinct(),
        "equnr",
    )
    grain = (
        F.when(F.grouping_id() == 0, "family")
        .when(F.grouping("landx") == 0, "country")
        .otherwise("total")
    )
    counts = equipment_with_country.rollup("landx", "root_family").agg(
        grain.alias("grain"),
        F.count_distinct("equnr").alias("equipment_count"),
        F.count_distinct("level1").alias("tree_count"),
    )
    # A rollup over empty input has no grand total row, so always union in one with zero counts.
    zero_total = structure.sparkSession.sql(
        "SELECT 'total' AS grain, 0L AS equipment_count, 0L AS tree_count"
    )
    return (
        counts.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("grain", "landx", "root_family")
        .agg(
            F.sum("equipment_count").alias("equipment_count"),
            F.sum("tree_count").alias("tree_count"),
        )
    )


def _build_equipment_chains(master: DataFrame) -> DataFrame:
    return build_root_paths(
        master.withColumnRenamed("equnr", "node")
    ).withColumnRenamed("node", "equnr")


def _get_distinct_paths(master: DataFrame) -> DataFrame:
    paths = (
        build_hierarchy_paths(master)
        .select("equnr", "parent", "label", "path")
        .distinct()
    )
    return paths.withColumn("level1", _extract_tree_name(F.col("path")))


def _extract_tree_name(path: Column) -> Column:
    return F.substr(F.substring_index(path, SEPARATOR, 2), F.lit(2))


def _exclusion_reason(tree_name: Column, rules: MartRules) -> Column:
    """Return the reason a tree with this name is excluded from the mart, or null if the name is allowed."""
    reason = F.when(~contains_any(tree_name, rules.wanted_words), "not_spare_parts")
    return reason.when(contains_any(tree_name, rules.barred_words), "barred_word")
