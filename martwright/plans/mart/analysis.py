"""Mart aggregations that avoid double counting, plus diagnostics for join fan-out and excluded lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.fan_out import count_combinations, fan_out_join
from martwright.operators.joins import join_dimension
from martwright.operators.reach import count_distinct_holders
from martwright.plans.boms import lines as bom
from martwright.plans.boms.classification import build_line_classification
from martwright.plans.boms.value import compute_list_values
from martwright.plans.mart.items import (
    get_headers_in_scope,
    get_material_dimensions,
    filter_landing_to_boms,
)
from martwright.plans.materials.prices import get_material_prices
from martwright.plans.rules import DEFAULT_RULES, MartRules
from martwright.sources.landing import Landing
from martwright.sources.scratch import materialize


def measure_join_fanout(
    landing: Landing, structure: DataFrame, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Compare mart rows with BOM lines, and summed with true quantity, per equipment and BOM.

    Mart rows are counted without building the mart: a line's row count is the product of its match counts in
    each lookup, and is the same for all equipment that uses its BOM.
    """
    landing, headers = filter_landing_to_boms(
        landing, get_headers_in_scope(landing, structure, rules)
    )
    grouped_classes = build_line_classification(landing, rules).groupBy(
        F.col("objek").alias("class_key")
    )
    lines = bom.get_active_lines(
        landing.table("bom_lines"), landing.table("bom_status")
    )
    lines = join_dimension(
        lines, grouped_classes.agg(F.count("*").alias("class_rows")), "class_key"
    )
    lines = join_dimension(
        lines,
        count_combinations(get_material_dimensions(landing, rules), "idnrk"),
        "idnrk",
    )
    fanout = F.coalesce("class_rows", F.lit(1)) * F.coalesce("combinations", F.lit(1))
    per_bom = (
        lines.groupBy(*bom.LINE_KEY)
        .agg(
            F.sum(fanout).alias("rows"),
            F.sum(fanout * F.col("menge")).alias("summed"),
            F.max("menge").alias("quantity"),
        )
        .groupBy("stlnr")
        .agg(
            F.sum("rows").alias("mart_rows"),
            F.count("*").alias("line_count"),
            F.max("rows").alias("most_rows_per_line"),
            F.sum("summed").cast("decimal(23,3)").alias("summed_qty"),
            F.sum("quantity").alias("true_qty"),
        )
    )
    return join_dimension(headers, per_bom, "stlnr", "inner").select(
        "equnr", *per_bom.columns
    )


def find_excluded_lines(
    landing: Landing, structure: DataFrame, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Return each equipment BOM line excluded from the mart, with the first matching exclusion reason."""
    lines = (
        landing.table("bom_lines")
        .filter(bom.in_equipment_bom() & F.col("stlkn").isNotNull())
        .groupBy(*bom.LINE_KEY)
        .agg(
            F.count("*").alias("version_rows"),
            F.count_if(bom.is_stock_item() & F.col("stpoz").isNotNull()).alias(
                "stock_versions"
            ),
        )
    )
    status_records = bom.greatest_marks(
        bom.to_mergeable_status(landing.table("bom_status"))
    )
    line_statuses = status_records.groupBy(*bom.LINE_KEY).agg(
        F.bool_or(bom.is_active()).alias("live")
    )
    in_scope_boms = (
        get_headers_in_scope(landing, structure, rules)
        .select("stlnr", F.lit(True).alias("in_scope"))
        .distinct()
    )
    reason = (
        F.when(F.col("stock_versions") == 0, "no_stock_version")
        .when(F.col("live").isNull(), "no_status")
        .when(~F.col("live"), "not_live")
        .when(F.col("in_scope").isNull(), "out_of_scope")
    )
    return (
        join_dimension(
            lines.join(line_statuses, list(bom.LINE_KEY), "left"),
            in_scope_boms,
            "stlnr",
        )
        .select(*bom.LINE_KEY, reason.alias("reason"), "version_rows")
        .filter("reason IS NOT NULL")
    )


def aggregate_bom_recommendations(
    landing: Landing, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Count active ``lines`` with a recommendation and sum their ``quantity`` per BOM, attribute and material."""
    attributes = (
        build_line_classification(landing, rules)
        .filter("attribute IS NOT NULL")
        .groupBy(F.col("objek").alias("class_key"), "attribute")
        .agg(F.max("recommended_qty").alias("quantity"))
    )
    lines = bom.get_active_versions(
        landing.table("bom_lines"), landing.table("bom_status"), ["idnrk", "clszu"]
    )
    keyed_lines = lines.filter(bom.has_material()).withColumn(
        "class_key", bom.class_key()
    )
    return (
        join_dimension(keyed_lines, attributes, "class_key", "inner")
        .groupBy(*bom.LINE_KEY, "attribute", "idnrk")
        .agg(F.max("quantity").alias("quantity"))
        .groupBy("stlnr", "attribute", "idnrk")
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("quantity"))
    )


def compute_site_demand(
    landing: Landing, sites: DataFrame, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the recommended spare quantity and its value at list price per site and material.

    ``sites`` maps equipment to addresses. Equipment without an address is grouped under a null address.
    """
    links = bom.get_maintenance_links(landing.table("bom_links"), rules)
    installed_counts = (
        join_dimension(links, sites.select("equnr", "adrnr"), "equnr", "inner")
        .groupBy("adrnr", "stlnr")
        .count()
    )
    per_bom = (
        aggregate_bom_recommendations(landing, rules)
        .groupBy("stlnr", "idnrk")
        .agg(F.sum("quantity").alias("quantity"))
    )
    demand = (
        fan_out_join(per_bom, materialize(installed_counts), ["stlnr"])
        .groupBy("adrnr", "idnrk")
        .agg(F.sum(F.col("quantity") * F.col("count")).alias("recommended_qty"))
    )
    return join_dimension(demand, get_material_prices(landing, rules), "idnrk").select(
        *demand.columns,
        (F.col("recommended_qty") * F.col("list_price")).alias("list_value"),
    )


def aggregate_recommended_spares(
    landing: Landing, structure: DataFrame, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Sum recommended quantities by root model family, attribute and material, counting each line once per equipment."""
    families = structure.select("equnr", "root_family").distinct()
    links = bom.get_maintenance_links(landing.table("bom_links"), rules)
    landing, equipment_boms = filter_landing_to_boms(
        landing, join_dimension(links, families, "equnr", "inner")
    )
    per_bom = materialize(aggregate_bom_recommendations(landing, rules))

    group_keys = ["root_family", "attribute", "idnrk"]
    totals = (
        join_dimension(
            per_bom,
            equipment_boms.groupBy("stlnr", "root_family").count(),
            "stlnr",
            "inner",
        )
        .groupBy(*group_keys)
        .agg(
            F.sum(F.col("lines") * F.col("count")).alias("recommendations"),
            F.sum(F.col("quantity") * F.col("count")).alias("total_recommended"),
        )
    )
    equipment_counts = count_distinct_holders(
        per_bom.select("stlnr", "attribute", "idnrk"), equipment_boms, "stlnr", "equnr"
    )
    return join_dimension(
        totals, equipment_counts, group_keys, "inner", nulls_match=True
    ).select(
        *group_keys,
        "recommendations",
        F.col("reached").alias("equipment_count"),
        "total_recommended",
    )


def roll_up_subtrees(
    landing: Landing, closure: DataFrame, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Return the BOM line count and list value for each equipment node and for its whole subtree.

    Only the first alternative of each BOM is used. ``closure`` lists each descendant once per ancestor, so
    converging paths and cycles do not cause double counting.
    """
    first_alternatives = (
        compute_list_values(landing, rules)
        .groupBy("stlnr")
        .agg(
            F.min_by("line_count", "stlal").alias("lines"),
            F.min_by("list_value", "stlal").alias("value"),
        )
    )
    equipment_totals = (
        join_dimension(
            bom.get_maintenance_links(landing.table("bom_links"), rules),
            first_alternatives,
            "stlnr",
            "inner",
        )
        .groupBy(F.col("equnr").alias("descendant"))
        .agg(F.sum("lines").alias("lines"), F.sum("value").alias("value"))
    )
    is_subtree_root = F.col("distance") == 0
    return (
        join_dimension(closure, equipment_totals, "descendant")
        .groupBy(F.col("ancestor").alias("equnr"))
        .agg(
            F.zeroifnull(F.max(F.when(is_subtree_root, F.col("lines")))).alias(
                "own_lines"
            ),
            F.zeroifnull(F.max(F.when(is_subtree_root, F.col("value")))).alias(
                "own_value"
            ),
            F.count("*").alias("subtree_size"),
            F.max("distance").alias("height"),
            F.zeroifnull(F.sum("lines")).alias("subtree_lines"),
            F.zeroifnull(F.sum("value")).alias("subtree_value"),
        )
    )
