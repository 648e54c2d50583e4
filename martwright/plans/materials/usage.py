"""Material usage metrics: where-used counts, ABC classes and frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import join_dimension
from martwright.operators.ordering import add_running_aggregates
from martwright.operators.reach import count_distinct_holders
from martwright.plans.boms.lines import (
    LINE_KEY,
    get_active_versions,
    has_material,
    in_equipment_bom,
    get_maintenance_links,
)
from martwright.plans.materials.prices import get_material_prices
from martwright.plans.rules import DEFAULT_RULES, MartRules
from martwright.sources.landing import Landing
from martwright.sources.scratch import materialize, materialize_measured
from martwright.sources.tables import append_batch, read_table

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8% and stay compact at low cardinality.
_HLL_LG_CONFIG_K = 14


def compute_where_used(landing: Landing, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Compute line, BOM and equipment counts and the installed quantity for each material on an active line."""
    bom_usage = materialize(_aggregate_usage_per_bom(landing))
    links = get_maintenance_links(landing.table("bom_links"), rules)
    equipment_counts = count_distinct_holders(
        bom_usage.select("stlnr", "idnrk"), links, "stlnr", "equnr"
    )
    return (
        _aggregate_usage_totals(bom_usage, links)
        .join(equipment_counts, "idnrk", "left")
        .select(
            "idnrk",
            "line_count",
            "bom_count",
            F.zeroifnull("reached").alias("equipment_count"),
            "installed_qty",
        )
    )


def assign_abc_classes(
    landing: Landing,
    rules: MartRules = DEFAULT_RULES,
    a_threshold: float = 0.8,
    b_threshold: float = 0.95,
) -> DataFrame:
    """Rank materials by installed value at list price and assign each to class A, B or C.

    A material is in class A if the cumulative value share of higher-ranked materials is below ``a_threshold``,
    and likewise for B. Materials without a positive value are excluded.
    """
    totals = _aggregate_usage_totals(
        _aggregate_usage_per_bom(landing),
        get_maintenance_links(landing.table("bom_links"), rules),
    )
    value = F.col("installed_qty") * F.col("list_price")
    material_values, total_value = materialize_measured(
        totals.join(get_material_prices(landing, rules), "idnrk")
        .filter(value > 0)
        .select(
            "idnrk",
            value.alias("installed_value"),
            (-value).alias("descending"),
            F.lit(0).alias("all"),
        ),
        F.sum("installed_value").cast("double"),
    )
    preceding_share = F.col("sum_before").cast("double") / F.lit(total_value)
    return add_running_aggregates(
        material_values,
        ["all"],
        ["descending", "idnrk"],
        summed=F.col("installed_value"),
    ).select(
        "idnrk",
        "installed_value",
        F.col("position").alias("value_rank"),
        preceding_share.alias("share_before"),
        F.when(preceding_share < a_threshold, "A")
        .when(preceding_share < b_threshold, "B")
        .otherwise("C")
        .alias("value_class"),
    )


def _aggregate_usage_per_bom(landing: Landing) -> DataFrame:
    """Per BOM and material, its active ``lines`` and their ``quantity``, the greatest of any tied versions."""
    return (
        get_active_versions(
            landing.table("bom_lines"), landing.table("bom_status"), ["idnrk", "menge"]
        )
        .filter(has_material())
        .groupBy(*LINE_KEY, "idnrk")
        .agg(F.zeroifnull(F.max("menge")).alias("quantity"))
        .groupBy("stlnr", "idnrk")
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("quantity"))
    )


def _aggregate_usage_totals(bom_usage: DataFrame, links: DataFrame) -> DataFrame:
    # Cast the count to a low-precision decimal so the product fits in 38 digits and Spark does not round it.
    equipment_counts = links.groupBy("stlnr").agg(
        F.count("*").cast("decimal(14,0)").alias("users")
    )
    return (
        join_dimension(bom_usage, equipment_counts, "stlnr")
        .groupBy("idnrk")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("bom_count"),
            F.sum(F.col("quantity") * F.zeroifnull("users")).alias("installed_qty"),
        )
    )


def find_frequent_materials(
    lines: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Return the materials that appear in at least ``1 / support_denominator`` of the rows that have a material.

    Counts are exact: with map-side aggregation they need only one small shuffle, regardless of skew.
    """
    counts = (
        lines.filter(has_material())
        .groupBy("idnrk")
        .agg(F.count("*").alias("approx_rows"))
    )
    counts, total_rows = materialize_measured(
        counts, F.zeroifnull(F.sum("approx_rows"))
    )
    return counts.filter(
        F.col("approx_rows") * support_denominator >= total_rows
    ).withColumn("total_rows", F.lit(total_rows).cast("bigint"))


def add_to_reach_summary(new_lines: DataFrame, table_name: str, load_id: int) -> None:
    """Append a load's row counts and BOM sketches, per material and load year, to the summary table.

    The append is idempotent per ``load_id``. Earlier loads are neither read nor rewritten.
    """
    summary = (
        new_lines.filter(in_equipment_bom() & has_material())
        .groupBy("idnrk", F.year("loaded_at").alias("load_year"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("stlnr"), _HLL_LG_CONFIG_K).alias("boms"),
        )
    )
    append_batch(summary, table_name, load_id)


def estimate_material_reach(spark: SparkSession, table_name: str) -> DataFrame:
    """Aggregate the summary table into row counts and estimated BOM counts per material, by year and for 'all'."""
    periods = F.array(F.format_string("%04d", "load_year"), F.lit("all"))
    return (
        read_table(spark, table_name)
        .withColumn("period", F.explode(periods))
        .groupBy("idnrk", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("boms")).alias("approx_boms"),
        )
    )
