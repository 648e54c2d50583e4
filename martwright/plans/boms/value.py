"""Valuation of BOM lines at list prices."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.parsing import parse_date
from martwright.functions.text import is_blank, is_not_blank
from martwright.operators.intervals import lookup_effective_period
from martwright.operators.joins import join_dimension
from martwright.plans.boms.lines import (
    ALTERNATIVE_LINE_KEY,
    BOM_TABLES,
    LINE_KEY,
    get_latest_lines,
    get_latest_versions,
    get_active_alternatives,
)
from martwright.plans.materials.prices import (
    get_max_amounts,
    get_list_price_conditions,
    get_material_prices,
    prices_on,
    with_validity_period,
)
from martwright.plans.rules import DEFAULT_RULES, MartRules
from martwright.sources.landing import Landing
from martwright.sources.scratch import materialize


def line_value() -> Column:
    """Return a line's quantity times its list price as an exact decimal."""
    return F.col("menge") * F.col("list_price")


def get_deduplicated_active_lines(landing: Landing) -> DataFrame:
    """Each active line once per alternative. Among tied versions, the greatest material and then quantity stands."""
    return (
        get_latest_versions(landing.table("bom_lines"), ["idnrk", "menge", "erskz"])
        .groupBy(*LINE_KEY)
        .agg(
            F.max(F.struct("idnrk", "menge")).alias("version"),
            F.bool_or(is_not_blank("erskz")).alias("is_spare"),
        )
        .select(*LINE_KEY, "version.*", "is_spare")
        .join(get_active_alternatives(landing.table("bom_status")), list(LINE_KEY))
    )


def compute_list_values(
    landing: Landing, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate :func:`get_deduplicated_active_lines` by BOM alternative.

    Return the line count, the number of lines that can be valued, the total list value and the spare-part value.
    """
    return (
        join_dimension(
            get_deduplicated_active_lines(landing),
            get_material_prices(landing, rules),
            "idnrk",
        )
        .groupBy("stlnr", "stlal")
        .agg(
            F.count("*").alias("line_count"),
            F.count(line_value()).alias("valued_lines"),
            F.zeroifnull(F.sum(line_value())).alias("list_value"),
            F.zeroifnull(F.sum(F.when(F.col("is_spare"), line_value()))).alias(
                "spare_value"
            ),
        )
    )


def build_value_bridge(
    landing: Landing, baseline_date: date, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Break down the change in each BOM alternative's list value from the end of ``baseline_date`` to today.

    ``old_value + price_effect + added_value - removed_value + changed_value`` equals ``new_value`` exactly.
    The price effect comes from repricing the old lines. Added, removed and changed lines are valued at new
    prices. A line without a quantity or price is valued at 0.
    """
    new_prices = get_material_prices(landing, rules)
    old_prices = prices_on(landing, baseline_date, rules).withColumnRenamed(
        "list_price", "old_price"
    )
    old_lines = get_deduplicated_active_lines(
        landing.loaded_before(baseline_date + timedelta(days=1), *BOM_TABLES)
    )
    snapshots = old_lines.withColumn("is_old", F.lit(True)).union(
        get_deduplicated_active_lines(landing).withColumn("is_old", F.lit(False))
    )

    def snapshot_value(is_old: bool, value: Column) -> Column:
        """Return the line's value in the old or new snapshot, or null only if the line is absent from it."""
        return F.max(F.when(F.col("is_old") == is_old, F.zeroifnull(value)))

    line_values = (
        join_dimension(
            join_dimension(snapshots, new_prices, "idnrk"), old_prices, "idnrk"
        )
        .groupBy(*ALTERNATIVE_LINE_KEY)
        .agg(
            snapshot_value(True, F.col("menge") * F.col("old_price")).alias("old"),
            snapshot_value(True, line_value()).alias("repriced"),
            snapshot_value(False, line_value()).alias("new"),
        )
    )
    old = F.col("old")
    repriced = F.col("repriced")
    new = F.col("new")
    bridge_components = {
        "old_value": old,
        "price_effect": repriced - old,
        "added_value": F.when(old.isNull(), new),
        "removed_value": F.when(new.isNull(), repriced),
        "changed_value": new - repriced,
        "new_value": new,
    }
    agg_exprs = (
        F.zeroifnull(F.sum(expr)).cast("decimal(38,5)").alias(name)
        for name, expr in bridge_components.items()
    )
    return line_values.groupBy("stlnr", "stlal").agg(*agg_exprs)


def get_prices_as_of(landing: Landing, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Return each latest line with its list price as of its valid-from date and its current list price."""
    lines = materialize(
        get_latest_versions(landing.table("bom_lines"), ["idnrk", "datuv"]).withColumn(
            "day", parse_date("datuv")
        )
    )
    periods = with_validity_period(
        get_list_price_conditions(landing, rules)
    ).withColumnRenamed("matnr", "idnrk")
    amounts = get_max_amounts(landing).withColumnRenamed("kbetr", "price_then")
    historical_prices = join_dimension(
        lookup_effective_period(lines, periods, "idnrk", "knumh"), amounts, "knumh"
    )
    current_prices = get_material_prices(landing, rules).withColumnRenamed(
        "list_price", "price_now"
    )
    return join_dimension(
        join_dimension(lines, historical_prices, ["idnrk", "day"]),
        current_prices,
        "idnrk",
    ).select(*LINE_KEY, "idnrk", "datuv", "knumh", "price_then", "price_now")


def compute_value_quantiles(
    landing: Landing,
    rules: MartRules = DEFAULT_RULES,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of the latest lines' values by spare flag, with a rank error of at most 1 / ``accuracy``."""
    spare_flag = (
        F.when(F.col("erskz").isNull(), "unknown")
        .when(is_blank("erskz"), "no")
        .otherwise("yes")
    )
    priced_lines = join_dimension(
        get_latest_lines(landing.table("bom_lines")),
        get_material_prices(landing, rules),
        "idnrk",
        "inner",
    )
    line_values = materialize(
        priced_lines.select(
            spare_flag.alias("spare"), line_value().alias("value")
        ).dropna()
    )
    line_values = line_values.withColumn("rough_value", F.col("value").cast("double"))

    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = (
        line_values.groupBy("spare")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("rough_value", probabilities, accuracy).alias("at"),
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "at")).alias(
                "percentile", "rough_value"
            ),
        )
    )
    # The quantile sketch uses doubles. Join its few results back to the line values to recover the exact decimals.
    return (
        line_values.join(F.broadcast(estimates), ["spare", "rough_value"])
        .groupBy("spare", "percentile", "value_count")
        .agg(F.min("value").alias("approx_value"))
    )
