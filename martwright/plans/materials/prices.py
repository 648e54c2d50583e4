"""Material list prices and valuations.

A price consists of a condition record (A909), which defines its scope and validity period, and its amounts (KONP).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.parsing import parse_date
from martwright.functions.text import all_not_null
from martwright.operators.fan_out import build_combined_lookup
from martwright.operators.joins import join_dimension, union_all
from martwright.operators.ordering import add_running_aggregates
from martwright.operators.versions import deduplicate_by_precedence
from martwright.plans.rules import DEFAULT_RULES, OPEN_END_DATE, MartRules
from martwright.sources.landing import Landing

VALUATION_COLUMNS = ("laepr", "bwkey", "lplpr", "stprs", "verpr", "vprsv", "zplp1")


def get_list_price_conditions(
    landing: Landing, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Return the current and historical list-price conditions for the mart's sales organization."""
    return (
        landing.source("A909")
        .filter(
            (F.col("vkorg") == rules.sales_organization)
            & (F.col("kschl") == rules.price_type)
        )
        .select("matnr", "knumh", "datab", "datbi", "kschl", "vkorg")
    )


def get_general_amounts(landing: Landing) -> DataFrame:
    """Return the condition amounts that apply to all customers."""
    return (
        landing.source("KONP")
        .filter(F.col("kunnr") == "")
        .select("knumh", "kbetr", "kunnr")
    )


def get_max_amounts(landing: Landing) -> DataFrame:
    """Return the maximum general amount for each condition."""
    return (
        get_general_amounts(landing).groupBy("knumh").agg(F.max("kbetr").alias("kbetr"))
    )


def with_validity_period(conditions: DataFrame) -> DataFrame:
    """Parse the validity dates into ``first_day`` and ``last_day``. Invalid dates become null."""
    return conditions.withColumns(
        {"first_day": parse_date("datab"), "last_day": parse_date("datbi")}
    )


def get_list_prices(landing: Landing, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Return the open-ended list-price conditions, left-joined to their general amounts."""
    conditions = (
        get_list_price_conditions(landing, rules)
        .filter(F.col("datbi") == OPEN_END_DATE)
        .drop("datbi")
        .distinct()
    )
    return join_dimension(
        conditions, get_general_amounts(landing).distinct(), "knumh"
    ).select(*conditions.columns, "kbetr", "kunnr")


def get_material_prices(
    landing: Landing, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Return the highest current ``list_price`` per material, keyed by ``idnrk`` to match the BOM lines."""
    current_conditions = get_list_price_conditions(landing, rules).filter(
        F.col("datbi") == OPEN_END_DATE
    )
    prices = join_dimension(
        current_conditions, get_max_amounts(landing), "knumh", "inner"
    )
    return prices.groupBy(F.col("matnr").alias("idnrk")).agg(
        F.max("kbetr").alias("list_price")
    )


def prices_on(
    landing: Landing, as_of_date: date, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Like :func:`get_material_prices`, but use the latest-starting condition that is valid on ``as_of_date``."""
    is_effective = F.lit(as_of_date).between(F.col("first_day"), F.col("last_day"))
    latest_conditions = deduplicate_by_precedence(
        with_validity_period(get_list_price_conditions(landing, rules)).filter(
            is_effective
        ),
        ["matnr"],
        ["first_day", "knumh"],
    )
    prices = join_dimension(
        latest_conditions, get_max_amounts(landing), "knumh", "inner"
    )
    return prices.selectExpr("matnr AS idnrk", "kbetr AS list_price")


def get_plant_valuations(
    landing: Landing, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Return each material's total-stock valuations in the mart's plants, including duplicates."""
    return (
        landing.source("MBEW")
        .filter((F.col("bwtar") == "") & F.col("bwkey").isin(list(rules.plants)))
        .select("matnr", *VALUATION_COLUMNS)
    )


def get_status_dates(landing: Landing) -> DataFrame:
    """Return the effective date of each material's sales status, including duplicates."""
    return landing.source("MARA").select("matnr", "mstdv")


def get_valuations_with_status_dates(
    landing: Landing, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Return every combination of a material's plant valuations and sales status dates. Either side may be null."""
    lookups = [get_plant_valuations(landing, rules), get_status_dates(landing)]
    return (
        union_all(df.select("matnr") for df in lookups)
        .distinct()
        .transform(build_combined_lookup(lookups, "matnr"))
    )


def find_price_changes(
    landing: Landing, rules: MartRules = DEFAULT_RULES, suspect_factor: int = 10
) -> DataFrame:
    """Return list-price changes by material and day, flagging ratios of ``suspect_factor`` or more as ``suspect``.

    Conditions without a valid period never took effect and are excluded. A change to or from zero is always suspect.
    Conditions starting on the same day are reduced to their maximum general amount, so the window has one row per day.
    """
    conditions = with_validity_period(get_list_price_conditions(landing, rules)).filter(
        "matnr IS NOT NULL AND first_day <= last_day"
    )
    old_price = F.col("old_price")
    new_price = F.col("new_price")
    return (
        join_dimension(conditions, get_max_amounts(landing), "knumh", "inner")
        .groupBy("matnr", "first_day")
        .agg(F.max("kbetr").alias("new_price"))
        .withColumn(
            "old_price",
            F.lag(new_price).over(Window.partitionBy("matnr").orderBy("first_day")),
        )
        .filter(old_price != new_price)
        .select("matnr", "first_day", old_price, new_price)
        .withColumn(
            "suspect",
            F.greatest(old_price, new_price)
            >= F.least(old_price, new_price) * suspect_factor,
        )
    )


def compute_margins(landing: Landing, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Compute list-price margins per material and plant. Price control selects standard or moving average cost."""
    cost = F.when(F.col("vprsv") == "S", F.col("stprs")).when(
        F.col("vprsv") == "V", F.col("verpr")
    )
    costs = (
        get_plant_valuations(landing, rules)
        .groupBy("matnr", "bwkey")
        .agg(F.max(F.when(cost > 0, cost)).alias("unit_cost"))
    )
    price = F.col("list_price")
    unit_cost = F.col("unit_cost")
    status = (
        F.when(price.isNull(), "no_price")
        .when(unit_cost.isNull(), "no_cost")
        .when(price < unit_cost, "below_cost")
        .otherwise("ok")
    )
    costs_with_prices = join_dimension(
        costs,
        get_material_prices(landing, rules).withColumnRenamed("idnrk", "matnr"),
        "matnr",
    )
    markup = price.cast("double") / unit_cost.cast("double")
    return costs_with_prices.withColumns(
        {"margin": price - unit_cost, "markup": markup, "status": status}
    )


def find_validity_conflicts(conditions: DataFrame) -> DataFrame:
    """Find conditions of any type whose period is 'invalid' or has an 'overlap' or 'gap', measured in ``days``.

    Each period is compared with the latest end date of all preceding periods for the same material,
    sales organization and condition type.
    """
    partition_cols = ["matnr", "vkorg", "kschl"]
    key_cols = [*partition_cols, "knumh", "datab", "datbi"]
    periods = with_validity_period(
        conditions.select(*key_cols).filter(all_not_null(partition_cols))
    )
    start = F.col("first_day")
    end = F.col("last_day")
    max_prior_end = F.col("greatest_before")
    is_valid = F.coalesce(start <= end, F.lit(False))

    overlaps = start <= max_prior_end
    days = F.when(
        overlaps, F.datediff(F.least(max_prior_end, end), start) + 1
    ).otherwise(F.datediff(start, max_prior_end) - 1)
    conflicts = (
        add_running_aggregates(
            periods.filter(is_valid),
            partition_cols,
            ["first_day", "last_day", "knumh"],
            carried=end,
        )
        .select(
            *key_cols,
            F.when(overlaps, "overlap").otherwise("gap").alias("issue"),
            days.alias("days"),
        )
        .filter("days > 0")
    )
    invalid_periods = (
        periods.filter(~is_valid)
        .select(*key_cols, F.lit("invalid").alias("issue"))
        .distinct()
    )
    return conflicts.unionByName(invalid_periods, allowMissingColumns=True)
