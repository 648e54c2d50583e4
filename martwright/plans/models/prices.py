"""Estimate list prices from material valuations and descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import join_dimension
from martwright.plans.materials.prices import get_material_prices
from martwright.plans.models.words import (
    tokenize_material_descriptions,
    aggregate_out_of_fold,
    with_words_and_fold,
)
from martwright.plans.rules import DEFAULT_RULES, MartRules
from martwright.sources.landing import Landing
from martwright.sources.scratch import materialize

# Small-sample penalty: this value divided by sqrt(example count) is added to each word's IQR of log markups.
_SPREAD_ALLOWANCE = 0.5


def estimate_prices(landing: Landing, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Return an ``estimate`` for every material with a standard price, along with its ``list_price`` if any.

    The estimate is the material's cost times a markup. The log markup is a weighted average of the out-of-fold
    medians for the words in its description, favoring words with a narrow interquartile range (IQR).
    Medians and quartiles are robust to outliers, such as a price that is off by a factor of 100.
    """
    labels = get_material_prices(landing, rules).filter("list_price > 0")
    materials = materialize(
        _build_cost_features(landing.source("MBEW")).join(labels, "idnrk", "left")
    )
    material_words = with_words_and_fold(
        materials, tokenize_material_descriptions(landing, rules)
    )

    log_markup = F.log("list_price") - F.col("log_cost")
    word_stats = aggregate_out_of_fold(
        material_words.filter("list_price IS NOT NULL"),
        F.percentile_approx(log_markup, [0.25, 0.5, 0.75]).alias("quartiles"),
        F.count("*").alias("examples"),
    )
    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    weight = (q3 - q1 + _SPREAD_ALLOWANCE / F.sqrt("examples")) ** -4
    estimate = F.exp(F.col("log_cost") + F.sum(weight * median) / F.sum(weight))
    return (
        join_dimension(material_words, word_stats, ["fold", "word"])
        .groupBy("idnrk", "list_price", "log_cost", "standard_price")
        .agg(
            F.coalesce(estimate, F.col("standard_price").cast("double")).alias(
                "estimate"
            )
        )
        .select(F.col("idnrk").alias("matnr"), "list_price", "estimate")
    )


def _build_cost_features(valuations: DataFrame) -> DataFrame:
    """Compute each material's maximum standard price and the mean log of its positive cost prices."""
    prices = valuations.select(
        "matnr", "stprs", F.explode(F.array("stprs", "verpr", "lplpr")).alias("price")
    )
    return (
        prices.filter("price > 0")
        .groupBy(F.col("matnr").alias("idnrk"))
        .agg(
            F.max("stprs").alias("standard_price"),
            F.avg(F.log("price")).alias("log_cost"),
        )
        .filter("standard_price > 0")
    )
