"""Entry points that run the ML models on a directory of landing tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.parsing import timestamp_ntz_literal
from martwright.plans.models.attributes import (
    suggest_attributes,
    get_most_common_attributes,
)
from martwright.plans.models.missing_parts import suggest_missing_parts
from martwright.plans.models.prices import estimate_prices
from martwright.plans.models.spare_flags import score_spare_parts
from martwright.plans.models.words import tokenize_material_descriptions
from martwright.sources.landing import Landing


def list_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a list price for every material with a valuation, to impute missing prices and detect outliers."""
    return estimate_prices(Landing.in_folder(spark, data_dir))


def spare_attribute_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a spare-part attribute for every material in use, alongside its most common one if classified."""
    landing = Landing.in_folder(spark, data_dir)
    return suggest_attributes(
        get_most_common_attributes(landing), tokenize_material_descriptions(landing)
    )


def spare_flag_scores(
    spark: SparkSession, data_dir: str, new_from: date = date(2023, 1, 1)
) -> DataFrame:
    """Predict the probability that each new line is a spare part, training on lines loaded before ``new_from``."""
    landing = Landing.in_folder(spark, data_dir)
    return score_spare_parts(
        landing.table("bom_lines"), tokenize_material_descriptions(landing), new_from
    )


def bom_missing_part_suggestions(
    spark: SparkSession, data_dir: str, known_before: date = date(2023, 1, 1)
) -> DataFrame:
    """Recommend five likely missing materials per BOM, based on lines loaded before ``known_before``."""
    lines = Landing.in_folder(spark, data_dir).table("bom_lines")
    return suggest_missing_parts(
        lines.filter(F.col("loaded_at") < timestamp_ntz_literal(known_before))
    )
