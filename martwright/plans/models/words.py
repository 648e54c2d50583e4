"""Bag-of-words features from material descriptions, and cross-fitting for models that use them.

Materials are assigned to folds by hashing the material number, and each is scored by the model trained
on the other folds. A model is a table with one row per fold and word, so it scales to any vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import join_dimension
from martwright.plans.rules import DEFAULT_RULES, MartRules
from martwright.sources.landing import Landing

NUM_FOLDS = 5

# Added to every material, so its statistics are global and act as a fallback for missing descriptions.
BIAS_TOKEN = ""


def tokenize_material_descriptions(
    landing: Landing, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Split descriptions into lowercase alphabetic tokens and return distinct (``idnrk``, ``word``) pairs.

    Materials with no tokens in the mart's language fall back to their descriptions in other languages.
    """
    word = F.explode(F.regexp_extract_all(F.lower("txt"), F.lit(r"\p{L}+"), 0))
    words = landing.source("MAKT").select(
        F.col("objkey").alias("idnrk"), "spras", word.alias("word")
    )
    primary_words = words.filter(F.col("spras") == rules.language)
    fallback_words = join_dimension(
        words.filter(F.col("spras") != rules.language),
        primary_words.select("idnrk").distinct(),
        "idnrk",
        "anti",
    )
    return primary_words.unionByName(fallback_words).drop("spras").distinct()


def with_words_and_fold(materials: DataFrame, words: DataFrame) -> DataFrame:
    """Expand each material to one row per ``word``, including the bias token, and assign its ``fold``."""
    material_words = join_dimension(words, materials, "idnrk", "inner")
    words_with_bias = material_words.unionByName(
        materials.withColumn("word", F.lit(BIAS_TOKEN))
    )
    return words_with_bias.withColumn(
        "fold", F.pmod(F.xxhash64("idnrk"), F.lit(NUM_FOLDS)).cast("int")
    )


def aggregate_out_of_fold(examples: DataFrame, *agg_exprs: Column) -> DataFrame:
    """For each ``fold`` and ``word``, aggregate the examples with that word from all other folds."""
    other_folds = F.array_remove(F.lit(list(range(NUM_FOLDS))), F.col("fold"))
    return (
        examples.withColumn("fold", F.explode(other_folds))
        .groupBy("fold", "word")
        .agg(*agg_exprs)
    )
