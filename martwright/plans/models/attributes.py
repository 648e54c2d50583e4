"""Predict a material's spare-part attribute from its description."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import join_dimension
from martwright.plans.boms.classification import (
    SPARE_ATTRIBUTES,
    build_line_classification,
)
from martwright.plans.boms.lines import (
    LINE_KEY,
    get_active_versions,
    class_key,
    has_material,
)
from martwright.plans.models.words import (
    BIAS_TOKEN,
    aggregate_out_of_fold,
    with_words_and_fold,
)
from martwright.plans.rules import DEFAULT_RULES, MartRules
from martwright.sources.landing import Landing
from martwright.sources.scratch import materialize

# Pseudo-count that smooths each word's attribute distribution toward the prior.
_SMOOTHING = 16


def get_most_common_attributes(
    landing: Landing, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Return the most common attribute across each material's active lines, or null if none is classified."""
    lines = get_active_versions(
        landing.table("bom_lines"), landing.table("bom_status"), ["idnrk", "clszu"]
    )
    classification = build_line_classification(landing, rules).filter(
        "attribute IS NOT NULL"
    )
    attributes = classification.select(
        F.col("objek").alias("class_key"), "attribute"
    ).distinct()
    most_common = F.min(
        F.when(F.col("attribute").isNotNull(), F.struct(-F.col("lines"), "attribute"))
    )
    return (
        join_dimension(
            lines.filter(has_material()).withColumn("class_key", class_key()),
            attributes,
            "class_key",
        )
        .groupBy("idnrk", "attribute")
        .agg(F.count_distinct(*LINE_KEY).alias("lines"))
        .groupBy("idnrk")
        .agg(most_common["attribute"].alias("usual_attribute"))
    )


def suggest_attributes(materials: DataFrame, words: DataFrame) -> DataFrame:
    """Predict an attribute for each row of :func:`get_most_common_attributes` by naive Bayes on description words."""
    material_words = with_words_and_fold(materialize(materials), words)
    counts = aggregate_out_of_fold(
        material_words.filter("usual_attribute IS NOT NULL"),
        F.count("*").alias("examples"),
        F.array(
            *(
                F.count_if(F.col("usual_attribute") == attribute.text)
                for attribute in SPARE_ATTRIBUTES
            )
        ).alias("counts"),
    )
    class_probabilities = F.transform(
        "counts",
        lambda count: (count + 1) / (F.col("examples") + len(SPARE_ATTRIBUTES)),
    )
    is_bias_token = F.col("word") == BIAS_TOKEN
    priors = counts.filter(is_bias_token).select(
        "fold", class_probabilities.alias("priors")
    )

    # The bias token contributes the log prior; every other word contributes its log posterior-to-prior ratio.
    def compute_log_weight(count: Column, prior: Column) -> Column:
        posterior = (count + _SMOOTHING * prior) / (F.col("examples") + _SMOOTHING)
        return F.log(F.when(is_bias_token, prior).otherwise(posterior / prior))

    # Broadcast the priors, which have only one row per fold.
    model = counts.join(F.broadcast(priors), "fold").select(
        "fold",
        "word",
        F.zip_with("counts", "priors", compute_log_weight).alias("evidence"),
    )
    scores = F.array(
        *(
            F.zeroifnull(F.sum(F.col("evidence")[index]))
            for index in range(len(SPARE_ATTRIBUTES))
        )
    )
    max_score = F.array_max("scores")
    prediction = F.element_at(
        F.lit([attribute.text for attribute in SPARE_ATTRIBUTES]),
        F.array_position("scores", max_score).cast("int"),
    )
    confidence = 1 / F.aggregate(
        "scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
    )
    return (
        join_dimension(material_words, model, ["fold", "word"])
        .groupBy("idnrk", "usual_attribute")
        .agg(scores.alias("scores"))
        .select(
            "idnrk",
            "usual_attribute",
            prediction.alias("suggested_attribute"),
            confidence.alias("confidence"),
        )
    )
