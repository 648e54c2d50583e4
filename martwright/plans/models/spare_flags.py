"""Predict the probability that a newly loaded BOM line is a spare part."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.parsing import timestamp_ntz_literal
from martwright.functions.text import is_blank
from martwright.operators.joins import join_dimension
from martwright.plans.boms.lines import LINE_KEY, has_material, is_stock_item
from martwright.sources.scratch import new_scratch_path, materialize_measured

_NUM_HASH_FEATURES = 1 << 14

# Weight of the description-based prior, as a pseudo-count of the material's own labeled lines.
_DESCRIPTION_WEIGHT = 20


def score_spare_parts(lines: DataFrame, words: DataFrame, new_from: date) -> DataFrame:
    """Return a ``score`` from 0 to 1 for each line-material pair first loaded on or after ``new_from``.

    A logistic regression on description words, trained on flags loaded before that date, gives each
    material a prior. The score blends this prior with the material's historical spare-part rate.
    ``is_spare`` is the line's actual flag and is never used for scoring.
    """
    is_historical = F.col("loaded_at") < timestamp_ntz_literal(new_from)
    is_flagged = ~is_blank("erskz")
    items = (
        lines.filter(is_stock_item() & has_material() & F.col("stlkn").isNotNull())
        .groupBy(*LINE_KEY, "idnrk")
        .agg(
            F.bool_or(is_flagged).alias("is_spare"),
            F.bool_or(F.when(is_historical, is_flagged)).alias("was_spare"),
            F.bool_or(is_historical).alias("is_old"),
        )
    )
    history = items.groupBy("idnrk").agg(
        F.count_if("was_spare").alias("spares"), F.count("was_spare").alias("examples")
    )
    score = (F.col("spares") + _DESCRIPTION_WEIGHT * F.col("chance")) / (
        F.col("examples") + _DESCRIPTION_WEIGHT
    )
    scores = _with_description_probability(history, words).select(
        "idnrk", score.alias("score")
    )
    return join_dimension(items.filter(~F.col("is_old")), scores, "idnrk").select(
        *LINE_KEY, "idnrk", "is_spare", "score"
    )


def _with_description_probability(history: DataFrame, words: DataFrame) -> DataFrame:
    """Train on at most two weighted rows per material, regardless of its line count, and score all materials."""
    feature_index = F.pmod(F.xxhash64("word"), F.lit(_NUM_HASH_FEATURES)).cast("string")
    hashed_words = words.groupBy("idnrk").agg(
        F.collect_set(feature_index).alias("slots")
    )
    material_features = history.join(hashed_words, "idnrk", "left").withColumn(
        "slots", F.coalesce("slots", F.array())
    )
    encoder = CountVectorizerModel.from_vocabulary(
        [*map(str, range(_NUM_HASH_FEATURES))], "slots", "features"
    )
    materials, example_count = materialize_measured(
        encoder.transform(material_features), F.sum("examples")
    )
    if not example_count:
        return materials.withColumn("chance", F.lit(0.5))

    label_counts = F.stack(
        F.lit(2),
        F.lit(1.0),
        F.col("spares"),
        F.lit(0.0),
        F.col("examples") - F.col("spares"),
    )
    # Sample weights saturate so that one very common material cannot dominate the coefficients of its words.
    damping = _DESCRIPTION_WEIGHT / (F.col("examples") + _DESCRIPTION_WEIGHT)
    training_data = (
        materials.select("features", "examples", label_counts.alias("label", "lines"))
        .filter("lines > 0")
        .withColumn("weight", F.col("lines") * damping)
    )
    model = LogisticRegression(
        weightCol="weight", regParam=1e-3, maxIter=30, tol=1e-4
    ).fit(training_data)
    # A freshly fitted model references the session through its training summary. Saving and reloading drops
    # the summary, so the model can be serialized to executors regardless of session state.
    model_path = new_scratch_path(history.sparkSession, "spare_flag_model")
    model.save(model_path)
    predictions = LogisticRegressionModel.load(model_path).transform(materials)
    return predictions.withColumn("chance", vector_to_array(F.col("probability"))[1])
