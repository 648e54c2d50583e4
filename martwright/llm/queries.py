"""Jobs that run the corpus operators on a folder containing the ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.boosting import BoostedTreesModel
from martwright.llm.corpus import WORD_PATTERN, read_corpus, text_or_empty
from martwright.llm.decontamination import find_contamination
from martwright.llm.fingerprints import add_fingerprints
from martwright.llm.mixing import plan_mix, assign_schedules_round_robin
from martwright.llm.near_duplicates import find_near_duplicates
from martwright.llm.pii import pseudonymise, get_secret_key
from martwright.llm.quality import fit_quality, score_quality
from martwright.llm.secret_scan import BASE_RULES, find_secrets
from martwright.llm.sharding import assign_shards
from martwright.llm.substrings import remove_duplicate_substrings
from martwright.llm.toxicity import fit_toxicity, score_toxicity
from martwright.llm.training import is_held_out

SHARDS = 16


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is directly linked to."""
    return find_near_duplicates(read_corpus(spark, folder)).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and positions in a mix of all sources, ordered by first position."""
    docs = read_corpus(spark, folder)
    sampled_words = F.col("size") * F.size("positions")
    return (
        plan_mix(docs, assign_schedules_round_robin(docs))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
            "positions",
        )
        .orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark contamination flag, matching item ids and maximum similarity."""
    return find_contamination(
        read_corpus(spark, folder), read_corpus(spark, folder, "benchmark")
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.col("leaks.item_id").alias("item_ids"),
        F.zeroifnull(F.array_max("leaks.similarity")).alias("similarity"),
    )


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's expected severity, from 0 (non-toxic) to 3, with a model fit on the training split."""
    docs = read_corpus(spark, folder)
    model = fit_toxicity(docs, _read_training_labels(spark, folder), split_worst_into=3)
    return score_toxicity(docs, model).select(
        "doc_id",
        "severity",
        "grade",
        "score",
        (F.col("score") >= 0.5).alias("toxic"),
        is_held_out().alias("held_out"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint, which is independent of paragraph order."""
    return add_fingerprints(read_corpus(spark, folder)).select("doc_id", "fingerprint")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle documents into shards balanced by row count and return each one's shard, slot, size and checksum."""
    return assign_shards(
        read_corpus(spark, folder).select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def pseudonymised_texts(
    spark: SparkSession, folder: str, key: str | None = None
) -> DataFrame:
    """Return each text with PII replaced by pseudonyms, along with the replacement spans."""
    scrubbed = pseudonymise(
        read_corpus(spark, folder), get_secret_key(spark) if key is None else key
    )
    return scrubbed.select(
        "doc_id",
        "text",
        F.size("replaced").cast("bigint").alias("n_replaced"),
        "replaced",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's duplicate spans, the number of words removed, and a digest of the remaining words."""
    normalised_text = F.array_join(
        F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0), " "
    )
    deduped = remove_duplicate_substrings(read_corpus(spark, folder))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
        "spans",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, with a model fit on the training split."""
    docs = read_corpus(spark, folder)
    scored = score_quality(docs, train_quality_model(spark, docs, folder))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def train_quality_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> BoostedTreesModel:
    """Train a quality classifier on ``docs`` using the training labels in ``folder``."""
    return fit_quality(docs, _read_training_labels(spark, folder))


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus(spark, folder, "labels").filter(~is_held_out())
