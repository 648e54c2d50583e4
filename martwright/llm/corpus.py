"""Helpers for reading a corpus and preserving its input columns through an operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import prefilter_by_keys
from martwright.session import configure_session

# Spark sizes Arrow batches by row count, and 10,000 full documents can exhaust a Python worker's memory.
TEXT_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, corpus_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from the Parquet file or directory ``<corpus_dir>/<table>.parquet``."""
    return configure_session(spark, TEXT_SETTINGS).read.parquet(
        f"{corpus_dir}/{table}.parquet"
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")


def text_digest(text: Column | None = None) -> Column:
    """Return a 16-byte content hash, by default of the ``text`` column. Unlike an id, it is never null."""
    digest = F.sha2(text_or_empty() if text is None else text, 256)
    return F.coalesce(F.substring(F.unhex(digest), 1, 16), F.lit(b""))


def join_texts(digests: DataFrame, docs: DataFrame) -> DataFrame:
    """Join the deduplicated ``text`` of ``docs`` onto a materialized table with one row per ``digest``."""
    texts = docs.select(text_digest().alias("digest"), text_or_empty().alias("text"))
    return (
        prefilter_by_keys(texts, digests, "digest", digests.count())
        .dropDuplicates(["digest"])
        .join(digests, "digest")
    )


def pack_rows(docs: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add working columns alongside it, avoiding name collisions."""
    return docs.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unpack_rows(packed: DataFrame, **added_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct into the original columns, followed by ``added_cols``."""
    passthrough_cols = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    projected = packed.select(
        "row", *(column.alias(name) for name, column in added_cols.items())
    )
    return projected.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *added_cols
    )
