"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Text is split on ASCII whitespace, and only ASCII letters are lowercased. A document's shingle set holds its distinct
n-grams of ``shingle_words`` words, or the whole sequence if it is shorter. Shingles are compared by 64-bit hashes;
barring hash collisions, there are no false negatives or false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.components import find_connected_components
from martwright.llm.corpus import pack_rows, text_digest, unpack_rows, join_texts
from martwright.llm.feistel import integer_divide
from martwright.llm.overlap_join import connect_sets, min_overlap, link_sets
from martwright.llm.words import (
    as_bytes,
    hash_ngrams,
    hash_words,
    to_list_array,
    sorted_distinct,
)
from martwright.operators.joins import join_dimension
from martwright.sources.scratch import materialize_to_parquet

# A sketch holds as many shingles as a matching set could lack, plus a margin of one per this many shingles.
_SKETCH_MARGIN = 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Two documents are linked when their Jaccard similarity is at least ``percent``."""

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 50 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "Near copies share over 50 and up to 100 percent of shingles of at least one word."
            )


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
    boundary: int | None = None,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the connected component) and ``n_links``.

    Every row counts as a document, so duplicate rows link to each other. Null texts and texts without words have
    no shingles and no links. Null ids are ignored; ``component_id`` is null only if all ids in the component are.

    Exact duplicates cost no more than a single text, but counting links requires comparing all near duplicates.
    Disabling ``count_links`` omits ``n_links`` and finds the same components with far fewer comparisons. ``boundary``
    is the largest set size that the join treats as small, chosen by default to minimise cost.
    """
    rows = join_dimension(
        pack_rows(docs, digest=text_digest()),
        _cluster_texts(docs, config, count_links, boundary),
        "digest",
    )
    return unpack_rows(
        rows,
        n_shingles=F.zeroifnull("size").cast("bigint"),
        component_id=F.when(F.col("size") > 0, F.col("keeper.doc_id")).otherwise(
            F.col("row.doc_id")
        ),
        **({"n_links": F.zeroifnull("links")} if count_links else {}),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component, plus all unlinked rows. Columns are unchanged."""
    linked = materialize_to_parquet(
        _cluster_texts(docs, config, count_links=False)
        .filter("links > 0")
        .select("digest", "keeper")
    )
    rows = join_dimension(pack_rows(docs, digest=text_digest()), linked, "digest")
    is_unlinked = F.col("keeper").isNull()
    is_canonical = (F.col("digest") == F.col("keeper.digest")) & F.col(
        "row.doc_id"
    ).eqNullSafe(F.col("keeper.doc_id"))
    dedup_window = Window.partitionBy("digest", "row.doc_id").orderBy(
        F.when(is_canonical, F.to_json("row"))
    )
    ranked = rows.filter(is_unlinked | is_canonical).withColumn(
        "twin", F.row_number().over(dedup_window)
    )
    return unpack_rows(ranked.filter(is_unlinked | (F.col("twin") == 1)))


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    word_hashes = (hash_words(text.lower().split()) for text in as_bytes(texts))
    return [
        sorted_distinct(hash_ngrams(hashes, max(1, min(shingle_words, len(hashes)))))
        for hashes in word_hashes
    ]


def _cluster_texts(
    docs: DataFrame,
    config: SimilarityConfig,
    count_links: bool,
    boundary: int | None = None,
) -> DataFrame:
    """Return the set ``size``, ``links`` and canonical document (``keeper``) for each distinct text with words.

    If ``count_links`` is false, ``links`` only indicates whether any links exist.
    """
    texts = _profile_texts(docs, config)
    sets = texts.groupBy("tag", "set_key", "size").agg(
        F.sum("copies").alias("weight"), F.min("first").alias("first")
    )
    candidates = _filter_candidate_sets(docs, sets, config)

    @F.arrow_udf("array<bigint>")
    def extract_shingles(text_batch: pa.Array) -> pa.Array:
        return to_list_array(_build_shingle_sets(text_batch, config.shingle_words))

    candidate_texts = join_texts(
        candidates.select("set_id", "size", "weight", "first.digest"), docs
    )
    candidate_sets = materialize_to_parquet(
        candidate_texts.select(
            "set_id", "size", "weight", extract_shingles("text").alias("elements")
        )
    )
    links = materialize_to_parquet(
        (link_sets if count_links else connect_sets)(
            candidate_sets, config.percent, boundary
        )
    )
    match_count = F.sum("partners") if count_links else F.count("*")

    roots = find_connected_components(
        links.select("set_id", "leader")
    ).withColumnRenamed("node", "set_id")
    linked = (
        candidates.join(
            links.groupBy("set_id").agg(match_count.alias("partners")), "set_id"
        )
        .join(roots, "set_id", "left")
        .withColumn("root", F.coalesce("root", "set_id"))
    )
    clustered = join_dimension(
        linked,
        linked.groupBy("root").agg(F.min("first").alias("keeper")),
        "root",
        "inner",
    )
    set_summaries = sets.join(
        clustered.select("set_key", "partners", "keeper"), "set_key", "left"
    ).select(
        "set_key",
        "size",
        (F.col("weight") - 1 + F.zeroifnull("partners")).alias("links"),
        F.coalesce("keeper", "first").alias("keeper"),
    )
    return join_dimension(
        texts.select("digest", "set_key"), set_summaries, "set_key", "inner"
    ).drop("set_key")


def _compute_set_hashes(sets: list[np.ndarray]) -> np.ndarray:
    return hash_words(sets).view(np.int64)


def _profile_texts(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ``copies`` count, ``first`` document, set ``size`` and hashes for each distinct text with words.

    ``set_key`` is a 128-bit hash identifying the set. ``tag`` is 64 bits, for use where rare collisions are harmless.
    """

    @F.arrow_udf("struct<set_key: binary, tag: bigint, size: int>")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        sets = _build_shingle_sets(texts, config.shingle_words)
        keys = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
        sizes = pa.array(map(len, sets), pa.int32())
        return pa.StructArray.from_arrays(
            [keys, _compute_set_hashes(sets), sizes], ["set_key", "tag", "size"]
        )

    min_doc_id = F.min("doc_id")
    first_doc = F.struct(
        min_doc_id.isNull().alias("nameless"), min_doc_id.alias("doc_id"), "digest"
    )
    fingerprints = docs.select(
        "doc_id",
        text_digest().alias("digest"),
        compute_fingerprints("text").alias("set"),
    )
    texts = fingerprints.groupBy("digest", "set").agg(
        F.count("*").alias("copies"), first_doc.alias("first")
    )
    return materialize_to_parquet(
        texts.select("digest", "copies", "first", "set.*")
    ).filter("size > 0")


def _filter_candidate_sets(
    docs: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the sets that may have a link, each with a ``set_id``. A quarter of the shingles prunes most of a corpus.

    Each set gets a bottom-k sketch, where k is the number of its shingles that a match could lack, plus a margin.
    Two linked sets have their m lowest shared hashes in both sketches, where m is the smaller margin. A set is
    therefore a candidate only if at least m shingles in its sketch also appear in another set's sketch.
    """

    @F.arrow_udf("struct<tag: bigint, lowest: array<bigint>>")
    def build_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = _build_shingle_sets(texts, config.shingle_words)
        lengths = (
            len(shingles) * (100 - config.percent) // 100
            + len(shingles) // _SKETCH_MARGIN
            + 1
            for shingles in shingle_sets
        )
        sketches = to_list_array(
            [shingles[:length] for shingles, length in zip(shingle_sets, lengths)]
        )
        return pa.StructArray.from_arrays(
            [_compute_set_hashes(shingle_sets), sketches], ["tag", "lowest"]
        )

    unshared_counts = (
        docs.select(build_sketches("text").alias("sketch"))
        .select("sketch.tag", F.explode_outer("sketch.lowest").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("tag").alias("tag"), F.max("tag").alias("last_tag"))
        .filter("tag = last_tag")
        .groupBy("tag")
        .agg(F.count("*").alias("unshared"))
    )
    size = F.col("size")
    min_match_size = min_overlap(F.col("size"), config.percent)
    max_unshared = (
        size
        - min_match_size
        + integer_divide(size, _SKETCH_MARGIN)
        - integer_divide(min_match_size, _SKETCH_MARGIN)
    )
    return materialize_to_parquet(
        sets.join(unshared_counts, "tag", "left")
        .withColumn("clashes", F.count("*").over(Window.partitionBy("tag")) > 1)
        .filter((F.zeroifnull("unshared") <= max_unshared) | F.col("clashes"))
        .select(
            F.monotonically_increasing_id().alias("set_id"),
            "set_key",
            "size",
            "weight",
            "first",
        )
    )
