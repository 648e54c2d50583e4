"""Detect documents contaminated with evaluation benchmark items.

Documents are fingerprinted in sliding windows of roughly the items' sizes. An index on bit blocks finds candidate
windows whose SimHash is within a Hamming radius of an item's. Each candidate is then verified against the full
item by weighted shingle containment. Words are case-insensitive sequences of letters and digits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import let
from martwright.llm.corpus import (
    pack_rows,
    text_digest,
    unpack_rows,
    text_or_empty,
    join_texts,
)
from martwright.llm.simhash import (
    block_keys,
    fingerprint_of,
    compute_window_fingerprints,
)
from martwright.operators.joins import join_dimension, union_all
from martwright.sources.scratch import materialize_to_parquet

STRIDE = 4
WINDOW_SIZES = (4, 8, 12, 16, 24, 32, 48, 64, 96)
BROADCAST_ENTRIES = 2_000_000


@dataclass(frozen=True)
class ContaminationConfig:
    """Match thresholds. A passage must contain at least ``least_similarity`` of an item's total shingle weight.

    Items shorter than ``least_words`` words are ignored because they appear in clean text by chance. Lower it
    to match shorter items too; an item shorter than ``shingle_words`` is treated as a single shingle.
    """

    radius: int = 3
    shingle_words: int = 5
    least_similarity: float = 0.8
    least_words: int = 5


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add ``leaks``: benchmark matches sorted by ``item_id``, each with its ``similarity`` and ``start`` word offset.

    ``benchmark`` has ``item_id`` and ``text`` columns. Matches differing only in case and punctuation are always
    found. Edited matches are found if a window of at least half the item's size stays within the Hamming radius.
    Shingles are weighted by inverse item frequency, so a shared preamble contributes little.

    Null or empty items never match. Matches are reported once per item id, including the null id. Documents with
    null or empty text get an empty array.
    """
    items = _build_weighted_items(benchmark, config)
    candidates = _find_candidate_positions(
        docs, _fingerprint_item_windows(items), config
    )
    first_shared_shingle = F.get(F.array_intersect("found", "shingles.shingle"), 0)
    similarities = join_dimension(
        _extract_passages(join_texts(candidates, docs), config),
        items.drop("words"),
        "item",
        "inner",
    ).select(
        "digest",
        (F.col("opening") + F.array_position("found", first_shared_shingle) - 1).alias(
            "start"
        ),
        _weighted_containment().alias("similarity"),
        F.explode("item_ids").alias("item_id"),
    )
    best_match = F.max(F.struct("similarity", (-F.col("start")).alias("early")))
    leaks = (
        similarities.filter(F.col("similarity") >= config.least_similarity)
        .groupBy("digest", "item_id")
        .agg(
            best_match["similarity"].alias("similarity"),
            (-best_match["early"]).alias("start"),
        )
        .groupBy("digest")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("item_id", "similarity", "start"))
            ).alias("leaks")
        )
    )
    joined = join_dimension(
        pack_rows(docs, digest=text_digest()), materialize_to_parquet(leaks), "digest"
    )
    return unpack_rows(joined, leaks=F.coalesce("leaks", F.array()))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop rows that match any benchmark item, preserving the input columns."""
    return unpack_rows(
        find_contamination(
            pack_rows(docs, text=F.col("text")), benchmark, config
        ).filter(F.size("leaks") == 0)
    )


def _tokenize() -> Column:
    # Normalize to uppercase so that the German sharp s also matches "SS".
    return F.regexp_extract_all(F.upper(text_or_empty()), F.lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(words: Column, length: Column | int) -> Column:
    def hash_shingles(tokens: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - length + 1, F.lit(1)))
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(tokens, start, length))
        )

    return let(words, hash_shingles)


def _build_weighted_items(
    benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return one row per distinct ``item`` with its ``item_ids``, ``words`` and weighted ``shingles``."""
    items = (
        benchmark.select("item_id", _tokenize().alias("words"))
        .filter(F.size("words") >= max(config.least_words, 1))
        .groupBy("words")
        .agg(F.collect_set(F.struct("item_id"))["item_id"].alias("item_ids"))
        .withColumn("item", F.xxhash64("words"))
    )
    shingles = F.array_distinct(_build_shingles(F.col("words"), config.shingle_words))
    item_shingles = items.select("item", F.explode(shingles).alias("shingle"))
    weights = item_shingles.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    weighted = F.sort_array(F.collect_list(F.struct("shingle", "weight"))).alias(
        "shingles"
    )
    return materialize_to_parquet(
        items.join(
            join_dimension(item_shingles, weights, "shingle", "inner")
            .groupBy("item")
            .agg(weighted),
            "item",
        )
    )


def _fingerprint_item_windows(items: DataFrame) -> DataFrame:
    """Fingerprint each item's windows at every offset, for sizes from the largest that fits down to half of it.

    An item short enough to fall between two minimum-size windows is used as a single window with ``stride`` 1.
    """
    words = F.col("words")
    size = F.col("size")
    offset = F.col("offset")
    valid_sizes = F.filter(
        F.lit(list(WINDOW_SIZES)), lambda n: n + STRIDE - 1 <= F.size(words)
    )
    max_size = F.array_max(valid_sizes)
    sizes = F.filter(
        valid_sizes,
        lambda n: (n == max_size) | ((2 * n >= max_size) & (n > WINDOW_SIZES[0])),
    )
    starts = F.sequence(F.lit(1), F.size(words) - size + 1)
    fingerprints = F.transform(
        starts, lambda start: let(F.slice(words, start, size), fingerprint_of)
    )
    is_short = F.size(valid_sizes) == 0
    items_by_size = items.select(
        "item",
        words,
        F.size(words).alias("length"),
        F.when(is_short, 1).otherwise(STRIDE).alias("stride"),
        F.explode(F.when(is_short, F.array(F.size(words))).otherwise(sizes)).alias(
            "size"
        ),
    )
    return materialize_to_parquet(
        items_by_size.select(
            "item",
            "length",
            "stride",
            size,
            F.posexplode(fingerprints).alias("offset", "wanted"),
        )
    )


def _find_candidate_positions(
    docs: DataFrame, item_windows: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return candidate item start positions (``places``) for each text with a window within the Hamming radius."""
    sizes = F.sort_array(F.collect_set("size")).alias("sizes")
    stride_stats = (
        item_windows.groupBy("stride")
        .agg(sizes, F.count("*").alias("windows"))
        .collect()
    )
    join_keys = block_keys(F.col("wanted"), F.col("size"), config.radius)
    index = item_windows.withColumn("key", F.explode(join_keys)).drop("size")
    if (
        sum(row.windows for row in stride_stats) * (config.radius + 1)
        <= BROADCAST_ENTRIES
    ):
        index = F.broadcast(index)

    texts = docs.select(text_digest().alias("digest"), "text").dropDuplicates(
        ["digest"]
    )
    window_params = [(row.sizes, row.stride) for row in stride_stats] or [
        (WINDOW_SIZES[:1], STRIDE)
    ]
    windows = union_all(
        compute_window_fingerprints(texts, "digest", _tokenize(), *params)
        for params in window_params
    )
    candidate = F.struct(
        "item", (F.col("start") - F.col("offset")).alias("start"), "length"
    )
    return materialize_to_parquet(
        windows.withColumn(
            "key",
            F.explode(block_keys(F.col("fingerprint"), F.col("size"), config.radius)),
        )
        .join(index, "key")
        .filter(
            F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("wanted")))
            <= config.radius
        )
        .select("digest", candidate.alias("place"))
        .groupBy("digest")
        .agg(F.collect_set("place").alias("places"))
    )


def _extract_passages(texts: DataFrame, config: ContaminationConfig) -> DataFrame:
    """Return each candidate passage's start (``opening``) and shingles (``found``), padded to allow for insertions."""

    def extract_passage(words: Column, candidate: Column) -> Column:
        padding = F.ceil(candidate["length"] * (1 - config.least_similarity)).cast(
            "int"
        )
        start = F.greatest(candidate["start"] - padding, F.lit(0))
        shingle_size = F.least(candidate["length"], F.lit(config.shingle_words))
        shingles = _build_shingles(
            F.slice(words, start + 1, candidate["length"] + 2 * padding), shingle_size
        )
        return F.struct(
            candidate["item"].alias("item"),
            start.alias("opening"),
            shingles.alias("found"),
        )

    passages = let(
        _tokenize(),
        lambda words: F.transform(
            "places", lambda candidate: extract_passage(words, candidate)
        ),
    )
    return texts.select("digest", F.inline(passages))


def _weighted_containment() -> Column:
    """Return the fraction of an item's total shingle weight that the passage contains."""

    def sum_weights(weights: Column) -> Column:
        return F.aggregate(
            weights, F.lit(0.0), lambda acc, weight: acc + F.zeroifnull(weight)
        )

    present = F.map_from_entries(
        F.transform(
            F.array_distinct("found"), lambda shingle: F.struct(shingle, F.lit(1))
        )
    )
    matched = F.map_zip_with(
        F.map_from_entries("shingles"),
        present,
        lambda _, weight, indicator: weight * indicator,
    )
    return F.round(
        sum_weights(F.map_values(matched)) / sum_weights(F.col("shingles.weight")), 12
    )
