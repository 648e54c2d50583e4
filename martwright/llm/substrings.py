"""Exact substring deduplication using relative Lempel-Ziv parsing.

The corpus serves as its own reference. Each word window has a seed (its minimizer, the n-gram with the lowest hash),
and consecutive windows that share a seed form a block. Identical windows have identical seeds, so grouping by seed
finds every reference block that a block could share a window with. Each block is factorized against those references,
and the long factors are the duplicate spans. Hashes only select candidates; matches compare the actual words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.corpus import pack_rows, text_digest, unpack_rows, join_texts
from martwright.llm.lempel_ziv import find_duplicate_spans, merge_spans
from martwright.llm.words import as_bytes, hash_ngrams, hash_words, to_list_array
from martwright.operators.joins import join_dimension
from martwright.sources.scratch import materialize_to_parquet

# A seed with more blocks than this is a hot key. Its blocks are split into individual windows, each keyed by the
# hash of all its words, so identical windows aggregate into a count and distinct ones spread across keys.
MAX_BLOCKS_PER_SEED = 32

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_BLOCKS_PER_BATCH = 20_000


def remove_duplicate_substrings(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once in ``docs``.

    All occurrences are removed, including those within one document or in duplicate rows. Duplicates are detected
    on the original input only. Words are split on ASCII whitespace and compared exactly. Adds ``n_words``,
    ``n_removed`` and ``spans``, the sorted removed ranges as zero-based word offsets (``start``, exclusive ``end``).
    The remaining text keeps its formatting. Null text stays null, and texts shorter than the window are unchanged.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    texts = _compute_text_seeds(docs, window)
    blocks = _extract_blocks(join_texts(_find_shared_seeds(texts), docs), window)
    matches = join_dimension(
        blocks.select("block_key", "digest", "starts"),
        _find_block_duplicate_spans(blocks, window),
        "block_key",
        "inner",
    )
    occurrences = matches.select(
        "digest", "spans", F.explode("starts").alias("at")
    ).select("digest", "at", F.inline("spans"))
    absolute_span = F.struct(
        *((F.col(field) + F.col("at")).alias(field) for field in ("start", "end"))
    )
    spans = occurrences.groupBy("digest").agg(
        F.collect_list(absolute_span).alias("spans")
    )

    # An exact duplicate is a single factor spanning the entire text.
    is_duplicate = (F.col("copies") > 1) & (F.col("n_words") >= window)
    full_span = F.array(
        F.struct(F.lit(0).alias("start"), F.col("n_words").alias("end"))
    )
    spans_to_remove = texts.join(spans, "digest", "left").select(
        "digest",
        "n_words",
        F.when(is_duplicate, full_span).otherwise(F.col("spans")).alias("spans"),
    )
    rows = join_dimension(
        pack_rows(docs, digest=text_digest()), spans_to_remove, "digest"
    )
    return unpack_rows(
        rows.withColumn("cut", _remove_spans(F.col("row.text"), F.col("spans"))),
        text=F.coalesce("cut.text", "row.text"),
        n_words=F.col("n_words").cast("bigint"),
        n_removed=F.zeroifnull("cut.removed"),
        spans=F.coalesce("cut.spans", F.array()),
    )


def _compute_block_boundaries(
    hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's block seeds and boundaries: each block's first window index, then the total window count."""
    if len(hashes) < window:
        return np.empty(0, np.int64), np.zeros(1, np.intp)
    ngram_size = window // 3 + 1
    ngram_hashes = hash_ngrams(hashes, ngram_size)
    ngrams_per_window = window - ngram_size + 1
    # Pack the position into the low 32 bits so the sliding minimum breaks ties by picking the leftmost n-gram.
    minima = (ngram_hashes >> 32 << 32) | np.arange(len(ngram_hashes))
    width = 1
    while width < ngrams_per_window:
        shift = min(width, ngrams_per_window - width)
        minima = np.minimum(minima[:-shift], minima[shift:])
        width = width + shift
    bounds = np.flatnonzero(np.concatenate([[True], minima[1:] != minima[:-1], [True]]))
    return ngram_hashes[minima[bounds[:-1]] & 0xFFFFFFFF], bounds


def _compute_text_seeds(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per distinct text with its occurrence count (``copies``), ``n_words`` and block ``seeds``."""

    @F.arrow_udf("struct<n_words: int, seeds: array<bigint>>")
    def compute_seeds(texts: pa.Array) -> pa.Array:
        word_hashes = [hash_words(text.split()) for text in as_bytes(texts)]
        seeds = to_list_array(
            [_compute_block_boundaries(hashes, window)[0] for hashes in word_hashes]
        )
        return pa.StructArray.from_arrays(
            [pa.array(map(len, word_hashes), pa.int32()), seeds], ["n_words", "seeds"]
        )

    doc_seeds = docs.select(
        text_digest().alias("digest"), compute_seeds("text").alias("facts")
    )
    texts = doc_seeds.groupBy("digest").agg(
        F.count("*").alias("copies"), F.first("facts").alias("facts")
    )
    return materialize_to_parquet(texts.select("digest", "copies", "facts.*"))


def _find_shared_seeds(texts: DataFrame) -> DataFrame:
    """Group seeds that occur in multiple blocks by text, split into regular (``calm``) and hot (``crowded``) seeds."""
    seed_counts = (
        texts.select(F.explode("seeds").alias("seed"))
        .groupBy("seed")
        .count()
        .filter("count > 1")
    )
    postings = texts.select(
        "digest", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    is_hot = F.col("count") > MAX_BLOCKS_PER_SEED
    regular_seeds, hot_seeds = (
        F.collect_list(F.when(condition, F.col("seed")))
        for condition in (~is_hot, is_hot)
    )
    shared = join_dimension(postings, seed_counts, "seed", "inner")
    return materialize_to_parquet(
        shared.groupBy("digest").agg(
            regular_seeds.alias("calm"), hot_seeds.alias("crowded")
        )
    )


def _extract_blocks(texts: DataFrame, window: int) -> DataFrame:
    """Return each text's distinct blocks that have a shared ``seed``, as words (``block``) and offsets (``starts``)."""
    schema = pa.struct(
        [
            ("digest", pa.binary()),
            ("seed", pa.int64()),
            ("block", pa.binary()),
            ("starts", pa.list_(pa.int32())),
        ]
    )

    def index_blocks(
        text: bytes, regular_seeds: set[int], hot_seeds: set[int]
    ) -> dict[tuple[int, bytes], list[int]]:
        words, starts = text.split(), defaultdict(list)
        hashes = hash_words(words)
        seeds, bounds = (
            array.tolist() for array in _compute_block_boundaries(hashes, window)
        )
        window_hashes = hash_ngrams(hashes, window).tolist() if hot_seeds else []
        for seed, block_start, block_end in zip(seeds, bounds, bounds[1:]):
            if seed in regular_seeds:
                starts[
                    seed, b" ".join(words[block_start : block_end - 1 + window])
                ].append(block_start)
            elif seed in hot_seeds:
                for start in range(block_start, block_end):
                    starts[
                        window_hashes[start], b" ".join(words[start : start + window])
                    ].append(start)
        return starts

    def generate_block_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            digests, regular_lists, hot_lists = (
                batch[name].to_pylist() for name in ("digest", "calm", "crowded")
            )
            for digest, text, regular, hot in zip(
                digests, as_bytes(batch["text"]), regular_lists, hot_lists
            ):
                rows += [
                    (digest, *block, starts)
                    for block, starts in index_blocks(
                        text, set(regular), set(hot)
                    ).items()
                ]
                if len(rows) >= _BLOCKS_PER_BATCH:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, schema))
                    rows = []
        yield pa.RecordBatch.from_struct_array(pa.array(rows, schema))

    blocks = texts.mapInArrow(
        generate_block_batches,
        "digest binary, seed bigint, block binary, starts array<int>",
    )
    return materialize_to_parquet(
        blocks.withColumn("block_key", text_digest(F.col("block")))
    )


def _find_block_duplicate_spans(blocks: DataFrame, window: int) -> DataFrame:
    """Parse each distinct block against the others with the same seed and return those with duplicate ``spans``."""

    @F.arrow_udf(f"array<{_SPANS_TYPE}>")
    def parse_groups(groups: pa.Array, duplicate_flags: pa.Array) -> pa.Array:
        def find_spans(
            group: list[bytes], index: int, is_duplicate: bool
        ) -> list[tuple[int, int]]:
            if is_duplicate:
                return [(0, group[index].count(b" ") + 1)]
            return find_duplicate_spans(
                group[index], group[:index] + group[index + 1 :], window
            )

        group_spans = [
            [
                find_spans(group, index, is_duplicate)
                for index, is_duplicate in enumerate(flags)
            ]
            for group, flags in zip(groups.to_pylist(), duplicate_flags.to_pylist())
        ]
        return pa.array(group_spans, pa.list_(_ARROW_SPANS_TYPE))

    groups = (
        blocks.groupBy("seed", "block")
        .agg((F.sum(F.size("starts")) > 1).alias("has_twin"))
        .groupBy("seed")
        .agg(F.collect_list(F.struct("block", "has_twin")).alias("members"))
        .filter((F.size("members") > 1) | F.col("members")[0]["has_twin"])
        .select(
            "members.block",
            parse_groups("members.block", "members.has_twin").alias("spans"),
        )
    )
    block_spans = groups.select(F.inline(F.arrays_zip("block", "spans"))).filter(
        F.size("spans") > 0
    )
    return block_spans.select(text_digest(F.col("block")).alias("block_key"), "spans")


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return a struct of the remaining ``text``, merged ``spans`` and ``removed`` word count; null for null spans."""
    schema = pa.struct(
        [("text", pa.string()), ("spans", _ARROW_SPANS_TYPE), ("removed", pa.int64())]
    )

    def remove_from_text(
        raw_text: bytes, text_spans: list[dict] | None
    ) -> tuple | None:
        if text_spans is None:
            return None
        merged = merge_spans((span["start"], span["end"]) for span in text_spans)
        tokens = re.findall(rb"(?:\A\s*)?\S+\s*", raw_text)
        bounds = [0, *(offset for span in merged for offset in span), len(tokens)]
        remaining_text = b"".join(
            b"".join(tokens[start:end]) for start, end in zip(bounds[::2], bounds[1::2])
        )
        return (
            remaining_text.decode(errors="replace"),
            merged,
            sum(end - start for start, end in merged),
        )

    @F.arrow_udf(f"struct<text: string, spans: {_SPANS_TYPE}, removed: bigint>")
    def remove_from_batch(texts: pa.Array, batch_spans: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_from_text, as_bytes(texts), batch_spans.to_pylist()), schema
        )

    return remove_from_batch(F.when(spans.isNotNull(), text), spans)
