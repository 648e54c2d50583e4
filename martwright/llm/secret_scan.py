"""Regex-based secret scanning, using a trigram index to prefilter candidate texts for each rule."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import let, cumulative_sum
from martwright.llm.corpus import pack_rows, unpack_rows
from martwright.llm.trigrams import (
    MATCH_ALL,
    TrigramQuery,
    build_trigram_query,
    text_key,
    build_trigram_index,
)
from martwright.operators.joins import join_dimension


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as the leftmost, non-overlapping matches of a Java regex.

    The pattern must never produce an empty match. A match is reported only if its capture ``group`` has at least
    ``least_length`` characters. Shorter matches are discarded but still consume their input.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 0


# Generic secrets: values assigned to credential-like names, cloud access key ids, and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{24,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/:@]{6,}+@"),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) structs sorted by start and then by rule order.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans from different rules may overlap.
    Null or empty text yields an empty array.

    Each rule runs only on texts that satisfy the trigram query derived from its pattern, or on all texts if it
    has no required trigrams. ``postings`` is a precomputed index of ``docs`` from ``build_trigram_index``. If it
    is omitted, an index is built for the trigrams that the rules use.
    """
    if not rules:
        raise ValueError("There must be at least one rule.")
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    prefilters = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    rows = pack_rows(docs, text_key=text_key())
    if prefilters:
        if postings is None:
            postings = build_trigram_index(
                docs, set().union(*(query.trigrams() for query in prefilters.values()))
            )
        rows = join_dimension(
            rows, _find_candidate_texts(postings, prefilters), "text_key"
        )

    def apply_rule(rule_id: int, rule: SecretRule) -> Column:
        is_candidate = (
            F.array_contains("rules", rule_id) if rule_id in prefilters else F.lit(True)
        )
        return _find_match_spans(
            F.coalesce(F.when(is_candidate, F.col("row.text")), F.lit("")),
            rule,
            rule_id,
        )

    def resolve_kind(span: Column) -> Column:
        kind = F.lit([rule.kind for rule in rules])[span["rule"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans = F.sort_array(
        F.concat(*(apply_rule(rule_id, rule) for rule_id, rule in enumerate(rules)))
    )
    return unpack_rows(rows, secrets=F.transform(spans, resolve_kind))


def _find_candidate_texts(
    postings: DataFrame, queries: Mapping[int, TrigramQuery]
) -> DataFrame:
    """Return each ``text_key`` that satisfies at least one query, with the matching rule ids in ``rules``.

    Grouping by text computes the posting list intersections and unions for all queries in a single shuffle, and
    avoids skew from frequent trigrams.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    matching_rule_ids = (
        F.when(query.holds_for(F.col("trigrams")), rule_id)
        for rule_id, query in queries.items()
    )
    return (
        postings.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("text_key")
        .agg(F.collect_set("trigram").alias("trigrams"))
        .select("text_key", F.array_compact(F.array(*matching_rule_ids)).alias("rules"))
        .filter(F.size("rules") > 0)
    )


def _find_match_spans(text: Column, rule: SecretRule, rule_id: int) -> Column:
    """Return a rule's match spans by summing match and gap lengths, since Spark does not return match offsets."""

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda s: F.length(s))

    def build_spans(match_lengths: Column) -> Column:
        gap_lengths = F.slice(
            get_lengths(F.split(text, rule.pattern)), 1, F.size(match_lengths)
        )
        deltas = F.when(
            F.size(match_lengths) > 0,
            F.zip_with(gap_lengths, match_lengths, lambda gap, match: gap + match),
        )
        return F.zip_with(
            match_lengths,
            cumulative_sum(deltas.otherwise(match_lengths)),
            lambda length, end: F.struct(
                (end - length).alias("start"),
                F.lit(rule_id).alias("rule"),
                end.alias("end"),
            ),
        )

    spans = let(
        get_lengths(F.regexp_extract_all(text, F.lit(rule.pattern), 0)), build_spans
    )
    if not rule.least_length:
        return spans
    group_lengths = get_lengths(
        F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
    )
    return F.array_compact(
        F.zip_with(
            spans,
            group_lengths,
            lambda span, size: F.when(size >= rule.least_length, span),
        )
    )
