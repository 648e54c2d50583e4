"""Trigram indexing of texts, and conversion of regular expressions to Boolean trigram queries.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase
printable ASCII. Unsupported regex constructs add no constraints, so a query never rejects a text that matches
the pattern.
"""

from __future__ import annotations

import operator
import re
import warnings
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.corpus import text_or_empty

# Maximum number of exact strings to enumerate for a subpattern.
_MAX_EXACT_STRINGS = 16
_PRINTABLE = range(0x20, 0x7F)
# Syntax that Python accepts but interprets differently from Java: nested character classes and vertical whitespace.
_JAVA_ONLY_SYNTAX = re.compile(r"(?<!\\)\[(?:\\.|[^\]\\])*\[|\\v")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if ``needs_all``) or OR of terms, where each term is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset[str | TrigramQuery] = frozenset()

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def holds_for(self, trigrams: Column) -> Column:
        """Return a predicate that evaluates the query against an array of a text's trigrams."""
        predicates = (
            (
                F.array_contains(trigrams, t)
                if isinstance(t, str)
                else t.holds_for(trigrams)
            )
            for t in self.terms
        )
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            predicates,
            F.lit(self.needs_all),
        )


MATCH_ALL = TrigramQuery(needs_all=True)


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Return a query satisfied by every text that contains a match, or ``MATCH_ALL`` if no trigram is required."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error", category=FutureWarning):
            return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except (re.error, FutureWarning):
        return MATCH_ALL


def build_trigram_index(
    docs: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index with one (``trigram``, ``text_key``) row per distinct trigram in each document.

    Pass ``vocabulary`` to index only the trigrams of known queries. A full index can be stored and used for any query.
    """
    trigram_regex = (
        "[ -~]{3}" if vocabulary is None else _build_trigram_regex(sorted(vocabulary))
    )
    matches = F.array_distinct(
        F.regexp_extract_all(text_or_empty(), F.lit(f"(?i)(?=({trigram_regex}))"), 1)
    )
    trigrams = F.array_distinct(F.transform(matches, lambda trigram: F.lower(trigram)))
    return docs.select(text_key().alias("text_key"), "text").select(
        F.explode(trigrams).alias("trigram"), "text_key"
    )


def text_key() -> Column:
    """Return a text's index key. Hash collisions merge the texts' trigrams, which only adds extra candidates."""
    return F.xxhash64(text_or_empty())


def _build_trigram_regex(trigrams: list[str]) -> str:
    """Build a regex from sorted trigrams, grouped by first character so that each prefix is tested once."""
    branches = (
        f"{re.escape(prefix)}(?:{'|'.join(re.escape(trigram[1:]) for trigram in group)})"
        for prefix, group in groupby(trigrams, key=lambda trigram: trigram[0])
    )
    return "|".join(branches) or "(?!)"


def _analyze_sequence(items: Iterable[tuple]) -> frozenset[str] | TrigramQuery:
    """Return the exact strings a sequence of regex items matches, or a trigram query if they can't be enumerated."""
    required, exact_strings = [], frozenset({""})
    for item_info in map(_analyze_item, items):
        if isinstance(item_info, TrigramQuery):
            required, exact_strings = [
                *required,
                _as_query(exact_strings),
                item_info,
            ], frozenset({""})
        elif len(exact_strings) * len(item_info) > _MAX_EXACT_STRINGS:
            required, exact_strings = [*required, _as_query(exact_strings)], item_info
        else:
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in item_info
            )
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _analyze_item(item: tuple) -> frozenset[str] | TrigramQuery:
    match item:
        case (syntax.LITERAL, code) if code in _PRINTABLE:
            return frozenset({chr(code).lower()})
        case (syntax.RANGE, (low, high)) if high - low < _MAX_EXACT_STRINGS:
            return _analyze_alternation(
                [_analyze_item((syntax.LITERAL, code)) for code in range(low, high + 1)]
            )
        case (syntax.IN, members):
            return _analyze_alternation([_analyze_item(member) for member in members])
        case (syntax.BRANCH, (_, branches)):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case (syntax.SUBPATTERN, (*_, inner)) | (syntax.ATOMIC_GROUP, inner):
            return _analyze_sequence(inner)
        case (
            syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT,
            (min_repeats, max_repeats, inner),
        ):
            if max_repeats == 1:
                return _analyze_alternation(
                    [
                        _analyze_sequence(inner),
                        _analyze_sequence(list(inner) * min_repeats),
                    ]
                )
            return _as_query(_analyze_sequence(list(inner) * min(min_repeats, 3)))
        case (syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _):
            return frozenset({""})
    return MATCH_ALL


def _analyze_alternation(
    branches: list[frozenset[str] | TrigramQuery],
) -> frozenset[str] | TrigramQuery:
    if all(isinstance(branch, frozenset) for branch in branches):
        exact_strings = frozenset().union(*branches)
        if len(exact_strings) <= _MAX_EXACT_STRINGS:
            return exact_strings
    return _any_of(map(_as_query, branches))


def _as_query(known: frozenset[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset().union(
            *(query.terms if query.needs_all else {query} for query in queries)
        ),
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    clauses = frozenset(queries)
    if MATCH_ALL in clauses:
        return MATCH_ALL
    return next(iter(clauses)) if len(clauses) == 1 else TrigramQuery(False, clauses)
