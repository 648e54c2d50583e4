"""Relative Lempel-Ziv parsing of a word sequence against reference blocks."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator

# Returns whether the word span [start, end) occurs in the reference.
OccurrencePredicate = Callable[[int, int], bool]


def find_duplicate_spans(
    block: bytes, references: Iterable[bytes], window: int
) -> list[tuple[int, int]]:
    """Return word spans covering exactly the block's n-grams of length ``window`` that occur in a reference.

    Blocks are words joined by single spaces. Factors of at least ``window`` words are used as spans directly. The
    greedy parse can also split a match across two factors (never three, since a factor starting inside a match
    extends at least to its end), so each boundary is also checked for matches starting in the preceding factor.
    """
    words = block.split(b" ")
    reference = b"\n".join(b" %b " % ref for ref in references)

    def in_reference(start: int, end: int) -> bool:
        return b" %b " % b" ".join(words[start:end]) in reference

    factors = list(_factorize(len(words), in_reference))
    spans = [
        (start, end)
        for start, end in factors
        if end - start >= window and in_reference(start, end)
    ]
    for (left_start, boundary), (_, right_end) in zip(factors, factors[1:]):
        candidate_starts = range(
            max(left_start, boundary - window) + 1,
            min(boundary, right_end - window + 1),
        )
        spans += [
            (start, start + window)
            for start in candidate_starts
            if in_reference(start, start + window)
        ]
    return merge_spans(spans)


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _factorize(
    num_words: int, in_reference: OccurrencePredicate
) -> Iterator[tuple[int, int]]:
    """Parse greedily from left to right, yielding the longest reference match, or a single word if there is none."""
    start = 0
    while start < num_words:
        end = start + 1
        if end < num_words and in_reference(start, end + 1):
            end += bisect_left(
                range(end + 1, num_words + 1),
                True,
                key=lambda stop: not in_reference(start, stop),
            )
        yield start, end
        start = end
