"""Predicates and conversions for source string columns.

The source systems represent missing values as an empty string or as spaces, both distinct from null. Only the
space character counts as blank; a tab does not.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column | str) -> Column:
    """Return whether the text is empty or only spaces. Null input returns null."""
    return F.trim(text) == ""


def is_not_blank(text: Column | str) -> Column:
    """Return whether the text contains a non-space character. Null input returns false."""
    return F.coalesce(~is_blank(text), F.lit(False))


def all_not_null(col_names: Iterable[str]) -> Column:
    """Return whether all the columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(
        operator.and_, (F.col(col_name).isNotNull() for col_name in col_names)
    )


def blank_to_null(col_name: str) -> Column:
    """Replace blank values with null, leaving other values untrimmed."""
    return F.when(~is_blank(col_name), F.col(col_name))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return whether the text contains any of the substrings. Case-sensitive; ignores word boundaries."""
    return reduce(
        operator.or_,
        (text.contains(substring) for substring in substrings),
        F.lit(False),
    )


def decode(code: Column, labels: Mapping[int, str]) -> Column:
    """Map a numeric code to its label, or null if unmapped. ``code`` is evaluated only once."""
    label_map = F.create_map(
        *(F.lit(part) for entry in labels.items() for part in entry)
    )
    return F.try_element_at(label_map, code)
