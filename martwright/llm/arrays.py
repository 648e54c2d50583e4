"""Array expressions with no built-in Spark equivalent."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` or its lambdas reference it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def cumulative_sum(values: Column, element_type: str = "bigint") -> Column:
    """Return the inclusive prefix sums of an array. The offset doubles on each pass, for O(n log n) work."""

    def add_shifted(totals: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return F.transform(
            totals,
            lambda total, index: total
            + F.coalesce(F.get(totals, index - offset), F.lit(0)),
        )

    def prefix_scan(array: Column) -> Column:
        steps = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(steps, array.cast(f"array<{element_type}>"), add_shifted)

    return let(values, prefix_scan)
