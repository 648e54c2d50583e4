"""A keyed permutation of the integers in [0, n) for arbitrary n, as a Spark expression.

Implements the generalized Feistel cipher with cycle walking from Black and Rogaway, "Ciphers with Arbitrary Finite
Domains" (2002).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.llm.arrays import let

# Maps a round number and one half of the value to a key-dependent long.
RoundFunction = Callable[[Column, Column], Column]


def permute(
    value: Column, domain_size: Column, round_fn: RoundFunction, num_rounds: int
) -> Column:
    """Map ``value`` through a permutation of [0, ``domain_size``), for domain sizes from 1 to 10**18.

    The cipher permutes the cells of a nearly square grid with at least ``domain_size`` cells. An out-of-range
    result is re-encrypted until it is back in range (cycle walking). No out-of-range cell is visited twice, so
    their count bounds the number of iterations. They fill less than one row, so only about one in
    sqrt(``domain_size``) values needs cycle walking.
    """

    def permute_on_grid(grid: Column) -> Column:
        rows = grid["rows"]
        columns = grid["columns"]
        size = grid["size"]

        def apply_round(cell: Column, round_number: Column) -> Column:
            left = integer_divide(cell, columns)
            right = cell % columns
            return (
                right * rows
                + (left + F.pmod(round_fn(round_number, right), rows)) % rows
            )

        def encrypt(cell: Column) -> Column:
            return F.aggregate(
                F.sequence(F.lit(1), F.lit(num_rounds)), cell, apply_round
            )

        def cycle_walk(cell: Column) -> Column:
            out_of_range = F.sequence(size, rows * columns - 1)
            result = F.aggregate(
                out_of_range,
                cell,
                lambda acc, _: F.when(acc < size, acc).otherwise(encrypt(acc)),
            )
            return F.when(cell >= size, result).otherwise(cell)

        return let(encrypt(value.cast("bigint")), cycle_walk)

    return let(let(domain_size.cast("bigint"), _grid_dimensions), permute_on_grid)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division. Unlike ``/``, this is exact for all longs."""
    return F.call_function("div", dividend, F.lit(divisor))


def _grid_dimensions(size: Column) -> Column:
    rows = F.ceil(F.sqrt(size))
    return F.struct(
        size.alias("size"),
        rows.alias("rows"),
        integer_divide(size + rows - 1, rows).alias("columns"),
    )
