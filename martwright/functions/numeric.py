"""Rounding helpers that tolerate floating-point error, so results do not depend on summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDING_TOLERANCE = 1e-7


def round_to_bigint(value: Column) -> Column:
    """Round to the nearest bigint, with ties (within tolerance) away from zero. Return null if not representable."""
    return (value + F.signum(value) * (0.5 + ROUNDING_TOLERANCE)).try_cast("bigint")


def snap_to_zero(value: Column, tolerance: float = ROUNDING_TOLERANCE) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with zero."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)
