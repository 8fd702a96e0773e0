"""Forecast error expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def abs_pct_error(actual: Column, predicted: Column) -> Column:
    """``abs(actual - predicted) / actual * 100``; null when the actual is 0 or
    either side is null. The signed actual is the denominator, so a negative
    actual gives a negative error."""
    a = actual.cast("double")
    return F.try_divide(F.abs(a - predicted.cast("double")), a) * F.lit(100.0)


def is_finite(c: Column) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    d = c.cast("double")
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
