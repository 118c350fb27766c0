"""Integer arithmetic and common aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod

from netweir.functions.columns import column

MIN_LONG = -(2**63)


def trunc_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide longs, truncating towards zero. Spark's `/` casts to double and can lose precision."""
    return call_function("div", column(dividend), lit(divisor))


def ceil_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide a non-negative long by a positive long, rounding up."""
    return trunc_div(column(dividend) + (divisor - 1), divisor)


def floor_to(value: Column | str, step: int) -> Column:
    """Round `value` down to a multiple of `step`."""
    return column(value) - pmod(column(value), lit(step))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))
