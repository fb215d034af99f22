"""Exact arithmetic for monetary amounts and rates, with no floating-point operations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, try_divide, zeroifnull

MONEY_TOTAL_TYPE = "decimal(24,2)"


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def percent(count: Column, total: Column, result_type: str = "decimal(5,2)") -> Column:
    """Return `count` as a percentage of `total`, or null if `total` is 0.

    The result is rounded half away from zero to two decimal places.
    """
    return F.round(try_divide(count.cast("decimal(19,0)") * 100, total), 2).cast(
        result_type
    )


def sum_money(amount: Column | str) -> Column:
    """Aggregate `amount` into an exact sum, returning 0 if there are no non-null values."""
    return zeroifnull(F.sum(amount)).cast(MONEY_TOTAL_TYPE)
