"""Exact arithmetic helpers.

Amounts in wei exceed 64 bits, so sums are kept as ``decimal(38,0)`` and only
a final mean becomes a double.  Gas prices are summed as decimals too: a
month of gas prices can pass the ``bigint`` range on a full history.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import AMOUNT_TYPE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str) -> Column:
    """Sum as ``decimal(38,0)``, whatever the integer input type."""
    return F.sum(_col(c).cast(AMOUNT_TYPE))


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` as a double, computed from an exact total."""
    return total.cast("double") / count


def mean_of(c: Column | str) -> Column:
    """Mean of the non-NULL values: exact decimal sum over their count."""
    return exact_mean(exact_sum(c), F.count(_col(c)))


def floor_div(total: Column, count: Column) -> Column:
    """``floor(total / count)`` for a decimal total, exactly and without wrapping.

    Spark keeps six places of a decimal quotient, so one of more than 32 digits
    does not fit; it is divided as a double, where a floor no longer shows.
    """
    n = count.cast(AMOUNT_TYPE)
    exact = F.try_divide(total - F.pmod(total, n), n).try_cast(AMOUNT_TYPE)
    return F.coalesce(exact, (total.cast("double") / count).try_cast(AMOUNT_TYPE))


def decimal_digits(c: Column | str) -> Column:
    """Number of decimal digits of ``abs(c)`` with no leading zeros; 0 for zero."""
    v = F.abs(_col(c))
    return F.when(v == 0, F.lit(0)).otherwise(F.length(v.cast("string")))
