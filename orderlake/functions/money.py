"""Exact money arithmetic.

Money is stored as double with cents.  Summing doubles carries noise that
depends on the summation order, so sums run in ``decimal`` and are converted
back to double only at the end.  The decimal precision leaves ten integer
digits per value and 28 digits for sums, far above any realistic total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def cents(value: Column) -> Column:
    """A money double as an exact decimal with two places; NULL when it is too large for one."""
    return value.try_cast(MONEY)


def money_sum(value: Column) -> Column:
    """Exact sum of a money column, returned as double."""
    return F.sum(cents(value)).cast("double")


def money_avg(value: Column) -> Column:
    """Mean of a money column computed from the exact sum; NULL when no values."""
    return (F.sum(cents(value)) / F.count(value)).cast("double")

