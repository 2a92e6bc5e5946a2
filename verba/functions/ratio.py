"""Exact half-up ratios of money amounts.

A ratio is computed as an integer quotient on cents, so no intermediate
rounding can move it across a half: Spark's decimal division keeps only six
decimals, which would round 0.2249996 to 0.225000 and then to 0.23.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def half_up_quotient(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to an integer, exactly.

    Both arguments must hold integral values (e.g. cents); null when ``den``
    is 0 or null.
    """
    n = F.abs(num).cast(_INT) * 2 + F.abs(den).cast(_INT)
    d = F.abs(den).cast(_INT) * 2
    q = ((n - n % d) / d).cast(_INT)
    signed = F.when((num < 0) != (den < 0), -q).otherwise(q)
    return F.when(den != 0, signed)


def _cents(c: Column) -> Column:
    return (c.cast("decimal(38,2)") * 100).cast(_INT)


def percent_of(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` rounded half-up to 2 places; null when whole is 0 or null."""
    hundredths = half_up_quotient(_cents(part) * 10000, _cents(whole))
    return (hundredths.cast("decimal(38,2)") / 100).cast("decimal(20,2)")


def mean_money(total: Column, count: Column) -> Column:
    """``total / count`` rounded half-up to cents (``decimal(18,2)``)."""
    cents = half_up_quotient(_cents(total), count.cast(_INT))
    return (cents.cast("decimal(38,2)") / 100).cast("decimal(18,2)")
