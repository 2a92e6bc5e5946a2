"""Month gaps between two dates, in the two ways the audit rules count them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_month_gap(start: Column, end: Column) -> Column:
    """Month boundaries crossed: 12 x year difference + month difference; days ignored."""
    return (F.lit(12) * (F.year(end) - F.year(start)) + (F.month(end) - F.month(start))).cast("int")


def elapsed_month_gap(start: Column, end: Column) -> Column:
    """Whole elapsed months, day of month included (31-day months, month ends aligned)."""
    return F.floor(F.months_between(end, start, roundOff=False)).cast("int")
