"""Strict parsers from landed text to typed values; bad text gives null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^-?[0-9]+$"
_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
_ISO_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(T.*)?$"
_BR_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str, type_name: str = "int") -> Column:
    """Text of an integer ('2019', '-3') to an integer; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER), c.try_cast(type_name))


def parse_amount(c: Column | str) -> Column:
    """Plain decimal text to ``decimal(18,2)``, rounded half-up.

    Accepts an optional minus, digits and an optional '.' with digits;
    '1.234,56', blanks and letters give null.
    """
    c = _col(c)
    return F.when(c.rlike(_PLAIN_DECIMAL), c.try_cast("decimal(18,2)"))


def parse_brl_amount(c: Column | str) -> Column:
    """Brazilian money text ('2.160.655,00') to ``decimal(18,2)``.

    Every '.' is removed and ',' becomes '.', so a plain '1500.50' is read as
    150050.00, as the source feed's own loader did; '-' and letters give null.
    """
    c = _col(c)
    return parse_amount(F.translate(F.translate(c, ".", ""), ",", "."))


def parse_br_date(c: Column | str) -> Column:
    """'dd/MM/yyyy' text to a date; impossible dates and other text give null."""
    c = _col(c)
    return F.when(c.rlike(_BR_DATE), F.try_to_date(c, "dd/MM/yyyy"))


def parse_date(c: Column | str) -> Column:
    """'YYYY-MM-DD' (optionally followed by 'T' and a time), else 'dd/MM/yyyy'."""
    c = _col(c)
    iso = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    return F.when(c.rlike(_ISO_DATE), iso).otherwise(parse_br_date(c))
