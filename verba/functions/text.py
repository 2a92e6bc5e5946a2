"""Text clean-up and display formatting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Exactly '' becomes null; blanks and other text are kept as they are."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def blank_strings_to_null(df: DataFrame) -> DataFrame:
    """Applies :func:`blank_to_null` to every top-level string column."""
    return df.select(
        *[
            blank_to_null(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def strip_tax_punctuation(c: Column | str) -> Column:
    """Removes every '.', '/' and '-' from a CNPJ or CPF."""
    return F.translate(_col(c), "./-", "")


def strip_cpf_punctuation(c: Column | str) -> Column:
    """Removes every '.' and '-' from a CPF; masking '*' characters stay."""
    return F.translate(_col(c), ".-", "")


def short_decimal_text(c: Column | str) -> Column:
    """A decimal written with '.' and no trailing zeros past the first decimal.

    ``45.50`` -> ``45.5``, ``100.00`` -> ``100.0``, ``41.27`` -> ``41.27``.
    """
    s = _col(c).cast("string")
    has_point = s.contains(".")
    trimmed = F.regexp_replace(s, "0+$", "")
    trimmed = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    return F.when(has_point, trimmed).otherwise(F.concat(s, F.lit(".0")))


def money_text(c: Column | str) -> Column:
    """Money rounded half-up to 2 places, ',' between thousands: ``1,234.56``.

    The value is rounded before ``format_number``, which on its own would
    round ties to even.
    """
    c = _col(c)
    return F.format_number(F.round(c.cast("decimal(38,6)"), 2), 2)


def dash_if_null(c: Column | str) -> Column:
    """Writes a missing part of a summary line as '-'."""
    return F.coalesce(_col(c).cast("string"), F.lit("-"))
