"""Column expressions shared by every table builder.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from verba.functions.text import (
    blank_to_null,
    blank_strings_to_null,
    dash_if_null,
    money_text,
    short_decimal_text,
    strip_cpf_punctuation,
    strip_tax_punctuation,
)
from verba.functions.parse import (
    parse_amount,
    parse_brl_amount,
    parse_br_date,
    parse_date,
    parse_int,
)
from verba.functions.calendar import calendar_month_gap, elapsed_month_gap
from verba.functions.ratio import percent_of

__all__ = [
    "blank_to_null",
    "blank_strings_to_null",
    "dash_if_null",
    "money_text",
    "short_decimal_text",
    "strip_cpf_punctuation",
    "strip_tax_punctuation",
    "parse_amount",
    "parse_brl_amount",
    "parse_br_date",
    "parse_date",
    "parse_int",
    "calendar_month_gap",
    "elapsed_month_gap",
    "percent_of",
]
