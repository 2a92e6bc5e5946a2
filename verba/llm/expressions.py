"""Column expressions that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The six ASCII white-space characters that separate words.
BLANKS = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

_SUM_BLOCK = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def whole_text(text: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """The words of a text; an empty array if it has none."""
    trimmed = F.trim(text, F.lit(BLANKS))
    none = F.array().cast("array<string>")
    return F.when(trimmed == "", none).otherwise(F.split(trimmed, GAP))


def running_sums(numbers: Column) -> Column:
    """Prefix sums of an array of integers, each including its own number.

    Appending to an array copies it, so the sums are first taken inside blocks
    and the blocks then moved by the sum of all before them.
    """

    def sums(xs: Column) -> Column:
        start = F.array(F.lit(0).cast("long"))
        return F.aggregate(xs, start, lambda acc, x: F.concat(acc, F.array(F.get(acc, F.size(acc) - 1) + x)))

    last = F.greatest(F.floor((F.size(numbers) - 1) / _SUM_BLOCK).cast("int"), F.lit(0))
    blocks = F.transform(
        F.sequence(F.lit(0), last), lambda b: sums(F.slice(numbers, b * _SUM_BLOCK + 1, F.lit(_SUM_BLOCK)))
    )
    return let(
        blocks,
        lambda bs: let(
            sums(F.transform(bs, lambda b: F.get(b, F.size(b) - 1))),
            lambda before: F.flatten(
                F.transform(
                    bs,
                    lambda b, i: F.transform(F.slice(b, F.lit(2), F.size(b)), lambda x: x + F.get(before, i)),
                )
            ),
        ),
    )
