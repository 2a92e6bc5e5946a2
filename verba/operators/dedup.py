"""Keep one whole row per key, chosen by an explicit order.

Implemented as a grouped ``min_by`` over a struct of the row, so the choice is
made by partial aggregation on the map side and a hot key (a supplier holding
a tenth of all rows, the null key) is collapsed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str | Column], nulls_last: bool) -> Column:
    parts: list[Column] = []
    for o in order:
        c = F.col(o) if isinstance(o, str) else o
        if nulls_last:
            parts.append(c.isNull())
        parts.append(c)
    return F.struct(*[p.alias(f"_o{i}") for i, p in enumerate(parts)])


def _pick(df: DataFrame, keys: Sequence[str], order, keep, nulls_last: bool, pick) -> DataFrame:
    keep = list(keep) if keep is not None else [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in keep])
    chosen = df.groupBy(*keys).agg(pick(row, _order_struct(order, nulls_last)).alias("_row"))
    return chosen.select(*keys, *[F.col("_row").getField(c).alias(c) for c in keep])


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
             keep: Sequence[str] | None = None, nulls_last: bool = False) -> DataFrame:
    """One row per ``keys``: the row that comes first in ``order``.

    Null keys form one group. ``keep`` lists the columns carried (default:
    every non-key column), picked together from the same row.
    """
    return _pick(df, keys, order, keep, nulls_last, F.min_by)


def last_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
            keep: Sequence[str] | None = None, nulls_last: bool = False) -> DataFrame:
    """One row per ``keys``: the row that comes last in ``order``."""
    return _pick(df, keys, order, keep, nulls_last, F.max_by)
