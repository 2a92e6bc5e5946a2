"""Dense surrogate keys 1..n in a global order, without a one-task window.

The rows are range-partitioned and sorted once, tagged with their partition
and position (``monotonically_increasing_id`` encodes both), and written to
the checkpoint folder once, so the sampled range bounds are fixed. Per-partition
counts (one row per partition) are turned into offsets and broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verba.operators.materialize import materialize


def _sort_cols(order: Sequence[str | Column], nulls_last: bool) -> list[Column]:
    cols = []
    for o in order:
        c = F.col(o) if isinstance(o, str) else o
        cols.append(c.asc_nulls_last() if nulls_last else c.asc_nulls_first())
    return cols


def dense_key(df: DataFrame, name: str, order: Sequence[str | Column], nulls_last: bool = True) -> DataFrame:
    """Adds ``name`` = 1, 2, ..., n in ascending ``order`` (nulls last by default).

    The order must be total (unique) for the keys to be reproducible.
    """
    tagged = df.orderBy(*_sort_cols(order, nulls_last)).withColumn("_mid", F.monotonically_increasing_id())
    tagged = materialize(tagged, "dense-key")
    part = F.shiftright(F.col("_mid"), 33)
    tagged = tagged.withColumn("_part", part).withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), 33))
    return _numbered(tagged, name, df.columns)


def _numbered(tagged: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    """Numbers rows by their part and their place in it, ``_part`` and ``_local`` (from 0)."""
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, safe to order in one task and broadcast.
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    keyed = tagged.join(F.broadcast(offsets), "_part")
    out = keyed.withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("bigint"))
    return out.select(name, *columns)


def stored_key(table: DataFrame, name: str) -> DataFrame:
    """Adds ``name`` = 1, 2, ..., n to a Parquet table in the order in which it was stored, without sorting it.

    Meant for a table that one write has sorted as a whole: its files are then in order by name.
    """
    place = [F.col("_metadata.file_name").alias("_part"), F.col("_metadata.row_index").alias("_local")]
    return _numbered(table.select("*", *place), name, table.columns)
