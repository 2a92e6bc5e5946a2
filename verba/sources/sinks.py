"""Writers for bronze, quarantine, silver and gold tables (Parquet by default).

Appends are idempotent per landed file: rows whose ``path`` is already in
the target are dropped before writing, so a rerun after a stop adds no file
twice. Spark's commit protocol keeps a failed write from leaving rows behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """A stored table, or None when it has never been written."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as error:
        # A write that was stopped leaves a folder without files, which has no schema.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def overwrite(df: DataFrame, path: str, fmt: str = "parquet", order: Sequence[str | Column] = ()) -> None:
    """Replaces a table. ``order`` sorts it as a whole (nulls last): of any two files, all rows of one
    come before all rows of the other, so a range of it touches few files."""
    if order:
        df = df.orderBy(*[(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in order])
    df.write.format(fmt).mode("overwrite").save(path)


def store(df: DataFrame, path: str, order: Sequence[str | Column] = ()) -> DataFrame:
    """Replaces a Parquet table and returns it as stored."""
    overwrite(df, path, order=order)
    return df.sparkSession.read.parquet(path)


def stored_keys(spark: SparkSession, path: str, keys: Sequence[str], fmt: str = "parquet") -> DataFrame | None:
    """The different ``keys`` of an append-only table, or None when it has never been written.

    A list of them is kept in the table's folder, with the data file that holds each. Only data files
    written since the list was last used are read; the list needs no writing when records are added, so
    a write that was stopped can't leave the two apart.
    """
    stored = read_table(spark, path, fmt)
    if stored is None:
        return None
    # Readers of the table pass over names that begin with an underscore.
    index = table_path(path, "_keys")
    listed = read_table(spark, index)
    files = {file.rsplit("/", 1)[1]: file for file in stored.inputFiles()}
    known = set() if listed is None else {r.file for r in listed.select("file").distinct().collect()}
    if not known <= files.keys():
        # The table was replaced; its old files no longer count.
        listed, known = None, set()
    new = [file for name, file in files.items() if name not in known]
    if new:
        name = F.element_at(F.split(F.input_file_name(), "/"), -1)
        rows = spark.read.format(fmt).load(new).select(*keys, name.alias("file")).distinct()
        rows.write.mode("overwrite" if listed is None else "append").parquet(index)
    return spark.read.parquet(index).select(*keys)


def append_new(df: DataFrame, path: str, keys: Sequence[str] = ("path",), fmt: str = "parquet") -> int:
    """Appends the rows whose ``keys`` are not stored yet; returns how many there were."""
    stored = stored_keys(df.sparkSession, path, keys, fmt)
    new = df if stored is None else df.join(stored, list(keys), "left_anti")
    before = 0 if stored is None else read_table(df.sparkSession, path, fmt).count()
    new.write.format(fmt).mode("append").save(path)
    return df.sparkSession.read.format(fmt).load(path).count() - before
