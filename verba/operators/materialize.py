"""Cut lineage by writing a table into the shared checkpoint folder.

Writing Parquet computes the plan once (an eager ``Dataset.checkpoint``
computes it twice unless persisted), stores it columnar and compressed, and
lets later reads prune columns and push filters. The folder is the one the
cluster names in ``spark.checkpoint.dir``, so the table survives the loss of
any executor. ``discard`` deletes a table as soon as nothing reads it any more;
once the results that read them are stored, ``remove_materialized`` deletes all
tables that this process wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verba.session import new_work_dir

_written: dict[str, DataFrame] = {}


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Writes ``df`` under the checkpoint folder and returns it read back."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    _written[path] = df.sparkSession.read.parquet(path)
    return _written[path]


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def discard(*tables: DataFrame) -> None:
    """Deletes tables that ``materialize`` returned; only for those that no later result is derived from."""
    for path in [path for path, df in _written.items() if any(df is table for table in tables)]:
        _delete(_written.pop(path).sparkSession, path)


def remove_materialized(spark: SparkSession) -> None:
    """Deletes every table this process has materialised; DataFrames that still read one fail afterwards."""
    while _written:
        _delete(spark, _written.popitem()[0])
