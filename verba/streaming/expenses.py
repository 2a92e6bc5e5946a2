"""Keep the cleaned expense table, monthly totals and the registry work list
current while landed files stream in.

Files may be delivered in any order. Spark's state store holds the first arrival of
each document code, so a batch touches only the codes it brings, however much has
landed before. Each batch appends to three logs under the job folder, written
to a folder of its own epoch so that a replayed batch rewrites the same rows:

* ``changes``: typed expense rows that became the first arrival of their code;
* ``totals``: signed (legislator, year, month) deltas: the new first arrival
  adds, the row it displaced subtracts;
* ``suppliers``: signed counts per company supplier id, the same way.

Only a batch with files that arrived before others already processed looks up the
rows they displace. At the end of a run the changes are merged into ``expenses``,
the cleaned table; each version has a folder of its own, and readers take the newest
(:func:`current_expenses`). Totals and the work list are folds of their small logs
(:func:`current_totals`, :func:`current_worklist`). Offsets and commits live
in the streaming checkpoint, so a restarted job resumes after the last
committed batch and processes no file twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verba.operators import first_by
from verba.plans import silver
from verba.sources import payloads, sinks
from verba.sources.landing import RECORD_ORDER, spread_few_files

MONEY = "decimal(18,2)"
_ARRIVAL = list(RECORD_ORDER)


def _epoch_path(base: str, log: str, epoch: int) -> str:
    return f"{base.rstrip('/')}/{log}/epoch={epoch}"


def _log(spark: SparkSession, base: str, log: str, before_epoch: int | None = None) -> DataFrame | None:
    df = sinks.read_table(spark, f"{base.rstrip('/')}/{log}")
    if df is not None and before_epoch is not None:
        df = df.where(F.col("epoch") < before_epoch)
    return df


def _deltas(rows: DataFrame, sign: int) -> tuple[DataFrame, DataFrame]:
    totals = rows.select(
        "deputado_id", "ano_referencia", "mes_referencia",
        (F.col("valor_liquido") * sign).cast(MONEY).alias("d_valor"),
        F.lit(sign).cast("bigint").alias("d_notas"),
        (F.col("valor_liquido").isNotNull().cast("bigint") * sign).alias("d_valores"),
    )
    sups = rows.where(F.length("cnpj_cpf_fornecedor") >= 14).select(
        F.col("cnpj_cpf_fornecedor").alias("cnpj"), F.lit(sign).cast("bigint").alias("d_n"))
    return totals, sups


def first_arrivals(pages: DataFrame) -> DataFrame:
    """The first arrival of each document code in a stream of landed pages: ``cod_documento, row, first, last``.

    ``row.seen`` is the time of the batch that brought it, ``first`` and ``last`` those of the code's batches.
    """
    typed = silver.typed_expenses(payloads.flatten_expenses(pages)).withColumn("seen", F.current_timestamp())
    row = F.struct(*[c for c in typed.columns if c != "cod_documento"])
    return typed.groupBy("cod_documento").agg(
        F.min_by(row, F.struct(*_ARRIVAL)).alias("row"), F.min("seen").alias("first"), F.max("seen").alias("last"))


def process_expense_batch(batch: DataFrame, epoch: int, out_dir: str) -> None:
    """Adds the codes whose first arrival came with this batch to the logs."""
    spark = batch.sparkSession
    path = _epoch_path(out_dir, "changes", epoch)
    new = batch.where("row.seen = last").select("cod_documento", "row.*", (F.col("first") < F.col("last")).alias("late"))
    new.drop("seen").write.mode("overwrite").parquet(path)
    winners = spark.read.parquet(path)
    plus_t, plus_s = _deltas(winners, 1)
    late = winners.where("late").select(F.col("cod_documento").alias("_k"))
    if not late.isEmpty():
        stored = _log(spark, out_dir, "changes", before_epoch=epoch)
        relevant = stored.join(late, stored["cod_documento"].eqNullSafe(late["_k"]), "left_semi")
        displaced = first_by(relevant, ["cod_documento"], _ARRIVAL, [c for c in silver.EXPENSE_COLUMNS if c != "cod_documento"])
        minus_t, minus_s = _deltas(displaced, -1)
        plus_t, plus_s = plus_t.unionByName(minus_t), plus_s.unionByName(minus_s)
    plus_t.groupBy("deputado_id", "ano_referencia", "mes_referencia").agg(
        F.sum("d_valor").cast(MONEY).alias("d_valor"), F.sum("d_notas").alias("d_notas"),
        F.sum("d_valores").alias("d_valores"),
    ).write.mode("overwrite").parquet(_epoch_path(out_dir, "totals", epoch))
    plus_s.groupBy("cnpj").agg(F.sum("d_n").alias("d_n")).write.mode("overwrite").parquet(
        _epoch_path(out_dir, "suppliers", epoch))


def process_rejects(batch: DataFrame, epoch: int, out_dir: str) -> None:
    """Stores the files of a batch that were not accepted, with a reason."""
    rejects = payloads.validation(batch, "ceap_pages").where(~F.col("valido"))
    rejects.select("path", "batch_id", "landed_at", "motivo").write.mode("overwrite").parquet(
        _epoch_path(out_dir, "quarantine", epoch))


def merge_changes(spark: SparkSession, out_dir: str) -> None:
    """Upserts the changes since the last version of the ``expenses`` table into a new one."""
    changes = _log(spark, out_dir, "changes")
    if changes is None:
        return
    newest = changes.agg(F.max("epoch")).first()[0]
    stored = _log(spark, out_dir, "expenses")
    done = None if stored is None else stored.agg(F.max("epoch")).first()[0]
    if newest is None or (done is not None and done >= newest):
        return
    columns = [*_ARRIVAL, *silver.EXPENSE_COLUMNS]
    rows = changes.select(*columns) if done is None else (
        changes.where(F.col("epoch") > done).select(*columns).unionByName(
            stored.where(F.col("epoch") == done).select(*columns)))
    merged = first_by(rows, ["cod_documento"], _ARRIVAL, [c for c in columns if c != "cod_documento"])
    merged.write.mode("overwrite").parquet(_epoch_path(out_dir, "expenses", newest))


def process_registry_batch(batch: DataFrame, epoch: int, out_dir: str) -> None:
    """Records the normalised CNPJ of every accepted registry file of a batch."""
    companies = silver.silver_companies(payloads.flatten_companies(spread_few_files(batch))).select("cnpj").where(
        F.col("cnpj").isNotNull())
    companies.write.mode("overwrite").parquet(_epoch_path(out_dir, "registry", epoch))


def publish_worklist(spark: SparkSession, out_dir: str) -> None:
    """Replaces the ``worklist`` table under the job folder by the current work list."""
    sinks.overwrite(current_worklist(spark, out_dir), sinks.table_path(out_dir, "worklist"))


def _handler(process, out_dir: str, publish: bool):
    def handle(batch: DataFrame, epoch: int) -> None:
        process(batch, epoch, out_dir)
        if publish:
            publish_worklist(batch.sparkSession, out_dir)

    return handle


def _pages(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    """The landing table as a stream of its files."""
    landed = spark.read.parquet(source)
    reader = spark.readStream.schema(landed.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = landed.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + source.rstrip("/").split("/")[-1]):
        # A landing table held in a single file: watch its folder for that name.
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _run(stream: DataFrame, checkpoint: str, handler, mode: str = "append") -> None:
    """Processes everything not yet committed, then stops."""
    writer = stream.writeStream.foreachBatch(handler).outputMode(mode).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def run_expense_stream(
    spark: SparkSession, source: str, out_dir: str, max_files_per_batch: int | None = None, publish: bool = False
) -> None:
    """Processes every expense landing file not yet committed, then stops.

    With ``publish``, the registry work list is stored after every batch.

    ``source`` is the landing folder (or file pattern) of expense pages.
    """
    pages = _pages(spark, source, max_files_per_batch)
    cores = spark.sparkContext.defaultParallelism
    if len(spark.read.parquet(source).inputFiles()) < cores:
        pages = pages.repartition(cores)
    checkpoints = os.path.join(out_dir, "_checkpoints")
    _run(pages, os.path.join(checkpoints, "rejects"), _handler(process_rejects, out_dir, False))
    # Kept on disk: the codes seen so far may exceed the executors' memory.
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        _run(first_arrivals(pages), os.path.join(checkpoints, "first-arrivals"),
             _handler(process_expense_batch, out_dir, publish), mode="update")
    finally:
        spark.conf.set(provider, before)
    merge_changes(spark, out_dir)


def run_registry_stream(
    spark: SparkSession, source: str, out_dir: str, max_files_per_batch: int | None = None, publish: bool = False
) -> None:
    """Processes every registry landing file not yet committed, then stops."""
    _run(_pages(spark, source, max_files_per_batch), os.path.join(out_dir, "_checkpoints", "registry"),
         _handler(process_registry_batch, out_dir, publish))


def current_expenses(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cleaned expense table as of the last completed run."""
    versions = _log(spark, out_dir, "expenses")
    if versions is None:
        # No accepted record so far: the changes are empty.
        return _log(spark, out_dir, "changes").select(*silver.EXPENSE_COLUMNS)
    newest = versions.agg(F.max("epoch")).first()[0]
    return versions.where(F.col("epoch") == F.lit(newest)).select(*silver.EXPENSE_COLUMNS)


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Monthly totals per legislator as of the last committed batch."""
    deltas = _log(spark, out_dir, "totals")
    folded = deltas.groupBy("deputado_id", "ano_referencia", "mes_referencia").agg(
        F.sum("d_valor").alias("v"), F.sum("d_notas").alias("qtd_notas"), F.sum("d_valores").alias("n"))
    return folded.where(F.col("qtd_notas") > 0).select(
        "deputado_id", "ano_referencia", "mes_referencia",
        F.when(F.col("n") > 0, F.col("v")).cast(MONEY).alias("valor_total"), "qtd_notas")


def current_worklist(spark: SparkSession, out_dir: str) -> DataFrame:
    """Company suppliers seen so far that no accepted registry file covers yet."""
    sups = _log(spark, out_dir, "suppliers")
    if sups is None:
        return spark.createDataFrame([], "cnpj string")
    active = sups.groupBy("cnpj").agg(F.sum("d_n").alias("n")).where(F.col("n") > 0).select("cnpj")
    registry = _log(spark, out_dir, "registry")
    if registry is None:
        return active
    return active.join(registry.select("cnpj").distinct(), "cnpj", "left_anti")
