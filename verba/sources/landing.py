"""Landed API responses: one row per landed file, payload kept as raw text.

Every landing table carries ``path, batch_id, seq, landed_at, payload`` plus
the request values of its feed. A restarted landing run can append the same
file twice; such copies share ``path`` and are identical.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verba.operators.materialize import materialize
from verba.operators.sizing import broadcast_if_small
from verba.sources.sinks import read_table

log = logging.getLogger(__name__)

# Landing table -> feed folder name used in its landing paths.
FEEDS = {
    "roster_pages": "camara_deputados",
    "ceap_pages": "camara_ceap",
    "company_files": "brasil_api_cnpj",
    "amendment_pages": "transparencia_emendas",
    "sanction_pages": "transparencia_sancoes",
    "contract_pages": "transparencia_contratos",
    "servant_pages": "transparencia_servidores",
}

LANDING_TABLES = tuple(FEEDS)

# Request values that each landing table keeps beside the columns common to all.
REQUESTS = {
    "roster_pages": "req_legislatura int, req_pagina int",
    "ceap_pages": "req_deputado_id long, req_ano int, req_pagina int",
    "company_files": "req_cnpj string",
    "amendment_pages": "req_nome_autor string, req_ano int, req_pagina int",
    "sanction_pages": "lista string, req_pagina int",
    "contract_pages": "req_codigo_orgao string, req_pagina int",
    "servant_pages": "req_orgao string, req_pagina int",
}

# Arrival order of a landed file; records add their position in the file.
FILE_ORDER = ("landed_at", "batch_id", "seq")
RECORD_ORDER = ("landed_at", "batch_id", "seq", "pos")


def landing_path(landing_dir: str, table: str) -> str:
    return f"{landing_dir.rstrip('/')}/{table}.parquet"


def read_landing(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Reads one landing table from a folder holding ``<table>.parquet``.

    A feed that has never landed is an empty table, so an audit runs without it.
    """
    if table not in FEEDS:
        raise ValueError(f"unknown landing table {table!r}")
    landed = read_table(spark, landing_path(landing_dir, table))
    if landed is None:
        log.warning("%s holds no %s; the feed counts as empty", landing_dir, table)
        return never_landed(spark, table)
    return spread_few_files(landed)


def never_landed(spark: SparkSession, table: str) -> DataFrame:
    """The landing table of a feed without files."""
    common = "path string, batch_id string, seq int, landed_at timestamp"
    return spark.createDataFrame([], f"{common}, {REQUESTS[table]}, payload string")


def spread_few_files(df: DataFrame) -> DataFrame:
    """Spreads a scan of fewer files than cores over all cores.

    Payload parsing is the costly step and a file with one row group is read
    by one task. A large landing area has many files and is left as scanned,
    so no shuffle of raw payloads is added where the scan is already parallel.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) < cores:
        return df.repartition(cores)
    return df


def distinct_files(landed: DataFrame) -> DataFrame:
    """One row per landed file: copies appended by a restarted run share a path.

    Only paths are counted over all files; the payloads of the few repeated ones
    alone are shuffled.
    """
    repeated = materialize(landed.groupBy("path").count().where("count > 1").select("path"), "repeated-files")
    if repeated.isEmpty():
        return landed
    repeated = broadcast_if_small(repeated)
    once = landed.join(repeated, "path", "left_anti")
    return once.unionByName(landed.join(repeated, "path", "left_semi").dropDuplicates(["path"]))


def arrival(*cols: str) -> F.Column:
    """A struct that orders records by arrival."""
    return F.struct(*[F.col(c) for c in cols])
