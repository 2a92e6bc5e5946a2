"""What newly landed files change in the audit's alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALERT_KEY = ["deputado_id", "code", "cnpj_cpf", "cod_documento"]


def alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every alert of two audits: new (``nova``), gone (``encerrada``) or kept (``mantida``).

    Both sides are grouped together, so null ids match each other and no join is needed.
    """
    sides = before.withColumn("later", F.lit(False)).unionByName(after.withColumn("later", F.lit(True)))
    per = sides.groupBy(*ALERT_KEY).agg(
        F.bool_or(~F.col("later")).alias("was"),
        F.bool_or("later").alias("now"),
        F.max("score").alias("score"),
        F.max(F.when(~F.col("later"), F.col("description"))).alias("descricao_antes"),
        F.max(F.when(F.col("later"), F.col("description"))).alias("descricao_depois"),
    )
    status = F.when(~F.col("was"), "nova").when(~F.col("now"), "encerrada").otherwise("mantida")
    return per.select(*ALERT_KEY, status.alias("situacao"), "score", "descricao_antes", "descricao_depois")
