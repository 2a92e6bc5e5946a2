"""How far budget amendments have been carried out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verba.functions import percent_of
from verba.operators import last_by
from verba.plans.silver import typed_amendments
from verba.sources.landing import RECORD_ORDER

MONEY = "decimal(18,2)"


def amendment_execution(records: DataFrame) -> DataFrame:
    """Money committed, settled and paid per year and government function.

    The latest landed figures of each amendment count, because payments grow after the first landing.
    """
    amounts = ["valor_empenhado", "valor_liquidado", "valor_pago"]
    latest = last_by(typed_amendments(records), ["codigo_emenda"], RECORD_ORDER, ["ano", "funcao", *amounts])
    unpaid = F.coalesce("valor_pago", F.lit(0)) == 0
    return latest.groupBy("ano", "funcao").agg(
        F.count(F.lit(1)).alias("qtd_emendas"),
        F.count_if(unpaid).alias("qtd_sem_pagamento"),
        *[F.sum(c).cast(MONEY).alias(c) for c in amounts],
    ).withColumn("percentual_pago", percent_of(F.col("valor_pago"), F.col("valor_empenhado")))
