"""Companies linked by partners: money that reaches a network, and kin of sanctioned firms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verba.operators import broadcast_if_small

MONEY = "decimal(18,2)"


def network_exposure(groups: DataFrame, activity: DataFrame) -> DataFrame:
    """Spending per group of linked companies with at least one paid company.

    ``groups`` as from ``partner_company_groups``, ``activity`` per legislator and supplier.
    """
    paid = activity.join(groups, activity["cnpj_cpf_fornecedor"] == groups["cnpj"])
    return paid.groupBy("grupo").agg(
        F.first("tamanho").alias("tamanho"),
        F.count_distinct("cnpj").alias("qtd_empresas"),
        F.count_distinct("deputado_id").alias("qtd_parlamentares"),
        F.sum("total_recebido").cast(MONEY).alias("total_recebido"),
        F.sum("qtd_notas").cast("bigint").alias("qtd_notas"),
    )


def sanctioned_partner_links(
    worklist: DataFrame, expenses: DataFrame, partners: DataFrame, sanctions: DataFrame
) -> DataFrame:
    """Unlisted suppliers that share a partner's name with a company in a sanction register.

    Names are equal but for case. They are candidates for manual review, not alerts: partner ids are masked.
    """
    listed = sanctions.where(F.col("cnpj").isNotNull()).groupBy("cnpj").agg(
        F.array_join(F.sort_array(F.collect_set("lista")), ",").alias("listas"))
    named = partners.where(F.col("cnpj").isNotNull() & F.col("nome_socio").isNotNull()).select(
        "cnpj", F.lower("nome_socio").alias("nome_socio")).distinct()
    firms = named.join(listed, "cnpj").withColumnRenamed("cnpj", "cnpj_sancionada")
    suppliers = worklist.join(listed, "cnpj", "left_anti").join(named, "cnpj")
    # Names of sanctioned firms' partners are few; where they aren't, a very common one is split at run time.
    links = suppliers.join(broadcast_if_small(firms), "nome_socio")
    received = expenses.groupBy(F.col("cnpj_cpf_fornecedor").alias("cnpj")).agg(
        F.sum("valor_liquido").cast(MONEY).alias("total_recebido"))
    return links.join(received, "cnpj", "left").select(
        "cnpj", "cnpj_sancionada", "nome_socio", "listas", "total_recebido")
