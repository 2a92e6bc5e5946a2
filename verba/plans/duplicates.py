"""Supplier invoices that were reimbursed more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
#: What tells invoices apart; instalments of one invoice are no duplicates.
INVOICE = ["cnpj_cpf_fornecedor", "num_documento", "parcela"]


def _claims(expenses: DataFrame) -> DataFrame:
    return expenses.where(
        F.col("cnpj_cpf_fornecedor").isNotNull() & F.col("num_documento").isNotNull() & (F.col("valor_liquido") > 0))


def duplicate_invoices(expenses: DataFrame, names: DataFrame) -> DataFrame:
    """Invoices claimed by at least two documents, with the amount possibly overpaid."""
    total = F.sum("valor_liquido")
    repeated = _claims(expenses).groupBy(*INVOICE).agg(
        F.count(F.lit(1)).alias("qtd_documentos"),
        F.count_distinct("deputado_id").alias("qtd_parlamentares"),
        total.cast(MONEY).alias("valor_total"),
        (total - F.max("valor_liquido")).cast(MONEY).alias("valor_excedente"),
    ).where(F.col("qtd_documentos") > 1)
    named = repeated.join(names.select("cnpj_cpf_fornecedor", "nome_fornecedor"), "cnpj_cpf_fornecedor", "left")
    return named.select(*INVOICE, "nome_fornecedor", "qtd_documentos", "qtd_parlamentares", "valor_total",
                        "valor_excedente")


def repeated_claims(lake) -> DataFrame:
    """USR-001, a user rule: a legislator claimed one invoice under two documents or more."""
    hit = _claims(lake.silver_expenses).groupBy("deputado_id", *INVOICE).agg(
        F.count(F.lit(1)).alias("qtd_documentos"), F.sum("valor_liquido").cast(MONEY).alias("valor_total")
    ).where(F.col("qtd_documentos") > 1)
    return hit.select(
        "deputado_id",
        F.lit("USR-001").alias("code"),
        F.lit(2).alias("score"),
        F.concat(F.lit("Nota fiscal "), F.col("num_documento"), F.lit(" reembolsada "),
                 F.col("qtd_documentos").cast("string"), F.lit(" vezes")).alias("description"),
        *INVOICE, "qtd_documentos", "valor_total",
    )
