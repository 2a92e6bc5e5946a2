"""Suppliers whose standing or identity needs a second look."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from verba.functions import blank_to_null, strip_tax_punctuation
from verba.operators import broadcast_if_small, last_by
from verba.sources.landing import FILE_ORDER

MONEY = "decimal(18,2)"


def inactive_periods(companies: DataFrame) -> DataFrame:
    """From which day (``desde``) until which (``ate``, excluded) the registry showed a company as not active.

    ``companies`` holds all landed snapshots. The last one of a day counts from that day until the next
    day with a snapshot.
    """
    snapshots = companies.select(
        strip_tax_punctuation(blank_to_null("cnpj")).alias("cnpj"),
        F.to_date(F.to_utc_timestamp("landed_at", F.current_timezone())).alias("desde"),
        F.col("descricao_situacao_cadastral").alias("situacao"),
        *FILE_ORDER,
    ).where(F.col("cnpj").isNotNull())
    days = last_by(snapshots, ["cnpj", "desde"], FILE_ORDER, ["situacao", "landed_at"])
    dated = days.withColumn("ate", F.lead("desde").over(Window.partitionBy("cnpj").orderBy("desde")))
    return dated.where((F.col("situacao") != "") & (F.upper("situacao") != "ATIVA"))


def inactive_supplier_payments(expenses: DataFrame, companies: DataFrame) -> DataFrame:
    """Expenses paid to a company that was known not to be active on their date.

    Only snapshots landed by that date count: a later one doesn't show how the company stood before.
    """
    periods = broadcast_if_small(inactive_periods(companies))
    day = F.col("data_documento")
    then = (F.col("desde") <= day) & (F.col("ate").isNull() | (day < F.col("ate")))
    return expenses.join(periods, (F.col("cnpj_cpf_fornecedor") == F.col("cnpj")) & then).select(
        "cod_documento", "deputado_id", "cnpj", "data_documento", "valor_liquido", "situacao",
        F.col("landed_at").alias("consultado_em"))


@F.pandas_udf(StringType())
def _decomposed(names: pd.Series) -> pd.Series:
    return names.str.lower().str.normalize("NFD")


def plain_name(name: Column | str) -> Column:
    """A name without regard to case, accents and spacing; null when nothing is left of it."""
    letters = F.regexp_replace(_decomposed(name), r"\p{M}+", "")
    return blank_to_null(F.trim(F.regexp_replace(letters, r"\p{IsWhite_Space}+", " ")))


def unidentified_suppliers(expenses: DataFrame, companies: DataFrame) -> DataFrame:
    """Suppliers landed without a tax id, and the ids of those that bear the same name.

    One id is a clear proposal, several are ambiguous. Expenses without a name form one row with no
    proposal. Equal names are gathered before they are made plain, so Python sees each of them once.
    """
    supplier = F.col("cnpj_cpf_fornecedor")
    unknown = expenses.where(supplier.isNull()).groupBy("nome_fornecedor").agg(
        F.count(F.lit(1)).alias("notas"), F.sum("valor_liquido").alias("valor"))
    wanted = unknown.withColumn("nome", plain_name("nome_fornecedor")).groupBy("nome").agg(
        F.sum("notas").alias("qtd_notas"), F.sum("valor").cast(MONEY).alias("valor_total"))
    known = expenses.select(F.col("nome_fornecedor").alias("nome"), supplier.alias("id"))
    for column in ("razao_social", "nome_fantasia"):
        known = known.unionByName(companies.select(F.col(column).alias("nome"), F.col("cnpj").alias("id")))
    known = known.where(F.col("nome").isNotNull() & F.col("id").isNotNull()).distinct()
    named = known.withColumn("nome", plain_name("nome")).where(F.col("nome").isNotNull())
    ids = named.join(wanted.select("nome"), "nome", "left_semi").groupBy("nome").agg(
        F.sort_array(F.collect_set("id")).alias("candidatos"))
    return wanted.join(ids, "nome", "left").select(
        "nome", "qtd_notas", "valor_total", F.coalesce("candidatos", F.array().cast("array<string>")).alias("candidatos"))
