"""Spending aggregates shared by the rules and the reports.

Every aggregate accepts ``by``: extra leading grouping columns (such as
``ano_referencia``) so the same plan can audit each year on its own in one
pass instead of a loop of jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verba.functions import percent_of

MONEY = "decimal(18,2)"


def _money_sum(c: str):
    return F.sum(c).cast(MONEY)


def supplier_sums(expenses: DataFrame) -> DataFrame:
    """Expenses added up per legislator and supplier, in columns that keep their names.

    There are far fewer of these rows. First dates, totals, invoice counts and different suppliers
    taken from them equal those of the expenses, so aggregates by legislator or supplier accept either.
    """
    return expenses.groupBy("deputado_id", "cnpj_cpf_fornecedor").agg(
        F.min("data_documento").alias("data_documento"),
        F.sum("valor_liquido").alias("valor_liquido"),
        F.count(F.lit(1)).alias("qtd_notas"),
        F.count("valor_liquido").alias("qtd_valores"),
    )


def invoices(expenses: DataFrame) -> Column:
    """Number of invoices in a group of expenses or of their sums."""
    return F.sum("qtd_notas") if "qtd_notas" in expenses.columns else F.count(F.lit(1))


def valued_invoices(expenses: DataFrame) -> Column:
    """Number of invoices with an amount in a group of expenses or of their sums."""
    return F.sum("qtd_valores") if "qtd_valores" in expenses.columns else F.count("valor_liquido")


def supplier_activity(expenses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per legislator and supplier: first expense date, total received, invoice count."""
    return expenses.groupBy(*by, "deputado_id", "cnpj_cpf_fornecedor").agg(
        F.min("data_documento").alias("primeira_despesa"),
        _money_sum("valor_liquido").alias("total_recebido"),
        invoices(expenses).alias("qtd_notas"),
    )


def pooled_activity(expenses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per company supplier over everyone's spending pooled."""
    companies = expenses.where(F.length("cnpj_cpf_fornecedor") >= 14)
    return companies.groupBy(*by, "cnpj_cpf_fornecedor").agg(
        F.min("data_documento").alias("primeira_despesa"),
        _money_sum("valor_liquido").alias("total_recebido"),
        F.count(F.lit(1)).alias("qtd_notas"),
    )


def legislator_totals(expenses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total net spending, invoice count and distinct non-null suppliers per legislator."""
    return expenses.groupBy(*by, "deputado_id").agg(
        _money_sum("valor_liquido").alias("valor_total"),
        invoices(expenses).alias("qtd_notas"),
        F.count_distinct("cnpj_cpf_fornecedor").alias("qtd_fornecedores"),
    )


def monthly_spending(expenses: DataFrame) -> DataFrame:
    """Net spending and invoice count per legislator, year and month."""
    return expenses.groupBy("deputado_id", "ano_referencia", "mes_referencia").agg(
        _money_sum("valor_liquido").alias("valor_total"),
        F.count(F.lit(1)).alias("qtd_notas"),
    )


def category_spending(expenses: DataFrame) -> DataFrame:
    """Net spending per legislator and category with the category's share of the total."""
    per_cat = expenses.groupBy("deputado_id", "tipo_despesa").agg(
        _money_sum("valor_liquido").alias("valor_total"),
        F.count(F.lit(1)).alias("qtd_notas"),
    )
    # The window runs over the aggregate (legislators x categories), never the raw rows.
    total = F.sum("valor_total").over(Window.partitionBy("deputado_id"))
    return per_cat.withColumn("percentual", percent_of(F.col("valor_total"), total))


def supplier_share(detail: DataFrame, by: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """Each supplier's share of a rostered legislator's total net spending.

    ``carry`` names columns that depend only on the legislator or the
    supplier (names, party) and ride along the grouping.
    """
    per_sup = detail.groupBy(*by, "deputado_id", "cnpj_cpf_fornecedor", *carry).agg(
        _money_sum("valor_liquido").alias("valor_fornecedor")
    )
    total = F.sum("valor_fornecedor").over(Window.partitionBy(*by, "deputado_id")).cast(MONEY)
    with_total = per_sup.withColumn("valor_total", total)
    return with_total.withColumn("percentual", percent_of(F.col("valor_fornecedor"), F.col("valor_total")))


def company_suppliers(activity: DataFrame) -> DataFrame:
    """Activity rows whose supplier id looks like a company (14 characters or more)."""
    return activity.where(F.length("cnpj_cpf_fornecedor") >= 14)


def supplier_worklist(expenses: DataFrame) -> DataFrame:
    """Distinct company tax ids among expense suppliers."""
    return (
        expenses.where(F.length("cnpj_cpf_fornecedor") >= 14)
        .select(F.col("cnpj_cpf_fornecedor").alias("cnpj"))
        .distinct()
    )
