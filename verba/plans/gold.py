"""Gold: a star schema over the cleaned expenses.

Three dimensions with dense surrogate keys (1..n in natural-key order, nulls
last) and one fact holding every cleaned expense. The roster and category
dimensions are bounded by nature and are broadcast after a size check; the
supplier dimension grows with the data and is joined by shuffle (null-safe,
so the null supplier keeps its own key; a supplier that dominates the rows is
split by adaptive skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verba.operators import broadcast_if_small, dense_key, first_by

GOLD_TABLES = ("dim_legislator", "dim_supplier", "dim_category", "fact_expenses")

FACT_COLUMNS = [
    "despesa_key", "parlamentar_key", "fornecedor_key", "categoria_key", "cod_documento", "num_documento",
    "data_documento", "ano_referencia", "mes_referencia", "valor_documento", "valor_liquido", "valor_glosa",
    "tipo_documento", "url_documento",
]


def dim_legislator(legislators: DataFrame) -> DataFrame:
    """Legislator dimension: key 1..n by ascending ``deputado_id``, a null id last."""
    cols = ["deputado_id", "nome_parlamentar", "sigla_partido", "sigla_uf", "id_legislatura", "email"]
    return dense_key(legislators.select(*cols), "parlamentar_key", ["deputado_id"])


def supplier_names(expenses: DataFrame) -> DataFrame:
    """One row per tax id (null included), named by its earliest expense in
    (year, month, document code) order."""
    return first_by(
        expenses,
        ["cnpj_cpf_fornecedor"],
        ["ano_referencia", "mes_referencia", "cod_documento"],
        ["nome_fornecedor"],
        nulls_last=True,
    )


def dim_supplier(expenses: DataFrame) -> DataFrame:
    """Supplier dimension: one row per tax id (null included), named by its earliest expense."""
    return dense_key(supplier_names(expenses), "fornecedor_key", ["cnpj_cpf_fornecedor"])


def dim_category(expenses: DataFrame) -> DataFrame:
    """Category dimension: distinct expense types (case and blanks significant), null last."""
    cats = expenses.select(F.col("tipo_despesa").alias("descricao_despesa")).distinct()
    return dense_key(cats, "categoria_key", ["descricao_despesa"])


def fact_expenses(expenses: DataFrame, legislators: DataFrame, suppliers: DataFrame,
                  categories: DataFrame) -> DataFrame:
    """Every cleaned expense with its three dimension keys and a dense expense key.

    Expenses that are already numbered, in a column ``despesa_key``, keep their numbers.
    """
    leg = broadcast_if_small(legislators.select("parlamentar_key", F.col("deputado_id").alias("_dep")))
    cat = broadcast_if_small(categories.select("categoria_key", F.col("descricao_despesa").alias("_cat")))
    sup = suppliers.select("fornecedor_key", F.col("cnpj_cpf_fornecedor").alias("_sup"))
    joined = (
        expenses.join(leg, expenses["deputado_id"] == leg["_dep"], "left")
        .join(sup, expenses["cnpj_cpf_fornecedor"].eqNullSafe(sup["_sup"]), "left")
        .join(cat, expenses["tipo_despesa"].eqNullSafe(cat["_cat"]), "left")
    )
    if "despesa_key" in expenses.columns:
        return joined.select(*FACT_COLUMNS)
    keyed = dense_key(
        joined.select(*[c for c in FACT_COLUMNS if c != "despesa_key"]),
        "despesa_key",
        ["ano_referencia", "mes_referencia", "cod_documento"],
    )
    return keyed.select(*FACT_COLUMNS)


DETAIL_COLUMNS = [
    "despesa_key", "deputado_id", "nome_parlamentar", "sigla_partido", "sigla_uf", "cnpj_cpf_fornecedor",
    "nome_fornecedor", "categoria", "cod_documento", "data_documento", "ano_referencia", "mes_referencia",
    "valor_liquido",
]


def expense_detail(fact: DataFrame, legislators: DataFrame, suppliers: DataFrame,
                   categories: DataFrame) -> DataFrame:
    """Star join: expenses of rostered legislators with their dimension attributes."""
    leg = broadcast_if_small(legislators.select(
        "parlamentar_key", "deputado_id", "nome_parlamentar", "sigla_partido", "sigla_uf"))
    cat = broadcast_if_small(categories.select("categoria_key", F.col("descricao_despesa").alias("categoria")))
    sup = suppliers.select("fornecedor_key", "cnpj_cpf_fornecedor", "nome_fornecedor")
    joined = fact.join(leg, "parlamentar_key").join(sup, "fornecedor_key").join(cat, "categoria_key")
    return joined.select(*DETAIL_COLUMNS)


def rostered(rows: DataFrame, legislators: DataFrame) -> DataFrame:
    """Those rows that belong to a rostered legislator, with the roster's attributes."""
    leg = broadcast_if_small(legislators.where(F.col("deputado_id").isNotNull()).select(
        "deputado_id", "nome_parlamentar", "sigla_partido", "sigla_uf"))
    return rows.join(leg, "deputado_id")


def rostered_expenses(expenses: DataFrame, legislators: DataFrame) -> DataFrame:
    """Expenses of rostered legislators with the roster's attributes, but no supplier names.

    A supplier's name belongs to its id, so reports join it to their few result rows.
    """
    exp = expenses.drop("nome_fornecedor").withColumnRenamed("tipo_despesa", "categoria")
    return rostered(exp, legislators).select(
        *[c for c in DETAIL_COLUMNS if c not in ("despesa_key", "nome_fornecedor")])
