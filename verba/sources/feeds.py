"""Request-style reads of landed records, as each source API would answer.

The landed tables replace live requests: each request parameter becomes a
filter on the flattened bronze records. Every landing is returned (no
dedup); an absent parameter filters nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verba.functions import parse_date, strip_cpf_punctuation, strip_tax_punctuation


def _all(conds: list[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def _eq_text(col: str, value) -> Column:
    return F.col(col) == F.lit(str(value))


def _contains_ci(col: str, value: str) -> Column:
    return F.lower(F.col(col)).contains(F.lower(F.lit(value)))


def feed_legislators(bronze: DataFrame, id_legislatura: int | None = 57, sigla_uf: str | None = None,
                     sigla_partido: str | None = None) -> DataFrame:
    """Roster records of one legislature, optionally one state and one party."""
    conds = []
    if id_legislatura is not None:
        conds.append(_eq_text("id_legislatura", int(id_legislatura)))
    if sigla_uf is not None:
        conds.append(F.col("sigla_uf") == F.lit(sigla_uf))
    if sigla_partido is not None:
        conds.append(F.col("sigla_partido") == F.lit(sigla_partido))
    return bronze.where(_all(conds)).select(
        "path", "pos", "id", "nome", "sigla_partido", "sigla_uf", "id_legislatura")


def feed_expenses(bronze: DataFrame, deputado_id: int | None = None, ano: int | None = None,
                  mes: int | None = None) -> DataFrame:
    """Expense records of a legislator (all when not given), optionally one year and month."""
    conds = []
    if deputado_id is not None:
        conds.append(F.col("deputado_id") == F.lit(int(deputado_id)))
    if ano is not None:
        conds.append(_eq_text("ano", int(ano)))
    if mes is not None:
        conds.append(_eq_text("mes", int(mes)))
    return bronze.where(_all(conds)).select(
        "path", "pos", "deputado_id", "cod_documento", "ano", "mes", "data_documento", "tipo_despesa",
        "valor_liquido", "cnpj_cpf_fornecedor", "nome_fornecedor")


def feed_companies(bronze: DataFrame, ids: DataFrame) -> DataFrame:
    """Every landed registry snapshot of the company ids in ``ids`` (column ``cnpj``)."""
    wanted = ids.select(strip_tax_punctuation("cnpj").alias("_id")).distinct()
    snaps = bronze.select(
        "path", "landed_at", strip_tax_punctuation("cnpj").alias("cnpj"), "razao_social",
        "data_inicio_atividade", "capital_social")
    return snaps.join(wanted, snaps["cnpj"] == wanted["_id"], "left_semi")


def feed_amendments(bronze: DataFrame, ano: int | None = None, nome_autor: str | None = None,
                    codigo_emenda: str | None = None) -> DataFrame:
    """Amendment records by year, exact author name and code."""
    conds = []
    if ano is not None:
        conds.append(_eq_text("ano", int(ano)))
    if nome_autor is not None:
        conds.append(F.col("nome_autor") == F.lit(nome_autor))
    if codigo_emenda is not None:
        conds.append(F.col("codigo_emenda") == F.lit(codigo_emenda))
    return bronze.where(_all(conds)).select("path", "pos", "codigo_emenda", "ano", "nome_autor", "valor_pago")


def feed_sanctions(bronze: DataFrame, lista: str, cnpj: str | None = None, nome: str | None = None) -> DataFrame:
    """Entries of one register by normalised company id and/or name substring."""
    conds = [F.col("lista") == F.lit(lista)]
    if cnpj is not None:
        conds.append(strip_tax_punctuation("codigo") == strip_tax_punctuation(F.lit(cnpj)))
    if nome is not None:
        conds.append(_contains_ci("nome", nome))
    return bronze.where(_all(conds)).select(
        "path", "pos", "id", "nome", "codigo", "tipo_sancao", "data_inicio", "data_fim")


def feed_contracts(bronze: DataFrame, codigo_orgao: str | None = None, data_inicial=None, data_final=None,
                   cnpj_fornecedor: str | None = None) -> DataFrame:
    """Contracts of an agency (all agencies when not given), by signing date and contractor."""
    conds = []
    if codigo_orgao is not None:
        conds.append(F.col("codigo_orgao") == F.lit(str(codigo_orgao)))
    signed = parse_date(F.when(F.col("data_contrato") != "", F.col("data_contrato")))
    if data_inicial is not None:
        conds.append(F.coalesce(signed >= F.lit(data_inicial).cast("date"), F.lit(False)))
    if data_final is not None:
        conds.append(F.coalesce(signed <= F.lit(data_final).cast("date"), F.lit(False)))
    if cnpj_fornecedor is not None:
        conds.append(strip_tax_punctuation("cnpj_fornecedor") == strip_tax_punctuation(F.lit(cnpj_fornecedor)))
    return bronze.where(_all(conds)).select(
        "path", "pos", "codigo_orgao", "id", "numero", "data_contrato", "fornecedor", "cnpj_fornecedor", "valor")


def feed_servants(bronze: DataFrame, cpf: str | None = None, nome: str | None = None,
                  orgao: str | None = None) -> DataFrame:
    """Civil-servant records by normalised CPF, name substring and agency of service."""
    conds = []
    if cpf is not None:
        conds.append(strip_cpf_punctuation("cpf") == strip_cpf_punctuation(F.lit(cpf)))
    if nome is not None:
        conds.append(_contains_ci("nome", nome))
    if orgao is not None:
        conds.append(F.col("orgao_exercicio") == F.lit(orgao))
    return bronze.where(_all(conds)).select(
        "path", "pos", "nome", "cpf", "cargo", "funcao", "orgao_lotacao", "orgao_exercicio")


def as_id_table(spark, ids: Iterable[str], column: str = "cnpj") -> DataFrame:
    """A one-column table of caller-supplied ids."""
    return spark.createDataFrame([(str(i),) for i in ids], f"{column} string")
