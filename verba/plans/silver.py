"""Silver: typed, cleaned tables built from flattened landed records.

Keyed tables keep the first arrival of each key, ordered by
``(landed_at, batch_id, seq, pos)``; a later landing never replaces a record
already seen, even when its amounts differ. In every text value exactly ''
becomes null; nothing is trimmed or re-cased.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verba.functions import (
    blank_strings_to_null,
    blank_to_null,
    parse_amount,
    parse_br_date,
    parse_brl_amount,
    parse_date,
    parse_int,
    strip_cpf_punctuation,
    strip_tax_punctuation,
)
from verba.operators import first_by
from verba.sources.landing import FILE_ORDER, RECORD_ORDER

SILVER_TABLES = (
    "silver_legislators",
    "silver_expenses",
    "silver_companies",
    "silver_partners",
    "silver_amendments",
    "silver_sanctions",
    "silver_contracts",
    "silver_servants",
)

def reading_order(table: str) -> list[str | Column]:
    """The order in which a stored table is read: by name or by month; empty where there is none."""
    month = ["ano_referencia", "mes_referencia", "cod_documento"]
    orders = {
        "silver_legislators": ["nome_parlamentar", "deputado_id"],
        "silver_expenses": month,
        "silver_companies": ["nome_fantasia", "cnpj"],
        "silver_amendments": ["ano", F.negative("valor_pago"), "codigo_emenda"],
        "fact_expenses": month,
    }
    return orders.get(table, [])


EXPENSE_COLUMNS = [
    "deputado_id", "ano_referencia", "mes_referencia", "tipo_despesa", "cod_documento", "tipo_documento",
    "cod_tipo_documento", "data_documento", "num_documento", "valor_documento", "url_documento",
    "nome_fornecedor", "cnpj_cpf_fornecedor", "valor_liquido", "valor_glosa", "num_ressarcimento",
    "cod_lote", "parcela",
]


def typed_expenses(bronze: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Types every landed expense record, keeping its arrival columns and those in ``carry``."""
    b = blank_strings_to_null(bronze)
    return b.select(
        *dict.fromkeys([*RECORD_ORDER, *carry]),
        F.col("deputado_id").cast("bigint").alias("deputado_id"),
        parse_int("ano").alias("ano_referencia"),
        parse_int("mes").alias("mes_referencia"),
        "tipo_despesa",
        "cod_documento",
        "tipo_documento",
        parse_int("cod_tipo_documento").alias("cod_tipo_documento"),
        parse_date("data_documento").alias("data_documento"),
        "num_documento",
        parse_amount("valor_documento").alias("valor_documento"),
        "url_documento",
        "nome_fornecedor",
        strip_tax_punctuation("cnpj_cpf_fornecedor").alias("cnpj_cpf_fornecedor"),
        parse_amount("valor_liquido").alias("valor_liquido"),
        parse_amount("valor_glosa").alias("valor_glosa"),
        "num_ressarcimento",
        parse_int("cod_lote", "bigint").alias("cod_lote"),
        parse_int("parcela").alias("parcela"),
    )


def silver_expenses(bronze: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One typed row per ``cod_documento`` (null codes form one row), first arrival wins.

    ``carry`` names more columns of the landed record to keep, such as where it was landed.
    """
    typed = typed_expenses(bronze, carry)
    keep = [c for c in EXPENSE_COLUMNS if c != "cod_documento"]
    return first_by(typed, ["cod_documento"], RECORD_ORDER, [*keep, *carry]).select(*EXPENSE_COLUMNS, *carry)


LEGISLATOR_COLUMNS = [
    "deputado_id", "nome_parlamentar", "sigla_partido", "sigla_uf", "id_legislatura", "url_foto", "email",
]


def typed_legislators(bronze: DataFrame) -> DataFrame:
    """Types every landed roster record, keeping its arrival columns."""
    b = blank_strings_to_null(bronze)
    return b.select(
        *RECORD_ORDER,
        parse_int("id", "bigint").alias("deputado_id"),
        F.col("nome").alias("nome_parlamentar"),
        "sigla_partido",
        "sigla_uf",
        parse_int("id_legislatura").alias("id_legislatura"),
        "url_foto",
        "email",
    )


def silver_legislators(bronze: DataFrame) -> DataFrame:
    """One row per legislator id (null ids form one row), first arrival wins."""
    return first_by(typed_legislators(bronze), ["deputado_id"], RECORD_ORDER, LEGISLATOR_COLUMNS[1:])


COMPANY_COLUMNS = [
    "cnpj", "razao_social", "nome_fantasia", "data_abertura", "capital_social", "situacao_cadastral",
    "cnae_principal_descricao", "uf", "municipio",
]


def typed_companies(bronze: DataFrame) -> DataFrame:
    """Types every landed registry snapshot, keeping its arrival columns."""
    b = bronze.drop("qsa")
    b = blank_strings_to_null(b)
    return b.select(
        *FILE_ORDER,
        strip_tax_punctuation("cnpj").alias("cnpj"),
        "razao_social",
        "nome_fantasia",
        parse_date("data_inicio_atividade").alias("data_abertura"),
        parse_amount("capital_social").alias("capital_social"),
        F.col("descricao_situacao_cadastral").alias("situacao_cadastral"),
        F.col("cnae_fiscal_descricao").alias("cnae_principal_descricao"),
        "uf",
        "municipio",
    )


def silver_companies(bronze: DataFrame) -> DataFrame:
    """One row per normalised CNPJ from the oldest landed snapshot."""
    return first_by(typed_companies(bronze), ["cnpj"], FILE_ORDER, COMPANY_COLUMNS[1:]).select(*COMPANY_COLUMNS)


def silver_partners(bronze: DataFrame) -> DataFrame:
    """Distinct partner rows from every landed registry snapshot."""
    rows = bronze.select(
        strip_tax_punctuation(blank_to_null("cnpj")).alias("cnpj"), F.explode("qsa").alias("p")
    )
    return rows.select(
        "cnpj",
        blank_to_null(F.col("p.nome_socio")).alias("nome_socio"),
        blank_to_null(F.col("p.qualificacao_socio")).alias("qualificacao_socio"),
        parse_date(blank_to_null(F.col("p.data_entrada_sociedade"))).alias("data_entrada_sociedade"),
    ).distinct()


AMENDMENT_AMOUNTS = [
    "valor_empenhado", "valor_liquidado", "valor_pago", "valor_resto_inscrito", "valor_resto_cancelado",
    "valor_resto_pago",
]
AMENDMENT_COLUMNS = [
    "codigo_emenda", "ano", "tipo_emenda", "autor", "nome_autor", "numero_emenda", "localidade_gasto", "funcao",
    "subfuncao", *AMENDMENT_AMOUNTS,
]


def typed_amendments(bronze: DataFrame) -> DataFrame:
    """Types every landed amendment record, keeping its arrival columns."""
    b = blank_strings_to_null(bronze)
    return b.select(
        *RECORD_ORDER,
        "codigo_emenda",
        parse_int("ano").alias("ano"),
        "tipo_emenda",
        "autor",
        "nome_autor",
        "numero_emenda",
        "localidade_gasto",
        "funcao",
        "subfuncao",
        *[parse_brl_amount(c).alias(c) for c in AMENDMENT_AMOUNTS],
    )


def silver_amendments(bronze: DataFrame) -> DataFrame:
    """One row per amendment code, first arrival wins, Brazilian amounts parsed."""
    typed = typed_amendments(bronze)
    return first_by(typed, ["codigo_emenda"], RECORD_ORDER, AMENDMENT_COLUMNS[1:]).select(*AMENDMENT_COLUMNS)


def silver_sanctions(bronze: DataFrame) -> DataFrame:
    """Every CEIS and CNEP entry of every distinct landed file, with arrival columns."""
    b = blank_strings_to_null(bronze)
    return b.select(
        "lista",
        strip_tax_punctuation("codigo").alias("cnpj"),
        "nome",
        "tipo_sancao",
        parse_br_date("data_inicio").alias("data_inicio"),
        parse_br_date("data_fim").alias("data_fim"),
        "orgao_sancionador",
        *RECORD_ORDER,
    )


CONTRACT_COLUMNS = ["codigo_orgao", "numero", "objeto", "fornecedor", "cnpj_fornecedor", "data_contrato", "valor"]


def typed_contracts(bronze: DataFrame) -> DataFrame:
    """Types every landed contract record, keeping its arrival columns."""
    b = blank_strings_to_null(bronze)
    return b.select(
        *RECORD_ORDER,
        "codigo_orgao",
        "numero",
        "objeto",
        "fornecedor",
        strip_tax_punctuation("cnpj_fornecedor").alias("cnpj_fornecedor"),
        parse_date("data_contrato").alias("data_contrato"),
        parse_amount("valor").alias("valor"),
    )


def silver_contracts(bronze: DataFrame) -> DataFrame:
    """One row per (agency, contract number), first arrival wins."""
    typed = typed_contracts(bronze)
    return first_by(typed, ["codigo_orgao", "numero"], RECORD_ORDER, CONTRACT_COLUMNS[2:]).select(*CONTRACT_COLUMNS)


SERVANT_COLUMNS = ["nome", "cpf", "orgao_lotacao", "orgao_exercicio", "cargo", "funcao"]


def silver_servants(bronze: DataFrame) -> DataFrame:
    """Distinct civil-servant rows; CPFs lose '.' and '-', masks keep their '*'."""
    b = blank_strings_to_null(bronze)
    return b.select(
        "nome",
        strip_cpf_punctuation("cpf").alias("cpf"),
        "orgao_lotacao",
        "orgao_exercicio",
        "cargo",
        "funcao",
    ).distinct()
