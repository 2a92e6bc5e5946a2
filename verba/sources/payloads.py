"""Validation and flattening of landed JSON payloads (the bronze layer).

Payloads are parsed with declared schemas. A page's item list is first read
as ``array<string>`` so that one odd element cannot void the whole page; each
element is then parsed with its record schema. Leaves are read as text, so
numbers keep their JSON spelling (see :func:`quoted_numbers`).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructField, StructType

_TEXT = StringType()

ENVELOPE_SCHEMA = StructType([StructField("dados", ArrayType(_TEXT))])
LINKED_ENVELOPE_SCHEMA = StructType([StructField("dados", ArrayType(_TEXT)), StructField("links", ArrayType(_TEXT))])
LINK_SCHEMA = StructType([StructField("rel", _TEXT), StructField("href", _TEXT)])
ARRAY_SCHEMA = ArrayType(_TEXT)


def _text_struct(names) -> StructType:
    return StructType([StructField(n, _TEXT) for n in names])


# Expense record fields as sent by the expense API -> bronze column names.
EXPENSE_FIELDS = {
    "ano": "ano",
    "mes": "mes",
    "tipoDespesa": "tipo_despesa",
    "codDocumento": "cod_documento",
    "tipoDocumento": "tipo_documento",
    "codTipoDocumento": "cod_tipo_documento",
    "dataDocumento": "data_documento",
    "numDocumento": "num_documento",
    "valorDocumento": "valor_documento",
    "urlDocumento": "url_documento",
    "nomeFornecedor": "nome_fornecedor",
    "cnpjCpfFornecedor": "cnpj_cpf_fornecedor",
    "valorLiquido": "valor_liquido",
    "valorGlosa": "valor_glosa",
    "numRessarcimento": "num_ressarcimento",
    "codLote": "cod_lote",
    "parcela": "parcela",
}
# Fields that carry floating-point numbers, whose spelling is taken from the raw payload.
EXPENSE_SCHEMA = StructType(
    [StructField(n, _TEXT) for n in EXPENSE_FIELDS] + [StructField("deputado_id", LongType())]
)

# Roster record fields -> bronze column names.
ROSTER_FIELDS = {
    "id": "id",
    "nome": "nome",
    "siglaPartido": "sigla_partido",
    "siglaUf": "sigla_uf",
    "idLegislatura": "id_legislatura",
    "urlFoto": "url_foto",
    "email": "email",
    "uri": "uri",
    "uriPartido": "uri_partido",
}

COMPANY_FIELDS = [
    "cnpj", "razao_social", "nome_fantasia", "uf", "municipio", "data_inicio_atividade",
    "capital_social", "descricao_situacao_cadastral", "cnae_fiscal_descricao",
]
PARTNER_FIELDS = ["nome_socio", "qualificacao_socio", "data_entrada_sociedade"]
COMPANY_SCHEMA = StructType([StructField(n, _TEXT) for n in COMPANY_FIELDS] + [StructField("qsa", ArrayType(_TEXT))])
PARTNER_SCHEMA = _text_struct(PARTNER_FIELDS)
PARTNER_TYPE = ArrayType(PARTNER_SCHEMA)

AMENDMENT_FIELDS = {
    "codigoEmenda": "codigo_emenda",
    "ano": "ano",
    "tipoEmenda": "tipo_emenda",
    "autor": "autor",
    "nomeAutor": "nome_autor",
    "numeroEmenda": "numero_emenda",
    "localidadeDoGasto": "localidade_gasto",
    "funcao": "funcao",
    "subfuncao": "subfuncao",
    "valorEmpenhado": "valor_empenhado",
    "valorLiquidado": "valor_liquidado",
    "valorPago": "valor_pago",
    "valorRestoInscrito": "valor_resto_inscrito",
    "valorRestoCancelado": "valor_resto_cancelado",
    "valorRestoPago": "valor_resto_pago",
}

SANCTION_SCHEMA = StructType([
    StructField("id", _TEXT),
    StructField("sancionado", _text_struct(["nome", "codigoFormatado"])),
    StructField("tipoSancao", _text_struct(["descricaoResumida"])),
    StructField("dataInicioSancao", _TEXT),
    StructField("dataFimSancao", _TEXT),
    StructField("orgaoSancionador", _text_struct(["nome"])),
])

CONTRACT_SCHEMA = StructType([
    StructField("id", _TEXT),
    StructField("numero", _TEXT),
    StructField("objeto", _TEXT),
    StructField("dataAssinatura", _TEXT),
    StructField("fornecedor", _text_struct(["nome", "cnpjFormatado"])),
    StructField("valorInicialCompra", _TEXT),
])

SERVANT_FIELDS = {
    "nome": "nome",
    "cpf": "cpf",
    "cargo": "cargo",
    "funcao": "funcao",
    "orgaoServidorLotacao": "orgao_lotacao",
    "orgaoServidorExercicio": "orgao_exercicio",
}

FILE_COLS = ["path", "batch_id", "seq", "landed_at"]

#: The reader would take text in single quotes for JSON.
STRICT = {"allowSingleQuotes": "false"}
# A number as JSON writes it, up to what may follow it.
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?(?=[\x20\t\r\n]*[,}\]])"


def quoted_numbers(payload: Column, keys: Iterable[str]) -> Column:
    """The payload with the numeric values of these keys put in quotes.

    Spark's JSON reader writes floating-point numbers anew (``690.40`` becomes
    ``690.4``); as text, each value keeps the spelling it was sent with. Malformed
    numbers stay as they are, so the payload is still rejected.
    """
    pattern = rf'("(?:{"|".join(keys)})"\s*:\s*)({_NUMBER})'
    return F.regexp_replace(payload, pattern, '$1"$2"')


def parsed_whole(payload: Column, schema: DataType) -> Column:
    """The parsed payload, null unless it is one JSON value and nothing else.

    The reader stops after the first value; inside brackets, text after it is an error.
    """
    values = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), ArrayType(schema), STRICT)
    return F.transform(F.array(values), lambda v: F.when(F.size(v) == 1, F.get(v, F.lit(0))))[0]


def _is_object_text(c: Column) -> Column:
    return F.ltrim(c).startswith("{")


def envelope_items(landed: DataFrame, fields: Iterable[str], extra: Sequence[str] = ()) -> DataFrame:
    """Accepted envelope files exploded to ``(file columns, pos, _item)``.

    A file is accepted when its payload is a JSON object whose ``dados`` is a
    list; every element of that list gives one row, in list order. Numbers in
    ``fields`` keep their spelling.
    """
    items = parsed_whole(quoted_numbers(F.col("payload"), fields), ENVELOPE_SCHEMA).getField("dados")
    return landed.select(*FILE_COLS, *extra, F.posexplode(items).alias("pos", "_item"))


def array_items(landed: DataFrame, fields: Iterable[str], extra: Sequence[str] = ()) -> DataFrame:
    """Accepted bare-array files exploded to their object elements with positions."""
    items = parsed_whole(quoted_numbers(F.col("payload"), fields), ARRAY_SCHEMA)
    exploded = landed.select(*FILE_COLS, *extra, F.posexplode(items).alias("pos", "_item"))
    return exploded.where(_is_object_text(F.col("_item")))


def flatten_expenses(landed: DataFrame) -> DataFrame:
    """One text row per expense record of every accepted expense page."""
    items = envelope_items(landed, EXPENSE_FIELDS, ["req_deputado_id"])
    rec = items.select(*FILE_COLS, "pos", "req_deputado_id", F.from_json("_item", EXPENSE_SCHEMA, STRICT).alias("r"))
    cols = [F.col(f"r.{src}").alias(dst) for src, dst in EXPENSE_FIELDS.items()]
    return rec.select(
        *FILE_COLS,
        F.col("pos").cast("int").alias("pos"),
        F.coalesce(F.col("r.deputado_id"), F.col("req_deputado_id")).cast("bigint").alias("deputado_id"),
        *cols,
    )


def flatten_roster(landed: DataFrame) -> DataFrame:
    """One text row per roster record of every accepted roster page."""
    items = envelope_items(landed, ROSTER_FIELDS)
    rec = items.select(*FILE_COLS, "pos", F.from_json("_item", _text_struct(ROSTER_FIELDS), STRICT).alias("r"))
    cols = [F.col(f"r.{src}").alias(dst) for src, dst in ROSTER_FIELDS.items()]
    return rec.select(*FILE_COLS, F.col("pos").cast("int").alias("pos"), *cols)


def flatten_companies(landed: DataFrame) -> DataFrame:
    """One row per accepted registry file: an object holding the key ``cnpj``."""
    keep = FILE_COLS + ["req_cnpj"]
    parsed = landed.select(
        *keep,
        "payload",
        parsed_whole(quoted_numbers(F.col("payload"), COMPANY_FIELDS), COMPANY_SCHEMA).alias("r"),
        F.json_object_keys("payload").alias("_keys"),
    )
    accepted = parsed.where(F.array_contains(F.col("_keys"), "cnpj") & F.col("r").isNotNull())
    qsa = F.transform(F.col("r.qsa"), lambda e: F.from_json(e, PARTNER_SCHEMA, STRICT))
    qsa = F.transform(qsa, lambda p: F.struct(*[p.getField(n).alias(n) for n in PARTNER_FIELDS]))
    cols = [F.col(f"r.{n}").alias(n) for n in COMPANY_FIELDS]
    return accepted.select(*keep, *cols, qsa.cast(PARTNER_TYPE).alias("qsa"))


def flatten_amendments(landed: DataFrame) -> DataFrame:
    """One text row per object element of every accepted amendment page."""
    items = array_items(landed, AMENDMENT_FIELDS)
    rec = items.select(*FILE_COLS, "pos", F.from_json("_item", _text_struct(AMENDMENT_FIELDS), STRICT).alias("r"))
    cols = [F.col(f"r.{src}").alias(dst) for src, dst in AMENDMENT_FIELDS.items()]
    return rec.select(*FILE_COLS, F.col("pos").cast("int").alias("pos"), *cols)


def flatten_sanctions(landed: DataFrame) -> DataFrame:
    """One text row per object element of every accepted CEIS/CNEP page."""
    items = array_items(landed, ["id"], ["lista"])
    rec = items.select(*FILE_COLS, "lista", "pos", F.from_json("_item", SANCTION_SCHEMA, STRICT).alias("r"))
    return rec.select(
        *FILE_COLS,
        "lista",
        F.col("pos").cast("int").alias("pos"),
        F.col("r.id").alias("id"),
        F.col("r.sancionado.nome").alias("nome"),
        F.col("r.sancionado.codigoFormatado").alias("codigo"),
        F.col("r.tipoSancao.descricaoResumida").alias("tipo_sancao"),
        F.col("r.dataInicioSancao").alias("data_inicio"),
        F.col("r.dataFimSancao").alias("data_fim"),
        F.col("r.orgaoSancionador.nome").alias("orgao_sancionador"),
    )


def flatten_contracts(landed: DataFrame) -> DataFrame:
    """One text row per object element of every accepted contract page."""
    items = array_items(landed, ["id", "numero", "valorInicialCompra"], ["req_codigo_orgao"])
    rec = items.select(*FILE_COLS, "req_codigo_orgao", "pos", F.from_json("_item", CONTRACT_SCHEMA, STRICT).alias("r"))
    return rec.select(
        *FILE_COLS,
        F.col("req_codigo_orgao").alias("codigo_orgao"),
        F.col("pos").cast("int").alias("pos"),
        F.col("r.id").alias("id"),
        F.col("r.numero").alias("numero"),
        F.col("r.objeto").alias("objeto"),
        F.col("r.dataAssinatura").alias("data_contrato"),
        F.col("r.fornecedor.nome").alias("fornecedor"),
        F.col("r.fornecedor.cnpjFormatado").alias("cnpj_fornecedor"),
        F.col("r.valorInicialCompra").alias("valor"),
    )


def flatten_servants(landed: DataFrame) -> DataFrame:
    """One text row per object element of every accepted civil-servant page."""
    items = array_items(landed, SERVANT_FIELDS)
    rec = items.select(*FILE_COLS, "pos", F.from_json("_item", _text_struct(SERVANT_FIELDS), STRICT).alias("r"))
    cols = [F.col(f"r.{src}").alias(dst) for src, dst in SERVANT_FIELDS.items()]
    return rec.select(*FILE_COLS, F.col("pos").cast("int").alias("pos"), *cols)


# Landing table -> its flattener.
FLATTENERS = {
    "roster_pages": flatten_roster,
    "ceap_pages": flatten_expenses,
    "company_files": flatten_companies,
    "amendment_pages": flatten_amendments,
    "sanction_pages": flatten_sanctions,
    "contract_pages": flatten_contracts,
    "servant_pages": flatten_servants,
}

# Shape each landing table's payload must have.
SHAPES = {
    "roster_pages": "envelope",
    "ceap_pages": "envelope",
    "company_files": "company",
    "amendment_pages": "array",
    "sanction_pages": "array",
    "contract_pages": "array",
    "servant_pages": "array",
}


def validation(landed: DataFrame, table: str, carry: Sequence[str] = ()) -> DataFrame:
    """Shape check of each landed row: ``valido``, ``motivo`` and ``n_registros``, and its columns in ``carry``.

    Reasons, checked in order: ``json_invalido`` (not JSON); for envelopes
    ``sem_dados`` (no object with key dados) then ``dados_nao_lista``; for
    registry files ``sem_cnpj``; for bare arrays ``nao_lista``.
    """
    shape = SHAPES[table]
    payload = F.col("payload")
    keys = F.json_object_keys(payload)
    is_json = parsed_whole(payload, _TEXT).isNotNull() | (F.trim(payload) == "null")

    def has(key: str) -> Column:
        return F.coalesce(F.array_contains(keys, key), F.lit(False))

    # An accepted page is parsed once; only the others are read again for the reason.
    if shape == "envelope":
        count = F.size(parsed_whole(payload, ENVELOPE_SCHEMA).getField("dados"))
        reason = F.when(~is_json, "json_invalido").when(~has("dados"), "sem_dados").otherwise("dados_nao_lista")
    elif shape == "company":
        count = F.when(is_json & has("cnpj"), 1)
        reason = F.when(~is_json, "json_invalido").otherwise("sem_cnpj")
    else:
        count = F.size(parsed_whole(payload, ARRAY_SCHEMA))
        reason = F.when(~is_json, "json_invalido").otherwise("nao_lista")
    counted = landed.select("path", "batch_id", "landed_at", *carry, "payload", count.alias("n_registros"))
    accepted = F.col("n_registros").isNotNull()
    return counted.select(
        F.lit(table).alias("tabela"),
        "path",
        "batch_id",
        "landed_at",
        accepted.alias("valido"),
        F.when(~accepted, reason).alias("motivo"),
        F.col("n_registros").cast("int").alias("n_registros"),
        *carry,
    )
