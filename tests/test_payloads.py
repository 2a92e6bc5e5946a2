"""Bronze flattening against a plain-Python reading of the same payloads.

The reference side parses each distinct landed file with ``json.loads``,
keeping numbers as their source text, and applies the feed's rules directly.
"""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from tests import compare
from verba import jobs


class IntText(str):
    pass


class FloatText(str):
    pass


def _load(text):
    try:
        return json.loads(text, parse_int=IntText, parse_float=FloatText)
    except (ValueError, TypeError):
        return _INVALID


_INVALID = object()


def _txt(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def _get(obj, *keys):
    for k in keys:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(k)
    return obj


def _files(landing_dir, table):
    rows = pq.read_table(f"{landing_dir}/{table}.parquet").to_pylist()
    seen, out = set(), []
    for r in rows:
        if r["path"] not in seen:
            seen.add(r["path"])
            out.append(r)
    return out


def _head(r):
    return [r["path"], r["batch_id"], r["seq"], r["landed_at"]]


EXPENSE_KEYS = ["ano", "mes", "tipoDespesa", "codDocumento", "tipoDocumento", "codTipoDocumento", "dataDocumento",
                "numDocumento", "valorDocumento", "urlDocumento", "nomeFornecedor", "cnpjCpfFornecedor",
                "valorLiquido", "valorGlosa", "numRessarcimento", "codLote", "parcela"]


def expected_expenses(landing_dir):
    out = []
    for r in _files(landing_dir, "ceap_pages"):
        p = _load(r["payload"])
        if not isinstance(p, dict) or not isinstance(p.get("dados"), list):
            continue
        for i, e in enumerate(p["dados"]):
            own = _get(e, "deputado_id")
            dep = int(own) if isinstance(own, IntText) else r["req_deputado_id"]
            out.append(tuple(_head(r) + [i, dep] + [_txt(_get(e, k)) for k in EXPENSE_KEYS]))
    return out


def expected_legislators(landing_dir):
    keys = ["id", "nome", "siglaPartido", "siglaUf", "idLegislatura", "urlFoto", "email", "uri", "uriPartido"]
    out = []
    for r in _files(landing_dir, "roster_pages"):
        p = _load(r["payload"])
        if not isinstance(p, dict) or not isinstance(p.get("dados"), list):
            continue
        for i, e in enumerate(p["dados"]):
            out.append(tuple(_head(r) + [i] + [_txt(_get(e, k)) for k in keys]))
    return out


def expected_companies(landing_dir):
    keys = ["cnpj", "razao_social", "nome_fantasia", "uf", "municipio", "data_inicio_atividade", "capital_social",
            "descricao_situacao_cadastral", "cnae_fiscal_descricao"]
    out = []
    for r in _files(landing_dir, "company_files"):
        p = _load(r["payload"])
        if not isinstance(p, dict) or "cnpj" not in p:
            continue
        qsa = p.get("qsa")
        if isinstance(qsa, list):
            qsa = tuple(tuple(_txt(_get(e, k)) for k in ["nome_socio", "qualificacao_socio", "data_entrada_sociedade"])
                        for e in qsa)
        else:
            qsa = None
        out.append(tuple(_head(r) + [r["req_cnpj"]] + [_txt(p.get(k)) for k in keys] + [qsa]))
    return out


def _array_rows(landing_dir, table, head_extra, fields):
    out = []
    for r in _files(landing_dir, table):
        p = _load(r["payload"])
        if not isinstance(p, list):
            continue
        for i, e in enumerate(p):
            if not isinstance(e, dict):
                continue
            out.append(tuple(_head(r) + [r[c] for c in head_extra] + [i] + [_txt(_get(e, *f)) for f in fields]))
    return out


def expected_amendments(landing_dir):
    keys = ["codigoEmenda", "ano", "tipoEmenda", "autor", "nomeAutor", "numeroEmenda", "localidadeDoGasto", "funcao",
            "subfuncao", "valorEmpenhado", "valorLiquidado", "valorPago", "valorRestoInscrito", "valorRestoCancelado",
            "valorRestoPago"]
    return _array_rows(landing_dir, "amendment_pages", [], [(k,) for k in keys])


def expected_sanctions(landing_dir):
    fields = [("id",), ("sancionado", "nome"), ("sancionado", "codigoFormatado"), ("tipoSancao", "descricaoResumida"),
              ("dataInicioSancao",), ("dataFimSancao",), ("orgaoSancionador", "nome")]
    return _array_rows(landing_dir, "sanction_pages", ["lista"], fields)


def expected_contracts(landing_dir):
    fields = [("id",), ("numero",), ("objeto",), ("dataAssinatura",), ("fornecedor", "nome"),
              ("fornecedor", "cnpjFormatado"), ("valorInicialCompra",)]
    return _array_rows(landing_dir, "contract_pages", ["req_codigo_orgao"], fields)


def expected_servants(landing_dir):
    fields = [("nome",), ("cpf",), ("cargo",), ("funcao",), ("orgaoServidorLotacao",), ("orgaoServidorExercicio",)]
    return _array_rows(landing_dir, "servant_pages", [], fields)


CASES = {
    "ingest_expenses": expected_expenses,
    "ingest_legislators": expected_legislators,
    "ingest_companies": expected_companies,
    "ingest_amendments": expected_amendments,
    "ingest_sanctions": expected_sanctions,
    "ingest_contracts": expected_contracts,
    "ingest_servants": expected_servants,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_ingest_matches_plain_python_on_odd_rows(spark, odd_dir, name):
    mine = [tuple(r) for r in getattr(jobs, name)(spark, odd_dir).collect()]
    want = CASES[name](odd_dir)
    assert compare.multiset(mine) == compare.multiset(want), compare.diff(mine, want)


@pytest.mark.parametrize("name", ["ingest_expenses", "ingest_companies", "ingest_contracts"])
def test_ingest_matches_plain_python_sf01(spark, sf01, name):
    mine = [tuple(r) for r in getattr(jobs, name)(spark, sf01).collect()]
    want = CASES[name](sf01)
    assert compare.multiset(mine) == compare.multiset(want), compare.diff(mine, want)
