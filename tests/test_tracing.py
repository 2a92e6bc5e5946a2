"""Request plans, record histories, evidence of alerts and supplier checks, on small rows made up for the tests."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from verba import jobs
from verba.plans import amendments, requests, suppliers

ARRIVAL = "landed_at timestamp, batch_id string, seq int"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def day(n, hour=12):
    return datetime(2022, 1, n, hour)


def test_request_plan(spark):
    files = {
        "roster_pages": spark.createDataFrame([(57, 2, True), (56, 1, False), (56, 1, True)],
                                              "req_legislatura int, req_pagina int, valido boolean"),
        "ceap_pages": spark.createDataFrame([(1, None, 1, True), (1, 2020, 1, False), (2, 2020, 1, True)],
                                            "req_deputado_id long, req_ano int, req_pagina int, valido boolean"),
        "company_files": spark.createDataFrame([("c1", False), ("c3", True)], "req_cnpj string, valido boolean"),
        "amendment_pages": spark.createDataFrame([("ana", True), ("Rui", False)], "req_nome_autor string, valido boolean"),
    }
    missing = spark.createDataFrame(
        [("camara_ceap", "r", 2, 2020, 2), ("camara_ceap", "s", 2, 2020, 2), ("camara_ceap", "r", 1, None, 1)],
        "feed string, batch_id string, request_id long, req_ano int, pagina int")
    legislators = spark.createDataFrame([(1, "Ana"), (3, "Rui"), (None, "Eva"), (2, None)],
                                        "deputado_id long, nome_parlamentar string")
    registry = spark.createDataFrame([("c1", False), ("c2", False), ("c3", True)], "cnpj string, enriched boolean")
    assert rows(requests.request_plan(files, missing, legislators, registry)) == sorted([
        ("camara_deputados", "57", None, 1, "ausente"),
        ("camara_ceap", "1", 2020, 1, "rejeitado"),
        ("camara_ceap", "2", 2020, 2, "ausente"),
        ("camara_ceap", "3", None, 1, "ausente"),
        ("brasil_api_cnpj", "c1", None, 1, "rejeitado"),
        ("brasil_api_cnpj", "c2", None, 1, "ausente"),
        ("transparencia_emendas", "RUI", None, 1, "rejeitado"),
        ("transparencia_emendas", "EVA", None, 1, "ausente"),
    ], key=str)


def test_payments_to_inactive_companies(spark):
    companies = spark.createDataFrame(
        [
            ("1/1", "ATIVA", day(2), "r", 1),
            ("11", "BAIXADA", day(4, 8), "r", 1),
            ("11", "Suspensa", day(4, 9), "r", 1),
            ("11", "ativa", day(6), "r", 1),
            ("22", "", day(1), "r", 2),
            (None, "BAIXADA", day(1), "r", 3),
        ],
        f"cnpj string, descricao_situacao_cadastral string, {ARRIVAL}",
    )
    paid = spark.createDataFrame(
        [(str(n), 1, "11", date(2022, 1, n), Decimal(n)) for n in range(1, 8)]
        + [("n", 1, "11", None, None), ("o", 1, "22", date(2022, 1, 3), None), ("p", 1, None, date(2022, 1, 3), None)],
        "cod_documento string, deputado_id long, cnpj_cpf_fornecedor string, data_documento date, valor_liquido decimal(18,2)",
    )
    assert rows(suppliers.inactive_supplier_payments(paid, companies)) == [
        (str(n), 1, "11", date(2022, 1, n), Decimal(n), "Suspensa", day(4, 9)) for n in (4, 5)]
    assert suppliers.inactive_supplier_payments(paid, companies.where("false")).isEmpty()


def test_ids_for_suppliers_without_one(spark):
    paid = spark.createDataFrame(
        [
            ("Padaria  São João", None, Decimal(5)),
            (" PADARIA SÃO JOAO ", None, Decimal(-2)),
            ("padaria sao joao", "9", None),
            ("Táxi", None, None),
            (None, None, Decimal(1)),
            (" 　", None, Decimal(1)),
            (None, "7", Decimal(1)),
        ],
        "nome_fornecedor string, cnpj_cpf_fornecedor string, valor_liquido decimal(18,2)",
    )
    companies = spark.createDataFrame(
        [("3", "X", "Padaria São João"), ("3", "PADARIA SAO JOAO", None), (None, "taxi", "taxi"), ("8", "", " ")],
        "cnpj string, razao_social string, nome_fantasia string")
    assert rows(suppliers.unidentified_suppliers(paid, companies)) == sorted([
        ("padaria sao joao", 2, Decimal(3), ["3", "9"]),
        ("taxi", 1, None, []),
        (None, 2, Decimal(2), []),
    ], key=str)


def test_latest_figures_of_amendments_count(spark):
    schema = (f"{ARRIVAL}, pos int, codigo_emenda string, ano string, tipo_emenda string, autor string, nome_autor string,"
              " numero_emenda string, localidade_gasto string, funcao string, subfuncao string, valor_empenhado string,"
              " valor_liquidado string, valor_pago string, valor_resto_inscrito string, valor_resto_cancelado string,"
              " valor_resto_pago string")

    def landed(n, code, role, committed, paid):
        return (day(n), "r", 1, 0, code, "2022", *[None] * 5, role, None, committed, "-", paid, *[None] * 3)

    found = spark.createDataFrame(
        [landed(1, "a", "Saúde", "300,00", "0,00"), landed(2, "a", "Saúde", "300,00", "100,00"),
         landed(1, "b", "Saúde", "", ""), landed(1, "c", "", "0,00", "5,00")], schema)
    want = [
        (2022, None, 1, 0, Decimal("0.00"), None, Decimal("5.00"), None),
        (2022, "Saúde", 2, 1, Decimal("300.00"), None, Decimal("100.00"), Decimal("33.33")),
    ]
    assert rows(amendments.amendment_execution(found)) == sorted(want, key=str)
    assert rows(amendments.amendment_execution(found.unionByName(found))) == sorted(want, key=str)


def test_evidence_adds_up_to_each_alert(spark, sf001):
    found = jobs.alert_evidence(spark, sf001)
    key = ["deputado_id", "code", "cnpj_cpf", "cod_documento"]
    assert found.groupBy(*key, "fonte", "path", "pos").count().where("count > 1").isEmpty()
    claims = found.where("fonte = 'ceap_pages'").groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor_liquido").alias("valor")).collect()
    assert len(claims) == jobs.all_alerts(spark, sf001).count()
    assert {r.n for r in claims if r.code == "SPD-002"} <= {1}
    sums = {(r.deputado_id, r.cnpj_cpf): r.valor for r in claims if r.code == "SPD-001"}
    rule = jobs.rule_concentration(spark, sf001).collect()
    assert sums == {(r.deputado_id, r.cnpj_cpf_fornecedor): r.valor_fornecedor for r in rule}
    others = found.where("fonte <> 'ceap_pages'").groupBy("fonte").agg(F.collect_set("code").alias("codes")).collect()
    allowed = {"company_files": {"SUP-001", "SUP-002"}, "sanction_pages": {"SUP-003", "SUP-004"}}
    assert all(set(r.codes) <= allowed[r.fonte] for r in others)
