"""The six rules and the risk bands on small hand-made tables (made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from verba.plans import rules

DETAIL = ("deputado_id long, cnpj_cpf_fornecedor string, nome_parlamentar string, sigla_partido string, "
          "nome_fornecedor string, valor_liquido decimal(18,2), cod_documento string")


def _detail(spark, rows):
    return spark.createDataFrame(
        [(d, s, "Nome", "P", f"F{s}", D(v), f"{d}-{i}") for i, (d, s, v) in enumerate(rows)], DETAIL)


def test_concentration_is_strict_and_counts_null_supplier(spark):
    detail = _detail(spark, [
        (1, "A", "40"), (1, "B", "30"), (1, "C", "30"),       # 40% exactly: no alert
        (2, "A", "45"), (2, None, "45"), (2, "C", "10"),      # two alerts, one for the null supplier
        (3, "A", "10"), (3, "B", "-10"),                      # total 0: no alert
    ])
    got = sorted((r.deputado_id, r.cnpj_cpf_fornecedor or "", r.description)
                 for r in rules.rule_concentration(detail).collect())
    assert got == [(2, "", "Fornecedor concentra 45.0% dos gastos do parlamentar"),
                   (2, "A", "Fornecedor concentra 45.0% dos gastos do parlamentar")]


def test_outlier_limit_and_degenerate_baselines(spark):
    values = ["100.00"] * 20 + ["5000.00"]
    detail = _detail(spark, [(1, "S", v) for v in values])
    base = rules.outlier_baseline(detail)
    row = base.collect()[0]
    import statistics
    floats = [float(v) for v in values]
    assert row.n == 21
    assert abs(row.media - statistics.mean(floats)) < 1e-9
    assert abs(row.desvio_padrao - statistics.stdev(floats)) < 1e-9
    hits = rules.rule_outlier_invoice(detail, base).collect()
    assert [h.valor for h in hits] == [D("5000.00")]
    assert hits[0].description.startswith("Nota fiscal com valor R$5,000.00 acima de 3 desvios padrão (limite: R$")
    one = _detail(spark, [(1, "S", "10.00")])
    assert rules.rule_outlier_invoice(one, rules.outlier_baseline(one)).count() == 0
    equal = _detail(spark, [(1, "S", "10.00")] * 5)
    assert rules.rule_outlier_invoice(equal, rules.outlier_baseline(equal)).count() == 0


ACTIVITY = ("deputado_id long, cnpj_cpf_fornecedor string, primeira_despesa date, total_recebido decimal(18,2), "
            "qtd_notas long")
COMPANIES = "cnpj string, data_abertura date, capital_social decimal(18,2)"
SUPPLIERS = "cnpj_cpf_fornecedor string, nome_fornecedor string"


def test_new_supplier_calendar_and_elapsed(spark):
    ids = ["11111111000111", "22222222000122", "33333333000133", "44444444000144"]
    activity = spark.createDataFrame([
        (1, ids[0], dt.date(2024, 1, 1), D("1.00"), 1),
        (1, ids[1], dt.date(2024, 1, 15), D("1.00"), 1),
        (1, ids[2], dt.date(2024, 3, 10), D("1.00"), 1),
        (1, ids[3], None, D("1.00"), 1),
    ], ACTIVITY)
    companies = spark.createDataFrame([
        (ids[0], dt.date(2023, 1, 31), D("1")), (ids[1], dt.date(2023, 1, 15), D("1")),
        (ids[2], dt.date(2024, 3, 20), D("1")), (ids[3], dt.date(2024, 1, 1), D("1")),
    ], COMPANIES)
    suppliers = spark.createDataFrame([(i, "F") for i in ids], SUPPLIERS)
    cal = {r.cnpj: r.meses_diferenca for r in rules.rule_new_supplier(activity, companies, suppliers).collect()}
    assert cal == {ids[2]: 0}
    ela = {r.cnpj: r.meses_diferenca
           for r in rules.rule_new_supplier(activity, companies, suppliers, method="elapsed").collect()}
    assert ela == {ids[0]: 11, ids[2]: -1}


def test_capital_mismatch(spark):
    ids = ["11111111000111", "22222222000122", "33333333000133", "12345678901"]
    activity = spark.createDataFrame([
        (1, ids[0], None, D("12600.00"), 3), (1, ids[1], None, D("10000.00"), 1),
        (1, ids[2], None, D("500.00"), 1), (1, ids[3], None, D("999.00"), 1),
    ], ACTIVITY)
    companies = spark.createDataFrame([
        (ids[0], None, D("10000")), (ids[1], None, D("10000")), (ids[2], None, D("0")), (ids[3], None, D("1")),
    ], COMPANIES)
    suppliers = spark.createDataFrame([(i, "F") for i in ids], SUPPLIERS)
    got = [(r.cnpj, r.percentual_do_capital, r.description)
           for r in rules.rule_capital_mismatch(activity, companies, suppliers).collect()]
    assert got == [(ids[0], D("126.00"), "Fornecedor recebeu 126.0% do seu capital social")]


SANCTIONS = ("lista string, cnpj string, tipo_sancao string, data_inicio date, data_fim date, "
             "orgao_sancionador string, landed_at timestamp, batch_id string, seq int, pos int")


def test_sanctions_first_entry_both_lists_and_partial_ids(spark):
    ids = ["11111111000111", "22222222000122"]
    activity = spark.createDataFrame([(1, ids[0], None, D("5.00"), 1), (1, ids[1], None, D("7.00"), 1)], ACTIVITY)
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    sanctions = spark.createDataFrame([
        ("CEIS", ids[0], "later", None, None, "O2", t2, "b", 1, 0),
        ("CEIS", ids[0], "first", None, None, "O1", t1, "a", 1, 3),
        ("CNEP", ids[0], "cnep", None, None, None, t1, "a", 1, 0),
        ("CEIS", "22222222", "partial", None, None, None, t1, "a", 1, 1),
    ], SANCTIONS)
    suppliers = spark.createDataFrame([(i, "F") for i in ids], SUPPLIERS)
    ceis = rules.rule_ceis(activity, sanctions, suppliers).collect()
    cnep = rules.rule_cnep(activity, sanctions, suppliers).collect()
    assert [(r.cnpj, r.tipo_sancao, r.orgao_sancionador, r.code, r.score) for r in ceis] == [
        (ids[0], "first", "O1", "SUP-003", 3)]
    assert [(r.cnpj, r.code) for r in cnep] == [(ids[0], "SUP-004")]


def test_risk_bands_and_roster_without_alerts(spark):
    alerts = spark.createDataFrame(
        [(i, s) for i, total in enumerate([3, 4, 7, 8, 12, 13], start=1) for s in [total]],
        "deputado_id long, score int")
    roster = spark.createDataFrame([(i,) for i in range(1, 8)], "deputado_id long")
    got = {r.deputado_id: (r.qtd_alertas, r.score_total, r.nivel) for r in rules.risk_score(alerts, roster).collect()}
    assert got == {1: (1, 3, "BAIXO"), 2: (1, 4, "MÉDIO"), 3: (1, 7, "MÉDIO"), 4: (1, 8, "ALTO"),
                   5: (1, 12, "ALTO"), 6: (1, 13, "CRÍTICO"), 7: (0, 0, "BAIXO")}


def test_baseline_of_no_rows_is_one_row(spark):
    empty = spark.createDataFrame([], DETAIL)
    row = rules.outlier_baseline(empty).collect()
    assert [(r.n, r.media, r.desvio_padrao, r.limite) for r in row] == [(0, None, None, None)]
