"""Party history, duplicate invoices, company networks, alert changes and reports, on small rows made up for the tests."""

from __future__ import annotations

import os
import shutil
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from verba import jobs
from verba.operators import stored_key
from verba.plans import activity, analytics, changes, duplicates, gold, networks, parties
from verba.sources import sinks

EXPENSES = (
    "deputado_id long, ano_referencia int, data_documento date, cnpj_cpf_fornecedor string, num_documento string,"
    " parcela int, valor_liquido decimal(18,2)"
)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def expenses(spark, *found):
    return spark.createDataFrame([(*row[:-1], Decimal(row[-1]) if row[-1] else None) for row in found], EXPENSES)


def test_expenses_count_for_the_party_of_their_day(spark):
    schema = "id string, sigla_partido string, landed_at timestamp, batch_id string, seq int, pos int"
    day = datetime(2021, 5, 2, 12)
    roster = spark.createDataFrame(
        [
            ("1", "OLD", day, "b", 1, 0),
            ("1", "MID", day, "b", 1, 1),
            ("1", "", datetime(2022, 1, 1, 12), "c", 1, 0),
            ("2", "TWO", day, "b", 1, 2),
            ("x", "BAD", day, "b", 1, 3),
        ],
        schema,
    )
    found = expenses(
        spark,
        (1, 2021, date(2021, 5, 1), "a", None, None, "1.00"),  # before the first record
        (1, 2021, date(2021, 5, 2), "a", None, None, "2.00"),
        (1, 2021, date(2021, 12, 31), "a", None, None, None),
        (1, 2022, date(2022, 1, 1), "a", None, None, "4.00"),
        (1, 2022, None, "a", None, None, "8.00"),
        (2, 2021, date(2030, 1, 1), "a", None, None, "-3.00"),
        (9, 2021, date(2021, 5, 2), "a", None, None, None),
        (None, 2021, date(2021, 5, 2), "a", None, None, None),
    )
    got = {(r[0], r[1]): (str(r[2]), r[3], r[4]) for r in parties.party_spending(found, roster).collect()}
    assert got == {
        ("OLD", 2021): ("1.00", 1, 1),
        ("MID", 2021): ("2.00", 2, 1),
        (None, 2022): ("4.00", 1, 1),
        ("OLD", 2022): ("8.00", 1, 1),
        ("TWO", 2021): ("-3.00", 1, 1),
        (None, 2021): ("None", 2, 1),
    }
    assert parties.party_spending(found, roster.where("false")).agg(F.sum("qtd_notas")).first()[0] == 8


def test_duplicate_invoices(spark):
    found = expenses(
        spark,
        (1, 2021, None, "a", "7", None, "10.00"),
        (1, 2021, None, "a", "7", None, "12.00"),
        (2, 2021, None, "a", "7", None, "5.00"),
        (1, 2021, None, "a", "7", 1, "5.00"),  # an instalment
        (1, 2021, None, "a", "7", 2, "5.00"),
        (1, 2021, None, "b", "7", None, "5.00"),
        (1, 2021, None, "b", "7", None, "0.00"),
        (1, 2021, None, None, "7", None, "5.00"),
        (1, 2021, None, None, "7", None, "5.00"),
    )
    names = spark.createDataFrame([("a", "Firm A")], "cnpj_cpf_fornecedor string, nome_fornecedor string")
    got = duplicates.duplicate_invoices(found, names)
    assert rows(got) == [("a", "7", None, "Firm A", 3, 2, Decimal("27.00"), Decimal("15.00"))]

    class Lake:
        silver_expenses = found

    alert = duplicates.repeated_claims(Lake).collect()
    assert [(r.deputado_id, r.code, r.score, r.qtd_documentos) for r in alert] == [(1, "USR-001", 2, 2)]


def test_partner_links_and_network_exposure(spark):
    partners = spark.createDataFrame(
        [("s1", "ANA"), ("s2", "ana"), ("s2", "Rui"), ("x1", "Ana"), ("x2", "Rui"), ("x1", None), ("s3", None), (None, "ana")],
        "cnpj string, nome_socio string",
    )
    sanctions = spark.createDataFrame(
        [("x1", "CNEP"), ("x1", "CEIS"), ("s2", "CEIS"), (None, "CEIS")], "cnpj string, lista string"
    )
    work = spark.createDataFrame([("s1",), ("s2",), ("s3",)], "cnpj string")
    paid = expenses(spark, (1, 2021, None, "s1", None, None, "2.00"), (2, 2021, None, "s1", None, None, "3.00"))
    got = networks.sanctioned_partner_links(work, paid, partners, sanctions)
    assert rows(got) == [("s1", "s2", "ana", "CEIS", Decimal("5.00")), ("s1", "x1", "ana", "CEIS,CNEP", Decimal("5.00"))]

    groups = spark.createDataFrame([("a", "a", 2), ("b", "a", 2), ("c", "c", 1)], "cnpj string, grupo string, tamanho long")
    activity = spark.createDataFrame(
        [(1, "a", Decimal(5), 2), (1, "b", None, 1), (2, "b", Decimal(-1), 1), (2, None, Decimal(9), 1), (2, "z", Decimal(9), 1)],
        "deputado_id long, cnpj_cpf_fornecedor string, total_recebido decimal(18,2), qtd_notas long",
    )
    assert rows(networks.network_exposure(groups, activity)) == [("a", 2, 2, 2, Decimal("4.00"), 4)]


def test_alert_changes_match_null_ids(spark):
    schema = "deputado_id long, code string, cnpj_cpf string, cod_documento string, description string, score int"
    before = spark.createDataFrame([(1, "SPD-001", None, None, "60%", 2), (1, "SPD-002", "a", "7", "x", 2)], schema)
    after = spark.createDataFrame([(1, "SPD-001", None, None, "50%", 2), (None, "SUP-001", "a", None, None, 2)], schema)
    got = {(r.code, r.situacao, r.descricao_antes, r.descricao_depois) for r in changes.alert_changes(before, after).collect()}
    assert got == {
        ("SPD-001", "mantida", "60%", "50%"),
        ("SPD-002", "encerrada", "x", None),
        ("SUP-001", "nova", None, None),
    }
    assert {r.situacao for r in changes.alert_changes(after, after).collect()} == {"mantida"}


def test_stored_audit_needs_no_landings(spark, sf001, workdir):
    # The sanction registers never landed.
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    for name in ("roster_pages", "ceap_pages", "company_files"):
        shutil.copy(f"{sf001}/{name}.parquet", landing)
    jobs.build_silver(spark, landing, f"{workdir}/silver")
    found = {r.code: r for r in jobs.audit_stored(spark, "/nowhere", workdir, f"{workdir}/out").collect()}
    assert [found[code].status for code in sorted(found)] == ["checked"] * 4 + ["not_checked"] * 2
    assert found["SUP-003"].qtd_alertas is None
    want = jobs.all_alerts(spark, landing)
    alerts = spark.read.parquet(f"{workdir}/out/alerts")
    assert alerts.exceptAll(want).isEmpty() and want.exceptAll(alerts).isEmpty()
    assert sum(found[code].qtd_alertas or 0 for code in found) == want.count()


def test_risk_without_user_rules_is_the_risk_score(spark, sf001, workdir):
    got = jobs.extended_risk_score(spark, sf001, regras=[], out_dir=workdir)
    want = jobs.risk_score(spark, sf001)
    assert {r.qtd_usuario for r in got.collect()} == {0}
    assert rows(got.drop("qtd_usuario")) == rows(want)


def test_revisions_read_the_landed_records_once(spark, workdir, capsys):
    schema = "cod_documento string, valor_liquido string, landed_at timestamp, batch_id string, seq int, pos int"
    day = datetime(2021, 5, 2, 12)
    landed = [("a", "2", day, "b", 2, 0), ("a", "1", day, "b", 1, 0), ("a", None, day, "b", 3, 0), ("a", "2", day, "b", 1, 5),
              ("b", "1", day, "b", 1, 1), ("b", "1", day, "b", 1, 2), (None, "1", day, "b", 1, 3), (None, "2", day, "b", 1, 4)]
    spark.createDataFrame(landed, schema).write.parquet(f"{workdir}/records")
    found = analytics.expense_revisions(spark.read.parquet(f"{workdir}/records"))
    assert rows(found) == [("a", 4, 3, "1", None)]
    capsys.readouterr()
    analytics.expense_revisions(spark.read.parquet(f"{workdir}/records")).explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_fact_keeps_the_numbers_of_numbered_expenses(spark):
    columns = [c for c in gold.FACT_COLUMNS if c not in ("despesa_key", "parlamentar_key", "fornecedor_key", "categoria_key")]
    numbered = spark.createDataFrame([(7, 1, "s", "c"), (3, 2, None, None)],
                                     "despesa_key long, deputado_id long, cnpj_cpf_fornecedor string, tipo_despesa string")
    numbered = numbered.select("*", *[F.lit(None).cast("string").alias(c) for c in columns])
    fact = gold.fact_expenses(
        numbered,
        spark.createDataFrame([(1, 1)], "parlamentar_key long, deputado_id long"),
        spark.createDataFrame([(1, "s"), (2, None)], "fornecedor_key long, cnpj_cpf_fornecedor string"),
        spark.createDataFrame([(1, "c"), (2, None)], "categoria_key long, descricao_despesa string"),
    )
    assert rows(fact.select(*gold.FACT_COLUMNS[:4])) == [(3, None, 2, 2), (7, 1, 1, 1)]


def test_stored_rows_are_numbered_in_their_order(spark, workdir):
    table = spark.range(1000).selectExpr("if(id = 7, null, id * 7919 % 1000) as id").repartition(5)
    stored = sinks.store(table.repartitionByRange(6, F.col("id").asc_nulls_last()).sortWithinPartitions(
        F.col("id").asc_nulls_last()), f"{workdir}/table")
    assert len(stored.inputFiles()) == 6
    numbered = stored_key(stored, "n").orderBy("n").collect()
    ids = sorted((r.id for r in table.collect()), key=lambda i: (i is None, i or 0))
    assert [r.n for r in numbered] == list(range(1, 1001)) and [r.id for r in numbered] == ids


def test_audit_stores_the_same_fact_and_summary_as_their_own_jobs(spark, sf001, workdir):
    jobs.investigate(spark, sf001, workdir)
    for path, alone in (("gold/fact_expenses", jobs.fact_expenses), ("reports/summary", jobs.financial_summary)):
        wanted = alone(spark, sf001)
        stored = spark.read.parquet(f"{workdir}/{path}").select(wanted.columns)
        assert stored.exceptAll(wanted).isEmpty() and stored.count() == wanted.count() > 0
