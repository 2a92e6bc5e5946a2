"""Jobs that store their tables: what is written equals what is returned, and reruns add nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from verba import jobs
from verba.operators.materialize import materialize, remove_materialized
from verba.sources import sinks


def test_ingest_stores_records_and_rejects_once(spark, sf001, workdir):
    first = jobs.ingest_expenses(spark, sf001, workdir).count()
    assert first > 0
    assert jobs.ingest_expenses(spark, sf001, workdir).count() == first
    rejects = spark.read.parquet(f"{workdir}/quarantine/ceap_pages")
    checks = jobs.validate_payloads(spark, sf001, f"{workdir}/checks")
    wanted = checks.where("tabela = 'ceap_pages' and not valido").count()
    assert rejects.count() == rejects.select("path").distinct().count() == wanted
    stored = spark.read.parquet(f"{workdir}/checks/quarantine")
    assert stored.count() == checks.where("not valido").count()


def test_only_new_data_files_are_listed(spark, workdir):
    path = f"{workdir}/bronze"
    table = spark.range(6).selectExpr("cast(id % 3 as string) as path", "id")
    assert sinks.append_new(table.where("path < 2"), path) == 4
    assert sinks.append_new(table, path) == 2 and sinks.append_new(table, path) == 0
    assert spark.read.parquet(path).count() == 6
    table.limit(1).write.mode("overwrite").parquet(path)
    assert sinks.append_new(table, path) == 4


def test_ordered_tables_touch_few_files(spark, sf001, workdir):
    places = jobs.ordered_tables(spark, sf001, workdir)
    for name in ("silver_legislators", "silver_expenses", "silver_companies", "silver_amendments", "fact_expenses"):
        stored = spark.read.parquet(f"{workdir}/{name}")
        spans = sorted(
            tuple(r) for r in stored.groupBy(F.input_file_name()).agg(F.min("posicao"), F.max("posicao")).drop("input_file_name()").collect()
        )
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:])) and spans[0][0] == 1 and spans[-1][1] == stored.count()
        assert places.where(F.col("table_name") == name).count() == stored.count()
    fact = spark.read.parquet(f"{workdir}/fact_expenses")
    assert fact.where("posicao != despesa_key").isEmpty()
    names = [r.nome_parlamentar for r in spark.read.parquet(f"{workdir}/silver_legislators").orderBy("posicao").collect()]
    assert names == sorted(names, key=lambda n: (n is None, (n or "").encode()))


def test_tables_are_replaced(spark, sf001, workdir):
    for _ in range(2):
        companies = jobs.silver_companies(spark, sf001, workdir)
    assert spark.read.parquet(f"{workdir}/silver_companies").count() == companies.count() > 0


def test_lookup_worklist_holds_the_unmatched(spark, sf001, workdir):
    matched = jobs.enrich_suppliers(spark, sf001, workdir)
    worklist = spark.read.parquet(f"{workdir}/lookup_worklist")
    assert worklist.exceptAll(matched.where("not enriched").select("cnpj")).isEmpty()
    assert worklist.count() == matched.where("not enriched").count()


def test_audit_overview_equals_the_risk_job(spark, sf001, workdir):
    overview = jobs.investigate(spark, sf001, workdir).select("deputado_id", "qtd_alertas", "score_total", "nivel")
    risk = jobs.risk_score(spark, sf001).select(overview.columns)
    assert overview.exceptAll(risk).isEmpty() and risk.exceptAll(overview).isEmpty()
    top = spark.read.parquet(f"{workdir}/reports/top_suppliers")
    alone = jobs.top_suppliers(spark, sf001)
    assert top.exceptAll(alone.select(top.columns)).isEmpty() and top.count() == alone.count()


def test_audit_without_a_feed(spark, sf001, workdir):
    landing = f"{workdir}/landing"
    os.makedirs(landing)
    for table in ("roster_pages", "ceap_pages", "company_files", "amendment_pages"):
        os.symlink(f"{sf001}/{table}.parquet", f"{landing}/{table}.parquet")
    overview = jobs.investigate(spark, landing, f"{workdir}/audit")
    assert overview.count() == jobs.risk_score(spark, sf001).count()
    status = {r.code: r.status for r in spark.read.parquet(f"{workdir}/audit/reports/rule_status").collect()}
    assert status["SUP-001"] == "checked" and status["SUP-003"] == "not checked"


def test_custom_rules_count_towards_the_risk(spark, sf001, workdir):
    def every_legislator(lake):
        return lake.dim_legislator.selectExpr("deputado_id", "'USR-009' code", "1 score", "'on the roster' description")

    details = jobs.custom_rule(spark, sf001, [every_legislator], workdir)
    own = details.where("code = 'USR-009'").count()
    scored = spark.read.parquet(f"{workdir}/risk").selectExpr("sum(qtd_alertas)").first()[0]
    plain = jobs.risk_score(spark, sf001).selectExpr("sum(qtd_alertas)").first()[0]
    assert own > 0 and scored == plain + own
    assert spark.read.parquet(f"{workdir}/alerts").where("code = 'USR-009'").count() == own


def test_intermediate_tables_are_removed(spark):
    table = materialize(spark.range(3))
    path = table.inputFiles()[0].removeprefix("file:").replace("//", "/")
    assert os.path.exists(path)
    remove_materialized(spark)
    assert not os.path.exists(path)
