"""Named audit jobs: each takes ``(spark, landing_dir)`` plus optional parameters.

``landing_dir`` is a folder holding the seven landing tables
(``<table>.parquet``). Every job reads what it needs from there and returns
a DataFrame; jobs that maintain stored tables take an output folder too
(see :mod:`verba.plans.pipeline` and :mod:`verba.streaming`).
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verba.plans import (
    activity,
    amendments,
    analytics,
    changes,
    clusters,
    custom,
    duplicates,
    evidence,
    history,
    losses,
    networks,
    parties,
    pipeline,
    reports,
    requests,
    risk,
    rules,
    silver,
    suppliers,
)
from verba.operators.materialize import materialize
from verba.plans.lake import Lake
from verba.session import new_work_dir
from verba.sources import feeds, payloads, sinks
from verba.sources.landing import LANDING_TABLES, landing_path
from verba.streaming import expenses as expense_stream

log = logging.getLogger(__name__)

# --- bronze: validated, flattened landings -----------------------------------


def _landed(spark: SparkSession, landing_dir: str, table: str, lake_dir: str | None) -> DataFrame:
    """The bronze table after new files were added to it, and rejected ones to quarantine.

    Without ``lake_dir``, a fresh folder is used.
    """
    lake_dir = lake_dir or new_work_dir(spark, "landed")
    pipeline.land(spark, landing_dir, lake_dir, [table])
    return spark.read.parquet(sinks.table_path(lake_dir, f"bronze/{table}"))


def _stored(spark: SparkSession, table: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Replaces the table ``name`` under ``out_dir`` (a fresh folder when none is given), in its reading order, and reads it back."""
    path = sinks.table_path(out_dir or new_work_dir(spark, "tables"), name)
    return sinks.store(table, path, silver.reading_order(name))


def ingest_expenses(spark: SparkSession, landing_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Flattened records of every accepted expense page, one per ``dados`` element."""
    return _landed(spark, landing_dir, "ceap_pages", lake_dir)


def ingest_legislators(spark: SparkSession, landing_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Flattened records of every accepted roster page."""
    return _landed(spark, landing_dir, "roster_pages", lake_dir)


def ingest_companies(spark: SparkSession, landing_dir: str, lake_dir: str | None = None) -> DataFrame:
    """One row per accepted registry file, partners kept nested."""
    return _landed(spark, landing_dir, "company_files", lake_dir)


def ingest_amendments(spark: SparkSession, landing_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Object elements of every accepted amendment page."""
    return _landed(spark, landing_dir, "amendment_pages", lake_dir)


def ingest_sanctions(spark: SparkSession, landing_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Entries of every accepted CEIS/CNEP page, nested fields flattened."""
    return _landed(spark, landing_dir, "sanction_pages", lake_dir)


def ingest_contracts(spark: SparkSession, landing_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Contracts of every accepted contract page, supplier fields flattened."""
    return _landed(spark, landing_dir, "contract_pages", lake_dir)


def ingest_servants(spark: SparkSession, landing_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Records of every accepted civil-servant page."""
    return _landed(spark, landing_dir, "servant_pages", lake_dir)


def validate_payloads(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shape check of every distinct landed file of the seven feeds, with a reason per reject.

    The result is stored as ``validation`` and its rejected files as ``quarantine``.
    """
    lake = Lake(spark, landing_dir)
    out = None
    for t in LANDING_TABLES:
        v = lake.validation(t).select("tabela", "path", "landed_at", "valido", "motivo", "n_registros")
        out = v if out is None else out.unionByName(v)
    out_dir = out_dir or new_work_dir(spark, "validation")
    checked = _stored(spark, out, "validation", out_dir)
    _stored(spark, checked.where(~F.col("valido")), "quarantine", out_dir)
    return checked


def landing_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per feed and landing run: rows, files, restart copies, rejected files, records."""
    lake = Lake(spark, landing_dir)
    checks = None
    for t in LANDING_TABLES:
        v = payloads.validation(lake.landing(t), t)
        checks = v if checks is None else checks.unionByName(v)
    return analytics.landing_summary({t: lake.landing(t) for t in LANDING_TABLES}, checks)


def missing_pages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Expense and roster pages announced by a landed first page but never landed."""
    lake = Lake(spark, landing_dir)

    def accepted(table: str, req: list[str]) -> DataFrame:
        landed = lake.landing(table)
        parsed = landed.select(
            "batch_id", "seq", "req_pagina", *req,
            payloads.parsed_whole(F.col("payload"), payloads.LINKED_ENVELOPE_SCHEMA).alias("page"),
        )
        return parsed.where("page.dados is not null").select(
            "batch_id", "seq", "req_pagina", *req, F.col("page.links").alias("links"))

    ceap = accepted("ceap_pages", ["req_deputado_id", "req_ano"]).select(
        "batch_id", "seq", "req_pagina", F.col("req_deputado_id").cast("bigint").alias("request_id"),
        F.col("req_ano").cast("int").alias("req_ano"), "links")
    roster = accepted("roster_pages", ["req_legislatura"]).select(
        "batch_id", "seq", "req_pagina", F.col("req_legislatura").cast("bigint").alias("request_id"),
        F.lit(None).cast("int").alias("req_ano"), "links")
    a = analytics.missing_pages(ceap, "camara_ceap", ["request_id", "req_ano"])
    b = analytics.missing_pages(roster, "camara_deputados", ["request_id", "req_ano"])
    return a.unionByName(b).select("feed", "batch_id", "request_id", "req_ano", "pagina")


def request_plan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every request still to be sent so that rosters, expenses, companies and amendments are complete."""
    lake = Lake(spark, landing_dir)
    asked = {
        "roster_pages": ["req_legislatura", "req_pagina"],
        "ceap_pages": ["req_deputado_id", "req_ano", "req_pagina"],
        "company_files": ["req_cnpj"],
        "amendment_pages": ["req_nome_autor"],
    }
    files = {t: payloads.validation(lake.landing(t), t, carry=request) for t, request in asked.items()}
    suppliers_known = analytics.enrich_suppliers(lake.supplier_worklist, lake.silver_companies)
    return requests.request_plan(files, missing_pages(spark, landing_dir), lake.silver_legislators, suppliers_known)


def expense_revisions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Documents landed more than once with a different net amount."""
    return analytics.expense_revisions(Lake(spark, landing_dir).bronze_files("ceap_pages"))


def cleaning_losses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed values that each cleaned column loses because their text can't be read."""
    lake = Lake(spark, landing_dir).with_records("company_files")
    records = {name: lake.bronze_files(source) for name, source in pipeline.SILVER_SOURCES.items()}
    records["silver_partners"] = records["silver_companies"].select(F.inline("qsa"))
    return losses.cleaning_losses(records)


# --- feeds: landed records as each source would answer a request -------------


def feed_legislators(spark: SparkSession, landing_dir: str, id_legislatura: int | None = 57,
                     sigla_uf: str | None = None, sigla_partido: str | None = None) -> DataFrame:
    """Roster records of a legislature (default 57), optionally a state and a party."""
    return feeds.feed_legislators(Lake(spark, landing_dir).bronze_files("roster_pages"), id_legislatura,
                                  sigla_uf, sigla_partido)


def feed_expenses(spark: SparkSession, landing_dir: str, deputado_id: int | None = None, ano: int | None = None,
                  mes: int | None = None) -> DataFrame:
    """Expense records of a legislator (every legislator when not given), by year and month."""
    return feeds.feed_expenses(Lake(spark, landing_dir).bronze_files("ceap_pages"), deputado_id, ano, mes)


def feed_companies(spark: SparkSession, landing_dir: str, ids: Iterable[str] | None = None) -> DataFrame:
    """Registry snapshots of the given company ids; by default the supplier work list."""
    lake = Lake(spark, landing_dir)
    wanted = lake.supplier_worklist if ids is None else feeds.as_id_table(spark, ids)
    return feeds.feed_companies(lake.bronze_files("company_files"), wanted)


def feed_amendments(spark: SparkSession, landing_dir: str, ano: int | None = None, nome_autor: str | None = None,
                    codigo_emenda: str | None = None) -> DataFrame:
    """Amendment records by year, author and code."""
    return feeds.feed_amendments(Lake(spark, landing_dir).bronze_files("amendment_pages"), ano, nome_autor,
                                 codigo_emenda)


def feed_ceis(spark: SparkSession, landing_dir: str, cnpj: str | None = None, nome: str | None = None) -> DataFrame:
    """CEIS debarment entries by company id or name."""
    return feeds.feed_sanctions(Lake(spark, landing_dir).bronze_files("sanction_pages"), "CEIS", cnpj, nome)


def feed_cnep(spark: SparkSession, landing_dir: str, cnpj: str | None = None, nome: str | None = None) -> DataFrame:
    """CNEP punishment entries by company id or name."""
    return feeds.feed_sanctions(Lake(spark, landing_dir).bronze_files("sanction_pages"), "CNEP", cnpj, nome)


def feed_contracts(spark: SparkSession, landing_dir: str, codigo_orgao: str | None = None, data_inicial=None,
                   data_final=None, cnpj_fornecedor: str | None = None) -> DataFrame:
    """Contracts of an agency (every agency when not given), by date range and contractor."""
    return feeds.feed_contracts(Lake(spark, landing_dir).bronze_files("contract_pages"), codigo_orgao,
                                data_inicial, data_final, cnpj_fornecedor)


def feed_servants(spark: SparkSession, landing_dir: str, cpf: str | None = None, nome: str | None = None,
                  orgao: str | None = None) -> DataFrame:
    """Civil-servant records by CPF, name and agency of service."""
    return feeds.feed_servants(Lake(spark, landing_dir).bronze_files("servant_pages"), cpf, nome, orgao)


# --- silver -------------------------------------------------------------------


def silver_expenses(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed expenses, one per document code, first arrival wins."""
    return _stored(spark, Lake(spark, landing_dir).silver_expenses, "silver_expenses", out_dir)


def silver_legislators(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Legislators, one per id, first arrival wins."""
    lake = Lake(spark, landing_dir).with_records("roster_pages")
    return _stored(spark, lake.silver_legislators, "silver_legislators", out_dir)


def silver_companies(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Companies, one per CNPJ, oldest snapshot wins."""
    lake = Lake(spark, landing_dir).with_records("company_files")
    return _stored(spark, lake.silver_companies, "silver_companies", out_dir)


def silver_partners(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct partners of every landed registry snapshot."""
    return _stored(spark, Lake(spark, landing_dir).silver_partners, "silver_partners", out_dir)


def silver_amendments(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Amendments, one per code, Brazilian amounts parsed."""
    lake = Lake(spark, landing_dir).with_records("amendment_pages")
    return _stored(spark, lake.silver_amendments, "silver_amendments", out_dir)


def silver_sanctions(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every CEIS and CNEP entry with normalised ids and arrival order."""
    return _stored(spark, Lake(spark, landing_dir).silver_sanctions, "silver_sanctions", out_dir)


def silver_contracts(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Contracts, one per agency and number, first arrival wins."""
    return _stored(spark, Lake(spark, landing_dir).silver_contracts, "silver_contracts", out_dir)


def silver_servants(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct civil servants with normalised CPFs."""
    return _stored(spark, Lake(spark, landing_dir).silver_servants, "silver_servants", out_dir)


# --- gold ---------------------------------------------------------------------


def dim_legislator(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Legislator dimension with dense keys."""
    return _stored(spark, Lake(spark, landing_dir).dim_legislator, "dim_legislator", out_dir)


def dim_supplier(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Supplier dimension: one row per tax id, named by its earliest expense."""
    return _stored(spark, Lake(spark, landing_dir).dim_supplier, "dim_supplier", out_dir)


def dim_category(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Expense-category dimension."""
    return _stored(spark, Lake(spark, landing_dir).dim_category, "dim_category", out_dir)


def fact_expenses(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Expense fact with the three dimension keys and a dense expense key."""
    return _stored(spark, Lake(spark, landing_dir).fact_expenses, "fact_expenses", out_dir)


def expense_detail(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Star join of the fact with its dimensions (rostered legislators only)."""
    return Lake(spark, landing_dir).expense_detail


# --- aggregates -------------------------------------------------------------------


def supplier_activity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per legislator and supplier: first date, total received, invoice count."""
    return Lake(spark, landing_dir).supplier_activity


def legislator_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Total net spending, invoices and distinct suppliers per legislator."""
    return activity.legislator_totals(Lake(spark, landing_dir).silver_expenses)


def monthly_spending(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Net spending per legislator, year and month."""
    return activity.monthly_spending(Lake(spark, landing_dir).silver_expenses)


def category_spending(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Net spending per legislator and category, with shares."""
    return activity.category_spending(Lake(spark, landing_dir).silver_expenses)


def party_spending(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Net spending per party and year, each expense under its legislator's party of the time."""
    lake = Lake(spark, landing_dir)
    return parties.party_spending(lake.silver_expenses, lake.bronze("roster_pages"))


def duplicate_invoices(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Supplier invoices reimbursed more than once."""
    lake = Lake(spark, landing_dir)
    return duplicates.duplicate_invoices(lake.silver_expenses, lake.supplier_names)


def inactive_supplier_payments(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Expenses paid to companies that the registry already showed as not active."""
    lake = Lake(spark, landing_dir)
    return suppliers.inactive_supplier_payments(lake.silver_expenses, lake.bronze("company_files"))


def unidentified_suppliers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Tax ids proposed for suppliers landed without one."""
    lake = Lake(spark, landing_dir).with_records("company_files")
    return suppliers.unidentified_suppliers(lake.silver_expenses, lake.silver_companies)


def amendment_execution(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Money committed, settled and paid for amendments per year and government function."""
    return amendments.amendment_execution(Lake(spark, landing_dir).bronze("amendment_pages"))


def supplier_share(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each supplier's share of a rostered legislator's spending."""
    return activity.supplier_share(Lake(spark, landing_dir).rostered_expenses)


def supplier_worklist(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct company tax ids among expense suppliers."""
    return Lake(spark, landing_dir).supplier_worklist


def outlier_baseline(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Global mean, sample deviation and limit of net amounts."""
    return Lake(spark, landing_dir).outlier_baseline


def approx_distinct_suppliers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate distinct suppliers per legislator."""
    return analytics.approx_distinct_suppliers(Lake(spark, landing_dir).silver_expenses)


def approx_amount_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of net amounts per category."""
    return analytics.approx_amount_quantiles(Lake(spark, landing_dir).silver_expenses)


# --- rules and risk -------------------------------------------------------------


def rule_concentration(spark: SparkSession, landing_dir: str) -> DataFrame:
    """SPD-001 alerts."""
    return Lake(spark, landing_dir).rule_concentration


def rule_outlier_invoice(spark: SparkSession, landing_dir: str) -> DataFrame:
    """SPD-002 alerts."""
    return Lake(spark, landing_dir).rule_outlier_invoice


def rule_new_supplier(spark: SparkSession, landing_dir: str) -> DataFrame:
    """SUP-001 alerts, calendar months."""
    return Lake(spark, landing_dir).rule_new_supplier


def rule_new_supplier_elapsed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """SUP-001 alerts, whole elapsed months."""
    lake = Lake(spark, landing_dir)
    return rules.rule_new_supplier(lake.supplier_activity, lake.silver_companies, lake.supplier_names,
                                   method="elapsed")


def rule_capital_mismatch(spark: SparkSession, landing_dir: str) -> DataFrame:
    """SUP-002 alerts."""
    return Lake(spark, landing_dir).rule_capital_mismatch


def rule_ceis(spark: SparkSession, landing_dir: str) -> DataFrame:
    """SUP-003 alerts."""
    return Lake(spark, landing_dir).rule_ceis


def rule_cnep(spark: SparkSession, landing_dir: str) -> DataFrame:
    """SUP-004 alerts."""
    return Lake(spark, landing_dir).rule_cnep


def pooled_supplier_rules(spark: SparkSession, landing_dir: str) -> DataFrame:
    """SUP-001 to SUP-004 over everyone's spending pooled, one alert per supplier."""
    lake = Lake(spark, landing_dir)
    pooled = activity.pooled_activity(lake.silver_expenses)
    args = dict(by=(), per_legislator=False)
    parts = [
        rules.rule_new_supplier(pooled, lake.silver_companies, lake.supplier_names, **args),
        rules.rule_capital_mismatch(pooled, lake.silver_companies, lake.supplier_names, **args),
        rules.rule_sanctioned(pooled, lake.silver_sanctions, lake.supplier_names, "CEIS", **args),
        rules.rule_sanctioned(pooled, lake.silver_sanctions, lake.supplier_names, "CNEP", **args),
    ]
    pooled_cols = pooled.select(F.col("cnpj_cpf_fornecedor").alias("cnpj"), "primeira_despesa", "total_recebido",
                                "qtd_notas")
    out = None
    for p in parts:
        a = p.select("code", F.col("score").cast("int").alias("score"), "cnpj", "nome_fornecedor")
        out = a if out is None else out.unionByName(a)
    return out.join(pooled_cols, "cnpj").select(
        "code", "score", "cnpj", "nome_fornecedor", "primeira_despesa", "total_recebido", "qtd_notas")


def all_alerts(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """The six rules' alerts in one table."""
    return _stored(spark, Lake(spark, landing_dir).all_alerts, "all_alerts", out_dir)


def alert_details(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A one-line summary of each alert."""
    return rules.alert_details(Lake(spark, landing_dir).rules)


def alert_evidence(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landed records behind every alert, with source file and invoice link."""
    lake = Lake(spark, landing_dir).with_records("company_files", "sanction_pages")
    traced = materialize(silver.silver_expenses(lake.bronze("ceap_pages"), carry=["path", "pos"]), "traced-expenses")
    lake.with_tables(silver_expenses=traced.drop("path", "pos"))
    alerts = materialize(lake.all_alerts, "alerts")
    return evidence.alert_evidence(alerts, traced, lake.bronze("company_files"), lake.bronze("sanction_pages"))


def risk_score(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Alert count, summed score and band per legislator."""
    return Lake(spark, landing_dir).risk_score


def extended_risk_score(spark: SparkSession, landing_dir: str, regras=None, out_dir: str | None = None) -> DataFrame:
    """Risk per legislator under the six rules and the user's own (default: invoices claimed twice).

    ``regras`` are functions from a Lake to alerts; the merged ``alerts`` are stored beside the ``risk``.
    """
    found, scores = custom.extended_risk(
        Lake(spark, landing_dir), [duplicates.repeated_claims] if regras is None else regras)
    out_dir = out_dir or new_work_dir(spark, "extended-risk")
    _stored(spark, found, "alerts", out_dir)
    return _stored(spark, scores, "risk", out_dir)


def alert_changes(spark: SparkSession, landing_dir: str, desde="2025-01-01T00:00:00Z") -> DataFrame:
    """Alerts that are new, kept or gone with the files landed at ``desde`` or later."""
    feeds_read = ["ceap_pages", "roster_pages", "company_files", "sanction_pages"]
    lake = Lake(spark, landing_dir).with_records(*feeds_read)
    return changes.alert_changes(lake.landed_until(desde, *feeds_read).all_alerts, lake.all_alerts)


def risk_ranking(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All legislators ranked by risk."""
    lake = Lake(spark, landing_dir)
    return risk.risk_ranking(lake.risk_score, lake.silver_legislators)


def party_risk_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Risk aggregated per party."""
    lake = Lake(spark, landing_dir)
    return risk.party_risk_summary(lake.risk_score, lake.silver_legislators)


def risk_by_year(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Risk per legislator and year, each year audited on its own expenses."""
    return risk.risk_by_year(Lake(spark, landing_dir))


# --- reports --------------------------------------------------------------------


def legislator_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Name, party and state of every rostered legislator."""
    return reports.legislator_profile(Lake(spark, landing_dir).dim_legislator)


def financial_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Spending summary per rostered legislator."""
    lake = Lake(spark, landing_dir)
    return reports.financial_summary(lake.silver_legislators, lake.rostered_expenses)


def top_suppliers(spark: SparkSession, landing_dir: str, k: int = 10) -> DataFrame:
    """Top suppliers per rostered legislator."""
    lake = Lake(spark, landing_dir)
    return reports.top_suppliers(lake.rostered_expenses, lake.supplier_names, k)


def supplier_partners(spark: SparkSession, landing_dir: str, k: int = 20) -> DataFrame:
    """Partners of each legislator's company suppliers."""
    lake = Lake(spark, landing_dir)
    return reports.supplier_partners(lake.rostered_expenses, lake.silver_partners, lake.silver_companies, k)


def paid_amendments(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Paid amendments matched to rostered legislators by name."""
    lake = Lake(spark, landing_dir)
    return reports.paid_amendments(lake.silver_legislators, lake.silver_amendments)


def amendment_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Number and total of each legislator's paid amendments."""
    return reports.amendment_totals(paid_amendments(spark, landing_dir))


def legislator_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The whole report of every legislator, one row per section."""
    lake = Lake(spark, landing_dir)
    found = materialize(rules.alert_details(lake.rules, carry=["description"]), "alert-details")
    return reports.legislator_report({
        "perfil": reports.legislator_profile(lake.dim_legislator),
        "resumo": reports.financial_summary(lake.silver_legislators, lake.rostered_expenses),
        "fornecedores": reports.top_suppliers(lake.rostered_expenses, lake.supplier_names),
        "socios": reports.supplier_partners(lake.rostered_expenses, lake.silver_partners, lake.silver_companies),
        "emendas": reports.paid_amendments(lake.silver_legislators, lake.silver_amendments),
        "risco": rules.risk_score(found, lake.silver_legislators),
        "alertas": found,
    })


def partner_servant_candidates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Partner and civil-servant name matches for manual review."""
    lake = Lake(spark, landing_dir)
    return reports.partner_servant_candidates(lake.silver_partners, lake.silver_servants)


def young_supplier_spend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Spending with companies under 12 months old at the expense date."""
    lake = Lake(spark, landing_dir)
    return reports.young_supplier_spend(lake.rostered_expenses, lake.silver_companies)


def check_servants(spark: SparkSession, landing_dir: str, cpfs: Iterable[str] | None = None) -> DataFrame:
    """CPFs checked against the civil-servant register; by default the person suppliers."""
    lake = Lake(spark, landing_dir)
    if cpfs is None:
        wanted = lake.silver_expenses.where(F.length("cnpj_cpf_fornecedor") == 11).select(
            F.col("cnpj_cpf_fornecedor").alias("cpf"))
    else:
        wanted = feeds.as_id_table(spark, cpfs, "cpf")
    return reports.check_servants(wanted, lake.silver_servants)


def agency_contracts(spark: SparkSession, landing_dir: str, codigo_orgao: Sequence[str] | None = None) -> DataFrame:
    """Each agency's contracts with summaries; all agencies when none are given."""
    return reports.agency_contracts(Lake(spark, landing_dir).silver_contracts, codigo_orgao)


def search_legislator(spark: SparkSession, landing_dir: str, q: str = "") -> DataFrame:
    """Rostered legislators whose name contains ``q``; an empty ``q`` lists all."""
    return reports.search_legislator(Lake(spark, landing_dir).silver_legislators, q)


def resolve_legislator(spark: SparkSession, landing_dir: str, consultas: DataFrame | Sequence[str]) -> DataFrame:
    """Resolves legislator queries (ids or names) to roster ids with a status."""
    if not isinstance(consultas, DataFrame):
        consultas = spark.createDataFrame([(q,) for q in consultas], "consulta string")
    return reports.resolve_legislator(Lake(spark, landing_dir).silver_legislators, consultas)


# --- cross-table analyses ---------------------------------------------------------


def supplier_exposure(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per supplier across legislators: payers, money, invoices, alerts."""
    lake = Lake(spark, landing_dir)
    return analytics.supplier_exposure(lake.silver_expenses, lake.all_alerts, lake.supplier_names)


def contract_supplier_overlap(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Allowance suppliers that also hold federal contracts."""
    lake = Lake(spark, landing_dir)
    return analytics.contract_supplier_overlap(lake.supplier_worklist, lake.silver_expenses, lake.silver_contracts)


def sanctioned_payments_in_force(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Expenses dated while one of the supplier's sanctions was in force."""
    lake = Lake(spark, landing_dir)
    return analytics.sanctioned_payments_in_force(lake.silver_expenses, lake.silver_sanctions)


def sanctioned_suppliers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Company suppliers listed in CEIS or CNEP."""
    lake = Lake(spark, landing_dir)
    return analytics.sanctioned_suppliers(lake.supplier_worklist, lake.silver_sanctions)


def partner_company_groups(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Companies grouped by partners of the same name, chains included."""
    return analytics.partner_company_groups(Lake(spark, landing_dir).silver_partners)


def supplier_network_exposure(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Spending per group of companies linked by partners."""
    lake = Lake(spark, landing_dir).with_records("company_files")
    return networks.network_exposure(analytics.partner_company_groups(lake.silver_partners), lake.supplier_activity)


def sanctioned_partner_links(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Unlisted suppliers that share a partner's name with a sanctioned company."""
    lake = Lake(spark, landing_dir)
    return networks.sanctioned_partner_links(
        lake.supplier_worklist, lake.silver_expenses, lake.silver_partners, lake.silver_sanctions)


def enrich_suppliers(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Company suppliers and whether the landed registry holds them.

    Those it lacks are stored as ``lookup_worklist``; the number of the others is logged.
    """
    lake = Lake(spark, landing_dir)
    out_dir = out_dir or new_work_dir(spark, "enrichment")
    matched = _stored(spark, analytics.enrich_suppliers(lake.supplier_worklist, lake.silver_companies), "matched", out_dir)
    _stored(spark, matched.where(~F.col("enriched")).select("cnpj"), "lookup_worklist", out_dir)
    log.info("suppliers found in the registry: %d", matched.where("enriched").count())
    return matched


# --- stored tables and full runs ---------------------------------------------------


def build_silver(spark: SparkSession, landing_dir: str, silver_dir: str | None = None) -> DataFrame:
    """Rebuilds the eight silver tables (in a fresh folder when none is given)."""
    return pipeline.build_silver(spark, landing_dir, silver_dir or new_work_dir(spark, "silver"))


def build_gold(spark: SparkSession, landing_dir: str, gold_dir: str | None = None) -> DataFrame:
    """Rebuilds the star schema (in a fresh folder when none is given)."""
    return pipeline.build_gold(spark, Lake(spark, landing_dir), gold_dir or new_work_dir(spark, "gold"))


def investigate(spark: SparkSession, landing_dir: str, out_dir: str | None = None, ano: int | None = None) -> DataFrame:
    """Full audit run; tables and report sections are written under ``out_dir``."""
    return pipeline.investigate(spark, landing_dir, out_dir or new_work_dir(spark, "investigate"), ano)


def ordered_tables(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores the cleaned tables and the expense fact in reading order; each row's place in it."""
    lake = Lake(spark, landing_dir).with_records("roster_pages", "company_files", "amendment_pages")
    return pipeline.ordered_tables(lake, out_dir or new_work_dir(spark, "ordered"))


def audit_stored(spark: SparkSession, landing_dir: str, lake_dir: str | None = None,
                 out_dir: str | None = None) -> DataFrame:
    """Reruns the rules on the tables stored under ``lake_dir`` (``silver`` and ``gold``), reading no landed file.

    Without ``lake_dir`` the tables are first built in a fresh folder.
    """
    if lake_dir is None:
        lake_dir = new_work_dir(spark, "audit")
        silver_dir = sinks.table_path(lake_dir, "silver")
        pipeline.build_silver(spark, landing_dir, silver_dir)
        pipeline.build_gold(spark, pipeline.stored_lake(spark, landing_dir, silver_dir), sinks.table_path(lake_dir, "gold"))
    return pipeline.audit_stored(spark, sinks.table_path(lake_dir, "silver"), sinks.table_path(lake_dir, "gold"),
                                 out_dir or new_work_dir(spark, "stored-audit"))


def merge_landings(spark: SparkSession, landing_dir: str, desde, lake_dir: str | None = None) -> DataFrame:
    """Merges files landed since ``desde`` into stored silver tables."""
    return pipeline.merge_landings(spark, landing_dir, lake_dir or new_work_dir(spark, "merge"), desde)


def build_history(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores every version of the cleaned records with its period of validity, and lists them."""
    lake = Lake(spark, landing_dir)
    records = {name: lake.bronze(pipeline.SILVER_SOURCES[name]) for name in history.HISTORIES}
    return history.build_history(records, out_dir or new_work_dir(spark, "history"))


def custom_rule(spark: SparkSession, landing_dir: str, extra=None, out_dir: str | None = None) -> DataFrame:
    """Summary lines of the six rules plus user rules (default: repeated invoices).

    The merged ``alerts`` and each legislator's ``risk`` under all rules are stored beside them.
    """
    lake = Lake(spark, landing_dir)
    out_dir = out_dir or new_work_dir(spark, "custom-audit")
    alerts, details, risk = custom.audit_with_rules(lake, extra or [custom.repeated_invoices])
    _stored(spark, alerts, "alerts", out_dir)
    _stored(spark, risk, "risk", out_dir)
    return _stored(spark, details, "alert_details", out_dir)


def spending_profile_clusters(spark: SparkSession, landing_dir: str, k: int = 4) -> DataFrame:
    """Legislators clustered by category spending shares, unusual profiles flagged."""
    return clusters.spending_profile_clusters(Lake(spark, landing_dir).silver_expenses, k)


# --- streaming ------------------------------------------------------------------------


def stream_expenses(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams the expense landing files into the cleaned expense table."""
    out_dir = out_dir or new_work_dir(spark, "stream")
    expense_stream.run_expense_stream(spark, landing_path(landing_dir, "ceap_pages"), out_dir)
    return expense_stream.current_expenses(spark, out_dir)


def stream_legislator_totals(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams expense landing files into monthly totals per legislator."""
    out_dir = out_dir or new_work_dir(spark, "stream")
    expense_stream.run_expense_stream(spark, landing_path(landing_dir, "ceap_pages"), out_dir)
    return expense_stream.current_totals(spark, out_dir)


def stream_supplier_worklist(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams expense and registry files into the registry work list, published after every batch."""
    out_dir = out_dir or new_work_dir(spark, "stream")
    expense_stream.run_expense_stream(spark, landing_path(landing_dir, "ceap_pages"), out_dir, publish=True)
    expense_stream.run_registry_stream(spark, landing_path(landing_dir, "company_files"), out_dir, publish=True)
    return expense_stream.current_worklist(spark, out_dir)
