"""Risk views over the alerts: ranking, party summary and per-year audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verba.operators import broadcast_if_small, dense_key
from verba.plans import activity, rules


def risk_ranking(risk: DataFrame, legislators: DataFrame) -> DataFrame:
    """Legislators ranked 1..n by score, then alert count (both descending), then id."""
    names = broadcast_if_small(legislators.select("deputado_id", "nome_parlamentar", "sigla_partido", "sigla_uf"))
    named = risk.join(names, "deputado_id", "left")
    ranked = dense_key(named, "posicao", [F.negative("score_total"), F.negative("qtd_alertas"), "deputado_id"])
    return ranked.select("posicao", "deputado_id", "nome_parlamentar", "sigla_partido", "sigla_uf", "qtd_alertas",
                         "score_total", "nivel")


def party_risk_summary(risk: DataFrame, legislators: DataFrame) -> DataFrame:
    """Rostered legislators, alerts, scores and critical-band count per party."""
    parties = broadcast_if_small(legislators.select("deputado_id", "sigla_partido"))
    joined = risk.join(parties, "deputado_id")
    per = joined.groupBy("sigla_partido").agg(
        F.count(F.lit(1)).alias("qtd_parlamentares"),
        F.sum("qtd_alertas").cast("bigint").alias("qtd_alertas"),
        F.sum("score_total").cast("bigint").alias("score_total"),
        F.sum(F.when(F.col("nivel") == "CRÍTICO", 1).otherwise(0)).cast("bigint").alias("qtd_critico"),
    )
    return per.select("sigla_partido", "qtd_parlamentares", "qtd_alertas", "score_total",
                      (F.col("score_total") / F.col("qtd_parlamentares")).cast("double").alias("score_medio"),
                      "qtd_critico")


YEAR = "ano_referencia"


def yearly_rules(lake) -> list[DataFrame]:
    """The six rules with every year audited on its own expenses, in one pass."""
    by = [YEAR]
    expenses = lake.silver_expenses.where(F.col(YEAR).isNotNull())
    detail = lake.rostered_expenses.where(F.col(YEAR).isNotNull())
    fact = expenses
    act = activity.supplier_activity(expenses, by)
    baseline = rules.outlier_baseline(fact, by=by)
    return [
        rules.rule_concentration(detail, by=by, names=lake.supplier_names),
        rules.rule_outlier_invoice(detail, baseline, by=by, names=lake.supplier_names),
        rules.rule_new_supplier(act, lake.silver_companies, lake.supplier_names, by=by),
        rules.rule_capital_mismatch(act, lake.silver_companies, lake.supplier_names, by=by),
        rules.rule_sanctioned(act, lake.silver_sanctions, lake.supplier_names, "CEIS", by=by),
        rules.rule_sanctioned(act, lake.silver_sanctions, lake.supplier_names, "CNEP", by=by),
    ]


def risk_by_year(lake) -> DataFrame:
    """Risk per legislator and reference year, for legislators with expenses that year."""
    by = [YEAR]
    alerts = rules.all_alerts(yearly_rules(lake), by)
    subjects = lake.silver_expenses.where(F.col(YEAR).isNotNull()).select(YEAR, "deputado_id")
    risk = rules.risk_score(alerts, subjects, by)
    return risk.select("deputado_id", F.col(YEAR).alias("ano"), "qtd_alertas", "score_total", "nivel")
