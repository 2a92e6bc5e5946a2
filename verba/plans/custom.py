"""User-defined rules merged with the built-in six.

A rule is any function from a :class:`~verba.plans.lake.Lake` to a DataFrame
with at least ``deputado_id, code, score, description`` and, optionally,
``cnpj_cpf_fornecedor``/``cnpj``, ``nome_fornecedor`` and ``cod_documento``.
Its other columns become the alert's evidence, written as JSON in the
summary line.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verba.operators.materialize import materialize
from verba.plans import rules

BASE_COLUMNS = {"deputado_id", "code", "score", "description", "cnpj_cpf_fornecedor", "cnpj", "nome_fornecedor",
                "cod_documento"}


def repeated_invoices(lake) -> DataFrame:
    """USR-001, an example rule: one invoice number of one supplier reimbursed
    under more than one document code to the same legislator."""
    e = lake.silver_expenses.where(F.col("num_documento").isNotNull() & F.col("cnpj_cpf_fornecedor").isNotNull())
    per = e.groupBy("deputado_id", "cnpj_cpf_fornecedor", "num_documento").agg(
        F.count(F.lit(1)).alias("vezes"), F.sum("valor_liquido").cast("decimal(18,2)").alias("valor_total"))
    hit = per.where(F.col("vezes") > 1)
    names = lake.dim_supplier.select("cnpj_cpf_fornecedor", "nome_fornecedor")
    return hit.join(names, "cnpj_cpf_fornecedor", "left").select(
        "deputado_id",
        F.lit("USR-001").alias("code"),
        F.lit(1).alias("score"),
        F.concat(F.lit("Nota fiscal "), F.col("num_documento"), F.lit(" reembolsada "),
                 F.col("vezes").cast("string"), F.lit(" vezes")).alias("description"),
        "cnpj_cpf_fornecedor", "nome_fornecedor", "num_documento", "vezes", "valor_total",
    )


def _generic_details(rule: DataFrame) -> DataFrame:
    supplier = F.col("cnpj_cpf_fornecedor") if "cnpj_cpf_fornecedor" in rule.columns else (
        F.col("cnpj") if "cnpj" in rule.columns else F.lit(None).cast("string"))
    doc = F.col("cod_documento") if "cod_documento" in rule.columns else F.lit(None).cast("string")
    name = F.col("nome_fornecedor") if "nome_fornecedor" in rule.columns else F.lit(None).cast("string")
    evidence = [c for c in rule.columns if c not in BASE_COLUMNS]
    detail = F.concat(F.coalesce(name, F.lit("-")), F.lit(" "), F.to_json(F.struct(*evidence)))
    return rule.select("deputado_id", "code", F.col("score").cast("int").alias("score"), supplier.alias("cnpj_cpf"),
                       doc.alias("cod_documento"), detail.alias("detalhe"))


def audit_with_rules(lake, extra: Sequence[Callable]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Alerts, summary lines and risk of the built-in rules plus ``extra`` rules, each of which runs once."""
    built_in = [materialize(rule, "rule") for rule in lake.rules]
    custom = [materialize(fn(lake), "rule") for fn in extra]
    alerts = rules.all_alerts([*built_in, *[_as_rule(c) for c in custom]])
    details = rules.alert_details(built_in)
    for c in custom:
        details = details.unionByName(_generic_details(c))
    risk = rules.risk_score(alerts, lake.dim_legislator)
    return alerts, details, risk


def extended_risk(lake, extra: Sequence[Callable]) -> tuple[DataFrame, DataFrame]:
    """All alerts of the built-in and the ``extra`` rules, and every legislator's risk under both together.

    The alerts of extra rules carry their further columns as JSON in ``detalhes``.
    """
    alerts = lake.all_alerts.select(*rules.ALERT_COLUMNS, F.lit(None).cast("string").alias("detalhes"),
                                    F.lit(False).alias("usuario"))
    for rule in extra:
        found = rule(lake)
        details = [c for c in found.columns if c not in ("deputado_id", "code", "description", "score")]
        as_text = F.to_json(F.struct(*details)) if details else F.lit(None).cast("string")
        own = rules.as_alerts(_as_rule(found.withColumn("detalhes", as_text)), carry=["detalhes"])
        alerts = alerts.unionByName(own.withColumn("usuario", F.lit(True)))
    alerts = materialize(alerts, "merged-alerts")
    own_alerts = alerts.groupBy("deputado_id").agg(F.count_if("usuario").alias("qtd_usuario"))
    risk = rules.risk_score(alerts, lake.silver_legislators)
    own_alerts = own_alerts.withColumnRenamed("deputado_id", "_id")
    counted = risk.join(own_alerts, F.col("deputado_id").eqNullSafe(F.col("_id")), "left")
    return alerts.drop("usuario"), counted.select(
        "deputado_id", "qtd_alertas", F.coalesce("qtd_usuario", F.lit(0)).alias("qtd_usuario"), "score_total", "nivel")


def _as_rule(df: DataFrame) -> DataFrame:
    cols = set(df.columns)
    out = df
    if "nome_fornecedor" not in cols:
        out = out.withColumn("nome_fornecedor", F.lit(None).cast("string"))
    if "cnpj_cpf_fornecedor" not in cols and "cnpj" not in cols:
        out = out.withColumn("cnpj_cpf_fornecedor", F.lit(None).cast("string"))
    return out
