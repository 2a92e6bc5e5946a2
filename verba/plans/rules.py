"""The six deterministic audit rules, their union and the risk score.

Each rule returns its own typed evidence table, one row per alert. All
comparisons are strict and thresholds are parameters with the audit's
defaults. ``by`` adds leading partition columns (for example the reference
year), so several independent audits run in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verba.functions import (
    calendar_month_gap,
    dash_if_null,
    elapsed_month_gap,
    money_text,
    percent_of,
    short_decimal_text,
)
from verba.operators import broadcast_if_small, first_by
from verba.plans.activity import company_suppliers, supplier_share
from verba.sources.landing import RECORD_ORDER

CONCENTRATION_LIMIT = 0.40
OUTLIER_DEVIATIONS = 3
NEW_SUPPLIER_MONTHS = 12

ALERT_COLUMNS = ["deputado_id", "code", "description", "score", "cnpj_cpf", "nome_fornecedor", "cod_documento"]


def _supplier_names(suppliers: DataFrame) -> DataFrame:
    return suppliers.select(F.col("cnpj_cpf_fornecedor").alias("_sid"), "nome_fornecedor")


def _with_supplier_name(df: DataFrame, id_col: str, suppliers: DataFrame) -> DataFrame:
    names = _supplier_names(suppliers)
    return df.join(names, df[id_col].eqNullSafe(names["_sid"]), "left").drop("_sid")


def rule_concentration(detail: DataFrame, limit: float = CONCENTRATION_LIMIT, by: Sequence[str] = (),
                       names: DataFrame | None = None) -> DataFrame:
    """SPD-001: a supplier holds more than ``limit`` of a rostered legislator's spending.

    The test is exact on decimals, before rounding; the null supplier and
    people count like companies. With ``names``, supplier names are joined to
    the alerts alone and ``detail`` needs none.
    """
    named = ["nome_fornecedor"] if names is None else []
    share = supplier_share(detail, by, carry=["nome_parlamentar", "sigla_partido", *named])
    limit_dec = F.lit(str(limit)).cast("decimal(10,6)")
    hit = share.where((F.col("valor_total") > 0) & (F.col("valor_fornecedor") > F.col("valor_total") * limit_dec))
    if names is not None:
        hit = _with_supplier_name(hit, "cnpj_cpf_fornecedor", names)
    return hit.select(
        *by,
        "deputado_id",
        F.lit("SPD-001").alias("code"),
        F.lit(2).alias("score"),
        F.concat(F.lit("Fornecedor concentra "), short_decimal_text("percentual"),
                 F.lit("% dos gastos do parlamentar")).alias("description"),
        "nome_parlamentar",
        "sigla_partido",
        "cnpj_cpf_fornecedor",
        "nome_fornecedor",
        "valor_fornecedor",
        "valor_total",
        "percentual",
    )


def outlier_baseline(fact: DataFrame, deviations: int = OUTLIER_DEVIATIONS, by: Sequence[str] = ()) -> DataFrame:
    """Mean, sample standard deviation and mean + k deviations of all net amounts.

    Taken over every expense before any scoping; one row per ``by`` group
    (exactly one row when ``by`` is empty, also for empty input).
    """
    valued = fact.select(*by, "valor_liquido")
    stats = valued.groupBy(*by).agg(
        F.count("valor_liquido").alias("n"),
        # Exact decimal sum over the count: avg() on decimals keeps only six places.
        F.try_divide(F.sum("valor_liquido").cast("double"), F.count("valor_liquido")).alias("media"),
        F.stddev_samp(F.col("valor_liquido").cast("double")).alias("desvio_padrao"),
    )
    sd = F.when(F.col("n") >= 2, F.col("desvio_padrao"))
    return stats.select(
        *by, "n", "media", sd.alias("desvio_padrao"), (F.col("media") + F.lit(deviations) * sd).alias("limite")
    )


def rule_outlier_invoice(detail: DataFrame, baseline: DataFrame, by: Sequence[str] = (),
                         names: DataFrame | None = None) -> DataFrame:
    """SPD-002: invoices of rostered legislators above the global limit (upper tail only).

    With no ``by`` the one-row baseline enters as scalar subqueries, so no
    join is planned; per partition it is a small broadcast equi-join. With
    ``names``, supplier names are joined to the alerts alone.
    """
    if by:
        base = broadcast_if_small(baseline)
        joined = detail.join(base, list(by))
    else:
        joined = detail.select(
            "*",
            baseline.select("media").scalar().alias("media"),
            baseline.select("desvio_padrao").scalar().alias("desvio_padrao"),
            baseline.select("limite").scalar().alias("limite"),
        )
    hit = joined.where(
        F.col("desvio_padrao").isNotNull() & (F.col("desvio_padrao") != 0)
        & (F.col("valor_liquido").cast("double") > F.col("limite"))
    )
    if names is not None:
        hit = _with_supplier_name(hit, "cnpj_cpf_fornecedor", names)
    return hit.select(
        *by,
        "deputado_id",
        F.lit("SPD-002").alias("code"),
        F.lit(2).alias("score"),
        F.concat(
            F.lit("Nota fiscal com valor R$"), money_text("valor_liquido"),
            F.lit(" acima de 3 desvios padrão (limite: R$"), money_text("limite"), F.lit(")"),
        ).alias("description"),
        "cod_documento",
        F.col("valor_liquido").alias("valor"),
        "nome_fornecedor",
        "cnpj_cpf_fornecedor",
        "media",
        "desvio_padrao",
        "limite",
    )


def _registry_join(activity: DataFrame, companies: DataFrame) -> DataFrame:
    comp = companies.select(F.col("cnpj").alias("_cnpj"), "data_abertura", "capital_social")
    firms = company_suppliers(activity)
    return firms.join(comp, firms["cnpj_cpf_fornecedor"] == comp["_cnpj"]).drop("_cnpj")


def _keys(by: Sequence[str], per_legislator: bool) -> list[str]:
    return [*by, "deputado_id"] if per_legislator else list(by)


def rule_new_supplier(activity: DataFrame, companies: DataFrame, suppliers: DataFrame,
                      months: int = NEW_SUPPLIER_MONTHS, method: str = "calendar",
                      by: Sequence[str] = (), per_legislator: bool = True) -> DataFrame:
    """SUP-001: a company opened less than ``months`` before the first expense with it.

    ``method='calendar'`` counts month boundaries (days ignored);
    ``'elapsed'`` counts whole elapsed months, day of month included.
    Negative gaps fire; a null date does not.
    """
    gap_fn = {"calendar": calendar_month_gap, "elapsed": elapsed_month_gap}[method]
    joined = _registry_join(activity, companies)
    gap = gap_fn(F.col("data_abertura"), F.col("primeira_despesa"))
    hit = joined.withColumn("meses_diferenca", gap).where(F.col("meses_diferenca") < months)
    hit = _with_supplier_name(hit, "cnpj_cpf_fornecedor", suppliers)
    return hit.select(
        *_keys(by, per_legislator),
        F.lit("SUP-001").alias("code"),
        F.lit(2).alias("score"),
        F.concat(F.lit("Fornecedor criado "), F.col("meses_diferenca").cast("string"),
                 F.lit(" meses antes da primeira despesa")).alias("description"),
        F.col("cnpj_cpf_fornecedor").alias("cnpj"),
        "nome_fornecedor",
        "data_abertura",
        "primeira_despesa",
        "meses_diferenca",
        "total_recebido",
        "qtd_notas",
    )


def rule_capital_mismatch(activity: DataFrame, companies: DataFrame, suppliers: DataFrame,
                          by: Sequence[str] = (), per_legislator: bool = True) -> DataFrame:
    """SUP-002: a company received more than its declared (positive) share capital."""
    joined = _registry_join(activity, companies)
    hit = joined.where((F.col("capital_social") > 0) & (F.col("total_recebido") > F.col("capital_social")))
    hit = hit.withColumn("percentual_do_capital", percent_of(F.col("total_recebido"), F.col("capital_social")))
    hit = _with_supplier_name(hit, "cnpj_cpf_fornecedor", suppliers)
    return hit.select(
        *_keys(by, per_legislator),
        F.lit("SUP-002").alias("code"),
        F.lit(2).alias("score"),
        F.concat(F.lit("Fornecedor recebeu "), short_decimal_text("percentual_do_capital"),
                 F.lit("% do seu capital social")).alias("description"),
        F.col("cnpj_cpf_fornecedor").alias("cnpj"),
        "nome_fornecedor",
        "capital_social",
        "total_recebido",
        "qtd_notas",
        "percentual_do_capital",
    )


def first_sanctions(sanctions: DataFrame) -> DataFrame:
    """Per register and CNPJ: the number of entries and the first entry by arrival."""
    counted = sanctions.groupBy("lista", "cnpj").agg(F.count(F.lit(1)).alias("n_entradas"))
    first = first_by(sanctions, ["lista", "cnpj"], RECORD_ORDER,
                     ["tipo_sancao", "data_inicio", "data_fim", "orgao_sancionador"])
    return first.join(counted, ["lista", "cnpj"])


SANCTION_RULES = {
    "CEIS": ("SUP-003", "Fornecedor consta no CEIS (empresas inidôneas)"),
    "CNEP": ("SUP-004", "Fornecedor consta no CNEP (empresas punidas)"),
}


def rule_sanctioned(activity: DataFrame, sanctions: DataFrame, suppliers: DataFrame, lista: str,
                    by: Sequence[str] = (), per_legislator: bool = True) -> DataFrame:
    """SUP-003 (CEIS) / SUP-004 (CNEP): a company supplier is listed in the register.

    Ids must match exactly after punctuation is removed; sanction dates are
    not compared. The first matching entry by arrival describes the alert.
    """
    code, text = SANCTION_RULES[lista]
    entries = first_by(
        sanctions.where(F.col("lista") == lista), ["cnpj"], RECORD_ORDER,
        ["tipo_sancao", "data_inicio", "data_fim", "orgao_sancionador"],
    ).withColumnRenamed("cnpj", "_cnpj")
    firms = company_suppliers(activity)
    hit = firms.join(entries, firms["cnpj_cpf_fornecedor"] == entries["_cnpj"]).drop("_cnpj")
    hit = _with_supplier_name(hit, "cnpj_cpf_fornecedor", suppliers)
    extra = ["orgao_sancionador"] if lista == "CEIS" else []
    return hit.select(
        *_keys(by, per_legislator),
        F.lit(code).alias("code"),
        F.lit(3).alias("score"),
        F.lit(text).alias("description"),
        F.col("cnpj_cpf_fornecedor").alias("cnpj"),
        "nome_fornecedor",
        "total_recebido",
        *([] if per_legislator else ["primeira_despesa", "qtd_notas"]),
        "tipo_sancao",
        "data_inicio",
        "data_fim",
        *extra,
    )


def rule_ceis(activity, sanctions, suppliers, by=()):
    """SUP-003: company suppliers listed in the CEIS debarment register."""
    return rule_sanctioned(activity, sanctions, suppliers, "CEIS", by)


def rule_cnep(activity, sanctions, suppliers, by=()):
    """SUP-004: company suppliers listed in the CNEP punishment register."""
    return rule_sanctioned(activity, sanctions, suppliers, "CNEP", by)


def as_alerts(rule: DataFrame, by: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """Projects one rule's evidence onto the common alert schema."""
    cols = set(rule.columns)
    supplier = F.col("cnpj_cpf_fornecedor") if "cnpj_cpf_fornecedor" in cols else F.col("cnpj")
    doc = F.col("cod_documento") if "cod_documento" in cols else F.lit(None).cast("string")
    return rule.select(
        *by,
        "deputado_id",
        "code",
        "description",
        F.col("score").cast("int").alias("score"),
        supplier.alias("cnpj_cpf"),
        "nome_fornecedor",
        doc.alias("cod_documento"),
        *carry,
    )


def all_alerts(rules: Sequence[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Every rule's alerts in one table, without dedup."""
    out = None
    for r in rules:
        a = as_alerts(r, by)
        out = a if out is None else out.unionByName(a)
    return out


def risk_level(score: F.Column) -> F.Column:
    """Risk band of a summed alert score."""
    return (
        F.when(score <= 3, "BAIXO")
        .when(score <= 7, "MÉDIO")
        .when(score <= 12, "ALTO")
        .otherwise("CRÍTICO")
    )


def risk_score(alerts: DataFrame, subjects: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Alert count, summed score and band per legislator.

    ``subjects`` lists the legislators that get a row even without alerts
    (the roster, or those with expenses); ids with alerts are always kept.
    """
    keys = [*by, "deputado_id"]
    per = alerts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("qtd_alertas"), F.sum("score").cast("bigint").alias("score_total")
    )
    ids = subjects.select(*keys).distinct()
    joined = ids.join(per, keys, "full_outer")
    return joined.select(
        *keys,
        F.coalesce("qtd_alertas", F.lit(0)).cast("bigint").alias("qtd_alertas"),
        F.coalesce("score_total", F.lit(0)).cast("bigint").alias("score_total"),
    ).withColumn("nivel", risk_level(F.col("score_total")))


def _detail_line(rule: DataFrame) -> F.Column:
    name = dash_if_null("nome_fornecedor")
    cols = set(rule.columns)
    if "percentual" in cols:
        return F.concat(name, F.lit(" ("), dash_if_null(short_decimal_text("percentual")), F.lit("%)"))
    if "valor" in cols:
        return F.concat(F.lit("R$"), dash_if_null(money_text("valor")), F.lit(" - "), name)
    if "meses_diferenca" in cols:
        return F.concat(name, F.lit(" ("), dash_if_null("meses_diferenca"), F.lit(" meses)"))
    if "capital_social" in cols:
        return F.concat(name, F.lit(" (R$"), dash_if_null(money_text("total_recebido")),
                        F.lit(" / capital R$"), dash_if_null(money_text("capital_social")), F.lit(")"))
    lista = "CEIS" if "orgao_sancionador" in cols else "CNEP"
    return F.concat(name, F.lit(f" - {lista} ("), dash_if_null("tipo_sancao"), F.lit(")"))


def alert_details(rules: Sequence[DataFrame], carry: Sequence[str] = ()) -> DataFrame:
    """One-line human summary of every alert, with a template per rule; ``carry`` keeps more columns of it."""
    out = None
    for r in rules:
        supplier = F.col("cnpj_cpf_fornecedor") if "cnpj_cpf_fornecedor" in r.columns else F.col("cnpj")
        doc = F.col("cod_documento") if "cod_documento" in r.columns else F.lit(None).cast("string")
        line = r.select(
            "deputado_id",
            "code",
            F.col("score").cast("int").alias("score"),
            supplier.alias("cnpj_cpf"),
            doc.alias("cod_documento"),
            _detail_line(r).alias("detalhe"),
            *carry,
        )
        out = line if out is None else out.unionByName(line)
    return out

