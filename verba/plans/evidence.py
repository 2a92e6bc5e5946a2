"""The landed records behind each alert, for an auditor to check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verba.functions import blank_to_null, strip_tax_punctuation
from verba.operators import broadcast_if_small, first_by
from verba.plans.changes import ALERT_KEY
from verba.plans.rules import SANCTION_RULES
from verba.sources.landing import FILE_ORDER, RECORD_ORDER

ONE_INVOICE = "SPD-002"
REGISTRY_RULES = ["SUP-001", "SUP-002"]


def alert_evidence(alerts: DataFrame, expenses: DataFrame, companies: DataFrame, sanctions: DataFrame) -> DataFrame:
    """One row per alert and record that supports it, with the record's file and place in it.

    ``expenses`` are the cleaned ones with the ``path`` and ``pos`` of the record that was kept;
    ``companies`` and ``sanctions`` are landed records. An alert on one invoice has that expense alone,
    any other all expenses of its legislator with its supplier, and the registry or register entry it is
    based on.
    """
    found = broadcast_if_small(alerts.select(*ALERT_KEY))
    paid = expenses.select(
        F.col("deputado_id").alias("_member"), F.col("cnpj_cpf_fornecedor").alias("_supplier"),
        F.col("cod_documento").alias("_document"), "path", "pos", "url_documento", "valor_liquido")
    invoice = found.where(F.col("code") == ONE_INVOICE).join(
        paid, F.col("cod_documento").eqNullSafe(F.col("_document")))
    supplier = found.where(F.col("code") != ONE_INVOICE).join(
        paid, F.col("deputado_id").eqNullSafe(F.col("_member")) & F.col("cnpj_cpf").eqNullSafe(F.col("_supplier")))
    claims = invoice.unionByName(supplier).select(
        *ALERT_KEY, F.lit("ceap_pages").alias("fonte"), "path", "pos", "url_documento", "valor_liquido")

    snapshot = first_by(
        companies.select(strip_tax_punctuation(blank_to_null("cnpj")).alias("cnpj_cpf"), "path", *FILE_ORDER),
        ["cnpj_cpf"], FILE_ORDER, ["path"])
    registry = found.where(F.col("code").isin(REGISTRY_RULES)).join(snapshot, "cnpj_cpf").select(
        *ALERT_KEY, F.lit("company_files").alias("fonte"), "path", F.lit(None).cast("int").alias("pos"))

    codes = F.create_map(*[F.lit(text) for lista, rule in SANCTION_RULES.items() for text in (lista, rule[0])])
    entry = first_by(
        sanctions.select(codes[F.col("lista")].alias("code"), strip_tax_punctuation(blank_to_null("codigo")).alias("cnpj_cpf"),
                         "path", *RECORD_ORDER),
        ["code", "cnpj_cpf"], RECORD_ORDER, ["path", "pos"])
    listed = found.join(entry, ["code", "cnpj_cpf"]).select(
        *ALERT_KEY, F.lit("sanction_pages").alias("fonte"), "path", "pos")
    return claims.unionByName(registry.unionByName(listed), allowMissingColumns=True)
