"""Cross-table analyses built on the cleaned tables and the alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verba.operators import connected_components, first_by
from verba.plans.rules import first_sanctions
from verba.sources.landing import RECORD_ORDER, arrival
from verba.sources.payloads import STRICT

MONEY = "decimal(18,2)"


def supplier_exposure(expenses: DataFrame, alerts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier: legislators paying it, money, invoices and alerts raised."""
    per = expenses.where(F.col("cnpj_cpf_fornecedor").isNotNull()).groupBy("cnpj_cpf_fornecedor").agg(
        F.count_distinct("deputado_id").alias("qtd_parlamentares"),
        F.sum("valor_liquido").cast(MONEY).alias("total_recebido"),
        F.count(F.lit(1)).alias("qtd_notas"),
    )
    per_alert = alerts.where(F.col("cnpj_cpf").isNotNull()).groupBy(
        F.col("cnpj_cpf").alias("cnpj_cpf_fornecedor")).agg(F.count(F.lit(1)).alias("_a"))
    names = suppliers.select("cnpj_cpf_fornecedor", "nome_fornecedor")
    out = per.join(per_alert, "cnpj_cpf_fornecedor", "left").join(names, "cnpj_cpf_fornecedor", "left")
    return out.select(
        "cnpj_cpf_fornecedor", "nome_fornecedor", "qtd_parlamentares", "total_recebido", "qtd_notas",
        F.coalesce("_a", F.lit(0)).cast("bigint").alias("qtd_alertas"),
    )


def contract_supplier_overlap(worklist: DataFrame, expenses: DataFrame, contracts: DataFrame) -> DataFrame:
    """Company suppliers of the allowance that also hold federal contracts."""
    ceap = expenses.where(F.length("cnpj_cpf_fornecedor") >= 14).groupBy(
        F.col("cnpj_cpf_fornecedor").alias("cnpj")).agg(
        F.sum("valor_liquido").cast(MONEY).alias("total_ceap"),
        F.count_distinct("deputado_id").alias("qtd_parlamentares"),
    )
    con = contracts.where(F.col("cnpj_fornecedor").isNotNull()).groupBy(F.col("cnpj_fornecedor").alias("cnpj")).agg(
        F.count(F.lit(1)).alias("qtd_contratos"),
        F.sum("valor").cast(MONEY).alias("valor_contratos"),
        F.count_distinct("codigo_orgao").alias("qtd_orgaos"),
    )
    return worklist.join(con, "cnpj").join(ceap, "cnpj", "left").select(
        "cnpj", "total_ceap", "qtd_parlamentares", "qtd_contratos", "valor_contratos", "qtd_orgaos"
    )


def sanctioned_payments_in_force(expenses: DataFrame, sanctions: DataFrame) -> DataFrame:
    """Expenses dated while a sanction of their supplier was in force.

    An equi-join on the tax id plus a date-range filter; it is aggregated to
    one row per (document, register) straight after the join.
    """
    e = expenses.where(F.col("data_documento").isNotNull() & F.col("cnpj_cpf_fornecedor").isNotNull()).select(
        "cod_documento", "deputado_id", F.col("cnpj_cpf_fornecedor").alias("cnpj"), "data_documento", "valor_liquido"
    )
    s = sanctions.where(F.col("data_inicio").isNotNull() & F.col("cnpj").isNotNull()).select(
        "lista", "cnpj", "data_inicio", "data_fim")
    covered = e.join(s, "cnpj").where(
        (F.col("data_inicio") <= F.col("data_documento"))
        & (F.col("data_fim").isNull() | (F.col("data_documento") <= F.col("data_fim")))
    )
    return covered.groupBy("cod_documento", "lista", "deputado_id", "cnpj", "data_documento", "valor_liquido").agg(
        F.count(F.lit(1)).alias("n_entradas")
    ).select("cod_documento", "lista", "deputado_id", "cnpj", "data_documento", "valor_liquido", "n_entradas")


def sanctioned_suppliers(worklist: DataFrame, sanctions: DataFrame) -> DataFrame:
    """Company suppliers listed in CEIS or CNEP, with entry counts and the first entry."""
    firsts = first_sanctions(sanctions)
    return worklist.join(firsts, "cnpj").select(
        "lista", "cnpj", "n_entradas", "tipo_sancao", "data_inicio", "data_fim", "orgao_sancionador"
    )


def partner_company_groups(partners: DataFrame) -> DataFrame:
    """Companies linked through partners of the same (lower-cased) name, as components."""
    nodes = partners.where(F.col("cnpj").isNotNull()).select(F.col("cnpj").alias("node")).distinct()
    edges = partners.where(F.col("cnpj").isNotNull() & F.col("nome_socio").isNotNull()).select(
        F.col("cnpj").alias("node"), F.lower("nome_socio").alias("label")
    )
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("tamanho"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("cnpj"), F.col("component").alias("grupo"), "tamanho"
    )


def approx_distinct_suppliers(expenses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct supplier ids per legislator."""
    return expenses.groupBy("deputado_id").agg(
        F.approx_count_distinct("cnpj_cpf_fornecedor", rsd).cast("double").alias("qtd_fornecedores_aprox")
    )


def approx_amount_quantiles(expenses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of net amounts per category (rank error 1/accuracy)."""
    valued = expenses.where(F.col("valor_liquido").isNotNull())
    q = F.percentile_approx("valor_liquido", [0.5, 0.9, 0.99], accuracy)
    per = valued.groupBy("tipo_despesa").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select(
        "tipo_despesa", "n",
        F.col("_q")[0].cast(MONEY).alias("p50"),
        F.col("_q")[1].cast(MONEY).alias("p90"),
        F.col("_q")[2].cast(MONEY).alias("p99"),
    )


def expense_revisions(bronze: DataFrame) -> DataFrame:
    """Documents landed more than once with different net amounts (null counting as a value)."""
    arrived = arrival(*RECORD_ORDER)
    # Both steps read the landed records once: first each amount of a document, then the document.
    amounts = bronze.where(F.col("cod_documento").isNotNull()).groupBy("cod_documento", "valor_liquido").agg(
        F.count(F.lit(1)).alias("n"), F.min(arrived).alias("first"), F.max(arrived).alias("last")
    )
    return amounts.groupBy("cod_documento").agg(
        F.sum("n").alias("n_registros"),
        F.count(F.lit(1)).alias("n_versoes"),
        F.min_by("valor_liquido", "first").alias("valor_primeiro"),
        F.max_by("valor_liquido", "last").alias("valor_ultimo"),
    ).where(F.col("n_versoes") >= 2)


def enrich_suppliers(worklist: DataFrame, companies: DataFrame) -> DataFrame:
    """Each company supplier and whether the landed registry already holds it."""
    known = companies.select("cnpj", F.lit(True).alias("_k")).where(F.col("cnpj").isNotNull()).distinct()
    return worklist.join(known, "cnpj", "left").select(
        "cnpj", F.coalesce("_k", F.lit(False)).alias("enriched")
    )


def landing_summary(landed: dict[str, DataFrame], checks: DataFrame) -> DataFrame:
    """Per feed and landing run: rows, files, restart copies, rejects and records."""
    out = None
    for table, df in landed.items():
        rows = df.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("linhas"),
            F.count_distinct("path").alias("arquivos"),
            F.min("landed_at").alias("primeiro"),
            F.max("landed_at").alias("ultimo"),
        ).withColumn("tabela", F.lit(table))
        out = rows if out is None else out.unionByName(rows)
    per_file = checks.dropDuplicates(["tabela", "path"])
    health = per_file.groupBy("tabela", "batch_id").agg(
        F.sum(F.when(~F.col("valido"), 1).otherwise(0)).cast("bigint").alias("rejeitados"),
        F.sum(F.when(F.col("valido"), F.col("n_registros"))).cast("bigint").alias("registros"),
    )
    joined = out.join(health, ["tabela", "batch_id"], "left")
    return joined.select(
        "tabela", "batch_id", "linhas", "arquivos", (F.col("linhas") - F.col("arquivos")).alias("repetidos"),
        F.coalesce("rejeitados", F.lit(0)).cast("bigint").alias("rejeitados"),
        "registros",
        "primeiro", "ultimo",
    )


_LAST_PAGE = r"pagina=([0-9]+)"


def missing_pages(pages: DataFrame, feed: str, request_cols: list[str]) -> DataFrame:
    """Pages announced by an accepted first page of a request but never landed.

    ``pages``: accepted envelope files with ``batch_id, seq, req_pagina``, the
    request columns and ``links`` (the ``links`` list as text elements). A
    request instance is the run plus its request values (null equal to null).
    The last page is read from the first ``rel=last`` link holding
    ``pagina=N`` in the instance's first accepted page 1; no link means one page.
    """
    inst = ["batch_id", *request_cols]
    links = F.transform(F.col("links"), lambda e: F.from_json(e, "rel string, href string", STRICT))
    last_links = F.filter(links, lambda l: (l["rel"] == "last") & l["href"].rlike(_LAST_PAGE))
    first_pages = pages.where(F.col("req_pagina") == 1).select(
        *inst, "seq",
        F.regexp_extract(F.get(last_links, 0)["href"], _LAST_PAGE, 1).try_cast("int").alias("_last"),
    )
    announced = first_by(first_pages, inst, ["seq"], ["_last"]).select(
        *inst, F.coalesce("_last", F.lit(1)).alias("last"))
    wanted = announced.where(F.col("last") >= 2).select(
        *inst, F.explode(F.sequence(F.lit(2), F.col("last"))).alias("pagina"))
    landed = pages.select(*inst, F.col("req_pagina").alias("pagina")).distinct()
    cond = [wanted[c].eqNullSafe(landed[c]) for c in inst] + [wanted["pagina"] == landed["pagina"]]
    missing = wanted.join(landed, cond, "left_anti")
    return missing.select(F.lit(feed).alias("feed"), *inst, "pagina")
