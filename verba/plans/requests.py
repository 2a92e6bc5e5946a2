"""The requests that are still to be sent before the audit's sources are complete."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUEST = ["feed", "pedido", "ano", "pagina"]


def _requests(rows: DataFrame, feed: str, pedido: Column, ano: Column | None = None, pagina: Column | None = None,
              valido: Column | None = None) -> DataFrame:
    """Requests that landed a file, accepted or not (``valido``), or without ``valido`` those that are wanted."""
    return rows.select(
        F.lit(feed).alias("feed"),
        pedido.cast("string").alias("pedido"),
        (F.lit(None) if ano is None else ano).cast("int").alias("ano"),
        (F.lit(1) if pagina is None else pagina).cast("int").alias("pagina"),
        (F.lit(None) if valido is None else valido).cast("boolean").alias("valido"),
    )


def request_plan(files: dict[str, DataFrame], missing_pages: DataFrame, legislators: DataFrame,
                 suppliers: DataFrame) -> DataFrame:
    """One row per request and page without an accepted answer, and whether one was rejected.

    ``files`` holds the four feeds' landed files with their request and ``valido``; ``suppliers`` tells
    which companies the registry holds. Wanted are page 1 of every request ever landed, all announced
    pages, the expenses of each legislator, companies not yet looked up, and amendments of each legislator.
    All requests are grouped once, so null years match and no feed needs a join of its own.
    """
    roster, claims = files["roster_pages"], files["ceap_pages"]
    companies, amendments = files["company_files"], files["amendment_pages"]
    term, member, year = F.col("req_legislatura"), F.col("req_deputado_id"), F.col("req_ano")
    page, valid = F.col("req_pagina"), F.col("valido")
    asked = claims.select(member.alias("deputado_id")).distinct()
    unasked = legislators.where(F.col("deputado_id").isNotNull()).join(asked, "deputado_id", "left_anti")
    authors = legislators.where(F.col("nome_parlamentar").isNotNull())
    parts = [
        _requests(roster, "camara_deputados", term, pagina=page, valido=valid),
        _requests(roster, "camara_deputados", term),
        _requests(claims, "camara_ceap", member, year, page, valid),
        _requests(claims, "camara_ceap", member, year),
        _requests(unasked, "camara_ceap", F.col("deputado_id")),
        missing_pages.select("feed", F.col("request_id").cast("string").alias("pedido"), F.col("req_ano").alias("ano"),
                             "pagina", F.lit(None).cast("boolean").alias("valido")),
        # An answer counts once the registry holds the company, whatever the file looked like.
        _requests(companies, "brasil_api_cnpj", F.col("req_cnpj"), valido=F.lit(False)),
        _requests(suppliers.where(~F.col("enriched")), "brasil_api_cnpj", F.col("cnpj")),
        _requests(amendments, "transparencia_emendas", F.upper("req_nome_autor"), valido=valid),
        _requests(authors, "transparencia_emendas", F.upper("nome_parlamentar")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    # bool_or passes over nulls: it is null where no file has landed.
    per = rows.groupBy(*REQUEST).agg(
        F.bool_or(F.col("valido").isNull()).alias("wanted"), F.bool_or("valido").alias("answered"))
    still = per.where(F.col("wanted") & ~F.coalesce("answered", F.lit(False)))
    return still.select(*REQUEST, F.when(F.col("answered").isNull(), "ausente").otherwise("rejeitado").alias("motivo"))
