"""Each landed record keeps its own amounts, in the spelling they were sent with."""

from __future__ import annotations

from pyspark.sql import functions as F

from verba import jobs
from verba.functions import parse_amount
from verba.sources import payloads

COLUMNS = "path string, batch_id string, seq int, landed_at timestamp, payload string, req_deputado_id long"


def pages(spark, *texts):
    return spark.createDataFrame([(f"p{i}", "b", i, None, text, 7) for i, text in enumerate(texts)], COLUMNS)


def test_amounts_stay_with_their_record(spark):
    # A made-up page: one record lacks the amount, the next holds an older one nested inside.
    page = (
        '{"dados": [{"ano": 2023}, {"antes": {"valorLiquido": 99.00}, "valorLiquido": 10.00}, {"valorLiquido": 690.40},'
        ' {"valorLiquido": null, "codDocumento": "1.5E7"}]}'
    )
    rows = payloads.flatten_expenses(pages(spark, page)).orderBy("pos").collect()
    assert [r.valor_liquido for r in rows] == [None, "10.00", "690.40", None]
    assert rows[3].cod_documento == "1.5E7"


def test_json_followed_by_other_text_is_rejected(spark):
    landed = pages(spark, '{"dados": [{"ano": 1}]} <html>', '{"dados": [{"ano": 1}]}', '{"dados": []} {"dados": []}')
    found = {r.path: r.motivo for r in payloads.validation(landed, "ceap_pages").collect()}
    assert found == {"p0": "json_invalido", "p1": None, "p2": "json_invalido"}
    assert [r.path for r in payloads.flatten_expenses(landed).collect()] == ["p1"]


def test_malformed_numbers_and_single_quotes_are_rejected(spark):
    # Made-up pages that a lenient reader would accept.
    broken = ['{"dados": [{"ano": 01}]}', '{"dados": [{"ano": 1.2.3}]}', "{'dados': [{'ano': 1}]}", '{"dados": [{"ano": 1.}]}']
    landed = pages(spark, *broken, '{"dados": [{"ano": -1.50e2 }]}')
    found = [r.motivo for r in payloads.validation(landed, "ceap_pages").orderBy("path").collect()]
    assert found == ["json_invalido"] * 4 + [None]
    assert [r.ano for r in payloads.flatten_expenses(landed).collect()] == ["-1.50e2"]


def test_amounts_are_rounded_once(spark):
    texts = ["690.0049999999999", "690.005", "-0.005", "12345678901234567.895", "1"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_amount("t")).collect()
    assert [str(r[0]) for r in rows] == ["690.00", "690.01", "-0.01", "None", "1.00"]


def test_a_rejected_page_is_missing(spark, workdir):
    # A made-up request of two pages, the second of which arrived with an error page behind it.
    link = '"links": [{"rel": "last", "href": "https://api.example.org/?pagina=2"}]'
    first, second = f'{{"dados": [{{"ano": 1}}], {link}}}', f'{{"dados": [], {link}}} <html>'
    landed = pages(spark, first, second).withColumns(
        {"req_ano": F.lit(2023), "req_pagina": F.col("seq") + 1, "landed_at": F.lit("2024-01-01").cast("timestamp")}
    )
    landed.write.parquet(f"{workdir}/ceap_pages.parquet")
    assert [r.pagina for r in jobs.missing_pages(spark, workdir).collect()] == [2]
