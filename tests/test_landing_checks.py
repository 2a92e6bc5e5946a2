"""File validation and the missing-page work list against plain-Python readings."""

from __future__ import annotations

import re

from tests import compare
from tests.test_payloads import _INVALID, _files, _load
from verba import jobs

SHAPES = {"roster_pages": "envelope", "ceap_pages": "envelope", "company_files": "company",
          "amendment_pages": "array", "sanction_pages": "array", "contract_pages": "array", "servant_pages": "array"}


def expected_validation(landing_dir):
    out = []
    for table, shape in SHAPES.items():
        for r in _files(landing_dir, table):
            p = _load(r["payload"])
            if p is _INVALID:
                reason = "json_invalido"
            elif shape == "envelope":
                reason = ("sem_dados" if not (isinstance(p, dict) and "dados" in p)
                          else None if isinstance(p["dados"], list) else "dados_nao_lista")
            elif shape == "company":
                reason = None if isinstance(p, dict) and "cnpj" in p else "sem_cnpj"
            else:
                reason = None if isinstance(p, list) else "nao_lista"
            n = None
            if reason is None:
                n = len(p["dados"]) if shape == "envelope" else 1 if shape == "company" else len(p)
            out.append((table, r["path"], r["landed_at"], reason is None, reason, n))
    return out


def expected_missing(landing_dir):
    out = []
    feeds = [("ceap_pages", "camara_ceap", lambda r: (r["req_deputado_id"], r["req_ano"])),
             ("roster_pages", "camara_deputados", lambda r: (r["req_legislatura"], None))]
    for table, feed, request in feeds:
        instances = {}
        for r in _files(landing_dir, table):
            p = _load(r["payload"])
            if isinstance(p, dict) and isinstance(p.get("dados"), list):
                instances.setdefault((r["batch_id"], *request(r)), []).append((r["seq"], r["req_pagina"], p))
        for key, files in instances.items():
            firsts = sorted((f for f in files if f[1] == 1), key=lambda f: f[0])
            if not firsts:
                continue
            last = 1
            for link in firsts[0][2].get("links") or []:
                href = link.get("href") if isinstance(link, dict) else None
                if link.get("rel") == "last" and isinstance(href, str) and re.search(r"pagina=(\d+)", href):
                    last = int(re.search(r"pagina=(\d+)", href).group(1))
                    break
            landed = {f[1] for f in files}
            out += [(feed, key[0], key[1], key[2], page) for page in range(2, last + 1) if page not in landed]
    return out


def test_validation_matches_plain_python(spark, odd_dir):
    got = [tuple(r) for r in jobs.validate_payloads(spark, odd_dir).collect()]
    want = expected_validation(odd_dir)
    assert compare.multiset(got) == compare.multiset(want), compare.diff(got, want)


def test_missing_pages_match_plain_python(spark, odd_dir):
    got = [tuple(r) for r in jobs.missing_pages(spark, odd_dir).collect()]
    want = expected_missing(odd_dir)
    assert compare.multiset(got) == compare.multiset(want), compare.diff(got, want)
