"""Personal data, vector codes and source audits against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import re
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from verba.llm import disclosure, source_terms, vector_codes

TEXT = "doc_id long, text string, source string, lang string"
ODD = [None, "", " \n\t ", "a", "é" * 300, "1" * 5000, "a." * 3000 + "@", "+" + "1 " * 3000]

# Made-up personal data, among it much that only looks like it.
PERSONAL = [
    "Write to Ann.B@mail.example.com, or x@a.b_c@d.e and y@z.@q.r.s@t.u",
    "hosts 10.0.0.255 1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.0004 9999.1.1.1",
    "cards 4111 1111 1111 1111, 4111-1111-1111-1112 and 5500005555555559 12345678901234567890123",
    "call +49 (30) 1234-5678. or +1 2 3 or +12345678901234567 é +44 20 7946 0958",
    "😀 +4111111111111111 @ a@b 1-800 me@host.example 8.8.8.8",
]


def plain_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = []
    for rank, (kind, pattern) in enumerate(patterns.items()):
        for match in re.finditer(pattern, text):
            digits = [int(d) for d in re.findall("[0-9]", match[0])]
            luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
            good = {
                "email": True,
                "ip": all(int(part) <= 255 for part in match[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }
            if good[kind]:
                found.append((match.start(), rank, f"{kind}:{match.start()}:{match.end()}"))
    return [span for *_, span in sorted(found)]


def test_personal_data_equals_plain_search(spark):
    texts = [*ODD[:5], "1" * 500, "a." * 300 + "@", "+" + "1 " * 300, *PERSONAL]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], TEXT)
    rows = disclosure.find_personal_data(docs.unionByName(docs)).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        spans = plain_spans(texts[row.doc_id] or "")
        assert row.spans == ",".join(spans)
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        counts = (row.n_email, row.n_ip, row.n_card, row.n_phone)
        assert counts == tuple(sum(s.startswith(kind) for s in spans) for kind in ("email", "ip", "card", "phone"))


def test_long_odd_texts_have_no_personal_data(spark):
    docs = spark.createDataFrame([(None, t, None, None) for t in ODD], TEXT)
    assert {r.spans for r in disclosure.find_personal_data(docs).collect()} == {""}
    assert disclosure.find_personal_data(docs.where("false")).count() == 0


def test_words_that_reveal_a_person_are_taken_out(spark):
    fill = ["river", "stone", "cloud", "paper", "green", "seven", "light", "music"]
    texts = [f"{fill[i]} by Zorba and the {fill[-i]} zz@mail.example.com {i}" for i in range(8)]
    texts += [f"the {a} and the {b}" for a in fill for b in fill]
    # Copies of one text are no evidence.
    texts += ["Quux is at qq@mail.example.com"] * 9
    names = ["spans", "all_spans", "_id", "_key"]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], TEXT)
    docs = docs.withColumns({name: F.lit(name) for name in names})
    spans = {r.doc_id: r.spans for r in disclosure.find_personal_data(docs).collect()}
    at = texts[0].index("Zorba")
    assert spans[0].startswith(f"removed:{at}:{at + 5},email:") and spans[10] == ""
    assert "removed" not in spans[len(texts) - 1] and "general" not in spans[len(texts) - 1]
    clean = disclosure.sanitise(docs)
    assert clean.columns == docs.columns
    found = {r.doc_id: r.text for r in clean.collect()}
    assert found[0] == "river by  and the river [email] 0" and found[10] == texts[10] and len(found) == len(texts)


def plain_codes(rows):
    """Codes by comparing every part with every entry."""
    kept = sorted((i, v, label) for i, v, label in rows if v is not None and all(x is not None and np.isfinite(x) for x in v))
    points = np.floor(1024 * np.array([v for _, v, _ in kept], float)).astype(np.int64)
    parts = np.stack(np.split(points, 4, axis=1))
    books = parts[:, :256].copy()

    def assign():
        gaps = ((parts[:, :, None, :] - books[:, None, :, :]) ** 2).sum(axis=3)
        return gaps.argmin(axis=2), gaps.min(axis=2).sum(axis=0)

    for _ in range(4):
        best, _ = assign()
        for part in range(4):
            for entry in set(best[part]):
                mine = parts[part][best[part] == entry]
                books[part, entry] = mine.sum(axis=0) // len(mine)
    best, errors = assign()
    total = {}
    for (_, _, label), error in zip(kept, errors):
        total[label] = total.get(label, 0) + int(error)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return {
        (i, bytes(best[:, n].astype(np.uint8)).hex(), int(errors[n]), total[label], digest)
        for n, (i, _, label) in enumerate(kept)
    }


@pytest.mark.parametrize("n", [700, 30])
def test_vector_codes_equal_full_search(spark, n):
    random = np.random.default_rng(5)
    # Few different values, so that many entries are equally near.
    rows = [(i, [float(x) / 4 for x in random.integers(-3, 4, 8)], int(i % 3) or None) for i in range(n)]
    rows[3] = (3, rows[2][1], 1)
    rows += [(n, None, 1), (n + 1, [None] * 8, 1), (n + 2, [float("nan")] * 8, None), (n + 3, [float("inf")] * 8, 2)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    got = {tuple(r) for r in vector_codes.encode(vectors).collect()}
    assert got == plain_codes(rows) and len(got) == n
    assert vector_codes.encode(vectors.where("embedding is null")).count() == 0


def test_source_divergence_equals_sql(spark, tmp_path):
    random = np.random.default_rng(7)
    words = ["One", "two", "drei", "été", "x", "“y”", "Çok", "zz", "q1q", "the"]
    rows = []
    for i in range(300):
        text = " ".join(words[min(9, int(k))] for k in random.exponential(3, 12)) if i % 11 else None
        rows.append((i, text, [None, "a", "b", "é", "c"][i % 5], [None, "en", "de"][i % 3 if i % 5 < 4 else 0]))
    rows += [(None, "rare", "a", "fr"), (None, "rare", "b", "fr"), (None, "", "alone", "it")]
    docs = spark.createDataFrame(rows, TEXT)
    docs.write.parquet(str(tmp_path / "documents"))
    sql = (Path(source_terms.__file__).parent / "sql" / "source_divergence.sql").read_text()
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS FROM '{tmp_path}/documents/*.parquet'")
        want = set(db.execute(sql).fetchall())
    found = [tuple(r) for r in source_terms.divergence(docs.withColumn("n", F.lit(1))).collect()]
    assert set(found) == want and len(found) == len(want)
    assert source_terms.divergence(docs.where("false")).count() == 0
