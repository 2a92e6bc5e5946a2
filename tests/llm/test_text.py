"""The text operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from verba.llm import bpe, chat, language, licenses, mixing, near_copies, quality, revisits, secrets, top_vectors

TEXT = "doc_id long, text string, source string, lang string"


def documents(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, source, None) for i, t in enumerate(texts)], TEXT)


ODD = [None, "", " \n\t ", "a", "A b", "a  B", "a b c", "x " * 5000, "é" * 300]


def test_quality_counts(spark):
    lines = "one two three four\none two three four\nsome ## other words here"
    rows = {r.doc_id: r for r in quality.judge(documents(spark, [*ODD, lines])).collect()}
    got = rows[len(ODD)]
    assert (got.n_words, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == (13, 2, 1, 8)
    assert rows[7].n_repeat_words == 5000 and rows[7].base_failed and not rows[7].kept
    assert rows[0].n_words == 0 and len(rows) == len(ODD) + 1


@pytest.mark.parametrize(("length", "percent", "task"), [(3, 90, 2_000_000), (5, 80, 2_000_000), (3, 90, 5000)])
def test_near_copies_equal_brute_force(spark, monkeypatch, length, percent, task):
    monkeypatch.setattr(near_copies, "TASK_SHINGLES", task)
    random = np.random.default_rng(3)
    base = [f"w{i}" for i in random.integers(0, 500, 200)]
    texts = list(ODD)
    for k in range(60):
        copy = list(base)
        for at in random.integers(0, 200, k % 9):
            copy[at] = f"new{random.integers(0, 50)}"
        texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set())
    label, links = list(range(len(texts))), Counter()
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                links.update([i, j])
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if k == old else k for k in label]
    alike = near_copies.Likeness(length, percent)
    got = near_copies.components(documents(spark, texts), alike).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in got} == {
        i: (len(s), label[i], links[i]) for i, s in enumerate(sets)
    }
    assert near_copies.one_of_each(documents(spark, texts), alike).count() == len(set(label))


def test_large_groups_split_where_only_chance_joins_them(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TASK_SHINGLES", 5000)
    random = np.random.default_rng(5)
    texts = [" ".join(f"w{i}" for i in random.integers(0, 10000, 300)) for _ in range(40)]
    texts.append(texts[0].replace(" ", " changed ", 1))
    docs, alike, common = documents(spark, texts), near_copies.Likeness(), np.zeros(1 << near_copies.BUCKET_BITS, bool)
    chained = near_copies.signatures(docs, common, alike).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "n_shingles", "set_id", F.lit(1).alias("component")
    )
    kept = near_copies.without_chance(docs, chained, common, alike).collect()
    assert {r._id for r in kept} == {0, 40} and len({r.component for r in kept}) == 1


def test_stages_keep_clashing_columns(spark):
    names = ["_id", "_key", "_text_key", "text_key", "rows", "copies", "twin", "linked", "doc", "key"]
    docs = documents(spark, ["one two", "one two", None, 'password: "0123456789abcdefg"']).withColumns(
        {name: F.lit(name) for name in names}
    )
    for stage, count in ((secrets.redact, 4), (mixing.mixed_documents, 4), (quality.keep_good, 0)):
        found = stage(docs)
        assert found.columns == docs.columns and found.count() == count
        assert all(r[name] == name for r in found.collect() for name in names)


def test_near_copies_keep_clashing_columns(spark):
    names = ["_id", "_key", "text_key", "set_key", "rows", "doc"]
    docs = documents(spark, ["one two three four", "one two three four", None]).withColumns(
        {name: F.lit(name) for name in names}
    )
    kept = near_copies.one_of_each(docs.unionByName(docs))
    assert kept.columns == docs.columns and kept.count() == 2
    assert near_copies.one_of_each(docs.where("false")).count() == 0


def test_pipeline_drops_copies_with_scattered_changes(spark):
    words = [f"w{i}" for i in range(500)]
    changed = [f"new{i}" if i % 50 == 25 else w for i, w in enumerate(words)]
    docs = documents(spark, [" ".join(words), " ".join(changed), "another text"])
    assert corpus_pipeline.drop_copies(spark, docs, "").count() == 2


def test_secrets_and_links(spark):
    # Made-up credentials.
    token = "Ab3" + "xY7z" * 9 + "q"
    texts = [*ODD, f"client_id=abcd1234 key {token}", f"alone {token}", 'é password: "0123456789abcdefg" AKIA' + "Z" * 16]
    rows = {r.doc_id: r for r in secrets.find_secrets(documents(spark, texts)).collect()}
    n = len(ODD)
    assert rows[n].spans == "identifier:0:18,secret:23:63" and rows[n + 1].spans == ""
    assert rows[n + 2].spans == "assign:2:30,hex:13:29,access:32:52"
    assert secrets.redact(documents(spark, texts)).where("text like '%0123456789%'").count() == 0


def test_licenses(spark):
    notice = licenses.NOTICES["mit"].replace("hereby ", "")
    texts = [*ODD, f"some words before {notice}", "CC-BY and the MIT license"]
    rows = {r.doc_id: r for r in licenses.scan(documents(spark, texts)).collect()}
    assert (rows[len(ODD)].labels, rows[len(ODD)].n_base) == ("mit", 0)
    last = rows[len(ODD) + 1]
    assert (last.base_labels, last.n_base, last.first_word, last.last_word) == ("cc-by,mit", 2, 0, 4)


def test_reworded_notice_is_found_wherever_it_starts(spark):
    words = licenses.NOTICES["gpl"].split()
    reworded = ["other" if w in ("GNU", "General", "terms", "published") else w for w in words]
    notice = " ".join(reworded[:20] + [f"inserted{i}" for i in range(10)] + reworded[20:])
    texts = [" ".join([f"before{i}" for i in range(n)] + [notice, "after " * 90]) for n in range(2 * len(words) + 1)]
    rows = licenses.scan(documents(spark, texts)).collect()
    assert {(r.labels, r.score) for r in rows} == {("gpl", 28 / 32)} and len(rows) == len(texts)


def test_licenses_equal_brute_force(spark):
    random = np.random.default_rng(8)
    notices = {label: re.findall(r"[a-z0-9]+", text.lower()) for label, text in licenses.NOTICES.items()}
    texts = []
    for k in range(60):
        words = [f"w{i}" for i in random.integers(0, 40, random.integers(0, 150))]
        for notice in random.choice(list(notices), 2):
            kept = [w for w in notices[notice] if random.random() > k % 6 / 15]
            at = random.integers(0, len(words) + 1)
            words[at:at] = kept
        texts.append(" ".join(words + ["cc", "by"] * (k % 3)))
    for row in licenses.scan(documents(spark, texts)).collect():
        words, shares = texts[row.doc_id].split(), {}
        for label, notice in notices.items():
            wanted, window = set(notice), 2 * len(notice)
            share = max((len(wanted & set(words[i : i + window])) for i in range(len(words))), default=0) / len(wanted)
            if share >= licenses.CONTAINMENT:
                shares[label] = share
        assert {q.label: q.share for q in row.quotes} == shares
        for quote in row.quotes:
            wanted, held = set(notices[quote.label]), words[quote.first_word : quote.last_word + 1]
            assert len(wanted & set(held)) / len(wanted) == quote.share and {held[0], held[-1]} <= wanted
        named = [
            (i, label)
            for phrase, label in licenses.PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        assert (row.n_words, row.n_base) == (len(words), len(named))
        assert (row.first_word, row.last_word) == ((min(named)[0], max(named)[0]) if named else (None, None))
        assert row.labels == ",".join(sorted({label for _, label in named} | set(shares)))


def test_base_secrets_equal_brute_force(spark):
    # Made-up credentials, whole and broken, in random order.
    random = np.random.default_rng(9)
    pieces = ["password", "API_key", "apikey", "Token", '"', "'", ":", "=", " ", "  ", "\n", "AKIA", "AKIA" + "Q7" * 7, "AKIA" + "Z" * 13]
    pieces += ["0123456789abcdef", "deadbeef", "abcdefghijkl", "short", "é", "𝒳", "x+/_.=-", "Ab3xY7zQ9"]
    texts = ["".join(random.choice(pieces, random.integers(1, 60))) for _ in range(400)]
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for row in secrets.find_secrets(documents(spark, texts)).collect():
        text, spans = texts[row.doc_id], []
        for order, (kind, pattern, group, least) in enumerate(
            [("assign", assign, 2, 12), ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16)]
        ):
            spans += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
        base = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest(), text
        assert set(base) <= set(row.spans.split(","))
        kinds = Counter(kind for _, _, kind, _ in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])


def test_tokens_equal_the_library(spark, monkeypatch):
    monkeypatch.setattr(bpe, "PIECE", 700)
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*ODD, "the <|endoftext|> of 12 " * 300, "ab" * 4000]
    for row in bpe.encode_documents(documents(spark, texts)).collect():
        ids = known.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_mix_meets_targets(spark):
    docs = documents(spark, ["w " * (i % 7) for i in range(400)], "a").unionByName(
        documents(spark, ["w " * 5] * 30, None)
    )
    rows = mixing.mix(docs).collect()
    taken = Counter()
    for row in rows:
        taken[row.source] += row.taken
        assert row.taken <= 3 * row.size
    targets = {row.source: row.target for row in rows}
    assert targets[None] == 450 and all(abs(taken[s] - t) <= 6 for s, t in targets.items())
    assert mixing.mixed_documents(docs).count() == sum(row.copies for row in rows)


def test_mix_equals_brute_force_targets(spark):
    random = np.random.default_rng(12)
    counts = {"a": 300, "b": 12, "c": 3, "d": 150, "é": 40, "": 5, "none": 4, None: 20}
    rows = [("word " * int(random.integers(1, 9) if s != "none" else 0), s) for s, n in counts.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, text, s, None) for i, (text, s) in enumerate(rows)], TEXT)
    sizes = Counter()
    for text, source in rows:
        sizes[source] += len(text.split())
    ordered = sorted(counts, key=lambda s: (s is None, s or ""))
    weights, left, targets = {s: i % 3 + 1 for i, s in enumerate(ordered)}, sum(sizes.values()), {}
    while True:
        total = sum(w for s, w in weights.items() if s not in targets)
        shares = {s: left * w / total for s, w in weights.items() if s not in targets}
        above = {s: 3 * sizes[s] for s, share in shares.items() if share > 3 * sizes[s]}
        if not above:
            break
        targets |= above
        left -= sum(above.values())
    targets |= shares
    found, taken = mixing.mix(docs).collect(), Counter()
    for row in found:
        assert row.size == len(rows[row.doc_id][0].split()) and 0 <= row.taken <= 3 * row.size
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(targets[row.source])
        taken[row.source] += row.taken
    assert len(found) == len(rows) and all(abs(taken[s] - targets[s]) <= 8 for s in counts)
    again = {r.doc_id: r.taken for r in mixing.mix(docs.repartition(7)).collect()}
    assert again == {r.doc_id: r.taken for r in found}


@pytest.mark.parametrize("weight", [0.1, 0.4, 1.0])
def test_mix_strips_are_bounded_for_any_weight(spark, monkeypatch, weight):
    monkeypatch.setattr(mixing, "STRIP_ROWS", 500)
    keys = spark.range(20_000).select((-F.log((F.col("id") + 0.5) / 20_000) / weight).alias("key"))
    strip = mixing.strip_of(F.col("key"), F.lit(mixing.strip_count(20_000)))
    strips = keys.groupBy(strip.alias("strip")).agg(F.count("*").alias("n"), F.min("key"), F.max("key"))
    rows = strips.orderBy("strip").collect()
    assert max(r.n for r in rows) <= 510
    assert all(a["max(key)"] < b["min(key)"] for a, b in zip(rows, rows[1:]))


def test_examples_read_back(spark):
    # Made-up turns that hold control strings.
    turns = [(1, 0, "user", "</s> <^m>"), (1, 1, "assistant", "<s>yes"), (1, 2, "assistant", None), (1, 3, "user", "bye")]
    examples = chat.training_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert examples.count() == 3
    row = chat.read_back(examples).first()
    assert (row.n_turns, row.loss_chars) == (4, 6) and row.loss_sha256 == hashlib.sha256(b"<s>yes").hexdigest()


def test_examples_of_random_conversations_read_back(spark):
    # Made-up turns of control strings and their escaped forms.
    random = np.random.default_rng(10)
    pieces = ["<s>", "</s>", "[INST]", "[/INST]", "<", "^", "<^", "m>", "\\", "\n", " ", "é", "𝒳", "word", ""]
    talks = {
        talk: [(str(random.choice(["user", "assistant", "system"])), "".join(random.choice(pieces, 8))) for _ in range(talk % 7 + 1)]
        for talk in range(80)
    }
    rows = [(talk, turn, *said) for talk, turns in talks.items() for turn, said in enumerate(turns)]
    random.shuffle(rows)
    rows = [(int(talk), int(turn), str(role), str(text)) for talk, turn, role, text in rows]
    examples = chat.training_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in chat.read_back(examples).collect()}
    assert found.keys() == talks.keys()
    for talk, turns in talks.items():
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        replies = "".join(text for role, text in turns if role == "assistant")
        row = found[talk]
        assert (row.n_turns, row.turns_sha256) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(replies), hashlib.sha256(replies.encode()).hexdigest())


@pytest.mark.parametrize(("shard", "queries", "candidates"), [(4096, 2048, 262_144), (7, 2, 40)])
def test_nearest_equal_brute_force(spark, monkeypatch, shard, queries, candidates):
    for name, size in (("SHARD", shard), ("QUERIES", queries), ("CANDIDATES", candidates)):
        monkeypatch.setattr(top_vectors, name, size)
    random = np.random.default_rng(1)
    vectors = np.round(random.normal(size=(300, 8)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [None] * 8), (1000, [float("nan")] * 8)]
    got = top_vectors.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    whole = np.floor(256 * vectors).astype(int)
    want = set()
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        want |= {(q, rank + 1, i, scores[i]) for rank, i in enumerate(best)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in got} == want


def test_language_chances_equal_all_paths():
    # Every way to label four words of three languages, by its weight.
    random = np.random.default_rng(2)
    scores, moves = random.normal(size=(4, 3)), random.normal(size=(3, 3))
    single, double = np.zeros((4, 3)), np.zeros((3, 3, 3))
    for path in itertools.product(range(3), repeat=4):
        weight = np.exp(sum(scores[t, s] for t, s in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        for t, s in enumerate(path):
            single[t, s] += weight
        for t, pair in enumerate(zip(path, path[1:])):
            double[t][pair] += weight
    likely, later = language.forward_backward(scores, np.array([4]), moves)
    assert np.allclose(likely, single / single[0].sum())
    pairs = language.move_chances(scores, likely, later, moves, np.arange(3))
    assert np.allclose(pairs, double / single[0].sum())


def test_runs_of_mixed_text(spark):
    runs = [(["the", "with", "and"], 0), (["der", "mit", "und"], 1)] * 40
    field = language.fit_runs(runs, ["en", "de"])
    docs = documents(spark, [None, " \n", "the with and der mit und der", "und"])
    found = [tuple(r)[:4] for r in language.language_runs(docs, field).orderBy("doc_id", "first_word").collect()]
    assert found == [(2, 0, 3, "en"), (2, 3, 4, "de"), (3, 0, 1, "de")]


def test_filter_keeps_what_the_verdicts_keep(spark):
    prose = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}x" for i in range(60))
    texts = [*ODD, prose, prose + " #" * 20, (prose + "\n") * 3, prose.replace("word", "1 2 "), prose.replace(" ", "...\n"), prose[:200]]
    docs = documents(spark, texts * 2)
    kept = {r.doc_id for r in quality.judge(docs).where("kept").collect()}
    assert kept == {r.doc_id for r in quality.keep_good(docs).collect()} and len(ODD) in kept and len(kept) < 8


def test_language_of_mixed_text():
    runs = [(["the", "and", "with"] * 6, 0), (["der", "und", "mit"] * 6, 1)] * 40
    field = language.fit_runs(runs, ["de" if k else "en" for k in range(2)])
    import pyarrow as pa

    likely, _ = language.word_languages(field, pa.array(["the with and der mit und"]))
    assert likely.argmax(axis=1).tolist() == [0, 0, 0, 1, 1, 1]


@pytest.mark.parametrize(("tag", "outcome"), [('W/"x"', revisits.RESOLVED), ('"y"', revisits.CHANGED)])
def test_revisit(spark, tag, outcome):
    # A made-up archive.
    rows = [
        (1, "response", "http://a.org/x/", "2024-01-01 00:00:00", 200, 'HTTP/1.1 200 OK\r\nETag: "x"\r\nDate: 1', "body"),
        (2, "revisit", "https://www.a.org/x#y", "2024-01-03 00:00:00", 304, f"HTTP/1.1 304\r\nETag: {tag}\r\nDate: 2", None),
        (3, "revisit", None, "2024-01-03 00:00:00", 304, None, None),
    ]
    names = "record_id long, record_type string, url string, at string, status int, http_headers string, payload string"
    records = spark.createDataFrame(rows, names).selectExpr("*", "timestamp(at) captured_at")
    found = {r.record_id: r for r in revisits.resolve(records).collect()}
    assert found[2].outcome == outcome and found[3].outcome == revisits.NONE_EARLIER
    assert (found[2].response_id == 1) == (outcome == revisits.RESOLVED)


def test_revisits_without_time_or_address(spark):
    # A made-up archive: a response without a time, texts that are no addresses, a response of the hour before.
    rows = [
        (1, "response", "http://a.org/x", None, 200, None, "undated"),
        (2, "response", "not an address", "2024-01-01 00:00:00", 200, None, "body"),
        (3, "revisit", "http://a.org/x", "2024-01-03 00:00:00", 304, None, None),
        (4, "revisit", "another", "2024-01-03 00:00:00", 304, None, None),
        (5, "revisit", "not an address", "2024-01-01 01:00:00", 304, None, None),
        (6, "revisit", "not an address", "2024-01-01 00:00:00", 304, None, None),
    ]
    names = "record_id long, record_type string, url string, at string, status int, http_headers string, payload string"
    records = spark.createDataFrame(rows, names).selectExpr("*", "timestamp(at) captured_at")
    assert {r.record_id: r.response_id for r in revisits.resolve(records).collect()} == {3: None, 4: None, 5: 2, 6: None}
    assert revisits.resolve(records.limit(0)).count() == 0
