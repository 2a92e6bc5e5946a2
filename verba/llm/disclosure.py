"""Personal data in text, and the words that give it away.

E-mail and IP addresses, card and phone numbers are recognised by their form. Taking
them out may not be enough: a name or a nickname that stands beside the same address
again and again still tells whose it was. So the corpus is asked how much a word near a
person's data reveals of it. The share of the data's information that the word gives is

    log(P(data | word) / P(data)) / log(1 / P(data)),

with P(data | word) the contexts that hold both by the documents that hold the word. From
``GENERALISE`` on a word is replaced by what kind of word it is, from ``REMOVE`` on it is
taken out.

A null text is an empty one. Places count code points from 0; ends are exclusive. Equal
rows get equal results, and a repeated context counts once, so copies of a text add no
evidence. Without documents the result is empty. Further columns, whatever their names,
are kept by ``sanitise`` and otherwise ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verba.llm.batches import text_slices
from verba.llm.expressions import whole_text
from verba.operators.materialize import materialize

#: Kinds in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "general", "removed")
#: Characters on either side of personal data in which words may reveal it.
REACH = 80
#: Different contexts in which a word must stand beside the same data.
EVIDENCE = 5
#: Shares of the data's information from which a word is generalised or removed.
GENERALISE, REMOVE = 0.7, 0.9
#: Different words that a task counts before it passes their counts on.
COUNTED_WORDS = 500_000

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match begins where its run of digits does, so no run is read more than once.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]{3,}")
DIGITS = re.compile(r"[^0-9]+")

Spans = "array<struct<start:bigint,rank:int,end:bigint>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, found from their @ signs."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1)
        done = at + 1
        if start < at and domain:
            done = domain.end()
            yield start, done
        at = text.find("@", done)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def personal_data(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, kind's number, end, value)`` of all personal data, in order of place."""
    found = [(a, 0, b, text[a:b].lower()) for a, b in emails(text)]
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end(), match[0]))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 14 and 14 <= len(digits := DIGITS.sub("", match[0])) <= 19:
            if passes_luhn(digits):
                found.append((match.start(), 2, match.end(), digits))
    for match in PHONE.finditer(text):
        if 10 <= len(digits := DIGITS.sub("", match[0])) <= 15:
            found.append((match.start(), 3, match.end(), digits))
    return sorted(found)


def nearby_terms(text: str, found: list[tuple[int, int, int, str]], at: int) -> list[tuple[str, int, int]]:
    """Whole words within reach of the personal data numbered ``at``, but for those inside such data."""
    start, _, end, _ = found[at]
    low, high = max(0, start - REACH), min(len(text), end + REACH)
    taken = [(a, b) for a, _, b, _ in found[max(0, at - REACH) : at + REACH] if a < high and b > low]
    terms = []
    for match in chain(TERM.finditer(text, low, start), TERM.finditer(text, end, high)):
        a, b = match.span()
        cut = (a == low > 0 and text[a - 1].isalpha()) or (b == high < len(text) and text[b].isalpha())
        if not cut and all(b <= x or a >= y for x, y in taken):
            terms.append((match[0].lower(), a, b))
    return terms


def mentions(docs: DataFrame) -> DataFrame:
    """Per document the places of its personal data, and the words around each.

    Personal values leave a task only as hashes.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def short(value: str) -> int:
            return int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), "little", signed=True)

        for batch in text_slices(batches):
            spans, near = [], []
            for text in batch["text"].to_pylist():
                found = personal_data(text)
                spans.append([{"start": a, "rank": kind, "end": b} for a, kind, b, _ in found])
                around = [(f"{kind}:{value}", nearby_terms(text, found, i)) for i, (_, kind, _, value) in enumerate(found)]
                near.append(
                    [
                        {
                            "entity": short(value),
                            "context": short(" ".join(term for term, _, _ in terms)),
                            "terms": [{"term": term, "start": a, "end": b} for term, a, b in terms],
                        }
                        for value, terms in around
                    ]
                )
            place = pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64())])
            term = pa.struct([("term", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
            context = pa.struct([("entity", pa.int64()), ("context", pa.int64()), ("terms", pa.list_(term))])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(spans, pa.list_(place)), pa.array(near, pa.list_(context))],
                ["doc_id", "text_key", "spans", "near"],
            )

    near = "array<struct<entity:bigint,context:bigint,terms:array<struct<term:string,start:bigint,end:bigint>>>>"
    keyed = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"), F.md5(whole_text()).alias("text_key"))
    return keyed.mapInArrow(find, f"doc_id long, text_key string, spans {Spans}, near {near}")


def document_counts(docs: DataFrame) -> DataFrame:
    """In how many documents each word stands: ``term, documents``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["term", "documents"]
            )

        for batch in text_slices(batches):
            texts = batch["text"].to_pylist()
            seen.update(chain.from_iterable({word.lower() for word in set(TERM.findall(text))} for text in texts))
            if len(seen) > COUNTED_WORDS:
                yield counted()
                seen.clear()
        yield counted()

    rows = docs.select(whole_text().alias("text")).mapInArrow(count, "term string, documents long")
    return rows.groupBy("term").agg(F.sum("documents").alias("documents"))


def revealing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Words that give personal data away: ``entity, term, share``."""
    near = found.select("doc_id", "text_key", F.explode("near").alias("near")).select("doc_id", "text_key", "near.*")
    together = (
        near.groupBy("entity", "context")
        .agg(F.first("terms.term").alias("terms"))
        .select("entity", F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("entity", "term")
        .agg(F.count("*").alias("contexts"))
        .where(F.col("contexts") >= EVIDENCE)
    )
    holders = near.select("entity", "doc_id", "text_key").distinct().groupBy("entity").agg(F.count("*").alias("holders"))
    unsure = F.log(F.greatest(F.col("documents") / F.col("contexts"), F.lit(1.0)))
    information = F.log(F.lit(float(max(found.count(), 1))) / F.col("holders"))
    return (
        together.join(holders, "entity")
        .join(document_counts(docs), "term")
        .where(information > 0)
        .select("entity", "term", (1 - unsure / information).alias("share"))
        .where(F.col("share") >= GENERALISE)
    )


def _located(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, spans, added``: places of personal data, and of words that reveal it."""
    found = materialize(mentions(docs), "personal-data")
    terms = found.select("doc_id", "text_key", F.explode("near").alias("near")).select(
        "doc_id", "text_key", "near.entity", F.explode("near.terms").alias("word")
    )
    rank = F.when(F.col("share") >= REMOVE, KINDS.index("removed")).otherwise(KINDS.index("general"))
    # A word near two people's data may reveal one of them more: the stronger measure holds.
    added = (
        terms.select("doc_id", "text_key", "entity", "word.*")
        .join(revealing_terms(docs, found), ["entity", "term"])
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "start", "end")
        .agg(F.max(rank).alias("rank"))
        .groupBy("_id", "_key")
        .agg(F.collect_list(F.struct("start", "rank", "end")).alias("added"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    none = F.array().cast(Spans)
    return found.join(added, same, "left").select(
        "doc_id", "text_key", "spans", F.coalesce(F.col("added").cast(Spans), none).alias("added")
    )


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ","
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Each document's id with the counts and places of personal data and of words that reveal it."""

    def counted(number: int, kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == number)).cast("long").alias(f"n_{kind}")

    return _located(docs).select(
        "doc_id",
        *(counted(number, kind) for number, kind in enumerate(KINDS[:4])),
        F.sha2(_written(F.col("spans")), 256).alias("base_sha256"),
        _written(F.sort_array(F.concat("spans", "added"))).alias("spans"),
    )


def without(text: str, spans: list[dict]) -> str:
    """The text with personal data replaced by its kind, revealing words by theirs or by nothing."""
    pieces, done = [], 0
    for span in spans:
        if span["start"] < done:
            done = max(done, span["end"])
            continue
        word = text[span["start"] : span["end"]]
        kind = KINDS[span["rank"]]
        general = "[name]" if word[:1].isupper() else "[word]"
        pieces += [text[done : span["start"]], {"general": general, "removed": ""}.get(kind, f"[{kind}]")]
        done = span["end"]
    return "".join([*pieces, text[done:]])


def sanitise(docs: DataFrame) -> DataFrame:
    """All documents with their columns, personal data and what reveals it taken out of the text."""
    places = (
        _located(docs)
        .select("doc_id", "text_key", F.sort_array(F.concat("spans", "added")).alias("all_spans"))
        .where(F.size("all_spans") > 0)
        .dropDuplicates(["doc_id", "text_key"])
        .alias("places")
    )
    cleaned = F.pandas_udf(lambda texts, spans: texts.combine(spans, without), "string")
    # The documents' own columns stay in a struct, so none clashes with those added here.
    boxed = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("places.doc_id")) & (
        F.md5(whole_text("doc.text")) == F.col("places.text_key")
    )
    found = boxed.join(places, same, "left").select("doc", "all_spans")
    text = F.when(F.col("all_spans").isNull(), F.col("doc.text")).otherwise(
        cleaned(whole_text("doc.text"), F.coalesce("all_spans", F.array().cast(Spans)))
    )
    return found.select(*(text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns))
