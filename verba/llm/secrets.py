"""Credentials in text, with the parts of one credential linked together.

Passwords and keys that are recognisable on their own are always reported.
Other strings (an account identifier, a bare 40-character token, an endpoint)
are weak candidates: common and harmless alone, but a working login together.
They are reported only where complementary parts lie within ``REACH`` characters
of each other in the same text.

A null text is an empty one. Equal texts are linked once and share the result.
Places count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verba.llm.expressions import let, running_sums, whole_text
from verba.operators.materialize import materialize

#: How far apart, in characters, the parts of one credential may start.
REACH = 400

# What each kind looks like. Of an assignment, only a value of 12 or more characters counts.
ASSIGN = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
MIN_VALUE = 12

IDENTIFIER = r"(?i:\b(?:account|client|access|tenant|user)[_-]?(?:key[_-]?)?(?:id|name))[\"']?\x20*[:=]\x20*[\"']?[\w.@-]{4,}"
BARE_SECRET = r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])"
ENDPOINT = r"\b(?:https?|s3|ftp|jdbc:\w+|mongodb|redis|postgres(?:ql)?)://[^\s\"'<>]+"

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")

Spans = "array<struct<start:bigint,rank:int,end:bigint>>"


def _spans(text: Column, pattern: str, kind: str, value_group: int | None = None) -> Column:
    """All matches of a pattern, leftmost first and non-overlapping.

    The stretches between the matches and the matches themselves alternate, so
    the running sum of their lengths gives every place.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = found if value_group is None else F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    least = 0 if value_group is None else MIN_VALUE
    located = let(
        F.struct(found.alias("found"), F.split(text, pattern, -1).alias("gaps"), value.alias("value")),
        lambda x: let(
            running_sums(
                F.transform(
                    x["found"], lambda m, i: (F.length(m) + F.length(F.get(x["gaps"], i))).cast("long")
                )
            ),
            lambda ends: F.transform(
                F.filter(
                    F.transform(
                        x["found"],
                        lambda m, i: F.struct(
                            (F.get(ends, i) - F.length(m)).alias("start"),
                            F.lit(KINDS.index(kind)).alias("rank"),
                            F.get(ends, i).alias("end"),
                            F.length(F.get(x["value"], i)).alias("size"),
                        ),
                    ),
                    lambda s: s["size"] >= least,
                ),
                lambda s: F.struct(s["start"], s["rank"], s["end"]),
            ),
        ),
    )
    none = F.array().cast(Spans)
    return F.when(F.regexp_like(text, F.lit(pattern)), located.cast(Spans)).otherwise(none)


def certain_spans(text: Column) -> Column:
    """Struct of the spans that are reported wherever they stand."""
    return F.struct(
        _spans(text, ASSIGN, "assign", 2).alias("assign"),
        _spans(text, ACCESS, "access").alias("access"),
        _spans(text, HEX, "hex").alias("hex"),
    )


def _near(parts: DataFrame, others: DataFrame) -> DataFrame:
    """The parts with at least one of the others within reach in the same text.

    An interval join: both sides meet in strips as wide as the reach, and as a
    semi join it makes no pairs.
    """
    strip = F.floor(F.col("start") / REACH)
    left = parts.withColumn("strip", strip)
    right = others.select(
        "text_key", F.col("start").alias("_at"), F.explode(F.array(strip - 1, strip, strip + 1)).alias("strip")
    )
    reached = F.abs(left["start"] - right["_at"]) <= REACH
    same = (left["text_key"] == right["text_key"]) & (left["strip"] == right["strip"])
    return left.join(right, same & reached, "left_semi").drop("strip")


def linked_spans(docs: DataFrame) -> DataFrame:
    """Weak candidates that complement each other: ``text_key``, ``linked`` (sorted spans).

    An identifier needs a secret near it and a secret an identifier; an endpoint needs both.
    """
    text = whole_text()
    identifiers = F.concat(_spans(text, IDENTIFIER, "identifier"), _spans(text, ACCESS, "access"))
    secrets = F.concat(_spans(text, BARE_SECRET, "secret"), _spans(text, ASSIGN, "assign", 2))
    parts = (
        docs.where(
            F.regexp_like(text, F.lit(f"{IDENTIFIER}|{ACCESS}")) & F.regexp_like(text, F.lit(f"{BARE_SECRET}|{ASSIGN}"))
        )
        .select(
            F.md5(text).alias("text_key"),
            F.explode(F.concat(identifiers, secrets, _spans(text, ENDPOINT, "endpoint"))).alias("span"),
        )
        .select("text_key", "span.*")
        .distinct()
    )
    parts = materialize(parts, "credential-parts")

    def of(*kinds: str) -> DataFrame:
        return parts.where(F.col("rank").isin([KINDS.index(kind) for kind in kinds]))

    identifier, secret = of("identifier", "access"), of("secret", "assign")
    linked = (
        _near(of("identifier"), secret)
        .unionByName(_near(of("secret"), identifier))
        .unionByName(_near(_near(of("endpoint"), identifier), secret))
    )
    return linked.groupBy("text_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "rank", "end"))).cast(Spans).alias("linked")
    )


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ","
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """Each document's id with the counts and places of what was found in its text."""
    slim = docs.select(
        "doc_id", "text", F.md5(whole_text()).alias("text_key"), certain_spans(whole_text()).alias("_certain")
    )
    found = slim.drop("text").join(linked_spans(docs), "text_key", "left")
    certain = F.sort_array(F.concat("_certain.assign", "_certain.access", "_certain.hex"))
    spans = F.sort_array(F.concat(certain, F.coalesce("linked", F.array().cast(Spans))))
    return found.select(
        "doc_id",
        *(F.size(f"_certain.{kind}").cast("long").alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(written(certain), 256).alias("base_sha256"),
        written(spans).alias("spans"),
    )


def _redacted(text: Column, spans: Column) -> Column:
    """The text with each stretch of spans replaced by ``[secret]``."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("pieces"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int"))
        fresh = F.concat(acc["pieces"], F.array(gap, F.lit("[secret]")))
        return F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] >= acc["at"], fresh).otherwise(acc["pieces"]).alias("pieces"),
        )

    return F.aggregate(
        spans,
        start,
        step,
        lambda acc: F.concat(
            F.array_join(acc["pieces"], ""), F.substring(text, (acc["at"] + 1).cast("int"), F.length(text))
        ),
    )


def redact(docs: DataFrame) -> DataFrame:
    """All documents with their columns, found secrets replaced in the text."""
    # The documents' own columns stay in a struct, so none clashes with those added here.
    boxed = docs.select(F.struct("*").alias("doc"), F.md5(whole_text()).alias("text_key"))
    certain = let(certain_spans(whole_text("doc.text")), lambda c: F.concat(c["assign"], c["access"], c["hex"]))
    spans = F.sort_array(F.concat(certain, F.coalesce("linked", F.array().cast(Spans))))
    text = F.col("doc.text")
    cleaned = let(spans, lambda s: F.when(F.size(s) == 0, text).otherwise(_redacted(text, s)))
    return boxed.join(linked_spans(docs), "text_key", "left").select(
        *(cleaned.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns)
    )
