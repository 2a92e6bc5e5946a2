"""Rule-based quality filter that runs its rules as a short-circuit cascade.

A document passes when no rule rejects it, so the order of the rules changes
only the time spent. ``ordered`` measures each rule on a sample: how many
documents it rejects and how long it takes, with the counts it needs. The cascade
then asks first the rules with the most rejections per second, and one ``CASE``
expression stops at the first that rejects; what later rules would count is never
counted. Only ``judge``, which reports all counts, takes them for every document.

Rows without text count as having no words and are rejected. Repeated rows are
judged alike; extra columns pass through untouched.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verba.llm.expressions import BLANKS, let, split_words, whole_text

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_LOW = (1 << 31) - 1


@dataclass(frozen=True)
class Rule:
    """``rejects`` turns the counts by name (see :func:`counts`) into a condition that is never null."""

    name: str
    rejects: Callable[[Column | dict[str, Column]], Column]


def word_chars(text: Column) -> Column:
    """Code points that belong to words."""
    return F.length(F.translate(text, BLANKS, "")).cast("long")


def symbol_count(text: Column) -> Column:
    found = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return F.when(F.regexp_like(text, F.lit(f"[{SYMBOLS}]")), found).otherwise(0).cast("long")


def filled_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != "")


def repeated_words(words: Column) -> Column:
    """Words inside a three-word window that occurs at least twice in the text.

    Windows are sorted by 33 bits of their hash, with their place in the lower
    bits, which leaves the few that may repeat; those are compared by the whole
    64-bit hash.
    """

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(F.shiftright(a, 31) == F.shiftright(b, 31), F.lit(False))

    def window(i: Column) -> Column:
        return F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))

    packed = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: window(i).bitwiseAND(F.lit(~_LOW)).bitwiseOR(i.cast("long")),
    )
    suspects = let(
        F.sort_array(packed),
        lambda s: F.filter(s, lambda x, i: same(x, F.get(s, i + 1)) | same(x, F.get(s, i - 1))),
    )

    def starts(found: Column) -> Column:
        keyed = F.sort_array(
            F.transform(
                F.transform(found, lambda x: x.bitwiseAND(F.lit(_LOW)).cast("int")),
                lambda i: F.struct(window(i).alias("hash"), i.alias("at")),
            )
        )
        twice = let(
            keyed,
            lambda s: F.filter(
                s,
                lambda x, i: F.coalesce(x["hash"] == F.get(s, i + 1)["hash"], F.lit(False))
                | F.coalesce(x["hash"] == F.get(s, i - 1)["hash"], F.lit(False)),
            ),
        )
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    def covered(places: Column) -> Column:
        return F.aggregate(
            places,
            F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words")),
            lambda acc, at: F.struct(
                at.alias("last"), (acc["words"] + F.least(at - acc["last"], F.lit(3))).alias("words")
            ),
            lambda acc: acc["words"],
        )

    few = let(suspects, lambda found: F.when(F.size(found) == 0, 0).otherwise(covered(starts(found))))
    return F.when(F.size(words) < 3, 0).otherwise(few).cast("long")


def counts(text: Column) -> Column:
    """Struct of the counts that the rules share.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier one) and ``n_repeat_words``.
    """
    in_words = let(
        split_words(text),
        lambda words: F.struct(F.size(words).cast("long").alias("all"), repeated_words(words).alias("repeated")),
    )
    in_lines = let(
        filled_lines(text),
        lambda lines: F.struct(F.size(lines).alias("all"), F.size(F.array_distinct(lines)).alias("different")),
    )
    return let(
        F.struct(in_words.alias("words"), in_lines.alias("lines")),
        lambda x: F.struct(
            x["words"]["all"].alias("n_words"),
            word_chars(text).alias("word_chars"),
            symbol_count(text).alias("n_symbols"),
            x["lines"]["all"].cast("long").alias("n_lines"),
            (x["lines"]["all"] - x["lines"]["different"]).cast("long").alias("n_dup_lines"),
            x["words"]["repeated"].alias("n_repeat_words"),
        ),
    )


def separate_counts(text: Column, words: Column) -> dict[str, Column]:
    """The same counts, each computed only where a condition uses it."""
    lines = filled_lines(text)
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": word_chars(text),
        "n_symbols": symbol_count(text),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words),
    }


def repeats_itself(c: Column | dict[str, Column]) -> Column:
    """More than half of the words are in repeated three-word windows."""
    return 100 * c["n_repeat_words"] > MAX_REPEATED_PERCENT * c["n_words"]


def fails_basics(c: Column) -> Column:
    """Fewer than 50 words, or more than half of them in repeated three-word windows."""
    return (c["n_words"] < MIN_WORDS) | repeats_itself(c)


def default_rules(text: Column) -> list[Rule]:
    """Rules for running prose in any language written with spaces."""
    blank = r"\x20\x09-\x0D"
    no_letter = rf"(?<![^{blank}])[^\p{{L}}{blank}]+(?![^{blank}])"
    cut_line = r"(?:\.\.\.|…)[\x20\t\r]*(?:\n|$)"
    return [
        Rule("many symbols", lambda c: 10 * c["n_symbols"] > c["n_words"]),
        Rule("odd word length", lambda c: (2 * c["word_chars"] < 5 * c["n_words"]) | (c["word_chars"] > 15 * c["n_words"])),
        Rule("repeated lines", lambda c: 2 * c["n_dup_lines"] > c["n_lines"]),
        Rule("few words with letters", lambda c: 10 * F.regexp_count(text, F.lit(no_letter)) > 3 * c["n_words"]),
        Rule("cut lines", lambda c: 10 * F.regexp_count(text, F.lit(cut_line)) > 3 * c["n_lines"]),
    ]


def ordered(docs: DataFrame, rules: list[Rule], sample_rows: int = 2000, longest: int = 20_000) -> list[Rule]:
    """The rules by rejections per second on a sample, the best first.

    The sample holds at most ``sample_rows`` documents of at most ``longest``
    characters each, from the first partitions that have them, so its cost does
    not grow with the corpus.
    """
    usual = docs.select("text").where(F.coalesce(F.length("text"), F.lit(0)) <= longest)
    rows = usual.sample(0.2, seed=1).take(sample_rows)
    sample = docs.sparkSession.createDataFrame(rows, usual.schema)
    sample = sample.select("text", split_words(whole_text()).alias("words")).cache()
    try:
        rows = sample.count()
        if rows == 0:
            return list(rules)

        def seconds(condition: Column) -> tuple[float, int]:
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(condition)).first()[0]
            return time.perf_counter() - began, rejected

        seconds(F.lit(False))
        idle = seconds(F.lit(False))[0]
        gain = {}
        for rule in rules:
            took, rejected = seconds(rule.rejects(separate_counts(whole_text(), F.col("words"))))
            gain[rule.name] = (rejected / rows) / max(took - idle, 1e-3)
        return sorted(rules, key=lambda rule: -gain[rule.name])
    finally:
        sample.unpersist()


def rejected_by(rules: list[Rule], c: Column | dict[str, Column]) -> Column:
    """True once a rule rejects; the later rules are then not evaluated."""
    verdict = F.lit(False)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(c), True).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Each document's id, its counts and whether it is kept.

    A document that fails the basics is not kept; the cascade judges the rest.
    """
    text = whole_text()
    cascade = ordered(docs, rules or default_rules(text))
    c = F.col("_counts")
    return docs.select("doc_id", "text", counts(text).alias("_counts")).select(
        "doc_id",
        *(c[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        fails_basics(c).alias("base_failed"),
        F.when(fails_basics(c), False).otherwise(~rejected_by(cascade, c)).alias("kept"),
    )


def keep_good(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """The documents that pass, with all their columns."""
    text = whole_text()
    cascade = ordered(docs, [*(rules or default_rules(text)), Rule("repeated words", repeats_itself)])

    def rejected(words: Column) -> Column:
        return F.when(F.size(words) < MIN_WORDS, True).otherwise(rejected_by(cascade, separate_counts(text, words)))

    return docs.where(~let(split_words(text), rejected))
