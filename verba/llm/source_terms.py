"""How far each source's vocabulary departs from its language's and from other sources'.

A source that uses words much more often than its language as a whole is about something
of its own, or was badly cleaned. For every source and language the audit ranks the other
sources by how far their word frequencies lie apart, and lists the words that set the
source apart most.

The gap of a word with frequencies p and q (in billionths, smoothed by two occurrences) is
(p - q)^2 / (p + q), rounded down. It depends on the word's two counts alone, so words are
first grouped into cells of equal counts. The gap is taken once a cell, cells are ranked by
the words they hold, and only the cells that reach the list are opened again.

A word is a run of letters or other characters beyond ASCII; A-Z are lower-cased. Nulls
count as empty text, and repeated rows as separate documents. Languages keep the words that
stand in at least ``FEW`` of their documents; without any, sources are 0 apart. Without
documents the result is empty. Further columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from verba.llm.batches import text_slices
from verba.operators.materialize import materialize
from verba.operators.sizing import broadcast_if_small

#: Documents that a kept word stands in at least, and words listed for a source.
FEW, LISTED = 10, 10
#: Different words that a task counts before it passes their counts on.
COUNTED_WORDS = 500_000

# What each byte of a text in UTF-8 becomes: letters lower-cased, other ASCII a blank, the rest as it is.
LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, documents``, and a row without a term for every group."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (times, documents) in groups.items():
                terms = [None, *(term.decode() for term in times)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * len(terms), pa.string()),
                        pa.array([source] * len(terms), pa.string()),
                        pa.array(terms, pa.string()),
                        pa.array([0, *times.values()], pa.int64()),
                        pa.array([0, *(documents[term] for term in times)], pa.int64()),
                    ],
                    ["lang", "source", "term", "n", "documents"],
                )

        for batch in text_slices(batches):
            texts: dict[tuple[str, str], list[list[bytes]]] = {}
            columns = (batch[c].to_pylist() for c in ("lang", "source", "text"))
            for lang, source, text in zip(*columns):
                texts.setdefault((lang, source), []).append(text.encode().translate(LETTERS).split(b" "))
            for group, words in texts.items():
                times, documents = groups.setdefault(group, (Counter(), Counter()))
                times.update(chain.from_iterable(words))
                documents.update(chain.from_iterable(map(set, words)))
                del times[b""], documents[b""]
            if sum(len(times) for times, _ in groups.values()) > COUNTED_WORDS:
                yield from counted()
                groups.clear()
        yield from counted()

    filled = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    rows = filled.mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return rows.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _frequency(count: str | int, words: str) -> Column:
    """A word's smoothed frequency in billionths, by the names of its count and of the total of all words."""
    return F.expr(
        f"1 + cast(1000000000 as decimal(10, 0)) * cast({count} + 2 as decimal(19, 0)) div cast({words} as decimal(19, 0))"
    )


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _telling_terms(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """The words that set each source apart from its language: ``lang, source, item, value, rank``."""
    group = W.partitionBy("lang", "source")
    cells = (
        kept.groupBy("lang", "source", "n", "lang_n")
        .agg(F.count("*").alias("terms"))
        .join(broadcast_if_small(groups), ["lang", "source"])
        .withColumn("p", _frequency("n", "words"))
        .withColumn("q", _frequency("lang_n", "lang_words"))
        .where("p > q")
        .select("lang", "source", "n", "lang_n", "terms", _gap(F.col("p"), F.col("q")).alias("value"))
    )
    # Equal gaps come from several cells; their words are ranked together.
    before = F.sum("terms").over(group.orderBy(F.desc("value")).rangeBetween(W.unboundedPreceding, 0))
    same = F.sum("terms").over(W.partitionBy("lang", "source", "value"))
    reached = cells.withColumn("before", before - same).where(F.col("before") < LISTED).drop("terms", "before")
    rank = F.row_number().over(group.orderBy(F.desc("value"), "term"))
    return (
        kept.join(broadcast_if_small(reached), ["lang", "source", "n", "lang_n"])
        .withColumn("rank", rank)
        .where(F.col("rank") <= LISTED)
        .select("lang", "source", F.col("term").alias("item"), "value", "rank")
    )


def _source_gaps(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum of all words' gaps between each two sources of a language: ``lang, one, other, value``.

    Sources go by their number in the language.
    """
    absent = groups.groupBy("lang").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("number", "absent"))), lambda s: s["absent"]).alias("absent")
    )
    present = (
        kept.join(broadcast_if_small(groups), ["lang", "source"])
        .groupBy("lang", "term")
        .agg(F.collect_list("number").alias("numbers"), F.collect_list(_frequency("n", "words")).alias("found"))
        .drop("term")
        .join(broadcast_if_small(absent), "lang")
    )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in dict.fromkeys(langs):
                rows = batch.take(pa.array(np.flatnonzero(langs == lang)))
                p = np.tile(rows["absent"][0].values.to_numpy(), (rows.num_rows, 1))
                owner = np.repeat(np.arange(rows.num_rows), np.diff(rows["numbers"].offsets.to_numpy()))
                p[owner, rows["numbers"].flatten().to_numpy()] = rows["found"].flatten().to_numpy()
                total = sums.setdefault(lang, np.zeros((p.shape[1], p.shape[1]), np.int64))
                for one in range(p.shape[1]):
                    total[one] += ((p[:, [one]] - p) ** 2 // (p[:, [one]] + p)).sum(axis=0)
        for lang, total in sums.items():
            one, other = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * total.size, pa.string()), pa.array(one), pa.array(other), pa.array(total.ravel())],
                ["lang", "one", "other", "value"],
            )

    rows = present.mapInArrow(add, "lang string, one long, other long, value long")
    return rows.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank``.

    Part ``pair`` ranks every other source of the language by its distance; part ``term``
    lists the words that set the source apart from its language.
    """
    counts = materialize(term_counts(docs), "term-counts")
    langs = (
        counts.where("term is not null")
        .groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"))
        .where(F.col("documents") >= FEW)
        .drop("documents")
    )
    kept = materialize(counts.where("term is not null").drop("documents").join(langs, ["lang", "term"]), "kept-terms")
    sizes = langs.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_n"))
    words = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    number = F.row_number().over(W.partitionBy("lang").orderBy("source")) - 1
    groups = materialize(
        counts.where("term is null")
        .select("lang", "source")
        .join(words, ["lang", "source"], "left")
        .join(sizes, "lang", "left")
        .select(
            "lang",
            "source",
            number.alias("number"),
            (F.coalesce("n", F.lit(0)) + 2 * F.col("terms")).alias("words"),
            (F.col("lang_n") + 2 * F.col("terms")).alias("lang_words"),
        )
        .withColumn("absent", _frequency(0, "words")),
        "sources",
    )
    other = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("other"))
    gaps = _source_gaps(kept, groups).withColumnRenamed("one", "number")
    order = W.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = (
        groups.join(other, "lang")
        .where("number != other")
        .join(gaps, ["lang", "number", "other"], "left")
        .select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))
        .withColumn("rank", F.row_number().over(order))
    )
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumn("part", F.lit("pair"))
        .select(columns)
        .unionByName(_telling_terms(kept, groups).withColumn("part", F.lit("term")).select(columns))
    )
