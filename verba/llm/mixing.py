"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a target number of words. A source whose target exceeds its
size is taken whole as often as it fits (complete epochs); what is left is filled
with documents in the order of Efraimidis and Spirakis: each gets an exponential
key, divided by its quality weight, and the smallest keys come first until their
running sum of words reaches the budget.

The random numbers are hashes of the documents, so reruns agree. Null sources
form one source. Documents without words are never selected for the fraction.
Equal rows are taken one by one. Extra columns pass through.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from verba.llm.expressions import WORD, whole_text
from verba.operators.materialize import materialize

MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)

#: The least quality weight of a document.
LEAST_WEIGHT = 0.1
#: Documents whose keys are sorted together at most, about; a source of any size is dealt over such strips.
STRIP_ROWS = 50_000


def letters_share(text: Column) -> Column:
    """A cheap quality weight from ``LEAST_WEIGHT`` to 1: the share of text that isn't digits or signs."""
    odd = F.length(text) - F.length(F.regexp_replace(text, r"[\x21-\x40\x5B-\x60\x7B-\x7E]+", ""))
    return F.greatest(F.lit(LEAST_WEIGHT), 1 - 2 * odd / F.greatest(F.length(text), F.lit(1)))


def strip_count(rows: int) -> int:
    """Over how many strips a source of so many documents is dealt."""
    return int(rows / (STRIP_ROWS * LEAST_WEIGHT)) + 1


def strip_of(key: Column, strips: Column) -> Column:
    """The strip of a key; strips keep the keys' order.

    At weight w, the share of keys beyond k is exp(-w k). Cut evenly by exp(-k LEAST_WEIGHT),
    no strip gets more than 1 / LEAST_WEIGHT times its even part, whatever the weights.
    """
    return F.floor((1 - F.exp(-LEAST_WEIGHT * key)) * strips)


def share_out(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS) -> dict[str | None, float]:
    """Each source's target: all words shared by weight, none above three times its source.

    Sources take the weights in turn, by code point, null last. What a source
    can't take is shared among the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(names, cycle(weights)))
    targets: dict[str | None, float] = {}
    left, open_names = float(sum(sizes.values())), names
    while open_names:
        total = sum(weight[s] for s in open_names)
        full = [s for s in open_names if left * weight[s] / total > MAX_EPOCHS * sizes[s]]
        if not full:
            targets |= {s: left * weight[s] / total for s in open_names}
            break
        targets |= {s: float(MAX_EPOCHS * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_names = [s for s in open_names if s not in targets]
    return targets


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken, copies, text_key``.

    ``copies`` says how often the mix holds the document and ``taken`` how many words that is.
    """
    text = whole_text()
    text_key = F.md5(text)
    uniform = (F.xxhash64("doc_id", text_key).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    sized = materialize(
        docs.select(
            "doc_id",
            F.col("source").cast("string").alias("source"),
            text_key.alias("text_key"),
            F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
            (-F.log(uniform) / letters_share(text)).alias("key"),
        ),
        "mix-sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    targets = share_out({s["source"]: s["size"] for s in sources}, weights)
    plan = sized.sparkSession.createDataFrame(
        [
            (
                s["source"],
                s["size"],
                targets[s["source"]],
                epochs := int(targets[s["source"]] // s["size"]) if s["size"] else 0,
                targets[s["source"]] - epochs * s["size"],
                strip_count(s["rows"]),
            )
            for s in sources
        ],
        "_source string, source_size long, target double, epochs long, budget double, strips long",
    )
    strip = strip_of(F.col("key"), F.col("strips"))
    rows = sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source"))).withColumn("strip", strip)
    before = W.partitionBy("_source").orderBy("strip").rowsBetween(W.unboundedPreceding, -1)
    strips = (
        rows.groupBy("_source", "strip")
        .agg(F.sum("size").alias("words"))
        .select("_source", "strip", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before"))
        .select(F.col("_source").alias("_s"), F.col("strip").alias("_strip"), "before")
    )
    order = W.partitionBy("_source", "strip").orderBy("key", "doc_id", "text_key")
    reached = F.sum("size").over(order.rowsBetween(W.unboundedPreceding, 0)) + F.col("before")
    # A document that crosses the budget is taken if at least half of it fits.
    chosen = (F.col("size") > 0) & (F.col("reached") - F.col("size") / 2 <= F.col("budget"))
    same = F.col("_source").eqNullSafe(F.col("_s")) & (F.col("strip") == F.col("_strip"))
    return (
        rows.join(strips, same)
        .withColumn("reached", reached)
        .withColumn("copies", F.col("epochs") + F.when(chosen, 1).otherwise(0))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size")).alias("taken"),
            "copies",
            "text_key",
            "source",
        )
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it."""
    taken = (
        mix(docs, weights)
        .groupBy("doc_id", "text_key", "source")
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
        .where("copies > 0")
        .alias("taken")
    )
    # The documents' own columns stay in a struct, so none clashes with those added here.
    boxed = docs.select(F.struct("*").alias("doc"), F.md5(whole_text()).alias("key"))
    same = (
        (F.col("key") == F.col("taken.text_key"))
        & F.col("doc.doc_id").eqNullSafe(F.col("taken.doc_id"))
        & F.col("doc.source").cast("string").eqNullSafe(F.col("taken.source"))
    )
    # Equal rows share their copies: each row gives the whole part, and the first few one more.
    twin = F.row_number().over(W.partitionBy("text_key", "doc_id", "source").orderBy(F.lit(1)))
    each = F.floor(F.col("copies") / F.col("rows")) + F.when(F.col("twin") <= F.col("copies") % F.col("rows"), 1).otherwise(0)
    return (
        boxed.join(taken, same)
        .select("doc", "taken.*")
        .withColumn("twin", twin)
        .withColumn("copy", F.explode(F.array_repeat(F.lit(0), each.cast("int"))))
        .select("doc.*")
    )
