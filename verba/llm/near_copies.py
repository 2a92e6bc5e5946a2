"""Near-copies by an exact Jaccard join of the documents' word shingles.

A document's set holds its different shingles of a few words (lower-cased A-Z).
Two documents link when their sets' Jaccard similarity reaches a threshold, and
linked documents, directly or through others, form a component. ``Likeness`` holds
the shingles' length and the threshold: three words and 0.9 unless the caller
chooses others.

**Who may link.** Hashes deal a set's shingles into segments, more than two linked
sets can have differences. So they agree in at least one whole segment, and sets
that agree in none are never compared. Shingles that the corpus holds very often have
segments of their own, which are only used where a set's others don't suffice. So texts
that share a phrase or a common passage rarely agree in one. In a large corpus, chance still
chains unlike sets into large groups. There the sets that agree in a segment are compared by how
their shingles spread over a few bins, and only those that may be similar enough stay together.

**Who links.** Sets that may link, directly or through others, are joined in one
task, from their texts. Two relations between sets keep that cheap:

* Each shingle has an index list of the sets that hold it, by its position in their
  order of rarity. The block of a list whose positions leave too few shingles to
  share is skipped.
* A set's overlaps with all others are derived from those of a similar set that
  is already done, by the few shingles in which the two differ.

Where that is too much for one task, the sets are dealt into parts, and each two
parts meet in a task of their own. Links are counted, not listed.

Shingles are compared by 64-bit hashes. Documents without words are linked with
nothing. Null ids count as ids; equal rows are copies of each other. Without
documents the result is empty. Further columns, whatever their names, are kept by
``one_of_each`` and otherwise ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from verba.llm.batches import text_slices
from verba.operators.components import connected_components
from verba.operators.materialize import discard, materialize
from verba.operators.sizing import broadcast_if_small

#: Buckets in which shingles are counted to tell the common ones.
BUCKET_BITS = 20
#: Shingles that one task joins; each set counts for a hundred more.
TASK_SHINGLES = 2_000_000
#: Most sets with a common segment that are compared each with each.
FEW_SETS = 20
#: Most bins over which a set's shingles are counted.
MOST_BINS = 4096

# Sizes at which bands of sets end: each holds sizes up to about 1.4 times its smallest.
_TOPS = np.unique(np.ceil(2 ** (np.arange(1, 81) / 2)).astype(np.int64))
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


@dataclass(frozen=True)
class Likeness:
    """When two documents link: words in a shingle, and the least Jaccard similarity in hundredths."""

    words: int = 3
    percent: int = 90

    def __post_init__(self) -> None:
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(f"shingles need a word and a similarity of 1 to 100 hundredths: {self}")

    def linked(self, common: np.ndarray, size: int, other: np.ndarray) -> np.ndarray:
        """Whether the similarity is reached, in whole numbers."""
        return (100 + self.percent) * common >= self.percent * (size + other)

    def differences(self, sizes: np.ndarray | int) -> np.ndarray | int:
        """How many shingles are in only one of two linked sets at most, by the sum of their sizes."""
        return (100 - self.percent) * sizes // (100 + self.percent)


def shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of ``length`` words, and where each text's begin (with the end)."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = lists.flatten().dictionary_encode()
    filled = coded.dictionary.to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy()
    owner = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    real = (filled != "")[codes] if len(filled) else np.zeros(0, bool)
    known = pd.util.hash_array(filled).astype(np.uint64) if len(filled) else np.zeros(0, np.uint64)
    words, owner = known[codes][real], owner[real]
    counts = np.bincount(owner, minlength=len(texts))
    starts = np.concatenate([[0], np.cumsum(counts)])
    # A text with fewer words than a shingle has one shingle, which starts at its first word.
    begins = np.zeros(len(words), bool)
    full = max(0, len(words) - length + 1)
    begins[:full] = owner[:full] == owner[length - 1 :]
    short = starts[:-1][(counts > 0) & (counts < length)]
    begins[short] = True
    at = np.flatnonzero(begins)
    found = np.zeros(len(at), np.uint64)
    for k in range(length):
        there = np.minimum(at + k, len(words) - 1)
        inside = (at + k < len(words)) & (owner[there] == owner[at])
        found = found * _FACTORS[0] + np.where(inside, words[there] + np.uint64(1), np.uint64(0))
    return _mixed(found), np.concatenate([[0], np.cumsum(np.bincount(owner[at], minlength=len(texts)))])


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Each text's different shingle hashes in ascending order."""
    found, starts = shingles(texts, length)
    return [np.unique(found[a:b]) for a, b in zip(starts[:-1], starts[1:])]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * _FACTORS[1]
    return values ^ (values >> np.uint64(32))


def set_key(values: np.ndarray) -> bytes:
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()


def common_buckets(docs: DataFrame, length: int) -> np.ndarray:
    """Whether the corpus has far more shingles of a bucket than of most; of one size for any corpus."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in text_slices(batches):
            found, _ = shingles(batch["text"], length)
            total += np.bincount((found >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counted = docs.select("text").mapInArrow(tally, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    usual = counted.agg(F.sum("n")).first()[0] or 0
    usual /= 1 << BUCKET_BITS
    # Chance alone hardly ever brings a bucket this far above the mean.
    often = counted.where(F.col("n") > usual + 6 * usual**0.5 + 3).select("bucket").toPandas()
    table = np.zeros(1 << BUCKET_BITS, bool)
    table[often["bucket"]] = True
    return table


def segments(sets: list[np.ndarray], common: np.ndarray, alike: Likeness) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of whole segments of the sets, and the set that each belongs to.

    Two linked sets have one in common. Sizes fall into bands, each with a number of
    segments of its own. A set also takes part in further bands where it may link with a set.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    values = np.concatenate([*sets, np.zeros(0, np.uint64)])
    everyone = np.repeat(np.arange(len(sets)), sizes)
    late = common[(values >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)]
    order = np.argsort(2 * everyone + late, kind="stable")
    values, late = values[order], late[order].astype(np.uint64)
    band = np.searchsorted(_TOPS, sizes, "right")
    largest = 100 * sizes // alike.percent
    keys, owners = [], []
    for up in count():
        top = _TOPS[band + up]
        joins = (sizes > 0) & ((largest >= _TOPS[band + up - 1]) if up else True)
        if not joins.any():
            break
        wanted = alike.differences(sizes + np.minimum(largest, top - 1)) + 1
        parts = alike.differences(2 * top) * 11 // 10 + 2
        taken = joins[everyone]
        owner, held = everyone[taken], values[taken]
        # The values ascend, the common ones after the others, so each segment is a run of them.
        number = parts[owner].astype(np.uint64)
        part = (((held >> np.uint64(32)) * number) >> np.uint64(32)) + late[taken] * number
        begins = np.flatnonzero(np.diff(part, prepend=part[:1]).astype(bool) | np.diff(owner, prepend=-1).astype(bool))
        label = part + (top[owner].astype(np.uint64) << np.uint64(24))
        whole = _mixed(np.add.reduceat(_mixed(held), begins) + label[begins] * _FACTORS[0])
        filled = np.bincount(owner[begins], minlength=len(sets))
        place = np.arange(len(begins)) - (np.cumsum(filled) - filled)[owner[begins]]
        first = place < wanted[owner[begins]]
        keys.append(whole[first])
        owners.append(owner[begins][first])
        # Sets with too few filled segments could agree in empty ones alone. Then both have too few, and they
        # share one of their first shingles.
        place = np.arange(len(held)) - np.searchsorted(owner, owner)
        single = (filled < wanted)[owner] & (place < wanted[owner])
        keys.append(_mixed(held[single] + (top[owner[single]].astype(np.uint64)) * _FACTORS[0]))
        owners.append(owner[single])
    none = np.zeros(0, np.int64)
    return np.concatenate([*keys, none.astype(np.uint64)]).view(np.int64), np.concatenate([*owners, none])


def _lists(owners: np.ndarray, values: np.ndarray, n: int) -> pa.ListArray:
    """One list of values for each of n owners."""
    order = np.argsort(owners, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=n))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values[order], pa.int64()))


def signatures(docs: DataFrame, common: np.ndarray, alike: Likeness) -> DataFrame:
    """Per document its set's size and key, and what shows which other sets it may link with.

    ``set_id`` is a short form of the key. Where texts read together agree in a segment,
    only the first keeps it in ``segments``; the others name that one in ``near``. So a
    segment that very many texts share is sent on few times.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch["text"], alike.words)
            n = len(sets)
            keys = [set_key(s) if len(s) else None for s in sets]
            ids = np.array([int.from_bytes((k or b"")[:8], "little", signed=True) for k in keys], np.int64)
            found, owner = segments(sets, shared.value, alike)
            _, first, same = np.unique(found, return_index=True, return_inverse=True)
            kept = first[same] == np.arange(len(found))
            pairs = np.unique(np.stack([owner[~kept], ids[owner[first[same]]][~kept]], axis=1), axis=0)
            pairs = pairs[pairs[:, 1] != ids[pairs[:, 0]]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["text_key"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(ids),
                    _lists(owner[kept], found[kept], n),
                    _lists(pairs[:, 0], pairs[:, 1], n),
                ],
                ["doc_id", "text_key", "n_shingles", "set_key", "set_id", "segments", "near"],
            )

    return docs.select("doc_id", "text", _text_key("text").alias("text_key")).mapInArrow(
        sign,
        "doc_id long, text_key string, n_shingles long, set_key binary, set_id long,"
        " segments array<long>, near array<long>",
    )


def _text_key(text: str) -> Column:
    return F.md5(F.coalesce(F.col(text).cast("string"), F.lit("")))


def _weight() -> Column:
    """What a set counts for in a task."""
    return F.col("n_shingles") + 100


def _is_first() -> Column:
    """Whether a document is the one that stands for its set."""
    return F.col("doc_id").eqNullSafe(F.col("_id")) & (_text_key("text") == F.col("_key"))


def linkable_groups(signed: DataFrame) -> DataFrame:
    """Sets that may link, directly or through others: ``node`` (a set's id), ``component``."""
    same = W.partitionBy("segment")
    apart = (
        signed.select("set_id", F.explode("segments").alias("segment"))
        .select("set_id", F.min("set_id").over(same).alias("label"), F.max("set_id").over(same).alias("last"))
        .where("label != last")
        .select(F.col("set_id").alias("node"), "label")
    )
    together = signed.select("set_id", F.explode("near").alias("label")).select(
        F.explode(F.array("set_id", "label")).alias("node"), "label"
    )
    edges = materialize(apart.unionByName(together).distinct(), "linkable-sets")
    groups = connected_components(edges.select("node"), edges)
    discard(edges)
    return groups


def spread(values: np.ndarray) -> bytes:
    """How many of a set's shingles fall into each bin; a power of two of bins, at most a quarter of its size."""
    bins = min(MOST_BINS, 1 << max(0, len(values).bit_length() - 3))
    counts = np.bincount((values & np.uint64(bins - 1)).astype(np.int64), minlength=bins)
    return counts.astype(np.uint16).tobytes()


def may_link(spread_a: bytes, spread_b: bytes, size_a: int, size_b: int, alike: Likeness) -> bool:
    """False only for sets that don't link: counts differ by no more than the shingles in only one of the sets."""
    a, b = (np.frombuffer(s, np.uint16).astype(np.int64) for s in (spread_a, spread_b))
    bins = min(len(a), len(b))
    apart = np.abs(a.reshape(-1, bins).sum(axis=0) - b.reshape(-1, bins).sum(axis=0)).sum()
    return bool(apart <= alike.differences(size_a + size_b))


def _spread_sets(docs: DataFrame, sets: DataFrame, common: np.ndarray, alike: Likeness) -> DataFrame:
    """All segments of the given sets, and how their shingles spread over bins."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = shingle_sets(batch["text"], alike.words)
            keys, owner = segments(found, shared.value, alike)
            sizes, spreads = pa.array([len(s) for s in found], pa.int64()), pa.array([spread(s) for s in found], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["set_id"], sizes, spreads, _lists(owner, keys, len(found))], ["set_id", "size", "spread", "segments"]
            )

    texts = docs.select("doc_id", "text").join(broadcast_if_small(sets.select("_id", "_key", "set_id")), _is_first())
    return texts.select("set_id", "text").mapInArrow(sign, "set_id long, size long, spread binary, segments array<long>")


def without_chance(docs: DataFrame, sets: DataFrame, common: np.ndarray, alike: Likeness) -> DataFrame:
    """The sets with groups too large for one task split where only chance holds them together.

    Sets that are left alone link with nothing and are dropped. Where many sets agree in a segment,
    they stay together unseen.
    """
    large = sets.groupBy("component").agg(F.sum(_weight()).alias("total")).where(F.col("total") > TASK_SHINGLES)
    large = materialize(large.select("component"), "large-groups")
    if large.isEmpty():
        return sets
    chained = sets.join(large, "component", "left_semi").drop("component")
    signed = materialize(_spread_sets(docs, chained, common, alike), "spread-sets")
    same = W.partitionBy("segment")
    agreeing = (
        signed.select("set_id", F.explode("segments").alias("segment"))
        .select("set_id", "segment", F.count("*").over(same).alias("n"), F.min("set_id").over(same).alias("label"))
        .where("n > 1")
    )
    agreeing = materialize(agreeing, "agreeing-sets")
    many = agreeing.where(F.col("n") > FEW_SETS).select(F.col("set_id").alias("node"), "label")
    few = agreeing.where(F.col("n") <= FEW_SETS).groupBy("segment").agg(F.collect_set("set_id").alias("ids"))
    pairs = (
        few.select("ids", F.explode("ids").alias("a"))
        .select("a", F.explode("ids").alias("b"))
        .where("a < b")
        .distinct()
    )
    spreads = signed.select("set_id", "size", "spread").dropDuplicates(["set_id"])
    for side in "ab":
        pairs = pairs.join(spreads.select(*[F.col(c).alias(n) for c, n in _named(side)]), side)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("spread_a", "spread_b", "size_a", "size_b")]
            near = pa.array([may_link(*row, alike) for row in zip(*columns)], pa.bool_())
            yield batch.select(["a", "b"]).filter(near)

    near = pairs.mapInArrow(compare, "a long, b long").select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("label"))
    edges = materialize(near.unionByName(many).distinct(), "near-sets")
    discard(agreeing, signed)
    groups = connected_components(edges.select("node"), edges)
    split = chained.join(groups, F.col("set_id") == F.col("node")).drop("node")
    return sets.join(large, "component", "left_anti").unionByName(split)


def _named(side: str) -> list[tuple[str, str]]:
    return [("set_id", side), ("size", f"size_{side}"), ("spread", f"spread_{side}")]


def similar_sets(
    sets: list[np.ndarray], copies: np.ndarray, part: np.ndarray, across: bool, alike: Likeness
) -> tuple[np.ndarray, np.ndarray]:
    """Each set's component among these sets, and the number of its links, each as often as the other set occurs.

    ``across`` compares only sets of different parts.
    """
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, copies, part = sizes[order], copies[order], part[order]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(m), sizes)
    _, shingle, often = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    rarity = np.empty(len(often), np.int64)
    rarity[np.argsort(often, kind="stable")] = np.arange(len(often))
    # Sets list their shingles from the rarest on; a shingle's index list has its holders by position.
    shingle = rarity[shingle]
    shingle = shingle[np.lexsort((shingle, owner))]
    position = np.arange(len(shingle)) - starts[owner]
    listed = np.lexsort((position, shingle))
    members = owner[listed]
    width = int(sizes[-1]) + 1
    places = shingle[listed] * width + position[listed]
    lists = np.concatenate([[0], np.cumsum(np.bincount(shingle, minlength=len(often)))])

    def holders(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = ends - begins
        return members[np.arange(lengths.sum()) + np.repeat(begins - np.cumsum(lengths) + lengths, lengths)]

    def held(wanted: np.ndarray) -> np.ndarray:
        """How many of the wanted shingles each set holds."""
        return np.bincount(holders(lists[wanted], lists[wanted + 1]), minlength=m)

    group, links = np.arange(m), np.zeros(m, np.int64)
    base, overlaps = None, np.zeros(m, np.int64)
    for x in range(1, m):
        mine, size = shingle[starts[x] : starts[x + 1]], sizes[x]
        # The first shared shingle comes early in both sets, or too few are left to share.
        early = mine[: size - -(-alike.percent * size // 100) + 1]
        latest = size - -(-2 * alike.percent * size // (100 + alike.percent))
        reached = np.searchsorted(places, early * width + latest, "right")
        seen = np.zeros(m, bool)
        seen[holders(lists[early], np.maximum(reached, lists[early]))] = True
        near = np.flatnonzero(seen[:x])
        near = near[100 * sizes[near] >= alike.percent * size]
        if across:
            near = near[part[near] != part[x]]
        if not len(near):
            continue
        if base is not None and 4 * overlaps[x] >= 3 * max(size, len(base)):
            lost, new = np.setdiff1d(base, mine, assume_unique=True), np.setdiff1d(mine, base, assume_unique=True)
            common = overlaps - held(lost) + held(new)
        else:
            common = held(mine)
            base, overlaps = mine, common
        linked = near[alike.linked(common[near], size, sizes[near])]
        if len(linked):
            links[x] += copies[linked].sum()
            links[linked] += copies[x]
            group[np.isin(group, group[linked])] = group[x]
    found, counts = np.empty(m, np.int64), np.empty(m, np.int64)
    found[order], counts[order] = group, links
    return found, counts


def _joined(members: DataFrame, alike: Likeness) -> DataFrame:
    """Linked sets of each task: ``set_key, label`` (a set of its component), ``links, split``."""

    def join(table: pa.Table) -> pa.Table:
        keys = np.array(table["set_key"].to_pylist(), object)
        component, copies, part = (table[c].to_numpy() for c in ("component", "copies", "part"))
        split, across = table["split"][0].as_py(), table["across"][0].as_py()
        sets = [s for b in text_slices(table.select(["text"]).to_batches()) for s in shingle_sets(b["text"], alike.words)]
        order = np.lexsort((keys, component))
        # Equal rows of a document are one set.
        again = (keys[order][1:] == keys[order][:-1]) & (component[order][1:] == component[order][:-1])
        order = order[np.concatenate([[True], ~again])]
        out_keys, labels, links = [], [], []
        for mine in np.split(order, np.flatnonzero(np.diff(component[order])) + 1):
            group, counts = similar_sets([sets[i] for i in mine], copies[mine], part[mine], across, alike)
            first = {}
            for i, g, n in zip(mine, group, counts):
                if n:
                    out_keys.append(keys[i])
                    labels.append(first.setdefault(g, keys[i]))
                    links.append(n)
        keys, labels = pa.array(out_keys, pa.binary()), pa.array(labels, pa.binary())
        splits = pa.array([split] * len(links), pa.bool_())
        return pa.table([keys, labels, pa.array(links, pa.int64()), splits], ["set_key", "label", "links", "split"])

    return members.groupBy("task").applyInArrow(join, "set_key binary, label binary, links long, split boolean")


def _dealt(sets: DataFrame) -> DataFrame:
    """The sets with ``parts``, into which their group is dealt, and ``bin``, which small groups share."""
    totals = sets.groupBy("component").agg(F.sum(_weight()).alias("total"))
    bins = (sets.agg(F.sum(_weight())).first()[0] or 0) * 4 // TASK_SHINGLES + 1
    parts = F.when(F.col("total") <= TASK_SHINGLES, 1).otherwise(F.ceil(2 * F.col("total") / TASK_SHINGLES))
    return (
        sets.join(totals, "component")
        .withColumn("parts", parts.cast("int"))
        .withColumn("bin", F.pmod(F.xxhash64("component"), F.lit(bins)))
        .drop("total", "n_shingles")
    )


def components(docs: DataFrame, alike: Likeness = Likeness()) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, n_links, text_key, representative``.

    ``component_id`` is the smallest id in the document's component and ``n_links`` the
    number of documents it links with; ``representative`` marks one text of each
    component (all rows with that id and text).
    """
    common = common_buckets(docs, alike.words)
    signed = materialize(signatures(docs, common, alike), "signatures")
    groups = linkable_groups(signed)
    rows = materialize(signed.drop("segments", "near"), "set-keys")
    discard(signed)
    classes = materialize(
        rows.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min(F.struct("doc_id", "text_key")).alias("first"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("set_id").alias("set_id"),
            F.count("*").alias("copies"),
        ),
        "shingle-sets",
    )
    compared = classes.join(groups, F.col("set_id") == F.col("node")).select(
        F.col("first.doc_id").alias("_id"),
        F.col("first.text_key").alias("_key"),
        "set_key",
        "n_shingles",
        "copies",
        "set_id",
        "component",
    )
    compared = without_chance(docs, materialize(compared, "compared-sets"), common, alike)
    compared = materialize(_dealt(compared).drop("set_id"), "dealt-sets")
    part = F.pmod(F.xxhash64("set_key"), "parts").cast("int")
    pair = F.concat_ws(":", "component", F.least("part", "other"), F.greatest("part", "other"))
    members = (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(compared), _is_first())
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("split", F.col("parts") > 1)
        .withColumn("across", F.col("part") != F.col("other"))
        .withColumn("task", F.when(F.col("split"), pair).otherwise(F.col("bin").cast("string")))
        .select("task", "split", "across", "part", "component", "set_key", "copies", "text")
    )
    joined = materialize(_joined(members, alike), "similar-sets")
    whole = joined.where("not split").select(F.col("set_key").alias("node"), F.col("label").alias("component"))
    halves = joined.where("split").select(F.col("set_key").alias("node"), "label")
    grouped = whole.unionByName(connected_components(halves.select("node"), halves))
    links = joined.groupBy(F.col("set_key").alias("node")).agg(F.sum("links").alias("links"))
    found = classes.join(grouped.join(links, "node"), F.col("set_key") == F.col("node"), "left").select(
        F.col("set_key").alias("_set"),
        "doc_id",
        "first",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "set_key").alias("component"),
    )
    labels = found.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.min("first").alias("first"))
    labelled = found.select("_set", "component", "n_links").join(labels, "component")
    alone = F.col("set_key").isNull()
    me = F.struct("doc_id", "text_key")
    return rows.join(labelled, F.col("set_key") == F.col("_set"), "left").select(
        "doc_id",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "text_key",
        (alone | me.eqNullSafe(F.col("first"))).alias("representative"),
    )


def one_of_each(docs: DataFrame, alike: Likeness = Likeness()) -> DataFrame:
    """One document of each component, with all its columns."""
    kept = (
        components(docs, alike)
        .where("representative")
        .groupBy("doc_id", "text_key")
        .agg(F.count("*").alias("rows"))
        .alias("kept")
    )
    # The documents' own columns stay in a struct, so none clashes with those added here.
    boxed = docs.select(F.struct("*").alias("doc")).alias("all")
    same = F.col("doc.doc_id").eqNullSafe(F.col("kept.doc_id")) & (_text_key("doc.text") == F.col("kept.text_key"))
    found = materialize(boxed.join(kept, same).select("doc", "kept.*"), "one-of-each")
    number = F.row_number().over(W.partitionBy("doc_id", "text_key").orderBy(F.lit(1)))
    repeated = found.where("rows > 1").withColumn("number", number).where("number = 1")
    return found.where("rows = 1").select("doc.*").unionByName(repeated.select("doc.*"))
