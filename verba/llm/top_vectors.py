"""Exact top-k inner products by MaxScore over inverted lists.

A vector is seen as a document whose terms are its dimensions, split by sign: a
query's component adds to the score only where the candidate's has the same sign,
and takes away elsewhere. In a shard of vectors every term has a bound, the query's
component times the largest of that sign there. The query's terms with the lowest
bounds, which together can't reach the score of the k-th best so far, are
non-essential: a candidate in none of the other terms' lists can be left out. The
rest are scored term by term, the largest bounds first, and dropped once they can't
catch up. Shards report their k best, which are then merged.

A task holds a block of queries and reads its share of the candidates past them, shard
after shard; the best found so far raise the score that later shards must reach. Vectors that are null, or
hold nulls or values that aren't finite, take no part; neither do null ids.
Components beyond a vector's end count as 0. Repeated ids are separate candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Vectors of a shard, queries of a block, and candidates that a task reads.
SHARD = 4096
QUERIES = 2048
CANDIDATES = 262_144


def quantized(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, terms``: each component as the whole number at or below ``scale`` times it."""
    fit = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(float("inf")))
    )
    terms = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(fit, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), terms.alias("terms")
    )


def best_of_shard(
    query: np.ndarray,
    own_id: int,
    ids: np.ndarray,
    shard: np.ndarray,
    high: np.ndarray,
    low: np.ndarray,
    k: int,
    reached: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Places in the shard and scores of the query's k best candidates, ties to the smaller id.

    ``shard`` holds a row for each dimension; ``high`` and ``low`` are each dimension's extremes, 0 included.
    ``reached`` is the score of the k-th best so far; candidates below it may be left out.
    """
    bounds = np.where(query > 0, query * high, query * low)
    order = np.argsort(-bounds, kind="stable")
    rest = np.concatenate([np.cumsum(bounds[order][::-1])[::-1], [0]])
    others = ids != own_id
    # The candidates strongest in the query's first term give a first k-th score.
    strong = shard[order[0]] * np.sign(query[order[0]])
    seeds = np.flatnonzero(others)
    if len(seeds) > 4 * k:
        seeds = seeds[np.argpartition(-strong[seeds], 4 * k)[: 4 * k]]
    seed_scores = query @ shard[:, seeds]
    least = max(reached, np.sort(seed_scores)[-k] if len(seeds) >= k else -np.inf)
    # Essential terms: without any of them, a candidate stays below the k-th score.
    essential = int(np.argmax(rest < least)) if (rest < least).any() else len(order)
    listed = np.zeros(len(ids), bool)
    for term in order[:essential]:
        listed |= shard[term] * query[term] > 0
        if listed.all():
            break
    if essential == len(order):
        listed[:] = True
    found = np.flatnonzero(listed & others)
    scores = np.zeros(len(found), np.int64)
    step = 8
    for at in range(0, len(order), step):
        terms = order[at : at + step]
        scores += query[terms] @ shard[np.ix_(terms, found)]
        competitive = scores + rest[min(at + step, len(order))] >= least
        found, scores = found[competitive], scores[competitive]
    best = np.lexsort((ids[found], -scores))[:k]
    return found[best], scores[best]


def nearest(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The k best candidates of each query: ``query_id, rank, vec_id, score``.

    Queries are the vectors whose id is divisible by ``every``; candidates are all
    others. Ties go to the smaller id.
    """
    terms = quantized(vectors)
    rows = terms.count()
    blocks = rows // every // QUERIES + 1
    cores = terms.sparkSession.sparkContext.defaultParallelism
    parts = max(rows // CANDIDATES + 1, min(2 * cores, rows // SHARD + 1))

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "terms"), F.lit(count)).cast("int")

    def every_one(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    queries = terms.where(F.col("vec_id") % every == 0).withColumn("block", dealt(blocks)).withColumn("part", every_one(parts))
    candidates = terms.withColumn("part", dealt(parts)).withColumn("block", every_one(blocks))
    met = (
        queries.withColumn("candidate", F.lit(False))
        .unionByName(candidates.withColumn("candidate", F.lit(True)))
        .repartition(parts * blocks, "block", "part")
        .sortWithinPartitions("block", "part", "candidate")
    )

    def matrix(lists: pa.ListArray, width: int) -> np.ndarray:
        sizes = np.diff(lists.offsets.to_numpy())
        out = np.zeros((len(lists), max(width, sizes.max(initial=1))), np.int64)
        out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
        return out

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries, shards in _meetings(batches):
            ids, own = queries["vec_id"].to_numpy(), matrix(queries["terms"], 0)
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)
            for shard in shards:
                others, terms = shard["vec_id"].to_numpy(), matrix(shard["terms"], own.shape[1])
                own = np.pad(own, ((0, 0), (0, terms.shape[1] - own.shape[1])))
                terms = np.ascontiguousarray(terms.T)
                high, low = np.maximum(terms.max(axis=1), 0), np.minimum(terms.min(axis=1), 0)
                for q, (best, scores) in enumerate(found):
                    reached = scores[-1] if len(scores) == k else -np.inf
                    places, new = best_of_shard(own[q], ids[q], others, terms, high, low, k, reached)
                    best, scores = np.append(best, others[places]), np.append(scores, new)
                    kept = np.lexsort((best, -scores))[:k]
                    found[q] = best[kept], scores[kept]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(ids, [len(best) for best, _ in found])),
                    pa.array(np.concatenate([best for best, _ in found])),
                    pa.array(np.concatenate([scores for _, scores in found])),
                ],
                ["query_id", "vec_id", "score"],
            )

    found = met.mapInArrow(search, "query_id long, vec_id long, score long")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Iterator[pa.RecordBatch]]]:
    """Each block of queries with the shards of candidates that follow it in a task's sorted rows."""

    def runs() -> Iterator[tuple[tuple[int, int, bool], pa.RecordBatch]]:
        for batch in batches:
            keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(int) for c in ("block", "part", "candidate")])
            edges = [0, *(np.flatnonzero(np.diff(keys).any(axis=0)) + 1), batch.num_rows]
            for a, b in zip(edges[:-1], edges[1:]):
                for at in range(a, b, SHARD):
                    yield tuple(keys[:, a]), batch.slice(at, min(SHARD, b - at))

    def joined(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        return pa.Table.from_batches(rows).combine_chunks().to_batches()[0]

    def shards(group: Iterator[tuple[tuple, pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for _, rows in group:
            held.append(rows)
            if sum(part.num_rows for part in held) >= SHARD:
                yield joined(held)
                held = []
        if held:
            yield joined(held)

    queries, owner = None, None
    for (block, part, candidate), group in groupby(runs(), key=lambda run: run[0]):
        if not candidate:
            queries, owner = joined([rows for _, rows in group]), (block, part)
        elif owner == (block, part):
            yield queries, shards(group)
