"""Short codes for vectors by product quantisation.

A vector's components become whole numbers and the vector is cut into equal parts; each
part is replaced by the number of the nearest entry in a codebook of its own. Codebooks
start from the vectors with the smallest ids and are moved to the mean of their parts in
a few rounds (k-means).

The nearest entry is found by Orchard's search. Every entry lists the others by distance
from it. Starting at any entry, its list is read until an entry nearer to the part is
found, whose list is read next. Entries already met are passed over. Past twice the
current distance no entry can be nearer, and the search ends.

Vectors that are null or hold nulls or values that aren't finite are dropped. Shorter
vectors count as ending in zeros. With fewer vectors than a codebook has entries, it has
that many; with none the result is empty. Repeated ids are separate vectors. Components
may be up to 500,000 in size. Further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verba.operators.materialize import materialize
from verba.operators.sizing import broadcast_if_small

SCALE, PARTS, ENTRIES, ROUNDS = 1024, 4, 256, 4
#: Vectors searched together, and how many entries of a list each looks at in one step.
BATCH, STEP = 2048, 16


def whole_parts(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors, and their whole components as ``[part, vector, component]``."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    valid = vectors.is_valid().to_numpy(zero_copy_only=False)
    lengths = np.where(valid, lengths, 0)
    owner = np.repeat(np.arange(len(vectors)), lengths)
    bad = np.bincount(owner[~np.isfinite(values)], minlength=len(vectors)) > 0
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.floor(SCALE * np.where(np.isfinite(values), values, 0))
    kept = np.flatnonzero(valid & ~bad)
    return kept, out[kept].reshape(len(kept), PARTS, width // PARTS).transpose(1, 0, 2)


class Codebook:
    """Entries of one part, with each entry's list of the others by distance."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        gaps = np.array([((entries - entry) ** 2).sum(axis=1) for entry in entries])
        self.near = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.near, axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each point's nearest entry, ties to the lower number."""
        n, k = len(points), len(self.entries)
        best = np.zeros(n, np.int64)
        distance = ((points - self.entries[0]) ** 2).sum(axis=1)
        met = np.zeros((n, k), bool)
        met[:, 0] = True
        place, live = np.zeros(n, np.int64), np.arange(n)
        while len(live):
            steps = place[live][:, None] + np.arange(STEP)
            inside = steps < k
            steps = np.minimum(steps, k - 1)
            listed = self.near[best[live][:, None], steps]
            inside &= self.gaps[best[live][:, None], steps] <= 4 * distance[live][:, None]
            row, column = np.nonzero(inside & ~met[live[:, None], listed])
            entry = listed[row, column]
            met[live[row], entry] = True
            reached = np.full(listed.shape, np.iinfo(np.int64).max)
            reached[row, column] = ((points[live[row]] - self.entries[entry]) ** 2).sum(axis=1)
            least = reached.min(axis=1)
            number = np.where(reached == least[:, None], listed, k).min(axis=1)
            nearer = (least < distance[live]) | ((least == distance[live]) & (number < best[live]))
            best[live[nearer]], distance[live[nearer]] = number[nearer], least[nearer]
            place[live] = np.where(nearer, 0, place[live] + STEP)
            live = live[nearer | inside[:, -1]]
        return best, distance


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH):
            yield batch.slice(at, BATCH)


def _moved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean of the parts nearest to it, rounded down."""
    shape = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Codebook(entries) for entries in books]
        totals, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in _batches(batches):
            _, parts = whole_parts(batch["embedding"], shape[0] * shape[2])
            for part, points in enumerate(parts):
                best, _ = known[part].nearest(points)
                np.add.at(totals[part], best, points)
                counts[part] += np.bincount(best, minlength=shape[1])
        used = np.flatnonzero(np.repeat(counts.ravel(), shape[2]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(totals.ravel()[used]), pa.array(np.repeat(counts.ravel(), shape[2])[used])],
            ["place", "total", "n"],
        )

    sums = vectors.select("embedding").mapInArrow(add, "place long, total long, n long")
    # As many rows as the codebooks have components, whatever the number of vectors.
    rows = sums.groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
    moved = books.ravel().copy()
    moved[rows["place"].to_numpy()] = rows["total"].to_numpy() // rows["n"].to_numpy()
    return moved.reshape(shape)


def codebooks(vectors: DataFrame) -> np.ndarray:
    """Entries as ``[part, entry, component]``, fitted on all usable vectors."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    first = vectors.where(usable).orderBy("vec_id", "embedding").limit(ENTRIES).select("embedding").toArrow()
    longest = vectors.where(usable).agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-longest // PARTS)) * PARTS
    _, books = whole_parts(first["embedding"].combine_chunks(), width)
    for _ in range(ROUNDS if books.shape[1] else 0):
        books = _moved(vectors, books)
    return books


def encode(vectors: DataFrame) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of every usable vector.

    ``error`` is the squared distance between the vector and what its code stands for;
    ``label_error`` adds up the errors of all vectors with the same label.
    """
    books = codebooks(vectors)
    width = books.shape[0] * books.shape[2]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Codebook(entries) for entries in books] if books.shape[1] else []
        for batch in _batches(batches):
            kept, parts = whole_parts(batch["embedding"], width)
            if not len(kept):
                continue
            found = [book.nearest(points) for book, points in zip(known, parts)]
            codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
            places = pa.array(kept)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(places),
                    batch["label"].take(places),
                    pa.array([row.tobytes().hex() for row in codes], pa.string()),
                    pa.array(sum(distance for _, distance in found)),
                ],
                ["vec_id", "label", "code", "error"],
            )

    slim = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    coded = materialize(slim.mapInArrow(code, "vec_id long, label long, code string, error long"), "vector-codes")
    errors = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(broadcast_if_small(errors), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
