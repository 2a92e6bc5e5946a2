"""Byte-pair encoding of whole texts, long ones by tree concatenation.

A long text is cut into pieces that tasks encode in parallel. Neighbours are then
joined in pairs, and the joins again, up to the whole text. At each join a window
around the cut is encoded anew and grows until its tokens meet both sides: they
share a token border with the left side that was already settled there, and one
with the right side beyond the cut. From such a border on, the encoder sees the
same text and so makes the same tokens as for the whole.

A null text is an empty one, without tokens. Repeated rows give equal rows.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verba.llm.expressions import whole_text

VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}

#: How the vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of a piece, and how far a window first reaches to either side of a cut.
PIECE = 200_000
REACH = 64


@lru_cache(maxsize=2)
def encoder(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def encode(bpe: tiktoken.Encoding, text: str) -> np.ndarray:
    return np.asarray(bpe.encode_to_numpy(text, allowed_special="all"), np.uint32)


def _borders(bpe: tiktoken.Encoding, ids: np.ndarray) -> np.ndarray:
    """Byte places between the tokens, from 0 to the length of the text."""
    sizes = [len(token) for token in bpe.decode_tokens_bytes(ids.tolist())]
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _clean_start(data: bytes, at: int) -> int:
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at += 1
    return at


def concatenate(bpe: tiktoken.Encoding, left: bytes, right: bytes, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The tokens of ``left + right`` from those of both sides.

    A window from ``start`` in the left side to ``end`` in the right one is encoded
    until it agrees with both for at least ``reach`` bytes at either end.
    """
    if not len(left) or not len(right):
        return np.concatenate([a, b])
    reach = REACH
    while 2 * reach < max(len(left), len(right)):
        tail_at = max(0, len(a) - reach)
        head_to = min(len(b), reach)
        tail, head = _borders(bpe, a[tail_at:]), _borders(bpe, b[:head_to])
        window = left[len(left) - tail[-1] :] + right[: head[-1]]
        start = _clean_start(window, 0)
        try:
            text = window[start:].decode()
        except UnicodeDecodeError as error:
            text = window[start : start + error.start].decode()
        ids = encode(bpe, text)
        own = _borders(bpe, ids) + start
        match = _agreement(own, ids, tail, a[tail_at:], head + tail[-1], b[:head_to], tail[-1])
        if match is not None:
            i, first, last, j = match
            return np.concatenate([a[: tail_at + i], ids[first:last], b[j:]])
        reach *= 2
    return encode(bpe, (left + right).decode())


def _agreement(
    own: np.ndarray, ids: np.ndarray, tail: np.ndarray, a: np.ndarray, head: np.ndarray, b: np.ndarray, cut: int
) -> tuple[int, int, int, int] | None:
    """Where the window's tokens take over from the left side's and hand over to the right's.

    Both need a run of eight equal tokens in a row, well away from the window's ends and the cut.
    """
    run = 8

    def equal_run(borders: np.ndarray, tokens: np.ndarray, low: float, high: float) -> tuple[int, int] | None:
        common, mine, theirs = np.intersect1d(own[:-1], borders[:-1], return_indices=True)
        good = (common >= low) & (common < high) & (ids[mine] == tokens[theirs])
        steps = (np.diff(mine) == 1) & (np.diff(theirs) == 1) & good[1:] & good[:-1]
        if len(steps) < run:
            return None
        streak = np.flatnonzero(np.convolve(steps, np.ones(run, int), "valid") == run)
        if not len(streak):
            return None
        middle = streak[len(streak) // 2] + run // 2
        return int(mine[middle]), int(theirs[middle])

    before = equal_run(tail, a, 0.1 * cut, 0.9 * cut)
    length = own[-1] - cut
    after = equal_run(head, b, cut + 0.1 * length, cut + 0.9 * length)
    if before is None or after is None:
        return None
    return before[1], before[0], after[0], after[1]


def encode_pieces(bpe: tiktoken.Encoding, pieces: list[bytes], ids: list[np.ndarray]) -> np.ndarray:
    """Joins neighbours in pairs until one sequence of tokens is left."""
    while len(ids) > 1:
        joined = range(0, len(ids) - 1, 2)
        odd = len(ids) % 2
        ids = [concatenate(bpe, pieces[k], pieces[k + 1], ids[k], ids[k + 1]) for k in joined] + ids[len(ids) - odd :]
        pieces = [pieces[k] + pieces[k + 1] for k in joined] + pieces[len(pieces) - odd :]
    return ids[0]


def _digest(bpe: tiktoken.Encoding, ids: np.ndarray) -> tuple[int, str, str]:
    decoded = bpe.decode_bytes(ids.tolist()).decode("utf-8", "replace").encode()
    return len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()


RESULT = "n_tokens long, ids_sha256 string, decoded_sha256 string, ids binary"


def _result(rows: list[tuple[int, str, str]], ids: list[np.ndarray], keep: bool) -> list[pa.Array]:
    columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.string()))]
    kept = [i.astype("<u4").tobytes() if keep else None for i in ids]
    return [*columns, pa.array(kept, pa.binary())]


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Each document's id, its number of tokens, and digests of them and of the text they decode to.

    With ``keep_ids``, ``ids`` holds the tokens as little-endian 32-bit integers. The
    folder of the vocabulary defaults to the environment's ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]

    def encode_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(folder)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [encode(bpe, text) for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *_result([_digest(bpe, i) for i in ids], ids, keep_ids)], names
                )

    def encode_piece(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(folder)
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                ids = encode(bpe, row["piece"][0].as_py())
                yield pa.RecordBatch.from_arrays([*row.columns, pa.array([ids.tobytes()], pa.binary())], [*row.schema.names, "ids"])

    def join(table: pa.Table) -> pa.Table:
        bpe = encoder(folder)
        table = table.sort_by("at")
        ids = encode_pieces(
            bpe,
            [piece.encode() for piece in table["piece"].to_pylist()],
            [np.frombuffer(i, np.uint32) for i in table["ids"].to_pylist()],
        )
        return pa.Table.from_arrays([table["doc_id"].slice(0, 1), *_result([_digest(bpe, ids)], [ids], keep_ids)], names)

    text = whole_text()
    rows = docs.select("doc_id", text.alias("text"))
    schema = f"doc_id long, {RESULT}"
    short = rows.where(F.length("text") <= PIECE).mapInArrow(encode_short, schema)
    cuts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / PIECE).cast("int"))
    pieces = (
        rows.where(F.length("text") > PIECE)
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("at", F.explode(cuts))
        .select("doc_id", "row", "at", F.expr(f"substring(text, at * {PIECE} + 1, {PIECE})").alias("piece"))
        .repartition("row", "at")
    )
    encoded = pieces.mapInArrow(encode_piece, "doc_id long, row long, at int, piece string, ids binary")
    return short.unionByName(encoded.groupBy("row").applyInArrow(join, schema))
