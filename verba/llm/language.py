"""Language of each word, and so of each text, by a linear-chain conditional random field.

A word speaks for a language by its beginnings and endings, its letter sequences and
itself (the lexicon); how likely the language changes between two words is learned
too. Forward-backward gives every word its probability for each language given the
whole text, so a short or shared word takes the language around it. A text's
language is the one with the most words.

The field is fitted on a bounded sample of labelled texts. They are cut into short
runs and glued to runs of other languages, so it also learns what a switch looks
like. Texts that are null or have no letter are ``und``, with a score of 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from verba.llm.batches import text_slices
from verba.llm.expressions import BLANKS, split_words, whole_text

UNKNOWN = "und"

#: Texts of each language, and words in a row of each text, that the fit may use.
SAMPLE_TEXTS = 400
SAMPLE_WORDS = 120
FEATURE_BITS = 18
#: Words that the chain passes in one stretch.
STRETCH = 128


@dataclass
class Field:
    """``weights``: a row of language scores per hashed feature; ``moves``: scores of language pairs."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of the words, and the place in ``words`` of the word each belongs to.

    Letter sequences are taken from the UTF-8 bytes of the lower-cased words.
    """
    words = pc.utf8_lower(words.cast(pa.string()))
    lengths = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = pc.binary_join(pa.array([words.to_pylist()], pa.list_(pa.string())), "")[0].as_py() if len(words) else ""
    data = np.frombuffer(joined.encode() + bytes(3), np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    left = lengths[owner] - place
    kinds, owners = [pd.util.hash_array(words.to_numpy(zero_copy_only=False)).astype(np.uint64)], [np.arange(len(words))]
    sequence = np.zeros(len(owner), np.uint64)
    for n in (1, 2, 3, 4):
        sequence = sequence * np.uint64(256) + data[n - 1 : n - 1 + len(owner)]
        for kind, chosen in ((3 * n, left >= n), (3 * n + 1, (place == 0) & (left >= n)), (3 * n + 2, left == n)):
            kinds.append((sequence[chosen] + (np.uint64(kind) << np.uint64(40))) * np.uint64(0x9E3779B97F4A7C15))
            owners.append(owner[chosen])
    return (np.concatenate(kinds) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(owners)


def _scores(weights: np.ndarray, features: np.ndarray, owners: np.ndarray, words: int) -> np.ndarray:
    """Each word's score for every language: the sum of its features' weights over the root of their number."""
    sums = [np.bincount(owners, weights[features, k], words) for k in range(weights.shape[1])]
    return np.stack(sums, axis=1) / np.sqrt(np.maximum(np.bincount(owners, minlength=words), 1))[:, None]


def _normal(x: np.ndarray) -> np.ndarray:
    axes = tuple(range(1, x.ndim))
    return x / x.sum(axis=axes, keepdims=True)


def forward_backward(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability for every language, for texts that follow one another in ``scores``.

    The second result is how likely each language makes the words after that word, up to a factor.

    Texts are cut into stretches of ``STRETCH`` words that advance together. What a
    stretch does to the state before it is one small matrix; a pass over those
    matrices gives every stretch its state at both ends, as if the text were whole.
    """
    count = scores.shape[1]
    out = np.exp(scores - scores.max(axis=1, keepdims=True)) if len(scores) else scores
    change = np.exp(moves - moves.max())
    pieces = -(-lengths // STRETCH)
    text = np.repeat(np.arange(len(lengths)), pieces)
    number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    sizes = np.minimum(STRETCH, lengths[text] - number * STRETCH)
    order = np.argsort(-sizes, kind="stable")
    begins = (np.cumsum(sizes) - sizes)[order]
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")

    through = np.broadcast_to(np.eye(count), (len(text), count, count)).copy()
    for t, n in enumerate(active):
        step = through[:n] @ change if t else through[:n]
        through[:n] = _normal(step * out[begins[:n] + t][:, None, :])
    by_place = np.empty_like(through)
    by_place[order] = through
    entry, leave = np.ones((len(text), count)), np.ones((len(text), count))
    turns = [np.flatnonzero(number == k) for k in range(1, pieces.max(initial=0))]
    for at in turns:
        entry[at] = _normal((entry[at - 1][:, None, :] @ by_place[at - 1])[:, 0] @ change)
    for at in reversed(turns):
        leave[at - 1] = _normal((by_place[at] @ leave[at][:, :, None])[:, :, 0] @ change.T)

    ahead, state, behind = np.empty_like(out), entry[order], leave[order]
    later = np.empty_like(out)
    for t, n in enumerate(active):
        at = begins[:n] + t
        state[:n] = _normal((state[:n] @ change if t else state[:n]) * out[at])
        ahead[at] = state[:n]
    for t in range(len(active) - 1, -1, -1):
        at = begins[: active[t]] + t
        later[at] = behind[: active[t]]
        ahead[at] *= later[at]
        behind[: active[t]] = _normal((behind[: active[t]] * out[at]) @ change.T)
    return ahead / ahead.sum(axis=1, keepdims=True), later


def move_chances(
    scores: np.ndarray, likely: np.ndarray, later: np.ndarray, moves: np.ndarray, at: np.ndarray
) -> np.ndarray:
    """The probability of each two languages for each word ``at`` and the next one."""
    follows = np.exp(scores[at + 1] - scores[at + 1].max(axis=1, keepdims=True)) * later[at + 1]
    onwards = np.exp(moves - moves.max()) * follows[:, None, :]
    return likely[at][:, :, None] * onwards / onwards.sum(axis=2, keepdims=True)


def fit_runs(runs: list[tuple[list[str], int]], languages: list[str], rounds: int = 6, seed: int = 5) -> Field:
    """Fits the field on runs of words of one language each, glued into mixed texts of two runs."""
    random = np.random.default_rng(seed)
    count = len(languages)
    vocabulary = {word: i for i, word in enumerate(dict.fromkeys(w for words, _ in runs for w in words))}
    features, owners = word_features(pa.array(list(vocabulary)))
    features = features[np.argsort(owners, kind="stable")]
    sizes = np.bincount(owners, minlength=len(vocabulary))
    starts = np.cumsum(sizes) - sizes
    coded = [np.array([vocabulary[w] for w in words]) for words, _ in runs]
    labels = np.array([label for _, label in runs])
    weights, moves = np.zeros((1 << FEATURE_BITS, count)), np.zeros((count, count))
    spread_w, spread_m = np.full_like(weights, 1e-3), np.full_like(moves, 1e-3)
    for _ in range(rounds):
        for part in np.array_split(random.permutation(len(runs)), max(1, len(runs) // 200)):
            # Neighbours in random order make one text, often of two languages.
            words = np.concatenate([coded[i] for i in part])
            truth = np.repeat(labels[part], [len(coded[i]) for i in part])
            ends = np.cumsum([len(coded[i]) for i in part])
            lengths = np.diff(np.concatenate([[0], ends[1::2], ends[-1:] if len(part) % 2 else []])).astype(int)
            seen, own = np.unique(words, return_inverse=True)
            skip = np.repeat(starts[seen] - np.concatenate([[0], np.cumsum(sizes[seen])[:-1]]), sizes[seen])
            rows = features[skip + np.arange(len(skip))]
            owner = np.repeat(np.arange(len(seen)), sizes[seen])
            scores = _scores(weights, rows, owner, len(seen))[own]
            likely, later = forward_backward(scores, lengths, moves)
            error = np.eye(count)[truth] - likely
            per_word = np.stack([np.bincount(own, error[:, k], len(seen)) for k in range(count)], axis=1)
            slope = (per_word / np.sqrt(sizes[seen])[:, None])[owner]
            used, place = np.unique(rows, return_inverse=True)
            grad = np.stack([np.bincount(place, slope[:, k], len(used)) for k in range(count)], axis=1)
            inner = np.ones(len(words), bool)
            inner[np.cumsum(lengths) - 1] = False
            a = np.flatnonzero(inner)
            # Expected moves against the true ones.
            move_grad = -move_chances(scores, likely, later, moves, a).sum(axis=0)
            np.add.at(move_grad, (truth[a], truth[a + 1]), 1)
            spread_w[used] += grad**2
            spread_m += move_grad**2
            weights[used] += 0.3 * grad / np.sqrt(spread_w[used])
            moves += 0.1 * move_grad / np.sqrt(spread_m)
    return Field(languages, weights, moves)


def fit(docs: DataFrame, learns: Column, texts: int = SAMPLE_TEXTS, words: int = SAMPLE_WORDS) -> Field:
    """Fits the field on at most ``texts`` labelled texts of each language where ``learns`` holds.

    Of each text it takes ``words`` words in a row from a random place.
    """
    all_words = F.col("words")
    at = F.pmod(F.xxhash64("text"), F.greatest(F.size(all_words) - words, F.lit(1))).cast("int") + 1
    chosen = (
        docs.where(learns & F.col("lang").isNotNull() & F.regexp_like(whole_text(), F.lit(r"\p{L}")))
        .select("lang", "text", "doc_id", split_words(whole_text()).alias("words"))
        .select("lang", F.slice(all_words, at, F.lit(words)).alias("words"), F.xxhash64("text", "doc_id").alias("_draw"))
        .withColumn("_row", F.row_number().over(W.partitionBy("lang").orderBy("_draw", "words")))
        .where(F.col("_row") <= texts)
        .select("lang", "words")
        .collect()
    )
    languages = sorted({row["lang"] for row in chosen})
    label = {language: k for k, language in enumerate(languages)}
    runs = [
        (row["words"][i : i + 20], label[row["lang"]])
        for row in sorted(chosen, key=lambda row: (row["lang"], row["words"]))
        for i in range(0, len(row["words"]), 20)
    ]
    return fit_runs(runs, languages) if runs else Field([UNKNOWN], np.zeros((1 << FEATURE_BITS, 1)), np.zeros((1, 1)))


def word_languages(field: Field, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probabilities for every language, and the number of words of each text."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = lists.flatten().dictionary_encode()
    features, owners = word_features(coded.dictionary)
    own = _scores(field.weights, features, owners, len(coded.dictionary))[coded.indices.to_numpy()]
    lengths = np.diff(lists.offsets.to_numpy())
    return forward_backward(own, lengths, field.moves)[0], lengths


def language_runs(docs: DataFrame, field: Field) -> DataFrame:
    """The stretches of one language in every text: ``doc_id, first_word, n_words, lang, score``.

    Words count from 0; the score is the mean probability of the stretch's words. Texts without
    words have no row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(shared.value.languages, object)
        for batch in text_slices(batches):
            likely, lengths = word_languages(shared.value, batch["text"])
            owner, best = np.repeat(np.arange(len(lengths)), lengths), likely.argmax(axis=1)
            begins = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(best, prepend=-1) != 0))
            sizes = np.diff(np.append(begins, len(owner)))
            total = np.add.reduceat(likely.max(axis=1), begins) if len(begins) else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(owner[begins])),
                    pa.array(begins - (np.cumsum(lengths) - lengths)[owner[begins]]),
                    pa.array(sizes),
                    pa.array(names[best[begins]], pa.string()),
                    pa.array(total / np.maximum(sizes, 1)),
                ],
                ["doc_id", "first_word", "n_words", "lang", "score"],
            )

    # Blanks alone would count as an empty word.
    trimmed = F.trim(whole_text(), F.lit(BLANKS))
    return docs.select(F.col("doc_id").cast("long"), trimmed.alias("text")).where("text != ''").mapInArrow(
        split, "doc_id long, first_word long, n_words long, lang string, score double"
    )


def identify(docs: DataFrame, field: Field) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document; the score is the mean of its words' probabilities."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array(model.languages, object)
        for batch in text_slices(batches):
            likely, lengths = word_languages(model, batch["text"])
            ends = np.cumsum(lengths)
            mean = np.add.reduceat(likely, ends - lengths) / lengths[:, None]
            known = pc.fill_null(batch["lettered"], False).to_numpy(zero_copy_only=False)
            best = mean.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(np.where(known, names[best], UNKNOWN), pa.string()),
                    pa.array(np.where(known, mean[np.arange(len(best)), best], 0.0).clip(0, 1)),
                ],
                ["doc_id", "lang_pred", "score"],
            )

    lettered = F.regexp_like(whole_text(), F.lit(r"\p{L}"))
    return docs.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )
