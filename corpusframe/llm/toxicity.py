"""Toxic words in context: a linear-chain conditional random field over words.

The field has two states per word, clean and toxic.  Labels exist for documents
only, so training first finds the few words or word beginnings that explain the
toxic documents (one after another, each by the documents still unexplained) and
labels their occurrences there.  The field then learns weights of words, of word
beginnings and of neighbouring states.  A document scores its most toxic word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusframe.llm.words import ALPHANUMERIC, Words, mix, slices, split_words
from corpusframe.sources.tables import read_table

#: Labelled documents of each class to learn from, and the bytes of text they may hold together.
LEARNED_DOCUMENTS, LEARNED_BYTES = 600, 4_000_000
#: Documents with this score or more count as toxic.
TOXIC_SCORE = 0.3

_BITS = 18
_BEGINNINGS = (4, 5)
_EPOCHS, _RATE, _DECAY = 40, 0.3, 1e-6


class Field(NamedTuple):
    """Feature weights and the scores of neighbouring states."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray


def _features(words: Words) -> np.ndarray:
    """Hashed features of every word: itself and its first bytes."""
    rows = [words.hashes]
    sizes, start = words.end - words.start, words.start
    begun = np.zeros(len(start), dtype=np.uint64)
    for i in range(max(_BEGINNINGS)):
        there = np.flatnonzero(sizes > i)
        begun[there] |= words.data[start[there] + i].astype(np.uint64) << np.uint64(8 * i)
        if i + 1 in _BEGINNINGS:
            rows.append(mix(begun + np.uint64((i + 1) << 56)))
    return (np.stack(rows) >> np.uint64(64 - _BITS)).astype(np.int64)


def _messages(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """What the words before each word say about its state, as a log ratio.

    All words are updated together until nothing changes.  A chain forgets its
    past geometrically, so this takes few steps even for very long texts.
    """
    out = np.zeros(len(scores))
    todo = np.flatnonzero(~first)
    while len(todo):
        before = (out + scores)[todo - 1]
        new = np.logaddexp(moves[0, 1], before + moves[1, 1]) - np.logaddexp(moves[0, 0], before + moves[1, 0])
        moved = np.abs(new - out[todo]) > 1e-6
        out[todo] = new
        after = todo[moved] + 1
        after = after[after < len(scores)]
        todo = after[~first[after]]
    return out


def _marginals(field: Field, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Scores, forward and backward messages, and the probability that each word is toxic."""
    scores = field.bias + field.weights[features].sum(axis=0)
    ahead = _messages(scores, first, field.moves)
    last = np.append(first[1:], True)
    behind = _messages(scores[::-1], last[::-1], field.moves.T)[::-1]
    return scores, ahead, behind, 1 / (1 + np.exp(-np.clip(scores + ahead + behind, -500, 500)))


def _first_words(words: Words) -> np.ndarray:
    first = np.zeros(len(words.start) + 1, dtype=bool)
    first[words.first] = True
    return first[:-1]


def _telling_features(features: np.ndarray, docs: np.ndarray, toxic: np.ndarray) -> set[int]:
    """Features that explain the toxic documents and hardly occur in clean ones."""
    pairs = np.unique(np.concatenate([docs << _BITS | f for f in features]))
    pairs = np.stack([pairs & ((1 << _BITS) - 1), pairs >> _BITS])
    size, marked = 1 << _BITS, toxic[pairs[1]]
    # One more clean document than seen, so that a rare feature proves nothing.
    clean = (np.bincount(pairs[0][~marked], minlength=size) + 1) / max(1, (~toxic).sum())
    pairs, found = pairs[:, marked], set()
    while pairs.shape[1]:
        held = np.bincount(pairs[0], minlength=size)
        gain = np.where((held >= 2) & (held / max(1, toxic.sum()) > 5 * clean), held, 0)
        best = int(gain.argmax())
        if not gain[best]:
            break
        found.add(best)
        pairs = pairs[:, ~np.isin(pairs[1], pairs[1][pairs[0] == best])]
    return found


def fit_field(texts: list[str], toxic: list[bool]) -> Field:
    """Learn from whole documents and their labels; without toxic ones, no word is toxic."""
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    weights, bias, moves = np.zeros(1 << _BITS), -6.0, np.zeros((2, 2))
    if not len(words.start) or not any(toxic):
        return Field(weights, bias, moves)
    features, first = _features(words), _first_words(words)
    docs, toxic = np.repeat(np.arange(len(texts)), np.diff(words.first)), np.array(toxic)
    telling = list(_telling_features(features, docs, toxic))
    state = (np.isin(features, telling).any(axis=0) & toxic[docs]).astype(float)
    inner, speed = np.flatnonzero(~first), np.full(1 << _BITS, 1e-8)
    state_moves = np.array([[np.mean((state[inner - 1] == a) & (state[inner] == b)) for b in (0, 1)] for a in (0, 1)])
    for _ in range(_EPOCHS):
        scores, ahead, behind, chance = _marginals(Field(weights, bias, moves), features, first)
        wrong = state - chance
        step = sum(np.bincount(f, wrong, 1 << _BITS) for f in features) - _DECAY * len(state) * weights
        speed += step ** 2
        weights = weights + _RATE * step / np.sqrt(speed)
        bias += _RATE * float(np.clip(wrong.mean() / max(state.mean(), 1e-9), -1, 1))
        left, right = (scores + ahead)[inner - 1], (scores + behind)[inner]
        joint = np.exp([[np.clip(moves[a, b] + a * left + b * right, -500, 500) for b in (0, 1)] for a in (0, 1)])
        moves = moves + _RATE * (state_moves - (joint / joint.sum(axis=(0, 1))).mean(axis=2))
    return Field(weights, bias, moves)


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Field:
    """Fit a field on labelled documents, at most ``LEARNED_DOCUMENTS`` of each class.

    Takes ``doc_id, text`` and ``doc_id, toxic``; rows without a label or id are left out.
    """
    chosen, left = {}, LEARNED_BYTES
    for toxic in (1, 0):
        order = F.xxhash64("doc_id"), F.col("doc_id")
        rated = labels.filter(F.col("toxic") == toxic).select("doc_id").dropna().distinct().orderBy(*order)
        ids = [r["doc_id"] for r in rated.limit(LEARNED_DOCUMENTS).collect()]
        found = docs.filter(F.col("doc_id").isin(ids)).select("doc_id", F.octet_length("text").alias("n"), *order[:1])
        budget = left // (toxic + 1)
        for row in sorted(found.dropna().collect(), key=lambda r: (r[2], r[0])):
            if row["n"] <= budget:
                budget -= row["n"]
                left -= row["n"]
                chosen[row["doc_id"]] = toxic == 1
    rows = docs.filter(F.col("doc_id").isin(list(chosen))).select("doc_id", "text").dropna().collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return fit_field([r["text"] for r in rows], [chosen[r["doc_id"]] for r in rows])


def score_toxicity(docs: DataFrame, field: Field, text_col: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans`` to every row.

    Spans are byte offsets ``from, to`` in the UTF-8 text of words more likely
    toxic than not.  Texts without words, null ones included, score 0.  Columns
    of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(field))  # 2 MB, whatever the corpus
    others = [c for c in docs.columns if c not in (text_col, "toxicity", "toxic_spans")]
    spans = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = Field(*shared.value)
        for batch in batches:
            for begin, texts in slices(batch.column(0)):
                words = split_words(texts, ALPHANUMERIC)
                top, found = np.zeros(len(texts)), [[] for _ in range(len(texts))]
                if len(words.start):
                    chance = _marginals(learned, _features(words), _first_words(words))[3]
                    filled = np.flatnonzero(np.diff(words.first))
                    top[filled] = np.maximum.reduceat(chance, words.first[filled])
                    offsets = np.cumsum([0, *(len(t.as_buffer()) for t in texts)])
                    for i in np.flatnonzero(chance > 0.5):
                        row = int(np.searchsorted(words.first, i, side="right")) - 1
                        found[row].append({"from": int(words.start[i] - offsets[row]), "to": int(words.end[i] - offsets[row])})
                yield pa.RecordBatch.from_arrays(
                    [c.slice(begin, len(texts)) for c in batch.columns] + [pa.array(top), pa.array(found, spans)],
                    [*batch.schema.names, "score", "spans"])

    chosen = docs.select(F.col(text_col).alias("text"), *(F.col(f"`{c}`").alias(f"kept{i}") for i, c in enumerate(others)))
    schema = ", ".join([*(f"{n} {t}" for n, t in chosen.dtypes), "score double", "spans array<struct<from:long,to:long>>"])
    names = {text_col: "text"} | {c: f"kept{i}" for i, c in enumerate(others)}
    return chosen.mapInArrow(run, schema).select(
        *(F.col(names[c]).alias(c) for c in docs.columns if c in names), F.col("score").alias("toxicity"),
        F.col("spans").alias("toxic_spans"))


def held_out(id_col: str = "doc_id"):
    """Whether a row is kept from learning: one in four, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every one of the ``documents``, learned from ``labels`` outside the held-out quarter."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    field = learn_toxicity(docs, labels.filter(~held_out()))
    scored = score_toxicity(docs.select("doc_id", "text"), field)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"))
