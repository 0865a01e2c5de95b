"""Hard negatives for training embedding models: near vectors of another label.

Every vector is turned by one random rotation and written as a few one-bit codes:
the signs of its components, then the signs of what is left, and so on.  Each code
is stored with its alignment, the mean size of what it stands for.  Against an
anchor, popcounts of codes and anchor bits estimate the inner product, and by
Cauchy-Schwarz the unexplained rest bounds the error for certain.  Only vectors
whose interval can reach the answer get their exact integer score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corpusframe.session import scratch_dir

#: One-bit codes of each vector.
CODES = 4
#: Bits to which the components of an anchor are rounded for the estimate.
ANCHOR_BITS = 6
#: Anchors searched in one pass over all vectors; bounds what the driver holds and broadcasts.
ANCHORS_AT_ONCE = 10_000
#: Estimates held at once in a task.
_PAIRS = 1 << 21


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _packed(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as 64-bit words."""
    padded = np.pad(flags, ((0, 0), (0, -flags.shape[1] % 64)))
    return np.packbits(padded, axis=1).view(np.uint64)


class Slots(NamedTuple):
    """What is searched: per slot an anchor and the range, in hundredths, that a score must be in."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Anchors:
    """Anchor vectors, prepared for estimates against one-bit codes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        turned = vectors @ _rotation(vectors.shape[1])
        self.least = turned.min(axis=1)
        self.step = np.maximum(turned.max(axis=1) - self.least, 1e-9) / ((1 << ANCHOR_BITS) - 1)
        steps = np.rint((turned - self.least[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = [_packed((steps >> b) & 1 == 1) for b in range(ANCHOR_BITS)]
        rounded = self.least[:, None] + steps * self.step[:, None]
        self.sums, self.rounding = rounded.sum(axis=1), np.abs(turned - rounded).sum(axis=1)
        self.norms = np.linalg.norm(turned, axis=1)

    def intervals(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products (vectors by anchors) and how far off they can be."""
        rest = vectors @ _rotation(vectors.shape[1])
        guess = np.zeros((len(vectors), len(self.ids)))
        alignments = np.zeros(len(vectors))
        for _ in range(CODES):
            signs = rest >= 0
            alignment = np.abs(rest).mean(axis=1)
            code = _packed(signs)
            inside = np.zeros(guess.shape, dtype=np.int32)
            for b, plane in enumerate(self.planes):
                for word in range(code.shape[1]):
                    inside += np.bitwise_count(code[:, None, word] & plane[None, :, word]).astype(np.int32) << b
            positive = signs.sum(axis=1)[:, None] * self.least + inside * self.step
            guess += alignment[:, None] * (2 * positive - self.sums)
            rest -= np.where(signs, 1.0, -1.0) * alignment[:, None]
            alignments += alignment
        off = np.linalg.norm(rest, axis=1)[:, None] * self.norms + alignments[:, None] * self.rounding
        return guess, off * (1 + 1e-9) + 1e-6


def _first(slots: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` best rows of every slot: largest score, then smallest id."""
    order = np.lexsort((ids, -scores, slots))
    ordered = slots[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < count]


def _search(anchors: Anchors, slots: Slots, count: int, same_label: bool) -> Callable:
    def survivors(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        guess, off = anchors.intervals(vectors)
        fits = ((labels[:, None] == anchors.labels) == same_label) & (ids[:, None] != anchors.ids)
        least = np.where(fits, guess - off, -np.inf)[:, slots.anchor]
        most = np.where(fits, guess + off, -np.inf)[:, slots.anchor]
        if len(ids) >= count:
            certain = np.where((100 * least >= slots.low) & (100 * most <= slots.high), least, -np.inf)
            floor = np.maximum(floor, np.partition(certain, len(ids) - count, axis=0)[len(ids) - count])
        return np.nonzero((most >= floor) & (most > -np.inf) & (100 * most >= slots.low) & (100 * least <= slots.high))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, dtype=np.int64)] * 3  # slot, id, score
        floor = np.full(len(slots.anchor), -np.inf)
        rows = max(1, _PAIRS // max(1, len(slots.anchor)))
        for batch in batches:
            all_ids, all_labels = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            all_vectors = np.asarray(batch.column(2).flatten()).reshape(len(all_ids), -1)
            for begin in range(0, len(all_ids), rows):
                ids, labels, vectors = (a[begin:begin + rows] for a in (all_ids, all_labels, all_vectors))
                row, slot = survivors(ids, labels, vectors.astype(np.float64), floor)
                score = np.concatenate([np.zeros(0, dtype=np.int64)] + [
                    np.einsum("ij,ij->i", vectors[row[i:i + _PAIRS // 64]], anchors.vectors[slots.anchor[slot[i:i + _PAIRS // 64]]])
                    for i in range(0, len(row), _PAIRS // 64)])
                inside = (100 * score >= slots.low[slot]) & (100 * score <= slots.high[slot])
                best = [np.concatenate(pair) for pair in zip(best, (slot[inside], ids[row[inside]], score[inside]))]
                kept = _first(*best, count)
                best = [column[kept] for column in best]
                full = np.flatnonzero(np.bincount(best[0], minlength=len(floor)) == count)
                floor[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best], ["slot", "id", "score"])

    return run


def _found(rows: DataFrame, anchors: Anchors, slots: Slots, count: int, same_label: bool) -> DataFrame:
    """``slot, id, score, rank`` of the best rows of every slot, over all tasks."""
    # Plain arrays: executors need not be able to import this package.
    shared = rows.sparkSession.sparkContext.broadcast(((anchors.ids, anchors.labels, anchors.vectors), tuple(slots)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search(Anchors(*shared.value[0]), Slots(*shared.value[1]), count, same_label)(batches)

    parts = rows.mapInArrow(run, "slot long, id long, score long")
    best = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return parts.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)


def usable_vectors(rows: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id, label, vector`` with whole components; rows that lack a label, a component or a finite value are left out."""
    vector = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = rows.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    return known.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector"))


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
    scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
    anchors_at_once: int = ANCHORS_AT_ONCE,
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels.

    Components become ``floor(scale * x)``, and a score is the inner product of
    two such vectors; ties go to the smaller id.  A negative's score must be from
    ``low`` to ``high`` percent of the positive's.  Columns: ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.

    Every anchor meets every row.  Anchors are taken in blocks of about
    ``anchors_at_once``; each block is broadcast, and two passes over the rows
    return only the best of each task.  Rows with a null id, label or vector, or
    with a null or infinite component, take no part, nor do rows whose vector is
    not as long as most anchors'.  Of anchors that share an id one is used; other
    rows that share an id each count, but none is a partner of its own id.
    """
    spark = rows.sparkSession
    usable = usable_vectors(rows, id_col, label_col, vector_col, scale)
    chosen = usable_vectors(rows.filter(is_anchor), id_col, label_col, vector_col, scale)
    lengths = chosen.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    out = scratch_dir(spark, "hard_negatives")
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if lengths is None:
        return spark.createDataFrame([], columns)
    usable = usable.filter(F.size("vector") == lengths["n"])
    blocks = -(-lengths["count"] // anchors_at_once)
    for block in range(blocks):
        mine = chosen.filter((F.size("vector") == lengths["n"]) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block))
        mine = mine.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).orderBy("id").toArrow()
        if not len(mine):
            continue
        row = mine["row"].combine_chunks()
        anchors = Anchors(np.asarray(mine["id"]), np.asarray(row.field("label")),
                          np.asarray(row.field("vector").flatten()).reshape(len(row), -1))
        everything = np.full(len(row), np.inf)
        near = _found(usable, anchors, Slots(np.arange(len(row)), -everything, everything), positives, True).toArrow()
        anchor, positive, score = (np.asarray(near[name]) for name in ("slot", "id", "score"))
        slots = Slots(anchor, (low * score).astype(float), (high * score).astype(float))
        pairs = spark.createDataFrame(pa.table({"slot": np.arange(len(anchor)), "anchor_id": anchors.ids[anchor],
                                                "positive_id": positive, "positive_score": score}))
        far = _found(usable, anchors, slots, negatives, False)
        far.join(F.broadcast(pairs), "slot").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(out)
    return spark.read.schema(columns).parquet(out)
