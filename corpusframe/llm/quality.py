"""Choosing texts that resemble good ones, by importance resampling.

Two models of hashed words and word pairs are counted: one over documents rated
good, one over all.  The ratio of the chances that they give a text, per
feature, says how much it resembles the good ones.  Gumbel noise turns the
largest values into a random sample without replacement in which better texts
are likelier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusframe.llm.graph import stored
from corpusframe.llm.words import VISIBLE, slices, split_words, window_hashes
from corpusframe.sources.tables import read_table

#: Hash buckets of words and word pairs.
BUCKETS = 10_000
#: Share of the documents to keep.
KEPT_SHARE = 0.85
#: Good documents from which the model of good texts is counted, at most.
GOOD_DOCUMENTS = 50_000
#: How strongly the ratio counts against chance; 0 samples evenly.
SHARPNESS = 20.0


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every word and word pair."""
    words = split_words(texts, VISIBLE)
    rows, buckets = [], []
    for length, hashes in window_hashes(words, 2) if len(words.start) else ():
        row = np.repeat(np.arange(len(texts)), np.diff(words.first))[:len(hashes)]
        inside = np.arange(len(hashes)) + length <= words.first[row + 1]
        rows.append(row[inside])
        buckets.append((hashes[inside] % np.uint64(BUCKETS)).astype(np.int64))
    return (np.concatenate(rows), np.concatenate(buckets)) if rows else (np.zeros(0, int), np.zeros(0, int))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        good = np.asarray(batch.column(1)).astype(bool)
        for begin, texts in slices(batch.column(0)):
            rows, buckets = _features(texts)
            chosen = good[begin + rows]
            totals += np.stack([np.bincount(buckets, minlength=BUCKETS), np.bincount(buckets[chosen], minlength=BUCKETS)])
    yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS)), *map(pa.array, totals)], ["bucket", "n_all", "n_good"])


def _scored(ratios):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in slices(batch.column(1)):
                rows, buckets = _features(texts)
                sums = np.bincount(rows, ratios.value[buckets], len(texts))
                scores = sums / np.maximum(np.bincount(rows, minlength=len(texts)), 1)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, len(texts)), pa.array(scores)], ["id", "score"])
    return run


def resample(docs: DataFrame, good: DataFrame, share: float = KEPT_SHARE, seed: int = 0,
             id_col: str = "doc_id", text_col: str = "text", good_documents: int = GOOD_DOCUMENTS) -> DataFrame:
    """The id column, ``score`` and ``kept`` for every row; ``good`` lists ids of good documents.

    ``score`` is the mean log ratio of a text's features; a text without words
    scores 0.  It is the log of the importance weight, tempered by the text's
    length: the plain sum would let long texts win or lose by length alone, so
    chance would have no part in them.  ``kept`` marks the given share of rows with
    the largest noisy scores.  Equal seeds give equal samples; equal rows are kept
    together.

    All texts are counted for the model of raw texts.  That of good ones comes from
    up to ``good_documents`` of them, chosen by a hash of their ids.  These ids are
    few enough to broadcast, so no text is ever shuffled.
    """
    rated = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ids = good.select(F.col(good.columns[0]).alias("id")).distinct()
    marks = ids.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(good_documents).withColumn("good", F.lit(True))
    counts = (rated.join(F.broadcast(marks), "id", "left").select("text", F.coalesce("good", F.lit(False)).alias("good"))
              .mapInArrow(_counted, "bucket long, n_all long, n_good long").groupBy("bucket").sum("n_all", "n_good").collect())
    table = np.ones((2, BUCKETS))  # one row per bucket, whatever the corpus
    for bucket, n_all, n_good in counts:
        table[:, bucket] += n_all, n_good
    ratios = docs.sparkSession.sparkContext.broadcast(np.log(table[1] / table[1].sum()) - np.log(table[0] / table[0].sum()))
    scored = rated.mapInArrow(_scored(ratios), f"id {rated.dtypes[0][1]}, score double")
    chance = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy = stored(scored.withColumn("noisy", F.col("score") * SHARPNESS - F.log(-F.log(chance))), "scores")
    cut = _cut(noisy, round(noisy.count() * share))
    return noisy.select(F.col("id").alias(id_col), "score", (F.col("noisy") >= cut).alias("kept"))


def _cut(table: DataFrame, count: int) -> float:
    """The ``count``-th largest ``noisy`` value, found by ever finer histograms instead of a sort."""
    if count <= 0:
        return float("inf")
    low, high = table.agg(F.min("noisy"), F.max("noisy")).first()
    while np.nextafter(low, high) < high:
        width = (high - low) / 1000
        inside = table.filter(F.col("noisy").between(low, high))
        bins = inside.groupBy(F.least(F.floor((F.col("noisy") - low) / width), F.lit(999)).alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min("noisy").alias("low"), F.max("noisy").alias("high")).orderBy(F.desc("bin")).collect()
        for part in bins:
            if count <= part["n"]:
                low, high = part["low"], part["high"]
                break
            count -= part["n"]
        if part["n"] == count:
            return low
    return high if count == 1 else low


def document_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample most of the ``documents`` by their likeness to those that ``labels`` rate good."""
    good = read_table(spark, tables_dir, "labels").filter("quality = 1").select("doc_id")
    return resample(read_table(spark, tables_dir, "documents"), good)
