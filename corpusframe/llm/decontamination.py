"""Benchmark passages in training documents.

Every run of ten benchmark words is a window (a shorter item is one window).
A broadcast set of window hashes is looked up at every word of every document;
hits are verified word by word, so a hash collision marks nothing.  The set is
broadcast in blocks of at most ``MAX_WINDOWS`` windows, one scan per block, so
a benchmark of any size fits the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusframe.llm.graph import stored
from corpusframe.llm.words import ALPHANUMERIC, Words, slices, split_words, window_hashes
from corpusframe.sources.tables import read_table

WINDOW_WORDS = 10
#: Distinct windows of one broadcast, about 150 bytes each.
MAX_WINDOWS = 500_000

_FILTER_BITS = 20
_FOUND = "array<struct<from:long,to:long>>"


def _item_windows(window_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column(0).to_pylist()
            for begin, texts in slices(batch.column(1)):
                words = split_words(texts, ALPHANUMERIC)
                counts = np.diff(words.first)
                out = []
                for length, hashes in window_hashes(words, window_words):
                    for row in np.flatnonzero(counts >= length if length == window_words else counts == length):
                        for i in range(words.first[row], words.first[row + 1] - length + 1):
                            out.append((int(hashes[i].view(np.int64)), length, words.text(i, length), items[begin + row]))
                columns = list(zip(*out)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.binary(), pa.string()))],
                    ["hash", "length", "words", "item"])
    return run


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      window_words: int = WINDOW_WORDS) -> DataFrame:
    """``hash, length, words, items``: every distinct window with the ids of its items."""
    rows = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    return (rows.mapInArrow(_item_windows(window_words), "hash long, length int, words binary, item string")
            .groupBy("hash", "length", "words").agg(F.collect_set("item").alias("items")))


class _Lookup:
    """Windows of one broadcast block, by length."""

    def __init__(self, windows: list[tuple[int, int, bytes, list[str]]]) -> None:
        self.items = {words: items for _, _, words, items in windows}
        self.hashes = {n: np.unique(np.array([w[0] for w in windows if w[1] == n]).view(np.uint64))
                       for n in {w[1] for w in windows}}
        # Flags by the top hash bits rule out most words before any search.
        self.flags = {}
        for n, hashes in self.hashes.items():
            self.flags[n] = np.zeros(1 << _FILTER_BITS, dtype=bool)
            self.flags[n][hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, words: Words) -> Iterator[tuple[int, int, list[str]]]:
        """``first word, length, items`` of every verified window."""
        if not self.hashes:
            return
        for length, hashes in window_hashes(words, max(self.hashes)):
            if length not in self.hashes:
                continue
            at = np.flatnonzero(self.flags[length][hashes >> np.uint64(64 - _FILTER_BITS)])
            at = at[np.isin(hashes[at], self.hashes[length])]
            row_end = words.first[np.searchsorted(words.first, at, side="right")]
            for i in at[at + length <= row_end]:
                if (items := self.items.get(words.text(i, length))) is not None:
                    yield int(i), length, items


def _scan(block):
    """Add a block's hits to the spans and items that earlier blocks found."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _Lookup(block.value)
        for batch in batches:
            before, items_before = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            for begin, texts in slices(batch.column(1)):
                words = split_words(texts, ALPHANUMERIC)
                spans = [[(s["from"], s["to"]) for s in before[begin + i]] for i in range(len(texts))]
                items = [set(items_before[begin + i]) for i in range(len(texts))]
                for i, length, found in lookup.hits(words):
                    row = int(np.searchsorted(words.first, i, side="right")) - 1
                    at = i - int(words.first[row])
                    spans[row].append((at, at + length))
                    items[row].update(found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(texts)), batch.column(1).slice(begin, len(texts)),
                     pa.array([[{"from": a, "to": b} for a, b in _merged(s)] for s in spans], batch.schema.field(2).type),
                     pa.array([sorted(x) for x in items], batch.schema.field(3).type),
                     pa.array(np.diff(words.first))],
                    ["id", "text", "spans", "items", "n_words"])
    return run


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            max_windows: int = MAX_WINDOWS) -> DataFrame:
    """``id, n_words, spans, items`` for every document.

    ``spans`` are merged ranges of word positions covered by benchmark windows,
    ``items`` the sorted ids of the items whose windows occur.  Words are runs
    of ASCII letters, digits and non-ASCII characters, A-Z lowered.  Null and
    empty texts have no words, on either side; an item without an id marks
    words but is not listed.  Repeated rows are each reported.
    """
    windows = stored(benchmark_windows(benchmark), "windows")
    blocks = max(1, -(-windows.count() // max_windows))
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.array().cast(_FOUND).alias("spans"), F.array().cast("array<string>").alias("items"))
    kind = dict(found.dtypes)["id"]
    for n in range(blocks):
        # Bounded: a block holds max_windows windows on average, whatever the benchmark's size.
        rows = windows.filter(F.pmod(F.xxhash64("words"), F.lit(blocks)) == n).collect()
        block = docs.sparkSession.sparkContext.broadcast([(r["hash"], r["length"], bytes(r["words"]), r["items"]) for r in rows])
        if n:
            found = stored(found, "passages")
        found = found.select("id", "text", "spans", "items").mapInArrow(
            _scan(block), f"id {kind}, text string, spans {_FOUND}, items array<string>, n_words long")
    return found.select("id", "n_words", "spans", "items")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in passages of the ``benchmark`` table, and the items met."""
    found = find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    return found.select(
        F.col("id").alias("doc_id"), "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
