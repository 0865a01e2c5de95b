"""Runs of words that repeat with a period, such as a looped sentence or a repeated menu.

Periods are handled by octave, from ``2^k`` up to ``2^(k+1)``.  Texts are cut into
tiles whose size and overlap grow with the octave, and every tile is solved alone:
at each of its boundaries, ``2^k`` words apart, the longest matches between the
text and its shifted copy to the right and to the left (the values of a
Z-function) show which periods hold there and how far.  The matches of all tiles
are dealt out by document and period and stitched into whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corpusframe.llm.graph import stored
from corpusframe.llm.words import VISIBLE, Words, mix, slices, split_words

#: Texts of more bytes are cut into tiles that any task can take; shorter ones are one tile, solved where it is read.
TILE_BYTES = 1 << 16
#: Words of the smallest tiles; they are solved for periods below an eighth of that.
TILE_WORDS = 1 << 13
#: A run holds its period at least so many times.
LEAST_REPEATS = 4
#: A run has at least so many words.
LEAST_WORDS = 6

_KEY = ["key_a", "key_b"]
_STEP = np.uint64(0xD6E8FEB86659FD93)
_ALL_OCTAVES = 63


def _matches(words: Words, octaves: np.ndarray) -> np.ndarray:
    """Rows ``from, to, period``: the words ``from`` to ``to`` all equal the word one period later.

    ``octaves`` has the first and last octave of every text.
    """
    ids, first = words.hashes, words.first
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    blocks, found = [ids], []  # blocks[j]: a hash of the 2^j words from each word on
    for octave in range(_ALL_OCTAVES):
        size = 1 << octave
        if 3 * size > np.diff(first).max(initial=0):
            break
        last = blocks[-1]
        blocks.append(mix(last[:-size] * _STEP + last[size:]))
        shifted = np.arange(size, len(blocks[-1]))
        edge = shifted // size * size - size
        same = (blocks[-1][shifted] == blocks[-1][edge]) & (text[edge] == text[shifted + 2 * size - 1])
        same &= (octaves[text[edge], 0] <= octave) & (octave <= octaves[text[edge], 1])
        edge, shifted = edge[same], shifted[same]
        period, begin, end = shifted - edge, first[text[edge]], first[text[edge] + 1]
        left, right = edge.copy(), edge + 2 * size
        for j in range(octave, -1, -1):
            step = 1 << j
            fits = left - step >= begin
            fits[fits] = blocks[j][left[fits] - step] == blocks[j][(left + period)[fits] - step]
            left[fits] -= step
            fits = right + period + step <= end
            fits[fits] = blocks[j][right[fits]] == blocks[j][(right + period)[fits]]
            right[fits] += step
        found.append(np.stack([left, right, period], axis=1))
    return _stitched(np.concatenate(found)) if found else np.zeros((0, 3), dtype=np.int64)


def _stitched(found: np.ndarray) -> np.ndarray:
    """Join overlapping matches of one period; of equal stretches keep the smallest period."""
    if not len(found):
        return found
    left, right, period = found[np.lexsort((found[:, 0], found[:, 2]))].T
    reach = np.maximum.accumulate(period * (right.max() + 1) + right)
    starts = np.flatnonzero(np.concatenate([[True], period[1:] * (right.max() + 1) + left[1:] > reach[:-1]]))
    right = np.maximum.reduceat(right, starts)
    whole = np.stack([left[starts], right, period[starts]], axis=1)
    whole = whole[np.lexsort((whole[:, 2], whole[:, 1] + whole[:, 2], whole[:, 0]))]
    ends = whole[:, 1] + whole[:, 2]
    new = np.concatenate([[True], (whole[1:, 0] != whole[:-1, 0]) | (ends[1:] != ends[:-1])])
    return whole[new]


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches of every tile that are long enough, or may go on in the next tile."""
    for batch in batches:
        for begin, texts in slices(batch.column("text")):
            part = batch.slice(begin, len(texts))
            words = split_words(texts, VISIBLE, lower=False)
            left, right, period = _matches(words, np.stack([part.column("low"), part.column("high")], axis=1)).T
            text = np.searchsorted(words.first, left, side="right") - 1
            length = right + period - left
            kept = ((length >= LEAST_REPEATS * period) & (length >= LEAST_WORDS)
                    | (left == words.first[text]) | (right + period == words.first[text + 1]))
            text, left, right, period = text[kept], left[kept], right[kept], period[kept]
            shift = np.asarray(part.column("start"))[text] - words.first[text]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(k).take(pa.array(text)) for k in _KEY), *map(pa.array, (left + shift, right + shift, period))],
                [*_KEY, "left", "right", "period"])


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping tiles of long texts, for ever higher octaves; each half covers eight of its octave's blocks."""
    for batch in batches:
        for row in range(len(batch)):
            words = split_words(batch.column("text").slice(row, 1), VISIBLE, lower=False)
            count, low, high, size = len(words.start), 0, (TILE_WORDS // 16).bit_length() - 1, TILE_WORDS
            while low == 0 or 3 << low <= count:
                for start in range(0, max(1, count - size // 2), size // 2):
                    stop = min(count, start + size)
                    piece = words.data[words.start[start]:words.end[stop - 1]].tobytes().decode() if count else ""
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(k).slice(row, 1) for k in _KEY), *([x] for x in (start, low, high)), pa.array([piece])],
                        [*_KEY, "start", "low", "high", "text"])
                low, high, size = high + 1, high + 1, size * 2


def _whole_runs(matches: DataFrame) -> DataFrame:
    """``runs`` per text: matches joined across tiles, each run once with its smallest period."""
    before = Window.partitionBy(*_KEY, "period").orderBy("left").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*_KEY, "period").orderBy("left").rowsBetween(Window.unboundedPreceding, 0)
    new = F.coalesce(F.col("left") > F.max("right").over(before), F.lit(True)).cast("int")
    whole = matches.withColumn("new", new).withColumn("island", F.sum("new").over(upto)).groupBy(*_KEY, "period", "island").agg(
        F.min("left").alias("start"), (F.max("right") - F.min("left") + F.col("period")).alias("length"))
    long_enough = whole.filter((F.col("length") >= LEAST_REPEATS * F.col("period")) & (F.col("length") >= LEAST_WORDS))
    runs = long_enough.groupBy(*_KEY, "start", "length").agg(F.min("period").alias("period"))
    return runs.groupBy(*_KEY).agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def _joined(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The words of each text joined by one space, without those after the first period of a run."""
    words = split_words(texts, VISIBLE, lower=False)
    dropped = np.zeros(len(words.start) + 1, dtype=np.int64)
    row = np.repeat(np.arange(len(runs)), np.asarray(pc.fill_null(pc.list_value_length(runs), 0)))
    start, period, length = (np.asarray(runs.flatten().field(name)) + words.first[row] for name in ("start", "period", "length"))
    np.add.at(dropped, start + period - words.first[row], 1)
    np.add.at(dropped, start + length - words.first[row], -1)
    kept = np.flatnonzero(np.cumsum(dropped[:-1]) == 0)
    place = np.searchsorted(words.first, kept, side="right")
    spaced = np.concatenate([[False], place[1:] == place[:-1]])[:len(kept)]
    data, edges = words.data.copy(), np.zeros(len(words.data) + 1, dtype=np.int8)
    data[words.start[kept[spaced]] - 1] = 0x20
    np.add.at(edges, words.start[kept] - spaced, 1)
    np.add.at(edges, words.end[kept], -1)
    inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
    sizes = np.asarray(pc.binary_length(texts), dtype=np.int64)
    bounds = np.concatenate([[0], np.cumsum(inside)])[np.concatenate([[0], np.cumsum(sizes)])]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[inside]))


def _solve_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs and collapsed text of rows that are one tile, where nothing is left to stitch."""
    for batch in batches:
        for begin, texts in slices(batch.column(1)):
            words = split_words(texts, VISIBLE, lower=False)
            found = _matches(words, np.tile([0, _ALL_OCTAVES], (len(texts), 1)))
            length = found[:, 1] + found[:, 2] - found[:, 0]
            kept = (length >= LEAST_REPEATS * found[:, 2]) & (length >= LEAST_WORDS)
            left, period, length = found[kept, 0], found[kept, 2], length[kept]
            order = np.lexsort((length, period, left))
            left, period, length = left[order], period[order], length[order]
            text = np.searchsorted(words.first, left, side="right") - 1
            fields = pa.StructArray.from_arrays([pa.array(a) for a in (left - words.first[text], period, length)], ["start", "period", "length"])
            runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), fields)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(begin, len(texts)), runs, _joined(texts, runs).cast(pa.string())], ["id", "runs", "collapsed"])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, texts in slices(batch.column(1)):
            part = batch.slice(begin, len(texts))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), _joined(texts, part.column(2)).cast(pa.string())], ["id", "runs", "collapsed"])


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tile_bytes: int = TILE_BYTES) -> DataFrame:
    """The id column, ``runs`` and ``collapsed`` for every row.

    A run is a stretch of words, between white space, that equals itself shifted by
    its period, goes on as far as it can and holds the period ``LEAST_REPEATS``
    times; ``runs`` has its ``start`` (word number from 0), smallest ``period`` and
    ``length``, in order.  ``collapsed`` joins the words by single spaces and keeps
    only the first period of every run.  Null and empty texts have no runs and an
    empty ``collapsed``.  Ids may be null or repeated; equal rows get equal results.

    Words are compared by 64-bit hashes, within one text only.  The text itself is
    shuffled only where it is longer than ``tile_bytes``.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = f"id {rows.schema['id'].dataType.simpleString()}, runs array<struct<start:long,period:long,length:long>>, collapsed string"
    is_long = F.octet_length("text") > tile_bytes
    short = rows.filter(~is_long).mapInArrow(_solve_whole, kind)

    # Equal rows share a key; they have the same runs.
    keyed = rows.filter(is_long).select(
        F.xxhash64("id", "text").alias(_KEY[0]), F.xxhash64(F.lit(1), "text", "id").alias(_KEY[1]), "id", "text")
    keys = f"{_KEY[0]} long, {_KEY[1]} long"
    tiles = keyed.select(*_KEY, "text").mapInArrow(_tiles, f"{keys}, start long, low long, high long, text string").repartition(*_KEY, "start")
    runs = stored(_whole_runs(tiles.mapInArrow(_solve, f"{keys}, left long, right long, period long")), "runs")
    found = F.coalesce("runs", F.array().cast(runs.schema["runs"].dataType)).alias("runs")
    long = keyed.join(runs, _KEY, "left").select("id", "text", found).mapInArrow(_collapse, kind)
    return short.union(long).withColumnRenamed("id", id_col)


def longest_lasting(runs: Column) -> Column:
    """The run that holds its period most often; ties go to the first, then to the shorter period."""
    rated = F.transform(runs, lambda r: F.struct(
        (-r["length"] / r["period"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    return F.array_min(rated)
