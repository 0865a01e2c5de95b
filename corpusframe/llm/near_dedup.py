"""Near-duplicate documents by bottom-k sketches.

A document is the set of its five-word shingles.  One hash function orders all
shingles, and a document retains the smallest values of its set.

1. Documents with equal sets form one class; only classes are compared.
2. Inverted lists lead from runs of three neighbouring retained values to the
   classes that hold them.  Two sets with a similarity of 0.85 share such a run
   but for about one pair in a million; small sets, retained whole, always do.
3. Every class in a list is compared with the list's first class.  That settles
   groups of true copies in linear time.  Only lists whose classes are still
   unconnected are then searched pair by pair, in blocks, so that a long list
   spreads over many tasks.
4. The union of two sketches estimates their similarity and drops clearly
   different pairs.  The exact similarity of the whole sets confirms a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusframe.llm.graph import connected_components, stored
from corpusframe.llm.words import VISIBLE, mix, shingle_sets, slices, split_words
from corpusframe.sources.tables import read_table

SHINGLE_WORDS = 5
#: Retained values that take part in runs, that give a first estimate, and that give a close one.
LISTED, GLANCED, RETAINED = 32, 128, 1024
RUN = 3
#: Classes of one block of a long list, and the values compared at once.
BLOCK, VALUES = 512, 2048
#: An estimate may fall this many standard deviations short before a pair is dropped.
SLACK = 5.0


def _runs(values: np.ndarray) -> np.ndarray:
    """Keys of runs of retained values; a set retained whole is a ring without ends."""
    if len(values) < RUN:
        return values[:0]
    kept = values[:LISTED] if len(values) > LISTED else np.concatenate([values, values[:RUN - 1]])
    rolled = kept[:len(kept) - RUN + 1].copy()
    for i in range(1, RUN):
        rolled = mix(rolled) + kept[i:len(kept) - RUN + 1 + i]
    return mix(rolled)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    flat = np.concatenate(rows) if rows else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))


def _class_of(shingles: np.ndarray) -> int | None:
    """A number that equal sets share; none for an empty set."""
    if not len(shingles):
        return None
    return int(mix(shingles.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, texts in slices(batch.column(1)):
            sets = shingle_sets(split_words(texts, VISIBLE), SHINGLE_WORDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(begin, len(texts)), pa.array(map(len, sets), pa.int64()),
                 pa.array(map(_class_of, sets), pa.int64()), _lists([_runs(s) for s in sets])],
                ["id", "n_shingles", "twin", "runs"])


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in slices(batch.column(0)):
            sets = shingle_sets(split_words(texts, VISIBLE), SHINGLE_WORDS)
            yield pa.RecordBatch.from_arrays([pa.array(map(_class_of, sets), pa.int64()), _lists(sets)], ["twin", "shingles"])


def _reach(similarity: float, size: Column) -> Column:
    """Shared retained values that a pair of this similarity has at least, but for rare chance."""
    return size * F.lit(similarity) - F.sqrt(size * F.lit(similarity * (1 - similarity))) * F.lit(SLACK)


def _with_sides(pairs: DataFrame, sets: DataFrame, values) -> DataFrame:
    for key in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("twin").alias(key), values.alias(f"of_{key}")), key)
    return pairs


def _likely(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` that the union of their first retained values does not rule out."""
    both = _with_sides(pairs, sets, F.slice("shingles", 1, GLANCED))
    # Retained values are the smallest as unsigned numbers; flipping the top bit gives them that order.
    flipped = F.transform(F.array_union("of_a", "of_b"), lambda v: v.bitwiseXOR(F.lit(-(1 << 63))))
    union = F.transform(F.slice(F.array_sort(flipped), 1, GLANCED), lambda v: v.bitwiseXOR(F.lit(-(1 << 63))))
    shared = F.size(F.array_intersect(union, F.array_intersect("of_a", "of_b")))
    return both.filter(shared >= _reach(similarity, F.size(union))).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes ``a, b`` whose whole sets are at least ``percent`` similar."""
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (_with_sides(pairs, sets, F.col("shingles"))
            .select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("total"))
            .filter(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent).select("a", "b"))


def _spanning(a: np.ndarray, b: np.ndarray, size: int) -> tuple[list[int], np.ndarray]:
    """Positions of links that join all that the links ``a, b`` join, and each node's part."""
    root, chosen = list(range(size)), []

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        x, y = find(x), find(y)
        if x != y:
            root[max(x, y)] = min(x, y)
            chosen.append(i)
    return chosen, np.array([find(x) for x in range(size)])


def _unconnected_pairs(similarity: float):
    """Pairs within each list, sorted by list and block, whose union sketch comes near the similarity."""
    def search(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        twins, groups, sides = (np.array([r[i] for r in rows]) for i in (2, 3, 4))
        sketches = [r[5].view(np.uint64) for r in rows]
        sizes, tops = np.array([len(s) for s in sketches]), np.array([s[-1] for s in sketches])
        tops[sizes < RETAINED] = np.iinfo(np.uint64).max  # a set retained whole is known without end
        left, right = np.flatnonzero(sides != 2), np.flatnonzero(sides != 1)
        values, codes, held = np.unique(np.concatenate(sketches), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(rows)), sizes)[held[codes] > 1]
        codes = np.unique(codes[held[codes] > 1], return_inverse=True)[1]
        shared = np.zeros((len(left), len(right)), dtype=np.float32)
        for begin in range(0, int(codes.max(initial=-1)) + 1, VALUES):
            part = (codes >= begin) & (codes < begin + VALUES)
            block = np.zeros((len(rows), VALUES), dtype=np.float32)
            block[owner[part], codes[part] - begin] = 1
            shared += block[left] @ block[right].T
        # Both sets are fully known up to the smaller of their largest retained values.
        seen = np.array([np.searchsorted(s, tops, side="right") for s in sketches])
        union = seen[np.ix_(left, right)] + seen[np.ix_(right, left)].T - shared
        whole = (sizes[left] < RETAINED)[:, None] & (sizes[right] < RETAINED)[None, :]
        slack = np.where(whole, 0, SLACK) * np.sqrt(similarity * (1 - similarity) * union)
        enough = (shared >= similarity * union - slack - 1e-3) & (groups[left][:, None] != groups[right][None, :])
        # Of pairs known for certain, a tree that joins the same classes is enough.
        i, j = np.nonzero(enough & whole)
        tree = _spanning(left[i], right[j], len(rows))
        joined = tree[1]
        k, l = np.nonzero(enough & ~whole & (joined[left][:, None] != joined[right][None, :]))
        a = twins[np.concatenate([left[i][tree[0]], left[k]])]
        b = twins[np.concatenate([right[j][tree[0]], right[l]])]
        return np.minimum(a, b), np.maximum(a, b)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def found() -> Iterator[pa.RecordBatch]:
            if len({r[3] for r in held}) > 1:
                a, b = search(held)
                if len(a):
                    pairs = np.unique(np.stack([a, b]), axis=1)
                    yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns[:5]]
            sketch = batch.column(5)
            ends, values = np.asarray(sketch.offsets), np.asarray(sketch.values)
            for i, row in enumerate(zip(*columns)):
                if held and held[0][:2] != row[:2]:
                    yield from found()
                    held.clear()
                held.append((*row, values[ends[i]:ends[i + 1]].copy()))
        yield from found()

    return run


def _open_pairs(members: DataFrame, groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Likely pairs across the components that meet in a list."""
    placed = members.join(groups, F.col("twin") == F.col("node"), "left").select(
        "run", "twin", F.coalesce("component", "twin").alias("component"))
    lists = (placed.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("lo"), F.max("component").alias("hi"))
             .filter("lo < hi").select("run", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("twin"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    # A row of block i meets every block j: it is on the left where i < j and on the right where i > j.
    rows = (placed.join(lists, "run").withColumn("i", block).withColumn("j", other)
            .select("run", (F.least("i", "j") * F.col("blocks") + F.greatest("i", "j")).alias("cell"), "twin", "component",
                    F.when(F.col("i") < F.col("j"), 1).when(F.col("i") > F.col("j"), 2).otherwise(0).alias("side"))
            .join(sets.select("twin", F.slice("shingles", 1, RETAINED).alias("sketch")), "twin")
            .select("run", "cell", "twin", "component", "side", "sketch"))
    return (rows.repartition("run", "cell").sortWithinPartitions("run", "cell")
            .mapInArrow(_unconnected_pairs(similarity), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """Group documents whose five-word shingle sets are at least ``percent`` % similar.

    Returns ``doc_id, n_shingles, component_id, kept``, one row per input row.
    ``component_id`` is the smallest id that links reach, and ``kept`` marks the
    row that bears it.  Words are runs of visible characters after lowering
    A-Z.  A text of one to four words is one shingle.  Null, empty and blank
    texts have no shingles and link with nothing.  Rows with a null id join no
    group: their ``component_id`` and ``kept`` are null.  ``percent`` is 80 or more.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must lie between 80 and 100")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    base = stored(texts.mapInArrow(_sketched, "id long, n_shingles long, twin long, runs array<long>"), "sketches")
    firsts = base.filter("twin is not null and id is not null").groupBy("twin").agg(F.min("id").alias("id"))
    runs = base.join(firsts, ["twin", "id"], "left_semi").select("twin", F.explode("runs").alias("run")).distinct()
    lists = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.min("twin").alias("first")).filter("n > 1").drop("n")
    members = stored(runs.join(lists, "run"), "lists")
    # Rows of one id may differ in text, so the class is found again from the text.
    listed = firsts.join(members.select("twin").distinct(), "twin", "left_semi").select("id")
    sets = stored(texts.join(listed.distinct(), "id", "left_semi").select("text")
                  .mapInArrow(_whole_sets, "twin long, shingles array<long>").dropDuplicates(["twin"]), "sets")
    starts = members.filter("twin != first").select(F.col("first").alias("a"), F.col("twin").alias("b")).distinct()
    links = stored(_confirmed(_likely(starts, sets, percent / 100), sets, percent), "links")
    groups = connected_components(links, "a", "b")
    rest = _confirmed(_open_pairs(members, groups, sets, percent / 100), sets, percent)
    groups = connected_components(links.union(rest), "a", "b")
    placed = firsts.join(groups, F.col("twin") == F.col("node"), "left").select(
        "twin", "id", F.coalesce("component", "twin").alias("component"))
    named = placed.join(placed.groupBy("component").agg(F.min("id").alias("component_id")), "component").select("twin", "component_id")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return base.select("id", "n_shingles", "twin").join(named, "twin", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, at 85 % shared shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
