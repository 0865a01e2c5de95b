"""Near-duplicate embeddings, found in small-world graphs.

The vectors are dealt into shards, each small enough for one task.  A shard
builds its graph and answers every vector.  A brute-force audit widens the search
until the graph finds what it should.  Links are confirmed by
their cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusframe.llm.graph import connected_components, stored
from corpusframe.llm.proximity import ProximityGraph
from corpusframe.sources.tables import read_table

SIMILARITY = 0.9
#: Vectors of one shard, and the fewest shards, so that small tables use several tasks too.
SHARD_ROWS, LEAST_SHARDS = 100_000, 12
#: Links that an audit checks, the most queries it draws for them, the share it must find, and the first beam.
AUDITED, MOST_QUERIES, RECALL, BEAM = 1000, 2000, 0.99, 32
#: Single precision may place a cosine this far off.
_MARGIN = 1e-5
_TOGETHER = 500


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # squares of very large or small values would not fit
    scaled = vectors / largest
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _audited_beam(graph: ProximityGraph, similarity: float) -> int:
    """The smallest beam tried that finds enough links of the shard's own vectors to others.

    Vectors of upper layers are easy to reach, so only the rest is asked, in
    random order, until ``AUDITED`` links are checked.  Where links are too rare
    for that, another vector as near as the nearest must be found for each query as well.
    """
    size = len(graph.vectors)
    drawn = np.random.default_rng(0).permutation(np.arange(graph.upper, size))[:MOST_QUERIES]
    asked, links, nearest = 0, 0, []
    while asked < len(drawn) and links < AUDITED:
        some = drawn[asked:asked + _TOGETHER]
        near = graph.vectors[some] @ graph.vectors.T
        near[np.arange(len(some)), some] = -np.inf
        links += int((near >= similarity).sum())
        nearest.append(near.max(axis=1))
        asked += len(some)
    drawn, beam = drawn[:asked], BEAM
    queries = graph.vectors[drawn]

    def enough() -> bool:
        query, found = graph.within(queries, similarity - _MARGIN, beam)
        if (found != drawn[query]).sum() < RECALL * links:
            return False
        if links >= AUDITED:
            return True
        ids, near = graph.nearest(queries, beam)
        best = np.where(ids == drawn[:, None], -np.inf, near).max(axis=1)
        return (best >= np.concatenate(nearest) - _MARGIN).mean() >= RECALL

    while beam < size and not enough():
        beam *= 2
    return beam


def _links(similarity: float):
    """Rows come sorted by shard, those it holds before those that ask."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, graph = None, [], None
        for batch in batches:
            shards, asking, ids = (np.asarray(batch.column(i)) for i in range(3))
            vectors = batch.column(3)
            flat, ends = np.asarray(vectors.values, dtype=np.float64), np.asarray(vectors.offsets)
            for begin in np.flatnonzero(np.append(True, (shards[1:] != shards[:-1]) | (asking[1:] != asking[:-1]))):
                alike = (shards[begin:] == shards[begin]) & (asking[begin:] == asking[begin])
                end = begin + (len(alike) if alike.all() else int(np.argmin(alike)))
                part = _unit(flat[ends[begin]:ends[end]].reshape(end - begin, -1))
                if shards[begin] != shard:
                    shard, held, graph = shards[begin], [], None
                if not asking[begin]:
                    held.append((ids[begin:end], part))
                    continue
                if graph is None:
                    own, exact = np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held])
                    graph = ProximityGraph(exact.astype(np.float32))
                    beam = _audited_beam(graph, similarity)
                for at in range(0, end - begin, _TOGETHER):
                    some = part[at:at + _TOGETHER]
                    query, found = graph.within(some.astype(np.float32), similarity - _MARGIN, beam)
                    near = np.einsum("ij,ij->i", some[query], exact[found]) >= similarity
                    a, b = ids[begin + at + query[near]], own[found[near]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.minimum(a, b)[a != b]), pa.array(np.maximum(a, b)[a != b])], ["a", "b"])
    return run


def near_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 similarity: float = SIMILARITY) -> DataFrame:
    """Group vectors by cosine: ``vec_id, n_links, component_id, kept``, one row per input row.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id that links reach, and ``kept`` marks the row that bears it.
    Null and zero vectors and those with null, infinite or undefined components
    link with nothing, nor do vectors of different lengths with each other.
    Equal vectors are compared once.  Rows with a null id join no group.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(sound & F.exists("vector", lambda x: x != 0), F.lit(False)) & F.col("id").isNotNull()
    # Adding zero turns -0.0 into 0.0.
    rows = rows.withColumn("vector", F.when(sound, F.transform("vector", lambda x: x + F.lit(0.0))))
    classes = stored(rows.dropna().groupBy("vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "vectors")
    links = []
    for row in classes.groupBy(F.size("vector").alias("n")).count().collect():  # one row per length of vector
        alike = classes.filter(F.size("vector") == row["n"]).select("first", "vector")
        shards = max(LEAST_SHARDS, -(-row["count"] // SHARD_ROWS))
        own = F.pmod(F.xxhash64("first"), F.lit(shards)).cast("int")
        held = alike.select(own.alias("shard"), F.lit(False).alias("asking"), "first", "vector")
        asks = alike.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True), "first", "vector")
        dealt = held.union(asks.join(held.select("shard").distinct(), "shard", "left_semi"))
        links.append(dealt.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "asking", F.xxhash64("first"))
                     .withColumn("asking", F.col("asking").cast("int")).mapInArrow(_links(similarity), "a long, b long"))
    pairs = links[0] if links else classes.select(F.col("first").alias("a"), F.col("first").alias("b")).limit(0)
    for more in links[1:]:
        pairs = pairs.union(more)
    pairs = stored(pairs.distinct(), "links")
    sizes = classes.select("first", "copies")
    both = pairs.union(pairs.select("b", "a"))
    others = both.join(sizes, both["b"] == sizes["first"]).groupBy("a").agg(F.sum("copies").alias("others"))
    placed = (classes.join(others, F.col("first") == F.col("a"), "left")
              .join(connected_components(pairs, "a", "b"), F.col("first") == F.col("node"), "left")
              .select("vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "first").alias("component")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return rows.join(placed, "vector", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of the ``embeddings`` with a cosine of 0.9 or more."""
    return near_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
