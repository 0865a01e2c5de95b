"""Shards of equal size that keep linked documents together.

Balanced label propagation: documents start on shards dealt by a hash.  In every
round a join shows each document where its linked neighbours are, and it moves
to the shard with room that holds most of them.  Then all documents
are lined up by shard and link and the line is cut into equal parts, so sizes
come out even and at most one group of links is cut at each border.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusframe.llm.graph import stored
from corpusframe.operators.ordering import dense_index
from corpusframe.sources.tables import read_table

SHARDS = 16
ROUNDS = 8
#: A shard may hold this share more than its even part while documents still move; the final cut evens it out.
SLACK = 1.0


def propagate(docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Add ``shard`` to a table ``id, link``; rows with an equal ``link`` are linked.

    Rows without a link stay where the hash put them.  A group of linked
    rows moves as a whole or waits for a later round.  Only a group beyond the
    room of a whole shard moves in part.
    """
    placed = stored(docs.withColumn("shard", F.pmod(F.xxhash64("id", "link"), F.lit(shards)).cast("int")), "placed")
    for turn in range(rounds):
        loads = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}  # one row per shard
        room = sum(loads.values()) * (1 + SLACK) / shards
        counts = placed.filter("link is not null").groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
        # Where most of a group is, among the shards that have room.
        roomy = F.col("shard").isin([s for s in range(shards) if loads.get(s, 0) < room])
        best = F.struct(roomy, "n", "shard")
        wishes = counts.groupBy("link").agg(
            F.max_by("shard", best).alias("to"), F.max_by("n", best).alias("there"), F.sum("n").alias("all"), F.count(F.lit(1)).alias("parts")
        ).filter("parts > 1").withColumn("moving", F.col("all") - F.col("there"))
        wishes = stored(wishes.select("link", "to", "moving"), "wishes")
        inflow = {r["to"]: r["n"] for r in wishes.groupBy("to").agg(F.sum("moving").alias("n")).collect()}
        if not inflow:
            break
        share = F.create_map(*(F.lit(x) for to, n in inflow.items()
                               for x in (to, min(1.0, max(0.0, room - loads.get(to, 0)) / n))))
        mover = F.when(F.col("moving") > room, F.xxhash64("id")).otherwise(F.col("link"))
        lucky = F.pmod(F.xxhash64(mover, F.lit(turn)), F.lit(1 << 20)) < share[F.col("to")] * (1 << 20)
        placed = stored(placed.join(wishes, "link", "left")
                        .withColumn("shard", F.when(lucky, F.col("to")).otherwise(F.col("shard"))).select(*placed.columns), "placed")
    return placed


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Replace the rough ``shard`` of :func:`propagate` by exact ones, and add ``slot``.

    Row counts of shards differ by one at most; slots number each shard's rows from 0.
    """
    lined = dense_index(propagate(docs, shards), ["shard", "link", "id"], "place")
    total = max(1, lined.count())
    return lined.withColumn("shard", F.expr(f"cast(place * {shards} div {total} as int)")).withColumn(
        "slot", F.expr(f"place - (shard * {total}L + {shards - 1}) div {shards}")).drop("place")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all ``documents`` into sixteen shards of even row counts; equal texts stay together.

    ``size`` is the text's bytes plus one and ``text_crc32`` its checksum; a null
    text counts as empty.  The law is ``rows``: counts differ by one at most, so a
    further shard would change all borders and ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        F.col("doc_id").alias("id"), F.xxhash64(text).alias("link"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return balanced_shards(docs).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
