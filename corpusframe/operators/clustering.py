"""Spherical k-means over sparse document vectors, as joins and aggregates.

Vectors are rows ``doc_id, term, weight`` of unit length, and centres one row per
term with a column for every cluster.  A pass joins both on the term, adds up each
document's fit to every cluster and sums the members of the clusters that fit best
into new centres.  Vectors stay partitioned by document between passes.  Centres
are never gathered in the driver; Spark broadcasts them only while they are small.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusframe.session import stored

#: A document may fit another cluster better than its own by so much.
TOLERANCE = 0.001
#: Share of the documents that may exceed the tolerance when clustering stops.
UNSETTLED = 0.003


def _centres(vectors: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """``term, c0, c1, ...``: the sum of every cluster's members, scaled to unit length."""
    joined = vectors.join(members.select("doc_id", "cluster"), "doc_id")
    sums = stored(joined.groupBy("term").agg(
        *(F.sum(F.when(F.col("cluster") == j, F.col("weight"))).alias(f"c{j}") for j in range(k))), "cluster_sums")
    norms = sums.agg(*(F.sqrt(F.sum(F.col(f"c{j}") * F.col(f"c{j}"))) for j in range(k))).first()
    return sums.select("term", *((F.coalesce(f"c{j}", F.lit(0.0)) / (norms[j] or 1.0)).alias(f"c{j}") for j in range(k)))


def _first_members(vectors: DataFrame, k: int) -> DataFrame:
    """Up to ``k`` documents with different vectors, each the start of a cluster."""
    prints = vectors.groupBy("doc_id").agg(F.bit_xor(F.xxhash64("term", F.round("weight", 9))).alias("print"))
    chosen = prints.groupBy("print").agg(F.min("doc_id").alias("doc_id")).orderBy("print").limit(k).collect()
    return vectors.sparkSession.createDataFrame([(r["doc_id"], j) for j, r in enumerate(chosen)], "doc_id long, cluster int")


def spherical_kmeans(weights: DataFrame, k: int = 20) -> tuple[DataFrame, DataFrame]:
    """``(members, centres)`` for unit vectors ``doc_id, term, weight``.

    ``members`` has ``doc_id, cluster, similarity``, the last being the fit to the
    document's own centre, and ``centres`` has ``cluster, term, weight``.  Passes
    go on until at most ``UNSETTLED`` of the documents fit another cluster better
    by more than ``TOLERANCE``, judged by the centres of the members returned.
    A cluster that loses all members restarts from the document that fits worst.
    """
    spark = weights.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vectors = weights.select("doc_id", "term", "weight").repartition(parts, "doc_id").persist(StorageLevel.MEMORY_AND_DISK)
    members = _first_members(vectors, k)
    started = members.count()
    k = max(1, started)
    everyone = False  # whether all documents have a cluster yet
    while True:
        centres = _centres(vectors, members, k)
        fits = vectors.join(centres, "term").groupBy("doc_id").agg(
            F.array(*(F.sum(F.col("weight") * F.col(f"c{j}")) for j in range(k))).alias("fits"))
        own = F.get("fits", F.col("cluster"))
        best = F.array_max("fits")
        judged = stored(
            vectors.select("doc_id").distinct().join(fits, "doc_id", "left").join(members.select("doc_id", "cluster"), "doc_id", "left")
            .withColumn("fits", F.coalesce("fits", F.array_repeat(F.lit(0.0), k)))
            .select("doc_id", "cluster", own.alias("similarity"), (best - own).alias("gain"),
                    F.when(own >= best, F.col("cluster")).otherwise((F.array_position("fits", best) - 1).cast("int")).alias("next")),
            "clusters")
        total, unsettled = judged.agg(F.count(F.lit(1)), F.count_if(F.col("gain") > TOLERANCE)).first()
        used = {r["next"] for r in judged.select("next").distinct().collect()}  # at most k values
        if everyone and unsettled <= UNSETTLED * total or not total:
            break
        following = F.col("next")
        empty = [j for j in range(k) if j not in used]
        if empty:
            worst = judged.orderBy(F.coalesce("similarity", F.lit(-1.0)), "doc_id").limit(len(empty)).collect()
            for row, cluster in zip(worst, empty):
                following = F.when(F.col("doc_id") == row["doc_id"], cluster).otherwise(following)
        members, everyone = judged.select("doc_id", following.alias("cluster")), True
    vectors.unpersist()
    long = centres.select("term", F.posexplode(F.array(*(f"c{j}" for j in range(k)))).alias("cluster", "weight"))
    return judged.select("doc_id", "cluster", "similarity"), long.filter("weight != 0").select("cluster", "term", "weight")
