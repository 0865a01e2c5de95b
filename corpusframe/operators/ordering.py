"""Dense 0-based positions over a sort order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the sort key and sorted inside each
partition; ``monotonically_increasing_id`` then numbers rows within their
partition, and a running total of the per-partition counts (one row per
partition, so a bounded broadcast) turns those numbers into global positions.
The numbered rows are checkpointed to the shared folder before counting, so
a lost executor cannot renumber a recomputed partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corpusframe.session import checkpointed

def _partition_count(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dense_index(
    df: DataFrame,
    order_cols: list[str | Column],
    index_col: str,
    group_cols: list[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``index_col``: the 0-based position of each row in ``order_cols`` order.

    With ``group_cols`` the numbering restarts at 0 in every group, and no
    group has to fit in one task.  ``order_cols`` must be unique per row
    (within a group); ties would be numbered in an arbitrary order.
    """
    groups = list(group_cols or [])
    n = _partition_count(df, num_partitions)
    keys = [*groups, *order_cols]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = checkpointed(
        ranged.withColumn("_part", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = tagged.groupBy(*groups, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    w = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *groups, "_part", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_start")
    )
    # Without groups the table has one row per partition, a bounded broadcast.
    starts = F.broadcast(starts) if not groups else starts
    return (
        tagged.join(starts, [*groups, "_part"])
        .withColumn(index_col, (F.col("_start") + F.col("_mid") - F.col("_first")).cast("bigint"))
        .drop("_part", "_mid", "_start", "_first")
    )


def running_offset(df: DataFrame, order_cols: list[str], weight_col: str, out_col: str,
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``weight_col`` over all rows before this one.

    Rows are ordered by ``order_cols`` (unique).  The running sum is computed
    inside each range partition, and the partition totals (one row per
    partition, a bounded broadcast) shift it to a global offset.
    """
    n = _partition_count(df, num_partitions)
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    tagged = checkpointed(ranged.withColumn("_part", F.spark_partition_id()))
    inside = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local", F.coalesce(F.sum(weight_col).over(inside), F.lit(0)))
    totals = tagged.groupBy("_part").agg(F.sum(weight_col).alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    return (
        local.join(F.broadcast(starts), "_part")
        .withColumn(out_col, (F.col("_start") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_start")
    )
