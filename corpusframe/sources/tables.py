"""Reading the input tables.

Every table lives as ``<tables_dir>/<name>.parquet``.  Readers select only the
columns a job needs so that the parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def sentence_documents(sentences: DataFrame) -> DataFrame:
    """One document per ``sentence_id``.

    Redelivered rows are exact copies of an earlier row, so keeping any one
    copy per id is exact.  The result has ``doc_id`` (the sentence id),
    ``source``, ``text`` and ``added_at``.
    """
    return (
        sentences.select(
            F.col("sentence_id").alias("doc_id"), "source", "text", "added_at"
        )
        .dropDuplicates(["doc_id"])
    )


def shared_documents(documents: DataFrame) -> DataFrame:
    """The multilingual ``documents`` table as ``doc_id, text, lang``; ids are unique."""
    return documents.select("doc_id", "text", "lang")


def score_records(score_sheets: DataFrame) -> DataFrame:
    """One score record per ``sheet_id``; repeated rows are exact copies."""
    return score_sheets.dropDuplicates(["sheet_id"])


def small_for_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven small.

    Above the bound the frame is returned unchanged and Spark plans a shuffle
    join instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
