"""From raw documents to token ids: the steps that prepare a training corpus.

Every stage takes ``(spark, docs, tables_dir)`` and returns what it kept; all but
the last return the columns of the documents table.  Each result is written as
Parquet before the next stage reads it, so a stage can be rerun by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusframe.llm.credentials import redact_secrets
from corpusframe.llm.decontamination import find_benchmark_passages
from corpusframe.llm.graph import stored
from corpusframe.llm.near_dedup import near_duplicates
from corpusframe.llm.tokens import default_vocabulary, encode_documents
from corpusframe.llm.toxicity import TOXIC_SCORE, learn_toxicity, score_toxicity
from corpusframe.sources.tables import read_table

#: Shared shingles, in percent, from which two documents count as copies.
SIMILAR_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents below the toxic score, by a tagger learned from the labelled ones."""
    field = learn_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, field).filter(F.col("toxicity") < TOXIC_SCORE).select(*docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """Store the rows with a key of their own, ``_row``, because ids can be null or repeated."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, or any if no id is known."""
    rows = _keyed(docs)
    groups = near_duplicates(rows, "_row", percent=SIMILAR_PERCENT).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "_row"))
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("first"))
    return rows.join(kept.select("first._row"), "_row", "left_semi").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    rows = _keyed(docs)
    found = find_benchmark_passages(rows, read_table(spark, tables_dir, "benchmark"), "_row")
    hit = found.filter(F.size("spans") > 0).select(F.col("id").alias("_row"))
    return rows.join(hit, "_row", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every document."""
    return encode_documents(docs, default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_benchmark_passages),
    ("secrets", hide_secrets),
    ("token_ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send the ``documents`` table through all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
