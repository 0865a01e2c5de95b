"""Text-preparation jobs over the ``sentences`` table.

Documents are one per ``sentence_id`` (redelivered rows are exact copies).
Every job selects only the columns it needs, so the parquet scan reads
nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusframe.operators import text as T
from corpusframe.session import scratch_dir
from corpusframe.sources.tables import read_table, small_for_broadcast

#: Sentences whose text one task prepares.
TASK_SENTENCES = 30_000
DEFAULT_STOP_LISTS = ("english_basic", "letters_digits", "punctuation")


def sentence_docs(spark: SparkSession, tables_dir: str, columns: Sequence[str] = ("source", "text", "added_at")) -> DataFrame:
    """``doc_id`` plus ``columns``, one row per sentence id.

    Preparing text takes far longer than reading it, so the number of partitions
    follows the number of rows, not their bytes.
    """
    raw = read_table(spark, tables_dir, "sentences").select("sentence_id", *columns)
    if "text" in columns:
        raw = raw.repartition(max(spark.sparkContext.defaultParallelism, -(-raw.count() // TASK_SENTENCES)), "sentence_id")
    return raw.dropDuplicates(["sentence_id"]).withColumnRenamed("sentence_id", "doc_id")


def tokenize_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treebank-style tokens of every sentence: ``doc_id, pos, token``."""
    return T.tokenize(sentence_docs(spark, tables_dir, ["text"])).select("doc_id", "pos", "token")


def strip_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens without leading and trailing ASCII punctuation."""
    return T.strip_punctuation(tokenize_corpus(spark, tables_dir))


def stem_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Porter stems of the stripped tokens: ``doc_id, pos, token``."""
    return T.stem(strip_punctuation(spark, tables_dir))


def stem_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct stripped token with its stem and occurrence count."""
    return T.stem_dictionary(strip_punctuation(spark, tables_dir)).select("token", "stem", "occurrences")


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stemmed tokens without the built-in English exclusion list."""
    kept = T.remove_stop_words(stem_corpus(spark, tables_dir))
    return kept.select("doc_id", "pos", F.col("token").alias("term"))


def remove_stop_words_from_table(
    spark: SparkSession, tables_dir: str, lists: Sequence[str] = DEFAULT_STOP_LISTS
) -> DataFrame:
    """Stemmed tokens without the words of the named lists in ``stop_lists``."""
    words = read_table(spark, tables_dir, "stop_lists").where(F.col("list_name").isin(list(lists)))
    kept = T.remove_listed_words(stem_corpus(spark, tables_dir), small_for_broadcast(words.select("word").distinct()))
    return kept.select("doc_id", "pos", F.col("token").alias("term"))


def prepare_terms(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Terms of every sentence, written as a terms table and read back."""
    out = out_dir or scratch_dir(spark, "terms")
    terms = T.prepare_terms(sentence_docs(spark, tables_dir, ["text"])).select("doc_id", "pos", "term")
    terms.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def source_text_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: documents, null ones, empty ones, tokens, terms, distinct terms.

    Each text is prepared once.  A document gives one row for each of its distinct
    terms, and the first of them, or a row without a term, carries its counts.
    """
    docs = sentence_docs(spark, tables_dir, ["source", "text"])
    stems = T.with_stem_array(docs.select("source", "text"), "stems")
    terms = stems.select("source", F.col("text").isNull().alias("is_null"), F.size("stems").alias("n_tokens"),
                         F.filter("stems", T.is_term).alias("terms"))
    rows = terms.select("source", "is_null", "n_tokens", F.size("terms").alias("n_terms"),
                        F.posexplode_outer(F.array_distinct("terms")).alias("pos", "term"))
    first = F.coalesce("pos", F.lit(0)) == 0
    counts = {"docs": F.lit(1), "null_docs": F.col("is_null").cast("int"), "empty_docs": (F.col("n_terms") == 0).cast("int"),
              "tokens": F.col("n_tokens"), "terms": F.col("n_terms")}
    per_term = rows.groupBy("source", "term").agg(*(F.sum(F.when(first, n).otherwise(0)).alias(c) for c, n in counts.items()))
    return per_term.groupBy("source").agg(*(F.sum(c).alias(c) for c in counts), F.count("term").alias("distinct_terms"))


def approx_distinct_terms_per_source(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per source: exact document count and a HyperLogLog++ estimate of distinct terms."""
    docs = sentence_docs(spark, tables_dir, ["source", "text"])
    terms = T.prepare_terms(docs, keep_cols=["source"])
    estimate = terms.groupBy("source").agg(F.approx_count_distinct("term", rsd).alias("distinct_terms"))
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("docs"))
    return counts.join(estimate, "source", "left").select(
        "source", "docs", F.coalesce("distinct_terms", F.lit(0)).cast("bigint").alias("distinct_terms")
    )
