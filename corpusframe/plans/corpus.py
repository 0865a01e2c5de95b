"""Corpus-wide models: one vocabulary, IDF and weighting for a whole scope.

The scope is the entire sentence table, or one group per value of the
grouping columns (``lang``, ``source``).  Counts are partially aggregated
before every shuffle; term ids come from a distributed dense index; the IDF
is joined to the document-term counts through salted keys, because a few
terms (the empty term above all) occur in most documents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corpusframe.operators import text as T
from corpusframe.operators import weighting as W
from corpusframe.operators.clustering import spherical_kmeans
from corpusframe.operators.joins import salted_lookup
from corpusframe.operators.neighbours import top_similar
from corpusframe.operators.ordering import dense_index
from corpusframe.plans.text import sentence_docs
from corpusframe.session import scratch_dir
from corpusframe.sources.tables import read_table

DEFAULT_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
_NULL_SCOPE = "\x00null"


def _write(spark: SparkSession, df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    out = out_dir or scratch_dir(spark, name)
    df.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def scope_bag_of_words(docs: DataFrame, group_cols: list[str], unique: bool = True) -> DataFrame:
    """Document-term counts of ``docs`` (``doc_id, text, G...``).

    With ``unique`` every id has one row, so each text is counted by itself;
    otherwise the counts of rows that share an id are added up.
    """
    stems = T.with_stem_array(docs.select(*group_cols, "doc_id", "text"), "term").drop("text")
    counts = W.bag_of_words(stems, group_cols).where(T.is_term(F.col("term")))
    return counts if unique else counts.groupBy(*group_cols, "doc_id", "term").agg(F.sum("tf").alias("tf"))


def stored_bag_of_words(docs: DataFrame, group_cols: list[str], unique: bool = True) -> DataFrame:
    """The same counts as a written table, so that several readers prepare the text once."""
    return _write(docs.sparkSession, scope_bag_of_words(docs, group_cols, unique), None, "bag_of_words")


def scope_weights(docs: DataFrame, group_cols: list[str], keep_ids: bool = True, unique: bool = True) -> DataFrame:
    """Normalized TF-IDF weights with one model per scope: ``G..., doc_id, term, [term_id], weight``."""
    bow = stored_bag_of_words(docs, group_cols, unique)
    if keep_ids:
        vocab = W.corpus_vocabulary(bow, group_cols)
    else:
        vocab = W.term_statistics(bow, group_cols).select(*group_cols, "term", "df")
    idf = W.fit_idf(vocab, W.document_counts(docs, group_cols), group_cols)
    return W.apply_tfidf(bow, idf, group_cols, keep_ids=keep_ids)


def build_vocabulary_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``term, term_id, df, cf`` over all sentences, written as the vocabulary table."""
    bow = scope_bag_of_words(sentence_docs(spark, tables_dir, ["text"]), [])
    vocab = W.corpus_vocabulary(bow, []).select("term", "term_id", "df", "cf")
    return _write(spark, vocab, out_dir, "vocabulary")


def bag_of_words_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``doc_id, term_id, tf`` with corpus-wide ids, written as the document-term table."""
    bow = stored_bag_of_words(sentence_docs(spark, tables_dir, ["text"]), [])
    vocab = W.corpus_vocabulary(bow, []).select("term", "term_id")
    out = salted_lookup(bow, vocab, ["term"], "doc_id").select("doc_id", "term_id", "tf")
    return _write(spark, out, out_dir, "doc_term")


def corpus_weights(spark: SparkSession, tables_dir: str, keep_ids: bool = False) -> DataFrame:
    return scope_weights(sentence_docs(spark, tables_dir, ["text"]), [], keep_ids=keep_ids)


def apply_tfidf_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``doc_id, term, weight`` with one IDF over the corpus, written as the weights table."""
    weights = corpus_weights(spark, tables_dir).select("doc_id", "term", "weight")
    return _write(spark, weights, out_dir, "weights")


def similar_documents_tfidf(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """``doc_id, rank, other_id, similarity``: each sentence's ``k`` nearest others by TF-IDF cosine.

    The corpus-wide vectors have unit length, so the cosine is the dot product
    over shared terms; the search is exact without comparing every pair.
    """
    return top_similar(corpus_weights(spark, tables_dir).select("doc_id", "term", "weight"), k=k)


def cluster_sentences(spark: SparkSession, tables_dir: str, k: int = 20, out_dir: str | None = None) -> DataFrame:
    """``doc_id, cluster, similarity``: the sentences in ``k`` topics by the likeness of their TF-IDF vectors.

    Sentences without weights have no cluster.  Members and cluster centres are
    written as tables.
    """
    out = out_dir or scratch_dir(spark, "clusters")
    docs = sentence_docs(spark, tables_dir, ["text"])
    weights = _write(spark, scope_weights(docs, [], keep_ids=False).select("doc_id", "term", "weight"), out + "/weights", "weights")
    members, centres = spherical_kmeans(weights, k)
    centres.write.mode("overwrite").parquet(out + "/centres")
    return _write(spark, docs.select("doc_id").join(members, "doc_id", "left"), out + "/members", "members")


def top_terms_corpus(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` terms found in the most sentences: ``rank, term, df``.

    The global top-k is a sort with a limit, which Spark plans as a per-task
    top-k followed by a merge of ``k`` rows per task.
    """
    bow = scope_bag_of_words(sentence_docs(spark, tables_dir, ["text"]), [])
    stats = W.term_statistics(bow, []).select("term", "df")
    top = stats.orderBy(F.col("df").desc(), F.col("term").asc()).limit(k)
    w = Window.orderBy(F.col("df").desc(), F.col("term").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "df")


def top_terms_per_source(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per source, the ``k`` terms with the largest summed corpus-wide TF-IDF weight."""
    docs = sentence_docs(spark, tables_dir, ["text", "source"])
    weights = scope_weights(docs.select("doc_id", "text"), [], keep_ids=False)
    sources = docs.select("doc_id", "source")
    # Decimals add up to the same score in any row order, so equal scores tie.
    score = F.sum(F.col("weight").cast("decimal(18,15)")).cast("double")
    scored = weights.join(sources, "doc_id").groupBy("source", "term").agg(score.alias("score"))
    w = Window.partitionBy("source").orderBy(F.col("score").desc(), F.col("term").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("source", F.col("rank").cast("int").alias("rank"), "term", "score")


def tfidf_documents_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weights of the multilingual ``documents`` table, one IDF per language."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    # A null language is its own scope; joins on the scope key need a non-null stand-in.
    keyed = docs.withColumn("lang", F.coalesce(F.col("lang"), F.lit(_NULL_SCOPE)))
    weights = scope_weights(keyed, ["lang"], keep_ids=False, unique=False)
    lang = F.when(F.col("lang") == F.lit(_NULL_SCOPE), F.lit(None).cast("string")).otherwise(F.col("lang"))
    return weights.select("doc_id", lang.alias("lang"), "term", "weight")


def tfidf_new_documents(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """Weigh sentences arriving at or after ``cutoff`` with an IDF fitted on earlier ones.

    The fitted IDF is written as a table; terms unseen before the cutoff are
    ignored.
    """
    out = out_dir or scratch_dir(spark, "tfidf_new")
    docs = sentence_docs(spark, tables_dir, ["text", "added_at"])
    ts = F.lit(cutoff).cast("timestamp")
    fit_docs = docs.where(F.col("added_at") < ts).select("doc_id", "text")
    new_docs = docs.where(F.col("added_at") >= ts).select("doc_id", "text")
    fit_bow = scope_bag_of_words(fit_docs, [])
    stats = W.term_statistics(fit_bow, []).select("term", "df")
    idf = W.fit_idf(stats, W.document_counts(fit_docs, []), [])
    idf.select("term", "df", "n_docs", "idf").write.mode("overwrite").parquet(out + "/idf")
    stored = spark.read.parquet(out + "/idf")
    new_bow = scope_bag_of_words(new_docs, [])
    weights = W.apply_tfidf(new_bow, stored, [], keep_ids=False)
    return _write(spark, weights.select("doc_id", "term", "weight"), out + "/weights", "tfidf_new")


def vocabulary_merge(existing: DataFrame | None, merged_docs: DataFrame | None, batch_bow: DataFrame):
    """Upsert the terms of a batch of documents into a vocabulary.

    ``existing`` is ``term, term_id, df, cf``; ``merged_docs`` the ids of
    documents already counted; ``batch_bow`` the batch's ``doc_id, term, tf``.
    Documents already merged are skipped, so merging a batch twice changes
    nothing.  Existing terms keep their ids; new terms get ids from the
    current count upward, by first batch document, then code point.
    Returns ``(vocabulary, merged_docs)``.
    """
    spark = batch_bow.sparkSession
    if merged_docs is not None:
        fresh = batch_bow.join(merged_docs.select("doc_id"), "doc_id", "left_anti")
    else:
        fresh = batch_bow
    counts = fresh.groupBy("term").agg(
        F.count(F.lit(1)).alias("_df"), F.sum("tf").alias("_cf"), F.min("doc_id").alias("first")
    )
    if existing is None:
        existing = spark.createDataFrame([], "term string, term_id bigint, df bigint, cf bigint")
    n_existing = existing.count()
    merged = existing.join(counts, "term", "full_outer")
    old = merged.where(F.col("term_id").isNotNull()).select(
        "term", "term_id",
        (F.coalesce("df", F.lit(0)) + F.coalesce("_df", F.lit(0))).cast("bigint").alias("df"),
        (F.coalesce("cf", F.lit(0)) + F.coalesce("_cf", F.lit(0))).cast("bigint").alias("cf"),
    )
    new = dense_index(merged.where(F.col("term_id").isNull()).select("term", "first", "_df", "_cf"), ["first", "term"], "_idx")
    new = new.select(
        "term", (F.col("_idx") + F.lit(n_existing)).cast("bigint").alias("term_id"),
        F.col("_df").cast("bigint").alias("df"), F.col("_cf").cast("bigint").alias("cf"),
    )
    docs_done = batch_bow.select("doc_id").distinct()
    if merged_docs is not None:
        docs_done = merged_docs.select("doc_id").unionByName(docs_done).distinct()
    return old.unionByName(new), docs_done


def merge_vocabulary(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF, table_dir: str | None = None
) -> DataFrame:
    """Vocabulary of sentences before ``cutoff``, then the later batch merged in.

    The vocabulary and the ids of merged documents are stored as tables, each
    version in a folder of its own.
    """
    out = table_dir or scratch_dir(spark, "vocabulary_merge")
    docs = sentence_docs(spark, tables_dir, ["text", "added_at"])
    ts = F.lit(cutoff).cast("timestamp")
    old_docs = docs.where(F.col("added_at") < ts).select("doc_id", "text")
    batch_docs = docs.where(F.col("added_at") >= ts).select("doc_id", "text")
    old_bow = scope_bag_of_words(old_docs, [])
    base = W.corpus_vocabulary(old_bow, []).select("term", "term_id", "df", "cf")
    base.write.mode("overwrite").parquet(out + "/vocabulary/v0")
    old_docs.select("doc_id").write.mode("overwrite").parquet(out + "/merged_docs/v0")
    batch_bow = scope_bag_of_words(batch_docs, [])
    batch_bow.write.mode("overwrite").parquet(out + "/batch")
    batch = spark.read.parquet(out + "/batch")
    vocab, merged = vocabulary_merge(
        spark.read.parquet(out + "/vocabulary/v0"), spark.read.parquet(out + "/merged_docs/v0"), batch
    )
    vocab.write.mode("overwrite").parquet(out + "/vocabulary/v1")
    merged.write.mode("overwrite").parquet(out + "/merged_docs/v1")
    return spark.read.parquet(out + "/vocabulary/v1").select("term", "term_id", "df", "cf")
