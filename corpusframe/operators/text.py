"""Text preparation of a document table: tokenize, strip, stem, remove stop words.

Documents are rows ``(doc_id, text, ...)``; token tables are long rows
``(doc_id, pos, token)`` where ``pos`` is the token's 0-based position in the
tokenizer output, so later filters leave gaps instead of renumbering.
For single tokens, tokenizing, stripping and filtering are JVM expressions, and only
the stemmer is Python.  Where whole texts are prepared, Python does the same for each
distinct word of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusframe.functions.stemming import stem_tokens, text_stems
from corpusframe.functions.text_rules import default_exclusions, strip_ascii_punctuation, treebank_tokens


def tokenize(docs: DataFrame, keep_cols: Iterable[str] = (), text_col: str = "text") -> DataFrame:
    """One row per token: ``keep_cols..., doc_id, pos, token``; null text has no tokens."""
    keep = [c for c in keep_cols if c != "doc_id"]
    return docs.select(
        *keep, "doc_id", F.posexplode(treebank_tokens(F.col(text_col))).alias("pos", "token")
    ).withColumn("pos", F.col("pos").cast("int"))


def strip_punctuation(tokens: DataFrame) -> DataFrame:
    """Remove ASCII punctuation from both ends of every token; empty tokens stay."""
    return tokens.withColumn("token", strip_ascii_punctuation(F.col("token")))


def stem(tokens: DataFrame) -> DataFrame:
    """Replace every token by its Porter stem."""
    return tokens.withColumn("token", stem_tokens(F.col("token")))


def remove_stop_words(tokens: DataFrame, words: Iterable[str] | None = None) -> DataFrame:
    """Drop tokens equal (exactly, case-sensitively) to an excluded word.

    The default list holds English stop words, single lowercase letters,
    single digits, ASCII punctuation and ``; the empty token is kept.  The
    list is a literal set, planned as a hash-set membership test.
    """
    excluded = list(default_exclusions() if words is None else words)
    return tokens.where(~F.col("token").isin(excluded))


def remove_listed_words(tokens: DataFrame, word_table: DataFrame, word_col: str = "word") -> DataFrame:
    """Drop tokens found in a caller-supplied table of words (exact strings).

    The distinct words are anti-joined; a short list is broadcast by the
    optimizer and a long one is shuffled on the token.
    """
    words = word_table.select(F.col(word_col).alias("_word")).distinct()
    return tokens.join(words, tokens["token"] == words["_word"], "left_anti")


def prepare_terms(docs: DataFrame, keep_cols: Iterable[str] = (), text_col: str = "text") -> DataFrame:
    """Terms of every document: tokenize, strip, stem, remove stop words.

    Columns ``keep_cols..., doc_id, pos, term``.  A document without terms
    has no rows but still counts as a document for the models.  The stemmer gets
    whole documents, and tokens become rows afterwards.
    """
    keep = [c for c in keep_cols if c != "doc_id"]
    stems = with_stem_array(docs.select(*keep, "doc_id", F.col(text_col).alias("_text")), "_stems", "_text")
    tokens = remove_stop_words(stems.select(*keep, "doc_id", F.posexplode("_stems").alias("pos", "token")))
    return tokens.withColumnRenamed("token", "term")


def stem_dictionary(stripped: DataFrame) -> DataFrame:
    """Every distinct stripped token with its stem and number of occurrences.

    Occurrences are counted with partial aggregation, and the stemmer then
    runs once per distinct token.
    """
    counts = stripped.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.select("token", stem_tokens(F.col("token")).alias("stem"), "occurrences")


def is_term(stem: Column) -> Column:
    """Whether a stem is none of the words that preparation removes."""
    return ~stem.isin(list(default_exclusions()))


def with_stem_array(df: DataFrame, out_col: str, text_col: str = "text") -> DataFrame:
    """Add the stems of all tokens of each text as an array, in order and before any is removed."""
    return df.withColumn(out_col, text_stems(F.col(text_col)))


def with_term_array(df: DataFrame, out_col: str = "terms", text_col: str = "text") -> DataFrame:
    """Add the terms of each text as an array (tokenize, strip, stem, filter), in order.

    The stemmer runs in its own projection so that the stop-word filter sees
    a plain column.
    """
    return with_stem_array(df, "_stemmed", text_col).withColumn(out_col, F.filter("_stemmed", is_term)).drop("_stemmed")


def with_term_counts(df: DataFrame, terms_col: str, out_col: str) -> DataFrame:
    """Add ``ARRAY<STRUCT<term, tf>>``: each distinct term of an array with its count.

    The array is sorted once (in its own projection) and the runs of equal
    values are counted, so the cost is one sort per document.
    """
    sorted_df = df.withColumn("_sorted", F.array_sort(F.col(terms_col)))
    s = F.col("_sorted")
    n = F.size(s)
    ends_df = sorted_df.withColumn(
        "_ends",
        F.filter(
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
            lambda i: (i <= n) & ((i == n) | (F.element_at(s, i) != F.element_at(s, i + 1))),
        ),
    )
    ends = F.col("_ends")
    pairs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(ends), F.lit(1))),
        lambda j: F.struct(
            F.element_at(s, F.element_at(ends, j)).alias("term"),
            (F.element_at(ends, j) - F.when(j > 1, F.element_at(ends, j - 1)).otherwise(F.lit(0))).cast("bigint").alias("tf"),
        ),
    )
    empty = F.array().cast("array<struct<term:string,tf:bigint>>")
    return ends_df.withColumn(out_col, F.when(n == 0, empty).otherwise(pairs)).drop("_sorted", "_ends")
