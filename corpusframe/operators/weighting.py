"""Vocabularies, bag-of-words counts, IDF and TF-IDF weights, per model scope.

A model scope is given by grouping columns ``G``: ``["chunk_id"]`` fits one
model per chunk of consecutive documents, ``["source"]`` one per file, and
``[]`` one for the whole corpus.

Definitions, per scope:

* term ids start at 0 and follow the first document (in document order) that
  contains the term, then code-point order among the terms new there;
* ``df`` is the number of documents containing the term, ``cf`` its number of
  occurrences, ``N`` the number of documents of the scope, empty ones included;
* ``idf = log2(N / df)`` (unsmoothed; a term in every document gets 0);
* a weight is ``tf * idf``; zero weights are dropped and each document's
  remaining weights are divided by their L2 norm.

Two plans compute these.  ``bounded_group_models`` is for scopes whose groups
are small by construction (chunks): the input is partitioned by the group
once, every group becomes one row, and NumPy computes thousands of them in each
call, with no join and no sort of single terms.  The ``corpus_*`` functions handle unbounded scopes: counts are
partially aggregated, frequent terms are joined through a salted lookup, and
term ids come from a distributed dense index.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from corpusframe.functions.stemming import as_lists, count_values, list_lengths
from corpusframe.operators.joins import salted_lookup
from corpusframe.operators.ordering import dense_index


def log2_ratio(n, df):
    return F.log2(n.cast("double") / df.cast("double"))


# --- bounded groups (chunks) -------------------------------------------------


def with_group_size(docs: DataFrame, group_cols: str | list[str] = "chunk_id") -> DataFrame:
    """Partition documents by their (small) group and attach ``n_docs`` per group."""
    groups = [group_cols] if isinstance(group_cols, str) else list(group_cols)
    part = docs.repartition(*groups)
    return part.withColumn("n_docs", F.count(F.lit(1)).over(Window.partitionBy(*groups)))


#: Terms of small groups that are computed together.
_TERMS = 500_000
_ENTRY = StructType([StructField(name, kind) for name, kind in {
    "doc_id": LongType(), "at": LongType(), "n_docs": LongType(), "term_id": IntegerType(), "tf": LongType(), "df": LongType(),
    "cf": LongType(), "new": BooleanType(), "term": StringType(), "weight": DoubleType()}.items()])


def _numbered(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each row's combination of ``keys`` in sorted order, and one row of every combination."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new |= np.append(True, np.diff(key[order]) != 0)[:len(order)]
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.cumsum(new) - 1
    return numbers, order[new]


def _group_models(groups: pa.Array) -> pa.Array:
    """The models of groups, each a list of documents ``at, doc_id, n_docs, terms``, as one list of entries a group."""
    rows = groups.flatten()
    at, doc_id, n_docs = (rows.field(c).to_numpy() for c in ("at", "doc_id", "n_docs"))
    group = np.repeat(np.arange(len(groups)), list_lengths(groups))
    doc, sample = _numbered(group, at, doc_id)
    owner, _ = _numbered(group[sample], doc_id[sample])  # documents are scaled by their id
    place, _ = _numbered(group[sample], at[sample])
    terms = rows.field("terms")
    words = terms.flatten().dictionary_encode()
    by_code_point = pc.sort_indices(words.dictionary).to_numpy()
    dictionary = words.dictionary.take(pa.array(by_code_point))
    code = np.empty(len(by_code_point), np.int64)
    code[by_code_point] = np.arange(len(by_code_point))

    # One entry for each term of a document, sorted by term, then group, then place.
    n = max(1, len(sample))
    entries, tf = np.unique(code[words.indices.to_numpy()] * n + np.repeat(doc, list_lengths(terms)), return_counts=True)
    term, doc = np.divmod(entries, n)
    group = group[sample][doc]
    new = (np.diff(term, prepend=-1) != 0) | (np.diff(group, prepend=-1) != 0)
    start, of = np.flatnonzero(new), np.cumsum(new) - 1
    df = np.diff(np.append(start, len(term)))
    cf = np.add.reduceat(tf, start) if len(start) else tf
    order = np.lexsort((term[start], place[doc[start]]))  # places rise with the group
    term_id = np.empty(len(start), np.int64)
    term_id[order] = np.arange(len(start)) - np.searchsorted(group[start][order], group[start][order])
    docs = n_docs[sample][doc]
    raw = tf * (np.log(docs / df[of]) / np.log(2))
    # Squares are added up in the order of term ids, so that documents with like counts round alike.
    back = np.lexsort((term_id[of], doc))
    norm = np.sqrt(np.bincount(owner[doc[back]], (raw * raw)[back]))[owner[doc]]
    weight = np.divide(raw, norm, out=np.zeros(len(raw)), where=raw != 0)

    values = {"doc_id": doc_id[sample][doc], "at": at[sample][doc], "n_docs": docs, "term_id": term_id[of].astype(np.int32),
              "tf": tf, "df": df[of], "cf": cf[of], "new": new}
    columns = {c: pa.array(v[back]) for c, v in values.items()}
    columns |= {"term": dictionary.take(pa.array(term[back])), "weight": pa.array(weight[back], mask=raw[back] == 0)}
    return as_lists(np.bincount(group, minlength=len(groups)), pa.StructArray.from_arrays([*columns.values()], [*columns]))


@F.arrow_udf(ArrayType(_ENTRY))
def _models_udf(groups: pa.Array) -> pa.Array:
    sizes = np.add.reduceat(np.append(list_lengths(groups.flatten().field("terms")), 0),
                            np.append(0, np.cumsum(list_lengths(groups)))[:-1]) if len(groups) else np.zeros(0, np.int64)
    ends, a, parts = np.cumsum(sizes), 0, []
    while a < len(groups) or not parts:  # as many groups as hold _TERMS terms, at least one
        b = max(a + 1, int(np.searchsorted(ends, (ends[a - 1] if a else 0) + _TERMS, side="right")))
        parts.append(_group_models(groups.slice(a, b - a)))
        a = b
    return pa.concat_arrays(parts)


def bounded_group_models(
    terms: DataFrame, group_cols: str | list[str] = "chunk_id", order_col: str = "rank", packed: bool = False
) -> DataFrame:
    """Bag of words with vocabulary, IDF and normalized weight, per small group.

    ``terms`` rows are ``G..., doc_id, order_col, n_docs, term`` and must come
    from documents partitioned by ``G`` (``with_group_size``); ``term`` may also be
    an array of all terms of a document.  Returns one row per (document, distinct
    term): ``G..., doc_id, order_col, n_docs, term, term_id, tf, df, cf, new, idf,
    weight`` where ``new`` marks the first document of the group with the term and
    weight is null for dropped zero weights.  With ``packed`` every group stays one
    row ``G..., models``, as ``fit_small_groups`` takes it without another shuffle.
    """
    groups = [group_cols] if isinstance(group_cols, str) else list(group_cols)
    listed = F.col("term") if isinstance(terms.schema["term"].dataType, ArrayType) else F.array("term")
    row = F.struct(F.col(order_col).cast("bigint").alias("at"), "doc_id", "n_docs", listed.alias("terms"))
    gathered = terms.groupBy(*groups).agg(F.collect_list(row).alias("_rows"))
    if packed:
        return gathered.select(*groups, _models_udf("_rows").alias("models"))
    models = gathered.select(*groups, F.inline(_models_udf("_rows")))
    order_type = terms.schema[order_col].dataType
    return models.select(
        *groups, "doc_id", *([] if order_col == "doc_id" else [F.col("at").cast(order_type).alias(order_col)]), "n_docs", "term",
        "term_id", "tf", "df", "cf", "new", log2_ratio(F.col("n_docs"), F.col("df")).alias("idf"), "weight",
    )


# --- unbounded scopes ---------------------------------------------------------


def bag_of_words(terms: DataFrame, group_cols: list[str]) -> DataFrame:
    """``G..., doc_id, term, tf``: the count of each term in each document.

    ``term`` may also be an array of all terms of a document.  Such documents are
    counted where they are, without a shuffle, so every id must have one row.
    """
    if isinstance(terms.schema["term"].dataType, ArrayType):
        return terms.select(*group_cols, "doc_id", F.inline(count_values(F.col("term"))))
    return terms.groupBy(*group_cols, "doc_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def document_counts(docs: DataFrame, group_cols: list[str]) -> DataFrame:
    """``G..., n_docs``: documents per scope, empty ones included."""
    if not group_cols:
        return docs.agg(F.count(F.lit(1)).alias("n_docs"))
    return docs.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n_docs"))


def term_statistics(bow: DataFrame, group_cols: list[str], order_col: str = "doc_id") -> DataFrame:
    """``G..., term, df, cf, first``: partial-then-final aggregation per term."""
    return bow.groupBy(*group_cols, "term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cf"), F.min(order_col).alias("first")
    )


def corpus_vocabulary(bow: DataFrame, group_cols: list[str], order_col: str = "doc_id") -> DataFrame:
    """``G..., term, term_id, df, cf`` with ids by first document, then term."""
    stats = term_statistics(bow, group_cols, order_col)
    indexed = dense_index(stats, ["first", "term"], "term_id", group_cols=group_cols)
    return indexed.select(*group_cols, "term", "term_id", "df", "cf")


def with_scope_size(table: DataFrame, counts: DataFrame, group_cols: list[str], spread_col: str) -> DataFrame:
    """Attach ``n_docs`` of each row's scope.

    Without groups the count is one scalar.  Per-group counts hold one row
    per group and are joined through a salted lookup, since one group may hold
    a large share of the rows.
    """
    if not group_cols:
        n_docs = counts.first()["n_docs"]
        return table.withColumn("n_docs", F.lit(n_docs).cast("bigint"))
    return salted_lookup(table, counts, group_cols, spread_col=spread_col)


def fit_idf(vocab: DataFrame, counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """``G..., term, term_id, df, n_docs, idf``."""
    with_n = with_scope_size(vocab, counts, group_cols, spread_col="term")
    return with_n.withColumn("idf", log2_ratio(F.col("n_docs"), F.col("df")))


def apply_tfidf(bow: DataFrame, idf: DataFrame, group_cols: list[str], keep_ids: bool = True) -> DataFrame:
    """``G..., doc_id, term, [term_id], weight``: normalized non-zero TF-IDF weights.

    The IDF lookup is joined through salted keys so that terms found in most
    documents do not land in one task; the norm is a window per document.
    """
    cols = [*group_cols, "term", "idf"] + (["term_id"] if keep_ids else [])
    lookup = idf.where(F.col("idf") != 0).select(*cols)
    joined = salted_lookup(bow, lookup, [*group_cols, "term"], spread_col="doc_id")
    raw = joined.withColumn("_raw", F.col("tf").cast("double") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(*group_cols, "doc_id")))
    out = raw.withColumn("weight", F.col("_raw") / norm)
    return out.select(*group_cols, "doc_id", "term", *(["term_id"] if keep_ids else []), "weight")
