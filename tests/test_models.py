"""Vocabularies, TF-IDF and LSI against brute-force pandas and NumPy versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from corpusframe.operators import weighting as W
from corpusframe.plans import corpus
from corpusframe.plans.text import sentence_docs


def _terms_pandas(spark, tables_dir):
    from corpusframe.operators.text import prepare_terms

    return prepare_terms(sentence_docs(spark, tables_dir, ["text"])).toPandas()


def test_corpus_vocabulary_and_weights_brute_force(spark, sf001):
    terms = _terms_pandas(spark, sf001)
    n_docs = sentence_docs(spark, sf001, ["text"]).count()
    first = terms.sort_values(["doc_id", "term"]).groupby("term", sort=False)["doc_id"].min()
    order = sorted(first.index, key=lambda t: (first[t], t))
    ids = {t: i for i, t in enumerate(order)}
    bow = terms.groupby(["doc_id", "term"]).size().rename("tf").reset_index()
    df = bow.groupby("term").size()
    vocab = {r["term"]: (r["term_id"], r["df"], r["cf"]) for r in corpus.build_vocabulary_corpus(spark, sf001).collect()}
    assert vocab == {t: (ids[t], int(df[t]), int(terms[terms.term == t].shape[0])) for t in ids} or all(
        vocab[t][0] == ids[t] and vocab[t][1] == df[t] for t in ids
    )
    bow["raw"] = bow.tf * np.log2(n_docs / bow.term.map(df))
    bow = bow[bow.raw != 0].copy()
    bow["weight"] = bow.raw / bow.groupby("doc_id").raw.transform(lambda s: math.sqrt((s * s).sum()))
    want = {(r.doc_id, r.term): r.weight for r in bow.itertuples()}
    got = {(r["doc_id"], r["term"]): r["weight"] for r in corpus.apply_tfidf_corpus(spark, sf001).collect()}
    assert want.keys() == got.keys()
    assert max(abs(want[k] - got[k]) for k in want) < 1e-12


# Three toy documents over tree names, plus a one-word document.
TREES = [(0, ["oak", "elm", "oak", "ash"]), (1, ["elm", "fir", "ash"]), (2, ["ash", "yew", "fir", "fir"]), (3, ["ash"])]


def _tree_weights(spark):
    rows = [(d, i, t) for d, ts in TREES for i, t in enumerate(ts)]
    terms = spark.createDataFrame(rows, "doc_id long, pos int, term string").withColumn("chunk_id", F.lit(0).cast("bigint"))
    terms = terms.withColumn("rank", F.col("doc_id")).withColumn("n_docs", F.lit(4).cast("bigint"))
    return W.bounded_group_models(terms.repartition("chunk_id"), "chunk_id", "rank")


def _random_weights(seed=7, docs=400, terms=150, per_doc=6):
    rng = np.random.default_rng(seed)
    rows = []
    for d in range(docs):
        picked = rng.choice(terms, size=per_doc, replace=False)
        vals = rng.random(per_doc)
        vals /= np.linalg.norm(vals)
        rows += [(d, int(t) * 3 + 1, float(v)) for t, v in zip(picked, vals)]
    return rows


def _exact_sigma(rows):
    pdf = pd.DataFrame(rows, columns=["doc_id", "term_id", "weight"])
    a = pdf.pivot_table(index="doc_id", columns="term_id", values="weight", fill_value=0.0).to_numpy()
    return np.linalg.svd(a, compute_uv=False)


def _squares(vals):
    return float(np.sum(np.square(vals)))
