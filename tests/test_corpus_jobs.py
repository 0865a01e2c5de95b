"""Corpus-scope jobs against brute-force pandas versions built from the same terms."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from corpusframe.operators.text import prepare_terms
from corpusframe.plans import corpus, text
from corpusframe.plans.text import sentence_docs

CUT = pd.Timestamp(dt.datetime(2026, 4, 1))


def _docs_terms(spark, tables):
    docs = sentence_docs(spark, tables, ["text", "added_at", "source"])
    terms = prepare_terms(docs).toPandas()
    d = docs.select("doc_id", "source", F.col("added_at").cast("timestamp").alias("added_at"), "text").toPandas()
    d["added_at"] = pd.to_datetime(d.added_at).dt.tz_localize(None) if d.added_at.dt.tz is None else d.added_at.dt.tz_convert(None)
    return d, terms


def _vocab(terms, ids_from=0, first_docs=None):
    first = terms.groupby("term").doc_id.min()
    order = sorted(first.index, key=lambda t: (first[t], t))
    return {t: ids_from + i for i, t in enumerate(order)}


def _weights(bow, n, df):
    b = bow[bow.term.isin(df.index)].copy()
    b["raw"] = b.tf * np.log2(n / b.term.map(df))
    b = b[b.raw != 0].copy()
    b["weight"] = b.raw / b.groupby("doc_id").raw.transform(lambda s: math.sqrt((s * s).sum()))
    return {(r.doc_id, r.term): r.weight for r in b.itertuples()}


def test_merge_vocabulary_and_new_document_weights(spark, odd):
    docs, terms = _docs_terms(spark, odd)
    old_ids = set(docs[docs.added_at < CUT].doc_id)
    old, new = terms[terms.doc_id.isin(old_ids)], terms[~terms.doc_id.isin(old_ids)]
    ids = _vocab(old)
    fresh = new[~new.term.isin(ids.keys())]
    ids.update(_vocab(fresh, ids_from=len(ids)))
    df_all = terms.groupby("term").doc_id.nunique()
    cf_all = terms.groupby("term").size()
    want = {t: (i, int(df_all[t]), int(cf_all[t])) for t, i in ids.items()}
    got = {r["term"]: (r["term_id"], r["df"], r["cf"]) for r in corpus.merge_vocabulary(spark, odd).collect()}
    assert got == want
    bow_new = new.groupby(["doc_id", "term"]).size().rename("tf").reset_index()
    df_old = old.groupby("term").doc_id.nunique()
    want_w = _weights(bow_new, len(old_ids), df_old)
    got_w = {(r["doc_id"], r["term"]): r["weight"] for r in corpus.tfidf_new_documents(spark, odd).collect()}
    assert want_w.keys() == got_w.keys()
    assert max(abs(want_w[k] - got_w[k]) for k in want_w) < 1e-12


def test_weights_per_language_keep_null_language(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", "lang")
    terms = prepare_terms(docs, keep_cols=["lang"]).toPandas()
    langs = docs.select("doc_id", "lang").toPandas()
    want = {}
    for lang, group in langs.groupby(langs.lang.fillna("<null>")):
        t = terms[terms.doc_id.isin(set(group.doc_id))]
        bow = t.groupby(["doc_id", "term"]).size().rename("tf").reset_index()
        want.update(_weights(bow, len(group), t.groupby("term").doc_id.nunique()))
    got = {(r["doc_id"], r["term"]): r["weight"] for r in corpus.tfidf_documents_by_lang(spark, odd).collect()}
    assert want.keys() == got.keys()
    assert max(abs(want[k] - got[k]) for k in want) < 1e-12


def test_source_stats_and_estimates(spark, odd):
    docs, terms = _docs_terms(spark, odd)
    terms = terms.merge(docs[["doc_id", "source"]], on="doc_id")
    stats = {r["source"]: r for r in text.source_text_stats(spark, odd).collect()}
    approx = {r["source"]: r for r in text.approx_distinct_terms_per_source(spark, odd).collect()}
    for source, group in docs.groupby("source"):
        t = terms[terms.source == source]
        row = stats[source]
        assert row["docs"] == len(group)
        assert row["null_docs"] == int(group.text.isna().sum())
        assert row["empty_docs"] == len(set(group.doc_id) - set(t.doc_id))
        assert row["terms"] == len(t) and row["distinct_terms"] == t.term.nunique()
        exact = t.term.nunique()
        assert approx[source]["docs"] == len(group)
        assert abs(approx[source]["distinct_terms"] - exact) <= 0.05 * exact


def test_top_terms(spark, sf001):
    _, terms = _docs_terms(spark, sf001)
    df = terms.groupby("term").doc_id.nunique()
    ranked = sorted(df.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = [(r["rank"], r["term"], r["df"]) for r in corpus.top_terms_corpus(spark, sf001).orderBy("rank").collect()]
    assert got == [(i + 1, t, int(n)) for i, (t, n) in enumerate(ranked)]


def test_merging_a_batch_again_changes_nothing(spark):
    batch = spark.createDataFrame([(1, "b", 2), (1, "a", 1), (2, "b", 1)], "doc_id long, term string, tf long")
    once, done = corpus.vocabulary_merge(None, None, batch)
    again, _ = corpus.vocabulary_merge(once, done, batch)
    want = [("a", 0, 1, 1), ("b", 1, 2, 3)]
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect())) == want


def test_counts_and_top_terms_per_source(spark, odd):
    docs, terms = _docs_terms(spark, odd)
    ids = _vocab(terms)
    bow = terms.groupby(["doc_id", "term"]).size().rename("tf").reset_index()
    got = {tuple(r) for r in corpus.bag_of_words_corpus(spark, odd).collect()}
    assert got == {(r.doc_id, ids[r.term], r.tf) for r in bow.itertuples()}
    sources, scores = dict(zip(docs.doc_id, docs.source)), {}
    for (doc, term), weight in _weights(bow, len(docs), terms.groupby("term").doc_id.nunique()).items():
        scores.setdefault(sources[doc], {}).setdefault(term, []).append(weight)
    top = corpus.top_terms_per_source(spark, odd).toPandas()
    for source, by_term in scores.items():
        rows = top[top.source == source].sort_values("rank")
        want = sorted((math.fsum(w) for w in by_term.values()), reverse=True)[:10]
        assert list(rows["rank"]) == list(range(1, len(want) + 1))
        assert np.allclose(rows.score, want, atol=1e-9)
        assert all(abs(math.fsum(by_term[r.term]) - r.score) < 1e-9 for r in rows.itertuples())
