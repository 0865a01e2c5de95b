"""Importance resampling against ratios counted in plain Python, and the cut against a sort."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from corpusframe.llm import quality


def test_scores_and_cut(spark, monkeypatch):
    monkeypatch.setattr(quality, "BUCKETS", 1 << 20)  # so that no two features of this test share a bucket
    rng = random.Random(4)
    texts = {i: " ".join(rng.choice("good fine clear plain".split() if i % 3 else "spam junk win plain".split())
                         for _ in range(rng.randint(1, 30))) for i in range(200)}
    texts |= {200: None, 201: "  "}
    good = [i for i in range(0, 100) if i % 3]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, good string").repartition(4)
    rows = quality.resample(docs, spark.createDataFrame([(i,) for i in good * 2], "doc_id long"), share=0.6).collect()

    features = {i: (w := (t or "").split()) + list(zip(w, w[1:])) for i, t in texts.items()}
    every, chosen = Counter(f for fs in features.values() for f in fs), Counter(f for i in good for f in features[i])
    n_every, n_chosen = every.total() + (1 << 20), chosen.total() + (1 << 20)
    got = {r["doc_id"]: r for r in rows}
    for i, fs in features.items():
        ratios = [math.log((chosen[f] + 1) / n_chosen) - math.log((every[f] + 1) / n_every) for f in fs]
        assert got[i]["score"] == pytest.approx(sum(ratios) / max(len(ratios), 1), abs=1e-9)
    assert sum(r["kept"] for r in rows) == round(0.6 * len(texts))


def test_few_good_documents_are_used(spark):
    docs = spark.createDataFrame([(i, "a b" if i % 2 else "c d") for i in range(40)], "doc_id long, text string")
    good = docs.filter("doc_id % 2 = 1").select("doc_id")
    rows = quality.resample(docs, good, good_documents=5).collect()
    assert min(r["score"] for r in rows if r["doc_id"] % 2) > max(r["score"] for r in rows if r["doc_id"] % 2 == 0)


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert quality.resample(none, none.select("doc_id")).count() == 0
