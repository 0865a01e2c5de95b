"""Trends, phrases and abbreviations against plain Python versions over the same terms."""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction

import pandas as pd
import pytest

from corpusframe.operators.text import prepare_terms
from corpusframe.plans import terms
from corpusframe.plans.text import sentence_docs


@pytest.fixture(scope="module")
def corpus(spark, odd):
    rows = pd.read_parquet(f"{odd}/sentences.parquet").drop_duplicates("sentence_id")
    return rows, prepare_terms(sentence_docs(spark, odd, ["text"])).toPandas()


def test_rising_terms(spark, odd, corpus):
    rows, found = corpus
    at = pd.to_datetime(rows.added_at, utc=True)
    month = dict(zip(rows.sentence_id, zip(at.dt.year, at.dt.month)))
    sizes, docs = Counter(month.values()), defaultdict(Counter)
    for doc, term in set(zip(found.doc_id, found.term)):
        docs[month[doc]][term] += 1
    want = []
    for y, m in sizes:
        last = (y, m - 1) if m > 1 else (y - 1, 12)
        if last not in sizes:
            continue
        rises = {t: Fraction(n, sizes[y, m]) - Fraction(docs[last][t], sizes[last]) for t, n in docs[y, m].items()}
        best = sorted((-r, t) for t, r in rises.items() if r > 0)[:10]
        want += [((y, m), i + 1, t, docs[y, m][t], docs[y, m][t] / sizes[y, m], float(-r)) for i, (r, t) in enumerate(best)]
    got = [((r["month"].year, r["month"].month), *tuple(r)[1:]) for r in terms.rising_terms(spark, odd).collect()]
    assert len(got) == len(want) > 20
    for g, w in zip(sorted(got), sorted(want)):
        assert g[:4] == w[:4] and g[4:] == pytest.approx(w[4:], rel=1e-9)


def test_equal_rises_are_ordered_by_term(spark, scratch):
    # 3/10 - 1/5 and 1/10 - 0 are equal, but not as doubles.
    old, new = ["alpha"] + ["filler"] * 4, ["alpha beta", "alpha", "alpha"] + ["filler"] * 7
    days = [(t, f"2026-01-0{i + 1} 00:00:00") for i, t in enumerate(old)] + [(t, f"2026-02-{i + 10} 00:00:00") for i, t in enumerate(new)]
    table = spark.createDataFrame([(i, t, d) for i, (t, d) in enumerate(days)], "sentence_id long, text string, day string")
    table.selectExpr("sentence_id", "'a' source", "text", "cast(day as timestamp) added_at").write.parquet(f"{scratch}/sentences.parquet")
    got = [(r["rank"], r["term"]) for r in terms.rising_terms(spark, scratch).orderBy("rank").collect()]
    assert got == [(1, "alpha"), (2, "beta")]


def test_phrases(spark, odd, corpus):
    found = corpus[1].sort_values(["doc_id", "pos"])
    found = found[found.term != ""]
    single, pairs = Counter(found.term), Counter()
    rows = list(found[["doc_id", "pos", "term"]].itertuples(index=False))
    for a, b in zip(rows, rows[1:]):
        if a.doc_id == b.doc_id and b.pos == a.pos + 1:
            pairs[a.term, b.term] += 1
    total, want = single.total(), {}
    for (a, b), n in pairs.items():
        score = math.log(n * total / (single[a] * single[b])) / math.log(total / n)
        if n >= 3 and score >= 0.3:
            want[a, b] = (n, pytest.approx(score, rel=1e-9))
    got = {(r[0], r[1]): (r[2], r[3]) for r in terms.find_phrases(spark, odd, 3, 0.3).collect()}
    assert got == want and got


def test_abbreviations(spark, odd, corpus):
    a, b = Counter(), Counter()
    for text in corpus[0].text.dropna():
        for piece in re.split(r"[\t-\r ]+", text):
            rest = piece.lstrip(string.punctuation)
            word = rest.rstrip(string.punctuation)
            if any(c.isalpha() for c in word):
                (a if rest[len(word):len(word) + 1] == "." else b)["".join(c.lower() if c in string.ascii_uppercase else c for c in word)] += 1
    p, want = a.total() / (a.total() + b.total()), {}
    for word, n in a.items():
        dots = word.count(".")
        score = 2 * (n * math.log(0.99 / p) + b[word] * math.log(0.01 / (1 - p))) * (dots + 1) / math.exp(len(word) - dots)
        if score >= 0.3:
            want[word] = (n, b[word], pytest.approx(score, rel=1e-9))
    assert {r[0]: tuple(r)[1:] for r in terms.learn_abbreviations(spark, odd).collect()} == want
    assert want
