"""Periodic runs against a version that tries every period at every word."""

from __future__ import annotations

import random

from corpusframe.llm import periodic_runs
from corpusframe.llm.periodic_runs import find_periodic_runs


def _plain(text):
    words, runs = (text or "").split(), {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                runs.setdefault((start, length), period)
            start = end + 1
    found = sorted((start, period, length) for (start, length), period in runs.items())
    kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, p, n in found)]
    return found, " ".join(kept)


def _texts():
    rng = random.Random(3)
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "x " * 500, "Ä ö Ä ö Ä ö Ä ö\tend"]
    for _ in range(60):
        words = []
        while len(words) < rng.choice([20, 200, 900]):
            cycle = [rng.choice("abc") for _ in range(rng.choice([1, 2, 3, 7, 30, 80]))]
            words += (cycle * rng.randint(1, 9))[:-rng.randint(1, len(cycle)) or None]
        texts.append(" ".join(words))
    return texts


def test_all_periods_and_tiles(spark, monkeypatch):
    texts = _texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[-1], "y"), (3, texts[-2], "z"), (3, texts[-2], "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(4)
    want = sorted(((i, *_plain(t)) for i, t, _ in rows), key=repr)
    monkeypatch.setattr(periodic_runs, "TILE_WORDS", 64)
    for tile_bytes in (1 << 16, 100):
        got = find_periodic_runs(docs, tile_bytes=tile_bytes).collect()
        assert sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in got), key=repr) == want


def test_no_rows(spark):
    assert find_periodic_runs(spark.createDataFrame([], "doc_id string, text string")).count() == 0
