"""Stages of the corpus preparation on invented documents."""

from __future__ import annotations

import corpus_pipeline

_COLUMNS = "doc_id long, text string, lang string"


def _words(name: str, count: int) -> list[str]:
    return [f"{name}{i}" for i in range(count)]


def test_near_copies_are_dropped_from_80_percent_on(spark):
    words = _words("w", 104)  # 100 shingles
    changed = words[:50] + ["x"] + words[51:99] + ["y"] * 5
    shingles = [{tuple(t[i:i + 5]) for i in range(100)} for t in (words, changed)]
    assert 0.8 <= len(shingles[0] & shingles[1]) / len(shingles[0] | shingles[1]) < 0.85
    docs = spark.createDataFrame([(2, " ".join(words), "a"), (1, " ".join(changed), "b"), (3, "other", "c")], _COLUMNS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 3]


def test_near_copies_with_null_and_repeated_ids(spark):
    a, b, c, d = (" ".join(_words(n, 30)) for n in "abcd")
    rows = [(None, a, "x"), (None, a, "x"), (5, b, "x"), (5, b, "x"), (5, c, "x"), (None, d, "x"), (9, d, "x"), (8, d, "x"), (None, None, "x")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, _COLUMNS), "").collect()
    assert sorted(((r["doc_id"], r["text"]) for r in kept), key=str) == sorted([(None, a), (5, b), (5, c), (8, d), (None, None)], key=str)


def test_benchmark_passages_with_null_and_repeated_ids(spark, scratch):
    passage, clean = " ".join(_words("q", 30)), " ".join(_words("c", 30))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(None, passage, "x"), (None, clean, "x"), (7, passage, "x"), (7, clean, "y")], _COLUMNS)
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, scratch).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in kept), key=str) == [(7, clean), (None, clean)]
