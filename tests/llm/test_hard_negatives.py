"""Hard negatives against a version that scores every pair."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from corpusframe.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, slot string"


def _plain(rows, positives=5, negatives=10):
    ids, labels = (np.array([r[i] for r in rows]) for i in (0, 1))
    vectors = np.floor(256 * np.array([r[2] for r in rows], dtype=np.float32).astype(float)).astype(int)
    out = []
    for a in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[a]]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            out += [(ids[a], ids[p], r + 1, ids[i], scores[p], scores[i]) for r, i in enumerate(fits[:negatives])]
    return sorted(tuple(map(int, row)) for row in out)


def test_every_pair_and_odd_rows(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 70))
    rows = []
    for i in range(400):
        vector = centres[i % 6] + rng.standard_normal(70)
        rows.append((i, int(rng.integers(4)), (vector / np.linalg.norm(vector)).tolist(), "x"))
    rows += [(1000 + i, rows[i][1], rows[i][2], "tie") for i in range(30)]
    odd = [(2000, None, rows[0][2], ""), (2010, 1, None, ""), (2020, 1, [None] * 70, ""), (2030, 1, [float("nan")] * 70, ""),
           (2040, 1, [float("inf")] * 70, ""), (2050, 1, [1.0, 2.0], ""), (2060, 1, [], "")]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    want = _plain(rows)
    for at_once in (10_000, 7):
        got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, anchors_at_once=at_once)
        assert sorted(map(tuple, got.collect())) == want
    assert len(want) > 100


def test_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
