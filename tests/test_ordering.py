"""Distributed dense positions and running offsets against plain Python."""

from __future__ import annotations

import random

from corpusframe.operators.ordering import dense_index, running_offset


def test_dense_index_over_sparse_ids(spark):
    random.seed(5)
    ids = random.sample(range(10**12), 5000)
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(7)
    got = {r["id"]: r["pos"] for r in dense_index(df, ["id"], "pos").collect()}
    assert got == {v: i for i, v in enumerate(sorted(ids))}


def test_dense_index_restarts_per_group(spark):
    random.seed(6)
    rows = [(random.choice("abc") if random.random() < 0.9 else "hot", random.random()) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = sorted((r["g"], r["x"], r["pos"]) for r in dense_index(df, ["x"], "pos", group_cols=["g"]).collect())
    want = []
    for g in sorted({r[0] for r in rows}):
        xs = sorted(x for gg, x in rows if gg == g)
        want += [(g, x, i) for i, x in enumerate(xs)]
    assert got == sorted(want)


def test_running_offset(spark):
    rows = [(f"f{i:03d}", (i * 7) % 5) for i in range(200)]
    df = spark.createDataFrame(rows, "name string, n long")
    got = {r["name"]: r["off"] for r in running_offset(df, ["name"], "n", "off").collect()}
    acc, want = 0, {}
    for name, n in rows:
        want[name] = acc
        acc += n
    assert got == want
