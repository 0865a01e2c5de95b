"""Clusters judged on the rows returned: centres are made anew from the members."""

from __future__ import annotations

import numpy as np

from corpusframe.operators.clustering import spherical_kmeans
from corpusframe.plans import corpus


def _judge(weights, members, k):
    """Share of documents that fit another cluster better by over 0.001, and the largest error of a similarity."""
    terms, columns = np.unique(weights.term, return_inverse=True)
    docs, rows = np.unique(weights.doc_id, return_inverse=True)
    vectors = np.zeros((len(docs), len(terms)))
    vectors[rows, columns] = weights.weight
    members = members.set_index("doc_id").loc[docs]
    cluster = members.cluster.to_numpy(dtype=int)
    assert set(cluster) == set(range(k))
    centres = np.stack([vectors[cluster == j].sum(axis=0) for j in range(k)])
    fits = vectors @ (centres / np.linalg.norm(centres, axis=1)[:, None]).T
    own = fits[np.arange(len(docs)), cluster]
    return (fits.max(axis=1) > own + 0.001).mean(), np.abs(own - members.similarity).max()


def test_sentences(spark, odd, scratch):
    got = corpus.cluster_sentences(spark, odd, 6, scratch).toPandas()
    weights = spark.read.parquet(scratch + "/weights").toPandas()
    assert got.doc_id.is_unique and set(got.doc_id[got.cluster.notna()]) == set(weights.doc_id)
    assert got.similarity.isna().equals(got.cluster.isna()) and got.cluster.isna().any()
    unsettled, error = _judge(weights, got[got.cluster.notna()], 6)
    assert unsettled <= 0.005 and error < 0.001
    centres = spark.read.parquet(scratch + "/centres").toPandas()
    assert np.allclose(centres.groupby("cluster").weight.apply(lambda w: (w ** 2).sum()), 1) and centres.cluster.nunique() == 6


def test_copies_and_few_vectors(spark):
    rows = [(i, t, 1.0) for i, t in enumerate("aaaaaaaaaaaabbc")]
    table = spark.createDataFrame(rows, "doc_id long, term string, weight double")
    for k, used in ((3, 3), (5, 3)):
        members = spherical_kmeans(table, k)[0].toPandas()
        assert members.cluster.nunique() == used and np.allclose(members.similarity, 1)
    assert spherical_kmeans(table.limit(0), 3)[0].count() == 0
