"""Clustering against a plain version that measures every distance."""

import hashlib

import numpy as np
import pytest

from cartlens.llm import centroids


def plain_clusters(rows, clusters, rounds):
    ids, vectors = [i for i, _ in rows], np.floor(64 * np.array([v for _, v in rows])).astype(np.int64)
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(b"1:%d" % ids[i]).hexdigest(), vectors[i].tolist()))
    centres = vectors[order[:clusters]]
    for step in range(rounds + 1):
        gaps = np.stack([np.square(vectors - c).sum(axis=1) for c in centres], axis=1)
        nearest = gaps.argmin(axis=1)
        if step < rounds:
            members = [vectors[nearest == k] for k in range(len(centres))]
            centres = np.array([m.sum(axis=0) // len(m) if len(m) else c for m, c in zip(members, centres)])
    return sorted(zip(ids, nearest.tolist(), gaps.min(axis=1).tolist())), centres


@pytest.mark.parametrize("spread", [0.02, 1.0, 40.0])
def test_equals_measuring_every_distance(spark, spread):
    random = np.random.default_rng(3)
    centres = random.normal(size=(9, 8)) * 5
    rows = [(i, (centres[i % 9] + random.normal(size=8) * spread).tolist()) for i in range(700)]
    rows += rows[:40]  # repeated vectors
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found, moved = centroids.cluster_vectors(table, clusters=9, rounds=3, dimensions=8)
    expected, centres = plain_clusters(rows, 9, 3)
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert moved.tolist() == centres.tolist()


def test_incomplete_vectors_are_left_out(spark):
    full = [0.5] * 64
    rows = [(1, full), (2, full[1:]), (3, None), (4, [None, *full[1:]]), (5, [float("nan"), *full[1:]])]
    rows += [(6, [float("-inf"), *full[1:]]), (7, [1e30, *full[1:]]), (8, [-1e30, *full[1:]]), (1, full)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, cluster string")
    found = centroids.cluster_digests(table).orderBy("vec_id").collect()
    assert [r.vec_id for r in found] == [1, 1, 7, 8]
    assert {r.distance for r in found} == {0}  # as many centroids as vectors
    assert centroids.cluster_digests(table.limit(0)).count() == 0


def test_bounds_never_exceed_the_distance():
    random = np.random.default_rng(5)
    vectors, others, pivots = (random.integers(-50, 50, (n, 6)) for n in (400, 12, 8))
    pivots[1] = pivots[0]  # a pair without distance says nothing
    bounds = centroids.lower_bounds(centroids.squared_distances(vectors, pivots), others, pivots)
    exact = centroids.squared_distances(vectors, others)
    assert (bounds <= exact).all() and bounds.mean() > 0.1 * exact.mean()
