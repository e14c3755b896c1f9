"""Clusters against a plain computation with every distance, on small random vectors."""

import hashlib
import math

import numpy as np

from jobscope.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string, vector string"


def _expected(rows, clusters, rounds, scale):
    whole = [(i, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v in rows]
    order = sorted(whole, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for i, v in order[:clusters] if i is not None]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), number) for number, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in whole:
            members.setdefault(nearest(v)[1], []).append(v)
        for number, vectors in members.items():
            centroids[number] = [sum(x) // len(vectors) for x in zip(*vectors)]
    found = [(i, *nearest(v)) for i, v in whole]
    return sorted(
        ((i, c, d, centroids[c], sum(x[1] for x in found if x[2] == c), sum(x[1] for x in found)) for i, d, c in found), key=repr
    )


def _found(spark, rows, **kw):
    table = spark.createDataFrame([(i, v, "clash", "clash") for i, v in rows], SCHEMA)
    return sorted((tuple(r) for r in clustering.cluster_vectors(table, components=4, **kw).collect()), key=repr)


def test_clusters_equal_those_from_all_distances(spark):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.integers(0, 4, 4) + rng.normal(0, 0.2, 4)).tolist()) for i in range(300)]
    rows += [rows[0], rows[0], (1000, rows[1][1]), (None, [0.5, 0.5, 0.5, 0.5])]
    # Made up: rows that take no part.
    odd = [(1001, None), (1002, [1.0]), (1003, [1.0, None, 0.0, 0.0]), (1004, [1.0, float("nan"), 0.0, 0.0]), (1005, [float("inf"), 0.0, 0.0, 0.0]), (1006, [1e30, 0.0, 0.0, 0.0]), (1007, [])]
    for clusters, rounds in ((5, 4), (8, 10)):
        assert _found(spark, rows + odd, clusters=clusters, rounds=rounds, scale=16) == _expected(rows, clusters, rounds, 16)


def test_fewer_vectors_than_clusters(spark):
    rows = [(1, [1.0, 0.0, 0.0, 0.0]), (2, [1.0, 0.0, 0.0, 0.0]), (3, [0.0, 0.0, 0.0, -0.3])]
    assert _found(spark, rows, clusters=8, scale=10) == _expected(rows, 8, 10, 10)
    assert _found(spark, []) == []
    assert _found(spark, [(None, [1.0, 0.0, 0.0, 0.0])]) == []


def test_pivots_rule_out_centroids():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-1000, 1000, (8, 3))
    vectors = centroids[rng.integers(0, 8, 5000)] + rng.integers(-20, 20, (5000, 3))
    pivots = clustering.spread_pivots(vectors[:200], 6)
    to_pivots = np.sqrt(((vectors[:, None] - pivots) ** 2).sum(axis=2).astype(float))
    nearest, distance, computed = clustering.nearest_centroids(vectors, to_pivots, centroids, pivots)
    every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (nearest == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert computed < 0.25 * every.size
