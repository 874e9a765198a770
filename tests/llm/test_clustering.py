"""Centroid clustering against a plain version in Python integers."""

from __future__ import annotations

import hashlib
import math
import random

from orderlake.llm.clustering import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(vectors: dict[int, list[int]], k: int, rounds: int):
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:k]]
    for last in [False] * rounds + [True]:
        found = {i: min(range(len(centroids)), key=lambda c: (distance(v, centroids[c]), c)) for i, v in vectors.items()}
        if last:
            return {i: (c, distance(vectors[i], centroids[c])) for i, c in found.items()}, centroids
        for c in range(len(centroids)):
            members = [vectors[i] for i in found if found[i] == c]
            if members:
                centroids[c] = [sum(column) // len(members) for column in zip(*members)]


def test_equals_plain_version(spark):
    rng = random.Random(3)
    # Quarters are exact in every float type and give many ties.
    rows = [(i, [rng.randrange(-8, 8) / 4 for _ in range(6)], "x") for i in range(300)]
    odd = [(900, None, "x"), (901, [0.5] * 5, "x"), (902, [float("nan")] * 6, "x"), (903, [float("inf")] * 6, "x"), (904, [None] * 6, "x")]
    got = cluster_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), clusters=7, rounds=3, dims=6).collect()
    want, centroids = plain_clusters({i: [math.floor(256 * x) for x in v] for i, v, _ in rows}, 7, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want
    assert {r.inertia for r in got} == {sum(d for _, d in want.values())}
    for r in got:
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(5, [1.0, 2.0], "x")] * 2, SCHEMA)
    assert [(r.cluster, r.distance) for r in cluster_vectors(one, clusters=3, dims=2).collect()] == [(0, 0)] * 2
    assert cluster_vectors(one.limit(0), dims=2).collect() == []
