"""Centroid clustering against a plain version that measures every pair."""

from hashlib import sha256

import numpy as np

from genehood.llm.clustering import SortedCentroids, cluster_vectors


def test_nearest_centroid_matches_all_distances():
    numbers = np.random.default_rng(2)
    for dims, spread in ((1, 5), (3, 4), (64, 300)):
        centroids, vectors = (numbers.integers(-spread, spread, (n, dims)) for n in (25, 3000))
        distances = ((vectors[:, None] - centroids) ** 2).sum(2)
        best, distance = SortedCentroids(centroids).nearest(vectors)
        assert (best == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_clusters_match_plain_version(spark):
    numbers = np.random.default_rng(4)
    vectors = numbers.normal(0, 1, (400, 4)).astype(np.float32)
    vectors[50:80] = vectors[0]  # copies tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [1.0, 2.0, 3.0]), (1003, [1.0, None, 0.0, 0.0]),
           (1004, [float("nan"), 0.0, 0.0, 0.0]), (1005, [float("inf"), 0.0, 0.0, 0.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").selectExpr("*", "'x' AS cluster")
    found = cluster_vectors(frame.repartition(6), k=9, rounds=3, dims=4).collect()

    whole = np.floor(vectors.astype(float) * 256).astype(int)
    first = sorted(range(400), key=lambda i: sha256(f"2:{i}".encode()).hexdigest())[:9]
    centroids = whole[first].copy()
    for _ in range(3):
        nearest = ((whole[:, None] - centroids) ** 2).sum(2).argmin(1)
        for c in set(nearest):
            centroids[c] = whole[nearest == c].sum(0) // (nearest == c).sum()
    distances = ((whole[:, None] - centroids) ** 2).sum(2)
    nearest, distance = distances.argmin(1), distances.min(1)
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    assert {tuple(r) for r in found} == {(i, c, d, distance[nearest == c].sum(), distance.sum(), digests[c])
                                         for i, (c, d) in enumerate(zip(nearest.tolist(), distance.tolist()))}


def test_clusters_of_few_vectors(spark):
    frame = spark.createDataFrame([(None, [1.0, 0.0]), (7, [1.0, 0.0]), (8, [-3.5, 2.0])], "vec_id long, embedding array<double>")
    assert cluster_vectors(frame.limit(0), dims=2).count() == 0
    found = cluster_vectors(frame, dims=2).collect()
    assert len(found) == 3 and {r.inertia for r in found} == {0}
