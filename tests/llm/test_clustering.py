import hashlib
import math

import pytest

from encore.llm.clustering import cluster_vectors, embedding_clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows, clusters, rounds, length, scale=1024):
    """The same clusters in plain Python, one vector after the other."""
    kept = [(i, [math.floor(scale * float(x)) for x in v]) for i, v in rows if v is not None and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        owner = [nearest(v)[1] for _, v in kept]
        groups = [[v for (_, v), o in zip(kept, owner) if o == k] for k in range(len(centroids))]
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = [sum(d for _, d, o in found if o == k) for k in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, k, d, inertia[k], sum(inertia), digest[k]) for i, d, k in found)


def test_all_embeddings_match_a_plain_version(spark, odd):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    assert sorted(map(tuple, embedding_clusters(spark, odd).collect())) == plain_clusters(rows, 8, 10, 64)


@pytest.mark.parametrize("clusters", [1, 3, 50])
def test_ties_copies_and_unusable_vectors(spark, clusters):
    rows = [(i, [float(i % 4), float(-(i % 3))]) for i in range(30)] + [(3, [3.0, 0.0]), (3, [3.0, 0.0])]
    rows += [(40, None), (41, [1.0]), (42, [1.0, None]), (43, [float("nan"), 1.0]), (44, [float("inf"), 1.0]), (45, [0.0, 0.0]), (46, [-0.0001, 0.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert sorted(map(tuple, cluster_vectors(df, clusters, 4, length=2).collect())) == plain_clusters(rows, clusters, 4, 2)


def test_huge_components_and_no_rows(spark):
    rows = [(1, [1e300, -1e300], "x"), (2, [0.0, 0.0], "x"), (3, [-1e300, 1e300], "x")]
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA), 1, 1, length=2).collect()
    assert len(got) == 3 and all(r.distance >= 0 for r in got)
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
