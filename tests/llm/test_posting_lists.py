import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm.posting_lists import NEIGHBOURS, Router, balanced_centroids, nearest_embeddings, search, squared_distances

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(ids, vectors, is_query, count=NEIGHBOURS):
    found = {}
    for i, q in zip(ids, vectors):
        if is_query(i):
            distance = np.sqrt(((vectors - q) ** 2).sum(axis=1))
            found[int(i)] = sorted((float(d), int(j)) for d, j in zip(distance, ids) if j != i)[:count]
    return found


def by_query(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(found[r.query_id])
    return found


def recall(got, true):
    return np.mean([len({j for _, j in got[q]} & {j for _, j in near}) / len(near) for q, near in true.items()])


def test_recall_and_exact_scores_on_all_embeddings(spark, sf):
    rows = [r for r in spark.read.parquet(f"{sf}/embeddings.parquet").collect() if r.embedding is not None]
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], dtype=np.float64)
    got, true = by_query(nearest_embeddings(spark, sf).collect()), exact(ids, vectors, lambda i: i % 100 == 0)
    assert got.keys() == true.keys() and all(len(x) == NEIGHBOURS for x in got.values())
    assert recall(got, true) >= 0.9
    known = {(q, j): d for q, near in exact(ids, vectors, lambda i: i % 100 == 0, 10**6).items() for d, j in near}
    assert all(score == pytest.approx(known[q, j], rel=1e-12) for q, near in got.items() for score, j in near)


def test_ties_go_to_the_smaller_id_in_a_crowd_of_copies(spark, monkeypatch):
    monkeypatch.setattr("encore.llm.posting_lists.PART_ROWS", 50)
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(rng.normal(size=(800, 8)))]
    rows += [(1000 + i, rows[0][1], "x") for i in range(300)]
    got = by_query(search(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect())
    assert got == {0: [(0.0, 1000 + i) for i in range(NEIGHBOURS)]}


def test_unusable_and_few_vectors(spark):
    bad = [(5, None, "x"), (6, [0.0, 0.0], "x"), (7, [float("nan"), 1.0], "x"), (8, [None, 1.0], "x")]
    rows = [(1, [1.0, 0.0], "x"), (2, [0.0, 1.0], "x"), (3, [1.0, 1.0], "x")]
    got = by_query(search(spark.createDataFrame(rows + bad, SCHEMA), F.lit(True)).collect())
    assert {q: [j for _, j in near] for q, near in got.items()} == {1: [3, 2], 2: [3, 1], 3: [1, 2]}
    for few in ([], bad, rows[:1]):
        assert search(spark.createDataFrame(few, SCHEMA), F.lit(True)).count() == 0


def test_clusters_are_balanced():
    rng = np.random.default_rng(6)
    vectors = np.concatenate([rng.normal(size=(3000, 8)) * 0.3, rng.normal(size=(1000, 8)) * 3])
    count = np.bincount(squared_distances(vectors, balanced_centroids(vectors, 40)).argmin(axis=1), minlength=40)
    assert count.max() < 12 * count.mean()


def test_a_small_far_group_gets_all_its_neighbours(spark):
    rng = np.random.default_rng(7)
    vectors = np.concatenate([rng.normal(size=(3000, 8)), rng.normal(size=(5, 8)) + 500])
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    got = by_query(search(spark.createDataFrame(rows, SCHEMA.replace("float", "double")), F.col("vec_id") >= 3000).collect())
    true = exact(np.arange(3005), vectors, lambda i: i >= 3000)
    assert all(len(near) == NEIGHBOURS for near in got.values()) and recall(got, true) >= 0.9
    assert all({j for _, j in got[q][:4]} == set(range(3000, 3005)) - {q} for q in true)


def test_vectors_are_compared_with_their_own_length(spark, monkeypatch):
    monkeypatch.setattr("encore.llm.posting_lists.PART_ROWS", 100)
    rng = np.random.default_rng(8)
    sizes = {8: 300, 4: 150, 3: 20, 2: 1}
    rows, true = [], {}
    for length, count in sizes.items():
        ids, vectors = np.arange(count) + 1000 * length, rng.normal(size=(count, length))
        rows += [(int(i), [float(x) for x in v], "x") for i, v in zip(ids, vectors)]
        true |= exact(ids, vectors, lambda i: i % 10 == 0)
    got = by_query(search(spark.createDataFrame(rows, SCHEMA.replace("float", "double")), F.col("vec_id") % 10 == 0).collect())
    assert got.keys() == {q for q, near in true.items() if near}
    assert recall(got, {q: near for q, near in true.items() if near}) >= 0.9 and {len(x) for x in got.values()} == {NEIGHBOURS}


def test_clustered_queries_read_few_of_many_lists():
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(2000, 32))
    sample = (centres[rng.integers(0, 2000, 60_000)] + rng.normal(size=(60_000, 32)) * 0.2).astype(np.float32)
    router = Router(sample, 1000, 1)
    queries = (centres[rng.integers(0, 2000, 500)] + rng.normal(size=(500, 32)) * 0.2).astype(np.float32)
    row, _ = router.near(queries, router.ratio, 1000)
    assert len(row) / 500 < 100
