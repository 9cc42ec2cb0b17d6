import numpy as np
import pyarrow as pa
import pytest

from encore.llm.embedding_dedup import COSINE, PROBES, Shard, build_shard, embedding_groups, link_shards
from encore.llm.small_world import SmallWorld

SCHEMA = "vec_id long, embedding array<float>, label int, component_id string"


def plain_groups(rows, threshold=COSINE):
    usable = {}
    for n, (i, v, label, _) in enumerate(rows):
        if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            usable[n] = np.array(v, np.float32).astype(float)
    links, group = {n: 0 for n in range(len(rows))}, {n: {n} for n in range(len(rows))}
    for a in usable:
        for b in usable:
            if a < b and rows[a][2] == rows[b][2] and usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b]) >= threshold:
                links[a] += 1
                links[b] += 1
                if group[a] is not group[b]:
                    group[a] |= group[b]
                    for n in group[b]:
                        group[n] = group[a]
    return sorted((r[0], links[n], min(rows[m][0] for m in group[n])) for n, r in enumerate(rows))


def got_groups(spark, rows):
    got = embedding_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    return sorted((r.vec_id, r.n_links, r.component_id) for r in got)


def made_up(rng, n, groups, width=16):
    centres = rng.normal(size=(groups, width))
    return [[float(x) for x in (centres[i % groups] + rng.normal(size=width) * rng.choice([0.1, 0.25])) * rng.uniform(0.5, 3)] for i in range(n)]


def test_groups_match_comparing_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v, i % 2, "x") for i, v in enumerate(made_up(rng, 500, 60))]
    rows += [(1000 + i, rows[3][1], 1, "x") for i in range(40)]
    rows += [(2000, None, 1, "x"), (2001, [0.0] * 16, 1, "x"), (2002, [float("nan")] * 16, 1, "x"), (2003, [None] * 16, 1, "x"), (2004, rows[3][1], None, "x")]
    rows += [(2005, [float("inf")] * 16, 0, "x"), (2006, [], 0, "x")]
    assert got_groups(spark, rows) == plain_groups(rows)


def test_several_shards_find_the_same_links(spark, monkeypatch):
    monkeypatch.setattr("encore.llm.embedding_dedup.SHARD_ROWS", 100)
    rng = np.random.default_rng(3)
    rows = [(i, v, 7, None) for i, v in enumerate(made_up(rng, 450, 30))]
    assert got_groups(spark, rows) == plain_groups(rows)


def test_vectors_of_every_length_link_with_their_like(spark):
    rows = [(i, [1.0, float(i), 2.0], 1, None) for i in range(6)] + [(10 * label + 10 + i, [3.0, 1.0 + i / 100], label, None) for i in range(3) for label in (1, 2)]
    of_length = [plain_groups([r for r in rows if len(r[1]) == n]) for n in (2, 3)]
    assert got_groups(spark, rows) == sorted(of_length[0] + of_length[1])


def links_between(shard, asking):
    """Number of links per id that ``link_shards`` finds when the vectors of ``asking`` are looked up in ``shard``; ids run on."""
    made = []
    for number, (first, vectors) in enumerate([(0, shard), (len(shard), asking)]):
        ids = range(first, first + len(vectors)) if asking is not shard else range(len(vectors))
        made.append(build_shard(pa.table({"label": [1] * len(ids), "length": [vectors.shape[1]] * len(ids), "shard": [number] * len(ids), "id": ids, "copies": [1] * len(ids), "embedding": vectors.tolist()})).to_pylist()[0])
    row = {**made[0], "asking": 0 if asking is shard else 1, "queries": made[1]["vectors"]}
    (found,) = link_shards(iter([pa.RecordBatch.from_pylist([row])]), COSINE)
    return dict(zip(found["id"].to_pylist(), found["links"].to_pylist()))


@pytest.fixture
def blind_graph(monkeypatch):
    """Graphs whose searches miss every vector near a query that has few neighbours."""
    search = SmallWorld.search

    def blind(self, queries, beam):
        found, distance = search(self, queries, beam)
        lonely = (distance < 0.1).sum(axis=1) < 10
        return np.where(lonely[:, None], -1, found), np.where(lonely[:, None], np.inf, distance)

    monkeypatch.setattr(SmallWorld, "search", blind)


def test_single_links_are_found_beside_a_large_group(blind_graph):
    rng = np.random.default_rng(4)
    centres = np.concatenate([np.repeat(rng.normal(size=(1, 32)), 400, axis=0), np.repeat(rng.normal(size=(200, 32)), 2, axis=0)])
    vectors = centres + rng.normal(size=centres.shape) * 0.01
    assert links_between(vectors, vectors) == {i: 399 if i < 400 else 1 for i in range(800)}


def test_rare_links_between_shards_are_found(blind_graph):
    rng = np.random.default_rng(5)
    shard, asking = rng.normal(size=(2, 1000, 32))
    asking[1:6] = shard[1:6] * 1.5 + 0.001
    assert links_between(shard, asking) == {1000 + i: 1 for i in range(1, 6)}


def test_the_graph_answers_where_links_are_rare(monkeypatch):
    rng, compared = np.random.default_rng(6), []
    all_links = Shard.all_links
    monkeypatch.setattr(Shard, "all_links", lambda self, queries, threshold: compared.append(len(queries)) or all_links(self, queries, threshold))
    vectors = rng.normal(size=(6000, 32))
    vectors[1::100] = vectors[::100] * 2 + 0.01
    assert links_between(vectors, vectors) == {i + k: 1 for i in range(0, 6000, 100) for k in (0, 1)}
    assert sum(compared) <= 2 * PROBES  # only the probes, once for each time the shard is built


def test_no_rows_and_nothing_comparable(spark):
    assert got_groups(spark, []) == []
    assert got_groups(spark, [(1, None, 1, "x"), (2, [1.0], None, "x")]) == [(1, 0, 1), (2, 0, 2)]


@pytest.mark.parametrize("size", [0, 1, 5, 70, 2500])
def test_small_world_finds_nearest_neighbours(size):
    rng = np.random.default_rng(size)
    vectors = rng.normal(size=(size, 12)).astype(np.float32)
    queries = rng.normal(size=(40, 12)).astype(np.float32)
    found, distance = SmallWorld(vectors).search(queries, 64)
    if not size:
        assert found.shape == (40, 0)
        return
    true = ((queries[:, None] - vectors[None]) ** 2).sum(axis=2)
    nearest = np.argsort(true, axis=1)[:, :10]
    assert np.mean([len(set(a[:10]) & set(b)) / min(10, size) for a, b in zip(found, nearest)]) > 0.95
    assert np.allclose(np.sort(distance[:, :1], axis=1), np.take_along_axis(true, found[:, :1], axis=1), atol=1e-3)
