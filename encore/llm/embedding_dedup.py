"""Near-duplicate embeddings by small-world graphs, one per shard.

Only vectors of one label and length are compared. Equal vectors are taken
together first. A label's distinct vectors of one length are dealt into shards
of bounded size; each shard gets a small-world graph, and every shard's vectors
are looked up in every graph of their label and length. Before a graph is used,
it is tried with probes made near vectors of its shard, half-way and further to
the threshold, whose links a comparison with the whole shard tells. The graph
is searched with the narrowest beam that finds them; if none does, its shard is
always compared in full. A query whose whole beam is linked is given a wider
one, in the end the whole shard. Links count only if the cosine in double
precision reaches the threshold, and join components.

Vectors that are null, zero, or hold null or non-finite components, and vectors
without a label, link with nothing and are components of their own. Rows that
repeat an id count as separate vectors with that id.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import read_table, stored
from encore.llm.components import connected_components, local_components
from encore.llm.small_world import SmallWorld
from encore.llm.vectors import as_matrix, with_direction

COSINE = 0.93
SHARD_ROWS = 16_384
BATCH = 128
BEAMS = (64, 256)
#: Probes that a graph is judged by, and the share of a probe's links that it must find on average.
PROBES = 400
LEAST_RECALL = 0.99


def _packed(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def build_shard(rows: pa.Table, threshold: float = COSINE) -> pa.Table:
    """One row with a shard's vectors, its graph's links and the beams that the graph is to be searched with."""
    vectors = as_matrix(rows["embedding"])
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = SmallWorld(unit)
    links = {f"level{i}": x for i, x in enumerate(graph.links)}
    vectors, graph = _packed(unit=unit, id=rows["id"].to_numpy(), copies=rows["copies"].to_numpy()), _packed(order=graph.order, **links)
    return pa.table({
        "label": rows["label"].slice(0, 1), "length": rows["length"].slice(0, 1), "shard": rows["shard"].slice(0, 1),
        "vectors": pa.array([vectors], pa.binary()), "graph": pa.array([graph], pa.binary()),
        "beams": pa.array([Shard(vectors, graph).sound_beams(threshold)], pa.list_(pa.int32())),
    })


class Shard:
    """A shard's vectors, ready to be searched."""

    def __init__(self, vectors: bytes, graph: bytes):
        data, links = np.load(io.BytesIO(vectors)), np.load(io.BytesIO(graph))
        self.unit, self.id, self.copies = data["unit"], data["id"], data["copies"]
        self.near = self.unit.astype(np.float32)
        self.graph = SmallWorld.restore(self.unit, links["order"], [links[f"level{i}"] for i in range(len(links.files) - 1)])

    def verified(self, queries: np.ndarray, row: np.ndarray, found: np.ndarray, cosine: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs that reach the threshold; those too near to it for single precision are computed again in double."""
        keep = cosine >= threshold - 1e-4
        row, found, cosine = row[keep], found[keep], cosine[keep].astype(np.float64)
        unsure = np.flatnonzero(cosine < threshold + 1e-4)
        cosine[unsure] = np.einsum("ij,ij->i", queries[row[unsure]], self.unit[found[unsure]])
        return row[cosine >= threshold], found[cosine >= threshold]

    def all_links(self, queries: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        cosine = queries.astype(np.float32) @ self.near.T
        row, found = np.nonzero(cosine >= threshold - 1e-4)
        return self.verified(queries, row, found, cosine[row, found], threshold)

    def beam_links(self, queries: np.ndarray, beam: int, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Links found, and which queries had nothing but links in their beam."""
        found, distance = self.graph.search(queries, beam)
        row, column = np.nonzero(found >= 0)
        full = (distance[:, -1] < 2 - 2 * threshold + 1e-4) & (found.shape[1] < len(self.id))
        return *self.verified(queries, row, found[row, column], 1 - distance[row, column] / 2, threshold), full

    def links(self, queries: np.ndarray, beams: list[int], threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Links of every query, widening the beam where it is full of links."""
        rows, founds, open_ = [], [], np.arange(len(queries))
        for beam in beams:
            if not len(open_):
                break
            row, found, full = self.beam_links(queries[open_], beam, threshold)
            done = ~full[row]
            rows.append(open_[row[done]])
            founds.append(found[done])
            open_ = open_[full]
        if len(open_):
            row, found = self.all_links(queries[open_], threshold)
            rows.append(open_[row])
            founds.append(found)
        return np.concatenate(rows), np.concatenate(founds)

    def probes(self, threshold: float) -> np.ndarray:
        """Unit vectors whose cosine with some stored vector lies between the threshold and one."""
        rng = np.random.default_rng(1)
        near = self.unit[rng.integers(0, len(self.unit), PROBES)]
        aside = rng.normal(size=near.shape)
        aside -= np.einsum("ij,ij->i", aside, near)[:, None] * near
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        cosine = rng.uniform(threshold, 1, (PROBES, 1))
        return cosine * near + np.sqrt(1 - cosine**2) * aside

    def sound_beams(self, threshold: float) -> list[int]:
        """The narrowest beams that find the links of probes; none if the graph misses some with each.

        Probes with fewer links than the narrowest beam holds are judged apart
        from those in larger groups, and every probe counts alike, so that large
        groups cannot make up for lost single links.
        """
        probes = self.probes(threshold)
        true = np.bincount(self.all_links(probes, threshold)[0], minlength=PROBES)
        for k in range(len(BEAMS)):
            found = np.bincount(self.links(probes, list(BEAMS[k:]), threshold)[0], minlength=PROBES)
            groups = [(true > 0) & (true < BEAMS[0]), true >= BEAMS[0]]
            if all(np.mean(found[g] / true[g]) >= LEAST_RECALL for g in groups if g.any()):
                return list(BEAMS[k:])
        return []


def link_shards(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Look one shard's vectors up in another: id, number of links, and the smallest id linked through this pair of shards."""
    for batch in batches:
        for row in batch.to_pylist():
            shard, asking = Shard(row["vectors"], row["graph"]), np.load(io.BytesIO(row["queries"]))
            unit, ids, copies = asking["unit"], asking["id"], asking["copies"]
            nodes, place = np.unique(np.concatenate([shard.id, ids]), return_inverse=True)
            target, source = place[: len(shard.id)], place[len(shard.id) :]
            label, count = np.arange(len(nodes)), np.zeros(len(nodes), dtype=np.int64)
            for start in range(0, len(ids), BATCH):
                asked, found = shard.links(unit[start : start + BATCH], row["beams"], threshold)
                a, b = source[start + asked], target[found]
                other = a != b
                count += np.bincount(a[other], shard.copies[found[other]], len(nodes)).astype(np.int64)
                label = local_components(len(nodes), label[a], label[b])[label]
            if row["shard"] == row["asking"]:
                count[source] += copies - 1
            used = np.flatnonzero((count > 0) | (label != np.arange(len(nodes))))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[used]), pa.array(count[used]), pa.array(nodes[label[used]])], ["id", "links", "first"])


def embedding_groups(embeddings: DataFrame, threshold: float = COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of (vec_id, embedding, label)."""
    rows = embeddings.select("vec_id", "embedding", "label")
    able = with_direction(rows.where(F.col("label").isNotNull())).withColumn("length", F.size("embedding"))
    distinct = stored(able.groupBy("label", "length", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    shards = distinct.groupBy("label", "length").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    dealt = distinct.join(shards, ["label", "length"]).withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int")).drop("shards")
    schema = f"label {dict(rows.dtypes)['label']}, length int, shard int, vectors binary, graph binary, beams array<int>"
    graphs = stored(dealt.groupBy("label", "length", "shard").applyInArrow(lambda rows: build_shard(rows, threshold), schema))
    asking = graphs.select("label", "length", F.col("shard").alias("asking"), F.col("vectors").alias("queries"))
    pairs = graphs.select("label", "length", "shard").join(asking.select("label", "length", "asking"), ["label", "length"])
    work = pairs.join(asking, ["label", "length", "asking"]).join(graphs, ["label", "length", "shard"])
    tasks = max(1, pairs.count())
    found = stored(
        work.repartition(min(tasks, 10_000), "label", "length", "shard", "asking").mapInArrow(lambda x: link_shards(x, threshold), "id long, links long, first long")
    )
    components = connected_components(found.select(F.col("id").alias("a"), F.col("first").alias("b")))
    groups = (
        distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(components, F.col("id") == F.col("node"), "left")
        .select("label", "embedding", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return (
        rows.join(groups, ["label", "embedding"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return embedding_groups(read_table(spark, root, "embeddings"))
