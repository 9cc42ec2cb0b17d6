"""Approximate nearest neighbours from balanced posting lists.

Centroids come from a sample, clustered so that no list grows much larger than
others. Every vector is put on the list of its nearest centroid, a vector near
a boundary also on those of the centroids almost as near. A query looks its
centroids up in a small-world graph held in memory and reads only the lists
whose distance is within a ratio of the nearest one's, and further ones while
those hold too few vectors. The ratio is set with vectors kept out of the
clustering: it is the one at which they meet the wanted share of their true
neighbours. Distances are computed in double precision from the original
vectors.

Only vectors of one length are compared. The most common length and those with
many vectors have lists of their own; the vectors of any other are all compared
with one another. Vectors that are null, zero, or hold null or non-finite
components take no part, neither as queries nor as candidates. A query's own id
is never its neighbour, and a repeated row is one candidate. Equal distances
are ordered by id. With fewer candidates than asked for, all are returned;
without any, nothing is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.common import read_table, stored
from encore.llm.small_world import SmallWorld
from encore.llm.vectors import as_matrix, with_direction

NEIGHBOURS = 10
#: Vectors wanted on a list, and lists at most; beyond a million vectors lists grow instead.
LIST_ROWS = 256
MOST_LISTS = 4096
#: Vectors per list that centroids and the pruning ratio are fitted on, half of them each, and at least.
SAMPLED, LEAST_SAMPLE = 60, 10_000
#: A vector goes on further lists up to this multiple of the distance to its nearest centroid.
BOUNDARY, COPIES = 1.03, 4
#: Share of true neighbours whose lists must be read, measured on this many queries.
RECALL, TRIED = 0.98, 1000
#: Rows of a list that one task compares; longer lists are split. Lengths with fewer rows need no lists.
PART_ROWS = 20_000


def squared_distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.maximum(0, (queries**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1) - 2 * queries @ vectors.T)


def balanced_centroids(sample: np.ndarray, lists: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """K-means in which a full cluster repels: a vector weighs its distance against how crowded a cluster is."""
    rng = np.random.default_rng(seed)
    lists = max(1, min(lists, len(sample)))
    centroids = sample[rng.choice(len(sample), lists, replace=False)]
    crowding = np.ones(lists)
    for _ in range(rounds):
        owner = np.concatenate([(squared_distances(part, centroids) * crowding).argmin(axis=1) for part in np.array_split(sample, max(1, len(sample) // 2048))])
        count = np.bincount(owner, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, owner, sample)
        filled = count > 0
        centroids = np.where(filled[:, None], sums / np.maximum(count, 1)[:, None], sample[rng.choice(len(sample), lists)])
        crowding = np.clip(crowding * (np.maximum(count, 1) * lists / len(sample)) ** 0.1, 0.5, 2)
    return centroids


class Router:
    """Finds the lists a vector belongs on and those a query must read."""

    def __init__(self, sample: np.ndarray, lists: int, neighbours: float = NEIGHBOURS):
        held_out = sample[1::2] if len(sample) > 1 else sample
        self.centroids = balanced_centroids(sample[::2], lists).astype(np.float32)
        self.graph = SmallWorld(self.centroids)
        self.size = np.full(len(self.centroids), np.iinfo(np.int32).max)
        self.ratio = self._fitted_ratio(held_out, max(1, round(neighbours)))

    def near(self, vectors: np.ndarray, ratio: float, most: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(vector, list) pairs within ``ratio`` times the distance of the nearest centroids that hold ``least`` vectors.

        These are one centroid as a rule. The beam is widened until it covers all pairs.
        """
        if len(vectors) > 1024:
            parts = [(k + row, place) for k in range(0, len(vectors), 1024) for row, place in [self.near(vectors[k : k + 1024], ratio, most, least)]]
            return tuple(np.concatenate(x) for x in zip(*parts))
        most = min(most, len(self.centroids))
        beam = min(most, 32)
        while True:
            found, distance = self.graph.search(vectors, beam)
            held = np.where(found >= 0, self.size[found], 0)
            enough = np.maximum(1, (np.cumsum(held, axis=1) - held < least).sum(axis=1)) - 1
            within = (found >= 0) & (distance <= ratio**2 * np.take_along_axis(distance, enough[:, None], axis=1) + 1e-12)
            if beam >= most or not (within[:, -1] | (found[:, -1] < 0)).any():
                row, column = np.nonzero(within)
                return row, found[row, column]
            beam = min(most, 4 * beam)

    def _fitted_ratio(self, held_out: np.ndarray, neighbours: int) -> float:
        """Smallest ratio at which the lists read hold ``RECALL`` of the tried vectors' true neighbours among those held out."""
        tried = np.arange(0, len(held_out), max(1, len(held_out) // TRIED))
        row, place = self.near(held_out, BOUNDARY, COPIES)
        count = min(neighbours, len(held_out) - 1)
        if count < 1:
            return 1.0
        true = []
        for part in np.array_split(tried, max(1, len(tried) // 50)):
            distance = squared_distances(held_out[part], held_out)
            distance[np.arange(len(part)), part] = np.inf
            true.append(np.argpartition(distance, count - 1, axis=1)[:, :count])
        true = np.concatenate(true)
        to_lists = np.sqrt(squared_distances(held_out[tried], self.centroids))
        to_lists /= np.maximum(to_lists.min(axis=1, keepdims=True), 1e-12)
        first, last = np.searchsorted(row, true.ravel()), np.searchsorted(row, true.ravel(), "right")
        needed = [to_lists[i // count, place[a:b]].min() for i, (a, b) in enumerate(zip(first, last))]
        return float(np.quantile(needed, RECALL)) + 1e-6


def fitted_router(rows: DataFrame, total: int, neighbours: int) -> Router:
    """A router for ``rows``, of which there are ``total``, fitted on a sample that grows with its lists."""
    lists = min(MOST_LISTS, -(-total // LIST_ROWS))
    share = min(1.0, max(LEAST_SAMPLE, SAMPLED * lists) / total)
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)) <= int(share * (1 << 40))
    sample = as_matrix(rows.where(chosen).orderBy(F.xxhash64("vec_id", F.lit(1))).select("embedding").toArrow()["embedding"], np.float32)
    if not len(sample):
        sample = as_matrix(rows.orderBy("vec_id").limit(1).select("embedding").toArrow()["embedding"], np.float32)
    # In a sample, the nearest few stand for more neighbours among all.
    return Router(sample, lists, neighbours * len(sample) / 2 / total)


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query positions, vector positions and exact distances of each query's ``count`` nearest vectors of another id."""
    rough = squared_distances(queries, vectors)
    rough[query_ids[:, None] == ids] = np.inf
    edge = np.partition(rough, min(count, len(ids)) - 1, axis=1)[:, min(count, len(ids)) - 1]
    slack = 1e-9 * (1 + (queries**2).sum(axis=1) + (vectors**2).sum(axis=1).max())
    row, column = np.nonzero((rough <= (edge + slack)[:, None]) & np.isfinite(rough))
    exact = np.concatenate([np.sqrt(((queries[row[k : k + 4096]] - vectors[column[k : k + 4096]]) ** 2).sum(axis=1)) for k in range(0, max(1, len(row)), 4096)])
    order = np.lexsort((ids[column], exact, row))
    row, column, exact = row[order], column[order], exact[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < count], column[rank < count], exact[rank < count]


def search(embeddings: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of each query's nearest rows of (vec_id, embedding)."""
    spark = embeddings.sparkSession
    rows = stored(with_direction(embeddings.select("vec_id", "embedding", is_query.alias("asks"))).withColumn("length", F.size("embedding")))
    lengths = rows.groupBy("length").count().orderBy(F.desc("count"), "length")
    usual = lengths.limit(1).union(lengths.where(F.col("count") > PART_ROWS)).distinct().collect()
    if not usual:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    schema = f"list long, vec_id long, embedding {dict(rows.dtypes)['embedding']}"

    def routed(given: DataFrame, length: int, lists: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row, place = lists(as_matrix(batch.column("embedding")))
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(place + (length << 32)), taken.column("vec_id"), taken.column("embedding")], ["list", "vec_id", "embedding"])

        return given.select("vec_id", "embedding").mapInArrow(route, schema)

    other = rows.where(~F.col("length").isin([r.length for r in usual])).withColumn("list", F.shiftleft(F.col("length").cast("long"), 32))
    listed, asking = [], []
    for length, total in usual:
        own = rows.where(F.col("length") == length)
        router = fitted_router(own, total, neighbours)
        placed = stored(routed(own, length, lambda x, router=router: router.near(x, BOUNDARY, COPIES)))
        router.size = np.zeros(len(router.centroids), dtype=np.int64)
        for place, count in placed.groupBy("list").count().collect():
            router.size[place - (length << 32)] = count
        # A vector is on up to COPIES lists, so these hold enough different ones beside the query itself.
        reading = routed(own.where("asks"), length, lambda x, router=router: router.near(x, router.ratio, MOST_LISTS, (neighbours + 1) * COPIES))
        listed.append(placed)
        asking.append(reading)
    listed = reduce(DataFrame.union, [*listed, other.select("list", "vec_id", "embedding")])
    asking = reduce(DataFrame.union, [*asking, other.where("asks").select("list", "vec_id", "embedding")])
    parts = listed.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    dealt = listed.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    spread = asking.join(parts.toDF("list", "last"), "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("last") - 1)))

    def compare(asked: pa.Table, there: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and there.num_rows:
            vectors, ids = as_matrix(there["embedding"]), there["vec_id"].to_numpy()
            queries, query_ids = as_matrix(asked["embedding"]), asked["vec_id"].to_numpy()
            step = max(1, 4_000_000 // len(ids))
            for start in range(0, len(queries), step):
                row, column, score = nearest(queries[start : start + step], query_ids[start : start + step], vectors, ids, neighbours)
                found.append((query_ids[start + row], ids[column], score))
        query, vector, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table({"query_id": query, "vec_id": vector, "score": score})

    candidates = spread.groupBy("list", "part").cogroup(dealt.groupBy("list", "part")).applyInArrow(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.distinct().withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return search(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
