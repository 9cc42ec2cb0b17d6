"""Clusters of vectors around centroids, in whole numbers.

Every component is scaled and rounded down once, so distances, sums and
centroids are exact integers and a rerun gives the same clusters whatever the
order of the rows. A round compares each vector with the centroids, which are
part of the expression as literal arrays, and then sums the components of each
cluster. Only one row per cluster reaches the driver.

Vectors of another length, null vectors and those with null or non-finite
components take no part. Repeated rows count each time. With fewer vectors than
clusters every vector starts one; without any, the result is empty. Scaled
components are kept within a range in which no squared distance exceeds a long
(beyond 131,072 for 64 components at the default scale); a sum of distances
beyond a long is null.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import read_table, stored

CLUSTERS, ROUNDS = 8, 10
LENGTH, SCALE = 64, 1024
SEED = 3


def _long_array(values: list[int]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<long>")


def whole_vectors(embeddings: DataFrame, length: int = LENGTH, scale: int = SCALE) -> DataFrame:
    """vec_id and ``scale`` times each component, rounded down, of the vectors with ``length`` finite components."""
    widest = 1 << ((62 - (length - 1).bit_length()) // 2 - 1)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(F.greatest(F.lit(-1.0 * widest), F.least(F.lit(1.0 * widest), x.cast("double") * scale))))
    return embeddings.where((F.size("embedding") == length) & finite).select("vec_id", scaled.alias("whole"))


def nearest_centroid(vector: Column | str, centroids: list[list[int]]) -> Column:
    """Struct of the squared distance to the nearest centroid and its number, the smaller one if two are as near."""

    def distance(centroid: list[int]) -> Column:
        squares = F.zip_with(vector, _long_array(centroid), lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x)

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(k).alias("cluster")) for k, c in enumerate(centroids)]))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids hash lowest under ``seed``, in the order of their hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [r.whole for r in vectors.orderBy(order.asc_nulls_last(), "whole").limit(clusters).select("whole").collect()]


def moved_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays."""
    assigned = vectors.select(nearest_centroid("whole", centroids)["cluster"].alias("cluster"), "whole")
    sums = [F.sum(F.col("whole")[i]).alias(f"sum_{i}") for i in range(len(centroids[0]))]
    means = {cluster: [total // count for total in totals] for cluster, count, *totals in assigned.groupBy("cluster").agg(F.count("*"), *sums).collect()}
    return [means.get(k, c) for k, c in enumerate(centroids)]


def cluster_vectors(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, length: int = LENGTH, scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """Cluster, squared distance, cluster and total inertia and centroid hash of every usable row of (vec_id, embedding).

    The hash is the SHA-256 of the centroid's components, written in decimal and joined by commas.
    """
    vectors = stored(whole_vectors(embeddings, length, scale))
    centroids = first_centroids(vectors, clusters, seed)
    if not centroids:
        return vectors.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"), ("centroid_sha256", "string"))])
    for _ in range(rounds):
        moved = moved_centroids(vectors, centroids)
        if moved == centroids:  # further rounds would change nothing
            break
        centroids = moved
    assigned = stored(vectors.select("vec_id", nearest_centroid("whole", centroids).alias("nearest")).select("vec_id", "nearest.cluster", "nearest.distance"))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    inertia = [int(inertia.get(k, 0)) for k in range(len(centroids))]

    def fitting(total: int) -> Column:
        return F.lit(total if total < 1 << 63 else None).cast("long")

    return assigned.select(
        "vec_id", "cluster", "distance",
        F.array(*[fitting(x) for x in inertia])[F.col("cluster")].alias("cluster_inertia"),
        fitting(sum(inertia)).alias("inertia"),
        F.array(*[F.lit(hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for c in centroids])[F.col("cluster")].alias("centroid_sha256"),
    )


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of all embeddings after ten rounds."""
    return cluster_vectors(read_table(spark, root, "embeddings"))
