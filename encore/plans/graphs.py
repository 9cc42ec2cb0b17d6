"""Collaboration graphs over credits: communities and degrees of separation.

Two persons are linked when one title credits both. Rather than emitting
every pair of persons of a title (quadratic in the cast size), the graph is
kept bipartite: persons link to titles, and labels or distances travel
person -> title -> person. Every round is a pair of partially aggregated
group-bys and joins, and each round's result is checkpointed to the
cluster's shared checkpoint folder, so lineage stays short and a lost
executor costs one round at most.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import checkpoint_root, scratch_path
from encore.sources.tables import RawTables


def credit_edges(title_principals: DataFrame) -> DataFrame:
    """Distinct (tconst, nconst) links of the bipartite credit graph."""
    return title_principals.select("tconst", "nconst").filter(
        F.col("tconst").isNotNull() & F.col("nconst").isNotNull()
    ).distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Per person: the smallest nconst of their connected set, and the set's size.

    Minimum-label propagation with pointer jumping: each round a title takes
    the least label of its persons, each person the least label of its
    titles, and then every person adopts the label of its label (which
    shortens label chains, so long paths need far fewer rounds). It stops when
    no label changes, which must come since labels only fall; the fixed point
    labels every set with its least member.
    """
    checkpoint_root(spark)
    edges = edges.checkpoint()
    labels = edges.select("nconst").distinct().withColumn("label", F.col("nconst")).checkpoint()
    while True:
        title_labels = edges.join(labels, "nconst").groupBy("tconst").agg(F.min("label").alias("t_label"))
        offered = edges.join(title_labels, "tconst").groupBy("nconst").agg(F.min("t_label").alias("offer"))
        stepped = labels.join(offered, "nconst", "left").select(
            "nconst", F.col("label").alias("old"), F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        pointers = stepped.select(F.col("nconst").alias("label"), F.col("label").alias("jump"))
        updated = (
            stepped.join(pointers, "label", "left")
            .select(
                "nconst",
                F.least("label", F.coalesce("jump", "label")).alias("label"),
                "old",
            )
            .withColumn("changed", F.col("label") < F.col("old"))
            .drop("old")
            .checkpoint()
        )
        changed = updated.filter("changed").limit(1).count()
        labels = updated.drop("changed")
        if not changed:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("nconst", F.col("label").alias("component"), "size")


def degrees_of_separation(spark: SparkSession, edges: DataFrame, source: str) -> DataFrame:
    """Least number of shared-title steps from ``source`` to every reachable person.

    Breadth-first search: each round the frontier's titles are found, then
    their persons not yet reached. Links go both ways, so a person met again
    is in the frontier or in the one before it, and only these two are
    compared. Each frontier is stored once. The search ends when nobody new is
    found; an unknown source gives no rows.
    """
    checkpoint_root(spark)
    edges = edges.checkpoint()
    reached = scratch_path(spark, "distances")
    frontier = edges.filter(F.col("nconst") == source).select("nconst").distinct()
    before = frontier.limit(0)
    for step in itertools.count():
        level = f"{reached}/distance={step}"
        frontier.write.parquet(level)
        frontier = spark.read.schema("nconst string").parquet(level)
        if frontier.isEmpty():
            break
        titles = edges.join(frontier, "nconst", "left_semi").select("tconst").distinct()
        found = edges.join(titles, "tconst", "left_semi").select("nconst").distinct()
        before, frontier = frontier, found.join(frontier.unionByName(before), "nconst", "left_anti")
    return spark.read.schema("nconst string, distance int").parquet(reached)


def most_credited(edges: DataFrame) -> str | None:
    """The person on most titles (smallest nconst on ties); one row reaches the driver."""
    top = edges.groupBy("nconst").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "nconst").take(1)
    return top[0].nconst if top else None


# ---------------------------------------------------------------------------
# Runners over a folder of raw tables.


def collaboration_components_table(spark: SparkSession, root: str) -> DataFrame:
    return connected_components(spark, credit_edges(RawTables(spark, root).read("title_principals")))


def person_distance_table(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Distances from ``source``; without one, from the most credited person."""
    edges = credit_edges(RawTables(spark, root).read("title_principals"))
    source = source if source is not None else (most_credited(edges) or "")
    return degrees_of_separation(spark, edges, source)
