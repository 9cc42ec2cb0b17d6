"""Mix sources to target weights by Pareto order sampling.

Each source gets a share of all words by its weight. A source that must grow
has every document taken a whole number of times; the fraction left over is a
fixed-size sample with unequal probabilities: documents are ranked by random
odds divided by inclusion odds, and the first ones that fill the source's
remaining words are taken.

Null and empty texts have size 0 and take no words. A null source is a source
of its own. An empty table gives an empty result. Repeated rows are separate
documents. Columns of the input never clash with working columns, since they
travel packed in one struct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.common import WORD_PATTERN, read_table, sent_to_texts, stored

SOURCE_WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
#: Steps of the rank scale in which words are added up before single documents are looked at.
RANK_STEPS = 1 << 16
#: Up to so many sources, their few numbers go to every task; more are joined by source.
FEW_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source from rows of (source, size).

    Sources in code-point order, null last, get the weights in turn and share
    the total size by them. No target exceeds ``max_repeats`` times its
    source's size: sources are filled in order of how soon they reach that
    limit, and what they cannot take is shared among the others by weight.
    Returns source, source_size, target.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    given = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(given, ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * float(max_repeats))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after))
        .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def _with_source(rows: DataFrame, per_source: DataFrame, few: bool) -> DataFrame:
    """``rows`` with the columns of their source's single row; a null source matches a null source.

    With ``few`` sources no row has to move, so a source with a large share of them stays spread out.
    """
    side = per_source.withColumnRenamed("source", "_source")
    return rows.join(F.broadcast(side) if few else side, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)


def _fill(rows: DataFrame, few: bool) -> DataFrame:
    """One pass: set ``extra`` to 1 for documents that fit, in rank order, into what their source still lacks.

    Words are added up per rank step first, so that only the documents of the
    one step in which a source fills up are ordered one by one.
    """
    taken = F.sum(F.col("size") * (F.col("whole") + F.col("extra")))
    room = rows.groupBy("source").agg((F.max("target") - taken).alias("room"))
    open_rows = _with_source(rows, room, few).withColumn("fits", (F.col("extra") == 0) & (F.col("chance") > 0) & F.col("size").between(1, F.col("room")))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("step"))
    edge = (
        open_rows.where("fits").groupBy("source", "step").agg(F.sum("size").alias("words"), F.max("room").alias("room"))
        .withColumn("upto", upto).where("upto > room")
        .groupBy("source").agg(F.min_by(F.struct("step", (F.col("upto") - F.col("words")).alias("before")), "step").alias("edge"))
    )
    edges = room.join(edge.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", F.coalesce("edge.step", F.lit(RANK_STEPS)).alias("edge"), F.coalesce("edge.before", F.lit(0)).alias("before")
    )
    known = _with_source(open_rows, edges, few)
    at_edge = F.col("fits") & (F.col("step") == F.col("edge"))
    in_order = F.sum("size").over(Window.partitionBy("source").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    sure = known.where(~at_edge).withColumn("extra", F.when(F.col("fits") & (F.col("step") < F.col("edge")), 1).otherwise(F.col("extra")))
    last = known.where(at_edge).withColumn("extra", (F.col("before") + in_order <= F.col("room")).cast("int"))
    return sure.select(rows.columns).unionByName(last.select(rows.columns))


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    preference: Column | None = None,
    seed: int = 17,
    passes: int = 3,
) -> DataFrame:
    """How many times each document of (doc_id, text, source) enters the mix.

    ``preference`` multiplies a document's inclusion odds; by default it is
    the square root of the size (column ``size``), so that long documents are
    decided early and the last ones added are short. Every pass after the
    first adds documents that still fit into the words left over. The same
    seed and rows give the same mix. Returns one row per document: doc_id,
    source, size, source_size, target, copies.
    """
    preference = F.sqrt("size") if preference is None else preference
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) + 0.5) / float(1 << 53)
    sizes = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = stored(source_targets(sizes, weights, max_repeats))
    few = targets.count() <= FEW_SOURCES
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        _with_source(sizes, targets, few)
        .withColumn("whole", F.floor(times))
        .withColumn("chance", times - F.floor(times))
        .withColumn("tilted", _odds(uniform) / F.greatest(preference, F.lit(1e-9)))
        .withColumn("rank", F.when(F.col("chance") > 0, F.col("tilted") / _odds(F.col("chance"))))
        .withColumn("step", F.floor(F.col("tilted") * 16 / (1 + F.col("tilted") * 16) * RANK_STEPS).cast("int"))
        .withColumn("extra", F.lit(0))
        .drop("tilted")
    )
    rows = stored(rows)
    for _ in range(passes):
        rows = stored(_fill(rows, few))
    return rows.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("extra")).alias("copies"))


def take_copies(documents: DataFrame) -> DataFrame:
    """Rows of ``documents`` repeated as often as the mix takes them, with all their columns; texts without words are kept once."""
    times = F.max(F.when(F.col("size") > 0, F.col("copies")).otherwise(1)).alias("copies")
    copies = sent_to_texts(mix_sources(documents).groupBy("doc_id").agg(times))
    packed = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("_id")).join(copies, F.col("_id").eqNullSafe(F.col("doc_id")))
    repeated = packed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select(*[F.col("row")[c].alias(c) for c in documents.columns])


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents under the default weights, with the words taken from each."""
    mixed = mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
