"""Best matching documents for each test item, by the words they share.

A document scores for each word of an item: the more often it holds the word,
the shorter it is, and the rarer the word is among all documents, the more.
One pass over the texts counts the words that items ask for. A second one, over
these counts, puts the documents of each task into term-document grids that
keep the greatest impact of every part, finds the best of each grid for every
item, and the best of all grids are ranked. Scores are whole numbers and exact.

Words are runs of letters, digits and characters beyond ASCII, with A-Z
lower-cased. Documents without words, null texts among them, are never found
and don't count. Items without words find nothing. Repeated documents are each
ranked; equal items of one id are ranked once, unlike ones each for itself.
Items with more than ``BLOCK_WORDS`` words together are searched in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.common import in_blocks, item_words, read_table, stored
from encore.llm.impact_treap import ImpactTreap
from encore.llm.words import chunks, encode_words, pair_counts, plain_text

BEST = 20
#: Words of items that are searched for at a time.
BLOCK_WORDS = 1_000_000
#: Word counts of documents that go into one grid, about 100 MB.
GRID_COUNTS = 1_000_000


def word_counts(documents: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """doc_id, number of words, and the numbers and counts of the words in ``vocabulary``, of every text with words."""
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            owner, codes, words = encode_words(batch.column("text"), plain_text)
            asked = pc.fill_null(pc.index_in(words, value_set=sent.value), -1).to_numpy(zero_copy_only=False)[codes]
            text, term, times = pair_counts(owner[asked >= 0], asked[asked >= 0])
            bounds = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32())
            terms, times = (pa.ListArray.from_arrays(bounds, pa.array(x, kind)) for x, kind in ((term, pa.int32()), (times, pa.int64())))
            size = pa.array(np.bincount(owner, minlength=batch.num_rows))
            counted = pa.RecordBatch.from_arrays([batch.column("doc_id"), size, terms, times], ["doc_id", "size", "terms", "times"])
            yield counted.filter(pc.greater(size, 0))

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, size long, terms array<int>, times array<long>")


def length_norm(size: np.ndarray, documents: int, words: int) -> np.ndarray:
    """A quarter of a document's length in hundredths of the mean, plus 75."""
    return np.array([75 + 25 * int(n) * documents // words for n in size], dtype=np.int64)


def grids(batches: Iterator[pa.RecordBatch], documents: int, words: int) -> Iterator[ImpactTreap]:
    """Grids of about ``GRID_COUNTS`` word counts; documents of like length stand together, so that their impacts are alike."""

    def grid(rows: pa.Table) -> ImpactTreap:
        rows = rows.sort_by([("size", "ascending"), ("doc_id", "ascending")]).combine_chunks()
        terms, times = (rows[c].combine_chunks() for c in ("terms", "times"))
        column = np.repeat(np.arange(len(rows)), pc.list_value_length(terms).to_numpy(zero_copy_only=False))
        times = times.flatten().to_numpy(zero_copy_only=False)
        impact = 1_000_000_000 * times // (1000 * times + 12 * length_norm(rows["size"].to_numpy(), documents, words)[column])
        return ImpactTreap(terms.flatten().to_numpy(zero_copy_only=False).astype(np.int64), column, impact, rows["doc_id"].to_numpy())

    waiting, counts = [], 0
    for batch in batches:
        for k in range(0, batch.num_rows, 1000):
            waiting.append(batch.slice(k, 1000))
            counts += len(waiting[-1].column("terms").flatten())
            if counts >= GRID_COUNTS:
                yield grid(pa.Table.from_batches(waiting))
                waiting, counts = [], 0
    if waiting:
        yield grid(pa.Table.from_batches(waiting))


def _search(sent: Broadcast, documents: int, words: int, count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best documents in each grid for each of the items sent as (term numbers, weights)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grid in grids(batches, documents, words):
            for item, (terms, weights) in enumerate(sent.value):
                column, score = grid.best(terms, weights, count)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(score), item)), pa.array(grid.ids[column]), pa.array(score)], ["item", "doc_id", "score"])

    return search


def best_documents(documents: DataFrame, items: DataFrame, count: int = BEST) -> DataFrame:
    """item_id, rank, doc_id and score of the ``count`` best documents of (doc_id, text) for each of (item_id, text)."""
    spark, found = documents.sparkSession, []
    for block in in_blocks(item_words(items).where(F.size("words") > 0), BLOCK_WORDS):
        asked = block.orderBy("item_id", "words").toArrow().combine_chunks()
        words = asked["words"].combine_chunks()
        coded = words.flatten().dictionary_encode()
        counted = stored(word_counts(documents, coded.dictionary))
        total, length = counted.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
        weights = np.zeros(len(coded.dictionary), dtype=np.int64)
        for term, there in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * there + 1)))
        terms = np.split(coded.indices.to_numpy(), np.cumsum(pc.list_value_length(words).to_numpy())[:-1]) if len(asked) else []
        queries = [(rows.astype(np.int64), weights[rows] * times) for rows, times in (np.unique(x, return_counts=True) for x in terms)]
        best = counted.mapInArrow(_search(spark.sparkContext.broadcast(queries), total, length, count), "item long, doc_id long, score long")
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        ids = spark.createDataFrame(pa.table({"item": pa.array(range(len(asked)), pa.int64()), "item_id": asked["item_id"]}))
        found.append(best.withColumn("rank", rank).where(F.col("rank") <= count).join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, found)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The twenty best matching documents for each benchmark item."""
    return best_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
