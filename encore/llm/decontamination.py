"""Passages of benchmark items in training texts.

A window is ten consecutive words of an item, or all words of a shorter item.
The windows are kept as a set of hashes that is sent to every task. A task
looks up each run of words of its texts there and compares the words
themselves before it counts a hit, so equal hashes alone never do. A word
inside any window that occurs in a text is hit. Texts are read whole, and no
text is shuffled.

The set is bounded: items with more than ``BLOCK_WORDS`` words together are
dealt into blocks, each with a pass of its own over the texts.

Words are runs of letters, digits and characters beyond ASCII, with A-Z
lower-cased. Null texts have no words and are never hit; items without words
hit nothing. Repeated documents are each reported, repeated items count once.
Without items, or without documents, nothing is hit.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from encore.llm.common import PLAIN_WORD, in_blocks, item_words, read_table, stored
from encore.llm.words import chunks, encode_words, plain_text

WINDOW = 10
#: Words of items that are searched for in one pass: some 50 MB in every task.
BLOCK_WORDS = 2_000_000
#: Documents of which a larger share of the words is hit are removed, others only lose the passages.
MOST_HIT = 0.5
FOUND = StructType().add("n_words", LongType()).add("hit", ArrayType(IntegerType())).add("items", ArrayType(LongType()))


def in_pieces(items: DataFrame, window: int, most_words: int) -> DataFrame:
    """(item_id, words) with longer items cut into pieces that overlap, so that each window lies whole in one of them."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (window - 1)), F.lit(most_words))
    return items.select("item_id", "words", F.explode(starts).alias("start")).select("item_id", F.slice("words", F.col("start"), most_words + window - 1).alias("words"))


class Windows:
    """The windows of some items, found in coded texts by hash and confirmed word by word."""

    def __init__(self, items: pa.Table, window: int):
        words = items["words"].combine_chunks()
        coded = words.flatten().dictionary_encode()
        self.vocabulary, self.codes = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        self.item_ids, item = np.unique(items["item_id"].to_numpy(), return_inverse=True)
        size = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        owner, end, place = np.repeat(np.arange(len(size)), size), np.cumsum(size), np.arange(len(self.codes))
        self.by_length = []
        for length in np.unique(np.minimum(size[size > 0], window)).tolist():
            starts = place[(np.minimum(size[owner], window) == length) & (place + length <= end[owner])]
            self.by_length.append((length, *self._indexed(starts, length, item[owner[starts]])))

    def _indexed(self, starts: np.ndarray, length: int, item: np.ndarray) -> tuple[np.ndarray, ...]:
        """Factors of the hash, sorted hashes, a start for each, and the items of each (bounds and numbers)."""
        for seed in range(100):
            factors = np.random.default_rng(seed).integers(0, 1 << 63, length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            hashes, first, window = np.unique(self._hashed(self.codes, starts, factors), return_index=True, return_inverse=True)
            same = starts[first][window]
            if all(np.array_equal(self.codes[starts + k], self.codes[same + k]) for k in range(length)):
                window, item = np.divmod(np.unique(window * len(self.item_ids) + item), len(self.item_ids))
                return factors, hashes, starts[first], np.searchsorted(window, np.arange(len(hashes) + 1)), item
        raise ValueError("no hash tells the windows apart")

    @staticmethod
    def _hashed(codes: np.ndarray, starts: np.ndarray, factors: np.ndarray) -> np.ndarray:
        total = np.zeros(len(starts), dtype=np.uint64)
        for k, factor in enumerate(factors):
            total += (codes[starts + k].astype(np.uint64) + np.uint64(1)) * factor
        return total

    def search(self, owner: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words are hit, and the distinct (text, item id) pairs, of texts given as an owner and a code (or -1) per word."""
        change, pairs = np.zeros(len(codes) + 1, dtype=np.int64), [np.zeros(0, np.int64)]
        known = np.r_[0, np.cumsum(codes >= 0)]
        for length, factors, hashes, first, bounds, items in self.by_length:
            starts = np.flatnonzero(known[length:] - known[:-length] == length)
            starts = starts[owner[starts] == owner[starts + length - 1]]
            value = self._hashed(codes, starts, factors)
            found = np.minimum(np.searchsorted(hashes, value), len(hashes) - 1)
            real = hashes[found] == value
            for k in range(length):
                starts, found = starts[real], found[real]
                real = codes[starts + k] == self.codes[first[found] + k]
            starts, found = starts[real], found[real]
            change[starts] += 1
            change[starts + length] -= 1
            text, found = np.divmod(np.unique(owner[starts] * len(hashes) + found), len(hashes))
            count = bounds[found + 1] - bounds[found]
            place = np.repeat(bounds[found] - np.cumsum(count) + count, count) + np.arange(count.sum())
            pairs.append(np.repeat(text, count) * len(self.item_ids) + items[place])
        text, item = np.divmod(np.unique(np.concatenate(pairs)), max(1, len(self.item_ids)))
        return np.cumsum(change[:-1]) > 0, text, self.item_ids[item]


def _lists(owner: np.ndarray, values: np.ndarray, texts: int) -> pa.ListArray:
    """One list per text of the values it owns."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(texts + 1)), pa.int32()), pa.array(values))


def find_passages(documents: DataFrame, items: DataFrame, *columns: str, window: int = WINDOW) -> DataFrame:
    """``row`` (the named columns), n_words, hit (numbers of the words hit, from 0) and items (their ids) of every document."""
    found = documents.select(F.struct(*columns).alias("row"), "text", F.expr("array() :: array<int>").alias("hit"), F.expr("array() :: array<long>").alias("items"))
    blocks = in_blocks(in_pieces(item_words(items), window, BLOCK_WORDS // 8), BLOCK_WORDS)
    for number, block in enumerate(blocks):
        found = stored(found) if number else found
        given = found.select(F.struct("row", "hit", "items").alias("before"), "text")
        windows = documents.sparkSession.sparkContext.broadcast(Windows(block.toArrow(), window))
        scanned = given.mapInArrow(_scan(windows, number + 1 < len(blocks)), StructType([*given.schema, *FOUND]))
        found = scanned.select("before.row", "text", "n_words", *[F.array_union(f"before.{c}", c).alias(c) for c in ("hit", "items")])
    return found.drop("text")


def _scan(sent: Broadcast, again: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds the windows sent in batches of (before, text); passes the texts on only if they are scanned ``again``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = sent.value
        for batch in chunks(batches):
            owner, codes, words = encode_words(batch.column("text"), plain_text)
            known = pc.fill_null(pc.index_in(words, value_set=windows.vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)
            hit, text, item = windows.search(owner, known[codes])
            first, place = np.searchsorted(owner, np.arange(batch.num_rows + 1)), np.flatnonzero(hit)
            numbers = (place - first[owner[place]]).astype(np.int32)
            texts = batch.column("text") if again else pa.nulls(batch.num_rows, pa.string())
            made = [pa.array(np.diff(first)), _lists(owner[place], numbers, batch.num_rows), _lists(text, item, batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column("before"), texts, *made], ["before", "text", *FOUND.names])

    return scan


def without_words(text: str, hit: list[int]) -> str:
    """``text`` without each run of words numbered in ``hit``, from the first letter of a run to the last."""
    spans = [m.span() for m in re.finditer(PLAIN_WORD, text)]
    numbers, kept, end = sorted(hit), [], 0
    for k, number in enumerate(numbers):
        if not k or numbers[k - 1] != number - 1:
            kept.append(text[end : spans[number][0]])
        end = spans[number][1]
    return "".join([*kept, text[end:]])


def remove_passages(documents: DataFrame, items: DataFrame, window: int = WINDOW, most_hit: float = MOST_HIT) -> DataFrame:
    """``documents`` without passages of ``items``; those of which more than ``most_hit`` of the words are hit go altogether."""
    found = find_passages(documents, items, *documents.columns, window=window).where(F.size("hit") <= most_hit * F.col("n_words"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = [without_words(text, hit.as_py()) if len(hit) else text for text, hit in zip(batch.column("text").to_pylist(), batch.column("hit"))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(rest, pa.string())], ["row", "text"])

    given = found.select("row", "row.text", "hit")
    cleaned = given.mapInArrow(cut, StructType([given.schema["row"], given.schema["text"]]))
    return cleaned.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in documents.columns])


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), "doc_id")
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "row.doc_id", "n_words", F.size("hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.size("hit") > 0).alias("contaminated"),
    )
