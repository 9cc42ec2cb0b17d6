"""Pieces that several corpus operations share: words, hold-out folds, stored intermediate tables."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from encore.session import scratch_path

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fold_of(doc_id: Column, folds: int) -> Column:
    """Fold number of a document: CRC-32 of its id as text, modulo ``folds`` (a null id is in fold 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet below the shared checkpoint folder and read back.

    Later steps read the files instead of computing ``df`` again, also after
    an executor is lost. The files stay until the checkpoint folder is cleared.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: A table of one short row per document is sent to the texts up to this many rows (some tens of megabytes).
SENT_ROWS = 1_000_000


def sent_to_texts(decisions: DataFrame, weight: Column | None = None) -> DataFrame:
    """``decisions``, stored, for a join with whole texts: while it is small it goes to them, so that no text is shuffled.

    ``weight`` says for how many short rows a row counts, one by default.
    """
    decisions = stored(decisions)
    size = decisions.agg(F.sum(F.lit(1) if weight is None else weight)).first()[0] or 0
    return F.broadcast(decisions) if size <= SENT_ROWS else decisions


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int, *columns: str) -> DataFrame:
    """About ``rows`` rows of ``labels`` with their texts, the same ones each time; all of them if there are fewer."""
    share = min(1.0, rows / max(1, labels.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))
    return documents.select("doc_id", "text").join(labels.where(chosen).select("doc_id", *columns), "doc_id")


def learned_in_task(sample: DataFrame, learn: Callable[[pa.Table], Any]) -> Any:
    """What ``learn`` makes of a bounded sample, worked out in one task so that the driver only holds the model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = list(batches)
        rows = pa.Table.from_batches(given) if given else empty
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(learn(rows))], pa.binary())], ["model"])

    empty = to_arrow_schema(sample.schema).empty_table()
    made = sample.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(made[0]) if made else learn(empty)  # no task runs over no rows


#: Characters beyond ASCII, letters and digits make up the words that test items and documents are compared by.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def item_words(items: DataFrame) -> DataFrame:
    """item_id and lower-cased plain words of each distinct row of (item_id, text)."""
    words = F.regexp_extract_all(lower_ascii(F.coalesce("text", F.lit(""))), F.lit(PLAIN_WORD), F.lit(0))
    return items.select("item_id", words.alias("words")).distinct()


def in_blocks(items: DataFrame, most_words: int) -> list[DataFrame]:
    """The rows of (item_id, words) in blocks of about ``most_words`` words that can be sent to every task; one block at least."""
    items = stored(items)
    blocks = max(1, -(-(items.agg(F.sum(F.size("words"))).first()[0] or 0) // most_words))
    return [items.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block) for block in range(blocks)]
