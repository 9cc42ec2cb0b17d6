"""Prepare a training corpus: drop toxic texts and near copies, mask personal data, mix sources, encode.

Each stage is a function of (spark, docs, sf_dir), where ``docs`` has the
columns of the ``documents`` table and ``sf_dir`` is the folder with the other
tables. Its result is written as Parquet and read again as the next stage's
``docs``. All stages but the last return the columns of ``docs``.

Null and empty texts pass the first stages as clean texts. Empty tables give
empty results. ``docs`` may have further columns of any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm import mixing, personal_data, pieces, simhash, toxicity
from encore.llm.common import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; it is learned from the ratings outside the held-out fold."""
    return toxicity.keep_clean(docs, toxicity.rated_model(docs, read_table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind."""
    return personal_data.redact(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as the mix of sources takes it."""
    return mixing.take_copies(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, with its two next best segmentations."""
    return pieces.encode_documents(docs, pieces.Vocabulary.load(pieces.default_model()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_to_weights),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each result stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
