"""Grade text quality by ordinal cumulative-link regression over hashed text features.

One set of weights over hashed words and word shapes gives every text a level;
ordered thresholds cut the levels into grades. The model yields the expected
grade and, for selection, the probability of reaching each grade.

Null and empty texts have no features and get the probabilities of level zero.
Texts without a rating teach nothing; without any rating all grades are equally
likely. Repeated rows are graded alike, and no rows give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import fold_of, labelled_sample, learned_in_task, read_table
from encore.llm.words import chunks, encode_words, pair_counts

WORD_BUCKETS = 1 << 17
SHAPE_BUCKETS = 1 << 12
TRAINING_ROWS = 8_000
GRADES = 3
#: Texts are selected if they probably reach this grade.
WANTED_GRADE = 1


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature and value. Words count by the root of their share; so do word shapes and immediate repeats."""
    owner, codes, words = encode_words(texts, lambda x: x)
    lower = pc.utf8_lower(words)
    word = np.array([xxhash.xxh64_intdigest(w) % WORD_BUCKETS for w in lower.to_pylist()], dtype=np.int64)
    shape = words
    for pattern, mark in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), (r"\d+", "0"), (r"[A]?a+", "a")):
        shape = pc.replace_substring_regex(shape, pattern, mark)
    shape = np.array([xxhash.xxh64_intdigest(s) % (SHAPE_BUCKETS - 1) + 1 for s in shape.to_pylist()], dtype=np.int64)
    again = np.flatnonzero((codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])) + 1
    length = np.maximum(1, np.bincount(owner, minlength=len(texts)))
    rows, columns, values = [], [], []
    for who, what in ((owner, SHAPE_BUCKETS + word[codes] if len(codes) else codes), (owner, shape[codes] if len(codes) else codes), (owner[again], np.zeros(len(again), int))):
        row, column, times = pair_counts(who, what)
        rows.append(row)
        columns.append(column)
        values.append(np.sqrt(times / length[row]))
    return np.concatenate(rows), np.concatenate(columns), np.concatenate(values)


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Probability of grade 1 or more, of 2 or more, and so on, for each text."""
        row, column, value = hashed_features(texts)
        level = np.bincount(row, self.weights[column] * value, len(texts))
        return 1 / (1 + np.exp(np.clip(self.thresholds - level[:, None], -30, 30)))


def fit_grades(texts: pa.Array, grade: np.ndarray, grades: int = GRADES, rounds: int = 300, decay: float = 1e-5, rate: float = 0.1) -> GradeModel:
    """Maximum likelihood by Adam steps; thresholds are the first one and positive gaps, so they stay in order."""
    weights = np.zeros(SHAPE_BUCKETS + WORD_BUCKETS)
    share = np.clip([np.mean(grade < k) if len(grade) else k / grades for k in range(1, grades)], 1e-3, 1 - 1e-3)
    thresholds = np.log(share / (1 - share))
    thresholds = thresholds[0] + np.r_[0, np.cumsum(np.maximum(np.diff(thresholds), 1e-2))]
    if not len(grade):
        return GradeModel(weights, thresholds)
    row, column, value = hashed_features(texts)
    state = np.concatenate([weights, thresholds[:1], np.log(np.diff(thresholds))])
    mean, spread, size = np.zeros_like(state), np.zeros_like(state), len(weights)
    for step in range(1, rounds + 1):
        gaps = np.exp(state[size + 1 :])
        edges = np.r_[-np.inf, state[size] + np.r_[0, np.cumsum(gaps)], np.inf]
        level = np.bincount(row, state[column] * value, len(grade))
        with np.errstate(over="ignore"):
            upper, lower = (1 / (1 + np.exp(level - edges[grade + k])) for k in (1, 0))
        inside = np.maximum(upper - lower, 1e-12)
        slope = np.zeros_like(state)
        slope[:size] = np.bincount(column, (1 - upper - lower)[row] * value, size) / len(grade) + decay * state[:size]
        by_edge = np.bincount(grade + 1, upper * (1 - upper) / inside, grades + 1) - np.bincount(grade, lower * (1 - lower) / inside, grades + 1)
        later = np.cumsum(by_edge[1:-1][::-1])[::-1] / len(grade)
        slope[size], slope[size + 1 :] = -later[0], -later[1:] * gaps
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        state = state - rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return GradeModel(state[:size], state[size] + np.r_[0, np.cumsum(np.exp(state[size + 1 :]))])


def rating_grade(quality: Column, toxic: Column) -> Column:
    """0 for a poor text, 1 for a good but toxic one, 2 for a good and clean one."""
    return F.when(quality == 0, 0).when((quality == 1) & (toxic == 1), 1).when((quality == 1) & (toxic == 0), 2)


def grade_documents(documents: DataFrame, model: GradeModel) -> DataFrame:
    """doc_id, expected_grade and the probabilities of reaching each grade, for documents of (doc_id, text)."""
    names = [f"at_least_{k}" for k in range(1, len(model.thresholds) + 1)]

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            tails = model.tails(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(tails.sum(axis=1)), *map(pa.array, tails.T)], ["doc_id", "expected_grade", *names])

    return documents.select("doc_id", "text").mapInArrow(grade, ", ".join(["doc_id long", "expected_grade double", *[f"{n} double" for n in names]]))


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Quality grades of all documents, learned from the ratings of three of four folds; the fourth is held out."""
    documents = read_table(spark, root, "documents")
    rated = read_table(spark, root, "labels").withColumn("grade", rating_grade(F.col("quality"), F.col("toxic")))
    rated = rated.where((fold_of(F.col("doc_id"), 4) != 2) & F.col("grade").isNotNull())
    sample = labelled_sample(documents, rated, TRAINING_ROWS, "grade").select("doc_id", "text", "grade")

    def learn(rows: pa.Table) -> GradeModel:
        rows = rows.sort_by("doc_id")
        return fit_grades(pa.concat_arrays([pa.array([], pa.string()), *rows["text"].chunks]), rows["grade"].to_numpy().astype(np.int64))

    graded = grade_documents(documents, learned_in_task(sample, learn))
    return graded.select(
        "doc_id", (fold_of(F.col("doc_id"), 4) == 2).alias("held_out"), "expected_grade", "at_least_1", "at_least_2",
        (F.col(f"at_least_{WANTED_GRADE}") >= 0.5).cast("int").alias("selected"),
    )
