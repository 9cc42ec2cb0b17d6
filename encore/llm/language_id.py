"""Identify a text's language by its words, backing off to character n-grams.

A known word counts with its log frequency in each language. A word never seen
in training is looked up by its longest character n-grams that are known,
falling back from five characters to one. The sum over a whole text, as a
distribution over the learned languages, gives the prediction and its score.

A null text, and one without any letter, is ``und`` with score 0. A text whose
letters are all unknown gets the language most frequent in training. Rows
without a language teach nothing. With nothing learned every text is ``und``.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import fold_of, learned_in_task, read_table
from encore.llm.words import chunks, encode_words

UNDETERMINED = "und"
LONGEST_NGRAM = 5
#: Texts to learn from, texts that a rare language adds to them, and known words kept, at most.
TRAINING_ROWS = 8_000
RARE_ROWS = 200
KNOWN_WORDS = 200_000


@dataclass
class LanguageModel:
    languages: list[str]
    prior: np.ndarray
    words: pa.Array
    word_scores: np.ndarray
    ngram_index: dict[str, int]
    ngram_scores: np.ndarray

    def word_evidence(self, words: pa.Array) -> np.ndarray:
        """Log frequency of each word per language, less its mean over the languages."""
        place = pc.index_in(words, value_set=self.words)
        scores = np.zeros((len(words), len(self.languages)))
        known = pc.is_valid(place).to_numpy(zero_copy_only=False)
        scores[known] = self.word_scores[place.drop_null().to_numpy(zero_copy_only=False)]
        unseen = np.flatnonzero(~known)
        hits, sizes = [], []
        for word in words.take(pa.array(unseen)).to_pylist():
            found = self.known_ngrams(word)
            hits += found
            sizes.append(len(found))
        if hits:
            sums = np.zeros((len(unseen), len(self.languages)))
            np.add.at(sums, np.repeat(np.arange(len(unseen)), sizes), self.ngram_scores[hits])
            scores[unseen] = sums / np.maximum(1, sizes)[:, None]
        return scores

    def known_ngrams(self, word: str) -> list[int]:
        """Rows of the word's known n-grams of the greatest length that has any."""
        bounded, index = f" {word} ", self.ngram_index
        for n in range(LONGEST_NGRAM, 0, -1):
            found = [index[g] for i in range(len(bounded) - n + 1) if (g := bounded[i : i + n]) in index]
            if found:
                return found
        return []


def _relative_log_frequency(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    scores = np.log((counts + 0.5) / (totals + 0.5 * len(counts)))
    return scores - scores.mean(axis=1, keepdims=True)


def _letters_only(words: pa.Array) -> pa.Array:
    """Words without what is not a letter at either end."""
    return pc.replace_substring_regex(words, r"^[^\pL]+|[^\pL]+$", "")


def learn_languages(rows: pa.Table, documents: dict[str, int] | None = None) -> LanguageModel:
    """Count words and their n-grams per language in a table of (text, lang).

    ``documents`` says how many there are of each language, if ``rows`` is not an even sample.
    """
    languages = sorted(set(rows["lang"].to_pylist()))
    texts = np.array([languages.index(x) for x in rows["lang"].to_pylist()], dtype=np.int64)
    per_word: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    done = 0
    for batch in chunks(rows.select(["text"]).combine_chunks().to_batches()):
        owner, codes, words = encode_words(batch.column("text"))
        language = texts[done : done + batch.num_rows][owner]
        counts = np.zeros((len(words), len(languages)))
        np.add.at(counts, (codes, language), 1)
        for word, row in zip(_letters_only(words).to_pylist(), counts):
            if word:
                per_word[word] += row
        done += batch.num_rows
    known = sorted(per_word, key=lambda w: (-per_word[w].sum(), w))[:KNOWN_WORDS]
    counts = np.array([per_word[w] for w in known]).reshape(len(known), len(languages))
    ngrams: dict[str, int] = {}
    owners, targets = [], []
    for i, word in enumerate(known):
        bounded = f" {word} "
        for n in range(1, LONGEST_NGRAM + 1):
            for j in range(len(bounded) - n + 1):
                targets.append(ngrams.setdefault(bounded[j : j + n], len(ngrams)))
                owners.append(i)
    by_ngram = np.zeros((len(ngrams), len(languages)))
    for k in range(len(languages)):
        by_ngram[:, k] = np.bincount(targets, counts[owners, k], len(ngrams)) if targets else 0
    seen = documents or Counter(rows["lang"].to_pylist())
    prior = np.log([seen[x] / sum(seen.values()) for x in languages])
    return LanguageModel(
        languages, prior, pa.array(known, pa.string()), _relative_log_frequency(counts, counts.sum(axis=0)).astype(np.float32),
        ngrams, _relative_log_frequency(by_ngram, by_ngram.sum(axis=0)).astype(np.float32),
    )


def identify(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and score of each text."""
    owner, codes, words = encode_words(texts)
    bare = _letters_only(words)
    lettered = pc.match_substring_regex(bare, r"\pL").to_numpy(zero_copy_only=False)
    evidence = np.where(lettered[:, None], model.word_evidence(bare), 0.0)
    total = np.tile(model.prior, (len(texts), 1))
    for k in range(len(model.languages)):
        total[:, k] += np.bincount(owner, evidence[codes, k], len(texts))
    share = np.exp(total - total.max(axis=1, keepdims=True))
    share /= share.sum(axis=1, keepdims=True)
    readable = np.bincount(owner, lettered[codes], len(texts)) > 0
    best = share.argmax(axis=1)
    return [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, readable)], np.where(readable, share.max(axis=1), 0.0)


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every document of (doc_id, text)."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            languages, scores = identify(model, batch.column("text")) if model.languages else ([UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds; the fourth is marked as held out."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    usable = documents.where(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull())
    seen = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    even = TRAINING_ROWS / max(1, sum(seen.values()))
    # Rare languages are drawn more densely, so that each one is learned.
    shares = spark.createDataFrame([(x, min(1.0, max(even, RARE_ROWS / n))) for x, n in seen.items()], "lang string, share double")
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.col("share") * (1 << 40)
    sample = usable.join(F.broadcast(shares), "lang").where(drawn)
    model = learned_in_task(sample.select("doc_id", "text", "lang"), lambda rows: learn_languages(rows.sort_by("doc_id"), seen))
    return predict_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
