"""Score texts for toxicity by weak supervision.

Voters are lexicon entries (whole insults) and patterns (beginnings of words,
which also catch inflected and compounded insults). Entries known beforehand
are joined by entries that mark toxic documents in a rated sample. A generative
label model estimates from the votes alone how often each voter fires on toxic
and on clean texts and how far voters repeat one another, and turns the votes
on each text into a probability. A linear classifier over many more word
beginnings is trained on these probabilities and scores every text.

Null and empty texts have no cue and get the classifier's base score. Repeated
rows are scored alike. Without ratings only the given lexicon votes. No rows
give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import fold_of, labelled_sample, learned_in_task, read_table
from encore.llm.words import chunks, encode_words, pair_counts

INSULTS = ("idiot", "moron", "stupid", "scum", "trash", "pathetic", "worthless", "disgusting", "loser", "imbecile", "bastard", "asshole")
#: Lengths of the word beginnings that serve as patterns; 0 stands for the whole word.
FORMS = (0, 4, 5, 6, 7)
#: Rated texts to learn from, voters, and features of the classifier, at most.
TRAINING_ROWS = 8_000
VOTERS = 96
FEATURES = 4_096
#: Smallest hashes compared between two rated texts, and the share that agrees in near copies.
HASHES = 16
ALIKE = 0.75
THRESHOLD = 0.3


def _forms(words: pa.Array) -> Iterator[pa.Array]:
    """For each form, the cue that each word gives, or null where the word is too short."""
    bare = pc.utf8_trim(words, "\"'()[]{}<>*_.,;:!?#$%&|")
    length = pc.utf8_length(bare)
    for form in FORMS:
        if form:
            yield pc.if_else(pc.greater_equal(length, form), pc.binary_join_element_wise(pc.utf8_slice_codeunits(bare, 0, form), "*", ""), None)
        else:
            yield pc.if_else(pc.greater_equal(length, 3), bare, None)


#: Text number and vocabulary code of each word, and the vocabulary.
Words = tuple[np.ndarray, np.ndarray, pa.Array]


def cue_pairs(encoded: Words, cues: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, cue number) pairs of the given cues in the texts."""
    owner, codes, words = encoded
    found = []
    for form in _forms(words):
        place = pc.fill_null(pc.index_in(form, value_set=cues, skip_nulls=True), -1).to_numpy(zero_copy_only=False)[codes]
        found.append(owner[place >= 0].astype(np.int64) << 32 | place[place >= 0])
    pairs = np.unique(np.concatenate(found))
    return pairs >> 32, pairs & 0xFFFFFFFF


def _candidate_cues(encoded: Words, toxic: np.ndarray, least: int = 4) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All cues of at least ``least`` texts, with the numbers of toxic and of clean texts they occur in."""
    cues, on_toxic, on_clean = [], [], []
    owner, codes, words = encoded
    for form in _forms(words):
        encoded = form.dictionary_encode()
        cue = pc.fill_null(encoded.indices, -1).to_numpy(zero_copy_only=False)[codes]
        pairs = np.unique(owner[cue >= 0].astype(np.int64) << 32 | cue[cue >= 0])
        hit = toxic[pairs >> 32]
        positive = np.bincount(pairs & 0xFFFFFFFF, hit, len(encoded.dictionary))
        every = np.bincount(pairs & 0xFFFFFFFF, minlength=len(encoded.dictionary))
        common = np.flatnonzero(every >= least)
        cues.append(encoded.dictionary.take(pa.array(common)))
        on_toxic.append(positive[common])
        on_clean.append(every[common] - positive[common])
    return pa.concat_arrays(cues), np.concatenate(on_toxic), np.concatenate(on_clean)


def _distinct_cues(cues: pa.Array, hits: np.ndarray, misses: np.ndarray, order: np.ndarray) -> np.ndarray:
    """``order`` without cues that begin like an earlier one and occur in as many texts: the same words gave both."""
    seen: set[tuple] = set()
    starts = pc.utf8_slice_codeunits(cues.take(pa.array(order)), 0, 4).to_pylist()
    return np.array([i for i, start in zip(order, starts) if (key := (start, hits[i], misses[i])) not in seen and not seen.add(key)], dtype=np.int64)


def _unlike(encoded: Words, texts: int) -> np.ndarray:
    """Numbers of texts of which no earlier one is a near copy.

    Near copies agree in most of several independent smallest hashes of two
    neighbouring words. Texts without such pairs are copies only if equal.
    """
    owner, codes, _ = encoded
    inside = owner[:-1] == owner[1:]
    pairs = codes[:-1][inside].astype(np.uint64) << np.uint64(32) | codes[1:][inside].astype(np.uint64)
    paired, start = np.unique(owner[:-1][inside], return_index=True)
    least = np.empty((len(paired), HASHES), dtype=np.uint64)
    for k, salt in enumerate(np.random.default_rng(1).integers(1 << 63, size=HASHES, dtype=np.uint64) if len(paired) else ()):
        mixed = (pairs ^ salt) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        least[:, k] = np.minimum.reduceat(mixed ^ mixed >> np.uint64(32), start)
    copy = np.zeros(len(paired), dtype=bool)
    for k in range(HASHES):
        _, first, place = np.unique(least[:, k], return_index=True, return_inverse=True)
        earlier = first[place]
        copy |= (earlier < np.arange(len(paired))) & ((least == least[earlier]).mean(axis=1) >= ALIKE)
    word = np.full(texts, -1, dtype=np.int64)
    word[owner] = codes
    short = np.setdiff1d(np.arange(texts), paired)
    return np.sort(np.concatenate([paired[~copy], short[np.unique(word[short], return_index=True)[1]]]))


@dataclass
class LabelModel:
    """How often each voter fires on toxic and clean texts, its weight among voters like it, and the share of toxic texts.

    The first voters vote for toxic, the last two for clean: a rater who found
    the text clean, and the silence of every lexicon and pattern voter. A
    voter that does not fire abstains.
    """

    on_toxic: np.ndarray
    on_clean: np.ndarray
    weight: np.ndarray
    share: float

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        odds = np.log(self.share / (1 - self.share)) + votes @ (np.log(self.on_toxic / self.on_clean) * self.weight)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def all_votes(cue_votes: np.ndarray, rated: np.ndarray) -> np.ndarray:
    """Votes of the cues, of raters for toxic (1) and for clean (0; NaN is no rating), and of silence."""
    return np.column_stack([cue_votes, rated == 1, rated == 0, ~cue_votes.any(axis=1)]).astype(float)


def fit_label_model(votes: np.ndarray, share: float = 0.1, rounds: int = 50) -> LabelModel:
    """Expectation-maximisation over a matrix of ``all_votes``; no voter, raters included, is taken as the truth.

    Voters that mostly fire together within both classes say the same thing
    twice; each one's weight is one over the number of such voters, itself
    included.
    """
    belief = np.where(votes[:, :-2].any(axis=1), 0.9, 0.02)
    for _ in range(rounds):
        rates, alike = [], np.zeros((votes.shape[1],) * 2)
        for part in (belief, 1 - belief):
            rate = (part @ votes + 0.05) / (part.sum() + 1)
            centred = (votes - rate) * np.sqrt(part)[:, None]
            spread = np.sqrt(np.maximum((centred**2).sum(axis=0), 1e-9))
            alike += centred.T @ centred / np.outer(spread, spread) / 2
            rates.append(np.clip(rate, 1e-5, 1 - 1e-5))
        np.fill_diagonal(alike, 1)
        rates[1][:-2] = np.minimum(rates[1][:-2], rates[0][:-2] * 0.5)
        model = LabelModel(*rates, 1 / (alike > 0.5).sum(axis=1), float(np.clip(belief.mean(), share / 3, share * 3)))
        renewed = model.posterior(votes)
        moved, belief = np.abs(renewed - belief).max(initial=0), renewed
        if moved < 1e-4:
            break
    return model


@dataclass
class ToxicityModel:
    cues: pa.Array
    weights: np.ndarray
    base: float

    def score(self, texts: pa.Array) -> np.ndarray:
        text, cue = cue_pairs(encode_words(texts), self.cues)
        odds = self.base + np.bincount(text, self.weights[cue], len(texts))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_linear(text: np.ndarray, cue: np.ndarray, target: np.ndarray, cues: int, trusted: int, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression of probabilities on 0/1 cues with an L1 penalty, by accelerated proximal gradient steps.

    The penalty keeps out cues whose effect is within three standard errors of
    chance. The first ``trusted`` cues, the voters, are only lightly held back.
    """
    n = len(target)
    mean = float(np.clip(target.mean(), 1e-3, 1 - 1e-3))
    sparsity = 3 * np.sqrt(np.bincount(cue, minlength=cues) * mean * (1 - mean)) / n
    sparsity[:trusted] = 1e-4
    weights = ahead = np.zeros(cues + 1)
    weights[-1] = ahead[-1] = np.log(mean / (1 - mean))
    along = np.ones(cues + 1)
    for _ in range(20):  # power iteration for the steepest curvature
        across = along[-1] + np.bincount(text, along[cue], n)
        along = np.append(np.bincount(cue, across[text], cues), across.sum()) / n
        steepest = np.linalg.norm(along)
        along /= steepest
    step = 3 / steepest
    momentum = 1.0
    for _ in range(rounds):
        odds = ahead[-1] + np.bincount(text, ahead[cue], n)
        error = 1 / (1 + np.exp(-odds)) - target
        slope = np.append(np.bincount(cue, error[text], cues), error.sum()) / n
        moved = ahead - step * slope
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(0, np.abs(moved[:-1]) - step * sparsity)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, weights, momentum = moved + (momentum - 1) / following * (moved - weights), moved, following
    return weights[:-1], float(weights[-1])


def learn_toxicity(texts: pa.Array, toxic: np.ndarray, lexicon: Sequence[str] = INSULTS) -> ToxicityModel:
    """Choose voters, fit the label model on their votes and train the classifier on its probabilities."""
    encoded = encode_words(texts)
    unlike = _unlike(encoded, len(texts))
    number = np.full(len(texts), -1)
    number[unlike] = np.arange(len(unlike))
    owner, codes, words = encoded
    text, word, _ = pair_counts(number[owner[number[owner] >= 0]], codes[number[owner] >= 0])
    encoded, toxic = (text, word, words), toxic[unlike].astype(float)
    cues, hits, misses = _candidate_cues(encoded, toxic)
    share = toxic.mean() if len(toxic) else 0.1
    # How far the toxic share of a cue's texts lies above the usual one, in standard errors.
    marks = (hits - share * (hits + misses)) / np.sqrt(np.maximum((hits + misses) * share * (1 - share), 1e-9))
    sure = np.flatnonzero((hits >= 4) & (hits >= 3 * misses) & (marks > 5))
    sure = _distinct_cues(cues, hits, misses, sure[np.argsort(-marks[sure], kind="stable")])
    induced = cues.take(pa.array(sure[: VOTERS - len(lexicon)]))
    voters = pc.unique(pa.concat_arrays([pa.array(lexicon, pa.string()), induced]))
    text, voter = cue_pairs(encoded, voters)
    votes = np.zeros((len(toxic), len(voters)), dtype=bool)
    votes[text, voter] = True
    votes = all_votes(votes, toxic)
    target = fit_label_model(votes, float(np.clip(share, 0.01, 0.5))).posterior(votes) if len(toxic) else np.zeros(0)
    strongest = _distinct_cues(cues, hits, misses, np.argsort(-np.abs(marks), kind="stable")[: 4 * FEATURES])[:FEATURES]
    features = pc.unique(pa.concat_arrays([voters, cues.take(pa.array(strongest))]))
    if not len(toxic):
        return ToxicityModel(voters, np.full(len(voters), 4.0), -3.0)
    weights, base = fit_linear(*cue_pairs(encoded, features), target, len(features), len(voters))
    used = np.flatnonzero(weights)
    return ToxicityModel(features.take(pa.array(used)), weights[used], base)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score of every document of (doc_id, text)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(batch.column("text")), pa.float64())], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def keep_clean(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Rows of ``documents`` whose text scores below ``threshold``, with all their columns."""
    kept = documents.schema

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield batch.filter(pa.array(model.score(batch.column("text")) < threshold))

    return documents.mapInArrow(filtered, kept)


def rated_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model learned from ratings outside the held-out fold."""
    rated = labels.where((fold_of(F.col("doc_id"), 4) != 2) & F.col("toxic").isNotNull())
    sample = labelled_sample(documents, rated, TRAINING_ROWS, "toxic").select("doc_id", "text", "toxic")

    def learn(rows: pa.Table) -> ToxicityModel:
        rows = rows.sort_by("doc_id")
        return learn_toxicity(pa.concat_arrays([pa.array([], pa.string()), *rows["text"].chunks]), rows["toxic"].to_numpy())

    return learned_in_task(sample, learn)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; every fourth fold is held out from learning."""
    documents = read_table(spark, root, "documents")
    scored = score_toxicity(documents, rated_model(documents, read_table(spark, root, "labels")))
    return scored.select("doc_id", (fold_of(F.col("doc_id"), 4) == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
