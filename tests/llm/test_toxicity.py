import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from encore.llm.toxicity import THRESHOLD, _unlike, all_votes, document_toxicity, fit_label_model, learn_toxicity, score_toxicity
from encore.llm.words import encode_words

# Made-up words only: "grumbak..." stands for an insult with endings.
PLAIN = [f"word{i}" for i in range(400)]


@pytest.fixture(scope="module")
def model():
    rng = np.random.default_rng(5)
    toxic = rng.random(1500) < 0.2
    texts = []
    for bad in toxic:
        words = list(rng.choice(PLAIN, 30))
        if bad:
            words[3:3] = ["idiot"] if rng.random() < 0.5 else [f"Grumbak{rng.integers(50)}!", f"grumbak{rng.integers(50)}"]
        texts.append(" ".join(words))
    return learn_toxicity(pa.array(texts), toxic.astype(float))


def test_label_model_finds_accuracies_and_discounts_echoes():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.2
    votes = np.column_stack([rng.random(4000) < np.where(truth, p, q) for p, q in ((0.7, 0.01), (0.5, 0.02), (0.6, 0.01))])
    votes = np.column_stack([votes, votes[:, 2]])
    every = all_votes(votes, np.full(4000, np.nan))
    fitted = fit_label_model(every, 0.2)
    assert fitted.on_toxic[:3] == pytest.approx([0.7, 0.5, 0.6], abs=0.12)
    assert fitted.weight[3] == fitted.weight[2] == 0.5 and fitted.weight[0] == 1
    assert ((fitted.posterior(every) > 0.5) == truth).mean() > 0.93


def test_unseen_endings_of_an_induced_pattern_are_toxic(model):
    texts = pa.array(["word1 GRUMBAKish, word7", "word1 word2 word3", "you idiot"])
    assert (model.score(texts) >= THRESHOLD).tolist() == [True, False, True]


def test_odd_texts_have_defined_scores(spark, model):
    rows = [(1, None, 1), (2, "", 1), (3, "grumbak9 " * 100_000, 1), (4, "word1", 1), (4, "word1", 1)]
    got = [r.score for r in score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, score int"), model).collect()]
    assert got[0] == got[1] < THRESHOLD <= got[2] <= 1 and got[3] == got[4]


def test_lexicon_alone_votes_without_ratings():
    lexicon_only = learn_toxicity(pa.array([], pa.string()), np.zeros(0))
    assert (lexicon_only.score(pa.array(["an idiot", "a friend"])) >= THRESHOLD).tolist() == [True, False]


def test_held_out_ratings_are_met(spark, sf):
    rated = document_toxicity(spark, sf).where("held_out").join(spark.read.parquet(f"{sf}/labels.parquet"), "doc_id").where("toxic is not null")
    assert rated.select(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.9


def test_only_near_copies_are_left_out_of_learning():
    rng = np.random.default_rng(6)
    common = " ".join(PLAIN[:40])
    texts = [f"{common} {' '.join(rng.choice(PLAIN, 60))}" for _ in range(200)]
    texts += [texts[0], f"{texts[7]} word1", "idiot", "hello", "hello", "", None]
    assert _unlike(encode_words(pa.array(texts)), len(texts)).tolist() == [*range(200), 202, 203, 205]
