import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm.context_tree import DEPTH, document_scores, log_estimate, score_texts


def stream(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return b"".join(w + b" " for w in lower.encode().split()) + b"\n"


class PlainTree:
    """Context-tree weighting one bit at a time."""

    def __init__(self, texts):
        self.counts = defaultdict(lambda: [0, 0])
        for text in texts:
            for context, node, bit in self.bits(text):
                for depth in range(DEPTH + 1):
                    self.counts[context[:depth], node][bit] += 1
        self.children = defaultdict(set)
        for context, node in self.counts:
            if context:
                self.children[context[:-1], node].add(context)
        self.weighted = {}

    def bits(self, text):
        data = b"\n" * DEPTH + stream(text)
        for i in range(DEPTH, len(data)):
            node = 1
            for shift in range(7, -1, -1):
                bit = data[i] >> shift & 1
                yield bytes(reversed(data[i - DEPTH : i])), node, bit
                node = node << 1 | bit

    def log_weighted(self, context, node):
        if (context, node) not in self.weighted:
            zeros, ones = self.counts[context, node]
            own = sum(math.log((i + 0.5) / (i + 1)) for i in range(zeros)) + sum(math.log((i + 0.5) / (zeros + i + 1)) for i in range(ones))
            if len(context) < DEPTH:
                below = sum(self.log_weighted(c, node) for c in self.children[context, node])
                both = np.logaddexp(own, below) - math.log(2)
                self.weighted[context, node] = both, math.exp(own - math.log(2) - both)
            else:
                self.weighted[context, node] = own, 1.0
        return self.weighted[context, node][0]

    def chance(self, context, node, bit, depth=0):
        counts = self.counts.get((context[:depth], node), [0, 0])
        own = (counts[bit] + 0.5) / (sum(counts) + 1)
        if depth == DEPTH or (context[: depth + 1], node) not in self.counts:
            return own
        self.log_weighted(context[:depth], node)
        stay = self.weighted[context[:depth], node][1]
        return stay * own + (1 - stay) * self.chance(context, node, bit, depth + 1)

    def score(self, text):
        return sum(math.log10(self.chance(*x)) for x in self.bits(text))


TEXTS = ["the cat sat on the mat", "The  dog sat\non the log", None, "", "été à la plage", "the the the cat", "unseen zebra", "the cat sat on the mat"]


def test_scores_match_a_tree_built_bit_by_bit(spark):
    rows = [(i, t, "x", i in (5, 6)) for i, t in enumerate(TEXTS)]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, score string, held boolean"), F.col("held")).collect()}
    tree = PlainTree([t for _, t, _, held in rows if not held])
    words = Counter(w for _, t, _, held in rows if not held for w in [*stream(t).split(), None])
    total = sum(words.values())
    for i, text in enumerate(TEXTS):
        tokens = [*stream(text).split(), None]
        assert got[i].score == pytest.approx(tree.score(text), rel=1e-6)
        assert got[i].base_score == pytest.approx(sum(math.log10((words[w] + 0.1) / (total + 0.1 * (len(words) + 1))) for w in tokens))
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(w in words for w in tokens), total)


def test_estimator_matches_its_product():
    assert log_estimate(np.array([3.0]), np.array([2.0]))[0] == pytest.approx(math.log(0.5 * 1.5 * 2.5 * 0.5 * 1.5 / 120), rel=1e-7)


def test_nothing_to_learn_and_nothing_to_score(spark):
    rows = spark.createDataFrame([(1, "abc"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(rows, F.lit(True)).collect()}
    assert got[1].score == pytest.approx(5 * 8 * math.log10(0.5)) and got[1].n_known == 0 and got[1].train_tokens == 0
    assert score_texts(rows.limit(0), F.lit(False)).count() == 0


def test_held_out_texts_are_likelier_than_by_word_frequency(spark, sf):
    got = document_scores(spark, sf).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 10 == 0) for r in got)
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
