import math
import re
from collections import Counter

import numpy as np
import pytest

from encore.llm import lexical_search
from encore.llm.impact_treap import ImpactTreap
from encore.llm.lexical_search import benchmark_matches, best_documents


def terms_of(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]


def plain_matches(documents, items, count=20):
    """(item_id, rank, doc_id, score) by scoring every document for every item."""
    counted = [(d, Counter(terms_of(t))) for d, t in documents]
    counted = [(d, c, c.total()) for d, c in counted if c]
    total, length = len(counted), sum(n for _, _, n in counted)
    holding, found = Counter(t for _, c, _ in counted for t in c), []
    for item, text in sorted(set(items), key=str):
        terms, scored = terms_of(text), []
        weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) for t in terms}
        for doc, times, n in counted:
            m = 75 + 25 * n * total // length
            scored.append((sum(weight[t] * (10**9 * times[t] // (1000 * times[t] + 12 * m)) for t in terms), doc))
        best = sorted((-s, d) for s, d in scored if s > 0)[:count]
        found += [(item, k + 1, d, -s) for k, (s, d) in enumerate(best)]
    return sorted(found)


@pytest.mark.parametrize("grid", [1_000_000, 20_000])
def test_all_items_match_a_plain_version(spark, odd, monkeypatch, grid):
    monkeypatch.setattr(lexical_search, "GRID_COUNTS", grid)
    documents, items = ([tuple(r) for r in spark.read.parquet(f"{odd}/{t}.parquet").select(c, "text").collect()] for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, benchmark_matches(spark, odd).collect())) == plain_matches(documents, items)


@pytest.mark.parametrize("block", [1_000_000, 5])
def test_ties_copies_long_and_odd_texts(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_WORDS", block)
    documents = [(i, "The same words, the same score") for i in range(90, 40, -1)] + [(1, None), (2, ""), (3, "?"), (4, "É é rare"), (5, "long " * 50_000 + "rare"), (5, "rare")]
    items = [(1, "same score SAME"), (2, None), (3, "--"), (4, "absent"), (5, "é rare long the"), (5, "é rare long the"), (6, "É")]
    df = spark.createDataFrame([(*d, 1, "x") for d in documents], "doc_id long, text string, score int, item string")
    got = best_documents(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, got)) == plain_matches(documents, items)


def test_no_items_and_no_documents(spark):
    documents, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(documents, items.limit(0)).count() == 0
    assert best_documents(documents.limit(0), items).count() == 0


@pytest.mark.parametrize("documents, terms, cells", [(1, 1, 1), (5, 3, 7), (3000, 500, 60_000), (7, 200, 300)])
def test_grid_finds_the_best_of_all_columns(documents, terms, cells):
    rng = np.random.default_rng(documents)
    rows, columns = np.divmod(np.unique(rng.integers(0, documents * terms, cells)), documents)
    table, ids = np.zeros((terms, documents), int), rng.permutation(3 * documents)[:documents]
    table[rows, columns] = rng.integers(1, 50, len(rows))
    grid = ImpactTreap(rows, columns, table[rows, columns], ids)
    for _ in range(20):
        asked = np.unique(rng.integers(0, terms, 5))
        weights = rng.integers(0, 4, len(asked))
        column, score = grid.best(asked, weights, 20)
        expected = sorted((-s, i) for s, i in zip(weights @ table[asked], ids) if s)[:20]
        assert [(-s, ids[c]) for c, s in zip(column, score)] == expected
