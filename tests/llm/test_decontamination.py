import hashlib
import re

import pytest

from encore.llm import decontamination
from encore.llm.decontamination import document_contamination, find_passages, remove_passages, without_words


def words_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_passages(documents, items, window=10):
    """(doc_id, words, hit word numbers, item ids) by comparing every run of words with every window."""
    windows = {}
    for item, text in items:
        words = words_of(text)
        for k in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[k : k + window]), set()).add(item)
    found = []
    for doc, text in documents:
        words, hit, ids = words_of(text), set(), set()
        for length in {len(w) for w in windows}:
            for k in range(len(words) - length + 1):
                if there := windows.get(tuple(words[k : k + length])):
                    hit.update(range(k, k + length))
                    ids |= there
        found.append((doc, len(words), sorted(hit), sorted(ids)))
    return sorted(found)


ITEMS = [(1, "one two three four five six seven eight nine ten eleven twelve"), (2, "Short item"), (3, None), (4, "?!"), (5, "short ITEM!"), (6, "é"), (2, "Short item"), (7, "x " * 40)]
DOCUMENTS = [
    (1, "Zero one, two three four five six seven eight nine TEN. eleven twelve short item"), (2, "one two three four five six seven eight nine"),
    (3, None), (4, ""), (5, "a short\n\nitem short item é É"), (6, "x " * 300 + "y" + " x" * 9), (7, "word " * 70_000 + "short item"), (5, "short"),
    (8, "one two three four five six seven eight nine nine ten"), (8, "two-three-four-five-six-seven-eight-nine-ten-eleven"),
]


@pytest.mark.parametrize("block", [2_000_000, 40])
def test_odd_texts_match_a_plain_version_also_in_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
    documents = spark.createDataFrame([(*d, "x", 1) for d in DOCUMENTS], "doc_id long, text string, hit string, items int")
    found = find_passages(documents, spark.createDataFrame(ITEMS, "item_id long, text string"), "doc_id").collect()
    assert sorted((r.row.doc_id, r.n_words, sorted(r.hit), sorted(r["items"])) for r in found) == plain_passages(DOCUMENTS, ITEMS)


def test_all_documents_match_a_plain_version(spark, odd):
    documents, items = ([tuple(r) for r in spark.read.parquet(f"{odd}/{t}.parquet").select(c, "text").collect()] for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    expected = [(d, n, len(hit), len(ids), hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(), bool(hit)) for d, n, hit, ids in plain_passages(documents, items)]
    assert sorted(map(tuple, document_contamination(spark, odd).collect())) == sorted(expected)
    assert any(e[-1] for e in expected)


def test_passages_are_cut_and_full_copies_removed(spark):
    documents = spark.createDataFrame([(*d, "x") for d in DOCUMENTS], "doc_id long, text string, row string")
    kept = remove_passages(documents, spark.createDataFrame(ITEMS, "item_id long, text string"))
    assert kept.columns == documents.columns
    texts = {(r.doc_id, r.text) for r in kept.collect()}
    assert {d for d, _ in texts} == {2, 3, 4, 5, 7, 8} and (3, None) in texts and (5, "short") in texts
    assert (7, "word " * 70_000) in texts
    assert without_words("Keep this. Cut that, please! Keep", [2, 3, 4]) == "Keep this. ! Keep"


def test_no_items_and_no_documents(spark):
    documents, items = spark.createDataFrame(DOCUMENTS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert all(not r.hit and not r["items"] for r in find_passages(documents, items.limit(0), "doc_id").collect())
    assert find_passages(documents.limit(0), items, "doc_id").count() == 0
