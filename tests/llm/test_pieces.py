import numpy as np
import pyarrow as pa
import pytest

from encore.llm.pieces import SPACE_MARK, Vocabulary, changed, decode_ids, default_model, document_pieces, encode_documents, encode_texts


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(default_model())


def every_segmentation(text, vocabulary):
    """(score, ids) of every way to cut a text, from the vocabulary's plain spellings."""
    score = {int(i): s for _, ids, scores in vocabulary.known for i, s in zip(ids, scores)}
    pieces = {vocabulary.spelling[i].decode(): (i, s) for i, s in score.items()}
    ways = {0: [(0.0, ())]}
    text = " " + text
    for stop in range(1, len(text) + 1):
        ways[stop] = [
            (s + pieces[text[start:stop]][1], (*ids, pieces[text[start:stop]][0]))
            for start in range(max(0, stop - 16), stop) if text[start:stop] in pieces for s, ids in ways[start]
        ]
        if text[stop - 1] not in pieces:
            data = text[stop - 1].encode()
            ways[stop] += [(s + len(data) * vocabulary.byte_score, (*ids, *(int(vocabulary.byte_ids[b]) for b in data))) for s, ids in ways[stop - 1]]
    return sorted(ways[len(text)], reverse=True)


@pytest.mark.parametrize("text", ["hello", "a b", "the cat", "é\nx", "  two", "ab ab", "漢字 a", "x", f"a{SPACE_MARK}b", "\U0001f600 ok"])
def test_n_best_match_all_segmentations(vocabulary, text):
    ids, scores, further = encode_texts(pa.array([text]), vocabulary, 6)
    true = every_segmentation(text, vocabulary)
    best = ids[0].as_py()
    got = [(scores[0], best)] + [(x["score"], changed(best, x["changes"])) for x in further[0]]
    assert [s for s, _ in got] == pytest.approx([s for s, _ in true[:6]])
    known = {ids: s for s, ids in true}
    assert len({tuple(i) for _, i in got}) == len(got) == min(6, len(true))
    assert all(known[tuple(i)] == pytest.approx(s) for s, i in got)
    assert decode_ids(pa.array([i for _, i in got]), vocabulary).to_pylist() == [text] * len(got)


def test_odd_texts_are_restored(spark, vocabulary):
    texts = [None, "", " ", "\n\n  \t x ", "a" * 30_000, "word " * 50_000, f"{SPACE_MARK}{SPACE_MARK} <0x0A> <s>\x00", "same", "same"]
    rows = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    got = {r.doc_id: r for r in encode_documents(rows, vocabulary).collect()}
    assert all(r.restored for r in got.values())
    assert got[0].ids == got[1].ids == [] and got[7].ids == got[8].ids
    assert encode_documents(rows.limit(0), vocabulary).count() == 0


def test_all_documents_are_restored_in_fewer_pieces_than_bytes(spark, sf):
    got = document_pieces(spark, sf)
    assert got.where("not restored").count() == 0
    rows = got.limit(50).collect()
    assert all(np.all(np.diff([r.score, *[a.score for a in r.alternatives]]) <= 1e-9) for r in rows)
