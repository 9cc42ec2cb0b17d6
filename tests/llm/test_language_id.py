import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from encore.llm.language_id import UNDETERMINED, document_languages, identify, learn_languages, predict_languages

ENGLISH = "the quick brown fox jumps over the lazy dog and then the dog sleeps through the night"
GERMAN = "der schnelle braune fuchs springt ueber den faulen hund und dann schlaeft der hund die nacht durch"


@pytest.fixture(scope="module")
def model():
    return learn_languages(pa.table({"text": [ENGLISH, GERMAN], "lang": ["en", "de"]}))


def test_known_words_and_backed_off_words_decide(model):
    texts = pa.array(["The Dog, sleeps.", "Der Hund!", "throughout thenight", "durchschlaeft"])
    languages, scores = identify(model, texts)
    assert languages == ["en", "de", "en", "de"]
    assert ((scores > 0.5) & (scores <= 1)).all()


def test_backoff_uses_the_longest_known_ngrams(model):
    known = {i: g for g, i in model.ngram_index.items()}
    assert {known[i] for i in model.known_ngrams("foxes")} == {" fox"} | ({" foxe"} & set(model.ngram_index))
    assert {len(known[i]) for i in model.known_ngrams("xqz")} == {1}
    assert model.known_ngrams("漢字") == [model.ngram_index[" "]] * 2


def test_odd_texts_have_defined_results(spark, model):
    rows = [(1, None, "x"), (2, "", "x"), (3, "12 + 34 !!", "x"), (4, "漢字", "x"), (5, "the " * 200_000, "x"), (5, "the", "x"), (None, "der hund", "x")]
    got = predict_languages(spark.createDataFrame(rows, "doc_id long, text string, score string"), model).collect()
    assert [r.lang_pred for r in got[:3]] == [UNDETERMINED] * 3
    assert got[3].lang_pred in ("en", "de") and [r.lang_pred for r in got[4:]] == ["en", "en", "de"]
    assert all(0 <= r.score <= 1 for r in got)


def test_nothing_learned_and_no_rows(spark):
    empty = learn_languages(pa.table({"text": pa.array([], pa.string()), "lang": pa.array([], pa.string())}))
    rows = spark.createDataFrame([(1, "the")], "doc_id long, text string")
    assert [(r.lang_pred, r.score) for r in predict_languages(rows, empty).collect()] == [(UNDETERMINED, 0.0)]
    assert predict_languages(rows.limit(0), empty).count() == 0


def test_held_out_accuracy(spark, sf):
    got = document_languages(spark, sf).join(spark.read.parquet(f"{sf}/documents.parquet"), "doc_id").where("held_out")
    assert got.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_rare_languages_are_learned_from_large_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("encore.llm.language_id.TRAINING_ROWS", 40)
    rows = [(i, GERMAN if i % 1000 == 7 else ENGLISH, "de" if i % 1000 == 7 else "en") for i in range(4000)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    got = document_languages(spark, str(tmp_path)).groupBy("lang_pred").count().collect()
    assert {r["lang_pred"]: r["count"] for r in got} == {"en": 3996, "de": 4}


def test_further_columns_do_not_matter(spark, sf, tmp_path):
    documents = spark.read.parquet(f"{sf}/documents.parquet")
    documents.withColumns({"share": F.lit(1), "count": F.lit("x"), "score": F.lit(None)}).drop("n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.lang_pred for r in document_languages(spark, str(tmp_path)).collect()}
    assert got == {r.doc_id: r.lang_pred for r in document_languages(spark, sf).collect()}
