from corpus_pipeline import STAGES, drop_near_copies, drop_toxic, mask_personal_data, mix_to_weights, run

NAMES = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_keep_the_documents_columns_and_decide(spark, sf):
    documents = spark.read.parquet(f"{sf}/documents.parquet")
    clean = drop_toxic(spark, documents, sf).cache()
    assert clean.columns == NAMES and 0.75 * documents.count() < clean.count() < documents.count()
    assert clean.where("text like '%pathetic%' and text like '%idiot%'").count() == 0
    single = drop_near_copies(spark, clean, sf).cache()
    assert single.columns == NAMES and single.dropDuplicates(["text"]).count() == single.count() < clean.count()
    masked = mask_personal_data(spark, single, sf)
    assert masked.columns == NAMES and masked.count() == single.count()
    assert masked.where(r"text rlike '[a-z]@[a-z]+\\.[a-z]'").count() == 0 and masked.where("n_chars <> length(text)").count() == 0
    assert mix_to_weights(spark, masked, sf).columns == NAMES


def test_run_encodes_what_the_stages_leave(spark, sf):
    encoded = run(spark, sf).cache()
    assert encoded.count() > 0 and encoded.where("not restored").count() == 0


def test_odd_and_empty_documents_pass_all_stages(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    for docs in (documents, documents.limit(0)):
        for _, stage in STAGES:
            docs = stage(spark, docs, odd).checkpoint()
        assert docs.where("not restored").count() == 0


def test_one_of_each_group_stays_whatever_repeats(spark, sf):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(3, text, None, "a", 1), (1, text, None, "a", 1), (1, text, None, "a", 1), (2, "other words than those", "en", None, None), (None, "no id here", None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted((r.doc_id or 0) for r in drop_near_copies(spark, docs, sf).collect()) == [0, 1, 2]


def test_unlike_texts_under_one_id_are_kept_apart(spark, sf):
    a, b, c = (" ".join(f"{name}{i}" for i in range(300)) for name in ("one", "two", "three"))
    rows = [(5, a), (5, b), (3, b), (6, a), (6, c), (6, c), (7, c)]
    docs = spark.createDataFrame([(i, text, "en", "a", len(text)) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted((r.doc_id, r.text) for r in drop_near_copies(spark, docs, sf).collect()) == [(3, b), (5, a), (6, c)]


def test_columns_of_any_name_come_through_near_copies(spark, sf):
    a, b = (" ".join(f"{name}{i}" for i in range(300)) for name in ("one", "two"))
    rows = [(5, a), (5, b), (3, b), (6, a)]
    docs = spark.createDataFrame([(i, text, i, text[:3], i, "r") for i, text in rows], "doc_id long, text string, bits long, key string, _key long, row string")
    kept = drop_near_copies(spark, docs, sf)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(3, b, 3, "two", 3, "r"), (5, a, 5, "one", 5, "r")]
