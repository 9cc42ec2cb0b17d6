import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from encore.llm.quality import document_grades, fit_grades, grade_documents, rating_grade


@pytest.fixture(scope="module")
def model():
    rng = np.random.default_rng(3)
    grade = rng.integers(0, 3, 1500)
    # Made-up texts: the better the grade, the more often "fine" stands where "poor" would.
    texts = [" ".join(np.where(rng.random(40) < 0.2 + 0.3 * g, "fine", "poor")) for g in grade]
    return fit_grades(pa.array(texts), grade)


def test_grades_follow_the_level_in_order(model):
    assert (np.diff(model.thresholds) > 0).all()
    tails = model.tails(pa.array(["poor " * 30, "fine poor " * 15, "fine " * 30]))
    assert (np.diff(tails, axis=1) <= 0).all() and (np.diff(tails.sum(axis=1)) > 0.3).all()


def test_odd_texts_have_defined_grades(spark, model):
    rows = [(1, None, 1), (2, "", 1), (3, "fine " * 200_000, 1), (4, "poor", 1), (4, "poor", 1)]
    got = [r.expected_grade for r in grade_documents(spark.createDataFrame(rows, "doc_id long, text string, expected_grade int"), model).collect()]
    assert got[0] == got[1] and got[3] == got[4] < got[2] <= 2


def test_no_ratings_make_all_grades_equally_likely():
    nothing = fit_grades(pa.array([], pa.string()), np.zeros(0, dtype=np.int64))
    assert nothing.tails(pa.array(["any text"]))[0] == pytest.approx([2 / 3, 1 / 3], abs=0.01)


def test_held_out_ratings_are_ranked(spark, sf):
    rated = spark.read.parquet(f"{sf}/labels.parquet").withColumn("grade", rating_grade(F.col("quality"), F.col("toxic")))
    got = document_grades(spark, sf).where("held_out").join(rated, "doc_id").where("grade is not null").toPandas()
    good, poor = got.expected_grade[got.grade > 0].to_numpy(), got.expected_grade[got.grade == 0].to_numpy()
    assert (good[:, None] > poor).mean() > 0.8
