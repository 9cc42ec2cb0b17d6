"""Film pages, films suggested to users, and titles suggested for nominations."""

import re
from collections import defaultdict
from fractions import Fraction

import pytest
from oracle import assert_same_bag, duck
from pyspark.sql import functions as F

from encore.operators.matching import similar_texts
from encore.plans import awards, film_pages, models


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_film_pages_match_sql(spark, sf):
    assert assert_same_bag(film_pages.film_page_export(spark, sf), duck(sf), film_pages.FILM_PAGE_SQL)


def test_film_pages_of_odd_tables(spark, odd):
    films = {r.tconst for r in film_pages.mv.movie(spark, odd).select("tconst").collect()}
    pages = film_pages.film_page_export(spark, odd).collect()
    assert len(pages) == len(films) and {p.tconst for p in pages} == films
    assert all(None not in (p.genres, p.tags, p.companies, p.directors, p.credits) for p in pages)


def test_an_export_stays_readable_while_the_next_one_is_written(spark, sf, data_dir):
    before = film_pages.film_page_export(spark, f"{data_dir}/sf0.001", "film_pages_kept.film_page")
    count = before.count()
    after = film_pages.film_page_export(spark, sf, "film_pages_kept.film_page")
    assert before.count() == count != after.count() == spark.table("film_pages_kept.film_page").count()


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_every_similar_pair_is_found(spark, edits):
    # Made-up titles, some of them misspelt on purpose.
    left = ["", "a", "ab", "été 1", "the cat", "the act", "he cat", "catthe", "xxthe cat", "aaaaaaa", "aabaaaa", "long winding road", "short"]
    right = ["", "b", "ba", "ete 1", "été", "the cat", "the cats", "thecat", "tha kat", "aaaa", "aaaaaaaaa", "lnog winding road", "long winding roads!", "the cat"]
    rows = spark.createDataFrame([(1, x) for x in left], "year int, a string")
    others = spark.createDataFrame([(1, i, x) for i, x in enumerate(right)] + [(2, 99, "the cat")], "year int, id int, b string")
    got = sorted((r.a, r.id, r.edits) for r in similar_texts(rows, "a", others, "b", "year", edits).collect())
    assert got == sorted((a, i, n) for a in left for i, b in enumerate(right) if (n := edits_between(a, b)) <= edits)


def test_similar_texts_are_not_sent_whole_to_every_task(spark, capsys):
    rows = spark.createDataFrame([(1, "the cat")], "year int, a string")
    others = spark.createDataFrame([(1, "the act")], "year int, b string")
    similar_texts(rows, "a", others, "b", "year", 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_titles_are_suggested_for_nominations_without_a_film(spark):
    # Made-up nominations and films; titles are misspelt on purpose.
    nominations = spark.createDataFrame(
        [(2000, "Blue Rivr"), (2000, "Blue Rivr"), (2000, "blue river"), (2000, " Blue River"), (2001, "Green Hil"), (2001, None), (None, "Green Hil"), (1990, "Blue Rivr")],
        "year_film long, film string",
    )
    films = spark.createDataFrame(
        [("t3", "Blue River", "2000"), ("t1", "Blue Rivers", "1999"), ("t9", "Green Hill", "2002"), ("t8", "Green Hill", "2000"), ("t7", "Green Mill", "2001"), ("t6", None, "2001"), ("t5", "Green Hil", None)],
        "tconst string, primary_title string, start_year string",
    )
    got = sorted(tuple(r) for r in awards.nomination_title_suggestions({"x": nominations}, films).collect())
    assert got == [
        ("x", 2000, " Blue River", "t3", "Blue River", "2000", 0),
        ("x", 2000, "Blue Rivr", "t3", "Blue River", "2000", 1),
        ("x", 2001, "Green Hil", "t8", "Green Hill", "2000", 1),
    ]


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_recommendations_follow_their_definition(spark, request, folder):
    ratings = spark.read.parquet(f"{request.getfixturevalue(folder)}/ml_ratings.parquet")
    rated, likes = defaultdict(set), defaultdict(set)
    for r in ratings.filter("userId is not null").collect():
        rated[r.userId].add(r.movieId)
        if r.rating is not None and r.rating >= 4:
            likes[r.userId].add(r.movieId)
    listed = defaultdict(list)
    for r in models.films_liked_together(ratings).collect():
        listed[r.movie_id].append((r.other_movie_id, Fraction(r.similarity)))
    expected = {}
    for user, films in likes.items():
        score = defaultdict(Fraction)
        for film in films:
            for other, similarity in listed[film]:
                if other not in rated[user]:
                    score[other] += similarity
        best = sorted(((-round(float(s), 9), film) for film, s in score.items()))[:10]
        expected |= {(user, rank): -s for rank, (s, _) in enumerate(best, 1)}
    got = models.user_film_recommendations(ratings).collect()
    assert {(r.user_id, r["rank"]): r.score for r in got} == pytest.approx(expected, abs=2e-9) and got
    assert all(r.movie_id not in rated[r.user_id] for r in got)


@pytest.mark.parametrize("query", [models.films_liked_together, models.user_film_recommendations])
def test_pairs_of_films_are_ranked_where_they_are_formed(spark, capsys, query):
    ratings = spark.createDataFrame([(1, 1, 5.0), (1, 2, 5.0), (2, 3, 4.0)], "userId long, movieId long, rating double")
    query(ratings).explain()
    plan = capsys.readouterr().out
    assert re.search(r"Window \[row_number((?!Exchange).)*Generate inline", plan, re.DOTALL)


def test_scores_are_summed_and_ranked_where_the_lists_arrive(spark, capsys):
    ratings = spark.createDataFrame([(1, 1, 5.0), (1, 2, 5.0), (2, 3, 4.0)], "userId long, movieId long, rating double")
    models.user_film_recommendations(ratings).explain()
    plan = capsys.readouterr().out
    last_ranking = plan[plan.index("Window [row_number"):]
    assert "Exchange" not in last_ranking[:last_ranking.index("Generate inline")]


def test_films_of_any_id_and_many_admirers_keep_their_numbers(spark):
    # Made-up ids at the ends of their range, and films with more admirers than a byte can count.
    ids = [-2**63, -70_000, -1, 0, 255, 65_536, 2**24, 2**63 - 1]
    users = spark.range(300).withColumnRenamed("id", "userId")
    films = spark.createDataFrame([(m, i) for i, m in enumerate(ids)], "movieId long, place long")
    ratings = users.join(films, F.col("userId") >= F.col("place") * 10).select("userId", "movieId", F.lit(5.0).alias("rating"))
    got = {(r.movie_id, r.other_movie_id): (r.common, r.similarity) for r in models.films_liked_together(ratings).collect()}
    fans = {m: 300 - 10 * i for i, m in enumerate(ids)}
    assert got == {(a, b): (min(fans[a], fans[b]), min(fans[a], fans[b]) / max(fans[a], fans[b])) for a in ids for b in ids if a != b}
