"""Mart tags, crew and guild awards, and the user history, on small made-up rows and against DuckDB."""

import datetime as dt

import duckdb
import pytest
from oracle import assert_same_bag, duck
from pyspark.sql import functions as F

from encore.operators.relational import number_rows, truncated_mean
from encore.plans import activity, awards, graphs, mart, models, movies


@pytest.fixture(scope="module")
def con(sf):
    db = duckdb.connect()
    for t in ("title_basics", "tmdb", "name_basics", "title_principals", "links", "sag", "genome_scores", "genome_tags", "title_crew", "log_events", "ml_movies"):
        db.sql(f"CREATE VIEW {t} AS SELECT * FROM '{sf}/{t}.parquet'")
    return db


def same_rows(df, con, sql):
    got = sorted(map(repr, (tuple(r) for r in df.collect())))
    expected = sorted(map(repr, con.sql(sql).fetchall()))
    assert got == expected and got


def test_relevant_tags_repeat_per_film_row(spark, sf, con):
    same_rows(movies.relevant_tags(spark, sf), con, movies.RELEVANT_TAGS_SQL)


def test_guild_awards_from_their_own_table(spark, sf, con):
    same_rows(mart.guild_awards(spark, sf), con, awards.AWARD_SAG_SQL)


def test_movie_crew_keeps_places_in_the_lists(spark, sf, con):
    same_rows(mart.movie_crew(spark, sf), con, movies.MOVIE_CREW_SQL)


def test_genres_of_mart_films_only(spark, sf, con):
    same_rows(movies.genre_of_mart_films(spark, sf), con, movies.GENRE_OF_MART_FILMS_SQL)


def test_films_liked_together_by_overlap_of_admirers(spark):
    # Made-up ratings: users 1-3 like films 10 and 20, user 4 likes 20 and 30, user 5 only rates 10 low.
    rows = [(u, m, 4.5) for u in (1, 2, 3) for m in (10, 20)] + [(1, 10, 5.0), (4, 20, 4.0), (4, 30, 4.0), (5, 10, 1.0)]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating double")
    got = sorted(tuple(r) for r in models.films_liked_together(ratings).collect())
    assert got == [(10, 1, 20, 3, 0.75), (20, 1, 10, 3, 0.75), (20, 2, 30, 1, 0.25), (30, 1, 20, 1, 0.25)]


def test_genre_themes_compare_with_all_scored_films(spark):
    genre = spark.createDataFrame([("t1", "war"), ("t2", "war"), ("t3", "joy"), ("t9", "war")], "tconst string, genre string")
    tag = spark.createDataFrame(
        [("t1", "tank", 0.9), ("t1", "tank", 0.1), ("t2", "tank", 0.4), ("t3", "tank", 0.5), ("t4", "tank", float("nan"))],
        "tconst string, tag string, relevance double",
    )
    got = {(r.genre, r.tag): (r.films, r.share, r.lift) for r in movies.genre_themes(genre, tag).collect()}
    assert got == {("war", "tank"): (1, 0.5, 1.0), ("joy", "tank"): (1, 1.0, 2.0)}


def test_award_sweeps_count_distinct_categories(spark):
    columns = "award_name string, award_year long, award_category string, award_winner boolean, film string, person_name string, tconst string, nconst string"
    part = lambda body, rows: spark.createDataFrame([(body, y, c, w, "F", None, t, None) for y, c, w, t in rows], columns)
    movie = spark.createDataFrame([("t1", "F"), ("t1", "F"), ("t2", "G")], "tconst string, primary_title string")
    got = awards.award_sweeps(
        part("oscars", [(1, "A", True, "t1"), (1, "A", True, "t1"), (2, "A", True, "t1"), (1, "B", False, "t2")]),
        part("golden_globe", [(1, "A", None, "t2")]), part("saga", [(1, "A", True, "t1"), (1, "A", True, "t2")]), movie,
    )
    assert [tuple(r) for r in got.collect()] == [("t1", "F", 2, 2, 0, 1), ("t2", "G", 1, 0, 0, 1)]


def test_users_history_opens_a_row_per_change(spark):
    rows = [("7", 1, 1, 0, "free"), ("7", 1, 1, 0, "free"), ("7", 2, 1, 1, "free"), ("7", 3, 1, 2, "paid"), ("7", 3, 1, 1, "free"), ("7", 9, 2, 0, "free"), (" ", 1, 1, 0, "free")]
    events = spark.createDataFrame([(u, ts, s, i, lv, "Ann", None, "F") for u, ts, s, i, lv in rows],
                                   "userId string, ts long, sessionId long, itemInSession long, level string, firstName string, lastName string, gender string")
    got = sorted(activity.users_history(events).collect(), key=lambda r: r.version)
    at = lambda ms: dt.datetime(1970, 1, 1, 0, 0, 0, ms * 1000)
    utc = [(r.version, r.level, r.valid_from, r.valid_to) for r in got]
    offset = utc[0][2] - at(1)
    assert [(v, lv, a - offset, b and b - offset) for v, lv, a, b in utc] == [(1, "free", at(1), at(3)), (2, "paid", at(3), at(9)), (3, "free", at(9), None)]


def test_means_are_cut_without_rounding_up(spark):
    row = spark.range(1).select(F.lit("7799999.5").cast("decimal(38,9)").alias("total"), F.lit(2_000_000).cast("long").alias("count"))
    assert str(row.select(truncated_mean(F.col("total"), F.col("count"))).first()[0]) == "3.8"


def test_numbering_keeps_every_wide_row(spark, tmp_path):
    wide = spark.range(300_000).select((F.col("id") * 7 % 300_000).alias("id"), *[F.repeat(F.lit("x"), F.lit(5 * k)).alias(f"c{k}") for k in range(1, 6)])
    number_rows(wide, ["id"]).write.parquet(str(tmp_path / "numbered"))
    back = spark.read.parquet(str(tmp_path / "numbered"))
    assert back.count() == 300_000 and back.where("position <> id + 1").count() == 0


def test_graph_searches_follow_a_long_chain_to_its_end(spark):
    links = [(f"t{i:03d}", f"n{i + k:03d}") for i in range(40) for k in (0, 1)]
    edges = spark.createDataFrame(links, "tconst string, nconst string")
    far = {r.nconst: r.distance for r in graphs.degrees_of_separation(spark, edges, "n000").collect()}
    assert far == {f"n{i:03d}": i for i in range(41)}
    assert {(r.component, r["size"]) for r in graphs.connected_components(spark, edges).collect()} == {("n000", 41)}
    assert graphs.degrees_of_separation(spark, edges, "nobody").count() == 0


def test_references_that_point_at_nothing(spark, odd):
    report = mart.source_reference_report(spark, odd)
    parts = []
    for source, column, target, key in mart.REFERENCES:
        held = f"CAST(TRY_CAST(substr({key}, 3) AS BIGINT) AS VARCHAR)" if column == "imdbId" else f"CAST({key} AS VARCHAR)"
        parts.append(f"""
            SELECT '{source}.{column}' AS source, '{target}.{key}' AS target, count(*) AS checked, count(*) FILTER (lost) AS orphan_rows,
                   count(DISTINCT value) FILTER (lost) AS orphan_keys, count(*) FILTER (lost) = 0 AS passed
            FROM (SELECT value, value NOT IN (SELECT {held} FROM {target} WHERE {held} IS NOT NULL) AS lost
                  FROM (SELECT CAST({column} AS VARCHAR) AS value FROM {source}) WHERE value <> '')""")
    assert_same_bag(report, duck(odd), " UNION ALL ".join(parts))


def test_quality_grades_take_the_lower_middle_of_the_latest(spark, odd):
    # Made-up ratings of films 1 to 3; film 4 has no text, film 5 no rating on the scale.
    rows = [(1, 1, 2.0, 5), (2, 1, 4.0, 5), (1, 2, 0.5, 1), (1, 2, 4.5, 9), (1, 2, 3.0, 9), (1, 3, 2.5, 1), (2, 3, 3.0, 1), (3, 3, 1.0, 1), (1, 4, 5.0, 1), (1, 5, 0.0, 1)]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    links = spark.createDataFrame([(m, 10 * m) for m in range(1, 7)], "movieId long, tmdbId long")
    records = spark.createDataFrame([(10, "b"), (10, "a"), (20, "c"), (30, ""), (40, None), (50, "e"), (60, "f")], "id long, overview string")
    twice = ratings.unionByName(ratings)
    for given in (ratings, twice):
        assert sorted(map(tuple, models.quality_grades(given, links, records).collect())) == [(1, "b", 2, 2), (2, "c", 5, 1), (3, "", 3, 3)]
    assert models.quality_grades_table(spark, odd).count() > 0
