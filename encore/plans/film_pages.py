"""One nested record per mart film, for an application that shows film pages.

The record holds what the mart's tables say of a film: title, year, overview,
rating, and lists of genres, tags, companies, directors and credits. Each list
is put together per film first, so no list multiplies another, and all of them
meet on the film's key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans import mart
from encore.plans import movies as mv
from encore.sources.sinks import materialize
from encore.sources.tables import RawTables


def _per_film(rows: DataFrame, name: str, item: Column, repeats: bool = False) -> DataFrame:
    """tconst and the ascending list of its items; NULL items are left out."""
    gather = F.collect_list if repeats else F.collect_set
    return rows.groupBy("tconst").agg(F.sort_array(gather(item)).alias(name))


def build_film_pages(
    movie: DataFrame, title_ratings: DataFrame, genre: DataFrame, tag: DataFrame, production_company: DataFrame,
    movie_crew: DataFrame, movie_person: DataFrame,
) -> DataFrame:
    """A record per distinct film of ``movie``, also where all its lists are empty.

    Of several crawled versions the greatest overview is kept. Texts are in
    code-point order, directors in the order of the catalogue, and credits in
    billing order. A film without ratings has NULL in their place.
    """
    titled = F.max(F.struct("primary_title", "start_year")).alias("film")
    pages = movie.groupBy("tconst").agg(titled, F.max("overview").alias("overview"))
    rated = title_ratings.groupBy("tconst").agg(F.max(F.struct("averageRating", "numVotes")).alias("rated"))
    directed = movie_crew.where("role = 'director'")
    lists = {
        "genres": _per_film(genre, "genres", F.col("genre")),
        "tags": _per_film(tag, "tags", F.col("tag")),
        "companies": _per_film(production_company, "companies", F.col("production_company_name")),
        "directors": _per_film(directed, "directors", F.struct("position", "nconst", F.col("primary_name").alias("name")), repeats=True),
        "credits": _per_film(movie_person, "credits", F.struct("ordering", "nconst", F.col("person_primary_name").alias("name"), "category")),
    }
    pages = pages.join(rated, "tconst", "left")
    for each in lists.values():
        pages = pages.join(each, "tconst", "left")
    without_position = F.transform("directors", lambda d: F.struct(d["nconst"].alias("nconst"), d["name"].alias("name")))
    filled = {name: F.coalesce(without_position if name == "directors" else F.col(name), F.array()).alias(name) for name in lists}
    return pages.select(
        "tconst", "film.primary_title", "film.start_year", "overview",
        F.col("rated.averageRating").alias("imdb_rating"), F.col("rated.numVotes").alias("imdb_num_votes"), *filled.values(),
    )


def film_page_export(spark: SparkSession, root: str, table: str = "film_pages.film_page") -> DataFrame:
    """Store the film pages as ``table`` and return it; the previous export can be read until the new one is whole."""
    z = RawTables(spark, root)
    films = mv.film_titles(z.read("title_basics")).dropDuplicates(["tconst"])
    pages = build_film_pages(
        mv.build_movie(z.read("title_basics"), z.read("tmdb")),
        z.read("title_ratings"),
        mv.genre(spark, root),
        mv.build_tag(z.read("genome_scores"), z.read("genome_tags"), z.read("links"), films, 0.5),
        mv.build_production_company(z.read("tmdb"), films),
        mart.movie_crew(spark, root),
        mv.build_movie_person(z.read("title_principals"), films, mv.build_person(z.read("name_basics"))),
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
    return materialize(pages, table)


# ---------------------------------------------------------------------------
# Equivalent SQL statement (DuckDB dialect, raw tables registered under their names).

FILM_PAGE_SQL = f"""
WITH movie AS ({mv.MOVIE_SQL}),
films AS (SELECT tconst, max({{'t': primary_title, 'y': start_year}}) AS f, max(overview) AS overview FROM movie GROUP BY tconst),
rated AS (SELECT tconst, max({{'r': averageRating, 'n': numVotes}}) AS r FROM title_ratings GROUP BY tconst),
g AS (SELECT tconst, list_sort(list(DISTINCT genre) FILTER (genre IS NOT NULL)) AS genres FROM ({mv.GENRE_SQL}) GROUP BY tconst),
t AS (SELECT tconst, list_sort(list(DISTINCT tag) FILTER (tag IS NOT NULL)) AS tags FROM ({mv.RELEVANT_TAGS_SQL}) GROUP BY tconst),
c AS (SELECT tconst, list_sort(list(DISTINCT production_company_name) FILTER (production_company_name IS NOT NULL)) AS companies
      FROM ({mv.PRODUCTION_COMPANY_SQL}) GROUP BY tconst),
d AS (SELECT tconst, list({{'nconst': nconst, 'name': primary_name}} ORDER BY position, nconst, primary_name) AS directors
      FROM ({mv.MOVIE_CREW_SQL}) WHERE role = 'director' GROUP BY tconst),
p AS (SELECT tconst, list({{'ordering': ordering, 'nconst': nconst, 'name': name, 'category': category}} ORDER BY ordering, nconst, name, category) AS credits
      FROM (SELECT DISTINCT tconst, ordering, nconst, person_primary_name AS name, category FROM ({mv.MOVIE_PERSON_SQL})) GROUP BY tconst)
SELECT f.tconst, f.f.t AS primary_title, f.f.y AS start_year, f.overview, r.r.r AS imdb_rating, r.r.n AS imdb_num_votes,
       coalesce(genres, []) AS genres, coalesce(tags, []) AS tags, coalesce(companies, []) AS companies,
       coalesce(directors, []) AS directors, coalesce(credits, []) AS credits
FROM films f LEFT JOIN rated r USING (tconst) LEFT JOIN g USING (tconst) LEFT JOIN t USING (tconst)
LEFT JOIN c USING (tconst) LEFT JOIN d USING (tconst) LEFT JOIN p USING (tconst)
"""
