"""Analyst reports over the movie mart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.relational import top_k, top_k_per_group
from encore.plans import movies as mv
from encore.sources.tables import RawTables

# Default theme: tags of LGBT-related films.
DEFAULT_THEME_TAGS = ("gay", "homosexuality", "homophobia", "lesbian")


def movies_per_year(movie: DataFrame) -> DataFrame:
    """Movie rows per start year (text as stored), NULL years dropped, ascending."""
    return (
        movie.filter(F.col("start_year").isNotNull())
        .groupBy("start_year")
        .agg(F.count(F.lit(1)).alias("movies_count"))
        .orderBy("start_year")
    )


def profitable(movie: DataFrame) -> DataFrame:
    """Movie rows with both budget and revenue positive, with their profit."""
    return movie.filter((F.col("budget") > 0) & (F.col("revenue") > 0)).withColumn(
        "profit", (F.col("revenue") - F.col("budget")).cast("bigint")
    )


def top_profit(movie: DataFrame, k: int = 10) -> DataFrame:
    """The k most profitable movie rows, ties broken by ascending tconst."""
    ranked = top_k(profitable(movie), [F.desc("profit"), F.asc("tconst")], k)
    return ranked.select("tconst", "primary_title", "release_date", "profit")


def genres_of_top_profit(movie: DataFrame, genre: DataFrame, k: int = 1000) -> DataFrame:
    """Genre occurrences among the k most profitable movie rows.

    The top-k side holds at most k rows, a proven bound, so it is broadcast and
    the genre table is never shuffled for this join.
    """
    top = top_k(profitable(movie), [F.desc("profit"), F.asc("tconst")], k).select("tconst")
    return (
        genre.join(F.broadcast(top), "tconst")
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("occurences"))
        .orderBy(F.desc("occurences"), F.asc("genre"))
    )


def theme_per_year(tag: DataFrame, movie: DataFrame, themes: Sequence[str] = DEFAULT_THEME_TAGS) -> DataFrame:
    """Film-tag rows per start year for a list of theme tags (NULL year kept).

    Counts (film, tag) rows, not films; ``theme_ratings`` counts films.
    """
    themed = tag.filter(F.col("tag").isin(*themes)).select("tconst")
    return (
        themed.join(movie.select("tconst", "start_year").distinct(), "tconst")
        .groupBy("start_year")
        .agg(F.count(F.lit(1)).alias("movies_count"))
        .orderBy("start_year")
    )


def theme_ratings(
    tag: DataFrame,
    movie: DataFrame,
    rating: DataFrame,
    themes: Sequence[str] = DEFAULT_THEME_TAGS,
    min_relevance: float = 0.5,
) -> DataFrame:
    """Per start year: distinct films carrying a theme tag strongly enough, and their mean catalogue rating.

    Films are reduced to distinct keys before joining so repeated tag, movie or
    rating rows cannot weigh a film more than once; each row is then one film.
    """
    films = (
        tag.filter(F.col("tag").isin(*themes) & (F.col("relevance") >= F.lit(min_relevance)))
        .select("tconst")
        .distinct()
    )
    years = movie.select("tconst", F.col("start_year").try_cast("bigint").alias("start_year")).distinct()
    scores = rating.groupBy("tconst").agg(F.max("imdb_rating").alias("imdb_rating"))
    return (
        films.join(years, "tconst")
        .join(scores, "tconst", "left")
        .groupBy("start_year")
        .agg(
            F.count(F.lit(1)).alias("films"),
            F.avg(F.col("imdb_rating").cast("double")).alias("mean_imdb_rating"),
        )
        .orderBy("start_year")
    )


def latest_year_counts(person: DataFrame, k: int = 15) -> DataFrame:
    """Persons per birth year for the k latest years; the NULL group ranks last."""
    counts = person.groupBy(F.col("birth_year").alias("year")).agg(F.count(F.lit(1)).alias("birth_count"))
    return top_k(counts, [F.desc_nulls_last("year")], k)


def genre_trend(movie: DataFrame, genre: DataFrame) -> DataFrame:
    """Per start year and genre: films, share of the year's genre-tagged films, rank.

    Films are distinct (tconst, year, genre) triples first, so aggregation
    needs no distinct aggregate; the per-year window holds one row per genre
    of that year, a small bounded set.
    """
    films = (
        movie.filter(F.col("start_year").isNotNull())
        .select("tconst", F.col("start_year").try_cast("bigint").alias("start_year"))
        .distinct()
    )
    pairs = films.join(genre.select("tconst", "genre").distinct(), "tconst")
    per_genre = pairs.groupBy("start_year", "genre").agg(F.count(F.lit(1)).alias("films"))
    tagged = pairs.select("start_year", "tconst").distinct().groupBy("start_year").agg(
        F.count(F.lit(1)).alias("__tagged")
    )
    year = Window.partitionBy("start_year").orderBy(F.desc("films"))
    return (
        per_genre.join(tagged, "start_year")
        .select(
            "start_year",
            "genre",
            "films",
            (F.col("films") / F.col("__tagged")).cast("double").alias("share"),
            F.rank().over(year).cast("int").alias("rank"),
        )
    )


def genres_by_oscar_wins(award_oscars: DataFrame, genre: DataFrame) -> DataFrame:
    """Winning Academy award rows per genre of the winning film."""
    wins = award_oscars.filter((F.col("award_winner") == F.lit(True)) & F.col("tconst").isNotNull())
    return (
        wins.select("tconst")
        .join(genre, "tconst")
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("wins"))
        .orderBy(F.desc("wins"), F.asc("genre"))
    )


def best_rated_genres(genre: DataFrame, rating: DataFrame) -> DataFrame:
    """Mean rating per genre for each source, over (genre, rating row) pairs.

    Sums and counts are first combined per (genre, film), so the per-genre
    step adds them up and counts films with a value, with no distinct
    aggregate; means are taken over the pairs as they occur.
    """
    sources = ("imdb_rating", "tmdb_rating", "ml_rating")
    pairs = genre.join(rating, "tconst")
    per_film = pairs.groupBy("genre", "tconst").agg(
        *[F.sum(F.col(c).cast("double")).alias(f"{c}_sum") for c in sources],
        *[F.count(c).alias(f"{c}_n") for c in sources],
    )
    out = []
    for c, prefix in zip(sources, ("imdb", "tmdb", "ml")):
        out.append((F.sum(f"{c}_sum") / F.sum(f"{c}_n")).alias(f"{prefix}_mean"))
        out.append(F.count_if(F.col(f"{c}_n") > 0).alias(f"{prefix}_films"))
    return per_film.groupBy("genre").agg(*out)


def most_credited_persons(movie_person: DataFrame, person: DataFrame, k: int = 20) -> DataFrame:
    """The k persons credited on the most distinct mart films."""
    per_person = movie_person.select("nconst", "tconst").distinct().groupBy("nconst").agg(
        F.count(F.lit(1)).alias("films")
    )
    top = top_k(per_person, [F.desc("films"), F.asc("nconst")], k)
    names = person.select("nconst", "primary_name")
    order = Window.orderBy(F.desc("films"), F.asc("nconst"))
    return (
        top.join(names, "nconst", "left")
        .select(F.row_number().over(order).cast("int").alias("rank"), "nconst", "primary_name", "films")
    )


def top_rated_per_genre(genre: DataFrame, rating: DataFrame, k: int = 5, min_votes: int = 100) -> DataFrame:
    """Per genre, the k films with the best catalogue rating among those with enough votes.

    Films are reduced to one (tconst, rating, votes) row first; ties break by
    more votes, then by tconst. The ranking is planned with a window group
    limit, so each genre keeps k rows per partition before the shuffle.
    """
    films = (
        rating.filter(F.col("imdb_rating").isNotNull() & (F.col("imdb_num_votes") >= min_votes))
        .select("tconst", "imdb_rating", "imdb_num_votes")
        .distinct()
    )
    pairs = genre.select("tconst", "genre").distinct().join(films, "tconst")
    order = [F.desc("imdb_rating"), F.desc("imdb_num_votes"), F.asc("tconst")]
    ranked = top_k_per_group(pairs, ["genre"], order, k)
    return ranked.select("genre", F.col("rank").cast("int"), "tconst", "imdb_rating", "imdb_num_votes")


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any n rows of a table, unchanged."""
    return df.limit(n)


# ---------------------------------------------------------------------------
# Runners over a folder of raw tables.


def movies_per_year_report(spark: SparkSession, root: str) -> DataFrame:
    return movies_per_year(mv.movie(spark, root))


def top_profit_report(spark: SparkSession, root: str) -> DataFrame:
    return top_profit(mv.movie(spark, root))


def genres_of_top_profit_report(spark: SparkSession, root: str) -> DataFrame:
    return genres_of_top_profit(mv.movie(spark, root), mv.genre(spark, root))


def latest_birth_years(spark: SparkSession, root: str) -> DataFrame:
    return latest_year_counts(mv.person(spark, root))


def genre_trend_report(spark: SparkSession, root: str) -> DataFrame:
    return genre_trend(mv.movie(spark, root), mv.genre(spark, root))


def best_rated_genres_report(spark: SparkSession, root: str) -> DataFrame:
    return best_rated_genres(mv.genre(spark, root), mv.rating(spark, root))


def movie_preview(spark: SparkSession, root: str) -> DataFrame:
    return preview(mv.movie(spark, root))


def theme_per_year_report(spark: SparkSession, root: str, themes: Sequence[str] = DEFAULT_THEME_TAGS) -> DataFrame:
    return theme_per_year(mv.tag(spark, root), mv.movie(spark, root), themes)


def theme_ratings_report(spark: SparkSession, root: str, themes: Sequence[str] = DEFAULT_THEME_TAGS, min_relevance: float = 0.5) -> DataFrame:
    return theme_ratings(mv.relevant_tags(spark, root, min_relevance), mv.movie(spark, root), mv.rating(spark, root), themes, min_relevance)


def top_rated_per_genre_report(spark: SparkSession, root: str) -> DataFrame:
    return top_rated_per_genre(mv.genre(spark, root), mv.rating(spark, root))


def most_credited_persons_report(spark: SparkSession, root: str) -> DataFrame:
    z = RawTables(spark, root)
    return most_credited_persons(
        z.read("title_principals").join(mv.film_titles(z.read("title_basics")), "tconst", "left_semi")
        .join(z.read("name_basics"), "nconst", "left_semi"),
        mv.build_person(z.read("name_basics")),
    )


# ---------------------------------------------------------------------------
# Equivalent SQL statements (DuckDB dialect, raw tables registered under their names).

MOVIES_PER_YEAR_SQL = f"""
WITH movie AS ({mv.MOVIE_SQL})
SELECT start_year, COUNT(*) AS movies_count FROM movie
WHERE start_year IS NOT NULL GROUP BY start_year ORDER BY start_year
"""

TOP_PROFIT_SQL = f"""
WITH movie AS ({mv.MOVIE_SQL})
SELECT tconst, primary_title, release_date, revenue - budget AS profit FROM movie
WHERE budget > 0 AND revenue > 0
ORDER BY profit DESC, tconst LIMIT 10
"""

GENRES_OF_TOP_PROFIT_SQL = f"""
WITH movie AS ({mv.MOVIE_SQL}),
genre AS ({mv.GENRE_SQL}),
top AS (
  SELECT tconst FROM movie WHERE budget > 0 AND revenue > 0
  ORDER BY revenue - budget DESC, tconst LIMIT 1000
)
SELECT g.genre, COUNT(*) AS occurences FROM top t JOIN genre g ON g.tconst = t.tconst
GROUP BY g.genre ORDER BY occurences DESC, g.genre
"""

LATEST_BIRTH_YEARS_SQL = """
SELECT CAST(birthYear AS BIGINT) AS year, COUNT(*) AS birth_count FROM name_basics
GROUP BY 1 ORDER BY year DESC NULLS LAST LIMIT 15
"""

GENRE_TREND_SQL = f"""
WITH movie AS ({mv.MOVIE_SQL}),
genre AS ({mv.GENRE_SQL}),
pairs AS (
  SELECT DISTINCT m.tconst, CAST(m.start_year AS BIGINT) AS start_year, g.genre
  FROM movie m JOIN genre g ON g.tconst = m.tconst WHERE m.start_year IS NOT NULL
),
per_genre AS (SELECT start_year, genre, COUNT(*) AS films FROM pairs GROUP BY 1, 2),
tagged AS (SELECT start_year, COUNT(DISTINCT tconst) AS n FROM pairs GROUP BY 1)
SELECT p.start_year, p.genre, p.films, CAST(p.films AS DOUBLE) / t.n AS share,
       CAST(rank() OVER (PARTITION BY p.start_year ORDER BY p.films DESC) AS INTEGER) AS rank
FROM per_genre p JOIN tagged t ON t.start_year = p.start_year
"""

BEST_RATED_GENRES_SQL = f"""
WITH genre AS ({mv.GENRE_SQL}), rating AS ({mv.RATING_SQL})
SELECT g.genre,
       AVG(CAST(r.imdb_rating AS DOUBLE)) AS imdb_mean,
       COUNT(DISTINCT CASE WHEN r.imdb_rating IS NOT NULL THEN r.tconst END) AS imdb_films,
       AVG(CAST(r.tmdb_rating AS DOUBLE)) AS tmdb_mean,
       COUNT(DISTINCT CASE WHEN r.tmdb_rating IS NOT NULL THEN r.tconst END) AS tmdb_films,
       AVG(CAST(r.ml_rating AS DOUBLE)) AS ml_mean,
       COUNT(DISTINCT CASE WHEN r.ml_rating IS NOT NULL THEN r.tconst END) AS ml_films
FROM genre g JOIN rating r ON r.tconst = g.tconst
GROUP BY g.genre
"""

MOST_CREDITED_PERSONS_SQL = f"""
WITH movie_person AS ({mv.MOVIE_PERSON_SQL}),
per_person AS (SELECT nconst, COUNT(DISTINCT tconst) AS films FROM movie_person GROUP BY nconst)
SELECT CAST(row_number() OVER (ORDER BY films DESC, p.nconst) AS INTEGER) AS rank,
       p.nconst, n.primaryName AS primary_name, p.films
FROM per_person p LEFT JOIN name_basics n ON n.nconst = p.nconst
ORDER BY films DESC, p.nconst LIMIT 20
"""

TOP_RATED_PER_GENRE_SQL = f"""
WITH genre AS ({mv.GENRE_SQL}),
films AS (SELECT DISTINCT tconst, imdb_rating, imdb_num_votes FROM ({mv.RATING_SQL})
          WHERE imdb_rating IS NOT NULL AND imdb_num_votes >= 100)
SELECT genre, CAST(rank AS INTEGER) AS rank, tconst, imdb_rating, imdb_num_votes FROM (
  SELECT g.genre, f.tconst, f.imdb_rating, f.imdb_num_votes,
         row_number() OVER (PARTITION BY g.genre ORDER BY f.imdb_rating DESC, f.imdb_num_votes DESC, f.tconst) AS rank
  FROM (SELECT DISTINCT tconst, genre FROM genre) g JOIN films f ON f.tconst = g.tconst
) WHERE rank <= 5
"""
