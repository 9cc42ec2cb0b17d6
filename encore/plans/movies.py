"""Movie mart tables: films, persons, credits, genres, ratings, tags, companies.

The mart is keyed on the title catalogue's natural keys (``tconst`` for a
title, ``nconst`` for a person). Crawled film records and the rating site's
data are attached to catalogue titles; the rating site refers to titles by
the number inside ``tconst``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.keys import id_to_number, number_to_id, to_long
from encore.operators.relational import truncated_mean, unnest_bounded, unnest_delimited
from encore.sources.tables import RawTables

# Title types that make up the mart's film table.
MART_TITLE_TYPES = ("short", "movie", "tvMovie")

# The rating site's placeholder for a film with no genres.
NO_GENRE_PLACEHOLDER = "(no genres listed)"

MOVIE_COLUMNS = (
    "tconst", "movie_type", "primary_title", "original_title", "start_year", "end_year",
    "runtime_minutes", "budget", "homepage", "original_language", "overview", "popularity",
    "poster_path", "release_date", "revenue", "status", "tagline",
)


def mart_titles(title_basics: DataFrame) -> DataFrame:
    """Non-adult titles of the mart's types (NULL adult flags excluded)."""
    return title_basics.filter(
        (F.col("isAdult") == F.lit(False)) & F.col("titleType").isin(*MART_TITLE_TYPES)
    )


def _films_with_crawl(title_basics: DataFrame, tmdb: DataFrame, crawl_columns: list[str]) -> DataFrame:
    titles = mart_titles(title_basics).select(
        "tconst",
        F.col("titleType").alias("movie_type"),
        F.col("primaryTitle").alias("primary_title"),
        F.col("originalTitle").alias("original_title"),
        F.col("startYear").alias("start_year"),
        F.col("endYear").alias("end_year"),
        F.col("runtimeMinutes").alias("runtime_minutes"),
    )
    crawled = tmdb.select(F.col("imdb_id").alias("__imdb_id"), *crawl_columns)
    return titles.join(crawled, titles["tconst"] == crawled["__imdb_id"], "left").drop("__imdb_id")


def build_movie(title_basics: DataFrame, tmdb: DataFrame) -> DataFrame:
    """Mart films enriched with crawled details; distinct over the 17 columns.

    Identical crawled copies collapse, re-crawls that differ keep one row each.
    The join shuffles on the title key, and ``tconst`` is among the distinct
    columns, so the distinct runs inside the join's partitions without a
    second exchange.
    """
    crawl = ["budget", "homepage", "original_language", "overview", "popularity",
             "poster_path", "release_date", "revenue", "status", "tagline"]
    return _films_with_crawl(title_basics, tmdb, crawl).select(*MOVIE_COLUMNS).distinct()


def film_titles(title_basics: DataFrame) -> DataFrame:
    """Key, title and year of each mart film, for matching: crawled details play no part."""
    return mart_titles(title_basics).select(
        "tconst", F.col("primaryTitle").alias("primary_title"), F.col("startYear").alias("start_year")
    )


def film_rows(title_basics: DataFrame, tmdb: DataFrame) -> DataFrame:
    """Key, title and year of each mart film, as often as ``build_movie`` has rows of it.

    A film has one row per distinct crawled version. These are counted on the
    crawled side before the join, so the wide details never meet the titles.
    """
    crawl = ["budget", "homepage", "original_language", "overview", "popularity",
             "poster_path", "release_date", "revenue", "status", "tagline"]
    versions = tmdb.select(F.col("imdb_id").alias("tconst"), *crawl).distinct().groupBy("tconst").agg(F.count("*").alias("versions"))
    titles = mart_titles(title_basics).select(
        "tconst", "titleType", F.col("primaryTitle").alias("primary_title"), "originalTitle",
        F.col("startYear").alias("start_year"), "endYear", "runtimeMinutes",
    ).distinct()
    repeated = F.explode(F.sequence(F.lit(1), F.coalesce("versions", F.lit(1)).cast("int")))
    return titles.join(versions, "tconst", "left").select("tconst", "primary_title", "start_year", repeated.alias("version")).drop("version")


def build_movie_wide(title_basics: DataFrame, tmdb: DataFrame) -> DataFrame:
    """Earlier, wider film table: crawled arrays and vote figures, no distinct."""
    crawl = ["budget", "homepage", "original_language", "overview", "popularity", "poster_path",
             "production_companies", "production_countries", "release_date", "revenue", "runtime",
             "spoken_languages", "status", "tagline", "vote_average", "vote_count"]
    return _films_with_crawl(title_basics, tmdb, crawl).select(
        "tconst", "movie_type", "primary_title", "original_title", "start_year", "end_year",
        "runtime_minutes", *crawl,
    )


def build_person(name_basics: DataFrame) -> DataFrame:
    """Every catalogued person; birth and death years strictly cast to BIGINT."""
    return name_basics.select(
        "nconst",
        F.col("primaryName").alias("primary_name"),
        to_long("birthYear", "birthYear").alias("birth_year"),
        to_long("deathYear", "deathYear").alias("death_year"),
        F.col("primaryProfession").alias("primary_profession"),
        F.col("knownForTitles").alias("known_for_titles"),
    )


def build_movie_person(title_principals: DataFrame, movie: DataFrame, person: DataFrame) -> DataFrame:
    """Credits whose film is in the mart and whose person is catalogued.

    A credit repeats once per movie row of its title, as the mart's film table
    may hold re-crawled variants.
    """
    films = movie.select("tconst", F.col("primary_title").alias("movie_primary_title"))
    people = person.select("nconst", F.col("primary_name").alias("person_primary_name"))
    return (
        title_principals.join(films, "tconst").join(people, "nconst")
        .select("tconst", "nconst", "movie_primary_title", "person_primary_name",
                "ordering", "category", "job", "characters")
    )


def film_numbers(movie: DataFrame) -> DataFrame:
    """Distinct mart keys with the number the rating site uses for them."""
    keys = movie.select("tconst").distinct()
    return keys.select("tconst", id_to_number("tconst").alias("title_number"))


def build_genre(title_basics: DataFrame, ml_movies: DataFrame, links: DataFrame, movie: DataFrame) -> DataFrame:
    """Distinct (tconst, genre) from the catalogue (every title) and the rating site.

    Rating-site genres count only for films in the mart, found by the number in
    their key; the placeholder for "no genres" is dropped.
    """
    catalogue = unnest_delimited(title_basics.select("tconst", "genres"), "genres", ",", "genre")
    site = (
        unnest_delimited(ml_movies.select("movieId", "genres"), "genres", "|", "genre")
        .filter(F.col("genre") != NO_GENRE_PLACEHOLDER)
        .join(links.select("movieId", "imdbId"), "movieId")
    )
    films = film_numbers(movie)
    site_pairs = site.join(films, site["imdbId"] == films["title_number"]).select("tconst", "genre")
    return catalogue.unionByName(site_pairs).distinct()


def build_genre_padded(title_basics: DataFrame, ml_movies: DataFrame, links: DataFrame) -> DataFrame:
    """Earlier genre table: padded rating-site numbers, first ten non-empty pieces.

    The rating site's placeholder is kept and no film check is made.
    """
    catalogue = unnest_bounded(title_basics.select("tconst", "genres"), "genres", ",", "genre", 10)
    linked = ml_movies.select("movieId", "genres").join(links.select("movieId", "imdbId"), "movieId")
    site = unnest_bounded(
        linked.filter(F.col("imdbId").isNotNull()).select(
            number_to_id("imdbId").alias("tconst"), "genres"
        ),
        "genres", "|", "genre", 10,
    )
    return catalogue.unionByName(site).distinct()


GENRES_TEXT_SCHEMA = "array<struct<id: bigint, name: string>>"


def build_genre_tmdb(tmdb: DataFrame) -> DataFrame:
    """Distinct (tconst, lower-cased genre name) from the crawled genre lists.

    The genres may be an array of structs or the same list kept as JSON text
    (parsed with ``from_json``).
    """
    keyed = tmdb.filter(F.col("imdb_id").isNotNull() & (F.col("imdb_id") != ""))
    genres = F.col("genres")
    if dict(tmdb.dtypes)["genres"] == "string":
        genres = F.from_json(genres, GENRES_TEXT_SCHEMA)
    return (
        keyed.select(F.col("imdb_id").alias("tconst"), F.explode(genres).alias("g"))
        .select("tconst", F.lower(F.col("g.name")).alias("genre"))
        .filter(F.col("genre").isNotNull())
        .distinct()
    )


def rating_site_summary(ml_ratings: DataFrame, links: DataFrame, movie: DataFrame) -> DataFrame:
    """Per mart film: the rating site's vote count and mean cut to one decimal.

    Ratings are summed and counted per rating-site film before any join (one
    film may draw a large share of all ratings), then carried to titles. Each
    rating counts once per movie row of its title, as a row-level join would.
    """
    per_film = ml_ratings.groupBy("movieId").agg(
        F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("rating_count")
    )
    movie_rows = movie.groupBy("tconst").agg(F.count(F.lit(1)).alias("movie_rows"))
    titles = movie_rows.select("tconst", "movie_rows", id_to_number("tconst").alias("title_number"))
    linked = per_film.join(links.select("movieId", "imdbId"), "movieId")
    joined = linked.join(titles, linked["imdbId"] == titles["title_number"])
    totals = joined.groupBy("tconst").agg(
        F.sum(F.col("rating_sum") * F.col("movie_rows")).alias("total"),
        F.sum(F.col("rating_count") * F.col("movie_rows")).alias("ml_num_votes"),
    )
    return totals.select(
        "tconst",
        truncated_mean(F.col("total"), F.col("ml_num_votes"), 1).cast("decimal(38,9)").alias("ml_rating"),
        "ml_num_votes",
    )


def build_rating(
    movie: DataFrame, title_ratings: DataFrame, tmdb: DataFrame, ml_ratings: DataFrame, links: DataFrame
) -> DataFrame:
    """Three rating sources side by side for every movie row, each on its own scale."""
    imdb = title_ratings.select(
        F.col("tconst").alias("__r_tconst"),
        F.col("averageRating").alias("imdb_rating"),
        F.col("numVotes").alias("imdb_num_votes"),
    )
    crawled = tmdb.select(
        F.col("imdb_id").alias("__t_tconst"),
        F.col("vote_average").alias("tmdb_rating"),
        F.col("vote_count").alias("tmdb_num_votes"),
    )
    site = rating_site_summary(ml_ratings, links, movie).withColumnRenamed("tconst", "__m_tconst")
    base = movie.select("tconst")
    return (
        base.join(imdb, base["tconst"] == imdb["__r_tconst"], "left")
        .join(crawled, base["tconst"] == crawled["__t_tconst"], "left")
        .join(site, base["tconst"] == site["__m_tconst"], "left")
        .select("tconst", "imdb_rating", "imdb_num_votes", "tmdb_rating", "tmdb_num_votes",
                "ml_rating", "ml_num_votes")
    )


def build_tag(
    genome_scores: DataFrame, genome_tags: DataFrame, links: DataFrame, movie: DataFrame, min_relevance: float | None = None
) -> DataFrame:
    """(film, tag, relevance) scores, once per row of the film in ``movie``; all of them unless a threshold is given.

    A relevance that is NULL or not a number never reaches a threshold.
    """
    films = movie.select("tconst", id_to_number("tconst").alias("title_number"))
    if min_relevance is not None:
        genome_scores = genome_scores.filter((F.col("relevance") >= min_relevance) & ~F.isnan("relevance"))
    scored = genome_scores.join(genome_tags, "tagId").join(links.select("movieId", "imdbId"), "movieId")
    return scored.join(films, scored["imdbId"] == films["title_number"]).select(
        "tconst", "tag", F.col("relevance").cast("double").alias("relevance")
    )


def build_movie_crew(title_crew: DataFrame, movie: DataFrame, person: DataFrame) -> DataFrame:
    """Directors and writers of mart films, one row per catalogued person and place in its list."""
    on_films = title_crew.join(movie.select("tconst").distinct(), "tconst", "left_semi")
    lists = on_films.select("tconst", F.explode(F.create_map(F.lit("director"), "directors", F.lit("writer"), "writers")).alias("role", "listed"))
    members = lists.select("tconst", "role", F.posexplode(F.split("listed", ",")).alias("place", "nconst"))
    return members.join(person.select("nconst", "primary_name"), "nconst").select(
        "tconst", "role", (F.col("place") + 1).alias("position"), "nconst", "primary_name"
    )


def genre_themes(genre: DataFrame, tag: DataFrame, min_relevance: float = 0.5) -> DataFrame:
    """Per genre and descriptive tag: films carrying it, their share of the genre's scored films, and the lift over all films.

    ``tag`` holds the scores without a threshold; a film is scored when it has any.
    """
    per_film = tag.groupBy("tconst", "tag").agg(F.max(F.when(~F.isnan("relevance"), F.col("relevance"))).alias("relevance"))
    scored = per_film.select("tconst").distinct()
    carried = per_film.filter(F.col("relevance") >= min_relevance).select("tconst", "tag")
    overall = carried.groupBy("tag").agg(F.count("*").alias("__all_films")).join(scored.agg(F.count("*").alias("__scored")))
    sizes = genre.join(scored, "tconst", "left_semi").groupBy("genre").agg(F.count("*").alias("__size"))
    share = F.col("films") / F.col("__size")
    return (
        genre.join(carried, "tconst").groupBy("genre", "tag").agg(F.count("*").alias("films"))
        .join(sizes, "genre").join(overall, "tag")
        .select("genre", "tag", "films", share.alias("share"), (share / (F.col("__all_films") / F.col("__scored"))).alias("lift"))
    )


def build_production_company(tmdb: DataFrame, movie: DataFrame) -> DataFrame:
    """One row per company element and per movie row of the crawled record's title."""
    keyed = tmdb.filter(F.col("imdb_id").isNotNull() & (F.col("imdb_id") != ""))
    companies = keyed.select(F.col("imdb_id").alias("tconst"), F.explode("production_companies").alias("c"))
    return companies.join(movie.select("tconst"), "tconst").select(
        "tconst",
        F.col("c.name").alias("production_company_name"),
        F.col("c.origin_country").alias("production_company_country"),
    )


def tmdb_duplicate_ids(tmdb: DataFrame) -> DataFrame:
    """Crawled ids held by several records, with record and distinct-version counts.

    Records are first collapsed to (id, full row, copies) so that the count of
    versions is a plain count, not a distinct aggregate over nested values.
    """
    columns = [c for c in tmdb.columns]
    versions = tmdb.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy("id")
        .agg(F.sum("copies").alias("records"), F.count(F.lit(1)).alias("versions"))
        .filter("records > 1")
    )


TMDB_MERGED_COLUMNS = (
    "imdb_id", "title", "original_title", "original_language", "release_date", "status",
    "budget", "revenue", "runtime", "popularity", "vote_average", "vote_count",
)


def merge_tmdb_records(tmdb: DataFrame) -> DataFrame:
    """One row per crawled id; each column keeps its greatest non-NULL value."""
    return tmdb.groupBy("id").agg(*[F.max(c).alias(c) for c in TMDB_MERGED_COLUMNS])


def orphan_credits(title_principals: DataFrame, title_basics: DataFrame, name_basics: DataFrame) -> DataFrame:
    """Credits whose title or person is missing from the catalogue.

    Two left joins against the distinct catalogue keys; the key sets are
    deduplicated so a repeated key can never multiply a credit.
    """
    titles = title_basics.select(F.col("tconst").alias("__t")).distinct()
    people = name_basics.select(F.col("nconst").alias("__n")).distinct()
    flagged = (
        title_principals.select("tconst", "ordering", "nconst")
        .join(titles, F.col("tconst") == F.col("__t"), "left")
        .join(people, F.col("nconst") == F.col("__n"), "left")
    )
    missing = (
        F.when(F.col("__t").isNull() & F.col("__n").isNull(), "both")
        .when(F.col("__t").isNull(), "title")
        .when(F.col("__n").isNull(), "person")
    )
    return flagged.select("tconst", "ordering", "nconst", missing.alias("missing")).filter(
        F.col("missing").isNotNull()
    )


def remake_titles(title_basics: DataFrame) -> DataFrame:
    """Mart-type titles reused for films of at least two different start years.

    Counts of distinct films and years are taken in two steps (distinct
    pairs, then a combinable count per title), so a title shared by a large
    share of the catalogue never lands whole in one task.
    """
    films = mart_titles(title_basics).filter(F.col("startYear").isNotNull()).select(
        F.lower("primaryTitle").alias("title_key"), "tconst", "startYear"
    )
    versions = films.select("title_key", "tconst").distinct().groupBy("title_key").agg(
        F.count("tconst").alias("versions")
    )
    years = films.select("title_key", "startYear").distinct().groupBy("title_key").agg(
        F.count(F.lit(1)).alias("__years"),
        F.min(F.col("startYear").try_cast("int")).alias("first_year"),
        F.max(F.col("startYear").try_cast("int")).alias("last_year"),
    )
    return (
        years.filter("__years >= 2").join(versions, "title_key")
        .select("title_key", "versions", "first_year", "last_year")
    )


def movielens_title_match(ml_movies: DataFrame, links: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Check each rating-site film's link against the catalogue's title and year.

    Titles are parsed as ``Name (Year)`` with a trailing article moved to the
    front; candidates are catalogue titles of equal lower-cased name and year.
    """
    year_text = F.regexp_extract("title", r" \((\d{4})\)$", 1)
    has_year = F.col("title").rlike(r" \(\d{4}\)$")
    name = F.when(has_year, F.regexp_replace("title", r" \(\d{4}\)$", "")).otherwise(F.col("title"))
    article = F.regexp_extract(name, r", (The|A|An)$", 1)
    fronted = F.when(
        article != "", F.concat(article, F.lit(" "), F.regexp_replace(name, r", (The|A|An)$", ""))
    ).otherwise(name)
    parsed = ml_movies.select(
        "movieId",
        F.when(has_year, year_text.cast("int")).alias("year"),
        F.lower(fronted).alias("__name_key"),
    )
    catalogue = title_basics.filter(F.col("startYear").isNotNull()).select(
        F.col("tconst").alias("__cand"),
        F.lower("primaryTitle").alias("__name_key"),
        F.col("startYear").alias("__year_text"),
    )
    link_keys = links.select("movieId", number_to_id("imdbId").alias("link_tconst"))
    matched = parsed.join(
        catalogue,
        (parsed["__name_key"] == catalogue["__name_key"])
        & (parsed["year"].cast("string") == catalogue["__year_text"]),
        "left",
    ).drop(catalogue["__name_key"])
    with_link = matched.join(link_keys, "movieId", "left")
    return with_link.groupBy("movieId", "year", "link_tconst").agg(
        F.count("__cand").alias("candidates"),
        F.min("__cand").alias("first_candidate"),
        F.coalesce(F.max(F.col("__cand") == F.col("link_tconst")), F.lit(False)).alias("agrees"),
    ).select("movieId", "year", "candidates", "first_candidate", "link_tconst",
             F.when(F.col("link_tconst").isNull(), F.lit(False)).otherwise(F.col("agrees")).alias("agrees"))


# ---------------------------------------------------------------------------
# Runners over a folder of raw tables.


def _movie(z: RawTables) -> DataFrame:
    return build_movie(z.read("title_basics"), z.read("tmdb"))


def _film_rows(z: RawTables) -> DataFrame:
    return film_rows(z.read("title_basics"), z.read("tmdb"))


def _person(z: RawTables) -> DataFrame:
    return build_person(z.read("name_basics"))


def _movie_person(z: RawTables) -> DataFrame:
    return build_movie_person(z.read("title_principals"), _film_rows(z), _person(z))


def _genre(z: RawTables) -> DataFrame:
    return build_genre(z.read("title_basics"), z.read("ml_movies"), z.read("links"), film_titles(z.read("title_basics")))


def _rating(z: RawTables) -> DataFrame:
    return build_rating(_film_rows(z), z.read("title_ratings"), z.read("tmdb"), z.read("ml_ratings"), z.read("links"))


def movie(spark: SparkSession, root: str) -> DataFrame:
    return _movie(RawTables(spark, root))


def movie_wide(spark: SparkSession, root: str) -> DataFrame:
    z = RawTables(spark, root)
    return build_movie_wide(z.read("title_basics"), z.read("tmdb"))


def person(spark: SparkSession, root: str) -> DataFrame:
    return _person(RawTables(spark, root))


def movie_person(spark: SparkSession, root: str) -> DataFrame:
    return _movie_person(RawTables(spark, root))


def genre(spark: SparkSession, root: str) -> DataFrame:
    return _genre(RawTables(spark, root))


def genre_of_mart_films(spark: SparkSession, root: str) -> DataFrame:
    """Genres of mart films only, without series, episodes and adult titles."""
    z = RawTables(spark, root)
    return _genre(z).join(film_titles(z.read("title_basics")).select("tconst"), "tconst", "left_semi")


def _tag(z: RawTables, min_relevance: float | None) -> DataFrame:
    return build_tag(z.read("genome_scores"), z.read("genome_tags"), z.read("links"), _film_rows(z), min_relevance)


def tag(spark: SparkSession, root: str) -> DataFrame:
    """Every relevance score of every descriptive tag of each mart film."""
    return _tag(RawTables(spark, root), None)


def relevant_tags(spark: SparkSession, root: str, min_relevance: float = 0.5) -> DataFrame:
    """Descriptive tags of each mart film that are relevant enough to it."""
    return _tag(RawTables(spark, root), min_relevance)


def genre_themes_table(spark: SparkSession, root: str, min_relevance: float = 0.5) -> DataFrame:
    z = RawTables(spark, root)
    return genre_themes(_genre(z), _tag(z, None), min_relevance)


def genre_padded(spark: SparkSession, root: str) -> DataFrame:
    z = RawTables(spark, root)
    return build_genre_padded(z.read("title_basics"), z.read("ml_movies"), z.read("links"))


def genre_tmdb(spark: SparkSession, root: str) -> DataFrame:
    return build_genre_tmdb(RawTables(spark, root).read("tmdb"))


def rating(spark: SparkSession, root: str) -> DataFrame:
    return _rating(RawTables(spark, root))


def production_company(spark: SparkSession, root: str) -> DataFrame:
    z = RawTables(spark, root)
    return build_production_company(z.read("tmdb"), _film_rows(z))


def tmdb_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return tmdb_duplicate_ids(RawTables(spark, root).read("tmdb"))


def tmdb_merged(spark: SparkSession, root: str) -> DataFrame:
    return merge_tmdb_records(RawTables(spark, root).read("tmdb"))


def credits_without_catalogue(spark: SparkSession, root: str) -> DataFrame:
    z = RawTables(spark, root)
    return orphan_credits(z.read("title_principals"), z.read("title_basics"), z.read("name_basics"))


def remakes(spark: SparkSession, root: str) -> DataFrame:
    return remake_titles(RawTables(spark, root).read("title_basics"))


def rating_site_links_check(spark: SparkSession, root: str) -> DataFrame:
    z = RawTables(spark, root)
    return movielens_title_match(z.read("ml_movies"), z.read("links"), z.read("title_basics"))


# ---------------------------------------------------------------------------
# Equivalent SQL statements (DuckDB dialect, raw tables registered under their names).
# Tests run these as independent statements of what each table holds.

MOVIE_SQL = """
SELECT DISTINCT t.tconst, t.titleType AS movie_type, t.primaryTitle AS primary_title,
       t.originalTitle AS original_title, t.startYear AS start_year, t.endYear AS end_year,
       t.runtimeMinutes AS runtime_minutes, d.budget, d.homepage, d.original_language,
       d.overview, d.popularity, d.poster_path, d.release_date, d.revenue, d.status, d.tagline
FROM title_basics t
LEFT JOIN tmdb d ON d.imdb_id = t.tconst
WHERE t.isAdult = FALSE AND t.titleType IN ('short', 'movie', 'tvMovie')
"""

PERSON_SQL = """
SELECT nconst, primaryName AS primary_name, CAST(birthYear AS BIGINT) AS birth_year,
       CAST(deathYear AS BIGINT) AS death_year, primaryProfession AS primary_profession,
       knownForTitles AS known_for_titles
FROM name_basics
"""

MOVIE_PERSON_SQL = f"""
WITH movie AS ({MOVIE_SQL}), person AS ({PERSON_SQL})
SELECT p.tconst, p.nconst, m.primary_title AS movie_primary_title,
       n.primary_name AS person_primary_name, p.ordering, p.category, p.job, p.characters
FROM title_principals p
JOIN movie m ON m.tconst = p.tconst
JOIN person n ON n.nconst = p.nconst
"""

_TITLE_NUMBER_SQL = (
    "CASE WHEN starts_with({c}, 'tt') AND regexp_full_match(substr({c}, 3), '[0-9]+') "
    "THEN TRY_CAST(substr({c}, 3) AS BIGINT) END"
)

GENRE_SQL = f"""
WITH movie AS ({MOVIE_SQL}),
catalogue AS (
  SELECT tconst, unnest(string_split(lower(genres), ',')) AS genre
  FROM title_basics WHERE genres IS NOT NULL
),
site AS (
  SELECT l.imdbId, g.genre
  FROM (SELECT movieId, unnest(string_split(lower(genres), '|')) AS genre FROM ml_movies) g
  JOIN links l ON l.movieId = g.movieId
  WHERE g.genre <> '(no genres listed)'
),
films AS (
  SELECT DISTINCT tconst, {_TITLE_NUMBER_SQL.format(c='tconst')} AS num FROM movie
)
SELECT tconst, genre FROM catalogue
UNION
SELECT f.tconst, s.genre FROM site s JOIN films f ON f.num = s.imdbId
"""

GENRE_PADDED_SQL = """
WITH catalogue AS (
  SELECT tconst, unnest(string_split(lower(genres), ',')[1:10]) AS genre
  FROM title_basics WHERE genres IS NOT NULL
),
site AS (
  SELECT 'tt' || lpad(CAST(l.imdbId AS VARCHAR), CAST(greatest(length(CAST(l.imdbId AS VARCHAR)), 7) AS INTEGER), '0') AS tconst,
         unnest(string_split(lower(m.genres), '|')[1:10]) AS genre
  FROM ml_movies m JOIN links l ON l.movieId = m.movieId
  WHERE l.imdbId IS NOT NULL
)
SELECT tconst, genre FROM catalogue WHERE genre <> ''
UNION
SELECT tconst, genre FROM site WHERE genre <> ''
"""

GENRE_TMDB_SQL = """
SELECT DISTINCT tconst, lower(g.name) AS genre
FROM (SELECT imdb_id AS tconst, unnest(genres) AS g FROM tmdb
      WHERE imdb_id IS NOT NULL AND imdb_id <> '')
WHERE g.name IS NOT NULL
"""

RATING_SQL = f"""
WITH movie AS ({MOVIE_SQL}),
movie_rows AS (
  SELECT tconst, {_TITLE_NUMBER_SQL.format(c='tconst')} AS num FROM movie
),
site AS (
  SELECT m.tconst, COUNT(*) AS n,
         (CAST(round(SUM(r.rating) * 1000000000) AS HUGEINT) * 10) // (COUNT(*) * 1000000000) AS tenths
  FROM ml_ratings r
  JOIN links l ON l.movieId = r.movieId
  JOIN movie_rows m ON m.num = l.imdbId
  GROUP BY m.tconst
)
SELECT m.tconst, r.averageRating AS imdb_rating, r.numVotes AS imdb_num_votes,
       d.vote_average AS tmdb_rating, d.vote_count AS tmdb_num_votes,
       CAST(s.tenths / 10 AS DECIMAL(38,9)) AS ml_rating, s.n AS ml_num_votes
FROM movie m
LEFT JOIN title_ratings r ON r.tconst = m.tconst
LEFT JOIN tmdb d ON d.imdb_id = m.tconst
LEFT JOIN site s ON s.tconst = m.tconst
"""

PRODUCTION_COMPANY_SQL = f"""
WITH movie AS ({MOVIE_SQL}),
companies AS (
  SELECT imdb_id AS tconst, unnest(production_companies) AS c FROM tmdb
  WHERE imdb_id IS NOT NULL AND imdb_id <> ''
)
SELECT c.tconst, c.c.name AS production_company_name, c.c.origin_country AS production_company_country
FROM companies c JOIN movie m ON m.tconst = c.tconst
"""

TMDB_DUPLICATE_IDS_SQL = """
SELECT id, SUM(copies) AS records, COUNT(*) AS versions
FROM (SELECT *, COUNT(*) AS copies FROM tmdb GROUP BY ALL)
GROUP BY id HAVING SUM(copies) > 1
"""

TMDB_MERGED_RECORDS_SQL = """
SELECT id, max(imdb_id) AS imdb_id, max(title) AS title, max(original_title) AS original_title,
       max(original_language) AS original_language, max(release_date) AS release_date,
       max(status) AS status, max(budget) AS budget, max(revenue) AS revenue, max(runtime) AS runtime,
       max(popularity) AS popularity, max(vote_average) AS vote_average, max(vote_count) AS vote_count
FROM tmdb GROUP BY id
"""

ORPHAN_CREDITS_SQL = """
SELECT p.tconst, p.ordering, p.nconst,
       CASE WHEN t.tconst IS NULL AND n.nconst IS NULL THEN 'both'
            WHEN t.tconst IS NULL THEN 'title' ELSE 'person' END AS missing
FROM title_principals p
LEFT JOIN (SELECT DISTINCT tconst FROM title_basics) t ON t.tconst = p.tconst
LEFT JOIN (SELECT DISTINCT nconst FROM name_basics) n ON n.nconst = p.nconst
WHERE t.tconst IS NULL OR n.nconst IS NULL
"""

REMAKE_TITLES_SQL = """
SELECT lower(primaryTitle) AS title_key, COUNT(DISTINCT tconst) AS versions,
       MIN(CAST(startYear AS INTEGER)) AS first_year, MAX(CAST(startYear AS INTEGER)) AS last_year
FROM title_basics
WHERE isAdult = FALSE AND titleType IN ('short', 'movie', 'tvMovie') AND startYear IS NOT NULL
GROUP BY lower(primaryTitle)
HAVING COUNT(DISTINCT startYear) >= 2
"""

MOVIE_WIDE_SQL = """
SELECT t.tconst, t.titleType AS movie_type, t.primaryTitle AS primary_title,
       t.originalTitle AS original_title, t.startYear AS start_year, t.endYear AS end_year,
       t.runtimeMinutes AS runtime_minutes, d.budget, d.homepage, d.original_language, d.overview,
       d.popularity, d.poster_path, d.production_companies, d.production_countries, d.release_date,
       d.revenue, d.runtime, d.spoken_languages, d.status, d.tagline, d.vote_average, d.vote_count
FROM title_basics t
LEFT JOIN tmdb d ON d.imdb_id = t.tconst
WHERE t.isAdult = FALSE AND t.titleType IN ('short', 'movie', 'tvMovie')
"""

MOVIELENS_TITLE_MATCH_SQL = """
WITH parsed AS (
  SELECT movieId,
         CASE WHEN regexp_matches(title, ' \\(\\d{4}\\)$') THEN CAST(regexp_extract(title, ' \\((\\d{4})\\)$', 1) AS INTEGER) END AS year,
         CASE WHEN regexp_matches(title, ' \\(\\d{4}\\)$') THEN regexp_replace(title, ' \\(\\d{4}\\)$', '') ELSE title END AS name
  FROM ml_movies
),
fronted AS (
  SELECT movieId, year,
         CASE WHEN regexp_matches(name, ', (The|A|An)$')
              THEN regexp_extract(name, ', (The|A|An)$', 1) || ' ' || regexp_replace(name, ', (The|A|An)$', '')
              ELSE name END AS name
  FROM parsed
),
links_t AS (
  SELECT movieId, 'tt' || lpad(CAST(imdbId AS VARCHAR), CAST(greatest(length(CAST(imdbId AS VARCHAR)), 7) AS INTEGER), '0') AS link_tconst
  FROM links
)
SELECT f.movieId, f.year, COUNT(t.tconst) AS candidates, min(t.tconst) AS first_candidate, l.link_tconst,
       coalesce(bool_or(t.tconst = l.link_tconst), FALSE) AS agrees
FROM fronted f
LEFT JOIN title_basics t ON lower(t.primaryTitle) = lower(f.name) AND t.startYear = CAST(f.year AS VARCHAR)
LEFT JOIN links_t l ON l.movieId = f.movieId
GROUP BY f.movieId, f.year, l.link_tconst
"""

RELEVANT_TAGS_SQL = f"""
SELECT m.tconst, t.tag, s.relevance FROM genome_scores s JOIN genome_tags t USING (tagId) JOIN links l USING (movieId)
JOIN ({MOVIE_SQL}) m ON TRY_CAST(substr(m.tconst, 3) AS BIGINT) = l.imdbId WHERE s.relevance >= 0.5 AND NOT isnan(s.relevance)
"""

MOVIE_CREW_SQL = f"""
WITH lists AS (SELECT tconst, 'director' AS role, string_split(directors, ',') AS l FROM title_crew
               UNION ALL SELECT tconst, 'writer', string_split(writers, ',') FROM title_crew),
places AS (SELECT tconst, role, unnest(l) AS nconst, generate_subscripts(l, 1) AS position FROM lists)
SELECT p.tconst, p.role, CAST(p.position AS INTEGER) AS position, p.nconst, n.primaryName AS primary_name
FROM places p JOIN name_basics n USING (nconst) WHERE p.tconst IN (SELECT tconst FROM ({MOVIE_SQL}))
"""

GENRE_OF_MART_FILMS_SQL = f"SELECT * FROM ({GENRE_SQL}) WHERE tconst IN (SELECT tconst FROM ({MOVIE_SQL}))"
