"""Award nominations resolved to mart films and persons.

Each source has its own matching rule (film title and year, nominee name,
a credit on the film); all produce rows of one layout so the mart's award
table is their bag union. Award tables are small, but the catalogue sides
they match against are not, so every catalogue side is first reduced to
distinct match keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.keys import leading_year
from encore.functions.text import list_item
from encore.operators.matching import (
    credit_keys,
    film_by_title_year,
    film_keys,
    person_by_name,
    similar_texts,
    text_key,
    year_fallback,
)
from encore.operators.relational import top_k
from encore.plans import movies as mv
from encore.sources.sinks import rebuild_from_parts
from encore.sources.tables import RawTables

AWARD_COLUMNS = (
    "award_name", "award_year", "award_category", "award_winner", "film", "person_name", "tconst", "nconst",
)
_GROUP = ["award_year", "award_category", "award_winner", "film", "person_name"]


def _labelled(df: DataFrame, label: str) -> DataFrame:
    return df.select(
        F.lit(label).alias("award_name"),
        F.col("award_year").cast("bigint"),
        F.col("award_category").cast("string"),
        F.col("award_winner").cast("boolean"),
        F.col("film").cast("string"),
        F.col("person_name").cast("string"),
        F.col("tconst").cast("string"),
        F.col("nconst").cast("string"),
    )


def award_oscars(oscars: DataFrame, movie: DataFrame, movie_person: DataFrame) -> DataFrame:
    """Academy nominations whose film matches on title and film year.

    ``nconst`` is the greatest credited person of that name on a matching
    film, else NULL; namesakes without a credit are never chosen.
    """
    noms = oscars.select(
        F.col("year_ceremony").alias("award_year"),
        F.col("category").alias("award_category"),
        F.col("winner").alias("award_winner"),
        "film",
        F.col("name").alias("person_name"),
        text_key("film").alias("title_key"),
        F.col("year_film").alias("film_year"),
        text_key("name").alias("name_key"),
    )
    matched = noms.join(film_keys(movie), ["title_key", "film_year"])
    on_these = movie_person.join(matched.select("tconst").distinct(), "tconst", "left_semi")
    credited = matched.join(credit_keys(on_these), ["tconst", "name_key"], "left")
    grouped = credited.groupBy(*_GROUP).agg(F.max("tconst").alias("tconst"), F.max("nconst").alias("nconst"))
    return _labelled(grouped, "oscars")


def award_golden_globe(golden_globe: DataFrame, movie: DataFrame, person: DataFrame) -> DataFrame:
    """Golden Globe nominations whose film (title, year) and nominee name both match.

    Television and series categories are dropped case-sensitively; no credit
    is needed, and ``nconst`` is the greatest of all persons of that name.
    """
    kept = golden_globe.filter(
        ~F.col("category").contains("Television") & ~F.col("category").contains("Series")
    ).filter(F.col("film").isNotNull())
    noms = kept.select(
        F.col("year_award").alias("award_year"),
        F.col("category").alias("award_category"),
        F.col("win").alias("award_winner"),
        "film",
        F.col("nominee").alias("person_name"),
        text_key("film").alias("title_key"),
        F.col("year_film").alias("film_year"),
        text_key("nominee").alias("name_key"),
    )
    nominated = person.join(noms.select("name_key").distinct(), text_key("primary_name") == F.col("name_key"), "left_semi")
    matched = noms.join(film_keys(movie), ["title_key", "film_year"]).join(person_by_name(nominated), "name_key")
    grouped = matched.groupBy(*_GROUP).agg(F.max("tconst").alias("tconst"), F.max("nconst").alias("nconst"))
    return _labelled(grouped, "golden_globe")


def award_sag(sag: DataFrame, movie: DataFrame, movie_person: DataFrame) -> DataFrame:
    """Screen Actors Guild nominations matched by name, show title and a credit.

    No year match and no deduplication: a nominee credited twice on a matching
    film gives two rows. Television and series categories (any case) and rows
    without a year are dropped; the award year is the year text's first four digits.
    """
    kept = sag.filter(
        ~F.lower("category").contains("television")
        & ~F.lower("category").contains("series")
        & F.col("year").isNotNull()
    )
    noms = kept.select(
        leading_year("year").alias("award_year"),
        F.col("category").alias("award_category"),
        F.col("won").alias("award_winner"),
        F.col("show").alias("film"),
        F.col("full_name").alias("person_name"),
        text_key("show").alias("title_key"),
        text_key("full_name").alias("name_key"),
    )
    films = movie.select("tconst", text_key("primary_title").alias("title_key"))
    shown = noms.join(films, "title_key")
    on_these = movie_person.join(shown.select("tconst").distinct(), "tconst", "left_semi")
    credits = on_these.select("tconst", "nconst", text_key("person_primary_name").alias("name_key"))
    matched = shown.join(credits, ["tconst", "name_key"])
    return _labelled(matched, "saga")


def award_bafta(bafta: DataFrame, movie: DataFrame, person: DataFrame, movie_person: DataFrame) -> DataFrame:
    """British academy nominations through three layouts, distinct union.

    Titles resolve in the award year, else the year before. Layouts:
    the nominee is a film and the first listed worker is a known person;
    the nominee is a credited person and ``workers`` names the film;
    the nominee is a film and ``workers`` is empty.
    """
    films = film_by_title_year(movie)
    as_film = year_fallback(bafta, F.col("nominee"), F.col("year"), films, "nominee")
    as_film = year_fallback(as_film, F.col("workers"), F.col("year"), films, "workers")
    names = person_by_name(person).select("name_key")
    first_worker = text_key(F.trim(list_item("workers", ",", 1)))

    film_with_person = (
        as_film.filter(F.col("nominee_tconst").isNotNull())
        .join(names, first_worker == names["name_key"], "left_semi")
        .select(
            F.col("year").alias("award_year"), F.col("category").alias("award_category"),
            F.col("winner").alias("award_winner"), F.col("nominee").alias("film"),
            F.lit(None).cast("string").alias("person_name"), F.col("nominee_tconst").alias("tconst"),
            F.lit(None).cast("string").alias("nconst"),
        )
    )
    credits = credit_keys(movie_person).select(
        F.col("tconst").alias("__credit_tconst"), F.col("name_key").alias("__credit_name"), "nconst"
    )
    person_for_film = (
        as_film.filter(F.col("workers_tconst").isNotNull())
        .join(
            credits,
            (F.col("workers_tconst") == F.col("__credit_tconst")) & (text_key("nominee") == F.col("__credit_name")),
        )
        .select(
            F.col("year").alias("award_year"), F.col("category").alias("award_category"),
            F.col("winner").alias("award_winner"), F.col("workers").alias("film"),
            F.col("nominee").alias("person_name"), F.col("workers_tconst").alias("tconst"), "nconst",
        )
    )
    film_only = (
        as_film.filter(F.col("workers").isNull() & F.col("nominee_tconst").isNotNull())
        .select(
            F.col("year").alias("award_year"), F.col("category").alias("award_category"),
            F.col("winner").alias("award_winner"), F.col("nominee").alias("film"),
            F.lit(None).cast("string").alias("person_name"), F.col("nominee_tconst").alias("tconst"),
            F.lit(None).cast("string").alias("nconst"),
        )
    )
    union = film_with_person.unionByName(person_for_film).unionByName(film_only).distinct()
    return _labelled(union, "bafta")


def build_award(*parts: DataFrame) -> DataFrame:
    """Bag union of resolved nomination parts, matched by column name."""
    result = parts[0].select(*AWARD_COLUMNS)
    for part in parts[1:]:
        result = result.unionByName(part.select(*AWARD_COLUMNS))
    return result


def oscar_film_fallback(oscars: DataFrame, movie: DataFrame) -> DataFrame:
    """Each Academy nomination with its film resolved in the film year, else the year before."""
    resolved = year_fallback(oscars, F.col("film"), F.col("year_film"), film_by_title_year(movie), "matched")
    return resolved.select(
        "year_film", "category", "name", "film", "winner",
        F.col("matched_year"), F.col("matched_tconst").alias("tconst"),
    )


def nomination_title_suggestions(nominations: dict[str, DataFrame], titles: DataFrame, max_edits: int = 2) -> DataFrame:
    """For nominated titles that no film of their year has, the film that was probably meant.

    ``nominations`` holds tables with film and year_film by source name. The
    suggestion is the film with the fewest changed characters, letter case and
    outer spaces aside, from the year itself, the one before or the one after
    (preferred in this order). Titles without a film that near are left out.
    """
    parts = [df.select(F.lit(name).alias("source"), F.col("year_film").cast("bigint").alias("year"), F.col("film").alias("title")) for name, df in nominations.items()]
    named = reduce(DataFrame.unionByName, parts).filter("title is not null and year is not null").distinct()
    known = film_keys(titles).select(F.col("title_key").alias("__key"), F.col("film_year").cast("bigint").alias("year")).distinct()
    missing = named.withColumn("__key", text_key("title")).join(known, ["__key", "year"], "left_anti")
    plain = lambda title: F.trim(text_key(title))
    wanted = missing.select("source", "year", "title", plain("title").alias("__wanted"), F.explode(F.array(*[F.col("year") + n for n in (0, -1, 1)])).alias("film_year"))
    films = titles.select("tconst", "primary_title", "start_year", plain("primary_title").alias("__offered"), F.col("start_year").try_cast("int").cast("bigint").alias("film_year"))
    near = similar_texts(wanted, "__wanted", films.filter("__offered is not null and film_year is not null"), "__offered", "film_year", max_edits)
    order = F.when(F.col("film_year") == F.col("year"), 0).when(F.col("film_year") < F.col("year"), 1).otherwise(2)
    best = near.groupBy("source", "year", "title").agg(F.min(F.struct("edits", order.alias("order"), "tconst", "primary_title", "start_year")).alias("best"))
    return best.select("source", "year", "title", "best.tconst", "best.primary_title", "best.start_year", "best.edits")


def award_match_summary(
    oscars: DataFrame, golden_globe: DataFrame, movie: DataFrame, person: DataFrame, movie_person: DataFrame
) -> DataFrame:
    """Per source and ceremony year: nominations, and how many resolve to a film, a name, a credit."""
    noms = oscars.select(
        F.lit("oscars").alias("source"), F.col("year_ceremony").alias("year"), "category", "name", "film",
        F.col("year_film").alias("film_year"), F.col("winner").alias("won"),
    ).unionByName(
        golden_globe.select(
            F.lit("golden_globe").alias("source"), F.col("year_award").alias("year"), "category",
            F.col("nominee").alias("name"), "film", F.col("year_film").alias("film_year"),
            F.col("win").alias("won"),
        )
    ).distinct()
    nom_cols = ["source", "year", "category", "name", "film", "film_year", "won"]
    names = person_by_name(person).select("name_key", F.lit(True).alias("__known"))
    keyed = noms.withColumn("title_key", text_key("film")).withColumn("name_key", text_key("name"))
    with_name = keyed.join(names, "name_key", "left")
    with_film = with_name.join(film_keys(movie), ["title_key", "film_year"], "left")
    credits = credit_keys(movie_person).select("tconst", "name_key", F.col("nconst").alias("__credit"))
    with_credit = with_film.join(credits, ["tconst", "name_key"], "left")
    flags = with_credit.groupBy(*nom_cols).agg(
        F.max(F.col("tconst").isNotNull()).alias("__film"),
        F.max(F.coalesce(F.col("__known"), F.lit(False))).alias("__name"),
        F.max(F.col("__credit").isNotNull()).alias("__cred"),
    )
    return flags.groupBy("source", "year").agg(
        F.count(F.lit(1)).alias("nominations"),
        F.count_if("__film").alias("film_matched"),
        F.count_if(F.col("__film") & F.col("__name")).alias("name_known"),
        F.count_if(F.col("__cred")).alias("credited"),
    )


def award_leaders(award: DataFrame, person: DataFrame, k: int = 20) -> DataFrame:
    """The k persons with most wins, then most nominations, then lowest nconst."""
    per_person = award.filter(F.col("nconst").isNotNull()).groupBy("nconst").agg(
        F.count_if(F.col("award_winner") == F.lit(True)).alias("wins"),
        F.count(F.lit(1)).alias("nominations"),
    )
    order = [F.desc("wins"), F.desc("nominations"), F.asc("nconst")]
    top = top_k(per_person, order, k)
    return top.join(person.select("nconst", "primary_name"), "nconst", "left").select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "nconst", "primary_name", "wins", "nominations",
    )


# ---------------------------------------------------------------------------
# Runners over a folder of raw tables.


class _Mart:
    """The mart columns that matching needs; ``movie`` and ``movie_person`` have one row per film and credit."""

    def __init__(self, spark: SparkSession, root: str):
        self.z = RawTables(spark, root)
        self.movie = mv.film_titles(self.z.read("title_basics"))
        self.person = mv.build_person(self.z.read("name_basics"))
        self.movie_person = mv.build_movie_person(self.z.read("title_principals"), self.movie, self.person)

    def sag(self) -> DataFrame:
        """Guild nominations repeat per row of the film table, so its versions count here."""
        films = mv.film_rows(self.z.read("title_basics"), self.z.read("tmdb"))
        credits = mv.build_movie_person(self.z.read("title_principals"), films, self.person)
        return award_sag(self.z.read("sag"), films, credits)

    def oscars(self) -> DataFrame:
        return award_oscars(self.z.read("oscars"), self.movie, self.movie_person)

    def golden_globe(self) -> DataFrame:
        return award_golden_globe(self.z.read("golden_globe"), self.movie, self.person)

    def parts(self, with_sag: bool = False, with_bafta: bool = False) -> list[DataFrame]:
        parts = [self.oscars(), self.golden_globe()]
        if with_sag:
            parts.append(self.sag())
        if with_bafta and self.z.has("bafta"):
            parts.append(award_bafta(self.z.read("bafta"), self.movie, self.person, self.movie_person))
        return parts


def award_oscars_table(spark: SparkSession, root: str) -> DataFrame:
    return _Mart(spark, root).oscars()


def award_sag_table(spark: SparkSession, root: str) -> DataFrame:
    """Screen Actors Guild nominations from their own table."""
    return _Mart(spark, root).sag()


def award_sweeps(oscars: DataFrame, golden_globe: DataFrame, sag: DataFrame, movie: DataFrame) -> DataFrame:
    """Films with a prize: categories won at each of three award bodies, and how many bodies gave one."""
    wins = build_award(oscars, golden_globe, sag).filter(F.col("award_winner") & F.col("tconst").isNotNull())
    won = wins.select("tconst", "award_name", "award_year", "award_category").distinct().groupBy("tconst").agg(
        *[F.count_if(F.col("award_name") == body).alias(name)
          for body, name in (("oscars", "oscars"), ("golden_globe", "golden_globe"), ("saga", "saga"))]
    )
    bodies = sum((F.col(c) > 0).cast("int") for c in ("oscars", "golden_globe", "saga"))
    titles = movie.select("tconst", "primary_title").distinct()
    return won.join(titles, "tconst").select("tconst", "primary_title", bodies.alias("bodies"), "oscars", "golden_globe", "saga").orderBy(F.desc("bodies"))


def award_sweeps_table(spark: SparkSession, root: str) -> DataFrame:
    m = _Mart(spark, root)
    return award_sweeps(m.oscars(), m.golden_globe(), m.sag(), m.movie)


def award_golden_globe_table(spark: SparkSession, root: str) -> DataFrame:
    return _Mart(spark, root).golden_globe()


def award_table(spark: SparkSession, root: str, with_sag: bool = False, with_bafta: bool = False,
                database: str = "movie_mart") -> DataFrame:
    """Replace ``<database>.award`` with the union of its parts, in one write, and return it.

    The Screen Actors Guild and British academy parts are added on request.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    parts = [p.select(*AWARD_COLUMNS) for p in _Mart(spark, root).parts(with_sag, with_bafta)]
    return rebuild_from_parts(parts, f"{database}.award")


def oscar_film_fallback_table(spark: SparkSession, root: str) -> DataFrame:
    m = _Mart(spark, root)
    return oscar_film_fallback(m.z.read("oscars"), m.movie)


def nomination_title_suggestions_table(spark: SparkSession, root: str, max_edits: int = 2) -> DataFrame:
    """Suggestions for the nominated titles of both academies' tables that are not in the mart."""
    z = RawTables(spark, root)
    nominations = {name: z.read(name) for name in ("oscars", "golden_globe")}
    return nomination_title_suggestions(nominations, mv.film_titles(z.read("title_basics")), max_edits)


def award_match_summary_table(spark: SparkSession, root: str) -> DataFrame:
    m = _Mart(spark, root)
    return award_match_summary(m.z.read("oscars"), m.z.read("golden_globe"), m.movie, m.person, m.movie_person)


def award_leaders_table(spark: SparkSession, root: str) -> DataFrame:
    m = _Mart(spark, root)
    return award_leaders(build_award(*m.parts()), m.person)


def genres_by_oscar_wins_table(spark: SparkSession, root: str) -> DataFrame:
    from encore.plans.insights import genres_by_oscar_wins

    m = _Mart(spark, root)
    genre = mv.build_genre(m.z.read("title_basics"), m.z.read("ml_movies"), m.z.read("links"), m.movie)
    return genres_by_oscar_wins(m.oscars(), genre)


# ---------------------------------------------------------------------------
# Equivalent SQL statements (DuckDB dialect, raw tables registered under their names).

_FILM_KEYS_SQL = f"""
SELECT DISTINCT tconst, lower(primary_title) AS title_key, TRY_CAST(start_year AS INTEGER) AS film_year
FROM ({mv.MOVIE_SQL}) WHERE TRY_CAST(start_year AS INTEGER) IS NOT NULL
"""

AWARD_OSCARS_SQL = f"""
WITH films AS ({_FILM_KEYS_SQL}),
credits AS (SELECT DISTINCT tconst, lower(person_primary_name) AS name_key, nconst FROM ({mv.MOVIE_PERSON_SQL}))
SELECT 'oscars' AS award_name, o.year_ceremony AS award_year, o.category AS award_category,
       o.winner AS award_winner, o.film, o.name AS person_name, max(f.tconst) AS tconst, max(c.nconst) AS nconst
FROM oscars o
JOIN films f ON f.title_key = lower(o.film) AND f.film_year = o.year_film
LEFT JOIN credits c ON c.tconst = f.tconst AND c.name_key = lower(o.name)
GROUP BY o.year_ceremony, o.category, o.winner, o.film, o.name
"""

AWARD_GOLDEN_GLOBE_SQL = f"""
WITH films AS ({_FILM_KEYS_SQL}),
people AS (SELECT lower(primaryName) AS name_key, max(nconst) AS nconst FROM name_basics GROUP BY 1)
SELECT 'golden_globe' AS award_name, g.year_award AS award_year, g.category AS award_category,
       g.win AS award_winner, g.film, g.nominee AS person_name, max(f.tconst) AS tconst, max(p.nconst) AS nconst
FROM golden_globe g
JOIN films f ON f.title_key = lower(g.film) AND f.film_year = g.year_film
JOIN people p ON p.name_key = lower(g.nominee)
WHERE g.category NOT LIKE '%Television%' AND g.category NOT LIKE '%Series%' AND g.film IS NOT NULL
GROUP BY g.year_award, g.category, g.win, g.film, g.nominee
"""

AWARD_SQL = f"SELECT * FROM ({AWARD_OSCARS_SQL}) UNION ALL SELECT * FROM ({AWARD_GOLDEN_GLOBE_SQL})"

OSCAR_FILM_FALLBACK_SQL = f"""
WITH films AS (SELECT title_key, film_year, max(tconst) AS tconst FROM ({_FILM_KEYS_SQL}) GROUP BY 1, 2)
SELECT o.year_film, o.category, o.name, o.film, o.winner,
       CASE WHEN f1.tconst IS NOT NULL THEN o.year_film WHEN f0.tconst IS NOT NULL THEN o.year_film - 1 END
         AS matched_year,
       coalesce(f1.tconst, f0.tconst) AS tconst
FROM oscars o
LEFT JOIN films f1 ON f1.title_key = lower(o.film) AND f1.film_year = o.year_film
LEFT JOIN films f0 ON f0.title_key = lower(o.film) AND f0.film_year = o.year_film - 1
"""

AWARD_MATCH_SUMMARY_SQL = f"""
WITH films AS ({_FILM_KEYS_SQL}),
credits AS (SELECT DISTINCT tconst, lower(person_primary_name) AS name_key FROM ({mv.MOVIE_PERSON_SQL})),
people AS (SELECT DISTINCT lower(primaryName) AS name_key FROM name_basics),
noms AS (
  SELECT DISTINCT 'oscars' AS source, year_ceremony AS year, category, name, film, year_film AS film_year,
         winner AS won FROM oscars
  UNION
  SELECT DISTINCT 'golden_globe', year_award, category, nominee, film, year_film, win FROM golden_globe
),
flags AS (
  SELECT n.*,
    EXISTS (SELECT 1 FROM films f WHERE f.title_key = lower(n.film) AND f.film_year = n.film_year) AS fm,
    EXISTS (SELECT 1 FROM people p WHERE p.name_key = lower(n.name)) AS nk,
    EXISTS (SELECT 1 FROM films f JOIN credits c ON c.tconst = f.tconst
            WHERE f.title_key = lower(n.film) AND f.film_year = n.film_year AND c.name_key = lower(n.name)) AS cr
  FROM noms n
)
SELECT source, year, COUNT(*) AS nominations, COUNT(*) FILTER (WHERE fm) AS film_matched,
       COUNT(*) FILTER (WHERE fm AND nk) AS name_known, COUNT(*) FILTER (WHERE cr) AS credited
FROM flags GROUP BY source, year
"""

AWARD_LEADERS_SQL = f"""
WITH award AS ({AWARD_SQL}),
per AS (SELECT nconst, COUNT(*) FILTER (WHERE award_winner) AS wins, COUNT(*) AS nominations
        FROM award WHERE nconst IS NOT NULL GROUP BY nconst)
SELECT CAST(row_number() OVER (ORDER BY wins DESC, nominations DESC, p.nconst) AS INTEGER) AS rank,
       p.nconst, n.primaryName AS primary_name, wins, nominations
FROM per p LEFT JOIN name_basics n ON n.nconst = p.nconst
ORDER BY wins DESC, nominations DESC, p.nconst LIMIT 20
"""

GENRES_BY_OSCAR_WINS_SQL = f"""
WITH a AS ({AWARD_OSCARS_SQL}), genre AS ({mv.GENRE_SQL})
SELECT g.genre, COUNT(*) AS wins FROM a JOIN genre g ON g.tconst = a.tconst
WHERE a.award_winner AND a.tconst IS NOT NULL GROUP BY g.genre
"""

AWARD_SAG_SQL = f"""
SELECT 'saga' AS award_name, CAST(substr(s.year, 1, 4) AS BIGINT) AS award_year, s.category AS award_category,
       s.won AS award_winner, s.show AS film, s.full_name AS person_name, m.tconst, c.nconst
FROM sag s JOIN ({mv.MOVIE_SQL}) m ON lower(m.primary_title) = lower(s.show)
JOIN ({mv.MOVIE_PERSON_SQL}) c ON c.tconst = m.tconst AND lower(c.person_primary_name) = lower(s.full_name)
WHERE s.year IS NOT NULL AND NOT lower(s.category) LIKE '%television%' AND NOT lower(s.category) LIKE '%series%'
"""
