"""The movie mart job: stage every film source, build eight tables, check them.

Dependencies run as ordinary calls in data order: staging, then movie and
person, then the tables that read them, then awards from their parts, then
the checks. Each table is materialised once and later steps read it back, so
no step recomputes another's plan.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.keys import id_to_number
from encore.operators.quality import DataQualityError, enforce, reference_report, row_count_checks, unique_check, value_check
from encore.plans import awards as aw
from encore.plans import movies as mv
from encore.schemas import FILM_SOURCES, GENOME_SCORES_RAW, GENOME_TAGS_RAW, OPTIONAL_FILM_SOURCES, Conversion
from encore.session import path_exists
from encore.sources.readers import CORRUPT_RECORD, ddl_columns, read_csv_typed, read_json_nested, read_tsv
from encore.sources.sinks import materialize, rebuild_from_parts
from encore.sources.staging import Staged, stage_table
from encore.sources.tables import RawTables

ALL_FILM_SOURCES = {**FILM_SOURCES, **OPTIONAL_FILM_SOURCES}

MART_TABLES = ("movie", "person", "movie_person", "genre", "rating", "tag", "production_company", "award")
NON_EMPTY_CHECKED = ("movie", "person", "movie_person", "genre", "tag", "rating")


def film_source_spec(fmt: str, schema: str) -> list[Conversion]:
    """Conversions from the text read of a source to its declared types."""
    if fmt == "json":
        return [Conversion(n) for n, _ in ddl_columns(schema)] + [Conversion(CORRUPT_RECORD, "must_be_null")]
    return [Conversion(n) if t.upper() == "STRING" else Conversion(n, "cast", t.lower()) for n, t in ddl_columns(schema)]


def read_film_source(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """A film source's files read with its declared layout (text columns for delimited files)."""
    fmt, schema = ALL_FILM_SOURCES[name]
    path = f"{raw_dir.rstrip('/')}/{name}"
    if fmt == "tsv":
        return read_tsv(spark, path, schema)
    if fmt == "csv":
        return read_csv_typed(spark, path, schema)
    return read_json_nested(spark, path, schema)


def stage_film_sources(
    spark: SparkSession, raw_dir: str, database: str, quarantine: bool = False, sources=tuple(FILM_SOURCES)
) -> DataFrame:
    """Stage each source into ``<database>.<source>``, replacing it; report what was loaded.

    Rejected rows, with column and reason, go to a quarantine folder below
    the warehouse. Without ``quarantine`` the first source with rejects
    fails the run. Optional sources are staged when their folder exists.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    counts: list[Staged] = []
    present = [n for n in OPTIONAL_FILM_SOURCES if path_exists(spark, f"{raw_dir.rstrip('/')}/{n}")]
    for name in [*sources, *present]:
        fmt, schema = ALL_FILM_SOURCES[name]
        table = f"{database}.{name}"
        counts.append(
            stage_table(
                read_film_source(spark, raw_dir, name),
                film_source_spec(fmt, schema),
                table,
                name,
                quarantine=quarantine,
                compact=True,
            )
        )
    rows = [(c.source, c.rows_read, c.rows_loaded, c.rows_rejected) for c in counts]
    return spark.createDataFrame(rows, "source string, rows_read bigint, rows_loaded bigint, rows_rejected bigint")


def staged_source(spark: SparkSession, root: str, name: str, database: str = "film_staging") -> DataFrame:
    """One film source of a folder of raw tables, staged with its declared columns; rows that do not convert fail the run."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    table = f"{database}.{name}"
    spec = [Conversion(n, "cast", t.lower()) for n, t in ddl_columns(ALL_FILM_SOURCES[name][1])]
    stage_table(RawTables(spark, root).read(name), spec, table, name)
    return spark.table(table)


def guild_awards(spark: SparkSession, root: str) -> DataFrame:
    """Screen Actors Guild nominations from their own source, matched to credits on mart films."""
    z = RawTables(spark, root)
    films = mv.film_rows(z.read("title_basics"), z.read("tmdb"))
    credits = mv.build_movie_person(z.read("title_principals"), films, mv.build_person(z.read("name_basics")))
    return aw.award_sag(staged_source(spark, root, "sag"), films, credits)


def movie_crew(spark: SparkSession, root: str) -> DataFrame:
    """Directors and writers of mart films, from the catalogue's crew source."""
    z = RawTables(spark, root)
    return mv.build_movie_crew(staged_source(spark, root, "title_crew"), mv.film_titles(z.read("title_basics")), mv.build_person(z.read("name_basics")))


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def build_mart(spark: SparkSession, sources: Mapping[str, DataFrame], database: str, with_bafta: bool = False) -> None:
    """Build and replace the eight mart tables in ``database`` from staged sources.

    Optional inputs (genome tag scores, Screen Actors Guild and British
    academy nominations) contribute only when present in ``sources``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def t(name: str) -> str:
        return f"{database}.{name}"

    movie = materialize(mv.build_movie(sources["title_basics"], sources["tmdb"]), t("movie"))
    person = materialize(mv.build_person(sources["name_basics"]), t("person"))
    movie_person = materialize(mv.build_movie_person(sources["title_principals"], movie, person), t("movie_person"))
    materialize(mv.build_genre(sources["title_basics"], sources["ml_movies"], sources["links"], movie), t("genre"))
    materialize(
        mv.build_rating(movie, sources["title_ratings"], sources["tmdb"], sources["ml_ratings"], sources["links"]),
        t("rating"),
    )
    scores = sources["genome_scores"] if "genome_scores" in sources else _empty(spark, GENOME_SCORES_RAW)
    tags = sources["genome_tags"] if "genome_tags" in sources else _empty(spark, GENOME_TAGS_RAW)
    materialize(mv.build_tag(scores, tags, sources["links"], movie), t("tag"))
    materialize(mv.build_production_company(sources["tmdb"], movie), t("production_company"))
    parts = [
        aw.award_oscars(sources["oscars"], movie, movie_person),
        aw.award_golden_globe(sources["golden_globe"], movie, person),
    ]
    if "sag" in sources:
        parts.append(aw.award_sag(sources["sag"], movie, movie_person))
    if with_bafta and "bafta" in sources:
        parts.append(aw.award_bafta(sources["bafta"], movie, person, movie_person))
    rebuild_from_parts([p.select(*aw.AWARD_COLUMNS) for p in parts], t("award"))


def mart_checks(spark: SparkSession, database: str) -> DataFrame:
    """The mart's checks: six tables non-empty; movie and person keys unique."""
    tables = {n: spark.table(f"{database}.{n}") for n in NON_EMPTY_CHECKED}
    return row_count_checks(tables).unionByName(unique_check(tables["movie"], "movie", ["tconst"])).unionByName(
        unique_check(tables["person"], "person", ["nconst"])
    )


def run_movie_mart(spark: SparkSession, raw_dir: str, database: str, quarantine: bool = False,
                   with_bafta: bool = False) -> DataFrame:
    """Stage, build, check. The report is stored as ``<database>.checks`` before a failure is raised."""
    staging = f"{database}_staging"
    stage_film_sources(spark, raw_dir, staging, quarantine=quarantine)
    sources = {n: spark.table(f"{staging}.{n}") for n in FILM_SOURCES}
    for optional in OPTIONAL_FILM_SOURCES:
        if path_exists(spark, f"{raw_dir.rstrip('/')}/{optional}"):
            sources[optional] = spark.table(f"{staging}.{optional}")
    build_mart(spark, sources, database, with_bafta)
    report = materialize(mart_checks(spark, database), f"{database}.checks")
    return enforce(report)


def movie_mart_report(spark: SparkSession, raw_dir: str, database: str = "movie_mart") -> DataFrame:
    """Run the mart job; whether or not a check failed, return the stored check report."""
    try:
        run_movie_mart(spark, raw_dir, database)
    except DataQualityError:
        pass
    return spark.table(f"{database}.checks")


# ---------------------------------------------------------------------------
# Stand-alone checks over a folder of raw tables.


def mart_unique_checks(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys in movie (tconst), person (nconst) and rating (tconst)."""
    z = RawTables(spark, root)
    movie = mv.build_movie(z.read("title_basics"), z.read("tmdb"))
    person = mv.build_person(z.read("name_basics"))
    rating = mv.build_rating(movie, z.read("title_ratings"), z.read("tmdb"), z.read("ml_ratings"), z.read("links"))
    parts = [
        unique_check(movie, "movie", ["tconst"]).withColumn("key_columns", F.lit("tconst")),
        unique_check(person, "person", ["nconst"]).withColumn("key_columns", F.lit("nconst")),
        unique_check(rating, "rating", ["tconst"]).withColumn("key_columns", F.lit("tconst")),
    ]
    result = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return result.select("table_name", "key_columns", "observed", "passed")


def person_completeness(stored_person: DataFrame, names: DataFrame) -> DataFrame:
    """Rows of the stored person table against rows of the catalogue."""
    return value_check(stored_person.agg(F.count(F.lit(1))), names.agg(F.count(F.lit(1))), "person_keeps_every_catalogued_person")


def person_completeness_check(spark: SparkSession, root: str, fail: bool = True, database: str = "film_mart_check") -> DataFrame:
    """Store the person table and compare it with the catalogue; a mismatch stops the run once the row exists."""
    names = RawTables(spark, root).read("name_basics")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    report = person_completeness(materialize(mv.build_person(names), f"{database}.person"), names)
    return enforce(report) if fail else report


#: Which column of a film source points at which key of another.
REFERENCES = (
    ("title_principals", "tconst", "title_basics", "tconst"),
    ("title_ratings", "tconst", "title_basics", "tconst"),
    ("title_crew", "tconst", "title_basics", "tconst"),
    ("tmdb", "imdb_id", "title_basics", "tconst"),
    ("links", "imdbId", "title_basics", "tconst"),
    ("title_principals", "nconst", "name_basics", "nconst"),
    ("links", "tmdbId", "tmdb", "id"),
    ("ml_movies", "movieId", "links", "movieId"),
    ("ml_ratings", "movieId", "links", "movieId"),
    ("genome_scores", "movieId", "links", "movieId"),
    ("genome_scores", "tagId", "genome_tags", "tagId"),
)


def source_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the film sources that point at nothing, per reference; to be read before the mart is built."""
    z, reports = RawTables(spark, root), []
    for source, column, target, key in REFERENCES:
        # The rating site's links hold the number of a title key.
        held = id_to_number(key) if (source, column) == ("links", "imdbId") else key
        names = [F.lit(f"{source}.{column}").alias("source"), F.lit(f"{target}.{key}").alias("target")]
        reports.append(reference_report(z.read(source), column, z.read(target), held).select(*names, "*"))
    return reduce(DataFrame.unionByName, reports)
