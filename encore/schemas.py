"""Declared layouts of the raw sources and of the staged and published tables.

Raw layouts are what the files hold (read with an explicit schema, never
inferred). Staging specs say which type each column converts to and how.
"""

from __future__ import annotations

from dataclasses import dataclass

# ---------------------------------------------------------------------------
# Raw listening sources (JSON records).

SONGS_RAW = (
    "num_songs BIGINT, artist_id STRING, artist_latitude DOUBLE, artist_longitude DOUBLE, "
    "artist_location STRING, artist_name STRING, song_id STRING, title STRING, duration DOUBLE, "
    "year BIGINT"
)

LOG_EVENTS_RAW = (
    "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession BIGINT, "
    "lastName STRING, length DOUBLE, level STRING, location STRING, method STRING, page STRING, "
    "registration DOUBLE, sessionId BIGINT, song STRING, status BIGINT, ts BIGINT, "
    "userAgent STRING, userId STRING"
)

# ---------------------------------------------------------------------------
# Raw film sources: tab-separated catalogue files, comma-separated rating-site
# and award files, newline-delimited crawled JSON records.

FILM_SOURCES: dict[str, tuple[str, str]] = {
    "name_basics": (
        "tsv",
        "nconst STRING, primaryName STRING, birthYear STRING, deathYear STRING, "
        "primaryProfession STRING, knownForTitles STRING",
    ),
    "title_basics": (
        "tsv",
        "tconst STRING, titleType STRING, primaryTitle STRING, originalTitle STRING, "
        "isAdult BOOLEAN, startYear STRING, endYear STRING, runtimeMinutes BIGINT, genres STRING",
    ),
    "title_ratings": ("tsv", "tconst STRING, averageRating DECIMAL(38,9), numVotes BIGINT"),
    "title_principals": (
        "tsv",
        "tconst STRING, ordering BIGINT, nconst STRING, category STRING, job STRING, characters STRING",
    ),
    "links": ("csv", "movieId BIGINT, imdbId BIGINT, tmdbId BIGINT"),
    "ml_movies": ("csv", "movieId BIGINT, title STRING, genres STRING"),
    "ml_ratings": ("csv", "userId BIGINT, movieId BIGINT, rating DECIMAL(38,9), timestamp BIGINT"),
    "oscars": (
        "csv",
        "year_film BIGINT, year_ceremony BIGINT, ceremony BIGINT, category STRING, name STRING, "
        "film STRING, winner BOOLEAN",
    ),
    "golden_globe": (
        "csv",
        "year_film BIGINT, year_award BIGINT, ceremony BIGINT, category STRING, nominee STRING, "
        "film STRING, win BOOLEAN",
    ),
    "tmdb": (
        "json",
        "adult BOOLEAN, backdrop_path STRING, "
        "belongs_to_collection STRUCT<id: BIGINT, name: STRING, poster_path: STRING, backdrop_path: STRING>, "
        "budget BIGINT, genres ARRAY<STRUCT<id: BIGINT, name: STRING>>, homepage STRING, id BIGINT, "
        "imdb_id STRING, original_language STRING, original_title STRING, overview STRING, "
        "popularity DECIMAL(38,9), poster_path STRING, "
        "production_companies ARRAY<STRUCT<id: BIGINT, logo_path: STRING, name: STRING, origin_country: STRING>>, "
        "production_countries ARRAY<STRUCT<iso_3166_1: STRING, name: STRING>>, release_date STRING, "
        "revenue BIGINT, runtime BIGINT, spoken_languages ARRAY<STRUCT<iso_639_1: STRING, name: STRING>>, "
        "status STRING, tagline STRING, title STRING, video BOOLEAN, vote_average DECIMAL(38,9), "
        "vote_count BIGINT",
    ),
}

# Film sources that a mart run stages only when their files are present.
OPTIONAL_FILM_SOURCES: dict[str, tuple[str, str]] = {
    "genome_tags": ("csv", "tagId BIGINT, tag STRING"),
    "genome_scores": ("csv", "movieId BIGINT, tagId BIGINT, relevance DOUBLE"),
    "sag": ("csv", "year STRING, category STRING, full_name STRING, show STRING, won BOOLEAN"),
    "title_crew": ("tsv", "tconst STRING, directors STRING, writers STRING"),
    "bafta": ("csv", "year BIGINT, category STRING, nominee STRING, workers STRING, winner BOOLEAN"),
}

GENOME_TAGS_RAW = ("tagId BIGINT, tag STRING")
GENOME_SCORES_RAW = ("movieId BIGINT, tagId BIGINT, relevance DOUBLE")

# ---------------------------------------------------------------------------
# Staging conversions.


@dataclass(frozen=True)
class Conversion:
    """How one raw column becomes a staged one.

    kind: ``copy`` (unchanged), ``int_text`` (digits to INT, blank to NULL),
    ``narrow`` (integer to a narrower integer type), ``cast`` (text to the
    target type), ``decimal`` (cut toward zero to ``DECIMAL(precision, scale)``)
    or ``must_be_null`` (a parser's corrupt-record column: not kept, and a
    value there rejects the row).
    """

    column: str
    kind: str = "copy"
    target: str = ""


def _copy(*names: str) -> list[Conversion]:
    return [Conversion(n) for n in names]


def events_staging(variant: str = "warehouse") -> list[Conversion]:
    """Event conversions: warehouse keeps decimals, hourly cuts them to whole units."""
    length = "decimal(16,8)" if variant == "warehouse" else "decimal(18,0)"
    registration = "decimal(16,1)" if variant == "warehouse" else "decimal(18,0)"
    return [
        *_copy("artist", "auth", "firstName", "gender"),
        Conversion("itemInSession", "narrow", "int"),
        Conversion("lastName"),
        Conversion("length", "decimal", length),
        *_copy("level", "location", "method", "page"),
        Conversion("registration", "decimal", registration),
        Conversion("sessionId", "narrow", "bigint"),
        Conversion("song"),
        Conversion("status", "narrow", "int"),
        Conversion("ts", "narrow", "bigint"),
        Conversion("userAgent"),
        Conversion("userId", "int_text", "int"),
    ]


def songs_staging(variant: str = "warehouse") -> list[Conversion]:
    """Song conversions: coordinates and duration narrowed per variant."""
    coord = "decimal(8,2)" if variant == "warehouse" else "decimal(18,0)"
    duration = "decimal(16,8)" if variant == "warehouse" else "decimal(18,0)"
    return [
        Conversion("num_songs", "narrow", "int"),
        Conversion("artist_id"),
        Conversion("artist_latitude", "decimal", coord),
        Conversion("artist_longitude", "decimal", coord),
        *_copy("artist_location", "artist_name", "song_id", "title"),
        Conversion("duration", "decimal", duration),
        Conversion("year", "narrow", "int"),
    ]
