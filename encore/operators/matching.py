"""Matching award nominations to mart films and persons by text.

Names and titles match case-insensitively (JVM Unicode lower-casing, no
trimming or accent folding). Every helper reduces its side to distinct keys
first, so a match can only fan out over genuinely different films or people,
and joins stay equi-joins on (lower-cased text, year) that Spark can hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_key(c: Column | str) -> Column:
    """Case-insensitive match key of a title or a name."""
    return F.lower(F.col(c) if isinstance(c, str) else c)


def film_keys(movie: DataFrame) -> DataFrame:
    """Distinct (tconst, title_key, film_year) of mart films with a usable year."""
    return (
        movie.select(
            "tconst",
            text_key("primary_title").alias("title_key"),
            F.col("start_year").try_cast("int").alias("film_year"),
        )
        .filter(F.col("title_key").isNotNull() & F.col("film_year").isNotNull())
        .distinct()
    )


def film_by_title_year(movie: DataFrame) -> DataFrame:
    """One row per (title_key, film_year) with the greatest matching tconst."""
    return film_keys(movie).groupBy("title_key", "film_year").agg(F.max("tconst").alias("tconst"))


def credit_keys(movie_person: DataFrame) -> DataFrame:
    """Distinct (tconst, name_key, nconst) of mart credits."""
    return movie_person.select(
        "tconst", text_key("person_primary_name").alias("name_key"), "nconst"
    ).distinct()


def person_by_name(person: DataFrame) -> DataFrame:
    """One row per lower-cased name with the greatest nconst of that name.

    Reducing namesakes first keeps a common name from multiplying nominations.
    """
    return (
        person.select(text_key("primary_name").alias("name_key"), "nconst")
        .filter(F.col("name_key").isNotNull())
        .groupBy("name_key")
        .agg(F.max("nconst").alias("nconst"))
    )


def year_fallback(
    rows: DataFrame, title: Column, year: Column, films: DataFrame, prefix: str = "match"
) -> DataFrame:
    """Resolve a title in ``year``, else in ``year - 1``; adds ``<prefix>_year`` and ``<prefix>_tconst``.

    ``films`` is ``film_by_title_year``: unique per (title_key, film_year), so
    each input row yields exactly one output row.
    """
    same = films.select(
        F.col("title_key").alias("__k1"), F.col("film_year").alias("__y1"), F.col("tconst").alias("__t1")
    )
    before = films.select(
        F.col("title_key").alias("__k0"), F.col("film_year").alias("__y0"), F.col("tconst").alias("__t0")
    )
    staged = rows.withColumn("__key", text_key(title)).withColumn("__year", year.cast("int"))
    joined = staged.join(
        same, (F.col("__key") == F.col("__k1")) & (F.col("__year") == F.col("__y1")), "left"
    ).join(before, (F.col("__key") == F.col("__k0")) & (F.col("__year") - 1 == F.col("__y0")), "left")
    matched_year = (
        F.when(F.col("__t1").isNotNull(), F.col("__year"))
        .when(F.col("__t0").isNotNull(), F.col("__year") - 1)
    )
    return joined.withColumn(f"{prefix}_year", matched_year.cast("bigint")).withColumn(
        f"{prefix}_tconst", F.coalesce("__t1", "__t0")
    ).drop("__key", "__year", "__k1", "__y1", "__t1", "__k0", "__y0", "__t0")


def similar_texts(rows: DataFrame, text: str, others: DataFrame, other: str, on: str, edits: int) -> DataFrame:
    """Pairs of ``rows`` and ``others``, equal in ``on``, whose texts are at most ``edits`` characters apart, with their ``edits``.

    If ``edits`` changes turn one text into another, then of ``edits + 1``
    pieces of the other text at least one is left whole in the first, near its
    place. So texts are joined on length and piece, and only such pairs are
    measured. ``others``, the larger side, has ``edits + 1`` rows a text.
    """
    pieces, row_columns, other_columns = edits + 1, [F.col(c) for c in rows.columns], [F.col(c) for c in others.columns if c != on]

    def start(piece: Column, length: Column) -> Column:
        return F.floor(piece * length / pieces).cast("int")

    size, number = F.length(other), F.explode(F.sequence(F.lit(0), F.lit(edits)))
    cut = others.withColumn("__piece", number).withColumn("__length", size)
    first, end = start(F.col("__piece"), size), start(F.col("__piece") + 1, size)
    cut = cut.withColumn("__text", F.substring(other, first + 1, end - first))

    lengths = F.explode(F.sequence(F.length(text) - edits, F.length(text) + edits))
    shifts = F.explode(F.sequence(F.lit(-edits), F.lit(edits)))
    spread = rows.withColumn("__piece", number).withColumn("__length", lengths).withColumn("__shift", shifts)
    first, end = start(F.col("__piece"), F.col("__length")), start(F.col("__piece") + 1, F.col("__length"))
    place = first + F.col("__shift")
    inside = (F.col("__length") >= 0) & (place >= 0) & (place + end - first <= F.length(text))
    spread = spread.filter(inside).withColumn("__text", F.substring(text, place + 1, end - first)).drop("__shift").distinct()

    # Spark takes ``spread`` for as small as ``rows`` and would send it whole to every executor.
    joined = spread.hint("merge").join(cut, [on, "__piece", "__length", "__text"])
    apart = F.levenshtein(F.col(text), F.col(other), edits)
    return joined.select(*row_columns, *other_columns, apart.alias("edits")).filter("edits >= 0").distinct()
