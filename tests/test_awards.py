import pytest
from oracle import assert_same_bag, duck

from encore.plans import awards as aw
from encore.plans import movies as mv

CASES = [
    ("award_oscars", aw.award_oscars_table, aw.AWARD_OSCARS_SQL),
    ("award_golden_globe", aw.award_golden_globe_table, aw.AWARD_GOLDEN_GLOBE_SQL),
    ("award", aw.award_table, aw.AWARD_SQL),
    ("oscar_film_fallback", aw.oscar_film_fallback_table, aw.OSCAR_FILM_FALLBACK_SQL),
    ("award_match_summary", aw.award_match_summary_table, aw.AWARD_MATCH_SUMMARY_SQL),
    ("award_leaders", aw.award_leaders_table, aw.AWARD_LEADERS_SQL),
    ("genres_by_oscar_wins", aw.genres_by_oscar_wins_table, aw.GENRES_BY_OSCAR_WINS_SQL),
]


@pytest.mark.parametrize("root", ["sf", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, request, root, name, run, sql):
    folder = request.getfixturevalue(root)
    assert_same_bag(run(spark, folder), duck(folder), sql)


def _mart(spark):
    # Made-up catalogue for the test: two namesakes, only the lower id credited.
    titles = spark.createDataFrame(
        [("tt0000001", "movie", "Night Train", "Night Train", False, "1999", None, 90, "Drama"),
         ("tt0000002", "movie", "Night Train", "Night Train", False, "2010", None, 95, "Drama")],
        "tconst string, titleType string, primaryTitle string, originalTitle string, isAdult boolean, "
        "startYear string, endYear string, runtimeMinutes long, genres string",
    )
    tmdb = spark.createDataFrame([], "imdb_id string, budget long, homepage string, original_language string, "
                                 "overview string, popularity decimal(38,9), poster_path string, release_date string, "
                                 "revenue long, status string, tagline string")
    names = spark.createDataFrame(
        [("nm0000001", "Ana Ruiz", None, None, None, None), ("nm0000009", "ana ruiz", None, None, None, None)],
        "nconst string, primaryName string, birthYear string, deathYear string, primaryProfession string, "
        "knownForTitles string",
    )
    credits = spark.createDataFrame(
        [("tt0000001", 1, "nm0000001", "actress", None, None), ("tt0000001", 2, "nm0000001", "writer", None, None)],
        "tconst string, ordering long, nconst string, category string, job string, characters string",
    )
    movie = mv.build_movie(titles, tmdb)
    person = mv.build_person(names)
    return movie, person, mv.build_movie_person(credits, movie, person)


def test_namesakes_and_unknown_names(spark):
    movie, person, movie_person = _mart(spark)
    oscars = spark.createDataFrame(
        [(1999, 2000, 72, "ACTRESS", "ANA RUIZ", "NIGHT TRAIN", True),
         (1999, 2000, 72, "ACTRESS", "Nobody Known", "Night Train", False)],
        "year_film long, year_ceremony long, ceremony long, category string, name string, film string, winner boolean",
    )
    rows = {r.person_name: r for r in aw.award_oscars(oscars, movie, movie_person).collect()}
    assert rows["ANA RUIZ"].nconst == "nm0000001" and rows["ANA RUIZ"].tconst == "tt0000001"
    assert rows["Nobody Known"].nconst is None
    globes = spark.createDataFrame(
        [(1999, 2000, 57, "Best Actress", "Ana Ruiz", "Night Train", True),
         (1999, 2000, 57, "Best Television Actress", "Ana Ruiz", "Night Train", True),
         (1999, 2000, 57, "BEST TELEVISION SERIES", "Ana Ruiz", "Night Train", False),
         (1999, 2000, 57, "Best Actress", "Nobody Known", "Night Train", False)],
        "year_film long, year_award long, ceremony long, category string, nominee string, film string, win boolean",
    )
    gg = aw.award_golden_globe(globes, movie, person).collect()
    assert sorted((r.award_category, r.nconst) for r in gg) == [
        ("BEST TELEVISION SERIES", "nm0000009"), ("Best Actress", "nm0000009")]
    sag = spark.createDataFrame(
        [("2000 (6th)", "Female Actor", "ana ruiz", "night train", True),
         ("2000", "Female Actor in a TELEVISION Movie", "Ana Ruiz", "Night Train", True),
         (None, "Female Actor", "Ana Ruiz", "Night Train", True)],
        "year string, category string, full_name string, show string, won boolean",
    )
    rows = aw.award_sag(sag, movie, movie_person).collect()
    assert len(rows) == 2 and {r.award_year for r in rows} == {2000}


def test_bafta_layouts_and_year_fallback(spark):
    movie, person, movie_person = _mart(spark)
    bafta = spark.createDataFrame(
        [(2000, "Film", "Night Train", "Ana Ruiz, Bo Li", True),   # film named, first worker known
         (2011, "Actress", "Ana Ruiz", "Night Train", False),     # person named, film in workers, year before
         (2010, "Film", "Night Train", None, False),              # film only
         (2010, "Film", "Day Train", None, False)],                # unknown film
        "year long, category string, nominee string, workers string, winner boolean",
    )
    rows = sorted(aw.award_bafta(bafta, movie, person, movie_person).collect(), key=lambda r: r.award_year)
    got = {(r.award_year, r.film, r.tconst, r.nconst) for r in rows}
    assert (2000, "Night Train", "tt0000001", None) in got
    assert (2010, "Night Train", "tt0000002", None) in got
    # the person layout resolves the film in the year before the award
    assert (2011, "Night Train", "tt0000002", None) not in got
    assert all(r.award_name == "bafta" for r in rows)
    assert not any(r.film == "Day Train" for r in rows)
