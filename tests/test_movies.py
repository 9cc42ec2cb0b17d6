import pytest
from oracle import assert_same_bag, duck

from encore.plans import insights, movies

CASES = [
    ("movie", movies.movie, movies.MOVIE_SQL),
    ("person", movies.person, movies.PERSON_SQL),
    ("movie_person", movies.movie_person, movies.MOVIE_PERSON_SQL),
    ("genre", movies.genre, movies.GENRE_SQL),
    ("genre_padded", movies.genre_padded, movies.GENRE_PADDED_SQL),
    ("genre_tmdb", movies.genre_tmdb, movies.GENRE_TMDB_SQL),
    ("rating", movies.rating, movies.RATING_SQL),
    ("production_company", movies.production_company, movies.PRODUCTION_COMPANY_SQL),
    ("tmdb_duplicate_ids", movies.tmdb_duplicates, movies.TMDB_DUPLICATE_IDS_SQL),
    ("tmdb_merged_records", movies.tmdb_merged, movies.TMDB_MERGED_RECORDS_SQL),
    ("orphan_credits", movies.credits_without_catalogue, movies.ORPHAN_CREDITS_SQL),
    ("remake_titles", movies.remakes, movies.REMAKE_TITLES_SQL),
    ("movie_wide", movies.movie_wide, movies.MOVIE_WIDE_SQL),
    ("movielens_title_match", movies.rating_site_links_check, movies.MOVIELENS_TITLE_MATCH_SQL),
    ("movies_per_year", insights.movies_per_year_report, insights.MOVIES_PER_YEAR_SQL),
    ("top_profit", insights.top_profit_report, insights.TOP_PROFIT_SQL),
    ("genres_of_top_profit", insights.genres_of_top_profit_report, insights.GENRES_OF_TOP_PROFIT_SQL),
    ("latest_birth_years", insights.latest_birth_years, insights.LATEST_BIRTH_YEARS_SQL),
    ("genre_trend", insights.genre_trend_report, insights.GENRE_TREND_SQL),
    ("best_rated_genres", insights.best_rated_genres_report, insights.BEST_RATED_GENRES_SQL),
    ("most_credited_persons", insights.most_credited_persons_report, insights.MOST_CREDITED_PERSONS_SQL),
    ("top_rated_per_genre", insights.top_rated_per_genre_report, insights.TOP_RATED_PER_GENRE_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, sf, name, run, sql):
    assert_same_bag(run(spark, sf), duck(sf), sql)


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd, name, run, sql):
    assert_same_bag(run(spark, odd), duck(odd), sql)


def test_remake_counts_skip_missing_film_keys(spark):
    # Made-up titles: a NULL film key adds a year but is not a version.
    cols = "tconst string, titleType string, primaryTitle string, isAdult boolean, startYear string"
    rows = [
        ("tt1", "movie", "Heat", False, "1986"),
        ("tt2", "movie", "heat", False, "1995"),
        ("tt2", "movie", "Heat", False, "1995"),
        (None, "short", "Heat", False, "2001"),
        ("tt3", "movie", "Solo", False, "2000"),
        (None, "movie", "Solo", False, "2004"),
        ("tt4", "tvSeries", "Heat", False, "2010"),
        ("tt5", "movie", "Heat", None, "2012"),
    ]
    got = {tuple(r) for r in movies.remake_titles(spark.createDataFrame(rows, cols)).collect()}
    assert got == {("heat", 2, 1986, 2001), ("solo", 1, 2000, 2004)}
