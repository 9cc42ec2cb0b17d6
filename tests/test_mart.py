import pytest
from oracle import duck
from encore.plans import mart


def test_unique_and_completeness_checks(spark, sf):
    rows = {r.table_name: r for r in mart.mart_unique_checks(spark, sf).collect()}
    con = duck(sf)
    from encore.plans.movies import MOVIE_SQL

    want = con.execute(
        f"SELECT COUNT(*) FROM (SELECT tconst FROM ({MOVIE_SQL}) GROUP BY tconst HAVING COUNT(*) > 1)"
    ).fetchall()[0][0]
    assert rows["movie"].observed == want and rows["movie"].passed == (want == 0)
    assert rows["person"].observed == 0 and rows["person"].passed
    check = mart.person_completeness_check(spark, sf).collect()[0]
    assert check.observed == check.expected and check.passed


def test_film_staging_rejects_bad_rows(spark, tmp_path):
    from encore.sources.staging import StagingError

    raw = tmp_path / "raw" / "links"
    raw.mkdir(parents=True)
    # Made-up rating-site links; the second row's id is deliberately not a number.
    (raw / "part.csv").write_text("movieId,imdbId,tmdbId\n1,42,7\nx,43,\n3,44,9\n")
    with pytest.raises(StagingError):
        mart.stage_film_sources(spark, str(tmp_path / "raw"), "reject_test", sources=("links",))
    report = mart.stage_film_sources(spark, str(tmp_path / "raw"), "reject_test", quarantine=True,
                                     sources=("links",)).collect()[0]
    assert (report.rows_read, report.rows_loaded, report.rows_rejected) == (3, 2, 1)
    staged = spark.table("reject_test.links").collect()
    assert sorted((r.movieId, r.tmdbId) for r in staged) == [(1, 7), (3, 9)]
