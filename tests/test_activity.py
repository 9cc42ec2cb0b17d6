import pytest
from oracle import assert_same_bag, duck
from pyspark.sql import functions as F

from encore.plans import activity as act
from encore.plans import listening as ls

CASES = [
    ("session_summary", act.session_summary_report, act.SESSION_SUMMARY_SQL),
    ("top_songs_per_month", act.top_songs_per_month_report, act.TOP_SONGS_PER_MONTH_SQL),
    ("daily_active_users", act.daily_active_users_report, act.DAILY_ACTIVE_USERS_SQL),
    ("user_upgrades", act.user_upgrades_report, act.USER_UPGRADES_SQL),
    ("play_match_rate", act.play_match_rate_report, act.PLAY_MATCH_RATE_SQL),
    ("users_latest_state", act.users_latest_state_report, act.USERS_LATEST_STATE_SQL),
    ("plays_by_weekday_hour", act.plays_by_weekday_hour_report, act.PLAYS_BY_WEEKDAY_HOUR_SQL),
    ("artist_variants", act.artist_variants_report, act.ARTIST_VARIANTS_SQL),
    ("weekly_retention", act.weekly_retention_report, act.WEEKLY_RETENTION_SQL),
]


@pytest.mark.parametrize("root", ["sf", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, request, root, name, run, sql):
    folder = request.getfixturevalue(root)
    assert_same_bag(run(spark, folder), duck(folder), sql)


def test_artist_play_counts_and_duplicate_keys(spark, sf):
    con = duck(sf)
    got = {r.artist_id: (r.plays, r.listeners) for r in act.artist_play_counts_report(spark, sf).collect()}
    want = {
        a: (p, n)
        for a, p, n in con.execute(
            f"SELECT artist_id, COUNT(*), COUNT(DISTINCT user_id) FROM ({ls.SONGPLAYS_WAREHOUSE_SQL}) GROUP BY 1"
        ).fetchall()
    }
    assert got == want
    dup = {r.playid: r.row_count for r in act.duplicate_play_keys_report(spark, sf).collect()}
    want = dict(
        con.execute(
            f"SELECT playid, COUNT(*) FROM ({ls.SONGPLAYS_HOURLY_SQL}) WHERE playid IS NOT NULL "
            "GROUP BY 1 HAVING COUNT(*) > 1"
        ).fetchall()
    )
    assert dup == want and dup


@pytest.mark.parametrize("root", ["sf", "odd"])
def test_approximate_counts_within_bounds(spark, request, root):
    folder = request.getfixturevalue(root)
    con = duck(folder)
    exact = dict(
        ((a,), n)
        for a, n in con.execute(
            "SELECT artist, COUNT(DISTINCT userId) FROM log_events WHERE page = 'NextSong' "
            "AND userId IS NOT NULL AND trim(userId) <> '' GROUP BY 1"
        ).fetchall()
    )
    got = {(r.artist,): r.listeners for r in act.approx_listeners_per_artist_report(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert (got[k] == n) if n < 100 else abs(got[k] - n) <= 0.05 * n
    exact = {
        (d, lv): n
        for d, lv, n in con.execute(
            "SELECT CAST(epoch_ms(ts) AS DATE), level, COUNT(DISTINCT userId) FROM log_events "
            "WHERE userId IS NOT NULL AND trim(userId) <> '' GROUP BY 1, 2"
        ).fetchall()
    }
    got = {(r.day, r.level): r.users for r in act.approx_daily_listeners_report(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert (got[k] == n) if n < 100 else abs(got[k] - n) <= 0.02 * n


def test_approx_median_is_a_central_rating(spark, sf):
    ratings = spark.read.parquet(f"{sf}/ml_ratings.parquet")
    med = act.approx_median_rating(ratings)
    checked = (
        ratings.join(med, "movieId")
        .groupBy("movieId", "ratings", "median_rating")
        .agg(
            F.count_if(F.col("rating").cast("double") <= F.col("median_rating")).alias("le"),
            F.count_if(F.col("rating").cast("double") >= F.col("median_rating")).alias("ge"),
            F.max(F.col("rating").cast("double") == F.col("median_rating")).alias("observed"),
            F.count(F.lit(1)).alias("n"),
        )
        .collect()
    )
    assert checked
    for r in checked:
        assert r.n == r.ratings and r.observed
        assert r.le >= 0.49 * r.n and r.ge >= 0.49 * r.n
