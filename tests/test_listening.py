import pytest
from oracle import assert_same_bag, duck
from pyspark.sql import functions as F

from encore.plans import listening as ls

CASES = [
    ("songplays_warehouse", ls.songplays_warehouse_table, ls.SONGPLAYS_WAREHOUSE_SQL, "songplay_id"),
    ("songplays_lake", ls.songplays_lake_table, ls.SONGPLAYS_LAKE_SQL, "songplay_id"),
    ("songplays_hourly", ls.songplays_hourly_table, ls.SONGPLAYS_HOURLY_SQL, None),
    ("users_warehouse", ls.users_warehouse_table, ls.USERS_WAREHOUSE_SQL, None),
    ("users_lake", ls.users_lake_table, ls.USERS_LAKE_SQL, None),
    ("users_hourly", ls.users_hourly_table, ls.USERS_HOURLY_SQL, None),
    ("songs_dimension", ls.songs_dimension_table, ls.SONGS_DIMENSION_SQL, None),
    ("artists_dimension", ls.artists_dimension_table, ls.ARTISTS_DIMENSION_SQL, None),
    ("time_warehouse", ls.time_warehouse_table, ls.TIME_WAREHOUSE_SQL, None),
    ("time_lake", ls.time_lake_table, ls.TIME_LAKE_SQL, None),
    ("time_hourly", ls.time_hourly_table, ls.TIME_HOURLY_SQL, None),
]


@pytest.mark.parametrize("root", ["sf", "odd"])
@pytest.mark.parametrize("name,run,sql,surrogate", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, request, root, name, run, sql, surrogate):
    folder = request.getfixturevalue(root)
    df = run(spark, folder)
    if surrogate:
        assert df.select(surrogate).distinct().count() == df.count()
        df = df.drop(surrogate)
    assert_same_bag(df, duck(folder), sql)


def test_edge_cases(spark):
    # Made-up events for the test: two plays of one session 100 ms apart, one
    # logged-out play, one play of a song missing from the catalogue.
    events = spark.createDataFrame(
        [
            ("A", "S", 152.1, "NextSong", 38, 1541105830796, "10", "free"),
            ("A", "S", 152.1, "NextSong", 38, 1541105830896, "10", "paid"),
            ("A", "S", 152.1, "NextSong", 39, 1541105830796, "", "free"),
            ("B", "T", 10.0, "NextSong", 40, 1541105830796, "11", "free"),
        ],
        "artist string, song string, length double, page string, sessionId long, ts long, userId string, level string",
    ).withColumns({"firstName": F.lit("F"), "lastName": F.lit("L"), "gender": F.lit("M"),
                    "location": F.lit("X"), "userAgent": F.lit("UA")})
    songs = spark.createDataFrame(
        [("s1", "S", "a1", "A", 152.9), ("s2", "S", "a1", "A", 153.0)],
        "song_id string, title string, artist_id string, artist_name string, duration double",
    )
    hourly = ls.songplays_hourly(events, songs).collect()
    assert len(hourly) == 4
    assert {r.songid for r in hourly if r.sessionid == 38} == {"s1"}
    assert [r.songid for r in hourly if r.sessionid == 40] == [None]
    first = [r for r in hourly if r.sessionid == 38][0]
    assert first.playid == "87f90d1c720fc951da3ad45570d70cf9"
    warehouse = ls.songplays_warehouse(events, songs)
    assert warehouse.count() == 6  # three matched plays, two songs each
    assert ls.time_warehouse(warehouse).count() == 1
    assert ls.time_hourly(ls.songplays_hourly(events, songs)).count() == 4
    users = ls.users_warehouse(events).collect()
    assert sorted((r.user_id, r.level) for r in users) == [(10, "free"), (10, "paid"), (11, "free")]
    assert ls.users_hourly(events).filter("userid IS NULL").count() == 1
    parts = ls.time_lake(events.limit(1)).collect()[0]
    assert (parts.weekday, parts.week, parts.hour) == ("Thursday", 44, 20)
