import glob

import pytest
from oracle import assert_same_bag, bag, duck
from pyspark.sql import functions as F

from encore.plans import listening as ls
from encore.plans.hourly import hourly_tables
from encore.streaming import events as ev
from encore.streaming import refresh


@pytest.fixture(scope="module")
def arrivals(spark, sf, tmp_path_factory):
    """The event table cut into ordered files, delivered in two arrivals."""
    staged = str(tmp_path_factory.mktemp("chunks") / "files")
    (spark.read.parquet(f"{sf}/log_events.parquet").withColumn("__arrival", F.monotonically_increasing_id())
     .repartitionByRange(6, "__arrival").sortWithinPartitions("__arrival").drop("__arrival")
     .write.parquet(staged))
    files = sorted(glob.glob(f"{staged}/part-*.parquet"))
    return files[:3], files[3:]


def _deliver(spark, files, inbox):
    spark.read.parquet(*files).write.mode("append").parquet(inbox)


def _two_runs(spark, arrivals, tmp_path, start):
    inbox = str(tmp_path / "inbox")
    first, second = arrivals
    _deliver(spark, first, inbox)
    start(inbox)
    _deliver(spark, second, inbox)
    start(inbox)


def test_incremental_refresh_equals_batch(spark, sf, arrivals, tmp_path):
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    songs = spark.read.parquet(f"{sf}/songs.parquet")
    _two_runs(spark, arrivals, tmp_path,
              lambda inbox: refresh.run_incremental_refresh(spark, inbox, songs, target, ckpt, fmt="parquet"))
    con = duck(sf)
    plays = refresh.refreshed_table(spark, target, "songplays")
    assert_same_bag(plays, con, ls.SONGPLAYS_HOURLY_SQL)
    users = refresh.refreshed_table(spark, target, "users")
    assert users.count() == users.distinct().count()
    assert set(bag(users.collect())) == set(bag(con.execute(ls.USERS_HOURLY_SQL).fetchall()))
    assert_same_bag(refresh.refreshed_table(spark, target, "time"), con, ls.TIME_HOURLY_SQL)
    # a rerun with no new files changes nothing
    refresh.run_incremental_refresh(spark, str(tmp_path / "inbox"), songs, target, ckpt, fmt="parquet")
    assert refresh.refreshed_table(spark, target, "songplays").count() == plays.count()


def test_replayed_batch_overwrites_itself(spark, sf, tmp_path):
    songs = spark.read.parquet(f"{sf}/songs.parquet")
    batch = spark.read.parquet(f"{sf}/log_events.parquet").limit(500)
    target = str(tmp_path / "t")
    refresh.refresh_batch(spark, batch, 0, songs, target)
    refresh.refresh_batch(spark, batch, 0, songs, target)
    assert refresh.refreshed_table(spark, target, "songplays").count() == ls.songplays_hourly(batch, songs).count()
    refresh.refresh_batch(spark, batch, 1, songs, target)
    assert refresh.refreshed_table(spark, target, "songplays").count() == 2 * ls.songplays_hourly(batch, songs).count()


def test_small_batches_merge_between_restarts(spark, sf, arrivals, tmp_path):
    target, inbox, songs = str(tmp_path / "t"), str(tmp_path / "inbox"), spark.read.parquet(f"{sf}/songs.parquet")

    def catch_up():
        refresh.run_incremental_refresh(spark, inbox, songs, target, str(tmp_path / "ckpt"), fmt="parquet", files_per_batch=1)
        refresh.merge_batches(spark, target)

    for files in arrivals:
        _deliver(spark, files, inbox)
        catch_up()
    catch_up()
    con = duck(sf)
    for name, sql in (("songplays", ls.SONGPLAYS_HOURLY_SQL), ("time", ls.TIME_HOURLY_SQL), ("users", ls.USERS_HOURLY_SQL)):
        assert_same_bag(refresh.refreshed_table(spark, target, name), con, sql)
        [files] = hourly_tables(spark, target)[name].files(lambda _: F.lit("all")).collect()
        assert files.files == 1


def test_hourly_counts_stream(spark, sf, arrivals, tmp_path):
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _two_runs(spark, arrivals, tmp_path,
              lambda inbox: ev.run_hourly_play_counts(spark, inbox, target, ckpt, fmt="parquet"))
    assert_same_bag(spark.read.parquet(target), duck(sf), """
        SELECT time_bucket(INTERVAL 1 HOUR, epoch_ms(ts)) AS window_start, COUNT(*) AS plays,
               COUNT(*) FILTER (WHERE level = 'paid') AS paid_plays
        FROM (SELECT DISTINCT * FROM log_events) WHERE page = 'NextSong' GROUP BY 1""")


def test_dedup_stream(spark, sf, arrivals, tmp_path):
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _two_runs(spark, arrivals, tmp_path, lambda inbox: ev.run_event_dedup(spark, inbox, target, ckpt, fmt="parquet"))
    ev.run_event_dedup(spark, str(tmp_path / "inbox"), target, ckpt, fmt="parquet")
    assert_same_bag(spark.read.parquet(target), duck(sf), "SELECT DISTINCT * FROM log_events")


def test_first_play_stream(spark, sf, arrivals, tmp_path):
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _two_runs(spark, arrivals, tmp_path, lambda inbox: ev.run_first_plays(spark, inbox, target, ckpt, fmt="parquet"))
    assert_same_bag(spark.read.parquet(target), duck(sf), """
        SELECT userId, epoch_ms(ts) AS first_play, song, artist FROM (
          SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS rn
          FROM log_events WHERE page = 'NextSong' AND userId IS NOT NULL AND trim(userId) <> '')
        WHERE rn = 1""")
