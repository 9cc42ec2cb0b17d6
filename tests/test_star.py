import glob
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from oracle import assert_same_bag, duck
from pyspark.sql import functions as F
from encore.plans import listening as ls
from encore.plans import star


def _count(con, sql):
    return con.execute(f"SELECT COUNT(*) FROM ({sql})").fetchall()[0][0]


def test_warehouse_load_counts_and_reset(spark, sf):
    con = duck(sf)
    counts = {r.table_name: r.row_count for r in star.warehouse_star_load(spark, sf, "wh_test").collect()}
    assert counts["staging_events"] == _count(con, "SELECT * FROM log_events")
    assert counts["staging_songs"] == _count(con, "SELECT * FROM songs")
    assert counts["songplays"] == _count(con, ls.SONGPLAYS_WAREHOUSE_SQL)
    assert counts["users"] == _count(con, ls.USERS_WAREHOUSE_SQL)
    assert counts["songs"] == _count(con, ls.SONGS_DIMENSION_SQL)
    assert counts["time"] == _count(con, ls.TIME_WAREHOUSE_SQL)
    assert counts["artists"] == _count(
        con, "SELECT DISTINCT artist_id, artist_name, artist_location, trunc(artist_latitude * 100) / 100, "
             "trunc(artist_longitude * 100) / 100 FROM songs")
    report = star.star_constraints(spark, "wh_test").collect()
    assert {r.check_name for r in report if r.table_name == "songplays"} >= {"not_null:user_id", "max_length:level"}
    unique_users = [r for r in report if r.check_name == "unique:user_id"][0]
    assert unique_users.violations > 0 and not unique_users.passed  # users change level
    reset = {r.table_name: r.row_count for r in star.star_reset(spark, sf, "wh_test").collect()}
    assert reset == {t: 0 for t in star.STAR_TABLES}
    assert spark.table("wh_test.staging_events").schema.simpleString() == (
        star.stage_log_events(spark, sf, database="stage_test").schema.simpleString())


def test_load_modes(spark, sf):
    once = ls.users_hourly(spark.read.parquet(f"{sf}/log_events.parquet")).count()
    assert star.load_mode_rerun(spark, sf, "append", "modes_test").count() == 2 * once
    assert star.load_mode_rerun(spark, sf, "delete", "modes_test").count() == once
    with pytest.raises(ValueError):
        star.load_mode_rerun(spark, sf, "merge", "modes_test")
    assert spark.table("modes_test.users_rerun").count() == once


def test_hourly_refresh_is_repeatable(spark, sf):
    first = {r.table_name: r.row_count for r in star.hourly_star_refresh(spark, sf, "hourly_test").collect()}
    again = {r.table_name: r.row_count for r in star.hourly_star_refresh(spark, sf, "hourly_test").collect()}
    assert first == again and all(v > 0 for v in first.values())
    con = duck(sf)
    assert first["songplays"] == _count(con, ls.SONGPLAYS_HOURLY_SQL)
    assert first["users"] == _count(con, ls.USERS_HOURLY_SQL)
    plays = spark.table("hourly_test.songplays")
    assert_same_bag(plays, con, ls.SONGPLAYS_HOURLY_SQL)
    with pytest.raises(ValueError):
        star.hourly_star_refresh(spark, sf, "hourly_test", mode="upsert")


def test_lake_build_replaces_and_matches(spark, sf, tmp_path):
    out = str(tmp_path / "lake")
    plays = star.lake_star_build(spark, sf, out)
    con = duck(sf)
    assert_same_bag(plays.drop("songplay_id"), con, ls.SONGPLAYS_LAKE_SQL)
    before = sorted(map(tuple, plays.drop("songplay_id").collect()), key=str)
    again = star.lake_star_build(spark, sf, out)
    assert sorted(map(tuple, again.drop("songplay_id").collect()), key=str) == before
    assert os.path.isdir(f"{out}/songs") and glob.glob(f"{out}/time/year=*/month=*")
    assert spark.read.parquet(f"{out}/users").count() == _count(con, ls.USERS_LAKE_SQL)
    songs = spark.read.parquet(f"{out}/songs").select("song_id", "title", "artist_id", "year", "duration")
    assert_same_bag(songs, con, ls.SONGS_DIMENSION_SQL)


def test_staging_reports(spark, sf):
    report = star.log_load_report(spark, sf).collect()[0]
    assert (report.rows_read, report.rows_rejected) == (spark.read.parquet(f"{sf}/log_events.parquet").count(), 0)
    staged = star.stage_songs(spark, sf, database="stage_test")
    assert staged.count() == spark.read.parquet(f"{sf}/songs.parquet").count()
    assert dict(staged.dtypes)["artist_latitude"] == "decimal(8,2)"


def test_bad_rows_are_quarantined(spark):
    from encore.schemas import events_staging
    from encore.sources.sinks import materialize
    from encore.sources.staging import StagingError, stage_table

    # Made-up rows: one clean, one with a non-numeric user id, one out of range.
    raw = spark.createDataFrame(
        [("39", 1, 10.123456789), ("x", 2, 1.0), ("", 3_000_000_000, 1.0)],
        "userId string, itemInSession long, length double",
    )
    for c in ("artist", "auth", "firstName", "gender", "lastName", "level", "location", "method", "page", "song",
              "userAgent"):
        raw = raw.withColumn(c, F.lit("t"))
    raw = raw.withColumns({"registration": F.lit(1.0), "sessionId": F.lit(1), "status": F.lit(200), "ts": F.lit(1)})
    spark.sql("CREATE DATABASE IF NOT EXISTS quarantine_test")
    table = materialize(spark.range(3), "quarantine_test.t")
    with pytest.raises(StagingError):
        stage_table(raw, events_staging(), "quarantine_test.t", "t")
    rejected = spark.table("quarantine_test.t_rejected").collect()
    assert {(r.userId, r.itemInSession, r.load_errors[0].column) for r in rejected} == {
        ("x", 2, "userId"), ("", 3_000_000_000, "itemInSession")}
    assert spark.table("quarantine_test.t").count() == 3  # a failed run leaves the table of the last good one
    counts = stage_table(raw, events_staging(), "quarantine_test.t", "t", quarantine=True)
    assert (counts.rows_read, counts.rows_loaded, counts.rows_rejected) == (3, 1, 2)
    assert table.count() == 3  # who reads the old table may finish
    [clean] = spark.table("quarantine_test.t").collect()
    assert clean.userId == 39 and str(clean.length) == "10.12345678"


def test_malformed_records_are_set_aside_with_their_text(spark, tmp_path):
    # Made-up files: one good record and one cut off in the middle, of either kind.
    for name, good in (("songs", '{"song_id": "S1", "artist_id": "A1", "title": "T", "year": 2001, "num_songs": 1}'),
                       ("logs", '{"userId": "39", "ts": 1, "page": "NextSong", "sessionId": 5}')):
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.json").write_text(good + "\n{broken\n")
    args = (spark, str(tmp_path / "songs"), str(tmp_path / "logs"), "malformed_test")
    with pytest.raises(Exception, match="failed conversion"):
        star.run_warehouse(*args)
    star.run_warehouse(*args, quarantine=True)
    for table in ("staging_events", "staging_songs"):
        assert spark.table(f"malformed_test.{table}").count() == 1
        bad = spark.table(f"malformed_test.{table}_rejected").collect()
        assert [r["_corrupt_record"] for r in bad] == ["{broken"]


def test_reset_takes_staging_columns_from_the_inputs(spark, sf, tmp_path):
    spark.read.parquet(f"{sf}/log_events.parquet").limit(5).withColumn("device", F.lit(1)).write.parquet(f"{tmp_path}/log_events.parquet")
    spark.read.parquet(f"{sf}/songs.parquet").limit(5).write.parquet(f"{tmp_path}/songs.parquet")
    assert star.star_reset(spark, str(tmp_path), "reset_test").count() == 7
    kinds = dict(spark.table("reset_test.staging_events").dtypes)
    assert kinds["device"] == "int" and kinds["userId"] == "int" and kinds["length"] == "decimal(16,8)"


def test_hourly_append_mode_adds_again(spark, sf):
    first = {r.table_name: r.row_count for r in star.hourly_star_refresh(spark, sf, "hourly_append").collect()}
    again = {r.table_name: r.row_count for r in star.hourly_star_refresh(spark, sf, "hourly_append", "append").collect()}
    assert again["songplays"] == 2 * first["songplays"] and again["users"] == 2 * first["users"]
    assert again["staging_events"] == first["staging_events"]


def test_jobs_from_raw_json_files(spark, sf, tmp_path):
    songs = spark.read.parquet(f"{sf}/songs.parquet")
    events = spark.read.parquet(f"{sf}/log_events.parquet")
    songs.repartition(40).write.json(str(tmp_path / "song_data" / "A" / "B"))
    events.repartition(4).write.json(str(tmp_path / "log_data" / "2023"))
    from_files = {r.table_name: r.row_count for r in star.run_warehouse(
        spark, str(tmp_path / "song_data"), str(tmp_path / "log_data"), "wh_files").collect()}
    from_tables = {r.table_name: r.row_count for r in star.load_warehouse(spark, events, songs, "wh_tables").collect()}
    assert from_files == from_tables
    refreshed = {r.table_name: r.row_count for r in star.run_refresh(
        spark, str(tmp_path / "song_data"), str(tmp_path / "log_data"), "hourly_files").collect()}
    assert refreshed["songplays"] == ls.songplays_hourly(events, songs).count()
    plays = star.run_lake(spark, str(tmp_path / "song_data" / "*" / "*" / "*.json"),
                          str(tmp_path / "log_data" / "*" / "*.json"), str(tmp_path / "lake"))
    assert plays.count() == ls.songplays_lake(events, songs).count()


def test_two_loads_of_one_warehouse_at_the_same_time(spark, sf):
    with ThreadPoolExecutor() as pool:
        loads = [pool.submit(lambda: star.warehouse_star_load(spark, sf, "shared_test").collect()) for _ in range(2)]
        counts = [{r.table_name: r.row_count for r in load.result()} for load in loads]
    assert counts[0] == counts[1] and min(counts[0].values()) > 0
    assert not [d.name for d in spark.catalog.listDatabases() if d.name.startswith("shared_test_")]


def test_a_failed_load_leaves_the_warehouse_as_it_was(spark, sf):
    before = {r.table_name: r.row_count for r in star.warehouse_star_load(spark, sf, "kept_test").collect()}
    # A made-up user id that does not convert.
    events = spark.read.parquet(f"{sf}/log_events.parquet").withColumn("userId", F.lit("x"))
    with pytest.raises(Exception, match="failed conversion"):
        star.load_warehouse(spark, events, spark.read.parquet(f"{sf}/songs.parquet"), "kept_test")
    assert {t: spark.table(f"kept_test.{t}").count() for t in star.STAR_TABLES} == before
