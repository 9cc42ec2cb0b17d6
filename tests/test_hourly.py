from datetime import datetime

import pytest
from oracle import assert_same_bag, duck
from pyspark.sql import functions as F

from encore.plans import hourly
from encore.plans import listening as ls


def files_below(folder):
    return {p: p.stat().st_mtime_ns for p in folder.rglob("*.parquet") if p.is_file()}


@pytest.fixture(scope="module")
def inputs(spark, sf):
    """Two days of the log, and the songs."""
    events = spark.read.parquet(f"{sf}/log_events.parquet")
    first = events.agg(F.min("ts")).first()[0] // 86_400_000 * 86_400_000
    return events.where(F.col("ts") < first + 2 * 86_400_000), spark.read.parquet(f"{sf}/songs.parquet")


def check_tables(spark, folder, events, songs):
    tables = hourly.hourly_tables(spark, folder)
    plays = ls.songplays_hourly(events, songs)
    for got, wanted in ((tables["songplays"].read(), plays), (tables["time"].read(), ls.time_hourly(plays)), (hourly.users_of(tables), ls.users_hourly(events))):
        assert got.exceptAll(wanted).count() == wanted.exceptAll(got).count() == 0


def test_backfill_of_the_whole_log(spark, sf, tmp_path):
    report = hourly.hourly_backfill(spark, sf, folder=str(tmp_path))
    assert_same_bag(report, duck(sf), f"""
        SELECT e.hour AS run_hour, e.events AS staged_events, coalesce(p.plays, 0) AS plays, coalesce(p.matched, 0) AS matched_plays
        FROM (SELECT date_trunc('hour', to_timestamp(ts // 1000)) AS hour, count(*) AS events FROM log_events GROUP BY 1) e
        LEFT JOIN (SELECT date_trunc('hour', start_time) AS hour, count(*) AS plays, count(songid) AS matched FROM ({ls.SONGPLAYS_HOURLY_SQL}) GROUP BY 1) p
        USING (hour)""")
    check_tables(spark, str(tmp_path), spark.read.parquet(f"{sf}/log_events.parquet"), spark.read.parquet(f"{sf}/songs.parquet"))


def test_one_hour_runs_alone(spark, inputs, tmp_path):
    events, songs = inputs
    all_hours = sorted(map(tuple, hourly.run_hours(spark, events, songs, str(tmp_path)).collect()))
    start, n_events, n_plays, n_matched = max(all_hours, key=lambda r: r[2])
    before = files_below(tmp_path)
    again = hourly.run_hours(spark, events, songs, str(tmp_path), [start]).collect()
    assert list(map(tuple, again)) == [(start, n_events, n_plays, n_matched)]
    assert before.items() <= files_below(tmp_path).items()
    check_tables(spark, str(tmp_path), events, songs)
    # The hour's events are taken back: its plays go, all others stay.
    left = events.where(F.date_trunc("hour", F.timestamp_millis("ts")) != F.lit(start))
    assert [tuple(r) for r in hourly.run_hours(spark, left, songs, str(tmp_path), [start]).collect()] == [(start, 0, 0, 0)]
    check_tables(spark, str(tmp_path), left, songs)


def test_one_hour_from_its_own_folder(spark, inputs, tmp_path):
    events, songs = inputs
    hour = F.date_format(F.timestamp_millis("ts"), "yyyy/MM/dd/HH")
    name = events.groupBy(hour.alias("hour")).count().orderBy(F.desc("count"), "hour").first().hour
    events.where(hour == name).write.json(f"{tmp_path}/logs/{name}")
    songs.write.json(f"{tmp_path}/songs")
    template = f"{tmp_path}/logs/{{year}}/{{month:02d}}/{{day:02d}}/{{hour:02d}}"
    [row] = hourly.run_hour_from_files(spark, f"{tmp_path}/songs", template, datetime.strptime(name, "%Y/%m/%d/%H"), f"{tmp_path}/out").collect()
    assert row.staged_events == events.where(hour == name).count() > 0
    check_tables(spark, f"{tmp_path}/out", events.where(hour == name), songs)


def test_days_end_as_one_file_and_stay_so(spark, sf, tmp_path):
    report = hourly.play_table_compaction(spark, sf, folder=str(tmp_path))
    assert_same_bag(report, duck(sf), f"""
        SELECT CAST(start_time AS DATE) AS day, count(DISTINCT date_trunc('hour', start_time)) AS batches, count(*) AS plays, 1 AS files FROM ({ls.SONGPLAYS_HOURLY_SQL}) GROUP BY 1""")
    before, rows = files_below(tmp_path), sorted(map(tuple, report.collect()))
    assert sorted(map(tuple, hourly.merge_days(spark, str(tmp_path)).collect())) == rows
    assert files_below(tmp_path) == before
    assert_same_bag(hourly.hourly_tables(spark, str(tmp_path))["songplays"].read(), duck(sf), ls.SONGPLAYS_HOURLY_SQL)
