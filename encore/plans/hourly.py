"""The hourly star kept hour by hour: a run replaces what its own hours hold and nothing else.

Plays, users and time rows are tables of slices, one per UTC hour of the log or
per batch of a stream. Hours can be run in any order, at the same time and
again, and late or corrected events reach the tables by running their hour again.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.functions.time import epoch_ms_to_second
from encore.plans import listening as ls
from encore.plans.star import EVENT_COLUMNS, EVENT_JSON_PATHS, HOURLY_TABLES, hourly_songplays, stage_into
from encore.schemas import SONGS_RAW, events_staging, songs_staging
from encore.session import scratch_path, use_utc
from encore.sources.readers import read_json_by_name, read_json_by_paths, run_prefix
from encore.sources.slices import TARGET_BYTES, SliceTable
from encore.sources.tables import RawTables

STAGING = "listening_hours"


def hourly_tables(spark: SparkSession, folder: str) -> dict[str, SliceTable]:
    """The songplays, users and time tables below ``folder``."""
    schemas = {name: StructType.fromDDL(HOURLY_TABLES[name]) for name in ("songplays", "users")}
    schemas["time"] = ls.time_hourly(spark.createDataFrame([], schemas["songplays"])).schema
    return {name: SliceTable(spark, f"{folder.rstrip('/')}/{name}", schema) for name, schema in schemas.items()}


def hour_name(moment: Column) -> Column:
    """The slice that holds a time: its UTC date and hour."""
    return F.date_format(moment, "yyyy-MM-dd HH")


def day_of_hour(slice_name: Column) -> Column:
    return F.substring(slice_name, 1, 10)


def run_hours(spark: SparkSession, events: DataFrame, songs: DataFrame, folder: str, hours: Sequence[datetime] | None = None,
              quarantine: bool = False, database: str = STAGING, apart: bool = False) -> DataFrame:
    """Stage the events of ``hours`` (all hours of the log by default) and replace those hours in the tables.

    An hour without events loses its plays. Returns one row per hour: events
    staged, plays put into the table, and those matched to a catalogue song.
    """
    use_utc(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if hours is not None:
        starts = [int(h.replace(tzinfo=h.tzinfo or UTC, minute=0, second=0, microsecond=0).timestamp() * 1000) for h in hours]
        wanted = F.lit(False)
        for start in starts:
            wanted |= F.col("ts").between(start, start + 3_600_000 - 1)
        events = events.where(wanted)
    staged = stage_into(events, events_staging("hourly"), f"{database}.staging_events", "log_events", quarantine)
    catalogue = stage_into(songs, songs_staging("hourly"), f"{database}.staging_songs", "songs", quarantine, compact=True)
    hour = hour_name(epoch_ms_to_second("ts"))
    read = staged.groupBy(hour.alias("hour")).agg(F.count("*").alias("staged_events"))
    if hours is not None:
        asked = spark.createDataFrame([(s,) for s in starts], "ts long").select(hour.alias("hour")).distinct()
        read = asked.join(read, "hour", "left")
    covered, tables = read.select("hour"), hourly_tables(spark, folder)
    tables["songplays"].replace(hourly_songplays(staged, catalogue), hour_name(F.col("start_time")), covered, apart)
    plays = ls.plays(staged).select(hour.alias("hour"), F.col("userId").alias("userid"), F.col("firstName").alias("first_name"),
                                    F.col("lastName").alias("last_name"), "gender", "level")
    tables["users"].replace(plays.distinct(), F.col("hour"), covered)
    written = tables["songplays"].read(*[h.hour for h in covered.collect()] if hours is not None else [])
    tables["time"].replace(ls.time_hourly(written), hour_name(F.col("start_time")), covered)
    loaded = written.groupBy(hour_name(F.col("start_time")).alias("hour")).agg(F.count("*").alias("plays"), F.count("songid").alias("matched_plays"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("staged_events", "plays", "matched_plays")]
    return read.join(loaded, "hour", "left").select(F.to_timestamp("hour", "yyyy-MM-dd HH").alias("run_hour"), *counts)


def run_hour_from_files(spark: SparkSession, song_dir: str, log_dir: str, run_time: datetime, folder: str, quarantine: bool = False) -> DataFrame:
    """Run one hour from raw files; ``log_dir`` is a template such as ``logs/{year}/{month:02d}/{day:02d}/{hour:02d}``, of which only that hour's folder is read."""
    songs = read_json_by_name(spark, song_dir, SONGS_RAW)
    events = read_json_by_paths(spark, run_prefix(log_dir, run_time), EVENT_JSON_PATHS, EVENT_COLUMNS)
    return run_hours(spark, events, songs, folder, [run_time], quarantine)


def users_of(tables: dict[str, SliceTable]) -> DataFrame:
    """Every user of any slice, once."""
    return tables["users"].read().distinct()


def merge_days(spark: SparkSession, folder: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the files of each day's plays; returns hours with plays, plays and files per day."""
    plays = hourly_tables(spark, folder)["songplays"]
    plays.merge(day_of_hour, target_bytes)
    return plays.files(day_of_hour).select(F.col("group").cast("date").alias("day"), F.col("slices").alias("batches"), F.col("rows").alias("plays"), "files")


# ---------------------------------------------------------------------------
# Runners over a folder of raw tables.


def hourly_backfill(spark: SparkSession, root: str, hours: Sequence[datetime] | None = None, folder: str | None = None) -> DataFrame:
    """Run every hour of the log, or only ``hours``, into the tables below ``folder``, by default new ones."""
    z = RawTables(spark, root)
    return run_hours(spark, z.read("log_events"), z.read("songs"), folder or scratch_path(spark, "hourly-star"), hours)


def play_table_compaction(spark: SparkSession, root: str, target_bytes: int = TARGET_BYTES, folder: str | None = None) -> DataFrame:
    """Load the plays in hourly batches, each with files of its own, then merge the files of each day."""
    z, folder = RawTables(spark, root), folder or scratch_path(spark, "hourly-star")
    run_hours(spark, z.read("log_events"), z.read("songs"), folder, apart=True)
    return merge_days(spark, folder, target_bytes)
