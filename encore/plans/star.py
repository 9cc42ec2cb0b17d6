"""End-to-end listening jobs: warehouse load, lake build, hourly refresh.

Each job is a plain function that calls the operators in order against a
catalog database (warehouse and hourly) or a folder of datasets (lake). Raw
inputs are staged once into typed tables and every later step reads those.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.keys import hash_key
from encore.functions.time import epoch_ms_to_second
from encore.operators.quality import constraint_report, non_empty_report, enforce
from encore.plans import listening as ls
from encore.schemas import SONGS_RAW, Conversion, events_staging, songs_staging
from encore.sources.readers import CORRUPT_RECORD, read_json_by_name, read_json_by_paths, read_json_inferred, run_prefix
from encore.session import use_utc, warehouse_root
from encore.sources.sinks import (
    check_mode, empty_table, ensure_table, load, replacing_tables, reset_tables, table_counts, write_parquet,
    write_partitioned, write_small_folders,
)
from encore.sources.staging import conform, loaded_rows, load_report, stage_table
from encore.sources.tables import RawTables

STAR_TABLES = ("staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time")

STAGING_EVENTS_WAREHOUSE = (
    "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession INT, lastName STRING, "
    "length DECIMAL(16,8), level STRING, location STRING, method STRING, page STRING, "
    "registration DECIMAL(16,1), sessionId BIGINT, song STRING, status INT, ts BIGINT, userAgent STRING, "
    "userId INT"
)
STAGING_SONGS_WAREHOUSE = (
    "num_songs INT, artist_id STRING, artist_latitude DECIMAL(8,2), artist_longitude DECIMAL(8,2), "
    "artist_location STRING, artist_name STRING, song_id STRING, title STRING, duration DECIMAL(16,8), "
    "year INT"
)

WAREHOUSE_TABLES = {
    "staging_events": STAGING_EVENTS_WAREHOUSE,
    "staging_songs": STAGING_SONGS_WAREHOUSE,
    "songplays": (
        "songplay_id BIGINT, start_time TIMESTAMP, user_id INT, level STRING, song_id STRING, "
        "artist_id STRING, session_id BIGINT, location STRING, user_agent STRING"
    ),
    "users": "user_id INT, first_name STRING, last_name STRING, gender STRING, level STRING",
    "songs": "song_id STRING, title STRING, artist_id STRING, year INT, duration DECIMAL(16,8)",
    "artists": "artist_id STRING, name STRING, location STRING, latitude DECIMAL(8,2), longitude DECIMAL(8,2)",
    "time": "start_time TIMESTAMP, hour INT, day INT, week INT, month INT, year INT, weekday STRING",
}

HOURLY_TABLES = {
    "staging_events": (
        "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession INT, lastName STRING, "
        "length DECIMAL(18,0), level STRING, location STRING, method STRING, page STRING, "
        "registration DECIMAL(18,0), sessionId BIGINT, song STRING, status INT, ts BIGINT, userAgent STRING, "
        "userId INT"
    ),
    "staging_songs": (
        "num_songs INT, artist_id STRING, artist_latitude DECIMAL(18,0), artist_longitude DECIMAL(18,0), "
        "artist_location STRING, artist_name STRING, song_id STRING, title STRING, duration DECIMAL(18,0), "
        "year INT"
    ),
    "songplays": (
        "playid STRING, start_time TIMESTAMP, userid INT, level STRING, songid STRING, artistid STRING, "
        "sessionid BIGINT, location STRING, user_agent STRING"
    ),
    "users": "userid INT, first_name STRING, last_name STRING, gender STRING, level STRING",
    "songs": "songid STRING, title STRING, artistid STRING, year INT, duration DECIMAL(18,0)",
    "artists": "artistid STRING, name STRING, location STRING, lattitude DECIMAL(18,0), longitude DECIMAL(18,0)",
    "time": "start_time TIMESTAMP, hour INT, day INT, week INT, month STRING, year INT, weekday STRING",
}

# Declared rules of the warehouse star: (table, kind, column, limit).
WAREHOUSE_RULES = (
    *[("songplays", "not_null", c, None) for c in
      ("start_time", "user_id", "song_id", "artist_id", "session_id", "location", "user_agent")],
    ("songplays", "max_length", "level", 16),
    ("songplays", "max_length", "location", 128),
    ("songplays", "max_length", "user_agent", 2048),
    ("users", "unique", "user_id", None),
    ("users", "not_null", "user_id", None),
    ("users", "max_length", "gender", 1),
    ("songs", "unique", "song_id", None),
    ("songs", "not_null", "song_id", None),
    ("songs", "not_null", "artist_id", None),
    ("songs", "not_null", "title", None),
    ("songs", "not_null", "year", None),
    ("artists", "unique", "artist_id", None),
    ("artists", "not_null", "artist_id", None),
    ("artists", "not_null", "name", None),
    ("artists", "not_null", "location", None),
    ("time", "unique", "start_time", None),
    ("time", "not_null", "start_time", None),
    ("time", "max_length", "weekday", 16),
)


def stage_into(df: DataFrame, spec, table: str, source: str, quarantine: bool, compact: bool = False,
                owner: str | None = None) -> DataFrame:
    """Stage ``df`` into ``table`` and return the rows that this run staged."""
    return stage_table(df, [*spec, *_malformed(df)], table, source, quarantine, compact, owner).rows


def _malformed(df: DataFrame) -> list[Conversion]:
    """The rule that rejects records a parser could not read, if the parser marked them."""
    return [Conversion(CORRUPT_RECORD, "must_be_null")] if CORRUPT_RECORD in df.columns else []


# ---------------------------------------------------------------------------
# Warehouse load.


def reset_star(spark: SparkSession, database: str, tables: dict[str, str] = WAREHOUSE_TABLES) -> DataFrame:
    """Create the namespace if absent and recreate the seven star tables empty."""
    reset_tables(spark, database, tables)
    return table_counts(spark, database, list(tables))


def load_warehouse(spark: SparkSession, events: DataFrame, songs: DataFrame, database: str,
                   quarantine: bool = False) -> DataFrame:
    """Load the star into new, empty tables and let them replace the old ones; returns row counts per table."""
    use_utc(spark)
    with replacing_tables(spark, database, WAREHOUSE_TABLES) as new:
        staged_events = stage_into(events, events_staging("warehouse"), f"{new}.staging_events", "log_events",
                                    quarantine, owner=f"{database}.staging_events")
        staged_songs = stage_into(songs, songs_staging("warehouse"), f"{new}.staging_songs", "songs",
                                   quarantine, compact=True, owner=f"{database}.staging_songs")
        with_text_ids = staged_events.withColumn("userId", F.col("userId").cast("string"))
        load(ls.songplays_warehouse(with_text_ids, staged_songs), f"{new}.songplays")
        load(ls.users_warehouse(with_text_ids), f"{new}.users")
        load(ls.songs_dimension(staged_songs), f"{new}.songs")
        load(ls.artists_dimension(staged_songs), f"{new}.artists")
        load(ls.time_warehouse(spark.table(f"{new}.songplays")), f"{new}.time")
    return table_counts(spark, database, STAR_TABLES)


def star_constraints(spark: SparkSession, database: str) -> DataFrame:
    """Violations of the declared rules in a loaded warehouse star (rows untouched)."""
    return constraint_report({t: spark.table(f"{database}.{t}") for t in ("songplays", "users", "songs", "artists", "time")},
                             WAREHOUSE_RULES)


# ---------------------------------------------------------------------------
# Lake build.


def build_lake(spark: SparkSession, events: DataFrame, songs: DataFrame, out: str,
               song_partitions: tuple[str, ...] = ("year", "artist_id")) -> DataFrame:
    """Write the five lake datasets under ``out`` (each replaced whole) and return the plays."""
    use_utc(spark)
    out = out.rstrip("/")
    writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_small_folders(ls.songs_dimension(songs), f"{out}/songs", song_partitions, writers)
    write_parquet(ls.artists_dimension(songs), f"{out}/artists")
    write_parquet(ls.users_lake(events), f"{out}/users")
    write_partitioned(ls.time_lake(events), f"{out}/time", ["year", "month"])
    plays = ls.songplays_lake(events, songs)
    write_partitioned(plays, f"{out}/songplays", ["year", "month"])
    return spark.read.schema(plays.schema).parquet(f"{out}/songplays").select(*plays.columns)


# ---------------------------------------------------------------------------
# Hourly refresh.


def hourly_songplays(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Hourly plays from staged tables, whose lengths are already whole seconds."""
    p = ls.plays(staged_events)
    catalogue = staged_songs.select(
        F.col("title").alias("__title"), F.col("artist_name").alias("__artist"),
        F.col("duration").alias("__secs"), F.col("song_id").alias("songid"), F.col("artist_id").alias("artistid"),
    )
    joined = p.join(
        catalogue,
        (p["song"] == catalogue["__title"]) & (p["artist"] == catalogue["__artist"]) & (p["length"] == catalogue["__secs"]),
        "left",
    )
    start = epoch_ms_to_second("ts")
    return joined.select(
        hash_key(F.col("sessionId"), start).alias("playid"), start.alias("start_time"),
        F.col("userId").alias("userid"), "level", "songid", "artistid",
        F.col("sessionId").alias("sessionid"), "location", F.col("userAgent").alias("user_agent"),
    )


def hourly_time(songplays: DataFrame) -> DataFrame:
    return ls.time_hourly(songplays)


def refresh_hourly(spark: SparkSession, events: DataFrame, songs: DataFrame, database: str,
                   mode: str = "delete", quarantine: bool = False, fail_on_empty: bool = True) -> DataFrame:
    """Restage, reload the hourly star with ``mode``, and check every table has rows.

    The mode is validated before anything is written. Tables are created when
    missing; staging tables are always emptied and reloaded. The check report
    is returned; with ``fail_on_empty`` a failed check raises after it is built.
    """
    check_mode(mode)
    use_utc(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, ddl in HOURLY_TABLES.items():
        ensure_table(spark, f"{database}.{name}", ddl)
    staged_events = stage_into(events, events_staging("hourly"), f"{database}.staging_events", "log_events", quarantine)
    staged_songs = stage_into(songs, songs_staging("hourly"), f"{database}.staging_songs", "songs", quarantine, compact=True)
    load(hourly_songplays(staged_events, staged_songs), f"{database}.songplays", mode)
    users = ls.plays(staged_events).select(
        F.col("userId").alias("userid"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level",
    ).distinct()
    load(users, f"{database}.users", mode)
    load(staged_songs.select("song_id", "title", "artist_id", "year", "duration").distinct(), f"{database}.songs", mode)
    load(staged_songs.select("artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude")
         .distinct(), f"{database}.artists", mode)
    load(hourly_time(spark.table(f"{database}.songplays")), f"{database}.time", mode)
    report = non_empty_report(table_counts(spark, database, STAR_TABLES))
    if fail_on_empty:
        enforce(report)
    return report


def rerun_dimension_load(spark: SparkSession, rows: DataFrame, table: str, ddl: str, mode: str) -> DataFrame:
    """Load ``rows`` twice into a freshly created table with ``mode`` and return the table."""
    check_mode(mode)
    empty_table(spark, table, ddl)
    load(rows, table, mode)
    load(rows, table, mode)
    return spark.table(table)


# ---------------------------------------------------------------------------
# The same jobs straight from raw JSON files.

EVENT_COLUMNS = (
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
    "method", "page", "registration", "sessionId", "song", "status", "ts", "userAgent", "userId",
)
# One JSONPath per event column, in column order.
EVENT_JSON_PATHS = tuple(f"$.{c}" for c in EVENT_COLUMNS)


def run_warehouse(spark: SparkSession, song_dir: str, log_dir: str, database: str,
                  quarantine: bool = False) -> DataFrame:
    """Warehouse load from raw files: songs matched by key name, events by JSONPaths."""
    songs = read_json_by_name(spark, song_dir, SONGS_RAW)
    events = read_json_by_paths(spark, log_dir, EVENT_JSON_PATHS, EVENT_COLUMNS)
    return load_warehouse(spark, events, songs, database, quarantine)


def run_refresh(spark: SparkSession, song_dir: str, log_dir: str, database: str, mode: str = "delete",
                quarantine: bool = False, run_time: datetime | None = None) -> DataFrame:
    """Hourly refresh from raw files, read the same way as ``run_warehouse``.

    With a ``run_time``, ``log_dir`` is a template such as
    ``logs/{year}/{month:02d}/{day:02d}`` and only that run's slice is read.
    """
    check_mode(mode)
    log_dir = run_prefix(log_dir, run_time) if run_time else log_dir
    songs = read_json_by_name(spark, song_dir, SONGS_RAW)
    events = read_json_by_paths(spark, log_dir, EVENT_JSON_PATHS, EVENT_COLUMNS)
    return refresh_hourly(spark, events, songs, database, mode, quarantine)


def run_lake(spark: SparkSession, song_glob: str, log_glob: str, out: str) -> DataFrame:
    """Lake build from raw JSON with inferred schemas (event user ids stay text)."""
    return build_lake(spark, read_json_inferred(spark, log_glob), read_json_inferred(spark, song_glob), out)


# ---------------------------------------------------------------------------
# Runners over a folder of raw tables.


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    z = RawTables(spark, root)
    return z.read("log_events"), z.read("songs")


def warehouse_star_load(spark: SparkSession, root: str, database: str = "listening_warehouse") -> DataFrame:
    events, songs = _inputs(spark, root)
    return load_warehouse(spark, events, songs, database)


def staging_columns(raw: DataFrame, spec: list[Conversion]) -> str:
    """Declared columns of the table that stages ``raw``: converted by ``spec``, others as they come, in input order."""
    rules = {c.column: c for c in spec}
    return loaded_rows(conform(raw, [rules.get(c, Conversion(c)) for c in raw.columns])).schema.toDDL()


def star_reset(spark: SparkSession, root: str, database: str = "listening_warehouse") -> DataFrame:
    """Recreate the seven tables empty; the two staging tables take their columns from the raw inputs."""
    events, songs = _inputs(spark, root)
    staging = {
        "staging_events": staging_columns(events, events_staging("warehouse")),
        "staging_songs": staging_columns(songs, songs_staging("warehouse")),
    }
    return reset_star(spark, database, WAREHOUSE_TABLES | staging)


def star_constraint_report(spark: SparkSession, root: str, database: str = "listening_warehouse") -> DataFrame:
    warehouse_star_load(spark, root, database)
    return star_constraints(spark, database)


def lake_star_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    events, songs = _inputs(spark, root)
    return build_lake(spark, events, songs, out or f"{warehouse_root(spark).rstrip('/')}/encore/lake")


def hourly_star_refresh(spark: SparkSession, root: str, database: str = "listening_hourly",
                        mode: str = "delete") -> DataFrame:
    events, songs = _inputs(spark, root)
    return refresh_hourly(spark, events, songs, database, mode)


def load_mode_rerun(spark: SparkSession, root: str, mode: str = "append",
                    database: str = "listening_hourly") -> DataFrame:
    events, _ = _inputs(spark, root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return rerun_dimension_load(spark, ls.users_hourly(events), f"{database}.users_rerun",
                                HOURLY_TABLES["users"], mode)


def stage_log_events(spark: SparkSession, root: str, quarantine: bool = False,
                     database: str = "listening_staging") -> DataFrame:
    """Typed event staging into ``<database>.log_events``; rejects fail unless quarantined."""
    events, _ = _inputs(spark, root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    table = f"{database}.log_events"
    return stage_into(events, events_staging("warehouse"), table, "log_events", quarantine)


def stage_songs(spark: SparkSession, root: str, quarantine: bool = False,
                database: str = "listening_staging") -> DataFrame:
    """Typed song staging compacted into few large files in ``<database>.songs``."""
    _, songs = _inputs(spark, root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    table = f"{database}.songs"
    return stage_into(songs, songs_staging("warehouse"), table, "songs", quarantine, compact=True)


def log_load_report(spark: SparkSession, root: str) -> DataFrame:
    events, _ = _inputs(spark, root)
    return load_report(conform(events, events_staging("warehouse")), "log_events")

