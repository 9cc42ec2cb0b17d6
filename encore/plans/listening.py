"""The listening star: a play fact and user, song, artist and time dimensions.

Three load styles share the same inputs and differ on purpose:

* warehouse: plays that match a catalogue song, whole-second times, integer ids;
* lake: the same plays with epoch-millisecond times and text ids, partitioned
  by year and month when written;
* hourly: every play, matched on title, artist and whole-second length with a
  left join, keyed by an MD5 of session and second.

All are declarative plans. Plays join songs on text keys; the song side is a
catalogue and the adaptive planner broadcasts it when its measured size
allows, otherwise both sides shuffle on the song key and skewed keys are split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.keys import hash_key
from encore.functions.text import truncate_decimal
from encore.functions.time import (
    calendar_parts,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    weekday_name,
    weekday_number,
)
from encore.session import use_utc
from encore.sources.tables import RawTables

PLAY_PAGE = "NextSong"


def user_id_as_int(text: Column | str) -> Column:
    """Text user id as INT; blank or NULL gives NULL, as does non-integer text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(F.trim(text) == "", F.lit(None)).otherwise(
        F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(text).try_cast("int"))
    ).cast("int")


def plays(events: DataFrame) -> DataFrame:
    """Song-play events (page exactly ``NextSong``)."""
    return events.filter(F.col("page") == PLAY_PAGE)


def _matched_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    catalogue = songs.select(
        F.col("title").alias("__title"), F.col("artist_name").alias("__artist"), "song_id", "artist_id"
    )
    p = plays(events)
    return p.join(catalogue, (p["song"] == catalogue["__title"]) & (p["artist"] == catalogue["__artist"]))


def songplays_warehouse(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays matching a song by title and artist name; whole-second UTC start times."""
    return _matched_plays(events, songs).select(
        F.monotonically_increasing_id().alias("songplay_id"),
        epoch_ms_to_second("ts").alias("start_time"),
        user_id_as_int("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def songplays_lake(events: DataFrame, songs: DataFrame) -> DataFrame:
    """The same matched plays with epoch-ms times, text user ids, year and month."""
    moment = epoch_ms_to_timestamp("ts")
    return _matched_plays(events, songs).select(
        F.monotonically_increasing_id().alias("songplay_id"),
        F.col("ts").alias("start_time"),
        F.year(moment).cast("int").alias("year"),
        F.month(moment).cast("int").alias("month"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def songplays_hourly(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Every play; catalogue ids where title, artist and whole-second length match."""
    catalogue = songs.select(
        F.col("title").alias("__title"),
        F.col("artist_name").alias("__artist"),
        truncate_decimal("duration", 18, 0).alias("__seconds"),
        F.col("song_id").alias("songid"),
        F.col("artist_id").alias("artistid"),
    )
    p = plays(events).withColumn("__len", truncate_decimal("length", 18, 0))
    joined = p.join(
        catalogue,
        (p["song"] == catalogue["__title"])
        & (p["artist"] == catalogue["__artist"])
        & (p["__len"] == catalogue["__seconds"]),
        "left",
    )
    start = epoch_ms_to_second("ts")
    return joined.select(
        hash_key(F.col("sessionId"), start).alias("playid"),
        start.alias("start_time"),
        user_id_as_int("userId").alias("userid"),
        "level",
        "songid",
        "artistid",
        F.col("sessionId").alias("sessionid"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def users_warehouse(events: DataFrame) -> DataFrame:
    """Distinct identity and level rows of identified users' plays."""
    return (
        plays(events)
        .select(
            user_id_as_int("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .filter(F.col("user_id").isNotNull())
        .distinct()
    )


def users_lake(events: DataFrame) -> DataFrame:
    """Distinct raw user rows over every event, text ids and raw names kept."""
    return events.select("userId", "firstName", "lastName", "gender", "level").distinct()


def users_hourly(events: DataFrame) -> DataFrame:
    """Distinct users of plays; plays without an id give a NULL-id row."""
    return (
        plays(events)
        .select(
            user_id_as_int("userId").alias("userid"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def songs_dimension(songs: DataFrame) -> DataFrame:
    """Distinct song records; year 0 (unknown) kept."""
    return songs.select("song_id", "title", "artist_id", "year", "duration").distinct()


def artists_dimension(songs: DataFrame) -> DataFrame:
    """Distinct artist descriptions; an artist written two ways gives two rows."""
    return songs.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def time_warehouse(songplays: DataFrame) -> DataFrame:
    """Calendar parts of each distinct start second of the warehouse plays."""
    seconds = songplays.select("start_time").distinct()
    parts = calendar_parts(F.col("start_time"))
    return seconds.select(
        "start_time", *[v.alias(k) for k, v in parts.items()], weekday_number(F.col("start_time")).alias("weekday")
    )


def time_lake(events: DataFrame) -> DataFrame:
    """Calendar parts of every distinct event time (epoch ms), with weekday names."""
    moments = events.select(F.col("ts").alias("start_time")).distinct()
    moment = epoch_ms_to_timestamp("start_time")
    parts = calendar_parts(moment)
    return moments.select("start_time", *[v.alias(k) for k, v in parts.items()], weekday_name(moment).alias("weekday"))


def time_hourly(songplays: DataFrame) -> DataFrame:
    """Calendar parts for every hourly play row, repeats kept; month as text."""
    t = F.col("start_time")
    parts = calendar_parts(t)
    return songplays.select(
        "start_time",
        parts["hour"].alias("hour"),
        parts["day"].alias("day"),
        parts["week"].alias("week"),
        parts["month"].cast("string").alias("month"),
        parts["year"].alias("year"),
        weekday_number(t).alias("weekday"),
    )


# ---------------------------------------------------------------------------
# Runners over a folder of raw tables.


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    z = RawTables(spark, root)
    return z.read("log_events"), z.read("songs")


def songplays_warehouse_table(spark: SparkSession, root: str) -> DataFrame:
    events, songs = _inputs(spark, root)
    return songplays_warehouse(events, songs)


def songplays_lake_table(spark: SparkSession, root: str) -> DataFrame:
    events, songs = _inputs(spark, root)
    return songplays_lake(events, songs)


def songplays_hourly_table(spark: SparkSession, root: str) -> DataFrame:
    events, songs = _inputs(spark, root)
    return songplays_hourly(events, songs)


def users_warehouse_table(spark: SparkSession, root: str) -> DataFrame:
    return users_warehouse(_inputs(spark, root)[0])


def users_lake_table(spark: SparkSession, root: str) -> DataFrame:
    return users_lake(_inputs(spark, root)[0])


def users_hourly_table(spark: SparkSession, root: str) -> DataFrame:
    return users_hourly(_inputs(spark, root)[0])


def songs_dimension_table(spark: SparkSession, root: str) -> DataFrame:
    return songs_dimension(_inputs(spark, root)[1])


def artists_dimension_table(spark: SparkSession, root: str) -> DataFrame:
    return artists_dimension(_inputs(spark, root)[1])


def time_warehouse_table(spark: SparkSession, root: str) -> DataFrame:
    events, songs = _inputs(spark, root)
    return time_warehouse(songplays_warehouse(events, songs))


def time_lake_table(spark: SparkSession, root: str) -> DataFrame:
    return time_lake(_inputs(spark, root)[0])


def time_hourly_table(spark: SparkSession, root: str) -> DataFrame:
    events, songs = _inputs(spark, root)
    return time_hourly(songplays_hourly(events, songs))


# ---------------------------------------------------------------------------
# Equivalent SQL statements (DuckDB dialect, raw tables registered under their names).
# Surrogate ids are left out: they are only required to be unique.

_USER_INT_SQL = (
    "CASE WHEN trim(userId) = '' THEN NULL "
    "WHEN regexp_full_match(userId, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim(userId) AS INTEGER) END"
)

SONGPLAYS_WAREHOUSE_SQL = f"""
SELECT to_timestamp(e.ts // 1000) AS start_time, {_USER_INT_SQL} AS user_id, e.level,
       s.song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM log_events e JOIN songs s ON s.title = e.song AND s.artist_name = e.artist
WHERE e.page = 'NextSong'
"""

SONGPLAYS_LAKE_SQL = """
SELECT e.ts AS start_time, CAST(year(epoch_ms(e.ts)) AS INTEGER) AS year,
       CAST(month(epoch_ms(e.ts)) AS INTEGER) AS month, e.userId AS user_id, e.level,
       s.song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM log_events e JOIN songs s ON s.title = e.song AND s.artist_name = e.artist
WHERE e.page = 'NextSong'
"""

SONGPLAYS_HOURLY_SQL = f"""
SELECT md5(CAST(e.sessionId AS VARCHAR) || strftime(to_timestamp(e.ts // 1000), '%Y-%m-%d %H:%M:%S')) AS playid,
       to_timestamp(e.ts // 1000) AS start_time, {_USER_INT_SQL} AS userid, e.level,
       s.song_id AS songid, s.artist_id AS artistid, e.sessionId AS sessionid, e.location,
       e.userAgent AS user_agent
FROM log_events e
LEFT JOIN songs s ON s.title = e.song AND s.artist_name = e.artist
     AND trunc(s.duration) = trunc(e.length)
WHERE e.page = 'NextSong'
"""

USERS_WAREHOUSE_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {_USER_INT_SQL} AS user_id, firstName AS first_name, lastName AS last_name, gender, level
  FROM log_events WHERE page = 'NextSong'
) WHERE user_id IS NOT NULL
"""

USERS_LAKE_SQL = "SELECT DISTINCT userId, firstName, lastName, gender, level FROM log_events"

USERS_HOURLY_SQL = f"""
SELECT DISTINCT {_USER_INT_SQL} AS userid, firstName AS first_name, lastName AS last_name, gender, level
FROM log_events WHERE page = 'NextSong'
"""

SONGS_DIMENSION_SQL = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM songs"

ARTISTS_DIMENSION_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM songs
"""

TIME_WAREHOUSE_SQL = f"""
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM (SELECT DISTINCT start_time FROM ({SONGPLAYS_WAREHOUSE_SQL}))
"""

TIME_LAKE_SQL = """
SELECT ts AS start_time, CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, CAST(day(epoch_ms(ts)) AS INTEGER) AS day,
       CAST(weekofyear(epoch_ms(ts)) AS INTEGER) AS week, CAST(month(epoch_ms(ts)) AS INTEGER) AS month,
       CAST(year(epoch_ms(ts)) AS INTEGER) AS year, dayname(epoch_ms(ts)) AS weekday
FROM (SELECT DISTINCT ts FROM log_events)
"""

TIME_HOURLY_SQL = f"""
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS VARCHAR) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM ({SONGPLAYS_HOURLY_SQL})
"""
