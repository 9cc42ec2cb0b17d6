"""Listening activity reports over the event log.

The log is skewed: one user can produce a large share of all events, and one
song can draw a large share of plays. Every report therefore aggregates with
partial (map-side) aggregation first and only shuffles keys whose rows are
already combined, or shuffles on the full row (for exact de-duplication) so
that no single key lands in one task with all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.text import truncate_decimal
from encore.functions.time import epoch_ms_to_timestamp
from encore.operators.relational import duplicate_keys, top_k_per_group
from encore.operators.sketches import approx_distinct, approx_median
from encore.plans.listening import PLAY_PAGE, plays, songplays_hourly, songplays_warehouse, user_id_as_int
from encore.session import checkpoint_root, use_utc
from encore.sources.tables import RawTables


def identified(events: DataFrame) -> DataFrame:
    """Events whose user id is neither NULL nor blank."""
    return events.filter(F.col("userId").isNotNull() & (F.trim("userId") != ""))


def utc_day(ts_ms: str = "ts"):
    return F.to_date(epoch_ms_to_timestamp(ts_ms))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session over distinct events: who, when, how much was played."""
    is_play = F.col("page") == PLAY_PAGE
    return (
        events.distinct()
        .groupBy(F.col("sessionId").alias("session_id"))
        .agg(
            F.max("userId").alias("user_id"),
            F.min("ts").alias("__first"),
            F.max("ts").alias("__last"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(is_play).alias("plays"),
            F.coalesce(F.sum(F.when(is_play, F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
        )
        .select(
            "session_id",
            "user_id",
            epoch_ms_to_timestamp("__first").alias("started"),
            epoch_ms_to_timestamp("__last").alias("ended"),
            "events",
            "plays",
            F.col("listen_seconds").cast("double"),
        )
    )


def top_songs_per_month(events: DataFrame, k: int = 10) -> DataFrame:
    """The k most played (song, artist) pairs of each UTC month over distinct plays.

    Ties break by song then artist in code-point order. Play counts combine
    map-side, and the ranking is planned with a window group limit: each map
    partition keeps only its k best songs per month before the shuffle, so a
    month's final ranking sees at most k rows per partition, never all songs.
    """
    counts = (
        plays(events.distinct())
        .groupBy(
            F.to_date(F.date_trunc("month", epoch_ms_to_timestamp("ts"))).alias("month"), "song", "artist"
        )
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    order = [F.desc("plays"), F.asc("song"), F.asc("artist")]
    ranked = top_k_per_group(counts, ["month"], order, k)
    return ranked.select("month", F.col("rank").cast("int"), "song", "artist", "plays")


def daily_active_users(events: DataFrame) -> DataFrame:
    """Exact distinct identified users and their plays per UTC day and level."""
    per_user = (
        identified(events.distinct())
        .groupBy(utc_day().alias("day"), "level", "userId")
        .agg(F.count_if(F.col("page") == PLAY_PAGE).alias("plays"))
    )
    return per_user.groupBy("day", "level").agg(
        F.count(F.lit(1)).alias("users"), F.sum("plays").cast("bigint").alias("plays")
    )


def user_upgrades(events: DataFrame) -> DataFrame:
    """First paid event after a free one per user, and the free plays before it.

    Distinct events are combined per user, level and time and stored, so the
    log is read once and a busy user brings few rows to the joins.
    """
    checkpoint_root(events.sparkSession)
    plays_then = F.count_if(F.col("page") == PLAY_PAGE).alias("plays")
    distinct = identified(events.distinct()).groupBy("userId", "level", "ts").agg(plays_then).checkpoint()
    first_free = distinct.filter(F.col("level") == "free").groupBy("userId").agg(F.min("ts").alias("__free"))
    paid = distinct.filter(F.col("level") == "paid").select("userId", F.col("ts").alias("__paid"))
    upgrades = (
        paid.join(first_free, "userId")
        .filter(F.col("__paid") > F.col("__free"))
        .groupBy("userId")
        .agg(F.min("__paid").alias("__upgraded"))
    )
    free_plays = distinct.filter((F.col("level") == "free") & (F.col("plays") > 0)).select(
        "userId", F.col("ts").alias("__play"), "plays"
    )
    before = (
        free_plays.join(upgrades, "userId")
        .filter(F.col("__play") < F.col("__upgraded"))
        .groupBy("userId")
        .agg(F.sum("plays").alias("free_plays_before"))
    )
    return upgrades.join(before, "userId", "left").select(
        F.col("userId").alias("user_id"),
        epoch_ms_to_timestamp("__upgraded").alias("upgraded_at"),
        F.coalesce("free_plays_before", F.lit(0)).cast("bigint").alias("free_plays_before"),
    )


def play_match_rate(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Per UTC day: plays, plays matching a song by name, and by name and whole-second length.

    Each catalogue side is reduced to distinct match keys, so a play counts
    at most once however many songs match it.
    """
    by_name = songs.select(
        F.col("title").alias("__t1"), F.col("artist_name").alias("__a1"), F.lit(True).alias("__name_hit")
    ).distinct()
    by_length = songs.select(
        F.col("title").alias("__t2"),
        F.col("artist_name").alias("__a2"),
        truncate_decimal("duration", 18, 0).alias("__s2"),
        F.lit(True).alias("__length_hit"),
    ).distinct()
    p = plays(events).select("ts", "song", "artist", truncate_decimal("length", 18, 0).alias("__secs"))
    flagged = p.join(by_name, (p["song"] == F.col("__t1")) & (p["artist"] == F.col("__a1")), "left").join(
        by_length,
        (p["song"] == F.col("__t2")) & (p["artist"] == F.col("__a2")) & (F.col("__secs") == F.col("__s2")),
        "left",
    )
    return flagged.groupBy(utc_day().alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("__name_hit").isNotNull()).alias("name_matched"),
        F.count_if(F.col("__length_hit").isNotNull()).alias("length_matched"),
    )


def artist_play_counts(songplays: DataFrame) -> DataFrame:
    """Plays and distinct identified listeners per artist of matched plays."""
    per_listener = songplays.groupBy("artist_id", "user_id").agg(F.count(F.lit(1)).alias("__plays"))
    return per_listener.groupBy("artist_id").agg(
        F.sum("__plays").cast("bigint").alias("plays"), F.count("user_id").alias("listeners")
    )


def _changes(moments: DataFrame, *group: str) -> DataFrame:
    """The first of each run of equal states within a group, in order of time."""
    before = F.lag("state").over(Window.partitionBy(*group).orderBy("ts"))
    return moments.withColumn("before", before).filter(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("state"))).drop("before")


def users_history(events: DataFrame) -> DataFrame:
    """Every period in which an identified user's name, gender and level stayed the same.

    Changes are first found within each user's days, side by side. Only these,
    at least one for each day, are put in order per user, so that a user with a
    large share of the log doesn't end up in one task.
    """
    order = F.struct("sessionId", "itemInSession", "level", "lastName", "firstName", "gender")
    state = F.struct(F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level")
    moments = identified(events).groupBy(F.col("userId").alias("user_id"), "ts").agg(F.max_by(state, order).alias("state"))
    in_days = _changes(moments.withColumn("day", F.expr("ts div 86400000")), "user_id", "day")
    in_time = Window.partitionBy("user_id").orderBy("ts")
    return _changes(in_days, "user_id").select(
        "user_id", F.row_number().over(in_time).alias("version"), "state.*",
        F.timestamp_millis("ts").alias("valid_from"), F.timestamp_millis(F.lead("ts").over(in_time)).alias("valid_to"),
    )


def users_latest_state(events: DataFrame) -> DataFrame:
    """Per identified user, name, gender and level of the latest event.

    ``max_by`` over (ts, sessionId, itemInSession) combines map-side, so a very
    active user never gathers all their events in one task.
    """
    latest = (
        identified(events)
        .withColumn("user_id", user_id_as_int("userId"))
        .groupBy("user_id")
        .agg(
            F.max_by(
                F.struct("firstName", "lastName", "gender", "level", "ts"),
                F.struct("ts", "sessionId", "itemInSession"),
            ).alias("__last")
        )
    )
    return latest.select(
        "user_id",
        F.col("__last.firstName").alias("first_name"),
        F.col("__last.lastName").alias("last_name"),
        F.col("__last.gender").alias("gender"),
        F.col("__last.level").alias("level"),
        epoch_ms_to_timestamp(F.col("__last.ts")).alias("last_seen"),
    )


def duplicate_play_keys(hourly_plays: DataFrame) -> DataFrame:
    """Hashed play keys held by more than one hourly play row."""
    return duplicate_keys(hourly_plays.filter(F.col("playid").isNotNull()), ["playid"])


def approx_listeners_per_artist(events: DataFrame) -> DataFrame:
    """Approximate distinct identified listeners per artist (within 5%, exact when small)."""
    p = identified(plays(events))
    return p.groupBy("artist").agg(approx_distinct("userId", relative_error=0.05).alias("listeners"))


def approx_daily_listeners(events: DataFrame) -> DataFrame:
    """Approximate distinct identified users per UTC day and level (within 2%, exact when small)."""
    return identified(events).groupBy(utc_day().alias("day"), "level").agg(
        approx_distinct("userId", relative_error=0.02).alias("users")
    )


def approx_median_rating(ml_ratings: DataFrame) -> DataFrame:
    """Exact rating count and an approximate median rating per film."""
    return ml_ratings.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("ratings"), approx_median(F.col("rating").cast("double")).alias("median_rating")
    )


def plays_by_weekday_hour(events: DataFrame) -> DataFrame:
    """Distinct plays and identified listeners per UTC weekday (0 = Sunday) and hour.

    Listeners are counted exactly in two steps (per weekday, hour and user,
    then per weekday and hour), so no distinct aggregate gathers a busy hour.
    """
    moment = epoch_ms_to_timestamp("ts")
    per_user = (
        plays(events.distinct())
        .groupBy((F.dayofweek(moment) - 1).cast("int").alias("weekday"), F.hour(moment).cast("int").alias("hour"),
                 "userId")
        .agg(F.count(F.lit(1)).alias("__plays"))
    )
    known = F.col("userId").isNotNull() & (F.trim("userId") != "")
    return per_user.groupBy("weekday", "hour").agg(
        F.sum("__plays").cast("bigint").alias("plays"), F.count_if(known).alias("listeners")
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Weekly cohorts of identified listeners and how many play again in later weeks.

    A user's cohort is the UTC week (starting Monday) of their first play;
    each row counts the cohort's users with a play ``weeks_after`` weeks later
    and their share of the cohort. Users are reduced to distinct (user, week)
    pairs first, so an active user weighs one row per week.
    """
    week = F.to_date(F.date_trunc("week", epoch_ms_to_timestamp("ts")))
    user_weeks = identified(plays(events)).select("userId", week.alias("week")).distinct()
    cohorts = user_weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    counts = (
        user_weeks.join(cohorts, "userId")
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"))
        .agg(F.count(F.lit(1)).alias("users"))
    )
    sizes = counts.filter("weeks_after = 0").select("cohort_week", F.col("users").alias("__size"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", "weeks_after", "users", (F.col("users") / F.col("__size")).cast("double").alias("share")
    )


def artist_variants(songs: DataFrame) -> DataFrame:
    """Artist ids described more than one way across song records, and how.

    Reports the number of distinct descriptions and of distinct names,
    locations and coordinate pairs per artist id.
    """
    described = songs.select(
        "artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"
    ).distinct()
    return (
        described.groupBy("artist_id")
        .agg(
            F.count(F.lit(1)).alias("descriptions"),
            F.count_distinct("artist_name").alias("names"),
            F.count_distinct(F.coalesce("artist_location", F.lit("\u0000null"))).alias("locations"),
            F.count_distinct(F.struct("artist_latitude", "artist_longitude")).alias("coordinates"),
        )
        .filter("descriptions > 1")
    )


# ---------------------------------------------------------------------------
# Runners over a folder of raw tables.


def _events(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return RawTables(spark, root).read("log_events")


def session_summary_report(spark: SparkSession, root: str) -> DataFrame:
    return session_summary(_events(spark, root))


def top_songs_per_month_report(spark: SparkSession, root: str) -> DataFrame:
    return top_songs_per_month(_events(spark, root))


def daily_active_users_report(spark: SparkSession, root: str) -> DataFrame:
    return daily_active_users(_events(spark, root))


def user_upgrades_report(spark: SparkSession, root: str) -> DataFrame:
    return user_upgrades(_events(spark, root))


def play_match_rate_report(spark: SparkSession, root: str) -> DataFrame:
    return play_match_rate(_events(spark, root), RawTables(spark, root).read("songs"))


def artist_play_counts_report(spark: SparkSession, root: str) -> DataFrame:
    return artist_play_counts(songplays_warehouse(_events(spark, root), RawTables(spark, root).read("songs")))


def users_latest_state_report(spark: SparkSession, root: str) -> DataFrame:
    return users_latest_state(_events(spark, root))


def users_history_report(spark: SparkSession, root: str) -> DataFrame:
    return users_history(_events(spark, root))


def duplicate_play_keys_report(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_play_keys(songplays_hourly(_events(spark, root), RawTables(spark, root).read("songs")))


def approx_listeners_per_artist_report(spark: SparkSession, root: str) -> DataFrame:
    return approx_listeners_per_artist(_events(spark, root))


def approx_daily_listeners_report(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_listeners(_events(spark, root))


def plays_by_weekday_hour_report(spark: SparkSession, root: str) -> DataFrame:
    return plays_by_weekday_hour(_events(spark, root))


def weekly_retention_report(spark: SparkSession, root: str) -> DataFrame:
    return weekly_retention(_events(spark, root))


def artist_variants_report(spark: SparkSession, root: str) -> DataFrame:
    return artist_variants(RawTables(spark, root).read("songs"))


def approx_median_rating_report(spark: SparkSession, root: str) -> DataFrame:
    return approx_median_rating(RawTables(spark, root).read("ml_ratings"))


# ---------------------------------------------------------------------------
# Equivalent SQL statements (DuckDB dialect, raw tables registered under their names).

_DAY_SQL = "CAST(epoch_ms(ts) AS DATE)"
_IDENTIFIED_SQL = "userId IS NOT NULL AND trim(userId) <> ''"

SESSION_SUMMARY_SQL = """
SELECT sessionId AS session_id, max(userId) AS user_id, epoch_ms(min(ts)) AS started, epoch_ms(max(ts)) AS ended,
       COUNT(*) AS events, COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       coalesce(SUM(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listen_seconds
FROM (SELECT DISTINCT * FROM log_events) GROUP BY sessionId
"""

TOP_SONGS_PER_MONTH_SQL = """
SELECT month, CAST(rank AS INTEGER) AS rank, song, artist, plays FROM (
  SELECT month, song, artist, plays,
         row_number() OVER (PARTITION BY month ORDER BY plays DESC, song COLLATE "binary", artist COLLATE "binary") AS rank
  FROM (SELECT CAST(date_trunc('month', epoch_ms(ts)) AS DATE) AS month, song, artist, COUNT(*) AS plays
        FROM (SELECT DISTINCT * FROM log_events) WHERE page = 'NextSong' GROUP BY 1, 2, 3)
) WHERE rank <= 10
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DAY_SQL} AS day, level, COUNT(DISTINCT userId) AS users,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays
FROM (SELECT DISTINCT * FROM log_events) WHERE {_IDENTIFIED_SQL} GROUP BY 1, 2
"""

USER_UPGRADES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM log_events WHERE {_IDENTIFIED_SQL}),
ff AS (SELECT userId, min(ts) AS f FROM d WHERE level = 'free' GROUP BY userId),
up AS (SELECT d.userId, min(d.ts) AS u FROM d JOIN ff ON ff.userId = d.userId
       WHERE d.level = 'paid' AND d.ts > ff.f GROUP BY d.userId)
SELECT up.userId AS user_id, epoch_ms(up.u) AS upgraded_at,
       (SELECT COUNT(*) FROM d WHERE d.userId = up.userId AND d.level = 'free' AND d.page = 'NextSong'
          AND d.ts < up.u) AS free_plays_before
FROM up
"""

PLAY_MATCH_RATE_SQL = f"""
SELECT {_DAY_SQL} AS day, COUNT(*) AS plays,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM songs s WHERE s.title = e.song AND s.artist_name = e.artist))
         AS name_matched,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM songs s WHERE s.title = e.song AND s.artist_name = e.artist
                                      AND trunc(s.duration) = trunc(e.length))) AS length_matched
FROM log_events e WHERE page = 'NextSong' GROUP BY 1
"""

USERS_LATEST_STATE_SQL = """
SELECT user_id, first_name, last_name, gender, level, epoch_ms(ts) AS last_seen FROM (
  SELECT TRY_CAST(trim(userId) AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender,
         level, ts, row_number() OVER (PARTITION BY TRY_CAST(trim(userId) AS INTEGER)
                                       ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS rn
  FROM log_events WHERE userId IS NOT NULL AND trim(userId) <> ''
) WHERE rn = 1
"""

PLAYS_BY_WEEKDAY_HOUR_SQL = """
SELECT CAST(dayofweek(epoch_ms(ts)) AS INTEGER) AS weekday, CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour,
       COUNT(*) AS plays, COUNT(DISTINCT CASE WHEN trim(userId) <> '' THEN userId END) AS listeners
FROM (SELECT DISTINCT * FROM log_events) WHERE page = 'NextSong' GROUP BY 1, 2
"""

ARTIST_VARIANTS_SQL = """
SELECT artist_id, COUNT(*) AS descriptions, COUNT(DISTINCT artist_name) AS names,
       COUNT(DISTINCT coalesce(artist_location, chr(0) || 'null')) AS locations,
       COUNT(DISTINCT {'a': artist_latitude, 'b': artist_longitude}) AS coordinates
FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM songs)
GROUP BY artist_id HAVING COUNT(*) > 1
"""

WEEKLY_RETENTION_SQL = """
WITH uw AS (
  SELECT DISTINCT userId, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week
  FROM log_events WHERE page = 'NextSong' AND userId IS NOT NULL AND trim(userId) <> ''
),
c AS (SELECT userId, min(week) AS cohort_week FROM uw GROUP BY userId),
counts AS (
  SELECT c.cohort_week, CAST((uw.week - c.cohort_week) / 7 AS INTEGER) AS weeks_after, COUNT(*) AS users
  FROM uw JOIN c ON c.userId = uw.userId GROUP BY 1, 2
)
SELECT k.cohort_week, k.weeks_after, k.users, CAST(k.users AS DOUBLE) / s.users AS share
FROM counts k JOIN counts s ON s.cohort_week = k.cohort_week AND s.weeks_after = 0
"""
