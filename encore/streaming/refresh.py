"""Incremental refresh of the hourly plays, users and time tables from new event files.

Only files not seen before are processed (the file source records them in the
checkpoint). Each micro-batch is a slice of the tables, so a batch replayed
after a failure takes the place of its own earlier attempt. The users seen so
far are the state of a stream of their own, keyed by user: a batch looks up only
the users it names, however many came before. With a fixed song catalogue the
result equals a full batch rebuild. ``merge_batches`` joins the small files that
batches leave, also while the streams run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.plans.hourly import hourly_tables
from encore.plans.listening import songplays_hourly, time_hourly, users_hourly
from encore.session import use_utc
from encore.streaming.events import _run, event_stream, prefer_disk_state

#: Batches whose files are merged with one another.
BATCHES_TOGETHER = 1000


def refresh_batch(spark: SparkSession, batch: DataFrame, batch_id: int, songs: DataFrame, target: str) -> None:
    """Put one micro-batch's plays and time rows into the tables below ``target``."""
    tables, this = hourly_tables(spark, target), spark.createDataFrame([(batch_id,)], "slice long")
    tables["songplays"].replace(songplays_hourly(batch, songs), F.lit(batch_id), this)
    tables["time"].replace(time_hourly(tables["songplays"].read(str(batch_id))), F.lit(batch_id), this)


def add_users(spark: SparkSession, users: DataFrame, batch_id: int, target: str) -> None:
    """Put the users that a micro-batch saw first into the users table."""
    hourly_tables(spark, target)["users"].replace(users, F.lit(batch_id), spark.createDataFrame([(batch_id,)], "slice long"))


def run_incremental_refresh(spark: SparkSession, source_dir: str, songs: DataFrame, target: str, checkpoint: str,
                            fmt: str = "json", once: bool = True, files_per_batch: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Process new event files into ``target``, plays in one stream and new users in another; with ``once`` catch up and stop."""
    use_utc(spark)
    prefer_disk_state(spark)
    events = event_stream(spark, source_dir, fmt, files_per_batch)
    plays = events.writeStream.foreachBatch(lambda batch, batch_id: refresh_batch(spark, batch, batch_id, songs, target))
    users = users_hourly(events).writeStream.foreachBatch(lambda batch, batch_id: add_users(spark, batch, batch_id, target))
    return (_run(plays.option("checkpointLocation", f"{checkpoint}/plays"), once),
            _run(users.option("checkpointLocation", f"{checkpoint}/users"), once))


def merge_batches(spark: SparkSession, target: str) -> None:
    """Join the small files of every thousand batches, in each table."""

    def thousand(batch: Column) -> Column:
        return F.floor(batch.cast("long") / BATCHES_TOGETHER)

    for table in hourly_tables(spark, target).values():
        table.merge(thousand)


def refreshed_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A refreshed table as one DataFrame."""
    return hourly_tables(spark, target)[name].read()
