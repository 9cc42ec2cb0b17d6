"""Streaming jobs over event files arriving in a folder.

Each job reads the folder as a file stream with the declared event layout,
keeps its progress in a checkpoint folder, and can run continuously or as
``availableNow`` catch-up runs; a restart resumes from the checkpoint and
reaches the same final result. Exact de-duplication must remember every
event seen, however far apart copies arrive, so it keeps unbounded state.
Stateful jobs therefore switch a session that still uses the in-memory
default to the RocksDB state store, which keeps state on local disk and
checkpoints it incrementally, before they first start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.functions.time import epoch_ms_to_timestamp
from encore.plans.listening import PLAY_PAGE
from encore.schemas import LOG_EVENTS_RAW


def event_stream(spark: SparkSession, source_dir: str, fmt: str = "json", max_files_per_trigger: int | None = None) -> DataFrame:
    """The event folder as a stream of files, read with the declared layout."""
    reader = spark.readStream.schema(LOG_EVENTS_RAW).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_disk_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session chose a provider of its own."""
    if spark.conf.get(STATE_STORE_KEY, DEFAULT_STATE_STORE) == DEFAULT_STATE_STORE:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)


def _run(writer, once: bool) -> StreamingQuery:
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
    return query


def hourly_play_counts(events: DataFrame) -> DataFrame:
    """Plays and paid plays per UTC event-time hour; exact copies count once.

    No watermark: a late row always lands in its own hour, so every hour's
    count stays open and state holds every distinct play.
    """
    plays = events.filter(F.col("page") == PLAY_PAGE).dropDuplicates()
    hour = F.window(epoch_ms_to_timestamp("ts"), "1 hour")
    return plays.groupBy(hour.alias("w")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(F.col("level") == "paid").alias("paid_plays")
    ).select(F.col("w.start").alias("window_start"), "plays", "paid_plays")


def first_plays(events: DataFrame) -> DataFrame:
    """Each identified user's earliest play (ties: smaller session, then item)."""
    plays = events.filter(
        (F.col("page") == PLAY_PAGE) & F.col("userId").isNotNull() & (F.trim("userId") != "")
    )
    order = F.struct("ts", "sessionId", "itemInSession")
    first = plays.groupBy("userId").agg(
        F.min_by(F.struct("ts", "song", "artist"), order).alias("__first")
    )
    return first.select(
        "userId",
        epoch_ms_to_timestamp(F.col("__first.ts")).alias("first_play"),
        F.col("__first.song").alias("song"),
        F.col("__first.artist").alias("artist"),
    )


def _replace_with(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return write


def run_hourly_play_counts(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                           fmt: str = "json", once: bool = True) -> StreamingQuery:
    """Maintain the hourly counts at ``target``; each trigger replaces it with the full result."""
    prefer_disk_state(spark)
    counts = hourly_play_counts(event_stream(spark, source_dir, fmt))
    writer = (counts.writeStream.outputMode("complete").foreachBatch(_replace_with(target))
              .option("checkpointLocation", checkpoint))
    return _run(writer, once)


def run_event_dedup(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                    fmt: str = "json", once: bool = True) -> StreamingQuery:
    """Append each distinct event to ``target`` once; the file sink commits exactly once per batch."""
    prefer_disk_state(spark)
    distinct = event_stream(spark, source_dir, fmt).dropDuplicates()
    writer = (distinct.writeStream.outputMode("append").format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint))
    return _run(writer, once)


def run_first_plays(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                    fmt: str = "json", once: bool = True) -> StreamingQuery:
    """Maintain each user's first play at ``target``; late earlier plays replace the answer."""
    prefer_disk_state(spark)
    first = first_plays(event_stream(spark, source_dir, fmt))
    writer = (first.writeStream.outputMode("complete").foreachBatch(_replace_with(target))
              .option("checkpointLocation", checkpoint))
    return _run(writer, once)
