"""Sessions arriving over time: batch upserts and Structured Streaming jobs.

* ``upsert_sessions`` adds a batch of raw sessions to a silver table, which
  ``latest_sessions`` reads as the latest version of each session (a corrected
  re-export repeats a session with a later end and more clicks).
* ``run_session_ingest`` appends typed silver rows from a folder of raw
  session files as a stream. The file sink's log and the checkpoint make every
  raw row land exactly once, across stops and restarts.
* ``run_active_user_counts`` keeps a running count of sessions since the
  cohort cutoff per user in streaming state and stores the changed counts of
  each micro-batch; ``active_user_counts`` reads the largest count per user.

No watermark is set: late sessions still count, and the state holds one small
row per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType

from wayfarer.functions import parse_flag, parse_time_text
from wayfarer.operators.cleaning import cutoff_literal
from wayfarer.operators.cohort import DEFAULT_MIN_SESSIONS, DEFAULT_START_DATE
from wayfarer.plans.trip_model import silver_sessions
from wayfarer.sources.tables import SESSIONS_SCHEMA
from wayfarer.streaming.upsert import create_table, latest_rows, read_batches, write_batch

#: The size of new files that one micro-batch reads, at most; a larger file makes one of its own.
BATCH_SIZE = 2 ** 30

UPSERT_SCHEMA = StructType([
    StructField("session_id", StringType()), StructField("user_id", LongType()),
    StructField("trip_id", StringType()), StructField("session_start", TimestampNTZType()),
    StructField("session_end", TimestampNTZType()), StructField("page_clicks", LongType()),
    StructField("cancellation", BooleanType()),
])

ACTIVE_SCHEMA = StructType([
    StructField("user_id", LongType()), StructField("recent_sessions", LongType()),
    StructField("active", BooleanType()),
])


def upsert_rows(sessions: DataFrame) -> DataFrame:
    """Raw sessions with both keys, typed for the keyed silver table."""
    return (sessions.where(F.col("session_id").isNotNull() & F.col("user_id").isNotNull())
            .select("session_id", "user_id", "trip_id",
                    parse_time_text(F.col("session_start")).alias("session_start"),
                    parse_time_text(F.col("session_end")).alias("session_end"),
                    "page_clicks", parse_flag(F.col("cancellation")).alias("cancellation")))


def upsert_sessions(batch: DataFrame, path: str, number: int) -> None:
    """Add raw sessions to the silver table at ``path`` as batch ``number``."""
    write_batch(upsert_rows(batch), path, number)


def latest_sessions(spark: SparkSession, path: str) -> DataFrame:
    """One row per ``session_id`` of the silver table: the latest end wins, then more clicks."""
    return latest_rows(read_batches(spark, path, UPSERT_SCHEMA), "session_id", ["session_end", "page_clicks"])


def in_file_order(df: DataFrame, n_batches: int) -> DataFrame:
    """Number rows into ``n_batches`` consecutive batches by their position in the files.

    The position is the file's offset (rows of the files before it, by path)
    plus the row's index inside its file; per-file counts are one small
    aggregation. Returns ``df`` with a ``batch`` column.
    """
    located = df.select("*", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.row_index").alias("_row"))
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = (per_file.withColumn("_offset", F.sum("_n").over(Window.orderBy("_file")) - F.col("_n"))
               .withColumn("_total", F.sum("_n").over(Window.partitionBy())))
    position = F.col("_offset") + F.col("_row")
    return (located.join(F.broadcast(offsets), "_file")
            .withColumn("batch", F.floor(position * F.lit(n_batches) / F.col("_total")).cast("int"))
            .drop("_file", "_row", "_n", "_offset", "_total"))


def batch_limit(max_files_per_trigger: int | None) -> dict[str, str]:
    """The option that limits a micro-batch: by files if their number is given, else by size.

    A micro-batch has a fixed cost, so small files are read together.
    """
    return {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {"maxBytesPerTrigger": str(BATCH_SIZE)}


def session_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw session files of ``landing_dir`` as a stream, oldest file first."""
    return (spark.readStream.schema(SESSIONS_SCHEMA)
            .options(**batch_limit(max_files_per_trigger))
            .option("latestFirst", False)
            .parquet(landing_dir))


def run_session_ingest(spark: SparkSession, landing_dir: str, silver_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append silver sessions for every file not yet ingested, then stop.

    Uses the available-now trigger, so one call drains what has landed in as
    few micro-batches as ``batch_limit`` allows; calling it again
    later resumes from the checkpoint.
    """
    query = (silver_sessions(session_stream(spark, landing_dir, max_files_per_trigger))
             .writeStream.format("parquet")
             .option("path", silver_dir)
             .option("checkpointLocation", checkpoint)
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def recent_session_counts(stream: DataFrame, min_sessions: int = DEFAULT_MIN_SESSIONS,
                          start_date: str = DEFAULT_START_DATE) -> DataFrame:
    """Running ``(user_id, recent_sessions, active)`` over a session stream."""
    start = parse_time_text(F.col("session_start"))
    return (stream.where(F.col("user_id").isNotNull() & (start >= cutoff_literal(start_date)))
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("recent_sessions"))
            .withColumn("active", F.col("recent_sessions") >= F.lit(int(min_sessions))))


def active_user_counts(spark: SparkSession, path: str) -> DataFrame:
    """The newest count of each user; counts only grow, so it is the largest."""
    return latest_rows(read_batches(spark, path, ACTIVE_SCHEMA), "user_id", ["recent_sessions"])


def run_active_user_counts(spark: SparkSession, landing_dir: str, path: str, checkpoint: str,
                           min_sessions: int = DEFAULT_MIN_SESSIONS, start_date: str = DEFAULT_START_DATE,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Update per-user counts for every file not yet read, then stop.

    The aggregation runs in update mode: each micro-batch emits only the users
    whose count changed, and those rows become a batch of the table at ``path``
    under the micro-batch's id, so publishing costs the changed rows, not the
    whole table. A replayed micro-batch after a failure emits the same totals
    and replaces its own partition, so it changes nothing.
    """
    create_table(spark, path, ACTIVE_SCHEMA)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*ACTIVE_SCHEMA.names), path, batch_id)

    counts = recent_session_counts(session_stream(spark, landing_dir, max_files_per_trigger),
                                   min_sessions, start_date)
    query = (counts.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(publish)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query
