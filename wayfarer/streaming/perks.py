"""Keep active users' features, segment and perk up to date while sessions and bookings arrive.

Sessions, flights and hotels are read as one stream. Each micro-batch stores its rows and
then works out anew the features of the users it touches: those with a new session, and
those whose trips got a booking. Features always come from all stored rows of a user, so
neither the order nor the batching of arrivals matters. Segments stay as they were fitted.

Stored rows and published perks are partitioned by micro-batch. After a failure Spark
repeats the last micro-batch, which replaces its own partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from wayfarer.functions import TRIP_MODEL_PERKS, perk_of
from wayfarer.operators import clustering
from wayfarer.operators.cohort import DEFAULT_MIN_SESSIONS, DEFAULT_START_DATE
from wayfarer.operators.features import TRIP_FEATURES, trip_features
from wayfarer.plans import trip_model
from wayfarer.session import materialize
from wayfarer.sources.tables import RAW_SCHEMAS
from wayfarer.streaming.sessions import batch_limit
from wayfarer.streaming.upsert import create_table, latest_rows, read_batches, write_batch

ARRIVALS = StructType([
    StructField("kind", StringType()), StructField("user_id", LongType()), StructField("trip_id", StringType()),
    StructField("session_start", TimestampNTZType()), StructField("cancellation", BooleanType()),
    StructField("flight_discount", BooleanType()), StructField("hotel_discount", BooleanType()),
    StructField("checked_bags", DoubleType()), StructField("base_fare_usd", DoubleType()), StructField("nights", LongType()),
])

PERKS = StructType([
    StructField("user_id", LongType()), StructField("total_sessions", LongType()),
    StructField("cancellation_rate", DoubleType()), StructField("discount_usage_rate", DoubleType()),
    StructField("total_nights", LongType()), StructField("total_checked_bags", DoubleType()),
    StructField("total_base_fare", DoubleType()), StructField("cluster", IntegerType()),
    StructField("centre", ArrayType(DoubleType())), StructField("perk", StringType()), StructField("update", LongType()),
])


@dataclass(frozen=True)
class FittedSegments:
    """The scaling and the centres of segments that no longer change."""

    ranges: dict[str, tuple[float | None, float | None]]
    centres: list[list[float]]

    def assign(self, feats: DataFrame) -> DataFrame:
        """Add each row's nearest segment as ``cluster``, with its ``centre`` and ``perk``."""
        columns = list(TRIP_FEATURES)
        scaled = feats.select("*", F.struct(*[v.alias(c) for c, v in clustering.minmax_columns(columns, self.ranges).items()])
                              .alias("_scaled"))
        nearest = clustering.nearest_centre([f"_scaled.{c}" for c in columns], self.centres)["cluster"]
        centres = F.array(*[F.array(*map(F.lit, centre)) for centre in self.centres])
        return (scaled.withColumn("cluster", nearest.cast("int")).drop("_scaled")
                .withColumn("centre", F.get(centres, F.col("cluster")))
                .withColumn("perk", perk_of(F.col("cluster"), TRIP_MODEL_PERKS)))


def arrivals(spark: SparkSession, landing: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """The files landing in the folders for ``sessions``, ``flights`` and ``hotels`` as one stream of silver rows."""
    clean = {"sessions": trip_model.silver_sessions, "flights": trip_model.silver_flights, "hotels": trip_model.silver_hotels}
    merged = None
    for kind, silver in clean.items():
        rows = silver(spark.readStream.schema(RAW_SCHEMAS[kind]).options(**batch_limit(max_files_per_trigger))
                      .parquet(landing[kind])).withColumn("kind", F.lit(kind))
        rows = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in ARRIVALS.fields])
        merged = rows if merged is None else merged.unionByName(rows)
    return merged


def features_of_touched(rows: DataFrame, new: DataFrame, min_sessions: int, start_date: str) -> DataFrame:
    """Features of the active users that ``new`` rows concern, from all ``rows``."""
    sessions = rows.where("kind = 'sessions'")
    booked = new.where("kind != 'sessions'").select("trip_id").distinct()
    touched = materialize(new.where("kind = 'sessions'").select("user_id")
                          .unionByName(sessions.join(booked, "trip_id", "left_semi").select("user_id")).distinct(), "touched-users")
    theirs = sessions.join(touched, "user_id", "left_semi")
    return trip_features(theirs, rows.where("kind = 'flights'"), rows.where("kind = 'hotels'"), min_sessions, start_date)


def run_perk_updates(spark: SparkSession, landing: dict[str, str], root: str, checkpoint: str, segments: FittedSegments,
                     min_sessions: int = DEFAULT_MIN_SESSIONS, start_date: str = DEFAULT_START_DATE,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish perks for every file not yet read, then stop; a later call goes on from ``checkpoint``."""
    create_table(spark, f"{root}/perks", PERKS)

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write_batch(batch, f"{root}/arrivals", batch_id)
        stored = session.read.schema(ARRIVALS).parquet(f"{root}/arrivals")
        feats = features_of_touched(stored, stored.where(F.col("batch") == batch_id), min_sessions, start_date)
        write_batch(segments.assign(feats).withColumn("update", F.lit(batch_id).cast("long")), f"{root}/perks", batch_id)

    query = (arrivals(spark, landing, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(publish).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def current_perks(spark: SparkSession, root: str) -> DataFrame:
    """The newest features, segment and perk of every active user."""
    return latest_rows(read_batches(spark, f"{root}/perks", PERKS), "user_id", ["update"]).drop("update")
