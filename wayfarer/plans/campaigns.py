"""Jobs that prepare perk campaigns: who to leave out, what a perk would cost, which perk suits whom."""

from __future__ import annotations

import datetime as dt
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wayfarer.functions import nan_or_null_to_zero, parse_number, parse_time_text
from wayfarer.operators import clustering, cohort
from wayfarer.operators.cleaning import dedupe_rows
from wayfarer.operators.features import TRIP_FEATURES
from wayfarer.operators.overlaps import simultaneous_sessions
from wayfarer.operators.snapshots import trip_feature_snapshots
from wayfarer.plans import trip_model
from wayfarer.plans.common import default_run_id, materialize, resolve_out_dir
from wayfarer.sources import load_raw_tables

#: First days of the months at which past features are wanted.
SNAPSHOT_DATES = tuple(dt.date(2023, month, 1) for month in range(2, 10))

#: The behaviour that makes each perk worth having.
PERK_FEATURES = {
    "Exclusive Discounts": "discount_usage_rate",
    "Free Checked Bag": "total_checked_bags",
    "No Cancellation Fees": "cancellation_rate",
    "1 Night Free with Flight": "total_nights",
}


def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with several sessions open at once, which several people seem to share."""
    sessions = load_raw_tables(spark, data_dir).sessions
    return simultaneous_sessions(sessions.select(
        "user_id", "session_id", parse_time_text(F.col("session_start")).alias("start"),
        parse_time_text(F.col("session_end")).alias("end")))


def cancellation_exposure(spark: SparkSession, data_dir: str, min_sessions: int = cohort.DEFAULT_MIN_SESSIONS,
                          start_date: str = cohort.DEFAULT_START_DATE) -> DataFrame:
    """Active users' cancelled trips and their value by days of notice before travel.

    A trip counts once, on the day it was first cancelled, and so does a repeated booking
    row. Notice is negative for a trip that had begun, and null if either day is unknown.
    """
    raw = load_raw_tables(spark, data_dir)
    silver = trip_model.silver_sessions(raw.sessions)
    counts = materialize(cohort.session_counts(silver, start_date), "session-counts")
    cancelled = (silver.where("cancellation and trip_id is not null")
                 .groupBy("user_id", "trip_id").agg(F.min("session_start").alias("cancelled")))
    trips = materialize(cohort.cohort_rows(cancelled, counts, min_sessions).groupBy("trip_id")
                        .agg(F.min("cancelled").cast("date").alias("cancelled")), "cancelled-trips")
    day, none = F.lit(None).cast("date"), F.lit(0.0)
    flights = dedupe_rows(cohort.bookings_of_trips(raw.flights, trips)).select(
        "trip_id", day.alias("cancelled"), F.col("departure_time").cast("date").alias("begins"),
        F.coalesce(parse_number(F.col("base_fare_usd")), none).alias("fare"), none.alias("spend"))
    hotels = dedupe_rows(cohort.bookings_of_trips(raw.hotels, trips)).select(
        "trip_id", day.alias("cancelled"), parse_time_text(F.col("check_in_time")).cast("date").alias("begins"),
        none.alias("fare"), nan_or_null_to_zero(F.col("total_amount")).alias("spend"))
    rows = trips.select("trip_id", "cancelled", day.alias("begins"), none.alias("fare"), none.alias("spend"))
    valued = rows.unionByName(flights).unionByName(hotels).groupBy("trip_id").agg(
        F.datediff(F.min("begins"), F.min("cancelled")).alias("notice_days"),
        F.sum("fare").alias("fare"), F.sum("spend").alias("spend"))
    return valued.groupBy("notice_days").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("base_fare"), F.sum("spend").alias("hotel_spend"))


def feature_history(spark: SparkSession, data_dir: str, dates: tuple[dt.date, ...] = SNAPSHOT_DATES) -> DataFrame:
    """Active users' trip-keyed features as known at each date, to test segments on the past without hindsight."""
    raw = load_raw_tables(spark, data_dir)
    return trip_feature_snapshots(trip_model.silver_sessions(raw.sessions),
                                  trip_model.silver_flights(raw.flights, keep=("booking_date",)),
                                  trip_model.silver_hotels(raw.hotels, keep=("booking_date",)), list(dates))


def match_perks(means: dict[int, dict[str, float]], overall: dict[str, float]) -> dict[int, tuple[str, float]]:
    """The perk and its fit for each segment, so that all fits together are as large as can be.

    A fit is the segment's mean of the perk's feature over the mean of all users, 0 if that is 0.
    """
    def fit(segment: int, perk: str) -> float:
        feature = PERK_FEATURES[perk]
        return means[segment][feature] / overall[feature] if overall[feature] else 0.0

    best = max(permutations(PERK_FEATURES, len(means)), key=lambda perks: sum(map(fit, sorted(means), perks)))
    return {segment: (perk, fit(segment, perk)) for segment, perk in zip(sorted(means), best, strict=True)}


def perk_matching(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_id: str | None = None) -> DataFrame:
    """Give each traveller segment the perk that suits its behaviour, whatever number the segment has.

    Also writes the map from segment to perk with the segment's feature means.
    """
    rows = materialize(trip_model.traveller_segments_result(spark, data_dir).rows, "segments")
    averages = [F.avg(feature).alias(feature) for feature in PERK_FEATURES.values()]
    means = {r["cluster"]: r.asDict() for r in rows.groupBy("cluster").agg(*averages).collect()}
    chosen = match_perks(means, rows.agg(*averages).first().asDict())
    listed = spark.createDataFrame(
        [(segment, perk, fit, *[means[segment][f] for f in PERK_FEATURES.values()]) for segment, (perk, fit) in chosen.items()],
        "cluster int, perk string, fit double, " + ", ".join(f"{f} double" for f in PERK_FEATURES.values()))
    listed.write.parquet(f"{resolve_out_dir(spark, out_dir, 'segment-perks')}/{run_id or default_run_id()}")
    return rows.select("user_id", "cluster").join(F.broadcast(listed.select("cluster", "perk", "fit")), "cluster").select(
        "user_id", "cluster", "perk", "fit")


def segment_refinement(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Split the segment with the most varied behaviour in two; users of other segments are in part 0."""
    columns = list(TRIP_FEATURES)
    labels = materialize(trip_model.traveller_segments_result(spark, data_dir).result.labels, "scaled-segments")
    spreads = {r["cluster"]: r["spread"] for r in labels.groupBy("cluster").agg(
        sum((F.var_pop(c) for c in columns), F.lit(0.0)).alias("spread")).collect()}
    widest = min(spreads, key=lambda cluster: (-spreads[cluster], cluster))
    part = F.lit(0)
    if spreads[widest] > 0:
        halves = clustering.kmeans(labels.where(F.col("cluster") == widest).drop("cluster"), columns, k=2, seed=seed)
        part = F.when(F.col("cluster") == widest, clustering.nearest_centre(columns, halves.centres)["cluster"]).otherwise(0)
    spread = F.element_at(F.create_map(*[F.lit(v) for item in spreads.items() for v in item]), F.col("cluster"))
    return labels.select("user_id", F.col("cluster").cast("int"), part.cast("int").alias("part"), spread.alias("spread"))
