"""The trip-keyed model: silver cleaning, gold features, segments and diagnostics.

Bronze (raw) tables become silver tables with typed, filled columns and
recomputed hotel nights; duplicates are kept and only rows lacking keys are
dropped. Gold holds the cohort's rows and one feature row per active user.
Segments come from k-means on min-max scaled features; the perk map of this
model is ``TRIP_MODEL_PERKS``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from wayfarer.functions import (
    TRIP_MODEL_PERKS, nan_or_null_to_zero, parse_flag, parse_number, parse_time_text, perk_of, realistic_nights,
)
from wayfarer.operators import clustering, cohort, features, profiling, quality
from wayfarer.operators.cleaning import FLAG_COLUMNS
from wayfarer.operators.features import TRIP_FEATURES
from wayfarer.operators.skew import DEFAULT_ROWS_PER_TASK, hot_keys, salted_semi_join
from wayfarer.plans.common import default_run_id, materialize, resolve_out_dir
from wayfarer.sources import TravelTables, export_tables, load_raw_tables

SILVER_SESSION_COLUMNS = ("session_id", "user_id", "trip_id", "session_start", *FLAG_COLUMNS[:2],
                          "flight_discount_amount", "hotel_discount_amount", *FLAG_COLUMNS[2:4],
                          "page_clicks", "cancellation")


def silver_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions with both keys, parsed start, boolean flags and zero-filled amounts."""
    return (sessions.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
            .select("session_id", "user_id", "trip_id",
                    parse_time_text(F.col("session_start")).alias("session_start"),
                    parse_flag(F.col("flight_discount")).alias("flight_discount"),
                    parse_flag(F.col("hotel_discount")).alias("hotel_discount"),
                    nan_or_null_to_zero(F.col("flight_discount_amount")).alias("flight_discount_amount"),
                    nan_or_null_to_zero(F.col("hotel_discount_amount")).alias("hotel_discount_amount"),
                    parse_flag(F.col("flight_booked")).alias("flight_booked"),
                    parse_flag(F.col("hotel_booked")).alias("hotel_booked"),
                    "page_clicks",
                    parse_flag(F.col("cancellation")).alias("cancellation")))


def silver_flights(flights: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flights with a trip; bags and fare as numbers, unreadable as 0. Columns in ``keep`` stay as they are."""
    return (flights.where(F.col("trip_id").isNotNull())
            .select("trip_id", *keep,
                    F.coalesce(parse_number(F.col("checked_bags")), F.lit(0.0)).alias("checked_bags"),
                    F.coalesce(parse_number(F.col("base_fare_usd")), F.lit(0.0)).alias("base_fare_usd")))


def silver_hotels(hotels: DataFrame, checkout_hour: int = 11, grace_hours: int = 1,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Hotels with a trip; nights recomputed from the stay times, price as a number. Columns in ``keep`` stay."""
    nights = realistic_nights(parse_time_text(F.col("check_in_time")), parse_time_text(F.col("check_out_time")),
                              checkout_hour, grace_hours)
    return (hotels.where(F.col("trip_id").isNotNull())
            .select("trip_id", *keep, F.coalesce(nights, F.lit(0).cast("bigint")).alias("nights"),
                    F.coalesce(parse_number(F.col("hotel_per_room_usd")), F.lit(0.0)).alias("hotel_per_room_usd")))


def build_silver(tables: TravelTables) -> TravelTables:
    """The four silver tables; silver users are the distinct users of silver sessions."""
    sessions = silver_sessions(tables.sessions)
    return TravelTables(users=sessions.select("user_id").distinct(), sessions=sessions,
                        flights=silver_flights(tables.flights), hotels=silver_hotels(tables.hotels))


def silver_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> TravelTables:
    return build_silver(load_raw_tables(spark, data_dir, fmt))


def build_trip_features(silver: TravelTables, min_sessions: int = cohort.DEFAULT_MIN_SESSIONS,
                        start_date: str = cohort.DEFAULT_START_DATE) -> DataFrame:
    return features.trip_features(silver.sessions, silver.flights, silver.hotels, min_sessions, start_date)


# Jobs


def silver_build(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_id: str | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Write users_silver, sessions_silver, flights_silver and hotels_silver.

    A table that fails to write is reported with null rows; the others are
    still written.
    """
    run_id = run_id or default_run_id()
    root = f"{resolve_out_dir(spark, out_dir, 'silver')}/{run_id}"
    silver = silver_tables(spark, data_dir, fmt)
    statuses = export_tables({f"{name}_silver": df for name, df in silver.items()}, root)
    rows = [(s.table_name[: -len("_silver")], s.rows) for s in statuses]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def trip_features_table(spark: SparkSession, data_dir: str, min_sessions: int = cohort.DEFAULT_MIN_SESSIONS,
                        start_date: str = cohort.DEFAULT_START_DATE, fmt: str = "parquet") -> DataFrame:
    """Trip-keyed features of active users, unscaled and unlabelled (not written)."""
    return build_trip_features(silver_tables(spark, data_dir, fmt), min_sessions, start_date)


def gold_trip_features(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       run_id: str | None = None, min_sessions: int = cohort.DEFAULT_MIN_SESSIONS,
                       start_date: str = cohort.DEFAULT_START_DATE,
                       rows_per_task: int = DEFAULT_ROWS_PER_TASK, fmt: str = "parquet") -> DataFrame:
    """Write the cohort's gold tables and the feature table; return the features.

    Gold sessions are the cohort users' silver sessions (a salted semi join,
    since one account holds a large share of all sessions); gold flights and
    hotels are those of the cohort users' trips.
    """
    run_id = run_id or default_run_id()
    root = f"{resolve_out_dir(spark, out_dir, 'gold')}/{run_id}"
    silver = silver_tables(spark, data_dir, fmt)
    feats = materialize(build_trip_features(silver, min_sessions, start_date), f"trip-features-{run_id}")
    counts = silver.sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("session_rows"))
    members = feats.select("user_id")
    hot = hot_keys(counts, "user_id", "session_rows", rows_per_task)
    gold_sessions = salted_semi_join(silver.sessions, members, "user_id", hot)
    _export_gold({"users_gold": members, "sessions_gold": gold_sessions, "user_features_gold": feats}, root)
    # The cohort's trips come from the sessions just written, so their wide join runs once.
    written = spark.read.parquet(f"{root}/sessions_gold")
    trips = written.where(F.col("trip_id").isNotNull()).select("trip_id").distinct()
    _export_gold({"flights_gold": cohort.bookings_of_trips(silver.flights, trips),
                  "hotels_gold": cohort.bookings_of_trips(silver.hotels, trips)}, root)
    return feats


def _export_gold(tables: dict[str, DataFrame], root: str) -> None:
    failed = [s for s in export_tables(tables, root) if not s.ok]
    if failed:
        raise RuntimeError(f"gold export failed for {[s.table_name for s in failed]}: {failed[0].error}")


def session_behaviour(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Sessions, cancellation share and discount share per user."""
    return features.session_behaviour(silver_tables(spark, data_dir, fmt).sessions)


def trip_totals(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Nights, checked bags and base fare per trip."""
    silver = silver_tables(spark, data_dir, fmt)
    return features.trip_totals(silver.flights, silver.hotels)


def user_trip_totals(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Trip totals attributed to users through their distinct user-trip pairs."""
    silver = silver_tables(spark, data_dir, fmt)
    return features.user_trip_totals(silver.sessions, features.trip_totals(silver.flights, silver.hotels))


def distinct_user_trips(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Each distinct user-trip pairing with its session rows and whether any cancelled."""
    s = load_raw_tables(spark, data_dir, fmt).sessions
    keyed = s.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull() & F.col("trip_id").isNotNull())
    return (keyed.groupBy("user_id", "trip_id")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.bool_or(parse_flag(F.col("cancellation"))).alias("cancelled")))


@dataclass
class Segments:
    """Trip-keyed segmentation: unscaled rows with labels, scaled rows, k-means result."""

    rows: DataFrame
    scaled: DataFrame
    result: clustering.KMeansResult
    ranges: dict


def segment_travellers(feats: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 300) -> Segments:
    """Scale the features, cluster the scaled vectors, label the unscaled rows, attach perks."""
    columns = list(TRIP_FEATURES)
    n = feats.count()
    if n < k:
        raise clustering.TooFewRows(f"{n} cohort users cannot form {k} segments")
    ranges = clustering.column_ranges(feats, columns)
    scaled = feats.select("user_id", *[v.alias(c) for c, v in clustering.minmax_columns(columns, ranges).items()])
    result = clustering.kmeans(scaled, columns, k=k, seed=seed, max_iter=max_iter, label_col="cluster")
    labels = result.labels.select("user_id", "cluster")
    rows = (feats.join(labels, "user_id")
            .withColumn("perk", perk_of(F.col("cluster"), TRIP_MODEL_PERKS))
            .select("user_id", *columns, F.col("cluster").cast("int"), "perk"))
    return Segments(rows, scaled, result, ranges)


def traveller_segments_result(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 42,
                              fmt: str = "parquet", run_id: str | None = None, max_iter: int = 300) -> Segments:
    run_id = run_id or default_run_id()
    feats = materialize(trip_features_table(spark, data_dir, fmt=fmt), f"trip-features-{run_id}")
    return segment_travellers(feats, k=k, seed=seed, max_iter=max_iter)


def traveller_segments(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_id: str | None = None,
                       k: int = 4, seed: int = 42, fmt: str = "parquet", max_iter: int = 300) -> DataFrame:
    """Segment active users on scaled trip-keyed features; write the segment profile."""
    run_id = run_id or default_run_id()
    seg = traveller_segments_result(spark, data_dir, k=k, seed=seed, fmt=fmt, run_id=run_id, max_iter=max_iter)
    root = resolve_out_dir(spark, out_dir, "segments")
    profile = profiling.cluster_profile(seg.rows, seg.scaled, TRIP_FEATURES, label_col="cluster")
    profile.write.mode("overwrite").parquet(f"{root}/segment_profile_{run_id}")
    return seg.rows


def minmax_scaled_features(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The six trip-keyed features min-max scaled over all active users."""
    columns = list(TRIP_FEATURES)
    feats, ranges = clustering.store_with_ranges(trip_features_table(spark, data_dir, fmt=fmt), columns, "trip-features")
    return feats.select("user_id", *[v.alias(c) for c, v in clustering.minmax_columns(columns, ranges).items()])


def feature_correlations(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Pearson correlation for every ordered pair of the six unscaled features."""
    return clustering.correlation_pairs(trip_features_table(spark, data_dir, fmt=fmt), TRIP_FEATURES)


def elbow_curve(spark: SparkSession, data_dir: str, ks=range(1, 11), seed: int = 42, fmt: str = "parquet",
                max_iter: int = 300) -> DataFrame:
    """Within-cluster sum of squares for each k on the scaled features."""
    scaled = materialize(minmax_scaled_features(spark, data_dir, fmt=fmt), "scaled-trip-features")
    curve = clustering.elbow_curve(scaled, list(TRIP_FEATURES), ks=ks, seed=seed, max_iter=max_iter)
    return spark.createDataFrame([(int(k), float(w)) for k, w in curve], "k int, wcss double")


def pca_projection(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Each user's scaled features projected on the first two principal components."""
    scaled = materialize(minmax_scaled_features(spark, data_dir, fmt=fmt), "scaled-trip-features")
    columns = list(TRIP_FEATURES)
    means, components, _ = clustering.principal_components(scaled, columns, 2)
    return clustering.project(scaled, columns, means, components).select("user_id", "pc1", "pc2")


def trip_feature_ranges(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Range rules on the trip-keyed feature table."""
    return quality.check_rules(trip_features_table(spark, data_dir, fmt=fmt), quality.TRIP_FEATURE_RULES)


def approx_feature_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000,
                             fmt: str = "parquet") -> DataFrame:
    """Approximate quartiles of each trip-keyed feature over active users."""
    return profiling.approx_quartiles(trip_features_table(spark, data_dir, fmt=fmt), TRIP_FEATURES, accuracy)
