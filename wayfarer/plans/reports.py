"""Reports on the segmented customers and their bookings, for campaigns and for data checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wayfarer.functions import (
    TRIP_MODEL_PERKS, USER_MODEL_PERKS, nan_or_null_to_zero, nan_to_null, parse_flag, parse_number, parse_time_text,
    perk_of,
)
from wayfarer.operators import clustering, cohort, features, profiling
from wayfarer.operators.classifiers import BoostedModel, BoostParams, HistogramBooster
from wayfarer.operators.cleaning import cutoff_literal, dedupe_rows
from wayfarer.operators.features import TRIP_FEATURES
from wayfarer.plans import trip_model, user_model, validation
from wayfarer.plans.common import materialize
from wayfarer.session import scratch_path
from wayfarer.sources import TravelTables, load_raw_tables


def _centre() -> Column:
    """Mean of each trip feature, which identifies a segment better than its arbitrary number."""
    return F.array(*[F.avg(F.col(c).cast("double")) for c in TRIP_FEATURES]).alias("centre")


def perk_by_home_country(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Active users per perk and home country; every country lists all four perks.

    A user whose rows name several countries counts in the first by name only.
    """
    rows = materialize(user_model.perk_assignment_dry_run(spark, data_dir, **params).select("user_id", "perk"), "perks")
    homes = load_raw_tables(spark, data_dir).users.groupBy("user_id").agg(F.min("home_country").alias("home_country"))
    perks = USER_MODEL_PERKS.values()
    counts = rows.join(homes, "user_id").groupBy("home_country").agg(
        F.count(F.lit(1)).alias("country_users"),
        F.array(*[F.struct(F.lit(p).alias("perk"), F.count_if(F.col("perk") == p).alias("users")) for p in perks])
        .alias("perks"))
    return counts.select("home_country", "country_users", F.inline("perks")).select(
        "home_country", "perk", "users", "country_users")


def monthly_booking_value(spark: SparkSession, data_dir: str, min_sessions: int = cohort.DEFAULT_MIN_SESSIONS,
                          start_date: str = cohort.DEFAULT_START_DATE) -> DataFrame:
    """Base fare and hotel spend of active users' trips by month of booking.

    Repeated booking rows and trips shared by several users count once; missing or
    unreadable amounts add nothing.
    """
    raw = load_raw_tables(spark, data_dir)
    trips = materialize(cohort.cohort_trips(raw.sessions, min_sessions, start_date), "cohort-trips")
    month, none = F.trunc("booking_date", "month").alias("month"), F.lit(0.0)
    flights = dedupe_rows(cohort.bookings_of_trips(raw.flights, trips)).select(
        month, F.coalesce(parse_number(F.col("base_fare_usd")), none).alias("fare"), none.alias("spend"))
    hotels = dedupe_rows(cohort.bookings_of_trips(raw.hotels, trips)).select(
        month, none.alias("fare"), nan_or_null_to_zero(F.col("total_amount")).alias("spend"))
    return flights.unionByName(hotels).groupBy("month").agg(
        F.sum("fare").alias("base_fare"), F.sum("spend").alias("hotel_spend"))


def _seconds(interval: Column) -> Column:
    parts = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    return sum((F.date_part(F.lit(p), interval) * n for p, n in parts.items()), F.lit(0)).cast("double")


def session_durations(sessions: DataFrame) -> DataFrame:
    """``user_id, session_id, seconds``: each session once, with its longest readable length."""
    length = parse_time_text(F.col("session_end")) - parse_time_text(F.col("session_start"))
    return (sessions.where("user_id is not null and session_id is not null")
            .select("user_id", "session_id", _seconds(length).alias("seconds")).where("seconds >= 0")
            .groupBy("user_id", "session_id").agg(F.max("seconds").alias("seconds")))


def session_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of session length, in seconds, for each traveller segment."""
    users = materialize(trip_model.traveller_segments_result(spark, data_dir).rows, "segments")
    lengths = session_durations(load_raw_tables(spark, data_dir).sessions).join(
        users.select("user_id", "cluster"), "user_id")
    quartiles = lengths.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("sessions"), F.percentile("seconds", F.array(*map(F.lit, (0.25, 0.5, 0.75)))).alias("q"))
    return users.groupBy("cluster").agg(_centre()).join(quartiles, "cluster", "left").select(
        "cluster", "centre", F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        *[F.col("q")[i].alias(name) for i, name in enumerate(("q25", "q50", "q75"))])


def discount_response(spark: SparkSession, data_dir: str, min_sessions: int = cohort.DEFAULT_MIN_SESSIONS,
                      start_date: str = cohort.DEFAULT_START_DATE) -> DataFrame:
    """How often active users book at each discount offered, for flights and hotels.

    No discount counts as 0. Cancelling sessions repeat the flags of a booking and are left
    out, and so is a discount without an amount.
    """
    sessions = load_raw_tables(spark, data_dir).sessions.where("session_id is not null")
    rows = cohort.cohort_sessions(sessions, min_sessions, start_date).where(~parse_flag(F.col("cancellation")))
    offers = [F.struct(F.lit(p).alias("product"),
                       F.when(parse_flag(F.col(f"{p}_discount")), nan_to_null(F.col(f"{p}_discount_amount")))
                       .otherwise(0.0).alias("discount"),
                       parse_flag(F.col(f"{p}_booked")).alias("booked")) for p in ("flight", "hotel")]
    return (rows.select(F.inline(F.array(*offers))).where("discount is not null").groupBy("product", "discount")
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_if("booked").alias("booked"))
            .withColumn("booking_rate", F.col("booked") / F.col("sessions")))


def trip_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips on which sessions and bookings disagree, one row per trip and issue.

    Rows are first summed by trip and user, so neither a busy user nor a repeated row matters.
    """
    raw, no = load_raw_tables(spark, data_dir), F.lit(False)
    marks = ("session", "flight_booked", "hotel_booked", "flight", "hotel")

    def rows(table: DataFrame, **true: Column) -> DataFrame:
        return table.where("trip_id is not null").select("trip_id", "user_id", *[true.get(m, no).alias(m) for m in marks])

    yes = F.lit(True)
    seen = (rows(raw.sessions.where("user_id is not null and session_id is not null"), session=yes,
                 flight_booked=parse_flag(F.col("flight_booked")), hotel_booked=parse_flag(F.col("hotel_booked")))
            .unionByName(rows(raw.flights, flight=yes)).unionByName(rows(raw.hotels, hotel=yes)))
    by_user = seen.groupBy("trip_id", "user_id").agg(*[F.bool_or(m).alias(m) for m in marks])
    trips = by_user.groupBy("trip_id").agg(
        *[F.bool_or(m).alias(m) for m in marks],
        F.bool_or(F.col("user_id").isNotNull() & ~F.col("session")).alias("stranger"))
    issues = {
        "no_session": "not session",
        "flight_missing": "session and flight_booked and not flight",
        "flight_unflagged": "session and flight and not flight_booked",
        "hotel_missing": "session and hotel_booked and not hotel",
        "hotel_unflagged": "session and hotel and not hotel_booked",
        "other_user": "session and stranger",
    }
    found = F.array_compact(F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in issues.items()]))
    return trips.select("trip_id", F.explode(found).alias("issue"))


def trip_features_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The trip-keyed features of the ``n`` active users with the lowest ids."""
    return profiling.preview(trip_model.trip_features_table(spark, data_dir), "user_id", n)


def features_as_of(silver: TravelTables, date: str) -> DataFrame:
    """Trip-keyed features when only sessions before ``date`` count, stored."""
    sessions = silver.sessions.where(F.col("session_start") < cutoff_literal(date))
    feats = trip_model.build_trip_features(TravelTables(silver.users, sessions, silver.flights, silver.hotels))
    return materialize(feats, "dated-features")


def segment_drift(spark: SparkSession, data_dir: str, fit_date: str = "2023-06-01",
                  check_date: str = "2023-08-01", k: int = 4) -> DataFrame:
    """How many users have left their segment between two dates, for each segment of the first date.

    Only sessions before a date count at that date. Scaling and segment means stay those of
    the first date, so a change is the user's and not the model's.
    """
    silver = trip_model.silver_tables(spark, data_dir)
    columns = list(TRIP_FEATURES)
    fitted = trip_model.segment_travellers(features_as_of(silver, fit_date), k=k)
    before = materialize(fitted.rows, "segments")
    scaled = features_as_of(silver, check_date).select(
        "user_id", *[v.alias(c) for c, v in clustering.minmax_columns(columns, fitted.ranges).items()])
    after = clustering.label_nearest(scaled, columns, fitted.result.centres, "now").select("user_id", "now")
    counts = materialize(before.join(after, "user_id").groupBy("cluster").agg(
        _centre(), F.count(F.lit(1)).alias("users"), F.count_if(F.col("now") != F.col("cluster")).alias("changed_users")),
        "drift")
    total = counts.agg(F.sum("changed_users") / F.sum("users")).first()[0]
    return counts.select("*", (F.col("changed_users") / F.col("users")).alias("changed_share"),
                         F.lit(total).cast("double").alias("total_share"))


def new_user_perks(spark: SparkSession, data_dir: str, n_rounds: int = 50, max_depth: int = 5, seed: int = 42,
                   model_path: str | None = None) -> DataFrame:
    """Segment and perk of users who are not active enough for the cohort, by a model trained on it.

    The model is saved to ``model_path`` and scores from there, as a later job would.
    """
    rows = validation.segment_rows(spark, data_dir)
    key, label = validation.KEY, validation.LABEL
    booster = HistogramBooster(BoostParams(n_rounds=n_rounds, max_depth=max_depth, seed=seed), validation.N_CLASSES,
                               validation.FEATURES, label_col=label, key=key)
    path = model_path or scratch_path(spark, "segment-model")
    booster.fit(rows.select(F.lit(0).alias("group"), key, label, F.lit(True).alias("_train"),
                            *validation.FEATURES)).save(path)
    silver = trip_model.silver_tables(spark, data_dir)
    totals = features.trip_totals(silver.flights, silver.hotels)
    everyone = features.session_behaviour(silver.sessions).join(features.user_trip_totals(silver.sessions, totals), key)
    scored = BoostedModel.load(spark, path).predict(everyone.join(rows.select(key), key, "left_anti"))
    return scored.select(key, *TRIP_FEATURES, F.col("prediction").cast("int").alias("cluster"),
                         F.array_max("probability").alias("probability"),
                         perk_of(F.col("prediction"), TRIP_MODEL_PERKS).alias("perk"))
