"""Per-user and per-trip aggregates behind both feature tables.

User-keyed model: bookings carry their ``user_id``; features are session
count, hotel nights (whole 24-hour periods), mean booking discount rate and
booking count.

Trip-keyed model: bookings reach users through the ``trip_id`` of their
sessions; features are session count, cancellation and discount shares, and
the nights, checked bags and base fare of the user's trips.

Each builder projects its inputs to a narrow common shape, unions them and
aggregates once by key. Partial aggregation runs before the shuffle, so a
user with a huge share of the rows costs one partial row per input task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wayfarer.functions import discount_rate, elapsed_nights, as_timestamp
from wayfarer.operators.cleaning import cutoff_literal, session_start_column
from wayfarer.operators.cohort import DEFAULT_MIN_SESSIONS, DEFAULT_START_DATE, qualifies

USER_FEATURES = ("total_sessions", "total_nights", "avg_discount_rate", "total_bookings")

TRIP_FEATURES = ("total_sessions", "cancellation_rate", "discount_usage_rate",
                 "total_nights", "total_checked_bags", "total_base_fare")


def _has(df: DataFrame, *columns: str) -> bool:
    return set(columns).issubset(df.columns)


def _time(df: DataFrame, column: str) -> F.Column:
    return as_timestamp(F.col(column), df.schema[column].dataType)


def booking_rates(bookings: DataFrame, source: str | None = None) -> DataFrame:
    """``(source, user_id, trip_id, discount_rate)`` for one booking table.

    Without the amount columns the rate is null.
    """
    rate = (discount_rate(F.col("discount_amount"), F.col("total_amount"))
            if _has(bookings, "discount_amount", "total_amount") else F.lit(None).cast("double"))
    cols = [F.col("user_id") if _has(bookings, "user_id") else F.lit(None).cast("bigint").alias("user_id"),
            F.col("trip_id") if _has(bookings, "trip_id") else F.lit(None).cast("string").alias("trip_id"),
            rate.alias("discount_rate")]
    if source is not None:
        cols.insert(0, F.lit(source).alias("source"))
    return bookings.select(*cols)


def booking_discount_rates(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Every flight and hotel booking's discount rate, both tables together."""
    return booking_rates(flights, "flights").unionByName(booking_rates(hotels, "hotels"))


def stay_nights(hotels: DataFrame) -> F.Column:
    """Whole 24-hour nights of a hotel row; null without both stay times."""
    if not _has(hotels, "check_in_time", "check_out_time"):
        return F.lit(None).cast("bigint")
    return elapsed_nights(_time(hotels, "check_in_time"), _time(hotels, "check_out_time"))


def user_activity(sessions: DataFrame, flights: DataFrame, hotels: DataFrame,
                  start_date: str = DEFAULT_START_DATE) -> DataFrame:
    """One row per non-null user_id seen in any table, all user-keyed aggregates.

    Columns: ``user_id, recent_sessions, sessions, flights, hotels,
    total_nights`` (null without stays), ``rate_sum, rate_count``.
    """
    cutoff = cutoff_literal(start_date)
    zero = F.lit(0).cast("bigint")
    null_long = F.lit(None).cast("bigint")
    null_double = F.lit(None).cast("double")
    session_part = sessions.select(
        "user_id", (session_start_column(sessions) >= cutoff).cast("bigint").alias("recent"),
        F.lit(1).cast("bigint").alias("s"), zero.alias("f"), zero.alias("h"),
        null_long.alias("nights"), null_double.alias("rate"))
    flight_part = booking_rates(flights).select(
        "user_id", zero.alias("recent"), zero.alias("s"), F.lit(1).cast("bigint").alias("f"), zero.alias("h"),
        null_long.alias("nights"), F.col("discount_rate").alias("rate"))
    hotel_rate = (discount_rate(F.col("discount_amount"), F.col("total_amount"))
                  if _has(hotels, "discount_amount", "total_amount") else null_double)
    hotel_part = hotels.select(
        F.col("user_id"), zero.alias("recent"), zero.alias("s"), zero.alias("f"),
        F.lit(1).cast("bigint").alias("h"), stay_nights(hotels).alias("nights"), hotel_rate.alias("rate"))
    return (session_part.unionByName(flight_part).unionByName(hotel_part)
            .where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.coalesce(F.sum("recent"), zero).alias("recent_sessions"),
                 F.sum("s").alias("sessions"), F.sum("f").alias("flights"), F.sum("h").alias("hotels"),
                 F.sum("nights").alias("total_nights"),
                 F.sum("rate").alias("rate_sum"), F.count("rate").alias("rate_count")))


def activity_counts(sessions: DataFrame, flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """``(user_id, sessions, flights, hotels)`` over all time, 0 where absent."""
    parts = [df.where(F.col("user_id").isNotNull()).select(
        "user_id", *[F.lit(int(i == j)).cast("bigint").alias(n) for j, n in
                     enumerate(("sessions", "flights", "hotels"))])
        for i, df in enumerate((sessions, flights, hotels))]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.groupBy("user_id").agg(*[F.sum(n).alias(n) for n in ("sessions", "flights", "hotels")])


def nights_per_user(hotels: DataFrame) -> DataFrame:
    """``(user_id, total_nights)`` over hotel rows; 0 when no row has both times."""
    return (hotels.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.coalesce(F.sum(stay_nights(hotels)), F.lit(0).cast("bigint")).alias("total_nights")))


def avg_discount_per_user(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Plain mean of booking discount rates per user over both tables; null rates skipped."""
    rates = booking_rates(flights).unionByName(booking_rates(hotels))
    return (rates.where(F.col("user_id").isNotNull() & F.col("discount_rate").isNotNull())
            .groupBy("user_id")
            .agg(F.avg("discount_rate").alias("avg_discount_rate")))


def user_features(users: DataFrame, sessions: DataFrame, flights: DataFrame, hotels: DataFrame,
                  min_sessions: int = DEFAULT_MIN_SESSIONS,
                  start_date: str = DEFAULT_START_DATE) -> DataFrame:
    """User-keyed features for every active user listed in ``users``.

    Inputs are the cleaned tables. Absent aggregates become 0, including the
    discount rate of a user whose bookings all lack a usable rate.
    """
    activity = user_activity(sessions, flights, hotels, start_date).where(qualifies(min_sessions))
    listed = users.select("user_id").where(F.col("user_id").isNotNull())
    return (activity.join(listed, "user_id", "left_semi")
            .select("user_id",
                    F.col("sessions").alias("total_sessions"),
                    F.coalesce(F.col("total_nights"), F.lit(0).cast("bigint")).alias("total_nights"),
                    F.coalesce(F.col("rate_sum") / F.col("rate_count"), F.lit(0.0)).alias("avg_discount_rate"),
                    (F.col("flights") + F.col("hotels")).alias("total_bookings")))


# Trip-keyed model


def session_behaviour(silver_sessions: DataFrame) -> DataFrame:
    """Per user: session rows, cancellation share and share offered any discount."""
    return (silver_sessions.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("total_sessions"),
                 F.avg(F.col("cancellation").cast("double")).alias("cancellation_rate"),
                 F.avg((F.col("flight_discount") | F.col("hotel_discount")).cast("double"))
                 .alias("discount_usage_rate")))


def trip_totals(silver_flights: DataFrame, silver_hotels: DataFrame) -> DataFrame:
    """Per trip: hotel nights, checked bags and base fare summed over its booking rows."""
    zero_l = F.lit(0).cast("bigint")
    zero_d = F.lit(0.0)
    flights = silver_flights.select("trip_id", zero_l.alias("n"), F.col("checked_bags").alias("b"),
                                    F.col("base_fare_usd").alias("f"))
    hotels = silver_hotels.select("trip_id", F.col("nights").cast("bigint").alias("n"),
                                  zero_d.alias("b"), zero_d.alias("f"))
    return (flights.unionByName(hotels).groupBy("trip_id")
            .agg(F.sum("n").alias("total_nights"), F.sum("b").alias("total_checked_bags"),
                 F.sum("f").alias("total_base_fare")))


def user_trip_pairs(silver_sessions: DataFrame) -> DataFrame:
    """Distinct ``(user_id, trip_id)`` of sessions with a trip."""
    return (silver_sessions.where(F.col("trip_id").isNotNull())
            .select("user_id", "trip_id").distinct())


def user_trip_totals(silver_sessions: DataFrame, totals: DataFrame) -> DataFrame:
    """Trip totals summed per user over distinct user-trip pairs; 0 without trips.

    A booking and a cancelling session of one trip count once, and a trip
    shared by several users counts in full for each.
    """
    attributed = user_trip_pairs(silver_sessions).join(totals, "trip_id", "left")
    users = silver_sessions.select("user_id", F.lit(None).cast("bigint").alias("total_nights"),
                                   F.lit(None).cast("double").alias("total_checked_bags"),
                                   F.lit(None).cast("double").alias("total_base_fare"))
    return (attributed.select("user_id", "total_nights", "total_checked_bags", "total_base_fare")
            .unionByName(users)
            .groupBy("user_id")
            .agg(F.coalesce(F.sum("total_nights"), F.lit(0).cast("bigint")).alias("total_nights"),
                 F.coalesce(F.sum("total_checked_bags"), F.lit(0.0)).alias("total_checked_bags"),
                 F.coalesce(F.sum("total_base_fare"), F.lit(0.0)).alias("total_base_fare")))


def trip_features(silver_sessions: DataFrame, silver_flights: DataFrame, silver_hotels: DataFrame,
                  min_sessions: int = DEFAULT_MIN_SESSIONS,
                  start_date: str = DEFAULT_START_DATE) -> DataFrame:
    """Trip-keyed features for the active users of the silver sessions.

    Session counts, shares and attributed trip totals come from one
    aggregation by user over the union of session rows and attributed trips.
    """
    cutoff = cutoff_literal(start_date)
    totals = trip_totals(silver_flights, silver_hotels)
    attributed = user_trip_pairs(silver_sessions).join(totals, "trip_id", "left")
    zero_l = F.lit(0).cast("bigint")
    session_part = silver_sessions.select(
        "user_id",
        (F.col("session_start") >= cutoff).cast("bigint").alias("recent"),
        F.lit(1).cast("bigint").alias("s"),
        F.col("cancellation").cast("double").alias("c"),
        (F.col("flight_discount") | F.col("hotel_discount")).cast("double").alias("d"),
        F.lit(None).cast("bigint").alias("n"), F.lit(None).cast("double").alias("b"),
        F.lit(None).cast("double").alias("f"))
    trip_part = attributed.select(
        "user_id", zero_l.alias("recent"), zero_l.alias("s"), F.lit(None).cast("double").alias("c"),
        F.lit(None).cast("double").alias("d"), F.col("total_nights").alias("n"),
        F.col("total_checked_bags").alias("b"), F.col("total_base_fare").alias("f"))
    per_user = (session_part.unionByName(trip_part).groupBy("user_id")
                .agg(F.coalesce(F.sum("recent"), zero_l).alias("recent_sessions"),
                     F.sum("s").alias("total_sessions"),
                     F.avg("c").alias("cancellation_rate"),
                     F.avg("d").alias("discount_usage_rate"),
                     F.coalesce(F.sum("n"), zero_l).alias("total_nights"),
                     F.coalesce(F.sum("b"), F.lit(0.0)).alias("total_checked_bags"),
                     F.coalesce(F.sum("f"), F.lit(0.0)).alias("total_base_fare")))
    return per_user.where(qualifies(min_sessions)).select("user_id", *TRIP_FEATURES)
