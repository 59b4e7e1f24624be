"""Trip-keyed features as they were known at several dates, in one pass over the tables.

Every row counts from the first date after it was recorded. Rows are summed per user and
first date; only these few sums are then repeated for the later dates. The tables are read
once, however many dates there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from wayfarer.operators.cleaning import cutoff_literal
from wayfarer.operators.cohort import DEFAULT_MIN_SESSIONS, DEFAULT_START_DATE, qualifies
from wayfarer.operators.features import TRIP_FEATURES

_SUMS = ("recent", "sessions", "cancelled", "discounted", "nights", "bags", "fare")


def _first_date(recorded: Column, dates: list[dt.date]) -> Column:
    """Position of the first date after ``recorded``; null if there is none or no time is known."""
    passed = sum(((recorded >= cutoff_literal(d.isoformat())).cast("int") for d in dates), F.lit(0))
    return F.when(passed < len(dates), passed)


def trip_feature_snapshots(sessions: DataFrame, flights: DataFrame, hotels: DataFrame, dates: list[dt.date],
                           min_sessions: int = DEFAULT_MIN_SESSIONS, start_date: str = DEFAULT_START_DATE) -> DataFrame:
    """``snapshot, user_id`` and the trip-keyed features for each date's active users.

    A snapshot covers silver sessions that started and bookings that were made before its
    date. ``flights`` and ``hotels`` are silver bookings with their ``booking_date``.
    """
    dates = sorted(dates)
    seen = sessions.withColumn("since", _first_date(F.col("session_start"), dates)).where("since is not null")
    none = {name: F.lit(0.0 if name in ("bags", "fare") else 0).cast("double" if name in ("bags", "fare") else "long")
            for name in _SUMS}

    def sums(rows: DataFrame, **values: Column) -> DataFrame:
        return rows.select("user_id", "since", *[values.get(n, zero).cast("double" if n in ("bags", "fare") else "long").alias(n)
                                                 for n, zero in none.items()])

    own = sums(seen, recent=F.col("session_start") >= cutoff_literal(start_date), sessions=F.lit(1),
               cancelled=F.col("cancellation"), discounted=F.col("flight_discount") | F.col("hotel_discount"))

    # A trip counts for a user once a session of theirs names it and its booking is made.
    pairs = seen.where("trip_id is not null").groupBy("user_id", "trip_id").agg(F.min("since").alias("named"))
    booked = (flights.select("trip_id", "booking_date", F.lit(0).cast("long").alias("nights"),
                             F.col("checked_bags").alias("bags"), F.col("base_fare_usd").alias("fare"))
              .unionByName(hotels.select("trip_id", "booking_date", "nights", none["bags"].alias("bags"), none["fare"].alias("fare")))
              .withColumn("made", _first_date(F.col("booking_date"), dates)).where("made is not null")
              .groupBy("trip_id", "made").agg(*[F.sum(c).alias(c) for c in ("nights", "bags", "fare")]))
    trips = sums(pairs.join(booked, "trip_id").withColumn("since", F.greatest("named", "made")),
                 nights=F.col("nights"), bags=F.col("bags"), fare=F.col("fare"))

    added = own.unionByName(trips).groupBy("user_id", "since").agg(*[F.sum(n).alias(n) for n in _SUMS])
    known = (added.withColumn("date", F.explode(F.sequence("since", F.lit(len(dates) - 1))))
             .groupBy("date", "user_id").agg(*[F.sum(n).alias(n) for n in _SUMS])
             .withColumnRenamed("recent", "recent_sessions").where(qualifies(min_sessions)))
    named = F.array(*map(F.lit, dates))
    features = (F.col("sessions"), F.col("cancelled") / F.col("sessions"), F.col("discounted") / F.col("sessions"),
                F.col("nights"), F.col("bags"), F.col("fare"))
    return known.select(F.get(named, F.col("date")).alias("snapshot"), "user_id",
                        *[value.alias(name) for name, value in zip(TRIP_FEATURES, features, strict=True)])
