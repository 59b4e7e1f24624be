"""Cohort selection and the user-keyed aggregates as separate jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wayfarer.operators import cleaning, cohort, features
from wayfarer.operators.skew import DEFAULT_ROWS_PER_TASK
from wayfarer.sources import load_raw_tables


def active_users(spark: SparkSession, data_dir: str, min_sessions: int = cohort.DEFAULT_MIN_SESSIONS,
                 start_date: str = cohort.DEFAULT_START_DATE, fmt: str = "parquet") -> DataFrame:
    """Users with enough sessions since the cutoff, with their count."""
    sessions = load_raw_tables(spark, data_dir, fmt).sessions
    return cohort.active_users(sessions, min_sessions, start_date)


def cohort_sessions(spark: SparkSession, data_dir: str, min_sessions: int = cohort.DEFAULT_MIN_SESSIONS,
                    start_date: str = cohort.DEFAULT_START_DATE, rows_per_task: int = DEFAULT_ROWS_PER_TASK,
                    fmt: str = "parquet") -> DataFrame:
    """All raw sessions of active users, at any date.

    Sessions are narrowed to the returned columns first, so the scan reads
    only those and the salt that spreads heavy users hashes only them.
    """
    sessions = load_raw_tables(spark, data_dir, fmt).sessions.select("session_id", "user_id", "trip_id",
                                                                     "session_start")
    rows = cohort.cohort_sessions(sessions, min_sessions, start_date, rows_per_task)
    return rows.select("session_id", "user_id", "trip_id", "session_start")


def cohort_bookings(spark: SparkSession, data_dir: str, min_sessions: int = cohort.DEFAULT_MIN_SESSIONS,
                    start_date: str = cohort.DEFAULT_START_DATE, rows_per_task: int = DEFAULT_ROWS_PER_TASK,
                    fmt: str = "parquet") -> DataFrame:
    """Raw flight and hotel rows whose trip belongs to an active user's session."""
    raw = load_raw_tables(spark, data_dir, fmt)
    trips = cohort.cohort_trips(raw.sessions, min_sessions, start_date, rows_per_task, require=("session_id",))
    parts = [cohort.bookings_of_trips(df, trips).select(F.lit(name).alias("source"), "trip_id", "user_id")
             for name, df in (("flights", raw.flights), ("hotels", raw.hotels))]
    return parts[0].unionByName(parts[1])


def activity_counts(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Sessions, flights and hotels per user over all time, after removing exact duplicates."""
    raw = load_raw_tables(spark, data_dir, fmt)
    return features.activity_counts(cleaning.dedupe_rows(raw.sessions), cleaning.dedupe_rows(raw.flights),
                                    cleaning.dedupe_rows(raw.hotels))


def nights_per_user(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Whole 24-hour hotel nights per user, after removing exact duplicates."""
    hotels = cleaning.dedupe_rows(load_raw_tables(spark, data_dir, fmt).hotels)
    return features.nights_per_user(hotels)


def avg_discount_per_user(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Mean booking discount rate per user over flights and hotels."""
    raw = load_raw_tables(spark, data_dir, fmt)
    return features.avg_discount_per_user(cleaning.dedupe_rows(raw.flights), cleaning.dedupe_rows(raw.hotels))
