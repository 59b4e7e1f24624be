"""Selecting the active-user cohort and restricting tables to it.

A user is active with at least ``min_sessions`` sessions starting on or after
the cutoff. Everything the cohort keeps afterwards covers all of that user's
history, including sessions before the cutoff or with an unreadable start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wayfarer.operators.cleaning import cutoff_literal, session_start_column
from wayfarer.operators.skew import DEFAULT_ROWS_PER_TASK, hot_keys, salted_semi_join

DEFAULT_MIN_SESSIONS = 7
DEFAULT_START_DATE = "2023-01-04"


def session_counts(sessions: DataFrame, start_date: str = DEFAULT_START_DATE,
                   require: tuple[str, ...] = (), unknown_user: bool = False) -> DataFrame:
    """Per non-null user: ``recent_sessions`` since the cutoff and ``session_rows`` overall.

    One aggregation gives both counts; partial aggregation collapses a heavy
    user's rows before the shuffle. ``require`` lists columns that must be
    non-null for a row to count at all. With ``unknown_user``, sessions without
    a user are counted as well, under a null ``user_id``.
    """
    cutoff = cutoff_literal(start_date)
    start = session_start_column(sessions)
    for c in require if unknown_user else ("user_id", *require):
        sessions = sessions.where(F.col(c).isNotNull())
    return (sessions.groupBy("user_id")
            .agg(F.count_if(start >= cutoff).alias("recent_sessions"),
                 F.count(F.lit(1)).alias("session_rows")))


def qualifies(min_sessions: int) -> F.Column:
    """At least ``min_sessions`` recent sessions, and never without any."""
    return F.col("recent_sessions") >= F.lit(max(int(min_sessions), 1))


def active_users(sessions: DataFrame, min_sessions: int = DEFAULT_MIN_SESSIONS,
                 start_date: str = DEFAULT_START_DATE, require: tuple[str, ...] = ()) -> DataFrame:
    """``(user_id, recent_sessions)`` for users meeting the threshold."""
    return (session_counts(sessions, start_date, require)
            .where(qualifies(min_sessions))
            .select("user_id", "recent_sessions"))


def cohort_rows(rows: DataFrame, counts: DataFrame, min_sessions: int = DEFAULT_MIN_SESSIONS,
                rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Rows of ``rows`` that belong to an active user, duplicates kept.

    ``counts`` comes from ``session_counts``; its overall row counts find the
    heavy users, whose rows are split over several join tasks.
    """
    active = counts.where(qualifies(min_sessions)).select("user_id")
    hot = hot_keys(counts, "user_id", "session_rows", rows_per_task)
    return salted_semi_join(rows, active, "user_id", hot)


def cohort_sessions(sessions: DataFrame, min_sessions: int = DEFAULT_MIN_SESSIONS,
                    start_date: str = DEFAULT_START_DATE,
                    rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Every session of an active user, at any date and with unreadable starts too."""
    counts = session_counts(sessions, start_date)
    return cohort_rows(sessions.where(F.col("user_id").isNotNull()), counts, min_sessions, rows_per_task)


def cohort_trips(sessions: DataFrame, min_sessions: int = DEFAULT_MIN_SESSIONS,
                 start_date: str = DEFAULT_START_DATE,
                 rows_per_task: int = DEFAULT_ROWS_PER_TASK,
                 require: tuple[str, ...] = ("session_id",)) -> DataFrame:
    """Distinct non-null ``trip_id`` of any session row of an active user.

    ``require`` lists columns a session needs to count towards activity.
    """
    counts = session_counts(sessions, start_date, require)
    usable = F.col("user_id").isNotNull() & F.col("trip_id").isNotNull()
    pairs = sessions.where(usable).select("user_id", "trip_id").distinct()
    return cohort_rows(pairs, counts, min_sessions, rows_per_task).select("trip_id").distinct()


def bookings_of_trips(bookings: DataFrame, trips: DataFrame) -> DataFrame:
    """Bookings whose ``trip_id`` is among ``trips``; a null trip never matches."""
    return bookings.join(trips, "trip_id", "left_semi")
