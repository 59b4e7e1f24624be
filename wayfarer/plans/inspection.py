"""Row-level parsing views, raw-table profiles and raw-table checks as jobs.

These jobs work on the raw tables as delivered, one output row per input row
where they parse values, and one aggregation pass where they profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wayfarer.functions import (
    elapsed_nights, parse_flag, parse_number, parse_time_text, realistic_nights, unify_airline,
)
from wayfarer.operators import cleaning, profiling, quality
from wayfarer.operators.features import booking_discount_rates as _booking_rates
from wayfarer.sources import load_raw_tables


def _raw(spark: SparkSession, data_dir: str, fmt: str = "parquet", declared: bool = True):
    return load_raw_tables(spark, data_dir, fmt, declared=declared)


def column_names_normalized(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Stored and normalized column names of the four tables; a collision fails."""
    raw = _raw(spark, data_dir, fmt, declared=False)
    return cleaning.column_name_report(spark, dict(raw.items()))


def sessions_deduplicated(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Sessions with exact repeats removed, columns unchanged."""
    return cleaning.dedupe_rows(_raw(spark, data_dir, fmt).sessions)


def session_times_parsed(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Session start and end read as timestamps; unreadable text gives null."""
    s = _raw(spark, data_dir, fmt).sessions
    return s.select("session_id", "user_id", F.col("session_start").alias("start_text"),
                    parse_time_text(F.col("session_start")).alias("session_start"),
                    parse_time_text(F.col("session_end")).alias("session_end"))


def flight_numbers_parsed(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Checked bags and base fare read from text; unreadable text gives null."""
    f = _raw(spark, data_dir, fmt).flights
    return f.select("trip_id", F.col("checked_bags").alias("bags_text"), F.col("base_fare_usd").alias("fare_text"),
                    parse_number(F.col("checked_bags")).alias("checked_bags"),
                    parse_number(F.col("base_fare_usd")).alias("base_fare_usd"))


def session_flags_parsed(spark: SparkSession, data_dir: str, null_as: bool = False,
                         fmt: str = "parquet") -> DataFrame:
    """The five session flags as booleans; anything unreadable takes ``null_as``."""
    s = _raw(spark, data_dir, fmt).sessions
    return s.select("session_id", "user_id",
                    *[parse_flag(F.col(c), null_as).alias(c) for c in cleaning.FLAG_COLUMNS])


def sessions_since_cutoff(spark: SparkSession, data_dir: str, start_date: str = "2023-01-04",
                          fmt: str = "parquet") -> DataFrame:
    """Sessions starting at or after the cutoff date, with the parsed start."""
    s = _raw(spark, data_dir, fmt).sessions
    return cleaning.sessions_since(s, start_date).select("session_id", "user_id", "trip_id", "session_start")


def airline_names_fixed(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Airline names with every `Air Lines` spelled `Airlines`."""
    f = _raw(spark, data_dir, fmt).flights
    return f.select("trip_id", F.col("trip_airline").alias("raw_airline"),
                    unify_airline(F.col("trip_airline")).alias("trip_airline"))


def _stays(spark: SparkSession, data_dir: str, fmt: str) -> DataFrame:
    h = _raw(spark, data_dir, fmt).hotels
    return h.select("trip_id", parse_time_text(F.col("check_in_time")).alias("check_in"),
                    parse_time_text(F.col("check_out_time")).alias("check_out"))


def stay_nights_elapsed(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Nights of each stay as whole 24-hour periods."""
    stays = _stays(spark, data_dir, fmt)
    return stays.withColumn("nights", elapsed_nights(F.col("check_in"), F.col("check_out")))


def stay_nights_realistic(spark: SparkSession, data_dir: str, checkout_hour: int = 11, grace_hours: int = 1,
                          fmt: str = "parquet") -> DataFrame:
    """Nights of each stay by calendar days, plus one for a late check-out."""
    stays = _stays(spark, data_dir, fmt)
    return stays.withColumn("nights", realistic_nights(F.col("check_in"), F.col("check_out"),
                                                       checkout_hour, grace_hours))


def booking_discount_rates(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Discount rate of every flight and hotel booking, with its user."""
    raw = _raw(spark, data_dir, fmt)
    return _booking_rates(raw.flights, raw.hotels)


def null_profile(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Missing values per column of the four raw tables."""
    raw = _raw(spark, data_dir, fmt, declared=False)
    return profiling.null_profile(dict(raw.items()))


def flag_domains(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Distinct raw values of the five session flags, with counts and parsed values."""
    return profiling.flag_domains(_raw(spark, data_dir, fmt).sessions, cleaning.FLAG_COLUMNS)


def airline_frequencies(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Flight rows per airline name as stored, most frequent first."""
    f = _raw(spark, data_dir, fmt).flights
    return profiling.value_frequencies(f, "trip_airline", "flights")


def strict_session_start_check(spark: SparkSession, data_dir: str, raise_on_failure: bool = False,
                               fmt: str = "parquet") -> DataFrame:
    """Every unreadable session start text with its row count; non-empty means failure."""
    report = cleaning.strict_time_failures(_raw(spark, data_dir, fmt).sessions, "session_start")
    if raise_on_failure:
        bad = report.limit(5).collect()
        if bad:
            raise ValueError(f"unreadable session_start values, e.g. {[r['bad_value'] for r in bad]}")
    return report


def user_id_not_null(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Rule row: user ids of the users table are never null."""
    return quality.expect_not_null(_raw(spark, data_dir, fmt).users, "user_id")


def user_id_unique(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Rule row: user ids of the users table are unique."""
    return quality.expect_unique(_raw(spark, data_dir, fmt).users, "user_id")


def approx_monthly_active_users(spark: SparkSession, data_dir: str, rsd: float = 0.01,
                                fmt: str = "parquet") -> DataFrame:
    """Estimated distinct users with a session per calendar month."""
    return profiling.approx_monthly_active_users(_raw(spark, data_dir, fmt).sessions, rsd)


__all__ = [
    "airline_frequencies", "airline_names_fixed", "approx_monthly_active_users", "booking_discount_rates",
    "column_names_normalized", "flag_domains", "flight_numbers_parsed", "null_profile",
    "session_flags_parsed", "session_times_parsed", "sessions_deduplicated", "sessions_since_cutoff",
    "stay_nights_elapsed", "stay_nights_realistic", "strict_session_start_check", "user_id_not_null",
    "user_id_unique",
]
