"""Cleaning steps for the raw tables.

Two cleaning styles exist. The user-keyed run normalizes names, removes exact
duplicate rows and parses times (``clean_table``). The trip-keyed silver layer
keeps duplicates, drops rows lacking keys, types flags and numbers and fills
defaults (see ``wayfarer.plans.trip_model``).
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession, functions as F

from wayfarer.functions import as_timestamp, parse_time_text, time_text_is_bad

# Columns holding times, per table, parsed wherever they are present.
TIME_COLUMNS = {
    "users": (),
    "sessions": ("session_start", "session_end"),
    "flights": ("departure_time", "return_time", "booking_date"),
    "hotels": ("check_in_time", "check_out_time", "booking_date"),
}

# The five yes/no columns of a session.
FLAG_COLUMNS = ("flight_discount", "hotel_discount", "flight_booked", "hotel_booked", "cancellation")


class ColumnNameCollision(ValueError):
    """Two columns of one table normalize to the same name."""


def normalized_name(name: str) -> str:
    """Trim surrounding white space and lower-case; inner spaces stay."""
    return name.strip().lower()


def normalize_columns(df: DataFrame, table_name: str = "table") -> DataFrame:
    """Rename every column to its normalized name, refusing collisions."""
    names = [normalized_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ColumnNameCollision(
                f"columns {seen[new]!r} and {raw!r} of {table_name!r} both normalize to {new!r}")
        seen[new] = raw
    return df.toDF(*names)


def column_name_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, position, raw_name, column_name)`` for every stored column.

    Names are schema metadata, so this reads no rows; a collision raises.
    """
    rows = []
    for table_name, df in tables.items():
        normalize_columns(df, table_name)
        for position, raw in enumerate(df.columns, start=1):
            rows.append((table_name, position, raw, normalized_name(raw)))
    return spark.createDataFrame(rows, "table_name string, position int, raw_name string, column_name string")


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (nulls equal, NaN equal)."""
    return df.dropDuplicates()


def coerce_times(df: DataFrame, columns) -> DataFrame:
    """Parse the listed time columns that exist; unreadable values become null."""
    types = {f.name: f.dataType for f in df.schema.fields}
    present = [c for c in columns if c in types]
    if not present:
        return df
    return df.withColumns({c: as_timestamp(F.col(c), types[c]) for c in present})


def bad_time_count(df: DataFrame, columns) -> F.Column:
    """Aggregate counting non-null time texts that fail to parse, over all columns."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    text_cols = [c for c in columns if types.get(c) == "string"]
    if not text_cols:
        return F.lit(0).cast("bigint")
    total = None
    for c in text_cols:
        term = F.count_if(time_text_is_bad(F.col(c)))
        total = term if total is None else total + term
    return total


def clean_table(df: DataFrame, table_name: str) -> DataFrame:
    """Normalize names, drop exact duplicate rows, then parse time columns.

    Duplicates are judged on the raw values, so two spellings of one instant
    stay two rows.
    """
    return coerce_times(dedupe_rows(normalize_columns(df, table_name)), TIME_COLUMNS.get(table_name, ()))


def parse_start_date(start_date: str) -> str:
    """Validate a ``YYYY-MM-DD`` cutoff and return it; anything else raises ``ValueError``."""
    if not isinstance(start_date, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", start_date):
        raise ValueError(f"start_date must be YYYY-MM-DD, got {start_date!r}")
    try:
        _dt.date.fromisoformat(start_date)
    except ValueError as exc:
        raise ValueError(f"invalid start_date {start_date!r}: {exc}") from exc
    return start_date


def cutoff_literal(start_date: str) -> F.Column:
    """Midnight of the cutoff as a zone-less timestamp literal."""
    return F.lit(parse_start_date(start_date)).cast("timestamp_ntz")


def session_start_column(df: DataFrame, column: str = "session_start") -> F.Column:
    """The parsed session start, whatever type the column has."""
    dtype = df.schema[column].dataType
    return as_timestamp(F.col(column), dtype)


def sessions_since(sessions: DataFrame, start_date: str) -> DataFrame:
    """Sessions whose parsed start is at or after ``start_date``; null starts drop out."""
    cutoff = cutoff_literal(start_date)
    return (sessions.withColumn("session_start", session_start_column(sessions))
            .where(F.col("session_start") >= cutoff))


def strict_time_failures(df: DataFrame, column: str = "session_start") -> DataFrame:
    """Every distinct non-null raw text the strict parse cannot read, with its row count."""
    text = F.col(column)
    return (df.where(text.isNotNull() & parse_time_text(text).isNull())
            .groupBy(text.alias("bad_value"))
            .agg(F.count(F.lit(1)).alias("rows")))
