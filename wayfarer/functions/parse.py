"""Column builders that read typed values out of raw text.

The raw exports carry times, flags and several numbers as text. Each builder
returns a ``Column`` made of built-in expressions only, so parsing stays inside
whole-stage code generation and never raises on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType, TimestampNTZType, TimestampType, DateType

# Accepted time text: date, optionally followed by a space or `T`, a time and
# a fraction of up to six digits.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"

# Accepted number text: optional sign, digits, optional fraction.
NUMBER_TEXT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_time_text(col: Column | str) -> Column:
    """Wall-clock ``timestamp_ntz`` from trimmed text, null when unreadable.

    Only the ISO forms in ``TIME_TEXT_PATTERN`` are accepted; impossible dates
    and times fail the cast and give null instead of an error.
    """
    text = F.trim(_as_column(col))
    return F.when(text.rlike(TIME_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def time_text_is_bad(col: Column | str) -> Column:
    """True for non-null text that ``parse_time_text`` cannot read."""
    c = _as_column(col)
    return c.isNotNull() & parse_time_text(c).isNull()


def as_timestamp(col: Column | str, dtype: DataType) -> Column:
    """Parse a time column whatever type it arrived with."""
    c = _as_column(col)
    if isinstance(dtype, TimestampNTZType):
        return c
    if isinstance(dtype, (TimestampType, DateType)):
        return c.cast("timestamp_ntz")
    return parse_time_text(c)


def parse_flag(col: Column | str, null_as: bool = False, dtype: DataType | None = None) -> Column:
    """Boolean from `true` / `false` text in any case and padding.

    Anything else, null included, takes ``null_as``; the result is never null.
    """
    c = _as_column(col)
    if isinstance(dtype, BooleanType):
        return F.coalesce(c, F.lit(null_as))
    text = F.lower(F.trim(c.cast(StringType())))
    return (F.when(text == "true", F.lit(True))
            .when(text == "false", F.lit(False))
            .otherwise(F.lit(null_as)))


def parse_number(col: Column | str, dtype: DataType | None = None) -> Column:
    """Double from decimal text (sign, digits, optional fraction), else null.

    Typed numeric input is passed through with NaN turned into null.
    """
    c = _as_column(col)
    if isinstance(dtype, NumericType):
        return nan_to_null(c.cast("double"))
    text = F.trim(c)
    return F.when(text.rlike(NUMBER_TEXT_PATTERN), text.try_cast("double"))


def nan_to_null(col: Column | str) -> Column:
    """Null in place of NaN, so averages and range checks skip it."""
    c = _as_column(col)
    return F.when(~F.isnan(c), c)


def nan_or_null_to_zero(col: Column | str) -> Column:
    c = _as_column(col)
    return F.coalesce(nan_to_null(c), F.lit(0.0))
