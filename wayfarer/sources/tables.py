"""The four raw travel tables: declared schemas and loading by name.

A table is located at ``<base>/<name>.<format>`` (a file or a folder of part
files). Columns are matched by their normalized name, never by position, and
cast to the declared type only when the stored type differs, so a Parquet
source keeps its pushdown and a text source gets typed safely.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

TABLE_NAMES = ("users", "sessions", "flights", "hotels")


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USERS_SCHEMA = _schema(
    ("user_id", LongType()), ("birthdate", DateType()), ("gender", StringType()),
    ("married", BooleanType()), ("has_children", BooleanType()), ("home_country", StringType()),
    ("home_city", StringType()), ("home_airport", StringType()), ("sign_up_date", DateType()),
)

SESSIONS_SCHEMA = _schema(
    ("session_id", StringType()), ("user_id", LongType()), ("trip_id", StringType()),
    ("session_start", StringType()), ("session_end", StringType()),
    ("flight_discount", StringType()), ("hotel_discount", StringType()),
    ("flight_discount_amount", DoubleType()), ("hotel_discount_amount", DoubleType()),
    ("flight_booked", StringType()), ("hotel_booked", StringType()),
    ("page_clicks", LongType()), ("cancellation", StringType()),
)

FLIGHTS_SCHEMA = _schema(
    ("trip_id", StringType()), ("user_id", LongType()), ("origin_airport", StringType()),
    ("destination", StringType()), ("destination_airport", StringType()), ("seats", LongType()),
    ("return_flight_booked", BooleanType()), ("departure_time", TimestampNTZType()),
    ("return_time", TimestampNTZType()), ("checked_bags", StringType()), ("trip_airline", StringType()),
    ("destination_airport_lat", DoubleType()), ("destination_airport_lon", DoubleType()),
    ("base_fare_usd", StringType()), ("booking_date", TimestampNTZType()),
    ("discount_amount", DoubleType()), ("total_amount", DoubleType()),
)

HOTELS_SCHEMA = _schema(
    ("trip_id", StringType()), ("user_id", LongType()), ("hotel_name", StringType()),
    ("nights", StringType()), ("rooms", LongType()), ("check_in_time", StringType()),
    ("check_out_time", StringType()), ("hotel_per_room_usd", StringType()),
    ("booking_date", TimestampNTZType()), ("discount_amount", DoubleType()), ("total_amount", DoubleType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "users": USERS_SCHEMA,
    "sessions": SESSIONS_SCHEMA,
    "flights": FLIGHTS_SCHEMA,
    "hotels": HOTELS_SCHEMA,
}


class TableLoadError(RuntimeError):
    """A raw table is missing, unreadable or lacks a declared column."""


@dataclass(frozen=True)
class TravelTables:
    """The four travel tables handled together."""

    users: DataFrame
    sessions: DataFrame
    flights: DataFrame
    hotels: DataFrame

    def items(self):
        return [(name, getattr(self, name)) for name in TABLE_NAMES]

    def map(self, fn) -> "TravelTables":
        """Apply ``fn(name, df)`` to every table."""
        return TravelTables(**{name: fn(name, df) for name, df in self.items()})


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    return f"{base.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one stored table as it is, columns and types untouched."""
    path = table_path(base, name, fmt)
    try:
        if fmt == "csv":
            return (spark.read.option("header", True).option("escape", '"')
                    .option("inferSchema", False).csv(path))
        return spark.read.format(fmt).load(path)
    except Exception as exc:
        raise TableLoadError(f"cannot read table {name!r} at {path}: {exc}") from exc


def conform(df: DataFrame, schema: StructType, table_name: str = "table") -> DataFrame:
    """Select the declared columns by normalized name and give them the declared types.

    Text is cast with ``try_cast`` so a bad value becomes null instead of
    failing the load; matching types are left alone.
    """
    by_name = {}
    for field in df.schema.fields:
        by_name.setdefault(field.name.strip().lower(), field)
    missing = [f.name for f in schema.fields if f.name not in by_name]
    if missing:
        raise TableLoadError(f"table {table_name!r} lacks declared columns {missing}")
    columns = []
    for target in schema.fields:
        source = by_name[target.name]
        col = F.col(f"`{source.name}`")
        if source.dataType != target.dataType:
            col = col.try_cast(target.dataType)
        columns.append(col.alias(target.name))
    return df.select(*columns)


def load_raw_tables(spark: SparkSession, base: str, fmt: str = "parquet",
                    declared: bool = True) -> TravelTables:
    """Load users, sessions, flights and hotels; any failure stops the load.

    With ``declared`` the tables are conformed to ``RAW_SCHEMAS``; without it
    they keep their stored columns (for jobs that inspect raw names).
    """
    frames = {}
    for name in TABLE_NAMES:
        df = read_table(spark, base, name, fmt)
        frames[name] = conform(df, RAW_SCHEMAS[name], name) if declared else df
    return TravelTables(**frames)


def row_counts(tables: TravelTables | dict[str, DataFrame], suffix: str = "") -> DataFrame:
    """One row per table with its row count, as ``(table_name, rows)``."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name + suffix).alias("table_name"), "rows") for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
