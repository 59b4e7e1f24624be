"""Column builders: parsing, night counts, rates and perk lookups."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wayfarer.functions import (
    TRIP_MODEL_PERKS, USER_MODEL_PERKS, discount_rate, elapsed_nights, parse_flag, parse_number, parse_time_text,
    perk_of, realistic_nights, unify_airline,
)

CHECK_IN = "2024-05-01 15:00:00"

# Check-out, whole 24-hour nights, calendar nights with a late check-out.
NIGHTS = [
    ("2024-05-03 11:00:00", 1, 2),
    ("2024-05-03 12:00:00", 1, 2),
    ("2024-05-03 12:00:01", 1, 3),
    ("2024-05-03 15:00:00", 2, 3),
    ("2024-05-01 18:00:00", 0, 1),
    ("2024-05-01 13:00:00", 0, 1),
    ("2024-04-29 13:00:00", 0, 0),
    ("not recorded", None, None),
    (None, None, None),
]


@pytest.fixture(params=["UTC", "America/New_York", "America/Havana"])
def zone(spark, request):
    """Stay times are wall-clock values, so no zone may change a count."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_nights_over_clock_changes(spark, zone):
    rows = spark.createDataFrame([("2024-03-10 02:30:00", "2024-03-11 02:30:00"),
                                  ("2023-03-11 15:00:00", "2023-03-12 12:30:00")], "ci string, co string")
    ci, co = parse_time_text(F.col("ci")), parse_time_text(F.col("co"))
    got = rows.select(elapsed_nights(ci, co), realistic_nights(ci, co)).collect()
    assert [tuple(r) for r in got] == [(1, 1), (0, 2)]


def test_night_counts(spark, zone):
    rows = spark.createDataFrame([(CHECK_IN, out) for out, _, _ in NIGHTS], "ci string, co string")
    ci, co = parse_time_text(F.col("ci")), parse_time_text(F.col("co"))
    got = rows.select("co", elapsed_nights(ci, co).alias("e"), realistic_nights(ci, co).alias("r")).collect()
    by_out = {r["co"]: (r["e"], r["r"]) for r in got}
    for out, elapsed, realistic in NIGHTS:
        assert by_out[out] == (elapsed, realistic), out


def test_time_text_forms(spark):
    texts = ["2023-01-04 10:00:00", " 2023-01-04T10:00:00.123456 ", "2023-01-04", "", "N/A", "null",
             "0000-00-00 00:00:00", "04/01/2023", "2023-02-30 10:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_time_text(F.col("t"))).collect()]
    assert got[0] == dt.datetime(2023, 1, 4, 10)
    assert got[1] == dt.datetime(2023, 1, 4, 10, 0, 0, 123456)
    assert got[2] == dt.datetime(2023, 1, 4)
    assert got[3:] == [None] * 7


def test_flags_and_numbers(spark):
    df = spark.createDataFrame([(" True ", "2.0"), ("FALSE", "n/a"), (None, ""), ("yes", "-"), ("true", " 3 ")],
                               "f string, n string")
    out = df.select(parse_flag(F.col("f")).alias("a"), parse_flag(F.col("f"), null_as=True).alias("b"),
                    parse_number(F.col("n")).alias("n")).collect()
    assert [r["a"] for r in out] == [True, False, False, False, True]
    assert [r["b"] for r in out] == [True, False, True, True, True]
    assert [r["n"] for r in out] == [2.0, None, None, None, 3.0]


def test_discount_rate_skips_unusable_totals(spark):
    df = spark.createDataFrame([(10.0, 100.0), (0.0, 50.0), (5.0, 0.0), (None, 10.0), (1.0, float("nan"))],
                               "d double, t double")
    got = [r[0] for r in df.select(discount_rate(F.col("d"), F.col("t"))).collect()]
    assert got == [0.1, 0.0, None, None, None]
    assert df.select(F.avg(discount_rate(F.col("d"), F.col("t")))).first()[0] == pytest.approx(0.05)


def test_perk_maps(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (3,), (9,), (None,)], "c int")
    user = [r[0] for r in df.select(perk_of(F.col("c"), USER_MODEL_PERKS)).collect()]
    trip = [r[0] for r in df.select(perk_of(F.col("c"), TRIP_MODEL_PERKS)).collect()]
    assert user == ["Free checked bag", "No cancellation fees", "Exclusive discounts",
                    "One night free hotel with flight", "Unknown", "Unknown"]
    assert trip == ["Exclusive Discounts", "Free Checked Bag", "No Cancellation Fees", "1 Night Free with Flight",
                    "Unknown", "Unknown"]


def test_airline_spelling(spark):
    df = spark.createDataFrame([("Delta Air Lines",), ("United Airlines",), ("air lines",), (None,)], "a string")
    got = [r[0] for r in df.select(unify_airline(F.col("a"))).collect()]
    assert got == ["Delta Airlines", "United Airlines", "air lines", None]
