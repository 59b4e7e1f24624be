"""Reading and publishing headed text tables, and loading the raw bundle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from wayfarer.sources import TableLoadError, export_tables, load_raw_tables, read_csv, write_csv


def test_text_table_round_trip(spark, scratch):
    rows = [(1, "x"), (2, "y, with comma"), (3, 'z "quoted"'), (4, None)]
    df = spark.createDataFrame(rows, "a bigint, b string")
    path = f"{scratch}/round-trip"
    write_csv(df, path)
    back = read_csv(spark, path, _parse_datatype_string("a bigint, b string"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_columns_are_matched_by_name_not_position(spark, scratch):
    path = f"{scratch}/reordered"
    write_csv(spark.createDataFrame([("x", 1)], "b string, a bigint"), path)
    back = read_csv(spark, path, _parse_datatype_string("a bigint, b string"))
    assert back.first() == (1, "x")


def test_export_reports_each_table(spark, scratch):
    good = spark.createDataFrame([(1,), (2,)], "a bigint")
    bad = spark.createDataFrame([(1,)], "a bigint").select(F.raise_error(F.lit("broken")).alias("a"))
    statuses = {s.table_name: s for s in export_tables({"good": good, "bad": bad, "also_good": good},
                                                        f"{scratch}/export")}
    assert statuses["good"].ok and statuses["good"].rows == 2
    assert statuses["also_good"].ok and not statuses["bad"].ok


def test_missing_table_stops_the_load(spark, scratch):
    with pytest.raises(TableLoadError):
        load_raw_tables(spark, f"{scratch}/nowhere")


def _blank_as_null(df):
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in strings})


def test_csv_bundle_loads_like_parquet(spark, small, scratch):
    # Text tables cannot tell an empty field from a missing one, so both sides read blanks as null.
    parquet = load_raw_tables(spark, small).map(lambda name, df: _blank_as_null(df))
    folder = f"{scratch}/csv-bundle"
    for name, df in parquet.items():
        write_csv(df, f"{folder}/{name}.csv")
    from_text = load_raw_tables(spark, folder, fmt="csv")
    for (name, a), (_, b) in zip(parquet.items(), from_text.items()):
        assert a.schema == b.schema, name
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
