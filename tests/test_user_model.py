"""The user-keyed run on the three-user example and on the small tables."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfarer.operators import clustering, cohort, features, profiling, quality
from wayfarer.operators.perks import assign_perks
from wayfarer.plans import trip_model, user_model
from wayfarer.sources.tables import RAW_SCHEMAS


def _d(month, day):
    return dt.datetime(2023, month, day)


@pytest.fixture(scope="module")
def three_users(spark):
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id bigint")
    sessions = spark.createDataFrame(
        [(1, _d(2, 1)), (1, _d(2, 10)), (2, _d(2, 5)), (2, _d(2, 20)), (2, _d(3, 1)), (3, _d(2, 15))],
        "user_id bigint, session_start timestamp_ntz")
    flights = spark.createDataFrame([(1, 50, 100, _d(2, 1)), (2, 0, 200, _d(2, 10)), (2, 20, 100, _d(3, 5))],
                                    "user_id bigint, discount_amount bigint, total_amount bigint, "
                                    "booking_date timestamp_ntz")
    hotels = spark.createDataFrame([(1, _d(2, 5), _d(2, 7), 0, 200), (3, _d(2, 12), _d(2, 14), 10, 100)],
                                   "user_id bigint, check_in_time timestamp_ntz, check_out_time timestamp_ntz, "
                                   "discount_amount bigint, total_amount bigint")
    return users, sessions, flights, hotels


@pytest.mark.parametrize("min_sessions,start,users,kept", [
    (2, "2023-01-01", [1, 2], 5),
    (1, "2023-01-01", [1, 2, 3], 6),
    (1, "2023-03-01", [2], 3),
    (7, "2023-01-04", [], 0),
])
def test_cohort(three_users, min_sessions, start, users, kept):
    _, sessions, _, _ = three_users
    active = cohort.active_users(sessions, min_sessions, start)
    assert sorted(r.user_id for r in active.collect()) == users
    assert cohort.cohort_sessions(sessions, min_sessions, start).count() == kept


def test_invalid_cutoff_raises(three_users):
    _, sessions, _, _ = three_users
    with pytest.raises(ValueError):
        cohort.active_users(sessions, 1, "2023-13-01")


def test_user_features_values(three_users):
    got = features.user_features(*three_users, min_sessions=1, start_date="2023-01-01")
    rows = {r.user_id: (r.total_sessions, r.total_nights, round(r.avg_discount_rate, 9), r.total_bookings)
            for r in got.collect()}
    assert rows == {1: (2, 2, 0.25, 2), 2: (3, 0, 0.1, 2), 3: (1, 2, 0.1, 1)}
    assert got.columns == ["user_id", "total_sessions", "total_nights", "avg_discount_rate", "total_bookings"]


def test_bookings_without_times_or_amounts_give_zero(spark, three_users):
    users, sessions, _, _ = three_users
    bare = spark.createDataFrame([(1,), (2,)], "user_id bigint")
    got = features.user_features(users, sessions, bare, bare, min_sessions=1, start_date="2023-01-01")
    for r in got.collect():
        assert r.total_nights == 0 and r.avg_discount_rate == 0.0


@pytest.mark.parametrize("filled", [True, False])
def test_stage_row_counts_with_copies_and_unknown_users(spark, tmp_path, filled):
    rows = {
        "users": [{"user_id": 1}, {"user_id": 1}, {"user_id": 1, "gender": "F"}, {"user_id": 2}, {"user_id": None}],
        "sessions": [{"user_id": u, "session_id": s, "session_start": at} for u, s, at in [
            (1, "a", "2023-02-01"), (1, "a", "2023-02-01"), (1, "b", "2023-02-01"), (1, "c", None),
            (2, "d", "2023-02-01"), (2, "d", "2023-02-01"), (3, "e", "2023-02-01"), (3, "f", "2023-02-01"),
            (None, "g", "2023-02-01"), (None, "g", "2023-02-01"), (None, "h", "2023-02-01")]],
        "flights": [{"trip_id": "t"}, {"trip_id": "t"}], "hotels": [{"trip_id": "t"}, {"trip_id": None}]}
    for name, schema in RAW_SCHEMAS.items():
        table = [tuple(r.get(c) for c in schema.names) for r in rows[name] if filled]
        spark.createDataFrame(table, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r.stage: r.rows for r in user_model.stage_row_counts(spark, str(tmp_path), min_sessions=2).collect()}
    want = {"users_loaded": 5, "sessions_loaded": 11, "flights_loaded": 2, "hotels_loaded": 2,
            "users_clean": 4, "sessions_clean": 8, "flights_clean": 1, "hotels_clean": 2,
            "cohort_users": 1, "cohort_sessions": 3, "feature_rows": 1}
    assert got == (want if filled else dict.fromkeys(want, 0))


def test_stage_row_counts_deduplicate_each_table_once(spark, small):
    plan = user_model.stage_row_counts(spark, small)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    for column in ("session_end", "home_city", "trip_airline", "hotel_name"):
        assert sum("Aggregate [" in line and column in line for line in plan) == 1


def test_two_users_two_clusters(spark):
    df = spark.createDataFrame([(1, 10, 5, 7, 0.2), (2, 1, 0, 1, 0.0)],
                               "user_id bigint, total_sessions bigint, total_bookings bigint, "
                               "total_nights bigint, avg_discount_rate double")
    result = user_model.cluster_users(df, k=2, seed=0)
    assert sorted(r.cluster_id for r in result.labels.collect()) == [0, 1]


def test_too_few_rows_for_k(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0)], "user_id bigint, x double")
    with pytest.raises(clustering.TooFewRows):
        clustering.kmeans(df, ["x"], k=3)


def test_missing_label_column_is_an_error(spark):
    with pytest.raises(ValueError):
        assign_perks(spark.createDataFrame([(1,)], "user_id bigint"))


def test_perk_share_rounds_half_to_even(spark):
    rows = [("a",)] + [("b",)] * 15
    shares = {r.perk: r.share for r in profiling.perk_distribution(
        spark.createDataFrame(rows, "perk string")).collect()}
    assert shares == {"a": 0.062, "b": 0.938}


def test_unique_rule_counts_every_repeated_row(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "user_id bigint")
    row = quality.expect_unique(df, "user_id").first()
    assert (row.unexpected_count, row.success) == (2, False)


def test_failed_validation_raises(spark):
    bad = spark.createDataFrame([(1, 2, 0, 1.2, 1)], "user_id bigint, total_sessions bigint, total_nights bigint, "
                                "avg_discount_rate double, total_bookings bigint")
    with pytest.raises(quality.ValidationFailed):
        quality.validate(bad, quality.USER_FEATURE_RULES)


def test_dry_run_writes_nothing(spark, small, scratch):
    out = f"{scratch}/dry-run-output"
    run = user_model.run_perk_assignment(spark, small, out_dir=out, dry_run=True, min_sessions=7,
                                         start_date="2023-01-04", run_id="dry")
    rows = run.rows.collect()
    assert run.outputs == {} and not os.path.exists(out)
    assert rows and len(run.rows.columns) == 7
    assert all(r["success"] for r in run.rules)


def test_runs_after_a_dry_run_see_new_sessions(spark, small, scratch):
    data = f"{scratch}/changing-exports"
    for name in ("users", "flights", "hotels", "sessions"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    before = user_model.run_perk_assignment(spark, data, dry_run=True, k=2, min_sessions=3).rows.count()
    sessions = spark.read.parquet(f"{small}/sessions.parquet").where(F.pmod("user_id", F.lit(2)) == 0)
    sessions.write.mode("overwrite").parquet(f"{data}/sessions.parquet")
    after = user_model.run_perk_assignment(spark, data, out_dir=f"{scratch}/after-dry", k=2, min_sessions=3)
    assert after.rows.count() == user_model.user_features(spark, data, min_sessions=3).count() < before


def test_published_run_writes_three_tables(spark, small, scratch):
    out = f"{scratch}/published-run"
    run = user_model.run_perk_assignment(spark, small, out_dir=out, run_id="r1")
    rows = {r.user_id: r for r in run.rows.collect()}
    perks = spark.read.csv(run.outputs["perks"], header=True)
    assert perks.columns == ["user_id", "cluster_id", "perk"]
    assert {(int(r.user_id), int(r.cluster_id), r.perk) for r in perks.collect()} == {
        (r.user_id, r.cluster_id, r.perk) for r in rows.values()}
    published = spark.read.csv(run.outputs["features"], header=True)
    assert published.columns == run.rows.columns
    for r in published.collect():
        row = rows[int(r.user_id)]
        assert [float(r[c]) for c in published.columns[1:-1]] == pytest.approx([row[c] for c in published.columns[1:-1]])
        assert r.perk == row.perk
    assert published.count() == len(rows)
    shares = spark.read.csv(run.outputs["perk_distribution"], header=True).collect()
    assert sum(int(r.users) for r in shares) == len(rows)


def test_traveller_segments(spark, small, scratch):
    rows = trip_model.traveller_segments(spark, small, f"{scratch}/segments", "run").collect()
    columns = list(trip_model.TRIP_FEATURES)
    values = np.array([[float(r[c]) for c in columns] for r in rows])
    spread = np.ptp(values, axis=0)
    scaled = (values - values.min(0)) / np.where(spread, spread, 1)
    cluster = np.array([r.cluster for r in rows])
    means = np.array([scaled[cluster == c].mean(0) for c in range(4)])
    distance = ((scaled[:, None] - means) ** 2).sum(2)
    assert (distance[np.arange(len(rows)), cluster] <= distance.min(1) + 1e-12).all()
    assert {(r.cluster, r.perk) for r in rows} == {
        (0, "Exclusive Discounts"), (1, "Free Checked Bag"), (2, "No Cancellation Fees"), (3, "1 Night Free with Flight")}
    assert len(rows) == trip_model.trip_features_table(spark, small).count()
    assert spark.read.parquet(f"{scratch}/segments/segment_profile_run").count() >= 4


def test_every_user_is_nearest_its_own_cluster_mean(spark, small):
    feats = user_model.user_features(spark, small).persist()
    columns = clustering.numeric_feature_columns(feats)
    result = clustering.kmeans(feats, columns, k=4, seed=42, label_col="cluster_id")
    means = (result.labels.groupBy("cluster_id").agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns])
             .orderBy("cluster_id").collect())
    centres = [[m[c] for c in columns] for m in means]
    relabelled = clustering.label_nearest(result.labels, columns, centres, "check")
    mismatched = relabelled.where(F.col("check") != F.col("cluster_id")).count()
    assert mismatched == 0 and len(centres) == 4
