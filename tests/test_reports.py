"""Segment reports: what must hold whatever segments the clustering finds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wayfarer.plans import reports, trip_model


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_every_active_user_counts_in_one_country(spark, small):
    rows = reports.perk_by_home_country(spark, small).collect()
    users = {r.home_country: 0 for r in rows}
    for r in rows:
        users[r.home_country] += r.users
    assert all(users[r.home_country] == r.country_users for r in rows) and len(rows) == 4 * len(users)
    assert sum(users.values()) == 92


def test_session_durations(spark):
    rows = [(1, "a", "2023-01-01 10:00:00", "2023-01-01 10:00:30.5"), (1, "a", "2023-01-01 10:00:00", "2023-01-02 10:01:00"),
            (1, "b", "2023-01-01 10:00:00", "2023-01-01 09:00:00"), (2, "c", None, "2023-01-01 09:00:00"),
            (2, "d", "2023-01-01 10:00:00", "2023-01-01 10:00:00.25"), (None, "e", "2023-01-01", "2023-01-02")]
    table = spark.createDataFrame(rows, "user_id long, session_id string, session_start string, session_end string")
    assert {tuple(r) for r in reports.session_durations(table).collect()} == {(1, "a", 86460.0), (2, "d", 0.25)}


def test_duration_profile_covers_all_segments(spark, small):
    rows = reports.session_duration_profile(spark, small).collect()
    assert sorted(r.cluster for r in rows) == [0, 1, 2, 3]
    assert all(r.q25 <= r.q50 <= r.q75 and r.sessions > 0 and len(r.centre) == 6 for r in rows)


def test_drift_is_none_without_time_passing(spark, small):
    assert {r.changed_users for r in reports.segment_drift(spark, small, check_date="2023-06-01").collect()} == {0}
    rows = reports.segment_drift(spark, small).collect()
    assert rows[0].total_share == pytest.approx(sum(r.changed_users for r in rows) / sum(r.users for r in rows))


def test_new_users_get_a_perk(spark, small):
    rows = reports.new_user_perks(spark, small, n_rounds=2, max_depth=2)
    cohort = trip_model.trip_features_table(spark, small).select("user_id")
    known = trip_model.silver_tables(spark, small).sessions.select("user_id").distinct()
    assert rows.count() == known.count() - cohort.count() and rows.join(cohort, "user_id").isEmpty()
    assert rows.where((F.col("probability") < 0.25) | (F.col("perk") == "Unknown")).isEmpty()
