"""Perks published while made-up sessions and bookings arrive."""

from __future__ import annotations

import uuid

from wayfarer.operators.features import TRIP_FEATURES
from wayfarer.sources.tables import RAW_SCHEMAS
from wayfarer.streaming.perks import FittedSegments, current_perks, run_perk_updates


def _land(spark, path, table, *rows):
    schema = RAW_SCHEMAS[table]
    spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema).coalesce(1).write.mode("append").parquet(path)


def test_perks_follow_late_bookings(spark, scratch):
    root = f"{scratch}/perks-{uuid.uuid4().hex[:8]}"
    landing = {t: f"{root}/{t}" for t in ("sessions", "flights", "hotels")}
    segments = FittedSegments({c: (0.0, 10.0) for c in TRIP_FEATURES}, [[0.2, 0, 0, 0, 0, 0], [0.2, 0, 0, 0, 0, 9.0]])

    def session(user, number, trip=None):
        return {"session_id": f"{user}-{number}", "user_id": user, "trip_id": trip, "session_start": "2023-02-01 10:00:00"}

    def update():
        run_perk_updates(spark, landing, f"{root}/table", f"{root}/checkpoint", segments, min_sessions=2)
        return {r.user_id: (r.total_sessions, r.total_base_fare, r.cluster) for r in current_perks(spark, f"{root}/table").collect()}

    _land(spark, landing["sessions"], "sessions", session(1, 1, "t1"), session(1, 2), session(2, 1, "t2"))
    _land(spark, landing["flights"], "flights", {"trip_id": "t2", "base_fare_usd": "80"})  # before its user is active
    _land(spark, landing["hotels"], "hotels", {"trip_id": "t9"})
    assert update() == {1: (2, 0.0, 0)}
    _land(spark, landing["flights"], "flights", {"trip_id": "t1", "base_fare_usd": "90"})  # after its session
    assert update() == {1: (2, 90.0, 1)}
    _land(spark, landing["sessions"], "sessions", session(2, 2))
    assert update() == update() == {1: (2, 90.0, 1), 2: (2, 80.0, 1)}
