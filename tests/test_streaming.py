"""Keyed upserts and resumable session streams on small made-up sessions."""

from __future__ import annotations

import uuid

import pytest

from wayfarer.sources.tables import SESSIONS_SCHEMA
from wayfarer.streaming.sessions import (
    active_user_counts, latest_sessions, run_active_user_counts, run_session_ingest, upsert_sessions,
)

# Made-up session rows: s1 has a corrected re-export with a later end and more clicks.
SESSIONS = [
    ("s1", 1, None, "2023-02-01 10:00:00", "2023-02-01 10:10:00", "false", "false", None, None,
     "false", "false", 5, "false"),
    ("s2", 1, "t1", "2023-02-02 10:00:00", "2023-02-02 10:30:00", "True", "false", 0.1, None,
     "true", "false", 9, "false"),
    ("s1", 1, None, "2023-02-01 10:00:00", "2023-02-01 10:20:00", "false", "false", None, None,
     "false", "false", 8, "false"),
    ("s3", 2, "t2", "junk", None, "false", None, None, float("nan"), "false", "true", 3, "TRUE"),
    (None, 2, None, "2023-02-03 10:00:00", None, "false", "false", None, None, "false", "false", 1, "false"),
    ("s4", None, None, "2023-02-03 10:00:00", None, "false", "false", None, None, "false", "false", 1, "false"),
    ("s2", 1, "t1", "2023-02-02 10:00:00", "2023-02-02 10:30:00", "True", "false", 0.1, None,
     "true", "false", 9, "false"),
]


@pytest.fixture()
def folder(scratch):
    return f"{scratch}/stream-{uuid.uuid4().hex[:8]}"


def _frame(spark, rows):
    return spark.createDataFrame(rows, SESSIONS_SCHEMA)


def test_upsert_keeps_latest_version_and_is_idempotent(spark, folder):
    table, other = f"{folder}/table", f"{folder}/other"

    def rows(path):
        return sorted(map(tuple, latest_sessions(spark, path).collect()))

    upsert_sessions(_frame(spark, SESSIONS[:2]), table, 0)
    upsert_sessions(_frame(spark, SESSIONS[2:]), table, 1)
    once = rows(table)
    upsert_sessions(_frame(spark, SESSIONS[2:]), table, 1)  # the same batch again
    assert rows(table) == once
    upsert_sessions(_frame(spark, SESSIONS[2:]), table, 2)  # the same rows as a new batch
    assert rows(table) == once
    by_id = {r[0]: r for r in once}
    assert sorted(by_id) == ["s1", "s2", "s3"]
    assert by_id["s1"][5] == 8 and by_id["s3"][6] is True and by_id["s3"][3] is None

    upsert_sessions(_frame(spark, list(reversed(SESSIONS))), other, 0)
    assert rows(other) == once


def test_stream_restart_neither_loses_nor_doubles(spark, folder):
    landing, silver, ckpt = f"{folder}/landing", f"{folder}/silver", f"{folder}/ckpt"
    _frame(spark, SESSIONS[:3]).write.mode("append").parquet(landing)
    run_session_ingest(spark, landing, silver, ckpt)
    _frame(spark, SESSIONS[3:]).write.mode("append").parquet(landing)
    run_session_ingest(spark, landing, silver, ckpt)
    run_session_ingest(spark, landing, silver, ckpt)
    rows = spark.read.parquet(silver).collect()
    assert len(rows) == 5
    assert sum(1 for r in rows if r.session_id == "s2") == 2
    s3 = next(r for r in rows if r.session_id == "s3")
    assert (s3.session_start, s3.hotel_discount_amount, s3.hotel_discount, s3.cancellation) == (None, 0.0, False, True)


def test_running_counts_survive_restart(spark, folder):
    landing, table_root, ckpt = f"{folder}/landing", f"{folder}/counts", f"{folder}/ckpt"
    _frame(spark, SESSIONS[:2]).write.mode("append").parquet(landing)
    run_active_user_counts(spark, landing, table_root, ckpt, min_sessions=3, start_date="2023-01-04")
    _frame(spark, SESSIONS[2:]).write.mode("append").parquet(landing)
    run_active_user_counts(spark, landing, table_root, ckpt, min_sessions=3, start_date="2023-01-04")
    rows = {r.user_id: (r.recent_sessions, r.active) for r in active_user_counts(spark, table_root).collect()}
    assert rows == {1: (4, True), 2: (1, False)}


def test_counts_without_any_session(spark, folder):
    landing, table, ckpt = f"{folder}/landing", f"{folder}/counts", f"{folder}/ckpt"
    _frame(spark, []).write.parquet(landing)
    run_active_user_counts(spark, landing, table, ckpt)
    assert active_user_counts(spark, table).count() == 0


def test_small_files_share_a_micro_batch(spark, folder):
    landing, table, ckpt = f"{folder}/landing", f"{folder}/counts", f"{folder}/ckpt"
    _frame(spark, SESSIONS).repartition(4).write.parquet(landing)
    query = run_active_user_counts(spark, landing, table, ckpt)
    assert len({p["batchId"] for p in query.recentProgress if p["numInputRows"]}) == 1
