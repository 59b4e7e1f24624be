"""Approximate queries against exact brute-force answers, within their error bounds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from wayfarer.functions import parse_time_text
from wayfarer.operators import profiling
from wayfarer.operators.features import TRIP_FEATURES
from wayfarer.plans import inspection, trip_model


def test_monthly_active_users_close_to_exact(spark, odd):
    approx = {r.month: r.users for r in inspection.approx_monthly_active_users(spark, odd).collect()}
    sessions = spark.read.parquet(f"{odd}/sessions.parquet")
    start = parse_time_text(F.col("session_start"))
    exact = {r.month: r.users for r in sessions.where(F.col("user_id").isNotNull() & start.isNotNull())
             .groupBy(F.trunc(F.to_date(start), "month").alias("month"))
             .agg(F.countDistinct("user_id").alias("users")).collect()}
    assert approx.keys() == exact.keys()
    for month, users in exact.items():
        assert abs(approx[month] - users) <= max(2, 0.05 * users), month


def test_feature_quartiles_within_rank_error(spark, small):
    feats = trip_model.trip_features_table(spark, small).persist()
    accuracy = 100
    got = {r.feature: (r.q25, r.q50, r.q75) for r in profiling.approx_quartiles(feats, TRIP_FEATURES, accuracy).collect()}
    n = feats.count()
    for feature in TRIP_FEATURES:
        values = np.sort(np.array([float(r[0]) for r in feats.select(feature).collect()]))
        for p, q in zip((0.25, 0.5, 0.75), got[feature]):
            below = np.searchsorted(values, q, side="left")
            upto = np.searchsorted(values, q, side="right")
            target = p * n
            assert below - n / accuracy - 1 <= target <= upto + n / accuracy + 1, (feature, p)
