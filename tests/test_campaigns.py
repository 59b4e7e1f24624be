"""Campaign jobs: overlapping sessions, perk matching and the split of a segment."""

from __future__ import annotations

import datetime as dt
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from wayfarer.operators.overlaps import simultaneous_sessions
from wayfarer.operators.features import TRIP_FEATURES
from wayfarer.plans import campaigns, trip_model


def test_overlaps_of_a_busy_account(spark):
    # Made-up sessions: one account fills many ranges, another only touches end to start.
    def at(minute):
        return dt.datetime(2023, 1, 1) + dt.timedelta(minutes=minute)

    rows = [(1, f"s{i}", at(i), at(i + (7 if i == 500 else 2))) for i in range(2000)]
    rows += [(2, "a", at(0), at(5)), (2, "b", at(5), at(9)), (2, "a", at(0), at(5)), (3, "c", at(3), at(1))]
    rows += [(4, "d", at(0), at(60)), (4, "e", at(1), at(2)), (4, "f", at(90), at(95)), (None, "g", at(0), at(9))]
    table = spark.createDataFrame(rows, "user_id long, session_id string, start timestamp_ntz, end timestamp_ntz")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that the account spans ranges
    try:
        found = {r.user_id: tuple(r)[1:] for r in simultaneous_sessions(table).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == {1: (2000, 2000, 3, at(502)), 4: (3, 2, 2, at(1))}


def test_perks_follow_behaviour_and_not_numbers():
    features = list(campaigns.PERK_FEATURES.values())
    means = {i: dict(zip(features, row, strict=True)) for i, row in enumerate(
        [(0.9, 1, 0.1, 2), (0.8, 9, 0.1, 2), (0.2, 1, 0.5, 3), (0.1, 1, 0.2, 9)])}
    overall = dict(zip(features, (0.5, 3, 0.2, 4), strict=True))
    chosen = {i: perk for i, (perk, _) in campaigns.match_perks(means, overall).items()}
    assert chosen == dict(enumerate(campaigns.PERK_FEATURES))
    for order in permutations(range(4)):
        again = campaigns.match_perks({new: means[old] for new, old in enumerate(order)}, overall)
        assert {old: again[new][0] for new, old in enumerate(order)} == chosen
    assert campaigns.match_perks(means, dict.fromkeys(features, 0.0))[0][1] == 0.0


def test_every_user_gets_the_perk_of_the_segment(spark, small, tmp_path):
    rows = campaigns.perk_matching(spark, small, out_dir=str(tmp_path), run_id="run").collect()
    stored = {r.cluster: r for r in spark.read.parquet(str(tmp_path / "run")).collect()}
    assert len(rows) == 92 and len({r.perk for r in stored.values()}) == 4
    assert all((r.perk, r.fit) == (stored[r.cluster].perk, stored[r.cluster].fit) for r in rows)


def test_the_widest_segment_is_split(spark, small):
    rows = campaigns.segment_refinement(spark, small).collect()
    spreads = {r.cluster: r.spread for r in rows}
    widest = max(spreads, key=lambda c: (spreads[c], -c))
    assert {r.part for r in rows if r.cluster == widest} == {0, 1}
    assert {r.part for r in rows if r.cluster != widest} == {0}
    scaled = {r.user_id: [r[c] for c in TRIP_FEATURES] for r in trip_model.minmax_scaled_features(spark, small).collect()}

    def mean(points):
        return [sum(x) / len(points) for x in zip(*points, strict=True)]

    def distance(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))

    members = {p: [scaled[r.user_id] for r in rows if r.cluster == widest and r.part == p] for p in (0, 1)}
    middle = mean(members[0] + members[1])
    assert spreads[widest] == pytest.approx(
        sum(distance(x, middle) for x in members[0] + members[1]) / len(members[0] + members[1]))
    centres = {p: mean(points) for p, points in members.items()}
    assert all(distance(x, centres[p]) <= distance(x, centres[1 - p]) + 1e-12 for p in (0, 1) for x in members[p])


def test_past_features_never_shrink(spark, small):
    history = campaigns.feature_history(spark, small)
    last = history.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.min("snapshot").alias("first")).collect()
    dates = sorted(campaigns.SNAPSHOT_DATES)
    assert all(r.n == len(dates) - dates.index(r.first) for r in last)
