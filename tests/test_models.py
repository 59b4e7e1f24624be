"""Classifiers and segmentation on planted data: laws, not fixed scores."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfarer.operators import clustering

FEATURES = ["a", "b"]


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up points around three well separated centres.
    rng = random.Random(11)
    centres = [(0.0, 0.0), (5.0, 5.0), (0.0, 8.0)]
    rows = []
    for i in range(150):
        c = i % 3
        rows.append((i, c, centres[c][0] + rng.gauss(0, 0.5), centres[c][1] + rng.gauss(0, 0.5)))
    return spark.createDataFrame(rows, "user_id bigint, label int, a double, b double").persist()


def test_kmeans_recovers_planted_clusters(planted):
    result = clustering.kmeans(planted, FEATURES, k=3, seed=42)
    pairs = {(r.label, r.cluster) for r in result.labels.collect()}
    assert len(pairs) == 3 and len({c for _, c in pairs}) == 3
    recomputed = result.labels.groupBy("cluster").count().collect()
    assert sorted(r["count"] for r in recomputed) == [50, 50, 50]


def test_elbow_k1_is_total_sum_of_squares(planted):
    rows = planted.select(*FEATURES).collect()
    mean = [sum(r[c] for r in rows) / len(rows) for c in FEATURES]
    tss = sum((r[c] - m) ** 2 for r in rows for c, m in zip(FEATURES, mean))
    assert clustering.total_sum_of_squares(planted, FEATURES) == pytest.approx(tss)


def test_elbow_costs_match_single_fits(planted):
    curve = dict(clustering.elbow_curve(planted, FEATURES, range(1, 5)))
    for k in (2, 3):
        assert curve[k] == pytest.approx(clustering.kmeans(planted, FEATURES, k=k).wcss)
    assert curve[1] > curve[2] > curve[3] > curve[4]


def test_equal_rows_count_as_often_as_they_occur(spark):
    # Made-up points: the left pair is common, the right one rare.
    rows = spark.createDataFrame([(i, float(x)) for i, x in enumerate([0] * 30 + [1] * 10 + [8, 9, 9, 9])], "user_id long, x double")
    points = clustering.distinct_points(rows, ["x"])
    assert {(r.x, r._weight) for r in points.collect()} == {(0.0, 30), (1.0, 10), (8.0, 1), (9.0, 3)}
    result = clustering.kmeans(rows, ["x"], k=2)
    assert [c[0] for c in result.centres] == pytest.approx([0.25, 8.75]) and result.sizes == [40, 4]


def test_more_clusters_than_different_points(spark):
    rows = spark.createDataFrame([(i, float(i % 2)) for i in range(6)], "user_id long, x double")
    assert clustering.kmeans(rows, ["x"], k=3).wcss == 0.0


def test_pca_components_are_centred_and_uncorrelated(planted):
    means, comps, _ = clustering.principal_components(planted, FEATURES, 2)
    projected = clustering.project(planted, FEATURES, means, comps)
    r = projected.agg(F.avg("pc1"), F.avg("pc2"), F.covar_pop("pc1", "pc2")).first()
    assert abs(r[0]) < 1e-9 and abs(r[1]) < 1e-9 and abs(r[2]) < 1e-9


def test_constant_column_scales_to_zero(spark):
    df = spark.createDataFrame([(1, 3.0, 1.0), (2, 3.0, 5.0)], "user_id bigint, c double, x double")
    scaled = clustering.minmax_scale(df, ["c", "x"]).orderBy("user_id").collect()
    assert [(r.c, r.x) for r in scaled] == [(0.0, 0.0), (0.0, 1.0)]


def _check_scores(rows, n_classes):
    for r in rows:
        assert len(r.probability) == n_classes
        assert sum(r.probability) == pytest.approx(1.0)
        assert all(0.0 <= p <= 1.0 for p in r.probability)
        assert r.prediction == r.probability.index(max(r.probability))


def _jobs(spark, name, run):
    spark.sparkContext.setJobGroup(name, name)
    try:
        return run(), len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def _folds(rows):
    return (rows.select(F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("group"), "*")
            .withColumn("_train", F.pmod(F.col("user_id"), F.lit(3)) != F.col("group")))


def test_kmeans_reports_too_few_passes(planted):
    with pytest.raises(clustering.NotConverged, match="max_iter=1"):
        clustering.kmeans(planted, FEATURES, k=7, seed=1, max_iter=1)


def test_reported_cost_matches_assignment(planted):
    result = clustering.kmeans(planted, FEATURES, k=3, seed=42)
    rows = result.labels.collect()
    recomputed = 0.0
    for c in {r.cluster for r in rows}:
        members = [r for r in rows if r.cluster == c]
        means = [sum(r[f] for r in members) / len(members) for f in FEATURES]
        recomputed += sum((r[f] - m) ** 2 for r in members for f, m in zip(FEATURES, means))
    assert result.wcss == pytest.approx(recomputed)
    assert result.wcss <= clustering.total_sum_of_squares(planted, FEATURES)
