"""Folds, fold metrics, AUC, summaries and box-plot numbers against brute force."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfarer.operators import evaluation

LABELS = [0, 0, 0, 1, 1, 2]
PREDICTIONS = [0, 0, 1, 1, 0, 1]


@pytest.fixture(scope="module")
def one_fold(spark):
    return spark.createDataFrame([(i, 0, y, p) for i, (y, p) in enumerate(zip(LABELS, PREDICTIONS))],
                                 "user_id bigint, fold int, label int, prediction int")


def test_fold_metrics_example(one_fold):
    r = evaluation.fold_metrics(one_fold).first()
    assert r.precision == pytest.approx(4 / 9)
    assert r.recall == pytest.approx(1 / 2)
    assert r.f1 == pytest.approx(7 / 15)
    assert r.accuracy == pytest.approx(1 / 2)


def test_weak_fold_counts(one_fold):
    per_fold = evaluation.fold_metrics(one_fold)
    rows = evaluation.weak_folds(one_fold, per_fold, 0.70).orderBy("label").collect()
    assert [(r.label, r.y_test_count, r.y_pred_count) for r in rows] == [(0, 3, 3), (1, 2, 3), (2, 1, 0)]
    assert all(r.precision == round(4 / 9, 4) for r in rows)


def _brute_auc(pos, neg):
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auc_counts_ties_half(spark):
    # Class 0 positives score 0.9 and 0.5, negatives 0.5 and 0.1; the other classes mirror it.
    rows = [(0, 0, [0.9, 0.1]), (0, 0, [0.5, 0.5]), (0, 1, [0.5, 0.5]), (0, 1, [0.1, 0.9])]
    df = spark.createDataFrame(rows, "fold int, label int, probability array<double>")
    assert evaluation.fold_roc_auc(df, 2).first().roc_auc == pytest.approx(0.875)


def test_auc_matches_pairwise_count(spark):
    rng = random.Random(7)
    rows = []
    for fold in range(3):
        for _ in range(60):
            w = [rng.choice([1, 2, 3]) for _ in range(3)]
            rows.append((fold, rng.randrange(3), [x / sum(w) for x in w]))
    df = spark.createDataFrame(rows, "fold int, label int, probability array<double>")
    got = {r.fold: r.roc_auc for r in evaluation.fold_roc_auc(df, 3, buckets=4).collect()}
    for fold in range(3):
        part = [(y, p) for f, y, p in rows if f == fold]
        total, weighted = 0, 0.0
        for c in range(3):
            pos = [p[c] for y, p in part if y == c]
            neg = [p[c] for y, p in part if y != c]
            weighted += _brute_auc(pos, neg) * len(pos)
            total += len(pos)
        assert got[fold] == pytest.approx(weighted / total)


def test_auc_is_null_without_a_class(spark):
    df = spark.createDataFrame([(0, 0, [0.6, 0.4]), (0, 0, [0.7, 0.3])], "fold int, label int, probability array<double>")
    assert evaluation.fold_roc_auc(df, 2).first().roc_auc is None


def test_auc_leaves_out_rows_without_fold_or_scores(spark):
    rows = [(0, 0, [0.9, 0.1]), (0, 1, [0.5, 0.5]), (0, 0, [0.5, 0.5]), (0, 1, [0.1, 0.9])]
    odd = [(None, 0, [0.1, 0.9]), (0, 0, None), (0, 1, []), (1, 0, None)]
    df = spark.createDataFrame(rows + odd, "fold int, label int, probability array<double>")
    assert [tuple(r) for r in evaluation.fold_roc_auc(df, 2).collect()] == [(0, pytest.approx(0.875))]


def test_auc_computes_scores_after_earlier_sums(spark):
    users = spark.range(60).groupBy((F.col("id") % 12).alias("user_id")).agg(F.count("*").alias("n"))
    scores = users.select((F.col("user_id") % 2).alias("fold"), (F.col("user_id") % 3).alias("label"),
                          evaluation.normalize(F.array(*[1.0 + F.col("user_id") % (c + 2) for c in range(3)]))
                          .alias("probability"))
    plan = evaluation.fold_roc_auc(scores, 3)._jdf.queryExecution().optimizedPlan().toString()
    assert "transform(" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "transform(" in line]


def test_auc_is_missing_if_every_score_is(spark):
    df = spark.createDataFrame([(0, 0, [None, None]), (0, 1, [None, None])], "fold int, label int, probability array<double>")
    assert evaluation.fold_roc_auc(df, 2).isEmpty()


def test_auc_shuffles_scores_once_for_edges_and_once_for_counts(spark):
    df = spark.createDataFrame([(0, 0, [0.6, 0.4]), (0, 1, [0.3, 0.7])], "fold int, label int, probability array<double>")
    auc = evaluation.fold_roc_auc(df, 2)
    assert auc.collect()
    final = auc._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert len(re.findall(r"\+- Exchange hashpartitioning\(fold#\d+, cls#\d+, score#\d+", final)) == 2


def test_stratified_fold_laws(spark):
    # Class sizes 14, 23, 8 and 34 split into 5 folds.
    rows = [(i, c) for i, c in enumerate([0] * 14 + [1] * 23 + [2] * 8 + [3] * 34)]
    df = spark.createDataFrame(rows, "user_id bigint, label int")
    folds = evaluation.stratified_folds(df, "label", n_splits=5, n_repeats=3, seed=42).collect()
    assert len(folds) == 3 * len(rows)
    for repeat in range(3):
        these = [r for r in folds if r.repeat == repeat]
        assert len({r.user_id for r in these}) == len(rows)
        sizes = sorted(sum(1 for r in these if r.fold == repeat * 5 + s) for s in range(5))
        assert sizes == [15, 16, 16, 16, 16]
        for c in range(4):
            per = [sum(1 for r in these if r.label == c and r.fold == repeat * 5 + s) for s in range(5)]
            assert max(per) - min(per) <= 1


def test_summary_and_distribution_match_numpy(spark):
    rng = random.Random(3)
    values = [rng.random() for _ in range(23)] + [5.0]
    df = spark.createDataFrame([(i, v, v, v, v) for i, v in enumerate(values)],
                               "fold int, accuracy double, precision double, recall double, f1 double")
    summary = {r.metric: (r.mean, r.std) for r in evaluation.cv_summary(df).collect()}
    assert summary["f1"] == (round(float(np.mean(values)), 4), round(float(np.std(values)), 4))
    box = {r.metric: r for r in evaluation.metric_distribution(df).collect()}["f1"]
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert (box.q1, box.median, box.q3) == pytest.approx((q1, med, q3))
    assert box.whisker_low == min(v for v in values if v >= lo)
    assert box.whisker_high == max(v for v in values if v <= hi)
    assert box.outliers == sum(1 for v in values if v < lo or v > hi)


def test_soft_vote_ties_go_to_lower_class(spark):
    df = spark.createDataFrame([([0.5, 0.5, 0.0], [0.2, 0.2, 0.6])], "a array<double>, b array<double>")
    row = df.select(evaluation.soft_vote(F.col("a"), F.col("b")).alias("p")) \
        .select("p", evaluation.argmax(F.col("p")).alias("k")).first()
    assert row.p == pytest.approx([0.35, 0.35, 0.3]) and row.k == 0


def test_crowded_scores_spread_over_buckets(spark):
    # A confident model: nearly all scores lie close to 0 or 1.
    scores = spark.range(4000).select((F.when(F.col("id") % 2 == 0, 1.0).otherwise(0.0)
                                       + F.when(F.col("id") % 2 == 0, -1e-6).otherwise(1e-6) * F.col("id")).alias("score"))
    found = evaluation.score_buckets(scores).groupBy("_b").agg(F.count("*").alias("n"), F.min("score").alias("low"),
                                                               F.max("score").alias("high")).orderBy("_b").collect()
    assert max(r.n for r in found) < 100
    assert all(a.high < b.low for a, b in zip(found, found[1:]))
