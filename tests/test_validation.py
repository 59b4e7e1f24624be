"""Cross-validation jobs on the small tables, with few trees and rounds: laws only."""

from __future__ import annotations

import pytest
from wayfarer.plans import validation


@pytest.fixture(scope="module")
def segments(spark, small):
    return validation.segment_rows(spark, small).persist()


def test_every_user_is_held_out_once_per_repeat(spark, small, segments):
    users = segments.count()
    predictions = validation.cross_validated_predictions(spark, small, n_repeats=2, n_trees=5).collect()
    assert len(predictions) == 2 * users
    for repeat in (0, 1):
        these = [r for r in predictions if r.repeat == repeat]
        assert len({r.user_id for r in these}) == users
        assert {r.fold // 5 for r in these} == {repeat}


def test_forest_trial_summary(spark, small, scratch):
    rows = validation.forest_validation_trial(spark, small, out_dir=f"{scratch}/trial", n_repeats=1,
                                              n_trees=5).collect()
    assert [r.metric for r in rows] == ["precision", "recall", "f1", "accuracy"]
    assert all(0.0 <= r.mean <= 1.0 and r.std >= 0.0 for r in rows)


def test_first_repeat_does_not_depend_on_later_ones(segments):
    one, three = (validation.fold_table(segments, 5, n, 42).where("repeat = 0").select("user_id", "fold") for n in (1, 3))
    assert one.count() == segments.count() and one.exceptAll(three).isEmpty() and three.exceptAll(one).isEmpty()


def test_grid_choice_prefers_earlier_candidate_on_ties(spark):
    scores = spark.createDataFrame([(0, 0.9), (1, 0.95), (2, 0.95)], "candidate int, f1 double")
    assert validation._choose(scores) == 1


def test_grid_candidates_in_listed_order():
    grid = [(p.n_trees, p.max_depth, p.min_split) for p in validation.FOREST_GRID]
    assert grid[:3] == [(50, 0, 2), (50, 0, 5), (50, 5, 2)] and len(grid) == 18
    assert grid[-1] == (150, 10, 5)
