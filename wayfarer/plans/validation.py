"""How separable are the traveller segments? Cross-validated classifiers as jobs.

Every job starts from the trip-keyed segments (six unscaled features and the
k-means cluster of each active user, see ``trip_model.traveller_segments``)
and predicts the cluster from the features. Folds are repeated and
stratified; precision, recall and F1 are weighted by true class size.

Forests and boosted trees of all folds or grid candidates grow together, so a whole
cross-validation takes one job per tree level. A forest grid is fitted once per fold: its
candidates are parts of the largest forest. Predictions are written to the shared
checkpoint folder and read back as one table, and every metric is a DataFrame aggregation
over them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, functions as F

from wayfarer.operators import classifiers, evaluation
from wayfarer.operators.classifiers import BoostParams, ForestParams, HistogramBooster, HistogramForest
from wayfarer.operators.forests import covering
from wayfarer.operators.features import TRIP_FEATURES
from wayfarer.plans import trip_model
from wayfarer.plans.common import default_run_id, materialize, resolve_out_dir

FEATURES = list(TRIP_FEATURES)
LABEL = "cluster"
N_CLASSES = 4
KEY = "user_id"

# Random-forest grid: trees, then depth (0 = unlimited), then minimum split size, in listed order.
FOREST_GRID = tuple(ForestParams(n_trees=t, max_depth=d, min_split=s)
                    for t in (50, 100, 150) for d in (0, 5, 10) for s in (2, 5))
BOOSTING_DEPTHS = (3, 5)

TRIAL_METRICS = ("precision", "recall", "f1", "accuracy")


def segment_rows(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 42,
                 run_id: str | None = None, fmt: str = "parquet") -> DataFrame:
    """``(user_id, six features, cluster)`` of the active users, written once and read back."""
    seg = trip_model.traveller_segments_result(spark, data_dir, k=k, seed=seed, fmt=fmt, run_id=run_id)
    return materialize(seg.rows.select(KEY, *FEATURES, LABEL), "segment-rows")


def fold_table(rows: DataFrame, n_splits: int = 5, n_repeats: int = 20, seed: int = 42) -> DataFrame:
    """One row per (user, repeat) with its held-out fold and the features, materialized."""
    folds = evaluation.stratified_folds(rows, LABEL, n_splits=n_splits, n_repeats=n_repeats, seed=seed, key=KEY)
    return materialize(folds.drop("label").join(rows, KEY), "cv-folds")


def fold_groups(assigned: DataFrame, n_splits: int) -> DataFrame:
    """Training input for a fold table: one group per fold.

    Each (user, repeat) row is repeated once per split of its repeat: as a
    test row of its own fold and as a training row of the others.
    """
    split_no = F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1)))
    return (assigned.select("*", split_no.alias("_split"))
            .withColumn("group", (F.col("repeat") * n_splits + F.col("_split")).cast("int"))
            .withColumn("_train", F.col("group") != F.col("fold"))
            .select("group", KEY, LABEL, "_train", *FEATURES))


def forest_cv(assigned: DataFrame, params: ForestParams, n_splits: int) -> DataFrame:
    """Held-out forest predictions for every fold, all folds grown together."""
    forest = HistogramForest(params, N_CLASSES, FEATURES, label_col=LABEL, key=KEY)
    scored = forest.fit_predict(fold_groups(assigned, n_splits), assigned.where(F.col("repeat") == 0))
    return _numbered(scored, n_splits)


def _numbered(scored: DataFrame, n_splits: int) -> DataFrame:
    """Predictions with their fold and repeat; folds are numbered through, so the repeat follows from the fold."""
    return scored.select(KEY, F.col("group").alias("fold"), "probability", "prediction",
                         F.floor(F.col("group") / n_splits).cast("int").alias("repeat"), LABEL)


def held_out(scored: DataFrame, n_splits: int) -> DataFrame:
    """The test rows' predictions of a boosting pass."""
    return _numbered(scored.where(~F.col("_train")), n_splits)


def boosting_cv(assigned: DataFrame, params: BoostParams, n_splits: int, depth_of_fold=None) -> DataFrame:
    """Held-out boosted-tree predictions for every fold, all folds grown together."""
    booster = HistogramBooster(params, N_CLASSES, FEATURES, label_col=LABEL, key=KEY, depth_of=depth_of_fold)
    base = assigned.where(F.col("repeat") == 0)
    return held_out(booster.fit_predict(fold_groups(assigned, n_splits), base), n_splits)


def per_fold_metrics(predictions: DataFrame, with_auc: bool = False) -> DataFrame:
    """Accuracy and weighted precision, recall, F1 per fold, and optionally one-vs-rest AUC."""
    metrics = evaluation.fold_metrics(predictions, "fold", LABEL, "prediction")
    if with_auc:
        metrics = metrics.join(evaluation.fold_roc_auc(predictions, N_CLASSES, "fold", LABEL, "probability"),
                               "fold", "left")
    return metrics


def summarize(per_fold: DataFrame, metrics=TRIAL_METRICS) -> DataFrame:
    """``(metric, mean, std)`` in the order of ``metrics``; population std, 4 decimals."""
    order = F.create_map(*[x for i, m in enumerate(metrics) for x in (F.lit(m), F.lit(i))])
    return (evaluation.cv_summary(per_fold, metrics)
            .orderBy(F.element_at(order, F.col("metric")))
            .select("metric", "mean", "std"))


def export_weak_folds(spark: SparkSession, predictions: DataFrame, per_fold: DataFrame, job: str,
                      out_dir: str | None, run_id: str, threshold: float = 0.70) -> DataFrame:
    """Write the per-label table of folds with precision below ``threshold``, only when there are any."""
    weak = evaluation.weak_folds(predictions.withColumn("label", F.col(LABEL)), per_fold, threshold,
                                 label_col="label")
    path = f"{resolve_out_dir(spark, out_dir, job)}/weak_folds_{run_id}"
    return classifiers.export_if_rows(weak, path)


def _scores_of(predictions: DataFrame) -> DataFrame:
    return materialize(predictions, "cv-predictions")


# Single models


def forest_classifier(spark: SparkSession, data_dir: str, n_trees: int = 100, max_depth: int = 0,
                      min_split: int = 2, seed: int = 42) -> DataFrame:
    """A class-balanced forest fitted on every segment row, scoring each user."""
    rows = segment_rows(spark, data_dir)
    params = ForestParams(n_trees=n_trees, max_depth=max_depth, min_split=min_split, seed=seed)
    scored = classifiers.fit_forest_predict(rows, rows, FEATURES, LABEL, N_CLASSES, params)
    return scored.select(KEY, F.col(LABEL).cast("int"), "prediction", "probability")


def boosted_classifier(spark: SparkSession, data_dir: str, n_rounds: int = 50, max_depth: int = 5,
                       learning_rate: float = 0.1, subsample: float = 1.0, seed: int = 42) -> DataFrame:
    """Softmax boosted trees fitted on every segment row, scoring each user."""
    rows = segment_rows(spark, data_dir)
    params = BoostParams(n_rounds=n_rounds, max_depth=max_depth, learning_rate=learning_rate,
                         subsample=subsample, seed=seed)
    grouped = rows.select(F.lit(0).alias("group"), KEY, LABEL, F.lit(True).alias("_train"), *FEATURES)
    scored = HistogramBooster(params, N_CLASSES, FEATURES, label_col=LABEL, key=KEY).fit_predict(grouped)
    return scored.select(KEY, F.col(LABEL).cast("int"), "prediction", "probability")


# Cross-validation


def cross_validated_predictions(spark: SparkSession, data_dir: str, n_splits: int = 5, n_repeats: int = 20,
                                seed: int = 42, n_trees: int = 100) -> DataFrame:
    """Held-out predictions of a balanced forest for every user in every repeat."""
    assigned = fold_table(segment_rows(spark, data_dir), n_splits, n_repeats, seed)
    predictions = forest_cv(assigned, ForestParams(n_trees=n_trees, seed=seed), n_splits)
    return predictions.select(KEY, "repeat", "fold", LABEL, "prediction")


@dataclass
class GridResult:
    """Scores of every candidate and the index of the chosen one."""

    scores: DataFrame
    chosen: int


def _grid_scores(predictions: DataFrame, n_splits: int) -> DataFrame:
    """Mean metrics per candidate, where fold ``g`` belongs to candidate ``g // n_splits``."""
    per_fold = per_fold_metrics(predictions)
    return (per_fold.groupBy((F.col("fold") / n_splits).cast("int").alias("candidate"))
            .agg(*[F.avg(m).alias(m) for m in ("accuracy", "precision", "recall", "f1")]))


def _choose(scores: DataFrame) -> int:
    """Highest mean F1; ties go to the earliest candidate. One row reaches the driver.

    Means that differ only by floating-point rounding (summing folds in a
    different order) count as ties, so F1 is compared at 12 decimals.
    """
    return int(scores.orderBy(F.desc(F.bround("f1", 12)), F.asc("candidate")).select("candidate").first()[0])


def forest_grid_search(rows: DataFrame, grid=FOREST_GRID, n_splits: int = 5, seed: int = 42) -> GridResult:
    """Score each forest candidate over the same stratified folds (one repeat), with one fit per fold."""
    assigned = fold_table(rows, n_splits, 1, seed)
    forest = HistogramForest(covering(grid), N_CLASSES, FEATURES, label_col=LABEL, key=KEY)
    scored = forest.fit_predict(fold_groups(assigned, n_splits), assigned, grid)
    predictions = _scores_of(scored.withColumn("fold", F.col("candidate") * n_splits + F.col("group")))
    scores = materialize(_grid_scores(predictions, n_splits), "forest-grid")
    return GridResult(scores, _choose(scores))


def boosting_grid_search(rows: DataFrame, depths=BOOSTING_DEPTHS, n_splits: int = 5,
                         seed: int = 42, base: BoostParams = BoostParams(),
                         refit: bool = False) -> tuple[GridResult, DataFrame | None]:
    """Score each boosting depth over the same stratified folds, all candidates grown together.

    With ``refit`` every candidate is also fitted on all rows in the same
    pass (one more group per candidate), and the chosen candidate's scores of
    all rows are returned beside the grid.
    """
    one_repeat = fold_table(rows, n_splits, 1, seed)
    # Candidate c reuses the single repeat's folds as groups c * n_splits + split.
    candidates = one_repeat.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(depths) - 1))).alias("_c"))
    assigned = (candidates.withColumn("repeat", F.col("_c").cast("int"))
                .withColumn("fold", (F.col("_c") * n_splits + F.col("fold")).cast("int")).drop("_c"))
    depth_of = {c * n_splits + s: d for c, d in enumerate(depths) for s in range(n_splits)}
    grouped = fold_groups(assigned, n_splits)
    refit_base = len(depths) * n_splits
    if refit:
        for c, d in enumerate(depths):
            depth_of[refit_base + c] = d
        everyone = rows.select(F.explode(F.sequence(F.lit(refit_base), F.lit(refit_base + len(depths) - 1)))
                               .alias("group"), KEY, LABEL, F.lit(True).alias("_train"), *FEATURES)
        grouped = grouped.unionByName(everyone)
    booster = HistogramBooster(replace(base, max_depth=max(depths)), N_CLASSES, FEATURES, label_col=LABEL, key=KEY, depth_of=depth_of)
    scored = _scores_of(booster.fit_predict(grouped))
    predictions = held_out(scored.where(F.col("group") < refit_base), n_splits)
    scores = materialize(_grid_scores(predictions, n_splits), "boosting-grid")
    result = GridResult(scores, _choose(scores))
    refitted = scored.where(F.col("group") == refit_base + result.chosen) if refit else None
    return result, refitted


def grid_search_forest(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_id: str | None = None,
                       grid=FOREST_GRID, n_splits: int = 5, seed: int = 42) -> DataFrame:
    """Every forest candidate's mean scores; the best by F1 is marked, refitted on all rows and saved."""
    run_id = run_id or default_run_id()
    rows = segment_rows(spark, data_dir)
    result = forest_grid_search(rows, grid, n_splits, seed)
    everyone = rows.withColumns({"group": F.lit(0), "_train": F.lit(True)})
    HistogramForest(grid[result.chosen], N_CLASSES, FEATURES, label_col=LABEL, key=KEY).fit(everyone).save(
        f"{resolve_out_dir(spark, out_dir, 'models')}/forest_{run_id}", spark)
    candidates = spark.createDataFrame([(i, p.n_trees, p.max_depth, p.min_split) for i, p in enumerate(grid)],
                                       "candidate int, n_trees int, max_depth int, min_split int")
    return (candidates.join(result.scores, "candidate")
            .select("n_trees", "max_depth", "min_split", "accuracy", "precision", "recall", "f1",
                    (F.col("candidate") == result.chosen).alias("chosen")))


def grid_search_boosting(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         run_id: str | None = None, n_splits: int = 5, seed: int = 42) -> DataFrame:
    """Mean scores of each boosting depth; the best by F1 is marked and refitted on all rows.

    The refit grows in the same pass as the candidates; the chosen model's
    scores of every user are written beside the other models.
    """
    run_id = run_id or default_run_id()
    rows = segment_rows(spark, data_dir)
    result, refitted = boosting_grid_search(rows, BOOSTING_DEPTHS, n_splits, seed, BoostParams(seed=seed), refit=True)
    (refitted.select(KEY, LABEL, "probability", "prediction").write.mode("overwrite")
     .parquet(f"{resolve_out_dir(spark, out_dir, 'models')}/boosting_scores_{run_id}"))
    depths = spark.createDataFrame(list(enumerate(BOOSTING_DEPTHS)), "candidate int, max_depth int")
    return (depths.join(result.scores, "candidate")
            .select("max_depth", "accuracy", "precision", "recall", "f1",
                    (F.col("candidate") == result.chosen).alias("chosen")))


# Trials


def forest_validation_trial(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            run_id: str | None = None, n_splits: int = 5, n_repeats: int = 20,
                            seed: int = 42, n_trees: int = 100) -> DataFrame:
    """Mean and std of the four metrics of a balanced forest over repeated stratified folds."""
    run_id = run_id or default_run_id()
    assigned = fold_table(segment_rows(spark, data_dir), n_splits, n_repeats, seed)
    predictions = _scores_of(forest_cv(assigned, ForestParams(n_trees=n_trees, seed=seed), n_splits))
    per_fold = materialize(per_fold_metrics(predictions), "fold-metrics")
    export_weak_folds(spark, predictions, per_fold, "forest_validation", out_dir, run_id)
    return summarize(per_fold)


def _tuned_forest(rows: DataFrame, grid, n_splits: int, n_repeats: int, seed: int) -> tuple[ForestParams, DataFrame]:
    """The grid's best forest by five-fold F1, and its held-out predictions over repeated folds."""
    chosen = grid[forest_grid_search(rows, grid, n_splits, seed).chosen]
    return chosen, _scores_of(forest_cv(fold_table(rows, n_splits, n_repeats, seed), chosen, n_splits))


def _tuned_boosting(rows: DataFrame, depths, base: BoostParams, n_splits: int, n_repeats: int) -> tuple[int, DataFrame]:
    """The best boosting depth by five-fold F1, and its held-out predictions over repeated folds."""
    depth = depths[boosting_grid_search(rows, depths, n_splits, base.seed, base)[0].chosen]
    assigned = fold_table(rows, n_splits, n_repeats, base.seed)
    return depth, _scores_of(boosting_cv(assigned, replace(base, max_depth=depth), n_splits))


def tuned_forest_trial(spark: SparkSession, data_dir: str, grid=FOREST_GRID, n_splits: int = 5, n_repeats: int = 20,
                       seed: int = 42) -> DataFrame:
    """Pick the forest with the best five-fold F1 from the grid, then cross-validate it."""
    chosen, predictions = _tuned_forest(segment_rows(spark, data_dir), grid, n_splits, n_repeats, seed)
    per_fold = materialize(per_fold_metrics(predictions), "fold-metrics")
    return summarize(per_fold).select(
        "*", F.lit(chosen.n_trees).alias("n_trees"), F.lit(chosen.max_depth).alias("max_depth"),
        F.lit(chosen.min_split).alias("min_split"))


def tuned_boosting_trial(spark: SparkSession, data_dir: str, depths=BOOSTING_DEPTHS, n_splits: int = 5,
                         n_repeats: int = 20, seed: int = 42, n_rounds: int = 50) -> DataFrame:
    """Pick the boosting depth with the best five-fold F1, then cross-validate it."""
    depth, predictions = _tuned_boosting(segment_rows(spark, data_dir), depths, BoostParams(n_rounds=n_rounds, seed=seed),
                                         n_splits, n_repeats)
    per_fold = materialize(per_fold_metrics(predictions), "fold-metrics")
    return summarize(per_fold).select("*", F.lit(depth).alias("max_depth"))


def tuned_trial_weak_folds(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_id: str | None = None,
                           grid=FOREST_GRID, depths=BOOSTING_DEPTHS, n_splits: int = 5, n_repeats: int = 20,
                           seed: int = 42, n_rounds: int = 50, threshold: float = 0.70) -> DataFrame:
    """How many folds of the tuned forest and of tuned boosting are weak; each trial's weak folds are exported.

    A fold is weak if its precision is below ``threshold``. A trial without weak folds writes no table.
    """
    run_id = run_id or default_run_id()
    rows = segment_rows(spark, data_dir)
    trials = {"tuned_forest": _tuned_forest(rows, grid, n_splits, n_repeats, seed)[1],
              "tuned_boosting": _tuned_boosting(rows, depths, BoostParams(n_rounds=n_rounds, seed=seed), n_splits, n_repeats)[1]}
    counts = None
    for trial, predictions in trials.items():
        per_fold = materialize(per_fold_metrics(predictions), "fold-metrics")
        export_weak_folds(spark, predictions, per_fold, trial, f"{out_dir}/{trial}" if out_dir else None, run_id, threshold)
        row = per_fold.agg(F.count(F.lit(1)).alias("folds"), F.count_if(F.col("precision") < threshold).alias("weak_folds"),
                           F.bround(F.min("precision"), 4).alias("min_precision")).select(F.lit(trial).alias("trial"), "*")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def ensemble_validation_trial(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              run_id: str | None = None, n_splits: int = 5, n_repeats: int = 20,
                              seed: int = 42, n_rounds: int = 50) -> DataFrame:
    """Cross-validate an equal-weight soft vote of a forest and boosted trees, with ROC AUC."""
    run_id = run_id or default_run_id()
    assigned = fold_table(segment_rows(spark, data_dir), n_splits, n_repeats, seed)
    forest_scores = forest_cv(assigned, ForestParams(n_trees=50, max_depth=0, min_split=5, seed=seed), n_splits)
    boosted = boosting_cv(assigned, BoostParams(n_rounds=n_rounds, max_depth=3, seed=seed), n_splits)
    voted = (forest_scores.withColumnRenamed("probability", "_pf").drop("prediction")
             .join(boosted.select(KEY, "fold", F.col("probability").alias("_pb")), [KEY, "fold"])
             .withColumn("probability", evaluation.soft_vote(F.col("_pf"), F.col("_pb")))
             .withColumn("prediction", evaluation.argmax(F.col("probability")))
             .drop("_pf", "_pb"))
    predictions = _scores_of(voted)
    per_fold = materialize(per_fold_metrics(predictions, with_auc=True), "fold-metrics")
    export_weak_folds(spark, predictions, per_fold, "ensemble_validation", out_dir, run_id)
    return summarize(per_fold, TRIAL_METRICS + ("roc_auc",))
