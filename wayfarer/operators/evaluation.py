"""Cross-validation folds and metrics for segment predictions.

Everything is a DataFrame computation keyed by fold. Raw prediction rows are
aggregated first (confusion counts per fold, score counts per fold and
class); the per-fold arithmetic then runs over those small tables. Windows
never span a whole class or fold of raw rows: ranks and running sums are taken
inside hash or score buckets and shifted by the bucket offsets, which come
from a table whose size is set by the parameters (repeats x classes x
buckets), not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from wayfarer.functions import perk_of, TRIP_MODEL_PERKS

METRICS = ("accuracy", "precision", "recall", "f1")

# Hash buckets used to rank rows inside a class without one task per class.
DEFAULT_BUCKETS = 64


def stratified_folds(df: DataFrame, label_col: str = "label", n_splits: int = 5, n_repeats: int = 20,
                     seed: int = 42, key: str = "user_id", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Repeated stratified folds: ``(key, repeat, label, fold)`` with ``fold = repeat * n_splits + split``.

    Within a repeat rows are put in a pseudo-random order that is stable for
    ``seed``: by class, then by a hash of ``(seed, repeat, key)``. Position
    ``i`` in that order goes to split ``i mod n_splits``, so each class spreads
    over the splits with counts differing by at most one, and so do the
    splits' totals. Positions are computed as bucket offset plus the rank
    inside a hash bucket.
    """
    repeats = df.select(key, F.col(label_col).cast("int").alias("label"),
                        F.explode(F.sequence(F.lit(0), F.lit(n_repeats - 1))).alias("repeat"))
    hashed = repeats.withColumn("_h", F.xxhash64(F.lit(seed), F.col("repeat"), F.col(key)))
    hashed = hashed.withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)).cast("int"))
    sizes = hashed.groupBy("repeat", "label", "_b").agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.partitionBy("repeat").orderBy("label", "_b")
    offsets = sizes.withColumn("_offset", F.sum("_n").over(ordered) - F.col("_n")).drop("_n")
    inside = Window.partitionBy("repeat", "label", "_b").orderBy("_h", key)
    positioned = (hashed.join(F.broadcast(offsets), ["repeat", "label", "_b"])
                  .withColumn("_pos", F.col("_offset") + F.row_number().over(inside) - 1))
    return positioned.select(key, F.col("repeat").cast("int"), F.col("label").cast("int"),
                             (F.col("repeat") * n_splits + F.pmod(F.col("_pos"), F.lit(n_splits))).cast("int")
                             .alias("fold"))


def confusion_counts(predictions: DataFrame, fold_col: str = "fold", label_col: str = "label",
                     prediction_col: str = "prediction") -> DataFrame:
    """Rows per ``(fold, label, prediction)``."""
    return (predictions.groupBy(F.col(fold_col).alias("fold"), F.col(label_col).cast("int").alias("label"),
                                F.col(prediction_col).cast("int").alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))


def label_counts(confusion: DataFrame) -> DataFrame:
    """Per fold and label: true rows, predicted rows and correct rows (full outer on label)."""
    true_counts = confusion.groupBy("fold", "label").agg(F.sum("n").alias("y_test_count"),
                                                         F.sum(F.when(F.col("label") == F.col("prediction"),
                                                                      F.col("n")).otherwise(0)).alias("tp"))
    pred_counts = (confusion.groupBy("fold", F.col("prediction").alias("label"))
                   .agg(F.sum("n").alias("y_pred_count")))
    return (true_counts.join(pred_counts, ["fold", "label"], "full_outer")
            .select("fold", "label",
                    F.coalesce("y_test_count", F.lit(0)).cast("bigint").alias("y_test_count"),
                    F.coalesce("y_pred_count", F.lit(0)).cast("bigint").alias("y_pred_count"),
                    F.coalesce("tp", F.lit(0)).cast("bigint").alias("tp")))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def fold_metrics(predictions: DataFrame, fold_col: str = "fold", label_col: str = "label",
                 prediction_col: str = "prediction") -> DataFrame:
    """Per fold: accuracy and class-size-weighted precision, recall and F1.

    A class's undefined precision, recall or F1 counts 0, as does the weight of
    a class never seen in truth.
    """
    per_label = label_counts(confusion_counts(predictions, fold_col, label_col, prediction_col))
    precision = _ratio(F.col("tp"), F.col("y_pred_count"))
    recall = _ratio(F.col("tp"), F.col("y_test_count"))
    scored = per_label.select("fold", "y_test_count", "tp", precision.alias("p"), recall.alias("r"))
    scored = scored.withColumn("f", _ratio(2 * F.col("p") * F.col("r"), F.col("p") + F.col("r")))
    n = F.sum("y_test_count")
    return (scored.groupBy("fold")
            .agg((F.sum("tp") / n).alias("accuracy"),
                 (F.sum(F.col("p") * F.col("y_test_count")) / n).alias("precision"),
                 (F.sum(F.col("r") * F.col("y_test_count")) / n).alias("recall"),
                 (F.sum(F.col("f") * F.col("y_test_count")) / n).alias("f1")))


def score_buckets(scores: DataFrame, buckets: int = 128) -> DataFrame:
    """Add ``_b``, a bucket number that rises with ``score``; about as many rows fall into each.

    The edges are approximate quantiles, so scores crowded near 0 or 1 still spread out. If every
    score is null, no rows are returned.
    """
    edges = (scores.agg(F.percentile_approx("score", [i / buckets for i in range(1, buckets)], 10_000).alias("_edges"))
             .where(F.col("_edges").isNotNull()))
    below = F.filter("_edges", lambda edge: edge < F.col("score"))
    # The default tells Spark that there are no nulls. Joins on the bucket would look it up twice to test for them.
    return scores.join(F.broadcast(edges)).withColumn("_b", F.coalesce(F.size(below), F.lit(0))).drop("_edges")


def fold_roc_auc(scores: DataFrame, n_classes: int, fold_col: str = "fold", label_col: str = "label",
                 probability_col: str = "probability", buckets: int = 128) -> DataFrame:
    """Per fold: one-vs-rest ROC AUC weighted by class size; ties count half.

    AUC of class c = sum over positive scores s of (negatives below s + half
    the negatives equal to s) / (positives x negatives). Scores are counted
    per distinct value first; running negative counts come from a window
    inside score buckets plus a per-bucket offset. Offsets and class sizes are
    taken from the buckets' totals. A fold missing any class has a null AUC;
    rows without a fold or without scores are left out.
    """
    # An inner explode has Spark test for empty scores as early as it can: below an earlier groupBy, that
    # computes the scores for every row that went into a group.
    exploded = (scores.where(F.col(fold_col).isNotNull())
                .select(F.col(fold_col).alias("fold"), F.col(label_col).cast("int").alias("label"),
                        F.posexplode_outer(F.col(probability_col)).alias("cls", "score"))
                .where(F.col("cls").isNotNull()))
    counts = (exploded.groupBy("fold", "cls", "score")
              .agg(F.count_if(F.col("label") == F.col("cls")).alias("pos"),
                   F.count_if(F.col("label") != F.col("cls")).alias("neg")))
    counts = score_buckets(counts, buckets)
    whole = Window.partitionBy("fold", "cls")
    totals = (counts.groupBy("fold", "cls", "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
              .select("fold", "cls", "_b", F.sum("_bp").over(whole).alias("P"), F.sum("_bn").over(whole).alias("N"),
                      (F.sum("_bn").over(whole.orderBy("_b")) - F.col("_bn")).alias("_off")))
    inside = Window.partitionBy("fold", "cls", "_b").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (counts.withColumn("_below", F.coalesce(F.sum("neg").over(inside), F.lit(0)))
              .join(totals, ["fold", "cls", "_b"]))
    per_class = (ranked.groupBy("fold", "cls", "P", "N")
                 .agg(F.sum(F.col("pos") * (F.col("_off") + F.col("_below") + F.col("neg") / 2.0)).alias("_u")))
    per_class = per_class.withColumn("auc", F.when((F.col("P") > 0) & (F.col("N") > 0),
                                                   F.col("_u") / (F.col("P") * F.col("N"))))
    return (per_class.groupBy("fold")
            .agg(F.when((F.count_if(F.col("P") > 0) == n_classes) & (F.count_if(F.col("auc").isNull()) == 0),
                        F.sum(F.col("auc") * F.col("P")) / F.sum("P")).alias("roc_auc")))


def cv_summary(per_fold: DataFrame, metrics=METRICS, digits: int = 4) -> DataFrame:
    """Mean and population standard deviation of each metric over folds; nulls skipped."""
    long = per_fold.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])))
    return (long.groupBy("metric")
            .agg(F.bround(F.avg("value"), digits).alias("mean"), F.bround(F.stddev_pop("value"), digits).alias("std")))


def weak_folds(predictions: DataFrame, per_fold: DataFrame, threshold: float = 0.70,
               fold_col: str = "fold", label_col: str = "label", prediction_col: str = "prediction",
               digits: int = 4) -> DataFrame:
    """Per-label true and predicted counts of folds whose precision is below ``threshold``."""
    per_label = label_counts(confusion_counts(predictions, fold_col, label_col, prediction_col)).drop("tp")
    weak = per_fold.where(F.col("precision") < F.lit(threshold)).select(
        "fold", *[F.bround(F.col(m), digits).alias(m) for m in ("precision", "recall", "f1", "accuracy")])
    return (weak.join(per_label, "fold")
            .select("fold", "precision", "recall", "f1", "accuracy", F.col("label").cast("int"),
                    "y_test_count", "y_pred_count"))


def metric_distribution(per_fold: DataFrame, metrics=METRICS) -> DataFrame:
    """Box-plot numbers per metric: quartiles, 1.5 x IQR whiskers, outlier count.

    Quartiles interpolate linearly between order statistics. The values are
    one per fold, so the exact percentile is cheap.
    """
    long = per_fold.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])))
    quartiles = (long.where(F.col("value").isNotNull()).groupBy("metric")
                 .agg(F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
                 .select("metric", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3")))
    bounds = quartiles.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
        .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    v = F.col("value")
    return (long.join(F.broadcast(bounds), "metric")
            .groupBy("metric", "q1", "median", "q3")
            .agg(F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
                 F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
                 F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers")))


def cluster_accuracy(predictions: DataFrame, mapping=TRIP_MODEL_PERKS, label_col: str = "label",
                     prediction_col: str = "prediction") -> DataFrame:
    """Correct and total predictions per true segment, with the segment's perk."""
    return (predictions.groupBy(F.col(label_col).cast("int").alias("label"))
            .agg(F.count_if(F.col(label_col) == F.col(prediction_col)).alias("correct"),
                 F.count(F.lit(1)).alias("total"))
            .withColumn("perk", perk_of(F.col("label"), mapping)))


def argmax(probability: Column) -> Column:
    """Index of the largest entry; ties go to the lowest index."""
    return (F.array_position(probability, F.array_max(probability)) - 1).cast("int")


def soft_vote(first: Column, second: Column) -> Column:
    """Element-wise mean of two probability arrays."""
    return F.zip_with(first, second, lambda a, b: (a + b) / 2.0)


def normalize(weights: Column) -> Column:
    """Weights divided by their sum."""
    total = F.aggregate(weights, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(weights, lambda x: x / total)
