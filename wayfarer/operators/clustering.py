"""Scaling, k-means segmentation, elbow curve and principal components.

Every pass of k-means is one DataFrame aggregation over distinct points, for all
requested numbers of clusters together. Only small summaries reach the driver (centres,
a bounded sample to start from, per-feature minimum and maximum, a features x features
covariance matrix), none of which grows with the number of users.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, functions as F
from pyspark.sql.types import BooleanType, NumericType

from wayfarer.session import materialize

#: Distinct points from which the first centres are taken, and how often that is tried.
SAMPLE_POINTS, STARTS = 5_000, 5


def numeric_feature_columns(df: DataFrame, exclude=("user_id", "cluster_id", "cluster")) -> list[str]:
    """Numeric columns other than identifiers and labels; booleans are not numeric."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and not isinstance(f.dataType, BooleanType)
            and f.name not in exclude]


def _range_aggregates(columns) -> list[Column]:
    return [of(F.col(c).cast("double")).alias(f"{name}_{c}") for c in columns for name, of in (("min", F.min), ("max", F.max))]


def column_ranges(df: DataFrame, columns) -> dict[str, tuple[float | None, float | None]]:
    """Minimum and maximum of each column in one pass."""
    row = df.agg(*_range_aggregates(columns)).first()
    return {c: (row[f"min_{c}"], row[f"max_{c}"]) for c in columns}


def store_with_ranges(df: DataFrame, columns, name: str) -> tuple[DataFrame, dict[str, tuple[float | None, float | None]]]:
    """Store ``df`` and note each column's minimum and maximum while it is written, so that its plan runs once."""
    seen = Observation()
    stored = materialize(df.observe(seen, *_range_aggregates(columns)), name)
    return stored, {c: (seen.get[f"min_{c}"], seen.get[f"max_{c}"]) for c in columns}


def minmax_columns(columns, ranges) -> dict[str, Column]:
    """``(x - min) / (max - min)`` per column; 0 for a constant column."""
    out = {}
    for c in columns:
        lo, hi = ranges[c]
        x = F.col(c).cast("double")
        if lo is None or hi is None or hi == lo:
            out[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            out[c] = (x - F.lit(lo)) / F.lit(hi - lo)
    return out


def minmax_scale(df: DataFrame, columns) -> DataFrame:
    """Min-max scale ``columns`` over all rows of ``df``, keeping other columns."""
    return df.withColumns(minmax_columns(columns, column_ranges(df, columns)))


def squared_distance(columns, centre) -> Column:
    terms = [(F.col(c).cast("double") - F.lit(float(v))) * (F.col(c).cast("double") - F.lit(float(v)))
             for c, v in zip(columns, centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest_centre(columns, centres) -> Column:
    """Struct ``(d2, cluster)`` of the closest centre; ties go to the lower index."""
    candidates = [F.struct(squared_distance(columns, c).alias("d2"), F.lit(i).alias("cluster"))
                  for i, c in enumerate(centres)]
    return F.array_min(F.array(*candidates))


def label_nearest(df: DataFrame, columns, centres, label_col: str = "cluster",
                  distance_col: str | None = None) -> DataFrame:
    """Append the index of the nearest centre (and optionally the distance)."""
    best = nearest_centre(columns, centres)
    out = df.withColumn("_nearest", best).withColumn(label_col, F.col("_nearest.cluster").cast("int"))
    if distance_col:
        out = out.withColumn(distance_col, F.sqrt(F.col("_nearest.d2")))
    return out.drop("_nearest")


class NotConverged(RuntimeError):
    """k-means used up its passes before its centres settled."""


class TooFewRows(ValueError):
    """Fewer rows than requested clusters."""


@dataclass
class KMeansResult:
    """Labels (input rows plus the label column), centres, cost, sizes and passes used."""

    labels: DataFrame
    centres: list[list[float]]
    wcss: float
    sizes: list[int]
    passes: int


def distinct_points(df: DataFrame, columns) -> DataFrame:
    """Equal rows merged into one point with the number of rows as ``_weight``; rows with nulls are left out.

    Rows are counted before the shuffle, so one very common point does no harm.
    """
    points = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).na.drop()
    return materialize(points.groupBy(*columns).agg(F.count(F.lit(1)).alias("_weight")), "distinct-points")


def _start(points: np.ndarray, weights: np.ndarray, k: int, seed: int, max_iter: int) -> tuple[np.ndarray, int]:
    """The best centres for a sample out of a few random starts, and the passes they took.

    Each start draws points with a chance that grows with the squared distance to those drawn before.
    """
    pick, best = np.random.default_rng([seed, k]), None
    for _ in range(STARTS):
        centres = points[[pick.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < k:
            chance = weights * ((points[:, None] - centres) ** 2).sum(2).min(1)
            if not chance.sum():  # fewer different points than centres
                chance = weights
            centres = np.vstack([centres, points[pick.choice(len(points), p=chance / chance.sum())]])
        for passes in range(1, max_iter + 1):
            distance = ((points[:, None] - centres) ** 2).sum(2)
            nearest = distance.argmin(1)
            size = np.bincount(nearest, weights, k)
            sums = np.stack([np.bincount(nearest, weights * x, k) for x in points.T], 1)
            moved = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
            if np.allclose(moved, centres, rtol=1e-12, atol=0):
                break
            centres = moved
        cost = float((weights * distance.min(1)).sum())
        if best is None or cost < best[0]:
            best = cost, centres, passes
    return best[1], best[2]


@dataclass
class _Fit:
    centres: list[list[float]]
    passes: int
    cost: float = 0.0
    sizes: tuple[int, ...] = ()
    settled: bool = False


def fit_centres(points: DataFrame, columns, ks, seed: int = 42, max_iter: int = 300) -> dict[int, _Fit]:
    """Centres for every number of clusters in ``ks``, each the mean of the points nearest to it.

    The first centres come from a bounded sample. Then every pass reads the points once and
    moves the centres of all fits that haven't settled. An empty cluster is moved to the point
    farthest from its centre. Passes over the sample count towards ``max_iter`` too.
    """
    columns = list(columns)
    rows = points.orderBy(F.xxhash64(*columns), *columns).limit(SAMPLE_POINTS).toPandas()
    fits = {}
    for k in ks:
        centres, passes = _start(rows[columns].to_numpy(float), rows["_weight"].to_numpy(float), k, seed, max_iter)
        fits[k] = _Fit(centres.tolist(), passes)
    while moving := [k for k, fit in fits.items() if not fit.settled]:
        nearest = [nearest_centre(columns, fits[k].centres) for k in moving]
        sums = (points.select("*", F.inline(F.array(*[F.struct(F.lit(k).alias("_k"), n["cluster"].alias("_c"), n["d2"].alias("_d2"))
                                                      for k, n in zip(moving, nearest, strict=True)])))
                .groupBy("_k", "_c").agg(F.sum("_weight").alias("_n"), F.sum(F.col("_d2") * F.col("_weight")).alias("_cost"),
                                         *[(F.sum(F.col(c) * F.col("_weight")) / F.sum("_weight")).alias(c) for c in columns])
                .collect())
        for k in moving:
            fit, found = fits[k], {r["_c"]: r for r in sums if r["_k"] == k}
            means = [[float(found[i][c]) for c in columns] if i in found else None for i in range(k)]
            if len(found) < k:
                empty = [i for i in range(k) if i not in found]
                far = points.orderBy(F.desc(nearest_centre(columns, fit.centres)["d2"]), *columns).limit(len(empty)).collect()
                for i, row in zip(empty, far + far[-1:] * len(empty)):
                    means[i] = [float(row[c]) for c in columns]
            if _same_points(means, fit.centres):
                fit.settled = True
                fit.cost = float(sum(r["_cost"] for r in found.values()))
                fit.sizes = tuple(int(found[i]["_n"]) if i in found else 0 for i in range(k))
            elif fit.passes >= max_iter:
                raise NotConverged(f"k-means with k={k} still moves after max_iter={max_iter} passes; allow more")
            else:
                fit.centres, fit.passes = means, fit.passes + 1
    return fits


def _same_points(a, b, rel: float = 1e-12) -> bool:
    """Centres equal up to floating-point noise from summing in a different order."""
    return all(abs(u - v) <= rel * max(1.0, abs(u), abs(v)) for x, y in zip(a, b) for u, v in zip(x, y))


def kmeans(df: DataFrame, columns, k: int = 4, seed: int = 42, max_iter: int = 300,
           label_col: str = "cluster") -> KMeansResult:
    """Euclidean k-means with every row nearest to its own cluster's mean (see ``fit_centres``).

    If the passes run out before the means settle, ``NotConverged`` is raised instead of
    returning labels that are not final. Clusters are numbered by sorted centre, so the
    numbering does not depend on the fit's internal order.
    """
    columns = list(columns)
    n = df.count()
    if n < k:
        raise TooFewRows(f"{n} rows cannot form {k} clusters")
    fit = fit_centres(distinct_points(df, columns), columns, [k], seed, max_iter)[k]
    order = sorted(range(k), key=lambda i: tuple(fit.centres[i]))
    centres = [fit.centres[i] for i in order]
    return KMeansResult(label_nearest(df, columns, centres, label_col), centres, fit.cost, [fit.sizes[i] for i in order], fit.passes)


def total_sum_of_squares(df: DataFrame, columns) -> float:
    """Sum of squared deviations from the overall mean: the k = 1 cost."""
    aggs = [(F.var_pop(F.col(c).cast("double")) * F.count(F.col(c))).alias(c) for c in columns]
    row = df.agg(*aggs).first()
    return float(sum(row[c] or 0.0 for c in columns))


def elbow_curve(df: DataFrame, columns, ks=range(1, 11), seed: int = 42, max_iter: int = 300) -> list[tuple[int, float]]:
    """``(k, wcss)`` for each k, all fitted together; k = 1 uses the closed form."""
    costs = {k: fit.cost for k, fit in fit_centres(distinct_points(df, columns), columns, [k for k in ks if k > 1],
                                                   seed, max_iter).items()}
    return [(k, costs[k] if k > 1 else total_sum_of_squares(df, columns)) for k in ks]


def principal_components(df: DataFrame, columns, n_components: int = 2):
    """Means and the leading unit eigenvectors of the covariance matrix.

    One aggregation yields the means and every covariance pair; the small
    matrix is decomposed on the driver. Each component is signed so that its
    largest-magnitude loading is positive.
    """
    columns = list(columns)
    aggs = [F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(columns)]
    for i, a in enumerate(columns):
        for j in range(i, len(columns)):
            aggs.append(F.covar_pop(F.col(a).cast("double"), F.col(columns[j]).cast("double")).alias(f"c_{i}_{j}"))
    row = df.agg(*aggs).first()
    d = len(columns)
    means = np.array([row[f"m_{i}"] for i in range(d)], dtype=float)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"c_{i}_{j}"] or 0.0
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:n_components]
    components = []
    for idx in order:
        v = vectors[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        components.append(v)
    return means, components, values[order]


def project(df: DataFrame, columns, means, components, names=("pc1", "pc2")) -> DataFrame:
    """Dot products of the centred rows with each component."""
    out = {}
    for name, comp in zip(names, components):
        expr = None
        for c, m, w in zip(columns, means, comp):
            term = (F.col(c).cast("double") - F.lit(float(m))) * F.lit(float(w))
            expr = term if expr is None else expr + term
        out[name] = expr
    return df.withColumns(out)


def correlation_pairs(df: DataFrame, columns) -> DataFrame:
    """Pearson r for every ordered pair, as ``(feature_a, feature_b, r)``.

    Each pair uses the rows where both values exist; a constant side gives
    null. One aggregation computes all pairs.
    """
    columns = list(columns)
    aggs = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            both = x.isNotNull() & y.isNotNull()
            sx = F.stddev_pop(F.when(both, x))
            sy = F.stddev_pop(F.when(both, y))
            if i == j:
                r = F.when(sx > 0, F.lit(1.0))
            else:
                r = F.when((sx > 0) & (sy > 0),
                           F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.covar_pop(x, y), sx * sy))))
            aggs.append(r.alias(f"r_{i}_{j}"))
    wide = df.agg(*aggs)
    entries = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            lo, hi = min(i, j), max(i, j)
            entries.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                                    F.col(f"r_{lo}_{hi}").alias("r")))
    return wide.select(F.inline(F.array(*entries)))
