"""Profiles and reports: distributions, segment summaries, missing values, domains.

Shares of a total are computed over the already aggregated groups (one row
per perk or cluster), so the window that adds up the total sees a handful of
rows, never the raw data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import DoubleType, FloatType

from wayfarer.functions import parse_flag, parse_time_text
from wayfarer.session import materialize


def _with_share(counts: DataFrame, count_col: str, share_col: str, scale: float, digits: int) -> DataFrame:
    everything = Window.partitionBy()
    return counts.withColumn(share_col, F.bround(F.col(count_col) * F.lit(scale) / F.sum(count_col).over(everything),
                                                 digits))


def perk_distribution(rows: DataFrame, perk_col: str = "perk") -> DataFrame:
    """Users per perk and each perk's share of all rows, 3 decimals, halves to even."""
    counts = rows.groupBy(perk_col).agg(F.count(F.lit(1)).alias("users"))
    return _with_share(counts, "users", "share", 1.0, 3).select(F.col(perk_col).alias("perk"), "users", "share")


def cluster_sizes(rows: DataFrame, label_col: str = "cluster") -> DataFrame:
    """Users per cluster and percentage of all users, 2 decimals, halves to even."""
    counts = rows.groupBy(label_col).agg(F.count(F.lit(1)).alias("users"))
    return _with_share(counts, "users", "pct", 100.0, 2).select(
        F.col(label_col).cast("int").alias("cluster"), "users", "pct")


def cluster_profile(raw: DataFrame, scaled: DataFrame, features, label_col: str = "cluster",
                    key: str = "user_id") -> DataFrame:
    """Mean of every feature per cluster, raw and scaled, in long form.

    ``raw`` and ``scaled`` are the same rows (joined on ``key``); the scaled
    table supplies the scaled values.
    """
    features = list(features)
    scaled_cols = scaled.select(key, *[F.col(c).alias(f"_s_{c}") for c in features])
    joined = raw.select(key, label_col, *features).join(scaled_cols, key)
    aggs = []
    for c in features:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"_r_{c}"), F.avg(f"_s_{c}").alias(f"_m_{c}")]
    wide = joined.groupBy(label_col).agg(*aggs)
    entries = [F.struct(F.lit(c).alias("feature"), F.col(f"_r_{c}").alias("raw_mean"),
                        F.col(f"_m_{c}").alias("scaled_mean")) for c in features]
    return wide.select(F.col(label_col).cast("int").alias("cluster"), F.inline(F.array(*entries)))


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, rows, missing)``; NaN counts as missing in float columns.

    Each table is read once: all columns are counted in a single aggregation
    and the wide row is turned into one row per column.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, field in enumerate(df.schema.fields):
            c = F.col(f"`{field.name}`")
            missing = c.isNull()
            if isinstance(field.dataType, (DoubleType, FloatType)):
                missing = missing | F.isnan(c)
            aggs.append(F.count_if(missing).alias(f"_m{i}"))
        wide = df.agg(*aggs)
        entries = [F.struct(F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"),
                            F.col("_rows").alias("rows"), F.col(f"_m{i}").alias("missing"))
                   for i, field in enumerate(df.schema.fields)]
        parts.append(wide.select(F.inline(F.array(*entries))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flag_domains(sessions: DataFrame, columns) -> DataFrame:
    """Distinct raw values of each flag column with row counts and the parsed value.

    The columns are stacked into ``(column_name, raw_value)`` pairs and grouped
    once; null forms its own group.
    """
    stacked = sessions.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_value")) for c in columns])))
    return (stacked.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("parsed", parse_flag(F.col("raw_value"), False)))


def value_frequencies(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Rows per non-null value with a 1-based rank: most frequent first, then by value."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return with_rank(counts, [F.desc(count_name), F.asc(column)])


def with_rank(df: DataFrame, order, rank_col: str = "rank") -> DataFrame:
    """Append the 1-based position of each row in ``order`` (ties broken by the order's last key).

    The rows are range-partitioned and sorted by ``order``; each row's index
    inside its sorted partition is recorded and the table is written to the
    checkpoint folder, so the positions cannot shift if a task reruns. A
    partition's offset is the row count of the partitions before it, taken
    from a table with one row per partition. No task ever sees more than its
    own range of rows.
    """
    partition = F.spark_partition_id()
    inside = F.monotonically_increasing_id() - F.shiftleft(partition.cast("bigint"), 33)
    placed = materialize(df.orderBy(*order).select("*", partition.alias("_part"), inside.alias("_inside")),
                         "ranked")
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, (F.col("_offset") + F.col("_inside") + 1).cast("int"))
            .drop("_part", "_inside", "_offset"))


def approx_monthly_active_users(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per calendar month (HyperLogLog++ sketches).

    Each task keeps one small sketch per month, so the cost does not depend on
    how many sessions one user has; ``rsd`` is the relative standard deviation.
    """
    start = parse_time_text(F.col("session_start")) if dict(sessions.dtypes)["session_start"] == "string" \
        else F.col("session_start").cast("timestamp_ntz")
    return (sessions.select("user_id", start.alias("start"))
            .where(F.col("user_id").isNotNull() & F.col("start").isNotNull())
            .groupBy(F.trunc(F.to_date("start"), "month").alias("month"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("users")))


def approx_quartiles(df: DataFrame, features, accuracy: int = 10_000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles of each feature, in one pass.

    ``percentile_approx`` returns actual values whose rank error is at most
    ``1 / accuracy`` of the row count.
    """
    features = list(features)
    aggs = [F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(c) for c in features]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c)[0].alias("q25"), F.col(c)[1].alias("q50"),
                        F.col(c)[2].alias("q75")) for c in features]
    return wide.select(F.inline(F.array(*entries)))


def preview(df: DataFrame, order, n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order, so the same rows come back every time.

    Spark plans this as a top-n: each task keeps its own best ``n`` rows and
    only those are merged.
    """
    columns = [order] if isinstance(order, (str, Column)) else list(order)
    return df.orderBy(*columns).limit(n)
