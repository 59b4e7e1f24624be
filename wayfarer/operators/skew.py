"""Joins that stay balanced when one key holds a large share of the rows.

One shared agency login owns a large, fixed share of all sessions, and that
share does not shrink as the data grows. A plain shuffle join would send all of
that account's rows to one task. Here a key whose row count exceeds
``rows_per_task`` is spread over ``ceil(rows / rows_per_task)`` buckets by a
hash of the row, and its single row on the key side is repeated once per
bucket. Only hot keys are listed, so the list holds at most
``total_rows / rows_per_task`` entries; that bound is what makes it safe to
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Rows of one key that a single task is expected to handle comfortably.
DEFAULT_ROWS_PER_TASK = 2_000_000

_BUCKETS = "_hot_buckets"
_SALT = "_hot_salt"


def hot_keys(counts: DataFrame, key: str, rows_column: str,
             rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows and the bucket count for each.

    ``counts`` holds one row per key with its row count. The result has at most
    ``sum(rows) / rows_per_task`` rows.
    """
    if rows_per_task < 1:
        raise ValueError("rows_per_task must be positive")
    return (counts.where(F.col(rows_column) > rows_per_task)
            .select(key, F.ceil(F.col(rows_column) / F.lit(rows_per_task)).cast("int").alias(_BUCKETS)))


def salted_semi_join(rows: DataFrame, keys: DataFrame, key: str, hot: DataFrame,
                     salt_columns: list[str] | None = None) -> DataFrame:
    """Rows of ``rows`` whose ``key`` appears in ``keys``, with hot keys split.

    ``hot`` comes from ``hot_keys``. The salt is a hash of ``salt_columns``
    (all columns by default), so it is deterministic and a re-run task puts
    every row in the same bucket again.
    """
    salt_columns = salt_columns or rows.columns
    hot_list = F.broadcast(hot.select(key, _BUCKETS))
    salted_rows = (rows.join(hot_list, key, "left")
                   .withColumn(_SALT, F.when(F.col(_BUCKETS).isNull(), F.lit(0))
                               .otherwise(F.pmod(F.xxhash64(*[F.col(c) for c in salt_columns]),
                                                 F.col(_BUCKETS)).cast("int"))))
    salted_keys = (keys.select(key).join(hot_list, key, "left")
                   .select(key, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_BUCKETS), F.lit(1)) - 1))
                           .alias(_SALT)))
    return salted_rows.join(salted_keys, [key, _SALT], "left_semi").drop(_SALT, _BUCKETS)
